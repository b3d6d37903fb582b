import zlib

import numpy as np
from pyspark.sql import functions as F

from turnstile.llm.quality_classifier import document_quality_scores, isotonic, score_quality


def test_isotonic_is_the_closest_increasing_fit():
    means, weights = np.array([0.1, 0.5, 0.3, 0.2, 0.9, 0.8]), np.array([1.0, 1, 1, 2, 1, 3])
    fitted = isotonic(weights, means)
    assert np.allclose(fitted, [0.1, 0.3, 0.3, 0.3, 0.825, 0.825])


def test_held_out_accuracy(spark, data_root):
    scores = document_quality_scores(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    rows = scores.join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 500 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.predicted == r.label for r in rows]) > 0.97
    good = [r.predicted for r in rows if r.label == 1]
    assert np.mean(good) > 0.97


def test_odd_rows_are_scored(make_docs, spark):
    texts = ["plain words in a row. " * 5, None, "", "### $$$ %%% " * 30, "x " * 100_000, "plain words in a row. " * 5] * 4
    docs = make_docs(texts)
    labels = spark.createDataFrame([(i, int(i % 6 != 3)) for i in range(20)] + [(None, 1), (3, None), (0, 1)], "doc_id long, quality int")
    rows = score_quality(docs.union(docs), labels).collect()
    assert len(rows) == 2 * len(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)


def test_nothing_to_learn_from(make_docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in score_quality(make_docs(["a", None]), labels).collect()] == [0.5, 0.5]
    assert score_quality(make_docs(["a"]).limit(0), labels).count() == 0

"""A quality score learned from labels: kernel ridge regression on text statistics.

Random Fourier features stand in for a Gaussian kernel, which makes the fit a
linear one: every task sums the normal equations of its rows, Spark adds the sums
up, and only the finished equations, whose size is fixed, are solved on the
driver. Isotonic regression then turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.documents import annotate, read_documents
from turnstile.llm.splits import is_held_out
from turnstile.workspace import materialize

FEATURES = 160
BANDWIDTH = 3.0
RIDGE = 1e-3
SEED = 11
# Raw scores are counted in steps of this size for calibration.
STEP = 0.005
# Of the learning rows, those whose hash falls in this fold of CALIBRATION_FOLDS only calibrate.
CALIBRATION_FOLDS = 4
GOOD_FROM = 0.7

SYMBOLS = b"#*$%&|<>"


def text_statistics(text: bytes) -> list[float]:
    """What the score looks at: lengths, repetition, and the shares of kinds of characters."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_words, n_lines, n_bytes = max(1, len(words)), max(1, len(lines)), max(1, len(text))

    def share(characters: bytes) -> float:
        return (len(text) - len(text.translate(None, characters))) / n_bytes

    return [
        np.log1p(len(words)), np.log1p(len(lines)), sum(map(len, words)) / n_words,
        # Distinct words grow with the root of a text's length, roughly.
        len(set(words)) / n_words, np.log1p(len(set(words))) / np.log(n_words + 2), len(set(lines)) / n_lines,
        np.sqrt(share(SYMBOLS)), np.sqrt(share(b"!?")), np.sqrt(share(b".,;:")), np.sqrt(share(b"0123456789")),
        np.sqrt(share(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")), sum(len(word) <= 3 for word in words) / n_words,
        max(map(len, words), default=0) ** 0.5,
    ]


class FourierRidge:
    """The fitted model, small enough to travel with a task."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        rng = np.random.default_rng(SEED)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.directions = rng.normal(0, 1 / BANDWIDTH, (len(mean), FEATURES))
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.steps, self.calibrated = np.array([0.0, 1.0]), np.array([0.0, 1.0])

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        scaled = np.clip((statistics - self.mean) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(waves), 1))])

    def raw_scores(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_scores(statistics), self.steps, self.calibrated)


def isotonic(weights: np.ndarray, means: np.ndarray) -> np.ndarray:
    """The closest non-decreasing values to ``means``, by pooling adjacent violators."""
    blocks: list[list[float]] = []
    for weight, mean in zip(weights, means, strict=True):
        blocks.append([mean, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] > blocks[-1][0]:
            value, total, size = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + value * total) / (last[1] + total)
            last[1] += total
            last[2] += size
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _solve(model: FourierRidge, learned: DataFrame) -> np.ndarray:
    """Ridge weights from normal equations that every task sums over its rows."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            features = model.features(_matrix(batch.column(0)))
            total += features.T @ np.column_stack([features, batch.column(1).to_numpy()])
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": cells, "value": total.ravel()[cells]})

    cells = learned.select("statistics", "label").mapInArrow(sums, "cell long, value double")
    # One row per cell of a matrix of fixed size.
    added = cells.groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros((FEATURES + 1) * (FEATURES + 2))
    total[added["cell"].to_numpy(np.int64)] = added["value"]
    total = total.reshape(FEATURES + 1, FEATURES + 2)
    n_rows = max(1.0, total[-1, -2])
    return np.linalg.solve(total[:, :-1] + RIDGE * n_rows * np.diag([1.0] * FEATURES + [1e-6]), total[:, -1])


def fit_quality(labelled: DataFrame) -> FourierRidge | None:
    """The model fitted to ``labelled`` (statistics array<double>, label double, draw long); None without rows."""
    n = len(text_statistics(b""))
    value = [F.col("statistics")[i] for i in range(n)]
    row = labelled.agg(F.count("*"), *[F.avg(v) for v in value], *[F.stddev_pop(v) for v in value]).first()
    if not row[0]:
        return None
    model = FourierRidge(np.array(row[1:n + 1], float), np.array(row[n + 1:], float))
    calibrates = F.pmod("draw", F.lit(CALIBRATION_FOLDS)) == 0
    model.weights = _solve(model, labelled.where(~calibrates))

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.round(np.clip(model.raw_scores(_matrix(batch.column(0))), -1, 2) / STEP).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), batch.column(1)], ["step", "label"])

    steps = labelled.where(calibrates).select("statistics", "label").mapInArrow(raw, "step long, label double")
    counted = steps.groupBy("step").agg(F.count("*").alias("n"), F.avg("label").alias("mean")).orderBy("step").toPandas()
    if len(counted):
        model.steps = counted["step"].to_numpy() * STEP
        model.calibrated = isotonic(counted["n"].to_numpy(float), counted["mean"].to_numpy(float))
    return model


def score_quality(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """One row per row of ``docs`` (with doc_id): ``doc_id``, ``held_out`` and ``score``.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows that are held out teach
    nothing, and neither do labels or ids that are NULL. An id with several labels
    counts as their mean. Empty and NULL texts are scored like any other; without
    any label to learn from, every score is 0.5.
    """
    described = annotate(docs.select("doc_id", F.col(text).alias("text")),
                         lambda: lambda texts: [{"statistics": text_statistics(t)} for t in texts], "statistics array<double>")
    described = materialize(described.select("document.doc_id", "found.statistics"), "text-statistics")
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.avg("quality").cast("double").alias("label"))
    learning = described.where(~is_held_out("doc_id")).join(known, "doc_id").select(
        "statistics", "label", F.xxhash64("doc_id").alias("draw"))
    model = fit_quality(materialize(learning, "labelled-statistics"))
    held_out = is_held_out("doc_id").alias("held_out")
    if model is None:
        return described.select("doc_id", held_out, F.lit(0.5).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(_matrix(batch.column(2)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores)], ["doc_id", "held_out", "score"])

    id_type = described.schema["doc_id"].dataType.simpleString()
    return described.select("doc_id", held_out, "statistics").mapInArrow(score, f"doc_id {id_type}, held_out boolean, score double")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's calibrated quality score and whether it counts as good."""
    scored = score_quality(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))

"""Row numbers within groups against a window over each whole group, with a dominant group."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from turnstile.operators.ranking import row_number_within


def test_matches_window_numbering(spark):
    # Made-up rows: one group holds most rows, ties on the value, a NULL group and NULL values.
    rows = [("big", i % 7, f"e{i:04d}") for i in range(900)]
    rows += [("small", i % 3, f"s{i}") for i in range(20)] + [(None, 1, "n1"), (None, None, "n2"), ("small", None, "s99")]
    df = spark.createDataFrame(rows, "g string, v int, id string")
    order = [F.desc_nulls_last("v"), F.asc("id")]
    got = row_number_within(df, "g", order, "rn", partitions=7)
    expected = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    def as_set(d):
        return sorted((r["g"] or "", r["id"], r["rn"]) for r in d.collect())

    assert as_set(got) == as_set(expected)

"""Distributed exact quantiles against Spark's percentile and a plain-Python computation."""

import math

from pyspark.sql import functions as F

from turnstile.operators.ranking import exact_quantiles

from . import brute


def test_matches_percentile_and_python(spark):
    # Made-up values: one dominant group with heavy repeats, a small group, NULLs and a single-value group.
    rows = [("a", float(i % 37)) for i in range(2000)] + [("b", x) for x in (1.0, 2.0, 3.0, 10.0)]
    rows += [("c", 5.0), ("b", None), (None, 4.0), (None, 8.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.25, 0.5, 0.8, 0.95, 1.0]
    got = {r["g"]: r["quantiles"] for r in exact_quantiles(df, "x", probs, group="g", partitions=5).collect()}
    ref = {r["g"]: r["q"] for r in df.groupBy("g").agg(F.percentile("x", probs).alias("q")).collect()}
    assert set(got) == set(ref)
    for g, qs in got.items():
        values = [x for k, x in rows if k == g and x is not None]
        for q, v, r in zip(probs, qs, ref[g]):
            assert math.isclose(v, r, rel_tol=1e-12, abs_tol=1e-12)
            assert math.isclose(v, brute.quantile(values, q), rel_tol=1e-12, abs_tol=1e-12)
    whole = exact_quantiles(df, "x", [0.5], partitions=3).first()["quantiles"]
    assert whole == [brute.quantile([x for _, x in rows if x is not None], 0.5)]


def test_describe_of_no_values_is_one_row_of_nulls(spark):
    from turnstile.operators.quality import describe_numeric
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    row = describe_numeric(df, "x").first()
    assert row["n"] == 0 and row["p50"] is None and row["mean"] is None

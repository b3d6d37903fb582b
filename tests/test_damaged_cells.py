"""Cells that only look readable, and figures at the edge of what they can mean."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from turnstile.functions import instants, literals, stats
from turnstile.operators import quality
from turnstile.operators.ranking import exact_quantiles, row_number_within


def value(spark, column, given, kind="string"):
    return spark.createDataFrame([(given,)], f"x {kind}").select(column(F.col("x"))).first()[0]


# Deliberately damaged literals, made up for the test.
@pytest.mark.parametrize(("cell", "count", "kind"), [
    ("[{'amount': 2}]", 2, "list"), ("[{'amount': 2},]", 2, "list"), ("{'amount': 2}", 2, "single_item"),
    ("[{'amount': 2}] oops", 0, "unreadable"), ("[{'amount': 2}, {'amount': 3}]]", 0, "unreadable"),
    ("[{'amount': 2}]}", 0, "unreadable"), ("{'amount': 2}}", 0, "unreadable"), ("null", 0, "unreadable"),
    ("[{'amount': 2, 'name': null}]", 0, "unreadable"), ("[{'amount': 2, 'name': 'null'}]", 2, "list"),
    ("[{'amount': 'NaN'}, {'amount': 2}]", 2, "list"), ("[{'amount': None}, {'amount': 2}]", 2, "list"),
])
def test_literals(spark, cell, count, kind):
    assert value(spark, literals.ticket_count, cell) == count
    assert value(spark, literals.literal_kind, cell) == kind


@pytest.mark.parametrize(("text", "hour"), [
    ("2024-01-01T10:00", 10), ("2024-01-01T10:00Z", 10), ("2024-01-01 10:00+02:00", 8), ("2024-01-01T10:00:30.5Z", 10),
    ("2024-01-01T10:00:00Z\n", None), ("2024-01-01T10:00\n", None), ("2024-01-01", None)])
def test_instants(spark, text, hour):
    micros = value(spark, lambda c: F.unix_micros(instants.parse_instant(c)), text)
    got = None if micros is None else dt.datetime.fromtimestamp(micros / 1e6, dt.timezone.utc).hour
    assert got == hour


def test_sell_through_without_capacity(spark):
    rows = spark.createDataFrame([(-2, 0.0), (0, 0.0), (3, 0.0), (1, None), (1, 4.0)], "tickets long, capacity double")
    got = [r[0] for r in rows.select(stats.sell_through(F.col("tickets"), F.col("capacity"))).collect()]
    assert got == [1.0, None, 1.0, None, 0.25]


def test_lead_times_of_nothing_are_one_row(spark):
    rows = quality.lead_time_describe(spark.createDataFrame([(None,)], "days_before_event long")).collect()
    assert len(rows) == 1 and rows[0].n == 0 and rows[0].p50 is None


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_do_not_depend_on_reused_exchanges(spark, reuse):
    old = spark.conf.get("spark.sql.exchange.reuse", "true")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(60_000, numPartitions=8).select(
            (F.col("id") % 3).cast("string").alias("g"), ((F.col("id") * 7919) % 60_013).cast("double").alias("v"))
        values = {g: sorted((i * 7919) % 60_013 for i in range(60_000) if i % 3 == g) for g in range(3)}
        got = {r.g: r.quantiles for r in exact_quantiles(rows, "v", [0.0, 0.25, 1.0], "g", 16).collect()}
        for g, ordered in values.items():
            at = 0.25 * (len(ordered) - 1)
            low = ordered[int(at)]
            assert got[str(g)] == pytest.approx([ordered[0], low + (at % 1) * (ordered[int(at) + 1] - low), ordered[-1]])
        wrong = row_number_within(rows, "g", [F.col("v").asc()], "n", 16).where("v < 100").collect()
        assert all(values[int(r.g)][r.n - 1] == r.v for r in wrong)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", old)

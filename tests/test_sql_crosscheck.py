"""Queries with a SQL statement: the Spark plan against DuckDB over the same stored tables."""

import math
import os
from datetime import datetime, timezone

import duckdb
import pytest

from turnstile.operators import features, reports
from turnstile.plans import jobs

TABLES = ["ticket_events", "ticket_orders", "seller_registry", "postal_centroids", "event_pages", "order_pages"]

# Statements that take an event's attributes with min(): exact where repeated event rows are
# identical, as in the scale-factor tables (the odd table repeats ids with differing rows).
IDENTICAL_REPEATS = {
    "event_draw_profile": reports.EVENT_DRAW_PROFILE_SQL,
    "sell_window_metrics": reports.SELL_WINDOW_METRICS_SQL,
    "sell_window_categories": reports.SELL_WINDOW_CATEGORIES_SQL,
    "overall_sell_curve": reports.OVERALL_SELL_CURVE_SQL,
    "category_sell_through": reports.CATEGORY_SELL_THROUGH_SQL,
    "event_rank_in_category": reports.EVENT_RANK_IN_CATEGORY_SQL,
    "oversold_events": reports.OVERSOLD_EVENTS_SQL,
    "event_sales_timing": reports.EVENT_SALES_TIMING_SQL,
    "category_sales_timing": reports.CATEGORY_SALES_TIMING_SQL,
}


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(IDENTICAL_REPEATS))
def test_report_matches_sql(spark, data_root, folder, name):
    _compare(spark, os.path.join(data_root, folder), name, IDENTICAL_REPEATS[name])


def _compare(spark, data_dir, name, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    expected = con.execute(sql)
    cols = [d[0] for d in expected.description]
    exp_rows = sorted((tuple(_norm(v) for v in r) for r in expected.fetchall()), key=_key)
    df = getattr(jobs, name)(spark, data_dir)
    assert df.columns == cols
    got_rows = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    assert len(got_rows) == len(exp_rows)
    assert got_rows == exp_rows

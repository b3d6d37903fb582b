"""The feature table and reports against plain-Python versions, over the odd and smallest tables."""

import math
import os
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from turnstile.operators import features as feat
from turnstile.operators import reports
from turnstile.sources.tables import read_table

from . import brute

FOLDERS = ["odd", "sf0.001", "sf0.01"]


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _naive(x):
    if isinstance(x, datetime) and x.tzinfo is not None:
        return x.astimezone(timezone.utc).replace(tzinfo=None)
    return x


def _close(a, b):
    a, b = _naive(a), _naive(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    orders, events, centroids = (_rows(folder, n) for n in ("ticket_orders", "ticket_events", "postal_centroids"))
    expected = brute.buyer_features(orders, events, centroids)
    got = feat.feature_rows(read_table(spark, folder, "ticket_orders", with_order=True),
                            read_table(spark, folder, "ticket_events", with_order=True),
                            read_table(spark, folder, "postal_centroids"))
    return expected, got


def _key(r):
    return tuple("" if r[k] is None else str(r[k]) for k in feat.FEATURE_COLUMNS)


def test_buyer_features_match(case):
    expected, got = case
    got_rows = [r.asDict() for r in got.collect()]
    assert list(got.columns) == feat.FEATURE_COLUMNS + [feat.FEATURE_ORDER]
    assert len(got_rows) == len(expected)
    exp_sorted = sorted(expected, key=lambda r: (r["id"], _key(r)))
    got_sorted = sorted(got_rows, key=lambda r: (r["id"], _key(r)))
    for e, g in zip(exp_sorted, got_sorted):
        for col in feat.FEATURE_COLUMNS:
            assert _close(g[col], e[col]), (col, e["id"], g[col], e[col])


def _compare_by_event(got_df, expected, key="event_id"):
    got = {r[key]: r.asDict() for r in got_df.collect()}
    assert set(got) == set(expected)
    for k, exp in expected.items():
        for col, val in exp.items():
            assert _close(got[k][col], val), (k, col, got[k][col], val)


def test_event_draw_profile_match(case):
    expected, got = case
    _compare_by_event(reports.event_draw_profile(feat.report_rows(got)), brute.event_draw_profile(expected))


def test_sell_window_match(case):
    expected, got = case
    metrics = reports.sell_window_metrics(feat.report_rows(got))
    exp_metrics = brute.sell_window_metrics(expected)
    _compare_by_event(metrics, exp_metrics)
    _compare_by_event(reports.sell_window_categories(metrics), brute.sell_window_categories(exp_metrics),
                      key="seller_category")

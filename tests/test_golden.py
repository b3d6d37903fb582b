"""A small hand-built case with known answers for the feature table and the three reports.

All rows are made up for the test; each pins one rule (noted beside it).
"""

import math

import pytest
from pyspark.sql import Row

from turnstile import schemas
from turnstile.operators import features as feat
from turnstile.operators import reports

EVENT_COLS = schemas.column_names(schemas.TICKET_EVENTS)
ORDER_COLS = schemas.column_names(schemas.TICKET_ORDERS)

EVENTS = [
    dict(id="ev1", seller_category="music", seller_name="Hall", location="{'city': 'København', 'postal': '1000'}",
         max_amount=20.0, start="2024-06-01T20:00:00Z", sell_start="2024-01-01T00:00:00Z"),
    # Capacity 0 with sales gives sell-through 1.0; no early buyers gives NULL, not 0.
    dict(id="ev2", seller_category="music", seller_name="Hall",
         location="{'street': None, 'city': 'Aarhus', 'postal': '8000'}",
         max_amount=0.0, start="2024-06-01T20:00:00Z", sell_start="2024-01-01T00:00:00Z"),
    # Unreadable location; NULL capacity; no sell start.
    dict(id="ev3", seller_category="sport", seller_name="Club", location="junk", max_amount=None,
         start="2024-06-01T20:00:00Z", sell_start=None),
    dict(id="ev4", seller_category="internal", seller_name="Test", location="{}", max_amount=10.0,
         start="2024-06-01T20:00:00Z", sell_start="2024-01-01T00:00:00Z"),
    dict(id="ev5", seller_category=None, seller_name="Other", location="{}", max_amount=10.0,
         start="2024-06-01T20:00:00Z", sell_start="2024-01-01T00:00:00Z"),
    dict(id="ev6", seller_category="sport", seller_name="Club", location="{}", max_amount=10.0,
         start="2024-06-01T20:00:00Z", sell_start="2024-01-01T00:00:00Z"),
]

ORDERS = [
    # Day 14 is early; distance 0 has no band but counts as under 10 km.
    dict(id="o01", event_id="ev1", status="COMPLETE", payment_status="RECEIVED", postal="1000", real_price=100.0,
         tickets="[{'amount': 2}]", created_at="2024-05-18T20:00:00Z"),
    # One second later is day 13; True inside the literal; '.0' postal suffix.
    dict(id="o02", event_id="ev1", status="COMPLETE", payment_status="LOCAL-RECEIVED", postal="2100.0",
         real_price=200.0, tickets="[{'amount': 1, 'active': True}, {'amount': 2}]",
         created_at="2024-05-18T20:00:01Z"),
    # None in the literal and an item without amount; day 91 opens the last band.
    dict(id="o03", event_id="ev1", status="COMPLETE", payment_status="POS-RECEIVED", postal="8000", real_price=300.0,
         tickets="[{'amount': 4, 'name': None}, {'name': 'fee'}]", created_at="2024-03-02T20:00:00Z"),
    # An hour after the start is day -1.
    dict(id="o04", event_id="ev1", status="COMPLETE", payment_status="RECEIVED", postal="DK-2100", real_price=None,
         tickets="[{'amount': 1}]", created_at="2024-06-01T21:00:00Z"),
    dict(id="o05", event_id="ev2", status="COMPLETE", payment_status="RECEIVED", postal="5000", real_price=50.0,
         tickets="[{'amount': 1}]", created_at="2024-05-25T20:00:00Z"),
    dict(id="o06", event_id="ev3", status="COMPLETE", payment_status="RECEIVED", postal="9999", real_price=None,
         tickets="junk", created_at="2024-05-02T20:00:00Z"),
    dict(id="o07", event_id="ev1", status="CANCELED", payment_status="RECEIVED", postal="1000", real_price=10.0,
         tickets="[{'amount': 1}]", created_at="2024-05-01T10:00:00Z"),
    dict(id="o08", event_id="ev1", status="COMPLETE", payment_status="AWAITING", postal="1000", real_price=10.0,
         tickets="[{'amount': 1}]", created_at="2024-05-01T10:00:00Z"),
    dict(id="o09", event_id="ev4", status="COMPLETE", payment_status="RECEIVED", postal="1000", real_price=10.0,
         tickets="[{'amount': 1}]", created_at="2024-05-01T10:00:00Z"),
    dict(id="o10", event_id="ev5", status="COMPLETE", payment_status="RECEIVED", postal="1000", real_price=10.0,
         tickets="[{'amount': 1}]", created_at="2024-05-01T10:00:00Z"),
    dict(id="o11", event_id="ev9", status="COMPLETE", payment_status="RECEIVED", postal="1000", real_price=10.0,
         tickets="[{'amount': 1}]", created_at="2024-05-01T10:00:00Z"),
    # Day -731: a feature row that the noise filter removes.
    dict(id="o12", event_id="ev1", status="COMPLETE", payment_status="RECEIVED", postal=None, real_price=10.0,
         tickets="[]", created_at="2026-06-01T20:00:01Z"),
]

CENTROIDS = [("1000", 55.6761, 12.5683), ("2100", 55.7123, 12.5753), ("5000", 55.3959, 10.3883),
             ("8000", 56.1529, 10.2039)]


@pytest.fixture(scope="module")
def golden(spark):
    events = spark.createDataFrame([Row(**{c: e.get(c) for c in EVENT_COLS}) for e in EVENTS], schemas.TICKET_EVENTS)
    orders = spark.createDataFrame([Row(**{c: o.get(c) for c in ORDER_COLS}) for o in ORDERS], schemas.TICKET_ORDERS)
    centroids = spark.createDataFrame(CENTROIDS, schemas.POSTAL_CENTROIDS)
    features = feat.buyer_features(orders, events, centroids)
    return {r["id"]: r for r in features.collect()}, features


def _eq(got, want):
    if want is None:
        return got is None
    if isinstance(want, float):
        return got is not None and math.isclose(got, want, abs_tol=1e-6)
    return got == want


FEATURES = {
    # id: ticket_count, days_before_event, days_from_sell_start, hour, weekday, buyer postal, distance, bucket
    "o01": (2, 14, 138, 20, 5, "1000", 0.0, None),
    "o02": (3, 13, 138, 20, 5, "2100", 4.041993, "<10km"),
    "o03": (4, 91, 61, 20, 5, "8000", 156.315961, "100-200km"),
    "o04": (1, -1, 152, 21, 5, None, None, None),
    "o05": (1, 7, 145, 20, 5, "5000", 84.811996, "50-100km"),
    "o06": (0, 30, None, 20, 3, "9999", None, None),
    "o12": (0, -731, 882, 20, 0, None, None, None),
}


def test_feature_rows(golden):
    rows, _ = golden
    assert set(rows) == set(FEATURES)
    cols = ["ticket_count", "days_before_event", "days_from_sell_start", "purchase_hour", "purchase_day_of_week",
            "buyer_postal_clean", "distance_km", "distance_bucket"]
    for oid, want in FEATURES.items():
        for col, value in zip(cols, want):
            assert _eq(rows[oid][col], value), (oid, col, rows[oid][col], value)
    assert rows["o06"]["event_city"] is None and rows["o01"]["event_city"] == "København"


def test_draw_profile(golden):
    _, features = golden
    got = {r["event_id"]: r for r in reports.event_draw_profile(feat.report_rows(features)).collect()}
    want = {
        "ev1": dict(event_city="København", total_orders=4, total_tickets=10, total_revenue=600.0,
                    avg_spend_per_order=200.0, median_tickets_per_order=2.5, avg_days_before_event=29.25,
                    n_unique_buyer_postals=3, n_orders_with_distance=3, p80_distance_km=95.406375,
                    sell_through_rate=0.5, pct_under_10km=0.666667, pct_over_100km=0.333333,
                    pct_early_buyers=0.5, pct_late_buyers=0.5),
        "ev2": dict(event_city="Aarhus", total_orders=1, total_tickets=1, total_revenue=50.0, avg_spend_per_order=50.0,
                    median_tickets_per_order=1.0, avg_days_before_event=7.0, n_unique_buyer_postals=1,
                    n_orders_with_distance=1, p80_distance_km=84.811996, sell_through_rate=1.0, pct_under_10km=0.0,
                    pct_over_100km=0.0, pct_early_buyers=None, pct_late_buyers=1.0),
        "ev3": dict(event_city=None, total_orders=1, total_tickets=0, total_revenue=0.0, avg_spend_per_order=None,
                    median_tickets_per_order=0.0, avg_days_before_event=30.0, n_unique_buyer_postals=1,
                    n_orders_with_distance=0, p80_distance_km=None, sell_through_rate=None, pct_under_10km=None,
                    pct_over_100km=None, pct_early_buyers=1.0, pct_late_buyers=None),
    }
    assert set(got) == set(want)
    for eid, cols in want.items():
        for col, value in cols.items():
            assert _eq(got[eid][col], value), (eid, col, got[eid][col], value)


def test_sell_window_and_categories(golden):
    _, features = golden
    metrics = reports.sell_window_metrics(feat.report_rows(features))
    got = {r["event_id"]: r for r in metrics.collect()}
    want = {
        "ev1": dict(sales_window_days=152, p25_days_before_event=9.5, median_days_before_event=13.5,
                    p75_days_before_event=33.25, pct_sold_0_7_days=0.0, pct_sold_8_14_days=0.5,
                    pct_sold_15_30_days=0.0, pct_sold_over_90_days=0.4),
        "ev2": dict(sales_window_days=145, p25_days_before_event=7.0, median_days_before_event=7.0,
                    p75_days_before_event=7.0, pct_sold_0_7_days=1.0, pct_sold_8_14_days=0.0,
                    pct_sold_15_30_days=0.0, pct_sold_over_90_days=0.0),
        "ev3": dict(sales_window_days=None, p25_days_before_event=30.0, median_days_before_event=30.0,
                    p75_days_before_event=30.0, pct_sold_0_7_days=0.0, pct_sold_8_14_days=0.0,
                    pct_sold_15_30_days=0.0, pct_sold_over_90_days=0.0),
    }
    for eid, cols in want.items():
        for col, value in cols.items():
            assert _eq(got[eid][col], value), (eid, col, got[eid][col], value)
    cats = {r["seller_category"]: r for r in reports.sell_window_categories(metrics).collect()}
    assert cats["music"]["n_events"] == 2 and _eq(cats["music"]["avg_sell_through_rate"], 0.75)
    assert _eq(cats["music"]["avg_sales_window"], 148.5) and _eq(cats["music"]["median_days_before_event"], 10.25)
    assert _eq(cats["music"]["pct_sold_over_90_days"], 0.2)
    assert cats["sport"]["avg_sell_through_rate"] is None and cats["sport"]["avg_sales_window"] is None


def test_half_even_rounding(spark):
    from pyspark.sql import functions as F

    from turnstile.functions.stats import round_half_even
    df = spark.createDataFrame([(0.0625,), (0.5015,), (0.0635,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 3)).collect()]
    assert got == [0.062, 0.501, 0.064]

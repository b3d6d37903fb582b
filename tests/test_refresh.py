"""Refreshing features and reports from extracts and fetched pages."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from turnstile.plans import jobs, publish
from turnstile.sources.tables import read_table

from . import brute


def _counts(rows):
    def plain(v):
        return f"{v:.6f}" if isinstance(v, float) else str(v)[:19] if hasattr(v, "year") else v
    return Counter(tuple(plain(v) for v in row) for row in rows)


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def pages(spark, odd):
    return read_table(spark, odd, "order_pages"), read_table(spark, odd, "event_pages")


def test_pages_replace_extract_rows(spark, odd, pages, out_dir):
    # The extracts hold no id of the pages, so one order and one event are renamed to a paged one.
    orders, events = jobs.orders_upsert_from_pages(spark, odd), jobs.events_upsert_from_pages(spark, odd)
    new_orders, new_events = [r.asDict(True) for r in orders.collect()], [r.asDict(True) for r in events.collect()]
    data = os.path.join(out_dir, "data")
    for name in ("ticket_orders", "ticket_events", "postal_centroids", "seller_registry"):
        table = read_table(spark, odd, name)
        if name in ("ticket_orders", "ticket_events"):
            paged = (new_orders if name == "ticket_orders" else new_events)[0]["id"]
            table = table.withColumn("id", F.when(F.col("id") == table.agg(F.min("id")).first()[0], paged).otherwise(F.col("id")))
        table.write.parquet(f"{data}/{name}.parquet")
    raw = {t: pq.read_table(f"{data}/{t}.parquet").to_pylist() for t in ("ticket_orders", "ticket_events", "postal_centroids")}

    def iso(t):
        return t and f"{t.isoformat()}Z"

    def merged(old, new, cells):
        taken = {r["id"] for r in new}
        return [r for r in old if r["id"] not in taken] + [r | cells(r) for r in new]

    all_orders = merged(raw["ticket_orders"], new_orders, lambda r: {
        "tickets": str([{"amount": r["ticket_count"]}]), "created_at": iso(r["created_at"])})
    all_events = merged(raw["ticket_events"], new_events, lambda r: {
        "location": str(r["location"]), "start": iso(r["start"]), "sell_start": iso(r["sell_start"])})
    expected = brute.buyer_features(all_orders, all_events, raw["postal_centroids"])
    root = os.path.join(out_dir, "reports")
    got = publish.refresh_reports(spark, data, *pages, root)
    assert _counts(got.collect()) == _counts([r[c] for c in got.columns] for r in expected)
    assert len(expected) > len(brute.buyer_features(raw["ticket_orders"], raw["ticket_events"], raw["postal_centroids"]))
    categories = publish.VersionedTable(spark, f"{root}/sell_window_categories").current()
    profile = publish.VersionedTable(spark, f"{root}/event_draw_profile").current()
    assert {r.seller_category for r in categories.collect()} == {r.seller_category for r in profile.collect()}
    assert profile.count() == len(brute.event_draw_profile(expected))


def test_pages_in_pieces_and_none(spark, odd, pages, out_dir):
    order_pages, event_pages = pages
    none = publish.refresh_reports(spark, odd, order_pages.limit(0), event_pages.limit(0), os.path.join(out_dir, "pieces"))
    assert _counts(none.collect()) == _counts(jobs.buyer_features(spark, odd).collect())
    for odd_id in (1, 0, 1):
        part = F.col("page_id") % 2 == odd_id
        pieces = publish.refresh_reports(spark, odd, order_pages.where(part), event_pages.where(part), os.path.join(out_dir, "pieces"))
    assert _counts(pieces.collect()) == _counts(jobs.report_refresh(spark, odd).collect())

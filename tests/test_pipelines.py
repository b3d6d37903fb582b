"""Stored results, merges, streams and incremental ingestion against their batch definitions."""

import os

import pytest
from pyspark.sql import functions as F

from turnstile.operators import features as feat
from turnstile.operators import ingest, reports
from turnstile.plans import incremental, publish
from turnstile.sources.tables import read_table
from turnstile.sources.versioned import MergedTable
from turnstile.streaming import features as feature_stream
from turnstile.streaming import pages as page_stream
from turnstile.streaming import sales
from turnstile.streaming.sources import stream_table


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(str(v) for v in r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _landing(spark, src_df, out_dir, pieces):
    """Write ``src_df`` as several files in a landing folder, in an order unrelated to the data."""
    landing = os.path.join(out_dir, "landing")
    shuffled = src_df.withColumn("_piece", F.abs(F.xxhash64(*src_df.columns)) % pieces)
    for piece in range(pieces):
        (shuffled.where(F.col("_piece") == piece).drop("_piece").coalesce(1)
         .write.mode("append").parquet(landing))
    return landing


def test_feature_table_is_written_once(spark, data_root, out_dir):
    path = os.path.join(out_dir, "features")
    first = publish.build_buyer_features(spark, os.path.join(data_root, "sf0.001"), path).count()
    again = publish.build_buyer_features(spark, os.path.join(data_root, "odd"), path).count()
    assert first == again


def test_reports_from_stored_features_match_direct(spark, odd, out_dir):
    path = os.path.join(out_dir, "features")
    stored = publish.build_buyer_features(spark, odd, path)
    metrics, categories = publish.publish_sell_window(spark, path, os.path.join(out_dir, "m"), os.path.join(out_dir, "c"))
    direct = reports.sell_window_metrics(feat.report_rows(stored))
    assert _rows(metrics) == _rows(direct)
    assert categories.count() == direct.select("seller_category").distinct().count()
    served = publish.publish_draw_profile(spark, path, os.path.join(out_dir, "p"))
    assert served["count"] == served["data"].count() == direct.count()


def test_quarantine_splits_every_row(spark, odd, out_dir):
    clean, bad = publish.validate_orders(spark, odd, os.path.join(out_dir, "clean"), os.path.join(out_dir, "bad"))
    assert clean + bad == read_table(spark, odd, "ticket_orders").count()
    assert bad > 0


def test_merge_in_batches_equals_one_upsert(spark, odd, out_dir):
    pages = read_table(spark, odd, "order_pages")
    expected = ingest.orders_upsert_from_pages(ingest.ingest_order_pages(pages))
    root = os.path.join(out_dir, "orders")
    later = pages.where(F.col("page_id") % 2 == 0)
    earlier = pages.where(F.col("page_id") % 2 == 1)
    publish.merge_order_pages(spark, later, root)
    publish.merge_order_pages(spark, earlier, root)
    merged = publish.merge_order_pages(spark, pages, root)
    assert _rows(merged) == _rows(expected)


def test_order_pages_stream_survives_restart(spark, odd, out_dir):
    pages = read_table(spark, odd, "order_pages")
    landing = _landing(spark, pages, out_dir, 4)
    table, ckpt = os.path.join(out_dir, "table"), os.path.join(out_dir, "ckpt")

    def run():
        src = spark.readStream.schema(pages.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        page_stream.start_order_pages_ingest(src, table, ckpt).awaitTermination()

    run()
    run()
    expected = ingest.orders_upsert_from_pages(ingest.ingest_order_pages(pages))
    assert _rows(page_stream.current_orders(spark, table)) == _rows(expected)
    assert page_stream.compact(spark, table) == 4
    assert page_stream.compact(spark, table) == 0
    assert _rows(page_stream.current_orders(spark, table)) == _rows(expected)
    taken = spark.read.parquet(os.path.join(table, page_stream.CHANGES)).select("page_id").distinct().count()
    assert taken == ingest.good_pages(pages, "docs").count()


def test_event_pages_stream_matches_upsert(spark, odd, out_dir):
    table, ckpt = os.path.join(out_dir, "table"), os.path.join(out_dir, "ckpt")
    registry = read_table(spark, odd, "seller_registry")
    page_stream.start_event_pages_ingest(stream_table(spark, odd, "event_pages"), registry, table, ckpt).awaitTermination()
    expected = ingest.events_upsert_from_pages(ingest.ingest_event_pages(read_table(spark, odd, "event_pages"), registry))
    assert _rows(page_stream.current_events(spark, table)) == _rows(expected)


def test_buyer_features_stream_matches_batch(spark, odd, out_dir):
    orders = read_table(spark, odd, "ticket_orders")
    landing = _landing(spark, orders, out_dir, 3)
    events, centroids = read_table(spark, odd, "ticket_events"), read_table(spark, odd, "postal_centroids")
    src = spark.readStream.schema(orders.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    out = os.path.join(out_dir, "features")
    feature_stream.start_buyer_features(src, events, centroids, out, os.path.join(out_dir, "ckpt")).awaitTermination()
    expected = feat.buyer_features(orders, events, centroids)
    assert _rows(spark.read.parquet(out), feat.FEATURE_COLUMNS) == _rows(expected)


def test_running_totals_follow_latest_state(spark, odd, out_dir):
    pages = read_table(spark, odd, "order_pages")
    landing = _landing(spark, pages, out_dir, 3)
    src = spark.readStream.schema(pages.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    out = os.path.join(out_dir, "totals")
    sales.start_running_sales_totals(src, out, os.path.join(out_dir, "ckpt")).awaitTermination()
    got = {r["event_id"]: r for r in sales.running_sales_totals(spark, out).collect()}
    latest = ingest.orders_upsert_from_pages(ingest.ingest_order_pages(pages)).where(F.col("event_id").isNotNull())
    paid = (F.col("status") == "COMPLETE") & F.col("payment_status").isin("RECEIVED", "LOCAL-RECEIVED", "POS-RECEIVED")
    price = F.when(~F.isnan("real_price"), F.col("real_price"))
    expected = latest.groupBy("event_id").agg(
        F.count(F.when(paid, 1)).alias("paid_orders"),
        F.coalesce(F.sum(F.when(paid, F.col("ticket_count"))), F.lit(0)).alias("tickets"),
        F.coalesce(F.sum(F.when(paid, price)), F.lit(0.0)).alias("revenue")).collect()
    assert set(got) == {r["event_id"] for r in expected}
    for r in expected:
        g = got[r["event_id"]]
        assert (g["paid_orders"], g["tickets"]) == (r["paid_orders"], r["tickets"])
        assert g["revenue"] == pytest.approx(r["revenue"], rel=1e-9, abs=1e-6)


def test_hourly_stream_matches_batch(spark, odd, out_dir):
    orders = read_table(spark, odd, "ticket_orders")
    landing = _landing(spark, orders, out_dir, 3)
    src = spark.readStream.schema(orders.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    out = os.path.join(out_dir, "hourly")
    sales.start_hourly_ticket_sales(src, out, os.path.join(out_dir, "ckpt")).awaitTermination()
    rows = sales.paid_order_rows(orders)
    expected = rows.groupBy("event_id", F.date_trunc("hour", "created_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("ticket_count").cast("bigint").alias("tickets"))
    assert _rows(sales.hourly_ticket_sales(spark, out)) == _rows(expected)


def test_incremental_ingest_takes_each_page_once(spark, odd, out_dir):
    pages = read_table(spark, odd, "order_pages")
    target = os.path.join(out_dir, "inc")
    first = incremental.ingest_new_pages(spark, pages.where(F.col("page_id") < 20), target)
    rest = incremental.ingest_new_pages(spark, pages, target)
    none = incremental.ingest_new_pages(spark, pages, target)
    assert none == 0
    assert first + rest == pages.select("page_id").distinct().count()
    expected = ingest.ingest_order_pages(pages)
    assert _rows(incremental.ingested_orders(spark, target), expected.columns) == _rows(expected)


def test_daily_stream_emits_closed_days_and_drops_late_rows(spark, out_dir):
    from turnstile import schemas
    cols = schemas.column_names(schemas.TICKET_ORDERS)

    def order(oid, created):
        # Made-up paid order of one event.
        values = dict(id=oid, event_id="e1", status="COMPLETE", payment_status="RECEIVED",
                      tickets="[{'amount': 1}]", created_at=created)
        return tuple(values.get(c) for c in cols)

    landing = os.path.join(out_dir, "landing")
    batches = [
        [order("o1", "2024-01-01T10:00:00Z"), order("o2", "2024-01-02T10:00:00Z"), order("o3", "2024-01-05T10:00:00Z")],
        # After this batch the watermark passes the end of 01-02, so 01-01 and 01-02 are written.
        [order("o5", "2024-01-04T12:00:00Z"), order("o6", "2024-01-08T10:00:00Z")],
        # o4 belongs to a day already written and is beyond the lateness limit: dropped.
        [order("o4", "2024-01-01T12:00:00Z")],
    ]
    for rows in batches:
        spark.createDataFrame(rows, schemas.TICKET_ORDERS).coalesce(1).write.mode("append").parquet(landing)
    src = spark.readStream.schema(schemas.TICKET_ORDERS).option("maxFilesPerTrigger", 1).parquet(landing)
    out = os.path.join(out_dir, "daily")
    sales.start_daily_sales(src, out, os.path.join(out_dir, "ckpt"), lateness="2 days").awaitTermination()
    got = sorted((r["day_start"].strftime("%m-%d"), r["orders"]) for r in spark.read.parquet(out).collect())
    assert got == [("01-01", 1), ("01-02", 1), ("01-04", 1), ("01-05", 1)]


def test_incremental_run_stopped_midway_is_redone_without_duplicates(spark, odd, out_dir):
    pages = read_table(spark, odd, "order_pages")
    target = os.path.join(out_dir, "inc")
    # A run that stopped after writing its records but before recording its pages.
    ingest.ingest_order_pages(pages).write.parquet(os.path.join(target, incremental.RECORDS, "run=stopped"))
    assert incremental.ingested_orders(spark, target).count() == 0
    incremental.ingest_new_pages(spark, pages, target)
    expected = ingest.ingest_order_pages(pages)
    assert _rows(incremental.ingested_orders(spark, target), expected.columns) == _rows(expected)


def test_interrupted_merge_is_ignored_and_redone(spark, odd, out_dir):
    pages = read_table(spark, odd, "order_pages")
    root = os.path.join(out_dir, "orders")
    publish.merge_order_pages(spark, pages.where(F.col("page_id") % 2 == 0), root)
    # A merge that stopped while writing its snapshot: files but no commit marker.
    (ingest.ingest_order_pages(pages).limit(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .parquet(os.path.join(root, "v=2")))
    table = MergedTable(spark, root)
    assert 0 < table.current().count() == publish.merge_order_pages(spark, pages.limit(0), root).count()
    merged = publish.merge_order_pages(spark, pages, root)
    assert _rows(merged) == _rows(ingest.orders_upsert_from_pages(ingest.ingest_order_pages(pages)))


def test_small_merge_leaves_other_buckets_alone(spark, odd, out_dir):
    records = ingest.ingest_order_pages(read_table(spark, odd, "order_pages"))
    table = MergedTable(spark, os.path.join(out_dir, "orders"), buckets=8)
    before = table.merge(records, ingest.latest_by_id)
    first = set(before.inputFiles())
    one = before.limit(1).withColumn("fetched_at", F.lit("2100-01-01").cast("timestamp")).withColumn("status", F.lit("NEW"))
    after = table.merge(one, ingest.latest_by_id)
    assert len({os.path.dirname(f) for f in set(after.inputFiles()) - first}) == 1
    assert len({os.path.dirname(f) for f in first - set(after.inputFiles())}) == len(table.superseded()) == 1
    assert after.count() == before.count() == after.select("id").distinct().count()
    assert [r["id"] for r in after.where("status = 'NEW'").collect()] == [r["id"] for r in one.collect()]


def test_changes_after_a_compaction_count(spark, odd, out_dir):
    pages = read_table(spark, odd, "order_pages")
    table, landing = os.path.join(out_dir, "table"), os.path.join(out_dir, "landing")
    for odd_id in (1, 0):
        pages.where(F.col("page_id") % 2 == odd_id).coalesce(1).write.mode("append").parquet(landing)
        src = spark.readStream.schema(pages.schema).parquet(landing)
        page_stream.start_order_pages_ingest(src, table, os.path.join(out_dir, "ckpt")).awaitTermination()
        if odd_id:
            page_stream.compact(spark, table)
    expected = ingest.orders_upsert_from_pages(ingest.ingest_order_pages(pages))
    assert _rows(page_stream.current_orders(spark, table)) == _rows(expected)


def test_buyer_features_stream_resumes_after_a_stop(spark, odd, out_dir):
    orders = read_table(spark, odd, "ticket_orders")
    events, centroids = read_table(spark, odd, "ticket_events"), read_table(spark, odd, "postal_centroids")
    landing = os.path.join(out_dir, "landing")
    pieces = orders.withColumn("_piece", F.abs(F.xxhash64("id")) % 3)
    out, ckpt = os.path.join(out_dir, "features"), os.path.join(out_dir, "ckpt")

    def land(piece):
        pieces.where(F.col("_piece") == piece).drop("_piece").coalesce(1).write.mode("append").parquet(landing)

    def run():
        src = spark.readStream.schema(orders.schema).parquet(landing)
        feature_stream.start_buyer_features(src, events, centroids, out, ckpt).awaitTermination()

    land(0)
    land(1)
    run()
    land(2)
    run()
    expected = feat.buyer_features(orders, events, centroids)
    assert _rows(spark.read.parquet(out), feat.FEATURE_COLUMNS) == _rows(expected)


def test_running_totals_resume_with_state_after_a_stop(spark, odd, out_dir):
    pages = read_table(spark, odd, "order_pages")
    landing = os.path.join(out_dir, "landing")
    out, ckpt = os.path.join(out_dir, "totals"), os.path.join(out_dir, "ckpt")
    # Later fetches land after the restart, so refetched orders change state across runs.
    early = pages.where(F.col("fetched_at") < pages.agg(F.expr("percentile_approx(fetched_at, 0.5)")).first()[0])
    late = pages.join(early.select("page_id"), "page_id", "left_anti")

    def run():
        src = spark.readStream.schema(pages.schema).parquet(landing)
        sales.start_running_sales_totals(src, out, ckpt).awaitTermination()

    early.coalesce(1).write.mode("append").parquet(landing)
    run()
    late.coalesce(1).write.mode("append").parquet(landing)
    run()
    got = {r["event_id"]: (r["paid_orders"], r["tickets"]) for r in sales.running_sales_totals(spark, out).collect()}
    latest = ingest.orders_upsert_from_pages(ingest.ingest_order_pages(pages)).where(F.col("event_id").isNotNull())
    paid = (F.col("status") == "COMPLETE") & F.col("payment_status").isin("RECEIVED", "LOCAL-RECEIVED", "POS-RECEIVED")
    expected = {r["event_id"]: (r["p"], r["t"]) for r in latest.groupBy("event_id").agg(
        F.count(F.when(paid, 1)).alias("p"),
        F.coalesce(F.sum(F.when(paid, F.col("ticket_count"))), F.lit(0)).alias("t")).collect()}
    assert got == expected

"""Jobs that store results: the feature table, the reports, clean and quarantined rows, merged tables.

Heavy intermediate results are written once and read back, so every later
report scans stored Parquet instead of recomputing the features; that also cuts
lineage, so a lost executor only recomputes from the stored table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geo
from ..operators import features as feat
from ..operators import filters, ingest, reports, validation
from ..sources import sinks
from ..sources.tables import read_table
from ..sources.versioned import BUCKETS, MergedTable, VersionedTable


def build_buyer_features(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the feature table unless one already exists at ``out_path``; return the stored table.

    The stored table keeps each row's position in the extracts (``_feature_order``)
    so reports read from it pick the same "first" event attributes.
    """
    rows = feat.feature_rows(read_table(spark, data_dir, "ticket_orders", with_order=True),
                             read_table(spark, data_dir, "ticket_events", with_order=True),
                             read_table(spark, data_dir, "postal_centroids"))
    sinks.write_if_absent(rows, out_path)
    return spark.read.parquet(out_path)


def publish_draw_profile(spark: SparkSession, features_path: str, out_path: str) -> dict:
    """Write the event draw profile unless it exists, and serve it as JSON records with a row count."""
    profile = reports.event_draw_profile(feat.report_rows(spark.read.parquet(features_path)))
    sinks.write_if_absent(profile, out_path)
    stored = spark.read.parquet(out_path)
    return {"count": stored.count(), "data": sinks.json_records(stored)}


def publish_sell_window(spark: SparkSession, features_path: str, metrics_path: str,
                        categories_path: str) -> tuple[DataFrame, DataFrame]:
    """Overwrite the per-event metrics and the category profile together.

    The metrics are written first and the categories computed from the stored
    metrics, so the two reports always describe the same run.
    """
    metrics = reports.sell_window_metrics(feat.report_rows(spark.read.parquet(features_path)))
    sinks.overwrite(metrics, metrics_path)
    stored_metrics = spark.read.parquet(metrics_path)
    sinks.overwrite(reports.sell_window_categories(stored_metrics), categories_path)
    return stored_metrics, spark.read.parquet(categories_path)


def export_reports_json(spark: SparkSession, reports_by_name: dict[str, DataFrame], out_dir: str) -> dict[str, int]:
    """Write each report as JSON lines under ``out_dir/<name>`` and return each one's record count."""
    return {name: sinks.write_json_records(df, os.path.join(out_dir, name)) for name, df in reports_by_name.items()}


def quarantine(checked: DataFrame, clean_path: str, quarantine_path: str) -> tuple[int, int]:
    """Write rows without problems to ``clean_path`` and the others, with their problems, to ``quarantine_path``."""
    sinks.overwrite(validation.passing(checked), clean_path)
    sinks.overwrite(checked.where(F.size("problems") > 0), quarantine_path)
    spark = checked.sparkSession
    return spark.read.parquet(clean_path).count(), spark.read.parquet(quarantine_path).count()


def validate_events(spark: SparkSession, data_dir: str, clean_path: str, quarantine_path: str) -> tuple[int, int]:
    """Split the events extract into usable rows and quarantined rows with their failed checks."""
    events = read_table(spark, data_dir, "ticket_events")
    return quarantine(validation.with_problems(events, validation.event_checks()), clean_path, quarantine_path)


def validate_orders(spark: SparkSession, data_dir: str, clean_path: str, quarantine_path: str) -> tuple[int, int]:
    """Split the orders extract into usable rows and quarantined rows with their failed checks."""
    orders = read_table(spark, data_dir, "ticket_orders")
    return quarantine(validation.with_problems(orders, validation.order_checks()), clean_path, quarantine_path)


def ingest_pages_to_extract(spark: SparkSession, data_dir: str, events_path: str, orders_path: str) -> DataFrame:
    """Overwrite the events and orders extract tables from the fetched pages; return the skipped pages."""
    event_pages = read_table(spark, data_dir, "event_pages")
    order_pages = read_table(spark, data_dir, "order_pages")
    sinks.overwrite(ingest.ingest_event_pages(event_pages, read_table(spark, data_dir, "seller_registry")),
                    events_path)
    sinks.overwrite(ingest.ingest_order_pages(order_pages), orders_path)
    skipped = (ingest.skipped_pages(event_pages, "rows").withColumn("api", F.lit("events"))
               .unionByName(ingest.skipped_pages(order_pages, "docs").withColumn("api", F.lit("orders"))))
    return skipped


def merge_order_pages(spark: SparkSession, order_pages: DataFrame, root: str, buckets: int = BUCKETS) -> DataFrame:
    """Merge fetched order pages into the stored orders table at ``root``; return the table.

    Stored rows keep the page id they came from, so the latest fetch wins (ties go
    to the larger page id) however the pages were batched or ordered, and merging
    pages again changes nothing.
    """
    table = MergedTable(spark, root, buckets).merge(ingest.ingest_order_pages(order_pages), ingest.latest_by_id)
    return table.select(*ingest.upsert_columns("orders"))


def merge_event_pages(spark: SparkSession, event_pages: DataFrame, registry: DataFrame, root: str,
                      buckets: int = BUCKETS) -> DataFrame:
    """Merge fetched event pages into the stored events table at ``root``; return the table."""
    table = MergedTable(spark, root, buckets).merge(ingest.ingest_event_pages(event_pages, registry), ingest.latest_by_id)
    return table.select(*ingest.upsert_columns("events"))


def refresh_reports(spark: SparkSession, data_dir: str, order_pages: DataFrame, event_pages: DataFrame, root: str) -> DataFrame:
    """Merge fetched pages under ``root``, and replace the feature table and all reports there; return the features.

    A record from the pages replaces the extract rows of its id. Every table is
    replaced only once its successor is complete, the reports after the features
    that they are built from, so after a stop the same call finishes the work.
    """
    orders = merge_order_pages(spark, order_pages, os.path.join(root, "orders"))
    events = merge_event_pages(spark, event_pages, read_table(spark, data_dir, "seller_registry"), os.path.join(root, "events"))
    old_orders = read_table(spark, data_dir, "ticket_orders", with_order=True).join(orders.select("id"), "id", "left_anti")
    old_events = read_table(spark, data_dir, "ticket_events", with_order=True).join(events.select("id"), "id", "left_anti")
    lookup = geo.centroid_lookup(read_table(spark, data_dir, "postal_centroids"))
    paid = feat.decode_orders(filters.paid_orders(old_orders)).unionByName(feat.shape_ingested_orders(filters.paid_orders(orders)))
    external = feat.decode_events(filters.external_events(old_events), lookup).unionByName(
        feat.shape_ingested_events(filters.external_events(events), lookup))
    features = _replace(spark, root, "buyer_features", feat.join_features(paid, external, lookup))
    rows = feat.report_rows(features)
    _replace(spark, root, "event_draw_profile", reports.event_draw_profile(rows))
    metrics = _replace(spark, root, "sell_window_metrics", reports.sell_window_metrics(rows))
    _replace(spark, root, "sell_window_categories", reports.sell_window_categories(metrics))
    return features.select(*feat.FEATURE_COLUMNS)


def _replace(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    table = VersionedTable(spark, os.path.join(root, name))
    table.commit(df)
    return table.current()

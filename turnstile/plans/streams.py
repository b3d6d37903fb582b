"""Runnable streaming and incremental queries over a data folder.

Each runs its job to completion over everything currently in the folder
(``availableNow``), keeping output and progress in fresh folders under the
session's checkpoint directory, and returns the resulting table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from ..streaming import bursts
from ..streaming import features as feature_stream
from ..streaming import matches
from ..streaming import pages as page_stream
from ..streaming import sales
from ..streaming.sources import stream_table
from ..workspace import scratch_path
from . import incremental


def _dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = scratch_path(spark, purpose)
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def order_pages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order pages into a current-state orders table and return it."""
    table, ckpt = _dirs(spark, "order-pages-stream")
    page_stream.start_order_pages_ingest(stream_table(spark, data_dir, "order_pages"), table, ckpt).awaitTermination()
    return page_stream.current_orders(spark, table)


def event_pages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream event pages into a current-state events table and return it."""
    table, ckpt = _dirs(spark, "event-pages-stream")
    page_stream.start_event_pages_ingest(stream_table(spark, data_dir, "event_pages"),
                                         read_table(spark, data_dir, "seller_registry"), table, ckpt).awaitTermination()
    return page_stream.current_events(spark, table)


def buyer_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order rows through the feature pipeline and return the appended feature table."""
    table, ckpt = _dirs(spark, "buyer-features-stream")
    feature_stream.start_buyer_features(stream_table(spark, data_dir, "ticket_orders"),
                                        read_table(spark, data_dir, "ticket_events"),
                                        read_table(spark, data_dir, "postal_centroids"), table, ckpt).awaitTermination()
    return spark.read.parquet(table)


def event_sales_running_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running paid totals per event from the order page stream."""
    table, ckpt = _dirs(spark, "running-sales")
    sales.start_running_sales_totals(stream_table(spark, data_dir, "order_pages"), table, ckpt).awaitTermination()
    return sales.running_sales_totals(spark, table)


def hourly_ticket_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid orders and tickets per event and purchase hour from the order stream."""
    table, ckpt = _dirs(spark, "hourly-sales")
    sales.start_hourly_ticket_sales(stream_table(spark, data_dir, "ticket_orders"), table, ckpt).awaitTermination()
    return sales.hourly_ticket_sales(spark, table)


def daily_sales_watermarked_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed days of paid sales per event from the order stream, with a lateness limit."""
    table, ckpt = _dirs(spark, "daily-sales")
    sales.start_daily_sales(stream_table(spark, data_dir, "ticket_orders"), table, ckpt).awaitTermination()
    return spark.read.parquet(table)


def buyer_purchase_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers who placed several orders in quick succession, from the order stream."""
    table, ckpt = _dirs(spark, "purchase-bursts")
    bursts.start_purchase_days(stream_table(spark, data_dir, "ticket_orders"), table, ckpt).awaitTermination()
    return bursts.purchase_bursts(spark, table)


def order_event_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched orders matched to their events, from the streams of both kinds of pages."""
    table, ckpt = _dirs(spark, "order-event-matches")
    matches.start_arrivals(stream_table(spark, data_dir, "order_pages"), stream_table(spark, data_dir, "event_pages"),
                           table, ckpt).awaitTermination()
    return matches.order_event_matches(spark, table)


def incremental_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order pages no earlier run took; a second run over the same pages takes none."""
    target = scratch_path(spark, "incremental-pages")
    pages = read_table(spark, data_dir, "order_pages")
    incremental.ingest_new_pages(spark, pages, target)
    incremental.ingest_new_pages(spark, pages, target)
    return incremental.ingested_orders(spark, target)

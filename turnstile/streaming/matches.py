"""Matching fetched orders to their events while pages of both keep arriving.

Either side may be ahead by any time, so a join with watermarks would lose late
pages, and one without would hold both sides in memory for ever. Here a single query reads
both streams under one checkpoint and logs when each order and each event was
first fetched. These times can be merged in any order, and a page that arrives twice changes none
of them; the orders are joined to their events when the matches are read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.ingest import page_records
from ..operators.spread import join_spread
from .sources import read_batches, run_trigger

ARRIVALS_SCHEMA = "event_id STRING, id STRING, fetched_at TIMESTAMP"


def start_arrivals(order_pages: DataFrame, event_pages: DataFrame, out_dir: str, checkpoint_dir: str,
                   available_now: bool = True) -> StreamingQuery:
    """Log when the orders and events of each micro-batch were fetched; events have no order ``id``."""
    orders = page_records(order_pages, "docs").select(F.col("eventId").alias("event_id"), F.col("_id").alias("id"), "fetched_at")
    events = page_records(event_pages, "rows").select(F.col("_id").alias("event_id"), F.lit(None).cast("string").alias("id"), "fetched_at")
    arrivals = orders.where(F.col("id").isNotNull()).unionByName(events).where(F.col("event_id").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("event_id", "id").agg(F.min("fetched_at").alias("fetched_at"))
         .write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}")))

    return run_trigger(arrivals.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir), available_now).start()


def order_event_matches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every order and event id fetched together so far, and from when both were there.

    ``event_fetched_at`` and ``ready_at`` are NULL while the order waits for its event.
    """
    arrivals = read_batches(spark, out_dir, ARRIVALS_SCHEMA)
    orders = arrivals.where(F.col("id").isNotNull()).groupBy("id", "event_id").agg(F.min("fetched_at").alias("order_fetched_at"))
    events = arrivals.where(F.col("id").isNull()).groupBy("event_id").agg(F.min("fetched_at").alias("event_fetched_at"))
    ready = F.when(F.col("event_fetched_at").isNotNull(), F.greatest("order_fetched_at", "event_fetched_at"))
    return join_spread(orders, events, "event_id", "id", how="left").select(
        "id", "event_id", "order_fetched_at", "event_fetched_at", ready.alias("ready_at"))

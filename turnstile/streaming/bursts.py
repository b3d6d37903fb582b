"""Buyers who place several orders in quick succession, from a stream of order rows.

Rows may arrive in any order and however late, so no burst is ever final. The
stream therefore keeps no bursts, only the rows it has seen (by a digest), and
logs what each micro-batch adds per buyer, UTC day and event. Such
sums can be merged in any order. Orders of one day always belong together, as less
than a day lies between them; bursts are found by looking at the gaps between
a buyer's days, so even a buyer with very many orders has few rows to sort.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import instants, literals
from ..operators import filters
from .sources import read_batches, run_trigger

DAY_SECONDS = 24 * 60 * 60
DAYS_SCHEMA = "email STRING, day BIGINT, event_id STRING, first TIMESTAMP, last TIMESTAMP, orders BIGINT, tickets BIGINT"


def start_purchase_days(orders: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Log the paid orders of every buyer, day and event that each micro-batch of order rows adds.

    Rows identical in all columns count once, whenever they arrive. The state store holds a
    digest of 32 bytes for each paid row; use the RocksDB state store where these outgrow memory.
    """
    # NULL fields are left out of the JSON text, so they differ from empty ones.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*orders.columns)), 256))
    rows = filters.paid_orders(orders).select(
        digest.alias("digest"), "email", "event_id", instants.parse_instant(F.col("created_at")).alias("created_at"),
        literals.ticket_count(F.col("tickets")).alias("tickets"))
    seen_once = rows.where(F.col("email").isNotNull() & F.col("created_at").isNotNull()).dropDuplicates(["digest"])

    def write(batch: DataFrame, batch_id: int) -> None:
        day = F.floor(F.unix_seconds("created_at") / DAY_SECONDS).alias("day")
        (batch.groupBy("email", day, "event_id")
         .agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count("*").alias("orders"),
              F.sum("tickets").cast("bigint").alias("tickets"))
         .write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}")))

    return run_trigger(seen_once.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir), available_now).start()


def purchase_bursts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Bursts of two or more orders among everything logged so far.

    A burst is a longest run of a buyer's orders in which each comes less than 24 hours after the one before.
    """
    logged = read_batches(spark, out_dir, DAYS_SCHEMA)
    days = logged.groupBy("email", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_day = Window.partitionBy("email").orderBy("day")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_day))
    opens = F.when(gap.isNull() | (gap >= DAY_SECONDS * 1_000_000), F.col("first"))
    burst_days = days.withColumn("opens", opens).select(
        "email", "day", F.last("opens", ignorenulls=True).over(by_day).alias("burst_start"))
    bursts = logged.join(burst_days, ["email", "day"]).groupBy("email", "burst_start").agg(
        F.max("last").alias("burst_end"), F.sum("orders").alias("orders"), F.count_distinct("event_id").alias("events"),
        F.sum("tickets").alias("tickets"))
    return bursts.where(F.col("orders") > 1)

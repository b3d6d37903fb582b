"""Continuous sales totals from order streams.

* Hourly totals use Spark's stateful aggregation in update mode: the state
  store keeps one running (orders, tickets) pair per event and hour, so rows
  count however late they arrive, and every micro-batch writes the groups it
  changed to a change log keyed by the micro-batch id.
* Daily totals use an event-time watermark: a day is written once the
  watermark (latest purchase time seen minus the lateness limit) passes its
  end, and its state is dropped then, so state stays bounded; a row arriving
  after its day was written is dropped. Rows within the lateness limit are
  always counted.
* Running paid totals from order pages keep each order's latest fetched state
  in the state store and write the orders that a micro-batch changed. Totals are
  sums over the latest state of every order, so an order that stops being paid,
  or moves to another event, counts where it belongs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import instants, literals, stats
from ..operators import filters, ingest
from .sources import read_batches

HOURLY_SCHEMA = "event_id STRING, window_start TIMESTAMP, orders BIGINT, tickets BIGINT, batch_id BIGINT"
ORDER_STATE_SCHEMA = "id STRING, event_id STRING, paid BOOLEAN, tickets BIGINT, revenue DOUBLE, batch_id BIGINT"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def paid_order_rows(orders: DataFrame) -> DataFrame:
    """Paid order rows with a known event and purchase instant: event, instant, ticket count."""
    return (filters.paid_orders(orders)
            .select("event_id", instants.parse_instant(F.col("created_at")).alias("created_at"),
                    literals.ticket_count(F.col("tickets")).alias("ticket_count"))
            .where(F.col("event_id").isNotNull() & F.col("created_at").isNotNull()))


def start_hourly_ticket_sales(orders: DataFrame, out_dir: str, checkpoint_dir: str,
                              available_now: bool = True) -> StreamingQuery:
    """Running paid orders and tickets per event and UTC purchase hour, late rows included."""
    hourly = (paid_order_rows(orders)
              .groupBy("event_id", instants.utc_hour_start(F.col("created_at")).alias("window_start"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("ticket_count").cast("bigint").alias("tickets")))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}")))

    writer = hourly.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


def hourly_ticket_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest running totals of every (event, hour) written so far."""
    changes = read_batches(spark, out_dir, HOURLY_SCHEMA)
    latest = F.max_by(F.struct("orders", "tickets"), "batch_id")
    return (changes.groupBy("event_id", "window_start").agg(latest.alias("_t"))
            .select("event_id", "window_start", "_t.orders", "_t.tickets"))


def start_daily_sales(orders: DataFrame, out_dir: str, checkpoint_dir: str, lateness: str = "2 days",
                      available_now: bool = True) -> StreamingQuery:
    """Paid tickets per event and UTC day, written once the day closes; rows arriving after that drop."""
    daily = (paid_order_rows(orders).withWatermark("created_at", lateness)
             .groupBy("event_id", F.window("created_at", "1 day").alias("day"))
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("ticket_count").cast("bigint").alias("tickets"))
             .select("event_id", F.col("day.start").alias("day_start"), "orders", "tickets"))
    writer = (daily.writeStream.outputMode("append").format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now).start()


def start_running_sales_totals(pages: DataFrame, out_dir: str, checkpoint_dir: str,
                               available_now: bool = True) -> StreamingQuery:
    """The latest fetched state of every order that a batch of order pages changed."""
    records = ingest.ingest_order_pages(pages).where(F.col("id").isNotNull())
    state = F.struct(
        "event_id", F.coalesce(filters.is_paid(), F.lit(False)).alias("paid"), F.col("ticket_count").alias("tickets"),
        stats.no_nan(F.col("real_price")).alias("revenue"))
    latest = records.groupBy("id").agg(F.max_by(state, F.struct("fetched_at", "page_id")).alias("state"))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select("id", "state.*", F.lit(batch_id).cast("bigint").alias("batch_id"))
         .write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}")))

    writer = latest.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


def running_sales_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Paid orders, tickets and revenue per event, over the latest state of every order.

    An event that no order is in any longer has no row.
    """
    changes = read_batches(spark, out_dir, ORDER_STATE_SCHEMA)
    latest = changes.groupBy("id").agg(F.max_by(F.struct("event_id", "paid", "tickets", "revenue"), "batch_id").alias("state"))
    paid = F.col("paid")
    return latest.select("state.*").where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.count_if(paid).alias("paid_orders"), stats.count_total(F.when(paid, F.col("tickets"))).alias("tickets"),
        stats.money_total(F.when(paid, F.col("revenue"))).alias("revenue"))

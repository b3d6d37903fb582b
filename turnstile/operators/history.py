"""Events as they were at an earlier time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ingest import INGEST_EVENT_PAGES_SQL, ORDERS_UPSERT_FROM_PAGES_SQL
from .spread import join_spread


def event_states(ingested_events: DataFrame) -> DataFrame:
    """Every state of each event, with the time from which it held and the time of the next one (NULL for the last).

    Of records with the same update time, the one fetched last counts.
    """
    known = ingested_events.where(F.col("id").isNotNull() & F.col("updated_at").isNotNull())
    states = known.groupBy(F.col("id").alias("event_id"), F.col("updated_at").alias("event_updated_at")).agg(F.max_by(
        F.struct(F.col("name").alias("event_name"), F.col("start").alias("event_start"), F.col("max_amount").cast("double").alias("max_amount")),
        F.struct("fetched_at", "page_id")).alias("state"))
    following = Window.partitionBy("event_id").orderBy("event_updated_at")
    return states.withColumn("until", F.lead("event_updated_at").over(following)).select(
        "event_id", "event_updated_at", "until", "state.*")


def order_event_at_purchase(current_orders: DataFrame, ingested_events: DataFrame) -> DataFrame:
    """Each order with the state its event had when the order was placed.

    An order placed before its event's first known state, or whose event or time is
    unknown, keeps its row without one. States are turned into intervals first, so an order meets
    one of them at most, and a popular event's orders are dealt out over several tasks.
    """
    orders = current_orders.select("id", "event_id", "created_at")
    held = (F.col("event_updated_at") <= F.col("created_at")) & (F.col("until").isNull() | (F.col("created_at") < F.col("until")))
    return join_spread(orders, event_states(ingested_events), "event_id", "id", held, "left").select(
        "id", "event_id", "created_at", "event_updated_at", "event_name", "event_start", "max_amount")


# SQL statement of the orders with their events as they were (DuckDB).
ORDER_EVENT_AT_PURCHASE_SQL = f"""
WITH placed AS ({ORDERS_UPSERT_FROM_PAGES_SQL}),
states AS (
  SELECT * FROM ({INGEST_EVENT_PAGES_SQL}) WHERE id IS NOT NULL AND updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY fetched_at DESC, page_id DESC) = 1)
SELECT placed.id, placed.event_id, placed.created_at, states.updated_at AS event_updated_at, states.name AS event_name,
       states.start AS event_start, CAST(states.max_amount AS DOUBLE) AS max_amount
FROM placed ASOF LEFT JOIN states ON placed.event_id = states.id AND placed.created_at >= states.updated_at"""

"""Sales by what an event offers: its ticket types, and the events that a group event bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import literals, stats
from . import explore, filters

SOLD_ITEMS = "array<struct<name:string,amount:double,price:double>>"


def _items(df: DataFrame, *keys: str) -> DataFrame:
    """One row per item of the ``tickets`` cells: name, amount and price, where anything missing counts 0."""
    items = df.select(*keys, F.inline(literals.parse_literal(F.col("tickets"), SOLD_ITEMS)))

    def number(name: str):
        return F.when(F.abs(F.col(name)) < float("inf"), F.col(name)).otherwise(0.0).alias(name)

    return items.select(*keys, F.col("name").alias("ticket_name"), number("amount"), number("price"))


def ticket_type_sales(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Per event and ticket name, offered or sold: tickets sold, their list value, and the number offered.

    Orders are summed by event and name before they meet the events, so a very
    popular event costs no task more than others.
    """
    external = filters.external_events(events).where(F.col("id").isNotNull()).select(F.col("id").alias("event_id"), "tickets").distinct()
    offered = _items(external.withColumn("cell", F.col("tickets")), "event_id", "cell").groupBy("event_id", "cell", "ticket_name").agg(
        F.sum("amount").alias("allotment")).select("event_id", "ticket_name", "allotment", F.lit(0.0).alias("tickets_sold"), F.lit(0.0).alias("list_value"))
    sold = _items(filters.paid_orders(orders), "event_id").groupBy("event_id", "ticket_name").agg(
        F.sum("amount").alias("tickets_sold"), stats.money_total(F.col("amount") * F.col("price")).alias("list_value"))
    sold = sold.join(external.select("event_id").distinct(), "event_id", "left_semi").withColumn("allotment", F.lit(None).cast("double"))
    both = offered.unionByName(sold).groupBy("event_id", "ticket_name").agg(
        F.sum("tickets_sold").cast("bigint").alias("tickets_sold"), F.sum("list_value").alias("list_value"),
        F.max("allotment").cast("bigint").alias("allotment"))
    return both.select("*", stats.sell_through(F.col("tickets_sold"), F.col("allotment")).alias("sell_through_rate"))


def group_event_sales(features: DataFrame, events: DataFrame) -> DataFrame:
    """Per group event: sales of it and its child events together, and buyers who come to several of them.

    Sales are summed by event and buyer first; only those sums are repeated for
    every group that an event belongs to.
    """
    groups = filters.group_events(events).where(F.col("id").isNotNull()).select(F.col("id").alias("group_id")).distinct()
    links = explore.child_event_links(events).select(F.col("parent_id").alias("group_id"), F.col("child_id").alias("event_id"))
    children = links.join(groups, "group_id", "left_semi")
    members = children.union(groups.select("group_id", F.col("group_id").alias("event_id"))).distinct()
    visits = features.groupBy("event_id", "email").agg(
        F.count("*").alias("orders"), F.sum("ticket_count").alias("tickets"), stats.money_total(F.col("real_price")).alias("revenue"))
    buyers = visits.join(members, "event_id").groupBy("group_id", "email").agg(
        F.count("*").alias("events"), F.sum("orders").alias("orders"), F.sum("tickets").alias("tickets"),
        stats.money_total(F.col("revenue")).alias("revenue"))
    sales = buyers.groupBy("group_id").agg(
        F.sum("orders").alias("orders"), F.sum("tickets").alias("tickets"), stats.money_total(F.col("revenue")).alias("revenue"),
        F.count("email").alias("buyers"), F.count_if(F.col("email").isNotNull() & (F.col("events") > 1)).alias("multi_event_buyers"))
    counts = children.groupBy("group_id").agg(F.count("*").alias("children"))
    return (groups.join(counts, "group_id", "left").join(sales, "group_id", "left").na.fill(0)
            .select(F.col("group_id").alias("event_id"), "children", "orders", "tickets", "revenue", "buyers", "multi_event_buyers"))

"""How long events take to sell out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import instants, literals, stats
from .filters import external_events, paid_orders
from .spread import join_spread

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _day(moment: Column, sell_start: Column) -> Column:
    """Whole days of 24 hours since sales opened; 0 for what came before."""
    return F.greatest(F.floor((F.unix_micros(moment) - F.unix_micros(sell_start)) / 86_400_000_000), F.lit(0)).cast("bigint")


def events_on_sale(events: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """External events with a capacity whose sales opened before they start and before ``as_of``; one row each.

    Where an event's rows differ, its smallest known values count.
    """
    held = external_events(events).groupBy(F.col("id").alias("event_id")).agg(
        F.min("seller_category").alias("seller_category"), F.min(stats.no_nan(F.col("max_amount"))).alias("max_amount"),
        F.min(instants.parse_instant(F.col("sell_start"))).alias("sell_start"), F.min(instants.parse_instant(F.col("start"))).alias("start"))
    closes = F.least("start", F.lit(as_of))
    return held.where(F.col("start").isNotNull() & (F.col("max_amount") > 0) & (F.col("sell_start") < closes)).select(
        "event_id", "seller_category", "max_amount", "sell_start", closes.alias("closes"))


def time_to_sell_out(orders: DataFrame, events: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per seller category and day of sales on which events sold out: how many did, and the share still unsold.

    The share is the Kaplan-Meier estimate: an event whose sales closed, or are still going on at ``as_of``,
    counts among those at risk up to its last day.
    """
    on_sale = events_on_sale(events, as_of)
    sold = paid_orders(orders).select("id", "event_id", literals.ticket_count(F.col("tickets")).alias("tickets"),
                                      instants.parse_instant(F.col("created_at")).alias("created_at"))
    counted = join_spread(sold, on_sale, "event_id", "id").where(F.col("created_at") < F.col("closes"))
    daily = counted.groupBy("event_id", "max_amount", _day(F.col("created_at"), F.col("sell_start")).alias("day")).agg(F.sum("tickets").alias("tickets"))
    so_far = F.sum("tickets").over(Window.partitionBy("event_id").orderBy("day"))
    sold_out = daily.withColumn("so_far", so_far).where(F.col("so_far") >= F.col("max_amount")).groupBy("event_id").agg(F.min("day").alias("sold_out_day"))

    last_day = F.coalesce("sold_out_day", _day(F.col("closes"), F.col("sell_start")))
    by_day = on_sale.join(sold_out, "event_id", "left").groupBy("seller_category", last_day.alias("day")).agg(
        F.count("*").alias("leave"), F.count("sold_out_day").alias("sold_out"))
    # One row for each day from here on, however many events there are.
    category = Window.partitionBy("seller_category")
    at_risk = by_day.withColumn("at_risk", F.sum("leave").over(category.orderBy(F.desc("day"))))
    still_unsold = F.product(1 - F.col("sold_out") / F.col("at_risk")).over(category.orderBy("day"))
    return at_risk.withColumn("share_unsold", still_unsold).where("sold_out > 0").select(
        "seller_category", "day", "at_risk", "sold_out", "share_unsold")

"""Suggesting coming events to buyers, learned from what buyers went on to buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import geo
from ..workspace import materialize
from . import features as feat
from . import filters
from .ranking import row_number_within

EVERYONE = "*"
# How much of a score rests on what buyers in general do next, rather than those of the same taste.
GENERAL_SHARE = 0.2


def _segment():
    """The seller category and postal district (first digit) of an event."""
    return F.concat_ws("/", F.coalesce("seller_category", F.lit("")), F.coalesce(F.substring("event_postal_clean", 1, 1), F.lit("")))


def _next_segments(bought: DataFrame, since) -> DataFrame:
    """How likely buyers of each taste, and buyers in general, are to buy from a segment next, weighted.

    A buyer's taste is the segment they bought from most before ``since``; what
    they bought from then on is what they did next.
    """
    earlier = _tastes(bought.where(F.col("last") < since))
    later = bought.where(F.col("last") >= since).groupBy("email", "segment").agg(F.lit(1).alias("one"))
    pairs = later.join(earlier, "email").select("email", "segment", F.explode(F.array("taste", F.lit(EVERYONE))).alias("taste"))
    buyers = pairs.groupBy("taste").agg(F.count_distinct("email").alias("buyers"))
    weight = F.when(F.col("taste") == EVERYONE, GENERAL_SHARE).otherwise(1 - GENERAL_SHARE)
    return pairs.groupBy("taste", "segment").count().join(buyers, "taste").select(
        "taste", "segment", (weight * F.col("count") / F.col("buyers")).alias("likelihood"))


def _tastes(bought: DataFrame) -> DataFrame:
    by_segment = bought.groupBy("email", "segment").agg(F.sum("orders").alias("orders"))
    return by_segment.groupBy("email").agg(F.max_by("segment", F.struct("orders", "segment")).alias("taste"))


def event_recommendations(features: DataFrame, events: DataFrame, centroids: DataFrame, as_of: str,
                          learn_days: int = 180, per_buyer: int = 5) -> DataFrame:
    """Per buyer email: up to ``per_buyer`` events that start after ``as_of``, best first.

    An event's score is how likely buyers of the same taste are to buy from its
    segment next, times its share of the orders that the segment's coming events
    have so far. What buyers in general do next counts too, with a smaller weight.
    Events that the buyer has an order for are left out, and the next best ones take
    their places. Only orders placed before ``as_of`` are used; without orders in the
    last ``learn_days`` days before it nothing can be learned, and there are no
    suggestions.
    """
    now = F.lit(as_of).cast("timestamp")
    known = features.where((F.col("created_at") < now) & F.col("email").isNotNull())
    bought = materialize(known.groupBy("email", "event_id", _segment().alias("segment")).agg(
        F.count_distinct("id").alias("orders"), F.max("created_at").alias("last")), "bought-events")

    decoded = feat.decode_events(filters.external_events(events), geo.centroid_lookup(centroids))
    coming = decoded.where((F.col("start") > now) & F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.min(_segment()).alias("segment"))
    sold = bought.groupBy("event_id").agg(F.sum("orders").alias("orders"))
    coming = materialize(coming.join(sold, "event_id", "left").withColumn("orders", F.coalesce("orders", F.lit(0)) + 1), "coming-events")
    totals = coming.groupBy("segment").agg(F.sum("orders").alias("all_orders"))

    # Whoever holds n coming events finds their suggestions among the first n + per_buyer of their taste.
    held = bought.join(coming, "event_id", "left_semi").select("email", "event_id").distinct()
    buyers = materialize(_tastes(bought).join(held.groupBy("email").count(), "email", "left").select(
        "email", "taste", (F.coalesce("count", F.lit(0)) + per_buyer).alias("depth")), "buyer-tastes")
    depths = buyers.groupBy("taste").agg(F.max("depth").alias("depth"))

    learned = _next_segments(bought, now - F.expr(f"interval {int(learn_days)} days")).withColumnRenamed("taste", "source")
    likely = depths.withColumn("source", F.explode(F.array("taste", F.lit(EVERYONE)))).join(learned, "source").groupBy(
        "taste", "depth", "segment").agg(F.sum("likelihood").alias("likelihood"))
    # A segment's events come in the same order for every taste, so no taste needs more of them than its depth.
    best = row_number_within(coming, "segment", [F.desc("orders"), F.asc("event_id")], "nth").join(totals, "segment")
    scored = likely.join(best, "segment").where(F.col("nth") <= F.col("depth")).select(
        "taste", "event_id", (F.col("likelihood") * F.col("orders") / F.col("all_orders")).alias("score"))
    ranked = row_number_within(scored, "taste", [F.desc("score"), F.asc("event_id")], "nth")

    open_offers = buyers.select("email", "taste", F.explode(F.sequence(F.lit(1), F.col("depth").cast("int"))).alias("nth")).join(
        ranked, ["taste", "nth"]).join(held, ["email", "event_id"], "left_anti")
    place = F.row_number().over(Window.partitionBy("email").orderBy("nth"))
    return open_offers.withColumn("place", place).where(F.col("place") <= per_buyer).select("email", "place", "event_id", "score")

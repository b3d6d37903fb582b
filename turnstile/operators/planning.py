"""Reports on events still to come: what competes with them, and how well they sell so far.

Both compare an event with many others. Neither makes pairs of events: what an
event is compared with is summed up first, and read off running totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import geo, instants, stats
from ..workspace import materialize
from . import features as feat
from . import filters

# Sales rates are summed as decimals, so that a rate that rises and falls back leaves nothing behind.
RATE_TYPE = "decimal(38,18)"


def nearby_postals(lookup: DataFrame, km: float) -> DataFrame:
    """Pairs of postal codes (``postal``, ``near_postal``) less than ``km`` apart, each code with itself.

    Only codes in neighbouring bands of latitude, each ``km`` high, are compared.
    The lookup holds at most 10,000 codes.
    """
    band = F.floor(F.col("lat") * geo.KM_PER_DEGREE / km)
    here = lookup.select("postal", "lat", "lon", F.explode(F.sequence(band - 1, band + 1)).alias("band"))
    there = lookup.select(F.col("postal").alias("near_postal"), F.col("lat").alias("near_lat"),
                          F.col("lon").alias("near_lon"), band.alias("band"))
    apart = geo.distance_km(F.col("lat"), F.col("lon"), F.col("near_lat"), F.col("near_lon"))
    return here.join(there, "band").where(apart < km).select("postal", "near_postal")


def _count_around(sites: DataFrame, near: DataFrame, days: int, within: list[str]) -> DataFrame:
    """Events around each place and start in ``sites``, itself included, that agree in the ``within`` columns.

    Time is cut into slots of ``days``. Around a start lie its whole slot, the part
    of the slot before from the same offset on, and the part of the slot after up
    to it; running totals over a slot's offsets give both parts.
    """
    span = days * instants.MICROS_PER_DAY
    micros = F.unix_micros("start")
    offset = F.pmod(micros, F.lit(span))
    place = ["postal", *within]
    starts = sites.groupBy(*place, "start").agg(F.count("*").alias("events")).select(
        *place, ((micros - offset) / span).cast("bigint").alias("slot"), offset.alias("offset"), "events")
    held = starts.join(near, "postal").groupBy(F.col("near_postal").alias("postal"), *within, "slot", "offset").agg(
        F.sum("events").alias("events"))
    asked = starts.withColumn("step", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))).select(
        *place, (F.col("slot") + F.col("step")).alias("slot"), "offset", F.lit(0).alias("events"), "step")
    marks = held.withColumn("step", F.lit(None).cast("int")).unionByName(asked).groupBy(*place, "slot", "offset").agg(
        F.sum("events").alias("events"), F.collect_set("step").alias("steps"))
    slot = Window.partitionBy(*place, "slot")
    up_to = F.sum("events").over(slot.orderBy("offset").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = marks.select("*", up_to.alias("up_to"), F.sum("events").over(slot).alias("total"))
    part = (F.when(F.col("step") == 0, F.col("total")).when(F.col("step") == 1, F.col("up_to"))
            .otherwise(F.col("total") - F.col("up_to") + F.col("events")))
    around = totals.withColumn("step", F.explode("steps")).groupBy(
        *place, (F.col("slot") - F.col("step")).alias("slot"), "offset").agg(F.sum(part).alias("around"))
    return around.select(*place, F.timestamp_micros(F.col("slot") * span + F.col("offset")).alias("start"), "around")


def event_clashes(events: DataFrame, centroids: DataFrame, days: int = 7, km: float = 50.0) -> DataFrame:
    """Per event: the other events at most ``days`` before or after it and less than ``km`` away.

    Events without a start or a known place take no part.
    """
    lookup = geo.centroid_lookup(centroids)
    near = F.broadcast(nearby_postals(lookup, km))
    decoded = feat.decode_events(filters.external_events(events), lookup)
    each = decoded.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.min("start").alias("start"), F.min("event_postal_clean").alias("postal"), F.min("seller_category").alias("seller_category"))
    sites = materialize(each.where(F.col("start").isNotNull()).join(F.broadcast(lookup.select("postal")), "postal"), "event-sites")
    all_events = _count_around(sites, near, days, []).withColumnRenamed("around", "all_events")
    same_category = _count_around(sites, near, days, ["seller_category"]).withColumnRenamed("around", "same_category")
    return (sites.join(all_events, ["postal", "start"]).join(same_category, ["postal", "seller_category", "start"])
            .select("event_id", (F.col("all_events") - 1).alias("nearby_events"),
                    (F.col("same_category") - 1).alias("nearby_same_category")))


def _usual_pace(past: DataFrame, asked: DataFrame) -> DataFrame:
    """Per (seller_category, lead_days) in ``asked``: how many past events have a rate, and its mean.

    An event's rate changes only on days with sales. The changes are summed by
    category and day, and their running total from the earliest sales on is the
    sum of all events' rates at that day.
    """
    by_day = Window.partitionBy("event_id").orderBy(F.desc("lead_days"))
    rate = stats.sell_through(F.sum("tickets").over(by_day), F.col("max_amount")).cast(RATE_TYPE)
    unsold = stats.sell_through(F.lit(0), F.col("max_amount")).cast(RATE_TYPE)
    rated = past.select("*", rate.alias("rate"), unsold.alias("unsold"), F.row_number().over(by_day).alias("nth"))
    before = F.when(F.col("nth") == 1, F.col("unsold")).otherwise(F.lag("rate").over(by_day))

    def change(day, new, old):
        zero = F.lit(0).cast(RATE_TYPE)
        return F.struct(day.cast("bigint").alias("lead_days"), (F.coalesce(new, zero) - F.coalesce(old, zero)).cast(RATE_TYPE).alias("rate"),
                        (new.isNotNull().cast("bigint") - old.isNotNull().cast("bigint")).alias("events"))

    long_before = change(F.lit(2**62), F.col("unsold"), F.lit(None).cast(RATE_TYPE))
    steps = rated.withColumn("before", before).select("seller_category", F.inline(F.filter(F.array(
        change(F.col("lead_days"), F.col("rate"), F.col("before")), F.when(F.col("nth") == 1, long_before)), lambda c: c.isNotNull())))
    marks = steps.unionByName(asked.select("seller_category", "lead_days", F.lit(0).cast(RATE_TYPE).alias("rate"), F.lit(0).cast("bigint").alias("events")))
    daily = marks.groupBy("seller_category", "lead_days").agg(F.sum("rate").cast(RATE_TYPE).alias("rate"), F.sum("events").alias("events"))
    category = Window.partitionBy("seller_category").orderBy(F.desc("lead_days"))
    past_events = F.sum("events").over(category)
    return daily.select("seller_category", "lead_days", past_events.alias("past_events"),
                        stats.share(F.sum("rate").over(category), past_events).alias("usual_sell_through_rate"))


def upcoming_sales_pace(features: DataFrame, as_of: str) -> DataFrame:
    """Per event that starts after ``as_of``: its sell-through, and that of its category's past events as long before.

    Only orders placed before ``as_of`` count, of past events too.
    """
    now = F.lit(as_of).cast("timestamp")
    known = filters.drop_noise(features).where(F.col("created_at") < now)
    daily = known.groupBy("event_id", F.col("days_before_event").alias("lead_days")).agg(
        F.sum("ticket_count").alias("tickets"), *[F.min(c).alias(c) for c in ("start", "seller_category", "max_amount")])
    event = Window.partitionBy("event_id")
    daily = materialize(daily.select("event_id", "lead_days", "tickets", *[
        F.min(c).over(event).alias(c) for c in ("start", "seller_category", "max_amount")]), "event-days")
    upcoming = daily.where(F.col("start") > now).groupBy("event_id", "seller_category", "start", "max_amount").agg(
        F.sum("tickets").alias("tickets_sold")).withColumn("lead_days", instants.whole_days_between(F.col("start"), now))
    pace = _usual_pace(daily.where(F.col("start") <= now), upcoming.select("seller_category", "lead_days"))
    return upcoming.join(pace, ["seller_category", "lead_days"]).select(
        "event_id", "seller_category", "lead_days", "tickets_sold",
        stats.sell_through(F.col("tickets_sold"), F.col("max_amount")).alias("sell_through_rate"),
        "past_events", "usual_sell_through_rate")

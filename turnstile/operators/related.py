"""How closely the audiences of all events are tied to that of one event: a random walk with restart.

The walk goes from an event to one of its buyers, and from a buyer to one of
their events, and now and then returns to the starting event. Divided by an event's
number of buyers, the chance to be there after some steps is an average over its buyers, and
theirs one over their events. So each round is two grouped averages over the
links, without pairs of events, and what all later rounds can still add lies between
the smallest and the largest average reached.

Every round shuffles the links, so these hold numbers in place of ids and emails, and
leave out buyers of a single event: they lead back to it, and need only be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import materialize, release

RESTART = 0.15


def related_events(features: DataFrame, event_id: str | None = None, restart: float = RESTART, tolerance: float = 1e-5) -> DataFrame:
    """Per event: the long-run share of steps at which the walk from ``event_id`` is there.

    By default the walk starts at the event with the most rows that have an email, the smallest id
    on ties. Scores are right to a relative error of ``tolerance``; events that no chain of
    buyers leads to have score 0. An unknown starting event leads nowhere.
    """
    visits = features.where(F.col("email").isNotNull() & F.col("event_id").isNotNull())
    counted = materialize(visits.groupBy("event_id", "email").agg(F.count("*").alias("rows")), "audience-counts")
    sizes = counted.groupBy("event_id").agg(F.sum("rows").alias("rows"), F.count("*").alias("buyers"))
    events = materialize(sizes.withColumn("event", F.monotonically_increasing_id()), "audience-events")
    several = counted.groupBy("email").agg(F.count("*").alias("events")).where("events > 1")
    buyers = materialize(several.select("email", F.monotonically_increasing_id().alias("buyer")), "audience-buyers")
    links = materialize(counted.join(buyers, "email").join(events, "event_id").select("event", "buyer"), "audience-links")
    release(buyers)
    release(counted)
    if event_id is None:
        most = events.orderBy(F.desc("rows"), "event_id").first()
        event_id = most["event_id"] if most else ""

    # Both steps must avoid the restart for the walk to get from one event to the next.
    again = (1 - restart) ** 2
    start = F.when(F.col("event_id") == event_id, 1 / F.col("buyers")).otherwise(0.0)
    linked = links.groupBy("event").agg(F.count("*").alias("linked"))
    alone = F.col("buyers") - F.coalesce("linked", F.lit(0))
    state = materialize(events.join(linked, "event", "left").select(
        "event", "buyers", alone.alias("alone"), start.alias("now"), start.alias("total")), "audience-walk")
    weight, reached_before = 1.0, -1
    while True:
        reached = state.where(F.col("total") > 0).agg(
            F.count("*").alias("events"), F.min("now").alias("low"), F.max("now").alias("high"), F.min("total").alias("least")).first()
        later = weight * again / (1 - again)
        # Until no more events are reached, the smallest average among all that can be is still unknown.
        if not reached["events"] or (reached["events"] == reached_before
                                     and later * (reached["high"] - reached["low"]) / 2 <= tolerance * reached["least"]):
            break
        reached_before, weight = reached["events"], weight * again
        of_buyer = F.avg("now").over(Window.partitionBy("buyer"))
        of_links = links.join(state.select("event", "now"), "event").select("event", of_buyer.alias("of_buyer"))
        of_events = of_links.groupBy("event").agg(F.sum("of_buyer").alias("of_buyers"))
        now = (F.coalesce("of_buyers", F.lit(0.0)) + F.col("alone") * F.col("now")) / F.col("buyers")
        following = materialize(state.join(of_events, "event", "left").select(
            "event", "buyers", "alone", now.alias("now"), (F.col("total") + weight * now).alias("total")), "audience-walk")
        release(state)
        state = following
    release(links)
    remaining = later * ((reached["low"] or 0.0) + (reached["high"] or 0.0)) / 2
    score = F.when(F.col("total") > 0, restart * F.col("buyers") * (F.col("total") + remaining)).otherwise(0.0)
    return events.select("event", "event_id").join(state, "event").select("event_id", score.alias("score"))

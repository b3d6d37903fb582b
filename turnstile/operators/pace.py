"""Days on which an event's sales settled at a new pace."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOUND = "days bigint, orders bigint, breaks array<bigint>, cost double"


def find_breaks(days: np.ndarray, orders: np.ndarray) -> tuple[int, int, list[int], float]:
    """The series' length and orders, its breaks, and what they cost in total.

    ``days`` are the different lead days with orders, ``orders`` their numbers. A segment of m days
    with k orders costs ``2 k ln(m / k)``, a break ``2 ln(length)``. Moving a break through days without
    orders is cheapest at one end of them, so only the days with orders and those behind them can start a segment.
    """
    place = days.max() - days
    in_order = np.argsort(place)
    place, so_far = place[in_order], np.append(0, np.cumsum(orders[in_order]))
    length = int(place[-1]) + 1
    bounds = np.unique(np.append([0, length], [place, place + 1]))
    before = so_far[np.searchsorted(place, bounds)]
    penalty = 2 * np.log(length)
    lowest, origin = np.zeros(len(bounds)), np.zeros(len(bounds), np.int64)
    lowest[0] = -penalty
    for end in range(1, len(bounds)):
        sold, lasting = before[end] - before[:end], bounds[end] - bounds[:end]
        cost = lowest[:end] + penalty + 2 * sold * np.log(lasting / np.maximum(sold, 1))
        origin[end] = cost.argmin()
        lowest[end] = cost[origin[end]]
    breaks, at = [], int(origin[-1])
    while at:
        breaks.append(int(days.max() - bounds[at]))
        at = int(origin[at])
    return length, int(so_far[-1]), breaks[::-1], float(lowest[-1])


def sales_pace_breaks(features: DataFrame) -> DataFrame:
    """Per event: the lead days on which its daily orders settled at a new level, and the cost of the best division.

    Orders after the event's start don't count. Orders are counted by day first, so a task holds
    one row for each day of an event, however many orders it had.
    """
    daily = features.where(F.col("days_before_event") >= 0).groupBy("event_id", "days_before_event").agg(F.count("*").alias("orders"))
    series = daily.groupBy("event_id").agg(F.collect_list(F.struct("days_before_event", "orders")).alias("daily"))
    series = series.select("event_id", F.col("daily.days_before_event").alias("days"), F.col("daily.orders").alias("orders"))

    @F.pandas_udf(FOUND)
    def divide(days: pd.Series, orders: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([find_breaks(d, n) for d, n in zip(days, orders, strict=True)], columns=["days", "orders", "breaks", "cost"])

    return series.select("event_id", divide("days", "orders").alias("found")).select("event_id", "found.*")

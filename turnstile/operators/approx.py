"""Sketch-based summaries for very large groups.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``), whose
buffer has a fixed size per group, so a festival-sized event costs no more
memory than a small one. Distinct buyers use HyperLogLog++; because a sketch
is never exact for tiny groups, groups whose estimate is small are recounted
exactly through a two-level distinct that is cheap for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import stats

# Sketch accuracy: rank error is at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Estimates below this are replaced by exact counts (all true counts under 100 fall well below it).
EXACT_BELOW = 400


def approx_lead_time_quantiles(rows: DataFrame) -> DataFrame:
    """Per event: approximate lead-day quartiles, each an actual lead-day value of the event."""
    q = F.percentile_approx("days_before_event", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (rows.groupBy("event_id").agg(q.alias("_q"))
            .select("event_id", *[F.col("_q")[i].cast("bigint").alias(n)
                                  for i, n in enumerate(["p25_days", "p50_days", "p75_days"])]))


def approx_distance_quantiles_by_category(rows: DataFrame) -> DataFrame:
    """Per category: exact count and approximate median, 80th and 95th percentile of distance."""
    with_km = rows.where(F.col("distance_km").isNotNull())
    q = F.percentile_approx("distance_km", [0.5, 0.8, 0.95], QUANTILE_ACCURACY)
    return (with_km.groupBy("seller_category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("seller_category", "n",
                    *[F.col("_q")[i].alias(c) for i, c in enumerate(["p50_km", "p80_km", "p95_km"])]))


def approx_distinct_buyers_per_event(features: DataFrame) -> DataFrame:
    """Per event: estimated distinct buyer emails; small counts are exact."""
    buyers = features.where(F.col("email").isNotNull()).select("event_id", "email")
    estimate = buyers.groupBy("event_id").agg(
        F.approx_count_distinct("email", DISTINCT_RSD).alias("approx_buyers"))
    small = estimate.where(F.col("approx_buyers") < EXACT_BELOW).select("event_id")
    exact = (buyers.join(small, "event_id", "left_semi").distinct()
             .groupBy("event_id").agg(F.count(F.lit(1)).alias("_exact")))
    return (estimate.join(exact, "event_id", "left")
            .select("event_id", F.coalesce(F.col("_exact"), F.col("approx_buyers")).cast("bigint")
                    .alias("approx_buyers")))


def approx_top_buyer_postals(features: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Buyer postal codes holding at least ``min_share`` of the rows that have one, with their counts.

    Clean postal codes are four digits, so the per-code counts are at most
    10,000 rows and are computed exactly; only that small table is windowed.
    """
    counts = (features.where(F.col("buyer_postal_clean").isNotNull())
              .groupBy("buyer_postal_clean").agg(F.count(F.lit(1)).alias("est_orders")))
    total = F.sum("est_orders").over(Window.partitionBy())
    return (counts.withColumn("_n", total)
            .where(F.col("est_orders") >= F.lit(min_share) * F.col("_n"))
            .select("buyer_postal_clean", "est_orders"))


def approx_orders_describe(orders: DataFrame) -> DataFrame:
    """Price statistics of the orders extract with sketched quartiles; count, mean, std, min, max exact."""
    price = stats.no_nan(F.col("real_price"))
    agg = orders.agg(
        F.count(price).alias("n"), F.avg(price).alias("mean"), F.stddev_samp(price).alias("std"),
        F.min(price).alias("min"), F.percentile_approx(price, [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("_q"),
        F.max(price).alias("max"))
    return agg.select("n", "mean", "std", "min", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"), "max")

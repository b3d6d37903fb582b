"""Sales and audience breakdowns of the feature rows.

All are grouped aggregates with partial aggregation before the shuffle.
Distinct counts run as Spark's two-level distinct aggregation, whose first
shuffle is keyed on (group, value), so a very large group is spread over many
tasks. Windows only ever run over already-reduced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import instants, stats
from . import features as feat, filters
from .ranking import exact_quantiles



def top_postals_per_event(features: DataFrame, k: int = 3) -> DataFrame:
    """Per event, the ``k`` buyer postal codes with the most orders (ties by code)."""
    per_postal = (features.where(F.col("buyer_postal_clean").isNotNull())
                  .groupBy("event_id", "buyer_postal_clean").agg(F.count(F.lit(1)).alias("orders")))
    # At most 10,000 clean postal codes per event reach this window.
    w = Window.partitionBy("event_id").orderBy(F.desc("orders"), F.asc("buyer_postal_clean"))
    return (per_postal.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("event_id", "rank", "buyer_postal_clean", "orders"))


def seller_sales_summary(features: DataFrame) -> DataFrame:
    """Per seller name: events sold, orders, tickets, revenue, first and last order time."""
    return features.groupBy("seller_name").agg(
        F.count_distinct("event_id").alias("events"),
        F.count(F.lit(1)).alias("orders"),
        stats.count_total(F.col("ticket_count")).alias("tickets"),
        stats.money_total(F.col("real_price")).alias("revenue"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )


def monthly_category_sales(features: DataFrame) -> DataFrame:
    """Orders, tickets and revenue per seller category and UTC month of purchase."""
    return (features.where(F.col("created_at").isNotNull())
            .groupBy("seller_category", instants.utc_month(F.col("created_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), stats.count_total(F.col("ticket_count")).alias("tickets"),
                 stats.money_total(F.col("real_price")).alias("revenue")))


def purchase_hour_weekday_grid(spark: SparkSession, features: DataFrame) -> DataFrame:
    """Orders and tickets for each of the 168 UTC weekday-hour slots, empty slots as 0."""
    counts = (features.where(F.col("purchase_day_of_week").isNotNull() & F.col("purchase_hour").isNotNull())
              .groupBy("purchase_day_of_week", "purchase_hour")
              .agg(F.count(F.lit(1)).alias("orders"), F.sum(F.col("ticket_count")).alias("tickets")))
    slots = spark.range(7 * 24).select(
        (F.col("id") / 24).cast("int").alias("purchase_day_of_week"),
        (F.col("id") % 24).cast("int").alias("purchase_hour"))
    return (slots.join(F.broadcast(counts), ["purchase_day_of_week", "purchase_hour"], "left")
            .select("purchase_day_of_week", "purchase_hour",
                    F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce(F.col("tickets"), F.lit(0)).cast("bigint").alias("tickets")))


def category_reach(rows: DataFrame) -> DataFrame:
    """How far buyers travel per seller category (noise-filtered rows with a distance).

    A category can hold a large share of all orders, so its median and 80th
    percentile come from the distributed exact quantiles rather than one buffer
    of every distinct distance.
    """
    km = F.col("distance_km")
    with_km = rows.where(km.isNotNull()).select("seller_category", "distance_km")
    agg = with_km.groupBy("seller_category").agg(
        F.count(F.lit(1)).alias("orders_with_distance"),
        F.avg(km).alias("avg_distance_km"),
        F.max(km).alias("max_distance_km"),
        F.avg((km < 30).cast("double")).alias("pct_under_30km"),
    )
    quantiles = exact_quantiles(with_km, "distance_km", [0.5, 0.8], group="seller_category")
    joined = agg.join(quantiles, agg["seller_category"].eqNullSafe(quantiles["seller_category"]), "left")
    return joined.select(agg["seller_category"], "orders_with_distance", "avg_distance_km",
                         F.col("quantiles")[0].alias("median_distance_km"),
                         F.col("quantiles")[1].alias("p80_distance_km"),
                         "max_distance_km", "pct_under_30km")


def buyer_activity(features: DataFrame) -> DataFrame:
    """Per buyer email (exact text): orders, distinct events, tickets, first and last purchase."""
    return (features.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("event_id").alias("events"),
        stats.count_total(F.col("ticket_count")).alias("tickets"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    ))


def buyer_cohort_retention(features: DataFrame) -> DataFrame:
    """Buyers by month of first purchase, and how many buy in each later month."""
    date = instants.utc_date(F.col("created_at"))
    month_index = (F.year(date) * 12 + F.month(date) - 1).alias("month_index")
    active = (features.where(F.col("email").isNotNull() & F.col("created_at").isNotNull())
              .select("email", month_index).distinct())
    cohort = active.groupBy("email").agg(F.min("month_index").alias("cohort_index"))
    retained = (active.join(cohort, "email")
                .groupBy("cohort_index", (F.col("month_index") - F.col("cohort_index")).alias("months_since"))
                .agg(F.count(F.lit(1)).alias("buyers")))
    size = F.sum(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_index"))
    label = F.format_string("%04d-%02d", (F.col("cohort_index") / 12).cast("int"),
                            (F.col("cohort_index") % 12 + 1).cast("int"))
    return retained.select(label.alias("cohort_month"), F.col("months_since").cast("int"),
                           "buyers", size.cast("bigint").alias("cohort_size"))


def postal_flow_matrix(features: DataFrame) -> DataFrame:
    """Orders and tickets from each buyer postal to each venue postal, with the pair's distance."""
    return (features.where(F.col("buyer_postal_clean").isNotNull() & F.col("event_postal_clean").isNotNull())
            .groupBy("buyer_postal_clean", "event_postal_clean")
            .agg(F.count(F.lit(1)).alias("orders"), stats.count_total(F.col("ticket_count")).alias("tickets"),
                 F.max("distance_km").alias("distance_km")))


def ungeocoded_postals(features: DataFrame) -> DataFrame:
    """Clean buyer postals with no centroid, by the number of feature rows they affect."""
    return (features.where(F.col("buyer_postal_clean").isNotNull() & F.col("buyer_lat").isNull())
            .groupBy("buyer_postal_clean").agg(F.count(F.lit(1)).alias("orders"))
            .orderBy(F.desc("orders"), F.asc("buyer_postal_clean")))


def revenue_by_currency(paid_orders: DataFrame) -> DataFrame:
    """Paid orders, priced orders and revenue per currency (NULL currency is its own group)."""
    price = stats.no_nan(F.col("real_price"))
    return paid_orders.groupBy("currency").agg(
        F.count(F.lit(1)).alias("orders"), F.count(price).alias("priced_orders"),
        stats.money_total(price).alias("revenue"))


# SQL statement of the per-currency revenue, over the stored orders as a view.
REVENUE_BY_CURRENCY_SQL = """
SELECT currency, count(*) AS orders,
       count(CASE WHEN NOT isnan(real_price) THEN 1 END) AS priced_orders,
       coalesce(CAST(sum(CAST(CASE WHEN NOT isnan(real_price) THEN real_price END AS DECIMAL(38, 6)))
                     AS DOUBLE), 0) AS revenue
FROM ticket_orders
WHERE status = 'COMPLETE' AND payment_status IN ('RECEIVED', 'LOCAL-RECEIVED', 'POS-RECEIVED')
GROUP BY currency
"""


# SQL statements of the feature breakdowns (DuckDB), over the stored tables as views.
MONTHLY_CATEGORY_SALES_SQL = feat.with_features_sql(f"""
SELECT seller_category, strftime({feat.UTC_DATE_SQL}, '%Y-%m') AS month, count(*) AS orders,
       CAST(coalesce(sum(ticket_count), 0) AS BIGINT) AS tickets, {feat.money_total_sql("real_price")} AS revenue
FROM buyer_features WHERE created_at IS NOT NULL GROUP BY 1, 2""")

PURCHASE_HOUR_WEEKDAY_GRID_SQL = feat.with_features_sql("""
SELECT CAST(s.i // 24 AS INTEGER) AS purchase_day_of_week, CAST(s.i % 24 AS INTEGER) AS purchase_hour,
       CAST(coalesce(c.orders, 0) AS BIGINT) AS orders, CAST(coalesce(c.tickets, 0) AS BIGINT) AS tickets
FROM range(168) AS s(i)
LEFT JOIN (SELECT purchase_day_of_week AS d, purchase_hour AS h, count(*) AS orders, sum(ticket_count) AS tickets
           FROM buyer_features WHERE purchase_hour IS NOT NULL GROUP BY 1, 2) c
  ON c.d = s.i // 24 AND c.h = s.i % 24""")

POSTAL_FLOW_MATRIX_SQL = feat.with_features_sql("""
SELECT buyer_postal_clean, event_postal_clean, count(*) AS orders, CAST(sum(ticket_count) AS BIGINT) AS tickets,
       max(distance_km) AS distance_km
FROM buyer_features WHERE buyer_postal_clean IS NOT NULL AND event_postal_clean IS NOT NULL GROUP BY 1, 2""")

UNGEOCODED_POSTALS_SQL = feat.with_features_sql("""
SELECT buyer_postal_clean, count(*) AS orders FROM buyer_features
WHERE buyer_postal_clean IS NOT NULL AND buyer_lat IS NULL GROUP BY 1 ORDER BY orders DESC, buyer_postal_clean""")

TOP_POSTALS_PER_EVENT_SQL = feat.with_features_sql("""
SELECT event_id, CAST(rank AS INTEGER) AS rank, buyer_postal_clean, orders FROM (
  SELECT event_id, buyer_postal_clean, count(*) AS orders,
         row_number() OVER (PARTITION BY event_id ORDER BY count(*) DESC, buyer_postal_clean) AS rank
  FROM buyer_features WHERE buyer_postal_clean IS NOT NULL GROUP BY event_id, buyer_postal_clean)
WHERE rank <= 3""")

SELLER_SALES_SUMMARY_SQL = feat.with_features_sql(f"""
SELECT seller_name, count(DISTINCT event_id) AS events, count(*) AS orders,
       CAST(coalesce(sum(ticket_count), 0) AS BIGINT) AS tickets, {feat.money_total_sql("real_price")} AS revenue,
       min(created_at) AS first_order_at, max(created_at) AS last_order_at
FROM buyer_features GROUP BY seller_name""")

BUYER_ACTIVITY_SQL = feat.with_features_sql("""
SELECT email, count(*) AS orders, count(DISTINCT event_id) AS events,
       CAST(coalesce(sum(ticket_count), 0) AS BIGINT) AS tickets,
       min(created_at) AS first_order_at, max(created_at) AS last_order_at
FROM buyer_features WHERE email IS NOT NULL GROUP BY email""")

BUYER_COHORT_RETENTION_SQL = feat.with_features_sql(f"""
, active AS (
  SELECT DISTINCT email, year({feat.UTC_DATE_SQL}) * 12 + month({feat.UTC_DATE_SQL}) - 1 AS m
  FROM buyer_features WHERE email IS NOT NULL AND created_at IS NOT NULL),
cohort AS (SELECT email, min(m) AS c FROM active GROUP BY email),
sizes AS (SELECT c, count(*) AS cohort_size FROM cohort GROUP BY c)
SELECT printf('%04d-%02d', cohort.c // 12, cohort.c % 12 + 1) AS cohort_month,
       CAST(active.m - cohort.c AS INTEGER) AS months_since, count(*) AS buyers, any_value(sizes.cohort_size) AS cohort_size
FROM active JOIN cohort USING (email) JOIN sizes ON sizes.c = cohort.c
GROUP BY cohort.c, active.m - cohort.c""")

CATEGORY_REACH_SQL = feat.with_features_sql(f"""
SELECT seller_category, count(*) AS orders_with_distance, avg(distance_km) AS avg_distance_km,
       quantile_cont(distance_km, 0.5) AS median_distance_km, quantile_cont(distance_km, 0.8) AS p80_distance_km,
       max(distance_km) AS max_distance_km, avg(CASE WHEN distance_km < 30 THEN 1.0 ELSE 0.0 END) AS pct_under_30km
FROM ({feat.REPORT_ROWS_SQL}) WHERE distance_km IS NOT NULL GROUP BY seller_category""")


def repeat_buyer_share(features: DataFrame, events: DataFrame) -> DataFrame:
    """Per event: its buyers (exact emails), and those who also bought for an earlier event of its seller.

    A buyer's events are compared with the two that start first, so no pairs of
    events are made. Events without a start or a seller are neither earlier nor later.
    Sellers and starts come from the external rows of ``events``. Buyers are reduced to
    one row for each event before those are joined, whatever an event's number of orders.
    """
    held = filters.external_events(events).select(
        F.col("id").alias("event_id"), "seller_id", instants.parse_instant(F.col("start")).alias("start"))
    held = held.groupBy("event_id", "seller_id").agg(F.min("start").alias("start"), F.max("start").alias("last_start"))
    visits = features.where(F.col("email").isNotNull()).select("email", "event_id").distinct().join(held, "event_id")
    started = visits.where(F.col("start").isNotNull() & F.col("seller_id").isNotNull())
    buyer = ["email", "seller_id"]
    first = started.groupBy(*buyer).agg(F.min(F.struct("start", "event_id")).alias("first"))
    second = started.join(first, buyer).where(F.col("event_id") != F.col("first.event_id")).groupBy(*buyer).agg(
        F.min("start").alias("second_start"))
    other_start = F.when(F.col("event_id") == F.col("first.event_id"), F.col("second_start")).otherwise(F.col("first.start"))
    judged = visits.join(first, buyer, "left").join(second, buyer, "left").select(
        "event_id", "email", F.coalesce(other_start < F.col("last_start"), F.lit(False)).alias("repeat"))
    buyers = judged.groupBy("event_id", "email").agg(F.max("repeat").alias("repeat"))
    return buyers.groupBy("event_id").agg(
        F.count("*").alias("buyers"), F.count_if("repeat").alias("repeat_buyers"),
        F.avg(F.col("repeat").cast("double")).alias("repeat_share"))

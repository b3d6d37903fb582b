"""Data-quality summaries of the extracts and the feature table.

Each summary is a DataFrame computed on request: global aggregates run as
partial aggregates on every partition and combine in one small final step,
and no summary brings rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from .. import schemas
from ..functions import geo, instants, literals, stats
from . import features as feat
from . import filters
from .ranking import exact_quantiles


def filter_funnel(orders: DataFrame, events: DataFrame, features: DataFrame) -> DataFrame:
    """Rows before and after the paid, external and noise filters."""

    def step(name: str, df: DataFrame, keep) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("before"), F.count_if(keep).alias("after")).select(
            F.lit(name).alias("step"), "before", "after",
            (F.col("before") - F.col("after")).alias("removed"))

    return (step("paid_orders", orders, F.coalesce(filters.is_paid(), F.lit(False)))
            .unionByName(step("external_events", events, F.coalesce(filters.is_external(), F.lit(False))))
            .unionByName(step("noise_filter", features, filters.is_signal())))


def join_audit(paid_orders: DataFrame, external_events: DataFrame, features: DataFrame) -> DataFrame:
    """Feature rows, and paid order rows whose event id matches no external event (NULL included)."""
    event_ids = external_events.select(F.col("id").alias("_event_id")).distinct()
    unmatched = paid_orders.join(event_ids, paid_orders["event_id"] == event_ids["_event_id"], "left_anti")
    tagged = (features.select(F.lit(1).alias("_joined"), F.lit(0).alias("_unmatched"))
              .unionByName(unmatched.select(F.lit(0).alias("_joined"), F.lit(1).alias("_unmatched"))))
    return tagged.agg(F.coalesce(F.sum("_joined"), F.lit(0)).cast("bigint").alias("joined_orders"),
                      F.coalesce(F.sum("_unmatched"), F.lit(0)).cast("bigint").alias("unmatched_orders"))


def order_summary(decoded_paid: DataFrame) -> DataFrame:
    """Mean tickets per paid order and the first and last paid order instants."""
    return decoded_paid.agg(
        F.avg("ticket_count").alias("avg_ticket_count"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )


def describe_numeric(df: DataFrame, column: str, places: int | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of one column (NULL and NaN skipped).

    The quartiles come from :func:`ranking.exact_quantiles`, so no single task
    holds every distinct value of the column.
    """
    c = stats.no_nan(F.col(column))
    values = df.select(F.lit(1).alias("_all"), c.alias("_x"))
    agg = values.agg(
        F.count("_x").alias("n"), F.avg("_x").alias("mean"), F.stddev_samp("_x").alias("std"),
        F.min("_x").cast("double").alias("min"), F.max("_x").cast("double").alias("max"))
    quartiles = exact_quantiles(values, "_x", [0.25, 0.5, 0.75], group="_all")
    joined = agg.withColumn("_all", F.lit(1)).join(quartiles, "_all", "left")
    out = {
        "mean": F.col("mean"), "std": F.col("std"), "min": F.col("min"),
        "p25": F.col("quantiles")[0], "p50": F.col("quantiles")[1], "p75": F.col("quantiles")[2], "max": F.col("max"),
    }
    if places is not None:
        out = {k: stats.round_half_even(v, places) for k, v in out.items()}
    return joined.select("n", *[v.cast("double").alias(k) for k, v in out.items()])


def lead_time_describe(features: DataFrame) -> DataFrame:
    """Summary of days between order and event over all feature rows, to one decimal."""
    return describe_numeric(features.where(F.col("days_before_event").isNotNull()),
                            "days_before_event", places=1)


def geo_coverage(features: DataFrame) -> DataFrame:
    """Percent of feature rows with a clean buyer postal, a clean venue postal, and a distance."""

    def pct(c: str):
        return (F.lit(100.0) * F.avg(F.col(c).isNotNull().cast("double"))).alias(f"pct_{c}")

    return features.agg(
        pct("buyer_postal_clean").alias("pct_buyer_postal"),
        pct("event_postal_clean").alias("pct_event_postal"),
        pct("distance_km").alias("pct_distance"),
    )


def distance_histogram(spark: SparkSession, features: DataFrame) -> DataFrame:
    """Orders per distance band, all six bands in band order, empty bands as 0."""
    counts = (features.where(F.col("distance_bucket").isNotNull())
              .groupBy("distance_bucket").agg(F.count(F.lit(1)).alias("orders")))
    return (geo.band_table(spark).join(F.broadcast(counts), "distance_bucket", "left")
            .select("distance_bucket", "band_order",
                    F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"))
            .orderBy("band_order"))


def feature_table_size(features: DataFrame) -> DataFrame:
    """Feature rows and distinct events."""
    return features.agg(F.count(F.lit(1)).alias("orders"),
                        F.count_distinct("event_id").alias("events"))


def column_completeness(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each table: stored type, table rows and present values (NaN counts as missing)."""
    parts = []
    for table_name, df in tables.items():
        present = []
        for field in df.schema.fields:
            c = F.col(f"`{field.name}`")
            if isinstance(field.dataType, (DoubleType, FloatType)):
                c = stats.no_nan(c)
            present.append(F.count(c).alias(field.name))
        counts = df.agg(F.count(F.lit(1)).alias("_rows"), *present)
        stack = F.inline(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"`{f.name}`").cast("bigint").alias("non_null"))
            for f in df.schema.fields]))
        parts.append(counts.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"), stack)
                     .select("table_name", "column_name", "data_type", "rows", "non_null"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orders_describe(orders: DataFrame) -> DataFrame:
    """Price statistics and the raw postal's count, distinct values, top value and its frequency."""
    price = describe_numeric(orders, "real_price").select(
        F.lit("real_price").alias("column_name"), "*",
        F.lit(None).cast("bigint").alias("unique"), F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("bigint").alias("freq"))
    per_value = orders.where(F.col("postal").isNotNull()).groupBy("postal").agg(F.count(F.lit(1)).alias("c"))
    postal = per_value.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by("postal", F.struct(-F.col("c"), F.col("postal"))).alias("top"),
        F.min_by("c", F.struct(-F.col("c"), F.col("postal"))).alias("freq"),
    )
    nulls = {k: F.lit(None).cast("double").alias(k) for k in ["mean", "std", "min", "p25", "p50", "p75", "max"]}
    postal = postal.select(F.lit("postal").alias("column_name"), "n", *nulls.values(), "unique", "top", "freq")
    return price.unionByName(postal)


def top_counts(df: DataFrame, key: str, count_name: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-NULL ``key`` values, most frequent first, ties by key, ranked 1..k."""
    counts = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name)))
    top = counts.orderBy(F.desc(count_name), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc(count_name), F.asc(key))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, count_name)


def top_event_cities(events: DataFrame, k: int = 10) -> DataFrame:
    """The cities hosting the most external event rows."""
    cities = filters.external_events(events).select(
        literals.location_field(F.col("location"), "city").alias("event_city"))
    return top_counts(cities, "event_city", "events", k)


def top_ticket_counts(decoded_paid: DataFrame, k: int = 10) -> DataFrame:
    """The most common ticket counts among paid orders."""
    return top_counts(decoded_paid, "ticket_count", "orders", k)


def orders_per_category(features: DataFrame) -> DataFrame:
    """Feature rows per seller category, largest first."""
    return (features.groupBy("seller_category").agg(F.count(F.lit(1)).alias("orders"))
            .orderBy(F.desc("orders"), F.asc("seller_category")))


def _completeness_sql() -> str:
    parts = []
    for table in ("ticket_events", "ticket_orders"):
        ddl = schemas.TABLES[table]
        for name, data_type in schemas.column_types(ddl):
            present = f'count("{name}")'
            if data_type == "double":
                present = f'count(CASE WHEN NOT isnan("{name}") THEN 1 END)'
            parts.append(f"SELECT '{table}' AS table_name, '{name}' AS column_name, '{data_type}' AS data_type, "
                         f"count(*) AS \"rows\", {present} AS non_null FROM {table}")
    return "\nUNION ALL\n".join(parts)


# SQL statement of the completeness summary, over the stored extracts as views.
COLUMN_COMPLETENESS_SQL = _completeness_sql()


# SQL statements of the feature-table summaries (DuckDB), over the stored tables as views.
FEATURE_TABLE_SIZE_SQL = feat.with_features_sql(
    "SELECT count(*) AS orders, count(DISTINCT event_id) AS events FROM buyer_features")

GEO_COVERAGE_SQL = feat.with_features_sql("""
SELECT 100.0 * avg(CASE WHEN buyer_postal_clean IS NOT NULL THEN 1.0 ELSE 0.0 END) AS pct_buyer_postal,
       100.0 * avg(CASE WHEN event_postal_clean IS NOT NULL THEN 1.0 ELSE 0.0 END) AS pct_event_postal,
       100.0 * avg(CASE WHEN distance_km IS NOT NULL THEN 1.0 ELSE 0.0 END) AS pct_distance
FROM buyer_features""")

DISTANCE_HISTOGRAM_SQL = feat.with_features_sql("""
SELECT b.distance_bucket, CAST(b.band_order AS INTEGER) AS band_order, CAST(coalesce(c.orders, 0) AS BIGINT) AS orders
FROM (VALUES ('<10km', 1), ('10-30km', 2), ('30-50km', 3), ('50-100km', 4), ('100-200km', 5), ('>200km', 6))
     AS b(distance_bucket, band_order)
LEFT JOIN (SELECT distance_bucket, count(*) AS orders FROM buyer_features
           WHERE distance_bucket IS NOT NULL GROUP BY distance_bucket) c USING (distance_bucket)
ORDER BY b.band_order""")

ORDERS_PER_CATEGORY_SQL = feat.with_features_sql("""
SELECT seller_category, count(*) AS orders FROM buyer_features GROUP BY seller_category
ORDER BY orders DESC, seller_category""")

LEAD_TIME_DESCRIBE_SQL = feat.with_features_sql("""
SELECT count(d) AS n, round_even(avg(d), 1) AS mean, round_even(stddev_samp(d), 1) AS std,
       round_even(CAST(min(d) AS DOUBLE), 1) AS min, round_even(quantile_cont(d, 0.25), 1) AS p25,
       round_even(quantile_cont(d, 0.5), 1) AS p50, round_even(quantile_cont(d, 0.75), 1) AS p75,
       round_even(CAST(max(d) AS DOUBLE), 1) AS max
FROM (SELECT days_before_event AS d FROM buyer_features WHERE days_before_event IS NOT NULL)""")

JOIN_AUDIT_SQL = feat.with_features_sql("""
SELECT (SELECT count(*) FROM buyer_features) AS joined_orders,
       (SELECT count(*) FROM ticket_orders o
        WHERE o.status = 'COMPLETE' AND o.payment_status IN ('RECEIVED', 'LOCAL-RECEIVED', 'POS-RECEIVED')
          AND NOT EXISTS (SELECT 1 FROM ticket_events e WHERE e.id = o.event_id
                          AND e.seller_category IS NOT NULL AND e.seller_category <> 'internal')) AS unmatched_orders""")

FILTER_FUNNEL_SQL = feat.with_features_sql("""
SELECT 'paid_orders' AS step, count(*) AS "before",
       count(*) FILTER (WHERE status = 'COMPLETE' AND payment_status IN ('RECEIVED', 'LOCAL-RECEIVED', 'POS-RECEIVED'))
         AS "after",
       count(*) - count(*) FILTER (WHERE status = 'COMPLETE'
                                   AND payment_status IN ('RECEIVED', 'LOCAL-RECEIVED', 'POS-RECEIVED')) AS removed
FROM ticket_orders
UNION ALL
SELECT 'external_events', count(*), count(*) FILTER (WHERE seller_category IS NOT NULL AND seller_category <> 'internal'),
       count(*) - count(*) FILTER (WHERE seller_category IS NOT NULL AND seller_category <> 'internal')
FROM ticket_events
UNION ALL
SELECT 'noise_filter', count(*), count(*) FILTER (WHERE days_before_event >= -730),
       count(*) - count(*) FILTER (WHERE days_before_event >= -730)
FROM buyer_features""")

# Paid orders of the extract with their ticket count, as a SQL CTE body.
_PAID_ORDERS_SQL = f"""
SELECT *, {literals.ticket_count_sql(literals.literal_json_sql("tickets"))} AS ticket_count,
       {instants.instant_sql("created_at")} AS created_ts
FROM ticket_orders
WHERE status = 'COMPLETE' AND payment_status IN ('RECEIVED', 'LOCAL-RECEIVED', 'POS-RECEIVED')"""

ORDER_SUMMARY_SQL = f"""
WITH paid AS ({_PAID_ORDERS_SQL})
SELECT avg(ticket_count) AS avg_ticket_count, min(created_ts) AS first_order_at, max(created_ts) AS last_order_at
FROM paid"""

TOP_TICKET_COUNTS_SQL = f"""
WITH paid AS ({_PAID_ORDERS_SQL})
SELECT CAST(row_number() OVER (ORDER BY orders DESC, ticket_count) AS INTEGER) AS rank, ticket_count, orders
FROM (SELECT ticket_count, count(*) AS orders FROM paid GROUP BY ticket_count)
ORDER BY orders DESC, ticket_count LIMIT 10"""

TOP_EVENT_CITIES_SQL = f"""
WITH cities AS (
  SELECT {feat.location_field_sql("location", "city")} AS event_city FROM ticket_events
  WHERE seller_category IS NOT NULL AND seller_category <> 'internal')
SELECT CAST(row_number() OVER (ORDER BY events DESC, event_city) AS INTEGER) AS rank, event_city, events
FROM (SELECT event_city, count(*) AS events FROM cities WHERE event_city IS NOT NULL GROUP BY event_city)
ORDER BY events DESC, event_city LIMIT 10"""

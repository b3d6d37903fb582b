"""Per-event and per-category sales reports built from the feature rows.

Every per-event report is a single ``groupBy('event_id').agg(...)``: each
metric is a conditional aggregate, so one shuffle on the event id serves all
of them and partial aggregation runs before it. As the feature join deals an
event's orders out by a salt, that keeps a festival-sized event from landing in
one task as raw rows: only partial buffers are shuffled by event. Exact quantiles keep a value-to-count map per group;
lead days, ticket counts and centroid-to-centroid distances have few distinct
values per event, so those buffers stay small whatever the order volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import stats
from .features import REPORT_ROWS_SQL, with_features_sql
from .ranking import row_number_within

# Lead-time bands of the sell curve: inclusive day ranges before the event, weighted by tickets.
SELL_BANDS = [
    ("pct_sold_0_7_days", 0, 7),
    ("pct_sold_8_14_days", 8, 14),
    ("pct_sold_15_30_days", 15, 30),
    ("pct_sold_31_60_days", 31, 60),
    ("pct_sold_61_90_days", 61, 90),
    ("pct_sold_over_90_days", 91, 9999),
]
BAND_COLUMNS = [name for name, _, _ in SELL_BANDS]
# Orders placed at least this many days ahead are early buyers.
EARLY_BUYER_DAYS = 14
# Distance thresholds of the draw shares, in km.
NEAR_KM = (10, 30, 50)
FAR_KM = 100

# Position of a feature row in the extracts; see ``features.FEATURE_ORDER``.
ROW_POSITION = "_feature_order"


def first_value(name: str, alias: str | None = None, ordered: bool = True) -> Column:
    """First non-NULL value of an event attribute, in the extracts' row order when known.

    The attributes come from event rows, so they only differ when one event id
    is on several different rows.
    """
    c = F.col(name)
    if ordered:
        value = F.min_by(c, F.when(c.isNotNull(), F.col(ROW_POSITION)))
    else:
        value = F.first(c, ignorenulls=True)
    return value.alias(alias or name)


def _ordered(rows: DataFrame) -> bool:
    return ROW_POSITION in rows.columns


def event_attributes(ordered: bool) -> list[Column]:
    return [
        first_value("seller_category", ordered=ordered), first_value("event_city", ordered=ordered),
        first_value("event_postal_clean", "event_postal", ordered), first_value("event_lat", ordered=ordered),
        first_value("max_amount", ordered=ordered), first_value("start", "event_start", ordered),
    ]


def sales_totals() -> list[Column]:
    return [
        F.count("id").alias("total_orders"),
        stats.count_total(F.col("ticket_count")).alias("total_tickets"),
        stats.money_total(F.col("real_price")).alias("total_revenue"),
        F.count("real_price").alias("_priced_orders"),
        F.avg(F.col("ticket_count")).alias("avg_tickets_per_order"),
        F.median(F.col("ticket_count")).cast("double").alias("median_tickets_per_order"),
    ]


def lead_time() -> list[Column]:
    return [
        F.avg(F.col("days_before_event")).alias("avg_days_before_event"),
        F.percentile(F.col("days_before_event"), [0.25, 0.5, 0.75]).alias("_day_quartiles"),
    ]


def reach() -> list[Column]:
    # Clean postals are four digits, so each event's set holds at most 10,000 values.
    return [
        F.size(F.collect_set("buyer_postal_clean")).cast("bigint").alias("n_unique_buyer_postals"),
        F.count(F.col("distance_km")).alias("n_orders_with_distance"),
        F.avg(F.col("distance_km")).alias("avg_distance_km"),
        F.percentile(F.col("distance_km"), [0.5, 0.8]).alias("_km_quantiles"),
        F.max(F.col("distance_km")).alias("max_distance_km"),
    ]


def distance_shares() -> list[Column]:
    shares = [F.avg((F.col("distance_km") < km).cast("double")).alias(f"pct_under_{km}km") for km in NEAR_KM]
    shares.append(F.avg((F.col("distance_km") > FAR_KM).cast("double")).alias(f"pct_over_{FAR_KM}km"))
    return shares


def early_late_counts() -> list[Column]:
    return [
        F.count(F.when(F.col("days_before_event") >= EARLY_BUYER_DAYS, F.col("id"))).alias("_early"),
        F.count(F.when(F.col("days_before_event") < EARLY_BUYER_DAYS, F.col("id"))).alias("_late"),
    ]


def band_tickets() -> list[Column]:
    days, tickets = F.col("days_before_event"), F.col("ticket_count")
    return [F.sum(F.when(days.between(lo, hi), tickets)).alias(f"_{name}") for name, lo, hi in SELL_BANDS]


DRAW_PROFILE_COLUMNS = [
    "event_id", "seller_category", "event_city", "event_postal", "event_lat", "max_amount",
    "event_start", "total_orders", "total_tickets", "total_revenue", "avg_spend_per_order",
    "avg_tickets_per_order", "median_tickets_per_order", "avg_days_before_event",
    "median_days_before_event", "n_unique_buyer_postals", "n_orders_with_distance",
    "avg_distance_km", "median_distance_km", "p80_distance_km", "max_distance_km",
    "sell_through_rate", "pct_under_10km", "pct_under_30km", "pct_under_50km", "pct_over_100km",
    "pct_early_buyers", "pct_late_buyers",
]


def event_draw_profile(rows: DataFrame) -> DataFrame:
    """Per event: how well it sells and how far its buyers travel (rows already noise-filtered)."""
    agg = rows.groupBy("event_id").agg(
        *event_attributes(_ordered(rows)), *sales_totals(), *lead_time(), *reach(), *distance_shares(),
        *early_late_counts(),
    )
    early, late = F.col("_early"), F.col("_late")
    decided = early + late
    return agg.select(
        "event_id", "seller_category", "event_city", "event_postal", "event_lat", "max_amount",
        "event_start", "total_orders", "total_tickets", "total_revenue",
        stats.share(F.col("total_revenue"), F.col("_priced_orders")).alias("avg_spend_per_order"),
        "avg_tickets_per_order", "median_tickets_per_order", "avg_days_before_event",
        F.col("_day_quartiles")[1].alias("median_days_before_event"),
        "n_unique_buyer_postals", "n_orders_with_distance", "avg_distance_km",
        F.col("_km_quantiles")[0].alias("median_distance_km"),
        F.col("_km_quantiles")[1].alias("p80_distance_km"),
        "max_distance_km",
        stats.sell_through(F.col("total_tickets"), F.col("max_amount")).alias("sell_through_rate"),
        "pct_under_10km", "pct_under_30km", "pct_under_50km", "pct_over_100km",
        stats.share(F.nullif(early, F.lit(0)), decided).alias("pct_early_buyers"),
        stats.share(F.nullif(late, F.lit(0)), decided).alias("pct_late_buyers"),
    )


SELL_WINDOW_COLUMNS = [
    "event_id", "seller_category", "event_city", "event_start", "sell_start", "total_tickets",
    "total_orders", "max_amount", "sales_window_days", "median_days_before_event",
    "p25_days_before_event", "p75_days_before_event", *BAND_COLUMNS, "sell_through_rate",
]


def sell_window_metrics(rows: DataFrame) -> DataFrame:
    """Per event: lead-time quartiles, ticket shares per lead-time band, sales window, sell-through."""
    ordered = _ordered(rows)
    agg = rows.groupBy("event_id").agg(
        first_value("seller_category", ordered=ordered), first_value("event_city", ordered=ordered),
        first_value("start", "event_start", ordered), first_value("sell_start", ordered=ordered),
        stats.count_total(F.col("ticket_count")).alias("total_tickets"),
        F.count("id").alias("total_orders"),
        first_value("max_amount", ordered=ordered),
        F.max("days_from_sell_start").alias("sales_window_days"),
        F.percentile(F.col("days_before_event"), [0.25, 0.5, 0.75]).alias("_day_quartiles"),
        *band_tickets(),
    )
    total = F.col("total_tickets")
    bands = [F.coalesce(stats.share(F.col(f"_{name}"), total), F.lit(0.0)).alias(name)
             for name in BAND_COLUMNS]
    return agg.select(
        "event_id", "seller_category", "event_city", "event_start", "sell_start", "total_tickets",
        "total_orders", "max_amount", "sales_window_days",
        F.col("_day_quartiles")[1].alias("median_days_before_event"),
        F.col("_day_quartiles")[0].alias("p25_days_before_event"),
        F.col("_day_quartiles")[2].alias("p75_days_before_event"),
        *bands,
        stats.sell_through(total, F.col("max_amount")).alias("sell_through_rate"),
    )


def sell_window_categories(metrics: DataFrame) -> DataFrame:
    """Per seller category: plain means over its events, each event weighing the same, to 3 places."""
    means = [
        ("avg_sell_through_rate", "sell_through_rate"),
        ("avg_sales_window", "sales_window_days"),
        ("median_days_before_event", "median_days_before_event"),
        *[(c, c) for c in BAND_COLUMNS],
    ]
    return metrics.groupBy("seller_category").agg(
        F.count("event_id").alias("n_events"),
        *[stats.round_half_even(F.avg(src), 3).alias(out) for out, src in means],
    )


def overall_sell_curve(metrics: DataFrame) -> DataFrame:
    """Mean ticket share of each lead-time band over all events, to 3 places."""
    return metrics.agg(*[stats.round_half_even(F.avg(c), 3).alias(c) for c in BAND_COLUMNS])


def category_sell_through(profile: DataFrame) -> DataFrame:
    """Mean event sell-through per category to 2 places, best first."""
    return (profile.groupBy("seller_category")
            .agg(stats.round_half_even(F.avg("sell_through_rate"), 2).alias("avg_sell_through_rate"))
            .orderBy(F.desc_nulls_last("avg_sell_through_rate"), F.asc("seller_category")))


def event_rank_in_category(profile: DataFrame) -> DataFrame:
    """Each event's position within its category by tickets sold (ties broken by event id).

    A category can hold a large share of all events, so the numbering runs over
    a range-partitioned sort instead of one window task per category.
    """
    events = profile.select("event_id", "seller_category", "total_tickets")
    return row_number_within(events, "seller_category",
                             [F.desc_nulls_last("total_tickets"), F.asc("event_id")], "rank_in_category")


def early_and_final_sales_share(rows: DataFrame, first_week_days: int = 7,
                                final_days: int = 3) -> DataFrame:
    """Per event: ticket share sold in the first week of sales and in the last days before the event."""
    sfs = F.col("days_from_sell_start")
    agg = rows.groupBy("event_id").agg(
        stats.count_total(F.col("ticket_count")).alias("total_tickets"),
        F.sum(F.when(sfs.between(0, first_week_days - 1), F.col("ticket_count"))).alias("_first"),
        F.sum(F.when(F.col("days_before_event").between(0, final_days - 1), F.col("ticket_count"))).alias("_last"),
    )
    total = F.col("total_tickets")
    return agg.select(
        "event_id", "total_tickets",
        F.coalesce(stats.share(F.col("_first"), total), F.lit(0.0)).alias("pct_first_week"),
        F.coalesce(stats.share(F.col("_last"), total), F.lit(0.0)).alias("pct_last_3_days"),
    )


def event_daily_sales_curve(rows: DataFrame) -> DataFrame:
    """Per event and lead day: tickets sold that day, cumulative tickets from the earliest sales on.

    Rows are first reduced to one per (event, day), so the window runs over at
    most a few thousand days per event however many orders it had.
    """
    from pyspark.sql import Window

    daily = (rows.where(F.col("days_before_event").isNotNull()).groupBy("event_id", "days_before_event")
             .agg(stats.count_total(F.col("ticket_count")).alias("tickets")))
    running = Window.partitionBy("event_id").orderBy(F.desc("days_before_event")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("event_id")
    cum = F.sum("tickets").over(running)
    total = F.sum("tickets").over(whole)
    return daily.select(
        "event_id", "days_before_event", "tickets",
        cum.cast("bigint").alias("cum_tickets"),
        stats.share(cum, F.nullif(total, F.lit(0))).alias("cum_share"),
    )


def oversold_events(features: DataFrame) -> DataFrame:
    """Events whose tickets exceed a positive capacity, with the excess."""
    agg = features.groupBy("event_id").agg(
        first_value("max_amount", ordered=_ordered(features)), stats.count_total(F.col("ticket_count")).alias("total_tickets"))
    return (agg.where((F.col("max_amount") > 0) & (F.col("total_tickets") > F.col("max_amount")))
            .select("event_id", "max_amount", "total_tickets",
                    (F.col("total_tickets") - F.col("max_amount")).alias("excess")))


# Timing windows of the sales-timing report: (column, day column, first day, last day), inclusive.
TIMING_WINDOWS = [
    ("pct_first_week", "days_from_sell_start", 0, 6),
    ("pct_last_week", "days_before_event", 0, 6),
    ("pct_last_3_days", "days_before_event", 0, 2),
]


def event_sales_timing(rows: DataFrame) -> DataFrame:
    """Per event: ticket share sold in the first week of sales, the last week and the last three days.

    NULL days fall in no window; shares are 0 when the event sold no tickets.
    """
    agg = rows.groupBy("event_id").agg(
        first_value("seller_category", ordered=ROW_POSITION in rows.columns),
        stats.count_total(F.col("ticket_count")).alias("total_tickets"),
        *[F.sum(F.when(F.col(day).between(lo, hi), F.col("ticket_count"))).alias(f"_{name}")
          for name, day, lo, hi in TIMING_WINDOWS],
    )
    total = F.col("total_tickets")
    return agg.select("event_id", "seller_category", "total_tickets",
                      *[F.coalesce(stats.share(F.col(f"_{name}"), total), F.lit(0.0)).alias(name)
                        for name, _, _, _ in TIMING_WINDOWS])


def category_sales_timing(timing: DataFrame) -> DataFrame:
    """Per seller category: mean of the events' timing shares (each event weighs the same), to 3 places."""
    return timing.groupBy("seller_category").agg(
        F.count("event_id").alias("n_events"),
        *[stats.round_half_even(F.avg(name), 3).alias(name) for name, _, _, _ in TIMING_WINDOWS])


# SQL statements of two per-event reports (DuckDB), over the stored tables as views.
EARLY_AND_FINAL_SALES_SHARE_SQL = with_features_sql(f"""
SELECT event_id, CAST(sum(ticket_count) AS BIGINT) AS total_tickets,
       coalesce(sum(CASE WHEN days_from_sell_start BETWEEN 0 AND 6 THEN ticket_count END) / nullif(sum(ticket_count), 0), 0.0)
         AS pct_first_week,
       coalesce(sum(CASE WHEN days_before_event BETWEEN 0 AND 2 THEN ticket_count END) / nullif(sum(ticket_count), 0), 0.0)
         AS pct_last_3_days
FROM ({REPORT_ROWS_SQL}) GROUP BY event_id""")

EVENT_DAILY_SALES_CURVE_SQL = with_features_sql(f"""
SELECT event_id, days_before_event, tickets,
       CAST(sum(tickets) OVER (PARTITION BY event_id ORDER BY days_before_event DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_tickets,
       sum(tickets) OVER (PARTITION BY event_id ORDER BY days_before_event DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / nullif(sum(tickets) OVER (PARTITION BY event_id), 0) AS cum_share
FROM (SELECT event_id, days_before_event, CAST(sum(ticket_count) AS BIGINT) AS tickets
      FROM ({REPORT_ROWS_SQL}) GROUP BY event_id, days_before_event)""")


def _sell_through_sql(tickets: str, capacity: str) -> str:
    return (f"CASE WHEN {capacity} IS NULL THEN NULL WHEN {capacity} = 0 THEN "
            f"(CASE WHEN {tickets} <> 0 THEN 1.0 END) "
            f"ELSE least({tickets} / {capacity}, 1.0) END")


def _band_sql(name: str, lo: int, hi: int) -> str:
    return (f"coalesce(sum(CASE WHEN days_before_event BETWEEN {lo} AND {hi} THEN ticket_count END) "
            f"/ nullif(sum(ticket_count), 0), 0.0) AS {name}")


# SQL statements of the per-event and per-category reports (DuckDB). The views carry no file
# order, so an event's attributes are taken with min(); that equals the first non-NULL value
# whenever repeated event rows are identical.
EVENT_DRAW_PROFILE_SQL = with_features_sql(f"""
SELECT event_id, seller_category, event_city, event_postal, event_lat, max_amount, event_start, total_orders,
       total_tickets, total_revenue, total_revenue / nullif(priced_orders, 0) AS avg_spend_per_order,
       avg_tickets_per_order, median_tickets_per_order, avg_days_before_event, median_days_before_event,
       n_unique_buyer_postals, n_orders_with_distance, avg_distance_km, median_distance_km, p80_distance_km,
       max_distance_km, {_sell_through_sql("total_tickets", "max_amount")} AS sell_through_rate,
       pct_under_10km, pct_under_30km, pct_under_50km, pct_over_100km,
       CAST(nullif(early, 0) AS DOUBLE) / nullif(early + late, 0) AS pct_early_buyers,
       CAST(nullif(late, 0) AS DOUBLE) / nullif(early + late, 0) AS pct_late_buyers
FROM (
  SELECT event_id, min(seller_category) AS seller_category, min(event_city) AS event_city,
         min(event_postal_clean) AS event_postal, min(event_lat) AS event_lat, min(max_amount) AS max_amount,
         min("start") AS event_start, count(id) AS total_orders,
         CAST(coalesce(sum(ticket_count), 0) AS BIGINT) AS total_tickets,
         coalesce(CAST(sum(CAST(real_price AS DECIMAL(38, 6))) AS DOUBLE), 0) AS total_revenue,
         count(real_price) AS priced_orders, avg(ticket_count) AS avg_tickets_per_order,
         CAST(quantile_cont(ticket_count, 0.5) AS DOUBLE) AS median_tickets_per_order,
         avg(days_before_event) AS avg_days_before_event,
         CAST(quantile_cont(days_before_event, 0.5) AS DOUBLE) AS median_days_before_event,
         count(DISTINCT buyer_postal_clean) AS n_unique_buyer_postals, count(distance_km) AS n_orders_with_distance,
         avg(distance_km) AS avg_distance_km, quantile_cont(distance_km, 0.5) AS median_distance_km,
         quantile_cont(distance_km, 0.8) AS p80_distance_km, max(distance_km) AS max_distance_km,
         avg(CASE WHEN distance_km IS NOT NULL THEN CASE WHEN distance_km < 10 THEN 1.0 ELSE 0.0 END END) AS pct_under_10km,
         avg(CASE WHEN distance_km IS NOT NULL THEN CASE WHEN distance_km < 30 THEN 1.0 ELSE 0.0 END END) AS pct_under_30km,
         avg(CASE WHEN distance_km IS NOT NULL THEN CASE WHEN distance_km < 50 THEN 1.0 ELSE 0.0 END END) AS pct_under_50km,
         avg(CASE WHEN distance_km IS NOT NULL THEN CASE WHEN distance_km > 100 THEN 1.0 ELSE 0.0 END END) AS pct_over_100km,
         count(*) FILTER (WHERE days_before_event >= 14) AS early, count(*) FILTER (WHERE days_before_event < 14) AS late
  FROM ({REPORT_ROWS_SQL}) GROUP BY event_id)""")

_SELL_WINDOW_BODY = f"""
SELECT event_id, seller_category, event_city, event_start, sell_start, total_tickets, total_orders, max_amount,
       sales_window_days, median_days_before_event, p25_days_before_event, p75_days_before_event,
       {", ".join(name for name, _, _ in SELL_BANDS)},
       {_sell_through_sql("total_tickets", "max_amount")} AS sell_through_rate
FROM (
  SELECT event_id, min(seller_category) AS seller_category, min(event_city) AS event_city,
         min("start") AS event_start, min(sell_start) AS sell_start,
         CAST(coalesce(sum(ticket_count), 0) AS BIGINT) AS total_tickets, count(id) AS total_orders,
         min(max_amount) AS max_amount, max(days_from_sell_start) AS sales_window_days,
         CAST(quantile_cont(days_before_event, 0.5) AS DOUBLE) AS median_days_before_event,
         CAST(quantile_cont(days_before_event, 0.25) AS DOUBLE) AS p25_days_before_event,
         CAST(quantile_cont(days_before_event, 0.75) AS DOUBLE) AS p75_days_before_event,
         {", ".join(_band_sql(name, lo, hi) for name, lo, hi in SELL_BANDS)}
  FROM ({REPORT_ROWS_SQL}) GROUP BY event_id)"""

SELL_WINDOW_METRICS_SQL = with_features_sql(_SELL_WINDOW_BODY)

SELL_WINDOW_CATEGORIES_SQL = with_features_sql(f"""
, metrics AS ({_SELL_WINDOW_BODY})
SELECT seller_category, count(event_id) AS n_events,
       round_even(avg(sell_through_rate), 3) AS avg_sell_through_rate,
       round_even(avg(sales_window_days), 3) AS avg_sales_window,
       round_even(avg(median_days_before_event), 3) AS median_days_before_event,
       {", ".join(f"round_even(avg({name}), 3) AS {name}" for name, _, _ in SELL_BANDS)}
FROM metrics GROUP BY seller_category""")

OVERALL_SELL_CURVE_SQL = with_features_sql(f"""
, metrics AS ({_SELL_WINDOW_BODY})
SELECT {", ".join(f"round_even(avg({name}), 3) AS {name}" for name, _, _ in SELL_BANDS)} FROM metrics""")

CATEGORY_SELL_THROUGH_SQL = (EVENT_DRAW_PROFILE_SQL.replace("WITH buyer_features AS", "WITH profile AS (WITH buyer_features AS", 1)
                             + """)
SELECT seller_category, round_even(avg(sell_through_rate), 2) AS avg_sell_through_rate FROM profile
GROUP BY seller_category ORDER BY avg_sell_through_rate DESC NULLS LAST, seller_category""")

EVENT_RANK_IN_CATEGORY_SQL = (EVENT_DRAW_PROFILE_SQL.replace("WITH buyer_features AS", "WITH profile AS (WITH buyer_features AS", 1)
                              + """)
SELECT event_id, seller_category, total_tickets,
       CAST(row_number() OVER (PARTITION BY seller_category ORDER BY total_tickets DESC, event_id) AS INTEGER)
         AS rank_in_category
FROM profile""")

OVERSOLD_EVENTS_SQL = with_features_sql("""
SELECT event_id, max_amount, total_tickets, total_tickets - max_amount AS excess FROM (
  SELECT event_id, min(max_amount) AS max_amount, CAST(coalesce(sum(ticket_count), 0) AS BIGINT) AS total_tickets
  FROM buyer_features GROUP BY event_id)
WHERE max_amount > 0 AND total_tickets > max_amount""")

_TIMING_BODY = f"""
SELECT event_id, min(seller_category) AS seller_category, CAST(coalesce(sum(ticket_count), 0) AS BIGINT) AS total_tickets,
       {", ".join(f"coalesce(sum(CASE WHEN {day} BETWEEN {lo} AND {hi} THEN ticket_count END) / nullif(sum(ticket_count), 0), 0.0) AS {name}" for name, day, lo, hi in TIMING_WINDOWS)}
FROM ({REPORT_ROWS_SQL}) GROUP BY event_id"""

EVENT_SALES_TIMING_SQL = with_features_sql(_TIMING_BODY)

CATEGORY_SALES_TIMING_SQL = with_features_sql(f"""
, timing AS ({_TIMING_BODY})
SELECT seller_category, count(event_id) AS n_events,
       {", ".join(f"round_even(avg({name}), 3) AS {name}" for name, _, _, _ in TIMING_WINDOWS)}
FROM timing GROUP BY seller_category""")


WEEKS = 53


def event_weekly_sales_share(features: DataFrame) -> DataFrame:
    """Per event: its tickets, and the share sold in each week before it, the last week first.

    The last value takes all earlier weeks too. Tickets sold after the start are
    in the total but in no week; an event without tickets has zeros.
    """
    week = F.least(F.floor(F.col("days_before_event") / 7), F.lit(WEEKS - 1))
    weeks = features.where(F.col("days_before_event") >= -730).groupBy("event_id").agg(
        stats.count_total(F.col("ticket_count")).alias("total_tickets"),
        *[stats.count_total(F.when(week == i, F.col("ticket_count"))).alias(f"_{i}") for i in range(WEEKS)])
    shares = [F.coalesce(stats.share(F.col(f"_{i}"), F.col("total_tickets")), F.lit(0.0)) for i in range(WEEKS)]
    return weeks.select("event_id", "total_tickets", F.array(*shares).alias("weekly_share"))

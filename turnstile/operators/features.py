"""The buyer feature table: one row per paid order of an external seller's event.

Plan shape: the paid filter and the external filter reach the two Parquet
scans; the event side is decoded, cleaned and geocoded once per event before
the join, so per-order work is limited to the order's own cells. The
orders-events join is a plain equi-join: Spark broadcasts the event side when
its measured size allows and otherwise sort-merge joins it. The join key
includes a salt, so a very popular event's orders are spread over several tasks,
and reports grouped by event shuffle only what each of those has summed up. Centroids are
broadcast because the lookup table is bounded (at most 10,000 four-digit codes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import geo, instants, literals, stats
from ..sources.tables import row_order
from . import filters

FEATURE_COLUMNS = [
    "id", "event_id", "seller_name", "seller_category", "name", "email", "city", "postal",
    "country", "real_price", "ticket_count", "created_at", "event_city", "event_postal",
    "max_amount", "start", "sell_start", "days_before_event", "days_from_sell_start",
    "purchase_hour", "purchase_day_of_week", "buyer_postal_clean", "event_postal_clean",
    "buyer_lat", "buyer_lon", "event_lat", "event_lon", "distance_km", "distance_bucket",
]
# Position of a feature row: (order row position, event row position) in the extracts' file order.
FEATURE_ORDER = "_feature_order"
# Parts into which every event's orders are dealt for the join; the events, a few
# hundredths as many, are repeated as often.
SALTS = 8


def decode_orders(orders: DataFrame) -> DataFrame:
    """Order columns the features need, with tickets counted, time parsed and postal cleaned."""
    return orders.select(
        row_order(orders).alias("_order_pos"),
        "id", "event_id", "name", "email", "city", "postal", "country",
        stats.no_nan(F.col("real_price")).alias("real_price"),
        literals.ticket_count(F.col("tickets")).alias("ticket_count"),
        instants.parse_instant(F.col("created_at")).alias("created_at"),
        geo.clean_postal(F.col("postal")).alias("buyer_postal_clean"),
    )


def decode_events(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Event columns the features need, keyed by ``event_id`` and geocoded once per event."""
    parsed = events.select(
        row_order(events).alias("_event_pos"), F.col("id").alias("event_id"), "seller_category", "seller_name",
        literals.parse_literal(F.col("location"), "map<string,string>").alias("_location"),
        "max_amount", "start", "sell_start")
    city, postal = F.col("_location")["city"], F.col("_location")["postal"]
    event_postal = F.when(postal != "", postal)
    decoded = parsed.select(
        "_event_pos", "event_id", "seller_category", "seller_name",
        F.when(city != "", city).alias("event_city"),
        event_postal.alias("event_postal"),
        stats.no_nan(F.col("max_amount")).alias("max_amount"),
        instants.parse_instant(F.col("start")).alias("start"),
        instants.parse_instant(F.col("sell_start")).alias("sell_start"),
        geo.clean_postal(event_postal).alias("event_postal_clean"),
    )
    return geo.geocode(decoded, lookup, "event_postal_clean", "event_lat", "event_lon")


def _timing() -> dict:
    """Lead time in whole days, days since sales opened, and UTC hour and weekday of purchase."""
    return {
        "days_before_event": instants.whole_days_between(F.col("start"), F.col("created_at")),
        "days_from_sell_start": instants.whole_days_between(F.col("created_at"), F.col("sell_start")),
        "purchase_hour": instants.utc_hour(F.col("created_at")),
        "purchase_day_of_week": instants.utc_weekday(F.col("created_at")),
    }


def shape_ingested_orders(orders: DataFrame) -> DataFrame:
    """Orders merged from API pages, whose tickets and times are read already, as ``decode_orders`` gives them."""
    return orders.select(
        row_order(orders).alias("_order_pos"),
        "id", "event_id", "name", "email", "city", "postal", "country",
        stats.no_nan(F.col("real_price")).alias("real_price"), "ticket_count", "created_at",
        geo.clean_postal(F.col("postal")).alias("buyer_postal_clean"))


def shape_ingested_events(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Events merged from API pages as ``decode_events`` gives them."""
    city, postal = F.col("location.city"), F.col("location.postal")
    shaped = events.select(
        row_order(events).alias("_event_pos"), F.col("id").alias("event_id"), "seller_category", "seller_name",
        F.when(city != "", city).alias("event_city"), F.when(postal != "", postal).alias("event_postal"),
        stats.no_nan(F.col("max_amount")).alias("max_amount"), "start", "sell_start",
        geo.clean_postal(postal).alias("event_postal_clean"))
    return geo.geocode(shaped, lookup, "event_postal_clean", "event_lat", "event_lon")


def feature_rows(orders: DataFrame, events: DataFrame, centroids: DataFrame) -> DataFrame:
    """Feature rows plus their position in the extracts, which defines "first" in the reports."""
    lookup = geo.centroid_lookup(centroids)
    return join_features(decode_orders(filters.paid_orders(orders)),
                         decode_events(filters.external_events(events), lookup), lookup)


def join_features(decoded_orders: DataFrame, decoded_events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Feature rows of paid orders and external events that are decoded already."""
    order_side = decoded_orders.withColumn("_salt", F.pmod(F.xxhash64("id", "email"), F.lit(SALTS)).cast("int"))
    event_side = decoded_events.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    joined = order_side.join(event_side, ["event_id", "_salt"], "inner")
    located = geo.geocode(joined, lookup, "buyer_postal_clean", "buyer_lat", "buyer_lon")
    km = geo.distance_km(F.col("buyer_lat"), F.col("buyer_lon"), F.col("event_lat"), F.col("event_lon"))
    timing = _timing()
    measured = located.select(
        *[timing[c].alias(c) if c in timing else (km.alias(c) if c == "distance_km" else F.col(c))
          for c in FEATURE_COLUMNS if c != "distance_bucket"],
        F.struct("_order_pos", "_event_pos").alias(FEATURE_ORDER))
    return measured.select(
        *[geo.distance_bucket(F.col("distance_km")).alias(c) if c == "distance_bucket" else F.col(c)
          for c in FEATURE_COLUMNS], FEATURE_ORDER)


def buyer_features(orders: DataFrame, events: DataFrame, centroids: DataFrame) -> DataFrame:
    """Feature rows for every paid order joined to each external event row with its id."""
    return feature_rows(orders, events, centroids).select(*FEATURE_COLUMNS)


def report_rows(features: DataFrame) -> DataFrame:
    """Feature rows the reports use (noise removed)."""
    return filters.drop_noise(features)


def clean_postal_sql(text: str) -> str:
    """SQL expression (DuckDB): four ASCII digits after trimming white space and cutting at '.', else NULL."""
    return _sql_clean_postal(text)


def location_field_sql(column: str, field: str) -> str:
    """SQL expression (DuckDB): a text field of a location literal; empty, absent or unreadable is NULL."""
    json_text = literals.literal_json_sql(column)
    return (f"CASE WHEN json_valid({json_text}) AND json_type({json_text}) = 'OBJECT' "
            f"THEN {_sql_location_field(json_text, field)} END")


def _sql_clean_postal(text: str) -> str:
    trimmed = (f"regexp_replace({text}, '^[{_SQL_SPACE}]+|[{_SQL_SPACE}]+$', '', 'g')")
    head = f"split_part({trimmed}, '.', 1)"
    return f"CASE WHEN regexp_full_match({head}, '[0-9]{{4}}') THEN {head} END"


def _sql_location_field(json_text: str, field: str) -> str:
    value = (f"CASE json_type({json_text}, '$.{field}') WHEN 'VARCHAR' THEN json_extract_string({json_text}, '$.{field}') "
             f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract({json_text}, '$.{field}') AS VARCHAR) END")
    return f"nullif({value}, '')"


def _sql_days(later: str, earlier: str) -> str:
    return f"CAST(floor((epoch_us({later}) - epoch_us({earlier})) / 86400000000.0) AS BIGINT)"


# Unicode white space, as trimmed from postal codes.
_SQL_SPACE = "\\t\\n\\x0b\\f\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"
_TICKETS_JSON = literals.literal_json_sql("tickets")
_LOCATION_JSON = literals.literal_json_sql("location")

# SQL statement of the feature table (DuckDB), over the stored extracts and centroids as views.
BUYER_FEATURES_SQL = f"""
WITH lookup AS (
  SELECT postal, min(lat) AS lat, arg_min(lon, lat) AS lon FROM postal_centroids
  WHERE regexp_full_match(postal, '[0-9]{{4}}') AND lat IS NOT NULL AND lon IS NOT NULL
    AND NOT isnan(lat) AND NOT isnan(lon)
  GROUP BY postal),
paid AS (
  SELECT *, {_TICKETS_JSON} AS _tj FROM ticket_orders
  WHERE status = 'COMPLETE' AND payment_status IN ('RECEIVED', 'LOCAL-RECEIVED', 'POS-RECEIVED')),
orders AS (
  SELECT id, event_id, name, email, city, postal, country,
         CASE WHEN isnan(real_price) THEN NULL ELSE real_price END AS real_price,
         CAST(trunc(coalesce(CASE WHEN json_valid(_tj) THEN list_sum(list_transform(
              json_extract(CASE WHEN ltrim(_tj)[1] = '{{' THEN '[' || _tj || ']' ELSE _tj END, '$[*]'),
              lambda it: CASE WHEN json_type(it) = 'OBJECT' AND json_type(it, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                              THEN CAST(json_extract(it, '$.amount') AS DOUBLE) ELSE 0 END)) END, 0)) AS BIGINT)
           AS ticket_count,
         {instants.instant_sql("created_at")} AS created_at,
         {_sql_clean_postal("postal")} AS buyer_postal_clean
  FROM paid),
events_raw AS (
  SELECT id AS event_id, seller_category, seller_name, {_LOCATION_JSON} AS _lj,
         CASE WHEN isnan(max_amount) THEN NULL ELSE max_amount END AS max_amount,
         {instants.instant_sql('"start"')} AS "start", {instants.instant_sql("sell_start")} AS sell_start
  FROM ticket_events WHERE seller_category IS NOT NULL AND seller_category <> 'internal'),
events AS (
  SELECT event_id, seller_category, seller_name, max_amount, "start", sell_start,
         CASE WHEN json_valid(_lj) AND json_type(_lj) = 'OBJECT' THEN {_sql_location_field("_lj", "city")} END AS event_city,
         CASE WHEN json_valid(_lj) AND json_type(_lj) = 'OBJECT' THEN {_sql_location_field("_lj", "postal")} END
           AS event_postal
  FROM events_raw),
joined AS (
  SELECT o.*, e.seller_name, e.seller_category, e.event_city, e.event_postal, e.max_amount, e."start", e.sell_start,
         {_sql_clean_postal("e.event_postal")} AS event_postal_clean
  FROM orders o JOIN events e ON o.event_id = e.event_id),
located AS (
  SELECT j.*, b.lat AS buyer_lat, b.lon AS buyer_lon, v.lat AS event_lat, v.lon AS event_lon
  FROM joined j LEFT JOIN lookup b ON j.buyer_postal_clean = b.postal LEFT JOIN lookup v ON j.event_postal_clean = v.postal),
measured AS (
  SELECT *, sqrt((abs(event_lat - buyer_lat) * 111.0) * (abs(event_lat - buyer_lat) * 111.0)
                 + (abs(event_lon - buyer_lon) * (111.0 * cos(radians((buyer_lat + event_lat) / 2))))
                   * (abs(event_lon - buyer_lon) * (111.0 * cos(radians((buyer_lat + event_lat) / 2))))) AS distance_km
  FROM located)
SELECT id, event_id, seller_name, seller_category, name, email, city, postal, country, real_price, ticket_count,
       created_at, event_city, event_postal, max_amount, "start", sell_start,
       {_sql_days('"start"', "created_at")} AS days_before_event,
       {_sql_days("created_at", "sell_start")} AS days_from_sell_start,
       CAST(((CAST(floor(epoch_us(created_at) / 3600000000.0) AS BIGINT) % 24) + 24) % 24 AS INTEGER) AS purchase_hour,
       CAST(((CAST(floor(epoch_us(created_at) / 86400000000.0) AS BIGINT) + 3) % 7 + 7) % 7 AS INTEGER)
         AS purchase_day_of_week,
       buyer_postal_clean, event_postal_clean, buyer_lat, buyer_lon, event_lat, event_lon, distance_km,
       CASE WHEN distance_km > 0 AND distance_km <= 10 THEN '<10km'
            WHEN distance_km > 10 AND distance_km <= 30 THEN '10-30km'
            WHEN distance_km > 30 AND distance_km <= 50 THEN '30-50km'
            WHEN distance_km > 50 AND distance_km <= 100 THEN '50-100km'
            WHEN distance_km > 100 AND distance_km <= 200 THEN '100-200km'
            WHEN distance_km > 200 AND distance_km <= 9999 THEN '>200km' END AS distance_bucket
FROM measured
"""


def with_features_sql(body: str) -> str:
    """A SQL statement over the feature table, given as the ``buyer_features`` CTE."""
    return f"WITH buyer_features AS ({BUYER_FEATURES_SQL})\n{body}"


# Exact decimal sum of a DOUBLE column in SQL, 0 when empty.
def money_total_sql(column: str) -> str:
    return f"coalesce(CAST(sum(CAST({column} AS DECIMAL(38, 6))) AS DOUBLE), 0)"


# The report rows (noise removed) in SQL.
REPORT_ROWS_SQL = "SELECT * FROM buyer_features WHERE days_before_event >= -730 AND seller_category IS NOT NULL"

# Calendar fields from epoch microseconds, so they are UTC whatever the SQL session's zone.
UTC_DATE_SQL = "CAST(DATE '1970-01-01' + CAST(floor(epoch_us(created_at) / 86400000000.0) AS INTEGER) AS DATE)"

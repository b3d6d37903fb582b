"""Row checks of the extracts: quarantine with named problems, and parse audits.

Checks are column expressions evaluated in one pass; a row's problems are the
names of the failed checks, in a fixed order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geo, instants, literals, stats
from . import features as feat


def _problems(checks: list[tuple[str, Column]]) -> Column:
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


def event_checks() -> list[tuple[str, Column]]:
    start = instants.parse_instant(F.col("start"))
    sell_start = instants.parse_instant(F.col("sell_start"))
    return [
        ("bad_start", start.isNull()),
        ("bad_sell_start", F.col("sell_start").isNotNull() & sell_start.isNull()),
        ("sell_after_start", sell_start > start),
        ("bad_location", ~literals.location_is_readable(F.col("location"))),
        ("no_capacity", stats.no_nan(F.col("max_amount")).isNull()),
        ("no_category", F.col("seller_category").isNull()),
    ]


def order_checks() -> list[tuple[str, Column]]:
    items = literals.ticket_items(F.col("tickets"))
    return [
        ("no_event_id", F.col("event_id").isNull()),
        ("bad_created_at", instants.parse_instant(F.col("created_at")).isNull()),
        ("bad_tickets", items.isNull() | F.exists(items, lambda it: it["amount"].isNull())),
        ("bad_postal", geo.clean_postal(F.col("postal")).isNull()),
        ("bad_price", stats.no_nan(F.col("real_price")).isNull()),
    ]


def with_problems(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """``df`` with a ``problems`` array naming each failed check."""
    return df.withColumn("problems", _problems(checks))


def failing(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("problems") > 0).select("id", "problems")


def passing(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("problems") == 0).drop("problems")


def event_validation(events: DataFrame) -> DataFrame:
    """Event rows the reports cannot use, with every failed check named."""
    return failing(with_problems(events, event_checks()))


def order_validation(orders: DataFrame) -> DataFrame:
    """Order rows with unusable fields, with every failed check named."""
    return failing(with_problems(orders, order_checks()))


TICKET_CELL_KINDS = ["list", "empty_list", "single_item", "unreadable", "null", "items_without_amount"]


def ticket_cell_audit(spark: SparkSession, orders: DataFrame) -> DataFrame:
    """Rows per tickets-cell shape, plus the number of readable items lacking a usable amount."""
    cell = F.col("tickets")
    kind = literals.literal_kind(cell)
    text = literals.literal_to_json(cell)
    as_list = F.from_json(text, "array<string>", literals.JSON_OPTIONS)
    items = literals.ticket_items(cell)
    with_amount = F.coalesce(F.size(F.filter(items, lambda it: it["amount"].isNotNull())), F.lit(0))
    n_items = F.when(kind == "list", F.size(as_list)).when(kind == "single_item", F.lit(1)).otherwise(F.lit(0))
    shaped = orders.select(kind.alias("kind"), (n_items - with_amount).alias("missing"))
    counts = shaped.agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in TICKET_CELL_KINDS[:-1]],
        F.coalesce(F.sum("missing"), F.lit(0)).alias("items_without_amount"),
    )
    stacked = F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).cast("bigint").alias("count"))
                                 for k in TICKET_CELL_KINDS]))
    return counts.select(stacked)


# Text instant columns of each extract.
INSTANT_COLUMNS = {
    "ticket_events": ["start", "end", "sell_start", "sell_end", "created_at", "updated_at"],
    "ticket_orders": ["created_at"],
}
INSTANT_FORMS = ["null", "unreadable", "with_offset", "without_zone"]


def timestamp_parse_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per text instant column: rows, NULLs, unreadable text, zoned and zoneless instants."""
    parts = []
    for table_name, df in tables.items():
        cols = INSTANT_COLUMNS[table_name]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in cols:
            form = instants.instant_form(F.col(f"`{c}`"))
            aggs += [F.count_if(form == f).alias(f"{c}__{f}") for f in INSTANT_FORMS]
        counts = df.agg(*aggs)
        stacked = F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     *[F.col(f"`{c}__{f}`").alias(f"{f}s" if f == "null" else f) for f in INSTANT_FORMS])
            for c in cols]))
        parts.append(counts.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"), stacked)
                     .select("table_name", "column_name", "rows", "nulls", "unreadable", "with_offset",
                             "without_zone"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _instant_form_sql(table: str, column: str) -> str:
    quoted = f'"{column}"'
    parsed = instants.instant_sql(quoted)
    zoned = f"regexp_full_match({quoted}, '{instants.WITH_ZONE}')"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS \"rows\", "
            f"count(*) FILTER (WHERE {quoted} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE {quoted} IS NOT NULL AND {parsed} IS NULL) AS unreadable, "
            f"count(*) FILTER (WHERE {parsed} IS NOT NULL AND {zoned}) AS with_offset, "
            f"count(*) FILTER (WHERE {parsed} IS NOT NULL AND NOT {zoned}) AS without_zone FROM {table}")


# SQL statement of the instant audit (DuckDB), over the stored extracts as views.
TIMESTAMP_PARSE_AUDIT_SQL = "\nUNION ALL\n".join(
    _instant_form_sql(table, column) for table, columns in INSTANT_COLUMNS.items() for column in columns)


def _problems_sql(checks: list[tuple[str, str]]) -> str:
    flagged = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{name}' END" for name, cond in checks)
    return f"list_filter([{flagged}], lambda p: p IS NOT NULL)"


_TICKETS_LIST_SQL = "CASE WHEN ltrim(_tj)[1] = '{' THEN '[' || _tj || ']' ELSE _tj END"
_AMOUNT_OK_SQL = ("coalesce(json_type(it) = 'OBJECT' AND json_type(it, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), "
                  "false)")

# SQL statements of the row checks and the tickets-cell audit (DuckDB), over the stored extracts.
ORDER_VALIDATION_SQL = f"""
WITH o AS (SELECT *, {literals.literal_json_sql("tickets")} AS _tj FROM ticket_orders),
checked AS (
  SELECT id, {_problems_sql([
      ("no_event_id", "event_id IS NULL"),
      ("bad_created_at", f"{instants.instant_sql('created_at')} IS NULL"),
      ("bad_tickets", f"CASE WHEN tickets IS NULL OR NOT json_valid(_tj) THEN true "
                      f"WHEN json_type({_TICKETS_LIST_SQL}) <> 'ARRAY' THEN true "
                      f"ELSE len(list_filter(json_extract({_TICKETS_LIST_SQL}, '$[*]'), "
                      f"lambda it: NOT {_AMOUNT_OK_SQL})) > 0 END"),
      ("bad_postal", f"{feat.clean_postal_sql('postal')} IS NULL"),
      ("bad_price", "real_price IS NULL OR isnan(real_price)"),
  ])} AS problems
  FROM o)
SELECT id, problems FROM checked WHERE len(problems) > 0"""

EVENT_VALIDATION_SQL = f"""
WITH e AS (SELECT *, {literals.literal_json_sql("location")} AS _lj,
                  {instants.instant_sql('"start"')} AS _start, {instants.instant_sql("sell_start")} AS _sell FROM ticket_events),
checked AS (
  SELECT id, {_problems_sql([
      ("bad_start", "_start IS NULL"),
      ("bad_sell_start", "sell_start IS NOT NULL AND _sell IS NULL"),
      ("sell_after_start", "_sell > _start"),
      ("bad_location", "location IS NULL OR NOT json_valid(_lj) OR json_type(_lj) <> 'OBJECT'"),
      ("no_capacity", "max_amount IS NULL OR isnan(max_amount)"),
      ("no_category", "seller_category IS NULL"),
  ])} AS problems
  FROM e)
SELECT id, problems FROM checked WHERE len(problems) > 0"""

TICKET_CELL_AUDIT_SQL = f"""
WITH o AS (SELECT tickets, {literals.literal_json_sql("tickets")} AS _tj FROM ticket_orders),
shaped AS (
  SELECT CASE WHEN tickets IS NULL THEN 'null'
              WHEN ltrim(tickets)[1] = '[' AND json_valid(_tj) AND json_type(_tj) = 'ARRAY'
                THEN CASE WHEN json_array_length(_tj) > 0 THEN 'list' ELSE 'empty_list' END
              WHEN ltrim(tickets)[1] = '{{' AND json_valid(_tj) AND json_type(_tj) = 'OBJECT' THEN 'single_item'
              ELSE 'unreadable' END AS kind,
         CASE WHEN json_valid(_tj) AND json_type({_TICKETS_LIST_SQL}) = 'ARRAY'
              THEN len(list_filter(json_extract({_TICKETS_LIST_SQL}, '$[*]'), lambda it: NOT ({_AMOUNT_OK_SQL})))
              ELSE 0 END AS missing
  FROM o)
SELECT k.kind, CAST(coalesce(CASE WHEN k.kind = 'items_without_amount' THEN (SELECT sum(missing) FROM shaped
       WHERE kind IN ('list', 'single_item')) ELSE (SELECT count(*) FROM shaped s WHERE s.kind = k.kind) END, 0) AS BIGINT)
       AS count
FROM (VALUES ('list'), ('empty_list'), ('single_item'), ('unreadable'), ('null'), ('items_without_amount')) AS k(kind)"""

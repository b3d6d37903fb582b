"""Turning fetched API pages into event and order tables, and keeping them current.

A page row holds one API response with its records in an array. Records are
unpacked with ``inline`` (a generator, no shuffle); the only shuffles are the
per-id reductions that pick each record's latest fetched state, which run as
partial aggregates (``max_by``) so a frequently refetched id costs one buffer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions import instants
from .. import schemas

GOOD_STATUS = 200


def good_pages(pages: DataFrame, records: str) -> DataFrame:
    """Pages fetched successfully (HTTP 200) that carry a records array."""
    return pages.where((F.col("http_status") == GOOD_STATUS) & F.col(records).isNotNull())


def skipped_pages(pages: DataFrame, records: str) -> DataFrame:
    """Pages that ingestion skips, with the status they were fetched with."""
    keep = F.coalesce((F.col("http_status") == GOOD_STATUS) & F.col(records).isNotNull(), F.lit(False))
    return pages.where(~keep).select("page_id", "seller_id", "fetched_at", "http_status")


def page_records(pages: DataFrame, records: str) -> DataFrame:
    """One row per record of each good page, API field names kept, with the page's id and fetch time."""
    return good_pages(pages, records).select("page_id", "fetched_at", F.inline(F.col(records)))


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Every field of nested structs as its own column named by its path (``a.b.c``); arrays stay whole.

    One projection built by walking the schema, so it costs no more than a select.
    """
    cols = []

    def walk(path: list[str], data_type) -> None:
        if isinstance(data_type, StructType):
            for field in data_type.fields:
                walk(path + [field.name], field.dataType)
        else:
            ref = F.col(".".join(f"`{p}`" for p in path))
            cols.append(ref.alias(sep.join(path)))

    for field in df.schema.fields:
        walk([field.name], field.dataType)
    return df.select(*cols)


def flatten_order_pages(order_pages: DataFrame) -> DataFrame:
    """Order records of good pages as flat rows under their API names; arrays stay whole."""
    return flatten_structs(page_records(order_pages, "docs"))


def _ticket_type(item: Column) -> Column:
    return F.struct(item["_id"].alias("id"), item["name"].alias("name"), item["price"].alias("price"),
                    item["amount"].alias("amount"), item["active"].alias("active"))


def _seating_category(item: Column) -> Column:
    return F.struct(item["_id"].alias("id"), item["name"].alias("name"), item["ref"].alias("ref"),
                    item["amount"].alias("amount"), item["active"].alias("active"))


def _order_item(item: Column) -> Column:
    return F.struct(item["amount"].alias("amount"), item["ticketTypeId"].alias("ticket_type_id"),
                    item["name"].alias("name"), item["price"].alias("price"))


def _array_or_empty(arr: Column, fn, element_type: str) -> Column:
    return F.coalesce(F.transform(arr, fn), F.array().cast(f"array<{element_type}>"))


def registry_by_seller_id(registry: DataFrame) -> DataFrame:
    """The registry entry with the largest entry number for each seller id."""
    latest = F.max_by(F.struct("seller_name", "seller_category"), "entry_no")
    return (registry.where(F.col("seller_id").isNotNull()).groupBy("seller_id")
            .agg(latest.alias("_entry"))
            .select("seller_id", F.col("_entry.seller_name").alias("seller_name"),
                    F.col("_entry.seller_category").alias("seller_category")))


def normalize_event_records(records: DataFrame, registry: DataFrame) -> DataFrame:
    """API event records in the events table shape, with the seller attached from the registry."""
    ticket_type = schemas.EVENT_TICKET_TYPE
    category = schemas.EVENT_CATEGORY
    shaped = records.select(
        "page_id", "fetched_at",
        F.col("_id").alias("id"), F.col("sellerId").alias("seller_id"), "name",
        F.col("eventType").alias("event_type"),
        instants.parse_instant(F.col("start")).alias("start"),
        instants.parse_instant(F.col("end")).alias("end"),
        "timezone",
        instants.parse_instant(F.col("sellStart")).alias("sell_start"),
        instants.parse_instant(F.col("sellEnd")).alias("sell_end"),
        F.struct(F.col("locationName").alias("name"), F.col("locationStreet").alias("street"),
                 F.col("locationCity").alias("city"), F.col("locationPostal").alias("postal"),
                 F.col("locationCountry").alias("country")).alias("location"),
        "image", "url",
        F.col("maxAmount").cast("double").alias("max_amount"),
        F.col("maxAmountPerOrder").alias("max_per_order"),
        F.col("minAmountPerOrder").alias("min_per_order"),
        F.coalesce(F.col("hideInListing"), F.lit(False)).alias("hide_in_listing"),
        F.coalesce(F.col("childEvents"), F.array().cast("array<string>")).alias("child_events"),
        _array_or_empty(F.col("tickets"), _ticket_type, ticket_type).alias("tickets"),
        _array_or_empty(F.col("categories"), _seating_category, category).alias("categories"),
        instants.parse_instant(F.col("createdAt")).alias("created_at"),
        instants.parse_instant(F.col("updatedAt")).alias("updated_at"),
    )
    return (shaped.join(registry_by_seller_id(registry), "seller_id", "left")
            .select(*schemas.column_names(schemas.INGESTED_EVENT)))


def ingest_event_pages(event_pages: DataFrame, registry: DataFrame) -> DataFrame:
    """Event records of every good page, one row per record per page."""
    return normalize_event_records(page_records(event_pages, "rows"), registry)


def normalize_order_records(records: DataFrame) -> DataFrame:
    """API order records in the orders table shape, with the ticket count of the items."""
    item_type = schemas.ORDER_ITEM
    tickets = _array_or_empty(F.col("tickets"), _order_item, item_type)
    count = F.aggregate(tickets, F.lit(0.0), lambda acc, it: acc + F.coalesce(it["amount"], F.lit(0.0)))
    return records.select(
        "page_id", "fetched_at",
        F.col("_id").alias("id"), F.col("sellerId").alias("seller_id"),
        F.col("eventId").alias("event_id"),
        "name", "email", "phone", "city", "country", "postal", "status",
        F.col("paymentStatus").alias("payment_status"),
        F.col("realPrice").alias("real_price"), "currency",
        tickets.alias("tickets"),
        F.coalesce(count.try_cast("bigint"), F.lit(0).cast("bigint")).alias("ticket_count"),
        instants.parse_instant(F.col("createdAt")).alias("created_at"),
    )


def ingest_order_pages(order_pages: DataFrame) -> DataFrame:
    """Order records of every good page, one row per record per page."""
    return normalize_order_records(page_records(order_pages, "docs"))


def latest_by_id(records: DataFrame) -> DataFrame:
    """Each id's record from its most recent fetch (ties to the larger page id); NULL ids dropped.

    The page id of the chosen record is kept, so results can be merged again.

    The result does not depend on how the records were batched or ordered, so a
    merge can be rerun or fed in pieces and still give the same table.
    """
    value_cols = [c for c in records.columns if c != "id"]
    latest = F.max_by(F.struct(*value_cols), F.struct("fetched_at", "page_id"))
    return (records.where(F.col("id").isNotNull()).groupBy("id").agg(latest.alias("_latest"))
            .select("id", "_latest.*"))


def upsert_columns(kind: str) -> list[str]:
    """Columns of the current-state events or orders table: the id, the fetch that supplied it, the record."""
    ddl = schemas.INGESTED_EVENT if kind == "events" else schemas.INGESTED_ORDER
    return ["id", "fetched_at"] + [c for c in schemas.column_names(ddl) if c not in ("page_id", "id", "fetched_at")]


def events_upsert_from_pages(ingested_events: DataFrame) -> DataFrame:
    """The events table with each id at its latest fetched state."""
    return latest_by_id(ingested_events).select(*upsert_columns("events"))


def orders_upsert_from_pages(ingested_orders: DataFrame) -> DataFrame:
    """The orders table with each id at its latest fetched state."""
    return latest_by_id(ingested_orders).select(*upsert_columns("orders"))


def order_state_changes(order_pages: DataFrame) -> DataFrame:
    """Orders whose (status, payment status) differ between their first and latest fetch."""
    recs = page_records(order_pages, "docs").where(F.col("_id").isNotNull())
    state = F.struct(F.col("fetched_at"), F.col("status"), F.col("paymentStatus"))
    order_key = F.struct("fetched_at", "page_id")
    agg = recs.groupBy(F.col("_id").alias("id")).agg(
        F.min_by(state, order_key).alias("_first"), F.max_by(state, order_key).alias("_last"))
    changed = ~(F.col("_first.status").eqNullSafe(F.col("_last.status"))
                & F.col("_first.paymentStatus").eqNullSafe(F.col("_last.paymentStatus")))
    return agg.where(changed).select(
        "id",
        F.col("_first.fetched_at").alias("first_fetched_at"),
        F.col("_last.fetched_at").alias("last_fetched_at"),
        F.col("_first.status").alias("status_before"), F.col("_last.status").alias("status_after"),
        F.col("_first.paymentStatus").alias("payment_status_before"),
        F.col("_last.paymentStatus").alias("payment_status_after"),
    )


def _fetch_audit(pages: DataFrame, records: str, api: str) -> DataFrame:
    good = F.coalesce((F.col("http_status") == GOOD_STATUS) & F.col(records).isNotNull(), F.lit(False))
    per_seller = pages.groupBy("seller_id").agg(
        F.count_if(good).alias("good_pages"),
        F.count_if(~good).alias("failed_pages"),
        F.coalesce(F.sum(F.when(good, F.size(records))), F.lit(0)).cast("bigint").alias("records"),
        F.max(F.when(good, F.col("total"))).alias("reported_total"),
    )
    ids = (good_pages(pages, records).select("seller_id", F.inline(F.col(records)))
           .where(F.col("_id").isNotNull())
           .groupBy("seller_id").agg(F.count_distinct("_id").alias("distinct_ids")))
    return (per_seller.join(ids, "seller_id", "left")
            .select(F.lit(api).alias("api"), "seller_id", "good_pages", "failed_pages", "records",
                    F.coalesce(F.col("distinct_ids"), F.lit(0)).cast("bigint").alias("distinct_ids"),
                    "reported_total",
                    (F.col("reported_total") - F.coalesce(F.col("distinct_ids"), F.lit(0))).alias("missing")))


def page_fetch_audit(event_pages: DataFrame, order_pages: DataFrame) -> DataFrame:
    """Per API and seller: good and failed pages, records, distinct ids and the reported total."""
    return _fetch_audit(event_pages, "rows", "events").unionByName(_fetch_audit(order_pages, "docs", "orders"))


def seller_registry_latest(registry: DataFrame) -> DataFrame:
    """One entry per exact seller name: the one with the largest entry number."""
    cols = [c for c in registry.columns if c != "seller_name"]
    return (registry.groupBy("seller_name").agg(F.max_by(F.struct(*cols), "entry_no").alias("_e"))
            .select("seller_name", *[F.col(f"_e.{c}").alias(c) for c in cols]))


def seller_enrichment_mismatch(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct event/seller combinations whose name or category differs from the registry's latest entry."""
    combos = events.select(F.col("id").alias("event_id"), "seller_id",
                           F.col("seller_name").alias("extract_name"),
                           F.col("seller_category").alias("extract_category")).distinct()
    reg = registry_by_seller_id(registry).select(
        F.col("seller_id").alias("_rid"), F.lit(True).alias("_found"),
        F.col("seller_name").alias("registry_name"), F.col("seller_category").alias("registry_category"))
    joined = combos.join(reg, combos["seller_id"] == reg["_rid"], "left")
    same = (F.col("extract_name").eqNullSafe(F.col("registry_name"))
            & F.col("extract_category").eqNullSafe(F.col("registry_category")))
    return (joined.where(F.col("_found").isNull() | ~same)
            .select("event_id", "seller_id", "extract_name", "registry_name",
                    "extract_category", "registry_category"))


# SQL statements of the page and registry views, over the stored tables as views.
SELLER_REGISTRY_LATEST_SQL = """
SELECT seller_name, entry_no, seller_id, seller_category, api_base_url, country
FROM (SELECT *, row_number() OVER (PARTITION BY seller_name ORDER BY entry_no DESC) AS rn FROM seller_registry)
WHERE rn = 1
"""

SELLER_ENRICHMENT_MISMATCH_SQL = """
WITH reg AS (
  SELECT seller_id, seller_name, seller_category
  FROM (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY entry_no DESC) AS rn
        FROM seller_registry WHERE seller_id IS NOT NULL)
  WHERE rn = 1),
combos AS (
  SELECT DISTINCT id AS event_id, seller_id, seller_name AS extract_name, seller_category AS extract_category
  FROM ticket_events)
SELECT c.event_id, c.seller_id, c.extract_name, r.seller_name AS registry_name,
       c.extract_category, r.seller_category AS registry_category
FROM combos c LEFT JOIN reg r ON c.seller_id = r.seller_id
WHERE r.seller_id IS NULL OR c.extract_name IS DISTINCT FROM r.seller_name
   OR c.extract_category IS DISTINCT FROM r.seller_category
"""

FLATTEN_ORDER_PAGES_SQL = """
SELECT page_id, fetched_at, d._id AS _id, d.sellerId AS sellerId, d.eventId AS eventId, d.name AS name,
       d.email AS email, d.phone AS phone, d.city AS city, d.country AS country, d.postal AS postal,
       d.status AS status, d.paymentStatus AS paymentStatus, d.realPrice AS realPrice,
       d.currency AS currency, d.tickets AS tickets, d.createdAt AS createdAt
FROM (SELECT page_id, fetched_at, unnest(docs) AS d FROM order_pages
      WHERE http_status = 200 AND docs IS NOT NULL)
"""

PAGE_FETCH_AUDIT_SQL = """
WITH p AS (
  SELECT 'events' AS api, seller_id, coalesce(http_status = 200 AND "rows" IS NOT NULL, false) AS good,
         len("rows") AS n, total, list_transform("rows", lambda r: r._id) AS ids FROM event_pages
  UNION ALL
  SELECT 'orders' AS api, seller_id, coalesce(http_status = 200 AND docs IS NOT NULL, false) AS good,
         len(docs) AS n, total, list_transform(docs, lambda r: r._id) AS ids FROM order_pages),
agg AS (
  SELECT api, seller_id, count(*) FILTER (WHERE good) AS good_pages,
         count(*) FILTER (WHERE NOT good) AS failed_pages,
         coalesce(sum(n) FILTER (WHERE good), 0) AS records,
         max(total) FILTER (WHERE good) AS reported_total
  FROM p GROUP BY api, seller_id),
ids AS (
  SELECT api, seller_id, count(DISTINCT id) AS distinct_ids
  FROM (SELECT api, seller_id, unnest(ids) AS id FROM p WHERE good) WHERE id IS NOT NULL
  GROUP BY api, seller_id)
SELECT a.api, a.seller_id, a.good_pages, a.failed_pages, CAST(a.records AS BIGINT) AS records,
       coalesce(i.distinct_ids, 0) AS distinct_ids, a.reported_total,
       a.reported_total - coalesce(i.distinct_ids, 0) AS missing
FROM agg a LEFT JOIN ids i ON a.api = i.api AND a.seller_id = i.seller_id
"""

ORDER_STATE_CHANGES_SQL = """
WITH r AS (
  SELECT page_id, fetched_at, d._id AS id, d.status AS status, d.paymentStatus AS ps
  FROM (SELECT page_id, fetched_at, unnest(docs) AS d FROM order_pages
        WHERE http_status = 200 AND docs IS NOT NULL)
  WHERE d._id IS NOT NULL),
f AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, page_id) AS a,
            row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC) AS b
  FROM r)
SELECT x.id, x.fetched_at AS first_fetched_at, y.fetched_at AS last_fetched_at,
       x.status AS status_before, y.status AS status_after,
       x.ps AS payment_status_before, y.ps AS payment_status_after
FROM f x JOIN f y ON x.id = y.id AND x.a = 1 AND y.b = 1
WHERE x.status IS DISTINCT FROM y.status OR x.ps IS DISTINCT FROM y.ps
"""


INGEST_ORDER_PAGES_SQL = f"""
WITH recs AS (
  SELECT page_id, fetched_at, unnest(docs) AS d FROM order_pages WHERE http_status = 200 AND docs IS NOT NULL)
SELECT page_id, fetched_at, d._id AS id, d.sellerId AS seller_id, d.eventId AS event_id, d.name AS name,
       d.email AS email, d.phone AS phone, d.city AS city, d.country AS country, d.postal AS postal,
       d.status AS status, d.paymentStatus AS payment_status, d.realPrice AS real_price, d.currency AS currency,
       CASE WHEN d.tickets IS NULL THEN []::STRUCT(amount DOUBLE, ticket_type_id VARCHAR, name VARCHAR, price DOUBLE)[]
            ELSE list_transform(d.tickets, lambda t: {{'amount': t.amount, 'ticket_type_id': t.ticketTypeId,
                                                     'name': t.name, 'price': t.price}}) END AS tickets,
       CAST(trunc(coalesce(list_sum(list_filter(list_transform(d.tickets, lambda t: t.amount),
                                                lambda a: a IS NOT NULL)), 0)) AS BIGINT) AS ticket_count,
       {instants.instant_sql("d.createdAt")} AS created_at
FROM recs
"""

ORDERS_UPSERT_FROM_PAGES_SQL = f"""
WITH ingested AS ({INGEST_ORDER_PAGES_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM ingested WHERE id IS NOT NULL)
SELECT id, fetched_at, seller_id, event_id, name, email, phone, city, country, postal, status, payment_status,
       real_price, currency, tickets, ticket_count, created_at
FROM ranked WHERE rn = 1
"""

INGEST_EVENT_PAGES_SQL = f"""
WITH recs AS (
  SELECT page_id, fetched_at, unnest("rows") AS r FROM event_pages WHERE http_status = 200 AND "rows" IS NOT NULL),
reg AS (
  SELECT seller_id, seller_name, seller_category
  FROM (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY entry_no DESC) AS rn
        FROM seller_registry WHERE seller_id IS NOT NULL)
  WHERE rn = 1)
SELECT page_id, fetched_at, r._id AS id, r.sellerId AS seller_id, r.name AS name, r.eventType AS event_type,
       {instants.instant_sql('r."start"')} AS "start", {instants.instant_sql('r."end"')} AS "end", r.timezone AS timezone,
       {instants.instant_sql("r.sellStart")} AS sell_start, {instants.instant_sql("r.sellEnd")} AS sell_end,
       {{'name': r.locationName, 'street': r.locationStreet, 'city': r.locationCity, 'postal': r.locationPostal,
         'country': r.locationCountry}} AS location,
       r.image AS image, r.url AS url, CAST(r.maxAmount AS DOUBLE) AS max_amount,
       r.maxAmountPerOrder AS max_per_order, r.minAmountPerOrder AS min_per_order,
       coalesce(r.hideInListing, false) AS hide_in_listing,
       coalesce(r.childEvents, []::VARCHAR[]) AS child_events,
       CASE WHEN r.tickets IS NULL
            THEN []::STRUCT(id VARCHAR, name VARCHAR, price DOUBLE, amount BIGINT, active BOOLEAN)[]
            ELSE list_transform(r.tickets, lambda t: {{'id': t._id, 'name': t.name, 'price': t.price,
                                                     'amount': t.amount, 'active': t.active}}) END AS tickets,
       CASE WHEN r.categories IS NULL
            THEN []::STRUCT(id VARCHAR, name VARCHAR, ref VARCHAR, amount BIGINT, active BOOLEAN)[]
            ELSE list_transform(r.categories, lambda c: {{'id': c._id, 'name': c.name, 'ref': c.ref,
                                                        'amount': c.amount, 'active': c.active}}) END AS categories,
       {instants.instant_sql("r.createdAt")} AS created_at, {instants.instant_sql("r.updatedAt")} AS updated_at,
       reg.seller_name AS seller_name, reg.seller_category AS seller_category
FROM recs LEFT JOIN reg ON r.sellerId = reg.seller_id
"""

EVENTS_UPSERT_FROM_PAGES_SQL = f"""
WITH ingested AS ({INGEST_EVENT_PAGES_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM ingested WHERE id IS NOT NULL)
SELECT id, fetched_at, seller_id, name, event_type, "start", "end", timezone, sell_start, sell_end, location,
       image, url, max_amount, max_per_order, min_per_order, hide_in_listing, child_events, tickets, categories,
       created_at, updated_at, seller_name, seller_category
FROM ranked WHERE rn = 1
"""

"""Declared schemas (DDL text) of every stored input and of the main outputs.

Inputs are always read with these, never inferred, so a malformed file fails
loudly at the boundary instead of changing column types downstream.
"""

from __future__ import annotations

TICKET_EVENTS = ("id STRING, seller_id STRING, name STRING, event_type STRING, start STRING, `end` STRING, "
    "timezone STRING, sell_start STRING, sell_end STRING, location STRING, image STRING, url STRING, "
    "max_amount DOUBLE, max_per_order BIGINT, min_per_order BIGINT, hide_in_listing BOOLEAN, "
    "child_events STRING, tickets STRING, categories STRING, created_at STRING, updated_at STRING, "
    "seller_name STRING, seller_category STRING"
)

TICKET_ORDERS = ("id STRING, seller_id STRING, event_id STRING, name STRING, email STRING, phone STRING, "
    "city STRING, country STRING, postal STRING, status STRING, payment_status STRING, "
    "real_price DOUBLE, currency STRING, tickets STRING, created_at STRING"
)

SELLER_REGISTRY = ("entry_no BIGINT, seller_name STRING, seller_id STRING, seller_category STRING, "
    "api_base_url STRING, country STRING"
)

POSTAL_CENTROIDS = "postal STRING, lat DOUBLE, lon DOUBLE"

EVENT_RECORD = (
    "STRUCT<_id: STRING, sellerId: STRING, name: STRING, eventType: STRING, start: STRING, "
    "`end`: STRING, timezone: STRING, sellStart: STRING, sellEnd: STRING, locationName: STRING, "
    "locationStreet: STRING, locationCity: STRING, locationPostal: STRING, locationCountry: STRING, "
    "image: STRING, url: STRING, maxAmount: BIGINT, maxAmountPerOrder: BIGINT, "
    "minAmountPerOrder: BIGINT, hideInListing: BOOLEAN, childEvents: ARRAY<STRING>, "
    "tickets: ARRAY<STRUCT<_id: STRING, name: STRING, price: DOUBLE, amount: BIGINT, active: BOOLEAN>>, "
    "categories: ARRAY<STRUCT<_id: STRING, name: STRING, ref: STRING, amount: BIGINT, active: BOOLEAN>>, "
    "createdAt: STRING, updatedAt: STRING>"
)

ORDER_RECORD = (
    "STRUCT<_id: STRING, sellerId: STRING, eventId: STRING, name: STRING, email: STRING, "
    "phone: STRING, city: STRING, country: STRING, postal: STRING, status: STRING, "
    "paymentStatus: STRING, realPrice: DOUBLE, currency: STRING, "
    "tickets: ARRAY<STRUCT<amount: DOUBLE, ticketTypeId: STRING, name: STRING, price: DOUBLE>>, "
    "createdAt: STRING>"
)

_PAGE_HEAD = (
    "page_id BIGINT, seller_id STRING, fetched_at TIMESTAMP, http_status INT, skip BIGINT, "
    "top BIGINT, total BIGINT"
)

EVENT_PAGES = f"{_PAGE_HEAD}, rows ARRAY<{EVENT_RECORD}>"
ORDER_PAGES = f"{_PAGE_HEAD}, docs ARRAY<{ORDER_RECORD}>"

TABLES = {
    "ticket_events": TICKET_EVENTS,
    "ticket_orders": TICKET_ORDERS,
    "seller_registry": SELLER_REGISTRY,
    "postal_centroids": POSTAL_CENTROIDS,
    "event_pages": EVENT_PAGES,
    "order_pages": ORDER_PAGES,
}

BUYER_FEATURES = ("id STRING, event_id STRING, seller_name STRING, seller_category STRING, name STRING, "
    "email STRING, city STRING, postal STRING, country STRING, real_price DOUBLE, "
    "ticket_count BIGINT, created_at TIMESTAMP, event_city STRING, event_postal STRING, "
    "max_amount DOUBLE, start TIMESTAMP, sell_start TIMESTAMP, days_before_event BIGINT, "
    "days_from_sell_start BIGINT, purchase_hour INT, purchase_day_of_week INT, "
    "buyer_postal_clean STRING, event_postal_clean STRING, buyer_lat DOUBLE, buyer_lon DOUBLE, "
    "event_lat DOUBLE, event_lon DOUBLE, distance_km DOUBLE, distance_bucket STRING"
)

# The normalized shapes of API records, as the upsert tables store them.
INGESTED_EVENT = ("page_id BIGINT, fetched_at TIMESTAMP, id STRING, seller_id STRING, name STRING, "
    "event_type STRING, start TIMESTAMP, `end` TIMESTAMP, timezone STRING, sell_start TIMESTAMP, "
    "sell_end TIMESTAMP, location STRUCT<name: STRING, street: STRING, city: STRING, "
    "postal: STRING, country: STRING>, image STRING, url STRING, max_amount DOUBLE, "
    "max_per_order BIGINT, min_per_order BIGINT, hide_in_listing BOOLEAN, "
    "child_events ARRAY<STRING>, tickets ARRAY<STRUCT<id: STRING, name: STRING, price: DOUBLE, "
    "amount: BIGINT, active: BOOLEAN>>, categories ARRAY<STRUCT<id: STRING, name: STRING, "
    "ref: STRING, amount: BIGINT, active: BOOLEAN>>, created_at TIMESTAMP, updated_at TIMESTAMP, "
    "seller_name STRING, seller_category STRING"
)

INGESTED_ORDER = ("page_id BIGINT, fetched_at TIMESTAMP, id STRING, seller_id STRING, event_id STRING, "
    "name STRING, email STRING, phone STRING, city STRING, country STRING, postal STRING, "
    "status STRING, payment_status STRING, real_price DOUBLE, currency STRING, "
    "tickets ARRAY<STRUCT<amount: DOUBLE, ticket_type_id: STRING, name: STRING, price: DOUBLE>>, "
    "ticket_count BIGINT, created_at TIMESTAMP"
)

# Element types of the normalized nested columns.
EVENT_TICKET_TYPE = "struct<id:string,name:string,price:double,amount:bigint,active:boolean>"
EVENT_CATEGORY = "struct<id:string,name:string,ref:string,amount:bigint,active:boolean>"
ORDER_ITEM = "struct<amount:double,ticket_type_id:string,name:string,price:double>"


def column_names(ddl: str) -> list[str]:
    """Top-level column names of a DDL schema string."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split()[0].strip("`"))
            start = i + 1
    return names


def column_types(ddl: str) -> list[tuple[str, str]]:
    """(name, lower-case type) of each top-level column of a DDL schema string."""
    out, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            name, data_type = ddl[start:i].strip().split(None, 1)
            out.append((name.strip("`"), data_type.strip().lower()))
            start = i + 1
    return out

"""Row filters that shape the feature table and the reports.

Each is a plain predicate on stored columns, so Catalyst pushes it into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order states that count as paid: the status and the accepted payment states (exact, case-sensitive).
PAID_STATUSES = ["COMPLETE"]
PAID_PAYMENT_STATUSES = ["RECEIVED", "LOCAL-RECEIVED", "POS-RECEIVED"]
# Seller category that marks a seller's own (non-public) events.
INTERNAL_CATEGORIES = ["internal"]
# Orders placed more than this many days after the event start are noise.
NOISE_MIN_DAYS = -730


def is_paid(status: Column | None = None, payment_status: Column | None = None) -> Column:
    status = F.col("status") if status is None else status
    payment_status = F.col("payment_status") if payment_status is None else payment_status
    return status.isin(PAID_STATUSES) & payment_status.isin(PAID_PAYMENT_STATUSES)


def is_external(category: Column | None = None) -> Column:
    category = F.col("seller_category") if category is None else category
    return category.isNotNull() & ~category.isin(INTERNAL_CATEGORIES)


def is_signal(days_before_event: Column | None = None) -> Column:
    """Not noise: placed at most two years after the event start (NULL days fail)."""
    days = F.col("days_before_event") if days_before_event is None else days_before_event
    return F.coalesce(days >= NOISE_MIN_DAYS, F.lit(False))


def paid_orders(orders: DataFrame) -> DataFrame:
    """Orders that were completed and paid."""
    return orders.where(is_paid())


def external_events(events: DataFrame) -> DataFrame:
    """Events of sellers with a known, non-internal category."""
    return events.where(is_external())


def drop_noise(features: DataFrame) -> DataFrame:
    """Feature rows usable by the reports: lead time known and not beyond two years after the start."""
    return features.where(is_signal() & F.col("seller_category").isNotNull())


def group_events(events: DataFrame) -> DataFrame:
    """Events that bundle child events (type exactly 'GROUP'), all columns as stored."""
    return events.where(F.col("event_type") == "GROUP")


def orders_with_postal(orders: DataFrame) -> DataFrame:
    """Order rows whose postal is present; empty or blank text counts as present."""
    return orders.where(F.col("postal").isNotNull())


# SQL statements of the two plain filters, over the stored tables as views.
GROUP_EVENTS_SQL = "SELECT * FROM ticket_events WHERE event_type = 'GROUP'"
ORDERS_WITH_POSTAL_SQL = "SELECT * FROM ticket_orders WHERE postal IS NOT NULL"

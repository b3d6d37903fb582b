"""Runnable queries: each takes a session and a data folder and returns a DataFrame.

The data folder holds the stored tables (``ticket_orders``, ``ticket_events``,
``postal_centroids``, ``seller_registry``, ``event_pages``, ``order_pages``).
Every query reads whole tables with declared schemas and leaves the plan to
Catalyst; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import (approx, audience, explore, features as feat, filters, history, ingest, insights, models, names, offers,
                         pace, planning, quality, recommend, related, reports, selling_out, validation)
from ..sources.sinks import json_records
from ..sources.tables import read_table
from ..workspace import materialize, scratch_path
from . import publish
from pyspark.sql import functions as F


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.buyer_features(_t(spark, data_dir, "ticket_orders"), _t(spark, data_dir, "ticket_events"),
                               _t(spark, data_dir, "postal_centroids"))


def _ordered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_rows(read_table(spark, data_dir, "ticket_orders", with_order=True),
                             read_table(spark, data_dir, "ticket_events", with_order=True),
                             _t(spark, data_dir, "postal_centroids"))


def _report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.report_rows(_ordered_features(spark, data_dir))


def _decoded_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.decode_orders(filters.paid_orders(_t(spark, data_dir, "ticket_orders")))


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.events_orders_wide(_t(spark, data_dir, "ticket_events"), _t(spark, data_dir, "ticket_orders"))


# --- feature table and reports -------------------------------------------------------------

def buyer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per paid order of an external seller's event."""
    return _features(spark, data_dir)


def event_draw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: sales, sell-through and how far buyers travel."""
    return reports.event_draw_profile(_report_rows(spark, data_dir))


def sell_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: when before the event its tickets sell."""
    return reports.sell_window_metrics(_report_rows(spark, data_dir))


def sell_window_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller category: means of the per-event sell-window metrics."""
    return reports.sell_window_categories(sell_window_metrics(spark, data_dir))


def overall_sell_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean share of tickets sold in each lead-time band across events."""
    return reports.overall_sell_curve(sell_window_metrics(spark, data_dir))


def category_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean event sell-through per seller category, best first."""
    return reports.category_sell_through(event_draw_profile(spark, data_dir))


def event_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events ranked by tickets sold within their category."""
    return reports.event_rank_in_category(event_draw_profile(spark, data_dir))


def report_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reports as JSON records, tagged with the report name.

    The report rows feed three aggregations, so they are computed once and
    stored under the session's checkpoint directory.
    """
    rows = materialize(_report_rows(spark, data_dir), "report-rows")
    metrics = reports.sell_window_metrics(rows)
    parts = [
        ("event_draw_profile", reports.event_draw_profile(rows)),
        ("sell_window_metrics", metrics),
        ("sell_window_categories", reports.sell_window_categories(metrics)),
    ]
    out = None
    for name, df in parts:
        tagged = json_records(df).select(F.lit(name).alias("report"), "record")
        out = tagged if out is None else out.unionByName(tagged)
    return out


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table after merging all fetched pages into the extracts, with every report rebuilt from it."""
    return publish.refresh_reports(spark, data_dir, _t(spark, data_dir, "order_pages"), _t(spark, data_dir, "event_pages"),
                                   scratch_path(spark, "reports"))


def early_and_final_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: ticket share in the first week of sales and in the last three days."""
    return reports.early_and_final_sales_share(_report_rows(spark, data_dir))


def event_sales_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: ticket share in the first week of sales, the last week and the last three days."""
    return reports.event_sales_timing(_report_rows(spark, data_dir))


def event_weekly_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: the share of its tickets sold in each of the 53 weeks before it."""
    return reports.event_weekly_sales_share(_features(spark, data_dir))


def repeat_buyer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: the share of its buyers who had been to an earlier event of the seller."""
    return insights.repeat_buyer_share(_features(spark, data_dir), _t(spark, data_dir, "ticket_events"))


def event_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: other events nearby within a week of it."""
    return planning.event_clashes(_t(spark, data_dir, "ticket_events"), _t(spark, data_dir, "postal_centroids"))


def upcoming_sales_pace(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Per event still to come at ``as_of``: its sales beside what past events had sold as long before."""
    return planning.upcoming_sales_pace(_features(spark, data_dir), as_of)


def event_recommendations(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Per buyer: the events still to come at ``as_of`` that they are most likely to buy tickets for."""
    return recommend.event_recommendations(_features(spark, data_dir), _t(spark, data_dir, "ticket_events"),
                                           _t(spark, data_dir, "postal_centroids"), as_of)


def ticket_type_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event and ticket type: tickets sold against tickets offered."""
    return offers.ticket_type_sales(_t(spark, data_dir, "ticket_orders"), _t(spark, data_dir, "ticket_events"))


def group_event_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group event: the sales of the group and its child events together."""
    return offers.group_event_sales(_features(spark, data_dir), _t(spark, data_dir, "ticket_events"))


def buyer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per email and phone: the buyer behind them."""
    return audience.buyer_identities(_t(spark, data_dir, "ticket_orders"))


def category_sales_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller category: mean timing shares of its events."""
    return reports.category_sales_timing(event_sales_timing(spark, data_dir))


def event_daily_sales_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event and lead day: tickets and the running total."""
    return reports.event_daily_sales_curve(_report_rows(spark, data_dir))


def time_to_sell_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller category and day of sales: the share of events still unsold."""
    return selling_out.time_to_sell_out(_t(spark, data_dir, "ticket_orders"), _t(spark, data_dir, "ticket_events"))


def sales_pace_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: the days on which its sales settled at a new pace."""
    return pace.sales_pace_breaks(_features(spark, data_dir))


def misspelt_buyer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer names that are probably misspellings of a more frequent name at the same postal code."""
    return names.misspelt_buyer_names(_t(spark, data_dir, "ticket_orders"))


def oversold_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose tickets exceed capacity."""
    return reports.oversold_events(_ordered_features(spark, data_dir))


# --- data quality --------------------------------------------------------------------------

def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after each filter."""
    return quality.filter_funnel(_t(spark, data_dir, "ticket_orders"), _t(spark, data_dir, "ticket_events"),
                                 _features(spark, data_dir))


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid orders that found their external event, and those that did not."""
    return quality.join_audit(filters.paid_orders(_t(spark, data_dir, "ticket_orders")),
                              filters.external_events(_t(spark, data_dir, "ticket_events")),
                              _features(spark, data_dir))


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tickets per paid order and the paid orders' time range."""
    return quality.order_summary(_decoded_paid(spark, data_dir))


def lead_time_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead-time summary statistics before the noise filter."""
    return quality.lead_time_describe(_features(spark, data_dir))


def geo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of feature rows with clean postals and a distance."""
    return quality.geo_coverage(_features(spark, data_dir))


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows per distance band."""
    return quality.distance_histogram(spark, _features(spark, data_dir))


def feature_table_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows and distinct events."""
    return quality.feature_table_size(_features(spark, data_dir))


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present values per column of both extracts."""
    return quality.column_completeness({"ticket_events": _t(spark, data_dir, "ticket_events"),
                                        "ticket_orders": _t(spark, data_dir, "ticket_orders")})


def orders_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price statistics and buyer postal profile of the orders extract."""
    return quality.orders_describe(_t(spark, data_dir, "ticket_orders"))


def top_event_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cities with the most external events."""
    return quality.top_event_cities(_t(spark, data_dir, "ticket_events"))


def top_ticket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most common ticket counts among paid orders."""
    return quality.top_ticket_counts(_decoded_paid(spark, data_dir))


def orders_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows per seller category."""
    return quality.orders_per_category(_features(spark, data_dir))


def event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows failing a check, with the failed checks."""
    return validation.event_validation(_t(spark, data_dir, "ticket_events"))


def order_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows failing a check, with the failed checks."""
    return validation.order_validation(_t(spark, data_dir, "ticket_orders"))


def ticket_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows per tickets-cell shape."""
    return validation.ticket_cell_audit(spark, _t(spark, data_dir, "ticket_orders"))


def timestamp_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms of every text instant column."""
    return validation.timestamp_parse_audit({"ticket_events": _t(spark, data_dir, "ticket_events"),
                                             "ticket_orders": _t(spark, data_dir, "ticket_orders")})


def duplicate_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole rows repeated in either extract."""
    return explore.duplicate_extract_rows({"ticket_events": _t(spark, data_dir, "ticket_events"),
                                           "ticket_orders": _t(spark, data_dir, "ticket_orders")})


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid orders whose event is missing from the events extract."""
    return explore.orphan_orders(_t(spark, data_dir, "ticket_orders"), _t(spark, data_dir, "ticket_events"))


def ungeocoded_postals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean buyer postals without a centroid."""
    return insights.ungeocoded_postals(_features(spark, data_dir))


def seller_enrichment_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose seller name or category disagrees with the registry."""
    return ingest.seller_enrichment_mismatch(_t(spark, data_dir, "ticket_events"),
                                             _t(spark, data_dir, "seller_registry"))


# --- exploration ----------------------------------------------------------------------------

def filter_group_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group events, all columns as stored."""
    return filters.group_events(_t(spark, data_dir, "ticket_events"))


def orders_with_postal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows that carry a postal value."""
    return filters.orders_with_postal(_t(spark, data_dir, "ticket_orders"))


def events_orders_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order joined to every event row of its event, unfiltered."""
    return _wide(spark, data_dir)


def orders_per_event_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per event name."""
    return explore.orders_per_event_name(_wide(spark, data_dir))


def revenue_per_event_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per event name."""
    return explore.revenue_per_event_name(_wide(spark, data_dir))


def customers_per_event_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer emails per event name."""
    return explore.customers_per_event_name(_wide(spark, data_dir))


def orders_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per buyer city."""
    return explore.orders_per_city(_wide(spark, data_dir))


def buyer_first_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """First city and postal each buyer name gave."""
    return explore.buyer_first_address(_t(spark, data_dir, "ticket_orders"))


def distinct_postals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw buyer postal values."""
    return explore.distinct_postals(_t(spark, data_dir, "ticket_orders"))


def child_event_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent-child links of group events."""
    return explore.child_event_links(_t(spark, data_dir, "ticket_events"))


def event_ticket_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket types of each event, one row per type."""
    return explore.event_ticket_types(_t(spark, data_dir, "ticket_events"))


def event_seating_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seating categories of each event, one row per category."""
    return explore.event_seating_categories(_t(spark, data_dir, "ticket_events"))


# --- sales and audience breakdowns -----------------------------------------------------------

def top_postals_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three buyer postals per event."""
    return insights.top_postals_per_event(_features(spark, data_dir))


def seller_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per seller."""
    return insights.seller_sales_summary(_features(spark, data_dir))


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per category and month of purchase."""
    return insights.monthly_category_sales(_features(spark, data_dir))


def purchase_hour_weekday_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per weekday and hour."""
    return insights.purchase_hour_weekday_grid(spark, _features(spark, data_dir))


def category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel distance per seller category."""
    return insights.category_reach(_report_rows(spark, data_dir))


def buyer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per buyer email."""
    return insights.buyer_activity(_features(spark, data_dir))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers per first-purchase month and their later activity."""
    return insights.buyer_cohort_retention(_features(spark, data_dir))


def postal_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders from each buyer postal to each venue postal."""
    return insights.postal_flow_matrix(_features(spark, data_dir))


def revenue_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid revenue per currency."""
    return insights.revenue_by_currency(filters.paid_orders(_t(spark, data_dir, "ticket_orders")))


def audience_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events grouped by chains of shared buyers."""
    return audience.audience_components(_features(spark, data_dir))


def related_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events by how closely their audience is tied to that of the most popular one."""
    return related.related_events(_features(spark, data_dir))


# --- sketches -------------------------------------------------------------------------------

def approx_distinct_buyers_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per event."""
    return approx.approx_distinct_buyers_per_event(_features(spark, data_dir))


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate lead-time quartiles per event."""
    return approx.approx_lead_time_quantiles(_report_rows(spark, data_dir))


def approx_distance_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distance percentiles per category."""
    return approx.approx_distance_quantiles_by_category(_report_rows(spark, data_dir))


def approx_top_buyer_postals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer postals with at least one percent of orders."""
    return approx.approx_top_buyer_postals(_features(spark, data_dir))


def approx_orders_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price statistics with sketched quartiles."""
    return approx.approx_orders_describe(_t(spark, data_dir, "ticket_orders"))


# --- API pages ------------------------------------------------------------------------------

def flatten_order_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records of good pages under their API names."""
    return ingest.flatten_order_pages(_t(spark, data_dir, "order_pages"))


def ingest_event_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event records of good pages in the events table shape."""
    return ingest.ingest_event_pages(_t(spark, data_dir, "event_pages"), _t(spark, data_dir, "seller_registry"))


def ingest_order_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records of good pages in the orders table shape."""
    return ingest.ingest_order_pages(_t(spark, data_dir, "order_pages"))


def events_upsert_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event id at its latest fetched state."""
    return ingest.events_upsert_from_pages(ingest_event_pages(spark, data_dir))


def orders_upsert_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order id at its latest fetched state."""
    return ingest.orders_upsert_from_pages(ingest_order_pages(spark, data_dir))


def order_event_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its event as it was when the order was placed."""
    return history.order_event_at_purchase(orders_upsert_from_pages(spark, data_dir), ingest_event_pages(spark, data_dir))


def order_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose state changed between fetches."""
    return ingest.order_state_changes(_t(spark, data_dir, "order_pages"))


def page_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of the fetched pages per API and seller."""
    return ingest.page_fetch_audit(_t(spark, data_dir, "event_pages"), _t(spark, data_dir, "order_pages"))


def seller_registry_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One registry entry per seller name."""
    return ingest.seller_registry_latest(_t(spark, data_dir, "seller_registry"))


# --- learned views ----------------------------------------------------------------------------

def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers grouped by their buying habits."""
    return models.buyer_segments(_features(spark, data_dir))


def buyer_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer home locations clustered into catchment areas."""
    return models.buyer_location_clusters(_features(spark, data_dir))


def sell_through_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's final sell-through forecast from its first two weeks of sales."""
    return models.sell_through_forecast(_features(spark, data_dir))


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's risk of being canceled or refunded."""
    latest_pages = ingest.orders_upsert_from_pages(ingest.ingest_order_pages(_t(spark, data_dir, "order_pages")))
    return models.cancellation_risk(models.order_outcomes(_t(spark, data_dir, "ticket_orders"), latest_pages))

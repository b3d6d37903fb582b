"""A very popular event must not land in one task, neither in the join nor in the reports above it."""

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from turnstile import schemas
from turnstile.operators import features as feat, insights, reports

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.shuffle.partitions": "64",
}
ROWS = 30_000


@contextmanager
def settings(spark, values):
    old = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up rows: a third of the paid orders belong to one event.
    order_values = {
        "id": F.concat(F.lit("o"), F.col("id").cast("string")),
        "event_id": F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(
            F.concat(F.lit("e"), (F.col("id") % 500).cast("string"))),
        "status": F.lit("COMPLETE"), "payment_status": F.lit("RECEIVED"),
        "tickets": F.lit("[{'amount': 1}]"), "created_at": F.lit("2024-01-01T10:00:00Z"),
        "postal": F.concat(F.lit("1"), F.lpad((F.col("id") % 900).cast("string"), 3, "0")),
        "real_price": F.lit(None).cast("double"),
    }
    orders = spark.range(ROWS).select(*[order_values.get(c, F.lit(None).cast("string")).alias(c)
                                        for c in schemas.column_names(schemas.TICKET_ORDERS)])
    event_values = {
        "id": F.when(F.col("id") == 500, F.lit("hot")).otherwise(F.concat(F.lit("e"), F.col("id").cast("string"))),
        "seller_category": F.lit("music"), "start": F.lit("2024-06-01T10:00:00Z"), "max_amount": F.lit(100.0),
        "max_per_order": F.lit(None).cast("bigint"), "min_per_order": F.lit(None).cast("bigint"),
        "hide_in_listing": F.lit(None).cast("boolean"),
    }
    events = spark.range(501).select(*[event_values.get(c, F.lit(None).cast("string")).alias(c)
                                       for c in schemas.column_names(schemas.TICKET_EVENTS)])
    return orders, events, spark.createDataFrame([("1000", 55.0, 12.0)], schemas.POSTAL_CENTROIDS)


def test_orders_of_a_hot_event_are_joined_in_several_tasks(spark, tables):
    with settings(spark, NO_BROADCAST):
        rows = feat.feature_rows(*tables).withColumn("task", F.spark_partition_id())
        by_task = [r["count"] for r in rows.where("event_id = 'hot'").groupBy("task").count().collect()]
        assert rows.count() == ROWS
    assert sum(by_task) == ROWS // 3 and max(by_task) <= ROWS // 6


@pytest.mark.parametrize("report", [reports.event_draw_profile, reports.sell_window_metrics, insights.top_postals_per_event])
def test_reports_shuffle_partial_results_by_event(spark, tables, report):
    with settings(spark, NO_BROADCAST):
        result = report(feat.report_rows(feat.feature_rows(*tables)))
        result.collect()
        plan = result._jdf.queryExecution().executedPlan().toString()
    # Read from the result down: an exchange by event stands between the grouping and the salted join.
    above_join = plan[:plan.index("SortMergeJoin")]
    assert "Exchange hashpartitioning(event_id" in above_join
    assert "partial_" in above_join[above_join.index("Exchange hashpartitioning(event_id"):]

"""Events whose id is on several different rows; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from turnstile import schemas
from turnstile.operators import features as feat, insights, reports
from turnstile.sources.tables import read_table

from .test_skew import NO_BROADCAST, settings


def table(spark, schema, rows):
    """Rows given as dicts; absent columns are NULL."""
    names = schemas.column_names(schema)
    return spark.createDataFrame([tuple(row.get(c) for c in names) for row in rows], schema)


def order(number, event, email="a@example.org", tickets=1):
    return {"id": f"o{number}", "event_id": event, "email": email, "status": "COMPLETE", "payment_status": "RECEIVED",
            "tickets": f"[{{'amount': {tickets}}}]", "created_at": "2024-01-01T10:00:00Z"}


def event(id, start, seller="s1", category="music", capacity=10.0):
    return {"id": id, "seller_id": seller, "seller_category": category, "start": start, "max_amount": capacity}


def test_an_internal_row_of_another_seller_makes_no_repeat_buyer(spark):
    events = table(spark, schemas.TICKET_EVENTS, [
        event("e1", "2024-02-01T10:00:00Z", "s1"), event("e2", "2024-03-01T10:00:00Z", "s2"),
        event("e1", "2024-02-01T10:00:00Z", "s2", "internal"), event("e3", "2024-04-01T10:00:00Z", "s2")])
    orders = table(spark, schemas.TICKET_ORDERS, [order(1, "e1"), order(2, "e2"), order(3, "e3"), order(4, "e3", "b@example.org")])
    features = feat.buyer_features(orders, events, spark.createDataFrame([], schemas.POSTAL_CENTROIDS))
    got = {r.event_id: (r.buyers, r.repeat_buyers) for r in insights.repeat_buyer_share(features, events).collect()}
    assert got == {"e1": (1, 0), "e2": (1, 0), "e3": (2, 1)}


def test_buyers_are_reduced_before_their_sellers_are_joined(spark):
    events = table(spark, schemas.TICKET_EVENTS, [event("e1", "2024-02-01T10:00:00Z")])
    features = spark.createDataFrame([("e1", "a@example.org")] * 3, "event_id string, email string")
    with settings(spark, NO_BROADCAST):
        result = insights.repeat_buyer_share(features, events)
        plan = result._jdf.queryExecution().optimizedPlan().toString()
    scan = next(line for line in reversed(plan.splitlines()) if "event_id" in line and "LogicalRDD" in line)
    above = plan[:plan.index(scan)].splitlines()
    assert [r.buyers for r in result.collect()] == [1]
    assert next(line for line in reversed(above) if "Aggregate" in line or "Join" in line).find("Aggregate [email") >= 0


@pytest.mark.parametrize("partitions", [1, 7])
def test_the_first_capacity_in_the_extract_decides(spark, out_dir, partitions):
    rows = [event("e1", "2024-02-01T10:00:00Z", capacity=c) for c in (None, 3.0, 100.0, 1.0)]
    table(spark, schemas.TICKET_EVENTS, rows).coalesce(1).write.parquet(f"{out_dir}/ticket_events.parquet")
    table(spark, schemas.TICKET_ORDERS, [order(n, "e1", tickets=2) for n in range(5)]).write.parquet(f"{out_dir}/ticket_orders.parquet")
    orders, events = (read_table(spark, out_dir, name, with_order=True) for name in ("ticket_orders", "ticket_events"))
    features = feat.feature_rows(orders.repartition(partitions), events.repartition(partitions, F.rand(1)),
                                 spark.createDataFrame([], schemas.POSTAL_CENTROIDS))
    assert [(r.max_amount, r.excess) for r in reports.oversold_events(features).collect()] == [(3.0, 37.0)]

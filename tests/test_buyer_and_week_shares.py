"""Repeat buyers and weekly sales shares against plain Python over the feature rows."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from turnstile.functions import instants
from turnstile.plans import jobs
from turnstile.sources.tables import read_table


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def rows(spark, folder):
    return jobs.buyer_features(spark, folder).select("event_id", "email", "start", "days_before_event", "ticket_count").collect()


def test_weekly_sales_share(spark, folder, rows):
    tickets, weeks = defaultdict(int), defaultdict(lambda: [0] * 53)
    for r in rows:
        if r.days_before_event is not None and r.days_before_event >= -730:
            tickets[r.event_id] += r.ticket_count
            if r.days_before_event >= 0:
                weeks[r.event_id][min(52, r.days_before_event // 7)] += r.ticket_count
    got = {r.event_id: r for r in jobs.event_weekly_sales_share(spark, folder).collect()}
    assert {e: r.total_tickets for e, r in got.items()} == dict(tickets)
    for event, total in tickets.items():
        assert got[event].weekly_share == pytest.approx([n / total if total else 0 for n in weeks[event]])


def test_repeat_buyer_share(spark, folder, rows):
    held = defaultdict(set)
    events = read_table(spark, folder, "ticket_events").withColumn("start", instants.parse_instant(F.col("start")))
    for r in events.select("id", "seller_id", "seller_category", "start").collect():
        if r.seller_category not in (None, "internal"):
            held[r.id].add((r.seller_id, r.start))
    visits, buyers, repeat = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in rows:
        if r.email is not None:
            buyers[r.event_id].add(r.email)
            for seller, start in held[r.event_id]:
                if seller is not None:
                    visits[r.email, seller].add((r.event_id, start))
    for (email, _), seen in visits.items():
        for event, start in seen:
            if start and any(other != event and before and before < start for other, before in seen):
                repeat[event].add(email)
    got = {r.event_id: (r.buyers, r.repeat_buyers, r.repeat_share) for r in jobs.repeat_buyer_share(spark, folder).collect()}
    assert got == {e: (len(b), len(repeat[e]), pytest.approx(len(repeat[e]) / len(b))) for e, b in buyers.items()}

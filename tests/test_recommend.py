"""Suggestions of coming events."""

import os
import random
from collections import defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from turnstile import schemas
from turnstile.operators import recommend
from turnstile.plans import jobs


SALES = "id string, email string, event_id string, seller_category string, event_postal_clean string, created_at timestamp"


def suggest(spark, sales, events):
    """Suggestions from (email, event, kind, created_at) and (event, kind, start)."""
    columns = schemas.column_names(schemas.TICKET_EVENTS)
    rows = [{"id": name, "seller_category": kind, "start": start, "location": "{'postal': '1000'}"} for name, kind, start in events]
    return recommend.event_recommendations(
        spark.createDataFrame([(str(i), email, event, kind, "1000", at) for i, (email, event, kind, at) in enumerate(sales)], SALES),
        spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schemas.TICKET_EVENTS),
        spark.createDataFrame([("1000", 55.0, 12.0)], "postal string, lat double, lon double"), "2026-01-01T00:00:00Z")


def test_all_coming_events_are_ranked(spark):
    # Made-up buyers of three kinds of events, with 40 coming events each; some hold tickets for most of their kind.
    rng = random.Random(5)
    kinds = ["concert", "match", "play"]
    coming = {f"{kind}-{n:02d}": kind for kind in kinds for n in range(40)}
    old, new = datetime(2025, 1, 5), datetime(2025, 12, 5)
    taste, held, sales = {}, defaultdict(set), []
    for n in range(60):
        email, kind = f"buyer{n}@example.org", kinds[n % 3]
        taste[email] = kind
        sales += [(email, f"{kind}-old{i}", kind, old) for i in range(50)]
        for other, share in ((kind, 0.95 if n < 6 else 0.1), (kinds[(n + 1) % 3], 0.9 if n < 3 else 0.02)):
            held[email] |= {e for e, k in coming.items() if k == other and rng.random() < share}
        sales += [(email, event, coming[event], new) for event in sorted(held[email])]

    def likelihood(emails, kind):
        later = [e for e in emails if held[e]]
        return sum(any(coming[x] == kind for x in held[e]) for e in later) / len(later)

    orders = {event: 1 + sum(event in h for h in held.values()) for event in coming}
    totals = {kind: sum(orders[e] for e, k in coming.items() if k == kind) for kind in kinds}
    expected = {}
    for email, own in taste.items():
        alike = [e for e, k in taste.items() if k == own]
        scores = {event: (0.8 * likelihood(alike, kind) + 0.2 * likelihood(taste, kind)) * orders[event] / totals[kind]
                  for event, kind in coming.items() if event not in held[email]}
        expected[email] = sorted((round(-score, 9), event) for event, score in scores.items() if score)[:5]
    got = defaultdict(list)
    for r in suggest(spark, sales, [(event, kind, "2026-02-01T20:00:00Z") for event, kind in coming.items()]).orderBy("email", "place").collect():
        got[r.email].append((round(-r.score, 9), r.event_id))
    assert {email: sorted(offers) for email, offers in got.items()} == expected


def test_suggestions_follow_what_similar_buyers_did_next(spark):
    # Made-up buyers: those of concerts go on to concerts, those of matches to matches.
    features, sales = [], "id string, email string, event_id string, seller_category string, event_postal_clean string, created_at timestamp"
    for kind in ("concert", "match"):
        for n in range(30):
            email = f"{kind}{n}@example.org"
            features.append((f"{email}-1", email, f"{kind}-old", kind, "1000", datetime(2025, 1, 5)))
            if n % 2:
                features.append((f"{email}-2", email, f"{kind}-a", kind, "1000", datetime(2025, 12, 5)))
    columns = schemas.column_names(schemas.TICKET_EVENTS)

    def event(name, kind, start):
        values = {"id": name, "seller_category": kind, "start": start, "location": "{'postal': '1000'}"}
        return tuple(values.get(c) for c in columns)

    events = [event(f"{kind}-{name}", kind, start) for kind in ("concert", "match")
              for name, start in (("old", "2025-02-01T20:00:00Z"), ("a", "2026-02-01T20:00:00Z"), ("b", "2026-03-01T20:00:00Z"))]
    got = recommend.event_recommendations(
        spark.createDataFrame(features, sales), spark.createDataFrame(events, schemas.TICKET_EVENTS),
        spark.createDataFrame([("1000", 55.0, 12.0)], "postal string, lat double, lon double"), "2026-01-01T00:00:00Z")
    offers = defaultdict(list)
    for r in got.orderBy("email", "place").collect():
        offers[r.email].append(r.event_id)
    assert len(offers) == 60
    assert offers["concert0@example.org"][0] == "concert-a"
    assert offers["match0@example.org"][0] == "match-a"
    # Who has a ticket for an event is not offered it again.
    assert all("concert-a" not in offers[f"concert{n}@example.org"] for n in range(1, 30, 2))


def test_whole_tables(spark, data_root):
    got = jobs.event_recommendations(spark, os.path.join(data_root, "odd"))
    row = got.agg(F.count("*").alias("n"), F.count_distinct("email", "event_id").alias("pairs"), F.max("place").alias("place")).first()
    assert row.n == row.pairs > 0 and row.place <= 5

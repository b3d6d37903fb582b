"""Purchase bursts, order-event matches and related events, against plain Python."""

import os
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from turnstile import schemas, workspace
from turnstile.functions import instants, literals
from turnstile.operators import related
from turnstile.operators.related import related_events
from turnstile.plans import jobs
from turnstile.sources.tables import read_table
from turnstile.streaming import bursts, matches

PAID = ("RECEIVED", "LOCAL-RECEIVED", "POS-RECEIVED")


def _land(df, folder, pieces, seed):
    """Write ``df`` as files of rows that have nothing in common; return the folder."""
    dealt = df.withColumn("_piece", F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(pieces)))
    for piece in range(pieces):
        dealt.where(F.col("_piece") == piece).drop("_piece").coalesce(1).write.mode("append").parquet(folder)
    return folder


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _expected_bursts(orders):
    parsed = orders.distinct().select("email", "event_id", "status", "payment_status", instants.parse_instant(F.col("created_at")).alias("at"),
                                      literals.ticket_count(F.col("tickets")).alias("tickets"))
    buyers = defaultdict(list)
    for r in parsed.collect():
        if r.status == "COMPLETE" and r.payment_status in PAID and r.email is not None and r.at is not None:
            buyers[r.email].append(r)
    found = set()
    for email, rows in buyers.items():
        rows.sort(key=lambda r: r["at"])
        runs = [[rows[0]]]
        for row in rows[1:]:
            if row["at"] - runs[-1][-1]["at"] < timedelta(days=1):
                runs[-1].append(row)
            else:
                runs.append([row])
        found |= {(email, run[0]["at"], run[-1]["at"], len(run), len({r.event_id for r in run} - {None}), sum(r.tickets for r in run))
                  for run in runs if len(run) > 1}
    return found


@pytest.mark.parametrize("pieces", [1, 4])
def test_bursts_are_the_same_for_any_batching(spark, data_root, out_dir, pieces):
    orders = read_table(spark, os.path.join(data_root, "odd"), "ticket_orders")
    landing = os.path.join(out_dir, "landing")
    table, progress = os.path.join(out_dir, "table"), os.path.join(out_dir, "progress")
    # Everything arrives a second time after a restart, which changes nothing.
    for seed in range(2):
        _land(orders, landing, pieces, seed)
        bursts.start_purchase_days(_stream(spark, landing, orders.schema), table, progress).awaitTermination()
    got = bursts.purchase_bursts(spark, table).collect()
    expected = _expected_bursts(orders)
    assert len(got) == len(expected) > 0 and set(map(tuple, got)) == expected


def test_late_orders_extend_and_join_bursts(spark, out_dir):
    # Made-up paid orders of one buyer; exactly 24 hours between two orders part them.
    batches = [["2024-01-01T10:00:00Z", "2024-01-01T11:00:00Z", "2024-01-03T09:00:00Z", "2024-01-03T09:30:00Z", "2024-01-04T09:30:00Z"],
               ["2024-01-02T10:30:00Z"], ["1969-12-31T23:00:00Z", "1970-01-01T22:59:59Z"]]
    names = schemas.column_names(schemas.TICKET_ORDERS)
    landing, table = os.path.join(out_dir, "landing"), os.path.join(out_dir, "table")
    sizes = []
    for batch in batches:
        rows = [tuple({"id": at, "email": "a", "status": "COMPLETE", "payment_status": "RECEIVED", "created_at": at}.get(n) for n in names)
                for at in batch]
        spark.createDataFrame(rows, schemas.TICKET_ORDERS).coalesce(1).write.mode("append").parquet(landing)
        bursts.start_purchase_days(_stream(spark, landing, schemas.TICKET_ORDERS), table, os.path.join(out_dir, "progress")).awaitTermination()
        sizes.append([r.orders for r in bursts.purchase_bursts(spark, table).orderBy("burst_start").collect()])
    assert sizes == [[2, 2], [5], [2, 5]]


@pytest.mark.parametrize("ahead", ["orders", "events", "neither"])
def test_matches_do_not_depend_on_which_pages_come_first(spark, data_root, out_dir, ahead):
    folder = os.path.join(data_root, "odd")
    pages = {"orders": read_table(spark, folder, "order_pages"), "events": read_table(spark, folder, "event_pages")}
    landing = {kind: os.path.join(out_dir, kind) for kind in pages}
    table, progress = os.path.join(out_dir, "table"), os.path.join(out_dir, "progress")

    def run():
        streams = [_stream(spark, landing[kind], pages[kind].schema) for kind in ("orders", "events")]
        matches.start_arrivals(*streams, table, progress).awaitTermination()

    late = {"orders": "events", "events": "orders"}.get(ahead)
    for kind, df in pages.items():
        _land(df.limit(0) if kind == late else df, landing[kind], 2, 0)
    run()
    if late:
        waiting = matches.order_event_matches(spark, table).where("ready_at is null").count()
        assert waiting == matches.order_event_matches(spark, table).count() and (waiting > 0) == (late == "events")
        _land(pages[late], landing[late], 3, 1)
        run()

    orders, events = {}, {}
    for page in pages["orders"].where("http_status = 200").collect():
        for doc in page.docs or []:
            if doc and doc["_id"] is not None and doc.eventId is not None:
                pair = (doc["_id"], doc.eventId)
                orders[pair] = min(orders.get(pair, page.fetched_at), page.fetched_at)
    for page in pages["events"].where("http_status = 200").collect():
        for row in page.rows or []:
            if row and row["_id"] is not None:
                events[row["_id"]] = min(events.get(row["_id"], page.fetched_at), page.fetched_at)
    expected = {(*pair, at, events.get(pair[1]), max(at, events[pair[1]]) if pair[1] in events else None) for pair, at in orders.items()}
    got = matches.order_event_matches(spark, table).collect()
    assert len(got) == len(expected) > 0 and set(map(tuple, got)) == expected


def _solved(links, start):
    """The walk's long-run shares from the dense system of equations, for the events."""
    nodes = sorted({("event", e) for e, _ in links} | {("buyer", b) for _, b in links})
    place = {node: i for i, node in enumerate(nodes)}
    step = np.zeros((len(nodes), len(nodes)))
    for event, buyer in set(links):
        step[place["buyer", buyer], place["event", event]] = step[place["event", event], place["buyer", buyer]] = 1
    step /= step.sum(axis=0)
    home = np.zeros(len(nodes))
    home[place["event", start]] = 0.15
    shares = np.linalg.solve(np.eye(len(nodes)) - 0.85 * step, home)
    return {name: shares[place[kind, name]] for kind, name in nodes if kind == "event"}


def _check_scores(got, expected):
    assert len(got) == len(expected) and {r.event_id for r in got} == set(expected)
    for r in got:
        assert r.score == pytest.approx(expected[r.event_id], rel=1e-4, abs=1e-15)
    assert sum(r.score for r in got) == pytest.approx(1 / 1.85, rel=1e-4)


def test_related_events_of_a_long_chain(spark):
    links = [(f"e{i}", f"b{i}") for i in range(5)] + [(f"e{i + 1}", f"b{i}") for i in range(4)] + [("e0", "b9"), ("apart", "b10"), ("apart", "b11")]
    rows = spark.createDataFrame([*links, links[3], ("e0", None), ("e0", None)], "event_id string, email string")
    # The repeated row makes e3 the event with the most rows, but no closer to anything; rows without an email don't count.
    got = related_events(rows).collect()
    _check_scores(got, _solved(links, "e3"))
    assert {r.event_id for r in got if r.score == 0} == {"apart"}
    assert related_events(rows.limit(0)).collect() == []


def test_rounds_of_related_events_move_numbers_only(spark, monkeypatch):
    # Made-up buyers: b0 and b1 go to several events, the others to one.
    links = [("e0", "b0"), ("e1", "b0"), ("e1", "b1"), ("e2", "b1"), ("e0", "b2"), ("e0", "b3"), ("e2", "b4"), ("apart", "b5")]
    stored = {}

    def materialize(df, purpose):
        table = workspace.materialize(df, purpose)
        stored.setdefault(purpose, (table.count(), {kind for _, kind in table.dtypes}))
        return table

    monkeypatch.setattr(related, "materialize", materialize)
    got = related_events(spark.createDataFrame(links, "event_id string, email string")).collect()
    _check_scores(got, _solved(links, "e0"))
    assert stored["audience-links"] == (4, {"bigint"}) and stored["audience-walk"] == (4, {"bigint", "double"})


def test_related_events_of_stored_orders(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = [(r.event_id, r.email) for r in jobs.buyer_features(spark, folder).where("email is not null").select("event_id", "email").collect()]
    counts = defaultdict(int)
    for event, _ in rows:
        counts[event] += 1
    _check_scores(jobs.related_events(spark, folder).collect(), _solved(rows, min(counts, key=lambda e: (-counts[e], e))))

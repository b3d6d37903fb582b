"""Every other query against a plain-Python computation over the odd table (nulls, repeats, bad cells)."""

import math
import os
import re
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from turnstile.plans import jobs

from . import brute

PAID = brute.PAID


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def raw(odd):
    return {t: pq.read_table(os.path.join(odd, f"{t}.parquet")).to_pylist()
            for t in ["ticket_orders", "ticket_events", "postal_centroids", "seller_registry",
                      "order_pages", "event_pages"]}


@pytest.fixture(scope="module")
def feats(raw):
    return brute.buyer_features(raw["ticket_orders"], raw["ticket_events"], raw["postal_centroids"])


def _naive(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def _close(a, b):
    a, b = _naive(a), _naive(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _by_key(df, key):
    out = {}
    for r in df.collect():
        k = tuple(r[c] for c in key) if isinstance(key, (list, tuple)) else r[key]
        assert k not in out, f"duplicate key {k}"
        out[k] = r.asDict()
    return out


def _check(df, key, expected):
    got = _by_key(df, key)
    assert set(got) == set(expected), (set(got) ^ set(expected))
    for k, want in expected.items():
        for col, value in want.items():
            assert _close(got[k][col], value), (k, col, got[k][col], value)


def _paid(o):
    return o["status"] == "COMPLETE" and o["payment_status"] in PAID


def test_literal_cells(spark):
    from pyspark.sql import functions as F

    from turnstile.functions import literals
    # Made-up cells covering the odd shapes.
    cells = [
        "[{'amount': 2, 'name': 'None of these', 'active': True}]",
        "[{'amount': 1, 'name': 'Standard\\xa0(fee)'}, {'amount': 2.0}]",
        "{'amount': 3, 'name': 'single'}",
        "[{'amount': 1, 'name': 'cut'}",
        "[{'amount': None}, {'name': 'no amount'}, {'amount': '2'}]",
        "[{'amount': 2,},]",
        "[{'amount': 1, 'name': \"it's True\"}]",
        "nan", "", None, "[]", "[{'amount': 5}, ']",
    ]
    df = spark.createDataFrame([(c,) for c in cells], "t string")
    got = [r[0] for r in df.select(literals.ticket_count(F.col("t"))).collect()]
    assert got == [brute.ticket_count(c) for c in cells] == [2, 3, 3, 0, 0, 2, 1, 0, 0, 0, 0, 0]
    names = df.select(F.transform(literals.parse_literal(F.col("t"), "array<struct<name:string>>"),
                                  lambda x: x["name"]).alias("n")).collect()
    assert names[0]["n"] == ["None of these"] and names[1]["n"] == ["Standard\xa0(fee)", None]
    assert names[6]["n"] == ["it's True"]


def test_instants_and_postals(spark):
    from pyspark.sql import functions as F

    from turnstile.functions import geo, instants
    texts = ["2024-05-14T20:06:15.000Z", "2024-05-09T16:13:31+02:00", "2024-05-09 16:13:31", "2024-05-09T16:13:31Z",
             "", "31/12/2024 20:00", "n/a", "TBA", "0000-00-00T00:00:00Z", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(instants.parse_instant(F.col("t"))).collect()]
    assert [_naive(g) for g in got] == [_naive(brute.instant(t)) for t in texts]
    postals = ["2100", "2100.0", " 2100 ", "DK-2100", "2100.abc", "800.0", "21000", "", None, "２１００", " 2100"]
    pdf = spark.createDataFrame([(p,) for p in postals], "p string")
    got = [r[0] for r in pdf.select(geo.clean_postal(F.col("p"))).collect()]
    assert got == ["2100", "2100", "2100", None, "2100", None, None, None, None, None, "2100"]


def test_filter_funnel_and_join_audit(spark, odd, raw, feats):
    orders, events = raw["ticket_orders"], raw["ticket_events"]
    ext = [e for e in events if e["seller_category"] is not None and e["seller_category"] != "internal"]
    signal = [f for f in feats if f["days_before_event"] is not None and f["days_before_event"] >= -730]
    expected = {
        "paid_orders": dict(before=len(orders), after=sum(map(_paid, orders))),
        "external_events": dict(before=len(events), after=len(ext)),
        "noise_filter": dict(before=len(feats), after=len(signal)),
    }
    for v in expected.values():
        v["removed"] = v["before"] - v["after"]
    _check(jobs.filter_funnel(spark, odd), "step", expected)
    ext_ids = {e["id"] for e in ext}
    unmatched = sum(1 for o in orders if _paid(o) and o["event_id"] not in ext_ids)
    r = jobs.join_audit(spark, odd).first()
    assert (r["joined_orders"], r["unmatched_orders"]) == (len(feats), unmatched)


def test_order_summary_and_top_ticket_counts(spark, odd, raw):
    paid = [o for o in raw["ticket_orders"] if _paid(o)]
    counts = [brute.ticket_count(o["tickets"]) for o in paid]
    times = [t for t in (brute.instant(o["created_at"]) for o in paid) if t]
    r = jobs.order_summary(spark, odd).first()
    assert _close(r["avg_ticket_count"], sum(counts) / len(counts))
    assert _close(r["first_order_at"], min(times)) and _close(r["last_order_at"], max(times))
    top = sorted(Counter(counts).items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r["rank"], r["ticket_count"], r["orders"]) for r in jobs.top_ticket_counts(spark, odd).orderBy("rank").collect()]
    assert got == [(i + 1, k, v) for i, (k, v) in enumerate(top)]


def test_lead_time_describe_and_geo(spark, odd, feats):
    days = [f["days_before_event"] for f in feats if f["days_before_event"] is not None]
    r = jobs.lead_time_describe(spark, odd).first()

    def rnd(x):
        return brute.round_half_even(x, 1)

    assert r["n"] == len(days)
    assert _close(r["mean"], rnd(sum(days) / len(days))) and _close(r["std"], rnd(statistics.stdev(days)))
    assert _close(r["p25"], rnd(brute.quantile(days, 0.25))) and _close(r["p75"], rnd(brute.quantile(days, 0.75)))
    assert _close(r["min"], float(min(days))) and _close(r["max"], float(max(days)))
    g = jobs.geo_coverage(spark, odd).first()
    n = len(feats)
    assert _close(g["pct_buyer_postal"], 100.0 * sum(f["buyer_postal_clean"] is not None for f in feats) / n)
    assert _close(g["pct_distance"], 100.0 * sum(f["distance_km"] is not None for f in feats) / n)
    hist = Counter(f["distance_bucket"] for f in feats if f["distance_bucket"])
    got = [(r["distance_bucket"], r["band_order"], r["orders"]) for r in jobs.distance_histogram(spark, odd).collect()]
    assert got == [(label, i + 1, hist.get(label, 0)) for i, (_, _, label) in enumerate(brute.BANDS)]
    size = jobs.feature_table_size(spark, odd).first()
    assert (size["orders"], size["events"]) == (n, len({f["event_id"] for f in feats}))


def test_column_completeness(spark, odd, raw):
    expected = {}
    for t in ["ticket_events", "ticket_orders"]:
        rows = raw[t]
        for c in rows[0]:
            present = sum(1 for r in rows if r[c] is not None and not (isinstance(r[c], float) and math.isnan(r[c])))
            expected[(t, c)] = dict(rows=len(rows), non_null=present)
    _check(jobs.column_completeness(spark, odd), ["table_name", "column_name"], expected)


def test_orders_describe(spark, odd, raw):
    prices = [o["real_price"] for o in raw["ticket_orders"] if o["real_price"] is not None and not math.isnan(o["real_price"])]
    postals = Counter(o["postal"] for o in raw["ticket_orders"] if o["postal"] is not None)
    top, freq = sorted(postals.items(), key=lambda kv: (-kv[1], kv[0]))[0]
    expected = {
        "real_price": dict(n=len(prices), mean=sum(prices) / len(prices), std=statistics.stdev(prices),
                           min=min(prices), p25=brute.quantile(prices, 0.25), p50=brute.quantile(prices, 0.5),
                           p75=brute.quantile(prices, 0.75), max=max(prices), unique=None, top=None, freq=None),
        "postal": dict(n=sum(postals.values()), unique=len(postals), top=top, freq=freq, mean=None),
    }
    _check(jobs.orders_describe(spark, odd), "column_name", expected)


def test_top_event_cities_and_orders_per_category(spark, odd, raw, feats):
    cities = Counter(brute.location_field(e["location"], "city") for e in raw["ticket_events"]
                     if e["seller_category"] is not None and e["seller_category"] != "internal")
    cities.pop(None, None)
    top = sorted(cities.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r["rank"], r["event_city"], r["events"]) for r in jobs.top_event_cities(spark, odd).orderBy("rank").collect()]
    assert got == [(i + 1, c, n) for i, (c, n) in enumerate(top)]
    cats = sorted(Counter(f["seller_category"] for f in feats).items(), key=lambda kv: (-kv[1], kv[0]))
    assert [(r[0], r[1]) for r in jobs.orders_per_category(spark, odd).collect()] == cats


def test_validations(spark, odd, raw):
    def event_problems(e):
        start, sell = brute.instant(e["start"]), brute.instant(e["sell_start"])
        loc = brute.literal(e["location"]) if e["location"] is not None else None
        checks = [("bad_start", start is None), ("bad_sell_start", e["sell_start"] is not None and sell is None),
                  ("sell_after_start", start is not None and sell is not None and sell > start),
                  ("bad_location", not isinstance(loc, dict)),
                  ("no_capacity", e["max_amount"] is None or math.isnan(e["max_amount"])),
                  ("no_category", e["seller_category"] is None)]
        return [n for n, bad in checks if bad]

    def order_problems(o):
        cell = brute.literal(o["tickets"]) if o["tickets"] is not None else None
        items = [cell] if isinstance(cell, dict) else cell
        bad_tickets = not isinstance(items, list) or any(
            not isinstance(i, dict) or not isinstance(i.get("amount"), (int, float)) or isinstance(i.get("amount"), bool)
            for i in items)
        checks = [("no_event_id", o["event_id"] is None), ("bad_created_at", brute.instant(o["created_at"]) is None),
                  ("bad_tickets", bad_tickets), ("bad_postal", brute.clean_postal(o["postal"]) is None),
                  ("bad_price", o["real_price"] is None or math.isnan(o["real_price"]))]
        return [n for n, bad in checks if bad]

    for name, rows, fn in [("event_validation", raw["ticket_events"], event_problems),
                           ("order_validation", raw["ticket_orders"], order_problems)]:
        expected = sorted((r["id"], tuple(fn(r))) for r in rows if fn(r))
        got = sorted((r["id"], tuple(r["problems"])) for r in getattr(jobs, name)(spark, odd).collect())
        assert got == expected, name


def test_ticket_cell_audit(spark, odd, raw):
    counts = Counter()
    for o in raw["ticket_orders"]:
        cell = o["tickets"]
        value = brute.literal(cell) if cell is not None else None
        if cell is None:
            counts["null"] += 1
        elif isinstance(value, list):
            counts["list" if value else "empty_list"] += 1
        elif isinstance(value, dict):
            counts["single_item"] += 1
        else:
            counts["unreadable"] += 1
        items = [value] if isinstance(value, dict) else value if isinstance(value, list) else []
        counts["items_without_amount"] += sum(
            1 for i in items if not isinstance(i, dict) or not isinstance(i.get("amount"), (int, float))
            or isinstance(i.get("amount"), bool))
    got = {r["kind"]: r["count"] for r in jobs.ticket_cell_audit(spark, odd).collect()}
    kinds = ["list", "empty_list", "single_item", "unreadable", "null", "items_without_amount"]
    assert got == {k: counts.get(k, 0) for k in kinds}


def test_timestamp_parse_audit(spark, odd, raw):
    zoned = re.compile(r".*(Z|[+-]\d{2}(:?\d{2})?)$")
    expected = {}
    for t, cols in [("ticket_events", ["start", "end", "sell_start", "sell_end", "created_at", "updated_at"]),
                    ("ticket_orders", ["created_at"])]:
        rows = raw[t]
        for c in cols:
            forms = Counter()
            for r in rows:
                v = r[c]
                if v is None:
                    forms["nulls"] += 1
                elif brute.instant(v) is None:
                    forms["unreadable"] += 1
                elif zoned.match(v):
                    forms["with_offset"] += 1
                else:
                    forms["without_zone"] += 1
            expected[(t, c)] = dict(rows=len(rows), **{k: forms.get(k, 0) for k in
                                                       ["nulls", "unreadable", "with_offset", "without_zone"]})
    _check(jobs.timestamp_parse_audit(spark, odd), ["table_name", "column_name"], expected)


def test_first_address_links_and_unpacking(spark, odd, raw):
    firsts = {}
    for o in raw["ticket_orders"]:
        if o["name"] is None:
            continue
        t = brute.instant(o["created_at"])
        key = (t is None, t or datetime.min.replace(tzinfo=timezone.utc), o["id"])
        cur = firsts.setdefault(o["name"], {"city": None, "postal": None})
        for c in ("city", "postal"):
            if o[c] is not None and (cur[c] is None or key < cur[c][0]):
                cur[c] = (key, o[c])
    expected = {n: {c: (v[1] if v else None) for c, v in d.items()} for n, d in firsts.items()}
    _check(jobs.buyer_first_address(spark, odd), "name", expected)

    ids = {e["id"] for e in raw["ticket_events"]}
    links = set()
    for e in raw["ticket_events"]:
        value = brute.literal(e["child_events"]) if e["child_events"] is not None else None
        if isinstance(value, list):
            links |= {(e["id"], c) for c in value if c is not None}
    got = {(r["parent_id"], r["child_id"]): r["child_known"] for r in jobs.child_event_links(spark, odd).collect()}
    assert got == {k: k[1] in ids for k in links}

    types = []
    for e in raw["ticket_events"]:
        value = brute.literal(e["tickets"]) if e["tickets"] is not None else None
        value = [value] if isinstance(value, dict) else value if isinstance(value, list) else []
        types += [(e["id"], i + 1, t.get("_id"), t.get("name"), t.get("amount")) for i, t in enumerate(value)]
    got = sorted((r["event_id"], r["position"], r["ticket_type_id"], r["name"], r["amount"])
                 for r in jobs.event_ticket_types(spark, odd).collect())
    assert got == sorted(types)


def test_feature_breakdowns(spark, odd, feats):
    by_event_postal = Counter((f["event_id"], f["buyer_postal_clean"]) for f in feats if f["buyer_postal_clean"])
    per_event = defaultdict(list)
    for (eid, p), n in by_event_postal.items():
        per_event[eid].append((-n, p))
    expected = {}
    for eid, items in per_event.items():
        for rank, (neg, p) in enumerate(sorted(items)[:3], 1):
            expected[(eid, rank)] = dict(buyer_postal_clean=p, orders=-neg)
    _check(jobs.top_postals_per_event(spark, odd), ["event_id", "rank"], expected)

    grid = Counter((f["purchase_day_of_week"], f["purchase_hour"]) for f in feats if f["purchase_hour"] is not None)
    got = {(r[0], r[1]): r[2] for r in jobs.purchase_hour_weekday_grid(spark, odd).collect()}
    assert got == {(d, h): grid.get((d, h), 0) for d in range(7) for h in range(24)}

    buyers = defaultdict(list)
    for f in feats:
        if f["email"] is not None:
            buyers[f["email"]].append(f)
    expected = {}
    for email, rows in buyers.items():
        times = [r["created_at"] for r in rows if r["created_at"] is not None]
        expected[email] = dict(orders=len(rows), events=len({r["event_id"] for r in rows}),
                               tickets=sum(r["ticket_count"] for r in rows),
                               first_order_at=min(times) if times else None, last_order_at=max(times) if times else None)
    _check(jobs.buyer_activity(spark, odd), "email", expected)

    months = defaultdict(set)
    for f in feats:
        if f["email"] is not None and f["created_at"] is not None:
            t = f["created_at"]
            months[f["email"]].add(t.year * 12 + t.month - 1)
    cohorts = defaultdict(Counter)
    sizes = Counter()
    for email, ms in months.items():
        first = min(ms)
        sizes[first] += 1
        for m in ms:
            cohorts[first][m - first] += 1
    expected = {(f"{c // 12:04d}-{c % 12 + 1:02d}", k): dict(buyers=n, cohort_size=sizes[c])
                for c, ks in cohorts.items() for k, n in ks.items()}
    _check(jobs.buyer_cohort_retention(spark, odd), ["cohort_month", "months_since"], expected)


def test_audience_components(spark, odd, feats):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for f in feats:
        parent.setdefault(f["event_id"], f["event_id"])
    by_email = defaultdict(set)
    for f in feats:
        if f["email"] is not None:
            by_email[f["email"]].add(f["event_id"])
    for evs in by_email.values():
        evs = sorted(evs)
        for e in evs[1:]:
            a, b = find(evs[0]), find(e)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for e in parent:
        members[find(e)].append(e)
    expected = {}
    for group in members.values():
        for e in group:
            expected[e] = dict(component_id=min(group), component_size=len(group))
    _check(jobs.audience_components(spark, odd), "event_id", expected)


def test_sketches_within_bounds(spark, odd, feats):
    rows = [f for f in feats if f["days_before_event"] is not None and f["days_before_event"] >= -730]
    by_event = defaultdict(list)
    for f in rows:
        by_event[f["event_id"]].append(f["days_before_event"])
    got = _by_key(jobs.approx_lead_time_quantiles(spark, odd), "event_id")
    assert set(got) == set(by_event)
    for eid, days in by_event.items():
        xs = sorted(days)
        n = len(xs)
        for q, col in [(0.25, "p25_days"), (0.5, "p50_days"), (0.75, "p75_days")]:
            v = got[eid][col]
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (eid, col)

    emails = defaultdict(set)
    for f in feats:
        if f["email"] is not None:
            emails[f["event_id"]].add(f["email"])
    got = _by_key(jobs.approx_distinct_buyers_per_event(spark, odd), "event_id")
    assert set(got) == set(emails)
    for eid, es in emails.items():
        est, exact = got[eid]["approx_buyers"], len(es)
        assert est == exact if exact < 100 else abs(est - exact) <= 0.1 * exact

    postals = Counter(f["buyer_postal_clean"] for f in feats if f["buyer_postal_clean"])
    n = sum(postals.values())
    got = _by_key(jobs.approx_top_buyer_postals(spark, odd), "buyer_postal_clean")
    assert {p for p, c in postals.items() if c >= 0.01 * n} <= set(got)
    assert all(postals[p] >= 0.009 * n and abs(r["est_orders"] - postals[p]) <= 0.001 * n for p, r in got.items())


def test_small_reports(spark, odd, feats):
    rows = [f for f in feats if f["days_before_event"] is not None and f["days_before_event"] >= -730]
    by_event = defaultdict(list)
    for f in rows:
        by_event[f["event_id"]].append(f)
    expected = {}
    for eid, rs in by_event.items():
        total = sum(r["ticket_count"] for r in rs)
        first = sum(r["ticket_count"] for r in rs if r["days_from_sell_start"] is not None
                    and 0 <= r["days_from_sell_start"] <= 6)
        last = sum(r["ticket_count"] for r in rs if 0 <= r["days_before_event"] <= 2)
        expected[eid] = dict(total_tickets=total, pct_first_week=first / total if total else 0.0,
                             pct_last_3_days=last / total if total else 0.0)
    _check(jobs.early_and_final_sales_share(spark, odd), "event_id", expected)

    expected = {}
    for eid, rs in by_event.items():
        per_day = Counter()
        for r in rs:
            per_day[r["days_before_event"]] += r["ticket_count"]
        total = sum(per_day.values())
        for d in per_day:
            cum = sum(v for k, v in per_day.items() if k >= d)
            expected[(eid, d)] = dict(tickets=per_day[d], cum_tickets=cum, cum_share=cum / total if total else None)
    _check(jobs.event_daily_sales_curve(spark, odd), ["event_id", "days_before_event"], expected)

    reach = defaultdict(list)
    for f in rows:
        if f["distance_km"] is not None:
            reach[f["seller_category"]].append(f["distance_km"])
    expected = {c: dict(orders_with_distance=len(k), avg_distance_km=sum(k) / len(k),
                        median_distance_km=brute.quantile(k, 0.5), p80_distance_km=brute.quantile(k, 0.8),
                        max_distance_km=max(k), pct_under_30km=sum(x < 30 for x in k) / len(k))
                for c, k in reach.items()}
    _check(jobs.category_reach(spark, odd), "seller_category", expected)


def test_event_rank_in_category(spark, odd, feats):
    profile = brute.event_draw_profile(feats)
    by_cat = defaultdict(list)
    for eid, rec in profile.items():
        by_cat[rec["seller_category"]].append((-rec["total_tickets"], eid))
    expected = {}
    for cat, items in by_cat.items():
        for rank, (neg, eid) in enumerate(sorted(items), 1):
            expected[eid] = dict(seller_category=cat, total_tickets=-neg, rank_in_category=rank)
    _check(jobs.event_rank_in_category(spark, odd), "event_id", expected)


def test_sales_timing(spark, odd, feats):
    rows = [f for f in feats if f["days_before_event"] is not None and f["days_before_event"] >= -730]
    by_event = defaultdict(list)
    for f in rows:
        by_event[f["event_id"]].append(f)

    def within(v, lo, hi):
        return v is not None and lo <= v <= hi

    expected = {}
    for eid, rs in by_event.items():
        total = sum(r["ticket_count"] for r in rs)
        first = sum(r["ticket_count"] for r in rs if within(r["days_from_sell_start"], 0, 6))
        week = sum(r["ticket_count"] for r in rs if within(r["days_before_event"], 0, 6))
        last3 = sum(r["ticket_count"] for r in rs if within(r["days_before_event"], 0, 2))
        expected[eid] = dict(total_tickets=total, pct_first_week=first / total if total else 0.0,
                             pct_last_week=week / total if total else 0.0,
                             pct_last_3_days=last3 / total if total else 0.0)
    _check(jobs.event_sales_timing(spark, odd), "event_id", expected)
    cats = defaultdict(list)
    for eid, rec in expected.items():
        cats[brute.event_draw_profile(by_event_rows(rows, eid))[eid]["seller_category"]].append(rec)
    want = {c: dict(n_events=len(recs), **{k: brute.round_half_even(sum(r[k] for r in recs) / len(recs), 3)
                                           for k in ["pct_first_week", "pct_last_week", "pct_last_3_days"]})
            for c, recs in cats.items()}
    _check(jobs.category_sales_timing(spark, odd), "seller_category", want)


def by_event_rows(rows, eid):
    return [r for r in rows if r["event_id"] == eid]


def test_components_of_a_long_chain(spark):
    from turnstile.operators.audience import audience_components
    # Made-up chain: buyer i bought events i and i+1, so all 40 events form one component.
    rows = [(f"b{i}", f"e{i:03d}") for i in range(39)] + [(f"b{i}", f"e{i + 1:03d}") for i in range(39)]
    rows.append(("solo", "z999"))
    df = spark.createDataFrame(rows, "email string, event_id string")
    got = {r["event_id"]: (r["component_id"], r["component_size"]) for r in audience_components(df).collect()}
    assert got["z999"] == ("z999", 1)
    assert all(got[f"e{i:03d}"] == ("e000", 40) for i in range(40))


def test_flatten_structs(spark):
    from turnstile.operators.ingest import flatten_structs
    # Made-up nested record.
    df = spark.createDataFrame([((1, ("x", 2.0)), [1, 2])], "a struct<b:int, c:struct<d:string, e:double>>, l array<int>")
    flat = flatten_structs(df)
    assert flat.columns == ["a.b", "a.c.d", "a.c.e", "l"]
    assert tuple(flat.first()) == (1, "x", 2.0, [1, 2])

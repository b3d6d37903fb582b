"""Plain-Python versions of the feature table and reports, used to check the Spark plans.

They follow the written definitions row by row with the standard library
(``ast.literal_eval``, ``datetime.fromisoformat``) and share no code with the
package, so a mistake in one is unlikely to be repeated in the other.
"""

from __future__ import annotations

import ast
import math
import re
import statistics
from collections import defaultdict
from datetime import datetime, timezone

ISO = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?")
PAID = {"RECEIVED", "LOCAL-RECEIVED", "POS-RECEIVED"}
BANDS = [(0, 10, "<10km"), (10, 30, "10-30km"), (30, 50, "30-50km"), (50, 100, "50-100km"),
         (100, 200, "100-200km"), (200, 9999, ">200km")]


def instant(text):
    if text is None or not ISO.fullmatch(text):
        return None
    t = text.replace(" ", "T", 1)
    frac = re.search(r"\.(\d+)", t)
    if frac and len(frac.group(1)) > 6:
        t = t.replace(frac.group(0), "." + frac.group(1)[:6])
    try:
        dt = datetime.fromisoformat(t.replace("Z", "+00:00"))
    except ValueError:
        return None
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def literal(text):
    if text is None:
        return None
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None


def ticket_count(text):
    value = literal(text)
    if isinstance(value, dict):
        value = [value]
    if not isinstance(value, list):
        return 0
    total = 0.0
    for item in value:
        if not isinstance(item, dict):
            return 0
        amount = item.get("amount")
        if isinstance(amount, (int, float)) and not isinstance(amount, bool) and not math.isnan(amount):
            total += amount
    return int(total)


def location_field(text, key):
    value = literal(text)
    if not isinstance(value, dict):
        return None
    v = value.get(key)
    if v is None:
        return None
    v = v if isinstance(v, str) else repr(v) if isinstance(v, float) else str(v)
    return v or None


def clean_postal(value):
    if value is None:
        return None
    s = re.sub(r"^\s+|\s+$", "", str(value)).split(".")[0]
    return s if len(s) == 4 and all("0" <= ch <= "9" for ch in s) else None


def floor_days(later, earlier):
    if later is None or earlier is None:
        return None
    micros = (later - earlier) // __import__("datetime").timedelta(microseconds=1)
    return micros // 86_400_000_000


def distance(lat1, lon1, lat2, lon2):
    kx = 111.0 * math.cos(math.radians((lat1 + lat2) / 2))
    dlat = abs(lat2 - lat1) * 111.0
    dlon = abs(lon2 - lon1) * kx
    return math.sqrt(dlat * dlat + dlon * dlon)


def bucket(km):
    if km is None:
        return None
    for lo, hi, label in BANDS:
        if lo < km <= hi:
            return label
    return None


def no_nan(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def buyer_features(orders, events, centroids):
    """Feature rows as dicts from lists of row dicts."""
    geo = {c["postal"]: (c["lat"], c["lon"]) for c in centroids}
    ev_by_id = defaultdict(list)
    for e in events:
        cat = e["seller_category"]
        if cat is None or cat == "internal" or e["id"] is None:
            continue
        ev_by_id[e["id"]].append(e)
    out = []
    for o in orders:
        if o["status"] != "COMPLETE" or o["payment_status"] not in PAID or o["event_id"] is None:
            continue
        created = instant(o["created_at"])
        bpc = clean_postal(o["postal"])
        for e in ev_by_id.get(o["event_id"], []):
            start, sell_start = instant(e["start"]), instant(e["sell_start"])
            ep = location_field(e["location"], "postal")
            epc = clean_postal(ep)
            b, v = geo.get(bpc), geo.get(epc)
            km = distance(b[0], b[1], v[0], v[1]) if b and v else None
            out.append({
                "id": o["id"], "event_id": o["event_id"], "seller_name": e["seller_name"],
                "seller_category": e["seller_category"], "name": o["name"], "email": o["email"],
                "city": o["city"], "postal": o["postal"], "country": o["country"],
                "real_price": no_nan(o["real_price"]), "ticket_count": ticket_count(o["tickets"]),
                "created_at": created, "event_city": location_field(e["location"], "city"),
                "event_postal": ep, "max_amount": no_nan(e["max_amount"]), "start": start,
                "sell_start": sell_start, "days_before_event": floor_days(start, created),
                "days_from_sell_start": floor_days(created, sell_start),
                "purchase_hour": created.hour if created else None,
                "purchase_day_of_week": created.weekday() if created else None,
                "buyer_postal_clean": bpc, "event_postal_clean": epc,
                "buyer_lat": b[0] if b else None, "buyer_lon": b[1] if b else None,
                "event_lat": v[0] if v else None, "event_lon": v[1] if v else None,
                "distance_km": km, "distance_bucket": bucket(km),
            })
    return out


def quantile(values, q):
    """Linear-interpolation quantile (the default of numpy and pandas)."""
    xs = sorted(values)
    if not xs:
        return None
    pos = (len(xs) - 1) * q
    lo = math.floor(pos)
    hi = min(lo + 1, len(xs) - 1)
    return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)


def _first(rows, key):
    return next((r[key] for r in rows if r[key] is not None), None)


def _sell_through(tickets, cap):
    if cap is None:
        return None
    if cap == 0:
        return 1.0 if tickets > 0 else None
    return min(tickets / cap, 1.0)


def _mean(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) / len(xs) if xs else None


def report_rows(features):
    return [r for r in features if r["days_before_event"] is not None and r["days_before_event"] >= -730]


def by_event(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r["event_id"]].append(r)
    return groups


def event_draw_profile(features):
    out = {}
    for eid, rows in by_event(report_rows(features)).items():
        tickets = sum(r["ticket_count"] for r in rows)
        prices = [r["real_price"] for r in rows if r["real_price"] is not None]
        days = [r["days_before_event"] for r in rows]
        kms = [r["distance_km"] for r in rows if r["distance_km"] is not None]
        early = sum(1 for d in days if d >= 14)
        late = sum(1 for d in days if d < 14)
        cap = _first(rows, "max_amount")
        out[eid] = {
            "seller_category": _first(rows, "seller_category"), "event_city": _first(rows, "event_city"),
            "event_postal": _first(rows, "event_postal_clean"), "event_lat": _first(rows, "event_lat"),
            "max_amount": cap, "event_start": _first(rows, "start"), "total_orders": len(rows),
            "total_tickets": tickets, "total_revenue": float(sum(prices)) if prices else 0.0,
            "avg_spend_per_order": sum(prices) / len(prices) if prices else None,
            "avg_tickets_per_order": tickets / len(rows),
            "median_tickets_per_order": float(statistics.median(r["ticket_count"] for r in rows)),
            "avg_days_before_event": sum(days) / len(days),
            "median_days_before_event": float(statistics.median(days)),
            "n_unique_buyer_postals": len({r["buyer_postal_clean"] for r in rows} - {None}),
            "n_orders_with_distance": len(kms), "avg_distance_km": _mean(kms),
            "median_distance_km": quantile(kms, 0.5), "p80_distance_km": quantile(kms, 0.8),
            "max_distance_km": max(kms) if kms else None,
            "sell_through_rate": _sell_through(tickets, cap),
            "pct_under_10km": _mean([float(k < 10) for k in kms]),
            "pct_under_30km": _mean([float(k < 30) for k in kms]),
            "pct_under_50km": _mean([float(k < 50) for k in kms]),
            "pct_over_100km": _mean([float(k > 100) for k in kms]),
            "pct_early_buyers": early / (early + late) if early else None,
            "pct_late_buyers": late / (early + late) if late else None,
        }
    return out


SELL_BANDS = [("pct_sold_0_7_days", 0, 7), ("pct_sold_8_14_days", 8, 14), ("pct_sold_15_30_days", 15, 30),
              ("pct_sold_31_60_days", 31, 60), ("pct_sold_61_90_days", 61, 90),
              ("pct_sold_over_90_days", 91, 9999)]


def sell_window_metrics(features):
    out = {}
    for eid, rows in by_event(report_rows(features)).items():
        tickets = sum(r["ticket_count"] for r in rows)
        days = [r["days_before_event"] for r in rows]
        sfs = [r["days_from_sell_start"] for r in rows if r["days_from_sell_start"] is not None]
        rec = {
            "seller_category": _first(rows, "seller_category"), "event_city": _first(rows, "event_city"),
            "event_start": _first(rows, "start"), "sell_start": _first(rows, "sell_start"),
            "total_tickets": tickets, "total_orders": len(rows), "max_amount": _first(rows, "max_amount"),
            "sales_window_days": max(sfs) if sfs else None,
            "median_days_before_event": quantile(days, 0.5), "p25_days_before_event": quantile(days, 0.25),
            "p75_days_before_event": quantile(days, 0.75),
        }
        for name, lo, hi in SELL_BANDS:
            band = sum(r["ticket_count"] for r in rows if lo <= r["days_before_event"] <= hi)
            rec[name] = band / tickets if tickets else 0.0
        rec["sell_through_rate"] = _sell_through(tickets, rec["max_amount"])
        out[eid] = rec
    return out


def round_half_even(x, places):
    return None if x is None else float(round(x * 10 ** places)) / 10 ** places


def sell_window_categories(metrics):
    groups = defaultdict(list)
    for rec in metrics.values():
        groups[rec["seller_category"]].append(rec)
    out = {}
    for cat, recs in groups.items():
        row = {"n_events": len(recs)}
        for out_name, src in [("avg_sell_through_rate", "sell_through_rate"),
                              ("avg_sales_window", "sales_window_days"),
                              ("median_days_before_event", "median_days_before_event"),
                              *[(n, n) for n, _, _ in SELL_BANDS]]:
            row[out_name] = round_half_even(_mean([r[src] for r in recs]), 3)
        out[cat] = row
    return out

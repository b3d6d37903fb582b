"""Other ways in: CSV extracts, saved JSON pages, a registry file, and a feature table saved as CSV."""

import json
import os

from pyspark.sql import functions as F

from turnstile.operators import features as feat
from turnstile.operators import ingest
from turnstile.sources import sinks
from turnstile.sources.tables import (CSV_NULL_TOKENS, CSV_OPTIONS, read_extract_csv, read_features_csv, read_pages_json,
                                      read_seller_registry_json, read_table)


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def _as_csv_reads(df):
    return df.select(*[F.when(~F.col(f.name).isin(CSV_NULL_TOKENS), F.col(f.name)).alias(f.name)
                       if f.dataType.simpleString() == "string" else F.col(f.name) for f in df.schema.fields])


def test_csv_extracts_give_the_same_features(spark, data_root, out_dir):
    folder = os.path.join(data_root, "odd")
    orders, events = read_table(spark, folder, "ticket_orders"), read_table(spark, folder, "ticket_events")
    centroids = read_table(spark, folder, "postal_centroids")
    for name, df in [("orders", orders), ("events", events)]:
        df.write.options(**CSV_OPTIONS).csv(os.path.join(out_dir, name))
    csv_orders = read_extract_csv(spark, os.path.join(out_dir, "orders"), "ticket_orders")
    csv_events = read_extract_csv(spark, os.path.join(out_dir, "events"), "ticket_events")
    # CSV cannot tell empty text, 'nan' and the other missing-value tokens from NULL,
    # so compare against the same rows with those values made NULL.
    expected = feat.buyer_features(_as_csv_reads(orders), _as_csv_reads(events), centroids)
    got = feat.buyer_features(csv_orders, csv_events, centroids)
    assert _rows(got) == _rows(expected)


def test_feature_csv_round_trip(spark, data_root, out_dir):
    folder = os.path.join(data_root, "sf0.001")
    features = feat.buyer_features(read_table(spark, folder, "ticket_orders"), read_table(spark, folder, "ticket_events"),
                                   read_table(spark, folder, "postal_centroids"))
    path = os.path.join(out_dir, "features_csv")
    sinks.write_if_absent(features, path, fmt="csv")
    assert _rows(read_features_csv(spark, path)) == _rows(_as_csv_reads(features))


def test_json_pages_read_like_the_table(spark, data_root, out_dir):
    folder = os.path.join(data_root, "odd")
    pages = read_table(spark, folder, "order_pages")
    halves = [os.path.join(out_dir, "a"), os.path.join(out_dir, "b")]
    pages.where(F.col("page_id") % 2 == 0).write.json(halves[0])
    pages.where(F.col("page_id") % 2 == 1).write.json(halves[1])
    got = ingest.ingest_order_pages(read_pages_json(spark, halves, "order_pages"))
    assert _rows(got) == _rows(ingest.ingest_order_pages(pages))


def test_registry_file(spark, out_dir):
    # Made-up registry: a repeated name (the later entry wins) and a padded name; no credentials.
    doc = {"Sellers": [
        {"SellerName": "Hall", "SellerId": "a1", "SellerCategory": "music"},
        {"SellerName": " Hall", "SellerId": "a2", "SellerCategory": "music"},
        {"SellerName": "Hall", "SellerId": "a1", "SellerCategory": "Internal"},
    ]}
    path = os.path.join(out_dir, "registry.json")
    with open(path, "w") as fh:
        json.dump(doc, fh)
    latest = {r["seller_name"]: r for r in ingest.seller_registry_latest(read_seller_registry_json(spark, path)).collect()}
    assert set(latest) == {"Hall", " Hall"}
    assert latest["Hall"]["entry_no"] == 3 and latest["Hall"]["seller_category"] == "Internal"

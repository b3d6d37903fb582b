"""Command line: run the storing jobs, or any query into a Parquet or JSON folder.

    python -m turnstile features  DATA_DIR OUT            # feature table, written once
    python -m turnstile reports   FEATURES OUT_DIR        # draw profile, sell window, categories
    python -m turnstile validate  DATA_DIR OUT_DIR        # clean and quarantine tables
    python -m turnstile pages     DATA_DIR OUT_DIR        # extracts from API pages, merged tables
    python -m turnstile query     NAME DATA_DIR OUT [--json]

The same module runs under ``spark-submit``; the session's settings (master,
checkpoint directory, shuffle partitions) come from the submit configuration.
"""

from __future__ import annotations

import argparse
import inspect
import json
import os

from .plans import jobs, publish, streams
from .session import build_session
from .sources import sinks
from .sources.tables import read_table


def _queries() -> dict:
    found = {}
    for module in (jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="turnstile", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("features", help="build the buyer feature table unless it exists")
    p.add_argument("data_dir")
    p.add_argument("out")
    p = sub.add_parser("reports", help="write the reports from a stored feature table")
    p.add_argument("features")
    p.add_argument("out_dir")
    p = sub.add_parser("validate", help="split both extracts into clean and quarantined rows")
    p.add_argument("data_dir")
    p.add_argument("out_dir")
    p = sub.add_parser("pages", help="turn fetched API pages into extract tables and merged current tables")
    p.add_argument("data_dir")
    p.add_argument("out_dir")
    p = sub.add_parser("query", help="run one query and write its result")
    p.add_argument("name", choices=sorted(_queries()))
    p.add_argument("data_dir")
    p.add_argument("out")
    p.add_argument("--json", action="store_true", help="write JSON lines instead of Parquet")
    args = parser.parse_args(argv)

    spark = build_session()
    summary: dict = {}
    if args.command == "features":
        summary["rows"] = publish.build_buyer_features(spark, args.data_dir, args.out).count()
    elif args.command == "reports":
        profile = publish.publish_draw_profile(spark, args.features, os.path.join(args.out_dir, "event_draw_profile"))
        publish.publish_sell_window(spark, args.features, os.path.join(args.out_dir, "sell_window_metrics"),
                                    os.path.join(args.out_dir, "sell_window_categories"))
        summary["event_draw_profile"] = profile["count"]
    elif args.command == "validate":
        summary["events"] = publish.validate_events(spark, args.data_dir, os.path.join(args.out_dir, "events_clean"),
                                                    os.path.join(args.out_dir, "events_quarantine"))
        summary["orders"] = publish.validate_orders(spark, args.data_dir, os.path.join(args.out_dir, "orders_clean"),
                                                    os.path.join(args.out_dir, "orders_quarantine"))
    elif args.command == "pages":
        skipped = publish.ingest_pages_to_extract(spark, args.data_dir, os.path.join(args.out_dir, "events_extract"),
                                                  os.path.join(args.out_dir, "orders_extract"))
        sinks.overwrite(skipped, os.path.join(args.out_dir, "skipped_pages"))
        summary["orders"] = publish.merge_order_pages(spark, read_table(spark, args.data_dir, "order_pages"),
                                                      os.path.join(args.out_dir, "orders_current")).count()
        summary["events"] = publish.merge_event_pages(spark, read_table(spark, args.data_dir, "event_pages"),
                                                      read_table(spark, args.data_dir, "seller_registry"),
                                                      os.path.join(args.out_dir, "events_current")).count()
    else:
        df = _queries()[args.name](spark, args.data_dir)
        if args.json:
            summary["records"] = sinks.write_json_records(df, args.out)
        else:
            sinks.overwrite(df, args.out)
    print(json.dumps(summary, default=str))


if __name__ == "__main__":
    main()

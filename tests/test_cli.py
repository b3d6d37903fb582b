"""The command line runs the storing jobs and single queries."""

import json
import os

from turnstile.__main__ import main


def test_command_line(spark, data_root, out_dir, capsys):
    data = os.path.join(data_root, "sf0.001")
    features = os.path.join(out_dir, "features")
    main(["features", data, features])
    rows = json.loads(capsys.readouterr().out.strip().splitlines()[-1])["rows"]
    assert rows == spark.read.parquet(features).count() > 0
    main(["reports", features, os.path.join(out_dir, "reports")])
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["event_draw_profile"] > 0
    for name in ("event_draw_profile", "sell_window_metrics", "sell_window_categories"):
        assert spark.read.parquet(os.path.join(out_dir, "reports", name)).count() > 0
    main(["query", "category_sell_through", data, os.path.join(out_dir, "cst"), "--json"])
    records = json.loads(capsys.readouterr().out.strip().splitlines()[-1])["records"]
    assert records == spark.read.json(os.path.join(out_dir, "cst")).count() > 0
    main(["validate", data, os.path.join(out_dir, "validation")])
    summary = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert sum(summary["orders"]) == spark.read.parquet(os.path.join(data, "ticket_orders.parquet")).count()

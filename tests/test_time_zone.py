"""Results do not depend on the session time zone: calendar fields are UTC by definition."""

import os

from turnstile.plans import jobs


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_same_results_in_another_session_zone(spark, data_root):
    folder = os.path.join(data_root, "odd")
    names = ["buyer_features", "monthly_category_sales", "purchase_hour_weekday_grid", "buyer_cohort_retention",
             "report_json_export", "order_summary"]

    def collect_all():
        out = {}
        for name in names:
            df = getattr(jobs, name)(spark, folder)
            # Compare instants as epoch microseconds so the display zone plays no part.
            cols = [f"unix_micros(`{f.name}`) AS `{f.name}`" if f.dataType.simpleString() == "timestamp"
                    else f"`{f.name}`" for f in df.schema.fields]
            out[name] = _rows(df.selectExpr(*cols))
        return out

    original = spark.conf.get("spark.sql.session.timeZone")
    utc = collect_all()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
        other = collect_all()
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    for name in names:
        assert other[name] == utc[name], name

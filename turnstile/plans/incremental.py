"""Incremental ingestion of order pages: each run takes only pages no earlier run took.

State lives in two folders under the target: ``records/run=<id>`` holds a run's
ingested records and ``taken/run=<id>`` the page ids it took. A run writes its
records first and its taken page ids last, so a run stopped midway has no
complete taken entry: its pages are taken again by the next run, and its records
are never read, because only taken entries with Spark's commit marker count.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators import ingest
from ..streaming.sources import committed_folders, path_exists

TAKEN = "taken"
RECORDS = "records"


def taken_pages(spark: SparkSession, target: str) -> DataFrame:
    """Page ids committed by earlier runs, with the run that took them."""
    path = os.path.join(target, TAKEN)
    runs = committed_folders(spark, path)
    if not runs:
        return spark.createDataFrame([], "page_id BIGINT, run STRING")
    return spark.read.option("basePath", path).schema("page_id BIGINT, run STRING").parquet(*runs)


def ingest_new_pages(spark: SparkSession, order_pages: DataFrame, target: str) -> int:
    """Ingest the good pages of ``order_pages`` that no committed run took; return how many pages were taken."""
    run = uuid.uuid4().hex
    taken = taken_pages(spark, target).select("page_id")
    new_pages = order_pages.join(taken, "page_id", "left_anti")
    run_pages = new_pages.select("page_id").distinct()
    run_pages_path = os.path.join(target, "pending", f"run={run}")
    run_pages.write.parquet(run_pages_path)
    pinned = spark.read.parquet(run_pages_path)
    chosen = order_pages.join(pinned, "page_id", "left_semi")
    ingest.ingest_order_pages(chosen).write.parquet(os.path.join(target, RECORDS, f"run={run}"))
    pinned.write.parquet(os.path.join(target, TAKEN, f"run={run}"))
    return pinned.count()


def ingested_orders(spark: SparkSession, target: str) -> DataFrame:
    """Records of every committed run: the orders extract built so far."""
    path = os.path.join(target, RECORDS)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.INGESTED_ORDER)
    runs = taken_pages(spark, target).select("run").distinct()
    return spark.read.parquet(path).join(runs, "run", "left_semi").drop("run")

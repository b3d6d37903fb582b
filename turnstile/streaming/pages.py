"""Continuous ingestion of fetched API pages into current-state tables.

Each micro-batch of pages is unpacked into records and written, keyed by the
micro-batch id, to a change log; failed pages are logged the same way. A
replayed micro-batch overwrites its own partition with the same rows, and the
checkpoint records which page files were taken, so a restart neither loses nor
repeats pages. The current table is the latest fetched state of every id over
the change log (the same reduction as the batch upsert), which does not
depend on the order or grouping in which pages arrived.

Compaction merges the log into a stored table of current states, so that a read
only has to reduce what was logged since. It may run beside the stream and be
repeated after a stop, as merging a change twice has no effect.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators import ingest
from ..sources.versioned import MergedTable
from .sources import committed_folders, read_batches

CHANGES = "changes"
FAILED = "failed_pages"
COMPACTED = "compacted"


def _batch_writer(table_dir: str, records: str, normalize):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            normalize(batch).write.mode("overwrite").parquet(
                os.path.join(table_dir, CHANGES, f"batch_id={batch_id}"))
            ingest.skipped_pages(batch, records).write.mode("overwrite").parquet(
                os.path.join(table_dir, FAILED, f"batch_id={batch_id}"))
        finally:
            batch.unpersist()
    return write


def start_order_pages_ingest(pages: DataFrame, table_dir: str, checkpoint_dir: str,
                             available_now: bool = True) -> StreamingQuery:
    """Start ingesting a stream of order pages into ``table_dir``."""
    writer = pages.writeStream.foreachBatch(_batch_writer(table_dir, "docs", ingest.ingest_order_pages))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_event_pages_ingest(pages: DataFrame, registry: DataFrame, table_dir: str, checkpoint_dir: str,
                             available_now: bool = True) -> StreamingQuery:
    """Start ingesting a stream of event pages, with sellers from the static registry."""
    writer = pages.writeStream.foreachBatch(
        _batch_writer(table_dir, "rows", lambda batch: ingest.ingest_event_pages(batch, registry)))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _changes_since(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """The logged micro-batches that no compaction has taken yet: their ids and folders."""
    taken = max((_batch_id(f) for f in committed_folders(spark, os.path.join(table_dir, COMPACTED, "taken"))), default=-1)
    logged = {_batch_id(f): f for f in committed_folders(spark, os.path.join(table_dir, CHANGES))}
    return {batch: folder for batch, folder in logged.items() if batch > taken}


def _batch_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _compacted(spark: SparkSession, table_dir: str) -> MergedTable:
    return MergedTable(spark, os.path.join(table_dir, COMPACTED, "table"))


def compact(spark: SparkSession, table_dir: str) -> int:
    """Merge the changes logged since the last compaction; return how many micro-batches that were."""
    changes = _changes_since(spark, table_dir)
    if changes:
        _compacted(spark, table_dir).merge(spark.read.parquet(*changes.values()), ingest.latest_by_id)
        # Written last: after a stop before this point the same changes are merged again.
        spark.range(0).write.parquet(os.path.join(table_dir, COMPACTED, "taken", f"batch_id={max(changes)}"))
    return len(changes)


def _current(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    # The log is listed before the table is: what a compaction takes in between is then read twice, not missed.
    changes = _changes_since(spark, table_dir)
    stored = _compacted(spark, table_dir).current()
    if stored is None:
        stored = spark.createDataFrame([], schema)
    elif not changes:
        return stored
    return ingest.latest_by_id(stored.unionByName(spark.read.parquet(*changes.values())) if changes else stored)


def current_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each order id at its latest fetched state, over everything ingested so far."""
    return _current(spark, table_dir, schemas.INGESTED_ORDER).select(*ingest.upsert_columns("orders"))


def current_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each event id at its latest fetched state, over everything ingested so far."""
    return _current(spark, table_dir, schemas.INGESTED_EVENT).select(*ingest.upsert_columns("events"))


def failed_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pages skipped so far, with their fetch status."""
    return read_batches(spark, os.path.join(table_dir, FAILED),
                        "page_id BIGINT, seller_id STRING, fetched_at TIMESTAMP, http_status INT")

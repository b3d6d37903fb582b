"""Finding benchmark passages in documents with Wu-Manber multi-pattern search.

Patterns are windows of consecutive benchmark words, and the search runs over
words rather than characters. Each step looks at the block of two words that
ends the current position: the shift table says how far no window can end, and
only where the shift is zero is the text compared with the windows that end in that
block, among which a hash of the whole window picks the one to compare. Clean text is therefore crossed about nine words at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.documents import alphanumeric_words, annotate, read_documents, utf8
from turnstile.workspace import materialize, release

WINDOW_WORDS = 10
# Bytes of windows and item ids searched for in one pass, about 250,000 windows. This bounds what is sent to the
# executors at once; a Python worker needs about five times as much memory for its tables.
BYTES_PER_PASS = 20_000_000

FOUND = "n_words long, ranges array<struct<start:int,end:int>>, items array<string>"


class WindowSearch:
    """Wu-Manber tables for windows of one length, each given as its words joined by spaces."""

    def __init__(self, length: int, windows: dict[bytes, tuple[str, ...]]):
        self.items, self.length = windows, length
        self.block = min(2, length)
        self.longest_shift = length - self.block + 1
        self.shifts: dict[bytes, int] = {}
        for window in windows:
            words = window.split(b" ")
            for end in range(self.block, length + 1):
                block = b" ".join(words[end - self.block:end])
                self.shifts[block] = min(self.shifts.get(block, self.longest_shift), length - end)

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, tuple[str, ...]]]:
        """Each place (in words) where a window stands, with the items that hold it."""
        end, stop, block = self.length, len(words), self.block
        shifts, longest, items = self.shifts, self.longest_shift, self.items
        while end <= stop:
            shift = shifts.get(b" ".join(words[end - block:end]), longest)
            if shift:
                end += shift
                continue
            found = items.get(b" ".join(words[end - self.length:end]))
            if found:
                yield end - self.length, found
            end += 1


def _windows(items: DataFrame, item_id: str, text: str, length: int) -> DataFrame:
    """The different pairs of a window (its words, joined by spaces) and an item that holds it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, one in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                words = alphanumeric_words(one)
                windows = [b" ".join(words[start:start + length]) for start in range(max(1, len(words) - length + 1) if words else 0)]
                yield pa.RecordBatch.from_pydict({"window": pa.array(windows, pa.binary()), "item": pa.array([item] * len(windows), pa.string())})

    ids = F.coalesce(F.col(item_id).cast("string"), F.lit(""))
    return items.select(ids.alias("item"), F.col(text).alias("text")).mapInArrow(cut, "window binary, item string").distinct()


def _passes(windows: DataFrame, size: int) -> Iterator[pa.Table]:
    """The pairs of windows and items, about ``size`` bytes at a time; one empty table if there are none."""
    stored = materialize(windows, "benchmark-windows")
    total = stored.agg(F.sum(F.octet_length("window") + F.octet_length("item"))).first()[0] or 0
    parts = max(1, math.ceil(total / size))
    for part in range(parts):
        yield stored.where(F.pmod(F.xxhash64("window", "item"), F.lit(parts)) == part).toArrow()
    release(stored)


def _merge(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _searcher(windows):
    by_length: dict[int, dict[bytes, tuple[str, ...]]] = {}
    groups: dict[tuple[str, ...], tuple[str, ...]] = {}
    for window, item in zip(windows.value["window"].to_pylist(), windows.value["item"].to_pylist(), strict=True):
        of_length = by_length.setdefault(window.count(b" ") + 1, {})
        items = (*of_length.get(window, ()), item)
        # Windows of the same items share one list of them.
        of_length[window] = groups.setdefault(items, items)
    searches = [WindowSearch(length, group) for length, group in by_length.items()]

    def search(text: bytes) -> dict:
        words = alphanumeric_words(text)
        ranges, items = [], set()
        for one in searches:
            for start, found in one.occurrences(words):
                ranges.append((start, start + one.length))
                items.update(found)
        return {"n_words": len(words), "ranges": [{"start": s, "end": e} for s, e in _merge(ranges)], "items": sorted(items)}

    return lambda texts: [search(text) for text in texts]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                            item_text: str = "text", window_words: int = WINDOW_WORDS,
                            bytes_per_pass: int = BYTES_PER_PASS) -> DataFrame:
    """Each row of ``docs`` as ``document``, with the benchmark passages in it as ``found``.

    A window is ``window_words`` consecutive words of an item; a shorter item is
    one window, and one without words none. ``found`` holds the number of words,
    the word ranges that windows cover (merged within a pass), and the ids (as text, sorted) of
    the items they come from. NULL and empty texts have no words; a NULL item id
    counts as an empty one; repeated items count once. A benchmark with more than
    ``bytes_per_pass`` bytes of windows, counted once for each item that holds them, is
    searched for in several passes over the documents, each of which keeps what the
    earlier ones found. Tasks cut the items into windows; the driver only hands on
    those of one pass at a time.
    """
    context = docs.sparkSession.sparkContext
    passes = _passes(_windows(benchmark, item_id, item_text, window_words), bytes_per_pass)
    first = context.broadcast(next(passes))
    result = annotate(docs, lambda: _searcher(first), FOUND, text)
    for block in passes:
        windows = context.broadcast(block)
        earlier = materialize(result, "benchmark-pass")
        again = annotate(earlier.select("document", "found", F.col(f"document.`{text}`").alias("text")),
                         lambda windows=windows: _searcher(windows), FOUND)
        before = "document.found"
        result = again.select("document.document", F.struct(
            "found.n_words", F.concat(f"{before}.ranges", "found.ranges").alias("ranges"),
            F.array_sort(F.array_union(f"{before}.items", "found.items")).alias("items")).alias("found"))
    return result


def covered_words(ranges: str = "found.ranges"):
    """How many different words the ranges cover."""
    words = F.transform(F.col(ranges), lambda r: F.sequence(r["start"], r["end"] - 1))
    return F.size(F.array_distinct(F.flatten(words))).cast("long")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in a benchmark window, and from which items."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    hits = find_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return hits.select(
        F.col("document.doc_id"), F.col("found.n_words"), covered_words().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.ranges") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    return find_benchmark_passages(docs, benchmark).where(F.size("found.ranges") == 0).select("document.*")

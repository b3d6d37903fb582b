"""Near-duplicate documents by SimHash and ball hashing.

Documents link when their 64-bit fingerprints differ in at most ``max_bits``
bits. Instead of comparing pairs, every distinct fingerprint emits all variants
within half that distance. Two fingerprints that link always meet at a variant
half-way between them, and whatever meets there links, so each variant's
fingerprints need only be tied to the smallest of them. Copies share one
fingerprint and count once, so a variant never gathers more fingerprints than
the ball has members, however many copies a document has.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.components import connected_components
from turnstile.llm.documents import annotate, read_documents
from turnstile.workspace import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SHINGLES_AT_ONCE = 50_000
# Fingerprints whose variants one task emits.
FINGERPRINTS_AT_ONCE = 20_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number; 0 without words.

    A-Z are lower-cased, words end at ASCII white space, repeated shingles count
    each time, and a text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    set_bits = np.zeros(64, np.int64)
    for first in range(0, total, SHINGLES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), SEED)
                           for i in range(first, min(total, first + SHINGLES_AT_ONCE))], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > total).tobytes(), "big", signed=True)


def _ball(radius: int) -> list[int]:
    """Masks that flip up to ``radius`` of 64 bits, as signed numbers."""
    masks = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fingerprint`` within ``max_bits`` bits of each other.

    ``max_bits`` must be even. The links are no list of all such pairs, but two
    fingerprints are connected through them exactly if they are through pairs.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: a variant lies half-way between two fingerprints")
    masks = F.array(*[F.lit(mask) for mask in _ball(max_bits // 2)])
    # The table is small beside its variants, so it is spread by what they amount to.
    tasks = math.ceil(fingerprints.count() / FINGERPRINTS_AT_ONCE)
    variants = fingerprints.repartition(max(1, tasks), "fingerprint").select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    meetings = variants.groupBy("variant").agg(F.collect_set("fingerprint").alias("met")).where(F.size("met") > 1)
    links = meetings.select(F.array_min("met").alias("a"), F.explode("met").alias("b")).where("a != b").distinct()
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id among all documents reachable over links,
    itself included. NULL and empty texts have fingerprint 0 and link like any
    other. NULL ids are kept but never name a component, unless it has no other
    id; repeated rows and ids each keep their row.
    """
    hashed = annotate(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")),
                      lambda: lambda texts: [{"fingerprint": fingerprint(t, shingle_words)} for t in texts],
                      "fingerprint long")
    hashed = materialize(hashed.select("document.id", "found.fingerprint"), "fingerprints")
    distinct = materialize(hashed.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    components = connected_components(link_fingerprints(distinct, max_bits))
    grouped = distinct.join(components, distinct["fingerprint"] == components["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_fingerprint = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return hashed.join(of_fingerprint, "fingerprint").select(F.col("id").alias(doc_id), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates: the first as stored."""
    numbered = materialize(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                                       F.monotonically_increasing_id().alias("row")), "numbered-documents")
    groups = near_duplicate_groups(numbered.select("row", F.col(f"document.`{text}`").alias("text")), "row", "text",
                                   shingle_words, max_bits)
    return numbered.join(groups.where("row = component_id"), "row", "left_semi").select("document.*")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

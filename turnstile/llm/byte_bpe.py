"""Byte-level BPE encoding and decoding with recursive queries.

Spark splits the texts; every task then encodes the different pieces of its
batch in DuckDB. There the tokens of all pieces are rows joined to the merge
table, and each round of a recursive query contracts every piece's leftmost pair
of minimum rank, until no piece has a pair left that merges. Decoding joins the
ids of a text to the vocabulary and concatenates the bytes in order.

A long unbroken run of letters would take a round for each of its merges, so it is
encoded in parts. Ids are the encoding of a text exactly if every two neighbours
among them are the encoding of their own bytes; this holds within each part, and
only the ids around a cut have to be made anew.
"""

from __future__ import annotations

import base64
import hashlib
import os
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.llm.documents import read_documents, release_memory

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# How texts are split before merging; (?U) makes \s every Unicode white space.
SPLIT_PATTERN = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Sizes of what one DuckDB query takes at once, and the memory it may use before it spills.
PIECES_AT_ONCE = 50_000
TOKENS_AT_ONCE = 250_000
MEMORY = "200MB"

# Pieces whose ids a Python worker remembers: the first ones that it meets, which include the frequent ones.
PIECES_KEPT = 50_000

# Pieces of more bytes are encoded in parts of this size, and so many ids on each side of a cut are first made anew.
PART_BYTES = 512
SEAM_TOKENS = 8

ENCODE_SQL = """
with recursive state(piece, tokens, live) using key (piece) as (
    select piece, tokens, true from pieces
    union all
    select state.piece,
           case when best.at is null then tokens else tokens[:best.at - 1] || [best.id] || tokens[best.at + 2:] end,
           best.at is not null
    from state left join (
        select piece, min(rank_and_place) >> 32 as id, min(rank_and_place) & 4294967295 as at
        from (
            select piece, (merges.id::bigint << 32) | place as rank_and_place
            from (select piece, unnest(tokens) as left_id, unnest(tokens[2:]) as right_id,
                         generate_subscripts(tokens, 1) as place
                  from state where live) pairs
            join merges using (left_id, right_id)
        ) group by piece
    ) best using (piece)
    where live
)
select tokens::integer[] as tokens from state order by piece
"""

DECODE_SQL = """
select text_no, string_agg(bytes, '' order by place) as bytes
from (select text_no, unnest(ids) as id, generate_subscripts(ids, 1) as place from texts) tokens
join vocabulary using (id)
group by text_no
"""


def default_rank_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of ids that merges, with the id of both together."""
    pairs = [(ranks[token[:cut]], ranks[token[cut:]], rank) for token, rank in ranks.items()
             for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
    return pa.table(dict(zip(("left_id", "right_id", "id"), np.array(pairs, np.int32).reshape(-1, 3).T, strict=True)))


def vocabulary_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every id with its bytes, written as the characters of the same numbers."""
    return pa.table({"id": pa.array(ranks.values(), pa.int32()), "bytes": [token.decode("latin-1") for token in ranks]})


@contextmanager
def _database(**tables: pa.Table) -> Iterator[duckdb.DuckDBPyConnection]:
    """A single-threaded database with the given tables, which spills beyond its memory limit."""
    with tempfile.TemporaryDirectory() as spill:
        db = duckdb.connect(config={"threads": 1, "memory_limit": MEMORY, "temp_directory": spill})
        for name, table in tables.items():
            db.register("given", table)
            db.execute(f"create table {name} as from given")
        try:
            yield db
        finally:
            db.close()


def _encode_pieces(db: duckdb.DuckDBPyConnection, pieces: pa.Array, byte_ids: np.ndarray) -> pa.ListArray:
    """The ids of each piece, starting from one id for each byte."""
    encoded = []
    for first in range(0, len(pieces), PIECES_AT_ONCE):
        some = pieces.slice(first, PIECES_AT_ONCE).cast(pa.binary())
        ends = np.cumsum(np.append(0, pc.binary_length(some).to_numpy(zero_copy_only=False)))
        start_ids = byte_ids[np.frombuffer(b"".join(some.to_pylist()), np.uint8)]
        db.register("pieces", pa.table({
            "piece": pa.array(np.arange(len(some), dtype=np.int32)),
            "tokens": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(start_ids, pa.int32()))}))
        encoded.append(db.execute(ENCODE_SQL).to_arrow_table().column(0))
        db.unregister("pieces")
    chunks = [chunk for column in encoded for chunk in column.chunks]
    return pa.concat_arrays(chunks) if chunks else pa.array([], pa.list_(pa.int32()))


def _join_neighbours(pairs: list[tuple[list[int], list[int]]], encode_parts: Callable[[list[bytes]], list[list[int]]],
                     tokens: dict[int, bytes]) -> list[list[int]]:
    """The ids of each pair of neighbouring parts as one.

    The ids around the cut are encoded again, and more of them until the outermost
    stay as they were, as these then still fit the ids next to them.
    """
    joined: dict[int, list[int]] = {}
    reach = SEAM_TOKENS
    while len(joined) < len(pairs):
        unjoined = [i for i in range(len(pairs)) if i not in joined]
        seams = encode_parts([b"".join(map(tokens.get, left[-reach:] + right[:reach]))
                              for left, right in (pairs[i] for i in unjoined)])
        for i, seam in zip(unjoined, seams, strict=True):
            left, right = pairs[i]
            if (reach >= len(left) or seam[0] == left[-reach]) and (reach >= len(right) or seam[-1] == right[reach - 1]):
                joined[i] = left[:-reach] + seam + right[reach:]
        reach *= 2
    return [joined[i] for i in range(len(pairs))]


def _encode_long(piece: bytes, encode_parts: Callable[[list[bytes]], list[list[int]]], tokens: dict[int, bytes]) -> list[int]:
    """The ids of one long piece, from those of its parts."""
    parts = encode_parts([piece[first:first + PART_BYTES] for first in range(0, len(piece), PART_BYTES)])
    while len(parts) > 1:
        unpaired = parts[len(parts) // 2 * 2:]
        parts = _join_neighbours(list(zip(parts[::2], parts[1::2])), encode_parts, tokens) + unpaired
    return parts[0]


def _encode_any(db: duckdb.DuckDBPyConnection, pieces: pa.Array, byte_ids: np.ndarray, tokens: dict[int, bytes]) -> pa.ListArray:
    """The ids of each piece, however long."""
    is_long = pc.greater(pc.binary_length(pieces), PART_BYTES)
    if not pc.any(is_long).as_py():
        return _encode_pieces(db, pieces, byte_ids)

    def encode_parts(parts: list[bytes]) -> list[list[int]]:
        return _encode_pieces(db, pa.array(parts, pa.binary()), byte_ids).to_pylist()

    long = [_encode_long(piece, encode_parts, tokens) for piece in pieces.filter(is_long).cast(pa.binary()).to_pylist()]
    short = _encode_pieces(db, pieces.filter(pc.invert(is_long)), byte_ids)
    places = np.argsort(np.argsort(is_long.to_numpy(zero_copy_only=False), kind="stable"))
    return pa.concat_arrays([short, pa.array(long, short.type)]).take(pa.array(places))


@cache
def _remembered(ranks_digest: str) -> dict[bytes, bytes]:
    """The ids (as 32-bit numbers) of pieces met before, kept as long as the Python worker, which runs one task after another."""
    return {}


def _encode_new(pieces: pa.Array, known: dict[bytes, bytes], encode: Callable[[pa.Array], pa.ListArray]) -> pa.ListArray:
    """The ids of each piece, of which only those not met before are encoded."""
    keys = pieces.cast(pa.binary()).to_pylist()
    new = [key for key in keys if key not in known]
    fresh: dict[bytes, bytes] = {}
    if new:
        encoded = encode(pa.array(new, pa.binary()).cast(pa.string()))
        stored, ends = encoded.flatten().to_numpy().tobytes(), (4 * (encoded.offsets.to_numpy() - encoded.offsets[0].as_py())).tolist()
        fresh = dict(zip(new, map(stored.__getitem__, map(slice, ends[:-1], ends[1:])), strict=True))
    ids = [fresh[key] if key in fresh else known[key] for key in keys]
    known.update((key, fresh[key]) for key in new[:max(0, PIECES_KEPT - len(known))])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]) // 4, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _join_lists(lists: pa.ListArray, picked: pa.Array, ends: np.ndarray) -> pa.ListArray:
    """Lists made of the picked ones; ``ends`` says how many of ``picked`` are over after each."""
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)[picked.to_numpy()]
    token_ends = np.append(0, np.cumsum(lengths, dtype=np.int64))[ends]
    return pa.ListArray.from_arrays(pa.array(token_ends, pa.int32()), lists.take(picked).flatten())


def _encode_batch(db: duckdb.DuckDBPyConnection, batch: pa.RecordBatch, byte_ids: np.ndarray, tokens: dict[int, bytes],
                  known: dict[bytes, bytes]) -> pa.RecordBatch:
    """The batch's ``document`` with the ``ids`` of its ``pieces``."""
    pieces = batch.column(1)
    different = pieces.flatten().dictionary_encode()
    ends = np.append(0, np.cumsum(pc.list_value_length(pieces).to_numpy(zero_copy_only=False), dtype=np.int64))
    encoded = _encode_new(different.dictionary, known, lambda new: _encode_any(db, new, byte_ids, tokens))
    return pa.RecordBatch.from_arrays([batch.column(0), _join_lists(encoded, different.indices, ends)], ["document", "ids"])


def _split(docs: DataFrame, text: str) -> DataFrame:
    """Each row of ``docs`` without its text as ``document``, and the text's ``pieces``."""
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("document"),
        F.coalesce(F.regexp_extract_all(F.col(text), F.lit(SPLIT_PATTERN), F.lit(0)), F.array().cast("array<string>")).alias("pieces"))


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Each row of ``docs`` without its text as ``document``, and the text's ``ids``.

    NULL and empty texts have no ids. Special tokens are never produced: their
    strings are ordinary text.
    """
    return _encode(docs, ranks, text, decoded=False)


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """As ``encode``, with the column ``decoded``: the bytes that the ids stand for.

    One Python worker does both for a task, so that ids needn't travel to another.
    """
    return _encode(docs, ranks, text, decoded=True)


def _encode(docs: DataFrame, ranks: dict[bytes, int], text: str, decoded: bool) -> DataFrame:
    byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
    tables = {"merges": merge_table(ranks)} | ({"vocabulary": vocabulary_table(ranks)} if decoded else {})
    shared = docs.sparkSession.sparkContext.broadcast((tables, {rank: token for token, rank in ranks.items()}))
    rows = _split(docs, text)
    fields = [rows.schema["document"], T.StructField("ids", T.ArrayType(T.IntegerType()))]
    ranks_digest = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, tokens = shared.value
        known = _remembered(ranks_digest)
        with _database(**tables) as db:
            for batch in batches:
                encoded = _encode_batch(db, batch, byte_ids, tokens, known)
                yield _decode_batch(db, encoded, "ids") if decoded else encoded
        release_memory()

    return rows.mapInArrow(run, T.StructType(fields + ([T.StructField("decoded", T.BinaryType())] if decoded else [])))


def _token_blocks(ids: pa.ListArray) -> Iterator[tuple[int, pa.ListArray]]:
    """Slices of about TOKENS_AT_ONCE tokens, with the place each starts at."""
    ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(ids):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + TOKENS_AT_ONCE, "right")))
        yield first, ids.slice(first, last - first)
        first = last


def _decode_batch(db: duckdb.DuckDBPyConnection, batch: pa.RecordBatch, ids: str) -> pa.RecordBatch:
    """The batch with the bytes of its ids as ``decoded``."""
    decoded = [b""] * batch.num_rows
    for first, some in _token_blocks(batch.column(ids)):
        db.register("texts", pa.table({"text_no": pa.array(range(len(some)), pa.int32()), "ids": some}))
        for text_no, chars in db.execute(DECODE_SQL).fetchall():
            decoded[first + text_no] = chars.encode("latin-1")
        db.unregister("texts")
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"])


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that the ids stand for.

    An empty or NULL list gives no bytes; ids that are not in the vocabulary give none.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(vocabulary_table(ranks))
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _database(vocabulary=vocabulary.value) as db:
            for batch in batches:
                yield _decode_batch(db, batch, ids)
        release_memory()

    return encoded.mapInArrow(run, schema)


def token_digests(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text they decode to."""
    ranks = read_ranks(rank_path or default_rank_path())
    round_trip = encode_and_decode(docs.select("doc_id", "text"), ranks)
    return round_trip.select(
        F.col("document.doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token digests of every document."""
    return token_digests(read_documents(spark, data_dir))

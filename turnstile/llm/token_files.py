"""Token ids stored for training as equal-length sequences in Arrow files.

Documents are sorted by id and their tokens, each document closed by an end id,
run on without gaps through a file's sequences. A file holds record batches of
two fixed-size lists, ``ids`` and ``mask`` (false where the last sequence is only
filled up), so sequence ``n`` is found by arithmetic in a memory-mapped file and
read without a copy. Beside the files, the Parquet table ``index`` lists them in
order with the documents of each; files that it doesn't name, left by tasks that
were run again, are no part of the data.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from turnstile.llm.documents import read_documents, release_memory, text_blocks, utf8
from turnstile.workspace import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256

# Punctuation that ends a word, behind its last letter. Texts are split before it and at ASCII
# white space, which leaves far fewer different words; both are bounds for the tokenizer too,
# since neither side holds an apostrophe or a character that could combine with the other.
WORD_END = r"([A-Za-z])([!-&(-/:-@\[-`{-~]+)([ \t-\r]|$)"
# Lower-case Latin words, which normalization and splitting leave as they are.
LETTERS_ONLY = "^[a-zß-öø-ÿ]+$"
# Stands between other words that are encoded together; the tokenizer must know it as a token of its own.
SEPARATOR = b"|"
# Words encoded in one call, and words whose ids a Python worker remembers.
WORDS_AT_ONCE = 150
WORDS_KEPT = 400_000
# Bytes of text taken at once; the more there are, the fewer words have to be looked up again.
TEXT_AT_ONCE = 6_000_000

INDEX = "part int, file string, n_tokens long, documents array<struct<doc_id:long,n_tokens:int>>"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and the path in it."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a DDL string; needs a session, so tasks get the result."""
    return to_arrow_schema(T.StructType.fromDDL(ddl))


class SequenceWriter:
    """Appends token ids to one file of equal-length sequences."""

    def __init__(self, sink, length: int, dtype: np.dtype):
        self.length, self.dtype = length, dtype
        self.schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(dtype), length), "mask": pa.list_(pa.bool_(), length)})
        self.file = pa.ipc.new_file(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_tokens = 0

    def append(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.dtype, copy=False))
        self.n_waiting += len(ids)
        self.n_tokens += len(ids)
        if self.n_waiting >= self.length * SEQUENCES_PER_BATCH:
            self._write(self.n_waiting - self.n_waiting % (self.length * SEQUENCES_PER_BATCH))

    def _write(self, n: int) -> None:
        """Write the first ``n`` waiting ids, filled up to whole sequences, in batches of the fixed size."""
        ids = np.concatenate([*self.waiting, np.zeros(0, self.dtype)])
        self.waiting, self.n_waiting = [ids[n:]], len(ids) - n
        ids = np.pad(ids[:n], (0, -n % self.length))
        per_batch = self.length * SEQUENCES_PER_BATCH
        for first in range(0, len(ids), per_batch):
            some = ids[first:first + per_batch]
            mask = np.arange(first, first + len(some)) < n
            self.file.write_batch(pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(some), self.length),
                 pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length)], schema=self.schema))

    def close(self) -> None:
        self._write(self.n_waiting)
        self.file.close()


class SequenceFile:
    """Random access to the sequences and the running tokens of one file."""

    def __init__(self, file_system: fs.FileSystem, path: str):
        local = isinstance(file_system, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(path) if local else file_system.open_input_file(path))
        self.length = self.reader.schema.field("ids").type.list_size

    def sequence(self, n: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """The ids and the mask (true for ids of documents) of sequence ``n``, both in place; a mask takes a bit for each id."""
        batch = self.reader.get_batch(n // SEQUENCES_PER_BATCH)
        ids, mask = (batch.column(i)[n % SEQUENCES_PER_BATCH].values for i in (0, 1))
        return ids.to_numpy(), mask

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The file's ids from ``start`` up to ``stop``, across sequences."""
        per_batch = self.length * SEQUENCES_PER_BATCH
        parts = [self.reader.get_batch(n).column(0).flatten().to_numpy()[max(0, start - n * per_batch):stop - n * per_batch]
                 for n in range(start // per_batch, -(-stop // per_batch))]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint16)


def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def byte_characters() -> dict[int, int]:
    """The character that byte-level tokenizers write for each byte: printable ones as they are, all others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return dict(zip(printable, printable, strict=True)) | {byte: 256 + place for place, byte in enumerate(others)}


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words it has met."""

    def __init__(self, definition: str, dtype: str):
        self.tokenizer, self.dtype = _tokenizer(definition), np.dtype(dtype)
        normalizer = self.tokenizer.normalizer
        self.lower_cases = normalizer is not None and normalizer.normalize_str("A") == "a"
        [self.separator_id] = self.tokenizer.encode(SEPARATOR.decode(), add_special_tokens=False).ids
        self.known: dict[bytes, bytes] = {b"": b""}
        # The same merges without normalization and splitting, which cost most of the time for a short word.
        parts = json.loads(definition)
        self.merges_only = _tokenizer(json.dumps(parts | {
            "normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": []}))
        suffix = parts["model"]["end_of_word_suffix"]
        self.characters = byte_characters() | {0x20: 0x20}
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.ends_word[[number for token, number in parts["model"]["vocab"].items() if token.endswith(suffix)]] = True

    def _encode_plain(self, words: list[bytes]) -> list[bytes]:
        """The ids of words of letters only, encoded as one text, which costs less than as many short ones."""
        text = b" ".join(words).decode("latin-1").translate(self.characters)
        ids = np.array(self.merges_only.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)
        return self._cut(ids, np.flatnonzero(self.ends_word[ids]) + 1, 0)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of any words without a separator, encoded as one text."""
        text = b"".join(word + b" " + SEPARATOR + b" " for word in words)
        ids = np.array(self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, self.dtype)
        return self._cut(ids, np.flatnonzero(ids == self.separator_id) + 1, 1)

    def _cut(self, ids: np.ndarray, ends: np.ndarray, dropped: int) -> list[bytes]:
        """The ids up to each end, without the last ``dropped`` ones."""
        stored, ends, size = ids.tobytes(), ends * self.dtype.itemsize, self.dtype.itemsize
        return [stored[a:b - dropped * size] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _learn(self, words: pa.StringArray, as_bytes: list[bytes]) -> None:
        """Encode the words that were not met before."""
        of_letters = pc.match_substring_regex(words, LETTERS_ONLY).to_pylist()
        new: tuple[list[bytes], ...] = [], []
        for word, plain in zip(as_bytes, of_letters, strict=True):
            if word not in self.known:
                new[plain].append(word)
        with_separator = [word for word in new[False] if SEPARATOR in word]
        others = [word for word in new[False] if SEPARATOR not in word]
        for some, encode in ((new[True], self._encode_plain), (others, self._encode_words)):
            for first in range(0, len(some), WORDS_AT_ONCE):
                words = some[first:first + WORDS_AT_ONCE]
                self.known.update(zip(words, encode(words), strict=True))
        for word in with_separator:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            self.known[word] = np.array(ids, self.dtype).tobytes()

    def encode(self, texts: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each closed by the end id, and how many belong to each text."""
        if len(self.known) > WORDS_KEPT:
            self.known = {b"": b""}
        joined = pa.array(texts, pa.binary()).cast(pa.string())
        if self.lower_cases:
            joined = pc.ascii_lower(joined)
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(joined, WORD_END, r"\1 \2\3"))
        words = split.flatten().dictionary_encode()
        different = words.dictionary.cast(pa.binary()).to_pylist()
        self._learn(words.dictionary, different)
        known = [self.known[word] for word in different]
        sizes = np.array([len(ids) for ids in known], np.int64) // self.dtype.itemsize
        ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                                       pa.array(np.frombuffer(b"".join(known), self.dtype)))
        token_ends = np.append(0, np.cumsum(sizes[words.indices.to_numpy()]))
        text_ends = token_ends[split.offsets.to_numpy()[1:] - split.offsets[0].as_py()]
        return (np.insert(ids.take(words.indices).flatten().to_numpy(), text_ends, end_id),
                np.diff(text_ends, prepend=0) + 1)


@cache
def word_encoder(definition: str, dtype: str) -> WordEncoder:
    """One for each tokenizer, kept as long as the Python worker, which runs one task after another."""
    return WordEncoder(definition, dtype)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, text: str = "text", end_id: int = END_ID,
                      sequence_length: int = SEQUENCE_LENGTH) -> None:
    """Encode the texts in ascending order of ``doc_id`` into files in ``folder``.

    The tokenizer must drop white space and split words from punctuation, as
    texts are split there first, and know ``|`` as a token. A NULL or empty text
    is its end id alone. NULL ids come first; repeated ids keep all their rows,
    ordered by text.
    """
    with open(tokenizer_path) as file:
        definition = file.read()
    largest = max(_tokenizer(definition).get_vocab_size() - 1, end_id)
    dtype = np.dtype(np.uint16 if largest < 1 << 16 else np.uint32)
    index_schema = arrow_schema(INDEX)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    ordered = docs.select(F.col("doc_id").cast("long"), F.col(text).alias("text")).withColumn("tie", F.xxhash64("text"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = open_folder(folder)
        part, documents = TaskContext.get().partitionId(), []
        name = f"part-{part:05d}-{uuid.uuid4().hex}.arrow"
        writer = None
        for batch in batches:
            if writer is None:
                encoder = word_encoder(shared.value, dtype.name)
                file_system.create_dir(path)
                sink = file_system.open_output_stream(f"{path}/{name}")
                writer = SequenceWriter(sink, sequence_length, dtype)
            lengths = []
            for texts in text_blocks(utf8(batch.column(1)), TEXT_AT_ONCE):
                ids, n_tokens = encoder.encode(texts, end_id)
                writer.append(ids)
                lengths += n_tokens.tolist()
            documents += [{"doc_id": d, "n_tokens": n} for d, n in zip(batch.column(0).to_pylist(), lengths, strict=True)]
        if writer is not None:
            writer.close()
            sink.close()
            release_memory()
            yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "n_tokens": writer.n_tokens, "documents": documents}],
                                             schema=index_schema)

    ordered.select("doc_id", "text").mapInArrow(run, INDEX).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``, ``ids_crc32`` and its ``ids``.

    ``ids_crc32`` is the CRC-32 of the ids as little-endian 32-bit integers. Without ``with_ids``
    the ids themselves don't leave the task that reads them.
    """
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    # One count for each file, however many documents it holds.
    sizes = index.select("part", "n_tokens").orderBy("part").collect()
    starts = dict(zip((size.part for size in sizes), accumulate((size.n_tokens for size in sizes), initial=0), strict=False))
    # Each row names a whole file, and each file has a task of its own.
    files = index.select("part", "file", "documents").repartitionByRange(max(1, len(sizes)), "part")
    out = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    schema = arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                stored, at = SequenceFile(file_system, f"{path}/{row['file']}"), 0
                for some in _blocks(row["documents"]):
                    lengths = np.array([d["n_tokens"] for d in some], np.int64)
                    ends = np.append(0, np.cumsum(lengths))
                    ids = stored.tokens(at, at + int(ends[-1])).astype("<i4")
                    columns = [pa.array([d["doc_id"] for d in some], pa.int64()), pa.array(starts[row["part"]] + at + ends[:-1]),
                               pa.array(lengths), pa.array([zlib.crc32(ids[a:b]) for a, b in pairwise(ends.tolist())], pa.int64())]
                    if with_ids:
                        columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)))
                    yield pa.RecordBatch.from_arrays(columns, schema=schema)
                    at += int(ends[-1])
        release_memory()

    return files.mapInArrow(run, out)


def _blocks(documents: list[dict], tokens: int = 1_000_000) -> Iterator[list[dict]]:
    """Consecutive documents with about so many tokens together."""
    some, total = [], 0
    for document in documents:
        some.append(document)
        total += document["n_tokens"]
        if total >= tokens:
            yield some
            some, total = [], 0
    if some:
        yield some


def stored_token_digests(tokens: DataFrame) -> DataFrame:
    """The place, the length and the checksum of each document's tokens."""
    return tokens.select("doc_id", "start", "n_tokens", "ids_crc32")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's tokens to files, and describe them as read back."""
    folder = scratch_path(spark, "token-files")
    write_token_files(read_documents(spark, data_dir), folder, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return stored_token_digests(read_token_files(spark, folder, with_ids=False))

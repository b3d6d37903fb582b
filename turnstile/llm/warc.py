"""Web pages in Zstandard-compressed WARC archives, written and read by Spark tasks.

An archive (.warc.zst) starts with a skippable frame that holds a compression
dictionary; after it, every record is a frame of its own, so records can be
decoded one by one without knowing their neighbours. Pages whose payload was
stored before become ``revisit`` records that carry the payload's digest and
the record they refer to instead of the payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.llm.token_files import open_folder
from turnstile.workspace import scratch_path

# Marks the skippable frame of a WARC archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32_768
# Payload bytes at the start of an archive from which its dictionary is trained.
TRAINING_BYTES = 4_000_000
READ_BYTES = 1 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"

RECORDS = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, "
           "payload binary")


class ArchiveError(ValueError):
    """An archive or a record that is cut short or contradicts itself."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record around the HTTP response that carried the payload."""
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body += b"" if revisit else payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Target-URI": None if url is None else " ".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": f"<{RECORD_ID}{'' if refers_to is None else refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n") if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """The fields of one record, after checking its headers, lengths and digest."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if not gap or not version.startswith(b"WARC/1."):
        raise ArchiveError("a record does not start with WARC headers")
    headers = _headers(lines)
    missing = {"warc-type", "warc-record-id", "content-length"} - headers.keys()
    if missing:
        raise ArchiveError(f"a record lacks {', '.join(sorted(missing))}")
    if not headers["content-length"].isdigit() or len(rest) != int(headers["content-length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ArchiveError(f"{headers['warc-record-id']} is not as long as its header says")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    revisit = headers["warc-type"] == "revisit"
    length = _headers(http.partition(b"\r\n")[2]).get("content-length", "")
    if not length.isdigit() or len(payload) != (0 if revisit else int(length)):
        raise ArchiveError(f"{headers['warc-record-id']} holds a payload of another length than its HTTP header says")
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if not revisit and digest != payload_digest(payload):
        raise ArchiveError(f"{headers['warc-record-id']} holds a payload with another digest")

    def number(name: str) -> int | None:
        value = headers.get(name, "").strip("<>").removeprefix(RECORD_ID)
        return int(value) if value else None

    return {"page_id": number("warc-record-id"), "url": headers.get("warc-target-uri"), "record_type": headers["warc-type"],
            "payload_bytes": int(length), "payload_digest": digest, "refers_to": number("warc-refers-to"),
            "payload": None if revisit else payload}


class ArchiveWriter:
    """Writes records to a sink; the dictionary is trained on the first ones."""

    def __init__(self, sink):
        self.sink, self.compressor = sink, None
        self.waiting: list[bytes] = []
        self.n_waiting = 0

    def append(self, record: bytes) -> None:
        if self.compressor is None:
            self.waiting.append(record)
            self.n_waiting += len(record)
            if self.n_waiting >= TRAINING_BYTES:
                self._start()
        else:
            self.sink.write(self.compressor.compress(record))

    def _start(self) -> None:
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, self.waiting)
        except zstandard.ZstdError:  # too few or too similar records to train on
            dictionary = zstandard.ZstdCompressionDict(b"".join(self.waiting)[:DICTIONARY_BYTES],
                                                       dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content = dictionary.as_bytes()
        self.sink.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        self.compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=True)
        for record in self.waiting:
            self.sink.write(self.compressor.compress(record))
        self.waiting = []

    def close(self) -> None:
        if self.compressor is None:
            self._start()


def read_archive(source) -> Iterator[dict]:
    """The records of an open archive, one frame at a time.

    The dictionary frame is optional and may itself be compressed. An archive
    that ends inside a frame raises ArchiveError.
    """
    start = source.read(8)
    dictionary, rest = None, start
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", start[4:])[0]
        content = source.read(size)
        if len(content) != size:
            raise ArchiveError("the archive ends inside its dictionary")
        if content.startswith(zstandard.FRAME_HEADER):
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary, rest = zstandard.ZstdCompressionDict(content), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    frame, parts = decompressor.decompressobj(), []
    while data := rest or source.read(READ_BYTES):
        try:
            parts.append(frame.decompress(data))
        except zstandard.ZstdError as error:
            raise ArchiveError(f"a frame is damaged: {error}") from error
        rest = b""
        if frame.eof:
            yield parse_record(b"".join(parts))
            rest = frame.unused_data
            frame, parts = decompressor.decompressobj(), []
            continue
    if parts:
        raise ArchiveError("the archive ends inside a record")


def mark_revisits(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) with ``revisit`` and ``refers_to``.

    Among equal payloads of at least ``min_revisit_bytes`` bytes, the smallest
    page_id is stored and the others refer to it. A NULL html is an empty payload.
    NULL ids refer to any other id; rows that repeat the smallest id, or where
    no row has an id, are all stored.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload")).withColumn("payload_length", F.octet_length("payload"))
    stored = pages.where(F.col("payload_length") >= min_revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    marked = pages.join(stored, "digest", "left").withColumn(
        "revisit", F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to")))
    return marked.select("page_id", "url", "payload", "revisit", F.when(F.col("revisit"), F.col("refers_to")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Store ``pages`` (page_id, url, html) as archives in ``folder``, one for each task.

    The Parquet table ``index`` beside them names the archives that count;
    others were left by tasks that ran again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = open_folder(folder)
        name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.zst"
        writer = None
        for batch in batches:
            if writer is None:
                file_system.create_dir(path)
                sink = file_system.open_output_stream(f"{path}/{name}")
                writer = ArchiveWriter(sink)
            for page_id, url, payload, revisit, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                writer.append(_record(page_id, url, payload, refers_to, revisit))
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"archive": [name]})

    mark_revisits(pages, min_revisit_bytes).mapInArrow(run, "archive string").write.parquet(f"{folder}/index")


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives in ``folder``; ``payload`` is NULL for revisits, or if not asked for."""
    index = spark.read.schema("archive string").parquet(f"{folder}/index")
    schema = T.StructType.fromDDL(RECORDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        file_system, path = open_folder(folder)
        arrow_schema = to_arrow_schema(schema)
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                with file_system.open_input_stream(f"{path}/{archive}") as source:
                    some, size = [], 0
                    for record in read_archive(source):
                        size += len(record["payload"] or b"") + 200
                        some.append(record if with_payload else record | {"payload": None})
                        if size > 8_000_000:
                            yield pa.RecordBatch.from_pylist(some, schema=arrow_schema)
                            some, size = [], 0
                    yield pa.RecordBatch.from_pylist(some, schema=arrow_schema)

    # Archives are sorted into as many ranges as there are, so each has a task of its own.
    return index.repartitionByRange(max(1, index.count()), "archive").mapInArrow(run, schema)


def page_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, and describe the records as read back."""
    folder = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(spark, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")

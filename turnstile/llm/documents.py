"""Running a Python function over whole document texts inside Spark tasks.

Texts travel as Arrow batches and reach the function as UTF-8 bytes, so ASCII
lower-casing and splitting run in C. A NULL text is an empty one.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
LOWER_ALPHANUMERIC = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

# Bytes of text that operators take at once where they need much more memory than the text itself.
TEXT_AT_ONCE = 4_000_000
# Rows whose texts are unpacked at once.
ROWS_AT_ONCE = 2_000


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The column's texts as UTF-8 bytes, with NULL as an empty text."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(LOWER_ALPHANUMERIC).split()


def text_blocks(texts: list[bytes], size: int = TEXT_AT_ONCE) -> Iterator[list[bytes]]:
    """Consecutive texts of about ``size`` bytes together."""
    some, total = [], 0
    for text in texts:
        some.append(text)
        total += len(text)
        if total >= size:
            yield some
            some, total = [], 0
    if some:
        yield some


def release_memory() -> None:
    """Hand back memory kept in reserve, by Arrow and where the system's allocator can; the Python worker lives on for other tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def annotate(docs: DataFrame, new_annotator: Callable[[], Callable[[list[bytes]], list[dict]]], found: str,
             text: str = "text") -> DataFrame:
    """Each row of ``docs`` as the struct ``document``, beside what the annotator says of its text.

    ``new_annotator`` runs once per task and returns a function from texts to
    records of the struct type ``found`` (a DDL string). Packing the row keeps
    its columns apart from the new ones whatever their names are.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    found_type = T.StructType.fromDDL(found)
    schema = T.StructType([*rows.schema.fields, T.StructField("found", found_type)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        annotator, arrow_type = new_annotator(), to_arrow_type(found_type)
        for batch in (whole.slice(first, ROWS_AT_ONCE) for whole in batches for first in range(0, whole.num_rows, ROWS_AT_ONCE)):
            document = batch.column(0)
            records = annotator(utf8(document.field(text)))
            yield pa.RecordBatch.from_arrays([document, pa.array(records, arrow_type)], ["document", "found"])
        release_memory()

    return rows.mapInArrow(run, schema)


def read_documents(spark, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")

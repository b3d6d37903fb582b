"""Writing results: create-once tables, overwritten reports and JSON records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from .tables import CSV_OPTIONS

# JSON text settings: nulls written out, instants as ISO-8601 in UTC.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_if_absent(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` only when nothing exists at ``path``; an existing table is left as it is.

    CSV output gets a header row so it reads back by column name.
    """
    writer = df.write.mode("ignore").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.save(path)


def overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace whatever is stored at ``path`` with ``df``."""
    df.write.mode("overwrite").format(fmt).save(path)


def json_ready(df: DataFrame) -> list[Column]:
    """Columns of ``df`` with NaN turned into NULL."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(field.name))
    return cols


def json_records(df: DataFrame) -> DataFrame:
    """One JSON object per row holding every column by name, with nulls written out."""
    return df.select(F.to_json(F.struct(*json_ready(df)), JSON_WRITE_OPTIONS).alias("record"))


def write_json_records(df: DataFrame, path: str) -> int:
    """Write ``df`` as JSON lines (nulls kept) and return how many records were written.

    The count is taken from the written lines, so it describes exactly what was
    stored and the report itself is computed only once.
    """
    writer = df.select(*json_ready(df)).write.mode("overwrite")
    for key, value in JSON_WRITE_OPTIONS.items():
        writer = writer.option(key, value)
    writer.json(path)
    return df.sparkSession.read.text(path).count()

"""Reading the stored inputs with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import schemas

# CSV settings: header row, doubled quotes, whitespace inside cells kept as it is.
CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
# Text tokens that mark a missing value in CSV extracts.
CSV_NULL_TOKENS = ["", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", "<NA>", "n/a", "#N/A", "-NaN", "-nan"]


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


# Column holding a row's position in the stored files: (file, row index in the file). The file
# is a 64-bit hash of its path, so the key stays 16 bytes per row; within a file it is exact
# file order, and across files a fixed order.
ROW_ORDER = "_row_order"


# Tables whose rows carry per-row parsing work (literal cells, record arrays).
SCAN_PARTITIONS = "spark.turnstile.scanPartitions"
ROW_HEAVY_TABLES = {"ticket_orders", "ticket_events", "order_pages", "event_pages"}


def read_table(spark: SparkSession, data_dir: str, name: str, with_order: bool = False) -> DataFrame:
    """Read one of the known tables from ``data_dir`` with its declared schema.

    ``with_order`` adds the row's file position as ``_row_order``, read from the
    Parquet scan's metadata, for operators whose result follows file order.
    A session that sets ``spark.turnstile.scanPartitions`` has the tables with
    per-row parsing work dealt out to so many tasks after the scan, which pays for
    small tables stored as one large row group; by default scans stay as they are.
    """
    df = spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))
    if with_order:
        df = df.select("*", F.struct(F.xxhash64(F.col("_metadata.file_path")).alias("file"),
                                     F.col("_metadata.row_index").alias("row")).alias(ROW_ORDER))
    partitions = spark.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions and name in ROW_HEAVY_TABLES else df


def row_order(df: DataFrame):
    """A row's file position when the scan recorded it; otherwise one constant position for all rows."""
    if ROW_ORDER in df.columns:
        return F.col(ROW_ORDER)
    return F.struct(F.lit(0).cast("bigint").alias("file"), F.lit(0).cast("bigint").alias("row"))


def read_extract_csv(spark: SparkSession, path: str, kind: str, multiline: bool = False) -> DataFrame:
    """Read an events or orders extract saved as CSV with a header.

    Columns are bound by header name and cast to the declared types; quotes are
    doubled inside cells. ``multiline`` allows newlines inside cells but makes
    the file unsplittable, so it is off by default.
    """
    schema = StructType.fromDDL(schemas.TABLES[kind])
    raw = (spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower())
           .option("mode", "PERMISSIVE").option("inferSchema", "false").csv(path))
    def cell(name: str):
        if name not in raw.columns:
            return F.lit(None).cast("string")
        c = F.col(f"`{name}`")
        return F.when(~c.isin(CSV_NULL_TOKENS), c)

    cols = []
    for field in schema.fields:
        text = cell(field.name)
        typ = field.dataType.simpleString()
        if typ == "boolean":
            value = F.when(F.lower(text) == "true", True).when(F.lower(text) == "false", False)
        elif typ == "string":
            value = text
        else:
            value = text.try_cast(typ)
        cols.append(value.alias(field.name))
    return raw.select(*cols)


def read_pages_json(spark: SparkSession, paths: str | list[str], kind: str) -> DataFrame:
    """Read saved API responses (JSON, one response per line) as page rows with the declared schema.

    ``kind`` is ``event_pages`` or ``order_pages``. Several folders (one per
    seller, say) are read as one scan, repeats kept.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.schema(schemas.TABLES[kind]).option("mode", "FAILFAST").json(paths)


def read_seller_registry_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a seller registry file ``{"Sellers": [{"SellerName": ..., ...}, ...]}`` as registry rows.

    Entries keep their position (``entry_no``, 1-based) so that a later entry for
    the same name can supersede an earlier one. Only non-secret fields are read.
    """
    schema = ("Sellers ARRAY<STRUCT<SellerName: STRING, SellerId: STRING, SellerCategory: STRING, "
              "ApiBaseUrl: STRING, Country: STRING>>")
    raw = spark.read.schema(schema).option("multiLine", "true").json(path)
    entries = raw.select(F.posexplode("Sellers").alias("pos", "e"))
    return entries.select(
        (F.col("pos") + 1).cast("bigint").alias("entry_no"),
        F.col("e.SellerName").alias("seller_name"), F.col("e.SellerId").alias("seller_id"),
        F.col("e.SellerCategory").alias("seller_category"), F.col("e.ApiBaseUrl").alias("api_base_url"),
        F.col("e.Country").alias("country"),
    )


def read_features_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table saved as CSV, casting by column name; unreadable instants become NULL."""
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    cols = []
    for field in StructType.fromDDL(schemas.BUYER_FEATURES).fields:
        if field.name not in raw.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = F.col(f"`{field.name}`")
        text = F.when(~text.isin(CSV_NULL_TOKENS), text)
        typ = field.dataType.simpleString()
        cols.append((text if typ == "string" else text.try_cast(typ)).alias(field.name))
    return raw.select(*cols)

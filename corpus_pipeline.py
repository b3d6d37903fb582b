"""From raw documents to token ids: the stages of the training corpus, in order.

Each stage takes the documents that its predecessor kept. Its result is written
as Parquet in the session's checkpoint folder and read back, so a lost executor
never sends the work back beyond the stage that it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import byte_bpe, decontamination, language_id, secrets, simhash
from turnstile.llm.documents import read_documents
from turnstile.workspace import materialize, release


def keep_identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in which no language can be identified, so NULL and empty texts and those without letters."""
    return language_id.drop_unidentified(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group; NULL and empty texts would form one group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark; NULL and empty texts hold none and stay."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Masks secrets in the texts; no document goes, and NULL and empty texts stay as they are."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's token ids, and whether they decode to its text; NULL and empty texts have no ids."""
    ranks = byte_bpe.read_ranks(byte_bpe.default_rank_path())
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)
    tokens = byte_bpe.encode_and_decode(docs.withColumn("text_sha256", digest), ranks)
    return tokens.select(
        "document.doc_id", "document.lang", "document.source", "ids", F.size("ids").cast("long").alias("n_tokens"),
        (F.sha2("decoded", 256) == F.col("document.text_sha256")).alias("decodes"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table through all stages."""
    docs, before = read_documents(spark, data_dir), None
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name}")
        if before is not None:
            release(before)
        before = docs
    return docs

"""Joining many rows to a few for each key, when one key may hold a large share of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 8


def join_spread(many: DataFrame, few: DataFrame, key: str, deal_by: str, on: Column | None = None, how: str = "inner",
                parts: int = PARTS) -> DataFrame:
    """``many`` joined to ``few`` on ``key``, and on a further condition if given.

    Every key's rows are dealt out over ``parts`` by a hash of the column ``deal_by``,
    and the rows of ``few`` are repeated for each part. The key comes from ``many``.
    """
    dealt = many.withColumn("_part", F.pmod(F.xxhash64(deal_by), F.lit(parts)).cast("int"))
    repeated = few.withColumnRenamed(key, "_key").withColumn("_of_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    same = (F.col(key) == F.col("_key")) & (F.col("_part") == F.col("_of_part"))
    return dealt.join(repeated, same if on is None else same & on, how).drop("_key", "_part", "_of_part")

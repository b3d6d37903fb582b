"""Buyer names that are probably misspellings of a more frequent name nearby."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import geo


def _variants(name: Column) -> Column:
    """What a name has in common with every name that is one slip away.

    Names that differ in one character, or in the order of two neighbours, share a
    variant in which that place is left open. A name without one of its characters is
    that shorter name itself, so there the two sides have different roles.
    """
    length, places = F.length(name), F.sequence(F.lit(1), F.length(name))

    def without(place: Column, n: int) -> tuple[Column, Column]:
        return F.substring(name, F.lit(1), place - 1), F.substring(name, place + n, length)

    def variant(kind: str, role: str, key: Column) -> Column:
        return F.struct(F.concat(F.lit(kind), key).alias("key"), F.lit(role).alias("role"))

    def swapped(place: Column) -> Column:
        pair = F.array_sort(F.array(F.substring(name, place, F.lit(1)), F.substring(name, place + 1, F.lit(1))))
        start, end = without(place, 2)
        return variant("swap ", "equal", F.concat(place.cast("string"), F.lit(" "), start, pair[0], pair[1], end))

    return F.array_distinct(F.concat(
        F.array(variant("drop ", "shorter", name)),
        F.transform(places, lambda place: variant("drop ", "longer", F.concat(*without(place, 1)))),
        F.transform(places, lambda place: variant("other ", "equal", F.concat(place.cast("string"), F.lit(" "), *without(place, 1)))),
        F.transform(F.filter(places, lambda place: place < length), swapped)))


def misspelt_buyer_names(orders: DataFrame) -> DataFrame:
    """Per clean postal code and name with a more frequent name one slip away: the most frequent of those.

    A slip adds, drops or replaces a character or swaps two neighbours. White space around names and
    their case don't matter. Names never meet in pairs: each looks only at the most frequent one of a shared variant.
    """
    name = F.lower(F.regexp_replace("name", r"(?U)^\s+|\s+$", ""))
    counted = orders.select(geo.clean_postal(F.col("postal")).alias("postal"), name.alias("name")).where(
        F.col("postal").isNotNull() & (F.col("name") != "")).groupBy("postal", "name").agg(F.count("*").alias("orders"))
    met = counted.withColumn("variant", F.explode(_variants(F.col("name")))).select("postal", "name", "orders", "variant.*")
    sharing, own = Window.partitionBy("postal", "key"), F.struct((-F.col("orders")).alias("rank"), F.col("name"))

    def best(role: str) -> Column:
        return F.min(F.when(F.col("role") == role, own)).over(sharing)

    likely = F.when(F.col("role") == "equal", best("equal")).when(F.col("role") == "shorter", best("longer")).otherwise(best("shorter"))
    found = met.withColumn("likely", likely).where(F.col("likely.rank") < -F.col("orders"))
    return found.groupBy("postal", "name", "orders").agg(F.min("likely").alias("likely")).select(
        "postal", "name", "orders", F.col("likely.name").alias("likely_name"), (-F.col("likely.rank")).alias("likely_orders"))

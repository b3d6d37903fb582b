"""Postal codes, centroid lookup and buyer-to-venue distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distance bands, right-closed: (lower, upper] km with their labels, in band order.
DISTANCE_BANDS = [
    (0.0, 10.0, "<10km"),
    (10.0, 30.0, "10-30km"),
    (30.0, 50.0, "30-50km"),
    (50.0, 100.0, "50-100km"),
    (100.0, 200.0, "100-200km"),
    (200.0, 9999.0, ">200km"),
]

KM_PER_DEGREE = 111.0


def clean_postal(raw: Column) -> Column:
    """Four ASCII digits or NULL: trim Unicode space, keep the text before the first '.'."""
    trimmed = F.regexp_replace(raw.cast("string"), r"(?U)^\s+|\s+$", "")
    head = F.substring_index(trimmed, ".", 1)
    return F.when(head.rlike(r"\A[0-9]{4}\z"), head)


def centroid_lookup(centroids: DataFrame) -> DataFrame:
    """Centroids usable for lookup: one row per four-digit postal code.

    Only four ASCII digits can ever match a clean postal, so this table holds at
    most 10,000 rows whatever the input size, which makes it safe to broadcast.
    """
    return (
        centroids.select(F.col("postal").cast("string").alias("postal"),
                         F.col("lat").cast("double").alias("lat"),
                         F.col("lon").cast("double").alias("lon"))
        .where(F.col("postal").rlike(r"\A[0-9]{4}\z") & F.col("lat").isNotNull()
               & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon"))
        .groupBy("postal")
        .agg(F.min("lat").alias("lat"), F.min_by("lon", "lat").alias("lon"))
    )


def geocode(df: DataFrame, lookup: DataFrame, postal_col: str, lat_col: str, lon_col: str) -> DataFrame:
    """Add ``lat_col``/``lon_col`` for ``postal_col`` by exact match; a miss is NULL."""
    side = F.broadcast(lookup.select(F.col("postal").alias("_geo_postal"),
                                     F.col("lat").alias(lat_col), F.col("lon").alias(lon_col)))
    return (df.join(side, df[postal_col] == side["_geo_postal"], "left")
            .select(*[df[c] for c in df.columns], side[lat_col], side[lon_col]))


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Equirectangular distance in km: 111 km per degree, longitude scaled by cos of the mean latitude."""
    km_per_degree_lon = F.lit(KM_PER_DEGREE) * F.cos(F.radians((lat1 + lat2) / 2))
    dlat = F.abs(lat2 - lat1) * F.lit(KM_PER_DEGREE)
    dlon = F.abs(lon2 - lon1) * km_per_degree_lon
    return F.sqrt(dlat * dlat + dlon * dlon)


def distance_bucket(km: Column) -> Column:
    """Right-closed band label; 0 km, negative, beyond 9999 or NULL gives NULL."""
    expr = None
    for lower, upper, label in DISTANCE_BANDS:
        cond = (km > lower) & (km <= upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_table(spark) -> DataFrame:
    """The six distance bands as a small fixed table (label, band_order)."""
    return spark.createDataFrame(
        [(label, i + 1) for i, (_, _, label) in enumerate(DISTANCE_BANDS)],
        "distance_bucket string, band_order int",
    )

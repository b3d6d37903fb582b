"""Row numbers within groups that may be very large.

A window partitioned by the group puts a whole group into one task; when one
group holds a large share of the rows that task does all the sorting alone.
Instead the rows are range-partitioned and sorted on (group, ordering) across
many tasks, numbered inside each partition, and shifted by the number of rows
of the same group in all earlier partitions. The offsets table has one row per
(partition, group) present; with few groups it is tiny and adaptive execution
broadcasts it, with many it is joined like any other table. Range bounds come
from samples and can differ between two runs of the same plan, so the placed rows
are stored once and both sides of that join read them from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import materialize


def row_number_within(df: DataFrame, group: str, order: list[Column], name: str,
                      partitions: int | None = None) -> DataFrame:
    """``df`` with ``name``: 1-based position of each row within its ``group`` under ``order``.

    ``order`` must be a total order within each group (add a unique key last),
    so the numbering does not depend on partitioning.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group).asc_nulls_first(), *order]
    placed = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id()))
    local = materialize(placed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", group).orderBy(*keys))), "numbered-rows")
    counts = local.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("_part").alias("_opart"), F.col(group).alias("_ogroup"),
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(offsets,
                        (F.col("_part") == F.col("_opart")) & F.col(group).eqNullSafe(F.col("_ogroup")))
    return joined.select(*df.columns, (F.col("_offset") + F.col("_local")).cast("int").alias(name))


def exact_quantiles(df: DataFrame, value: str, probabilities: list[float], group: str | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation, without holding a group's values in one task.

    Values are counted per (group, value); the distinct values are sorted across
    many tasks by range partitioning, and each value's rank span comes from
    running sums inside its partition plus the totals of earlier partitions.
    The two ranks around each requested position are then picked by a join
    with a small table of one row per (group, probability), which is broadcast,
    so ``group`` must have few values (per category, not per event). NULL values
    are skipped. Returns ``group`` (or nothing when None) and ``quantiles``, an
    array in the order of ``probabilities``; a group with no values has no row.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    g = F.col(group) if group else F.lit(0)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(g.alias("_g"), F.col(value).cast("double").alias("_v"))
              .agg(F.count(F.lit(1)).alias("_c")))
    keys = [F.col("_g").asc_nulls_first(), F.col("_v").asc()]
    placed = (counts.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id()))
    running = Window.partitionBy("_part", "_g").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    local = materialize(placed.withColumn("_local_end", F.sum("_c").over(running)), "value-ranks")
    part_totals = local.groupBy("_part", "_g").agg(F.sum("_c").alias("_pt"))
    earlier = Window.partitionBy("_g").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(F.col("_part").alias("_opart"), F.col("_g").alias("_og"),
                                 F.coalesce(F.sum("_pt").over(earlier), F.lit(0)).alias("_off"),
                                 F.sum("_pt").over(Window.partitionBy("_g")).alias("_n"))
    # Value _v holds the 0-based ranks _first .. _last of its group.
    spans = (local.join(offsets, (F.col("_part") == F.col("_opart")) & F.col("_g").eqNullSafe(F.col("_og")))
             .select("_g", "_v", (F.col("_off") + F.col("_local_end") - F.col("_c")).alias("_first"),
                     (F.col("_off") + F.col("_local_end") - F.lit(1)).alias("_last")))
    probs = F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(float(p)).alias("_p")) for i, p in enumerate(probabilities)])
    targets = (offsets.select(F.col("_og").alias("_tg"), "_n").distinct()
               .select("_tg", "_n", F.inline(probs))
               .withColumn("_pos", F.col("_p") * (F.col("_n") - 1))
               .withColumn("_lo", F.floor("_pos"))
               .withColumn("_hi", F.ceil("_pos")))

    def pick(rank: str, name: str) -> DataFrame:
        hit = F.broadcast(targets).join(
            spans, F.col("_tg").eqNullSafe(F.col("_g")) & F.col(rank).between(F.col("_first"), F.col("_last")))
        return hit.select("_tg", "_i", "_pos", "_lo", "_hi", F.col("_v").alias(name))

    low = pick("_lo", "_vlo")
    high = pick("_hi", "_vhi").select(F.col("_tg").alias("_htg"), F.col("_i").alias("_hi_i"), "_vhi")
    both = low.join(high, F.col("_tg").eqNullSafe(F.col("_htg")) & (F.col("_i") == F.col("_hi_i")))
    interpolated = F.when(F.col("_lo") == F.col("_hi"), F.col("_vlo")).otherwise(
        (F.col("_hi") - F.col("_pos")) * F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * F.col("_vhi"))
    per_group = (both.groupBy("_tg")
                 .agg(F.sort_array(F.collect_list(F.struct(F.col("_i"), interpolated.alias("_q")))).alias("_qs")))
    out = per_group.select(F.col("_tg").alias(group or "_g"),
                           F.transform("_qs", lambda x: x["_q"]).alias("quantiles"))
    return out if group else out.drop("_g")

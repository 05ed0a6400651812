"""Ranks and top-k that scale past one partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Dense 1-based position of every row in a total order, without a single-partition window.

    Rows are range-partitioned and sorted; each row's offset inside its
    partition comes from `monotonically_increasing_id`, and the per-partition
    row counts (one small row per partition) give each partition's start.
    The sorted data is checkpointed so both passes see the same partitions.
    """
    from tickloom.sources.tables import cut

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = cut(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)) \
                   .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"))
    out = tagged.join(F.broadcast(starts), "_part")
    return out.select(*df.columns,
                      (F.coalesce("_start", F.lit(0)) + F.col("_idx") + 1).cast("bigint").alias(name))


def top_k(df: DataFrame, by, order, k: int, name: str = "rank") -> DataFrame:
    """The first `k` rows per group by `order`; Spark plans this as a WindowGroupLimit,
    which trims each group map-side before the shuffle, so a hot group ships at most
    k rows per input partition."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)

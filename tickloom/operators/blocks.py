"""Row positions and overlapping row blocks for windows over long series.

A window partitioned by series gives one task per series; with few, long
series that caps parallelism. Frames here are bounded (the last 60 closes,
a lag of 10), so each series is cut into blocks of `block_rows` positions and
every block also receives the few rows before (and after) it that its frames
reach. Windows then partition by (series, block) and keep only the block's
own rows.

Positions come in two levels as well: rows are numbered inside time blocks,
and each time block's offset is a running total over one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per block; a block is one window task.
BLOCK_ROWS = 50_000
# Width of the time blocks used to number rows, in the time column's unit (seconds).
TIME_BLOCK = 30 * 86_400


def series_positions(df: DataFrame, keys, ts: str, time_block: int = TIME_BLOCK) -> DataFrame:
    """Adds `pos` (0-based, in `ts` order per series) and `rows` (rows in the series)."""
    keys = list(keys)
    d = df.withColumn("_tb", F.floor(F.col(ts) / time_block))
    counts = d.groupBy(*keys, "_tb").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_tb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_tb", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                            F.sum("_n").over(Window.partitionBy(*keys)).alias("rows"))
    d = d.join(offsets, [*keys, "_tb"])
    inner = Window.partitionBy(*keys, "_tb").orderBy(ts)
    return d.withColumn("pos", (F.col("_off") + F.row_number().over(inner) - 1).cast("bigint")).drop("_tb", "_off")


def with_context(df: DataFrame, pos: str = "pos", block_rows: int = BLOCK_ROWS, before: int = 0,
                 after: int = 0) -> DataFrame:
    """Adds `_blk` (a block the row takes part in) and `_own` (true in the row's own block).

    Rows within `before` positions of the next block's start are copied into
    it, and rows within `after` positions of a block's start into the previous
    one, so frames reaching that far back or ahead see every row they need.
    """
    if before > block_rows or after > block_rows:
        raise ValueError("context wider than a block")
    own = F.floor(F.col(pos) / block_rows)
    offset = F.col(pos) - own * block_rows
    blocks = F.array_compact(F.array(
        own, F.when(offset >= block_rows - before, own + 1), F.when((offset < after) & (own > 0), own - 1)))
    return df.withColumn("_own_blk", own).withColumn("_blk", F.explode(blocks)) \
        .withColumn("_own", F.col("_blk") == F.col("_own_blk")).drop("_own_blk")

"""Cut a table into shards of equal size that keep its key order.

Size-weighted samples of the keys choose quantile boundaries; these range-partition the rows,
and ranges that turn out overfull (a hot key, an unlucky draw) are subdivided by a hash.
Exact totals per range then place every row, so shards differ by about one row's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.running import range_number, running_totals, sampled_splitters
from tickloom.sources.tables import cut, read_table

MAX_RANGES = 1 << 16


def shard_by_range(rows: DataFrame, key: str, size: str, shards: int, range_bytes: int = 256 << 20) -> DataFrame:
    """Add `shard` (0 to shards - 1, in order of `key`) and `slot` (from 0, gapless in each shard).

    `key` is a long or string column; null keys come first. A null or negative size counts as 0. Rows of one
    key may fall into neighbouring shards. Only inside an overfull range without a hot key can the order be broken. Repeated rows each get a slot; an empty table stays
    empty. Columns already named shard or slot are replaced. The rows are read several times: pass a stored table.
    """
    kind = rows.schema[key].dataType.simpleString()
    given = [c for c in rows.columns if c not in ("shard", "slot")]
    rows = rows.select(*given, F.greatest(F.coalesce(F.col(size), F.lit(0)), F.lit(0)).cast("long").alias("_size"))
    total, n = rows.agg(F.coalesce(F.sum("_size"), F.lit(0)), F.count("*")).first()
    ranges = min(MAX_RANGES, max(16 * shards, total // range_bytes))
    splitters = sampled_splitters(rows, F.col(key), F.col("_size"), ranges, total)
    ranged = rows.withColumn("_range", F.when(F.col(key).isNull(), 0).otherwise(range_number(F.col(key), kind, splitters)))

    # A range may hold four times its share of the size or the rows; beyond that it is subdivided,
    # its least key apart from the others: a hot key always begins a range.
    fair_size, fair_rows = max(1.0, 4 * total / ranges), max(1000.0, 4 * n / ranges)
    held = ranged.groupBy("_range").agg(F.sum("_size").alias("b"), F.count("*").alias("c"), F.min(key).alias("_least"))
    overfull = held.select("_range", "_least", F.ceil(F.greatest(F.col("b") / fair_size, F.col("c") / fair_rows)).alias("_parts"))
    part = F.pmod(F.xxhash64(*given), F.greatest(F.col("_parts"), F.lit(1)))
    chunked = ranged.join(overfull, "_range").withColumn("_chunk", F.struct(
        "_range", (F.col(key) > F.col("_least")).alias("after"), part.alias("part"))).drop("_range", "_least", "_parts")

    placed = running_totals(chunked, [], "_chunk", [F.col(key), *given], {"_before": F.col("_size"), "_row": F.lit(1)})
    shard = F.least(F.floor((F.col("_before") + F.col("_size") / 2) * shards / max(1, total)), F.lit(shards - 1)).cast("int")
    placed = placed.withColumn("shard", shard)
    first = placed.groupBy("shard").agg(F.min("_row").alias("_first"))  # one row a shard
    return placed.join(F.broadcast(first), "shard").select(*given, "shard", (F.col("_row") - F.col("_first")).alias("slot"))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write each shard to its own folder `shard=N` below a new `path`, in slot order, one task per `rows_per_file` slots."""
    part = F.floor(F.col("slot") / rows_per_file)
    (sharded.withColumn("_part", part).repartition("shard", "_part").sortWithinPartitions("shard", "slot").drop("_part")
     .write.partitionBy("shard").parquet(path))


def shard_documents(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Put every document into one of `shards` shards of near equal bytes, in order of its id.

    A document's size is its text's UTF-8 length (null: 0) plus 8 for its id.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_by_range(cut(docs), "doc_id", "size", shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

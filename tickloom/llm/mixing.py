"""Mix sources to target weights: a reproducible order in which training reads their words.

Each source's documents are shuffled into one stream of words, cut into equal blocks. The points of a van der Corput
sequence, mapped through the sources' cumulative weights, say whose block comes next, so every
stretch of the schedule keeps the weights closely. A source whose target exceeds its size is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.running import running_totals
from tickloom.sources.tables import cut, read_table

BUCKETS = 1024
CHUNK_ROWS = 20_000


def source_targets(sizes: DataFrame, weights: list[int], most_repeats: int) -> DataFrame:
    """Per source (columns `source`, `source_size`): its `target`, a share of all words by weight.

    Sources take `weights` in turn, in code-point order with null last. A target stops at `most_repeats` times the source's size;
    the excess is shared again by weight. This runs over one row per source.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    turn = F.get(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))))
    sources = sizes.withColumn("weight", turn).withColumn("most", F.col("source_size") * most_repeats)
    # In order of how early sources reach their limit, the words per weight that remain for those after it.
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    levelled = sources.withColumn("_level", level)
    within = F.when(F.col("_level") * F.col("weight") <= F.col("most"), F.col("_level"))
    share = F.first(within, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levelled.withColumn("target", F.least(F.coalesce(share * F.col("weight"), F.col("most")), F.col("most")).cast("double")).drop("_level", "most")


def schedule(targets: DataFrame, block: int) -> DataFrame:
    """The order of blocks: `slot`, `source`, `epoch`, `block` and `words`, how many words of the block are read."""
    full = F.floor(F.col("target") / F.col("source_size"))
    rest = F.floor("target") - full * F.col("source_size")
    sources = targets.where("source_size > 0").select("source", "source_size", F.floor("target").alias("goal"), F.ceil(F.col("source_size") / block).alias("blocks"),
                             (full * F.ceil(F.col("source_size") / block) + F.ceil(rest / block)).cast("long").alias("slots"))
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    sources = cut(sources.withColumn("high", F.sum("slots").over(by_name)).withColumn("name", F.row_number().over(by_name)))
    n = sources.agg(F.coalesce(F.max("high"), F.lit(0))).first()[0]

    # Points fall evenly on buckets of the unit interval, so the join on buckets has no hot key.
    bucket = lambda x: F.floor(x * BUCKETS / max(1, n))
    spans = sources.select("name", (F.col("high") - F.col("slots")).alias("low"), "high").where("low < high").withColumn(
        "bucket", F.explode(F.sequence(bucket(F.col("low")), F.least(bucket(F.col("high")), F.lit(BUCKETS - 1)))))
    digits = max(1, n.bit_length() + 1)
    point = F.conv(F.reverse(F.lpad(F.bin("id"), digits, "0")), 2, 10).cast("double") / (1 << digits)
    points = sources.sparkSession.range(n).select(F.col("id").alias("slot"), (point * n).alias("point"), F.floor(point * BUCKETS).alias("bucket"))
    slots = points.join(spans, "bucket").where("point >= low and point < high").select("slot", "name")
    ranked = cut(running_totals(slots.withColumn("chunk", F.floor(F.col("slot") / CHUNK_ROWS)), ["name"], "chunk", ["slot"], {"rank": F.lit(1)}))

    # The sequence gives a source a few blocks more or fewer than it needs: the surplus goes, the rest follows at the end.
    given = sources.join(ranked.groupBy("name").agg(F.count("*").alias("given")), "name", "left").fillna(0, ["given"])
    late = given.where("given < slots").select("name", F.explode(F.sequence("given", F.col("slots") - 1)).alias("rank"))
    late = late.select((F.lit(n) + F.col("rank")).alias("slot"), "name", "rank")
    start = F.floor(F.col("rank") / F.col("blocks")) * F.col("source_size") + F.pmod("rank", "blocks") * block
    return (ranked.select("slot", "name", "rank").union(late).join(sources, "name").where("rank < slots").select(
        "slot", "source", "name", F.floor(F.col("rank") / F.col("blocks")).alias("epoch"), F.pmod("rank", "blocks").alias("block"),
        F.least(F.lit(block), F.col("source_size") - F.pmod("rank", "blocks") * block, F.col("goal") - start).alias("words")))


def mix(docs: DataFrame, weights: list[int], most_repeats: int = 3, block: int = 1024, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Mix stored rows with `source` and `size` (words); return the documents and the passages the mix reads.

    Documents: all columns with source_size, target and taken, the words read with repeats. Passages, one for each part
    of a document in a block: slot, epoch, source, `row`, `first` word and number of `words`; documents carry `row` too. A null source
    is a source of its own. Rows without words take no part. Repeated rows count each; an empty table stays empty.
    """
    given = [c for c in docs.columns if c not in ("source_size", "target", "taken", "row")]
    sizes = docs.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"), F.count("*").alias("n"))
    targets = cut(source_targets(sizes, weights, most_repeats))
    plan = schedule(targets, block)
    names = targets.select("source", "source_size", "target", F.row_number().over(
        Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())).alias("source_number"))
    largest = targets.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    shuffled = F.xxhash64(*given, F.lit(seed))
    keyed = docs.select(*given, F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"), shuffled.alias("_order"))
    keyed = keyed.withColumn("_chunk", F.pmod("_order", F.lit(1 + largest // CHUNK_ROWS)))
    placed = running_totals(keyed, ["_source"], "_chunk", ["_order", *given], {"_start": F.col("size"), "_row": F.lit(1)})
    placed = cut(placed.withColumn("row", F.concat_ws(":", "_row", "_source")))

    last = F.col("_start") + F.col("size") - 1
    parts = placed.where("size > 0").select("row", "_source", "_start", "size", F.explode(F.sequence(
        F.floor(F.col("_start") / block), F.floor(last / block))).alias("block"))
    low = F.greatest("_start", F.col("block") * block)
    high = F.least(F.col("_start") + F.col("size"), F.col("block") * block + F.col("words"))
    passages = parts.join(plan.withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))), ["_source", "block"]).select(
        "slot", "epoch", "source", "row", (low - F.col("_start")).alias("first"), (high - low).alias("words")).where("words > 0")

    taken = passages.groupBy("row").agg(F.sum("words").alias("taken"))
    names = names.withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source", "source_number")
    documents = placed.join(taken, "row", "left").fillna(0, ["taken"]).join(names, "_source")
    return documents.select(*given, "source_size", "target", "taken", "row"), passages


def word_count(text) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources with weights 1, 2, 3 in turn reads."""
    docs = cut(read_table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix(docs, [1, 2, 3])[0].select("doc_id", "size", "source_size", "target", "taken", "source")

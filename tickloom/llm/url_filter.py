"""Allow or block URLs by a list of hosts and path prefixes of any length.

The list's canonical entries fill a blocked Bloom filter: each entry sets bits in one small block, so a test reads one
place in memory. Every URL is tested under each name that could list it; possible hits alone go to an exact hash
join with the list, which removes the false ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sources.tables import read_table

#: Verdict, host and path prefix.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
WORDS = 8  # of 64 bits, in a block
SET_BITS = 6  # per entry
MAX_BLOCKS = 1 << 20  # 64 MB


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without `://`."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, lower), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def bit_masks(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Each hash's block, and the bits it sets there."""
    h = hashes.astype(np.uint64)
    masks = np.zeros((len(h), WORDS), np.uint64)
    for i in range(SET_BITS):
        bit = (h >> np.uint64(9 * i)) & np.uint64(511)
        masks[np.arange(len(h)), (bit >> np.uint64(6)).astype(int)] |= np.uint64(1) << (bit & np.uint64(63))
    mixed = (h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
    return (mixed % np.uint64(blocks)).astype(np.int64), masks


def bloom_filter(entries: DataFrame, hashed: Column) -> np.ndarray:
    """The filter of all entries; it has 16 bits an entry, up to 64 MB whatever the list holds.

    Blocks are filled by the tasks; the driver receives one row per block.
    """
    blocks = int(min(MAX_BLOCKS, 1 + entries.count() // (64 * WORDS // 16)))

    def fill(batches):
        for batch in batches:
            block, masks = bit_masks(batch["h"].to_numpy(), blocks)
            yield pd.DataFrame({"block": block} | {f"w{i}": masks[:, i].view(np.int64) for i in range(WORDS)})

    filled = entries.select(hashed.alias("h")).mapInPandas(fill, "block long, " + ", ".join(f"w{i} long" for i in range(WORDS)))
    bits = np.zeros((blocks, WORDS), np.uint64)
    for r in filled.groupBy("block").agg(*(F.bit_or(f"w{i}") for i in range(WORDS))).toLocalIterator():
        bits[r[0]] = np.array(r[1:], np.int64).view(np.uint64)
    return bits


def filter_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """All columns with host, path, rule and verdict; columns already so named are replaced.

    `rules` has verdict, host and path. A rule fits its host and all subdomains when the path starts with the rule's. The
    longest wins, then the one with the longer host; of rules that repeat with different verdicts, `block`. Without one the rule is null and
    the verdict `default`. Null URLs and those without `://` have an empty host and path, which no rule fits.
    """
    given = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    rules = rules.groupBy(F.concat("host", "path").alias("rule"), "host").agg(F.max("verdict").alias("verdict"))
    hashed = lambda rule: F.xxhash64(rule)
    bits = urls.sparkSession.sparkContext.broadcast(bloom_filter(rules, hashed(F.col("rule"))))
    lengths = [r[0] for r in rules.select(F.char_length("rule") - F.char_length("host")).distinct().collect()]  # no more than a URL is long

    @F.pandas_udf("boolean")
    def listed(hashes: pd.Series) -> pd.Series:
        block, masks = bit_masks(hashes.to_numpy(np.int64), len(bits.value))
        return pd.Series(((bits.value[block] & masks) == masks).all(axis=1))

    host, path = host_and_path(url)
    parts = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    paths = F.filter(F.array(*(F.when(F.char_length("path") >= n, F.substring("path", 1, n)) for n in lengths)).cast("array<string>"), lambda p: p.isNotNull())
    names = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.struct(h.alias("host"), F.concat(h, p).alias("rule")))))
    named = urls.select(*given, host.alias("host"), path.alias("path"))

    # URLs of one host and path share their verdict, so each pair is looked up once.
    possible = named.select("host", "path", F.explode(names).alias("_n")).where(listed(hashed(F.col("_n.rule")))).distinct()
    exact = possible.join(rules.withColumnRenamed("host", "_host"), (F.col("_n.rule") == F.col("rule")) & (F.col("_n.host") == F.col("_host")))
    best = exact.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.char_length("rule"), F.char_length("_host"))).alias("_best"))
    return named.join(best, ["host", "path"], "left").select(
        *given, "host", "path", F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))


def filter_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of RULES on every page's URL."""
    return filter_urls(read_table(spark, root, "pages").select("page_id", "url"), spark.createDataFrame(RULES, "verdict string, host string, path string"))

"""Find secrets in texts and tell live-looking credentials from widely copied examples.

Patterns find assignments, access keys and long hexadecimal runs. Beyond these, any long mixed run of letters and
digits is a candidate. Candidates are counted over the corpus by distinct owners: one that many owners hold is an example
copied around; one that stays with its owner looks live and is reported too, however often the owner repeats it. Where a
few owners share one, the number of repositories decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.matches import located_matches
from tickloom.sources.tables import cut, read_table

#: Kind: expression, group that holds the value, least length of that value.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
CANDIDATE = r"[A-Za-z0-9_-]{20,}"


def find_secrets(docs: DataFrame, text: str, owner: str, repository: str, most_owners: int = 2, most_repositories: int = 5) -> DataFrame:
    """Spans of each distinct text with any: `text_md5`, `kind`, `start`, `end` (characters, exclusive), no row twice.

    Kinds are those of PATTERNS, and `live` for candidates that a single owner holds, or at most `most_owners` owners in at
    most `most_repositories` repositories. Of repositories with equal texts, one counts. A null owner or repository counts as
    one of its own. Null and empty texts have no spans.
    """
    docs = docs.select(F.col(text).alias("_text_"), F.md5(F.col(text).cast("binary")).alias("text_md5"),
                       F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"))
    patterns = {k: (p, g) for k, (p, g, _) in PATTERNS.items()} | {"live": (CANDIDATE, 0)}
    found = located_matches(docs, ["text_md5", "owner", "repository"], "_text_", patterns)
    least = F.create_map(*(F.lit(x) for k, (_, _, n) in PATTERNS.items() for x in (k, n)))
    varied = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]") & (F.size(F.array_distinct(F.split("value", ""))) >= 10)
    passes = F.when(F.col("kind") == "live", varied).otherwise(F.char_length("value") >= F.try_element_at(least, F.col("kind")))
    found = cut(found.where(passes).select("text_md5", "owner", "repository", "kind", "start", "end", F.sha2("value", 256).alias("value_hash")))

    candidates = found.where("kind = 'live'")
    held = lambda rows, by: rows.select("value_hash", by).distinct().groupBy("value_hash").agg(F.count("*").alias(by))
    unequal = candidates.groupBy("value_hash", "text_md5").agg(F.min("repository").alias("repository"))
    live = (held(candidates, "owner").where(F.col("owner") <= most_owners).join(held(unequal, "repository"), "value_hash")
            .where((F.col("owner") == 1) | (F.col("repository") <= most_repositories)).select("value_hash"))
    spans = found.where("kind != 'live'").unionByName(candidates.join(live, "value_hash", "left_semi").select(found.columns))
    return spans.select("text_md5", "kind", "start", "end").distinct()


def redact(docs: DataFrame, spans: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace the spans that `find_secrets` gave by `mark`; overlapping spans become one. Other rows and columns stay as they are."""
    before = Window.partitionBy("text_md5").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    apart = (spans.withColumn("done", F.coalesce(F.max("end").over(before), F.lit(0))).where(F.col("end") > F.col("done"))
             .withColumn("joined", (F.col("start") < F.col("done")) & (F.col("done") > 0)))
    # The text before each span, its mark, and in the end what follows the last one.
    part = F.struct(F.greatest("start", "done").alias("start"), "end", "done", "joined")
    cuts = apart.groupBy(F.col("text_md5").alias("_md5")).agg(F.sort_array(F.collect_list(part)).alias("_cuts"))
    piece = lambda c: F.concat(F.substring(F.col(text), (c["done"] + 1).cast("int"), (c["start"] - c["done"]).cast("int")),
                               F.when(c["joined"], "").otherwise(mark))
    rest = F.substring(F.col(text), (F.array_max(F.col("_cuts.end")) + 1).cast("int"), F.lit((1 << 31) - 1))
    clean = F.when(F.col("_cuts").isNull(), F.col(text)).otherwise(F.concat(F.array_join(F.transform("_cuts", piece), ""), rest))
    keyed = docs.withColumn("_md5", F.md5(F.col(text).cast("binary"))).join(cuts, "_md5", "left")
    return keyed.withColumn(text, clean).select(*docs.columns)


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document; its source is its owner, and each document a repository."""
    docs = read_table(spark, root, "documents")
    order = {k: i for i, k in enumerate([*PATTERNS, "live"])}
    rank = F.try_element_at(F.create_map(*(F.lit(x) for k, i in order.items() for x in (k, i))), F.col("kind"))
    spans = find_secrets(docs, "text", "source", "doc_id")
    listed = F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), F.concat_ws(":", "kind", "start", "end").alias("span"))))
    based = lambda s: F.filter(s, lambda x: x["rank"] < len(PATTERNS))
    per_text = spans.groupBy("text_md5").agg(*(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in PATTERNS), listed.alias("spans"))
    per_text = per_text.select("text_md5", *(f"n_{k}" for k in PATTERNS), F.array_join(based(F.col("spans"))["span"], ",").alias("base"),
                               F.array_join(F.col("spans.span"), ",").alias("spans"))
    ids = docs.select("doc_id", F.md5(F.col("text").cast("binary")).alias("text_md5"))
    filled = ids.join(per_text, "text_md5", "left").fillna(0, [f"n_{k}" for k in PATTERNS]).fillna("", ["base", "spans"])
    return filled.select("doc_id", *(f"n_{k}" for k in PATTERNS), F.sha2("base", 256).alias("base_sha256"), "spans")

"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor left, as a stored table, and all but the last return the same columns.
Document ids are expected to be unique; rows that repeat one stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.mixing import mix, word_count
from tickloom.llm.ngram_join import near_duplicates
from tickloom.llm.packing import pack_table
from tickloom.llm.quality import judge_quality
from tickloom.llm.secret_scan import find_secrets, redact
from tickloom.sources.tables import cut, read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject. The verdict follows from the text, so equal texts share it."""
    keyed = docs.withColumn("_md5", F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    judged = judge_quality(keyed, read_table(spark, sf_dir, "labels"), ["_md5"])
    return keyed.join(judged.where("not kept").select("_md5").distinct(), "_md5", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group that shares four fifths of its 5-word n-grams."""
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies.distinct(), "doc_id", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark."""
    clean = redact(docs, cut(find_secrets(docs, "text", "source", "doc_id")))
    return clean.withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have weights 1, 2, 3 in turn.

    A document comes as often as the mix reads it; the one that a source's target cuts is rounded to whole copies.
    """
    sized = cut(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    mixed = mix(sized, [1, 2, 3])[0].where("size > 0").select("doc_id", copies.alias("_copies")).where("_copies > 0")
    times = mixed.groupBy("doc_id").agg(F.max("_copies").alias("_copies"))
    return docs.join(times, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document, tokenized, in sequences of 1024 tokens."""
    return pack_table(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut(stage(spark, docs, sf_dir))
    return docs

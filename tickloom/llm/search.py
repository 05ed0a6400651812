"""Ranked lexical search: the best documents for each of many query texts, in exact integer arithmetic.

The terms of the queries are dealt out to owners by how frequent they are, the rarest first. Queries travel in bundles,
one per range of documents, from owner to owner. A bundle carries sparse accumulators, the scores of documents so far, and
each owner adds what its terms contribute. The first owners settle which scores a query's best documents have at
least. Accumulators that can't reach that with all terms to come are dropped, so the frequent terms of later owners touch few.

Ranges of documents hold a few megabytes of text, whatever the corpus holds, and so bound what a task sees of a term.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.sources.tables import bounded_broadcast, cut, read_table

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes of terms as they are, A-Z lower-cased; a blank for all others.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PIECE = 1 << 20
RANGE_BYTES, RANGE_DOCS = 8 << 20, 8192
BUNDLE_ITEMS = 512
MAP_BITS = 24
OWNED = (0.02, 0.2, 1.0)  #: each owner's terms end at this share of all occurrences in documents
MOST = 1_000_000  #: a term adds less than this times its weight


def term_pieces(text: bytes):
    """The terms of a text in order, about a megabyte of text at a time."""
    text, at = text.translate(TERM_BYTES), 0
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def terms_asked(items: DataFrame, item: str, text: str) -> DataFrame:
    """Distinct `item` and `term`; a null text has none."""
    lower = F.translate(F.col(text), UPPER, LOWER)
    return items.select(F.col(item).alias("item_id"), F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term")).distinct()


def term_map(asked: DataFrame) -> np.ndarray:
    """A bit per hash of a term, 2 MB in all; terms that share a bit with one that is asked for are dropped later."""
    bit = F.xxhash64("term").bitwiseAND(F.lit((1 << MAP_BITS) - 1))
    words = (asked.select(bit.alias("bit")).groupBy(F.shiftright("bit", 5).cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 as int))")).alias("bits")).toPandas())  # at most 2**19 rows
    out = np.zeros(1 << (MAP_BITS - 5), np.int64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return out


class TermNumbers(dict):
    """Numbers the terms that the map holds, in order of their first use; others have -1."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.terms = bits, []

    def __missing__(self, term: bytes) -> int:
        bit = xxhash.xxh64_intdigest(term, 42) & ((1 << MAP_BITS) - 1)
        self[term] = number = len(self.terms) if int(self.bits[bit >> 5]) >> (bit & 31) & 1 else -1
        if number >= 0:
            self.terms.append(term)
        return number


def posting_lists(docs: DataFrame, key: str, text: str, bits: np.ndarray) -> DataFrame:
    """Documents in ranges, and where the terms of a map occur in them.

    A range has one row without a `term`, with the ids of its documents in ascending order and their numbers of terms. Its
    other rows have a term, the positions `at` in that order, and how often it occurs there, `tf`.
    """
    kept, bits = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text")), docs.sparkSession.sparkContext.broadcast(bits)
    kind = kept.schema["key"].dataType.simpleString()

    def index(batches):
        task, made = TaskContext.get().partitionId() << 32, 0
        numbers, keys, lengths, found, size = TermNumbers(bits.value), [], [], [], 0

        def flush():
            order = sorted(range(len(keys)), key=lambda i: (keys[i] is None, keys[i]))
            place = np.empty(len(keys), np.int64)
            place[order] = np.arange(len(keys))
            yield pa.RecordBatch.from_arrays([pa.array([task + made]), pa.nulls(1, pa.string()), pa.nulls(1, pa.list_(pa.int32())), pa.nulls(1, pa.list_(pa.int32())),
                                              pa.array([[keys[i] for i in order]], pa.list_(key_type)), pa.array([[lengths[i] for i in order]], pa.list_(pa.int64()))], names=names)
            term, at, tf = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
            at = place[at]
            order = np.lexsort((at, term))
            term, at, tf = term[order], at[order], tf[order]
            first = np.flatnonzero(np.diff(term * len(keys) + at, prepend=-1))  # a long text comes in pieces
            term, at, tf = term[first], at[first], np.add.reduceat(tf, first) if len(first) else tf
            start = np.flatnonzero(np.diff(term, prepend=-1))
            lists = [pa.ListArray.from_arrays(pa.array(np.append(start, len(term)), pa.int32()), pa.array(x, pa.int32())) for x in (at, tf)]
            if n := len(start):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, task + made)), pa.array([numbers.terms[t].decode() for t in term[start]], pa.string()), *lists,
                                                  pa.nulls(n, pa.list_(key_type)), pa.nulls(n, pa.list_(pa.int64()))], names=names)

        names = ["range", "term", "at", "tf", "ids", "lengths"]
        for batch in batches:
            key_type = batch.column(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n = 0
                if text.is_valid:
                    data = text.as_buffer().to_pybytes()
                    size += len(data)
                    for terms in term_pieces(data):
                        n += len(terms)
                        number = np.fromiter(map(numbers.__getitem__, terms), np.int64, len(terms))
                        term, tf = np.unique(number[number >= 0], return_counts=True)
                        found.append(np.array([term, np.full(len(term), len(keys)), tf]))
                keys.append(key)
                lengths.append(n)
                if size > RANGE_BYTES or len(keys) >= RANGE_DOCS:
                    yield from flush()
                    made += 1
                    numbers, keys, lengths, found, size = TermNumbers(bits.value), [], [], [], 0
        if keys:
            yield from flush()

    return kept.mapInArrow(index, f"range long, term string, at array<int>, tf array<int>, ids array<{kind}>, lengths array<long>")


def weigh_terms(asked: DataFrame, lists: DataFrame, documents: int) -> DataFrame:
    """Each item and term that documents hold, with the term's integer `weight` and its `owner`, 0 for the rarest."""
    held = cut(lists.where("term is not null").groupBy("term").agg(F.sum(F.size("at")).alias("df")).join(asked.select("term").distinct(), "term"))
    sizes = held.groupBy(F.floor(F.log2("df")).alias("bin")).agg(F.sum("df").alias("n")).orderBy("bin").collect()  # 64 rows at most
    passed, owner = 0, F.lit(0)
    for s in sizes:
        passed += s["n"]
        reached = next(i for i, share in enumerate(OWNED) if passed <= share * sum(x["n"] for x in sizes))
        owner = F.when(F.floor(F.log2("df")) >= s["bin"], reached).otherwise(owner)
    weight = F.floor(1000 * F.log(F.lit(float(2 * documents + 2)) / (2 * F.col("df") + 1)))
    return asked.join(held.select("term", weight.alias("weight"), owner.alias("owner")), "term")


def visit_owner(bundles: DataFrame, postings: DataFrame, documents: int, terms: int, last: int | None) -> DataFrame:
    """Add an owner's contributions to the bundles' accumulators and drop those below what an item needs.

    With `last`, only that many best ones of each item and range stay; among equal scores the first documents.
    """
    def add(bundle: pd.DataFrame, lists: pd.DataFrame) -> pd.DataFrame:
        b, needed = bundle.iloc[0], np.asarray(bundle.iloc[0]["needed"])
        long = 10 + 90 * np.asarray(b["lengths"], np.int64) * documents // max(1, terms)
        score = np.zeros((len(needed), len(long)), np.int64)
        score[b["item"], b["at"]] = b["score"]
        for at, tf, weight, items in zip(lists["at"], lists["tf"], lists["weight"], lists["items"]):
            tf = tf.astype(np.int64)
            gain = weight * (1_000_000_000 * tf // (1000 * tf + 8 * long[at]))
            for i in items:
                score[i, at] += gain
        score[score < np.maximum(needed, 1)[:, None]] = 0
        item, at = np.nonzero(score)
        if last is not None:
            order = np.lexsort((at, -score[item, at], item))
            item, at = item[order], at[order]
            first = np.searchsorted(item, item)
            best = np.arange(len(item)) - first < last
            item, at = item[best], at[best]
        return pd.DataFrame({"range": [b["range"]], "part": [b["part"]], "item": [item], "at": [at], "score": [score[item, at]]})

    postings = postings.toDF(*postings.columns)  # columns of their own, for both sides come from one table
    both = bundles.groupBy("range", "part").cogroup(postings.groupBy("range", "part"))
    return both.applyInPandas(add, "range long, part int, item array<int>, at array<int>, score array<long>")


def search(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """The `k` best documents of each item: `item`, rank (from 1), `key` and score; equal scores by ascending key.

    Terms are runs of letters and digits of ASCII and of all characters beyond it, with A-Z lower-cased. Of N documents with terms, those
    with terms L in all, a document with n terms, tf of them equal to a term that df documents hold, gets
    floor(1000 * ln((2N + 2) / (2df + 1))) * (10^9 * tf div (1000 * tf + 8 * (10 + 90 * n * N div L))) for it.
    An item's terms count once. Documents without a common term aren't returned, null texts count as empty, and repeated documents
    are ranked one by one. Rows that repeat an item's id form one item. Without items or documents the result is empty.
    """
    asked = cut(terms_asked(items, item, text))
    lists = cut(posting_lists(docs, key, text, term_map(asked)))
    ranges = lists.where("term is null").select("range", "ids", "lengths")
    count = ranges.select(F.size(F.filter("lengths", lambda n: n > 0)).cast("long").alias("n"), F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("l"))
    documents, terms = count.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("l"), F.lit(0))).first()

    # Items are numbered within parts, so that a bundle has accumulators for a bounded number of them.
    ids = asked.select("item_id").distinct()
    parts = 1 + ids.count() // BUNDLE_ITEMS
    ids = ids.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(parts)).cast("int"))
    ids = cut(ids.withColumn("item", F.row_number().over(Window.partitionBy("part").orderBy("item_id")) - 1))
    same = F.col("i.item_id").eqNullSafe(F.col("w.item_id"))
    weighed = cut(weigh_terms(asked, lists, documents).alias("w").join(ids.alias("i"), same).select("part", "item", "term", "weight", "owner"))
    owned = cut(weighed.groupBy("part", "term", "weight", "owner").agg(F.collect_list("item").alias("items")))  # an item is there once

    bundles = ranges.select("range", "lengths", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    state, reached = None, ids.select("part", "item", F.lit(0).cast("long").alias("reached"))
    for owner in range(len(OWNED)):
        later = weighed.where(F.col("owner") > owner).groupBy("part", "item").agg(F.sum(F.col("weight") * MOST).alias("later"))
        limit = reached.join(later, ["part", "item"], "left").select("part", F.struct("item", (F.col("reached") - F.coalesce("later", F.lit(0))).alias("needed")).alias("limit"))
        limits = limit.groupBy("part").agg(F.sort_array(F.collect_list("limit"))["needed"].alias("needed"))
        none = lambda kind: F.array().cast(f"array<{kind}>")
        carried = (bundles.join(state, ["range", "part"]) if state is not None else
                   bundles.select("*", none("int").alias("item"), none("int").alias("at"), none("long").alias("score")))
        postings = lists.where("term is not null").join(bounded_broadcast(owned.where(F.col("owner") == owner)), "term").select("range", "part", "at", "tf", "weight", "items")
        last = owner == len(OWNED) - 1
        state = cut(visit_owner(carried.join(bounded_broadcast(cut(limits)), "part"), postings, documents, terms, k if last else None))
        if not last:
            scores = state.select("part", F.explode(F.arrays_zip("item", "score")).alias("a")).select("part", "a.*")
            nth = scores.withColumn("n", F.row_number().over(Window.partitionBy("part", "item").orderBy(F.desc("score")))).where(F.col("n") <= k)
            nth = nth.where(F.col("n") == k).select("part", "item", F.col("score").alias("_reached"))
            reached = cut(ids.join(nth, ["part", "item"], "left").select("part", "item", F.coalesce("_reached", F.lit(0)).alias("reached")))

    best = state.where(F.size("item") > 0).join(ranges.select("range", "ids"), "range")
    best = best.select("part", "ids", F.explode(F.arrays_zip("item", "at", "score")).alias("a")).select("part", "a.item", F.get("ids", F.col("a.at")).alias("key"), "a.score")
    order = Window.partitionBy("part", "item").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(ids, ["part", "item"]).select(F.col("item_id").alias(item), "rank", F.col("key").alias(key), "score")


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))

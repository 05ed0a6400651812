"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

Fingerprints that differ in `distance` bits or fewer agree well on some part of their bits. By the general pigeonhole
principle, parts P1..Pm with thresholds t1..tm that sum up to distance - m + 1 are enough: each such pair differs in at most
ti bits of some part i. Correlated bits share a part, for they tell fingerprints apart less well together than on their own.
Thresholds then differ by part, and a part with threshold -1 isn't searched at all. A dynamic program picks
the thresholds with the fewest estimated candidates.

A search with threshold t groups fingerprints by a part without t of its bits, for each choice of them. Groups of many
fingerprints are split again by their other bits, so that no group has to be compared whole. What remains is verified.
"""

from __future__ import annotations

import itertools
import math
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.components import connected_components
from tickloom.llm.lookup import salted_join
from tickloom.sources.tables import cut, read_table

BITS = 64
CROWD_BITS = 10  #: groups of more than 2**10 fingerprints are split again, so ten free bits always end it
PIECE = 1 << 20
BLANK = re.compile(rb"[\x20\x09-\x0D]")


def shingles(text: bytes, k: int):
    """The runs of `k` words of a text, space-joined, about a megabyte of text at a time; fewer words make one run."""
    words, at, enough = [], 0, False
    while at < len(text):
        gap = BLANK.search(text, at + PIECE)
        end = gap.start() if gap else len(text)
        words = words[max(0, len(words) - k + 1) :] + text[at:end].split()
        at = end
        if len(words) >= k:
            enough = True
            yield map(b" ".join, zip(*(words[i:] for i in range(k))))
    if words and not enough:
        yield [b" ".join(words)]


def fingerprint(text: bytes, k: int = 3, seed: int = 42) -> int:
    """A bit is 1 if it is set in over half the XXH64 hashes of the text's shingles (A-Z lower-cased, repeats included)."""
    ones, n = np.zeros(BITS, np.int64), 0
    for part in shingles(text.lower(), k):
        h = np.fromiter(map(xxhash.xxh64_intdigest, part, itertools.repeat(seed)), np.uint64)
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        n += len(h)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", k: int = 3) -> DataFrame:
    """Columns `key` and `fingerprint` (its 64 bits as a long); null, empty and blank texts have fingerprint 0."""
    kept = docs.select(F.col(key), F.col(text).cast("binary").alias("_text"))

    def hash_texts(batches):
        for batch in batches:
            found = [fingerprint(x.as_buffer().to_pybytes(), k) if x.is_valid else 0 for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], names=[key, "fingerprint"])

    return kept.mapInArrow(hash_texts, kept.select(key, F.lit(0).cast("long").alias("fingerprint")).schema)


def bits_set_together(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have both bit i and bit j, over all of them."""
    def count(batches):
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS), pa.int32()), pa.array(total.ravel().astype(np.int64))], names=["cell", "n"])

    out = np.zeros(BITS * BITS)
    for r in prints.select("fingerprint").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():  # 4096 rows
        out[r["cell"]] = r["n"]
    return out.reshape(BITS, BITS)


def chained(bits: list[int], p: np.ndarray) -> list[int]:
    """Order bits so that each follows the one it is most correlated with."""
    one = np.diag(p)
    spread = np.sqrt(np.maximum(one * (1 - one), 1e-12))
    alike = np.abs(p - np.outer(one, one)) / np.outer(spread, spread)
    left, chain = set(bits[1:]), bits[:1]
    while left:
        chain.append(max(left, key=lambda b: (alike[chain[-1], b], -b)))
        left.remove(chain[-1])
    return chain


def chance_alike(part: list[int], p: np.ndarray, most: int) -> np.ndarray:
    """Chance that two random fingerprints differ in at most 0, 1, .. `most` bits of a part, each bit depending on the one before."""
    one = np.diag(p)
    differ = 2 * one * (1 - one)
    state = np.zeros((2, most + 2))  # whether the last bit differs, and how many do; the last column takes all beyond `most`
    state[0, 0], state[1, 1] = 1 - differ[part[0]], differ[part[0]]
    for a, b in zip(part, part[1:]):
        both = 2 * (p[a, b] * (1 - one[a] - one[b] + p[a, b]) + (one[a] - p[a, b]) * (one[b] - p[a, b]))
        after = np.array([[1 - differ[a] - differ[b] + both, differ[b] - both], [differ[a] - both, both]])
        after = np.clip(after, 0, 1) / np.maximum(after.sum(1, keepdims=True), 1e-12)
        same, other = after[:, 0] @ state, after[:, 1] @ state
        state = np.array([same, np.concatenate(([0.0], other[:-1]))])
        state[1, -1] += other[-1]
    return np.cumsum(state.sum(0))[: most + 1]


def thresholds(parts: list[list[int]], p: np.ndarray, n: int, distance: int) -> tuple[float, list[int]]:
    """The thresholds, summing up to distance - parts + 1, with the least cost: rows that are grouped and candidate pairs, as estimated."""
    best = {0: (0.0, [])}
    for part in parts:
        chance = chance_alike(part, p, distance)
        cost = {-1: 0.0} | {t: n * math.comb(len(part), t) + n * n / 2 * chance[t] for t in range(min(distance, len(part) - 1) + 1)}
        step = {}
        for (total, (spent, chosen)), (t, c) in itertools.product(best.items(), cost.items()):
            if total + t not in step or spent + c < step[total + t][0]:
                step[total + t] = (spent + c, [*chosen, t])
        best = step
    return best.get(distance - len(parts) + 1, (math.inf, []))


def group_masks(free: list[int], p: np.ndarray, n: int, distance: int) -> list[int]:
    """Masks over `free` bits; two fingerprints that differ in at most `distance` bits are equal under one of them."""
    chain, plans = chained(free, p), []
    for m in range(2, distance + 3):
        parts = [list(map(int, part)) for part in np.array_split(chain, m) if len(part)]
        plans.append((*thresholds(parts, p, n, distance), parts))
    _, chosen, parts = min(plans, key=lambda plan: plan[0])
    return [sum(1 << b for b in set(part) - set(out)) for part, t in zip(parts, chosen) if t >= 0 for out in itertools.combinations(part, t)]


def signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def links_within(group: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint of a group, the position of one that stands for all it reaches by links inside the group."""
    near = np.bitwise_count(group[:, None] ^ group[None, :]) <= distance
    root = np.arange(len(group))
    while True:
        least = np.where(near, root[None, :], len(group)).min(1)
        least = least[least]
        if (least == root).all():
            return root
        root = least


def similar_prints(prints: DataFrame, distance: int) -> DataFrame:
    """Links `a`, `b` that connect all distinct fingerprints which differ in at most `distance` bits, directly or by steps."""
    prints = prints.select("fingerprint")
    n = prints.count()
    p = bits_set_together(prints) / max(1, n)
    todo, masks, links = prints.withColumn("mask", F.lit(0).cast("long")), [0], None

    def verify(batches):
        for batch in batches:
            a, b = [], []
            for group in batch.column(0):
                group = group.values.to_numpy()
                root = links_within(group, distance)
                linked = np.flatnonzero(root != np.arange(len(root)))
                a.append(group[linked])
                b.append(group[root[linked]])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    while masks:
        finer = {m: [signed(m % (1 << BITS) | x) for x in group_masks([b for b in range(BITS) if not m >> b & 1], p, n, distance)] for m in masks}
        plan = F.create_map(*(x for m, more in finer.items() for x in (F.lit(m), F.array(*map(F.lit, more)))))
        keys = todo.select("fingerprint", F.explode(plan[F.col("mask")]).alias("mask"))
        keys = keys.withColumn("held", F.col("fingerprint").bitwiseAND(F.col("mask")))
        if links is not None:
            keys = keys.distinct()  # two ways may lead to the same bits
        crowds = cut(keys.groupBy("mask", "held").count().where(F.col("count") > 1 << CROWD_BITS))
        groups = keys.join(crowds, ["mask", "held"], "left_anti").groupBy("mask", "held").agg(F.collect_list("fingerprint").alias("group"))
        found = cut(groups.where(F.size("group") > 1).select("group").mapInArrow(verify, "a long, b long"))
        links = found if links is None else links.union(found)
        masks = [r["mask"] for r in crowds.select("mask").distinct().collect()]
        n = crowds.agg(F.max("count")).first()[0]
        if masks:
            todo = cut(keys.join(crowds, ["mask", "held"], "left_semi").select("fingerprint", "mask"))
    return links


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", k: int = 3, distance: int = 2) -> DataFrame:
    """One row per document: `key`, `fingerprint` (16 hex digits) and `component_id`, the least key it reaches by links.

    Documents link when their fingerprints differ in at most `distance` bits. Texts without words, null ones too, have
    fingerprint zero and link like any others. Repeated rows stay. A null key is named by the least key of its group, if
    that has one. An empty table stays empty.
    """
    documents = cut(fingerprints(docs, key, text, k).withColumnRenamed(key, "key"))
    prints = cut(documents.groupBy("fingerprint").agg(F.min("key").alias("least")))
    groups = connected_components(similar_prints(prints, distance)).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("fingerprint", "component_id")
    return salted_join(documents, named, "fingerprint", ["key"]).select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of 3-word shingles differ in at most 2 bits."""
    return near_duplicates(read_table(spark, root, "documents"))

"""Quality rules: fixed limits on a document's words, and an isolation forest on its rule statistics.

Random splits set unusual documents apart after few steps. Each tree sees a few hundred rows, drawn from all documents; the score from which a document is rejected comes from all labelled rows, so that
good documents stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.words import SPACE, Words, blocks, hash_runs, mixed
from tickloom.sources.tables import cut, read_table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_letters"]
RATES = ["word_length", "symbols", "upper", "no_letters"]
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
LETTER = UPPER | UPPER[np.arange(256) - 32] | (np.arange(256) >= 0xC0)
CHARACTER = ~SPACE & ~((np.arange(256) >= 0x80) & (np.arange(256) < 0xC0))


def block_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """COUNTS for each row of a block, one column each."""
    n, words = len(offsets) - 1, Words(data, offsets)
    held = lambda table: np.diff(np.concatenate(([0], np.cumsum(table[data])))[offsets])
    per_row = lambda rows: np.bincount(rows, minlength=n)
    seen_before = lambda order, key: np.concatenate(([False], key[order][1:] == key[order][:-1]))

    # Lines with a word; a line ends at a line feed or with its text.
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    starts = starts[starts < len(data)]
    ends = np.minimum(np.append(starts[1:], len(data)), np.append(breaks, len(data))[np.searchsorted(breaks, starts)])
    black = np.concatenate(([0], np.cumsum(words.black)))
    full = black[ends] > black[starts]
    starts, ends = starts[full], ends[full]
    row = np.searchsorted(offsets, starts, "right") - 1
    line = hash_runs(data, starts, ends) ^ mixed(row.astype(np.uint64))
    order = np.argsort(line, kind="stable")
    dup_lines = per_row(row[order][seen_before(order, line)])

    # Words inside 5-word windows that occur twice or more in their text.
    h, row5 = words.shingles(5)
    key = h ^ mixed(row5.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key)
    again = seen_before(order, key)
    window = order[again | np.append(again[1:], False)] if len(order) else order
    first = np.cumsum(per_row(words.row)) - per_row(words.row)
    first5 = np.cumsum(per_row(row5)) - per_row(row5)
    at = first[row5[window]] + window - first5[row5[window]]
    change = np.bincount(at, minlength=len(words.row) + 5)[: len(words.row) + 5]
    covered = np.cumsum(change - np.concatenate((np.zeros(5, int), change[:-5])))[: len(words.row)] > 0

    return np.column_stack([per_row(words.row), held(CHARACTER), held(SYMBOL), dup_lines, per_row(words.row[covered]),
                            held(UPPER), held(LETTER)]).astype(np.int64)


def rule_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns `keep` and COUNTS of each document; a null text counts as empty."""
    kept = docs.select(*keep, F.col(text).alias("_text"))

    def count(batches):
        for batch in batches:
            table = np.concatenate([np.zeros((0, len(COUNTS)), np.int64),
                                    *(block_statistics(data, offsets) for _, _, data, offsets in blocks(batch.column(len(keep))))])
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *(pa.array(c) for c in table.T)], names=[*keep, *COUNTS])

    schema = kept.select(*keep, *(F.lit(0).cast("long").alias(c) for c in COUNTS)).schema
    return kept.mapInArrow(count, schema)


def rates() -> list[Column]:
    """RATES as columns. Repeats aren't among them: the fixed rules judge those, and good documents quote.

    Constants in the divisors keep a few odd words from marking a short document.
    """
    c = F.col
    return [x.cast("double").alias(n) for n, x in zip(RATES, [
        (c("word_chars") + 250) / (c("n_words") + 50), c("n_symbols") / (c("n_words") + 50), c("n_upper") / (c("n_letters") + 250),
        (c("word_chars") - c("n_letters")) / (c("word_chars") + 250)])]


def path_length(n):
    """Mean number of splits that set one of n rows apart."""
    n = np.maximum(n, 2)
    return np.where(n > 2, 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n, 1.0)


def fit_forest(rows: np.ndarray, trees: int = 200, sample: int = 256, seed: int = 7) -> list[tuple[np.ndarray, ...]]:
    """Isolation trees as arrays: split column (-1: leaf), split value, left child, depth with what the leaf's rows add."""
    rng, forest = np.random.default_rng(seed), []
    for _ in range(trees if len(rows) else 0):
        part = rows[rng.choice(len(rows), min(sample, len(rows)), replace=False)]
        column, value, left, depth = [-1], [0.0], [0], [0.0]
        work = [(0, part, 0)]
        while work:
            at, part, deep = work.pop()
            spread = np.flatnonzero(part.max(0) > part.min(0))
            if len(part) < 2 or not len(spread) or deep >= np.ceil(np.log2(sample)):
                depth[at] = deep + (path_length(len(part)) if len(part) > 1 else 0)
                continue
            c = rng.choice(spread)
            v = rng.uniform(part[:, c].min(), part[:, c].max())
            column[at], value[at], left[at] = c, v, len(column)
            for side in (part[:, c] <= v, part[:, c] > v):
                work.append((len(column), part[side], deep + 1))
                for x, y in ((column, -1), (value, 0.0), (left, 0), (depth, 0.0)):
                    x.append(y)
        forest.append(tuple(map(np.array, (column, value, left, depth))))
    return forest


def forest_score(forest, rows: np.ndarray, sample: int = 256) -> np.ndarray:
    """Anomaly score from 0 to 1, near 1 for rows that few splits set apart."""
    total = np.zeros(len(rows))
    for column, value, left, depth in forest:
        at = np.zeros(len(rows), int)
        while (inner := column[at] >= 0).any():
            i, a = np.flatnonzero(inner), at[inner]
            at[i] = left[a] + (rows[i, column[a]] > value[a])
        total += depth[at]
    return 2.0 ** (-total / max(1, len(forest)) / float(path_length(sample)))


def judge_quality(docs: DataFrame, labels: DataFrame, keep: list[str], key: str = "doc_id", trees: int = 200, tree_rows: int = 256,
                  good_loss: float = 0.002, least_words: int = 10, most_repeats: float = 0.2) -> DataFrame:
    """The columns `keep` and COUNTS with `base_failed`, the forest's `score` and `kept`.

    A document fails the fixed rules with under `least_words` words, or more than the share `most_repeats` of them in
    repeated 5-word windows. The forest learns from the others: as many rows as its trees can hold, drawn from all of them by a hash, which is
    also what reaches the driver. A document above
    the threshold goes: the lowest score that rejects at most `good_loss` of all good labelled rows (labels: `key`, `quality` 1 or 0).
    Without good labelled rows only the fixed rules hold. Null or empty texts fail them; an empty table stays empty.
    """
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeats * F.col("n_words"))
    stats = cut(rule_statistics(docs, list(dict.fromkeys([*keep, key]))).withColumn("base_failed", failed))
    sound = stats.where(~F.col("base_failed"))
    chance = (F.pmod(F.xxhash64(key, *COUNTS), F.lit(1 << 30)) + 0.5) / float(1 << 30)
    drawn = sound.where(chance < trees * tree_rows / max(1, sound.count())).select(key, *COUNTS).distinct()  # a repeated row counts once
    sample = drawn.select(*rates()).toPandas().sort_values(RATES)
    forest = fit_forest(sample.to_numpy(float), trees, tree_rows)

    @F.pandas_udf("double")
    def score(*columns):
        import pandas as pd
        return pd.Series(forest_score(forest, np.column_stack([c.to_numpy(float) for c in columns]), tree_rows))

    scored = stats.withColumn("score", score(*rates()))
    marks = labels.where("quality = 1").select(F.col(key).alias("_key")).distinct()
    bins = (scored.where(~F.col("base_failed")).join(marks, F.col(key) == F.col("_key"), "left_semi")
            .groupBy(F.ceil(F.col("score") * 1000).alias("bin")).count().orderBy(F.desc("bin")).collect())  # 1000 rows at most
    threshold, lost = 1.0, 0
    for b in bins:
        lost += b["count"]
        if lost > good_loss * sum(x["count"] for x in bins):
            threshold = b["bin"] / 1000
            break
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") <= threshold))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics of every document, whether it fails the fixed rules and whether it is kept."""
    judged = judge_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"), ["doc_id"])
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "score")

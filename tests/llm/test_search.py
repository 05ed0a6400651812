"""Ranked search against a plain scorer, on small made-up rows with odd ones among them."""

import collections
import math
import random
import re

import pytest

from tickloom.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_ranks(docs, items, k):
    """(item, rank, document, score) by scoring every document for every item."""
    held = [(key, collections.Counter(terms(text))) for key, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = collections.Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for key, counts in held:
            m = 10 + 90 * sum(counts.values()) * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in set(terms(text)) if t in counts)
            if score > 0:
                scores.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    rare = ["".join(rng.choices("abcdeéÉ漢7", k=6)) for _ in range(400)]
    common = ["the", "of", "And", "in"]
    out = [None, "", "...", "THE the", "x" * 4000, "the"]
    for _ in range(150):
        out.append(rng.choice([" ", "-", "\n"]).join(rng.choices(rare, k=rng.randint(1, 30)) + rng.choices(common, k=rng.randint(0, 40))))
    return out + out[10:40] + [out[20]] * 15


@pytest.mark.parametrize("limits", [{}, {"RANGE_DOCS": 7, "BUNDLE_ITEMS": 5, "PIECE": 20}])
def test_ranks_equal_a_plain_scorer(spark, monkeypatch, texts, limits):
    for name, value in limits.items():
        monkeypatch.setattr(search, name, value)
    docs = [(i * 3 % 997, t) for i, t in enumerate(texts)]
    items = [(i, t) for i, t in enumerate([texts[20], texts[9], texts[11][:40], "the of", "absent", None, "", "THE " + texts[60], texts[20] + " " + texts[33]])]
    got = search.search(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, term int").repartition(3), spark.createDataFrame(items, "item_id long, text string"), k=10)
    assert sorted(map(tuple, got.collect())) == plain_ranks(docs, items, 10)


def test_empty_tables_and_rows_without_ids(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    some = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (5, "c")], docs)
    assert search.search(some, spark.createDataFrame([], items)).count() == 0
    assert search.search(spark.createDataFrame([], docs), spark.createDataFrame([(1, "a")], items)).count() == 0
    got = search.search(some, spark.createDataFrame([(None, "a"), (2, "c"), (2, "b")], items)).collect()
    assert sorted((r["item_id"] or 0, r["rank"], r["doc_id"] or 0) for r in got) == [
        (0, 1, 4), (0, 2, 4), (0, 3, 0), (2, 1, 5), (2, 2, 4), (2, 3, 4), (2, 4, 0)]

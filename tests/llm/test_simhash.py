"""SimHash groups against all pairs, on small made-up rows with odd ones among them."""

import random
import re

import numpy as np
import pytest
import xxhash

from tickloom.llm import simhash


def grouped(values, near):
    """The least value that each one reaches by links."""
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if near(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in values}


def plain_fingerprint(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("aBcdéÉ漢", k=rng.randint(1, 6))) for _ in range(200)]
    out = [None, "", " \t\n", "One", "one", "two words", "TWO\vwords", "é É", "x" * 3000, None]
    for _ in range(40):
        base = rng.choices(words, k=rng.randint(3, 150))
        out += [" ".join(base), "\n".join([*base, rng.choice(words)]), " ".join(base)]
    return out


def test_groups_equal_all_pairs(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string, mask int")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    want = grouped(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{prints[i]:016x}", want[i]) for i in prints}


def test_long_texts_are_read_in_pieces(monkeypatch, texts):
    want = [simhash.fingerprint((t or "").encode()) for t in texts]
    assert want == [plain_fingerprint(t) for t in texts]
    monkeypatch.setattr(simhash, "PIECE", 7)
    assert [simhash.fingerprint((t or "").encode()) for t in texts] == want


def test_crowded_groups_are_split_without_losing_links(spark, monkeypatch):
    """Fingerprints that share most bits end up in crowded groups at each level."""
    monkeypatch.setattr(simhash, "CROWD_BITS", 4)
    rng = np.random.default_rng(2)
    dense = sorted({int(x) << 40 | 12345 for x in rng.integers(0, 1 << 13, 700)})
    values = dense + [int(x) for x in rng.integers(-(1 << 62), 1 << 62, 100)]
    links = simhash.similar_prints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2).collect()
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 13 for a, b in links)
    linked = {frozenset(x) for x in links}
    assert grouped(values, lambda a, b: frozenset((a, b)) in linked) == grouped(values, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 2)


def test_masks_keep_every_near_pair():
    """Whatever the bits' frequencies, two fingerprints that differ in two bits are equal under a mask."""
    rng = np.random.default_rng(3)
    for n in (10, 10**6, 10**10):
        bits = rng.random((500, 64)) < rng.uniform(0.02, 0.98, 64)
        bits[:, 10:20] = bits[:, :10]
        p = bits.T.astype(float) @ bits / 500
        masks = simhash.group_masks(list(range(64)), p, n, 2)
        for i in range(64):
            assert all(any(not m & (1 << i | 1 << j) for m in masks) for j in range(i + 1))


def test_empty_table_and_null_keys(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = simhash.near_duplicates(spark.createDataFrame([(None, "a b c"), (7, "a b c"), (None, "d e f g")], schema)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in rows) == [(0, 0), (0, 7), (7, 7)]

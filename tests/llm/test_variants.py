"""Spelling variants against all pairs of words, on small made-up rows."""

import collections
import itertools
import random
import re
import zlib

import pytest

from tickloom.llm import variants


def near(a, b):
    """One letter inserted, deleted or replaced."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def counts():
    """Invented words with misspellings of them, repeated letters and two very long ones."""
    rng = random.Random(4)
    words = {"aaaaaaa": 5, "aaaaaaaa": 90, "aaaaaaaaa": 1000, "x" * 3000: 2, "x" * 1500 + "y" + "x" * 1500: 40, "ÿéöàçßñ": 3, "ÿéöàçñ×": 2}
    for _ in range(40):
        word = "".join(rng.choices("abcé", k=rng.randint(7, 12)))
        words[word] = rng.choice([2, 30, 500, 8000])
        for _ in range(4):
            i = rng.randrange(len(word))
            slip = word[:i] + rng.choice(["", "a", word[i] + "b"]) + word[i + 1 :]
            if len(slip) >= 7:
                words.setdefault(slip, rng.choice([2, 3, 30, 500]))
    return words


@pytest.mark.parametrize("crowd", [variants.CROWD, 3])
def test_forms_and_roots_equal_all_pairs(spark, monkeypatch, counts, crowd):
    monkeypatch.setattr(variants, "CROWD", crowd)
    beside = collections.defaultdict(set)
    for a, b in itertools.combinations(counts, 2):
        if near(a, b):
            beside[a].add(b)
            beside[b].add(a)
    form = {w: min(others, key=lambda o: (-counts[o], o)) for w, others in beside.items()}
    form = {w: f for w, f in form.items() if counts[f] >= 10 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    got = variants.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert sorted(map(tuple, got)) == sorted((w, form.get(w), root(w), n, len(beside[w]), counts[form[w]] if w in form else None) for w, n in counts.items())


@pytest.mark.parametrize("piece", [variants.PIECE, 5])
def test_words_and_slips_are_counted_in_whole_texts(spark, monkeypatch, piece):
    monkeypatch.setattr(variants, "PIECE", piece)
    texts = [None, "", "Éclairs éclairs ECLAIRS-eclairs", "short words", "abcdefg1abcdefgh_abcdefgÿ×÷", "a" * 5000, *(f"wording{c} Wording{c} 漢wording" for c in "abcdefghijklmnopqrstuvwxyz" * 3)]
    want = collections.Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]+", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            want[run if h % 5 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    assert dict(variants.count_words(docs, slip_every=5).collect()) == {w: n for w, n in want.items() if len(w) >= 7}


def test_no_words(spark):
    assert variants.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    assert variants.count_words(spark.createDataFrame([(None, None)], "doc_id long, text string")).count() == 0

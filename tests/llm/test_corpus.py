"""Corpus operators against plain Python versions, on small made-up rows with odd ones among them."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest

from tickloom.llm import fingerprints, license_scan, mixing, ngram_join, packing, quality, running, secret_scan, shards, url_filter, warc

SPACE = "\x20\x09-\x0D"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts():
    """Invented prose with near copies, repeats, blanks, long runs and scripts without blanks."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgéß漢", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [None, "", "  \n ", "one", "two words", "same same same same same same same same same same same same", "漢" * 500, "x" * 5000]
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.randint(3, 120))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 3)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(("\n" if rng.random() < 0.3 else " ").join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    return texts + texts[5:12]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["a", "b", None][i % 3] if i % 2 else "a") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@pytest.mark.parametrize("k, num, den", [(3, 9, 10), (5, 8, 10), (1, 8, 10)])
def test_near_duplicates_equal_all_pairs(docs, k, num, den):
    texts = {r.doc_id: r.text for r in docs.collect()}
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    sets = {}
    for i, t in texts.items():
        w = words(lower(t))
        sets[i] = {tuple(w[j : j + k]) for j in range(max(1, len(w) - k + 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and shared * den >= num * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = by_id(ngram_join.near_duplicates(docs, k=k, num=num, den=den))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_of_a_large_edited_group(spark):
    """Many edited copies of one text, each n-gram of which is frequent, link as all pairs say."""
    rng, base = random.Random(5), [f"w{i}" for i in range(100)]
    texts = []
    for i in range(150):
        copy = list(base)
        for at in rng.sample(range(100), rng.randint(0, 4)):
            copy[at] = f"e{rng.randrange(30)}"
        texts.append(" ".join(copy))
    sets = [{tuple(t.split()[j : j + 3]) for j in range(98)} for t in texts]
    root = list(range(len(sets)))
    find = lambda i: i if root[i] == i else find(root[i])
    for a in range(len(sets)):
        for b in range(a):
            if 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(ngram_join.near_duplicates(docs, k=3, num=9, den=10))
    assert [got[i].component_id for i in range(len(sets))] == [find(i) for i in range(len(sets))]


def test_gram_maps_are_stored_by_the_tasks(spark, docs):
    """Executors put the maps together from a stored table; they mark the n-grams of two sets or more, and of more than RARE."""
    docs = docs.union(spark.createDataFrame([(1000 + i, f"one common phrase {i}", None) for i in range(20)], docs.schema))
    texts = docs.select("text").toArrow().column(0).combine_chunks()
    held = [s for _, block in ngram_join.gram_sets(texts, 3) for s in block if len(s)]
    grams, copies = np.unique(np.concatenate(held), return_counts=True)
    sets = np.concatenate(list({s.tobytes(): s for s in held}.values()))
    counts = np.unique(sets, return_counts=True)[1]
    for total in (len(grams), 3 * 10**7):
        maps = ngram_join.count_grams(docs, 3, total)
        assert not any(isinstance(v, np.ndarray) for v in vars(maps).values())
        for bit_map, most in zip(maps.read(), (1, ngram_join.RARE)):
            marked = ngram_join.in_map(bit_map, grams)  # equal sets may count once per task
            assert marked[counts > most].all() and not marked[copies <= most].any() and marked.any()


def test_members_meet_at_their_hub():
    rng = np.random.default_rng(3)
    for n in (1, 2, 40):
        seeks, offers = ([rng.choice(60, rng.integers(0, 6), replace=False).astype(np.int32) for _ in range(n)] for _ in range(2))
        ids = [bytes([i]) for i in range(n)]
        got = ngram_join.meet_at_hub(pd.DataFrame({"a": [b"hub"] * n, "b": ids, "seeks": seeks, "offers": offers}))
        want = [(ids[i], ids[j]) for i in range(n) for j in range(n) if set(seeks[i].tolist()) & set(offers[j].tolist())]
        assert list(zip(got["x"], got["y"])) == want


def test_members_link_by_their_differences_from_the_hub(spark, monkeypatch):
    """Groups of a hub's members equal those of all pairs, in one block or in many."""
    rng, base = np.random.default_rng(4), np.arange(1, 101)
    hub = np.sort(np.concatenate((base[:95], [900])))
    sets = [np.sort(np.concatenate((np.delete(base, rng.choice(30, rng.integers(0, 12), replace=False)), [1000 + i]))) for i in range(60)]
    rows = []
    for i, s in enumerate(sets):
        d = np.setdiff1d(np.setxor1d(hub, s), [900])
        rows.append((b"hub", i.to_bytes(12, "big") + len(s).to_bytes(4, "big"), len(d), d[d < 1000].tolist()))
    root = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(a):
                if 10 * (both := len(np.intersect1d(sets[a], sets[b]))) >= 9 * (len(sets[a]) + len(sets[b]) - both):
                    root[a] = root[b] = min(root[a], root[b])
    assert 1 < len(set(root)) < len(sets)
    members = spark.createDataFrame(rows, "a binary, b binary, apart long, differs array<long>")
    for block in (512, 7):
        monkeypatch.setattr(ngram_join, "BLOCK", block)
        group = list(range(len(sets)))
        links = [[int.from_bytes(x[:12], "big") for x in r] for r in ngram_join.link_crowds(members, 9, 10).collect()]
        for _ in sets:
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
        assert group == root


def test_large_edited_groups_take_one_pass(spark, monkeypatch):
    """The number of tables stored on the way to the links doesn't follow the size of a group."""
    monkeypatch.setattr(ngram_join, "FEW", 1)
    monkeypatch.setattr(ngram_join, "MEET", 2)
    stored, store = [], ngram_join.cut
    monkeypatch.setattr(ngram_join, "cut", lambda df: stored.append(df.columns) or store(df))
    rng, texts = random.Random(8), []
    for _ in range(40):
        copy = [f"w{i}" for i in range(60)]
        for at in rng.sample(range(60), 4):
            copy[at] = f"e{rng.randrange(3)}"
        texts.append(" ".join(copy))
    assert ngram_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), k=3, num=8, den=10).count() == 40
    assert len(stored) <= 5


def test_differences_of_similar_sets_meet():
    """Whatever n-grams a hub has of its own, two similar sets meet by their differences from it, or one hub is near both."""
    rng, met = np.random.default_rng(9), 0
    for _ in range(20_000):
        grams = np.sort(rng.choice(2**16, 60, replace=False).astype(np.uint64)) << np.uint64(48)
        core, rest = np.split(rng.permutation(grams), [rng.integers(8, 40)])
        hub, a, b = (np.sort(np.concatenate((core[rng.random(len(core)) > 0.08], rng.choice(rest, rng.integers(0, 5), replace=False)))) for _ in range(3))
        both = len(np.intersect1d(a, b))
        found, counts = np.unique(np.concatenate((hub, a, b, rng.choice(grams, 10))), return_counts=True)
        own = [np.isin(s, found[counts == 1]).sum() for s in (hub, a, b)]
        if own[0] > min(own) or 10 * both < 8 * (len(a) + len(b) - both):
            continue
        bits = np.zeros((2, 2**16), bool)
        bits[0, (found[counts > 1] >> np.uint64(48)).astype(int)] = True
        bits[1, (found[counts > 2] >> np.uint64(48)).astype(int)] = True
        (near_a, seeks, _), (_, _, offers) = (ngram_join.difference_prefixes(hub, s, np.packbits(bits, axis=1), 8, 10) for s in (a, b))
        if not near_a and len(np.setxor1d(a, b)):
            met += 1
            assert len(np.intersect1d(seeks, offers))
    assert met > 100


def test_rule_statistics(docs):
    got = by_id(quality.rule_statistics(docs, ["doc_id"]))
    for r in docs.collect():
        w, text = words(r.text), r.text or ""
        lines = [x for x in text.split("\n") if words(x)]
        windows = collections.Counter(tuple(w[j : j + 5]) for j in range(len(w) - 4))
        repeated = {i for j in range(len(w) - 4) if windows[tuple(w[j : j + 5])] > 1 for i in range(j, j + 5)}
        want = (len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[r.doc_id])[1:6] == want


def test_quality_on_held_out_labels(spark):
    """Thresholds from half of the labels hold for the other half."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality.judge_quality(docs, labels.where("doc_id % 2 = 0"), ["doc_id"])
    shares = {r.quality: r.kept for r in judged.where("not base_failed").join(labels.where("doc_id % 2 = 1"), "doc_id")
              .groupBy("quality").agg({"kept": "count"}).select("quality", "count(kept)").toDF("quality", "kept").collect()}
    kept = {r.quality: r["count"] / shares[r.quality] for r in judged.where("kept").join(labels.where("doc_id % 2 = 1"), "doc_id").groupBy("quality").count().collect()}
    assert kept[1] >= 0.99 and kept.get(0, 0) <= 0.1


def test_quality_without_labels_or_rows(docs, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert all(r.kept != r.base_failed for r in quality.judge_quality(docs, none, ["doc_id"]).collect())
    assert quality.judge_quality(docs.limit(0), none, ["doc_id"]).count() == 0


def test_packing_round_trip(spark, docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, capacity = Tokenizer.from_file(path), 64
    odd = spark.createDataFrame([(1000, "a  b \n c\t\t d<|endoftext|> it's  ", None)], docs.schema)
    docs = docs.union(odd)
    pieces = packing.token_pieces(docs, ["doc_id"], path, capacity).cache()
    packed = packing.pack(pieces, capacity).cache()
    rows = sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece))
    held = collections.defaultdict(bytes)
    for r in rows:
        assert r.start == len(held[r.doc_id]) // 4 and r.ids_crc32 == zlib.crc32(bytes(r.ids)) and r.length == len(r.ids) // 4
        held[r.doc_id] += bytes(r.ids)
    for r in docs.collect():
        assert np.frombuffer(held[r.doc_id], np.uint32).tolist() == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
    sequences = by_id(packing.packed_sequences(packed), "sequence_id")
    end = collections.Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end[r.sequence_id] and bytes(sequences[r.sequence_id].ids)[4 * r.offset :].startswith(bytes(r.ids))
        end[r.sequence_id] += r.length
    assert max(end.values()) <= capacity and len(end) <= 1.05 * sum(end.values()) / capacity + 1
    assert packing.pack(packing.token_pieces(empty, ["doc_id"], path, capacity)).count() == 0


def test_fillings_hold_every_piece():
    rng = np.random.default_rng(2)
    for counts in (rng.integers(0, 900, 101), np.eye(1, 101, 60, int)[0] * 7, np.zeros(101, int)):
        counts[0] = 0
        held = collections.Counter()
        for filling, m in packing.fillings(counts, 100, rounds=50):
            assert m > 0 and sum(n * k for n, k in filling.items()) <= 100
            held.update({n: k * m for n, k in filling.items()})
        assert [held[n] for n in range(101)] == counts.tolist()


def test_shards(spark):
    """One key holds a third of all rows, and ids repeat."""
    rng = random.Random(4)
    rows = [(7 if i % 3 == 0 else None if i % 50 == 1 else rng.randrange(10**6), rng.randint(1, 90), i) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, size long, n long").cache()
    got = shards.shard_by_range(table, "doc_id", "size", 10).collect()
    assert sorted(r.n for r in got) == list(range(3000))
    size, slots, keys = collections.Counter(), collections.defaultdict(list), collections.defaultdict(list)
    for r in got:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        keys[r.shard].append(-1 if r.doc_id is None else r.doc_id)
    assert max(size.values()) - min(size.values()) <= 2 * 90 and sorted(size) == list(range(10))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(max(keys[s]) <= min(keys[s + 1]) for s in range(9))
    assert shards.shard_by_range(table.limit(0), "doc_id", "size", 10).count() == 0


def test_running_totals_follow_the_chunks(spark):
    rows = spark.createDataFrame([("g", i // 7, i, i) for i in range(50)], "g string, chunk long, i long, v long")
    assert all(r.before == sum(range(r.i)) for r in running.running_totals(rows, ["g"], "chunk", ["i"], {"before": rows.v}).collect())


def test_mix_reaches_targets(spark):
    rng = random.Random(6)
    rows = [(i, "big" if i % 3 else [None, "small", "tiny"][i // 3 % 3], rng.randint(0, 200)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").cache()
    got, passages = mixing.mix(docs, [1, 2, 3], block=64)
    got = got.collect()
    taken, target, size = collections.Counter(), {}, collections.Counter()
    for r in got:
        assert r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        size[r.source] += r["size"]
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 3 * size[s] for s in target)
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    # Any stretch of the schedule keeps the shares.
    order = sorted(passages.collect(), key=lambda r: r.slot)
    half = order[: len(order) // 2]
    for s in target:
        share = sum(r.words for r in half if r.source == s) / sum(r.words for r in half)
        assert share == pytest.approx(target[s] / sum(target.values()), abs=0.05)
    again = mixing.mix(docs.repartition(5), [1, 2, 3], block=64)[0]
    assert {r.doc_id: r.taken for r in again.collect()} == {r.doc_id: r.taken for r in got}
    assert mixing.mix(docs.limit(0), [1])[0].count() == 0


def test_secrets_by_ownership(spark):
    """All credentials here are made up for the test."""
    live, copied = "q7Zk29fLmX81bTnWv4Rs0c", "Ex4mpleKey9876543210abcd"
    rows = [(0, f"é my {live} and token: 'abcdefgh1' token=short", "a"), (1, None, "a"), (2, "", None), (3, f"token=secret:abcdefghijk {'0a' * 20}", "b")]
    rows += [(10 + i, f"see {copied} AKIAABCDEFGHIJKL12", f"owner{i}") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    spans = secret_scan.find_secrets(docs, "text", "source", "doc_id").cache()
    text = {hashlib.md5(t.encode()).hexdigest(): t for _, t, _ in rows if t}
    found = {(r.kind, text[r.text_md5][r.start : r.end]) for r in spans.collect()}
    assert found == {("live", live), ("assign", "token: 'abcdefgh1"), ("hex", "0a" * 20), ("access", "AKIAABCDEFGHIJKL12")}
    clean = by_id(secret_scan.redact(docs, spans))
    assert clean[0].text == "é my [secret] and [secret]' token=short" and clean[1].text is None and clean[2].text == ""
    assert clean[10].text == f"see {copied} [secret]"


def test_secret_repeated_by_one_owner(spark):
    """All credentials here are made up for the test."""
    repeated, copied, shared, spread = "q7Zk29fLmX81bTnWv4Rs0c", "w3Rt58hNpQ62cYmKx9Vd1e", "Ab1cD2eF3gH4iJ5kL6mN7o", "Ex4mpleKey9876543210abcd"
    rows = [(f"file {i} {repeated}", "a") for i in range(9)] + [(f"copy {copied}", "a")] * 9
    rows += [(f"same {shared}", f"owner{i % 2}") for i in range(9)] + [(f"file {i} {spread}", f"owner{i % 2}") for i in range(9)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, source string")
    text = {hashlib.md5(t.encode()).hexdigest(): t for t, _ in rows}
    found = collections.Counter(text[r.text_md5][r.start : r.end] for r in secret_scan.find_secrets(docs, "text", "source", "doc_id").collect())
    assert found == {repeated: 9, copied: 1, shared: 1}


def test_license_notices(spark, empty):
    texts = ["Released under the\nMIT License.", "an MIT student holds a license", "Licensed under CC BY-NC 4.0.", "GNU *General* Public--License!", None, "",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = collections.defaultdict(set)
    for r in license_scan.license_notices(docs).collect():
        got[r.text_md5].add(r.label)
    assert [got.get(hashlib.md5((t or "-").encode()).hexdigest(), set()) for t in texts] == [{"mit"}, set(), {"cc-by-nc"}, {"gpl"}, set(), set(), {"mit"}]
    assert license_scan.license_notices(empty).count() == 0


def test_bundled_notices(spark):
    """Each notice is found where it stands, though the words of some are common in other texts."""
    notices = [notice for _, notice, _ in license_scan.TEMPLATES]
    texts = ["\n".join(notices), *(f"{i} apache mozilla lesser public general license version" for i in range(5))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.text_md5, r.label, r.at): r.share for r in license_scan.license_notices(docs).collect()}
    whole = hashlib.md5(texts[0].encode()).hexdigest()
    at = [sum(len(n.split()) for n in notices[:i]) for i in range(len(notices))]
    assert got == {(whole, label, at[i]): 1 for i, (label, *_) in enumerate(license_scan.TEMPLATES)}


def test_license_versions(spark):
    texts = ["Licensed under the Apache License, Version 2.0; Mozilla Public License, v. 2.0", "Licensed under the Apache License, Version 1.1",
             "subject to the terms of the Mozilla Public License 1.1", "Mozilla Public License Version 2.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = collections.defaultdict(set)
    for r in license_scan.license_notices(docs).collect():
        got[r.text_md5].add(r.label)
    assert [got[hashlib.md5(t.encode()).hexdigest()] for t in texts] == [{"apache-2.0", "mpl-2.0"}, set(), set(), {"mpl-2.0"}]


def test_fingerprints_follow_edits(spark, docs, empty):
    def printed(rows):
        return by_id(fingerprints.with_fingerprint(rows, "text", "print"))

    rng = random.Random(8)
    text = [f"w{rng.randrange(10**6)}" for _ in range(600)]
    edited, swapped = list(text), text[300:] + text[:300]
    edited[100] = "new"
    rows = spark.createDataFrame(enumerate([*map(" ".join, (text, edited, swapped, text[::-1]))]), "doc_id long, text string")
    compared = fingerprints.with_fingerprint(rows, "text", "a").alias("x").crossJoin(fingerprints.with_fingerprint(rows.where("doc_id = 0"), "text", "b").select("b"))
    near = {r.doc_id: r.near for r in compared.select("doc_id", fingerprints.likeness("a", "b").alias("near")).collect()}
    assert near[0] == 1 and near[1] > 0.9 and near[1] > near[2] > near[3]
    same = collections.defaultdict(set)
    for r in printed(docs).values():
        same[r.text or ""].add(tuple(r.print))
    assert all(len(v) == 1 for v in same.values()) and same[""] == {()}
    ring = fingerprints.with_next(docs, "doc_id", {"next_id": "doc_id"}, fingerprints.F.lit(1).cast("long"), range_bytes=10)
    n = docs.count()
    assert {r.doc_id: r.next_id for r in ring.collect()} == {i: (i + 1) % n for i in range(n)}
    assert fingerprints.with_next(empty, "doc_id", {"next_id": "doc_id"}, fingerprints.F.lit(1).cast("long")).count() == 0


def test_url_rules(spark):
    urls = ["http://A.example.NET/en/1?x", "http://example.net/fr/", "https://x.org/fr/a#b", "http://example.com/de", "http://net", "net/", None, "", "http://badnet/x", "ftp://u.v.net/?q"]
    rows = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = by_id(url_filter.filter_urls(rows, spark.createDataFrame(url_filter.RULES, "verdict string, host string, path string")), "page_id")
    assert [got[i].rule for i in range(10)] == ["example.net/en/", "net/", "org/fr/", None, None, None, None, None, None, "net/"]
    assert [got[i].verdict for i in range(3)] == ["allow", "block", "allow"] and (got[0].host, got[0].path) == ("a.example.net", "/en/1")


def test_archives_round_trip(spark, tmp_path):
    large, tricky = "é<p>" * 400, "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n" * 40
    payloads = [large, large, "small", "small", None, "", tricky, tricky, large]
    pages = spark.createDataFrame([(i, f"http://a/{i} b\r\nX: y" if i else None, p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    headers = warc.resolve_revisits(pages, "page_id", "html")
    warc.write_archives(pages, headers, str(tmp_path / "archives"))
    got = {int(r.key): r for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()}
    assert [got[i].record_type for i in range(9)] == ["revisit", "revisit", *["response"] * 4, "revisit", "response", "response"]
    for i, p in enumerate(payloads):
        source = got[i] if got[i].record_type == "response" else next(r for r in got.values() if r.record_id == got[i].refers_to)
        assert bytes(source.payload) == (p or "").encode() and got[i].digest == "sha1:" + hashlib.sha1((p or "").encode()).hexdigest()

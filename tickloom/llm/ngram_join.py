"""Near duplicates: documents whose sets of word n-grams have a high Jaccard similarity.

An exact join. Each set is ordered by how rare its n-grams are in the whole corpus, and only a prefix is
indexed: one so long that two similar sets must share what it yields. Rare n-grams are indexed alone.
N-grams of many sets, such as those of a common passage, are indexed in pairs, for which the prefix reaches further.
Equal sets are joined first.

Sets that meet under a key aren't all compared with each other, or a large group of edited copies would cost the square
of its size. Each is compared with the key's hub, the set with the fewest n-grams of its own. Two similar sets that
aren't both similar to the hub must differ from it in the same way, so their differences from it are indexed
by prefixes too and matched in one task, up to MEET members a hub. The differences also tell how similar two members are. So those of
a larger group are compared whole, in blocks of bounded size, and one pass settles a group of any size.
"""

from __future__ import annotations

import functools
import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.components import connected_components
from tickloom.llm.words import LOWER, MIX, ODD, Words, blocks, mixed
from tickloom.sources.tables import cut, read_table

MOST_MAP_BITS = 30  # 128 MB
COUNTED_BITS = 34
GRAM_BYTES = 5
FEW = 8  # members of a hub up to this number are compared with each other
MEET = 64  # members of a hub up to this number are matched by prefixes of their differences, more by whole differences
BLOCK = 512  # members of a block; a task compares two blocks
WORD_BYTES = 6  # of a usual word and the blank after it
RARE = 16  # an n-gram of more sets counts as frequent


def gram_sets(texts: pa.Array, k: int):
    """Yield, per block of texts, its first row and each row's sorted distinct n-gram hashes."""
    for low, high, data, offsets in blocks(texts):
        words = Words(LOWER[data], offsets)
        gram, row = words.shingles(k)
        n_words = np.bincount(words.row, minlength=high - low)
        short = np.flatnonzero((n_words > 0) & (n_words < k))
        first = np.cumsum(n_words) - n_words
        whole = np.array([_sequence(words.hash[first[r] : first[r] + n_words[r]]) for r in short], np.uint64)
        sets = [_distinct(s) for s in np.split(gram, np.searchsorted(row, np.arange(1, high - low)))]
        for i, r in enumerate(short):
            sets[r] = whole[i : i + 1]
        yield low, sets


def _distinct(grams: np.ndarray) -> np.ndarray:
    grams = np.sort(grams)
    return grams[np.concatenate(([True], grams[1:] != grams[:-1]))] if len(grams) else grams


def _sequence(hashes: np.ndarray) -> np.uint64:
    h = np.array([len(hashes)], np.uint64)
    for x in hashes:
        h = mixed(h * ODD + x)
    return h[0]


def set_id(grams: np.ndarray) -> bytes:
    """96 bits of a hash, then the size of the set in four bytes."""
    return hashlib.md5(grams.tobytes()).digest()[:12] + len(grams).to_bytes(4, "big")


def set_size(set_id: bytes) -> int:
    return int.from_bytes(set_id[12:], "big")


def sizes_fit(a: str, b: str, num: int, den: int) -> Column:
    """Whether two sets, by the sizes in their ids, can have a similarity of num/den or more."""
    x, y = (F.conv(F.hex(F.substring(c, 13, 4)), 16, 10).cast("long") for c in (a, b))
    return (x * den >= y * num) & (y * den >= x * num)


def in_planes(numbers: np.ndarray) -> bytes:
    """Sorted numbers as their count and, compressed, their steps with all lowest bytes first."""
    steps = np.diff(numbers, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(numbers).to_bytes(4, "big") + pa.compress(steps, "zstd", asbytes=True)


def from_planes(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[4:], 4 * int.from_bytes(data[:4], "big"), "zstd")
    return np.cumsum(np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view(np.uint32).ravel(), dtype=np.uint32)


def packed_grams(grams: np.ndarray) -> bytes:
    """Sorted hashes for comparison: steps between their upper 40 bits, in byte planes, compressed. Shuffles carry about half as much.

    Two different n-grams of a pair of thousand-word texts share these bits with a chance of one in a million. That counts
    one shared n-gram too many, which matters only to a pair right below the threshold.
    """
    steps = np.diff(grams >> np.uint64(64 - 8 * GRAM_BYTES), prepend=np.uint64(0))
    return pa.compress(steps.view(np.uint8).reshape(-1, 8)[:, :GRAM_BYTES].T.tobytes(), "zstd", asbytes=True)


def unpacked_grams(set_id: bytes, data: bytes) -> np.ndarray:
    n = set_size(set_id)
    steps = np.zeros((n, 8), np.uint8)
    planes = pa.decompress(data, n * GRAM_BYTES, "zstd")
    steps[:, :GRAM_BYTES] = np.frombuffer(planes, np.uint8).reshape(GRAM_BYTES, -1).T
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64) << np.uint64(64 - 8 * GRAM_BYTES)


class GramMaps:
    """Bit maps of the n-grams that two sets or more hold, and of those that more than RARE sets hold, for use in tasks.

    They are stored as a table by ranges of the hash. Executors fetch its files and put the maps together, so the driver never holds them.
    """

    def __init__(self, table: DataFrame, bytes_per_range: int, ranges: int):
        files = table.inputFiles()
        for f in files:
            table.sparkSession.sparkContext.addFile(f)
        self.source = tuple(sorted(f.rsplit("/", 1)[1] for f in files)), bytes_per_range, ranges

    def read(self) -> np.ndarray:
        return _read_maps(*self.source)


@functools.lru_cache(maxsize=1)
def _read_maps(files: tuple[str, ...], bytes_per_range: int, ranges: int) -> np.ndarray:
    maps = np.zeros((2, ranges, bytes_per_range), np.uint8)
    for name in files:
        with pq.ParquetFile(SparkFiles.get(name)) as file:
            for batch in file.iter_batches(batch_size=16):
                for at, *found in zip(*(c.to_pylist() for c in batch.columns)):
                    for m, part in zip(maps, found):
                        m[at] = np.frombuffer(part, np.uint8)
    return maps.reshape(2, -1)


def count_grams(docs: DataFrame, k: int, total: int) -> GramMaps:
    """Count in how many sets each n-gram is, by ranges of its hash whose number follows `total`, the expected number of n-grams.

    A map has about a bit per n-gram, from 8 to 128 MB; n-grams that share a bit are taken for the more frequent, which
    costs time but no link.
    """
    map_bits = int(np.clip(np.ceil(np.log2(max(1, total))), 26, MOST_MAP_BITS))
    bits = int(np.clip(np.ceil(np.log2(max(1, total) / 1e6)), 3, 20))

    def by_range(batches):
        held, size, seen = [], 0, set()

        def flush():
            grams, counts = np.unique(np.concatenate(held), return_counts=True)
            grams = np.repeat(grams, np.minimum(counts, RARE + 1))
            edges = np.searchsorted(grams >> np.uint64(64 - bits), np.arange(2**bits + 1))
            low = (grams >> np.uint64(64 - COUNTED_BITS)).astype(np.uint32) & np.uint32(2 ** (COUNTED_BITS - bits) - 1)
            return pa.RecordBatch.from_pydict({"range": pa.array(range(2**bits), pa.int32()),
                                               "grams": pa.array([in_planes(low[a:b]) for a, b in zip(edges, edges[1:])], pa.binary())})

        for batch in batches:
            for _, sets in gram_sets(batch.column(0), k):
                for s in sets:
                    if len(s) and (d := set_id(s)) not in seen:
                        seen.add(d)
                        held.append(s)
                        size += len(s)
                if size > 2_000_000:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        grams, counts = np.unique(np.concatenate([from_planes(b) for b in rows["grams"]]), return_counts=True)
        maps = []
        for least in (2, RARE + 1):
            bit = np.zeros(2 ** (map_bits - bits), bool)
            bit[grams[counts >= least] >> np.uint32(COUNTED_BITS - map_bits)] = True
            maps.append(np.packbits(bit).tobytes())
        return pd.DataFrame({"range": rows["range"].iloc[:1], "repeated": maps[0], "frequent": maps[1]})

    counted = (docs.select("text").mapInArrow(by_range, "range int, grams binary").groupBy("range")
               .applyInPandas(count, "range int, repeated binary, frequent binary"))
    return GramMaps(cut(counted), 2 ** (map_bits - bits) // 8, 2**bits)


def in_map(bit_map: np.ndarray, grams: np.ndarray) -> np.ndarray:
    at = (grams >> np.uint64(61 - int(np.log2(len(bit_map))))).astype(np.int64)
    return (bit_map[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)


def index_keys(grams: np.ndarray, repeated: np.ndarray, frequent: np.ndarray, num: int, den: int) -> np.ndarray:
    """Keys under which a set is indexed; sets with a similarity of num/den or more share one unless they are equal.

    `grams` are sorted; `repeated` and `frequent` mark those in the bit maps. A similar set lacks at most
    n - ceil(n * num / den) of them, so a prefix that yields more keys than that has one left. Frequent n-grams
    fall into segments of the hash range; m of one segment yield pairs that m - 1 losses can't all break.
    """
    n = len(grams)
    need = n + (-n * num // den) + 1
    if n * den // num == n and need == 1:
        return grams[:0]
    need -= int((~repeated).sum())
    if need <= 0:
        return grams[:0]
    rare = grams[repeated & ~frequent][:need]
    need -= len(rare)
    if need <= 0:
        return rare
    common, keys = grams[frequent], [rare]
    level = n.bit_length() - 1
    for lv in (level, level + 1) if n * den >= num << (level + 1) else (level,):
        segment = common >> np.uint64(64 - max(0, lv - 2)) if lv > 2 else np.zeros(len(common), np.uint64)
        follows = np.concatenate(([False], segment[1:] == segment[:-1]))
        end = int(np.searchsorted(np.cumsum(follows), need)) + 1
        for part in np.split(common[:end], np.flatnonzero(~follows[:end])[1:]):
            a, b = np.triu_indices(len(part), 1)
            keys.append(mixed((part[a] * ODD + part[b]) * MIX + np.uint64(lv)))
    return np.concatenate(keys)


def indexed_sets(docs: DataFrame, k: int, maps: GramMaps, num: int, den: int) -> DataFrame:
    """Per document its `key`, `n` (size of its set) and the set's `id`.

    Sets that may have a similar one also come with `own` (n-grams no other set has), the n-grams and the index keys, once or more
    in the table; elsewhere these are null.
    """
    def index(batches):
        seen, (repeated, frequent) = set(), maps.read()
        for batch in batches:
            for low, sets in gram_sets(batch.column(1), k):
                rows = []
                together = np.concatenate(sets)
                rep, freq = in_map(repeated, together), in_map(frequent, together)
                at = 0
                for s in sets:
                    here, at = slice(at, at + len(s)), at + len(s)
                    d, row = set_id(s), (None, None, None)
                    if len(s) and d not in seen and len(keys := index_keys(s, rep[here], freq[here], num, den)):
                        seen.add(d)
                        row = len(s) - int(rep[here].sum()), packed_grams(s), keys.view(np.int64)
                    rows.append((len(s), d, *row))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, len(sets)), *(pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.list_(pa.int64()))))], names=["key", "n", "id", "own", "grams", "keys"])

    schema = docs.select("key", *(F.lit(None).cast(t).alias(c) for c, t in (
        ("n", "long"), ("id", "binary"), ("own", "long"), ("grams", "binary"), ("keys", "array<long>")))).schema
    return docs.select("key", "text").mapInArrow(index, schema)


def difference_prefixes(hub: np.ndarray, grams: np.ndarray, maps, num: int, den: int) -> tuple[bool, np.ndarray, np.ndarray]:
    """Whether a set is similar to its hub, and two prefixes of the n-grams that only one of the two has.

    Let D(x) be the difference of x from the hub h. Similar sets a and b differ in c * (|a| + |b|) n-grams at most, where
    c = (den - num) / (den + num). So D(x) has |D(x)| - c * |x| * (1 + den / num) in common with the other's, and if a isn't
    similar to h, D(a) and D(b) share over (|D(b)| - c * (|b| - |h|)) / 2. The first prefix of a, ordered by rarity, then meets the
    second of b.

    N-grams that one set alone has are left out of both. The hub has the fewest of its own, u. They are in every difference, so
    the second bound falls by u. The first stays, for a and b also differ in u or more n-grams of the other's own. Over zero are
    always shared: |D(b)| is at least 2 * u, and at least 2 * u + |b| - |h|.
    """
    d = np.setxor1d(hub, grams, assume_unique=True)
    c, n = (den - num) / (den + num), len(grams)
    similar = len(d) * (den + num) <= (den - num) * (n + len(hub))
    repeated, frequent = (in_map(m, d) for m in maps)
    order = np.argsort(repeated.astype(np.int8) + frequent, kind="stable")
    alone, shared = int((~repeated).sum()), max(1, math.ceil(len(d) - c * n * (1 + den / num) - 1e-9))
    hub_own = int((~in_map(maps[0], hub)).sum())
    half = max(shared, math.ceil((len(d) - c * (n - len(hub))) / 2 - 1e-9) - hub_own)
    return similar, d[order[alone : max(alone, len(d) - shared + 1)]], d[order[alone : max(alone, len(d) - half + 1)]]


def with_grams(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Distinct pairs `a`, `b` of ids, followed by the n-grams of both sets.

    A bit map of the ids in pairs (8 MB at most) keeps other sets out of the shuffle.
    """
    bit = F.shiftright(F.conv(F.hex(F.substring("id", 1, 4)), 16, 10).cast("long"), 6)
    words = (pairs.select(F.explode(F.array("a", "b")).alias("id")).select(bit.alias("at"))
             .groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).toPandas())
    asked = np.zeros(1 << 20, np.int64)
    asked[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    asked = pairs.sparkSession.sparkContext.broadcast(asked)

    @F.pandas_udf("boolean")
    def in_pairs(at: pd.Series) -> pd.Series:
        return pd.Series((asked.value[at.to_numpy() >> 6] >> (at.to_numpy() & 63) & 1).astype(bool))

    one = sets.where(in_pairs(bit)).groupBy("id").agg(F.first("grams").alias("grams"))
    return pairs.join(one.toDF("a", "grams_a"), "a").join(one.toDF("b", "grams_b"), "b").select(*pairs.columns, "grams_a", "grams_b")


def compare_with_hubs(pairs: DataFrame, sets: DataFrame, maps: GramMaps, num: int, den: int) -> DataFrame:
    """For pairs of a hub `a` and a set `b`: whether they are similar and, in a `crowd` of 2, what `difference_prefixes` gives.

    `seeks` is left empty for similar pairs. Both prefixes hold the upper half of the hashes: a chance match under one hub costs a comparison.
    In a crowd of 3, `apart` counts the n-grams that only one of the two has, and `differs` holds those of them that other sets may have
    too. The hub's own are in neither, as all its members lack them.
    """
    none = np.zeros(0, np.uint64)

    def compare(batches):
        both = maps.read()
        for batch in batches:
            similar, seeks, offers, apart, differs = [], [], [], [], []
            for a, b, crowd, x, y in zip(*(c.to_pylist() for c in batch.columns)):
                hub, grams = unpacked_grams(a, x), unpacked_grams(b, y)
                near, seek, offer = difference_prefixes(hub, grams, both, num, den)
                similar.append(near)
                seeks.append(seek if crowd == 2 and not near else none)
                offers.append(offer if crowd == 2 else none)
                d = np.setxor1d(hub, grams, assume_unique=True) if crowd == 3 else none
                apart.append(len(d) - int((~in_map(both[0], hub)).sum()) if crowd == 3 else 0)
                differs.append(d[in_map(both[0], d)].view(np.int64))
            halves = lambda prefixes: pa.array([(p >> np.uint64(32)).astype(np.uint32).view(np.int32) for p in prefixes], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(similar, pa.bool_()), halves(seeks), halves(offers), pa.array(apart, pa.int64()),
                                              pa.array(differs, pa.list_(pa.int64()))], names=["a", "b", "crowd", "similar", "seeks", "offers", "apart", "differs"])

    return with_grams(pairs.select("a", "b", "crowd"), sets).mapInArrow(
        compare, "a binary, b binary, crowd int, similar boolean, seeks array<int>, offers array<int>, apart long, differs array<long>")


def meet_at_hub(members: pd.DataFrame) -> pd.DataFrame:
    """Pairs `x`, `y` of a hub's members where `x` seeks an n-gram that `y` offers. A hub has at most MEET members here."""
    ids, seeks, offers = (members[c].to_numpy() for c in ("b", "seeks", "offers"))
    seeker, giver = (np.repeat(np.arange(len(ids)), [len(p) for p in prefixes]) for prefixes in (seeks, offers))
    sought, given = np.concatenate(seeks), np.concatenate(offers)
    order = np.argsort(given, kind="stable")
    low, high = (np.searchsorted(given[order], sought, side) for side in ("left", "right"))
    met = high - low
    at = np.arange(met.sum()) - np.repeat(np.cumsum(met) - met - low, met)
    x, y = np.divmod(np.unique(np.repeat(seeker, met) * len(ids) + giver[order[at]]), len(ids))
    return pd.DataFrame({"x": ids[x], "y": ids[y]})


def link_members(members: pd.DataFrame, num: int, den: int) -> pd.DataFrame:
    """Links `a`, `b` that connect a hub's members `b` as all their similar pairs would.

    Two members differ in what each has `apart` from the hub, less what both have.
    """
    ids, n = members["b"].to_numpy(), len(members)
    member = np.repeat(np.arange(n), [len(d) for d in members["differs"]])
    _, gram, met = np.unique(np.concatenate(members["differs"].to_numpy()), return_inverse=True, return_counts=True)
    column = np.where(met > 1, np.cumsum(met > 1) - 1, -1)[gram]
    order = np.argsort(column, kind="stable")
    member, column = member[order], column[order]
    shared = np.zeros((n, n), np.float32)
    for low in range(0, int(column.max(initial=-1)) + 1, 1024):
        part = slice(*np.searchsorted(column, (low, low + 1024)))
        held = np.zeros((n, 1024), np.float32)
        held[member[part], column[part] - low] = 1
        shared += held @ held.T
    apart, size = members["apart"].to_numpy(np.int64), np.array([set_size(i) for i in ids], np.int64)
    similar = (apart[:, None] + apart - 2 * shared.astype(np.int64)) * (den + num) <= (den - num) * (size[:, None] + size)

    left, links = np.ones(n, bool), []
    for first in range(n):
        reached = np.array([first]) if left[first] else np.zeros(0, int)
        left[first] = False
        while len(reached):
            reached = np.flatnonzero(similar[reached].any(0) & left)
            left[reached] = False
            links += [(ids[first], ids[i]) for i in reached]
    return pd.DataFrame(links, columns=["a", "b"])


def link_crowds(members: DataFrame, num: int, den: int) -> DataFrame:
    """Links between the members of each hub `a`. Every two blocks of a large group meet in a task of their own."""
    blocks_of = members.groupBy("a").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("b"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    # Up to two blocks meet in one task.
    tasks = F.when(F.col("blocks") <= 2, F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(F.transform(
        F.filter(others, lambda o: o != F.col("block")), lambda o: F.struct(F.least(o, "block").alias("i"), F.greatest(o, "block").alias("j"))))
    dealt = members.join(blocks_of, "a").withColumn("block", block).select("a", "b", "apart", "differs", F.explode(tasks).alias("task"))
    return dealt.groupBy("a", "task").applyInPandas(lambda rows: link_members(rows, num, den), "a binary, b binary")


def verify(pairs: DataFrame, sets: DataFrame, num: int, den: int) -> DataFrame:
    """Of distinct pairs `a`, `b` of set ids, those whose sets reach the similarity."""
    def similar(batches):
        for batch in batches:
            keep = []
            for a, b, x, y in zip(*(c.to_pylist() for c in batch.columns)):
                x, y = unpacked_grams(a, x), unpacked_grams(b, y)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(shared * den >= num * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return with_grams(pairs, sets).mapInArrow(similar, "a binary, b binary")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", k: int = 5, num: int = 8, den: int = 10) -> DataFrame:
    """One row per document: `key`, `n_shingles` and `component_id`, the least key it reaches by links.

    Documents link when the Jaccard similarity of their sets of `k`-word n-grams (A-Z lower-cased) is num/den or more.
    With fewer words the whole sequence counts as one n-gram. Null, empty and blank texts have no set and no links.
    Repeated rows stay and share a group. A document with a null key has a null id unless its group has another key.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    total = docs.agg(F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()[0] // WORD_BYTES
    maps = count_grams(docs, k, total)
    indexed = cut(indexed_sets(docs, k, maps, num, den))
    documents, sets = indexed.select("key", "n", "id"), indexed.where("keys is not null").select("id", "own", "grams", "keys")

    # Under a key of two sets, the comparison with the hub says all. Only where more meet do differences from it count.
    entries = sets.select("id", "own", F.explode("keys").alias("k"))
    hubs = entries.groupBy("k").agg(F.min(F.struct("own", "id"))["id"].alias("a"), F.count("*").alias("met")).where("met > 1")
    pairs = entries.join(hubs, "k").where("id != a").groupBy("a", F.col("id").alias("b")).agg((F.max("met") > 2).alias("crowded"))
    pairs = cut(pairs.where(F.col("crowded") | sizes_fit("a", "b", num, den)))
    # A crowd of 0 is settled by its hub; 1 is a hub with few members, 2 one whose members are matched by prefixes, 3 one with more.
    sizes = pairs.where("crowded").groupBy("a").agg(F.count("*").alias("members"))
    crowd = F.when(~F.col("crowded"), 0).when(F.col("members") <= FEW, 1).when(F.col("members") <= MEET, 2).otherwise(3)
    compared = cut(compare_with_hubs(pairs.join(sizes, "a", "left").withColumn("crowd", crowd), sets, maps, num, den))
    few = compared.where("crowd = 1")
    beside = few.where("not similar").select("a", F.col("b").alias("x")).join(few.select("a", F.col("b").alias("y")), "a")
    # Where all members are similar to the hub, their differences from it aren't looked up.
    sought = compared.where("crowd > 1 and not similar").select("a").distinct()
    many = compared.where("crowd > 1").join(sought, "a", "left_semi")
    gathered = many.where("crowd = 2").select("a", "b", "seeks", "offers").groupBy("a").applyInPandas(meet_at_hub, "x binary, y binary")
    met = beside.select("x", "y").union(gathered).where((F.col("x") != F.col("y")) & sizes_fit("x", "y", num, den))
    candidates = cut(met.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    links = compared.where("similar").select("a", "b").union(link_crowds(many.where("crowd = 3"), num, den))
    groups = connected_components(links.union(verify(candidates, sets, num, den)))

    # A document without words is alone: its key stands for its set.
    own = F.when(F.col("n") == 0, F.concat(F.lit("alone "), F.coalesce(F.col("key").cast("string"), F.lit(""))).cast("binary")).otherwise(F.col("id"))
    documents = documents.withColumn("id", own)
    least = documents.groupBy("id").agg(F.min("key").alias("key")).join(groups.withColumnRenamed("node", "id"), "id", "left")
    least = least.withColumn("root", F.coalesce("root", "id"))
    named = least.select("id", "root").join(least.groupBy("root").agg(F.min("key").alias("component_id")), "root")
    return documents.join(named.select("id", "component_id"), "id").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), "component_id")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles have a similarity of 0.9 or more."""
    return near_duplicates(read_table(spark, root, "documents"), k=3, num=9, den=10)

"""Pack tokenized documents into sequences of fixed length with little padding.

The lengths' histogram has at most one entry per length, whatever the corpus holds. Over it a configuration
linear program is solved: multiplicative weights price the lengths, and a knapsack dynamic program
finds the best filling for those prices. Fillings are rounded down to whole sequences; what
is left goes best fit. Spark then deals the numbered pieces of each length out to the fillings.
"""

from __future__ import annotations

import json
import os
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.running import running_totals
from tickloom.llm.words import blocks
from tickloom.sources.tables import cut, read_table

CHUNK_ROWS = 20_000
#: How byte-level tokenizers split a text into words.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
BLANK_LIMIT = 10_000
#: Python also takes the four information separators for white space.
LONG_BLANK = re.compile(r"(?:(?![\x1c-\x1f])\s){%d,}" % BLANK_LIMIT)


def byte_tokenizer(definition: str):
    """A `tiktoken` encoding with the ids of a byte-level BPE from a `tokenizers` file, which it is much faster than.

    Text that spells a special token becomes that token, as there. Other kinds of tokenizers raise ValueError.
    """
    import tiktoken

    parts = json.loads(definition)
    vocabulary, merges = parts["model"]["vocab"], [m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"]]
    made = [vocabulary[a + b] for a, b in merges]
    if (parts["pre_tokenizer"] or {}).get("type") != "ByteLevel" or parts["pre_tokenizer"]["add_prefix_space"] or made != sorted(made):
        raise ValueError("not a byte-level BPE whose ids follow its merges")
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    # The file writes bytes as characters: printable ones as themselves, the others from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    ranks = {bytes(byte[c] for c in word): i for word, i in vocabulary.items() if word not in special}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoding, text: str) -> np.ndarray:
    """The ids of a text. Long runs of white space are encoded apart, for the splitting pattern can't take them in.

    Such a run is one word; before other text its last character belongs to what follows.
    """
    parts, at = [], 0
    for run in LONG_BLANK.finditer(text) if len(text) > BLANK_LIMIT else ():
        end = run.end() - (run.end() < len(text))
        parts += [encoding.encode_to_numpy(text[at : run.start()], allowed_special="all"),
                  np.array(encoding._encode_single_piece(text[run.start() : end]), np.uint32)]
        at = end
    last = encoding.encode_to_numpy(text[at:], allowed_special="all")
    return np.concatenate([*parts, last]) if parts else last


def token_pieces(docs: DataFrame, keep: list[str], tokenizer: str, capacity: int = 1024, end_id: int = 2,
                 with_ids: bool = True, column: str = "text") -> DataFrame:
    """Tokenize each text (null: empty), add `end_id`, and cut what exceeds `capacity` into pieces, a shorter one first.

    Returns the columns `keep` with piece, start, length, ids_crc32 and, with `with_ids`, ids (little-endian unsigned
    32-bit). `tokenizer` is the path of a byte-level BPE's `tokenizers` file on the driver; its content goes to the tasks.
    """
    with open(tokenizer, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    names = ["piece", "start", "length", "ids_crc32", "ids"][: 4 + with_ids]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def pieces(batches):
        encoding = byte_tokenizer(model.value)
        for batch in batches:
            texts = batch.column(len(keep))
            for low, high, _, _ in blocks(texts):
                rows = []
                for i, text in enumerate(texts.slice(low, high - low).fill_null("").to_pylist(), low):
                    ids = token_ids(encoding, text).astype("<u4").tobytes() + end_id.to_bytes(4, "little")
                    n = len(ids) // 4
                    cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        part = ids[4 * a : 4 * b]
                        rows.append((i, k, a, b - a, zlib.crc32(part), part)[: 5 + with_ids])
                row, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(row)) for c in batch.columns[: len(keep)]),
                                                  *map(pa.array, columns, types)], names=[*keep, *names])

    kept = docs.select(*keep, F.col(column).alias("_text"))
    extra = {"piece": "int", "start": "long", "length": "long", "ids_crc32": "long", "ids": "binary"}
    return kept.mapInArrow(pieces, kept.select(*keep, *(F.lit(None).cast(extra[n]).alias(n) for n in names)).schema)


def best_filling(price: np.ndarray, capacity: int) -> dict[int, int]:
    """Lengths, with counts, that fit the capacity and have the highest total price (knapsack with repetition)."""
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for c in range(1, capacity + 1):
        value = best[c - 1 :: -1] + price[1 : c + 1]
        k = int(value.argmax())
        best[c], choice[c] = (value[k], k + 1) if value[k] > best[c - 1] else (best[c - 1], 0)
    filling, c = {}, capacity
    while c > 0:
        step = int(choice[c])
        if step:
            filling[step] = filling.get(step, 0) + 1
        c -= step or 1
    return filling


def fillings(counts: np.ndarray, capacity: int, rounds: int = 300, rate: float = 0.5) -> list[tuple[dict[int, int], int]]:
    """Fillings with their number of sequences that together hold counts[l] pieces of each length l, exactly."""
    left = counts.astype(np.int64).copy()
    held, weight, used = np.maximum(counts, 1), np.where(counts > 0, 1.0, 0.0), {}
    for _ in range(rounds if counts[1:capacity].any() else 0):
        filling = best_filling(np.where(counts > 0, weight / held, 0.0), capacity)
        amount = min(counts[n] / k for n, k in filling.items())
        used[key] = used.get(key := tuple(sorted(filling.items())), 0.0) + amount
        for n, k in filling.items():
            weight[n] *= np.exp(-rate * amount * k / counts[n])
        weight /= weight.max()
    scale = (counts * np.arange(capacity + 1)).sum() / max(1e-9, sum(x * sum(n * k for n, k in f) for f, x in used.items()))
    out = []
    for filling, amount in sorted(used.items(), key=lambda x: -x[1]):
        m = min(int(amount * scale), *(int(left[n]) // k for n, k in filling))
        if m:
            out.append((dict(filling), m))
            for n, k in filling:
                left[n] -= k * m
    return out + best_fit(left, capacity)


def best_fit(left: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Longest pieces first, each into the fullest sequence with room; equal sequences are handled together."""
    room: list[list[tuple[dict[int, int], int]]] = [[] for _ in range(capacity + 1)]
    for n in range(capacity, 0, -1):
        k = int(left[n])
        for free in range(n, capacity + 1):
            while k and room[free]:
                filling, m = room[free].pop()
                each = min(free // n, k)
                full = min(m, k // each)
                if m > full:
                    room[free].append((filling, m - full))
                room[free - each * n].append(({**filling, n: each}, full))
                k -= each * full
        if k:
            each = min(capacity // n, k)
            room[capacity - each * n].append(({n: each}, k // each))
            if k % each:
                room[capacity - k % each * n].append(({n: k % each}, 1))
    return [x for same in room for x in same]


def pack(pieces: DataFrame, capacity: int = 1024, length: str = "length") -> DataFrame:
    """Add `sequence_id` and `offset`: where each piece lies in sequences of at most `capacity` tokens.

    Lengths lie between 1 and `capacity`. Offsets leave no gaps. Repeated rows are packed like any others; an empty
    table stays empty. Columns already named sequence_id or offset are replaced. The rows are read twice: pass a stored table.
    """
    given = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = pieces.select(*given)
    counts = np.zeros(capacity + 1, np.int64)
    for r in pieces.groupBy(F.col(length).alias("n")).count().collect():  # at most `capacity` rows
        counts[r["n"]] = r["count"]
    table, passed, base = [], np.zeros(capacity + 1, np.int64), 0
    for filling, m in fillings(counts, capacity):
        offset = 0
        for n, k in filling.items():
            table.append((n, int(passed[n]), base, k, offset))
            passed[n] += k * m
            offset += n * k
        base += m
    table = np.array(sorted(table), np.int64).reshape(-1, 5)
    first = np.array(table[:, 0] * (1 << 48) + table[:, 1])

    @F.pandas_udf("sequence_id long, offset long")
    def place(n: pd.Series, rank: pd.Series) -> pd.DataFrame:
        n, rank = n.to_numpy(np.int64), rank.to_numpy(np.int64)
        t = table[np.searchsorted(first, n * (1 << 48) + rank, "right") - 1]
        at = rank - t[:, 1]
        return pd.DataFrame({"sequence_id": t[:, 2] + at // t[:, 3], "offset": t[:, 4] + at % t[:, 3] * n})

    chunk = F.pmod(F.xxhash64(*given), F.lit(1 + int(counts.sum()) // CHUNK_ROWS))
    ranked = running_totals(pieces.withColumn("_chunk", chunk), [length], "_chunk", given, {"_rank": F.lit(1)})
    return ranked.withColumn("_place", place(length, "_rank")).select(*given, "_place.*")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from packed pieces with their `ids`; one row holds at most one sequence."""
    parts = F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return packed.groupBy("sequence_id").agg(F.unhex(F.array_join(parts["ids"], "")).alias("ids"))


def pack_table(docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024) -> DataFrame:
    """Tokenize documents and pack their pieces; one row per piece.

    Null and empty texts have one piece, the end token. Repeated rows are packed one by one, and an empty table stays empty.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(cut(token_pieces(docs, ["doc_id"], tokenizer, capacity, with_ids=False)), capacity)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document into sequences of 1024 tokens; one row per piece."""
    return pack_table(read_table(spark, root, "documents"))

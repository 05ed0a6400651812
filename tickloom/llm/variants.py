"""Group spelling variants: rare words that are one letter away from a much more frequent one.

Pairs of near words are the strings that a composition accepts: a minimal acceptor of the vocabulary, a transducer that makes one
edit, and the acceptor again. The composition is cut up by its initial state. Two words that differ by one edit agree before or behind
the middle of the shorter one, so words with a common first half start in the state that it leads to, and those with a common
second half in that of the mirrored acceptor. Each such part is a group of words with an acceptor of its own. A part
of many words is cut up again, at the middle of what its words don't share.
"""

from __future__ import annotations

import itertools
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sources.tables import cut, read_table

RUN = r"[A-Za-zÀ-ÿ]"
PIECE = 1 << 20
HELD = 200_000  #: distinct words that a task counts before it passes them on
CROWD = 1000
LONG = 64


def word_runs(text: str, least: int):
    """The runs of `least` letters or more of a text, about a million characters at a time."""
    runs, gap, at = re.compile(f"{RUN}{{{least},}}"), re.compile(f"[^{RUN[1:]}"), 0
    while at < len(text):
        end = m.start() if (m := gap.search(text, at + PIECE)) else len(text)
        yield runs.findall(text, at, end)
        at = end


def with_a_slip(run: str, start: int, every: int) -> str:
    """A run without one of its letters if `every` divides the checksum of document and run, else as it is."""
    h = zlib.crc32(run.encode(), start)
    return run if h % every else run[: h % len(run)] + run[h % len(run) + 1 :]


def count_words(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 7, slip_every: int | None = None) -> DataFrame:
    """How often (`n`) each run of `least` letters or more occurs; only A-Z are lower-cased, and null texts have no words.

    With `slip_every`, about one in that many words of a document loses a letter, the same one wherever it occurs there, which
    makes misspellings to find. They follow from the document's key, null counting as empty.
    """
    kept = docs.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"), F.col(text).cast("binary").alias("text"))

    def count(batches):
        held = Counter()
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if not text.is_valid:
                    continue
                start = zlib.crc32(f"{key}:".encode())
                for runs in word_runs(text.as_buffer().to_pybytes().lower().decode(), least):
                    for run, n in Counter(runs).items():
                        held[with_a_slip(run, start, slip_every) if slip_every else run] += n
                    if len(held) > HELD:
                        yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
                        held.clear()
        if held:
            yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})

    counted = kept.mapInArrow(count, "word string, n long").where(F.char_length("word") >= least)
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def acceptor(words: list[str], made: dict) -> tuple:
    """The initial state of the minimal acceptor of sorted distinct words.

    A state says whether a word ends there, and which letters lead to which states. States from which the same words are accepted are one object.
    """
    ends = words[0] == ""
    moves = tuple((letter, acceptor([w[1:] for w in part], made)) for letter, part in itertools.groupby(words[ends:], lambda w: w[0]))
    return made.setdefault((ends, *((letter, id(state)) for letter, state in moves)), (ends, moves))


def accepted_by_both(p: tuple, q: tuple):
    if p[0] and q[0]:
        yield ""
    states = dict(q[1])
    for letter, state in p[1]:
        if letter in states:
            for word in accepted_by_both(state, states[letter]):
                yield letter + word


def near_pairs(state: tuple):
    """Pairs that are accepted from a state of the composition in which no edit was made yet."""
    for letter, after in state[1]:
        for a, b in near_pairs(after):
            yield letter + a, letter + b
        for word in accepted_by_both(after, state):
            yield letter + word, word
        for other, then in state[1]:
            if letter < other:
                for word in accepted_by_both(after, then):
                    yield letter + word, other + word


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1 :] or a[same + 1 :] == b[same + 1 :])


def near_words(words: DataFrame, least: int = 7) -> DataFrame:
    """For each `word` with others one edit away: `near`, such a word, and its `near_n`. The words are distinct, have `least` letters or more, and `n`."""
    size = F.char_length("word")
    todo = words.select("word", "n", F.explode(F.when(size > least, F.array(size - 1, size)).otherwise(F.array(size))).alias("base"),
                        F.lit("").alias("before"), F.lit("").alias("behind"))
    found = None

    def compose(batches):
        for batch in batches:
            out = []
            for free, before, behind, group in zip(*(c.to_pylist() for c in batch.columns)):
                held = {w["word"][len(before) : len(w["word"]) - len(behind)]: (w["word"], w["n"]) for w in group}
                if free <= LONG:
                    pairs = near_pairs(acceptor(sorted(held), {}))
                else:  # an acceptor would have a state per letter
                    pairs = (p for p in itertools.combinations(held, 2) if one_edit_apart(*p))
                for a, b in pairs:
                    if min(len(a), len(b)) == free:  # longer pairs are found where they are the shorter words
                        out += [(held[a][0], *held[b]), (held[b][0], *held[a])]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.string(), pa.string(), pa.int64()))], names=["word", "near", "near_n"])

    while True:
        free = F.col("base") - F.char_length("before") - F.char_length("behind")
        half = F.floor(free / 2).cast("int")
        first = F.struct(F.expr("substring(word, 1, char_length(before) + _half)").alias("before"), "behind")
        second = F.struct("before", F.expr("substring(word, char_length(word) - char_length(behind) - (_free - _half) + 1)").alias("behind"))
        parts = todo.withColumn("_free", free).withColumn("_half", half).select("word", "n", "base", F.explode(F.array(first, second)).alias("_part"))
        parts = parts.select("word", "n", "base", "_part.*")
        if found is not None:
            parts = parts.distinct()  # two ways may lead to the same part
        # With one letter left to differ, the alphabet bounds a part.
        crowds = cut(parts.groupBy("base", "before", "behind").count().where(F.col("count") > CROWD).where(free > 1))
        held = parts.join(crowds, ["base", "before", "behind"], "left_anti").groupBy("base", "before", "behind")
        groups = held.agg(F.collect_list(F.struct("word", "n")).alias("words")).where(F.size("words") > 1)
        pairs = cut(groups.select(free.alias("free"), "before", "behind", "words").mapInArrow(compose, "word string, near string, near_n long"))
        found = pairs if found is None else found.union(pairs)
        if crowds.isEmpty():
            return found.distinct()
        todo = cut(parts.join(crowds, ["base", "before", "behind"], "left_semi"))


def spelling_variants(words: DataFrame, least: int = 7, ratio: int = 10) -> DataFrame:
    """Each word (`word`, `n`: distinct, of `least` letters or more) with its `form`, `root`, n_near and form_n.

    Near words differ by one inserted, deleted or replaced letter. The form is the most frequent near word, the first in code-point order among
    equals, if it is `ratio` times as frequent as the word; null otherwise. The root is where the forms lead to in the end, the word itself without one.
    """
    best = near_words(words, least).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    out = words.join(best, "word", "left")
    frequent = -F.col("best.n") >= ratio * F.col("n")
    out = cut(out.select("word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                         F.when(frequent, -F.col("best.n")).alias("form_n")))
    # Each form is `ratio` times as frequent as the last, which bounds the steps to a root; every turn doubles those taken.
    most = out.agg(F.max("n")).first()[0] or 1
    steps = 1 + int(math.log(most, ratio))
    roots = out.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(steps.bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        roots = cut(roots.join(further, "root", "left").select("word", F.coalesce("_further", "root").alias("root")))
    return out.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def group_documents_words(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of seven letters or more that occur twice in the documents, where one in 31 has lost a letter."""
    return spelling_variants(cut(count_words(read_table(spark, root, "documents"), slip_every=31).where("n >= 2")))

"""Order MinHash fingerprints: texts with a small edit distance get similar ones.

A text's k-mers of words are numbered by occurrence and hashed into bins. Each bin selects its least ones, keeps
them in text order and hashes the tuple, so moved passages change the fingerprint and not only lost words.
Everything is array work inside a row, with Spark functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.running import range_number, sampled_splitters
from tickloom.sources.tables import read_table

BINS, PLACE_BITS, TUPLE_BITS = 64, 26, 18
#: Runs without white space count as words of 16 characters, so scripts without blanks have k-mers too.
WORD = r"[^\x20\x09-\x0D]{1,16}"


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of `text` (null: empty) as an array of whole numbers, one per bin that holds a k-mer.

    Equal texts have equal fingerprints; a text without words has an empty one.
    """
    place = (1 << PLACE_BITS) - 1
    words = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0))
    docs = docs.withColumn("_words", words)
    # Hash of each k-mer in the upper bits, its place in the lower ones: sorted, repeats are neighbours in text order.
    kmer = lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)).bitwiseAND(~place).bitwiseOR(i.cast("long"))
    docs = docs.withColumn("_kmers", F.sort_array(F.transform("_words", kmer)))

    def numbered(x: Column, i: Column) -> Column:
        same = F.shiftright(F.get("_kmers", i - 1), PLACE_BITS) == F.shiftright(x, PLACE_BITS)
        low = x.bitwiseAND(~place)  # binary search for the first of its repeats
        steps = F.array(*(F.lit(1 << b) for b in reversed(range(PLACE_BITS))))
        first = F.aggregate(steps, F.lit(0), lambda at, s: F.when(F.get("_kmers", at + s - 1) < low, at + s).otherwise(at))
        h = F.xxhash64(F.shiftright(x, PLACE_BITS), F.when((i > 0) & same, i - first).otherwise(0))
        return F.shiftrightunsigned(h, PLACE_BITS + 1).bitwiseAND((1 << 37) - 1) * (1 << PLACE_BITS) + x.bitwiseAND(place)

    # A number's upper 6 bits are its bin, the next 31 its order there.
    docs = docs.withColumn("_kmers", F.sort_array(F.transform("_kmers", numbered)))
    bin_of = lambda x: F.shiftright(x, PLACE_BITS + 31)
    least = F.filter("_kmers", lambda x, i: (i < 2) | (bin_of(F.get("_kmers", i - 2)) != bin_of(x)))
    docs = docs.withColumn("_least", least)

    def pair(x: Column, i: Column) -> Column:
        after, value = F.get("_least", i + 1), lambda y: F.shiftright(y, PLACE_BITS)
        other = F.when(bin_of(after) == bin_of(x), value(after))
        in_order = F.when(other.isNull() | (x.bitwiseAND(place) < after.bitwiseAND(place)), F.xxhash64(value(x), other)).otherwise(F.xxhash64(other, value(x)))
        entry = bin_of(x) * (1 << TUPLE_BITS) + in_order.bitwiseAND((1 << TUPLE_BITS) - 1)
        return F.when((i == 0) | (bin_of(F.get("_least", i - 1)) != bin_of(x)), entry.cast("int"))

    return docs.withColumn(name, F.array_compact(F.transform("_least", pair))).drop("_words", "_kmers", "_least")


def likeness(a: str, b: str) -> Column:
    """Share of the bins in use that agree, 0 to 1; two empty fingerprints are alike."""
    bins = lambda c: F.transform(c, lambda x: F.shiftright(x, TUPLE_BITS))
    used = F.size(F.array_union(bins(a), bins(b)))
    return F.when(used == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / used)


def printed(fingerprint: str) -> Column:
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 6, "0")), "")


def with_next(docs: DataFrame, key: str, columns: dict[str, str], size: Column, range_bytes: int = 8 << 20) -> DataFrame:
    """Add columns of the next row in order of the long `key` (null first); the first row follows the last.

    `columns` maps names to add to columns. Rows are dealt out by ranges of the key that begin with sampled keys; the
    first row of a range goes to the range before it too. Rows of one key follow each other in an order that reruns keep.
    """
    order = F.coalesce(F.col(key), F.lit(-(1 << 63)))
    total, least = docs.agg(F.coalesce(F.sum(size), F.lit(0)), F.min(order)).first()
    splitters = sampled_splitters(docs, order, size, min(1 << 16, 1 + total // range_bytes), total)
    at = range_number(F.col("_key"), "bigint", splitters)
    begins = F.get(F.from_json(F.lit(str(splitters)), "array<bigint>"), at - 1) == F.col("_key") if splitters else F.lit(False)
    places = F.array_compact(F.array(F.struct(at.alias("range"), F.lit(0).alias("copy")),
                                     F.when(begins, F.struct((at - 1).alias("range"), F.lit(1).alias("copy"))),
                                     F.when(F.col("_key") == F.lit(least), F.struct(F.lit(len(splitters)).cast("long").alias("range"), F.lit(2).alias("copy")))))
    tie = F.xxhash64(*columns.values())
    dealt = docs.withColumn("_key", order).withColumn("_tie", tie).withColumn("_at", F.explode(places))
    window = Window.partitionBy("_at.range").orderBy("_at.copy", "_key", "_tie")
    return dealt.withColumns({n: F.lead(c).over(window) for n, c in columns.items()}).where("_at.copy = 0").drop("_key", "_tie", "_at")


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose second half comes from the next document."""
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(with_fingerprint(docs, "text", "own"), "doc_id", {"next_text": "text", "next": "own"}, (F.octet_length("text") + 8).cast("long"))
    n, half = F.char_length("text"), F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    docs = with_fingerprint(docs.select("doc_id", "own", "next", n.cast("long").alias("n_chars"), edited.alias("edited")), "edited", "changed")
    return docs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), printed("own").alias("fingerprint"),
                       printed("changed").alias("edited_fingerprint"), likeness("own", "changed").alias("near_edited"), likeness("own", "next").alias("near_next"))

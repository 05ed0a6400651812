"""Find licence notices in texts by a positional index of rare words.

Templates of notices are indexed by their words and positions. The word of a template's key phrase with the highest inverse
document frequency looks up the places where the notice may stand. It holds if the key phrase stands there in full, with its
common words and version; all licence words around it count for its share. Phrases that alone name a licence are found directly.
"""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.matches import located_matches
from tickloom.sources.tables import cut, read_table

#: A word is a run of digits, letters and characters beyond ASCII.
GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{GAP}]+"

#: Phrases that name a licence by themselves, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices as their licences word them: label, notice, key phrase. A key phrase begins with a word that isn't in COMMON.
TEMPLATES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("gpl", "licensed under the gnu general public license version 3", "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("mpl-2.0", "subject to the terms of the mozilla public license version 2 0", "mozilla public license version 2 0"),
    ("mpl-2.0", "subject to the terms of the mozilla public license 2 0", "mozilla public license 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
]
#: Words too common to look up.
COMMON = set("0 2 3 4 a and any are by for free in is of or person source terms the this to under use v with without".split())


def phrase_pattern(phrases) -> str:
    """Matches phrases of whole words, whatever stands between the words, with A-Z in either case."""
    return f"(?i)(?<![^{GAP}])(?:" + "|".join(p.replace(" ", f"[{GAP}]+") for p in phrases) + f")(?![^{GAP}])"


def count_words(text) -> Column:
    return F.regexp_count(text, F.lit(WORD))


def license_notices(docs: DataFrame, text: str = "text") -> DataFrame:
    """Templates found in each distinct text: `text_md5`, `label`, `at` (the notice's first word, from 0) and `share` of its words.

    Document frequencies come from all rows. Null and empty texts, and texts without licence words, give no rows.
    """
    def table(rows: list[tuple], *names: str) -> DataFrame:
        """A few rows to broadcast, made by Spark alone."""
        rows = (F.struct(*(F.lit(v).alias(n) for n, v in zip(names, r))) for r in rows)
        return F.broadcast(docs.sparkSession.range(1).select(F.inline(F.array(*rows))))

    postings = []
    for i, (_, notice, key) in enumerate(TEMPLATES):
        words, phrase = notice.split(), key.split()
        begin = len(notice[:f" {notice} ".index(f" {key} ")].split())
        for p, w in enumerate(words):
            if w not in COMMON:
                in_key = begin <= p < begin + len(phrase)
                follow = list(takewhile(COMMON.__contains__, words[p + 1 : begin + len(phrase)])) if in_key else []
                postings.append((i, w, p, in_key, "".join(f"{x} " for x in follow)))
    # With each licence word goes the run of common words after it, as far as a key phrase may need it.
    longest = max(follow.count(" ") for *_, follow in postings)
    run = f"(?i)^[{GAP}]+(?:(?:{'|'.join(sorted(COMMON))})(?![^{GAP}])[{GAP}]*){{0,{longest}}}"
    common_after = lambda c: F.concat(F.lower(F.trim(F.regexp_replace(F.regexp_extract(c, run, 0), f"[{GAP}]+", " "))), F.lit(" "))
    docs = docs.select(F.md5(F.col(text).cast("binary")).alias("text_md5"), F.col(text).alias("_text_"))
    found = located_matches(docs, ["text_md5"], "_text_", {"word": (phrase_pattern(sorted({w for _, w, *_ in postings})), 0)},
                            length=lambda c: count_words(F.col(c)), after=common_after)
    found = cut(found.select("text_md5", F.lower("match").alias("word"), F.col("start").alias("position"), "after")).distinct()

    # One row per licence word, so always small enough for the driver. Each template is looked up by the rarest word of its key phrase.
    texts = {r.word: r.texts for r in found.groupBy("word").agg(F.count_distinct("text_md5").alias("texts")).collect()}
    rarest = {i: min((texts.get(w, 0), w, p) for t, w, p, k, _ in postings if t == i and k)[2] for i in range(len(TEMPLATES))}
    columns = ["template", "word", "p", "key", "follow"]
    place = ["text_md5", "template", (F.col("position") - F.col("p")).alias("at")]
    rare = table([x for x in postings if x[2] == rarest[x[0]]], *columns)
    candidates = found.join(rare, "word").where(F.col("after").startswith(F.col("follow"))).select(*place)

    # All words of the text count at a candidate place; the key phrase must be whole, common words included.
    hits = found.join(table(postings, *columns), "word").select(*place, (F.col("key") & F.col("after").startswith(F.col("follow"))).alias("key"))
    placed = hits.join(candidates, ["text_md5", "template", "at"], "left_semi").groupBy("text_md5", "template", "at").agg(
        F.count("*").alias("n"), F.count_if("key").alias("keys"))
    of = lambda i, key: sum(1 for t, _, _, k, _ in postings if t == i and (k or not key))
    about = table([(i, label, of(i, False), of(i, True)) for i, (label, *_) in enumerate(TEMPLATES)], "template", "label", "total", "keys_total")
    whole = placed.join(about, "template").where(F.col("keys") == F.col("keys_total"))
    return whole.select("text_md5", "label", "at", (F.col("n") / F.col("total")).alias("share"))


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document. The score is the best notice's share of words, or 1 with a phrase."""
    docs = read_table(spark, root, "documents")
    text, pattern = F.coalesce(F.col("text"), F.lit("")), phrase_pattern(PHRASES)
    matched = F.when(text.rlike(pattern), F.struct(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")))
    based = docs.select("doc_id", F.md5(F.col("text").cast("binary")).alias("text_md5"), count_words(text).cast("long").alias("n_words"), matched.alias("m"))
    last = lambda a: F.element_at(a, -1)
    has = lambda phrase: F.exists("m.match", lambda x: F.lower(x).startswith(phrase.split()[0]))
    named = F.array_compact(F.array(*(F.when(has(p), F.lit(label)) for p, label in PHRASES.items())))
    based = based.select(
        "doc_id", "text_md5", "n_words", F.coalesce(F.size("m.match"), F.lit(0)).cast("long").alias("n_base"),
        count_words(F.get("m.between", F.lit(0))).cast("long").alias("first_word"),
        (F.col("n_words") - count_words(last("m.between")) - count_words(last("m.match"))).cast("long").alias("last_word"),
        F.when(F.col("m").isNull(), F.array().cast("array<string>")).otherwise(named).alias("named"))
    notices = license_notices(docs).groupBy("text_md5").agg(F.collect_set("label").alias("noticed"), F.max("share").alias("share"))
    joined = based.join(notices, "text_md5", "left")
    both = F.array_union("named", F.coalesce("noticed", F.array().cast("array<string>")))
    return joined.select(
        "doc_id", "n_words", F.greatest("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.array_join(F.sort_array("named"), ",").alias("base_labels"), F.array_join(F.sort_array(both), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))

"""Where regular expressions match in whole texts, with Spark functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def located_matches(docs: DataFrame, keep: list[str], text: str, patterns: dict[str, tuple[str, int]], length=F.char_length, after=None) -> DataFrame:
    """One row per match of each pattern (kind: expression, group): `keep`, kind, start, end, match and value (the group).

    Matches of a kind don't overlap and are found from the left. Start and end (exclusive) count from 0 in the unit that
    `length` measures, characters unless another function is given. `after`, a function of the text from a match to the next one of
    its kind, adds its result as a column of that name. Texts without a match, null ones too, give no row. Each match is a row of
    its own from the start, so a text may hold any number.
    """
    def found(kind: str, pattern: str, group: int) -> Column:
        p = F.lit(pattern)
        return F.when(F.col(text).rlike(pattern), F.struct(
            F.lit(kind).alias("kind"), F.split(F.col(text), pattern, -1).alias("between"),
            F.regexp_extract_all(F.col(text), p, F.lit(0)).alias("match"), F.regexp_extract_all(F.col(text), p, F.lit(group)).alias("value")))

    kinds = F.array_compact(F.array(*(found(k, *p) for k, p in patterns.items())))
    rows = docs.select(*keep, F.monotonically_increasing_id().alias("_text"), F.explode(kinds).alias("_k"))
    more = [F.transform(F.slice("_k.between", 2, F.size("_k.between")), after).alias("after")] if after else []
    each = F.posexplode(F.arrays_zip(F.col("_k.between").alias("between"), F.col("_k.match").alias("match"), F.col("_k.value").alias("value"), *more))
    rows = rows.select(*keep, "_text", F.col("_k.kind").alias("kind"), each.alias("_at", "_m")).where("_m.match is not null")
    order = Window.partitionBy("_text", "kind").orderBy("_at")
    rows = rows.select(*keep, "_text", "kind", "_at", length("_m.between").alias("_gap"), length("_m.match").alias("_size"), "_m.match", "_m.value", *["_m.after"] * len(more))
    end = F.sum(F.col("_gap") + F.col("_size")).over(order)
    return rows.select(*keep, "kind", (end - F.col("_size")).cast("long").alias("start"), end.cast("long").alias("end"), "match", "value", *["after"] * len(more))

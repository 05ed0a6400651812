"""Running totals and range numbers for groups of any size.

A window over a whole table or a hot group would put it in one task. Here rows carry
a `chunk`: chunks follow each other in order, and each fits a task. Totals per chunk
give every chunk its offset; a window inside the chunk gives the rest.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, group: list[str], chunk: str, order: list, totals: dict[str, Column]) -> DataFrame:
    """Add, per name in `totals`, the sum of that expression over all earlier rows of the group.

    Rows are in order of `chunk`, then of `order`; `group` and `chunk` hold no nulls. `F.lit(1)` numbers
    rows from 0. An empty table stays empty.
    """
    within = Window.partitionBy(*group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*group, chunk).agg(*(F.sum(e).cast("long").alias(f"_sum_{n}") for n, e in totals.items()))
    starts = sums.select(*group, chunk, *(F.coalesce(F.sum(f"_sum_{n}").over(earlier), F.lit(0)).alias(f"_start_{n}")
                                          for n in totals))
    out = rows.join(starts, [*group, chunk])
    for n, e in totals.items():
        out = out.withColumn(n, (F.col(f"_start_{n}") + F.coalesce(F.sum(e).over(within), F.lit(0))).cast("long"))
    return out.drop(*(f"_start_{n}" for n in totals))


def sampled_splitters(rows: DataFrame, key: Column, size: Column, ranges: int, total: int, per_range: int = 16) -> list:
    """Keys that cut the table into about `ranges` ranges of equal size, the smallest key first.

    Rows are drawn with a chance in proportion to `size`, about `ranges * per_range` of them,
    whatever the table holds; only their keys reach the driver. The draw depends on the key
    and size alone, so reruns agree.
    """
    step = max(1.0, total / (ranges * per_range))
    chance = (F.pmod(F.xxhash64(key, size, F.lit(17)), F.lit(1 << 30)) + 0.5) / float(1 << 30)
    drawn = sorted((r[0], max(step, float(r[1]))) for r in
                   rows.where(chance < size / step).select(F.to_json(F.struct(key.alias("k"))), size).collect())
    drawn = sorted(((json.loads(k).get("k"), w) for k, w in drawn), key=lambda x: _sortable(x[0]))
    weight, splitters, passed = sum(w for _, w in drawn), [], 0.0
    for k, w in drawn:
        if passed * ranges >= weight * len(splitters) and (not splitters or k != splitters[-1]):
            splitters.append(k)
        passed += w
    return splitters


def _sortable(key):
    """Sort keys as Spark does: nulls first, text by its UTF-8 bytes, structs field by field."""
    if isinstance(key, dict):
        return tuple(_sortable(v) for v in key.values())
    return (key is not None, key.encode() if isinstance(key, str) else key or 0)


def range_number(key: Column, key_type: str, splitters: list) -> Column:
    """Number of splitters not above `key`, by binary search in a constant array."""
    if not splitters:
        return F.lit(0).cast("long")
    array = F.from_json(F.lit(json.dumps(splitters)), f"array<{key_type}>")
    steps = F.array(*(F.lit(1 << b) for b in reversed(range(len(splitters).bit_length()))))
    reaches = lambda at: (at <= len(splitters)) & (F.get(array, at - 1) <= key)
    return F.aggregate(steps, F.lit(0), lambda low, s: F.when(reaches(low + s), low + s).otherwise(low)).cast("long")

"""As-of joins: attach to each event the newest step (quote, rate, bar) at or before its time.

Spark has no native as-of join, and a range join would be a nested loop.
Two equi-join formulations are used instead:

* `asof_join` (keyed, large step tables): events and steps are unioned and a
  running `last(..., ignorenulls)` is taken inside (key, time bucket)
  partitions, so even a hot key is split by bucket. Steps from earlier buckets
  are carried in through a per-(key, bucket) summary, which holds one row per
  bucket and key and therefore stays small.
* `asof_small` (global step functions such as FX rates): each step becomes a
  validity range [from, to) exploded per day and equi-joined on the day. The
  range table is broadcast only after its size is checked; otherwise it falls
  back to `asof_join`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DAY_SECONDS = 86_400


def asof_join(left: DataFrame, right: DataFrame, by, left_t: Column, right_t: Column, right_order,
              values, bucket: int = DAY_SECONDS, max_age=None, matched: str = "_matched_t") -> DataFrame:
    """Left rows with `values` of the newest right row (per `by`) whose time <= the left time.

    Times are numbers in one unit (e.g. epoch seconds); `bucket` is in that unit.
    Ties at equal time go to the greatest `right_order` struct. With `max_age`,
    a step older than that is treated as missing. `matched` names the column
    holding the chosen step's time.
    """
    by = list(by)
    lcols = left.columns
    for b in by:
        right = right.where(F.col(b).isNotNull())
    val = F.struct(right_t.alias(matched), *[F.col(v) for v in values])
    order = F.struct(right_t.alias("_rt"), *[F.col(c) for c in right_order])
    R = right.select(*by, right_t.alias("_t"), F.lit(1).alias("_side"), order.alias("_ord"), val.alias("_val"))
    val_type = R.schema["_val"].dataType.simpleString()
    ord_type = R.schema["_ord"].dataType.simpleString()
    L = left.select(*by, left_t.alias("_t"), F.lit(0).alias("_side"), F.lit(None).cast(ord_type).alias("_ord"),
                    F.lit(None).cast(val_type).alias("_val"), F.struct(*lcols).alias("_left"))
    R = R.withColumn("_left", F.lit(None).cast(L.schema["_left"].dataType.simpleString()))
    day = F.floor(F.col("_t") / F.lit(bucket)).cast("bigint")
    U = L.unionByName(R).withColumn("_day", day)
    w = (Window.partitionBy(*by, "_day").orderBy(F.col("_t"), F.col("_side").desc(), F.col("_ord"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same = U.withColumn("_same", F.last("_val", ignorenulls=True).over(w)).where(F.col("_side") == 0)

    S = R.withColumn("_day", day).groupBy(*by, "_day").agg(F.max_by("_val", "_ord").alias("_val"))
    D = L.withColumn("_day", day).select(*by, "_day").distinct()
    C = S.select(*by, "_day", F.lit(1).alias("_is_s"), "_val").unionByName(
        D.select(*by, "_day", F.lit(0).alias("_is_s"), F.lit(None).cast(val_type).alias("_val")))
    cw = (Window.partitionBy(*by).orderBy("_day", "_is_s")
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = C.withColumn("_carry", F.last("_val", ignorenulls=True).over(cw)).where(F.col("_is_s") == 0) \
             .select(*by, "_day", "_carry")
    j = same.join(carry, [*by, "_day"], "left")
    hit = F.coalesce(F.col("_same"), F.col("_carry"))
    if max_age is not None:
        hit = F.when(F.col("_t") - hit[matched] <= F.lit(max_age), hit)
    out = j.select(*[F.col(f"_left.{c}").alias(c) for c in lcols], hit.alias("_hit"))
    return out.select(*lcols, *[F.col(f"_hit.{v}").alias(v) for v in [matched, *values]])


def asof_small(left: DataFrame, steps: DataFrame, left_t: Column, step_t: Column, step_order, values,
               bucket: int = DAY_SECONDS, max_rows: int = 100_000, matched: str = "_matched_t") -> DataFrame:
    """Global (unkeyed) as-of lookup against a small step table, as validity ranges joined per bucket.

    Times are numbers in one unit; `bucket` is a day in that unit.
    """
    n = steps.limit(max_rows + 1).count()
    if n > max_rows:
        return asof_join(left, steps, [], left_t, step_t, step_order, values, bucket, None, matched)
    s = steps.select(step_t.alias("_from"), *[F.col(c) for c in step_order], *[F.col(v) for v in values])
    # A single ordered pass is fine here: the step table holds at most `max_rows` rows.
    w = Window.orderBy("_from", *step_order)
    r = s.withColumn("_to", F.lead("_from").over(w)).where(F.col("_to").isNull() | (F.col("_to") > F.col("_from")))
    ld = r.agg(F.max(F.floor(F.col("_from") / bucket))).first()[0]
    if ld is None:
        return left.select("*", F.lit(None).cast("bigint").alias(matched),
                           *[F.lit(None).cast(steps.schema[v].dataType).alias(v) for v in values])
    start_day = F.floor(F.col("_from") / bucket).cast("bigint")
    end_day = F.coalesce(F.floor((F.col("_to") - 1) / bucket).cast("bigint"), F.lit(int(ld)).cast("bigint"))
    r = r.withColumn("_day", F.explode(F.sequence(start_day, F.greatest(end_day, start_day))))
    # At most `max_rows` steps (checked above), each exploded over the days it
    # is valid: the range table is bounded by steps plus days spanned.
    ranges = F.broadcast(r.select("_day", "_from", "_to", *values))
    lcols = left.columns
    lt = left.select("*", left_t.alias("_lt"))
    lt = lt.withColumn("_day", F.least(F.floor(F.col("_lt") / bucket).cast("bigint"), F.lit(int(ld))))
    cond = ((lt["_day"] == ranges["_day"]) & (lt["_lt"] >= ranges["_from"])
            & (ranges["_to"].isNull() | (lt["_lt"] < ranges["_to"])))
    j = lt.join(ranges, cond, "left")
    return j.select(*[lt[c] for c in lcols], ranges["_from"].alias(matched), *[ranges[v] for v in values])

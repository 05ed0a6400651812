"""Display text: grouped prices, rupee amounts, quantities, horizon labels, trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Horizon labels such as "Next 6 Hours" / "Next 3 Days"; steps must lie in 1..30.
HORIZON_PATTERN = r"(?i)^\s*next\s+(\d+)\s+(hour|hours|day|days)\s*$"
MIN_STEPS, MAX_STEPS = 1, 30


def grouped_decimal_text(x: Column) -> Column:
    """Two decimals with comma thousands groups: 1234567.891 -> '1,234,567.89'."""
    return F.format_number(x, 2)


def amount_text(price: Column) -> Column:
    """'INR ' + price at most 2 decimals, trailing zeros dropped, Indian grouping; 'INR 0' for null, NaN, 0."""
    bad = price.isNull() | F.isnan(price) | (price == 0)
    fixed = F.format_string("%.2f", F.round(F.abs(price), 2))
    int_part = F.split_part(fixed, F.lit("."), F.lit(1))
    frac = F.regexp_replace(F.split_part(fixed, F.lit("."), F.lit(2)), "0+$", "")
    n = F.length(int_part)
    grouped = F.when(
        n > 3,
        F.concat(F.regexp_replace(F.regexp_extract(int_part, r"^(\d+)(\d{3})$", 1), r"(\d)(?=(\d{2})+$)", "$1,"),
                 F.lit(","), F.regexp_extract(int_part, r"(\d{3})$", 1))).otherwise(int_part)
    sign = F.when(price < 0, F.lit("-")).otherwise(F.lit(""))
    body = F.concat(sign, grouped, F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")))
    return F.when(bad, F.lit("INR 0")).otherwise(F.concat(F.lit("INR "), body))


def quantity_text(q: Column) -> Column:
    """Eight decimals without trailing zeros or a trailing point: 0.50000000 -> '0.5'."""
    s = F.format_string("%.8f", q)
    return F.when(q.isNotNull(), F.regexp_replace(F.regexp_replace(s, "0+$", ""), r"\.$", ""))


def parse_horizon(labels: DataFrame, col: str = "label") -> DataFrame:
    """Label -> unit ('hours'/'days'), steps (1..30), interval and validity."""
    t = F.col(col)
    steps = F.regexp_extract(t, HORIZON_PATTERN, 1).try_cast("int")
    unit_word = F.lower(F.regexp_extract(t, HORIZON_PATTERN, 2))
    unit = F.when(unit_word.startswith("hour"), "hours").when(unit_word.startswith("day"), "days")
    valid = unit.isNotNull() & steps.between(MIN_STEPS, MAX_STEPS)
    seconds = F.when(unit == "hours", steps * 3600).when(unit == "days", steps * 86400)
    return labels.select(
        "*", F.when(valid, unit).alias("unit"), F.when(valid, steps).alias("steps"),
        F.when(valid, F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))).alias("interval"),
        valid.alias("valid"))


# DuckDB reference SQL over `predictions` (labels built the same way as the job builds them).
PARSE_HORIZON_SQL = """
with p as (select id, timeframe, ((confidence % 31 + 31) % 31 + 1) as n from predictions),
l as (select id, case when timeframe = 'daily' then 'Next ' || n || ' Days' else 'Next ' || n || ' Hours' end as label,
             n from p),
v as (select id, label, case when label ilike '%hour%' then 'hours' else 'days' end as unit, n,
             n between 1 and 30 as valid from l)
select id, label, case when valid then unit end as unit, case when valid then n::int end as steps,
       case when valid then to_seconds(case when unit = 'hours' then n * 3600 else n * 86400 end) end as interval,
       valid
from v
"""

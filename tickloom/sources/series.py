"""Read an arbitrary price table as (time, value) by detecting its columns by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.parsing import instant_from_utc_text, to_number

# Column names tried for the time and the value, in this order (case-insensitive),
# before falling back to the first column whose name starts with one of them.
TIME_NAMES = ("timestamp", "date_utc", "date", "time", "datetime")
VALUE_NAMES = ("close", "price", "value")


def _pick(columns, names, given):
    if given is not None:
        return given
    lower = {c.lower(): c for c in columns}
    for n in names:
        if n in lower:
            return lower[n]
    for n in names:
        for c in columns:
            if c.lower().startswith(n):
                return c
    raise ValueError(f"no column among {names} in {list(columns)}")


def read_series(df: DataFrame, ts: str | None = None, target: str | None = None) -> DataFrame:
    """(ts, value) from a table whose time and price columns are found by name.

    Numeric time text is epoch seconds; other text is parsed as UTC dates.
    Rows whose time does not parse are dropped; the value is numeric or null.
    """
    tcol = _pick(df.columns, TIME_NAMES, ts)
    vcol = _pick(df.columns, VALUE_NAMES, target)
    t = F.col(tcol).cast("string")
    seconds = F.coalesce(to_number(t).try_cast("bigint"), F.unix_seconds(instant_from_utc_text(t)))
    out = df.select(seconds.alias("ts"), to_number(F.col(vcol).cast("string")).alias("value"))
    return out.where(F.col("ts").isNotNull())

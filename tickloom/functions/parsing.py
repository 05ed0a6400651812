"""Column expressions that turn landed text into typed values.

Every helper returns a Column and stays inside Spark's expression engine, so
it keeps whole-stage code generation and never depends on the session time
zone: instants are built from epoch arithmetic or explicit zone names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number text: optional sign, digits with an optional fraction, and an
# optional exponent ("123", "123.0", "-1.5e3", ".5").
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Date text layouts found in landed bar files, tried in this order (day first).
DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "dd-MM-yyyy HH:mm", "dd-MM-yyyy")



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


WHITE_SPACE = " \t\n\x0b\f\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c) -> Column:
    """Finite double from decimal text; anything else (empty, 'x', 'NaN', inf) is null."""
    t = F.trim(_col(c), F.lit(WHITE_SPACE))
    v = t.try_cast("double")
    return F.when(t.rlike(NUMBER_PATTERN) & (F.abs(v) < F.lit(float("inf"))), v)


def finite(c) -> Column:
    """The double value when it is neither null nor NaN nor infinite, else null."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x)


def to_epoch_seconds(c) -> Column:
    """Whole epoch seconds from numeric text, truncated toward zero ('123.0' -> 123)."""
    n = to_number(c)
    return F.when(F.abs(n) < F.lit(9.2e18), n.cast("bigint"))


def ntz_from_epoch(seconds) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ for epoch seconds, independent of the session zone."""
    return F.timestamp_add("SECOND", _col(seconds), _epoch_ntz())



def utc_text(seconds) -> Column:
    """'yyyy-MM-dd HH:mm:ss+00:00' for epoch seconds."""
    return F.concat(F.date_format(ntz_from_epoch(seconds), "yyyy-MM-dd HH:mm:ss"), F.lit("+00:00"))


def utc_naive_text(seconds) -> Column:
    """'yyyy-MM-dd HH:mm:ss' in UTC for epoch seconds."""
    return F.date_format(ntz_from_epoch(seconds), "yyyy-MM-dd HH:mm:ss")


def utc_date(seconds) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86400)).cast("int"))


def zone_offset_text(minutes) -> Column:
    """'+HH:mm' / '-HH:mm' for an offset in minutes."""
    m = _col(minutes)
    a = F.abs(m)
    return F.format_string("%s%02d:%02d", F.when(m < 0, F.lit("-")).otherwise(F.lit("+")),
                           (a / 60).cast("int"), (a % 60).cast("int"))


def local_text(seconds, zone: str) -> Column:
    """Wall-clock text of epoch seconds in `zone`, suffixed with that zone's offset."""
    utc = ntz_from_epoch(seconds)
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    offset = F.timestamp_diff("MINUTE", utc, local)
    return F.concat(F.date_format(local, "yyyy-MM-dd HH:mm:ss"), zone_offset_text(offset))


def instant_from_local_text(c, zone: str) -> Column:
    """Instant of naive local ISO text ('2024-01-01T05:30:00.123456') read in `zone`; null if unparseable."""
    ntz = F.trim(_col(c)).try_cast("timestamp_ntz")
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), ntz)
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), utc))


def instant_from_utc_text(c, formats=DATE_FORMATS) -> Column:
    """Instant of UTC date text, first matching layout wins; null when none matches.

    The text gets an explicit '+00:00' suffix so parsing never consults the
    session time zone.
    """
    t = F.concat(F.trim(_col(c), F.lit(WHITE_SPACE)), F.lit("+00:00"))
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(fmt + "XXX")) for fmt in formats])




def bucket_start(ts, unit: str) -> Column:
    """Start of the UTC hour or day holding an instant."""
    step = {"hour": 3_600_000_000, "day": 86_400_000_000}[unit]
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))

"""Data quality, profiling, inventory and retention reports over landed bar files.

Each report is one aggregation pass grouped by file path (partial
aggregation map-side, so a very large file costs no more than a small one
per task), plus small joins of per-file results.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.parsing import to_epoch_seconds, to_number
from tickloom.sources.bar_files import BAR_CELLS, folder_timeframe, is_merged, layer, resolve_coin, stem

# The sixteen bar expectations: six required columns exist and are non-null,
# and the four prices are at least 0.01.
REQUIRED = ("timestamp", "instrument", "open", "high", "low", "close")
PRICES = ("open", "high", "low", "close")
MIN_PRICE = 0.01
RETENTION_LABELS = ("raw_hourly", "raw_daily", "live_hourly", "live_daily", "archive_hourly", "archive_daily")


class QualityGateError(RuntimeError):
    """Raised when a validation gate finds failing files or missing artifacts."""


def _rule_stats(bar_files: DataFrame) -> DataFrame:
    """Per path: rows, non-null counts of required columns and failing counts of price rules."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in REQUIRED:
        aggs.append(F.count(c).alias(f"nn_{c}"))
    for c in PRICES:
        bad = F.col(c).isNotNull() & ~F.coalesce(to_number(c) >= MIN_PRICE, F.lit(False))
        aggs.append(F.count_if(bad).alias(f"bad_{c}"))
    aggs.append(F.count(to_number("close")).alias("n_close_num"))
    return bar_files.groupBy("path").agg(*aggs)


def _rules(stats: DataFrame) -> list[tuple[str, Column, Column]]:
    """(rule name, success, unexpected) in rule order."""
    rules = []
    for c in REQUIRED:
        rules.append((f"exists:{c}", F.col(f"nn_{c}") > 0, F.lit(0).cast("bigint")))
    for c in REQUIRED:
        nulls = F.col("rows") - F.col(f"nn_{c}")
        rules.append((f"not_null:{c}", (F.col(f"nn_{c}") > 0) & (nulls == 0), nulls))
    for c in PRICES:
        rules.append((f"min:{c}", (F.col(f"nn_{c}") > 0) & (F.col(f"bad_{c}") == 0), F.col(f"bad_{c}")))
    return rules


def check_expectations(bar_files: DataFrame) -> DataFrame:
    """One row per (path, rule) with success and the failing row count."""
    stats = _rule_stats(bar_files)
    rows = [F.struct(F.lit(n).alias("rule"), s.alias("success"), u.cast("bigint").alias("unexpected"))
            for n, s, u in _rules(stats)]
    return stats.select("path", F.explode(F.array(*rows)).alias("r")).select("path", "r.*")


def quality_report(bar_files: DataFrame) -> DataFrame:
    """One quality row per file: expectations, unique timestamps, usable close, failures."""
    stats = _rule_stats(bar_files)
    dup = (bar_files.where(F.col("timestamp").isNotNull()).groupBy("path", "timestamp").count()
           .groupBy("path").agg((F.max("count") > 1).alias("has_dup")))
    j = stats.join(dup, "path", "left").withColumn("close_has_values", F.col("n_close_num") > 0)
    rules = _rules(stats)
    exp_ok = F.lit(True)
    for _, s, _ in rules:
        exp_ok = exp_ok & s
    ts_unique = is_merged() | ~F.coalesce(F.col("has_dup"), F.lit(False))
    failed = F.array_compact(F.array(
        *[F.when(~s, F.lit(n)) for n, s, _ in rules],
        F.when(~ts_unique, F.lit("timestamp_unique")),
        F.when(~F.col("close_has_values"), F.lit("close_has_values"))))
    return j.select(
        "path", "rows", exp_ok.alias("expectations_success"), ts_unique.alias("timestamp_unique"),
        "close_has_values", (exp_ok & ts_unique & F.col("close_has_values")).alias("success"),
        F.array_join(failed, ";").alias("failed_expectations"))


def quality_gate(report: DataFrame) -> DataFrame:
    """Fail the run when any file fails; otherwise pass the report through."""
    bad = report.where(~F.col("success")).limit(5).collect()
    if bad:
        raise QualityGateError("quality gate failed: " + ", ".join(r["path"] for r in bad))
    return report


def profile_datasets(bar_files: DataFrame) -> DataFrame:
    """Per file: rows, populated columns, time range, span in days, close range."""
    ts = to_epoch_seconds("timestamp")
    close = to_number("close")
    g = bar_files.groupBy("path").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(c).alias(f"nn_{c}") for c in BAR_CELLS],
        F.min(ts).alias("min_time"), F.max(ts).alias("max_time"),
        F.min(close).alias("close_min"), F.max(close).alias("close_max"))
    populated = sum((F.when(F.col(f"nn_{c}") > 0, 1).otherwise(0) for c in BAR_CELLS), F.lit(0))
    return g.select(
        layer().alias("dataset"), "path", "rows", populated.cast("int").alias("populated"),
        "min_time", "max_time",
        F.round((F.col("max_time") - F.col("min_time")) / F.lit(86400.0), 2).alias("span_days"),
        "close_min", "close_max")


def inventory_summary(bar_files: DataFrame) -> DataFrame:
    """Files, lines and merged files per dataset and timeframe folder."""
    per_file = bar_files.groupBy("path").agg(F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy(layer().alias("dataset"), folder_timeframe().alias("timeframe")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"),
        F.count_if(is_merged()).alias("merged_files"))


def stored_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes and newest change per entry of a folder (a table, a layer, a model) and file type.

    Comes from the file listing alone; no file is opened. Hidden and empty files are left out.
    """
    f = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select(
        "path", "length", "modificationTime")
    below = F.split_part("path", F.lit(urlsplit(folder).path.rstrip("/") + "/"), F.lit(2))
    name = F.substring_index("path", "/", -1)
    return f.groupBy(F.split_part(below, F.lit("/"), F.lit(1)).alias("entry"),
                     F.when(name.contains("."), F.substring_index(name, ".", -1)).alias("file_type")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"), F.max("modificationTime").alias("changed_at"))


def series_inventory(ohlcv: DataFrame) -> DataFrame:
    g = ohlcv.groupBy("coin", "timeframe").agg(
        F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    return g.withColumn("span_days", F.bround((F.col("last_ts") - F.col("first_ts")) / F.lit(86400.0), 2))


def retention_check(bar_files: DataFrame, aliases: DataFrame) -> DataFrame:
    """For every known symbol and required layer/timeframe label: does a file exist, and its lines."""
    per_file = bar_files.groupBy("path").agg(F.count(F.lit(1)).alias("rows"))
    files = per_file.select("path", "rows", stem().alias("stem"),
                            F.concat_ws("_", layer(), folder_timeframe()).alias("label"))
    files = resolve_coin(files, aliases, "stem")
    have = files.groupBy("symbol", "label").agg(F.sum("rows").alias("rows"))
    expected = aliases.select("symbol").distinct().select(
        "symbol", F.explode(F.array(*[F.lit(x) for x in RETENTION_LABELS])).alias("label"))
    j = expected.join(have, ["symbol", "label"], "left")
    return j.select("symbol", "label", F.col("rows").isNotNull().alias("exists"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def retention_gate(report: DataFrame) -> DataFrame:
    missing = report.where(~F.col("exists")).limit(5).collect()
    if missing:
        raise QualityGateError("missing artifacts: " + ", ".join(f"{r['symbol']}/{r['label']}" for r in missing))
    return report


# DuckDB reference SQL over the serving table `ohlcv`.
SERIES_INVENTORY_SQL = """
select coin, timeframe, count(*) as rows, min(timestamp) as first_ts, max(timestamp) as last_ts,
       round_even((max(timestamp) - min(timestamp)) / 86400.0, 2) as span_days
from ohlcv group by coin, timeframe
"""


# Bar width in seconds per timeframe.
BAR_SECONDS = {"hourly": 3600, "daily": 86400}


def gap_report(ohlcv: DataFrame) -> DataFrame:
    """Missing bars per serving series: expected vs stored bars, number of holes and the longest one.

    Failed syncs leave holes in a series; this reports them without building
    the full calendar, from the distance between consecutive stored bars.
    """
    from pyspark.sql import Window

    from tickloom.operators.blocks import series_positions, with_context
    width = F.when(F.col("timeframe") == "hourly", F.lit(3600)).when(F.col("timeframe") == "daily", F.lit(86400))
    b = ohlcv.select("coin", "timeframe", "timestamp", width.alias("width")).where(F.col("width").isNotNull())
    b = with_context(series_positions(b, ["coin", "timeframe"], "timestamp"), before=1)
    w = Window.partitionBy("coin", "timeframe", "_blk").orderBy("pos")
    b = b.withColumn("_skip", F.floor((F.col("timestamp") - F.lag("timestamp").over(w)) / F.col("width")) - 1) \
        .where("_own")
    g = b.groupBy("coin", "timeframe").agg(
        F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.first("width").alias("width"), F.count_if(F.col("_skip") > 0).alias("gaps"),
        F.coalesce(F.max(F.when(F.col("_skip") > 0, F.col("_skip"))), F.lit(0)).cast("bigint").alias("longest_gap_bars"))
    expected = (F.floor((F.col("last_ts") - F.col("first_ts")) / F.col("width")) + 1).cast("bigint")
    return g.select("coin", "timeframe", "rows", "first_ts", "last_ts", expected.alias("expected"),
                    (expected - F.col("rows")).alias("missing"), "gaps", "longest_gap_bars")


def live_corrections(bar_files: DataFrame) -> DataFrame:
    """Per series, how many bars the live layer shares with the archive and how many it corrects.

    A correction is an overlapping bar whose close differs (as a number);
    the share tells how much an archive rewrite would change.
    """
    def layer_bars(name):
        rows = bar_files.where(layer() == name).select(
            F.upper(stem()).alias("coin"), F.regexp_extract(F.col("path"), r"_(daily|hourly)\.csv$", 1).alias("timeframe"),
            to_epoch_seconds("timestamp").alias("ts"), to_number("close").alias("close"), "line_no", "path")
        rows = rows.where(F.col("ts").isNotNull())
        return rows.groupBy("coin", "timeframe", "ts").agg(
            F.max_by("close", F.struct("line_no", "path")).alias(f"{name}_close"))

    both = layer_bars("archive").join(layer_bars("live"), ["coin", "timeframe", "ts"])
    differs = ~F.coalesce(F.col("archive_close") == F.col("live_close"), F.lit(False))
    g = both.groupBy("coin", "timeframe").agg(F.count(F.lit(1)).alias("overlap"), F.count_if(differs).alias("corrected"))
    return g.withColumn("corrected_share", F.col("corrected") / F.col("overlap"))

INVENTORY_SUMMARY_SQL = """
with f as (select path, count(*) as rows from bar_files group by path)
select regexp_extract(path, '(^|/)data/([^/]+)/', 2) as dataset,
       regexp_extract(path, '(^|/)data/[^/]+/([^/]+)/', 2) as timeframe,
       count(*) as files, sum(rows)::bigint as rows,
       count(*) filter (where contains(lower(regexp_extract(path, '([^/]*)$', 1)), 'merged')) as merged_files
from f group by 1, 2
"""

SERIES_GAPS_SQL = """
with b as (select coin, timeframe, timestamp,
                  case timeframe when 'hourly' then 3600 when 'daily' then 86400 end as width from ohlcv),
d as (select *, floor((timestamp - lag(timestamp) over (partition by coin, timeframe order by timestamp)) / width) - 1
                as skip from b where width is not null)
select coin, timeframe, count(*) as rows, min(timestamp) as first_ts, max(timestamp) as last_ts,
       (floor((max(timestamp) - min(timestamp)) / any_value(width)) + 1)::bigint as expected,
       (floor((max(timestamp) - min(timestamp)) / any_value(width)) + 1)::bigint - count(*) as missing,
       count(*) filter (where skip > 0) as gaps, coalesce(max(skip) filter (where skip > 0), 0)::bigint as longest_gap_bars
from d group by coin, timeframe
"""

PROFILE_DATASETS_SQL = """
with b as (select *, {ts} as tsn, {close} as cn from bar_files)
select regexp_extract(path, '(^|/)data/([^/]+)/', 2) as dataset, path, count(*) as rows,
       ((count(unit) > 0)::int + (count(timestamp) > 0)::int + (count(type) > 0)::int + (count(market) > 0)::int
        + (count(instrument) > 0)::int + (count(open) > 0)::int + (count(high) > 0)::int + (count(low) > 0)::int
        + (count(close) > 0)::int + (count(volume) > 0)::int + (count(date) > 0)::int + (count(date_utc) > 0)::int
        + (count(date_ist) > 0)::int + (count(cryptocurrency) > 0)::int)::int as populated,
       min(tsn) as min_time, max(tsn) as max_time, round((max(tsn) - min(tsn)) / 86400.0, 2) as span_days,
       min(cn) as close_min, max(cn) as close_max
from b group by path
"""

CHECK_EXPECTATIONS_SQL = """
with s as (select path, count(*) as rows,
                  count(timestamp) as nn_timestamp, count(instrument) as nn_instrument, count(open) as nn_open,
                  count(high) as nn_high, count(low) as nn_low, count(close) as nn_close,
                  count(*) filter (where open is not null and coalesce({open} >= 0.01, false) = false) as bad_open,
                  count(*) filter (where high is not null and coalesce({high} >= 0.01, false) = false) as bad_high,
                  count(*) filter (where low is not null and coalesce({low} >= 0.01, false) = false) as bad_low,
                  count(*) filter (where close is not null and coalesce({close} >= 0.01, false) = false) as bad_close
           from bar_files group by path)
select path, 'exists:' || c as rule, nn > 0 as success, 0::bigint as unexpected
from s, (select unnest(['timestamp','instrument','open','high','low','close']) as c) cs,
     lateral (select case c when 'timestamp' then nn_timestamp when 'instrument' then nn_instrument
                            when 'open' then nn_open when 'high' then nn_high when 'low' then nn_low
                            else nn_close end as nn)
union all
select path, 'not_null:' || c, nn > 0 and rows - nn = 0, (rows - nn)::bigint
from s, (select unnest(['timestamp','instrument','open','high','low','close']) as c) cs,
     lateral (select case c when 'timestamp' then nn_timestamp when 'instrument' then nn_instrument
                            when 'open' then nn_open when 'high' then nn_high when 'low' then nn_low
                            else nn_close end as nn)
union all
select path, 'min:' || c, nn > 0 and bad = 0, bad::bigint
from s, (select unnest(['open','high','low','close']) as c) cs,
     lateral (select case c when 'open' then nn_open when 'high' then nn_high when 'low' then nn_low
                            else nn_close end as nn,
                     case c when 'open' then bad_open when 'high' then bad_high when 'low' then bad_low
                            else bad_close end as bad)
"""

def _with_numbers(sql: str) -> str:
    from tickloom.operators.cleaning import _sql_number, _sql_seconds
    return sql.format(ts=_sql_seconds("timestamp"), close=_sql_number("close"), open=_sql_number("open"),
                      high=_sql_number("high"), low=_sql_number("low"))


PROFILE_DATASETS_SQL = _with_numbers(PROFILE_DATASETS_SQL)
CHECK_EXPECTATIONS_SQL = _with_numbers(CHECK_EXPECTATIONS_SQL)

RETENTION_CHECK_SQL = """
with f as (select path, count(*) as rows,
                  regexp_replace(regexp_replace(regexp_extract(path, '([^/]*)$', 1), '(?i)\\.csv$', ''),
                                 '_(daily|hourly)$', '') as stem,
                  regexp_extract(path, '(^|/)data/([^/]+)/', 2) || '_' || regexp_extract(path, '(^|/)data/[^/]+/([^/]+)/', 2)
                    as label
           from bar_files group by path),
a as (select lower(trim(alias)) as k, arg_min(symbol, alias) as symbol from instrument_aliases group by 1),
h as (select coalesce(a.symbol, upper(f.stem)) as symbol, f.label, sum(f.rows) as rows
      from f left join a on lower(trim(f.stem)) = a.k group by 1, 2),
e as (select s.symbol, l.label from (select distinct symbol from instrument_aliases) s,
        (select unnest(['raw_hourly', 'raw_daily', 'live_hourly', 'live_daily', 'archive_hourly', 'archive_daily'])
           as label) l)
select e.symbol, e.label, h.rows is not null as exists, coalesce(h.rows, 0)::bigint as rows
from e left join h on h.symbol = e.symbol and h.label = e.label
"""

QUALITY_REPORT_SQL = _with_numbers("""
with s as (select path, count(*) as rows,
                  count(timestamp) as nt, count(instrument) as ni, count(open) as no, count(high) as nh,
                  count(low) as nl, count(close) as nc,
                  count(*) filter (where open is not null and coalesce({open} >= 0.01, false) = false) as bo,
                  count(*) filter (where high is not null and coalesce({high} >= 0.01, false) = false) as bh,
                  count(*) filter (where low is not null and coalesce({low} >= 0.01, false) = false) as bl,
                  count(*) filter (where close is not null and coalesce({close} >= 0.01, false) = false) as bc,
                  count({close}) as usable
           from bar_files group by path),
d as (select path, max(n) > 1 as has_dup from (select path, timestamp, count(*) as n from bar_files
                                                where timestamp is not null group by 1, 2) group by path),
r as (select s.*, coalesce(d.has_dup, false) as has_dup,
             contains(lower(regexp_extract(s.path, '([^/]*)$', 1)), 'merged') as merged from s left join d using (path)),
f as (select *, list_filter([
        case when nt = 0 then 'exists:timestamp' end, case when ni = 0 then 'exists:instrument' end,
        case when no = 0 then 'exists:open' end, case when nh = 0 then 'exists:high' end,
        case when nl = 0 then 'exists:low' end, case when nc = 0 then 'exists:close' end,
        case when nt = 0 or rows > nt then 'not_null:timestamp' end,
        case when ni = 0 or rows > ni then 'not_null:instrument' end,
        case when no = 0 or rows > no then 'not_null:open' end, case when nh = 0 or rows > nh then 'not_null:high' end,
        case when nl = 0 or rows > nl then 'not_null:low' end, case when nc = 0 or rows > nc then 'not_null:close' end,
        case when no = 0 or bo > 0 then 'min:open' end, case when nh = 0 or bh > 0 then 'min:high' end,
        case when nl = 0 or bl > 0 then 'min:low' end, case when nc = 0 or bc > 0 then 'min:close' end],
        lambda x: x is not null) as failed_rules from r)
select path, rows, len(failed_rules) = 0 as expectations_success, merged or not has_dup as timestamp_unique,
       usable > 0 as close_has_values,
       len(failed_rules) = 0 and (merged or not has_dup) and usable > 0 as success,
       array_to_string(list_concat(failed_rules,
                                   list_filter([case when not (merged or not has_dup) then 'timestamp_unique' end,
                                                case when usable = 0 then 'close_has_values' end],
                                               lambda x: x is not null)), ';') as failed_expectations
from f
""")

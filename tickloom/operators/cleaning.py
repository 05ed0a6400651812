"""Cleaning, keying and merging of landed bar files.

The rules: text cells become numbers (null when unparseable), incomplete
rows are dropped, prices under the floor are dropped, and the bar key
(coin, timeframe, ts) is enforced keeping the last line of the files.
Keyed dedup uses `max_by` over a struct so Spark pre-aggregates map-side
before the shuffle instead of sorting whole partitions for `row_number`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.parsing import (instant_from_utc_text, local_text, ntz_from_epoch, to_epoch_seconds,
                                        to_number, utc_text)
from tickloom.sources.bar_files import (file_name, is_merged, layer, raw_unmerged, resolve_coin, stem,
                                        suffix_timeframe)

PRICES = ("open", "high", "low", "close")
IST = "Asia/Kolkata"


def keep_one(df: DataFrame, keys, order, last: bool = True) -> DataFrame:
    """One row per `keys`: the row with the greatest (or least) `order` struct."""
    cols = [c for c in df.columns if c not in keys]
    pick = F.max_by if last else F.min_by
    agg = df.groupBy(*keys).agg(pick(F.struct(*cols), F.struct(*order)).alias("_row"))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def coerce_numeric(bar_files: DataFrame) -> DataFrame:
    """Numeric ts (whole seconds) and OHLC for every line that has all five."""
    typed = bar_files.select(
        "path", "line_no", to_epoch_seconds("timestamp").alias("ts"),
        *[to_number(c).alias(c) for c in PRICES])
    return typed.dropna(subset=["ts", *PRICES])


def price_floor(bar_files: DataFrame, columns=PRICES, floor: float = 1.0) -> DataFrame:
    """Raw-layer lines whose chosen columns all read as numbers at least `floor`."""
    raw = bar_files.where(layer() == "raw")
    typed = raw.select("path", "line_no", *[to_number(c).alias(c) for c in set(PRICES) | set(columns)])
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & (F.col(c) >= floor)
    return typed.where(cond).select("path", "line_no", *PRICES)


def parse_dates(bar_files: DataFrame) -> DataFrame:
    """Date text parsed as UTC in the known layouts, day first; failures dropped."""
    parsed = bar_files.where(F.col("date").isNotNull()).select(
        "path", "line_no", instant_from_utc_text("date").alias("parsed"))
    return parsed.where(F.col("parsed").isNotNull())


def series_name(bar_files: DataFrame) -> DataFrame:
    paths = bar_files.select("path").distinct()
    return paths.select("path", F.upper(stem()).alias("name"), suffix_timeframe().alias("timeframe"))


def resolve_instruments(bar_files: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct file stems mapped to their canonical symbol."""
    stems = bar_files.select(stem().alias("stem")).distinct()
    return resolve_coin(stems, aliases, "stem").select("stem", "symbol", "known")


def _resolved_raw(bar_files: DataFrame, aliases: DataFrame) -> DataFrame:
    """Raw unmerged lines with stem, resolved coin and suffix timeframe.

    The stem is a per-line expression and the alias table is broadcast after a
    size check, so resolving is a map-side hash join: a file holding a large
    share of the lines never concentrates in one task.
    """
    raw = raw_unmerged(bar_files).withColumn("stem", stem()).withColumn("timeframe", suffix_timeframe())
    return resolve_coin(raw, aliases, "stem")


def keyed_raw_bars(bar_files: DataFrame, aliases: DataFrame) -> DataFrame:
    """Raw lines with coin, timeframe and numeric ts / prices / volume."""
    r = _resolved_raw(bar_files, aliases)
    return r.select(
        F.col("symbol").alias("coin"), "timeframe", "path", "line_no", "stem", "display_name",
        to_epoch_seconds("timestamp").alias("ts"),
        *[to_number(c).alias(c) for c in (*PRICES, "volume")],
        F.col("close").alias("close_text"),
    )


def dedup_bars(bar_files: DataFrame, aliases: DataFrame, keep: str = "last") -> DataFrame:
    """One raw bar per (coin, timeframe, ts): greatest (path, line_no) for 'last', least for 'first'."""
    b = keyed_raw_bars(bar_files, aliases).where(F.col("ts").isNotNull())
    b = b.select("coin", "timeframe", "ts", "path", "line_no", F.col("close_text").alias("close"))
    return keep_one(b, ["coin", "timeframe", "ts"], ["path", "line_no"], last=(keep == "last"))


def cleaned_bars(bar_files: DataFrame, aliases: DataFrame, floor: float = 1.0) -> DataFrame:
    """Coerce, floor, then keep the last line per key — in that order.

    Columns: coin, timeframe, ts, open, high, low, close, volume, display_name.
    """
    b = keyed_raw_bars(bar_files, aliases).dropna(subset=["ts", *PRICES])
    for c in PRICES:
        b = b.where(F.col(c) >= floor)
    b = b.select("coin", "timeframe", "ts", *PRICES, "volume", "display_name", "line_no", "path")
    return keep_one(b, ["coin", "timeframe", "ts"], ["line_no", "path"]).drop("line_no", "path")


def clean_bar_files(bar_files: DataFrame, aliases: DataFrame) -> DataFrame:
    """The cleaned layer: one bar per (coin, timeframe, ts) with UTC and IST text."""
    c = cleaned_bars(bar_files, aliases)
    return c.select("coin", "timeframe", "ts", *PRICES,
                    utc_text("ts").alias("date_utc"), local_text("ts", IST).alias("date_ist"))


def write_layer(df: DataFrame, path: str, partition_cols=("timeframe", "coin")) -> None:
    """Write a bar layer, overwriting only the partitions present in `df`.

    Dynamic partition overwrite keeps every other coin and timeframe intact,
    so re-running a job for some series never touches the rest. Tasks take
    ranges of series and time: a long series is written by several of them.
    """
    (df.repartitionByRange(*partition_cols, "ts")
       .sortWithinPartitions(*partition_cols, "ts")
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .parquet(path))


def conform_bars(bar_files: DataFrame, aliases: DataFrame) -> DataFrame:
    """Cleaned bars in the fixed serving layout."""
    c = cleaned_bars(bar_files, aliases)
    return c.select(
        "ts",
        F.concat(F.col("coin"), F.lit("-USD")).alias("instrument"),
        "timeframe",
        F.when(F.col("timeframe") == "hourly", "HOUR").when(F.col("timeframe") == "daily", "DAY").alias("unit"),
        *PRICES, "volume",
        F.date_format(ntz_from_epoch("ts"), "yyyy-MM-dd").alias("date"),
        utc_text("ts").alias("date_utc"),
        local_text("ts", IST).alias("date_ist"),
        F.coalesce("display_name", "coin").alias("cryptocurrency"),
    )


def merge_panel(bar_files: DataFrame, aliases: DataFrame) -> DataFrame:
    """All raw per-coin lines as one panel tagged with coin and display name; nothing cleaned."""
    r = _resolved_raw(bar_files, aliases)
    return r.select(
        F.col("symbol").alias("coin"), "timeframe",
        F.coalesce("display_name", F.upper("stem")).alias("cryptocurrency"),
        "path", "line_no", to_epoch_seconds("timestamp").alias("ts_num"),
        "open", "high", "low", "close", "date",
    )


def panel_order():
    return [F.col("ts_num").asc_nulls_last(), F.col("coin"), F.col("path"), F.col("line_no")]


#: The merged panel is sorted and written by one task per this many rows.
ROWS_PER_EXPORT = 1_000_000


def export_panel(panel: DataFrame, path: str, files_per_timeframe: int = 1) -> None:
    """Merged CSV per timeframe, rows sorted by time then coin.

    The default writes one file per timeframe, as downstream readers expect;
    a larger `files_per_timeframe` range-partitions the sort so the export is
    written by that many tasks, each file holding a consecutive time range.
    """
    if files_per_timeframe <= 1:
        ordered = panel.repartition("timeframe").sortWithinPartitions("timeframe", *panel_order())
    else:
        ordered = panel.repartitionByRange(files_per_timeframe, "timeframe", *panel_order()) \
            .sortWithinPartitions("timeframe", *panel_order())
    ordered.write.mode("overwrite").partitionBy("timeframe").option("header", True).csv(path)


def sort_key_seconds(ts_text: Column, date_text: Column) -> Column:
    """Numeric timestamp text, else the date text parsed as UTC, in epoch seconds."""
    return F.coalesce(to_epoch_seconds(ts_text), F.unix_seconds(instant_from_utc_text(date_text)))


def sort_panel(bar_files: DataFrame) -> DataFrame:
    """Export rank of merged-file lines: by time (nulls last), display name, path, line."""
    from tickloom.operators.ranking import global_rank

    merged = bar_files.where(is_merged()).select(
        "path", "line_no", sort_key_seconds(F.col("timestamp"), F.col("date")).alias("sort_ts"),
        "cryptocurrency")
    order = [F.col("sort_ts").asc_nulls_last(), F.col("cryptocurrency").asc_nulls_first(),
             F.col("path"), F.col("line_no")]
    return global_rank(merged, order, "rank")


def _series_layer(bar_files: DataFrame, name: str) -> DataFrame:
    rows = bar_files.where(layer() == name)
    return rows.select(F.upper(stem()).alias("coin"), suffix_timeframe().alias("timeframe"),
                       to_epoch_seconds("timestamp").alias("ts"), "close", "line_no", "path"
                       ).where(F.col("ts").isNotNull())


def archive_merge(bar_files: DataFrame) -> DataFrame:
    """Fold live bars into the archive: live wins ties; series without new bars stay as they were.

    `added` counts live timestamps the archive lacks; only series with added > 0
    are rewritten (see `write_archive`).
    """
    hist = keep_one(_series_layer(bar_files, "archive"), ["coin", "timeframe", "ts"], ["line_no", "path"])
    live = keep_one(_series_layer(bar_files, "live"), ["coin", "timeframe", "ts"], ["line_no", "path"])
    # Grouping keeps series whose timeframe is unknown (null), which an equi-join would drop.
    rows = hist.withColumn("in_h", F.lit(True)).unionByName(live.withColumn("in_l", F.lit(True)), allowMissingColumns=True)
    both = rows.groupBy("coin", "timeframe", "ts").agg(
        F.max(F.when(F.col("in_h"), F.col("close"))).alias("h_close"), F.max("in_h").alias("in_h"),
        F.max(F.when(F.col("in_l"), F.col("close"))).alias("l_close"), F.max("in_l").alias("in_l"))
    added = both.groupBy(F.col("coin").alias("c"), F.col("timeframe").alias("t")).agg(
        F.count_if(F.col("in_l") & F.col("in_h").isNull()).alias("added"))
    j = both.join(added, F.col("coin").eqNullSafe(F.col("c")) & F.col("timeframe").eqNullSafe(F.col("t")))
    rewrite = F.col("added") > 0
    kept = j.where(F.when(rewrite, F.lit(True)).otherwise(F.col("in_h").isNotNull()))
    from_live = rewrite & F.col("in_l").isNotNull()
    return kept.select("coin", "timeframe", "ts",
                       F.when(from_live, F.col("l_close")).otherwise(F.col("h_close")).alias("close"),
                       F.coalesce(from_live, F.lit(False)).alias("from_live"),
                       F.col("added").cast("bigint").alias("added"))


def write_archive(merged: DataFrame, path: str) -> None:
    """Rewrite only the series that gained bars (dynamic partition overwrite)."""
    write_layer(merged.where(F.col("added") > 0), path)


def promote_live(bar_files: DataFrame, aliases: DataFrame, series=None) -> DataFrame:
    """Live layer after publishing the cleaned raw series in `series` (default: all cleaned)."""
    clean = cleaned_bars(bar_files, aliases).select("coin", "timeframe", "ts", "close")
    live_rows = bar_files.where(layer() == "live").withColumn("stem", stem()) \
        .withColumn("timeframe", suffix_timeframe())
    live = resolve_coin(live_rows, aliases, "stem").select(
        F.col("symbol").alias("coin"), "timeframe", to_epoch_seconds("timestamp").alias("ts"),
        to_number("close").alias("close"), "line_no", "path").where(F.col("ts").isNotNull())
    live = keep_one(live, ["coin", "timeframe", "ts"], ["line_no", "path"]).drop("line_no", "path")
    if series is None:
        chosen = clean.select("coin", "timeframe").distinct()
    else:
        spark = bar_files.sparkSession
        chosen = spark.createDataFrame([tuple(s) for s in series], "coin string, timeframe string")
    promoted = clean.join(chosen, ["coin", "timeframe"], "left_semi").withColumn("promoted", F.lit(True))
    untouched = live.join(chosen, ["coin", "timeframe"], "left_anti").withColumn("promoted", F.lit(False))
    return promoted.unionByName(untouched)



# DuckDB reference SQL (session time zone UTC) over `bar_files` and `instrument_aliases`.
def _sql_number(x: str) -> str:
    return (f"(case when regexp_full_match(trim({x}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"and isfinite(try_cast(trim({x}) as double)) then try_cast(trim({x}) as double) end)")


def _sql_seconds(x: str) -> str:
    return f"(case when abs({_sql_number(x)}) < 9.2e18 then trunc({_sql_number(x)})::bigint end)"


RAW_LINES_SQL = f"""
with f as (select *, regexp_extract(path, '([^/]*)$', 1) as fname,
                  regexp_extract(path, '(^|/)data/([^/]+)/', 2) as layer from bar_files),
s as (select *, regexp_replace(regexp_replace(fname, '(?i)\\.csv$', ''), '_(daily|hourly)$', '') as stem,
             nullif(regexp_extract(regexp_replace(fname, '(?i)\\.csv$', ''), '_(daily|hourly)$', 1), '') as tf
      from f where layer = 'raw' and not contains(lower(fname), 'merged')),
a as (select lower(trim(alias)) as k, arg_min(symbol, alias) as symbol, arg_min(display_name, alias) as display_name
      from instrument_aliases group by 1)
select coalesce(a.symbol, upper(s.stem)) as coin, s.tf as timeframe, s.path, s.line_no, s.stem, a.display_name,
       {_sql_seconds('s.timestamp')} as ts, {_sql_number('s.open')} as open, {_sql_number('s.high')} as high,
       {_sql_number('s.low')} as low, {_sql_number('s.close')} as close, s.close as close_text
from s left join a on lower(trim(s.stem)) = a.k
"""

COERCE_NUMERIC_SQL = f"""
select * from (select path, line_no, {_sql_seconds('timestamp')} as ts, {_sql_number('open')} as open,
                      {_sql_number('high')} as high, {_sql_number('low')} as low, {_sql_number('close')} as close
               from bar_files)
where ts is not null and open is not null and high is not null and low is not null and close is not null
"""

DEDUP_BARS_SQL = f"""
select coin, timeframe, ts, path, line_no, close_text as close from (
  select *, row_number() over (partition by coin, timeframe, ts order by path desc, line_no desc) as rn
  from ({RAW_LINES_SQL}) where ts is not null) where rn = 1
"""

CLEAN_BAR_FILES_SQL = f"""
select coin, timeframe, ts, open, high, low, close,
       strftime(to_timestamp(ts), '%Y-%m-%d %H:%M:%S') || '+00:00' as date_utc,
       strftime(to_timestamp(ts) at time zone 'Asia/Kolkata', '%Y-%m-%d %H:%M:%S') || '+05:30' as date_ist
from (select *, row_number() over (partition by coin, timeframe, ts order by line_no desc, path desc) as rn
      from ({RAW_LINES_SQL})
      where ts is not null and open >= 1 and high >= 1 and low >= 1 and close >= 1)
where rn = 1
"""

MERGE_PANEL_SQL = f"""
select r.coin, r.timeframe, coalesce(r.display_name, upper(r.stem)) as cryptocurrency, r.path, r.line_no,
       r.ts as ts_num, b.open, b.high, b.low, b.close, b.date
from ({RAW_LINES_SQL}) r join bar_files b on b.path = r.path and b.line_no = r.line_no
"""

ARCHIVE_MERGE_SQL = f"""
with f as (select *, regexp_extract(path, '(^|/)data/([^/]+)/', 2) as layer,
                  regexp_replace(regexp_extract(path, '([^/]*)$', 1), '(?i)\\.csv$', '') as base from bar_files),
s as (select layer, upper(regexp_replace(base, '_(daily|hourly)$', '')) as coin,
             nullif(regexp_extract(base, '_(daily|hourly)$', 1), '') as timeframe,
             {_sql_seconds('timestamp')} as ts, close, line_no, path
      from f where layer in ('archive', 'live')),
k as (select * from (select *, row_number() over (partition by layer, coin, timeframe, ts
                                                   order by line_no desc, path desc) as rn
                     from s where ts is not null) where rn = 1),
h as (select * from k where layer = 'archive'), l as (select * from k where layer = 'live'),
b as (select coalesce(h.coin, l.coin) as coin, coalesce(h.timeframe, l.timeframe) as timeframe,
             coalesce(h.ts, l.ts) as ts, h.close as h_close, l.close as l_close,
             h.ts is not null as in_h, l.ts is not null as in_l
      from h full join l on h.coin = l.coin and h.timeframe is not distinct from l.timeframe and h.ts = l.ts),
a as (select coin, timeframe, count(*) filter (where in_l and not in_h) as added from b group by 1, 2)
select b.coin, b.timeframe, b.ts,
       case when a.added > 0 and b.in_l then b.l_close else b.h_close end as close,
       a.added > 0 and b.in_l as from_live, a.added::bigint as added
from b join a on b.coin = a.coin and b.timeframe is not distinct from a.timeframe
where a.added > 0 or b.in_h
"""

SORT_PANEL_SQL = f"""
with m as (select path, line_no, cryptocurrency,
                  coalesce({_sql_seconds('timestamp')},
                           epoch(coalesce(try_strptime(trim(date), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(date), '%Y-%m-%d'),
                                          try_strptime(trim(date), '%d-%m-%Y %H:%M'), try_strptime(trim(date), '%d-%m-%Y')))::bigint
                  ) as sort_ts
           from bar_files where contains(lower(regexp_extract(path, '([^/]*)$', 1)), 'merged'))
select path, line_no, sort_ts, cryptocurrency,
       row_number() over (order by sort_ts asc nulls last, cryptocurrency asc nulls first, path, line_no) as rank
from m
"""

SERIES_NAME_SQL = """
with p as (select distinct path, regexp_replace(regexp_extract(path, '([^/]*)$', 1), '(?i)\\.csv$', '') as base
           from bar_files)
select path, upper(regexp_replace(base, '_(daily|hourly)$', '')) as name,
       nullif(regexp_extract(base, '_(daily|hourly)$', 1), '') as timeframe
from p
"""

RESOLVE_INSTRUMENTS_SQL = """
with s as (select distinct regexp_replace(regexp_replace(regexp_extract(path, '([^/]*)$', 1), '(?i)\\.csv$', ''),
                                          '_(daily|hourly)$', '') as stem from bar_files),
a as (select lower(trim(alias)) as k, arg_min(symbol, alias) as symbol from instrument_aliases group by 1)
select s.stem, coalesce(a.symbol, upper(s.stem)) as symbol, a.k is not null as known
from s left join a on lower(trim(s.stem)) = a.k
"""

PRICE_FLOOR_SQL = f"""
select path, line_no, open, high, low, close from (
  select path, line_no, {_sql_number('open')} as open, {_sql_number('high')} as high, {_sql_number('low')} as low,
         {_sql_number('close')} as close
  from bar_files where regexp_extract(path, '(^|/)data/([^/]+)/', 2) = 'raw')
where open >= 1 and high >= 1 and low >= 1 and close >= 1
"""

PARSE_DATES_SQL = """
select * from (
  select path, line_no,
         coalesce(try_strptime(trim(date), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(date), '%Y-%m-%d'),
                  try_strptime(trim(date), '%d-%m-%Y %H:%M'), try_strptime(trim(date), '%d-%m-%Y')) as parsed
  from bar_files where date is not null)
where parsed is not null
"""

CONFORM_BARS_SQL = f"""
with c as (select * from (select *, row_number() over (partition by coin, timeframe, ts
                                                        order by line_no desc, path desc) as rn
                          from ({RAW_LINES_SQL})
                          where ts is not null and open >= 1 and high >= 1 and low >= 1 and close >= 1) where rn = 1),
v as (select path, line_no, {_sql_number('volume')} as volume from bar_files)
select c.ts, c.coin || '-USD' as instrument, c.timeframe,
       case c.timeframe when 'hourly' then 'HOUR' when 'daily' then 'DAY' end as unit,
       c.open, c.high, c.low, c.close, v.volume,
       strftime(to_timestamp(c.ts), '%Y-%m-%d') as date,
       strftime(to_timestamp(c.ts), '%Y-%m-%d %H:%M:%S') || '+00:00' as date_utc,
       strftime(to_timestamp(c.ts) at time zone 'Asia/Kolkata', '%Y-%m-%d %H:%M:%S') || '+05:30' as date_ist,
       coalesce(c.display_name, c.coin) as cryptocurrency
from c join v on v.path = c.path and v.line_no = c.line_no
"""

PROMOTE_LIVE_SQL = f"""
with c as (select coin, timeframe, ts, close from (
             select *, row_number() over (partition by coin, timeframe, ts order by line_no desc, path desc) as rn
             from ({RAW_LINES_SQL})
             where ts is not null and open >= 1 and high >= 1 and low >= 1 and close >= 1) where rn = 1),
f as (select *, regexp_extract(path, '(^|/)data/([^/]+)/', 2) as layer,
             regexp_replace(regexp_extract(path, '([^/]*)$', 1), '(?i)\\.csv$', '') as base from bar_files),
a as (select lower(trim(alias)) as k, arg_min(symbol, alias) as symbol from instrument_aliases group by 1),
l0 as (select coalesce(a.symbol, upper(regexp_replace(f.base, '_(daily|hourly)$', ''))) as coin,
              nullif(regexp_extract(f.base, '_(daily|hourly)$', 1), '') as timeframe,
              {_sql_seconds('f.timestamp')} as ts, {_sql_number('f.close')} as close, f.line_no, f.path
       from f left join a on lower(trim(regexp_replace(f.base, '_(daily|hourly)$', ''))) = a.k
       where f.layer = 'live'),
l as (select coin, timeframe, ts, close from (
        select *, row_number() over (partition by coin, timeframe, ts order by line_no desc, path desc) as rn
        from l0 where ts is not null) where rn = 1),
s as (select distinct coin, timeframe from c)
select coin, timeframe, ts, close, true as promoted from c
union all
select l.coin, l.timeframe, l.ts, l.close, false from l
where not exists (select 1 from s where s.coin = l.coin and s.timeframe is not distinct from l.timeframe)
"""

"""Serving-table sync: cursors, new bars, upserts, snapshots and history backfill."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.parsing import utc_naive_text
from tickloom.operators.cleaning import keep_one
from tickloom.sources.storage import list_names, read_text, write_text
from tickloom.sources.tables import cut
from tickloom.sources.pages import DEFAULT_MARKET, DEFAULT_TYPE, coin_of_instrument, parse_bar_pages

# Sync defaults: now = 2025-01-01T00:00:00Z; short series restart 100 days back.
DEFAULT_NOW = 1735689600
LOOKBACK_SECONDS = 100 * 86_400
MIN_ROWS_FOR_CURSOR = 65
KEY = ("coin", "timeframe", "timestamp")
PRICES = ("open", "high", "low", "close")


def sync_cursor(ohlcv: DataFrame, now: int = DEFAULT_NOW) -> DataFrame:
    g = ohlcv.groupBy("coin", "timeframe").agg(F.count(F.lit(1)).alias("rows"), F.max("timestamp").alias("last_ts"))
    cursor = F.when(F.col("rows") > MIN_ROWS_FOR_CURSOR, F.col("last_ts")).otherwise(F.lit(now - LOOKBACK_SECONDS))
    return g.select("coin", "timeframe", "rows", "last_ts", cursor.cast("bigint").alias("cursor"))


def page_bars(pages: DataFrame) -> DataFrame:
    """Index-page bars with coin, complete prices and a timestamp, plus their page order."""
    b = parse_bar_pages(pages)
    b = b.select(coin_of_instrument(F.col("instrument")).alias("coin"), "timeframe", "ts", *PRICES,
                 "page_id", "pos", "fetched_at")
    return b.dropna(subset=["ts", *PRICES]).where(F.col("coin").isNotNull() & (F.col("coin") != ""))


def latest_page_bars(pages: DataFrame) -> DataFrame:
    """One bar per (coin, timeframe, ts): the latest fetched page, then greatest page_id, then last position."""
    return keep_one(page_bars(pages), ["coin", "timeframe", "ts"], ["fetched_at", "page_id", "pos"])


def new_bars(pages: DataFrame, ohlcv: DataFrame, now: int = DEFAULT_NOW) -> DataFrame:
    """Incoming bars strictly newer than their series cursor."""
    cur = sync_cursor(ohlcv, now).select("coin", "timeframe", "cursor")
    inc = latest_page_bars(pages)
    j = inc.join(cur, ["coin", "timeframe"], "left")
    cursor = F.coalesce(F.col("cursor"), F.lit(now - LOOKBACK_SECONDS))
    return j.where(F.col("ts") > cursor).select("coin", "timeframe", "ts", *PRICES, "page_id")


def new_ids(rows: DataFrame, target: DataFrame, group, order: str) -> DataFrame:
    """Give rows fresh ids above the target's greatest id, numbered by (`group`, `order`).

    Ids are positions in a total order, computed in two levels (positions
    inside each group, plus offsets carried over one row per group), so they
    are dense, unique and the same when a lost partition is recomputed.
    `order` is numeric and unique within a group.
    """
    from pyspark.sql import Window

    from tickloom.operators.blocks import series_positions
    group = list(group)
    top = target.agg(F.max("id")).first()[0] or 0
    pos = series_positions(rows, group, order)
    sizes = pos.select(*group, "rows").distinct()
    before = Window.orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_goff"))
    out = pos.join(offsets, group)
    return out.withColumn("id", F.lit(int(top)) + 1 + F.col("_goff") + F.col("pos")).drop("_goff", "pos", "rows")


def upsert_bars(ohlcv: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert or replace bars on (coin, timeframe, timestamp); ids of existing keys are kept.

    `updates` has coin, timeframe, ts and prices, one row per key. Existing
    rows take the update's prices (left join); keys the table lacks are found
    with an anti join and only those get new ids.
    """
    u = updates.select("coin", "timeframe", F.col("ts").alias("timestamp"), *PRICES)
    t = ohlcv.select("id", *KEY, *PRICES, "date")
    j = t.alias("t").join(u.alias("u"), list(KEY), "left")
    hit = F.col("u.open").isNotNull() | F.col("u.close").isNotNull() | F.col("u.high").isNotNull() \
        | F.col("u.low").isNotNull()
    old = j.select(
        F.col("t.id").alias("id"), *KEY,
        *[F.when(hit, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in PRICES],
        F.when(hit, utc_naive_text(F.col("timestamp"))).otherwise(F.col("t.date")).alias("date"))
    added = u.join(t.select(*KEY), list(KEY), "left_anti").withColumn("date", utc_naive_text(F.col("timestamp")))
    # Numbering reads the new keys twice; cut the lineage once so pages are not re-parsed.
    fresh = new_ids(cut(added), ohlcv, ["coin", "timeframe"], "timestamp")
    return old.unionByName(fresh.select(*old.columns))


def sync_serving_bars(pages: DataFrame, ohlcv: DataFrame, now: int = DEFAULT_NOW) -> DataFrame:
    """Whole sync: parse pages, keep bars past each cursor, insert them; `inserted` per series."""
    nb = new_bars(pages, ohlcv, now)
    t = ohlcv.select("id", *KEY, *PRICES)
    ins = nb.select("coin", "timeframe", F.col("ts").alias("timestamp"), *PRICES) \
        .join(t.select(*KEY), list(KEY), "left_anti")
    ins = new_ids(cut(ins), ohlcv, ["coin", "timeframe"], "timestamp")
    table = t.unionByName(ins.select(*t.columns))
    counts = ins.groupBy("coin", "timeframe").agg(F.count(F.lit(1)).alias("inserted"))
    return table.join(counts, ["coin", "timeframe"], "left").select(
        *KEY, *PRICES, F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"), "id")


def backfill_history(pages: DataFrame, rate: float = 1.0, floor: float = 1.0):
    """Full history per (coin, timeframe) from overlapping index pages.

    Returns (raw, cleaned): raw keeps the first-seen bar per key (by page
    fetched_at, page_id, position) with TYPE and MARKET defaults; cleaned then
    drops bars with a missing price or close below the floor. Prices are
    multiplied by `rate`, volume unchanged.
    """
    b = parse_bar_pages(pages).select(
        coin_of_instrument(F.col("instrument")).alias("coin"), "timeframe", "ts",
        F.coalesce("type", F.lit(DEFAULT_TYPE)).alias("type"),
        F.coalesce("market", F.lit(DEFAULT_MARKET)).alias("market"),
        *PRICES, "volume", "fetched_at", "page_id", "pos").where(F.col("ts").isNotNull())
    raw = keep_one(b, ["coin", "timeframe", "ts"], ["fetched_at", "page_id", "pos"], last=False) \
        .drop("fetched_at", "page_id", "pos")
    raw = raw.select("coin", "timeframe", "ts", "type", "market",
                     *[(F.col(c) * F.lit(rate)).alias(c) for c in PRICES], "volume")
    cleaned = raw.dropna(subset=list(PRICES)).where(F.col("close") >= floor * rate)
    return raw, cleaned


# -- snapshots ---------------------------------------------------------------

def current_snapshot(spark: SparkSession, table_root: str):
    """Path of the newest committed snapshot of a table, or None."""
    log = f"{table_root.rstrip('/')}/_log"
    versions = sorted(n for n in list_names(spark, log) if n.endswith(".json") and not n.startswith("."))
    if not versions:
        return None
    return json.loads(read_text(spark, f"{log}/{versions[-1]}"))["path"]


def write_snapshot(df: DataFrame, table_root: str, batch: str) -> str:
    """Write `df` as a new snapshot folder, then switch the table to it by a log entry.

    A snapshot is never overwritten and never the folder being read, so a
    reader of the previous snapshot is unaffected; the log records which batch
    produced each version, and a batch already applied is not applied again.
    """
    spark = df.sparkSession
    root = table_root.rstrip("/")
    log = f"{root}/_log"
    done = sorted(n for n in list_names(spark, log) if n.endswith(".json") and not n.startswith("."))
    for name in done:
        entry = json.loads(read_text(spark, f"{log}/{name}"))
        if entry.get("batch") == batch:
            return entry["path"]
    import uuid

    version = int(done[-1].split(".")[0]) + 1 if done else 0
    path = f"{root}/v{version:08d}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    if not write_text(spark, f"{log}/{version:08d}.json", json.dumps({"version": version, "batch": batch, "path": path})):
        raise RuntimeError(f"another writer committed version {version} of {root} first")
    return path


def _page_bars_sql() -> str:
    from tickloom.operators.cleaning import _sql_number, _sql_seconds

    def field(name):
        return f"json_extract_string(el, '$.{name}')"
    return f"""
with p as (select page_id, timeframe, fetched_at, body from bar_pages
           where provider = 'index' and http_status = 200 and json_valid(body)),
e as (select *, case when json_type(body, '$.Data') = 'ARRAY' then json_extract(body, '$.Data')
                     when json_type(body, '$.Data.Data') = 'ARRAY' then json_extract(body, '$.Data.Data')
                     when json_type(body, '$.data') = 'ARRAY' then json_extract(body, '$.data') end as arr from p),
u as (select page_id, timeframe, fetched_at, arr, unnest(range(json_array_length(arr)::bigint)) as pos
      from e where arr is not null),
x as (select *, json_extract(arr, '$[' || pos || ']') as el from u)
select page_id, timeframe, {_sql_seconds(field('TIMESTAMP'))} as ts, {field('INSTRUMENT')} as instrument,
       {field('UNIT')} as unit, {field('TYPE')} as type, {field('MARKET')} as market,
       {_sql_number(field('OPEN'))} as open, {_sql_number(field('HIGH'))} as high, {_sql_number(field('LOW'))} as low,
       {_sql_number(field('CLOSE'))} as close, {_sql_number(field('VOLUME'))} as volume, pos::int as pos, fetched_at
from x
"""


# DuckDB reference SQL over `bar_pages` and `ohlcv`.
PARSE_BAR_PAGES_SQL = f"select * exclude (fetched_at) from ({_page_bars_sql()})"

NEW_BARS_SQL = f"""
with b as (select upper(split_part(instrument, '-', 1)) as coin, timeframe, ts, open, high, low, close, page_id, pos,
                  fetched_at
           from ({_page_bars_sql()})
           where ts is not null and open is not null and high is not null and low is not null and close is not null
             and coalesce(upper(split_part(instrument, '-', 1)), '') <> ''),
k as (select * from (select *, row_number() over (partition by coin, timeframe, ts
                                                   order by fetched_at desc, page_id desc, pos desc) as rn from b)
      where rn = 1),
c as (select coin, timeframe, case when count(*) > 65 then max(timestamp) else 1735689600 - 8640000 end as cursor
      from ohlcv group by 1, 2)
select k.coin, k.timeframe, k.ts, k.open, k.high, k.low, k.close, k.page_id
from k left join c on k.coin = c.coin and k.timeframe = c.timeframe
where k.ts > coalesce(c.cursor, 1735689600 - 8640000)
"""

BACKFILL_HISTORY_SQL = f"""
with b as (select upper(split_part(instrument, '-', 1)) as coin, timeframe, ts, coalesce(type, '267') as type,
                  coalesce(market, 'cadli') as market, open, high, low, close, volume, fetched_at, page_id, pos
           from ({_page_bars_sql()}) where ts is not null),
k as (select * from (select *, row_number() over (partition by coin, timeframe, ts
                                                   order by fetched_at, page_id, pos) as rn from b) where rn = 1)
select coin, timeframe, ts, type, market, open, high, low, close, volume from k
where open is not null and high is not null and low is not null and close is not null and close >= 1
"""

SYNC_CURSOR_SQL = """
select coin, timeframe, count(*) as rows, max(timestamp) as last_ts,
       case when count(*) > 65 then max(timestamp) else 1735689600 - 8640000 end as cursor
from ohlcv group by coin, timeframe
"""

PARSE_KLINES_SQL = """
with p as (select page_id, instrument as symbol, timeframe, body from bar_pages
           where provider = 'exchange' and http_status = 200 and json_valid(body) and json_type(body) = 'ARRAY'),
u as (select page_id, symbol, timeframe, body, unnest(range(json_array_length(body)::bigint)) as pos from p),
k as (select page_id, symbol, timeframe, pos, json_extract(body, '$[' || pos || ']') as c from u),
n as (select page_id, symbol, timeframe, pos, c, json_array_length(c) as len from k where json_type(c) = 'ARRAY'),
f as (select page_id, symbol, timeframe, pos::int as pos, len,
             [json_extract_string(c, '$[' || i || ']') for i in range(least(len, 9)::bigint)] as v from n)
select page_id, symbol, timeframe, pos,
       make_timestamp(try_cast(trunc(try_cast(v[1] as double)) as bigint) * 1000) as ts,
       try_cast(v[2] as double) as open, try_cast(v[3] as double) as high, try_cast(v[4] as double) as low,
       try_cast(v[5] as double) as close, try_cast(v[6] as double) as volume,
       case when len >= 9 then try_cast(trunc(try_cast(v[9] as double)) as bigint) end as trades
from f
where len >= 6 and try_cast(v[5] as double) is not null and isfinite(try_cast(v[5] as double))
  and try_cast(v[5] as double) <> 0
"""

SYNC_SERVING_BARS_SQL = f"""
with nb as ({NEW_BARS_SQL}),
ins as (select nb.coin, nb.timeframe, nb.ts as timestamp, nb.open, nb.high, nb.low, nb.close
        from nb anti join ohlcv o on o.coin = nb.coin and o.timeframe = nb.timeframe and o.timestamp = nb.ts),
t as (select coin, timeframe, timestamp, open, high, low, close from ohlcv union all select * from ins),
c as (select coin, timeframe, count(*) as inserted from ins group by 1, 2)
select t.coin, t.timeframe, t.timestamp, t.open, t.high, t.low, t.close, coalesce(c.inserted, 0)::bigint as inserted
from t left join c on c.coin = t.coin and c.timeframe = t.timeframe
"""

# A single batch of pages synced into the serving table (the stream's result when all pages arrive at once).
STREAM_SYNC_SQL = f"""
select coin, timeframe, timestamp, open, high, low, close from ({SYNC_SERVING_BARS_SQL})
"""

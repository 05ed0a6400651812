"""Per-series operators over the serving bar table (coin, timeframe, timestamp).

A series is unique on its bar timestamp, so one series holds at most
(time span / bar width) rows however much data there is: the windows here
partition by (coin, timeframe) and stay bounded, while the number of series
spreads the work across tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.parsing import finite
from tickloom.operators.blocks import BLOCK_ROWS, series_positions, with_context
from tickloom.operators.ranking import top_k

SERIES = ("coin", "timeframe")
WINDOW = 60
HORIZON = 1
CONTEXT = 100
# Momentum fallback: mean of the last nine one-step differences.
MOMENTUM_LAG = 9
NOISE_SHARE = 0.1
# Confidence from volatility: clamp(95 - 3·v, 50, 95) over the newest 60 closes.
CONF_BASE, CONF_SLOPE, CONF_MIN, CONF_MAX, CONF_DEFAULT_VOL = 95.0, 3.0, 50, 95, 10.0


def closes(ohlcv: DataFrame, extra=()) -> DataFrame:
    """Rows with a usable close, their 0-based position in time order and the series' row count."""
    c = ohlcv.select(*SERIES, "timestamp", finite("close").alias("close"), *extra).where(F.col("close").isNotNull())
    return series_positions(c, SERIES, "timestamp")


def _block_window(frame_rows=None):
    w = Window.partitionBy(*SERIES, "_blk").orderBy("pos")
    return w if frame_rows is None else w.rowsBetween(*frame_rows)


def volatility(std: Column, mean: Column) -> Column:
    return F.when(mean <= 0, F.lit(CONF_DEFAULT_VOL)).otherwise(F.lit(100.0) * std / mean)


def confidence(v: Column) -> Column:
    score = F.bround(F.lit(CONF_BASE) - F.lit(CONF_SLOPE) * v, 0)
    return F.least(F.greatest(score, F.lit(CONF_MIN)), F.lit(CONF_MAX)).cast("int")


def momentum(last: Column, lagged: Column) -> Column:
    return last + (last - lagged) / F.lit(float(MOMENTUM_LAG))


def trend(change_pct: Column) -> Column:
    return (F.when(change_pct > 2, "bullish").when(change_pct < -2, "bearish")
            .when(change_pct.isNotNull(), "neutral"))


def newest(ohlcv: DataFrame, n: int) -> DataFrame:
    """The newest `n` usable closes per series, rn = 1 for the newest."""
    c = ohlcv.select(*SERIES, "timestamp", finite("close").alias("close")).where(F.col("close").isNotNull())
    return top_k(c, SERIES, [F.col("timestamp").desc()], n, "rn")


def latest_context(ohlcv: DataFrame, n: int = CONTEXT) -> DataFrame:
    """Newest `n` closes per series, oldest first, and the newest timestamp."""
    top = newest(ohlcv, n)
    g = top.groupBy(*SERIES).agg(F.sort_array(F.collect_list(F.struct("timestamp", "close"))).alias("pts"),
                                 F.max("timestamp").alias("last_ts"))
    return g.select(*SERIES, "last_ts", F.transform("pts", lambda p: p["close"]).alias("closes"))


def volatility_confidence(ohlcv: DataFrame, n: int = WINDOW) -> DataFrame:
    top = newest(ohlcv, n)
    g = top.groupBy(*SERIES).agg(F.count("close").cast("int").alias("n"),
                                 F.stddev_pop("close").alias("sd"), F.avg("close").alias("mean"))
    v = volatility(F.col("sd"), F.col("mean"))
    return g.select(*SERIES, "n", v.alias("volatility"), confidence(v).alias("confidence"))


def seeded_normal(seed: int, *key: str) -> Column:
    """A standard normal number that depends on the seed and the key columns alone (Box-Muller on two hashes)."""
    u = [(F.pmod(F.xxhash64(F.lit(seed), F.lit(part), *key), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52)) for part in (0, 1)]
    return F.sqrt(-2.0 * F.log(u[0])) * F.cos(2.0 * math.pi * u[1])


def momentum_forecast(ohlcv: DataFrame, seed: int | None = None) -> DataFrame:
    """last + (last - close nine positions earlier) / 9 for series with at least 10 closes.

    With `seed`, noise is added: a tenth of the deviation of the newest 60 closes, times a normal number that
    stays the same for a series and its newest bar, however the table is partitioned.
    """
    top = newest(ohlcv, MOMENTUM_LAG + 1 if seed is None else WINDOW)
    g = top.groupBy(*SERIES).agg(
        F.count("close").alias("n"),
        F.max(F.when(F.col("rn") == 1, F.col("timestamp"))).alias("last_ts"),
        F.max(F.when(F.col("rn") == 1, F.col("close"))).alias("last_close"),
        F.max(F.when(F.col("rn") == MOMENTUM_LAG + 1, F.col("close"))).alias("lagged"),
        F.stddev_pop("close").alias("sd"))
    forecast = momentum(F.col("last_close"), F.col("lagged"))
    if seed is not None:
        forecast = forecast + F.lit(NOISE_SHARE) * F.col("sd") * seeded_normal(seed, *SERIES, "last_ts")
    return g.where(F.col("n") >= MOMENTUM_LAG + 1).select(*SERIES, "last_ts", "last_close", forecast.alias("forecast"))


def rolling_confidence(ohlcv: DataFrame, n: int = WINDOW, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Confidence at every bar with n - 1 earlier bars, over the n bars ending there."""
    c = with_context(closes(ohlcv, extra=("id",)), block_rows=block_rows, before=n - 1)
    w = _block_window((-(n - 1), 0))
    r = c.select("id", *SERIES, "pos", "_own",
                 F.stddev_pop("close").over(w).alias("sd"), F.avg("close").over(w).alias("mean"))
    v = volatility(F.col("sd"), F.col("mean"))
    return r.where(F.col("_own") & (F.col("pos") >= n - 1)).select("id", *SERIES, v.alias("volatility"),
                                                                   confidence(v).alias("confidence"))


def minmax_scale(ohlcv: DataFrame) -> DataFrame:
    """(close - lo) / (hi - lo) per series; a zero range counts as 1. Parameters kept for the inverse."""
    c = ohlcv.select("id", *SERIES, finite("close").alias("close")).where(F.col("close").isNotNull())
    params = c.groupBy(*SERIES).agg(F.min("close").alias("lo"), F.max("close").alias("hi"))
    j = c.join(params, list(SERIES))
    rng = F.col("hi") - F.col("lo")
    scaled = (F.col("close") - F.col("lo")) / F.when(rng == 0, F.lit(1.0)).otherwise(rng)
    return j.select("id", *SERIES, scaled.alias("scaled"), "lo", "hi")


def inverse_scale(scaled: Column, lo: Column, hi: Column) -> Column:
    rng = hi - lo
    return lo + scaled * F.when(rng == 0, F.lit(1.0)).otherwise(rng)


def make_windows(ohlcv: DataFrame, window: int = WINDOW, horizon: int = HORIZON,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Supervised samples by row position: `window` past closes -> next `horizon` closes."""
    c = with_context(closes(ohlcv), block_rows=block_rows, before=window, after=horizon - 1)
    past = F.collect_list("close").over(_block_window((-window, -1)))
    ahead = F.collect_list("close").over(_block_window((0, horizon - 1)))
    s = c.select(*SERIES, F.col("timestamp").alias("target_ts"), "pos", "_own", past.alias("x"), ahead.alias("y"))
    return s.where(F.col("_own") & (F.col("pos") >= window) & (F.size("y") == horizon)).drop("pos", "_own")


def _split(i: Column, n: Column, val: float = 0.15, test: float = 0.15) -> Column:
    n_test = F.greatest(F.lit(1), F.floor(n * test))
    n_val = F.greatest(F.lit(1), F.floor((n - n_test) * val))
    return (F.when(i < n - n_val - n_test, "train").when(i < n - n_test, "val").otherwise("test"))


def samples(ohlcv: DataFrame, window: int = WINDOW, horizon: int = HORIZON, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Sample index, count and split per target bar, with momentum inputs (no arrays built)."""
    c = with_context(closes(ohlcv), block_rows=block_rows, before=MOMENTUM_LAG + 1, after=horizon - 1)
    w = _block_window()
    s = c.select(*SERIES, "timestamp", "pos", "close", "rows", "_own",
                 F.lag("close", 1).over(w).alias("c_last"),
                 F.lag("close", MOMENTUM_LAG + 1).over(w).alias("c_lag"),
                 F.lead("pos", horizon - 1).over(w).alias("end_pos"))
    s = s.where(F.col("_own") & (F.col("pos") >= window) & F.col("end_pos").isNotNull())
    n_samples = F.col("rows") - window - horizon + 1
    i = F.col("pos") - window
    return s.select(*SERIES, F.col("timestamp").alias("target_ts"), "close", "c_last", "c_lag",
                    _split(i, n_samples).alias("set"))


def chronological_split(ohlcv: DataFrame) -> DataFrame:
    return samples(ohlcv).select(*SERIES, "target_ts", "set")


def _errors(pred: Column, y: Column):
    err = pred - y
    return [F.sqrt(F.avg(err * err)), F.avg(F.abs(err)),
            F.lit(100.0) * F.avg(F.abs(err) / F.greatest(F.abs(y), F.lit(1e-8)))]


def forecast_metrics(ohlcv: DataFrame) -> DataFrame:
    """Holdout RMSE, MAE and MAPE of the momentum forecast per series, validation and test sets."""
    s = samples(ohlcv).withColumn("pred", momentum(F.col("c_last"), F.col("c_lag")))
    aggs = []
    for name in ("val", "test"):
        sel = F.col("set") == name
        rmse, mae, mape = _errors(F.when(sel, F.col("pred")), F.when(sel, F.col("close")))
        aggs += [rmse.alias(f"{name}_rmse"), mae.alias(f"{name}_mae"), mape.alias(f"{name}_mape")]
    return s.groupBy(*SERIES).agg(*aggs)


def score_errors(df: DataFrame, by, pred: str = "y_pred", y: str = "y_true") -> DataFrame:
    rmse, mae, mape = _errors(F.col(pred), F.col(y))
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), rmse.alias("rmse"), mae.alias("mae"),
                               mape.alias("mape"))


def momentum_backtest(ohlcv: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One-step-ahead momentum errors over each series' whole history (positions >= 10)."""
    c = with_context(closes(ohlcv), block_rows=block_rows, before=MOMENTUM_LAG + 1)
    w = _block_window()
    p = c.select(*SERIES, "pos", "_own", F.col("close").alias("y"),
                 momentum(F.lag("close", 1).over(w), F.lag("close", MOMENTUM_LAG + 1).over(w)).alias("pred"))
    p = p.where(F.col("_own") & (F.col("pos") >= MOMENTUM_LAG + 1))
    rmse, mae, mape = _errors(F.col("pred"), F.col("y"))
    return p.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n"), rmse.alias("rmse"), mae.alias("mae"),
                                  mape.alias("mape"))


def eligible_series(ohlcv: DataFrame, window: int = WINDOW, horizon: int = HORIZON,
                    min_windows: int = 100, serve_rows: int = WINDOW) -> DataFrame:
    c = ohlcv.select(*SERIES, finite("close").alias("close")).where(F.col("close").isNotNull())
    g = c.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("rows"))
    windows = F.greatest(F.col("rows") - window - horizon + 1, F.lit(0))
    enough_rows = F.col("rows") >= window + horizon + 20
    trainable = enough_rows & (windows >= min_windows)
    return g.select(*SERIES, "rows", windows.cast("bigint").alias("windows"), trainable.alias("trainable"),
                    (F.col("rows") >= serve_rows).alias("servable"),
                    F.when(trainable, F.lit(None).cast("string"))
                     .when(~enough_rows, "too_few_rows").otherwise("too_few_windows").alias("reason"))


def chart_series(ohlcv: DataFrame, n: int = 24) -> DataFrame:
    """Last min(n, 30) closes at 2 decimals, labelled by position, forecast on the last point."""
    points = min(max(n, 1), 30)
    top = newest(ohlcv, max(points, MOMENTUM_LAG + 1))
    per = top.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("have"),
        F.max(F.when(F.col("rn") == 1, F.col("close"))).alias("last"),
        F.max(F.when(F.col("rn") == MOMENTUM_LAG + 1, F.col("close"))).alias("lagged"))
    pts = top.where(F.col("rn") <= points).join(per, list(SERIES))
    shown = F.least(F.col("have"), F.lit(points))
    pos = (shown - F.col("rn") + 1).cast("int")
    label = (F.when(F.col("timeframe") == "hourly", F.concat(pos.cast("string"), F.lit(" h")))
             .when(F.col("timeframe") == "daily", F.concat(F.lit("Day "), pos.cast("string"), F.lit(" "))))
    predicted = F.when((F.col("rn") == 1) & F.col("lagged").isNotNull(), momentum(F.col("last"), F.col("lagged")))
    return pts.select(*SERIES, pos.alias("pos"), label.alias("label"), F.round("close", 2).alias("actual"),
                      predicted.alias("predicted"))


def with_times(ohlcv: DataFrame, zone: str = "Asia/Kolkata") -> DataFrame:
    """UTC date, UTC text and local text with offset for each bar's epoch seconds."""
    from tickloom.functions.parsing import local_text, utc_date, utc_text
    return ohlcv.select("id", utc_date(F.col("timestamp")).alias("utc_date"), utc_text("timestamp").alias("utc_text"),
                        local_text("timestamp", zone).alias("local_text"))


def select_series(ohlcv: DataFrame, aliases: DataFrame, coins: str = "all", freq: str = "both") -> DataFrame:
    """Serving rows of the requested symbols or aliases and timeframes, unchanged."""
    items = [c.strip().upper() for c in coins.split(",") if c.strip()] if coins.strip().lower() != "all" else None
    frames = ["hourly", "daily"] if freq == "both" else [freq]
    rows = ohlcv.where(F.col("timeframe").isin(frames))
    if items is None:
        return rows.select("id", "coin", "timeframe", "timestamp", "close")
    via_alias = aliases.where(F.upper(F.trim("alias")).isin(items)).select(F.upper(F.trim("symbol")).alias("sel"))
    wanted = via_alias.union(rows.sparkSession.createDataFrame([(i,) for i in items], "sel string")).distinct()
    from tickloom.sources.tables import bounded_broadcast
    keyed = rows.withColumn("sel", F.upper(F.trim("coin")))
    return keyed.join(bounded_broadcast(wanted), "sel", "left_semi").select("id", "coin", "timeframe", "timestamp",
                                                                             "close")


# DuckDB reference SQL over the serving table `ohlcv`.
MOMENTUM_FORECAST_SQL = """
with c as (
  select coin, timeframe, timestamp, close,
         row_number() over (partition by coin, timeframe order by timestamp desc) as rn,
         count(*) over (partition by coin, timeframe) as n
  from ohlcv where close is not null and not isnan(close))
select coin, timeframe, max(case when rn = 1 then timestamp end) as last_ts,
       max(case when rn = 1 then close end) as last_close,
       max(case when rn = 1 then close end)
         + (max(case when rn = 1 then close end) - max(case when rn = 10 then close end)) / 9.0 as forecast
from c where n >= 10 group by coin, timeframe
"""

VOLATILITY_CONFIDENCE_SQL = """
with c as (
  select coin, timeframe, close,
         row_number() over (partition by coin, timeframe order by timestamp desc) as rn
  from ohlcv where close is not null and not isnan(close)),
g as (select coin, timeframe, count(*)::int as n, stddev_pop(close) as sd, avg(close) as m
      from c where rn <= 60 group by coin, timeframe),
v as (select coin, timeframe, n, case when m <= 0 then 10.0 else 100.0 * sd / m end as volatility from g)
select coin, timeframe, n, volatility,
       least(greatest(round_even(95 - 3 * volatility, 0), 50), 95)::int as confidence from v
"""

ELIGIBLE_SERIES_SQL = """
with g as (select coin, timeframe, count(*) as rows from ohlcv
           where close is not null and not isnan(close) group by coin, timeframe)
select coin, timeframe, rows, greatest(rows - 60, 0) as windows,
       rows >= 81 and greatest(rows - 60, 0) >= 100 as trainable, rows >= 60 as servable,
       case when rows >= 81 and greatest(rows - 60, 0) >= 100 then null
            when rows < 81 then 'too_few_rows' else 'too_few_windows' end as reason
from g
"""

MOMENTUM_BACKTEST_SQL = """
with c as (
  select coin, timeframe, close,
         row_number() over (partition by coin, timeframe order by timestamp) - 1 as pos,
         lag(close, 1) over (partition by coin, timeframe order by timestamp) as c1,
         lag(close, 10) over (partition by coin, timeframe order by timestamp) as c10
  from ohlcv where close is not null and not isnan(close)),
p as (select coin, timeframe, close as y, c1 + (c1 - c10) / 9.0 as pred from c where pos >= 10)
select coin, timeframe, count(*) as n, sqrt(avg((pred - y) * (pred - y))) as rmse, avg(abs(pred - y)) as mae,
       100.0 * avg(abs(pred - y) / greatest(abs(y), 1e-8)) as mape
from p group by coin, timeframe
"""

CHRONOLOGICAL_SPLIT_SQL = """
with c as (
  select coin, timeframe, timestamp,
         row_number() over (partition by coin, timeframe order by timestamp) - 1 as pos,
         count(*) over (partition by coin, timeframe) as rows
  from ohlcv where close is not null and not isnan(close)),
s as (select coin, timeframe, timestamp as target_ts, pos - 60 as i, rows - 60 as n from c where pos >= 60),
k as (select *, greatest(1, floor(0.15 * n)) as n_test from s),
k2 as (select *, greatest(1, floor(0.15 * (n - n_test))) as n_val from k)
select coin, timeframe, target_ts,
       case when i < n - n_val - n_test then 'train' when i < n - n_test then 'val' else 'test' end as set
from k2
"""

MINMAX_SCALE_SQL = """
with c as (select id, coin, timeframe, close from ohlcv where close is not null and not isnan(close)),
p as (select coin, timeframe, min(close) as lo, max(close) as hi from c group by 1, 2)
select c.id, c.coin, c.timeframe,
       (c.close - p.lo) / case when p.hi - p.lo = 0 then 1.0 else p.hi - p.lo end as scaled, p.lo, p.hi
from c join p using (coin, timeframe)
"""

ROLLING_CONFIDENCE_SQL = """
with c as (select id, coin, timeframe, close,
                  row_number() over w - 1 as pos,
                  stddev_pop(close) over (w rows between 59 preceding and current row) as sd,
                  avg(close) over (w rows between 59 preceding and current row) as m
           from ohlcv where close is not null and not isnan(close)
           window w as (partition by coin, timeframe order by timestamp)),
v as (select id, coin, timeframe, case when m <= 0 then 10.0 else 100.0 * sd / m end as volatility
      from c where pos >= 59)
select id, coin, timeframe, volatility, least(greatest(round_even(95 - 3 * volatility, 0), 50), 95)::int as confidence
from v
"""

FORECAST_METRICS_SQL = """
with c as (select coin, timeframe, close,
                  row_number() over w - 1 as pos, count(*) over (partition by coin, timeframe) as rows,
                  lag(close, 1) over w as c1, lag(close, 10) over w as c10
           from ohlcv where close is not null and not isnan(close)
           window w as (partition by coin, timeframe order by timestamp)),
s as (select coin, timeframe, close as y, c1 + (c1 - c10) / 9.0 as pred, pos - 60 as i, rows - 60 as n
      from c where pos >= 60),
k as (select *, greatest(1, floor(0.15 * n)) as n_test from s),
k2 as (select *, greatest(1, floor(0.15 * (n - n_test))) as n_val from k),
l as (select *, case when i < n - n_val - n_test then 'train' when i < n - n_test then 'val' else 'test' end as st
      from k2)
select coin, timeframe,
       sqrt(avg((pred - y) ^ 2) filter (where st = 'val')) as val_rmse,
       avg(abs(pred - y)) filter (where st = 'val') as val_mae,
       100.0 * avg(abs(pred - y) / greatest(abs(y), 1e-8)) filter (where st = 'val') as val_mape,
       sqrt(avg((pred - y) ^ 2) filter (where st = 'test')) as test_rmse,
       avg(abs(pred - y)) filter (where st = 'test') as test_mae,
       100.0 * avg(abs(pred - y) / greatest(abs(y), 1e-8)) filter (where st = 'test') as test_mape
from l group by coin, timeframe
"""

LATEST_CONTEXT_SQL = """
with c as (select coin, timeframe, timestamp, close,
                  row_number() over (partition by coin, timeframe order by timestamp desc) as rn
           from ohlcv where close is not null)
select coin, timeframe, max(timestamp) as last_ts, list(close order by timestamp) as closes
from c where rn <= 100 group by coin, timeframe
"""

CHART_SERIES_SQL = """
with c as (select coin, timeframe, timestamp, close,
                  row_number() over (partition by coin, timeframe order by timestamp desc) as rn,
                  count(*) over (partition by coin, timeframe) as n
           from ohlcv where close is not null),
s as (select *, max(case when rn = 1 then close end) over (partition by coin, timeframe) as last,
             max(case when rn = 10 then close end) over (partition by coin, timeframe) as lagged from c)
select coin, timeframe, (least(n, 24) - rn + 1)::int as pos,
       case timeframe when 'hourly' then (least(n, 24) - rn + 1)::varchar || ' h'
                      when 'daily' then 'Day ' || (least(n, 24) - rn + 1)::varchar || ' ' end as label,
       round(close, 2) as actual,
       case when rn = 1 and lagged is not null then last + (last - lagged) / 9.0 end as predicted
from s where rn <= 24
"""

FEATURE_SOURCE_SQL = """
with h as (select coin, timestamp, open, high, low, close,
                  row_number() over (partition by coin order by timestamp desc) as rn
           from ohlcv where timeframe = 'hourly' and open is not null and high is not null and low is not null
             and close is not null and not isnan(open) and not isnan(high) and not isnan(low) and not isnan(close))
select coin as instrument, to_timestamp(timestamp) as event_time, open::float as open, high::float as high,
       low::float as low, close::float as close, null::float as volume
from h where rn <= 500
"""

WITH_TIMES_SQL = """
select id, cast(to_timestamp(timestamp) as date) as utc_date,
       strftime(to_timestamp(timestamp), '%Y-%m-%d %H:%M:%S') || '+00:00' as utc_text,
       strftime(to_timestamp(timestamp) at time zone 'Asia/Kolkata', '%Y-%m-%d %H:%M:%S') || '+05:30' as local_text
from ohlcv
"""

MATERIALIZE_FEATURES_SQL = f"""
select instrument, event_time, open, high, low, close from (
  select *, row_number() over (partition by instrument order by event_time desc) as rn from ({FEATURE_SOURCE_SQL}))
where rn = 1
"""

SELECT_SERIES_SQL = """
select id, coin, timeframe, timestamp, close from ohlcv where timeframe in ('hourly', 'daily')
"""

MAKE_WINDOWS_SQL = """
with c as (select coin, timeframe, timestamp, close, row_number() over w - 1 as pos,
                  list(close) over (w rows between 60 preceding and 1 preceding) as x,
                  list(close) over (w rows between current row and current row) as y
           from ohlcv where close is not null and not isnan(close)
           window w as (partition by coin, timeframe order by timestamp))
select coin, timeframe, timestamp as target_ts, x, y from c where pos >= 60
"""


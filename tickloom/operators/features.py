"""Feature source, materialised online rows and point-in-time feature lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.parsing import finite, instant_from_local_text
from tickloom.operators.asof import asof_join
from tickloom.operators.ranking import top_k

FEATURE_ROWS = 500
# Feature rows older than this (seven days) are not served.
TTL_SECONDS = 7 * 86_400
PRICES = ("open", "high", "low", "close")
IST = "Asia/Kolkata"


def feature_source(ohlcv: DataFrame, rows: int = FEATURE_ROWS) -> DataFrame:
    """Complete hourly rows, the newest `rows` per instrument, prices in single precision."""
    h = ohlcv.where(F.col("timeframe") == "hourly").select(
        "coin", "timestamp", *[finite(c).alias(c) for c in PRICES]).dropna(subset=list(PRICES))
    top = top_k(h, ["coin"], [F.col("timestamp").desc()], rows, "rn")
    return top.select(F.col("coin").alias("instrument"), F.timestamp_seconds("timestamp").alias("event_time"),
                      *[F.col(c).cast("float").alias(c) for c in PRICES],
                      F.lit(None).cast("float").alias("volume"))


def write_feature_source(features: DataFrame, path: str) -> None:
    features.repartition("instrument").sortWithinPartitions("instrument", "event_time") \
        .write.mode("overwrite").parquet(path)


def materialize_features(features: DataFrame, start=None, end=None) -> DataFrame:
    """Newest feature row per instrument with start <= event_time <= end (defaults: the data's range)."""
    f = features
    if start is not None:
        f = f.where(F.col("event_time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        f = f.where(F.col("event_time") <= F.lit(end).cast("timestamp"))
    g = f.groupBy("instrument").agg(F.max_by(F.struct("event_time", *PRICES), "event_time").alias("r"))
    return g.select("instrument", "r.event_time", *[F.col(f"r.{c}").alias(c) for c in PRICES])


def point_in_time_features(predictions: DataFrame, ohlcv: DataFrame, ttl: int = TTL_SECONDS) -> DataFrame:
    """Each prediction with the newest bar of its coin and timeframe in [t - ttl, t]."""
    p = predictions.select("id", F.upper(F.trim("coin")).alias("coin"), "timeframe",
                           F.unix_micros(instant_from_local_text("timestamp", IST)).alias("t_us"))
    p = p.where(F.col("coin").isNotNull() & F.col("t_us").isNotNull())
    bars = ohlcv.select("coin", "timeframe", F.col("timestamp").alias("feature_ts"), *PRICES)
    j = asof_join(p, bars, ["coin", "timeframe"], F.col("t_us"), F.col("feature_ts") * 1_000_000, [],
                  ["feature_ts", *PRICES], bucket=86_400 * 1_000_000, max_age=ttl * 1_000_000, matched="_ft")
    return j.select("id", "feature_ts", *PRICES)


# DuckDB reference SQL (session time zone UTC).
POINT_IN_TIME_FEATURES_SQL = """
with p as (select id, upper(trim(coin)) as coin, timeframe,
                  epoch_us((try_cast(trim(timestamp) as timestamp) - interval 330 minute)) as t_us
           from predictions where coin is not null and try_cast(trim(timestamp) as timestamp) is not null)
select p.id, x.timestamp as feature_ts, x.open, x.high, x.low, x.close
from p left join lateral (
  select timestamp, open, high, low, close from ohlcv o
  where o.coin = p.coin and o.timeframe = p.timeframe and o.timestamp * 1000000::bigint <= p.t_us
    and p.t_us - o.timestamp * 1000000 <= 604800000000::bigint
  order by o.timestamp desc limit 1) x on true
"""

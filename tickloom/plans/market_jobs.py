"""Runnable jobs over a folder of tables: each takes (spark, root) and returns a DataFrame.

`root` is the folder holding `<table>.parquet` datasets. Jobs read only the
columns they need and hand the DataFrames to the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import cleaning, market, series, ticks
from tickloom.sources.bar_files import read_aliases, read_bar_files
from tickloom.sources.tables import cut, new_output_dir, read_table

OHLCV = ["id", "coin", "timeframe", "timestamp", "open", "high", "low", "close"]


def _ohlcv(spark, root, cols=OHLCV):
    return read_table(spark, root, "ohlcv", cols)


def _ticks(spark, root):
    return read_table(spark, root, "price_ticks", list(ticks.TICK_COLUMNS))


def _quotes(spark, root):
    return read_table(spark, root, "quote_pages", ["page_id", "provider", "fetched_at", "body"])


def _orders(spark, root):
    return read_table(spark, root, "order_requests")


# -- ticks -------------------------------------------------------------------

def next_forecast(spark: SparkSession, root: str) -> DataFrame:
    return ticks.next_forecast(_ticks(spark, root))


def resample_bars(spark: SparkSession, root: str, unit: str = "hour") -> DataFrame:
    return ticks.resample_bars(_ticks(spark, root), unit)


# -- landed bar files --------------------------------------------------------

def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.coerce_numeric(read_bar_files(spark, root))


def price_floor(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.price_floor(read_bar_files(spark, root))


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.parse_dates(read_bar_files(spark, root, ["path", "line_no", "date"]))


def series_name(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.series_name(read_bar_files(spark, root, ["path"]))


def resolve_instruments(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.resolve_instruments(read_bar_files(spark, root, ["path"]), read_aliases(spark, root))


def dedup_bars(spark: SparkSession, root: str, keep: str = "last") -> DataFrame:
    return cleaning.dedup_bars(read_bar_files(spark, root), read_aliases(spark, root), keep)


def clean_bar_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cleaned layer, written to `out` (a new folder by default) by timeframe and coin; other partitions there stay.

    Returns the layer folder's rows.
    """
    df = cleaning.clean_bar_files(read_bar_files(spark, root), read_aliases(spark, root))
    out = out or new_output_dir(spark, "cleaned")
    cleaning.write_layer(df, out)
    return spark.read.schema(df.schema).parquet(out).select(*df.columns)


def conform_bars(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.conform_bars(read_bar_files(spark, root), read_aliases(spark, root))


def merge_panel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All cleaned bars as one panel, exported as CSV per timeframe to `out` (a new folder by default)."""
    df = cut(cleaning.merge_panel(read_bar_files(spark, root), read_aliases(spark, root)))
    cleaning.export_panel(df, out or new_output_dir(spark, "merged"), 1 + df.count() // cleaning.ROWS_PER_EXPORT)
    return df


def sort_panel(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.sort_panel(read_bar_files(spark, root, ["path", "line_no", "timestamp", "date", "cryptocurrency"]))


def archive_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Archive and live bars merged; the series that gained bars are written to `out` (a new folder by default)."""
    df = cut(cleaning.archive_merge(read_bar_files(spark, root, ["path", "line_no", "timestamp", "close"])))
    cleaning.write_archive(df, out or new_output_dir(spark, "archive"))
    return df


def promote_live(spark: SparkSession, root: str, series_list=None, live: str | None = None) -> DataFrame:
    """The live layer after the cleaned series in `series_list` (all by default) replace theirs.

    Writes the promoted series to the layer folder `live`, a new one by default, where other series stay as they are.
    """
    result = cut(cleaning.promote_live(read_bar_files(spark, root), read_aliases(spark, root), series_list))
    cleaning.write_layer(result.where("promoted").drop("promoted"), live or new_output_dir(spark, "live"))
    return result


# -- serving series ----------------------------------------------------------

def latest_context(spark: SparkSession, root: str) -> DataFrame:
    return series.latest_context(_ohlcv(spark, root))


def volatility_confidence(spark: SparkSession, root: str) -> DataFrame:
    return series.volatility_confidence(_ohlcv(spark, root))


def momentum_forecast(spark: SparkSession, root: str) -> DataFrame:
    return series.momentum_forecast(_ohlcv(spark, root))


def rolling_confidence(spark: SparkSession, root: str) -> DataFrame:
    return series.rolling_confidence(_ohlcv(spark, root))


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    return series.minmax_scale(_ohlcv(spark, root))


def make_windows(spark: SparkSession, root: str) -> DataFrame:
    return series.make_windows(_ohlcv(spark, root))


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    return series.chronological_split(_ohlcv(spark, root))


def forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    return series.forecast_metrics(_ohlcv(spark, root))


def momentum_backtest(spark: SparkSession, root: str) -> DataFrame:
    return series.momentum_backtest(_ohlcv(spark, root))


def eligible_series(spark: SparkSession, root: str) -> DataFrame:
    return series.eligible_series(_ohlcv(spark, root))


def chart_series(spark: SparkSession, root: str, n: int = 24) -> DataFrame:
    return series.chart_series(_ohlcv(spark, root), n)


# -- quotes, FX and orders ---------------------------------------------------

def convert_currency(spark: SparkSession, root: str) -> DataFrame:
    return market.convert_currency(_ohlcv(spark, root), _quotes(spark, root))


def attach_fx(spark: SparkSession, root: str) -> DataFrame:
    trades = read_table(spark, root, "trades", ["id", "notional_value", "created_at"])
    return market.attach_fx(trades, _quotes(spark, root))


def price_board(spark: SparkSession, root: str) -> DataFrame:
    return market.price_board(_quotes(spark, root))


def inject_live_price(spark: SparkSession, root: str, rate: float = 1.0) -> DataFrame:
    return market.inject_live_price(_ohlcv(spark, root), _quotes(spark, root), rate)


def validate_orders(spark: SparkSession, root: str) -> DataFrame:
    return market.validate_orders(_orders(spark, root))


def price_orders(spark: SparkSession, root: str) -> DataFrame:
    return market.price_orders(_orders(spark, root), _quotes(spark, root)).select(
        "request_id", "priced", "price", "notional")


def enforce_limits(spark: SparkSession, root: str) -> DataFrame:
    return market.enforce_limits(_orders(spark, root), _quotes(spark, root))


def fill_price(spark: SparkSession, root: str) -> DataFrame:
    return market.fill_price(read_table(spark, root, "order_requests", ["request_id", "quantity", "fill"]))


def nonzero_balances(spark: SparkSession, root: str) -> DataFrame:
    return market.nonzero_balances(_quotes(spark, root))


# -- quality, inventory and drift ---------------------------------------------

def check_expectations(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import quality
    return quality.check_expectations(read_bar_files(spark, root))


def quality_report(spark: SparkSession, root: str, gate: bool = False) -> DataFrame:
    """Per-file quality rows. Scheduled runs set `gate`, which fails the run when any file fails; without it, the report
    of failing files can be read."""
    from tickloom.operators import quality
    report = quality.quality_report(read_bar_files(spark, root))
    return quality.quality_gate(report) if gate else report


def profile_datasets(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import quality
    return quality.profile_datasets(read_bar_files(spark, root))


def stored_files(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import quality
    return quality.stored_files(spark, root)


def inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import quality
    return quality.inventory_summary(read_bar_files(spark, root, ["path"]))


def series_inventory(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import quality
    return quality.series_inventory(_ohlcv(spark, root, ["coin", "timeframe", "timestamp"]))


def retention_check(spark: SparkSession, root: str, gate: bool = False) -> DataFrame:
    """Expected files and whether they exist. Scheduled runs set `gate`, which fails the run when one is missing."""
    from tickloom.operators import quality
    report = quality.retention_check(read_bar_files(spark, root, ["path"]), read_aliases(spark, root))
    return quality.retention_gate(report) if gate else report


def ks_drift(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import drift
    return drift.ks_drift(_ohlcv(spark, root))


def wasserstein_drift(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import drift
    return drift.wasserstein_drift(_ohlcv(spark, root))


def drift_report(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import drift
    return drift.drift_report(_ohlcv(spark, root))


def discrete_drift(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import drift
    return drift.discrete_drift(_ohlcv(spark, root))


# -- features ----------------------------------------------------------------

def feature_source(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from tickloom.operators import features
    df = features.feature_source(_ohlcv(spark, root))
    out = out or new_output_dir(spark, "features")
    features.write_feature_source(df, out)
    return spark.read.schema(df.schema).parquet(out)


def materialize_features(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import features
    return features.materialize_features(features.feature_source(_ohlcv(spark, root)))


def point_in_time_features(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import features
    preds = read_table(spark, root, "predictions", ["id", "coin", "timeframe", "timestamp"])
    return features.point_in_time_features(preds, _ohlcv(spark, root))


# -- sync --------------------------------------------------------------------

def _pages(spark, root):
    return read_table(spark, root, "bar_pages", ["page_id", "provider", "instrument", "timeframe", "fetched_at",
                                                 "http_status", "body"])


def sync_cursor(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import sync
    return sync.sync_cursor(_ohlcv(spark, root, ["coin", "timeframe", "timestamp"]))


def new_bars(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import sync
    return sync.new_bars(_pages(spark, root), _ohlcv(spark, root, ["coin", "timeframe", "timestamp"]))


def _published(df: DataFrame, out: str | None, batch: str | None) -> DataFrame:
    """The snapshot of `df` that `batch` made of the table in `out`, or the first one of a new table."""
    from tickloom.operators.sync import write_snapshot
    if out is None:
        out, batch = new_output_dir(df.sparkSession, "snapshots"), batch or "first"
    if batch is None:
        raise ValueError("name the batch, so that running it again changes nothing")
    return df.sparkSession.read.schema(df.schema).parquet(write_snapshot(df, out, batch))


def upsert_bars(spark: SparkSession, root: str, out: str | None = None, batch: str | None = None) -> DataFrame:
    """The serving table with all page bars, written as the next snapshot in `out` (a new folder by default)."""
    from tickloom.operators import sync
    # The parsed updates feed both the replace and the insert side: parse the pages once.
    updates = cut(sync.latest_page_bars(_pages(spark, root)))
    return _published(sync.upsert_bars(read_table(spark, root, "ohlcv"), updates), out, batch)


def sync_serving_bars(spark: SparkSession, root: str, now: int | None = None, out: str | None = None, batch: str | None = None) -> DataFrame:
    """The serving table after a sync, written as the next snapshot in `out` (a new folder by default)."""
    from tickloom.operators import sync
    return _published(sync.sync_serving_bars(_pages(spark, root), _ohlcv(spark, root), now or sync.DEFAULT_NOW).drop("id"), out, batch)


def backfill_history(spark: SparkSession, root: str, out: str | None = None, rate: float = 1.0) -> DataFrame:
    """Cleaned history. Writes `raw` (before the close floor) and `cleaned` below `out`, a new folder by default."""
    from tickloom.operators import sync
    raw, cleaned = sync.backfill_history(_pages(spark, root), rate)
    out = out or new_output_dir(spark, "history")
    cleaning.write_layer(raw, f"{out}/raw")
    cleaning.write_layer(cleaned, f"{out}/cleaned")
    return spark.read.schema(cleaned.schema).parquet(f"{out}/cleaned").select(*cleaned.columns)


def parse_bar_pages(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.sources import pages
    return pages.parse_bar_pages(_pages(spark, root)).drop("fetched_at")


def parse_klines(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.sources import pages
    return pages.parse_klines(_pages(spark, root))


def parse_tickers(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.sources import pages
    return pages.parse_tickers(_quotes(spark, root))


# -- ledgers, users ----------------------------------------------------------

def _predictions(spark, root):
    return read_table(spark, root, "predictions")


def trend_signal(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import ledgers
    return ledgers.trend_signal(_predictions(spark, root))


def daily_notional(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import ledgers
    return ledgers.daily_notional(read_table(spark, root, "trades", ["user_id", "mode", "notional_value", "created_at"]))


def recent_trades(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import ledgers
    return ledgers.recent_trades(read_table(spark, root, "trades", ["id", "user_id", "symbol", "notional_value",
                                                                    "created_at"]))


def recent_predictions(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import ledgers
    return ledgers.recent_predictions(read_table(spark, root, "predictions", ["id", "user_id", "coin",
                                                                              "predicted_price", "timestamp"]))


def user_stats(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import ledgers
    return ledgers.user_stats(read_table(spark, root, "users", ["id"]),
                              read_table(spark, root, "predictions", ["user_id", "confidence"]))


def forecast_summary(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import ledgers
    return ledgers.forecast_summary(_predictions(spark, root), read_aliases(spark, root))


def format_amount(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import ledgers
    return ledgers.format_amount(read_table(spark, root, "trades", ["id", "executed_price", "quantity"]))


def normalize_users(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import ledgers
    return ledgers.normalize_users(read_table(spark, root, "users", ["id", "email", "name"]))


def upsert_profiles(spark: SparkSession, root: str, out: str | None = None, batch: str | None = None) -> DataFrame:
    """User profiles with all sign-ins merged, written as the users' next snapshot in `out` (a new folder by default)."""
    from tickloom.operators import ledgers
    return _published(ledgers.upsert_profiles(read_table(spark, root, "users"), read_table(spark, root, "logins")), out, batch)


def parse_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Horizon labels of every logged prediction: 'Next N Hours' for hourly, 'Next N Days' for daily.

    The step count N is the prediction's confidence folded into 1..31, so both
    valid labels and out-of-range ones (31) appear.
    """
    from pyspark.sql import functions as F

    from tickloom.functions.formatting import parse_horizon as parse
    p = read_table(spark, root, "predictions", ["id", "timeframe", "confidence"])
    n = (F.pmod(F.col("confidence"), F.lit(31)) + 1).cast("string")
    label = F.when(F.col("timeframe") == "daily", F.concat(F.lit("Next "), n, F.lit(" Days"))) \
        .otherwise(F.concat(F.lit("Next "), n, F.lit(" Hours")))
    return parse(p.select("id", label.alias("label")))


# -- metrics -----------------------------------------------------------------

def _samples(spark, root):
    from tickloom.sources.metrics import parse_metric_samples
    return parse_metric_samples(read_table(spark, root, "metric_lines"))


def parse_metric_samples(spark: SparkSession, root: str) -> DataFrame:
    return _samples(spark, root)


def request_summary(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import metrics
    return metrics.request_summary(_samples(spark, root))


def top_handlers(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import metrics
    return metrics.top_handlers(_samples(spark, root))


def counter_rate(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import metrics
    return metrics.counter_rate(_samples(spark, root))


def latency_quantile(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import metrics
    return metrics.latency_quantile(_samples(spark, root))


def with_times(spark: SparkSession, root: str, zone: str = "Asia/Kolkata") -> DataFrame:
    return series.with_times(_ohlcv(spark, root, ["id", "timestamp"]), zone)


def select_series(spark: SparkSession, root: str, coins: str = "all", freq: str = "both") -> DataFrame:
    return series.select_series(_ohlcv(spark, root, ["id", "coin", "timeframe", "timestamp", "close"]),
                                read_aliases(spark, root), coins, freq)


# -- streams -----------------------------------------------------------------

def _stream_dir(spark, name):
    from tickloom.sources.tables import new_output_dir
    return new_output_dir(spark, name)


def stream_bars(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    from tickloom.streaming import jobs as streams
    return streams.stream_bars(spark, root, state_dir or _stream_dir(spark, "stream_bars"))


def stream_request_rate(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    from tickloom.streaming import jobs as streams
    return streams.stream_request_rate(spark, root, state_dir or _stream_dir(spark, "stream_request_rate"))


def stream_enforce_limits(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    from tickloom.streaming import jobs as streams
    return streams.stream_enforce_limits(spark, root, state_dir or _stream_dir(spark, "stream_enforce_limits"),
                                         _quotes(spark, root))


def stream_sync(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    from tickloom.streaming import jobs as streams
    return streams.stream_sync(spark, root, state_dir or _stream_dir(spark, "stream_sync"), _ohlcv(spark, root))


def refresh(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.plans import composite
    return composite.refresh(spark, root)


def validate_and_publish(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.plans import composite
    return composite.validate_and_publish(spark, root)


def gap_report(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import quality
    return quality.gap_report(_ohlcv(spark, root, ["coin", "timeframe", "timestamp"]))


def live_corrections(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import quality
    return quality.live_corrections(read_bar_files(spark, root, ["path", "line_no", "timestamp", "close"]))


# -- users' accounts ----------------------------------------------------------

def settle_predictions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check every logged prediction against the bar it forecast.

    Writes the ledger with `is_correct` filled in to `<out>/ledger` and the share of right ones per coin and timeframe to
    `<out>/hit_rates`; `out` is a new folder unless one is given.
    """
    from tickloom.operators import accounts
    out = out or new_output_dir(spark, "settled")
    ledger = read_table(spark, root, "predictions")
    settled = accounts.settle_predictions(ledger.drop("is_correct"), _ohlcv(spark, root))
    settled.write.parquet(f"{out}/ledger")
    settled = spark.read.parquet(f"{out}/ledger")
    accounts.hit_rates(settled).write.parquet(f"{out}/hit_rates")
    return settled.select("id", "coin", "timeframe", "target_ts", "actual_price", "is_correct", "error_pct")


def value_positions(spark: SparkSession, root: str) -> DataFrame:
    from tickloom.operators import accounts
    return accounts.value_positions(read_table(spark, root, "trades"), _quotes(spark, root))


def export_user_data(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Everything stored about each user, also written as one JSON document per user to `out` (a new folder by default)."""
    from tickloom.operators import accounts
    exported = cut(accounts.export_user_data(*(read_table(spark, root, t) for t in ("users", "logins", "predictions", "trades"))))
    exported.write.json(out or new_output_dir(spark, "user-export"), ignoreNullFields=False)
    return exported


def mean_latency(spark: SparkSession, root: str) -> DataFrame:
    """Mean request duration per handler over the last minute, at every scrape."""
    from tickloom.operators import metrics
    from tickloom.sources.metrics import parse_metric_samples
    return metrics.mean_latency(parse_metric_samples(read_table(spark, root, "metric_lines")))

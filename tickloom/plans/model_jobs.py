"""Model jobs over a folder of tables: train, score, record runs, forecast, and the stream re-forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import horizons, models, series
from tickloom.operators.ledgers import append_ledger
from tickloom.operators.sync import new_ids
from tickloom.sources.storage import list_names
from tickloom.sources.tables import cut, new_output_dir, read_table

OHLCV = ["id", "coin", "timeframe", "timestamp", "open", "high", "low", "close"]
# The earlier training run that warm-starts the current one uses bars before this time (2024-12-01).
PRIOR_CUTOFF = 1733011200


def _ohlcv(spark, root):
    return read_table(spark, root, "ohlcv", OHLCV)


def trained_models(spark: SparkSession, root: str, prior_cutoff: int = PRIOR_CUTOFF) -> DataFrame:
    """Models of the current run, warm-started from a run over the bars before `prior_cutoff`."""
    bars = _ohlcv(spark, root)
    earlier = bars.where(F.col("timestamp") < prior_cutoff)
    prior = models.train_forecasters(earlier, series.eligible_series(earlier))
    return models.train_forecasters(bars, series.eligible_series(bars), prior)


def train_forecasters(spark: SparkSession, root: str) -> DataFrame:
    return trained_models(spark, root)


def score_windows(spark: SparkSession, root: str) -> DataFrame:
    m = cut(trained_models(spark, root))
    return models.score_windows(_ohlcv(spark, root), m)


def run_metrics(spark: SparkSession, root: str, run_id: str = "current") -> DataFrame:
    """Run rows of the current training run, versioned after the earlier (warm-start) run."""
    bars = _ohlcv(spark, root)
    earlier = bars.where(F.col("timestamp") < PRIOR_CUTOFF)
    prior = cut(models.train_forecasters(earlier, series.eligible_series(earlier)))
    prior_runs = models.run_metrics(models.score_windows(earlier, prior), prior, "earlier")
    current = cut(models.train_forecasters(bars, series.eligible_series(bars), prior))
    runs = models.run_metrics(models.score_windows(bars, current), current, run_id, previous=prior_runs)
    return prior_runs.unionByName(runs)


def forecast_all(spark: SparkSession, root: str, logged_at: int | None = None, ledger: str | None = None) -> DataFrame:
    """Forecast every servable series, append the rows to a prediction ledger, and return them.

    A run is named by its time (the newest bar's, by default) and logs once: repeated, it returns the rows logged before.
    Without a `ledger` folder, a new one is made.
    """
    bars = _ohlcv(spark, root)
    m = cut(trained_models(spark, root))
    quotes = read_table(spark, root, "quote_pages", ["page_id", "provider", "fetched_at", "body"])
    fc = models.forecast_all(bars, m, quotes)
    when = logged_at if logged_at is not None else int(bars.agg(F.max("timestamp")).first()[0] or 0)
    rows = models.as_prediction_rows(fc, when)
    known = read_table(spark, root, "predictions", ["id"])
    rows = new_ids(rows.withColumn("_one", F.lit(0)), known, ["coin", "timeframe"], "_one").select("id", *rows.columns)
    ledger = ledger or new_output_dir(spark, "predictions")
    append_ledger(rows, ledger, f"run-{when}")
    return spark.read.parquet(f"{ledger.rstrip('/')}/batch=run-{when}")


def stream_forecasts(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    from tickloom.streaming import jobs as streams
    m = cut(trained_models(spark, root))
    quotes = read_table(spark, root, "quote_pages", ["page_id", "provider", "fetched_at", "body"])
    return streams.stream_forecasts(spark, root, state_dir or new_output_dir(spark, "stream_forecasts"),
                                    _ohlcv(spark, root), m, quotes, read_table(spark, root, "predictions", ["id"]))


def serve_forecast_requests(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """Answer every waiting forecast request at the horizon that it asks for.

    Answers go to the prediction ledger `ledger` (a new folder by default) with their request's id. Requests that the ledger
    already holds aren't logged again. Only series that are asked for are trained.
    """
    bars = _ohlcv(spark, root)
    requests = cut(horizons.parse_requests(read_table(spark, root, "forecast_requests")))
    asked = bars.join(requests.select("coin", "timeframe").distinct(), ["coin", "timeframe"], "left_semi")
    answers = cut(horizons.answer_requests(requests, asked, cut(horizons.train_horizons(asked))))
    ledger = (ledger or new_output_dir(spark, "predictions")).rstrip("/")
    new = answers.where("status = 'ok'").withColumnRenamed("last_close", "current_price")
    rows = models.as_prediction_rows(new, int(bars.agg(F.max("timestamp")).first()[0] or 0), keep=("request_id",))
    runs = [n for n in list_names(spark, ledger) if n.startswith("batch=")]
    if runs:
        rows = rows.join(spark.read.parquet(ledger).select("request_id"), "request_id", "left_anti")
    append_ledger(rows, ledger, f"requests-{len(runs)}")
    return answers.select("request_id", "coin", "status", "steps", "last_close", "target_ts", "momentum", "method", "predicted_price")

"""Per-series forecasters: training, holdout scoring, run records and serving forecasts.

The model is a small recurrent network (an echo state network) that reads the
last `window` min-max scaled closes step by step. Its recurrent weights are
fixed by a seed and shared by all series; each series trains the readout, from
its prior weights where it has some. Training takes conjugate gradient steps
and stops early: it keeps the step with the least validation error.

The loss of a readout depends on its samples only through sums of products.
So row blocks of a series run through the network in parallel, and one small
group per series adds their sums and trains. No task holds a whole series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tickloom.functions.parsing import finite
from tickloom.operators.blocks import BLOCK_ROWS, with_context
from tickloom.operators.series import (CONTEXT, MOMENTUM_LAG, SERIES, WINDOW, _split, closes, confidence, inverse_scale,
                                       momentum, volatility)

UNITS = 48
SEED = 7
MOST_STEPS = 400
PATIENCE = 20  # steps without a better validation error before training stops
MODEL_SCHEMA = ("coin string, timeframe string, weights array<double>, bias double, lo double, hi double, "
                "steps int, window int, horizon int, train_rows long, val_rmse_scaled double, warm boolean")
SUMS_SCHEMA = "coin string, timeframe string, set string, n long, gram array<double>, rhs array<double>, yy double"
SCORE_SCHEMA = "coin string, timeframe string, target_ts long, set string, y_true double, y_pred double"


def network(units: int = UNITS, seed: int = SEED):
    """Recurrent, input and bias weights. Old inputs fade, as the spectral radius is under one."""
    rng = np.random.default_rng(seed)
    recurrent = rng.standard_normal((units, units))
    return recurrent * (0.9 / np.abs(np.linalg.eigvals(recurrent)).max()), rng.uniform(-1, 1, units), rng.uniform(-0.5, 0.5, units)


def run_network(x: np.ndarray) -> np.ndarray:
    """What the readout sees of each window (a row of `x`): the final state, the last value and a one."""
    recurrent, inputs, bias = network()
    state = np.zeros((len(x), len(bias)))
    for t in range(x.shape[1]):
        state = np.tanh(state @ recurrent + x[:, t : t + 1] * inputs + bias)
    return np.hstack([state, x[:, -1:], np.ones((len(x), 1))])


def _windows(bars: pd.DataFrame, window: int):
    """The rows of a block that have `window` rows before them, and their windows of scaled closes."""
    bars = bars.sort_values("pos", ignore_index=True)
    if len(bars) <= window:
        return bars[:0], np.zeros((0, window))
    return bars[window:], np.lib.stride_tricks.sliding_window_view(bars["z"].to_numpy(float), window)[:-1]


def _block_sums(bars: pd.DataFrame, window: int) -> pd.DataFrame:
    """Sums of products (X'X, X'y, y'y, n) of one block's samples, for training and validation."""
    targets, x = _windows(bars, window)
    rows = []
    for name in ("train", "val"):
        chosen = (targets["set"] == name).to_numpy()
        if chosen.any():
            seen, y = run_network(x[chosen]), targets["z"].to_numpy(float)[chosen]
            rows.append((bars["coin"].iloc[0], bars["timeframe"].iloc[0], name, len(y), (seen.T @ seen).ravel(), seen.T @ y, float(y @ y)))
    return pd.DataFrame(rows, columns=["coin", "timeframe", "set", "n", "gram", "rhs", "yy"])


def fit_readout(train, val, prior=None):
    """Train a readout; returns (weights with the bias last, steps taken, validation RMSE).

    `train` and `val` are (gram, rhs, yy, n) sums; without `val`, the training error decides. Without prior weights,
    training starts from a readout that repeats the last value.
    """
    gram, rhs, _, n = train
    g, r, yy, m = val or train

    def error(w):
        return float(np.sqrt(max(w @ g @ w - 2 * w @ r + yy, 0.0) / m))

    w = np.eye(len(rhs))[-2] if prior is None else np.asarray(prior, float)
    best = (w, 0, error(w))
    residual = (rhs - gram @ w) / n
    direction = residual
    for step in range(1, MOST_STEPS + 1):
        curve = direction @ gram @ direction / n
        if not curve > 1e-18:
            break
        w = w + direction * (residual @ direction / curve)
        after = (rhs - gram @ w) / n
        direction = after + direction * (after @ after / (residual @ residual))
        residual = after
        if (err := error(w)) < best[2]:
            best = (w, step, err)
        elif step - best[1] >= PATIENCE:
            break
    return best


def _train_series(key, models: pd.DataFrame, sums: pd.DataFrame, window: int) -> pd.DataFrame:
    cols = [c.split()[0] for c in MODEL_SCHEMA.split(", ")]

    def total(part):
        if part.empty:
            return None
        rhs = np.sum(np.stack(part["rhs"]), axis=0)
        return np.sum(np.stack(part["gram"]), axis=0).reshape(len(rhs), -1), rhs, float(part["yy"].sum()), int(part["n"].sum())

    train, val = (total(sums[sums["set"] == name]) for name in ("train", "val"))
    if train is None:
        return pd.DataFrame(columns=cols)
    prior = None
    if not models.empty and len(models["weights"].iloc[0]) == UNITS + 1:
        prior = np.append(models["weights"].iloc[0], models["bias"].iloc[0])
    w, steps, err = fit_readout(train, val, prior)
    return pd.DataFrame([(*key, w[:-1], w[-1], sums["lo"].iloc[0], sums["hi"].iloc[0], steps, window, 1, train[3], err, prior is not None)], columns=cols)


def _range(lo: Column, hi: Column) -> Column:
    return F.when(hi - lo == 0, F.lit(1.0)).otherwise(hi - lo)


def _scaled_blocks(bars: DataFrame, params: DataFrame, window: int, block_rows: int) -> DataFrame:
    """Closes scaled by their series' `lo` and `hi`, in blocks that overlap by `window` rows, with the set of each target."""
    c = closes(bars).join(params.select(*SERIES, "lo", "hi"), list(SERIES))
    c = c.withColumn("z", (F.col("close") - F.col("lo")) / _range(F.col("lo"), F.col("hi")))
    c = c.withColumn("set", _split(F.col("pos") - window, F.col("rows") - window))
    return with_context(c.select(*SERIES, "timestamp", "close", "pos", "z", "set"), block_rows=block_rows, before=window)


def train_forecasters(ohlcv: DataFrame, eligible: DataFrame, prior: DataFrame | None = None,
                      window: int = WINDOW, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One model per trainable series, warm-started from `prior` models when given."""
    bars = ohlcv.join(eligible.where("trainable").select(*SERIES), list(SERIES), "left_semi")
    params = closes(bars).groupBy(*SERIES).agg(F.min("close").alias("lo"), F.max("close").alias("hi"))
    blocks = _scaled_blocks(bars, params, window, block_rows)
    sums = blocks.groupBy(*SERIES, "_blk").applyInPandas(lambda b: _block_sums(b, window), SUMS_SCHEMA).join(params, list(SERIES))
    if prior is None:
        prior = bars.sparkSession.createDataFrame([], MODEL_SCHEMA)
    return prior.groupBy(*SERIES).cogroup(sums.groupBy(*SERIES)).applyInPandas(
        lambda key, m, s: _train_series(key, m, s, window), MODEL_SCHEMA)


@F.pandas_udf(DoubleType())
def predict_scaled(x: pd.Series, weights: pd.Series, bias: pd.Series) -> pd.Series:
    """The network's next value after each window of scaled closes; null without a model. Windows have equal lengths."""
    out = np.full(len(x), np.nan)
    known = np.flatnonzero(x.notna() & weights.notna())
    if len(known):
        readout = np.column_stack([np.stack(weights.iloc[known]), bias.iloc[known]])
        out[known] = (run_network(np.stack(x.iloc[known]).astype(float)) * readout).sum(axis=1)
    return pd.Series(out)


def _scale(x: Column, lo: Column, hi: Column) -> Column:
    return F.transform(x, lambda v: (v - lo) / _range(lo, hi))


def score_windows(ohlcv: DataFrame, models: DataFrame, window: int = WINDOW, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Validation and test predictions of each series' model, in price units."""
    blocks = _scaled_blocks(ohlcv, models, window, block_rows)
    keys = [*SERIES, "_blk"]
    per_block = blocks.select(*keys).distinct().join(models.select(*SERIES, "weights", "bias", "lo", "hi"), list(SERIES))
    per_block = per_block.toDF(*per_block.columns)  # columns of its own, apart from those of `blocks`

    def score(key, model: pd.DataFrame, bars: pd.DataFrame) -> pd.DataFrame:
        targets, x = _windows(bars, window)
        held = targets["set"].isin(["val", "test"]).to_numpy()
        m, targets = model.iloc[0], targets[held]
        z = run_network(x[held]) @ np.append(m["weights"], m["bias"])
        return pd.DataFrame({"coin": key[0], "timeframe": key[1], "target_ts": targets["timestamp"], "set": targets["set"],
                             "y_true": targets["close"], "y_pred": z * ((m["hi"] - m["lo"]) or 1.0) + m["lo"]})

    return per_block.groupBy(*keys).cogroup(blocks.groupBy(*keys)).applyInPandas(score, SCORE_SCHEMA)


def run_metrics(scores: DataFrame, models: DataFrame, run_id: str, previous: DataFrame | None = None) -> DataFrame:
    """Parameters, six holdout metrics and a model version per series for one training run.

    `previous` holds earlier run rows; the version counts this series' runs.
    """
    err = F.col("y_pred") - F.col("y_true")
    aggs = []
    for name in ("val", "test"):
        sel = F.col("set") == name
        e = F.when(sel, err)
        y = F.when(sel, F.col("y_true"))
        aggs += [F.sqrt(F.avg(e * e)).alias(f"{name}_rmse"), F.avg(F.abs(e)).alias(f"{name}_mae"),
                 (F.lit(100.0) * F.avg(F.abs(e) / F.greatest(F.abs(y), F.lit(1e-8)))).alias(f"{name}_mape")]
    m = scores.groupBy(*SERIES).agg(*aggs)
    runs = m.join(models.select(*SERIES, "window", "horizon", "steps", "train_rows", "warm"), list(SERIES)) \
        .withColumn("run_id", F.lit(run_id))
    if previous is not None:
        prev = previous.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("_runs"))
        runs = runs.join(prev, list(SERIES), "left")
    else:
        runs = runs.withColumn("_runs", F.lit(0))
    return runs.withColumn("model_version", (F.coalesce("_runs", F.lit(0)) + 1).cast("int")).drop("_runs")


def forecast_all(ohlcv: DataFrame, models: DataFrame, quotes: DataFrame, rate: float = 1.0,
                 window: int = WINDOW, serve_rows: int = WINDOW) -> DataFrame:
    """Next-step forecast of every servable series.

    Context: newest closes with the live quote injected; confidence from the
    newest 60; the series' model on the last `window` closes, or the momentum
    fallback when the model is missing or gives a non-finite value.
    """
    from tickloom.operators.market import newest_quotes
    from tickloom.operators.ranking import top_k

    c = ohlcv.select(*SERIES, "timestamp", finite("close").alias("close")).where(F.col("close").isNotNull())
    top = top_k(c, SERIES, [F.col("timestamp").desc()], CONTEXT, "rn")
    q = newest_quotes(quotes)
    top = top.join(q, F.concat(top["coin"], F.lit("USDT")) == q["symbol"], "left")
    close = F.when((F.col("rn") == 1) & F.col("quote").isNotNull(), F.col("quote") * F.lit(rate)).otherwise(F.col("close"))
    top = top.select(*SERIES, "timestamp", "rn", close.alias("close"))
    g = top.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(F.col("rn") == 1, F.col("timestamp"))).alias("last_ts"),
        F.max(F.when(F.col("rn") == 1, F.col("close"))).alias("current_price"),
        F.max(F.when(F.col("rn") == MOMENTUM_LAG + 1, F.col("close"))).alias("lagged"),
        F.stddev_pop(F.when(F.col("rn") <= WINDOW, F.col("close"))).alias("sd"),
        F.avg(F.when(F.col("rn") <= WINDOW, F.col("close"))).alias("mean"),
        F.sort_array(F.collect_list(F.when(F.col("rn") <= window, F.struct("timestamp", "close")))).alias("last"))
    g = g.where(F.col("n") >= serve_rows)
    j = g.join(models, list(SERIES), "left")
    x = F.when(F.size("last") == window, F.transform("last", lambda p: p["close"]))
    z = predict_scaled(_scale(x, F.col("lo"), F.col("hi")), F.col("weights"), F.col("bias"))
    model_price = finite(inverse_scale(z, F.col("lo"), F.col("hi")))
    fallback = momentum(F.col("current_price"), F.col("lagged"))
    return j.select(
        *SERIES, "last_ts", "current_price",
        F.coalesce(model_price, fallback).alias("predicted_price"),
        F.when(model_price.isNotNull(), "model").otherwise("momentum").alias("method"),
        confidence(volatility(F.col("sd"), F.col("mean"))).alias("confidence"))


def as_prediction_rows(forecasts: DataFrame, logged_at_epoch: int, user_id: str = "system", keep=()) -> DataFrame:
    """Forecasts in the prediction-ledger layout (timestamp as naive local IST text), with the columns `keep`.

    Forecasts that name the user who asked keep that name.
    """
    from tickloom.functions.parsing import ntz_from_epoch
    local = F.convert_timezone(F.lit("UTC"), F.lit("Asia/Kolkata"), ntz_from_epoch(F.lit(logged_at_epoch)))
    return forecasts.select(
        *keep, "user_id" if "user_id" in forecasts.columns else F.lit(user_id).alias("user_id"), "coin", "timeframe", "current_price", "predicted_price", "confidence",
        F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
        F.lit(None).cast("boolean").alias("is_correct"), "method")

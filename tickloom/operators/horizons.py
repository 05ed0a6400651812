"""Forecasts for each of the next 30 bars, and answers to requests for one of them.

The recurrent network of `operators.models` reads the last closes of a series once; a readout per step ahead turns its state into
30 forecasts. All readouts of a series learn from one shared sum of products, so a block of rows is read once for all of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tickloom.functions.parsing import WHITE_SPACE
from tickloom.operators.accounts import BAR_SECONDS
from tickloom.operators.blocks import BLOCK_ROWS, with_context
from tickloom.operators.models import _range, fit_readout, run_network
from tickloom.operators.ranking import top_k
from tickloom.operators.series import MOMENTUM_LAG, SERIES, WINDOW, _split, closes, confidence, volatility

STEPS = 30
#: A series needs this many closes, and one more per step, for a trained forecast that far ahead.
TRAINED_FROM = 159
LABEL = r"^Next (1 (Hour|Day)|([2-9]|[12][0-9]|30) (Hours|Days))\z"
MODEL = "coin string, timeframe string, readouts array<array<double>>, lo double, hi double"


def _samples(bars: pd.DataFrame, window: int, steps: int):
    """Of a block's own rows, those with a whole window before them and `steps` closes from them on; the windows and those closes."""
    bars = bars.sort_values("pos", ignore_index=True)
    if len(bars) < window + steps:
        return bars[:0], np.zeros((0, window)), np.zeros((0, steps))
    view = np.lib.stride_tricks.sliding_window_view(bars["z"].to_numpy(float), window + steps)
    first = bars[window : window + len(view)]
    own = first["_own"].to_numpy(bool)
    return first[own], view[own, :window], view[own, window:]


def train_horizons(ohlcv: DataFrame, window: int = WINDOW, steps: int = STEPS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Readouts for 1 to `steps` bars ahead, for every series with enough closes for one step.

    Closes are scaled by their series' range. Samples are split in time order, and training stops where the validation part no longer gains.
    """
    c = closes(ohlcv).where(F.col("rows") > TRAINED_FROM)
    bounds = c.groupBy(*SERIES).agg(F.min("close").alias("lo"), F.max("close").alias("hi"))
    c = c.join(bounds, list(SERIES)).withColumn("z", (F.col("close") - F.col("lo")) / _range(F.col("lo"), F.col("hi")))
    c = c.withColumn("set", _split(F.col("pos") - window, F.col("rows") - window - steps + 1))
    blocks = with_context(c.select(*SERIES, "pos", "z", "set"), block_rows=block_rows, before=window, after=steps - 1)

    def sums(bars: pd.DataFrame) -> pd.DataFrame:
        first, x, y = _samples(bars, window, steps)
        rows = []
        for name in ("train", "val"):
            chosen = (first["set"] == name).to_numpy()
            if chosen.any():
                seen = run_network(x[chosen])
                rows.append((bars["coin"].iloc[0], bars["timeframe"].iloc[0], name, len(seen), (seen.T @ seen).ravel(),
                             (seen.T @ y[chosen]).ravel(), (y[chosen] ** 2).sum(0)))
        return pd.DataFrame(rows, columns=["coin", "timeframe", "set", "n", "gram", "rhs", "yy"])

    def fit(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        total = {}
        for name, rows in parts.groupby("set"):
            rhs = np.sum(np.stack(rows["rhs"]), axis=0).reshape(-1, steps)
            total[name] = np.sum(np.stack(rows["gram"]), axis=0).reshape(len(rhs), -1), rhs, np.sum(np.stack(rows["yy"]), axis=0), int(rows["n"].sum())
        of_step = lambda t, s: t and (t[0], t[1][:, s], float(t[2][s]), t[3])
        if "train" not in total:
            return pd.DataFrame(columns=["coin", "timeframe", "readouts"])
        readouts = [fit_readout(of_step(total["train"], s), of_step(total.get("val"), s))[0] for s in range(steps)]
        return pd.DataFrame({"coin": [key[0]], "timeframe": [key[1]], "readouts": [readouts]})

    summed = blocks.groupBy(*SERIES, "_blk").applyInPandas(sums, "coin string, timeframe string, set string, n long, gram array<double>, rhs array<double>, yy array<double>")
    readouts = summed.groupBy(*SERIES).applyInPandas(fit, "coin string, timeframe string, readouts array<array<double>>")
    return readouts.join(bounds, list(SERIES)).select(*(c.split()[0] for c in MODEL.split(", ")))


@F.pandas_udf(ArrayType(DoubleType()))
def read_ahead(x: pd.Series, readouts: pd.Series) -> pd.Series:
    """Scaled forecasts for every step after each window of scaled closes; null without a model."""
    out = pd.Series([None] * len(x), dtype=object)
    known = np.flatnonzero(x.notna() & readouts.notna())
    if len(known):
        seen = run_network(np.stack(x.iloc[known]).astype(float))
        for i, state in zip(known, seen):
            out.iloc[i] = np.stack(readouts.iloc[i]) @ state
    return out


def parse_requests(requests: DataFrame) -> DataFrame:
    """The requests with `coin` trimmed and upper-cased, and the `timeframe` and `steps` that their horizon names, null for other labels."""
    named = F.col("horizon").rlike(LABEL)
    return requests.select(
        "request_id", "user_id", F.upper(F.trim("coin", F.lit(WHITE_SPACE))).alias("coin"), F.when(named, F.when(F.col("horizon").contains("Hour"), "hourly").otherwise("daily")).alias("timeframe"),
        F.when(named, F.regexp_extract("horizon", "[0-9]+", 0).cast("int")).alias("steps"))


def answer_requests(requests: DataFrame, ohlcv: DataFrame, models: DataFrame, window: int = WINDOW) -> DataFrame:
    """An answer per parsed request: its status and, where that is 'ok', the forecast of the close `steps` bars after the newest one.

    Series with enough closes for the step have a trained forecast, which moves from the last close by their whole range at most. Others
    go on at the pace of the last nine bars. Every request for the same coin and horizon gets the same answer.
    """
    c = closes(ohlcv)
    held = c.groupBy(*SERIES).agg(F.count("*").alias("held"), (F.max("close") - F.min("close")).alias("span"))
    newest = top_k(c.select(*SERIES, "timestamp", "close"), SERIES, [F.desc("timestamp")], window, "rn").groupBy(*SERIES).agg(
        F.sort_array(F.collect_list(F.struct("timestamp", "close"))).alias("last"), F.stddev_pop("close").alias("sd"), F.avg("close").alias("mean"))
    s = held.join(newest, list(SERIES)).join(models, list(SERIES), "left")
    scaled = F.transform("last", lambda p: (p["close"] - F.col("lo")) / _range(F.col("lo"), F.col("hi")))
    s = s.withColumn("ahead", read_ahead(F.when(F.size("last") == window, scaled), F.col("readouts")))
    s = s.select(*SERIES, "held", "span", F.element_at("last", -1).alias("now"), F.try_element_at("last", F.lit(-1 - MOMENTUM_LAG))["close"].alias("lagged"),
                 F.transform("ahead", lambda z: F.col("lo") + z * _range(F.col("lo"), F.col("hi"))).alias("ahead"), confidence(volatility(F.col("sd"), F.col("mean"))).alias("confidence"))
    j = requests.join(s, list(SERIES), "left")
    status = F.when(F.col("steps").isNull(), "bad_horizon").when(F.col("held").isNull(), "no_data").when(F.col("held") < window, "too_short").otherwise("ok")
    last, span, steps = F.col("now.close"), F.col("span"), F.col("steps")
    width = F.create_map(*(F.lit(x) for kv in BAR_SECONDS.items() for x in kv))[F.col("timeframe")]
    momentum = last + steps * (last - F.col("lagged")) / MOMENTUM_LAG
    trained = F.col("held") >= TRAINED_FROM + steps
    model = F.least(F.greatest(F.get("ahead", steps - 1), last - span), last + span)
    j = j.withColumn("status", status)
    answers = {"steps": steps, "last_close": last, "target_ts": F.col("now.timestamp") + steps * width, "momentum": momentum,
               "method": F.when(trained, "model").otherwise("momentum"), "predicted_price": F.when(trained, model).otherwise(momentum),
               "confidence": F.col("confidence")}
    return j.select("request_id", "user_id", "coin", "timeframe", "status", *(F.when(F.col("status") == "ok", x).alias(n) for n, x in answers.items()))

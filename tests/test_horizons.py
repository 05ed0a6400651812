"""Forecasts for 1 to 30 bars ahead, on series made up for the tests."""

import datetime as dt
import math

import pytest

from tickloom.operators import horizons
from tickloom.operators.blocks import with_context
from tickloom.plans import model_jobs

NAN = float("nan")
HOUR = 1_700_000_000 // 3600 * 3600


def wave(t):
    return 100 + 10 * math.sin(t / 9) + 3 * math.cos(t / 4)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("served"))
    rows = [("SIN", "hourly", HOUR + 3600 * t, wave(t)) for t in range(600)]
    rows += [("SIN", "hourly", HOUR + 3600 * 600, NAN)]
    rows += [("NEW", "daily", 86_400 * t, 50.0 + t) for t in range(100)] + [("MID", "hourly", 3600 * t, 50.0 + t % 5) for t in range(162)]
    rows += [("TINY", "hourly", 3600 * t, 5.0) for t in range(59)]
    bars = [(i, c, f, t, p, p, p, p) for i, (c, f, t, p) in enumerate(rows)]
    spark.createDataFrame(bars, "id long, coin string, timeframe string, timestamp long, open double, high double, low double, close double").write.parquet(f"{root}/ohlcv.parquet")
    asked = [(1, "u", "sin ", "Next 1 Hour"), (2, None, "SIN", "Next 30 Hours"), (3, "u", "NEW", "Next 3 Days"), (4, "u", "SIN", "next 1 hour"), (5, "u", "SIN", "Next 1 Hours"),
             (6, "u", "SIN", "Next 31 Hours"), (7, "u", None, "Next 1 Day"), (8, "u", "TINY", "Next 2 Hours"), (9, "u", "SIN", None), (10, "v", "SIN", "Next 1 Hour"),
             (11, "u", "SIN", "Next 2 Days"), (12, "u", "MID", "Next 3 Hours"), (13, "u", "MID", "Next 4 Hours"), (14, "u", "SIN", "Next 1 Hour\n")]
    spark.createDataFrame([(*r, dt.datetime(2024, 1, 1)) for r in asked], "request_id long, user_id string, coin string, horizon string, requested_at timestamp").write.parquet(
        f"{root}/forecast_requests.parquet")
    return root


def test_requests_are_answered_at_their_horizon_and_logged_once(spark, folder, tmp_path):
    ledger = str(tmp_path / "ledger")
    got = {r.request_id: r for r in model_jobs.serve_forecast_requests(spark, folder, ledger).collect()}
    assert {i: r.status for i, r in got.items()} == {
        1: "ok", 2: "ok", 3: "ok", 4: "bad_horizon", 5: "bad_horizon", 6: "bad_horizon", 7: "no_data", 8: "too_short", 9: "bad_horizon", 10: "ok", 11: "no_data", 12: "ok", 13: "ok", 14: "bad_horizon"}
    assert (got[3].method, got[3].predicted_price, got[3].momentum, got[3].target_ts, got[3].steps) == ("momentum", 152.0, 152.0, 86_400 * 102, 3)
    assert got[12].method == "model" and got[13].method == "momentum" and abs(got[12].predicted_price - got[12].last_close) <= 4
    assert got[1].coin == "SIN" and tuple(got[1])[1:] == tuple(got[10])[1:] and got[1].target_ts == HOUR + 3600 * 600
    for i, steps in ((1, 1), (2, 30)):
        assert got[i].method == "model" and got[i].last_close == wave(599)
        assert abs(got[i].predicted_price - wave(599 + steps)) < 1.0
    assert got[4].steps is got[4].last_close is got[4].method is None
    model_jobs.serve_forecast_requests(spark, folder, ledger)
    logged = spark.read.parquet(ledger)
    assert sorted(r.request_id for r in logged.collect()) == [1, 2, 3, 10, 12, 13]


def test_blocks_of_any_size_hold_the_same_samples(spark):
    """Windows of a series that is cut into overlapping blocks, each by its first close ahead."""
    series = spark.range(300).selectExpr("id pos", "id / 300d z", "'s' coin")
    for block_rows in (97, 1000):
        seen = []
        blocks = with_context(series, block_rows=block_rows, before=60, after=29).toPandas()
        for _, block in blocks.groupby("_blk"):
            first, x, y = horizons._samples(block, 60, 30)
            seen += [(p, round(a[0] * 300), round(a[-1] * 300), round(b[0] * 300), round(b[-1] * 300)) for p, a, b in zip(first["pos"], x, y)]
        assert sorted(seen) == [(p, p - 60, p - 1, p, p + 29) for p in range(60, 271)]

"""Users' accounts on hand-worked rows that are made up for the tests."""

import datetime as dt
import json
import math
import random

import pytest

from tickloom.operators import accounts

NAN = float("nan")
OHLCV = "id long, coin string, timeframe string, timestamp long, open double, high double, low double, close double"


def test_predictions_settle_against_the_next_bar(spark):
    hour = 1_700_000_000 // 3600 * 3600
    local = lambda s: (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s + 19_800)).isoformat(timespec="microseconds")
    day = hour // 86_400 * 86_400
    bars = [(1, "AAA", "hourly", hour + 3600, 101.0), (2, "AAA", "hourly", hour + 7200, NAN), (3, "AAA", "daily", day + 86_400, 90.0),
            (4, "AAA", "hourly", hour, 1.0), (5, "BBB", "hourly", hour + 3600, 100.0)]
    ohlcv = spark.createDataFrame([(i, c, f, t, p, p, p, p) for i, c, f, t, p in bars], OHLCV)
    rows = [(1, " aaa", "hourly", 100.0, 105.0, local(hour + 5)), (2, "AAA", "hourly", 100.0, 99.0, local(hour)), (3, "AAA", "hourly", 100.0, 105.0, local(hour + 3600)),
            (4, "AAA", "daily", 100.0, 80.0, local(hour)), (5, "BBB", "hourly", 100.0, 100.0, local(hour + 5)), (6, "BBB", "hourly", 100.0, 101.0, local(hour + 5)),
            (7, "AAA", "weekly", 1.0, 1.0, local(hour)), (8, "AAA", "hourly", 1.0, 1.0, "soon"), (9, "AAA", "hourly", NAN, 105.0, local(hour + 5))]
    got = accounts.settle_predictions(spark.createDataFrame(rows, "id long, coin string, timeframe string, current_price double, predicted_price double, timestamp string"), ohlcv)
    got_rows = {r.id: (r.target_ts, r.actual_price, r.is_correct, r.error_pct) for r in got.collect()}
    assert got_rows == {
        1: (hour + 3600, 101.0, True, pytest.approx(100 * 4 / 101)), 2: (hour + 3600, 101.0, False, pytest.approx(100 * 2 / 101)),
        3: (hour + 7200, None, None, None), 4: (day + 86_400, 90.0, True, pytest.approx(100 * 10 / 90)), 5: (hour + 3600, 100.0, True, 0.0),
        6: (hour + 3600, 100.0, False, 1.0), 7: (None, None, None, None), 8: (None, None, None, None), 9: (hour + 3600, 101.0, None, None)}
    assert {tuple(r) for r in accounts.hit_rates(got).collect()} == {("AAA", "hourly", 2, 0.5), ("AAA", "daily", 1, 1.0), ("BBB", "hourly", 2, 0.5)}


def test_positions_take_the_latest_usable_quote(spark):
    trades = [("u", "paper", "AAAUSDT", "buy", 3.0, 30.0), ("u", "paper", "aaa-usdt", "sell", 1.0, 15.0), ("u", "paper", "AAAUSDT", "buy", 5.0, 0.0),
              ("u", "live", "AAAUSDT", "sell", 2.0, 20.0), ("v", "live", "BBBUSDT", "buy", 0.1, 1.0), ("v", "live", "BBBUSDT", "buy", 0.2, 2.0),
              ("v", "live", "BBBUSDT", "sell", 0.3, 4.0), ("w", "live", "AAAUSDT", "buy", 1.0, NAN)]
    trades = spark.createDataFrame(trades, "user_id string, mode string, symbol string, side string, quantity double, notional_value double")
    a = lambda *q: json.dumps({"code": "0", "data": {"ticker": [{"symbol": s, "last": p} for s, p in q]}})
    at = lambda m: dt.datetime(2024, 1, 1, 0, m)
    pages = [(1, "ticker_a", at(0), a(("AAA-USDT", "7"))), (2, "ticker_b", at(1), json.dumps([{"symbol": "AAAUSDT", "price": "11"}])),
             (3, "ticker_a", at(1), a(("AAA-USDT", "12"), ("AAA-USDT", "13"), ("AAA-USDT", "-1"))), (4, "ticker_a", at(2), a(("AAA-USDT", "0"))), (5, "ticker_b", at(3), "<html>")]
    pages = spark.createDataFrame(pages, "page_id long, provider string, fetched_at timestamp, body string")
    got = {(r.user_id, r.mode, r.symbol): tuple(r)[3:] for r in accounts.value_positions(trades, pages).collect()}
    assert got == {("u", "paper", "AAAUSDT"): (2.0, -15.0, 13.0, 26.0, 11.0), ("u", "live", "AAAUSDT"): (-2.0, 20.0, 13.0, -26.0, -6.0),
                   ("v", "live", "BBBUSDT"): (0.0, 1.0, None, None, None)}


def test_export_holds_all_of_a_user_and_nobody_elses(spark):
    at = lambda m: dt.datetime(2024, 1, 1, 0, m)
    users = spark.createDataFrame([("a", "X@y.z ", "Ann", "email", at(0), None), ("b", "x@Y.z", None, "google", at(1), at(2)), ("c", "c@c.c", "", "email", at(1), None)],
                                  "id string, email string, name string, provider string, created_at timestamp, last_login timestamp")
    logins = spark.createDataFrame([(1, " x@y.z", at(9)), (1, " x@y.z", at(9)), (2, "X@Y.Z\t", at(3)), (3, "q@q.q", at(4))], "login_id long, email string, logged_in_at timestamp")
    predictions = spark.createDataFrame([(5, "a", "AAA"), (2, "a", "bbb"), (3, "anonymous", "AAA"), (4, None, "AAA"), (6, "A", "AAA")], "id long, user_id string, coin string").selectExpr(
        "*", "'hourly' timeframe", "1d current_price", "2d predicted_price", "50 confidence", "'t' timestamp")
    trades = spark.createDataFrame([(1, "b", "AAAUSDT"), (2, "zz", "AAAUSDT")], "id long, user_id string, symbol string").selectExpr(
        "*", "'buy' side", "1d quantity", "1d executed_price", "1d notional_value", "'live' mode", "'filled' status", "'t' created_at")
    got = {r.id: r for r in accounts.export_user_data(users, logins, predictions, trades).collect()}
    assert got["a"].email == "X@y.z " and got["a"].logins == got["b"].logins == [at(3), at(9)]
    assert [(p.id, p.coin) for p in got["a"].predictions] == [(2, "bbb"), (5, "AAA")] and got["a"].trades == []
    assert [t.id for t in got["b"].trades] == [1] and got["b"].predictions == []
    assert got["c"].logins == got["c"].predictions == got["c"].trades == []


def test_promotion_replaces_only_the_chosen_series(spark, tmp_path):
    from tickloom.plans import market_jobs as jobs
    lines = [(f"data/{layer}/hourly/{name}_hourly.csv", 1, "100", "7", "7", "7", price) for layer, name, price in
             (("raw", "aaa", "5"), ("raw", "bbb", "6"), ("live", "aaa", "1"), ("live", "bbb", "2"))]
    lines = spark.createDataFrame(lines, "path string, line_no long, timestamp string, open string, high string, low string, close string")
    lines.write.parquet(f"{tmp_path}/bar_files.parquet")
    spark.createDataFrame([], "alias string, symbol string, display_name string").write.parquet(f"{tmp_path}/instrument_aliases.parquet")
    live = f"{tmp_path}/live"
    jobs.promote_live(spark, str(tmp_path), live=live)
    spark.createDataFrame([("bbb", 9.0)], "x string, close double").selectExpr("'BBB' coin", "'hourly' timeframe", "100L ts", "close").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("timeframe", "coin").parquet(live)
    jobs.promote_live(spark, str(tmp_path), [("AAA", "hourly")], live=live)
    assert {(r.coin, r.close) for r in spark.read.parquet(live).collect()} == {("AAA", 5.0), ("BBB", 9.0)}

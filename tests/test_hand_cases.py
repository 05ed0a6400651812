"""Hand-worked cases from the formulas, on small rows built here (odd rows included)."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tickloom.functions.formatting import amount_text, quantity_text
from tickloom.functions.parsing import instant_from_local_text, local_text, to_number
from tickloom.operators import cleaning, ledgers, market, series, sync
from tickloom.operators.ranking import global_rank
from tickloom.sources.pages import parse_bar_pages

OHLCV = "id long, coin string, timeframe string, timestamp long, open double, high double, low double, close double"


def ohlcv(spark, closes, coin="AAA", timeframe="hourly", step=3600, start=1_700_000_000):
    rows = [(i + 1, coin, timeframe, start + i * step, c, c, c, c) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, OHLCV)


def test_to_number_odd_text(spark):
    vals = ["1", " 2.5 ", "1e3", "123.0", "x", "NaN", "", None, "-", "n/a", "1d", "inf", "1e999"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(to_number("t")).collect()]
    assert got == [1.0, 2.5, 1000.0, 123.0, None, None, None, None, None, None, None, None, None]


def test_clean_order_coerce_then_floor_then_keep_last(spark):
    # (ts, price) in file order: (1,5) (1,6) (2,7) (2,0.5) (3,"x") (4,NaN) (5,1) -> (1,6) (2,7) (5,1)
    lines = [(1, "5"), (1, "6"), (2, "7"), (2, "0.5"), (3, "x"), (4, "NaN"), (5, "1")]
    rows = [("data/raw/hourly/aaa_hourly.csv", i + 1, str(ts), p, p, p, p) for i, (ts, p) in enumerate(lines)]
    bf = spark.createDataFrame(rows, "path string, line_no long, timestamp string, open string, high string, "
                                     "low string, close string")
    for c in ("unit", "type", "market", "instrument", "volume", "date", "date_utc", "date_ist", "cryptocurrency"):
        bf = bf.withColumn(c, F.lit(None).cast("string"))
    aliases = spark.createDataFrame([("aaa", "AAA", "Aaa")], "alias string, symbol string, display_name string")
    got = [(r.ts, r.close) for r in cleaning.clean_bar_files(bf, aliases).orderBy("ts").collect()]
    assert got == [(1, 6.0), (2, 7.0), (5, 1.0)]


def _layer_rows(spark, history, live):
    rows = []
    for layer, bars in (("archive", history), ("live", live)):
        for i, (ts, c) in enumerate(sorted(bars.items())):
            rows.append((f"data/{layer}/hourly/AAA_hourly.csv", i + 1, str(ts), str(c)))
    return spark.createDataFrame(rows, "path string, line_no long, timestamp string, close string")


def test_archive_merge_live_wins_and_added(spark):
    got = cleaning.archive_merge(_layer_rows(spark, {1: 10, 2: 20}, {2: 21, 3: 30})).orderBy("ts").collect()
    assert [(r.ts, r.close, r.added) for r in got] == [(1, "10", 1), (2, "21", 1), (3, "30", 1)]
    got = cleaning.archive_merge(_layer_rows(spark, {1: 10, 2: 20}, {2: 21})).orderBy("ts").collect()
    assert [(r.ts, r.close, r.added) for r in got] == [(1, "10", 0), (2, "20", 0)]


def test_sync_cursor_threshold(spark):
    a = ohlcv(spark, [1.0] * 65, coin="A")
    b = ohlcv(spark, [1.0] * 66, coin="B")
    got = {r.coin: r.cursor for r in sync.sync_cursor(a.unionByName(b)).collect()}
    assert got["A"] == sync.DEFAULT_NOW - 8_640_000
    assert got["B"] == 1_700_000_000 + 65 * 3600


def test_confidence_momentum_trend(spark):
    df = ohlcv(spark, [float(x) for x in range(101, 161)])
    vc = series.volatility_confidence(df).first()
    assert math.isclose(vc.volatility, 13.2706, abs_tol=1e-4) and vc.confidence == 55
    mf = series.momentum_forecast(df).first()
    assert math.isclose(mf.forecast, 161.0)
    change = 100 * (mf.forecast - mf.last_close) / mf.last_close
    assert math.isclose(change, 0.625)
    assert series.volatility_confidence(ohlcv(spark, [5.0] * 60)).first().confidence == 95


def test_make_windows_and_split(spark):
    w = series.make_windows(ohlcv(spark, [1.0, 2.0, 3.0, 4.0, 5.0]), window=3, horizon=1).orderBy("target_ts").collect()
    assert [(r.x, r.y) for r in w] == [([1.0, 2.0, 3.0], [4.0]), ([2.0, 3.0, 4.0], [5.0])]
    s = series.chronological_split(ohlcv(spark, [float(i) for i in range(160)])).groupBy("set").count().collect()
    assert {r["set"]: r["count"] for r in s} == {"train": 73, "val": 12, "test": 15}


def test_eligibility_boundary(spark):
    got = {r.coin: (r.trainable, r.reason) for r in series.eligible_series(
        ohlcv(spark, [1.0] * 159, coin="A").unionByName(ohlcv(spark, [1.0] * 160, coin="B"))).collect()}
    assert got == {"A": (False, "too_few_windows"), "B": (True, None)}


def test_error_metrics_example(spark):
    df = spark.createDataFrame([("s", 100.0, 110.0), ("s", 200.0, 180.0)], "k string, y_true double, y_pred double")
    r = series.score_errors(df, ["k"]).first()
    assert math.isclose(r.rmse, 15.8114, abs_tol=1e-4) and math.isclose(r.mae, 15) and math.isclose(r.mape, 10)


def test_local_text_and_back(spark):
    df = spark.createDataFrame([(1704067200,)], "ts long")
    assert df.select(local_text("ts", "Asia/Kolkata")).first()[0] == "2024-01-01 05:30:00+05:30"
    t = spark.createDataFrame([("2024-01-01T05:30:00.000001",), ("bad",)], "t string")
    got = [r[0] for r in t.select(F.unix_micros(instant_from_local_text("t", "Asia/Kolkata"))).collect()]
    assert got == [1704067200 * 1_000_000 + 1, None]


def _brute_limits(rows):
    total, out = 0.0, {}
    for rid, n in rows:
        if n > 250:
            out[rid] = (False, "per_order", total)
        elif total + n > 1000:
            out[rid] = (False, "daily", total)
        else:
            total += n
            out[rid] = (True, None, total)
    return out


def test_limit_decisions_example_and_brute_force(spark):
    import random
    example = [(i, float(n)) for i, n in enumerate([251, 250, 250, 250, 200, 100, 50])]
    rng = random.Random(7)
    groups = {"u1": example, "u2": [(100 + i, float(rng.choice([0.5, 30, 99, 240, 250, 260, 400]))) for i in range(40)]}
    rows = [(u, "live", rid, rid, n) for u, xs in groups.items() for rid, n in xs]
    df = spark.createDataFrame(rows, "user_id string, mode_norm string, request_id long, requested_at long, notional double")
    got = {r.request_id: (r.accepted, r.reason, r.day_total) for r in
           market.limit_decisions(df, ["user_id", "mode_norm"], ["requested_at", "request_id"]).collect()}
    want = {}
    for xs in groups.values():
        want.update(_brute_limits(xs))
    assert got == want
    assert got[6] == (True, None, 1000.0) and got[5] == (False, "daily", 950.0)


def test_amount_and_quantity_text(spark):
    df = spark.createDataFrame([(1234567.5, 0.5), (0.0, None), (None, 1.0), (999.999, 0.123456789), (12.3, 2.0)],
                               "p double, q double")
    got = [tuple(r) for r in df.select(amount_text(F.col("p")), quantity_text(F.col("q"))).collect()]
    assert got == [("INR 12,34,567.5", "0.5"), ("INR 0", None), ("INR 0", "1"), ("INR 1,000", "0.12345679"),
                   ("INR 12.3", "2")]


def test_bar_page_envelopes(spark):
    bar = '{"TIMESTAMP":100,"INSTRUMENT":"AAA-USD","OPEN":"x","CLOSE":2.5}'
    bodies = ['{"Data":[%s]}' % bar, '{"Data":{"Data":[%s,%s]}}' % (bar, bar), '{"data":[%s]}' % bar,
              '{"Data":[%s' % bar, '<html>429</html>']
    pages = spark.createDataFrame([(i, "index", "hourly", 200, b) for i, b in enumerate(bodies)],
                                  "page_id long, provider string, timeframe string, http_status int, body string")
    pages = pages.withColumn("fetched_at", F.current_timestamp())
    got = parse_bar_pages(pages).groupBy("page_id").count().orderBy("page_id").collect()
    assert [(r.page_id, r["count"]) for r in got] == [(0, 1), (1, 2), (2, 1)]
    one = parse_bar_pages(pages).where("page_id = 0").first()
    assert one.open is None and one.close == 2.5 and one.ts == 100


def test_global_rank_matches_sort(spark):
    rows = [(i % 7 if i % 5 else None, f"k{i % 3}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "a long, b string, c long")
    ranked = global_rank(df, [F.col("a").asc_nulls_last(), F.col("b"), F.col("c")], "rank").toPandas()
    brute = pd.DataFrame(rows, columns=["a", "b", "c"])
    brute["a_null"] = brute["a"].isna()
    brute = brute.sort_values(["a_null", "a", "b", "c"]).reset_index(drop=True)
    brute["rank"] = range(1, len(brute) + 1)
    merged = ranked.merge(brute[["c", "rank"]], on="c", suffixes=("", "_b"))
    assert (merged["rank"] == merged["rank_b"]).all() and len(merged) == 200


def test_trend_signal_boundaries(spark):
    df = spark.createDataFrame([(1, 100.0, 102.0), (2, 100.0, 98.0), (3, 100.0, 102.5), (4, 0.0, 1.0), (5, None, 1.0)],
                               "id long, current_price double, predicted_price double")
    got = {r.id: r.trend for r in ledgers.trend_signal(df).collect()}
    assert got == {1: "neutral", 2: "neutral", 3: "bullish", 4: None, 5: None}


def _brute_rates(samples, range_s=300):
    out = {}
    by_series = {}
    for lid, inst, labels, t, v in samples:
        by_series.setdefault((inst, tuple(sorted(labels.items()))), []).append((t, lid, v))
    for rows in by_series.values():
        rows.sort()
        for t, lid, _ in rows:
            win = [(tt, vv) for tt, ll, vv in rows if t - range_s < tt <= t]
            if len(win) < 2 or win[-1][0] == win[0][0]:
                out[lid] = None
                continue
            inc = sum((b - a) if b >= a else b for (_, a), (_, b) in zip(win, win[1:]))
            out[lid] = inc / (win[-1][0] - win[0][0])
    return out


def test_gap_report_counts_holes(spark):
    from tickloom.operators.quality import gap_report
    ts = [0, 1, 2, 5, 6, 10]
    rows = [(i, "A", "hourly", 1_700_000_000 + t * 3600, 1.0, 1.0, 1.0, 1.0) for i, t in enumerate(ts)]
    r = gap_report(spark.createDataFrame(rows, OHLCV)).first()
    assert (r.rows, r.expected, r.missing, r.gaps, r.longest_gap_bars) == (6, 11, 5, 2, 3)


def test_live_corrections(spark):
    from tickloom.operators.quality import live_corrections
    rows = [("data/archive/hourly/AAA_hourly.csv", 1, "1", "10"), ("data/archive/hourly/AAA_hourly.csv", 2, "2", "20"),
            ("data/live/hourly/AAA_hourly.csv", 1, "2", "21"), ("data/live/hourly/AAA_hourly.csv", 2, "3", "30"),
            ("data/live/hourly/AAA_hourly.csv", 3, "1", "10.0")]
    df = spark.createDataFrame(rows, "path string, line_no long, timestamp string, close string")
    r = live_corrections(df).first()
    assert (r.coin, r.timeframe, r.overlap, r.corrected) == ("AAA", "hourly", 2, 1)


def test_read_series_detects_columns(spark):
    from tickloom.sources.series import read_series
    df = spark.createDataFrame([("2024-01-01 00:00:00", "5.5"), ("bad", "1"), ("1704067260", "x")],
                               "Date_UTC string, CLOSE string")
    got = sorted(tuple(r) for r in read_series(df).collect())
    assert got == [(1704067200, 5.5), (1704067260, None)]


def test_append_ledger_is_idempotent_per_batch(spark, tmp_path):
    from tickloom.operators.ledgers import append_ledger
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, coin string")
    path = str(tmp_path / "ledger")
    append_ledger(rows, path, "b1")
    append_ledger(rows, path, "b1")
    append_ledger(rows.limit(1), path, "b2")
    assert spark.read.parquet(path).count() == 3


def test_snapshots_switch_and_skip_applied_batches(spark, tmp_path):
    from tickloom.operators.sync import current_snapshot, write_snapshot
    root = str(tmp_path / "serving")
    assert current_snapshot(spark, root) is None
    a = spark.createDataFrame([(1,)], "x long")
    p0 = write_snapshot(a, root, "b0")
    p1 = write_snapshot(a.union(a), root, "b1")
    assert write_snapshot(a, root, "b0") == p0 and p0 != p1
    assert current_snapshot(spark, root) == p1
    assert spark.read.parquet(p1).count() == 2


def test_forecaster_learns_linear_series_and_warm_starts(spark):
    import numpy as np
    from tickloom.operators import models
    rng = np.random.default_rng(1)
    n = 400
    t = np.arange(n)
    closes = 100 + 10 * np.sin(t / 9.0) + 0.05 * rng.standard_normal(n)
    df = ohlcv(spark, [float(c) for c in closes])
    elig = series.eligible_series(df)
    m = models.train_forecasters(df, elig).checkpoint()
    assert m.count() == 1
    scores = models.score_windows(df, m).toPandas()
    err = (scores["y_pred"] - scores["y_true"]).abs().mean()
    base = series.momentum_backtest(df).first().mae
    assert err < base / 3
    warm = models.train_forecasters(df, elig, prior=m).first()
    assert warm.warm is True


def test_upsert_profiles_rules(spark):
    import datetime as dt
    def t(d):
        return dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)

    # Made-up people and e-mail addresses for the test.
    users = spark.createDataFrame([
        ("u1", " Ann@X.org ", "Ann", None, t(1), t(2), "email"),
        ("u2", "ann@x.org", "Ann B", None, t(3), None, "email"),
        ("u3", "bob@y.org", "", "a.png", t(1), None, "google")],
        "id string, email string, name string, avatar string, created_at timestamp, last_login timestamp, provider string")
    logins = spark.createDataFrame([
        (1, "ANN@x.org", "Annie", "", "google", t(5)), (2, "ann@x.org", "", "p.png", "email", t(6)),
        (2, "ann@x.org", "", "p.png", "email", t(6)), (3, "new@z.org", "Zed", None, "google", t(4)),
        (4, None, "Nobody", None, "email", t(7))],
        "login_id long, email string, name string, avatar string, provider string, logged_in_at timestamp")
    got = {r.id: r for r in ledgers.upsert_profiles(users, logins).collect()}
    assert got["u1"].name == "Annie" and got["u1"].avatar == "p.png" and got["u1"].provider == "email"
    assert got["u1"].last_login.day == 6 and got["u2"].name == "Ann B" and got["u2"].last_login is None
    assert got["u3"].name == "" and len(got) == 4
    fresh = [r for r in got.values() if r.email_key == "new@z.org"][0]
    assert fresh.created_at.day == 4 and fresh.name == "Zed"


def test_inject_live_price(spark):
    df = ohlcv(spark, [1.0, 2.0, 3.0], coin="AAA").unionByName(ohlcv(spark, [5.0], coin="BBB"))
    pages = spark.createDataFrame([
        (1, "ticker_b", dt_utc(1), '[{"symbol": "AAAUSDT", "price": "9"}]'),
        (2, "ticker_a", dt_utc(2), '{"data": {"ticker": [{"symbol": "AAA-USDT", "last": "0"}]}}')],
        "page_id long, provider string, fetched_at timestamp, body string")
    got = {r.coin: (r.closes, r.injected) for r in market.inject_live_price(df, pages, rate=2.0).collect()}
    assert got == {"AAA": ([1.0, 2.0, 18.0], True), "BBB": ([5.0], False)}


def dt_utc(day):
    import datetime as dt
    return dt.datetime(2024, 12, day, tzinfo=dt.timezone.utc)


def _brute_asof(events, steps, max_age=None):
    out = {}
    for eid, key, t in events:
        best = None
        for skey, st, order, v in steps:
            if skey == key and st <= t and (best is None or (st, order) > (best[0], best[1])):
                best = (st, order, v)
        if best is not None and max_age is not None and t - best[0] > max_age:
            best = None
        out[eid] = None if best is None else best[2]
    return out


def test_asof_joins_match_brute_force(spark):
    import random
    from tickloom.operators.asof import asof_join, asof_small
    rng = random.Random(11)
    day = 86_400_000_000
    steps = [(rng.choice(["HOT", "HOT", "HOT", "b", "c"]), rng.randrange(0, 20 * day), rng.randrange(5), float(i))
             for i in range(300)]
    steps += [("HOT", steps[0][1], 9, -1.0)]  # a tie at the same time: the greater order wins
    events = [(i, rng.choice(["HOT", "b", "c", "zz"]), rng.randrange(-day, 25 * day)) for i in range(400)]
    ev = spark.createDataFrame(events, "eid long, k string, t long")
    st = spark.createDataFrame(steps, "k string, st long, o long, v double")
    got = {r.eid: r.v for r in asof_join(ev, st, ["k"], F.col("t"), F.col("st"), ["o"], ["v"], bucket=day).collect()}
    assert got == _brute_asof(events, steps)
    got = {r.eid: r.v for r in asof_join(ev, st, ["k"], F.col("t"), F.col("st"), ["o"], ["v"], bucket=day,
                                         max_age=2 * day).collect()}
    assert got == _brute_asof(events, steps, max_age=2 * day)
    one = [(s[1], s[2], s[3]) for s in steps if s[0] == "b"]
    glob = spark.createDataFrame(one, "st long, o long, v double")
    got = {r.eid: r.v for r in asof_small(ev, glob, F.col("t"), F.col("st"), ["o"], ["v"], bucket=day).collect()}
    assert got == _brute_asof([(e, "b", t) for e, _, t in events], [("b",) + s for s in one])


def test_distributed_training_equals_single_series_fit(spark):
    """Blocks add up to what a plain loop over one series' windows gives."""
    from tickloom.operators import models
    closes = 50 + np.cumsum(np.random.default_rng(5).standard_normal(300))
    df = ohlcv(spark, [float(c) for c in closes])
    m = models.train_forecasters(df, series.eligible_series(df), block_rows=70).first()

    z = (closes - closes.min()) / (closes.max() - closes.min())
    recurrent, inputs, bias = models.network()
    seen = []
    for i in range(60, 300):
        h = np.zeros(models.UNITS)
        for v in z[i - 60 : i]:
            h = np.tanh(h @ recurrent + v * inputs + bias)
        seen.append([*h, z[i - 1], 1.0])
    seen, y = np.array(seen), z[60:]
    train, val = slice(0, 174), slice(174, 204)  # 36 of 240 samples are for the test, 30 of the other 204 for validation
    sums = [(seen[s].T @ seen[s], seen[s].T @ y[s], y[s] @ y[s], len(y[s])) for s in (train, val)]
    w, steps, err = models.fit_readout(*sums)
    assert m.train_rows == 174 and math.isclose(m.val_rmse_scaled, err, rel_tol=1e-3)
    assert math.isclose(err, np.sqrt(np.mean((seen[val] @ w - y[val]) ** 2)), rel_tol=1e-6)
    assert np.allclose(seen @ np.append(m.weights, m.bias), seen @ w, atol=1e-3)

    scores = models.score_windows(df, spark.createDataFrame([m], models.MODEL_SCHEMA), block_rows=70).toPandas().sort_values("target_ts")
    assert np.allclose(scores["y_true"], closes[234:]) and list(scores["set"]) == ["val"] * 30 + ["test"] * 36
    want = seen[174:] @ np.append(m.weights, m.bias) * (closes.max() - closes.min()) + closes.min()
    assert np.allclose(scores["y_pred"], want)


def test_readout_training_nears_least_squares_and_stops_early():
    from tickloom.operators.models import MOST_STEPS, fit_readout
    rng = np.random.default_rng(3)
    x, noise = rng.standard_normal((80, 12)), rng.standard_normal(80)
    sums = lambda a, y: (a.T @ a, a.T @ y, y @ y, len(y))
    y = x @ np.arange(12.0) + noise
    w, _, _ = fit_readout(sums(x, y), None)
    assert np.allclose(w, np.linalg.lstsq(x, y, rcond=None)[0], atol=1e-5)
    held = rng.standard_normal((80, 12))
    w, steps, err = fit_readout(sums(x, noise), sums(held, np.zeros(80)), np.zeros(12))
    assert steps == 0 and err == 0 and not w.any() and steps < MOST_STEPS


def test_forecasts_are_logged_once_per_run(spark, tmp_path):
    from tickloom.plans import model_jobs
    root, ledger = str(tmp_path / "tables"), str(tmp_path / "ledger")
    wave = [100 + 10 * math.sin(i / 9) for i in range(400)]
    ramp = [10.0 + i for i in range(70)]  # too short to train
    bars = ohlcv(spark, wave).union(ohlcv(spark, ramp, coin="BBB")).union(ohlcv(spark, ramp[:59], coin="CCC"))
    bars.write.parquet(f"{root}/ohlcv.parquet")
    spark.createDataFrame([], "page_id long, provider string, fetched_at timestamp, body string").write.parquet(f"{root}/quote_pages.parquet")
    spark.createDataFrame([(41,)], "id long").write.parquet(f"{root}/predictions.parquet")
    got = {r.coin: r for r in model_jobs.forecast_all(spark, root, ledger=ledger).collect()}
    assert {c: (r.id, r.method) for c, r in got.items()} == {"AAA": (42, "model"), "BBB": (43, "momentum")}
    assert math.isclose(got["BBB"].predicted_price, 80.0)
    assert abs(got["AAA"].predicted_price - (100 + 10 * math.sin(400 / 9))) < abs(wave[-1] - (100 + 10 * math.sin(400 / 9))) / 2
    again = {r.coin: r for r in model_jobs.forecast_all(spark, root, ledger=ledger).collect()}
    assert again == got and spark.read.parquet(ledger).count() == 2


def test_validation_run_summarises_every_table(spark, data_dir, tmp_path):
    from tickloom.plans import composite
    root = f"{data_dir}/sf0.01"
    out = composite.validate_and_publish(spark, root, out=str(tmp_path / "v"))
    rows = {r.step: r for r in out.collect()}
    files = spark.read.parquet(f"{root}/bar_files.parquet").select("path").distinct().count()
    assert rows["quality_report"].rows == files and rows["profile_datasets"].rows == files
    assert set(rows) == {"profile_datasets", "inventory_summary", "quality_report", "retention_check", "drift_report",
                         "feature_source"}

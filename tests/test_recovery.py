"""Stops halfway, tables stored as folders, and odd text, on rows made up for the test."""

from tickloom.functions.parsing import to_number
from tickloom.operators import cleaning, ledgers, market
from tickloom.plans import market_jobs


def test_white_space_around_numbers(spark):
    rows = spark.createDataFrame([("\t12.5\n",), (" 3 ",), ("1\t2",)], "t string")
    assert [r[0] for r in rows.select(to_number("t")).collect()] == [12.5, 3.0, None]


def test_truncated_fill_gives_no_row(spark):
    rows = [(1, "2", '{"orderId": "7", "status": "FIL'), (2, "2", '{"status": "FILLED", "executedQty": "2", "cummulativeQuoteQty": "8"}'), (3, "2", "[1]")]
    got = market.fill_price(spark.createDataFrame(rows, "request_id long, quantity string, fill string")).collect()
    assert [(r.request_id, r.executed_price, r.status) for r in got] == [(2, 4.0, "filled")]


def test_blank_user_is_a_user(spark):
    rows = spark.createDataFrame([(1, " ", "ABCUSDT", "buy", "1", "live"), (2, "", "ABCUSDT", "buy", "1", "live")],
                                 "request_id long, user_id string, symbol string, side string, quantity string, mode string")
    assert {r.request_id: r.reason for r in market.validate_orders(rows).collect()} == {1: None, 2: "missing_user"}


def test_archive_merge_keeps_series_without_timeframe(spark):
    rows = [(f"data/{layer}/hourly/abc.csv", n, str(ts), "2") for layer, n, ts in (("archive", 1, 10), ("live", 1, 10), ("live", 2, 20))]
    files = spark.createDataFrame(rows, "path string, line_no long, timestamp string, close string")
    assert sorted((r.ts, r.added) for r in cleaning.archive_merge(files).collect()) == [(10, 1), (20, 1)]


def test_half_written_ledger_batch_is_retried(spark, tmp_path):
    path = str(tmp_path / "ledger")
    spark.range(3).write.parquet(f"{path}/_staged-stopped")
    assert ledgers.append_ledger(spark.range(5), path, "b1") and not ledgers.append_ledger(spark.range(5), path, "b1")
    assert spark.read.parquet(path).count() == 5


def test_upsert_writes_one_snapshot_per_batch(spark, sf01, tmp_path):
    out = str(tmp_path / "serving")
    first = market_jobs.upsert_bars(spark, sf01, out, "b1")
    again = market_jobs.upsert_bars(spark, sf01, out, "b1")
    assert first.inputFiles() == again.inputFiles() and first.count() == market_jobs.upsert_bars(spark, sf01).count()


def test_limits_of_a_busy_day(spark):
    """20,000 orders of one user in a day: totals run on over all chunks of the fold."""
    rows = spark.range(20_000).selectExpr("id request_id", "'u' user_id", "cast(if(id % 7 = 0, 300, 0.03125 + id % 3 * 0.03125) as double) notional")
    got = {r.request_id: r for r in market.limit_decisions(rows, ["user_id"], ["request_id"]).collect()}
    total = 0.0
    for i in range(20_000):
        n = 300 if i % 7 == 0 else 0.03125 + i % 3 * 0.03125
        reason = "per_order" if n > market.PER_ORDER_LIMIT else "daily" if total + n > market.DAILY_LIMIT else None
        total += 0 if reason else n
        assert (got[i].reason, got[i].accepted, got[i].day_total) == (reason, reason is None, total)

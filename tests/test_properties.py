"""Properties: results ignore blocking and partitioning, upserts and cleaning are idempotent, scaling round-trips."""

import math
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_frames_close
from tickloom.operators import cleaning, series, sync
from tickloom.operators.blocks import series_positions
from tickloom.plans import market_jobs as jobs
from tickloom.sources.bar_files import read_aliases, read_bar_files
from tickloom.sources.tables import read_table


def _ohlcv(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.01"), "ohlcv")


def test_series_positions_match_row_number(spark, data_dir):
    o = _ohlcv(spark, data_dir).select("coin", "timeframe", "timestamp")
    got = series_positions(o, ["coin", "timeframe"], "timestamp", time_block=3 * 3600).toPandas()
    w = Window.partitionBy("coin", "timeframe").orderBy("timestamp")
    want = o.select("coin", "timeframe", "timestamp", (F.row_number().over(w) - 1).alias("pos"),
                    F.count(F.lit(1)).over(Window.partitionBy("coin", "timeframe")).alias("rows")).toPandas()
    assert_frames_close(got[list(want.columns)], want, ["coin", "timeframe", "timestamp"])


def test_windows_ignore_row_blocks(spark, data_dir):
    o = _ohlcv(spark, data_dir)
    for fn, key in ((series.rolling_confidence, ["id"]), (series.make_windows, ["coin", "timeframe", "target_ts"]),
                    (series.momentum_backtest, ["coin", "timeframe"]),
                    (series.samples, ["coin", "timeframe", "target_ts"])):
        small = fn(o, block_rows=61).toPandas()
        whole = fn(o).toPandas()
        assert len(small) > 0
        assert_frames_close(small, whole, key)


def test_results_ignore_shuffle_partitions(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        outs = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            outs.append([jobs.next_forecast(spark, root).toPandas(), jobs.sort_panel(spark, root).toPandas(),
                         jobs.price_orders(spark, root).toPandas()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for a, b, key in zip(outs[0], outs[1], (["instrument"], ["path", "line_no"], ["request_id"])):
        assert_frames_close(a, b, key)


def test_upsert_is_idempotent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    pages = read_table(spark, root, "bar_pages")
    updates = sync.latest_page_bars(pages)
    once = sync.upsert_bars(read_table(spark, root, "ohlcv"), updates).checkpoint()
    twice = sync.upsert_bars(once, updates).toPandas()
    assert_frames_close(twice, once.toPandas(), ["coin", "timeframe", "timestamp"])


def test_clean_layer_rewrite_changes_nothing(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    df = cleaning.clean_bar_files(read_bar_files(spark, root), read_aliases(spark, root))
    out = str(tmp_path / "cleaned")
    cleaning.write_layer(df, out)
    first = spark.read.parquet(out).toPandas()
    cleaning.write_layer(df, out)
    again = spark.read.parquet(out).toPandas()
    assert_frames_close(again[list(first.columns)], first, ["coin", "timeframe", "ts"])


def test_minmax_round_trip(spark, data_dir):
    o = _ohlcv(spark, data_dir)
    s = series.minmax_scale(o).join(o.select("id", "close"), "id")
    back = s.select("close", series.inverse_scale(F.col("scaled"), F.col("lo"), F.col("hi")).alias("b")).collect()
    assert back and all(math.isclose(r.close, r.b, rel_tol=1e-12) for r in back)


def test_stream_sync_equals_batch_sync(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    batch = jobs.sync_serving_bars(spark, root).drop("inserted").toPandas()
    stream = jobs.stream_sync(spark, root, str(tmp_path / "state")).toPandas()
    assert_frames_close(stream[list(batch.columns)], batch, ["coin", "timeframe", "timestamp"])

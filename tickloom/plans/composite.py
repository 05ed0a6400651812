"""Composite jobs: the refresh run and the validation run, composed from the operators.

Each writes its tables under an output folder and returns one summary row per
table (name, rows, path), so a scheduler can check the run without reading
the tables back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import cleaning, drift, features, quality, series, sync
from tickloom.operators.models import train_forecasters
from tickloom.sources.bar_files import read_aliases, read_bar_files
from tickloom.sources.tables import new_output_dir, read_table

SUMMARY = "step string, rows long, passed boolean, path string"

def _write(df: DataFrame, path: str, partition_by=None) -> int:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path).count()


def refresh(spark: SparkSession, root: str, out: str | None = None, now: int = sync.DEFAULT_NOW,
            do_sync: bool = True, train: bool = True) -> DataFrame:
    """Sync the serving table, clean and merge the landed files, train, and write the report tables."""
    out = out or new_output_dir(spark, "refresh")
    rows = []
    ohlcv = read_table(spark, root, "ohlcv")
    pages = read_table(spark, root, "bar_pages")
    serving = ohlcv
    if do_sync:
        synced = sync.sync_serving_bars(pages, ohlcv, now)
        path = sync.write_snapshot(synced.drop("inserted"), f"{out}/serving", batch=f"sync-{now}")
        serving = spark.read.parquet(path)
        rows.append(("sync_serving_bars", serving.count(), True, path))
    bar_files = read_bar_files(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    aliases = read_aliases(spark, root)
    cleaned = cleaning.clean_bar_files(bar_files, aliases)
    rows.append(("clean_bar_files", _write(cleaned, f"{out}/cleaned", ["timeframe", "coin"]), True, f"{out}/cleaned"))
    panel = cleaning.merge_panel(bar_files, aliases)
    n = panel.count()
    cleaning.export_panel(panel, f"{out}/merged", files_per_timeframe=1 + n // cleaning.ROWS_PER_EXPORT)
    rows.append(("merge_panel", n, True, f"{out}/merged"))
    if train:
        m = train_forecasters(serving, series.eligible_series(serving))
        rows.append(("train_forecasters", _write(m, f"{out}/models"), True, f"{out}/models"))
    rows.append(("series_inventory", _write(quality.series_inventory(serving), f"{out}/inventory"), True,
                 f"{out}/inventory"))
    report = quality.quality_report(bar_files)
    n = _write(report, f"{out}/quality")
    ok = spark.read.parquet(f"{out}/quality").where(~F.col("success")).count() == 0
    rows.append(("quality_report", n, ok, f"{out}/quality"))
    rows.append(("drift_report", _write(drift.drift_report(serving), f"{out}/drift"), True, f"{out}/drift"))
    rows.append(("feature_source", _write(features.feature_source(serving), f"{out}/features"), True,
                 f"{out}/features"))
    bar_files.unpersist()
    return spark.createDataFrame(rows, SUMMARY)


def validate_and_publish(spark: SparkSession, root: str, out: str | None = None, fail: bool = False) -> DataFrame:
    """Inventory, quality gate, retention, drift and feature tables from one scan of the landed files.

    With `fail`, raises when the quality or retention gate fails (after writing every table).
    """
    out = out or new_output_dir(spark, "validate")
    bar_files = read_bar_files(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    aliases = read_aliases(spark, root)
    ohlcv = read_table(spark, root, "ohlcv")
    rows = []
    rows.append(("profile_datasets", _write(quality.profile_datasets(bar_files), f"{out}/profile"), True,
                 f"{out}/profile"))
    rows.append(("inventory_summary", _write(quality.inventory_summary(bar_files), f"{out}/inventory"), True,
                 f"{out}/inventory"))
    n = _write(quality.quality_report(bar_files), f"{out}/quality")
    q_ok = spark.read.parquet(f"{out}/quality").where(~F.col("success")).count() == 0
    rows.append(("quality_report", n, q_ok, f"{out}/quality"))
    n = _write(quality.retention_check(bar_files, aliases), f"{out}/retention")
    r_ok = spark.read.parquet(f"{out}/retention").where(~F.col("exists")).count() == 0
    rows.append(("retention_check", n, r_ok, f"{out}/retention"))
    rows.append(("drift_report", _write(drift.drift_report(ohlcv), f"{out}/drift"), True, f"{out}/drift"))
    rows.append(("feature_source", _write(features.feature_source(ohlcv), f"{out}/features"), True,
                 f"{out}/features"))
    bar_files.unpersist()
    summary = spark.createDataFrame(rows, SUMMARY)
    if fail and not (q_ok and r_ok):
        raise quality.QualityGateError(f"validation failed: quality={q_ok} retention={r_ok}")
    return summary

"""Readers for the landed and serving tables.

Each table is one Parquet dataset named `<root>/<name>.parquet`. Readers select
only the columns a job needs so Catalyst prunes the scan (`ReadSchema`).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "price_ticks", "bar_files", "bar_pages", "quote_pages", "instrument_aliases", "ohlcv",
    "predictions", "trades", "order_requests", "users", "logins", "metric_lines",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def work_dir(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and written layers.

    Uses the cluster's `spark.checkpoint.dir` (or the context's checkpoint dir).
    Only a local-mode session without one gets a fresh scratch folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        d = tempfile.mkdtemp(prefix="tickloom-")
        sc.setCheckpointDir(d)
    return d


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A path below the work folder that no run has used. Spark makes the folder on the file system the path names."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def estimated_bytes(df: DataFrame):
    """Optimizer size estimate of a plan, or None when it is not known.

    For plans over files the estimate comes from file sizes and does not
    shrink with filters, so it bounds the real size from above.
    """
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def bounded_broadcast(df: DataFrame, max_bytes: int = 64 * 1024 * 1024) -> DataFrame:
    """Broadcast hint only when the side's estimated size is at most `max_bytes`.

    Beyond the bound (or with no estimate) the plain DataFrame is returned and
    Spark plans a shuffle join, where AQE still checks runtime sizes and splits
    skewed partitions.
    """
    size = estimated_bytes(df)
    return F.broadcast(df) if size is not None and size <= max_bytes else df


def read_sql_table(spark: SparkSession, url: str, table: str, columns, partition_column: str | None = None,
                   lower: int | None = None, upper: int | None = None, partitions: int = 1,
                   properties: dict | None = None) -> DataFrame:
    """Column-selected scan of a serving-database table over JDBC.

    With `partition_column` and bounds, the scan is split into `partitions`
    range queries read in parallel; only `columns` are requested.
    """
    query = f"(select {', '.join(columns)} from {table}) as t"
    r = spark.read.format("jdbc").option("url", url).option("dbtable", query)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if partition_column is not None:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", lower)
              .option("upperBound", upper).option("numPartitions", partitions))
    return r.load()


def spread(df: DataFrame) -> DataFrame:
    """Spread few heavy rows (whole JSON pages) over the cluster before parsing them.

    Only when the input arrives in fewer partitions than the default
    parallelism; large inputs already come in many file splits and are left
    as they are, so no shuffle is added at scale.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def cut(df: DataFrame) -> DataFrame:
    """Cut lineage by writing `df` as a Parquet table in the shared checkpoint folder and reading it back.

    One computation and a columnar write (an eager RDD checkpoint would compute
    the plan twice); the result survives lost executors like any table.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, "cut")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)

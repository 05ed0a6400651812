"""Session settings the jobs are designed for.

On a cluster, shuffle partitions follow the data: about one partition per
`target_partition_bytes` of shuffled input, never fewer than the cores. AQE
coalesces small partitions, splits skewed join partitions and turns joins
into broadcasts when a side is small at run time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, cores: int, target: int = TARGET_PARTITION_BYTES) -> int:
    return max(cores, -(-input_bytes // target))


def recommended_conf(cores: int, input_bytes: int | None = None) -> dict[str, str]:
    parts = shuffle_partitions_for(input_bytes, cores) if input_bytes else cores * 2
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }


def build_session(app: str, master: str | None = None, cores: int = 8, input_bytes: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**recommended_conf(cores, input_bytes), **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()

"""Seeded forecast noise, and sizes of stored files."""

import os

from pyspark.sql import functions as F

from tickloom.operators.quality import stored_files
from tickloom.operators.series import momentum_forecast, seeded_normal


def test_noise_is_normal(spark):
    n = spark.range(200_000).select(seeded_normal(3, "id").alias("x"))
    r = n.agg(F.avg("x").alias("mean"), F.stddev("x").alias("sd"), F.avg((F.abs("x") < 1).cast("int")).alias("within"),
              F.avg(F.pow("x", 3)).alias("skew")).first()
    assert abs(r.mean) < 0.01 and abs(r.sd - 1) < 0.01 and abs(r.within - 0.6827) < 0.005 and abs(r.skew) < 0.05


def test_noise_follows_the_seed_alone(spark):
    bars = spark.range(300).select(F.concat(F.lit("C"), F.col("id") % 3).alias("coin"), F.lit("hourly").alias("timeframe"),
                                   (F.col("id") * 3600).alias("timestamp"), (100 + F.col("id") % 7).cast("double").alias("close"),
                                   "id")

    def forecasts(df, seed=None):
        return {r.coin: r.forecast for r in momentum_forecast(df, seed).collect()}

    plain, noisy = forecasts(bars), forecasts(bars, 1)
    assert noisy == forecasts(bars.repartition(13, "id"), 1)
    assert all(noisy[c] != plain[c] and noisy[c] != forecasts(bars, 2)[c] for c in plain)
    # The closes spread by about 2, and the noise is a tenth of that times a normal number.
    assert all(abs(noisy[c] - plain[c]) < 0.1 * 2.1 * 6 for c in plain)


def test_stored_files(spark, tmp_path):
    for name, size in (("models/a/w.bin", 5), ("models/b.bin", 7), ("models/notes.txt", 1), ("bars/x.csv", 3), ("bars/empty.csv", 0), ("README", 2)):
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"x" * size)
    found = stored_files(spark, str(tmp_path))
    assert {(r.entry, r.file_type, r.files, r.bytes) for r in found.collect()} == {
        ("models", "bin", 2, 12), ("models", "txt", 1, 1), ("bars", "csv", 1, 3), ("README", None, 1, 2)}
    uri = stored_files(spark, f"file://{tmp_path}{os.sep}")
    assert sorted(map(str, uri.collect())) == sorted(map(str, found.collect()))

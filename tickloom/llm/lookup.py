"""Look up facts about a key for rows of which a large share may have the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def salted_join(rows: DataFrame, facts: DataFrame, on: str, by: list[str], how: str = "inner") -> DataFrame:
    """Join `rows` to `facts`, which hold each value of `on` at most once.

    The rows of a frequent value spread over SALTS partitions by a hash of the columns `by`, and the facts are repeated for each.
    That suits facts that are small beside the rows. Null values of `on` find nothing.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*by), F.lit(SALTS)).cast("int"))
    return salted.join(facts.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))), [on, "_salt"], how).drop("_salt")

"""Landed per-coin bar CSV files, one row per data line.

Paths look like `data/<layer>/<timeframe>/<stem>_<timeframe>.csv`. Every cell
is kept as text (an explicit all-text schema), so nothing is guessed on read;
operators type cells with null-on-failure parsing.
"""

from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.functions.parsing import to_epoch_seconds, to_number
from tickloom.sources.tables import bounded_broadcast, read_table

# Cells of a landed bar file, in file order.
BAR_CELLS = ("unit", "timestamp", "type", "market", "instrument", "open", "high", "low", "close",
             "volume", "date", "date_utc", "date_ist", "cryptocurrency")

BAR_FILE_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in BAR_CELLS]
)


def read_bar_files(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """The landed lines with the explicit all-text schema."""
    df = spark.read.schema(BAR_FILE_SCHEMA).parquet(f"{root.rstrip('/')}/bar_files.parquet")
    return df.select(*columns) if columns else df


def header_layouts(spark: SparkSession, paths, glob: str = "*.csv", skip: str | None = None) -> dict[tuple[str, ...], list[str]]:
    """The CSV files below `paths` by the column names in their first line, trimmed and lower-cased.

    Files whose name contains `skip`, in any case, are left out. The names and paths of all files reach the driver, as for any read.
    """
    lines = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", True).text(paths)
    if skip:
        lines = lines.where(~F.lower("_metadata.file_name").contains(skip.lower()))
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    first = lines.select(F.col("_metadata.file_path").alias("path"), "value", place.alias("place")).groupBy("path").agg(F.min_by("value", "place").alias("header"))
    layouts: dict[tuple[str, ...], list[str]] = {}
    for r in first.orderBy("path").collect():
        names = tuple(n.strip().lower() for n in next(csv.reader([r["header"].lstrip("\ufeff")]), []))
        layouts.setdefault(names, []).append(unquote(r["path"]))
    return layouts


def read_bar_csvs(spark: SparkSession, paths, glob: str = "*.csv", skip: str | None = None) -> DataFrame:
    """Read landed bar CSV files into `path` and BAR_CELLS, whatever the order and case of their headers.

    There is one read per header layout, with cells matched by name. Columns that a file lacks are null and others are ignored; of a
    repeated name the first column counts. Cells stay unchanged text, with their blanks, quotes and line breaks; an empty cell is null.
    A file is read by one task, since line breaks in cells forbid to split it. Without files the result is empty.
    """
    out = None
    for names, files in header_layouts(spark, paths, glob, skip).items():
        known = {n: i for i, n in reversed(list(enumerate(names))) if n in BAR_CELLS}
        schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
        read = spark.read.schema(schema).csv(files, header=True, multiLine=True, quote='"', escape='"', recursiveFileLookup=True)
        rows = read.select(F.col("_metadata.file_path").alias("path"), *(
            (F.nullif(f"c{known[c]}", F.lit("")) if c in known else F.lit(None).cast("string")).alias(c) for c in BAR_CELLS))
        out = rows if out is None else out.unionByName(rows)
    return out if out is not None else spark.createDataFrame([], ", ".join(f"{c} string" for c in ("path", *BAR_CELLS)))


def file_name(path="path") -> Column:
    return F.regexp_extract(F.col(path) if isinstance(path, str) else path, r"([^/]*)$", 1)


def layer(path="path") -> Column:
    """Folder segment after 'data/' (raw, live, archive)."""
    return F.nullif(F.regexp_extract(F.col(path), r"(^|/)data/([^/]+)/", 2), F.lit(""))


def folder_timeframe(path="path") -> Column:
    """Folder segment after the layer (hourly, daily)."""
    return F.nullif(F.regexp_extract(F.col(path), r"(^|/)data/[^/]+/([^/]+)/", 2), F.lit(""))


def stem(path="path") -> Column:
    """File name without folders, '.csv' (any case) and a trailing '_daily'/'_hourly'."""
    no_ext = F.regexp_replace(file_name(path), r"(?i)\.csv$", "")
    return F.regexp_replace(no_ext, r"_(daily|hourly)$", "")


def suffix_timeframe(path="path") -> Column:
    """'daily' or 'hourly' from the file-name suffix, else null."""
    no_ext = F.regexp_replace(file_name(path), r"(?i)\.csv$", "")
    return F.nullif(F.regexp_extract(no_ext, r"_(daily|hourly)$", 1), F.lit(""))


def is_merged(path="path") -> Column:
    return F.lower(file_name(path)).contains("merged")


def raw_unmerged(bar_files: DataFrame) -> DataFrame:
    """Lines of raw-layer per-coin files (merged files skipped)."""
    return bar_files.where((layer() == "raw") & ~is_merged())



def alias_lookup(aliases: DataFrame) -> DataFrame:
    """Alias dimension keyed on the trimmed lower-case alias, one row per key."""
    keyed = aliases.select(F.lower(F.trim("alias")).alias("alias_key"), "symbol", "display_name", "alias")
    one = keyed.groupBy("alias_key").agg(
        F.min_by(F.struct("symbol", "display_name"), F.col("alias")).alias("m"))
    return bounded_broadcast(one.select("alias_key", "m.symbol", "m.display_name"))


def resolve_coin(df: DataFrame, aliases: DataFrame, name_col: str = "stem") -> DataFrame:
    """Attach `symbol` (alias symbol, else the upper-cased name), `display_name` and `known`."""
    look = alias_lookup(aliases)
    joined = df.join(look, F.lower(F.trim(F.col(name_col))) == look["alias_key"], "left")
    return joined.select(
        *[df[c] for c in df.columns],
        F.coalesce(look["symbol"], F.upper(F.col(name_col))).alias("symbol"),
        look["display_name"].alias("display_name"),
        look["alias_key"].isNotNull().alias("known"),
    )


def read_aliases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "instrument_aliases", ["alias", "symbol", "display_name"])

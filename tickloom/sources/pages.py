"""Raw API responses landed as text: history pages, candles, tickers, FX and balances.

All bodies are parsed with explicit schemas through `from_json`. Leaf values
are declared as strings so one odd field ('x', "NaN", an HTML error page)
nulls only that field, never the whole record; numbers are then read with
`to_number`. Truncated or non-JSON bodies parse to null and yield no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.parsing import to_epoch_seconds, to_number
from tickloom.sources.tables import spread

# Fields of one index-provider bar.
BAR_FIELDS = ("UNIT", "TIMESTAMP", "INSTRUMENT", "TYPE", "MARKET", "OPEN", "HIGH", "LOW", "CLOSE", "VOLUME")
BAR_ARRAY = "array<struct<" + ",".join(f"{f}:string" for f in BAR_FIELDS) + ">>"
TICKER_A = "struct<data:struct<ticker:array<struct<symbol:string,last:string>>>>"
TICKER_B = "array<struct<symbol:string,price:string>>"
FX_BODY = "struct<base:string,rates:struct<INR:string>>"
ACCOUNT_BODY = "struct<accountType:string,balances:array<struct<asset:string,free:string,locked:string>>>"
KLINES = "array<array<string>>"

# Defaults applied when a history bar has no TYPE or MARKET.
DEFAULT_TYPE = "267"
DEFAULT_MARKET = "cadli"


def bar_list(body: Column) -> Column:
    """The bar array of an index page: Data when it is an array, else Data.Data, else data.

    One parse reads both spellings (the JSON reader matches field names
    exactly); a cast renames them positionally so that resolving `Data` and
    `data` never meets Spark's case-insensitive column lookup. Only the Data
    text is parsed a second time.
    """
    env = F.from_json(body, f"struct<Data:string,data:{BAR_ARRAY}>") \
        .cast(f"struct<upper:string,lower:{BAR_ARRAY}>")
    data = F.ltrim(env.getField("upper"))
    top = F.when(data.startswith("["), F.from_json(data, BAR_ARRAY))
    nested = F.when(data.startswith("{"), F.from_json(data, f"struct<Data:{BAR_ARRAY}>")["Data"])
    return F.coalesce(top, nested, env.getField("lower"))


def parse_bar_pages(pages: DataFrame) -> DataFrame:
    """One row per bar element of successful index pages, with its 0-based position."""
    ok = spread(pages.where((F.col("provider") == "index") & (F.col("http_status") == 200)))
    exploded = ok.select("page_id", "timeframe", "fetched_at",
                         F.posexplode(bar_list(F.col("body"))).alias("pos", "bar"))
    b = F.col("bar")
    return exploded.select(
        "page_id", "timeframe",
        to_epoch_seconds(b["TIMESTAMP"]).alias("ts"),
        b["INSTRUMENT"].alias("instrument"),
        b["UNIT"].alias("unit"),
        b["TYPE"].alias("type"),
        b["MARKET"].alias("market"),
        to_number(b["OPEN"]).alias("open"),
        to_number(b["HIGH"]).alias("high"),
        to_number(b["LOW"]).alias("low"),
        to_number(b["CLOSE"]).alias("close"),
        to_number(b["VOLUME"]).alias("volume"),
        F.col("pos").cast("int").alias("pos"),
        "fetched_at",
    )


def coin_of_instrument(c: Column) -> Column:
    """'ARX-USD' -> 'ARX': the text before the first '-', upper-cased."""
    return F.upper(F.split_part(c, F.lit("-"), F.lit(1)))


def parse_klines(pages: DataFrame) -> DataFrame:
    """Exchange candle pages: 12-element arrays with millisecond open times."""
    ok = spread(pages.where((F.col("provider") == "exchange") & (F.col("http_status") == 200)))
    ex = ok.select("page_id", F.col("instrument").alias("symbol"), "timeframe",
                   F.posexplode(F.from_json("body", KLINES)).alias("pos", "k"))
    k = F.col("k")
    rows = ex.where(F.size(k) >= 6).select(
        "page_id", "symbol", "timeframe", F.col("pos").cast("int").alias("pos"),
        F.timestamp_millis(to_number(k[0]).try_cast("bigint")).alias("ts"),
        to_number(k[1]).alias("open"),
        to_number(k[2]).alias("high"),
        to_number(k[3]).alias("low"),
        to_number(k[4]).alias("close"),
        to_number(k[5]).alias("volume"),
        to_number(F.get(k, 8)).try_cast("bigint").alias("trades"),
    )
    return rows.where(F.col("close").isNotNull() & (F.col("close") != 0))


def ticker_entries(pages: DataFrame) -> DataFrame:
    """(page_id, provider, pos, symbol, price, fetched_at) for both ticker layouts, unfiltered."""
    pages = spread(pages)
    a = pages.where(F.col("provider") == "ticker_a").select(
        "page_id", "provider", "fetched_at",
        F.posexplode(F.from_json("body", TICKER_A)["data"]["ticker"]).alias("pos", "e"))
    a = a.select("page_id", "provider", "fetched_at", "pos",
                 F.col("e.symbol").alias("raw_symbol"), F.col("e.last").alias("raw_price"))
    b = pages.where(F.col("provider") == "ticker_b").select(
        "page_id", "provider", "fetched_at",
        F.posexplode(F.from_json("body", TICKER_B)).alias("pos", "e"))
    b = b.select("page_id", "provider", "fetched_at", "pos",
                 F.col("e.symbol").alias("raw_symbol"), F.col("e.price").alias("raw_price"))
    both = a.unionByName(b)
    return both.select(
        "page_id", "provider", "fetched_at", "pos",
        F.upper(F.regexp_replace("raw_symbol", "-", "")).alias("symbol"),
        to_number("raw_price").alias("price"),
    )


def parse_tickers(pages: DataFrame) -> DataFrame:
    """One quote per (page, symbol): non-zero numeric prices, last entry of a page winning."""
    e = ticker_entries(pages).where(F.col("symbol").isNotNull() & F.col("price").isNotNull()
                                    & (F.col("price") != 0))
    last = e.groupBy("page_id", "symbol").agg(
        F.max_by(F.struct("provider", "price", "fetched_at"), F.col("pos")).alias("q"))
    return last.select("page_id", F.col("q.provider").alias("provider"), "symbol",
                       F.col("q.price").alias("price"), F.col("q.fetched_at").alias("quoted_at"))


def positive_quotes(pages: DataFrame) -> DataFrame:
    """Ticker quotes with a positive price: (page_id, provider, symbol, price, quoted_at)."""
    return parse_tickers(pages).where(F.col("price") > 0)


def fx_rates(pages: DataFrame) -> DataFrame:
    """(page_id, fetched_at, rate): FX pages whose INR rate is a positive number."""
    fx = pages.where(F.col("provider") == "fx").select(
        "page_id", "fetched_at", to_number(F.from_json("body", FX_BODY)["rates"]["INR"]).alias("rate"))
    return fx.where(F.col("rate") > 0)


def account_balances(pages: DataFrame) -> DataFrame:
    """(page_id, fetched_at, pos, asset, free, locked) from account snapshots; non-numeric -> 0."""
    acc = pages.where(F.col("provider") == "account").select(
        "page_id", "fetched_at",
        F.posexplode(F.from_json("body", ACCOUNT_BODY)["balances"]).alias("pos", "e"))
    return acc.select(
        "page_id", "fetched_at", "pos", F.col("e.asset").alias("asset"),
        F.coalesce(to_number("e.free"), F.lit(0.0)).alias("free"),
        F.coalesce(to_number("e.locked"), F.lit(0.0)).alias("locked"),
    )

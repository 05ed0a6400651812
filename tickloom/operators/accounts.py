"""What users have and what became of it: settled predictions, valued positions, and the export of a user's data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.parsing import WHITE_SPACE, instant_from_local_text
from tickloom.operators.ledgers import IST
from tickloom.sources.pages import ticker_entries

#: Width of a bar in seconds per timeframe.
BAR_SECONDS = {"hourly": 3600, "daily": 86_400}


def settle_predictions(predictions: DataFrame, ohlcv: DataFrame) -> DataFrame:
    """The predictions with their target bar's start and close, whether the direction was right, and the error in percent.

    The target is the first UTC hour or day that begins after the prediction. A direction is right when the actual and the
    predicted price lie on the same side of the current one. Columns besides the bar's are null while it is missing.
    """
    width = F.create_map(*(F.lit(x) for kv in BAR_SECONDS.items() for x in kv))[F.col("timeframe")]
    made = F.floor(F.unix_micros(instant_from_local_text("timestamp", IST)) / 1_000_000)
    p = predictions.withColumn("coin", F.upper(F.trim("coin", F.lit(WHITE_SPACE)))).withColumn("target_ts", (F.floor(made / width) + 1) * width)
    # A bar that is stored twice counts as its newest row.
    bars = ohlcv.groupBy("coin", "timeframe", F.col("timestamp").alias("target_ts")).agg(F.max_by("close", "id").alias("_close"))
    p = p.join(bars, ["coin", "timeframe", "target_ts"], "left").withColumn("actual_price", F.when(~F.isnan("_close"), F.col("_close")))
    actual, now, said = F.col("actual_price"), F.col("current_price"), F.col("predicted_price")
    known = actual.isNotNull() & ~F.isnan(now) & ~F.isnan(said)
    right = F.when(actual > now, said > now).when(actual < now, said < now).otherwise(said == now)
    return p.withColumn("is_correct", F.when(known, right)).withColumn(
        "error_pct", F.when(known, 100 * F.abs(said - actual) / F.greatest(F.abs(actual), F.lit(1e-8)))).drop("_close")


def hit_rates(settled: DataFrame) -> DataFrame:
    """Settled predictions and the share of right ones per coin and timeframe."""
    return settled.where("is_correct is not null").groupBy("coin", "timeframe").agg(
        F.count("*").alias("settled"), F.avg(F.col("is_correct").cast("int")).alias("share_correct"))


def value_positions(trades: DataFrame, quote_pages: DataFrame) -> DataFrame:
    """Quantity held, cash spent or earned, and value and profit at the latest quote, per user, mode and symbol.

    Trades without a notional value executed nothing. A position may be short or closed; without a quote it has no value.
    """
    bought = F.when(F.col("side") == "buy", 1).when(F.col("side") == "sell", -1)
    done = trades.where((F.col("notional_value") != 0) & ~F.isnan("notional_value"))
    held = done.groupBy("user_id", "mode", F.upper(F.replace("symbol", F.lit("-"), F.lit(""))).alias("symbol")).agg(
        (F.round(F.sum(bought * F.col("quantity")), 8) + 0.0).alias("quantity"), (F.sum(-bought * F.col("notional_value")) + 0.0).alias("cash"))
    quotes = ticker_entries(quote_pages).where("symbol is not null and price > 0")
    latest = quotes.groupBy("symbol").agg(F.max_by("price", F.struct("fetched_at", "page_id", "pos")).alias("price"))
    value = F.col("quantity") * F.col("price")
    return held.join(latest, "symbol", "left").select("user_id", "mode", "symbol", "quantity", "cash", "price",
                                                      value.alias("value"), (F.col("cash") + value).alias("profit"))


PREDICTION = ["id", "coin", "timeframe", "current_price", "predicted_price", "confidence", "timestamp"]
TRADE = ["id", "symbol", "side", "quantity", "executed_price", "notional_value", "mode", "status", "created_at"]


def export_user_data(users: DataFrame, logins: DataFrame, predictions: DataFrame, trades: DataFrame) -> DataFrame:
    """One row per user with everything stored about them: profile, sign-in times, predictions and trades.

    Sign-ins belong to all users with their email, whatever its case and surrounding white space. Rows that belong to no user are
    dropped before anything is gathered, for the anonymous ones may be many.
    """
    email = F.lower(F.trim("email", F.lit(WHITE_SPACE)))
    ids = users.select(F.col("id").alias("user_id"), email.alias("_email"))
    times = logins.dropDuplicates(["login_id"]).select(email.alias("_email"), "logged_in_at").join(ids, "_email").groupBy("user_id").agg(
        F.sort_array(F.collect_list("logged_in_at")).alias("logins"))

    def rows_of(table: DataFrame, columns: list[str], name: str) -> DataFrame:
        owned = table.join(ids.select("user_id"), "user_id", "left_semi")
        return owned.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias(name))

    out = users.withColumnRenamed("id", "user_id")
    for part in (times, rows_of(predictions, PREDICTION, "predictions"), rows_of(trades, TRADE, "trades")):
        out = out.join(part, "user_id", "left")
    return out.select(F.col("user_id").alias("id"), "email", "name", "provider", "created_at", "last_login",
                      *(F.coalesce(n, F.array()).alias(n) for n in ("logins", "predictions", "trades")))


# DuckDB reference SQL over the ledgers, the serving table and the quote pages.
SETTLE_PREDICTIONS_SQL = """
with p as (select id, upper(trim(coin)) as coin, timeframe, current_price, predicted_price,
                  epoch(try_cast(trim(timestamp) as timestamp)) - 19800 as t,
                  case timeframe when 'hourly' then 3600 when 'daily' then 86400 end as w from predictions),
t as (select *, ((floor(t / w) + 1) * w)::bigint as target_ts from p),
b as (select coin, timeframe, timestamp, arg_max(coalesce(close, 'nan'::double), id) as close from ohlcv group by all),
j as (select t.*, case when not isnan(b.close) then b.close end as actual_price
      from t left join b on b.coin = t.coin and b.timeframe = t.timeframe and b.timestamp = t.target_ts)
select id, coin, timeframe, target_ts, actual_price,
       case when isnan(current_price) or isnan(predicted_price) then null
            else sign(actual_price - current_price) = sign(predicted_price - current_price) end as is_correct,
       case when isnan(current_price) or isnan(predicted_price) then null
            else 100 * abs(predicted_price - actual_price) / greatest(abs(actual_price), 1e-8) end as error_pct
from j
"""

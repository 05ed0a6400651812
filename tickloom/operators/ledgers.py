"""Prediction and trade ledgers, users and profiles."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.formatting import amount_text, grouped_decimal_text, quantity_text
from tickloom.functions.parsing import WHITE_SPACE, instant_from_local_text
from tickloom.operators.ranking import top_k
from tickloom.operators.series import trend

IST = "Asia/Kolkata"
EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+$"
SUMMARY_TEMPLATE = ("The price of %s is predicted to move from %s to %s. "
                    "WARNING: Crypto trading involves high risk. This is not financial advice.")
# Phrases every forecast summary must contain, compared case-insensitively.
REQUIRED_PHRASES = ("risk", "warning", "not financial advice")


def trend_signal(predictions: DataFrame) -> DataFrame:
    cur, pred = F.col("current_price"), F.col("predicted_price")
    change = F.when(cur != 0, F.lit(100.0) * (pred - cur) / cur)
    return predictions.select("id", change.alias("change_pct"), trend(change).alias("trend"))


def daily_notional(trades: DataFrame) -> DataFrame:
    """Notional and trade count per user, mode and UTC day (created_at is local IST text)."""
    at = instant_from_local_text("created_at", IST)
    t = trades.select("user_id", "mode", "notional_value",
                      F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int")).alias("day"))
    t = t.where(F.col("day").isNotNull())
    return t.groupBy("user_id", "mode", "day").agg(
        F.coalesce(F.sum("notional_value"), F.lit(0.0)).alias("total"), F.count(F.lit(1)).alias("trades"))


def recent(ledger: DataFrame, time_col: str, n: int, keep) -> DataFrame:
    """Newest `n` rows per user (time parsed as local naive text, ties by greater id)."""
    t = ledger.where(F.col("user_id").isNotNull()).withColumn(
        "_at", F.trim(F.col(time_col)).try_cast("timestamp_ntz"))
    top = top_k(t, ["user_id"], [F.col("_at").desc_nulls_last(), F.col("id").desc()], n, "rank")
    return top.select("user_id", "id", F.col("rank").cast("int").alias("rank"), *keep)


def recent_trades(trades: DataFrame, n: int = 25) -> DataFrame:
    return recent(trades, "created_at", n, ["symbol", "notional_value"])


def recent_predictions(predictions: DataFrame, n: int = 10) -> DataFrame:
    return recent(predictions, "timestamp", n, ["coin", "predicted_price"])


def user_stats(users: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per user: logged predictions and their mean confidence rounded half to even (0 when none)."""
    per = predictions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("predictions"), F.avg("confidence").alias("mean_conf"))
    u = users.select(F.col("id").alias("user_id"))
    j = u.join(per, "user_id", "left")
    return j.select("user_id", F.coalesce("predictions", F.lit(0)).cast("bigint").alias("predictions"),
                    F.coalesce(F.bround("mean_conf", 0), F.lit(0)).cast("int").alias("avg_confidence"))


def forecast_summary(predictions: DataFrame, aliases: DataFrame) -> DataFrame:
    """A filled summary per prediction and whether it carries the required risk phrases."""
    names = aliases.groupBy("symbol").agg(F.min("display_name").alias("display_name"))
    p = predictions.where(F.col("current_price").isNotNull() & F.col("predicted_price").isNotNull()) \
        .select("id", F.upper(F.trim("coin")).alias("symbol"), "current_price", "predicted_price")
    j = p.join(names, "symbol", "left")
    summary = F.format_string(SUMMARY_TEMPLATE, F.coalesce("display_name", "symbol"),
                              grouped_decimal_text(F.col("current_price")),
                              grouped_decimal_text(F.col("predicted_price")))
    low = F.lower(summary)
    passes = F.lit(True)
    for phrase in REQUIRED_PHRASES:
        passes = passes & low.contains(phrase)
    return j.select("id", summary.alias("summary"), passes.alias("passes"))


def format_amount(trades: DataFrame) -> DataFrame:
    return trades.select("id", amount_text(F.col("executed_price")).alias("price_text"),
                         quantity_text(F.col("quantity")).alias("qty_text"))


def normalize_users(users: DataFrame) -> DataFrame:
    """Normalised email and name, email form check, and a flag for shared normalised emails."""
    strip = lambda c: F.trim(c, F.lit(WHITE_SPACE))
    email = F.lower(strip("email"))
    name = strip("name")
    local = strip(F.split_part(email, F.lit("@"), F.lit(1)))
    u = users.select("id", email.alias("email_norm"),
                     F.when(name.isNull() | (name == ""), local).otherwise(name).alias("name_norm"))
    counts = u.where(F.col("email_norm").isNotNull()).groupBy("email_norm").agg(F.count(F.lit(1)).alias("n"))
    j = u.join(counts, "email_norm", "left")
    return j.select("id", "email_norm", F.col("email_norm").rlike(EMAIL_PATTERN).alias("email_valid"),
                    "name_norm", F.coalesce(F.col("n") > 1, F.lit(False)).alias("duplicate"))


def _nonempty(c):
    return F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.col(c))


def upsert_profiles(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Users after applying sign-in events by normalised email.

    The oldest user of a key (created_at, then id) is the one updated; other
    users sharing the key pass unchanged. Keys with no user create one.
    """
    key = F.lower(F.trim("email", F.lit(WHITE_SPACE)))
    lg = logins.where(F.col("email").isNotNull()).dropDuplicates(["login_id"]).select(
        key.alias("email_key"), "login_id", "name", "avatar", "provider", "logged_in_at")
    order = F.struct("logged_in_at", "login_id")
    ev = lg.groupBy("email_key").agg(
        F.max_by(_nonempty("name"), F.when(_nonempty("name").isNotNull(), order)).alias("l_name"),
        F.max_by(_nonempty("avatar"), F.when(_nonempty("avatar").isNotNull(), order)).alias("l_avatar"),
        F.max("logged_in_at").alias("l_last"), F.min("logged_in_at").alias("l_first"),
        F.max_by("provider", order).alias("l_provider"))
    u = users.select(key.alias("email_key"), "id", "name", "avatar", "created_at", "last_login", "provider")
    target = u.groupBy("email_key").agg(F.min_by("id", F.struct("created_at", "id")).alias("target_id"))
    u = u.join(target, "email_key", "left")
    is_target = F.col("id") == F.col("target_id")
    j = u.join(ev, "email_key", "left")
    hit = is_target & F.col("l_last").isNotNull()
    updated = j.select(
        "email_key", "id",
        F.when(hit, F.coalesce("l_name", "name")).otherwise(F.col("name")).alias("name"),
        F.when(hit, F.coalesce("l_avatar", "avatar")).otherwise(F.col("avatar")).alias("avatar"),
        "created_at",
        F.when(hit, F.greatest("last_login", "l_last")).otherwise(F.col("last_login")).alias("last_login"),
        F.when(hit, F.col("l_provider")).otherwise(F.col("provider")).alias("provider"))
    fresh = ev.join(target, "email_key", "left_anti").select(
        "email_key", F.concat(F.lit("u-"), F.substring(F.sha2("email_key", 256), 1, 32)).alias("id"),
        F.col("l_name").alias("name"), F.col("l_avatar").alias("avatar"), F.col("l_first").alias("created_at"),
        F.col("l_last").alias("last_login"), F.col("l_provider").alias("provider"))
    return updated.unionByName(fresh)


# DuckDB reference SQL over the ledgers.
TREND_SIGNAL_SQL = """
with p as (select id, case when current_price <> 0
                      then 100.0 * (predicted_price - current_price) / current_price end as change_pct
           from predictions)
select id, change_pct,
       case when change_pct > 2 then 'bullish' when change_pct < -2 then 'bearish'
            when change_pct is not null then 'neutral' end as trend
from p
"""

USER_STATS_SQL = """
select u.id as user_id, count(p.user_id) as predictions,
       coalesce(round_even(avg(p.confidence), 0), 0)::int as avg_confidence
from users u left join predictions p on p.user_id = u.id
group by u.id
"""

RECENT_TRADES_SQL = """
with t as (select user_id, id, symbol, notional_value,
                  row_number() over (partition by user_id
                                     order by try_cast(created_at as timestamp) desc nulls last, id desc) as rank
           from trades where user_id is not null)
select user_id, id, rank::int as rank, symbol, notional_value from t where rank <= 25
"""

DAILY_NOTIONAL_SQL = """
with t as (select user_id, mode, notional_value,
                  cast((try_cast(trim(created_at) as timestamp) - interval 330 minute) as date) as day from trades)
select user_id, mode, day, coalesce(sum(notional_value), 0.0) as total, count(*) as trades
from t where day is not null group by user_id, mode, day
"""

RECENT_PREDICTIONS_SQL = """
with t as (select user_id, id, coin, predicted_price,
                  row_number() over (partition by user_id
                                     order by try_cast(trim(timestamp) as timestamp) desc nulls last, id desc) as rank
           from predictions where user_id is not null)
select user_id, id, rank::int as rank, coin, predicted_price from t where rank <= 10
"""

NORMALIZE_USERS_SQL = """
with u as (select id, lower(trim(email)) as email_norm,
                  case when name is null or trim(name) = '' then trim(split_part(lower(trim(email)), '@', 1))
                       else trim(name) end as name_norm from users),
c as (select email_norm, count(*) as n from u where email_norm is not null group by 1)
select u.id, u.email_norm, regexp_full_match(u.email_norm, '[^@]+@[^@]+\\.[^@]+') as email_valid, u.name_norm,
       coalesce(c.n > 1, false) as duplicate
from u left join c using (email_norm)
"""


def append_ledger(rows: DataFrame, path: str, batch: str) -> bool:
    """Append prediction or trade rows to a ledger folder, once per batch.

    Rows are written to a hidden folder, which becomes `batch=<name>` once it
    is whole. A write that stops halfway leaves nothing that readers see, and
    the batch can be tried again; a batch already there is left as it is
    (returns False).
    """
    from tickloom.sources.storage import exists, move
    root, spark = path.rstrip("/"), rows.sparkSession
    target, staged = f"{root}/batch={batch}", f"{root}/_staged-{uuid.uuid4().hex}"
    if exists(spark, target):
        return False
    rows.write.parquet(staged)
    return move(spark, staged, target)

FORECAST_SUMMARY_SQL = """
with n as (select symbol, min(display_name) as display_name from instrument_aliases group by symbol),
p as (select id, upper(trim(coin)) as symbol, current_price, predicted_price from predictions
      where current_price is not null and predicted_price is not null),
s as (select p.id, 'The price of ' || coalesce(n.display_name, p.symbol) || ' is predicted to move from '
             || format('{:,.2f}', p.current_price) || ' to ' || format('{:,.2f}', p.predicted_price)
             || '. WARNING: Crypto trading involves high risk. This is not financial advice.' as summary
      from p left join n on n.symbol = p.symbol)
select id, summary, contains(lower(summary), 'risk') and contains(lower(summary), 'warning')
                    and contains(lower(summary), 'not financial advice') as passes
from s
"""

UPSERT_PROFILES_SQL = """
with l as (select lower(trim(email)) as k, login_id, name, avatar, provider, logged_in_at
           from (select distinct * from logins) where email is not null),
ev as (select k,
              arg_max(name, (logged_in_at, login_id)) filter (where name is not null and name <> '') as l_name,
              arg_max(avatar, (logged_in_at, login_id)) filter (where avatar is not null and avatar <> '') as l_avatar,
              max(logged_in_at) as l_last, min(logged_in_at) as l_first,
              arg_max(provider, (logged_in_at, login_id)) as l_provider
       from l group by k),
u as (select lower(trim(email)) as k, id, name, avatar, created_at, last_login, provider from users),
t as (select k, arg_min(id, (created_at, id)) as target from u group by k),
j as (select u.*, (u.id = t.target and ev.l_last is not null) as hit, ev.*
      from u join t on t.k = u.k left join ev on ev.k = u.k)
select j.k as email_key, j.id,
       case when hit then coalesce(l_name, name) else name end as name,
       case when hit then coalesce(l_avatar, avatar) else avatar end as avatar,
       created_at,
       case when hit then (case when last_login is null or l_last > last_login then l_last else last_login end)
            else last_login end as last_login,
       case when hit then l_provider else provider end as provider
from j
union all
select ev.k, 'u-' || substr(sha256(ev.k), 1, 32), l_name, l_avatar, l_first, l_last, l_provider
from ev where not exists (select 1 from t where t.k = ev.k)
"""

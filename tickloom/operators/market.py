"""Quotes, FX, order checks, pricing, limits and fills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.parsing import instant_from_local_text, to_number
from tickloom.operators.asof import asof_join, asof_small
from tickloom.operators.series import latest_context
from tickloom.sources.pages import account_balances, fx_rates, parse_tickers, positive_quotes, ticker_entries

# Rupees per dollar used when no FX page is known yet.
FALLBACK_INR = 86.5
# Notional limits in dollars: one order, and the accepted total per user, mode and day.
PER_ORDER_LIMIT = 250.0
DAILY_LIMIT = 1000.0
IST = "Asia/Kolkata"
SYMBOL_PATTERN = r"^[A-Z0-9]{6,15}$"
DAY_US = 86_400_000_000


def micros(c):
    return F.unix_micros(c)


def convert_currency(ohlcv: DataFrame, quote_pages: DataFrame) -> DataFrame:
    """Serving bars restated in rupees with the newest FX rate at or before each bar."""
    rates = fx_rates(quote_pages)
    bars = ohlcv.select("id", "coin", "timeframe", "timestamp", "open", "high", "low", "close")
    j = asof_small(bars, rates, F.col("timestamp") * 1_000_000, micros(F.col("fetched_at")), ["page_id"], ["rate"],
                   bucket=DAY_US)
    rate = F.coalesce(F.col("rate"), F.lit(FALLBACK_INR))
    return j.select("id", F.concat("coin", F.lit("-INR")).alias("coin"), "timeframe", "timestamp",
                    rate.alias("rate"), *[(F.col(c) * rate).alias(c) for c in ("open", "high", "low", "close")])


def attach_fx(trades: DataFrame, quote_pages: DataFrame) -> DataFrame:
    """Each trade's rupee rate at its local-time creation, else the fallback, and rupee notional."""
    t = trades.select("id", "notional_value", instant_from_local_text("created_at", IST).alias("at"))
    j = asof_small(t, fx_rates(quote_pages), micros(F.col("at")), micros(F.col("fetched_at")), ["page_id"], ["rate"],
                   bucket=DAY_US)
    rate = F.coalesce(F.col("rate"), F.lit(FALLBACK_INR))
    return j.select("id", rate.alias("rate"), F.col("rate").isNull().alias("fallback"),
                    (F.col("notional_value") * rate).alias("inr_notional"))


def latest_rate(quote_pages: DataFrame) -> DataFrame:
    """One row: the INR rate of the newest FX page, else the fallback."""
    r = fx_rates(quote_pages).agg(F.max_by("rate", F.struct("fetched_at", "page_id")).alias("rate"))
    return r.select(F.coalesce("rate", F.lit(FALLBACK_INR)).alias("rate"))


def price_board(quote_pages: DataFrame) -> DataFrame:
    """Per symbol, the highest-priority provider whose newest price is positive, in USDT and INR."""
    e = ticker_entries(quote_pages).where(F.col("symbol").isNotNull())
    newest = e.groupBy("symbol", "provider").agg(
        F.max_by(F.struct("price", F.col("fetched_at").alias("quoted_at")),
                 F.struct("fetched_at", "page_id", "pos")).alias("q"))
    usable = newest.where(F.col("q.price") > 0).withColumn(
        "priority", F.when(F.col("provider") == "ticker_b", 1).otherwise(2))
    best = usable.groupBy("symbol").agg(F.min_by(F.struct("provider", "q"), "priority").alias("b"))
    rate = F.lit(latest_rate(quote_pages).first()["rate"])
    return best.select(
        "symbol", F.col("b.provider").alias("provider"), F.col("b.q.price").alias("usdt"),
        (F.col("b.q.price") * rate).alias("inr"), F.col("b.q.quoted_at").alias("quoted_at"))


def newest_quotes(quote_pages: DataFrame) -> DataFrame:
    """Newest usable quote per symbol (fetched_at, then page_id); zero and non-numeric prices are skipped."""
    q = parse_tickers(quote_pages)
    return q.groupBy("symbol").agg(F.max_by("price", F.struct("quoted_at", "page_id")).alias("quote"))


def inject_live_price(ohlcv: DataFrame, quote_pages: DataFrame, rate: float = 1.0) -> DataFrame:
    """Replace each series' newest context close with the latest quote × rate, when one exists."""
    ctx = latest_context(ohlcv)
    q = newest_quotes(quote_pages)
    j = ctx.join(q, F.concat(ctx["coin"], F.lit("USDT")) == q["symbol"], "left")
    injected = q["quote"].isNotNull()
    closes = F.when(injected, F.concat(F.slice(ctx["closes"], 1, F.size(ctx["closes"]) - 1),
                                       F.array(q["quote"] * F.lit(rate)))).otherwise(ctx["closes"])
    return j.select(ctx["coin"], ctx["timeframe"], closes.alias("closes"), injected.alias("injected"))


def validate_orders(orders: DataFrame, keep=()) -> DataFrame:
    """Order rules in order; the first failing rule is the reason. `keep` columns pass through."""
    sym = F.upper("symbol")
    side = F.lower("side")
    mode = F.coalesce(F.lower("mode"), F.lit("live"))
    qty = to_number("quantity")
    reason = (F.when(F.col("user_id").isNull() | (F.col("user_id") == ""), "missing_user")
              .when(~F.coalesce(sym.rlike(SYMBOL_PATTERN), F.lit(False)), "bad_symbol")
              .when(~F.coalesce(side.isin("buy", "sell"), F.lit(False)), "bad_side")
              .when(qty.isNull(), "quantity_not_numeric")
              .when(qty <= 0, "bad_quantity")
              .when(~mode.isin("live", "testnet"), "bad_mode"))
    return orders.select("request_id", reason.isNull().alias("valid"), reason.alias("reason"),
                         sym.alias("symbol_norm"), side.alias("side_norm"), mode.alias("mode_norm"),
                         qty.alias("qty"), *keep)


def quote_orders(orders: DataFrame, quote_pages: DataFrame, keep=()) -> DataFrame:
    """Valid requests as `validate_orders` gives them, with `price`, the newest quote of their symbol at or before the request."""
    o = validate_orders(orders, keep=["requested_at", "user_id", *keep]).where("valid")
    q = positive_quotes(quote_pages).select(
        "symbol", "price", "quoted_at", "page_id", (F.col("provider") == "ticker_b").alias("is_b"))
    o = o.withColumnRenamed("symbol_norm", "symbol")
    return asof_join(o, q, ["symbol"], micros(F.col("requested_at")), micros(F.col("quoted_at")),
                     ["page_id", "is_b"], ["price"], bucket=DAY_US)


def price_orders(orders: DataFrame, quote_pages: DataFrame) -> DataFrame:
    """Valid requests priced at the newest quote of their symbol at or before the request."""
    return quote_orders(orders, quote_pages).select("request_id", "user_id", "mode_norm", "symbol", "requested_at", F.col("price").isNotNull().alias("priced"),
                    "price", (F.col("price") * F.col("qty")).alias("notional"))


FOLD_CHUNK = 128
DECISION_TYPE = "array<struct<request_id:bigint,accepted:boolean,reason:string,day_total:double>>"


def limit_decisions(orders: DataFrame, keys, order, start_total=None) -> DataFrame:
    """Sequential limit rule per group of `keys`, in `order`, as a JVM-side fold.

    Each group's orders are sorted into one array and folded with `aggregate`,
    carrying the accepted total: reject 'per_order' above the per-order limit,
    else 'daily' when the total plus this order exceeds the daily limit, else
    accept. A group is one user's orders in one mode and day. The fold takes
    chunks of FOLD_CHUNK orders, as each step copies what its chunk has decided:
    copying all earlier decisions would cost the square of a busy day. `start_total`
    (a column, per group) is what was already accepted, for incremental runs.
    """
    cols = [*order, "request_id", "notional"] if "request_id" not in order else [*order, "notional"]
    g = orders.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*cols))).alias("_xs"),
        (F.max(start_total) if start_total is not None else F.lit(0.0)).alias("_start"))

    def step(acc, x):
        n = x["notional"]
        per = n > PER_ORDER_LIMIT
        daily = ~per & (acc["total"] + n > DAILY_LIMIT)
        total = F.when(per | daily, acc["total"]).otherwise(acc["total"] + n)
        rec = F.struct(x["request_id"].alias("request_id"), (~per & ~daily).alias("accepted"),
                       F.when(per, "per_order").when(daily, "daily").alias("reason"), total.alias("day_total"))
        return F.struct(total.alias("total"), F.concat(acc["out"], F.array(rec)).alias("out"))

    def chunk_step(acc, chunk):
        start = F.struct(acc["total"].alias("total"), F.array().cast(DECISION_TYPE).alias("out"))
        return F.aggregate(chunk, start, step, lambda done: F.struct(
            done["total"].alias("total"), F.concat(acc["outs"], F.array(done["out"])).alias("outs")))

    starts = F.sequence(F.lit(1), F.size("_xs"), F.lit(FOLD_CHUNK))
    chunks = F.transform(starts, lambda at: F.slice("_xs", at, F.lit(FOLD_CHUNK)))
    init = F.struct(F.coalesce(F.col("_start").cast("double"), F.lit(0.0)).alias("total"),
                    F.array().cast(f"array<{DECISION_TYPE}>").alias("outs"))
    folded = g.select(*keys, F.flatten(F.aggregate(chunks, init, chunk_step)["outs"]).alias("_out"))
    return folded.select(*keys, F.explode("_out").alias("d")).select(*keys, "d.*")


def enforce_limits(orders: DataFrame, quote_pages: DataFrame) -> DataFrame:
    """Per-order and daily accepted-total notional limits per user, mode and UTC day, in request order."""
    p = price_orders(orders, quote_pages).where("priced").withColumn("day", utc_day(F.col("requested_at")))
    d = limit_decisions(p, ["user_id", "mode_norm", "day"], ["requested_at", "request_id"])
    return d.select("request_id", "accepted", "reason", "day_total")


def utc_day(ts):
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def fill_price(orders: DataFrame) -> DataFrame:
    """Executed price, quantity, notional and status from each exchange fill reply."""
    fill_schema = "struct<orderId:string,status:string,executedQty:string,cummulativeQuoteQty:string,broken:string>"
    f = orders.where(F.ltrim("fill").startswith("{")).select(
        "request_id", "quantity", F.from_json("fill", fill_schema, {"columnNameOfCorruptRecord": "broken"}).alias("f"))
    f = f.where(F.col("f").isNotNull() & F.col("f.broken").isNull())
    executed = F.coalesce(to_number("f.executedQty"), F.lit(0.0))
    quote = F.coalesce(to_number("f.cummulativeQuoteQty"), F.lit(0.0))
    return f.select(
        "request_id",
        F.when(executed > 0, quote / executed).otherwise(F.lit(0.0)).alias("executed_price"),
        F.when(executed > 0, executed).otherwise(to_number("quantity")).alias("quantity"),
        quote.alias("notional"),
        F.coalesce(F.lower("f.status"), F.lit("filled")).alias("status"))


def nonzero_balances(quote_pages: DataFrame) -> DataFrame:
    """Assets with a free or locked amount above zero, last entry per asset in a snapshot."""
    b = account_balances(quote_pages).where(F.col("asset").isNotNull())
    last = b.groupBy("page_id", "asset").agg(F.max_by(F.struct("free", "locked", "fetched_at"), "pos").alias("b"))
    out = last.select("page_id", "asset", "b.free", "b.locked", "b.fetched_at")
    return out.where((F.col("free") > 0) | (F.col("locked") > 0))


# DuckDB reference SQL (session time zone UTC) over the raw tables.
FX_RATES_SQL = """
select page_id, fetched_at, try_cast(json_extract_string(body, '$.rates.INR') as double) as rate
from quote_pages where provider = 'fx' and json_valid(body)
"""

ATTACH_FX_SQL = f"""
with r as (select * from ({FX_RATES_SQL}) where rate > 0 and isfinite(rate)),
t as (select id, notional_value,
             (try_cast(created_at as timestamp) - interval 330 minute) at time zone 'UTC' as at from trades)
select t.id, coalesce(x.rate, 86.5) as rate, x.rate is null as fallback,
       t.notional_value * coalesce(x.rate, 86.5) as inr_notional
from t left join lateral (
  select rate from r where r.fetched_at <= t.at order by r.fetched_at desc, r.page_id desc limit 1) x on true
"""

CONVERT_CURRENCY_SQL = f"""
with r as (select * from ({FX_RATES_SQL}) where rate > 0 and isfinite(rate))
select o.id, o.coin || '-INR' as coin, o.timeframe, o.timestamp, coalesce(x.rate, 86.5) as rate,
       o.open * coalesce(x.rate, 86.5) as open, o.high * coalesce(x.rate, 86.5) as high,
       o.low * coalesce(x.rate, 86.5) as low, o.close * coalesce(x.rate, 86.5) as close
from ohlcv o left join lateral (
  select rate from r where r.fetched_at <= to_timestamp(o.timestamp)
  order by r.fetched_at desc, r.page_id desc limit 1) x on true
"""

TICKER_ENTRIES_SQL = """
with a as (
  select page_id, provider, fetched_at,
         unnest(from_json(json_extract(body, '$.data.ticker'), '[{"symbol":"VARCHAR","last":"VARCHAR"}]'),
                recursive := true)
  from quote_pages where provider = 'ticker_a' and json_valid(body)),
a2 as (select page_id, provider, fetched_at, symbol, "last" as price_text,
              row_number() over (partition by page_id order by (select null)) as pos from a),
b as (
  select page_id, provider, fetched_at,
         unnest(from_json(body, '[{"symbol":"VARCHAR","price":"VARCHAR"}]'), recursive := true)
  from quote_pages where provider = 'ticker_b' and json_valid(body)),
b2 as (select page_id, provider, fetched_at, symbol, price as price_text,
              row_number() over (partition by page_id order by (select null)) as pos from b),
e as (select page_id, provider, fetched_at, pos, upper(replace(symbol, '-', '')) as symbol,
             case when regexp_matches(trim(price_text), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                  then try_cast(trim(price_text) as double) end as price
      from (select * from a2 union all select * from b2))
select * from e
"""

TICKER_QUOTES_SQL = f"""
with k as (select * from ({TICKER_ENTRIES_SQL})
           where symbol is not null and price is not null and price <> 0 and isfinite(price))
select page_id, provider, symbol, price, fetched_at as quoted_at from (
  select *, row_number() over (partition by page_id, symbol order by pos desc) as rn from k) where rn = 1
"""

PRICE_BOARD_SQL = f"""
with e as (select * from ({TICKER_ENTRIES_SQL}) where symbol is not null),
n as (select * from (select *, row_number() over (partition by symbol, provider
                                                  order by fetched_at desc, page_id desc, pos desc) as rn from e)
      where rn = 1 and price > 0),
b as (select * from (select *, row_number() over (partition by symbol
                                                  order by case when provider = 'ticker_b' then 1 else 2 end) as r
                     from n) where r = 1),
fx as (select coalesce((select rate from ({FX_RATES_SQL}) where rate > 0 and isfinite(rate)
                        order by fetched_at desc, page_id desc limit 1), 86.5) as rate)
select symbol, provider, price as usdt, price * (select rate from fx) as inr, fetched_at as quoted_at from b
"""

PRICE_ORDERS_SQL = f"""
with q as (select * from ({TICKER_QUOTES_SQL}) where price > 0),
o as (
  select request_id, requested_at, upper(symbol) as sym,
         case when regexp_matches(trim(quantity), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
              then try_cast(trim(quantity) as double) end as qty,
         user_id, lower(side) as side, coalesce(lower(mode), 'live') as mode
  from order_requests),
v as (select * from o where user_id is not null and user_id <> ''
      and coalesce(regexp_full_match(sym, '[A-Z0-9]{{6,15}}'), false)
      and side in ('buy', 'sell') and qty is not null and qty > 0 and mode in ('live', 'testnet'))
select v.request_id, x.price is not null as priced, x.price, x.price * v.qty as notional
from v left join lateral (
  select price from q where q.symbol = v.sym and q.quoted_at <= v.requested_at
  order by q.quoted_at desc, q.page_id desc, (q.provider = 'ticker_b') desc limit 1) x on true
"""

VALIDATE_ORDERS_SQL = """
with o as (
  select request_id, user_id, upper(symbol) as symbol_norm, lower(side) as side_norm,
         coalesce(lower(mode), 'live') as mode_norm,
         case when regexp_full_match(trim(quantity), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              and isfinite(try_cast(trim(quantity) as double)) then try_cast(trim(quantity) as double) end as qty
  from order_requests),
r as (select *, case
        when user_id is null or user_id = '' then 'missing_user'
        when not coalesce(regexp_full_match(symbol_norm, '[A-Z0-9]{6,15}'), false) then 'bad_symbol'
        when side_norm is null or side_norm not in ('buy', 'sell') then 'bad_side'
        when qty is null then 'quantity_not_numeric'
        when qty <= 0 then 'bad_quantity'
        when mode_norm not in ('live', 'testnet') then 'bad_mode' end as reason from o)
select request_id, reason is null as valid, reason, symbol_norm, side_norm, mode_norm, qty from r
"""

FILL_PRICE_SQL = """
with f as (select request_id, quantity, fill from order_requests
           where starts_with(ltrim(fill), '{') and json_valid(fill) and json_type(fill) = 'OBJECT'),
n as (select request_id,
             case when regexp_full_match(trim(quantity), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                  then try_cast(trim(quantity) as double) end as req_qty,
             coalesce(case when regexp_full_match(trim(json_extract_string(fill, '$.executedQty')),
                                                  '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                           then try_cast(trim(json_extract_string(fill, '$.executedQty')) as double) end, 0) as ex,
             coalesce(case when regexp_full_match(trim(json_extract_string(fill, '$.cummulativeQuoteQty')),
                                                  '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                           then try_cast(trim(json_extract_string(fill, '$.cummulativeQuoteQty')) as double) end, 0)
               as quote,
             coalesce(lower(json_extract_string(fill, '$.status')), 'filled') as status
      from f)
select request_id, case when ex > 0 then quote / ex else 0.0 end as executed_price,
       case when ex > 0 then ex else req_qty end as quantity, quote as notional, status
from n
"""

NONZERO_BALANCES_SQL = """
with p as (select page_id, fetched_at, json_extract(body, '$.balances') as arr from quote_pages
           where provider = 'account' and json_valid(body) and json_type(body, '$.balances') = 'ARRAY'),
u as (select page_id, fetched_at, arr, unnest(range(json_array_length(arr)::bigint)) as pos from p),
e as (select page_id, fetched_at, pos, json_extract(arr, '$[' || pos || ']') as el from u),
v as (select page_id, fetched_at, pos, json_extract_string(el, '$.asset') as asset,
             coalesce(case when regexp_full_match(trim(json_extract_string(el, '$.free')),
                                                  '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                           then try_cast(trim(json_extract_string(el, '$.free')) as double) end, 0) as free,
             coalesce(case when regexp_full_match(trim(json_extract_string(el, '$.locked')),
                                                  '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                           then try_cast(trim(json_extract_string(el, '$.locked')) as double) end, 0) as locked
      from e),
l as (select * from (select *, row_number() over (partition by page_id, asset order by pos desc) as rn
                     from v where asset is not null) where rn = 1)
select page_id, asset, free, locked, fetched_at from l where free > 0 or locked > 0
"""


def _inject_sql() -> str:
    from tickloom.operators.series import LATEST_CONTEXT_SQL
    return f"""
with ctx as ({LATEST_CONTEXT_SQL}),
q as (select symbol, arg_max(price, (quoted_at, page_id)) as quote from ({TICKER_QUOTES_SQL}) group by symbol)
select ctx.coin, ctx.timeframe,
       case when q.quote is not null then list_concat(ctx.closes[1:len(ctx.closes) - 1], [q.quote])
            else ctx.closes end as closes,
       q.quote is not null as injected
from ctx left join q on q.symbol = ctx.coin || 'USDT'
"""


INJECT_LIVE_PRICE_SQL = _inject_sql()

ENFORCE_LIMITS_SQL = f"""
with recursive p as (
  select o.request_id, o.user_id, coalesce(lower(o.mode), 'live') as mode_norm,
         cast(o.requested_at at time zone 'UTC' as date) as day, o.requested_at, x.notional
  from ({PRICE_ORDERS_SQL}) x join order_requests o using (request_id) where x.priced),
r as (select *, row_number() over (partition by user_id, mode_norm, day order by requested_at, request_id) as rn
      from p),
f as (
  select user_id, mode_norm, day, rn, request_id,
         case when notional > 250 then 0.0 when notional > 1000 then 0.0 else notional end as total,
         notional <= 250 and notional <= 1000 as accepted,
         case when notional > 250 then 'per_order' when notional > 1000 then 'daily' end as reason
  from r where rn = 1
  union all
  select r.user_id, r.mode_norm, r.day, r.rn, r.request_id,
         case when r.notional > 250 or f.total + r.notional > 1000 then f.total else f.total + r.notional end,
         r.notional <= 250 and f.total + r.notional <= 1000,
         case when r.notional > 250 then 'per_order' when f.total + r.notional > 1000 then 'daily' end
  from f join r on r.user_id = f.user_id and r.mode_norm = f.mode_norm and r.day = f.day and r.rn = f.rn + 1)
select request_id, accepted, reason, total as day_total from f
"""

# The stream applies the same rule in arrival order.
STREAM_ENFORCE_LIMITS_SQL = ENFORCE_LIMITS_SQL.replace(
    "o.requested_at, x.notional", "o.requested_at, o.received_at, x.notional").replace(
    "order by requested_at, request_id", "order by received_at, request_id")

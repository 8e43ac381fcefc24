"""Bot order audits: unfilled orders, fill summaries, USD valuation and slippage.

Orders and fills are joined on order_id once (both sides shuffled on it) and every
per-order figure is aggregated on that same partitioning, so each report costs one
exchange per side. Valuation and slippage are point-in-time lookups into quotes and
FX rates, done with the as-of join by hour, as most orders share one currency and few pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import hour_start, pair_quote, plus_hours, plus_minutes, ratio, seconds_between, utc_day
from marketlake.operators.asof import asof_join
from marketlake.settings import UNFILLED_TIMEOUT_MINUTES


def unique_orders(orders: DataFrame) -> DataFrame:
    return orders.dropDuplicates(["order_id"])


def known_fills(fills: DataFrame, orders: DataFrame) -> DataFrame:
    """Each fill_id once, keeping only fills of known orders."""
    return fills.dropDuplicates(["fill_id"]).join(orders.select("order_id"), ["order_id"], "left_semi")


def timeout_at(timeouts: dict | None = None) -> F.Column:
    t = timeouts or UNFILLED_TIMEOUT_MINUTES
    return F.when(F.col("side") == "buy", plus_minutes("placed_at", t["buy"])) \
        .otherwise(plus_minutes("placed_at", t["sell"]))


def order_fills(orders: DataFrame, fills: DataFrame, timeouts: dict | None = None) -> DataFrame:
    """Per unique order: fill count, filled quantity, notional, fees, first fill time and
    whether a fill landed within [placed_at, timeout_at]."""
    o = unique_orders(orders).withColumn("timeout_at", timeout_at(timeouts))
    f = fills.dropDuplicates(["fill_id"]).select("order_id", "filled_at", "fill_qty", "fill_price", "fee")
    j = o.join(f, ["order_id"], "left")
    in_time = (F.col("filled_at") >= F.col("placed_at")) & (F.col("filled_at") <= F.col("timeout_at"))
    return (j.groupBy("order_id", "pair", "side", "order_type", "placed_at", "qty", "timeout_at")
            .agg(F.count("filled_at").alias("fills"),
                 F.coalesce(F.sum("fill_qty"), F.lit(0.0)).alias("filled_qty"),
                 F.sum(F.col("fill_qty") * F.col("fill_price")).alias("_notional"),
                 F.sum("fee").alias("fees"),
                 F.min("filled_at").alias("first_fill_at"),
                 F.max(F.coalesce(in_time, F.lit(False))).alias("_in_time")))


def unfilled(per_order: DataFrame) -> DataFrame:
    """Orders without a fill inside their timeout window."""
    return (per_order.where(~F.col("_in_time"))
            .select("order_id", "pair", "side", "placed_at", "timeout_at", "first_fill_at"))


def fill_summary(per_order: DataFrame) -> DataFrame:
    """How each order filled."""
    return per_order.select(
        "order_id", "pair", "side", "qty", "fills", "filled_qty",
        ratio("filled_qty", "qty").alias("fill_ratio"),
        F.when(F.col("fills") > 0, ratio("_notional", "filled_qty")).alias("avg_fill_price"),
        "fees", "first_fill_at",
        F.when(F.col("fills") > 0, seconds_between("first_fill_at", "placed_at")).alias("seconds_to_first_fill"))


def book_sides(quotes: DataFrame) -> DataFrame:
    """Quotes as one price per (pair, side, ts): the bid for buys, the ask for sells;
    a side is usable when its price is present, and ties on ts take the larger price."""
    bid = quotes.where(F.col("bid").isNotNull()).select("pair", F.lit("buy").alias("side"), "ts",
                                                       F.col("bid").alias("price"))
    ask = quotes.where(F.col("ask").isNotNull()).select("pair", F.lit("sell").alias("side"), "ts",
                                                       F.col("ask").alias("price"))
    return bid.unionByName(ask).groupBy("pair", "side", "ts").agg(F.max("price").alias("price"))


def value_orders(orders: DataFrame, quotes: DataFrame, fx: DataFrame) -> DataFrame:
    """USD value of each order at placement: qty * book price * quote-currency USD rate."""
    o = unique_orders(orders).select("order_id", "pair", "side", "placed_at", "qty") \
        .withColumn("currency", pair_quote("pair"))
    priced = asof_join(o, book_sides(quotes).withColumnRenamed("ts", "quote_ts"), ["pair", "side"],
                       "placed_at", "quote_ts", ["price"], bucket="hour")
    rates = fx.groupBy("currency", "ts").agg(F.max("usd_rate").alias("usd_rate")).withColumnRenamed("ts", "fx_ts")
    valued = asof_join(priced, rates, ["currency"], "placed_at", "fx_ts", ["usd_rate"], bucket="hour")
    return valued.select("order_id", "pair", "side", "placed_at", "qty", "price", "quote_ts", "usd_rate",
                         (F.col("qty") * F.col("price") * F.col("usd_rate")).alias("usd_value"))


def fill_slippage(orders: DataFrame, fills: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each fill's price against the mid quote prevailing at its order's placement, in bps."""
    o = unique_orders(orders)
    f = known_fills(fills, o).join(o.select("order_id", "pair", "side", "placed_at"), ["order_id"], "inner")
    usable = quotes.where(F.col("bid").isNotNull() & F.col("ask").isNotNull() & (F.col("bid") <= F.col("ask")))
    mids = (usable.groupBy("pair", "ts").agg(F.max((F.col("bid") + F.col("ask")) / 2).alias("mid"))
            .withColumnRenamed("ts", "mid_ts"))
    m = asof_join(f.select("fill_id", "order_id", "pair", "side", "placed_at", "fill_price"), mids, ["pair"],
                  "placed_at", "mid_ts", ["mid"], bucket="hour")
    sign = F.when(F.col("side") == "buy", F.lit(1.0)).otherwise(F.lit(-1.0))
    return m.select("fill_id", "order_id", "pair", "side", "fill_price", "mid",
                    (sign * (F.col("fill_price") - F.col("mid")) / F.col("mid") * 10_000).alias("slippage_bps"))


def order_audit(per_order: DataFrame, valued: DataFrame) -> DataFrame:
    """Daily audit per pair: orders, unfilled, USD value, unvalued orders, fill ratio, fees."""
    j = per_order.join(valued.select("order_id", "usd_value"), ["order_id"], "left")
    return (j.groupBy("pair", utc_day("placed_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(~F.col("_in_time"), 1)).alias("unfilled"),
                 F.coalesce(F.sum("usd_value"), F.lit(0.0)).alias("usd_value"),
                 F.count(F.when(F.col("usd_value").isNull(), 1)).alias("unvalued"),
                 ratio(F.sum("filled_qty"), F.sum("qty")).alias("filled_qty_ratio"),
                 F.sum("fees").alias("fees")))


def quote_outages(quotes: DataFrame, longest_hours: float = 2) -> DataFrame:
    """Times between two consecutive quotes of a pair that are more than `longest_hours` apart (at
    least 1). Such a silence lies between two clock hours, so only each hour's first and last
    quote are put in order."""
    hours = quotes.groupBy("pair", hour_start("ts").alias("_hour")).agg(F.min("ts").alias("_first"), F.max("ts").alias("outage_start"))
    end = F.lead("_first").over(Window.partitionBy("pair").orderBy("_hour"))
    found = hours.select("pair", "outage_start", end.alias("outage_end"))
    return found.where(F.col("outage_end") > plus_hours("outage_start", longest_hours))


def open_times(orders: DataFrame, fills: DataFrame, timeout_minutes: float) -> DataFrame:
    """When each order was open: from its placement to its last fill, or to its timeout if none reached it."""
    o = unique_orders(orders).select("order_id", "pair", "placed_at")
    f = fills.dropDuplicates(["fill_id"]).select("order_id", "filled_at")
    filled = F.max(F.when(F.col("filled_at") >= F.col("placed_at"), F.col("filled_at")))
    return (o.join(f, ["order_id"], "left").groupBy("order_id", "pair", "placed_at")
            .agg(F.coalesce(filled, plus_minutes("placed_at", timeout_minutes)).alias("closed_at")))


def overlapping(left: DataFrame, right: DataFrame, by: str, left_span: tuple[str, str], right_span: tuple[str, str],
                bin_hours: float = 6) -> DataFrame:
    """Pairs of rows with the same `by` whose (start, end) spans overlap for longer than 0, each once.

    Both sides are copied into the time bins that their spans touch and meet in equal bins, so a key's
    rows are compared bin by bin. A pair counts in the first bin that both touch."""
    size = int(bin_hours * 3600 * 1_000_000)

    def bins(df: DataFrame, span: tuple[str, str], first: str) -> DataFrame:
        start, end = (F.floor(F.unix_micros(c) / size) for c in span)
        return df.where(F.col(span[0]) < F.col(span[1])).withColumn(first, start).withColumn("_bin", F.explode(F.sequence(start, end)))
    met = bins(left, left_span, "_left").join(bins(right, right_span, "_right"), [by, "_bin"])
    return met.where((F.col("_bin") == F.greatest("_left", "_right")) & (F.col(left_span[0]) < F.col(right_span[1]))
                     & (F.col(right_span[0]) < F.col(left_span[1]))).drop("_bin", "_left", "_right")


def orders_in_outages(orders: DataFrame, fills: DataFrame, quotes: DataFrame, longest_hours: float = 2,
                      timeout_minutes: float = UNFILLED_TIMEOUT_MINUTES["buy"]) -> DataFrame:
    """Orders that were open while their pair had no quotes, one row for each such outage."""
    met = overlapping(open_times(orders, fills, timeout_minutes), quote_outages(quotes, longest_hours), "pair",
                      ("placed_at", "closed_at"), ("outage_start", "outage_end"))
    blind = seconds_between(F.least("closed_at", "outage_end"), F.greatest("placed_at", "outage_start"))
    return met.select("order_id", "pair", "placed_at", "closed_at", "outage_start", "outage_end", blind.alias("blind_seconds"))


def daily_ledger(orders: DataFrame, fills: DataFrame, bars: DataFrame, fx: DataFrame) -> DataFrame:
    """What the bot holds of each pair at the end of each UTC day and has earned with it by then,
    from the pair's first fill to the last fill of any pair. Fills are first summed by day, so
    the running totals and price lookups work on one row per pair and day."""
    o = unique_orders(orders).select("order_id", "pair", "side")
    f = fills.dropDuplicates(["fill_id"]).join(o, ["order_id"], "inner")
    bought = F.when(F.col("side") == "buy", F.col("fill_qty")).otherwise(-F.col("fill_qty"))
    daily = (f.groupBy("pair", utc_day("filled_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("fills"), F.sum(bought).alias("_bought"),
                  F.sum(-bought * F.col("fill_price") - F.coalesce("fee", F.lit(0.0))).alias("_earned")))
    last = daily.agg(F.max("day")).first()[0]
    days = daily.groupBy("pair").agg(F.explode(F.sequence(F.min("day"), F.lit(last).cast("date"))).alias("day"))
    so_far = Window.partitionBy("pair").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ledger = (days.join(daily, ["pair", "day"], "left")
              .select("pair", "day", F.coalesce("fills", F.lit(0)).cast("long").alias("fills"),
                      F.sum("_bought").over(so_far).alias("position"), F.sum("_earned").over(so_far).alias("cash"),
                      F.date_add("day", 1).cast("timestamp").alias("_end"), pair_quote("pair").alias("currency")))
    closes = bars.select("pair", F.col("available_at").alias("_closed"), F.col("close").alias("mark"))
    rates = fx.groupBy("currency", F.col("ts").alias("_rated")).agg(F.max("usd_rate").alias("usd_rate"))
    marked = asof_join(ledger, closes, ["pair"], "_end", "_closed", ["mark"])
    marked = asof_join(marked, rates, ["currency"], "_end", "_rated", ["usd_rate"])
    profit = F.col("cash") + F.col("position") * F.col("mark")
    return marked.select("pair", "day", "fills", "position", "cash", "mark", profit.alias("profit"),
                         (profit * F.col("usd_rate")).alias("profit_usd"))

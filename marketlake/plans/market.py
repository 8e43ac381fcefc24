"""Market data jobs: trades to candles, kline downloads to final bars, and their reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.columns import hour_interval, change, pair_base, pair_quote, ratio, seconds_between, utc_day, utc_month
from marketlake.operators import candles as cdl
from marketlake.operators import klines as kl
from marketlake.operators import quotes as qt
from marketlake.session import run_dir
from marketlake.settings import PAIR_WHITELIST
from marketlake.sources import store
from marketlake.sources.tables import read_table

CANDLE_SCHEMA = T.StructType([
    T.StructField("pair", T.StringType()), T.StructField("date", T.TimestampType()),
    T.StructField("available_at", T.TimestampType()), T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()), T.StructField("volume", T.DoubleType()),
    T.StructField("trades", T.LongType()), T.StructField("day", T.DateType()),
])
BAR_SCHEMA = T.StructType([
    T.StructField("open_time", T.TimestampType()), T.StructField("available_at", T.TimestampType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("versions", T.IntegerType()), T.StructField("pair", T.StringType()),
    T.StructField("month", T.DateType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("pair", T.StringType()), T.StructField("open_time", T.TimestampType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("reason", T.StringType()), T.StructField("day", T.DateType()),
])

BACKFILL_CUTOFF = "2025-04-15 00:00:00"
MERGE_CUTOFF = "2025-04-15 00:00:00"


# ---------------------------------------------------------------- candles from trades

def write_candles(df: DataFrame, path: str) -> None:
    """Replace the candle table, partitioned by the UTC day of `date`."""
    store.write_table(df.withColumn("day", utc_day("date")), path, ["day"], mode="overwrite")


def read_candles(spark: SparkSession, path: str) -> DataFrame:
    return store.read_table(spark, path, schema=CANDLE_SCHEMA).select(*cdl.CANDLE_COLUMNS)


def candle_build(spark: SparkSession, root: str) -> DataFrame:
    """Hourly OHLCV candles of all trades, written as the candle table (a rerun
    replaces it) and read back."""
    out = run_dir(spark, "candle_build")
    write_candles(cdl.candles(read_table(spark, root, "ticks")), f"{out}/candles")
    return read_candles(spark, f"{out}/candles")


def backfill_candles(spark: SparkSession, ticks: DataFrame, late: DataFrame, path: str, staging: str) -> int:
    """Recompute the bars touched by `late` ticks from all their ticks and upsert them
    into the candle table at `path`; other bars are not rewritten. Returns the number
    of rewritten day partitions. Repeating it with the same late ticks changes nothing.

    Deliveries of a trade that are stamped at most a day apart are settled together, so a late copy
    doesn't displace the one received first. Ticks of other days aren't read."""
    touched = late.select("pair", cdl.hour_start("ts").alias("date")).distinct()
    first = F.lit(touched.agg(F.min("date")).first()[0]).cast("timestamp")
    days = touched.select("pair", F.explode(F.sequence(F.date_sub("date", 1), F.date_add("date", 1))).alias("_day")).distinct()
    near = ticks.where(F.col("ts") >= first - F.expr("INTERVAL 2 DAYS")).withColumn("_day", utc_day("ts"))
    near = near.join(days, ["pair", "_day"], "left_semi")
    affected = cdl.unique_trades(near).join(touched, ["pair", "date"], "left_semi")
    fresh = cdl.bars_from_trades(affected).withColumn("day", utc_day("date"))
    return store.upsert(spark, path, fresh, ["pair", "date"], ["day"], staging, CANDLE_SCHEMA)


def candle_backfill(spark: SparkSession, root: str, cutoff: str = BACKFILL_CUTOFF) -> DataFrame:
    """Build the candle table from ticks received by `cutoff`, then merge in the bars
    that later ticks touch."""
    out = run_dir(spark, "candle_backfill")
    ticks = read_table(spark, root, "ticks")
    cut = F.lit(cutoff).cast("timestamp")
    write_candles(cdl.candles(ticks.where(F.col("recv_at") <= cut)), f"{out}/candles")
    backfill_candles(spark, ticks, ticks.where(F.col("recv_at") > cut), f"{out}/candles", f"{out}/staging")
    return read_candles(spark, f"{out}/candles")


def rolling_vwap(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """Volume-weighted average price of each pair over the last 24 hours, for every full hour."""
    return cdl.rolling_vwap(cdl.unique_trades(read_table(spark, root, "ticks")), hours)


def whitelist_ticks(spark: SparkSession, root: str, whitelist: Sequence[str] = PAIR_WHITELIST) -> DataFrame:
    """Trades of whitelisted pairs, as stored, with base and quote."""
    return cdl.whitelist_ticks(read_table(spark, root, "ticks"), whitelist)


def late_ticks(spark: SparkSession, root: str, delay_minutes: int = 10) -> DataFrame:
    """Per pair and bar, trades that arrived after a 10-minute watermark closed the bar."""
    return cdl.late_ticks(read_table(spark, root, "ticks"), delay_minutes)


def tick_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles of the trade feed's delivery delay per pair, in milliseconds."""
    ticks = read_table(spark, root, "ticks").withColumn("delay_ms", (F.unix_micros("recv_at") - F.unix_micros("ts")) / 1000.0)
    return qt.quantiles_by(ticks, "pair", "delay_ms", [0.5, 0.9, 0.99], ["p50", "p90", "p99"],
                           [F.count(F.lit(1)).alias("rows"), F.max("delay_ms").alias("max_delay_ms")]) \
        .select("pair", "rows", "p50", "p90", "p99", "max_delay_ms")


def trade_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles of trade notional per pair, with exact counts and totals."""
    trades = cdl.unique_trades(read_table(spark, root, "ticks")).withColumn("notional", F.col("price") * F.col("qty"))
    return qt.quantiles_by(trades, "pair", "notional", [0.5, 0.9, 0.99], ["p50", "p90", "p99"],
                           [F.count(F.lit(1)).alias("trades"), F.sum("notional").alias("total_notional")])


# ---------------------------------------------------------------- final bars from klines

def write_bars(df: DataFrame, path: str) -> None:
    """Replace the final bar table, partitioned by pair and month."""
    store.write_table(df.select(*kl.BAR_COLUMNS, utc_month("open_time").alias("month")), path, ["pair", "month"],
                      mode="overwrite")


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    return store.read_table(spark, path, schema=BAR_SCHEMA).select(*kl.BAR_COLUMNS)


def merge_downloads(spark: SparkSession, klines: DataFrame, out: str, staging: str) -> int:
    """Upsert the final bars of a batch of kline downloads into the bar table at `out/bars`.
    Returns the number of rewritten partitions: the pairs and months that the batch reaches.
    A repeated call with the same `staging` folder changes nothing."""
    def merge(current: DataFrame, incoming: DataFrame) -> DataFrame:
        return kl.merge_into(current, incoming).withColumn("month", utc_month("open_time"))

    incoming = kl.merge_klines(klines).withColumn("month", utc_month("open_time"))
    return store.upsert(spark, f"{out}/bars", incoming, ["pair", "open_time"], ["pair", "month"], staging,
                        BAR_SCHEMA, merge=merge)


def build_final_bars(spark: SparkSession, klines: DataFrame, out: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """Final bar table built the way it is kept: downloads fetched before `cutoff` are
    merged and written, later downloads are upserted into it."""
    cut = F.lit(cutoff).cast("timestamp")
    first, later = klines.where(F.col("fetched_at") < cut), klines.where(F.col("fetched_at") >= cut)
    store.write_table(kl.quarantine(klines).withColumn("day", utc_day("fetched_at")), f"{out}/quarantine", ["day"],
                      mode="overwrite")
    write_bars(kl.merge_klines(first), f"{out}/bars")
    merge_downloads(spark, later, out, f"{out}/staging")
    return read_bars(spark, f"{out}/bars")


def final_bars(spark: SparkSession, root: str) -> DataFrame:
    """Final bars of the landed klines, computed in one pass (no table written)."""
    return kl.merge_klines(read_table(spark, root, "klines"))


def kline_merge(spark: SparkSession, root: str) -> DataFrame:
    """One final bar per pair and hour: the latest valid complete download, kept in a
    table by pair and month that later downloads are upserted into."""
    return build_final_bars(spark, read_table(spark, root, "klines"), run_dir(spark, "kline_merge"))


def kline_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Kline rows that fail validation, each with the first rule it breaks."""
    return kl.quarantine(read_table(spark, root, "klines"))


def kline_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing hourly bars between each pair's first and last final bar."""
    return kl.gaps(final_bars(spark, root))


def daily_candles(spark: SparkSession, root: str) -> DataFrame:
    """Final hourly bars resampled to daily bars."""
    return cdl.daily_bars(final_bars(spark, root))


def hourly_log_returns(bars: DataFrame) -> DataFrame:
    """r = ln(close / previous close) for bars whose pair has a bar exactly one hour
    earlier; an equi-join on (pair, open_time - 1 hour), so no window spans a pair."""
    prev = bars.select("pair", (F.col("open_time") + hour_interval()).alias("open_time"), F.col("close").alias("_prev"))
    return (bars.select("pair", "open_time", "close").join(prev, ["pair", "open_time"], "inner")
            .withColumn("r", F.log(F.col("close") / F.col("_prev"))))


def realized_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Daily realized volatility per pair from hourly log returns (days with two or more)."""
    r = hourly_log_returns(final_bars(spark, root))
    return (r.groupBy("pair", utc_day("open_time").alias("day"))
            .agg(F.count(F.lit(1)).cast("int").alias("returns"),
                 F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("realized_vol"),
                 F.avg("r").alias("mean_return"))
            .where(F.col("returns") >= 2))


def return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Lower quantiles of each pair's hourly log returns, a value-at-risk style tail."""
    r = hourly_log_returns(final_bars(spark, root))
    return qt.quantiles_by(r, "pair", "r", [0.01, 0.05, 0.5], ["p01", "p05", "p50"],
                           [F.count(F.lit(1)).alias("returns"), F.min("r").alias("min_return")])


def kline_tick_reconcile(spark: SparkSession, root: str, tol: float = 0.01) -> DataFrame:
    """Final bars against candles built from trades, per pair and hour, with flags."""
    k = final_bars(spark, root).select("pair", "open_time", F.col("close").alias("k_close"),
                                       F.col("volume").alias("k_volume"), F.lit(True).alias("in_klines"))
    c = cdl.candles(read_table(spark, root, "ticks")).select(
        "pair", F.col("date").alias("open_time"), F.col("close").alias("c_close"),
        F.col("volume").alias("c_volume"), F.lit(True).alias("in_ticks"))
    j = k.join(c, ["pair", "open_time"], "full_outer")
    in_k, in_t = F.coalesce("in_klines", F.lit(False)), F.coalesce("in_ticks", F.lit(False))
    close_diff = change("c_close", "k_close")
    return j.select("pair", "open_time", in_k.alias("in_klines"), in_t.alias("in_ticks"),
                    close_diff.alias("close_diff"), ratio("c_volume", "k_volume").alias("volume_ratio"),
                    (~(in_k & in_t) | F.coalesce(F.abs(close_diff) > tol, F.lit(False))).alias("flagged"))


def pair_universe(spark: SparkSession, root: str, whitelist: Sequence[str] = PAIR_WHITELIST) -> DataFrame:
    """One reference row per pair seen in ticks, klines or the pair-to-chain map."""
    ticks = read_table(spark, root, "ticks")
    trades = ticks.groupBy("pair").agg(F.countDistinct("trade_id").alias("trades"),
                                       F.min("ts").alias("first_trade_at"), F.max("ts").alias("last_trade_at"))
    bars = final_bars(spark, root).groupBy("pair").agg(F.count(F.lit(1)).alias("bars"))
    chains = read_table(spark, root, "pair_chain").select("pair", "chain", "listed_at")
    pairs = (ticks.select("pair").unionByName(read_table(spark, root, "klines").select("pair"))
             .unionByName(chains.select("pair")).where(F.col("pair").isNotNull()).distinct())
    return (pairs.join(chains, ["pair"], "left").join(trades, ["pair"], "left").join(bars, ["pair"], "left")
            .select("pair", pair_base("pair").alias("base"), pair_quote("pair").alias("quote"), "chain",
                    "listed_at", F.coalesce("trades", F.lit(0)).cast("long").alias("trades"),
                    "first_trade_at", "last_trade_at", F.coalesce("bars", F.lit(0)).cast("long").alias("bars"),
                    F.col("pair").isin(list(whitelist)).alias("whitelisted")))


def quote_spread_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly book quality per pair."""
    return qt.hourly_spreads(read_table(spark, root, "quotes"))


def spread_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and tail of each pair's quoted spread."""
    return qt.spread_quantiles(read_table(spark, root, "quotes"))

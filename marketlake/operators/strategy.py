"""Strategy hooks, score gating, stake allocation and outcome labelling.

A strategy is three DataFrame hooks over one table holding every pair's bars (the
`pair` column replaces per-pair metadata): `populate_indicators`,
`populate_entry_trend` and `populate_exit_trend`. The default strategy adds no
indicator and never signals; `CrossoverStrategy` is the opt-in EMA crossover.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.indicators import crossover_signals
from marketlake.settings import FAST_SPAN, MAX_OPEN_TRADES, MINIMAL_ROI, SLOW_SPAN, STOPLOSS, TRADABLE_BALANCE_RATIO


class Strategy:
    """The project's default strategy: indicators unchanged, no entry, no exit."""

    timeframe = "1h"
    minimal_roi = MINIMAL_ROI
    stoploss = STOPLOSS

    def populate_indicators(self, df: DataFrame) -> DataFrame:
        return df

    def populate_entry_trend(self, df: DataFrame) -> DataFrame:
        return df.withColumn("enter_long", F.lit(False))

    def populate_exit_trend(self, df: DataFrame) -> DataFrame:
        return df.withColumn("exit_long", F.lit(False))


class CrossoverStrategy(Strategy):
    """Opt-in EMA crossover strategy over bars keyed by (pair, open_time)."""

    def __init__(self, fast: float = FAST_SPAN, slow: float = SLOW_SPAN):
        self.fast, self.slow = fast, slow

    def populate_indicators(self, df: DataFrame) -> DataFrame:
        return crossover_signals(df, self.fast, self.slow).withColumnRenamed("enter_long", "_enter") \
            .withColumnRenamed("exit_long", "_exit")

    def populate_entry_trend(self, df: DataFrame) -> DataFrame:
        return df.withColumn("enter_long", F.coalesce(F.col("_enter"), F.lit(False))).drop("_enter")

    def populate_exit_trend(self, df: DataFrame) -> DataFrame:
        return df.withColumn("exit_long", F.coalesce(F.col("_exit"), F.lit(False))).drop("_exit")


def run_strategy(bars: DataFrame, strategy: Strategy | None = None) -> DataFrame:
    """Apply a strategy's three hooks in order; signals are never null."""
    strategy = strategy or Strategy()
    df = strategy.populate_exit_trend(strategy.populate_entry_trend(strategy.populate_indicators(bars)))
    return (df.withColumn("enter_long", F.coalesce(F.col("enter_long"), F.lit(False)))
            .withColumn("exit_long", F.coalesce(F.col("exit_long"), F.lit(False))))


def gate_entries(signals: DataFrame, scores: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Keep entry signals only where the model score of that pair and bar exceeds `threshold`."""
    s = scores.select("pair", F.col("date").alias("open_time"), "score")
    j = signals.select("pair", "open_time", "enter_long", "exit_long").join(s, ["pair", "open_time"], "left")
    enter = F.coalesce(F.col("enter_long") & F.col("score").isNotNull() & (F.col("score") > threshold), F.lit(False))
    return j.select("pair", "open_time", "score", enter.alias("enter_long"),
                    F.coalesce(F.col("exit_long"), F.lit(False)).alias("exit_long"))


def allocate_stakes(entries: DataFrame, balance: float, k: int = MAX_OPEN_TRADES,
                    ratio: float = TRADABLE_BALANCE_RATIO) -> DataFrame:
    """Rank each bar's entries by score (descending, nulls last) then pair, keep k, and
    give each an equal stake of balance * ratio / k."""
    w = Window.partitionBy("open_time").orderBy(F.desc_nulls_last("score"), F.asc("pair"))
    return (entries.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("open_time", "rank", "pair", "score", F.lit(balance * ratio / k).alias("stake")))


def _roi_ratio(elapsed_minutes, roi: dict) -> F.Column:
    """Profit target of the largest roi key not above the elapsed minutes."""
    expr = None
    for minutes, r in sorted(roi.items(), key=lambda kv: float(kv[0]), reverse=True):
        cond = elapsed_minutes >= float(minutes)
        expr = F.when(cond, F.lit(float(r))) if expr is None else expr.when(cond, F.lit(float(r)))
    return expr


def signal_outcomes(signals: DataFrame, bars: DataFrame, roi: dict | None = None, stoploss: float = STOPLOSS,
                    horizon_hours: int = 24, key: Sequence[str] = ("pair",)) -> DataFrame:
    """Label each entry signal with its first exit within the horizon. Signals meet the bars
    with the same `key`.

    Entry is the open of the pair's next bar. Bars are scanned from the entry bar for
    `horizon_hours` of clock time; in each bar the first rule that holds exits: open at
    or beyond the stop or target, low reaching the stop, high reaching the target, the
    exit signal. This is an interval join: signals and bars meet on (pair, horizon
    bucket), each signal probing its own bucket and the next, so no signal is compared
    with more than two horizons of bars."""
    roi = roi or MINIMAL_ROI
    key = list(key)
    span = horizon_hours * 3600
    w = Window.partitionBy(*key).orderBy("open_time")
    nxt = (bars.select(*key, "open_time", "open")
           .withColumn("entry_date", F.lead("open_time").over(w))
           .withColumn("entry_price", F.lead("open").over(w)))
    sig = (signals.where(F.col("enter_long")).select(*key, F.col("open_time").alias("signal_date"))
           .join(nxt.select(*key, F.col("open_time").alias("signal_date"), "entry_date", "entry_price"),
                 [*key, "signal_date"], "inner")
           .where(F.col("entry_date").isNotNull())
           .withColumn("stop", F.round(F.col("entry_price") * (1.0 + stoploss), 8))
           .withColumn("_b", F.floor(F.unix_seconds("entry_date") / span)))
    probes = sig.withColumn("_b", F.explode(F.array(F.col("_b"), F.col("_b") + 1)))
    b = bars.select(*key, "open_time", "open", "high", "low", "close", "exit_long") \
        .withColumn("_b", F.floor(F.unix_seconds("open_time") / span))
    end = F.col("entry_date") + F.expr(f"INTERVAL {horizon_hours} HOURS")
    cand = probes.join(b, [*key, "_b"], "inner").where((F.col("open_time") >= F.col("entry_date"))
                                                          & (F.col("open_time") < end))
    elapsed = (F.unix_seconds("open_time") - F.unix_seconds("entry_date")) / 60.0
    target = F.round(F.col("entry_price") * (1.0 + _roi_ratio(elapsed, roi)), 8)
    cand = cand.withColumn("target", target)
    o, h, lo, c, st, tg = (F.col(x) for x in ("open", "high", "low", "close", "stop", "target"))
    hit = (F.when(o <= st, F.struct(F.lit("stop_loss").alias("reason"), o.alias("price")))
           .when(o >= tg, F.struct(F.lit("roi").alias("reason"), o.alias("price")))
           .when(lo <= st, F.struct(F.lit("stop_loss").alias("reason"), st.alias("price")))
           .when(h >= tg, F.struct(F.lit("roi").alias("reason"), tg.alias("price")))
           .when(F.coalesce(F.col("exit_long"), F.lit(False)), F.struct(F.lit("exit_signal").alias("reason"),
                                                                         c.alias("price"))))
    cand = cand.withColumn("_hit", hit)
    first = F.min(F.when(F.col("_hit").isNotNull(),
                         F.struct("open_time", F.col("_hit.reason").alias("reason"), F.col("_hit.price").alias("price"))))
    agg = (cand.groupBy(*key, "signal_date", "entry_date", "entry_price")
           .agg(first.alias("_x"), F.max(F.struct("open_time", "close")).alias("_last")))
    last_bar = bars.groupBy(*key).agg(F.max("open_time").alias("_pair_last"))
    out = agg.join(last_bar, key, "left")
    censored = F.col("_x").isNull() & (F.col("_pair_last") < F.col("entry_date") + F.expr(f"INTERVAL {horizon_hours - 1} HOURS"))
    exit_date = F.when(F.col("_x").isNotNull(), F.col("_x.open_time")).when(~censored, F.col("_last.open_time"))
    exit_price = F.when(F.col("_x").isNotNull(), F.col("_x.price")).when(~censored, F.col("_last.close"))
    reason = F.when(F.col("_x").isNotNull(), F.col("_x.reason")).when(censored, F.lit("censored")) \
        .otherwise(F.lit("horizon"))
    return out.select(*key, "signal_date", "entry_date", "entry_price", exit_date.alias("exit_date"),
                      exit_price.alias("exit_price"), reason.alias("exit_reason"),
                      (exit_price / F.col("entry_price") - 1.0).alias("return_ratio"))


def _results() -> list[Column]:
    r = F.col("return_ratio")
    return [F.count(F.lit(1)).alias("trades"), F.count(F.when(r > 0, 1)).alias("wins"), F.avg(r).alias("mean_return"),
            F.sum(F.when(r > 0, r)).alias("_gain"), F.sum(F.when(r < 0, r)).alias("_loss")]


def _win_rate() -> Column:
    return F.when(F.col("trades") > 0, F.col("wins") / F.col("trades")).alias("win_rate")


def _profit_factor() -> Column:
    return F.when(F.col("_loss") < 0, F.coalesce(F.col("_gain"), F.lit(0.0)) / F.abs(F.col("_loss"))).alias("profit_factor")


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Trades, wins, win rate, mean return and profit factor per (pair, exit_reason),
    per pair (level 1) and overall (level 2); censored outcomes are left out. The total
    row exists even without outcomes."""
    done = outcomes.where(F.col("exit_reason") != "censored")
    level = (F.grouping("pair") + F.grouping("exit_reason")).cast("int")
    grouped = done.rollup("pair", "exit_reason").agg(*_results(), level.alias("level")).where(F.col("level") < 2)
    total = done.agg(*_results()).select(F.lit(2).alias("level"), F.lit(None).cast("string").alias("pair"),
                                         F.lit(None).cast("string").alias("exit_reason"), "*")
    return grouped.unionByName(total).select("level", "pair", "exit_reason", "trades", "wins", _win_rate(),
                                             "mean_return", _profit_factor())


def compare_outcomes(live: DataFrame, backtest: DataFrame) -> DataFrame:
    """Entries of a live run and of a backtest side by side, also those that only one of them has."""
    def side(outcomes: DataFrame, name: str) -> DataFrame:
        return outcomes.where(F.col("exit_reason") != "censored").select(
            "pair", "signal_date", F.struct("exit_date", "exit_reason").alias(f"_{name}"), F.col("return_ratio").alias(f"{name}_return"))
    both = side(live, "live").join(side(backtest, "backtest"), ["pair", "signal_date"], "full")
    return both.select("pair", "signal_date", F.col("_live").isNotNull().alias("in_live"), F.col("_backtest").isNotNull().alias("in_backtest"),
                       "live_return", "backtest_return", F.coalesce(F.col("_live") == F.col("_backtest"), F.lit(False)).alias("same_exit"))


SETTING = ("fast", "slow", "stoploss", "roi")


def rank_settings(outcomes: DataFrame, settings: DataFrame) -> DataFrame:
    """One row per strategy setting, also for those without trades, ranked by mean return."""
    done = outcomes.where(F.col("exit_reason") != "censored").groupBy(*SETTING).agg(*_results())
    found = settings.join(done, list(SETTING), "left").fillna(0, ["trades", "wins"])
    # There are only as many rows as settings.
    best = Window.orderBy(F.round("mean_return", 9).desc_nulls_last(), *SETTING)
    return found.select(*SETTING, "trades", "wins", _win_rate(), "mean_return", _profit_factor(),
                        F.row_number().over(best).alias("rank"))

"""Strategy jobs: signals over final bars, outcome labels and the backtest report."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators import indicators as ind
from marketlake.operators import klines as kl
from marketlake.operators import strategy as st
from marketlake.plans.model import walk_forward_scores
from marketlake.session import run_dir
from marketlake.settings import FAST_SPAN, SLOW_SPAN
from marketlake.sources import store
from marketlake.sources.tables import read_table

OUTCOME_SCHEMA = T.StructType([
    T.StructField("pair", T.StringType()), T.StructField("signal_date", T.TimestampType()),
    T.StructField("entry_date", T.TimestampType()), T.StructField("entry_price", T.DoubleType()),
    T.StructField("exit_date", T.TimestampType()), T.StructField("exit_price", T.DoubleType()),
    T.StructField("exit_reason", T.StringType()), T.StructField("return_ratio", T.DoubleType()),
])
SIGNAL_BAR_COLUMNS = ("pair", "open_time", "available_at", "open", "high", "low", "close")


def final_bars(spark: SparkSession, root: str) -> DataFrame:
    return kl.merge_klines(read_table(spark, root, "klines"))


def default_strategy_signals(spark: SparkSession, root: str) -> DataFrame:
    """The default strategy over every final bar: no indicator, both signals false."""
    bars = final_bars(spark, root).select(*SIGNAL_BAR_COLUMNS, "volume")
    return st.run_strategy(bars, st.Strategy())


def ema(spark: SparkSession, root: str, span: float = 12) -> DataFrame:
    """EMA of each pair's hourly close, stepping once per bar."""
    bars = final_bars(spark, root).select("pair", "open_time", "close")
    return ind.ema(bars, {"ema": span})


def crossover_signals(spark: SparkSession, root: str, fast: float = FAST_SPAN, slow: float = SLOW_SPAN) -> DataFrame:
    """The opt-in EMA crossover strategy over every final bar."""
    bars = final_bars(spark, root).select(*SIGNAL_BAR_COLUMNS)
    return st.run_strategy(bars, st.CrossoverStrategy(fast, slow)).select(
        *SIGNAL_BAR_COLUMNS, "ema_fast", "ema_slow", "enter_long", "exit_long")


def written_signals(signals: DataFrame, out: str) -> DataFrame:
    """Signals written once, as the steps after them read them several times."""
    signals.write.mode("overwrite").parquet(f"{out}/signals")
    return signals.sparkSession.read.schema(signals.schema).parquet(f"{out}/signals")


def signal_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome label of every crossover entry signal (stop -2%, target +10%, 24 h horizon)."""
    signals = written_signals(crossover_signals(spark, root), run_dir(spark, "signal_outcomes"))
    return st.signal_outcomes(signals, signals)


def outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Backtest report of the crossover signals' outcomes with subtotals."""
    return st.outcome_summary(signal_outcomes(spark, root))


def strategy_sweep(spark: SparkSession, root: str, fast: Sequence[int] = (6, 12, 24),
                   slow: Sequence[int] = (26, 52, 104), stoploss: Sequence[float] = (-0.02, -0.05),
                   roi: Sequence[float] = (0.05, 0.10)) -> DataFrame:
    """Backtest the crossover strategy with every combination of EMA spans, stop and profit
    target, and rank them. All EMAs come from one pass over the bars."""
    bars = final_bars(spark, root).select(*SIGNAL_BAR_COLUMNS)
    averages = ind.ema(bars, {f"ema_{n}": n for n in sorted({*fast, *slow})}, with_previous=True)
    spans = []
    for f, s in product(fast, slow):
        enter, exit_ = ind.crossings(f"ema_{f}", f"ema_{s}")
        spans.append(F.struct(F.lit(f).alias("fast"), F.lit(s).alias("slow"), enter.alias("enter_long"),
                              exit_.alias("exit_long")))
    signals = averages.select(*SIGNAL_BAR_COLUMNS, F.inline(F.array(*spans)))
    out = run_dir(spark, "strategy_sweep")
    signals = written_signals(signals, out)
    for stop, target in product(stoploss, roi):
        found = st.signal_outcomes(signals, signals, {0: target}, stop, key=("fast", "slow", "pair"))
        (found.withColumn("stoploss", F.lit(stop)).withColumn("roi", F.lit(target))
         .write.mode("append").parquet(f"{out}/outcomes"))
    settings = spark.createDataFrame(list(product(fast, slow, stoploss, roi)),
                                     "fast int, slow int, stoploss double, roi double")
    return st.rank_settings(spark.read.parquet(f"{out}/outcomes"), settings)


def write_backtest(spark: SparkSession, outcomes: DataFrame, out: str) -> DataFrame:
    """Write the outcome table and the summary report built from it; return the report."""
    outcomes.write.mode("overwrite").parquet(f"{out}/outcomes")
    report = st.outcome_summary(spark.read.schema(OUTCOME_SCHEMA).parquet(f"{out}/outcomes"))
    report.write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def default_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The backtest as the project stands: default strategy, outcome labels, report."""
    out = run_dir(spark, "default_backtest")
    signals = written_signals(default_strategy_signals(spark, root), out)
    return write_backtest(spark, st.signal_outcomes(signals, signals), out)


def crossover_backtest(spark: SparkSession, root: str, balance: float = 1000.0, threshold: float = 0.0,
                       scores: DataFrame | None = None) -> DataFrame:
    """The whole crossover backtest in one run: final bars, EMA signals, gated by
    walk-forward model scores, capped per bar by stake allocation, labelled with
    outcomes and summarised."""
    out = run_dir(spark, "crossover_backtest")
    signals = written_signals(crossover_signals(spark, root), out)
    scores = scores if scores is not None else walk_forward_scores(spark, root)
    gated = st.gate_entries(signals, scores, threshold)
    kept = st.allocate_stakes(gated.where(F.col("enter_long")), balance)
    entries = kept.select("pair", "open_time", F.lit(True).alias("enter_long"))
    return write_backtest(spark, st.signal_outcomes(entries, signals), out)

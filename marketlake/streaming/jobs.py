"""Structured Streaming jobs: live ingestion, closed candles, live signals and audits.

Every job reads its input with `readStream` and a declared schema, keeps progress and
state in its own checkpoint folder, and writes to a Parquet folder. `start_*`
functions return the running `StreamingQuery` for a long-lived deployment (default
trigger hourly, as the poller runs); the (spark, root) jobs run the same query with
an `availableNow` trigger over everything landed so far and return the sink read
back as a table. Restarting any of them from its checkpoint neither loses nor repeats
rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlake.functions.columns import plus_minutes
from marketlake.operators import candles as cdl
from marketlake.operators import ingest as ing
from marketlake.operators import klines as kl
from marketlake.operators import strategy as st
from marketlake.plans.ingestion import SNAPSHOT_SCHEMA
from marketlake.plans.market import BAR_SCHEMA, CANDLE_SCHEMA, merge_downloads, read_bars, write_bars
from marketlake.plans.strategy import signal_outcomes
from marketlake.session import run_dir
from marketlake.settings import DEFAULT_CHAINS, FAST_SPAN, MINIMAL_ROI, SLOW_SPAN, STOPLOSS
from marketlake.sources import store
from marketlake.sources.tables import read_table, stream_table

HOURLY = "1 hour"


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """Start a batch every `trigger`; None processes what has landed so far and ends."""
    return writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query that ends by itself, and raise what stopped it otherwise."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- TVL ingestion

def start_tvl_ingest_stream(payloads: DataFrame, out: str, checkpoint: str, chains: Sequence[str] = DEFAULT_CHAINS,
                            trigger: str | None = HOURLY) -> StreamingQuery:
    """Stream chainstats payloads into snapshots appended by source and day. The file
    sink's log and the checkpoint make each payload row contribute exactly once."""
    snaps = ing.to_snapshots(ing.poll_outcomes(payloads.where(F.col("source") == "chainstats"), chains))
    writer = (snaps.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
              .partitionBy("source", "day").outputMode("append"))
    return with_trigger(writer, trigger).start()


def tvl_ingest_stream(spark: SparkSession, root: str, chains: Sequence[str] = DEFAULT_CHAINS) -> DataFrame:
    """Run the ingestion stream over everything landed and read the sink back."""
    out = run_dir(spark, "tvl_ingest_stream")
    run_to_end(start_tvl_ingest_stream(stream_table(spark, root, "payloads"), f"{out}/snapshots",
                                 f"{out}/checkpoint", chains, trigger=None))
    return store.read_table(spark, f"{out}/snapshots", schema=SNAPSHOT_SCHEMA).select(*ing.SNAPSHOT_COLUMNS)


# ---------------------------------------------------------------- closed candles

def closed_candles(ticks: DataFrame, watermark: str = "10 minutes") -> DataFrame:
    """Hourly candles of a trade stream, each emitted once when the watermark passes its end.

    Deliveries of a trade are first settled within its hour, the one received first counting.
    Both steps close with the hour, so a trade counts for as long as its bar is open."""
    delivery = F.min_by(F.struct("ts", "price", "qty"), "recv_at").alias("t")
    trades = (ticks.withWatermark("ts", watermark).groupBy("pair", "trade_id", F.window("ts", HOURLY).alias("hour")).agg(delivery)
              .select("pair", "trade_id", "t.*", F.window_time("hour").alias("hour_time")))
    order = F.struct("ts", "trade_id")
    return (trades.groupBy("pair", F.window("hour_time", HOURLY).alias("w"))
            .agg(F.min_by("price", order).alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.max_by("price", order).alias("close"),
                 F.sum("qty").alias("volume"), F.count(F.lit(1)).alias("trades"))
            .select("pair", F.col("w.start").alias("date"), F.col("w.end").alias("available_at"),
                    "open", "high", "low", "close", "volume", "trades"))


def start_stream_candles(ticks: DataFrame, out: str, checkpoint: str, watermark: str = "10 minutes",
                         trigger: str | None = "1 minute") -> StreamingQuery:
    bars = closed_candles(ticks, watermark).withColumn("day", F.to_date("date"))
    writer = (bars.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
              .partitionBy("day").outputMode("append"))
    return with_trigger(writer, trigger).start()


def _candles_stage(spark: SparkSession, root: str, out: str) -> DataFrame:
    run_to_end(start_stream_candles(stream_table(spark, root, "ticks"), f"{out}/candles", f"{out}/checkpoint-candles",
                              trigger=None))
    return store.read_table(spark, f"{out}/candles", schema=CANDLE_SCHEMA)


def stream_candles(spark: SparkSession, root: str) -> DataFrame:
    """Closed hourly candles of the trade stream with a 10-minute watermark."""
    return _candles_stage(spark, root, run_dir(spark, "stream_candles")).select(*cdl.CANDLE_COLUMNS)


def live_default_signals(spark: SparkSession, root: str) -> DataFrame:
    """Live run of the default strategy: closed candles to a table, then that table read
    as a stream through the strategy hooks into a signals folder."""
    out = run_dir(spark, "live_default_signals")
    _candles_stage(spark, root, out)
    candles = spark.readStream.schema(CANDLE_SCHEMA).parquet(f"{out}/candles").drop("day")
    signals = st.run_strategy(candles, st.Strategy())
    writer = (signals.writeStream.format("parquet").option("path", f"{out}/signals")
              .option("checkpointLocation", f"{out}/checkpoint-signals").outputMode("append"))
    run_to_end(with_trigger(writer, None).start())
    return spark.read.parquet(f"{out}/signals")


# ---------------------------------------------------------------- stateful EMA signals

SIGNAL_STATE = "last_time timestamp, ema_fast double, ema_slow double"


def ema_state_function(time_col: str, fast: float = FAST_SPAN, slow: float = SLOW_SPAN, carry: Sequence[str] = ()):
    """Per-key state update for `applyInPandasWithState`: sort the key's new rows, skip
    rows at or before the last processed time, step both EMAs and emit crossovers, with
    the columns `carry` of each bar."""
    af, aslow = 2.0 / (fast + 1.0), 2.0 / (slow + 1.0)

    def update(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(chunks), ignore_index=True).sort_values(time_col, kind="mergesort")
        if state.exists:
            last, ef, es = state.get
        else:
            last, ef, es = None, None, None
        if last is not None:
            pdf = pdf[pdf[time_col] > pd.Timestamp(last)]
        out = []
        for row in pdf.itertuples(index=False):
            close = float(row.close)
            if ef is None:
                nf, ns, enter, exit_ = close, close, False, False
            else:
                nf, ns = ef + af * (close - ef), es + aslow * (close - es)
                enter = bool(nf > ns and ef <= es)
                exit_ = bool(nf < ns and ef >= es)
            ef, es, last = nf, ns, getattr(row, time_col)
            out.append((key[0], last, close, nf, ns, enter, exit_, *[getattr(row, c) for c in carry]))
        if last is not None:
            state.update((pd.Timestamp(last).to_pydatetime(), ef, es))
        yield pd.DataFrame(out, columns=["pair", time_col, "close", "ema_fast", "ema_slow", "enter_long", "exit_long", *carry])

    return update


def signal_stream(bars: DataFrame, time_col: str, fast: float = FAST_SPAN, slow: float = SLOW_SPAN,
                  carry: Sequence[str] = ()) -> DataFrame:
    schema = ", ".join([f"pair string, {time_col} timestamp, close double, ema_fast double, ema_slow double, "
                        "enter_long boolean, exit_long boolean", *[f"{c} double" for c in carry]])
    return (bars.select("pair", time_col, "close", *carry).groupBy("pair")
            .applyInPandasWithState(ema_state_function(time_col, fast, slow, carry), schema, SIGNAL_STATE, "append",
                                    GroupStateTimeout.NoTimeout))


def start_signal_stream(bars: DataFrame, time_col: str, out: str, checkpoint: str,
                        trigger: str | None = "1 minute", carry: Sequence[str] = ()) -> StreamingQuery:
    writer = (signal_stream(bars, time_col, carry=carry).writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return with_trigger(writer, trigger).start()


def live_signal_stream(spark: SparkSession, root: str) -> DataFrame:
    """Live crossover run: closed candles to a table, then per-pair EMA state over that
    table read as a stream, appending signals."""
    out = run_dir(spark, "live_signal_stream")
    _candles_stage(spark, root, out)
    candles = spark.readStream.schema(CANDLE_SCHEMA).parquet(f"{out}/candles")
    run_to_end(start_signal_stream(candles, "date", f"{out}/signals", f"{out}/checkpoint-signals", trigger=None))
    return spark.read.parquet(f"{out}/signals")


# ---------------------------------------------------------------- live outcomes

SIGNAL_SCHEMA = ("pair string, date timestamp, close double, ema_fast double, ema_slow double, enter_long boolean, "
                 "exit_long boolean, open double, high double, low double")
OUTCOME_COLUMNS = ("pair", "signal_date", "entry_date", "entry_price", "exit_date", "exit_price", "exit_reason", "return_ratio")


class OpenEntry(NamedTuple):
    """An entry whose outcome isn't decided. Until the pair's next bar opens, only its signal is known."""
    signal_date: float
    entry_date: float | None = None
    price: float | None = None
    stop: float | None = None
    target: float | None = None
    last_date: float | None = None
    last_close: float | None = None

    def decided(self, bar, now: float, horizon: float) -> tuple | None:
        """When, at what price and why the entry ends by this bar, if it does."""
        if now < self.entry_date + horizon:
            if bar.open <= self.stop:
                return now, bar.open, "stop_loss"
            if bar.open >= self.target:
                return now, bar.open, "roi"
            if bar.low <= self.stop:
                return now, self.stop, "stop_loss"
            if bar.high >= self.target:
                return now, self.target, "roi"
            if bar.exit_long:
                return now, bar.close, "exit_signal"
            if now >= self.entry_date + horizon - 3600:
                return now, bar.close, "horizon"
            return None
        return self.last_date, self.last_close, "horizon"


def outcome_state_function(horizon_hours: int):
    """Per-pair state update for `applyInPandasWithState`: the undecided entries meet each new
    bar in order, and an entry leaves the state with the bar that decides it."""
    horizon = horizon_hours * 3600.0

    def update(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        bars = pd.concat(list(chunks), ignore_index=True).sort_values("date")
        waiting = [OpenEntry(*e) for e in json.loads(state.get[0])] if state.exists else []
        out = []
        for bar in bars.itertuples(index=False):
            now, undecided = bar.date.timestamp(), []
            for entry in waiting:
                if entry.entry_date is None:
                    entry = entry._replace(entry_date=now, price=bar.open, stop=bar.stop, target=bar.target)
                end = entry.decided(bar, now, horizon)
                if end is None:
                    undecided.append(entry._replace(last_date=now, last_close=bar.close))
                else:
                    times = [pd.Timestamp(t, unit="s") for t in (entry.signal_date, entry.entry_date, end[0])]
                    out.append((key[0], times[0], times[1], entry.price, times[2], end[1], end[2], end[1] / entry.price - 1.0))
            waiting = undecided + ([OpenEntry(now)] if bar.enter_long else [])
        state.update((json.dumps(waiting),))
        yield pd.DataFrame(out, columns=OUTCOME_COLUMNS)

    return update


def outcome_stream(signals: DataFrame, roi: float = MINIMAL_ROI[0], stoploss: float = STOPLOSS,
                   horizon_hours: int = 24) -> DataFrame:
    """The outcome of every entry signal, once the bars so far decide it, by the rules of
    `operators.strategy.signal_outcomes`. An entry is at a bar's open, so each bar brings the
    stop and target that an entry there would have."""
    level = lambda ratio: F.round(F.col("open") * (1.0 + ratio), 8)
    bars = signals.select("pair", "date", "open", "high", "low", "close", "enter_long", "exit_long",
                          level(stoploss).alias("stop"), level(roi).alias("target"))
    return bars.groupBy("pair").applyInPandasWithState(
        outcome_state_function(horizon_hours),
        "pair string, signal_date timestamp, entry_date timestamp, entry_price double, exit_date timestamp, "
        "exit_price double, exit_reason string, return_ratio double",
        "waiting string", "append", GroupStateTimeout.NoTimeout)


def start_live_signals(spark: SparkSession, ticks: DataFrame, out: str, trigger: str) -> list[StreamingQuery]:
    """Two queries that run at the same time: trades become closed candles in `out/candles`, and
    candles crossover signals in `out/signals`."""
    for table in ("candles", "signals"):
        store.make_folder(spark, f"{out}/{table}")
    candles = start_stream_candles(ticks, f"{out}/candles", f"{out}/checkpoint-candles", trigger=trigger)
    closed = spark.readStream.schema(CANDLE_SCHEMA).parquet(f"{out}/candles")
    return [candles, start_signal_stream(closed, "date", f"{out}/signals", f"{out}/checkpoint-signals", trigger,
                                         carry=("open", "high", "low"))]


def start_live_run(spark: SparkSession, ticks: DataFrame, out: str, trigger: str = "1 minute") -> list[StreamingQuery]:
    """The live run with the crossover strategy: three queries that run at the same time, each
    reading the table that the one before it appends to. Trades become closed candles in
    `out/candles`, candles signals in `out/signals`, and signals outcomes in `out/outcomes`.
    Called again with the same `out`, every query goes on where it stopped."""
    running = start_live_signals(spark, ticks, out, trigger)
    outcomes = (outcome_stream(spark.readStream.schema(SIGNAL_SCHEMA).parquet(f"{out}/signals"))
                .writeStream.format("parquet").option("path", f"{out}/outcomes")
                .option("checkpointLocation", f"{out}/checkpoint-outcomes").outputMode("append"))
    return [*running, with_trigger(outcomes, trigger).start()]


def run_live(spark: SparkSession, ticks: DataFrame, out: str) -> DataFrame:
    """Run the live queries together until all trades landed so far have passed through them."""
    queries = start_live_run(spark, ticks, out, trigger="1 second")
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    return spark.read.parquet(f"{out}/outcomes")


def live_signal_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of the crossover strategy's live entries, from trades to outcome in one live run."""
    return run_live(spark, stream_table(spark, root, "ticks"), run_dir(spark, "live_signal_outcomes"))


def live_backtest_diff(spark: SparkSession, root: str) -> DataFrame:
    """Whether the live run, on candles made from trades, entered and left as the backtest on exchange bars."""
    return st.compare_outcomes(live_signal_outcomes(spark, root), signal_outcomes(spark, root))


def stream_signals(spark: SparkSession, root: str) -> DataFrame:
    """Crossover signals computed incrementally over the final bar table read as a stream."""
    out = run_dir(spark, "stream_signals")
    write_bars(kl.merge_klines(read_table(spark, root, "klines")), f"{out}/bars")
    bars = spark.readStream.schema(BAR_SCHEMA).parquet(f"{out}/bars")
    run_to_end(start_signal_stream(bars, "open_time", f"{out}/signals", f"{out}/checkpoint", trigger=None))
    return spark.read.parquet(f"{out}/signals")


# ---------------------------------------------------------------- sentiment windows

def closed_sentiment(messages: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Hourly weighted sentiment, each window emitted once when it closes. Copies of a post are
    settled within its hour first, so a late post counts for as long as its window is open."""
    m = (messages.where(F.col("pair").isNotNull() & F.col("score").isNotNull())
         .withWatermark("ts", delay).groupBy("pair", "msg_id", F.window("ts", HOURLY).alias("hour"))
         .agg(F.min(F.struct("score", "weight")).alias("m")).select("pair", "m.*", F.window_time("hour").alias("hour_time")))
    return (m.groupBy("pair", F.window("hour_time", HOURLY).alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("weight").alias("weight_sum"),
                 F.sum(F.col("score") * F.col("weight")).alias("_sw"))
            .select("pair", F.col("w.start").alias("date"), F.col("w.end").alias("available_at"), "messages",
                    "weight_sum", F.try_divide(F.col("_sw"), F.nullif(F.col("weight_sum"), F.lit(0.0)))
                    .alias("sentiment_score")))


def start_sentiment(messages: DataFrame, out: str, checkpoint: str, trigger: str | None = "1 minute") -> StreamingQuery:
    """Append each hour's weighted sentiment to `out` when its window closes."""
    writer = (closed_sentiment(messages).writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return with_trigger(writer, trigger).start()


def stream_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Hourly weighted sentiment of the post stream, each window emitted once when closed."""
    out = run_dir(spark, "stream_sentiment")
    run_to_end(start_sentiment(stream_table(spark, root, "messages"), f"{out}/sentiment", f"{out}/checkpoint", trigger=None))
    return spark.read.parquet(f"{out}/sentiment")


# ---------------------------------------------------------------- latest TVL

LATEST_SCHEMA = "source string, chain string, fetched_at timestamp, tvl_usd double, polls long, batch long"


def start_tvl_latest(payloads: DataFrame, out: str, checkpoint: str, trigger: str | None = HOURLY) -> StreamingQuery:
    """Keep (source, chain) -> latest valid TVL and poll count in state, and write the current table
    after every batch, as a new partition that `read_tvl_latest` then reads. Readers never meet a table
    half written; older partitions can go at any time. Copies of a payload are dropped however late they come:
    the ids kept for that are one per poll."""
    unique = payloads.dropDuplicates(["payload_id"])
    panel = ing.chain_panel_rows(unique)
    latest = (panel.groupBy("source", "chain")
              .agg(F.max_by(F.struct("fetched_at", "tvl_usd"), F.struct("fetched_at", "payload_id")).alias("r"),
                   F.count(F.lit(1)).alias("polls"))
              .select("source", "chain", "r.fetched_at", "r.tvl_usd", "polls"))

    def rewrite(batch: DataFrame, batch_id: int) -> None:
        store.replace_partitions(batch.withColumn("batch", F.lit(batch_id).cast("long")), out, ["batch"])

    writer = (latest.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(rewrite))
    return with_trigger(writer, trigger).start()


def read_tvl_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest table that `start_tvl_latest` has written to `path`."""
    tables = spark.read.schema(LATEST_SCHEMA).parquet(path)
    newest = tables.agg(F.max("batch")).first()[0]
    return tables.where(F.col("batch") == F.lit(newest)).drop("batch")


def stream_tvl_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid TVL per source and chain, kept by a stateful stream over the payloads."""
    out = run_dir(spark, "stream_tvl_latest")
    run_to_end(start_tvl_latest(stream_table(spark, root, "payloads"), f"{out}/latest", f"{out}/checkpoint",
                          trigger=None))
    return read_tvl_latest(spark, f"{out}/latest")


# ---------------------------------------------------------------- kline merge

def start_kline_merge(spark: SparkSession, klines: DataFrame, out: str, checkpoint: str,
                      trigger: str | None = HOURLY) -> StreamingQuery:
    """Upsert each micro-batch of kline downloads into the bar table and keep its invalid rows
    in the quarantine. Both are written under the batch's id, so a batch that a restart
    repeats, wherever it broke off, replaces its own rows and changes nothing else. The
    folders under `_staging` serve only the latest batch; older ones can go at any time."""
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        invalid = kl.quarantine(batch).withColumn("batch", F.lit(batch_id))
        store.replace_partitions(invalid, f"{out}/quarantine", ["batch"])
        merge_downloads(spark, batch, out, f"{out}/_staging/{batch_id}")

    writer = klines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge_batch)
    return with_trigger(writer, trigger).start()


def kline_stream_merge(spark: SparkSession, root: str) -> DataFrame:
    """Final bars kept current from the kline download stream, batch by batch."""
    out = run_dir(spark, "kline_stream_merge")
    run_to_end(start_kline_merge(spark, stream_table(spark, root, "klines"), out, f"{out}/checkpoint", trigger=None))
    return read_bars(spark, f"{out}/bars")


# ---------------------------------------------------------------- unfilled orders

def unfilled_stream(orders: DataFrame, fills: DataFrame, timeout_minutes: int = 10,
                    watermark: str = "5 minutes") -> DataFrame:
    """Orders no fill reached within the timeout, from an order stream and a fill stream
    joined on order_id within [placed_at, placed_at + timeout]; an order is emitted once
    the combined watermark passes its timeout."""
    o = orders.withWatermark("placed_at", watermark).dropDuplicates(["order_id", "placed_at"])
    timeout_at = plus_minutes("placed_at", timeout_minutes)
    f = (fills.withWatermark("filled_at", watermark).dropDuplicates(["fill_id", "filled_at"])
         .select(F.col("order_id").alias("f_order_id"), "filled_at"))
    cond = ((F.col("order_id") == F.col("f_order_id")) & (F.col("filled_at") >= F.col("placed_at"))
            & (F.col("filled_at") <= timeout_at))
    # The bounds must name `placed_at` itself: from them Spark derives how long an order waits for fills.
    j = o.join(f, cond, "leftOuter")
    return j.where(F.col("f_order_id").isNull()).select("order_id", "pair", "side", "placed_at", timeout_at.alias("timeout_at"))


def start_unfilled_orders(orders: DataFrame, fills: DataFrame, out: str, checkpoint: str, timeout_minutes: int = 10,
                          trigger: str | None = "1 minute") -> StreamingQuery:
    """Append orders to `out` as soon as their timeout has passed without a fill."""
    writer = (unfilled_stream(orders, fills, timeout_minutes).writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return with_trigger(writer, trigger).start()


def stream_unfilled_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders that no fill reached within the timeout, flagged by a join of the order and fill streams."""
    out = run_dir(spark, "stream_unfilled_orders")
    run_to_end(start_unfilled_orders(stream_table(spark, root, "bot_orders"), stream_table(spark, root, "order_fills"),
                               f"{out}/unfilled", f"{out}/checkpoint", trigger=None))
    return spark.read.schema("order_id long, pair string, side string, placed_at timestamp, timeout_at timestamp") \
        .parquet(f"{out}/unfilled")


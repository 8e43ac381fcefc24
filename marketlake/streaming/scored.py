"""The live run with a model score at the gate: only entries with a good score pass.

Three groups of streaming queries run at the same time:

- trades become candles and crossover signals (`jobs.start_live_signals`);
- each feed behind the model's features is appended to a table of its own, by month;
- a gate reads new signals, looks up the features that were known when their candles closed,
  scores them with the model in force and appends scores and gated signals.

The feeds' history is kept in tables and not as state, so a candle of any age finds its features,
and a batch reads no more than the months it needs. Models are retrained as time goes on and
kept in the run's folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.columns import hour_interval, utc_month
from marketlake.operators import features as ft
from marketlake.operators import ingest as ing
from marketlake.operators import klines as kl
from marketlake.operators import model as md
from marketlake.plans.features import LOOKBACK_HOURS
from marketlake.session import run_dir
from marketlake.settings import FEATURES, WALK_FORWARD_DAYS
from marketlake.sources import store
from marketlake.sources.tables import read_table, stream_table
from marketlake.streaming.jobs import SIGNAL_SCHEMA, run_to_end, start_live_signals, with_trigger

#: The tables that feed the model, with the time of their rows.
FEEDS = {"klines": "open_time", "payloads": "fetched_at", "funding": "ts", "open_interest": "ts", "messages": "ts"}
SCORE_SCHEMA = "pair string, date timestamp, trained_until timestamp, score double, batch long"
GATED_SCHEMA = ("pair string, date timestamp, crossed boolean, trained_until timestamp, score double, enter_long boolean, "
                "exit_long boolean, batch long")


def _kept(feed: str, rows: DataFrame) -> DataFrame:
    """What the features need of a feed: polls as one row per chain, posts without their text."""
    rows = ing.chain_panel_rows(rows) if feed == "payloads" else rows.drop("text")
    return rows.withColumn("month", utc_month(FEEDS[feed]))


def _start_feed(feed: str, rows: DataFrame, out: str, trigger: str | None) -> StreamingQuery:
    writer = (_kept(feed, rows).writeStream.format("parquet").option("path", f"{out}/{feed}")
              .option("checkpointLocation", f"{out}/checkpoint-{feed}").partitionBy("month").outputMode("append"))
    return with_trigger(writer, trigger).start()


class Gate:
    """Scores signals with the model that was in force when their candle closed. Models are retrained every
    `days`, counted from the first midnight of the landed bars, on the `days` before."""

    def __init__(self, out: str, feeds: Mapping[str, DataFrame], pair_chain: DataFrame, threshold: float = 0.0,
                 days: int = WALK_FORWARD_DAYS):
        self.spark, self.out, self.pair_chain, self.threshold = pair_chain.sparkSession, out, pair_chain, threshold
        self.days, self.window, self.first = days, days * md.DAY_S, None
        self.schemas = {feed: _kept(feed, rows).schema for feed, rows in feeds.items()}
        self.models: dict[int, PipelineModel | None] = {}

    def landed(self, feed: str, since: int) -> DataFrame:
        """A feed's rows from `since` (epoch seconds) on."""
        start = F.timestamp_seconds(F.lit(since))
        rows = store.read_table(self.spark, f"{self.out}/{feed}", schema=self.schemas[feed])
        return rows.where((F.col("month") >= utc_month(start)) & (F.col(FEEDS[feed]) >= start))

    def with_features(self, rows: DataFrame, since: int, work: str) -> DataFrame:
        """Rows that became known after `since`, with those features, written to `work` and read back."""
        reach = since - LOOKBACK_HOURS * 3600
        found = ft.with_features(rows, ft.sentiment_score(self.landed("messages", reach)), ft.tvl_norm(self.landed("payloads", reach)),
                                 ft.funding_rate_z(self.landed("funding", reach)), ft.oi_change(self.landed("open_interest", reach)),
                                 self.pair_chain)
        found.write.mode("overwrite").parquet(work)
        return self.spark.read.schema(found.schema).parquet(work)

    # A retraining has a new folder for every attempt, so one that broke off is never taken for a model.
    def retrained(self, starts: list[int], work: str) -> dict[int, PipelineModel | None]:
        """The models of these retraining times; None where there was nothing to learn from. Each is fitted
        once, with the bars landed by then, and its folder is noted in `models` when it is complete."""
        log = f"{self.out}/models"
        if not self.models and store.exists(self.spark, f"{log}/_SUCCESS"):
            self.models = {r["start"]: r["path"] and PipelineModel.load(r["path"]) for r in self.spark.read.parquet(log).collect()}
        missing = [s for s in starts if s not in self.models]
        if missing:
            since = missing[0] - self.window
            bars = kl.merge_klines(self.landed("klines", since).where(F.unix_seconds("open_time") < missing[-1]))
            known = self.with_features(bars.select("pair", "open_time", "available_at", "close"), since, f"{work}/training")
        for start in missing:
            rows = md.training_rows(known, start, self.days).dropna(subset=list(FEATURES))
            path = None
            if not rows.isEmpty():
                path = f"{work}/model-{start}"
                md.fit_fold(rows).save(path)
            self.spark.createDataFrame([(start, path)], "start long, path string").write.mode("append").parquet(log)
            self.models[start] = path and PipelineModel.load(path)
        return {s: self.models[s] for s in starts}

    def in_force(self, closed: int) -> int:
        """The latest retraining time at or before a candle's close, in epoch seconds."""
        return closed - (closed - self.first) % self.window

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Score one batch of signals. A batch that is repeated replaces its own rows."""
        closes = F.unix_seconds(F.col("date") + hour_interval())
        oldest, newest = batch.agg(F.min(closes), F.max(closes)).first()
        if oldest is None:
            return
        if self.first is None:
            bars = self.landed("klines", 0)
            self.first = None if bars.isEmpty() else md.first_midnight(bars)
        work = f"{self.out}/_work/{batch_id}"
        scored = self.spark.createDataFrame([], SCORE_SCHEMA)
        if self.first is not None:
            starts = [s for s in range(self.in_force(oldest), newest + 1, self.window) if s >= self.first + self.window]
            models = self.retrained(starts, f"{self.out}/retraining/{uuid.uuid4().hex}")
            rows = batch.select("pair", "date", (F.col("date") + hour_interval()).alias("available_at"))
            rows = self.with_features(rows, oldest, f"{work}/features").dropna(subset=list(FEATURES))
            parts = [model.transform(rows.where(closes.between(start, start + self.window - 1))).select(
                "pair", "date", F.timestamp_seconds(F.lit(start)).alias("trained_until"), "score", F.lit(batch_id).cast("long").alias("batch"))
                for start, model in models.items() if model]
            scored = reduce(DataFrame.unionAll, parts, scored)
        store.replace_partitions(scored, f"{self.out}/scores", ["batch"])
        scores = read_scores(self.spark, self.out).where(F.col("batch") == batch_id).drop("batch")
        crossed = batch.select("pair", "date", F.col("enter_long").alias("crossed"), "exit_long")
        passes = F.col("crossed") & F.coalesce(F.col("score") > self.threshold, F.lit(False))
        gated = crossed.join(scores, ["pair", "date"], "left").select(
            "pair", "date", "crossed", "trained_until", "score", passes.alias("enter_long"), "exit_long", F.lit(batch_id).cast("long").alias("batch"))
        store.replace_partitions(gated, f"{self.out}/gated", ["batch"])


def read_scores(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(SCORE_SCHEMA).parquet(f"{out}/scores")


def start_scored_run(spark: SparkSession, tables: Mapping[str, DataFrame], pair_chain: DataFrame, out: str,
                     trigger: str = "1 minute", threshold: float = 0.0) -> list[StreamingQuery]:
    """Start the live run over the streams `ticks` and those of `FEEDS`. Gated signals arrive in `out/gated`, scores
    in `out/scores`; the gate is the last of the returned queries.

    The feeds first catch up with what has landed, so that signals from before the start find their
    features. Called again with the same `out`, every query goes on where it stopped."""
    feeds = {feed: tables[feed] for feed in FEEDS}
    for table in (*FEEDS, "scores", "gated"):
        store.make_folder(spark, f"{out}/{table}")
    for behind in [_start_feed(feed, rows, out, None) for feed, rows in feeds.items()]:
        run_to_end(behind)
    running = start_live_signals(spark, tables["ticks"], out, trigger)
    running += [_start_feed(feed, rows, out, trigger) for feed, rows in feeds.items()]
    signals = spark.readStream.schema(SIGNAL_SCHEMA).parquet(f"{out}/signals")
    gate = signals.writeStream.option("checkpointLocation", f"{out}/checkpoint-gate").foreachBatch(Gate(out, feeds, pair_chain, threshold))
    return [*running, with_trigger(gate, trigger).start()]


def run_scored(spark: SparkSession, tables: Mapping[str, DataFrame], pair_chain: DataFrame, out: str) -> DataFrame:
    """Run the live queries together until all trades landed so far have passed the gate."""
    queries = start_scored_run(spark, tables, pair_chain, out, trigger="1 second")
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    return spark.read.schema(GATED_SCHEMA).parquet(f"{out}/gated").drop("batch")


def live_scored_signals(spark: SparkSession, root: str) -> DataFrame:
    """Every live crossover signal with its model score; entries pass only with a score above 0."""
    tables = {t: stream_table(spark, root, t) for t in ("ticks", *FEEDS)}
    return run_scored(spark, tables, read_table(spark, root, "pair_chain"), run_dir(spark, "live_scored_signals"))

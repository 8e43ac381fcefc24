"""Streams over several landed files equal their batch jobs, and restarts repeat nothing."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F
from marketlake.operators import indicators as ind
from marketlake.operators import ingest as ing
from marketlake.operators import klines as kl
from marketlake.plans.market import BAR_SCHEMA, read_bars, write_bars
from marketlake.sources.tables import read_table, stream_folder
from marketlake.streaming import jobs as sj
from tests.helpers import assert_same_rows


def land_in_parts(df, folder, column, cuts):
    """Land a table as several files split on `column`, one per future micro-batch."""
    bounds = [None, *cuts, None]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = df
        if lo is not None:
            part = part.where(F.col(column) >= F.lit(lo).cast("timestamp"))
        if hi is not None:
            part = part.where(F.col(column) < F.lit(hi).cast("timestamp"))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_part{i}")
        for name in os.listdir(f"{folder}/_part{i}"):
            if name.endswith(".parquet"):
                os.replace(f"{folder}/_part{i}/{name}", f"{folder}/part-{i:03d}.parquet")


def test_tvl_ingest_stream_restarts_without_duplicates(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    payloads = read_table(spark, sf001, "payloads")
    land_in_parts(payloads, f"{work}/landing", "fetched_at", ["2025-04-01", "2025-05-01"])
    for _ in range(3):
        sj.run_to_end(sj.start_tvl_ingest_stream(stream_folder(spark, f"{work}/landing", "payloads", max_files=1),
                                           f"{work}/out", f"{work}/ckpt", trigger=None))
    got = sorted(spark.read.parquet(f"{work}/out").select(*ing.SNAPSHOT_COLUMNS).collect())
    want = sorted(ing.to_snapshots(ing.poll_outcomes(payloads.where(F.col("source") == "chainstats"))).collect())
    assert got == want


def test_stream_signals_over_batches_equal_batch_signals(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    bars = kl.merge_klines(read_table(spark, sf001, "klines"))
    write_bars(bars, f"{work}/bars_all")
    stored = read_bars(spark, f"{work}/bars_all")
    land_in_parts(stored, f"{work}/landing", "open_time", ["2025-04-01", "2025-05-01"])
    for _ in range(2):
        stream = spark.readStream.schema(BAR_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{work}/landing")
        sj.run_to_end(sj.start_signal_stream(stream, "open_time", f"{work}/out", f"{work}/ckpt", trigger=None))
    got = spark.read.parquet(f"{work}/out")
    want = ind.crossover_signals(stored.select("pair", "open_time", "close"), 12, 26).select(
        "pair", "open_time", "close", "ema_fast", "ema_slow", "enter_long", "exit_long")
    assert got.count() == want.count()
    joined = got.alias("g").join(want.alias("w"), ["pair", "open_time"])
    assert joined.count() == want.count()
    bad = joined.where((F.abs(F.col("g.ema_fast") - F.col("w.ema_fast")) > 1e-9 * F.abs(F.col("w.ema_fast")))
                       | (F.col("g.enter_long") != F.col("w.enter_long")) | (F.col("g.exit_long") != F.col("w.exit_long")))
    assert bad.count() == 0


def test_kline_stream_merge_over_batches_equals_batch_merge(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    klines = read_table(spark, sf001, "klines")
    land_in_parts(klines, f"{work}/landing", "fetched_at", ["2025-04-01", "2025-05-01"])
    for attempt in range(3):
        sj.run_to_end(sj.start_kline_merge(spark, stream_folder(spark, f"{work}/landing", "klines", max_files=1),
                                     f"{work}/table", f"{work}/ckpt", trigger=None))
        got = read_bars(spark, f"{work}/table/bars")
        want = kl.merge_klines(klines).select(*kl.BAR_COLUMNS)
        assert_same_rows(got, want, ["pair", "open_time"])
        assert spark.read.parquet(f"{work}/table/quarantine").count() == kl.quarantine(klines).count()
        if attempt == 0:
            # As after a crash while the last batch was swapped in: not committed, one partition gone.
            os.remove(f"{work}/ckpt/commits/2")
            os.remove(f"{work}/ckpt/commits/.2.crc")
            shutil.rmtree(f"{work}/table/bars/pair=BTC%2FUSDT/month=2025-05-01")

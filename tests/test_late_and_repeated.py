"""Late rows in open windows, repeated runs, and inputs at the edge of what formulas allow."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from marketlake.operators import model as md
from marketlake.operators import quotes as qt
from marketlake.plans import ingestion, model
from marketlake.session import run_dir
from marketlake.sources.tables import stream_folder
from marketlake.streaming import jobs as sj

DAY = dt.datetime(2025, 3, 3)


def at(hour, minute=0):
    return DAY + dt.timedelta(hours=hour, minutes=minute)


def land(spark, folder, batches, schema):
    """One file for each future micro-batch, in order."""
    os.makedirs(folder)
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/_{k}")
        part = next(n for n in os.listdir(f"{folder}/_{k}") if n.endswith(".parquet"))
        os.replace(f"{folder}/_{k}/{part}", f"{folder}/part-{k:03d}.parquet")
        os.utime(f"{folder}/part-{k:03d}.parquet", (1_000_000 + k, 1_000_000 + k))


def test_late_trades_count_while_their_bar_is_open(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    trade = lambda i, when, price: (i, "A/B", when, price, 1.0, "buy", when)
    batches = [[trade(1, at(10, 1), 1.0), trade(2, at(10, 50), 2.0)], [trade(3, at(10, 5), 9.0), trade(2, at(10, 50), 2.0)],
               [trade(4, at(11, 30), 3.0)], [trade(7, at(11, 40), 3.0)], [trade(5, at(10, 59), 50.0), trade(6, at(13), 1.0)]]
    land(spark, f"{work}/in", batches, "trade_id long, pair string, ts timestamp, price double, qty double, side string, recv_at timestamp")
    for _ in range(2):
        sj.run_to_end(sj.start_stream_candles(stream_folder(spark, f"{work}/in", "ticks", max_files=1), f"{work}/out", f"{work}/ckpt", trigger=None))
    bars = {r["date"]: r for r in spark.read.parquet(f"{work}/out").collect()}
    assert (bars[at(10)]["trades"], bars[at(10)]["high"], bars[at(10)]["close"]) == (3, 9.0, 2.0)
    assert bars[at(11)]["trades"] == 2 and len(bars) == 2


def test_latest_tvl_counts_old_payloads(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    poll = lambda i, when, tvl: (i, "chainstats", when, 200, f'[{{"name": "Ethereum", "tvl": {tvl}}}]')
    batches = [[poll(1, at(100), 1)], [poll(2, at(200), 2)], [poll(3, at(1), 3), poll(1, at(100), 1)], [poll(4, at(150), 4)]]
    land(spark, f"{work}/in", batches, "payload_id long, source string, fetched_at timestamp, http_status int, body string")
    sj.run_to_end(sj.start_tvl_latest(stream_folder(spark, f"{work}/in", "payloads", max_files=1), f"{work}/out", f"{work}/ckpt", trigger=None))
    (row,) = sj.read_tvl_latest(spark, f"{work}/out").collect()
    assert (row["polls"], row["tvl_usd"]) == (4, 2.0)


def test_second_ingestion_adds_only_its_own_snapshots(spark):
    poll = lambda i: (i, "chainstats", at(i), 200, '[{"name": "Ethereum", "tvl": 5, "tvl": 5}]')
    schema = "payload_id long, source string, fetched_at timestamp, http_status int, body string"
    out = run_dir(spark, "test")
    ingestion.ingest_payloads(spark, spark.createDataFrame([poll(1), poll(1)], schema), out, ["Ethereum"])
    found = ingestion.ingest_payloads(spark, spark.createDataFrame([poll(2), poll(1)], schema), out, ["Ethereum"])
    assert found.count() == 4
    log = spark.read.parquet(f"{out}/outcomes").collect()
    assert sorted((r["payload_id"], r["status"]) for r in log) == [(1, "ok"), (2, "ok")]


def test_live_scores_are_of_new_rows_only(spark, sf001):
    found = model.live_scores(spark, sf001)
    assert found.count() > 0 and found.where(F.col("date") < F.col("trained_until")).count() == 0


def test_short_training_windows_and_constant_scores(spark):
    rows = [("A/B", at(24 * k), at(24 * k + 1), float(k + 1)) for k in range(40)]
    rows += [("A/B", at(24 * k + 1), at(24 * k + 2), 2.0) for k in range(40)]
    features = spark.createDataFrame(rows, "pair string, open_time timestamp, available_at timestamp, close double")
    splits = md.walk_forward_splits(features, train_days=5, step_days=10).where("role = 'train'")
    age = F.floor((F.unix_seconds("open_time") - int((DAY - dt.datetime(1970, 1, 1)).total_seconds())) / 86400) - 10 * F.col("fold")
    assert [tuple(r) for r in splits.agg(F.min(age), F.max(age)).collect()] == [(0, 4)]
    scores = spark.createDataFrame([(1, 0.5, 1.0), (1, 0.5, 2.0), (2, 1.0, 5.0), (2, 3.0, 7.0)], "fold int, x double, y double")
    found = {r["fold"]: r["rank_corr"] for r in md.spearman(scores, "fold", "x", "y", tempfile.mkdtemp(prefix="ranks-") + "/new").collect()}
    assert found[1] is None and abs(found[2] - 1) < 1e-12


def test_quotes_of_zero_have_no_spread(spark):
    quotes = spark.createDataFrame([("A/B", at(1), 0.0, 0.0), ("A/B", at(1), 99.0, 101.0)], "pair string, ts timestamp, bid double, ask double")
    (row,) = qt.hourly_spreads(quotes).collect()
    assert (row["quotes"], row["mean_spread_bps"]) == (2, 200.0)

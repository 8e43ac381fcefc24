"""Written tables: upserts touch only what changes, repeat safely, and reads prune and merge."""

import re
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from marketlake.operators import model as md
from marketlake.plans import features, ingestion
from marketlake.sources import store
from marketlake.sources.tables import read_table
from tests.helpers import assert_same_rows


def files(folder):
    return {str(f) for f in Path(folder).rglob("*.parquet")}


def test_feature_refresh_equals_full_matrix_and_second_refresh_changes_nothing(spark, sf001):
    out = tempfile.mkdtemp(prefix="refresh-")
    cutoff = "2025-04-15 00:00:00"
    features.write_features(features.build_feature_matrix(features.Inputs(spark, sf001, known_by=cutoff)),
                            f"{out}/f")
    everything = features.Inputs(spark, sf001)
    before = files(f"{out}/f")
    changed = features.refresh_features(spark, f"{out}/f", everything, cutoff, f"{out}/r1")
    touched = {(r["pair"], str(r["month"])) for r in changed.select("pair", "month").distinct().collect()}
    assert touched and "2025-03-01" not in {m for _, m in touched}
    after = files(f"{out}/f")
    assert {f for f in before if "month=2025-03-01" in f} == {f for f in after if "month=2025-03-01" in f} != set()
    assert_same_rows(features.read_features(spark, f"{out}/f"), features.build_feature_matrix(everything),
                     ["pair", "open_time"])
    assert features.refresh_features(spark, f"{out}/f", everything, cutoff, f"{out}/r2").count() == 0
    assert files(f"{out}/f") == after


@pytest.fixture
def small_tasks(spark):
    """Lets tasks be small, so that many little folders are written side by side."""
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(key, "1b")
    yield
    spark.conf.unset(key)


def test_one_upsert_reaches_many_partitions(spark, small_tasks):
    out = tempfile.mkdtemp(prefix="many-")
    pair = F.when(F.col("id") < 500, F.concat(F.lit("P'"), F.col("id"), F.lit("/USD")))
    rows = spark.range(501).select("id", pair.alias("pair"), F.lit("2025-04-01").cast("date").alias("month"))
    stored = rows.where("id > 490").withColumn("id", F.col("id") + 1000)
    untouched = stored.limit(1).withColumn("month", F.lit("2025-03-01").cast("date"))
    store.write_table(stored.unionAll(untouched), f"{out}/t", ["pair", "month"])
    march = {f for f in files(f"{out}/t") if "month=2025-03-01" in f}
    assert store.upsert(spark, f"{out}/t", rows, ["id", "month"], ["pair", "month"], f"{out}/s", rows.schema) == 501
    got = store.read_table(spark, f"{out}/t", schema=rows.schema).collect()
    assert sorted(map(str, got)) == sorted(map(str, rows.unionAll(stored).unionAll(untouched).collect()))
    assert march and march <= files(f"{out}/t")


def test_many_partition_names_prune_folders(spark):
    out = tempfile.mkdtemp(prefix="prune-")
    rows = spark.createDataFrame([(1, "A/USD"), (2, "B/USD"), (3, None)], "id long, pair string")
    store.write_table(rows, f"{out}/t", ["pair"])
    touched = spark.range(3000).select(F.concat("id", F.lit("/USD")).alias("pair")).unionAll(rows.where("id > 1").select("pair"))
    names = [r[0] for r in touched.select(store.partition_name(["pair"])).collect()]
    found = store.read_table(spark, f"{out}/t", schema=rows.schema).where(store.in_partitions(["pair"], names))
    assert {r["id"] for r in found.collect()} == {2, 3}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*pair", plan)


def test_features_use_nothing_known_later(spark, sf001):
    cutoff = "2025-04-20 00:00:00"
    full = features.build_feature_matrix(features.Inputs(spark, sf001))
    early = features.build_feature_matrix(features.Inputs(spark, sf001, known_by=cutoff))
    known = F.col("available_at") <= F.lit(cutoff).cast("timestamp")
    assert_same_rows(early.where(known), full.where(known).join(early.where(known).select("pair", "open_time"),
                                                                 ["pair", "open_time"], "left_semi"),
                     ["pair", "open_time"])


def test_snapshot_reload_merges_schemas_and_prunes(spark, sf001):
    df = ingestion.snapshot_reload(spark, sf001, source="ledgerlens", days=("2025-05-01", "2025-05-10"))
    rows = df.collect()
    assert rows and {r["source"] for r in rows} == {"ledgerlens"}
    assert all(r["day"].isoformat() >= "2025-05-01" and r["day"].isoformat() <= "2025-05-10" for r in rows)
    assert all(r["poll_lag_ms"] is not None for r in rows)
    early = ingestion.snapshot_reload(spark, sf001, days=("2025-03-01", "2025-03-31")).collect()
    assert early and all(r["poll_lag_ms"] is None for r in early)
    ts = [r["timestamp"] for r in early]
    assert ts == sorted(ts)
    plan = df._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: \[(.*?)\], ", plan).group(1)
    assert "= ledgerlens" in filters and "day" in filters


def test_walk_forward_folds_do_not_leak(spark, sf001):
    fm = features.build_feature_matrix(features.Inputs(spark, sf001))
    splits = md.walk_forward_splits(fm)
    t0 = md.first_midnight(fm)
    rows = splits.withColumn("t", F.unix_seconds("open_time")).collect()
    test_start = {k: t0 + (10 + k * 10) * 86400 for k in {r["fold"] for r in rows}}
    for r in rows:
        start = test_start[r["fold"]]
        if r["role"] == "test":
            assert start <= r["t"] < start + 10 * 86400
        else:
            assert start - 10 * 86400 <= r["t"] and r["t"] + 2 * 3600 <= start and r["label"] is not None


def test_gradient_boosting_recovers_a_planted_signal(spark):
    import random
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        x = [rnd.uniform(-1, 1) for _ in range(4)]
        rows.append((x[0], x[1], x[2], x[3], 2.0 * x[1] + (0.5 if x[2] > 0 else -0.5)))
    df = spark.createDataFrame(rows, "sentiment_score double, tvl_norm double, funding_rate_z double, "
                                     "oi_change double, label double")
    train, test = df.limit(500), df.subtract(df.limit(500))
    model = md.fit_fold(train)
    scored = model.transform(test).select("score", "label").collect()
    corr = spark.createDataFrame(scored).stat.corr("score", "label")
    assert corr > 0.9
    again = md.fit_fold(train).transform(test).select("score").collect()
    assert [r["score"] for r in again] == [r["score"] for r in scored]


@pytest.mark.parametrize("query", ["walk_forward_scores", "walk_forward_metrics"])
def test_walk_forward_jobs_score_finite_values(spark, sf001, query):
    from marketlake.plans import model
    df = getattr(model, query)(spark, sf001)
    rows = df.collect()
    assert rows
    if query == "walk_forward_scores":
        import math
        assert all(math.isfinite(r["score"]) for r in rows)

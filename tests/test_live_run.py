"""The live run and the strategy sweep decide entries as the batch labels do."""

import tempfile

from pyspark.sql import functions as F
from marketlake.plans import features, strategy
from marketlake.sources.tables import read_table
from tests.helpers import assert_same_rows


def test_sweep_agrees_with_the_report_of_one_setting(spark, sf001):
    found = strategy.strategy_sweep(spark, sf001, fast=(6, 12), slow=(26,), stoploss=(-0.02,), roi=(0.05, 0.10)).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3, 4]
    (row,) = [r for r in found if (r["fast"], r["roi"]) == (12, 0.10)]
    total = strategy.outcome_summary(spark, sf001).where("level = 2").first()
    assert (row["trades"], row["wins"]) == (total["trades"], total["wins"])
    assert abs(row["mean_return"] - total["mean_return"]) < 1e-12
    assert abs(row["profit_factor"] - total["profit_factor"]) < 1e-9


def test_refresh_report_equals_comparing_whole_tables(spark, sf001):
    cutoff = "2025-04-15 00:00:00"
    old = features.build_feature_matrix(features.Inputs(spark, sf001, known_by=cutoff))
    new = features.build_feature_matrix(features.Inputs(spark, sf001))
    want = (features.changed_rows(new, old).groupBy("pair", "month")
            .agg(F.count_if("inserted").alias("inserted"), F.count_if(~F.col("inserted")).alias("updated")))
    got = features.feature_refresh_partitions(spark, sf001, cutoff)
    assert_same_rows(got.where("rewritten").select("pair", "month", "inserted", "updated"), want, ["pair", "month"])
    assert got.agg(F.sum(F.expr("inserted + updated + unchanged"))).first()[0] == new.count()

"""Repeatable fits, settings chosen by earlier folds, ranks across tasks, and the live score gate."""

import random
import tempfile
import threading

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from marketlake.operators import model as md
from marketlake.plans.features import Inputs, build_feature_matrix
from marketlake.settings import FEATURES
from marketlake.sources.tables import read_table
from tests.helpers import T0, at

START = int(T0.timestamp())


@pytest.fixture(scope="module")
def made_up(spark):
    """Random features of 12 pairs over 40 days, with a price that follows the first of them."""
    pick, rows = random.Random(4), []
    for pair in range(12):
        close = 100.0
        for hour in range(0, 40 * 24):
            values = [pick.gauss(0, 1) for _ in FEATURES]
            rows.append((f"P{pair}", at(hour), at(hour + 1), close, *values))
            close *= 1 + 0.01 * values[0] + pick.gauss(0, 0.002)
    return spark.createDataFrame(rows, "pair string, open_time timestamp, available_at timestamp, close double, "
                                 + ", ".join(f"{f} double" for f in FEATURES)).cache()


@pytest.fixture(scope="module")
def folds(made_up):
    splits = md.walk_forward_splits(made_up).cache()
    return splits, md.fold_rows(splits, made_up).cache()


def test_scores_repeat_exactly_however_rows_are_stored(spark, folds):
    rows = folds[1].where("fold = 0")
    first, again = ({(r["pair"], r["date"]): r["score"] for r in md.walk_forward_scores(part, max_iter=3).collect()}
                    for part in (rows, rows.orderBy(F.rand(3)).repartition(5)))
    assert first == again and len(first) > 1000


def test_folds_are_fitted_side_by_side(folds, monkeypatch):
    fit, met = md.fit_fold, threading.Barrier(2, timeout=60)

    def meet_and_fit(*args):
        met.wait()  # breaks unless another fold's fit begins too
        return fit(*args)
    monkeypatch.setattr(md, "fit_fold", meet_and_fit)
    scores = md.walk_forward_scores(folds[1].where("fold < 2"), max_iter=1, max_depth=1)
    assert {r["fold"] for r in scores.select("fold").distinct().collect()} == {0, 1}


def test_settings_are_chosen_by_earlier_folds(spark, folds):
    splits, rows = folds
    path = tempfile.mkdtemp(prefix="settings-")
    scores = md.scores_by_setting(rows, f"{path}/tried", ((2, 2), (3, 4))).toPandas()
    found = md.choose_settings(spark.createDataFrame(scores), splits, START).toPandas().set_index(["fold", "depth", "rounds"])
    tests = splits.where("role = 'test'").toPandas().rename(columns={"open_time": "date"})
    both = scores.merge(tests, on=["fold", "pair", "date"])
    known = both["date"] + pd.Timedelta(hours=2) <= pd.Timestamp(T0.replace(tzinfo=None)) + pd.to_timedelta(10 * (both["fold"] + 2), "D")
    both = both[known & both["label"].notna()].assign(off=lambda d: (d["score"] - d["label"]).abs())
    assert len(found) == 6 and found["chosen"].groupby("fold").sum().eq(1).all()
    for fold in range(3):
        past = {}
        for setting in ((2, 2), (3, 4)):
            own = both[(both["depth"] == setting[0]) & (both["rounds"] == setting[1])]
            row, earlier = found.loc[(fold, *setting)], own[own["fold"] < fold]["off"]
            assert row["judged_rows"] == (own["fold"] == fold).sum() > 0
            assert np.isclose(row["mae"], own[own["fold"] == fold]["off"].mean())
            past[setting] = round(earlier.mean(), 9) if fold else 0
            assert np.isclose(row["past_mae"], earlier.mean()) if fold else np.isnan(row["past_mae"])
        assert found.loc[(fold, *min(past, key=lambda s: (past[s], s)))]["chosen"]


def test_deciles_equal_ranking_each_bar(spark, folds):
    splits, _ = folds
    tests = splits.where("role = 'test'").toPandas()
    pick = random.Random(1)
    # Few different scores, so that many tie.
    tests["score"] = [pick.randint(0, 3) / 4 for _ in range(len(tests))]
    scores = spark.createDataFrame(tests[["pair", "open_time", "fold", "score"]].rename(columns={"open_time": "date"}))
    found = md.score_deciles(scores, splits).toPandas().set_index(["fold", "decile"]).sort_index()
    ranked = tests[tests["label"].notna()].sort_values(["open_time", "score", "pair"])
    place, n = ranked.groupby("open_time").cumcount(), ranked.groupby("open_time")["pair"].transform("count")
    want = ranked.assign(decile=10 * place // n + 1, win=ranked["label"] > 0).groupby(["fold", "decile"]).agg(
        ranked_rows=("label", "count"), mean_score=("score", "mean"), mean_return=("label", "mean"), win_share=("win", "mean"))
    assert len(want) == 30 and list(found.index) == list(want.index)
    assert np.allclose(found[want.columns].astype(float), want.astype(float))


def test_ranks_across_tasks_equal_pandas(spark):
    pick = random.Random(8)
    rows = pd.DataFrame([(pick.randint(0, 2), float(pick.randint(0, 300))) for _ in range(3000)], columns=["fold", "x"])
    found = md.average_ranks(spark.createDataFrame(rows).repartition(6), "fold", "x", tempfile.mkdtemp(prefix="ranks-") + "/new").toPandas()
    want = rows.assign(rank=rows.groupby("fold")["x"].rank()).drop_duplicates()
    both = found.merge(want, on=["fold", "x"])
    assert len(both) == len(found) == len(want) and (both["rank_x"] == both["rank_y"]).all()

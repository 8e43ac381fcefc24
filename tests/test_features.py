"""Features, EMA, as-of joins and outcome labels on hand-made series (made up for the test)."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from marketlake.operators import asof, features as ft, indicators as ind, strategy as st
from tests.helpers import at, frame

# One key, hour 3 missing; bars=3, min_obs=2, span=3.
SERIES = [(0, 10.0), (1, 20.0), (2, 15.0), (4, 0.0), (5, 30.0)]


def test_tvl_norm_example(spark):
    panel = spark.createDataFrame([(h, "chainstats", at(h, 30), "C", 0, x) for h, x in SERIES],
                                  "payload_id long, source string, fetched_at timestamp, chain string, pos int, "
                                  "tvl_usd double")
    got = [r["tvl_norm"] for r in ft.tvl_norm(panel, bars=3).orderBy("date").collect()]
    assert got == [None, 1.0, 0.5, 0.0, 1.0]


def test_funding_rate_z_example(spark):
    rows = [("P", at(h), x) for h, x in SERIES] + [("P", at(0, 5), None)]
    got = [r["funding_rate_z"] for r in ft.funding_rate_z(frame(spark, "funding", rows), bars=3, min_obs=2)
           .orderBy("date").collect()]
    assert got[0] is None
    assert got[1:] == pytest.approx([0.707107, 0.0, -0.707107, 0.707107], abs=1e-6)


def test_oi_change_example(spark):
    got = [r["oi_change"] for r in ft.oi_change(frame(spark, "open_interest", [("P", at(h), x) for h, x in SERIES]))
           .orderBy("date").collect()]
    assert got == [None, 1.0, -0.25, None, None]


def test_ema_example_and_order_independence(spark):
    rows = [("P", at(h), x) for h, x in SERIES]
    random.Random(7).shuffle(rows)
    df = spark.createDataFrame(rows, "pair string, open_time timestamp, close double").repartition(3)
    got = [r["ema"] for r in ind.ema(df, {"ema": 3}).orderBy("open_time").collect()]
    assert got == [10.0, 15.0, 15.0, 7.5, 18.75]


def test_crossover_signals_flat_prices_do_not_cross(spark):
    closes = [5.0] * 5 + [6.0, 4.0, 4.0, 9.0]
    df = spark.createDataFrame([("P", at(h), c) for h, c in enumerate(closes)],
                               "pair string, open_time timestamp, close double")
    rows = ind.crossover_signals(df, 2, 4).orderBy("open_time").collect()
    assert [r["enter_long"] for r in rows[:5]] == [False] * 5
    assert rows[5]["enter_long"] and rows[6]["exit_long"] and rows[8]["enter_long"]


def test_sentiment_counts_only_posts_seen_by_the_close(spark):
    rows = [(1, "P", at(0, 10), 7, 0.5, 2.0, "x", at(0, 20)), (2, "P", at(0, 30), 7, -1.0, 1.0, "y", at(1, 30)),
            (3, "P", at(0, 40), 8, 1.0, 0.0, "z", at(0, 50)), (4, None, at(0, 40), 8, 1.0, 1.0, "z", at(0, 50)),
            (5, "Q", at(0, 5), 9, 0.3, 0.0, "w", at(0, 6))]
    got = {r["pair"]: r for r in ft.sentiment_score(frame(spark, "messages", rows)).collect()}
    assert got["P"]["messages"] == 2 and got["P"]["sentiment_score"] == pytest.approx(0.5)
    assert got["Q"]["sentiment_score"] is None


def brute_asof(left, right, tol):
    out = {}
    for key, t in left:
        cands = [(rt, v) for rk, rt, v in right if rk == key and rt <= t]
        best = max(cands, key=lambda c: c[0]) if cands else None
        if best is not None and tol is not None and best[0] < t - tol:
            best = None
        out[(key, t)] = best
    return out


@pytest.mark.parametrize("tol_hours", [None, 6, 24])
def test_asof_join_matches_brute_force(spark, tol_hours):
    rnd = random.Random(tol_hours or 0)
    left = [(k, at(rnd.randrange(0, 24 * 5), rnd.randrange(60))) for k in "AB" for _ in range(40)]
    right_times = {(k, at(rnd.randrange(0, 24 * 5), rnd.randrange(60))) for k in "ABC" for _ in range(30)}
    right = [(k, t, None if rnd.random() < 0.2 else rnd.random()) for k, t in right_times]
    right += [(left[0][0], left[0][1], 42.0)] if (left[0][0], left[0][1]) not in right_times else []
    tol = None if tol_hours is None else timedelta(hours=tol_hours)
    ldf = spark.createDataFrame(list(set(left)), "k string, t timestamp")
    rdf = spark.createDataFrame(right, "k string, rt timestamp, v double")
    got = asof.asof_join(ldf, rdf, ["k"], "t", "rt", ["v"],
                         tolerance_seconds=None if tol is None else tol.total_seconds()).collect()
    want = brute_asof(set(left), right, tol)
    assert len(got) == len(want)
    for r in got:
        exp = want[(r["k"], _aware(r["t"]))]
        if exp is None:
            assert r["rt"] is None and r["v"] is None
        else:
            assert _aware(r["rt"]) == exp[0] and r["v"] == exp[1]


def _aware(ts):
    from datetime import timezone
    return ts.astimezone(timezone.utc) if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def bars(spark, rows):
    return spark.createDataFrame([("P", at(h), float(o), float(hi), float(lo), float(c), ex)
                                  for h, o, hi, lo, c, ex in rows],
                                 "pair string, open_time timestamp, open double, high double, low double, "
                                 "close double, exit_long boolean")


@pytest.mark.parametrize("bar, reason, price", [
    ((101, 110, 99, 105), "roi", 110.0),
    ((101, 102, 98, 100), "stop_loss", 98.0),
    ((101, 111, 97, 100), "stop_loss", 98.0),
    ((95, 112, 94, 100), "stop_loss", 95.0),
    ((115, 116, 90, 100), "roi", 115.0),
])
def test_outcome_rules(spark, bar, reason, price):
    rows = [(0, 99, 99, 99, 99, False), (1, 100, 101, 99.5, 100, False), (2, *bar, False)]
    rows += [(h, 100, 101, 99, 100, False) for h in range(3, 30)]
    b = bars(spark, rows)
    signals = b.withColumn("enter_long", F.col("open_time") == F.lit(at(0)))
    out = st.signal_outcomes(signals, b).collect()
    assert len(out) == 1 and out[0]["entry_price"] == 100.0
    assert (out[0]["exit_reason"], out[0]["exit_price"]) == (reason, price)


def test_horizon_exit_signal_and_censored(spark):
    flat = [(h, 100, 101, 99.5, 100, False) for h in range(0, 40)]
    b = bars(spark, flat)
    horizon = st.signal_outcomes(b.withColumn("enter_long", F.col("open_time") == F.lit(at(0))), b).collect()[0]
    assert horizon["exit_reason"] == "horizon" and horizon["exit_date"].hour == 0  # entry 01:00 + 23 h
    with_exit = bars(spark, [(h, 100, 101, 99.5, 100, h == 5) for h in range(40)])
    ex = st.signal_outcomes(with_exit.withColumn("enter_long", F.col("open_time") == F.lit(at(0))), with_exit).collect()[0]
    assert ex["exit_reason"] == "exit_signal" and ex["exit_date"].hour == 5
    short = bars(spark, flat[:10])
    cen = st.signal_outcomes(short.withColumn("enter_long", F.col("open_time") == F.lit(at(0))), short).collect()[0]
    assert cen["exit_reason"] == "censored" and cen["return_ratio"] is None


def test_summary_total_row_exists_without_outcomes(spark):
    empty = spark.createDataFrame([], "pair string, signal_date timestamp, entry_date timestamp, entry_price double, "
                                      "exit_date timestamp, exit_price double, exit_reason string, return_ratio double")
    rows = st.outcome_summary(empty).collect()
    assert len(rows) == 1 and rows[0]["level"] == 2 and rows[0]["trades"] == 0 and rows[0]["win_rate"] is None


def test_allocate_stakes_caps_and_ranks(spark):
    e = spark.createDataFrame([(at(0), "B", 0.2), (at(0), "A", 0.2), (at(0), "C", None), (at(0), "D", 0.5),
                               (at(1), "A", None)], "open_time timestamp, pair string, score double")
    rows = st.allocate_stakes(e, 1000.0).orderBy("open_time", "rank").collect()
    assert [(r["pair"], r["rank"]) for r in rows] == [("D", 1), ("A", 2), ("B", 3), ("A", 1)]
    assert all(r["stake"] == pytest.approx(330.0) for r in rows)

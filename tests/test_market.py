"""Candles, kline merging and quarantine on hand-made rows (made up for the test)."""

from datetime import timedelta

from pyspark.sql import functions as F
from marketlake.operators import klines as kl
from tests.helpers import at, frame


def kline(pair, hour, o, h, lo, c, v, fetched_h):
    num = [None if x is None else float(x) for x in (o, h, lo, c, v)]
    return (pair, at(hour), *num, at(fetched_h))


def test_latest_complete_valid_download_wins(spark):
    rows = [
        kline("P", 0, 10, 12, 9, 11, 5, 0.5),     # partial: fetched before the bar closed
        kline("P", 0, 10, 12, 9, 11.5, 6, 20),    # complete
        kline("P", 0, 10, 12, 9, 11.7, 7, 44),    # later complete version wins
        kline("P", 0, 10, 12, 9, 11.9, None, 50),  # invalid: null volume
        kline("P", 1, 10, 9, 12, 11, 1, 30),      # invalid only row: bar absent
        kline("P", 2, 10, 12, 9, 11, 1, 30), kline("P", 2, 10, 12, 9, 11, 1, 30),  # repeats
    ]
    bars = {r["open_time"].hour: r for r in kl.merge_klines(frame(spark, "klines", rows)).collect()}
    assert set(bars) == {0, 2}
    assert bars[0]["close"] == 11.7 and bars[0]["versions"] == 2
    assert bars[2]["versions"] == 2


def test_merging_later_downloads_equals_merging_all(spark):
    rows = [kline("P", h, 10, 12, 9, 11 + f / 100, 1, 24 + f) for h in range(3) for f in range(3)]
    df = frame(spark, "klines", rows)
    early, late = df.where(F.col("fetched_at") < at(25)), df.where(F.col("fetched_at") >= at(25))
    merged = kl.merge_into(kl.merge_klines(early), kl.merge_klines(late))
    assert sorted(merged.collect()) == sorted(kl.merge_klines(df).collect())


def test_quarantine_reports_the_first_broken_rule(spark):
    rows = [kline("P", 0, 10, 12, 9, 11, None, 5), kline("P", 0, 10, 12, 9, 11, -1, 5),
            kline("P", 0, 10, 12, 0, 11, 1, 5), kline("P", 0, 10, 8, 9, 11, 1, 5),
            kline("P", 0, 13, 12, 9, 11, 1, 5), kline("P", 0, 10, 12, 9, 11, 1, 5),
            kline("P", 0, 10, 12, 9, 11, None, 5)]
    reasons = sorted(r["reason"] for r in kl.quarantine(frame(spark, "klines", rows)).collect())
    assert reasons == sorted(["null_volume", "negative_volume", "nonpositive_low", "high_below_low",
                              "body_outside_range", "null_volume"])


def test_gaps_are_runs_of_missing_hours(spark):
    rows = [kline("P", h, 10, 12, 9, 11, 1, 40) for h in (0, 1, 4, 5, 7)]
    gaps = sorted((r["gap_start"].hour, r["missing_bars"]) for r in kl.gaps(kl.merge_klines(frame(spark, "klines", rows))).collect())
    assert gaps == [(2, 2), (6, 1)]

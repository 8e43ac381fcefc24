"""Silent feeds, bursts, unfilled orders and audiences, over several batches with restarts."""

import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from marketlake.operators import audience, klines
from marketlake.operators import features as ft
from marketlake.plans import features
from marketlake.sources.tables import read_table, stream_folder
from marketlake.streaming import jobs as sj
from tests.helpers import at, frame


class Landing:
    """Landed folders of tables, to which rows are added between runs of a stream."""

    def __init__(self, spark, *tables):
        self.spark, self.path = spark, tempfile.mkdtemp(prefix="landing-")
        self.add(**{t: [] for t in tables})

    def add(self, **rows):
        for table, values in rows.items():
            frame(self.spark, table, values).coalesce(1).write.mode("append").parquet(f"{self.path}/{table}")

    def stream(self, table):
        return stream_folder(self.spark, f"{self.path}/{table}", table)


def tick(trade_id, minutes, pair="A/USDT", price=2.0):
    return trade_id, pair, at(minutes=minutes), price, 1.0, "buy", at(minutes=minutes)


def test_waiting_order_is_not_flagged_when_its_fill_comes_in_time(spark):
    landed = Landing(spark, "bot_orders", "order_fills")

    def order(order_id, minutes):
        return order_id, "A/USDT", "buy", "limit", at(minutes=minutes), 1.0, 1.0

    def fill(fill_id, order_id, minutes):
        return fill_id, order_id, at(minutes=minutes), 1.0, 1.0, 0.0

    def run():
        sj.run_to_end(sj.start_unfilled_orders(landed.stream("bot_orders"), landed.stream("order_fills"), f"{landed.path}/unfilled",
                                               f"{landed.path}/checkpoint", trigger=None))
        return sorted(r["order_id"] for r in spark.read.parquet(f"{landed.path}/unfilled").collect())
    landed.add(bot_orders=[order(1, 0), order(2, 0), order(3, 6)], order_fills=[fill(1, 9, 6)])
    assert run() == []
    # The watermark has passed the placement of both orders; the first one's fill is on time, the other's too late.
    landed.add(order_fills=[fill(2, 1, 8), fill(3, 2, 11)])
    assert run() == []
    landed.add(bot_orders=[order(4, 40)], order_fills=[fill(4, 9, 40)])
    assert run() == run() == [2, 3]


def test_author_periods_are_within_five_percent(spark, sf001):
    posts = read_table(spark, sf001, "messages").where("pair IS NOT NULL").select("pair", F.to_date("ts").alias("on"), "author_id", "msg_id")
    posts = posts.cache()
    ends = posts.select(F.explode(F.sequence(F.lit(posts.agg(F.min("on")).first()[0]), F.lit(posts.agg(F.max("on")).first()[0]))).alias("day")).distinct()
    periods = ends.crossJoin(spark.createDataFrame([(7,), (30,), (90,)], "days int"))
    want = periods.join(posts, (F.col("on") <= F.col("day")) & (F.col("on") > F.date_sub("day", F.col("days")))).groupBy("pair", "day", "days").agg(
        F.countDistinct("msg_id").alias("posts"), F.countDistinct("author_id").alias("exact"))
    got = features.author_reach_periods(spark, sf001)
    both = got.join(want.withColumnRenamed("posts", "all_posts"), ["pair", "day", "days"], "full").cache()
    assert both.count() == want.count()
    close = (F.col("posts") == F.col("all_posts")) & (F.abs(F.col("authors") - F.col("exact")) <= F.round(0.05 * F.col("exact")))
    assert both.where(~F.coalesce(close, F.lit(False))).count() == 0


@pytest.fixture(scope="module")
def posts(spark):
    rows = [(1, "A/USDT", at(1), 1, 1.0, 1.0, "made up", at(1)), (2, "A/USDT", at(1), 2, 0.0, 1.0, "made up", at(1)),
            (3, "A/USDT", at(30), 2, 0.0, 1.0, "made up", at(30))]
    return frame(spark, "messages", rows + rows[:1])


def test_post_that_landed_twice_counts_once(posts):
    first, _ = sorted(ft.sentiment_score(posts).collect())
    assert (first["messages"], first["sentiment_score"]) == (2, 0.5)
    daily = audience.daily_authors(posts)
    assert sorted(r["posts"] for r in daily.collect()) == [1, 2]
    (reach,) = audience.reach_between(daily, date(2025, 3, 3), date(2025, 3, 4)).collect()
    assert (reach["posts"], reach["authors"]) == (3, 2)


def test_bar_without_a_price_is_never_final(spark):
    good = ("A/USDT", at(0), 1.0, 1.0, 1.0, 1.0, 5.0, at(2))
    rows = [good, *[(*good[:k], None, *good[k + 1:]) for k in (2, 3, 4, 5)]]
    table = frame(spark, "klines", rows)
    assert klines.merge_klines(table).first()["versions"] == 1
    assert [r["reason"] for r in klines.quarantine(table).collect()] == ["null_price"] * 4

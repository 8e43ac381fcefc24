"""The four configured model features and the point-in-time feature matrix.

Every feature is a table keyed by (key, date) with `available_at = date + 1 hour`:
a value is only known when its bar has closed. Raw inputs are first reduced to one
value per key and hourly bar (a map-side partial aggregate, so hot keys cost no
skew); trailing windows then run on that bar series, whose length is bounded by the
time span rather than by the input volume. "Previous bar exactly one hour earlier"
is an equi-join on (key, date - 1 hour), not a window over the whole key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import hour_interval, change, hour_start, ratio
from marketlake.operators.asof import Right, asof_join_many
from marketlake.settings import FEATURES


def last_per_bar(df: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """Per key and UTC hourly bar of `ts`, the row with the greatest ts (ties: larger value)."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(key, hour_start(ts).alias("date"))
            .agg(F.max_by(F.col(value), F.struct(F.col(ts), F.col(value))).alias(value)))


def _trailing(key: str, bars: int):
    seconds = (bars - 1) * 3600
    return Window.partitionBy(key).orderBy(F.unix_seconds("date")).rangeBetween(-seconds, 0)


def tvl_norm(panel: DataFrame, bars: int = 24, source: str = "chainstats") -> DataFrame:
    """(x - min) / (max - min) of each chain's hourly TVL over the trailing `bars` hours."""
    series = (panel.where(F.col("source") == source)
              .groupBy("chain", hour_start("fetched_at").alias("date"))
              .agg(F.max_by("tvl_usd", F.struct("fetched_at", "tvl_usd")).alias("tvl")))
    w = _trailing("chain", bars)
    lo, hi = F.min("tvl").over(w), F.max("tvl").over(w)
    return series.select("chain", "date", (F.col("date") + hour_interval()).alias("available_at"), "tvl",
                         F.when(hi != lo, (F.col("tvl") - lo) / (hi - lo)).alias("tvl_norm"))


def funding_rate_z(funding: DataFrame, bars: int = 168, min_obs: int = 12) -> DataFrame:
    """Z-score of each pair's hourly funding rate against its trailing `bars` hours."""
    series = last_per_bar(funding, "pair", "ts", "funding_rate")
    w = _trailing("pair", bars)
    n, m, s = F.count("funding_rate").over(w), F.avg("funding_rate").over(w), F.stddev_samp("funding_rate").over(w)
    z = F.when((n >= min_obs) & (s != 0), (F.col("funding_rate") - m) / s)
    return series.select("pair", "date", (F.col("date") + hour_interval()).alias("available_at"), "funding_rate",
                         n.cast("int").alias("n_obs"), z.alias("funding_rate_z"))


def oi_change(open_interest: DataFrame) -> DataFrame:
    """Hour-over-hour relative change of each pair's open interest; null across a gap
    or from a zero base."""
    series = last_per_bar(open_interest, "pair", "ts", "open_interest")
    prev = series.select("pair", (F.col("date") + hour_interval()).alias("date"), F.col("open_interest").alias("_p"))
    return (series.join(prev, ["pair", "date"], "left")
            .select("pair", "date", (F.col("date") + hour_interval()).alias("available_at"), "open_interest",
                    change("open_interest", "_p").alias("oi_change")))


def unique_posts(messages: DataFrame, *columns: str) -> DataFrame:
    """The given columns of each post once; of copies that differ, the least counts."""
    values = [c for c in columns if c != "msg_id"]
    return messages.groupBy("msg_id").agg(F.min(F.struct(*values)).alias("post")).select("msg_id", "post.*")


def sentiment_score(messages: DataFrame) -> DataFrame:
    """Reach-weighted mean sentiment per pair and hourly bar, over posts seen by the bar's close.
    Each post counts once, however often it has landed."""
    date = hour_start("ts")
    counted = messages.where(F.col("pair").isNotNull() & F.col("score").isNotNull()
                             & (F.col("seen_at") <= date + hour_interval()))
    posts = unique_posts(counted, "msg_id", "pair", "ts", "score", "weight")
    return (posts.groupBy("pair", date.alias("date"))
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("weight").alias("weight_sum"),
                 F.sum(F.col("score") * F.col("weight")).alias("_sw"))
            .select("pair", "date", (F.col("date") + hour_interval()).alias("available_at"), "messages", "weight_sum",
                    ratio("_sw", "weight_sum").alias("sentiment_score")))


def with_features(rows: DataFrame, sentiment: DataFrame, tvl: DataFrame, funding_z: DataFrame, oi: DataFrame,
                  pair_chain: DataFrame, tolerance_hours: float = 24) -> DataFrame:
    """Rows with a `pair` and the four features known at their `available_at`: of each, the latest value
    that is at most `tolerance_hours` older. A chain's TVL counts for each of its pairs, so one pass over
    (pair, day) finds all four."""
    of_pairs = tvl.join(pair_chain.select("pair", "chain"), ["chain"], "inner")
    known = {"sentiment_score": sentiment, "tvl_norm": of_pairs, "funding_rate_z": funding_z, "oi_change": oi}
    rights = [Right(df.select("pair", F.col("available_at").alias(f"_{name}_at"), name), f"_{name}_at", [name])
              for name, df in known.items()]
    return asof_join_many(rows, rights, ["pair"], "available_at", tolerance_seconds=tolerance_hours * 3600).select(*rows.columns, *FEATURES)


def feature_matrix(bars: DataFrame, sentiment: DataFrame, tvl: DataFrame, funding_z: DataFrame,
                   oi: DataFrame, pair_chain: DataFrame, tolerance_hours: float = 24) -> DataFrame:
    """One row per final bar with its four features, as known at the bar's close."""
    base = bars.select("pair", "open_time", "available_at", "open", "high", "low", "close", "volume")
    return with_features(base, sentiment, tvl, funding_z, oi, pair_chain, tolerance_hours)

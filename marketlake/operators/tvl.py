"""TVL reports over the chain panel and the poll log.

The panel has one row per (payload, chain); every report here is a grouped
aggregate or a window over a small per-day or per-hour series, so each plan is one or
two shuffles on its report key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import hour_interval, change, hour_start, ratio, utc_day

def _latest():
    return F.struct("fetched_at", "payload_id")


def latest(panel: DataFrame) -> DataFrame:
    """Per (source, chain): the latest row's fetched_at and tvl_usd, and the number of polls."""
    return (panel.groupBy("source", "chain")
            .agg(F.max_by(F.struct("fetched_at", "tvl_usd"), _latest()).alias("r"),
                 F.count(F.lit(1)).alias("polls"))
            .select("source", "chain", "r.fetched_at", "r.tvl_usd", "polls"))


def daily_summary(panel: DataFrame) -> DataFrame:
    """Per (source, chain, UTC day): first, last, lowest and highest TVL and poll count."""
    return (panel.groupBy("source", "chain", utc_day("fetched_at").alias("day"))
            .agg(F.min_by("tvl_usd", _latest()).alias("first_tvl"),
                 F.max_by("tvl_usd", _latest()).alias("last_tvl"),
                 F.min("tvl_usd").alias("min_tvl"), F.max("tvl_usd").alias("max_tvl"),
                 F.count(F.lit(1)).alias("polls")))


def day_change(summary: DataFrame) -> DataFrame:
    """Day-over-day change of closing TVL, for days whose previous calendar day has a row."""
    prev = summary.select("source", "chain", F.date_add("day", 1).alias("day"), F.col("last_tvl").alias("prev_tvl"))
    return (summary.select("source", "chain", "day", "last_tvl")
            .join(prev, ["source", "chain", "day"], "inner")
            .withColumn("change_ratio", change("last_tvl", "prev_tvl")))


def top_chains(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k largest chains by closing TVL per (source, day), with their share of the day's total."""
    day = Window.partitionBy("source", "day")
    ranked = (summary.select("source", "day", "chain", "last_tvl")
              .withColumn("rank", F.row_number().over(day.orderBy(F.desc("last_tvl"), F.asc("chain"))))
              .withColumn("_total", F.sum("last_tvl").over(day)))
    return (ranked.where(F.col("rank") <= k)
            .select("source", "day", F.col("rank").cast("int"), "chain", "last_tvl",
                    ratio("last_tvl", "_total").alias("share")))


def source_diff(panel: DataFrame, tol: float = 0.02, left: str = "chainstats", right: str = "ledgerlens") -> DataFrame:
    """Per (chain, hour) with a row from both sources: the two latest values, their ratio
    minus one and whether it exceeds `tol`."""
    hourly = (panel.where(F.col("source").isin(left, right))
              .groupBy("source", "chain", hour_start("fetched_at").alias("hour"))
              .agg(F.max_by("tvl_usd", _latest()).alias("tvl")))
    a = hourly.where(F.col("source") == left).select("chain", "hour", F.col("tvl").alias(f"{left}_tvl"))
    b = hourly.where(F.col("source") == right).select("chain", "hour", F.col("tvl").alias(f"{right}_tvl"))
    diff = change(f"{right}_tvl", f"{left}_tvl")
    return (a.join(b, ["chain", "hour"], "inner")
            .withColumn("diff_ratio", diff)
            .withColumn("flagged", F.coalesce(F.abs(F.col("diff_ratio")) > tol, F.lit(False))))


def poll_gaps(health: DataFrame) -> DataFrame:
    """Runs of clock hours without a successful poll, between each source's first and
    last payload hour. Covered hours are bracketed by sentinel hours just outside the
    span, and every jump of more than one hour between covered hours is a gap."""
    hours = health.withColumn("hour", hour_start("fetched_at"))
    bounds = hours.groupBy("source").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    covered = hours.where(F.col("status") == "ok").select("source", "hour").distinct()
    sentinels = (bounds.select("source", (F.col("lo") - hour_interval()).alias("hour"))
                 .unionByName(bounds.select("source", (F.col("hi") + hour_interval()).alias("hour"))))
    w = Window.partitionBy("source").orderBy("hour")
    marks = covered.unionByName(sentinels).withColumn("prev", F.lag("hour").over(w))
    steps = ((F.unix_seconds("hour") - F.unix_seconds("prev")) / 3600).cast("long")
    return (marks.withColumn("steps", steps).where(F.col("steps") > 1)
            .select("source", (F.col("prev") + hour_interval()).alias("gap_start"), F.col("hour").alias("gap_end"),
                    (F.col("steps") - 1).cast("int").alias("hours")))


def poll_health_daily(health: DataFrame) -> DataFrame:
    """Poll counts per (source, day, status) with rollup subtotals; `level` counts the
    rolled-up columns (0 = finest, 3 = grand total)."""
    level = F.grouping("source") + F.grouping("day") + F.grouping("status")
    return (health.withColumn("day", utc_day("fetched_at"))
            .rollup("source", "day", "status")
            .agg(F.count(F.lit(1)).alias("polls"), level.cast("int").alias("level"))
            .select("level", "source", "day", "status", "polls"))

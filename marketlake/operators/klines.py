"""Exchange kline downloads to final hourly bars.

Each pair is downloaded daily; the bar still open at download time arrives partial and
comes again complete the next day. A final bar is the latest valid, complete download
of its (pair, open_time). The merge is one aggregation keyed by (pair, open_time) with
a map-side partial `max_by`, and it is associative: merging later downloads into an
earlier result equals merging everything at once, which is what the upsert relies on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import hour_interval

BAR_COLUMNS = ("pair", "open_time", "available_at", "open", "high", "low", "close", "volume",
               "fetched_at", "versions")
KLINE_COLUMNS = ("pair", "open_time", "open", "high", "low", "close", "volume", "fetched_at")


def quarantine_reason() -> Column:
    """First validation rule a kline row breaks, null when it passes all of them."""
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    return (F.when(v.isNull(), F.lit("null_volume"))
            .when(o.isNull() | h.isNull() | lo.isNull() | c.isNull(), F.lit("null_price"))
            .when(v < 0, F.lit("negative_volume"))
            .when(lo <= 0, F.lit("nonpositive_low"))
            .when(h < lo, F.lit("high_below_low"))
            .when((o > h) | (o < lo) | (c > h) | (c < lo), F.lit("body_outside_range")))


def quarantine(klines: DataFrame) -> DataFrame:
    """Every kline row that breaks a rule, repeats included, with its first broken rule."""
    return (klines.withColumn("reason", quarantine_reason())
            .where(F.col("reason").isNotNull())
            .select(*KLINE_COLUMNS, "reason"))


def eligible(klines: DataFrame) -> DataFrame:
    """Valid rows of complete bars (fetched at or after the bar's end)."""
    return klines.where(quarantine_reason().isNull() & (F.col("fetched_at") >= F.col("open_time") + hour_interval()))


def _winner_order() -> Column:
    # The latest download wins; identical repeats tie, and differing ties take the
    # greatest close, then the greatest volume.
    return F.struct("fetched_at", "close", "volume")


def merge_klines(klines: DataFrame) -> DataFrame:
    """Final bars: per (pair, open_time) the winning valid complete row and the number
    of valid complete rows (`versions`)."""
    row = F.struct("open", "high", "low", "close", "volume", "fetched_at")
    return (eligible(klines)
            .groupBy("pair", "open_time")
            .agg(F.max_by(row, _winner_order()).alias("b"), F.count(F.lit(1)).alias("n"))
            .select("pair", "open_time", (F.col("open_time") + hour_interval()).alias("available_at"),
                    "b.open", "b.high", "b.low", "b.close", "b.volume", "b.fetched_at",
                    F.col("n").cast("int").alias("versions")))


def merge_into(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge stored final bars with the final bars of new downloads: a bar is replaced
    only by a later complete version, and `versions` adds up."""
    both = current.select(*BAR_COLUMNS).unionByName(incoming.select(*BAR_COLUMNS))
    row = F.struct("open", "high", "low", "close", "volume", "fetched_at")
    return (both.groupBy("pair", "open_time")
            .agg(F.max_by(row, _winner_order()).alias("b"), F.sum("versions").alias("n"))
            .select("pair", "open_time", (F.col("open_time") + hour_interval()).alias("available_at"),
                    "b.open", "b.high", "b.low", "b.close", "b.volume", "b.fetched_at",
                    F.col("n").cast("int").alias("versions")))


def gaps(bars: DataFrame) -> DataFrame:
    """Runs of missing hours strictly between a pair's first and last final bar."""
    w = Window.partitionBy("pair").orderBy("open_time")
    prev = F.lag("open_time").over(w)
    hours = ((F.unix_seconds(F.col("open_time")) - F.unix_seconds(prev)) / 3600).cast("long")
    return (bars.select("pair", "open_time", prev.alias("prev"), hours.alias("h"))
            .where(F.col("h") > 1)
            .select("pair", (F.col("prev") + hour_interval()).alias("gap_start"),
                    (F.col("h") - 1).cast("int").alias("missing_bars")))

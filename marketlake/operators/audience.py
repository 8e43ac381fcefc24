"""How many people post about a pair, for any range of days.

Posts are summed up by pair and day in mergeable sketches of their authors. Sketches of several days
merge into one that counts an author once, so any range is answered from a row per
pair and day, without reading posts again.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.columns import utc_day
from marketlake.operators.features import unique_posts

#: Sketches of 2 ** 14 buckets err by 0.8 % as a rule.
SKETCH_BITS = 14
SUMMARY_SCHEMA = T.StructType([T.StructField("pair", T.StringType()), T.StructField("posts", T.LongType()),
                               T.StructField("authors", T.BinaryType()), T.StructField("day", T.DateType())])


def daily_authors(messages: DataFrame) -> DataFrame:
    """One row per pair and UTC day: the number of posts and a sketch of their authors. Posts
    without a pair are left out, and each post counts once."""
    posts = unique_posts(messages.where(F.col("pair").isNotNull()), "msg_id", "pair", "ts", "author_id")
    return posts.groupBy("pair", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.hll_sketch_agg("author_id", SKETCH_BITS).alias("authors")).select("pair", "posts", "authors", "day")


def reach_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """Posts and approximate distinct authors of each pair from day `first` to day `last`."""
    days = summaries.where(F.col("day").between(F.lit(first), F.lit(last)))
    return days.groupBy("pair").agg(F.sum("posts").alias("posts"), F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors"))


def reach_periods(summaries: DataFrame, lengths: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """For every day and each of the `lengths`: posts and approximate distinct authors of the period of so many days
    that ends with it. Days without posts have a row as long as their period holds one."""
    last = F.lit(summaries.agg(F.max("day")).first()[0]).cast("date")
    following = F.date_sub(F.lead("day").over(Window.partitionBy("pair").orderBy("day")), 1)
    until = F.least("_until", F.date_add("day", max(lengths) - 1), last)
    days = summaries.withColumn("_until", following).withColumn("of", F.col("day")).withColumn("day", F.explode(F.sequence("day", until)))
    own, counts = F.col("of") == F.col("day"), []
    for length in lengths:
        period = Window.partitionBy("pair").orderBy(F.unix_date("day")).rangeBetween(1 - length, 0)
        counts.append(F.struct(F.lit(length).alias("days"), F.sum(F.when(own, F.col("posts")).otherwise(0)).over(period).alias("posts"),
                               F.hll_sketch_estimate(F.hll_union_agg(F.when(own, F.col("authors"))).over(period)).alias("authors")))
    return days.select("pair", "day", F.array(*counts).alias("_counts")).select("pair", "day", F.inline("_counts")).where("posts > 0")

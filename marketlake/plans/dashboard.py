"""The dashboard's table: what is known about each pair now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import change, ratio
from marketlake.operators import ingest as ing
from marketlake.operators import tvl
from marketlake.operators.klines import merge_klines
from marketlake.session import run_dir
from marketlake.sources.tables import read_table


def newest(df: DataFrame, value: str) -> DataFrame:
    """Each pair's latest value that isn't null, the larger one if two have the same time."""
    return (df.where(F.col(value).isNotNull()).groupBy("pair")
            .agg(F.max(F.struct("ts", value)).alias("_r")).select("pair", F.col(f"_r.{value}").alias(value)))


def dashboard_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row per pair with a final bar: price, volume, chain TVL, funding, open interest and
    sentiment, as known when the newest bar closed."""
    path = f"{run_dir(spark, 'dashboard_overview')}/bars"
    merge_klines(read_table(spark, root, "klines")).write.parquet(path)
    bars = spark.read.parquet(path)
    as_of = F.timestamp_micros(F.lit(bars.agg(F.unix_micros(F.max("available_at"))).first()[0]).cast("long"))
    day = F.expr("INTERVAL 24 HOURS")
    pairs = bars.groupBy("pair").agg(
        F.max("open_time").alias("open_time"), F.max_by("close", "open_time").alias("close"),
        F.coalesce(F.sum(F.when(F.col("open_time") >= as_of - day, F.col("volume"))), F.lit(0.0)).alias("volume_24h"))
    before = bars.select("pair", (F.col("open_time") + day).alias("open_time"), F.col("close").alias("_before"))
    polls = read_table(spark, root, "payloads").where((F.col("source") == "chainstats") & (F.col("fetched_at") <= as_of))
    posts = read_table(spark, root, "messages").where(
        (F.col("ts") > as_of - day) & (F.col("ts") <= as_of) & (F.col("seen_at") <= as_of))
    weight = F.when(F.col("score").isNotNull(), F.col("weight"))
    posts = posts.groupBy("pair").agg(F.count(F.lit(1)).alias("posts_24h"),
                                      ratio(F.sum(F.col("score") * weight), F.sum(weight)).alias("sentiment_24h"))
    out = pairs.join(before, ["pair", "open_time"], "left")
    out = out.join(read_table(spark, root, "pair_chain").select("pair", "chain"), ["pair"], "left")
    out = out.join(tvl.latest(ing.chain_panel(polls)).select("chain", "tvl_usd"), ["chain"], "left")
    for table, value in (("funding", "funding_rate"), ("open_interest", "open_interest")):
        out = out.join(newest(read_table(spark, root, table).where(F.col("ts") <= as_of), value), ["pair"], "left")
    return out.join(posts, ["pair"], "left").select(
        "pair", as_of.alias("as_of"), "close", change("close", "_before").alias("change_24h"), "volume_24h", "tvl_usd",
        "funding_rate", "open_interest", F.coalesce("posts_24h", F.lit(0)).alias("posts_24h"), "sentiment_24h")

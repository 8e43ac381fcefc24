"""Feature jobs: the four configured model features, the point-in-time feature matrix,
its coverage and its incremental refresh, plus related daily reports."""

from __future__ import annotations

from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.columns import utc_day, utc_month
from marketlake.operators import audience as au
from marketlake.operators import features as ft
from marketlake.operators import ingest as ing
from marketlake.operators import klines as kl
from marketlake.operators.asof import asof_join
from marketlake.session import run_dir
from marketlake.settings import FEATURES
from marketlake.sources import store
from marketlake.sources.tables import read_table

FEATURE_COLUMNS = ("pair", "open_time", "available_at", "open", "high", "low", "close", "volume", *FEATURES)
FEATURE_SCHEMA = T.StructType(
    [T.StructField("open_time", T.TimestampType()), T.StructField("available_at", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close", "volume", *FEATURES)]
    + [T.StructField("pair", T.StringType()), T.StructField("month", T.DateType())])
#: Feature values closer than this are the same; sums in another order differ in the last digits.
SAME_WITHIN = 1e-6
#: How far back a bar's features reach: the longest window, the staleness limit and the bars at both ends.
LOOKBACK_HOURS = 168 + 24 + 2
REFRESH_CUTOFF = "2025-04-15 00:00:00"


class Inputs:
    """The landed tables the feature matrix reads, optionally cut to what was known at a time."""

    def __init__(self, spark: SparkSession, root: str, known_by: str | None = None):
        t = {n: read_table(spark, root, n) for n in
             ("klines", "payloads", "funding", "open_interest", "messages", "pair_chain")}
        if known_by is not None:
            cut = F.lit(known_by).cast("timestamp")
            t["klines"] = t["klines"].where(F.col("fetched_at") <= cut)
            t["payloads"] = t["payloads"].where(F.col("fetched_at") <= cut)
            t["messages"] = t["messages"].where(F.col("seen_at") <= cut)
            t["funding"] = t["funding"].where(F.col("ts") <= cut)
            t["open_interest"] = t["open_interest"].where(F.col("ts") <= cut)
        self.tables = t
        self.spark = spark

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def reached_since(self, cutoff: str) -> Inputs:
        """The inputs of only those bars that input known after `cutoff` can change.

        A bar's features use nothing known after its close, so these are the bars with a
        download fetched after the cutoff: new bars, and old ones downloaded again."""
        klines = self["klines"]
        late = klines.where(F.col("fetched_at") > F.lit(cutoff).cast("timestamp"))
        first = late.agg(F.unix_micros(F.min("open_time"))).first()[0]
        if first is None:
            first = 0
        reach = F.timestamp_micros(F.lit(first - LOOKBACK_HOURS * 3_600_000_000))
        found = copy(self)
        found.tables = {
            "klines": klines.where(F.col("open_time") >= F.timestamp_micros(F.lit(first)))
            .join(late.select("pair", "open_time").distinct(), ["pair", "open_time"], "left_semi"),
            "payloads": self["payloads"].where(F.col("fetched_at") >= reach),
            "pair_chain": self["pair_chain"],
            **{n: self[n].where(F.col("ts") >= reach) for n in ("funding", "open_interest", "messages")},
        }
        return found


def build_feature_matrix(inputs: Inputs, stage: str | None = None) -> DataFrame:
    """The feature matrix of `inputs`. With `stage`, the final bars and the four feature
    tables are written there first and read back: each is computed once instead of
    once per join branch, and a lost executor recomputes from those files, not from
    the raw tables."""
    parts = {
        "bars": kl.merge_klines(inputs["klines"]),
        "sentiment": ft.sentiment_score(inputs["messages"]),
        "tvl": ft.tvl_norm(ing.chain_panel(inputs["payloads"])),
        "funding_z": ft.funding_rate_z(inputs["funding"]),
        "oi": ft.oi_change(inputs["open_interest"]),
    }
    if stage is not None:
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(f"{stage}/{name}")
            parts[name] = inputs.spark.read.schema(df.schema).parquet(f"{stage}/{name}")
    return ft.feature_matrix(parts["bars"], parts["sentiment"], parts["tvl"], parts["funding_z"], parts["oi"],
                             inputs["pair_chain"])


def tvl_norm(spark: SparkSession, root: str, bars: int = 24) -> DataFrame:
    """Min-max normalised chainstats TVL per chain over the trailing 24 hourly bars."""
    return ft.tvl_norm(ing.chain_panel(read_table(spark, root, "payloads")), bars)


def funding_rate_z(spark: SparkSession, root: str, bars: int = 168, min_obs: int = 12) -> DataFrame:
    """Z-score of each pair's funding rate against its trailing 168 hourly bars."""
    return ft.funding_rate_z(read_table(spark, root, "funding"), bars, min_obs)


def oi_change(spark: SparkSession, root: str) -> DataFrame:
    """Hour-over-hour relative change of open interest per pair."""
    return ft.oi_change(read_table(spark, root, "open_interest"))


def sentiment_score(spark: SparkSession, root: str) -> DataFrame:
    """Reach-weighted mean sentiment per pair and hourly bar."""
    return ft.sentiment_score(read_table(spark, root, "messages"))


def asof_funding(spark: SparkSession, root: str, tolerance_hours: float = 24) -> DataFrame:
    """Every final bar with the latest funding row known at its close (24 h staleness limit)."""
    bars = kl.merge_klines(read_table(spark, root, "klines")).select("pair", "open_time", "available_at", "close")
    funding = (read_table(spark, root, "funding").groupBy("pair", "ts")
               .agg(F.max("funding_rate").alias("funding_rate")).withColumnRenamed("ts", "funding_ts"))
    return asof_join(bars, funding, ["pair"], "available_at", "funding_ts", ["funding_rate"],
                     tolerance_seconds=tolerance_hours * 3600)


def write_features(df: DataFrame, path: str) -> None:
    """Replace the feature table, partitioned by pair and month."""
    store.write_table(df.select(*FEATURE_COLUMNS, utc_month("open_time").alias("month")), path, ["pair", "month"],
                      mode="overwrite")


def read_features(spark: SparkSession, path: str) -> DataFrame:
    return store.read_table(spark, path, schema=FEATURE_SCHEMA).select(*FEATURE_COLUMNS)


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The model feature table, written partitioned by pair and month and read back."""
    out = run_dir(spark, "feature_matrix")
    write_features(build_feature_matrix(Inputs(spark, root), f"{out}/stage"), f"{out}/features")
    return read_features(spark, f"{out}/features")


def feature_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each pair's bars carrying each feature, and all four at once."""
    fm = build_feature_matrix(Inputs(spark, root), f"{run_dir(spark, 'feature_coverage')}/stage")
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull()
    counts = [F.count(F.lit(1)).alias("bars")] + [F.count(f).alias(f) for f in FEATURES] + [
        F.count(F.when(complete, 1)).alias("all")]
    per_pair = fm.groupBy("pair").agg(*counts)
    stacked = ", ".join(f"'{f}', `{f}`" for f in (*FEATURES, "all"))
    return (per_pair.selectExpr("pair", "bars", f"stack({len(FEATURES) + 1}, {stacked}) AS (feature, filled)")
            .withColumn("filled", F.col("filled").cast("long"))
            .withColumn("share", F.col("filled") / F.col("bars")))


def changed_rows(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of `fresh` that `stored` lacks (`inserted`) or holds with other values."""
    values = [c for c in FEATURE_COLUMNS if c not in ("pair", "open_time")]
    old = stored.select("pair", "open_time", F.struct(*values).alias("_old"))
    same = F.col("_old").isNotNull()
    for c in values:
        was = F.col(f"_old.{c}")
        equal = F.col(c).eqNullSafe(was)
        if c in FEATURES:
            equal = equal | F.coalesce(F.abs(F.col(c) - was) <= SAME_WITHIN, F.lit(False))
        same = same & equal
    return (fresh.join(old, ["pair", "open_time"], "left").where(~same)
            .select(*FEATURE_COLUMNS, utc_month("open_time").alias("month"), F.col("_old").isNull().alias("inserted")))


def refresh_features(spark: SparkSession, path: str, inputs: Inputs, since: str, out: str) -> DataFrame:
    """Bring the feature table at `path` up to date with input known after `since`.

    Only the bars that this input reaches are recomputed, and only pairs and months with a
    changed row are rewritten. Returns the changed rows, as written under `out`; a repeated
    refresh finds none. `out` must be a new folder for every refresh."""
    fresh = build_feature_matrix(inputs.reached_since(since), f"{out}/stage")
    changed_rows(fresh, read_features(spark, path)).write.mode("overwrite").parquet(f"{out}/changed")
    changed = spark.read.parquet(f"{out}/changed")
    store.upsert(spark, path, changed, ["pair", "open_time"], ["pair", "month"], f"{out}/upsert", FEATURE_SCHEMA)
    return changed


def _refreshed(spark: SparkSession, root: str, out: str, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """The feature table known by `cutoff` refreshed with all later input, and the changed rows."""
    write_features(build_feature_matrix(Inputs(spark, root, known_by=cutoff), f"{out}/stage-known"),
                   f"{out}/features")
    changed = refresh_features(spark, f"{out}/features", Inputs(spark, root), cutoff, f"{out}/refresh")
    return read_features(spark, f"{out}/features"), changed


def feature_refresh(spark: SparkSession, root: str, cutoff: str = REFRESH_CUTOFF) -> DataFrame:
    """Write the feature table from input known by `cutoff`, then refresh it with all
    later input, rewriting only pairs and months with rows whose values change."""
    return _refreshed(spark, root, run_dir(spark, "feature_refresh"), cutoff)[0]


def feature_refresh_partitions(spark: SparkSession, root: str, cutoff: str = REFRESH_CUTOFF) -> DataFrame:
    """What such a refresh did to each pair and month: rows inserted, updated and left as
    they were, and whether its files were rewritten."""
    table, changed = _refreshed(spark, root, run_dir(spark, "feature_refresh_partitions"), cutoff)
    counts = changed.groupBy("pair", "month").agg(F.count_if("inserted").alias("inserted"),
                                                  F.count_if(~F.col("inserted")).alias("updated"))
    rows = table.groupBy("pair", utc_month("open_time").alias("month")).agg(F.count(F.lit(1)).alias("rows"))
    done = rows.join(counts, ["pair", "month"], "left").fillna(0, ["inserted", "updated"])
    changes = F.col("inserted") + F.col("updated")
    return done.select("pair", "month", "inserted", "updated", (F.col("rows") - changes).alias("unchanged"),
                       (changes > 0).alias("rewritten"))


def author_reach(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct authors and exact posts per pair and UTC day."""
    m = ft.unique_posts(read_table(spark, root, "messages").where(F.col("pair").isNotNull()), "msg_id", "pair", "ts", "author_id")
    return (m.groupBy("pair", utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("posts"), F.hll_sketch_estimate(F.hll_sketch_agg("author_id", 14)).alias("authors")))


def update_author_summaries(spark: SparkSession, path: str, messages: DataFrame, since: str | None, out: str) -> None:
    """Bring the table of daily author summaries at `path` up to date with posts seen after `since`
    (all posts if None). Only the days that these posts belong to are summed up again. `out` must
    be a new folder for every update."""
    if since is not None:
        late = messages.where(F.col("seen_at") > F.lit(since).cast("timestamp"))
        touched = late.select(utc_day("ts").alias("_day")).distinct()
        messages = messages.withColumn("_day", utc_day("ts")).join(touched, ["_day"], "left_semi")
    store.upsert(spark, path, au.daily_authors(messages), ["pair", "day"], ["day"], out, au.SUMMARY_SCHEMA)


def author_reach_periods(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct authors and exact posts per pair over the last 7, 30 and 90 days, for every
    day, from a table of daily summaries that is kept up to date."""
    out, messages = run_dir(spark, "author_reach_periods"), read_table(spark, root, "messages")
    known = messages.where(F.col("seen_at") <= F.lit(REFRESH_CUTOFF).cast("timestamp"))
    update_author_summaries(spark, f"{out}/authors", known, None, f"{out}/first")
    update_author_summaries(spark, f"{out}/authors", messages, REFRESH_CUTOFF, f"{out}/later")
    return au.reach_periods(store.read_table(spark, f"{out}/authors", schema=au.SUMMARY_SCHEMA))


def funding_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily funding carry per pair: settlements, summed rate and largest absolute rate."""
    f = (read_table(spark, root, "funding").where(F.col("funding_rate").isNotNull())
         .groupBy("pair", "ts").agg(F.max("funding_rate").alias("rate")))
    return (f.groupBy("pair", utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).cast("int").alias("settlements"), F.sum("rate").alias("funding_sum"),
                 F.max(F.abs("rate")).alias("max_abs_rate")))


"""TVL ingestion jobs: landed payloads in, snapshot tables and TVL reports out.

Each job takes the session and the folder holding the landed tables and returns a
DataFrame. Jobs that write tables write them into a fresh run folder under the
cluster's shared folder (`spark.checkpoint.dir`) and return what they read back.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.columns import epoch_ms, hour_start, utc_day, utc_month
from marketlake.operators import ingest as ing
from marketlake.operators import tvl
from marketlake.session import run_dir
from marketlake.settings import DEFAULT_CHAINS
from marketlake.sources import store
from marketlake.sources.tables import read_table

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("chain", T.StringType()), T.StructField("tvl_usd", T.DoubleType()),
    T.StructField("timestamp", T.LongType()), T.StructField("source", T.StringType()),
    T.StructField("day", T.DateType()),
])
OUTCOME_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()), T.StructField("chain", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("status", T.StringType()), T.StructField("tvl_usd", T.DoubleType()),
    T.StructField("source", T.StringType()),
])
LOG_SCHEMA = T.StructType([*OUTCOME_SCHEMA.fields, T.StructField("month", T.DateType())])


def write_snapshots(df: DataFrame, path: str) -> None:
    """Append snapshot rows partitioned by source and day; an empty frame writes nothing."""
    store.write_table(df, path, ["source", "day"], mode="append")


def read_snapshots(spark: SparkSession, path: str, source: str | None = None, days: tuple | None = None,
                   schema: T.StructType | None = SNAPSHOT_SCHEMA, layout: str = "partitioned") -> DataFrame:
    """Read snapshots back, pruned to one source and an inclusive day range, ordered by timestamp.
    Without a schema, the columns of all files are merged; added ones come last.

    `layout="daily_files"` reads the collector's older archive, `<source>/<YYYY-MM-DD>.parquet`.
    There a day's last rows may lie in the next day's file, so days come from the timestamps."""
    if layout == "daily_files":
        stored = T.StructType([f for f in SNAPSHOT_SCHEMA.fields if f.name != "day"])
        df = spark.read.schema(stored).parquet(f"{path}/{source or '*'}/*.parquet")
        df = df.withColumn("day", utc_day(F.timestamp_millis("timestamp")))
        low, high = days or (None, None)
        if low is not None:
            df = df.where(F.col("day") >= F.lit(low))
        if high is not None:
            df = df.where(F.col("day") <= F.lit(high))
        return df.orderBy("timestamp")
    df = store.read_table(spark, path, schema=schema, merge_schema=True,
                          where={"source": source, "day": days})
    names = [f.name for f in (schema or SNAPSHOT_SCHEMA).fields]
    added = [] if schema else [c for c in df.columns if c not in names]
    return df.select(*names, *added).orderBy("timestamp")


def import_archive(spark: SparkSession, archive: str, payloads: DataFrame, out: str,
                   chains: Sequence[str] = DEFAULT_CHAINS) -> DataFrame:
    """Copy the collector's archive of daily files into the snapshot table at `out`, append the
    snapshots of `payloads`, which the archive lacks, and return the whole table."""
    write_snapshots(read_snapshots(spark, archive, layout="daily_files"), out)
    write_snapshots(ing.ingest(payloads, chains=chains), out)
    return store.read_table(spark, out, schema=SNAPSHOT_SCHEMA).select(*ing.SNAPSHOT_COLUMNS)


def ingest_payloads(spark: SparkSession, payloads: DataFrame, out: str,
                    chains: Sequence[str] = DEFAULT_CHAINS, source: str = "chainstats",
                    shape: str | None = None) -> DataFrame:
    """One ingestion run over the payloads of `source`: append this run's `ok` polls as
    snapshots, add its new outcomes to the log, and return the snapshot table. The run's
    outcomes are written once and both tables are made from them. A payload landed twice
    gives two snapshots, but one outcome for each chain. `shape` names the body layout when the
    source has no registered one."""
    outcomes = ing.poll_outcomes(payloads.where(F.col("source") == source), chains, shape=shape)
    run, log = f"{out}/runs/{uuid.uuid4().hex}", f"{out}/outcomes"
    outcomes.write.parquet(run)
    outcomes = spark.read.schema(OUTCOME_SCHEMA).parquet(run)
    write_snapshots(ing.to_snapshots(outcomes), f"{out}/snapshots")
    new = outcomes.dropDuplicates(["payload_id", "chain"]).withColumn("month", utc_month("fetched_at"))
    if store.exists(spark, log):
        # A payload keeps its time, so a copy can only be logged in the months of this run's polls.
        months = [r["month"] for r in new.select("month").distinct().collect()]
        logged = store.read_table(spark, log, schema=LOG_SCHEMA, where={"month": months})
        new = new.join(logged.select("payload_id", "chain"), ["payload_id", "chain"], "left_anti")
    store.write_table(new.select(*OUTCOME_SCHEMA.names, "month"), log, ["month"])
    return store.read_table(spark, f"{out}/snapshots", schema=SNAPSHOT_SCHEMA).select(*ing.SNAPSHOT_COLUMNS)


def tvl_ingest(spark: SparkSession, root: str, chains: Sequence[str] = DEFAULT_CHAINS) -> DataFrame:
    """Landed chainstats payloads to typed chain snapshots, appended by source and day."""
    out = run_dir(spark, "tvl_ingest")
    return ingest_payloads(spark, read_table(spark, root, "payloads"), out, chains)


def tvl_poll_outcomes(spark: SparkSession, root: str, chains: Sequence[str] = DEFAULT_CHAINS) -> DataFrame:
    """One status per chainstats poll and requested chain, each payload counted once."""
    payloads = read_table(spark, root, "payloads").where(F.col("source") == "chainstats")
    return ing.poll_outcomes(payloads, chains).drop("source").distinct()


def ingest_sources(spark: SparkSession, payloads: DataFrame, out: str, transforms: dict | None = None,
                   chains: Sequence[str] = DEFAULT_CHAINS) -> DataFrame:
    """Each source's payloads through its own transform, unioned by name, written by source and
    day to the table at `out` and read back. A transform may add columns of its own."""
    rows = ing.ingest(payloads, transforms, chains)
    write_snapshots(rows, out)
    return store.read_table(spark, out, schema=rows.schema).select(*rows.columns)


def multi_source_ingest(spark: SparkSession, root: str, chains: Sequence[str] = DEFAULT_CHAINS) -> DataFrame:
    """Each source's own transform over its payloads, unioned by name and written by source and day."""
    return ingest_sources(spark, read_table(spark, root, "payloads"), f"{run_dir(spark, 'multi_source_ingest')}/snapshots",
                          chains=chains)


def snapshot_reload(spark: SparkSession, root: str, source: str = "chainstats", days: tuple | None = None,
                    split_at: str = "2025-04-15 00:00:00") -> DataFrame:
    """Two appends to one snapshot folder, the second with an added `poll_lag_ms`
    column, then a pruned read of one source and day range with both schemas merged."""
    out = run_dir(spark, "snapshot_reload")
    payloads = read_table(spark, root, "payloads")
    cut = F.lit(split_at).cast("timestamp")
    first = payloads.where(F.col("fetched_at") < cut)
    second = payloads.where(F.col("fetched_at") >= cut)
    write_snapshots(ing.ingest(first), f"{out}/snapshots")
    lag = F.col("timestamp") - epoch_ms(hour_start(F.timestamp_millis(F.col("timestamp"))))
    write_snapshots(ing.ingest(second).withColumn("poll_lag_ms", lag), f"{out}/snapshots")
    return read_snapshots(spark, f"{out}/snapshots", source=source, days=days, schema=None)


def chain_tvl_panel(spark: SparkSession, root: str) -> DataFrame:
    """Every successful poll of both sources as one row per listed chain."""
    return ing.chain_panel(read_table(spark, root, "payloads"))


def tvl_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid TVL of every chain per source."""
    return tvl.latest(chain_tvl_panel(spark, root))


def tvl_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily first, last, lowest and highest TVL of each chain per source."""
    return tvl.daily_summary(chain_tvl_panel(spark, root))


def tvl_day_change(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of each chain's closing TVL per source."""
    return tvl.day_change(tvl_daily_summary(spark, root))


def top_chains_daily(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k largest chains by closing TVL per day and source, with their share."""
    return tvl.top_chains(tvl_daily_summary(spark, root), k)


def source_tvl_diff(spark: SparkSession, root: str, tol: float = 0.02) -> DataFrame:
    """Hours where the two TVL sources disagree on a chain by more than `tol`."""
    return tvl.source_diff(chain_tvl_panel(spark, root), tol)


def poll_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of clock hours without a successful poll, per source."""
    return tvl.poll_gaps(ing.poll_health(read_table(spark, root, "payloads")))


def poll_health_daily(spark: SparkSession, root: str) -> DataFrame:
    """Poll outcome counts per source, day and status with rollup subtotals."""
    return tvl.poll_health_daily(ing.poll_health(read_table(spark, root, "payloads")))

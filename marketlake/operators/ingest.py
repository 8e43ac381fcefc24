"""TVL ingestion: payloads to poll outcomes, chain snapshots and the chain panel.

The ingestor polls a TVL endpoint, picks the requested chains from the response and
appends one snapshot row per chain and poll. Here the landed responses are a table:
every payload row is decoded in place (see `marketlake.sources.payloads`), every
requested chain is looked up with `array_position`, and the result is one outcome
row per payload and chain. Snapshots are the outcome rows whose status is `ok`, so
both tables always agree.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import epoch_ms, utc_day
from marketlake.settings import DEFAULT_CHAINS
from marketlake.sources.payloads import entry_array, first_entries, first_entry_index, http_ok, with_entries

SNAPSHOT_COLUMNS = ("chain", "tvl_usd", "timestamp", "source", "day")
PANEL_COLUMNS = ("payload_id", "source", "fetched_at", "chain", "pos", "tvl_usd")


def poll_status() -> F.Column:
    """Why a poll did or did not yield a snapshot, for one requested chain (`idx`, `entry`)."""
    return (F.when(~http_ok(), F.lit("http_error"))
            .when(~F.col("shape_ok"), F.lit("bad_json"))
            .when(F.col("idx") == 0, F.lit("chain_not_found"))
            .when(F.col("entry.tvl").isNull(), F.lit("bad_tvl"))
            .otherwise(F.lit("ok")))


def poll_outcomes(payloads: DataFrame, chains: Sequence[str] = DEFAULT_CHAINS, shape: str | None = None) -> DataFrame:
    """One row per payload row and requested chain: payload_id, chain, fetched_at,
    http_status, status, tvl_usd (the value for `ok`, else null) and source.

    The first object entry whose name equals the chain decides, even when its TVL is
    unusable; later entries are never inspected. Rows are not deduplicated. Bodies are
    read in their source's shape, or in `shape` when given."""
    requested = F.array(*[F.lit(c) for c in chains])
    df = (with_entries(payloads, shape=shape)
          .withColumn("chain", F.explode(requested))
          .withColumn("idx", F.when(F.col("shape_ok"), first_entry_index(F.col("chain"))).otherwise(F.lit(0)).cast("int"))
          .withColumn("entry", F.when(F.col("idx") > 0, F.try_element_at("entries", F.col("idx")))))
    status = poll_status()
    return df.select(
        "payload_id", "chain", "fetched_at", "http_status",
        status.alias("status"),
        F.when(status == "ok", F.col("entry.tvl")).alias("tvl_usd"),
        "source",
    )


def to_snapshots(outcomes: DataFrame) -> DataFrame:
    """Snapshot rows of the `ok` outcomes: chain, tvl_usd, epoch-ms timestamp, source, day."""
    return (outcomes.where(F.col("status") == "ok")
            .select("chain", "tvl_usd", epoch_ms("fetched_at").alias("timestamp"), "source",
                    utc_day("fetched_at").alias("day")))


def tvl_snapshots(payloads: DataFrame, chains: Sequence[str] = DEFAULT_CHAINS) -> DataFrame:
    """The transform of sources with a registered body layout: payload rows to snapshot rows."""
    return to_snapshots(poll_outcomes(payloads, chains))


# One transform per source; a new source registers its own function here.
SOURCE_TRANSFORMS: dict[str, Callable[[DataFrame, Sequence[str]], DataFrame]] = {
    "chainstats": tvl_snapshots,
    "ledgerlens": tvl_snapshots,
}


def union_snapshots(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name; columns missing on one side read as null."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def ingest(payloads: DataFrame, transforms: dict | None = None, chains: Sequence[str] = DEFAULT_CHAINS) -> DataFrame:
    """Hand each source's payloads, and no others, to its transform and union the results by
    name. Payloads of sources without a transform give no rows."""
    transforms = transforms or SOURCE_TRANSFORMS
    return union_snapshots(*[fn(payloads.where(F.col("source") == source), chains)
                             for source, fn in transforms.items()])


def chain_panel(payloads: DataFrame) -> DataFrame:
    """Every successful poll of every source flattened to one row per listed chain:
    payload_id, source, fetched_at, chain, pos, tvl_usd.

    Each payload_id counts once. The first object entry carrying a name decides for
    that name; it gives a row only when its value is a finite number. Copies are dropped
    after decoding, so no body is shuffled."""
    return chain_panel_rows(payloads).dropDuplicates(["payload_id", "source", "chain"])


def chain_panel_rows(payloads: DataFrame) -> DataFrame:
    """`chain_panel` of payload rows that are already unique (a stream drops copies itself)."""
    df = with_entries(payloads).where(http_ok() & F.col("shape_ok"))
    return (df.select("payload_id", "source", "fetched_at", F.explode(first_entries()).alias("e"))
            .where(F.col("e.tvl_usd").isNotNull())
            .select("payload_id", "source", "fetched_at",
                    F.col("e.chain").alias("chain"), F.col("e.pos").alias("pos"),
                    F.col("e.tvl_usd").alias("tvl_usd")))


def poll_health(payloads: DataFrame) -> DataFrame:
    """Per unique payload: source, fetched_at and status ('http_error', 'bad_json' or 'ok')."""
    df = payloads.withColumn("shape_ok", entry_array().isNotNull())
    status = (F.when(~http_ok(), F.lit("http_error"))
              .when(~F.col("shape_ok"), F.lit("bad_json"))
              .otherwise(F.lit("ok")))
    return df.select("payload_id", "source", "fetched_at", status.alias("status")).distinct()

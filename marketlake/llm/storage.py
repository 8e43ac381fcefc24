"""Staged tables: results that later steps read more than once, or that must survive lost executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.session import run_dir

#: Largest side, in bytes, that `join_checked` sends to every executor.
BROADCAST_LIMIT = 32 << 20


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write `df` to a fresh folder under the cluster's shared folder and read it back.

    The table cuts the lineage: a lost executor costs its own tasks only, and rows made
    by a non-deterministic step are fixed."""
    path = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_checked(left: DataFrame, right: DataFrame, on: str | list[str], how: str, row_bytes: Column | int,
                 limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Join with `right` broadcast if its rows, added up first, take at most `limit` bytes; a larger
    side is joined by a shuffle. `row_bytes` is a row's size. `right` should be staged."""
    size = right.agg(F.sum(row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes))).first()[0] or 0
    return left.join(F.broadcast(right) if size <= limit else right, on, how)

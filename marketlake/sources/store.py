"""Partitioned Parquet tables: append, replace, read back with pruning, and upsert.

Tables live in folders the caller names. Appends add files; a replace rewrites the
table; an upsert recomputes only the partitions its new rows touch, stages them,
and swaps them in with dynamic partition overwrite, so rows of other partitions are
never rewritten. This gives MERGE semantics on plain Parquet without a table format.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table's folder exists. A storage fault raises instead of looking like a missing table."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create an empty folder for a table that a stream reads before its first rows arrive."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "append") -> None:
    """Write `df` as Parquet partitioned by `partition_by`; `overwrite` replaces the table.

    Rows are rebalanced on the partition columns first, so each partition folder gets
    few files, and adaptive execution splits a hot partition over several tasks. An
    empty frame writes no data files and does not fail."""
    (df.hint("rebalance", *partition_by)
       .write.mode(mode)
       .option("partitionOverwriteMode", "static")
       .partitionBy(*partition_by)
       .parquet(path))


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
    (df.hint("rebalance", *partition_by)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               merge_schema: bool = False, where: dict | None = None) -> DataFrame:
    """Read a partitioned Parquet table. `where` maps a partition column to a value, a list
    of values, or a (low, high) inclusive tuple; these filters prune partition folders."""
    reader = spark.read.option("mergeSchema", str(merge_schema).lower())
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    for column, value in (where or {}).items():
        if value is None:
            continue
        if isinstance(value, tuple):
            low, high = value
            if low is not None:
                df = df.where(F.col(column) >= F.lit(low))
            if high is not None:
                df = df.where(F.col(column) <= F.lit(high))
        elif isinstance(value, (list, set, frozenset)):
            df = df.where(F.col(column).isin(list(value)))
        else:
            df = df.where(F.col(column) == F.lit(value))
    return df


def partition_name(columns: Sequence[str]) -> Column:
    """One text that names a row's partition; null values have a name too."""
    return F.to_json(F.struct(*columns))


def in_partitions(columns: Sequence[str], names: Sequence[str]) -> Column:
    """Whether a row lies in one of the partitions with these names; prunes partition folders.
    The condition is one flat list, so its depth and the time per folder don't grow with the number of names."""
    return partition_name(columns).isin(list(names))


def upsert(spark: SparkSession, path: str, updates: DataFrame, key: Sequence[str], partition_by: Sequence[str],
           staging: str, schema: T.StructType, merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> int:
    """Merge `updates` into the table at `path`, rewriting only the partitions they touch.

    `merge(current, updates)` returns the new content of the touched partitions; by
    default each update replaces the stored row with the same key or is inserted.
    The names of the touched partitions (days, or pairs and months, bounded by the table's span,
    not by its row count) are the only thing brought to the driver; they prune the read.
    Returns the number of rewritten partitions.

    The new content is complete in `staging` before the table changes. Calling this again
    with the same `staging` after a crash swaps that content in once more, so updates never
    count twice. Use a new `staging` folder for every batch of updates."""
    columns = [f.name for f in schema.fields]
    new_rows, merged_rows = f"{staging}/updates", f"{staging}/merged"
    staged = exists(spark, f"{merged_rows}/_SUCCESS")
    if not staged:
        updates.select(*columns).write.mode("overwrite").parquet(new_rows)
    updates = read_table(spark, new_rows, schema=schema)
    touched = [r[0] for r in updates.select(partition_name(partition_by)).distinct().collect()]
    if not touched:
        return 0
    if not staged:
        if exists(spark, path):
            current = read_table(spark, path, schema=schema).where(in_partitions(partition_by, touched))
        else:
            current = spark.createDataFrame([], schema)
        if merge is None:
            merged = current.join(updates.select(*key), list(key), "left_anti").unionByName(updates)
        else:
            merged = merge(current, updates)
        write_table(merged.select(*columns), merged_rows, partition_by, mode="overwrite")
    replace_partitions(read_table(spark, merged_rows, schema=schema).select(*columns), path, partition_by)
    return len(touched)

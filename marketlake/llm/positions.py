"""Consecutive positions for the rows of a large table, without sorting them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import stage


def with_positions(rows: DataFrame, job: str, group: str | None = None, order: Sequence[Column] = ()) -> DataFrame:
    """Add `position`, which counts the rows of each `group` from 0 in the order of `order`.

    Rows are sorted across tasks and numbered within each; a row for each task and group then
    tells how many come before. Without a group, all rows are counted together, and without
    an order in any. Rows equal in the order are told apart by nothing, so number them only if it
    doesn't matter which comes first."""
    if order:
        keys = ([F.col(group).asc()] if group else []) + list(order)
        rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The upper bits tell the task, the lower 33 the row in it.
    placed = stage(rows.withColumn("position_at", F.monotonically_increasing_id()), job)
    columns = [group] if group else []
    task = F.shiftright("position_at", 33).alias("position_task")
    runs = placed.groupBy(*columns, task).agg(F.count("*").alias("n"), F.min("position_at").alias("first"))
    before = Window.partitionBy(*columns).orderBy("position_task").rowsBetween(Window.unboundedPreceding, -1)
    shift = (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("position_shift")
    starts = runs.select(*columns, "position_task", shift)
    joined = placed.withColumn("position_task", task).join(starts, [*columns, "position_task"])
    return joined.select(*rows.columns, (F.col("position_at") + F.col("position_shift")).alias("position"))

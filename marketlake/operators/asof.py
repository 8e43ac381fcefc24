"""Point-in-time (as-of) join: each left row takes the latest right row at or before it.

Spark has no public as-of join, and an inequality join is quadratic per key. This one
is a union and a running window partitioned by key *and* time bucket, so a hot key is
spread over many tasks. Right rows sort before left rows on equal times, so matches
are inclusive, and a running `last(struct, ignorenulls)` carries the latest right row
to each left row. The right row travels as one struct, so a null value inside it stays
null instead of being filled from an older row. Right rows must be unique per key and
time.

A left row's match may lie in an earlier bucket:

- With a staleness limit no longer than a bucket, only the previous bucket can hold
  it, so right rows are also copied into the next bucket (a halo of one bucket).
- Without a limit, each left bucket is seeded with the latest right row of any
  earlier bucket, found by a small window over per-bucket right summaries.

Several right tables with the same key can be joined in one pass; each gets its own
struct column and its own running `last`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_SECONDS = {"hour": 3600, "day": 86_400, "week": 7 * 86_400}


@dataclass
class Right:
    """One right table of an as-of join: its time column, carried columns and output prefix."""
    df: DataFrame
    on: str
    cols: Sequence[str]
    prefix: str = ""
    time_alias: str | None = None
    name: str = field(default="")


def asof_join_many(left: DataFrame, rights: Sequence[Right], by: Sequence[str], left_on: str,
                   tolerance_seconds: float | None = None, bucket: str = "day") -> DataFrame:
    """Left rows with the carried columns of their backward, inclusive as-of match in
    every right table; null without a match or when older than `tolerance_seconds`."""
    by = list(by)
    left_fields = left.columns
    halo = tolerance_seconds is not None and tolerance_seconds <= _BUCKET_SECONDS[bucket]
    lt = left.withColumn("_time", F.col(left_on)).withColumn("_bucket", F.date_trunc(bucket, "_time"))
    left_buckets = lt.select(*by, "_bucket").distinct()
    names = [r.name or f"_m{i}" for i, r in enumerate(rights)]
    structs = {}
    right_rows = []
    for name, r in zip(names, rights):
        payload = F.struct(F.col(r.on).alias("_t"), *[F.col(c) for c in r.cols])
        rr = (r.df.select(*[F.col(k) for k in by], F.col(r.on).alias("_time"), payload.alias(name))
              .withColumn("_bucket", F.date_trunc(bucket, "_time")))
        structs[name] = rr.schema[name].dataType
        if halo:
            step = F.expr(f"INTERVAL 1 {bucket.upper()}")
            rr = rr.unionByName(rr.withColumn("_bucket", F.col("_bucket") + step))
            rr = rr.join(left_buckets, by + ["_bucket"], "left_semi")
        else:
            summary = (rr.groupBy(*by, "_bucket").agg(F.max_by(name, f"{name}._t").alias(name))
                       .withColumn("_s", F.lit(1)))
            needed = left_buckets.withColumn(name, F.lit(None).cast(structs[name])).withColumn("_s", F.lit(0))
            wb = Window.partitionBy(*by).orderBy("_bucket", "_s").rowsBetween(Window.unboundedPreceding, 0)
            seeds = (needed.unionByName(summary)
                     .withColumn("_seed", F.last(name, ignorenulls=True).over(wb))
                     .where((F.col("_s") == 0) & F.col("_seed").isNotNull())
                     .select(*by, "_bucket", F.col("_seed._t").alias("_time"), F.col("_seed").alias(name)))
            rr = rr.join(left_buckets, by + ["_bucket"], "left_semi").unionByName(seeds)
        right_rows.append((name, rr))

    def widen(df: DataFrame, side: int, own: str | None) -> DataFrame:
        cols = [F.col(k) for k in by] + [F.col("_bucket"), F.col("_time"), F.lit(side).alias("_side")]
        for c in left_fields:
            if c not in by:
                cols.append(F.col(c) if side == 1 else F.lit(None).cast(left.schema[c].dataType).alias(c))
        for n in names:
            cols.append(F.col(n) if n == own else F.lit(None).cast(structs[n]).alias(n))
        return df.select(*cols)

    rows = widen(lt, 1, None)
    for name, rr in right_rows:
        rows = rows.unionByName(widen(rr, 0, name))
    w = (Window.partitionBy(*by, "_bucket").orderBy("_time", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for n in names:
        rows = rows.withColumn(n, F.last(n, ignorenulls=True).over(w))
    matched = rows.where(F.col("_side") == 1)
    out = [F.col(c) for c in left_fields]
    for n, r in zip(names, rights):
        m = F.col(n)
        if tolerance_seconds is not None:
            age = F.unix_micros(F.col("_time")) - F.unix_micros(F.col(f"{n}._t"))
            m = F.when(age <= int(tolerance_seconds * 1e6), m)
        out.append(m.getField("_t").alias(r.time_alias or f"{r.prefix}{r.on}"))
        out += [m.getField(c).alias(f"{r.prefix}{c}") for c in r.cols]
    return matched.select(*out)


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_on: str, right_on: str,
              right_cols: Sequence[str], prefix: str = "", tolerance_seconds: float | None = None,
              bucket: str = "day") -> DataFrame:
    """As-of join with one right table; see `asof_join_many`."""
    return asof_join_many(left, [Right(right, right_on, right_cols, prefix)], by, left_on,
                          tolerance_seconds, bucket)

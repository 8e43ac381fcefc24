"""Order-book quality and distribution reports: spreads, delays, sizes and returns.

Quantiles use `percentile_approx`, a mergeable sketch: each task summarises its rows
and only the sketches are shuffled, so a pair holding a third of all rows costs no
more than any other. Its accuracy (rank error of 1/accuracy of the rows) is well
inside the 1% rank tolerance these reports allow, and every reported quantile is one
of the input values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import hour_start

ACCURACY = 10_000


def spread_bps(bid: str = "bid", ask: str = "ask") -> Column:
    b, a = F.col(bid), F.col(ask)
    return F.try_divide(a - b, (a + b) / 2) * 10_000


def quantile_columns(value: str | Column, qs: Sequence[float], names: Sequence[str]) -> list[Column]:
    v = F.col(value) if isinstance(value, str) else value
    sketch = F.percentile_approx(v, list(qs), ACCURACY)
    return [sketch[i].alias(n) for i, n in enumerate(names)]


def quantiles_by(df: DataFrame, key: str, value: str, qs: Sequence[float], names: Sequence[str],
                 extra: Sequence[Column] = ()) -> DataFrame:
    """Per key, approximate quantiles of `value` plus exact `extra` aggregates."""
    sketch = F.percentile_approx(F.col(value), list(qs), ACCURACY).alias("_q")
    out = df.groupBy(key).agg(*extra, sketch)
    return out.select(key, *[c for c in out.columns if c not in (key, "_q")],
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def hourly_spreads(quotes: DataFrame) -> DataFrame:
    """Per pair and hour: quotes, two-sided and crossed quotes, mean and widest spread."""
    two_sided = F.col("bid").isNotNull() & F.col("ask").isNotNull()
    crossed = two_sided & (F.col("bid") > F.col("ask"))
    spread = F.when(two_sided & ~crossed, spread_bps())
    return (quotes.groupBy("pair", hour_start("ts").alias("date"))
            .agg(F.count(F.lit(1)).alias("quotes"),
                 F.count(F.when(two_sided, 1)).alias("two_sided"),
                 F.count(F.when(crossed, 1)).alias("crossed"),
                 F.avg(spread).alias("mean_spread_bps"),
                 F.max(spread).alias("max_spread_bps")))


def spread_quantiles(quotes: DataFrame) -> DataFrame:
    """Median and 95th percentile of each pair's two-sided, uncrossed spread."""
    usable = quotes.where(F.col("bid").isNotNull() & F.col("ask").isNotNull() & (F.col("bid") <= F.col("ask")))
    return quantiles_by(usable.withColumn("spread_bps", spread_bps()), "pair", "spread_bps", [0.5, 0.95],
                        ["p50", "p95"], [F.count(F.lit(1)).alias("rows")])

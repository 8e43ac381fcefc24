"""Exponential moving averages and the EMA crossover signals.

The EMA is a recursion, e_t = e_(t-1) + a * (x_t - e_(t-1)), stepping once per row,
and crossover signals compare two EMAs exactly, ties included (a flat price keeps both
EMAs equal, and any rounding difference would invent a cross). So the recursion runs
as written, in order, per key: `applyInPandas` over the key's rows of an already
aggregated bar table. A key's group is its bar history (one row per hour, 8,760 a
year), which is bounded by the time span and not by the trade volume behind it;
the raw data is reduced to bars by skew-proof aggregations before this step.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _alpha(span: float) -> float:
    return 2.0 / (span + 1.0)


def ema_values(x: np.ndarray, span: float) -> np.ndarray:
    """The EMA recursion over one ordered series, seeded with its first value."""
    a = _alpha(span)
    out = np.empty(len(x), dtype=float)
    e = None
    for i, v in enumerate(x):
        e = float(v) if e is None else e + a * (float(v) - e)
        out[i] = e
    return out


def ema(df: DataFrame, spans: dict[str, float], key: Sequence[str] = ("pair",), order: str = "open_time",
        value: str = "close", with_previous: bool = False) -> DataFrame:
    """Add one EMA column per entry of `spans` (column name -> span) over `value`,
    per `key` in `order`. With `with_previous`, also add `<name>_prev` (the previous
    row's EMA, null on a key's first row) and `_first` (true on a key's first row)."""
    key = list(key)
    names = list(spans)
    fields = list(df.schema.fields) + [T.StructField(n, T.DoubleType()) for n in names]
    if with_previous:
        fields += [T.StructField(f"{n}_prev", T.DoubleType()) for n in names]
        fields.append(T.StructField("_first", T.BooleanType()))
    schema = T.StructType(fields)

    def per_key(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        x = pdf[value].to_numpy(dtype=float)
        for n in names:
            pdf[n] = ema_values(x, spans[n])
        if with_previous:
            for n in names:
                pdf[f"{n}_prev"] = pdf[n].shift(1)
            pdf["_first"] = np.arange(len(pdf)) == 0
        return pdf[[f.name for f in fields]]

    return df.groupBy(*key).applyInPandas(per_key, schema)


def crossings(fast: str, slow: str) -> tuple[Column, Column]:
    """Whether the EMA column `fast` crosses above `slow` (enter) or below it (exit); false on
    a key's first row and never null. Needs the columns that `ema` adds `with_previous`."""
    f, s, fp, sp = F.col(fast), F.col(slow), F.col(f"{fast}_prev"), F.col(f"{slow}_prev")
    return (F.coalesce(~F.col("_first") & (f > s) & (fp <= sp), F.lit(False)),
            F.coalesce(~F.col("_first") & (f < s) & (fp >= sp), F.lit(False)))


def crossover_signals(bars: DataFrame, fast: float = 12, slow: float = 26, key: Sequence[str] = ("pair",),
                      order: str = "open_time") -> DataFrame:
    """EMA crossover: enter when the fast EMA crosses above the slow one, exit on the
    opposite cross; both false on a key's first row and never null."""
    df = ema(bars, {"ema_fast": fast, "ema_slow": slow}, key=key, order=order, with_previous=True)
    enter, exit_ = crossings("ema_fast", "ema_slow")
    return (df.withColumn("enter_long", enter).withColumn("exit_long", exit_)
            .drop("_first", "ema_fast_prev", "ema_slow_prev"))

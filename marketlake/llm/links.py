"""Connected components of a link table.

Tasks replace the links they hold, at most `AT_ONCE` each, by a spanning forest. Once one task can
hold all links that are left, its forest is the result. Until then, alternating stars link each
node's neighbours to the smallest of them, which is a partial aggregate and a join on the node;
adaptive execution splits a hub's rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import stage

MAX_ROUNDS = 60
AT_ONCE = 1 << 20


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links a-b as (node, smallest node of its component), without the smallest ones themselves."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        open_links = low < high
        if not open_links.any():
            break
        np.minimum.at(label, high[open_links], low[open_links])
        while (label[label] != label).any():
            label = label[label]
    rest = label != np.arange(len(nodes))
    return nodes[rest], nodes[label[rest]]


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    high = low = np.zeros(0, np.int64)
    for batch in batches:
        high, low = forest(np.append(high, batch.column(0).to_numpy()), np.append(low, batch.column(1).to_numpy()))
    yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(low)], names=["high", "low"])


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).unionAll(
        links.select(F.col("low").alias("u"), F.col("high").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("high").agg(F.min("low").alias("m"))
    moved = links.join(least, "high").where("low > m").select(F.col("low").alias("high"), F.col("m").alias("low"))
    return moved.unionAll(least.select("high", F.col("m").alias("low")))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Rows (node, component) for every node of a link between different nodes that isn't the
    smallest of its component; `component` is that smallest node. Both are longs. Nodes that
    are absent are their own component; an empty link table gives no rows."""
    links = links.select(F.greatest(a, b).cast("long").alias("high"), F.least(a, b).cast("long").alias("low"))
    links = stage(links.where("high > low"), "components")
    seen = None
    for _ in range(MAX_ROUNDS):
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        tasks = -(-now[0] // AT_ONCE)
        if tasks > 1 and now != seen:
            contracted = links.repartition(tasks).mapInArrow(_forests, "high long, low long")
            links = stage(_small_star(_large_star(contracted).distinct()).distinct(), "components")
            seen = now
            continue
        if tasks == 1:
            links = stage(links.coalesce(1).mapInArrow(_forests, "high long, low long"), "components")
        return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")

"""Nearest neighbours by an LSH forest: sorted arrays of long hash strings.

Each tree hashes a vector to a string of `BITS` signs of random projections. Strings are kept
sorted, so the vectors that share a prefix with a query are a slice. A query descends to its
longest matching prefixes and then ascends in all trees at once, one bit at a time, scoring
what the slices add. It stops once a vector as near as its k-th best so far would have
been met with probability `sure`: near neighbours end the search early, and a query without any
near neighbour ascends further.

The index is split into shards of about `SHARD` vectors, each with its own forest. Every block
of queries visits every shard, and the best of all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import stage
from marketlake.llm.vectors import matrix, usable

TREES = 64
BITS = 24
SHARD = 8192
SEED = 7


class Forest:
    """The hash strings of some vectors, sorted for each tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS):
        self.planes = np.random.default_rng(SEED).normal(size=(vectors.shape[1], trees * bits)).astype(np.float32)
        self.trees, self.bits = trees, bits
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=0, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, 0)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        signs = vectors.astype(np.float32) @ self.planes > 0
        return signs.reshape(len(vectors), self.trees, self.bits) @ (1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64))

    def slices(self, strings: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query and tree, the slice of vectors that share its first `depth` bits."""
        low = strings >> (self.bits - depth) << (self.bits - depth)
        high = low + (1 << (self.bits - depth))
        return tuple(np.stack([np.searchsorted(self.sorted[:, t], x[:, t]) for t in range(self.trees)], 1) for x in (low, high))

    def search(self, query: np.ndarray, unit: np.ndarray, k: int, sure: float, skip: np.ndarray) -> list[np.ndarray]:
        """For each query, the rows of `unit` met until the search may stop. skip: rows that don't count, or -1."""
        strings, met = self.strings(query), [np.zeros(0, np.int64)] * len(query)
        waiting = np.arange(len(query))
        for depth in range(self.bits, -1, -1):
            low, high = self.slices(strings[waiting], depth)
            enough = (high - low).sum(1) > k
            done = []
            for i in np.flatnonzero(enough) if depth else range(len(waiting)):
                q, mark = waiting[i], np.zeros(len(unit), bool)
                for t in range(self.trees):
                    mark[self.order[low[i, t]:high[i, t], t]] = True
                if skip[q] >= 0:
                    mark[skip[q]] = False
                rows = np.flatnonzero(mark)
                met[q] = rows
                if len(rows) >= k:
                    kth = np.partition(unit[rows] @ query[q], len(rows) - k)[len(rows) - k]
                    together = 1 - np.arccos(np.clip(kth / np.linalg.norm(query[q]), -1, 1)) / np.pi  # for each bit
                    if 1 - (1 - together ** depth) ** self.trees >= sure:
                        done.append(i)
            waiting = np.delete(waiting, done)
            if not len(waiting):
                break
        return met


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, sure: float = 0.93, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The `k` nearest rows found for each query by cosine, its own row excepted: `query_id`, `rank`,
    `id`, `score`; ties go to the smaller id, and fewer rows come back if there are fewer.

    `is_query` picks the queries among the rows. Vectors that are null, empty, zero, of another
    length than most, or that hold null or non-finite numbers take no part, nor do rows
    without an id. Rows that repeat an id are one vector, the first by its content. Other columns are ignored."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows, dim = usable(rows, "vector")
    rows = rows.where("usable and id is not null").groupBy("id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query"))
    rows = stage(rows, "hash_forest")
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = max(1, -(-total // SHARD)), max(1, -(-asked // SHARD))

    def spread(part: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return part.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "id": [], "score": []}
        if len(index) and len(queries):
            ids, asked = index["id"].to_numpy(), queries["id"].to_numpy()
            x, q = matrix(index["vector"].combine_chunks(), dim), matrix(queries["vector"].combine_chunks(), dim)
            norms, unit = np.linalg.norm(x, axis=1), x / np.linalg.norm(x, axis=1, keepdims=True)
            place = {v: n for n, v in enumerate(ids.tolist())}
            skip = np.array([place.get(v, -1) for v in asked.tolist()])
            for n, rows in enumerate(Forest(unit).search(q, unit, k, sure, skip)):
                if len(rows) > k:  # rounding apart, only these can be among the best
                    near = unit[rows] @ q[n]
                    rows = rows[near >= np.partition(near, len(near) - k)[len(near) - k] - 1e-9 * np.linalg.norm(q[n])]
                score = (x[rows] * q[n]).sum(1) / (norms[rows] * np.linalg.norm(q[n]))
                best = np.lexsort((ids[rows], -score))[:k]
                out["query_id"].append(np.full(len(best), asked[n]))
                out["id"].append(ids[rows][best])
                out["score"].append(score[best])
        return pa.table({name: np.concatenate([np.zeros(0, np.float64 if name == "score" else np.int64), *parts])
                         for name, parts in out.items()})

    index, queries = spread(rows, "shard", shards, "block", blocks), spread(rows.where("is_query"), "block", blocks, "shard", shards)
    found = index.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInArrow(
        search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

"""Near-duplicate embeddings by a subspace pigeonhole join.

Two unit vectors with cosine c lie at squared distance 2 - 2c. Rotated to their principal axes,
vectors are split into `BLOCKS` low-dimensional blocks, each with a share of the squared
distance in proportion to its variance. A pair within the whole distance is within the share of
at least one block, so one range join per block finds every pair.

A range join puts vectors into cells along the block's main axis, as wide as the range, and
compares each cell with itself and the next. Cells are cut into tiles of bounded size, and a
task compares two tiles. Candidates are verified on the original vectors in double precision.
A pair that several blocks find counts in the first of them, so nothing has to be
deduplicated, and tasks return counts and spanning forests instead of pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.links import connected_components, forest
from marketlake.llm.storage import stage
from marketlake.llm.vectors import matrix, usable

BLOCKS = 4
#: Most vectors of a tile, on average. A vector is sent to every tile that its own is compared with,
#: so tiles twice as large halve what is shuffled.
TILE = 32768
#: Rows and columns compared at a time: their distances fit a processor's cache.
SIDE = 512
#: Beyond one of so many pairs, a product of all rows and columns is faster than one for each pair, and smaller.
FEW = 256


def _axes(classes: DataFrame, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Principal axes of the unit vectors (columns) and the mean square along each."""
    def run(batches):
        total = np.zeros((dim, dim))
        for batch in batches:
            unit = matrix(batch.column(0), dim)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            total += unit.T @ unit
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dim * dim)), pa.array(total.ravel())], names=["cell", "x"])
    total = np.zeros(dim * dim)
    for cell, x in classes.select("vector").mapInArrow(run, "cell long, x double").groupBy("cell").agg(F.sum("x")).collect():
        total[cell] = x
    spread, axes = np.linalg.eigh(total.reshape(dim, dim) / max(np.trace(total.reshape(dim, dim)), 1e-300))
    return axes[:, ::-1], np.maximum(spread[::-1], 0)


def _products(rows: np.ndarray, x: np.ndarray, y: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Dot products of `rows[x[i]]` and `rows[y[j]]`."""
    if len(i) * FEW > len(x) * len(y):
        return (rows[x] @ rows[y].T)[i, j]
    return np.einsum("ij,ij->i", rows[x[i]], rows[y[j]])


def _links(classes: DataFrame, dim: int, least: float) -> DataFrame:
    """(node, n, root) from each comparison of tiles: rows linked with a class directly, and the
    smallest class that the comparison links it with."""
    axes, spread = _axes(classes, dim)
    blocks = [np.arange(k, dim, BLOCKS) for k in range(min(BLOCKS, dim))]  # each has one of the main axes
    budget = [2 * (1 - least) * max(spread[b].sum(), 1e-9) / sum(max(spread[x].sum(), 1e-9) for x in blocks) + 1e-12 for b in blocks]
    width = [float(np.sqrt(b)) * (1 + 1e-9) for b in budget]

    def cells(batches):
        for batch in batches:
            unit = matrix(batch.column(1), dim)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            for k, block in enumerate(blocks):
                cell = np.floor(unit @ axes[:, block[0]] / width[k]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.full(len(batch), k, np.int32)), pa.array(cell)],
                                                 names=["node", "block", "cell"])
    placed = stage(classes.select("node", "vector").mapInArrow(cells, "node long, block int, cell int"), "near_vectors")
    # A block has at most 2 / width + 2 cells, whatever the number of vectors.
    tiles = {(r["block"], r["cell"]): -(-r["n"] // TILE) for r in placed.groupBy("block", "cell").agg(F.count("*").alias("n")).collect()}
    numbered, first = {}, 0
    for key in sorted(tiles):
        numbered[key], first = range(first, first + tiles[key]), first + tiles[key]

    def routes(batches):
        """Every pair of tiles that a row takes part in; `side` tells in which role."""
        for batch in batches:
            node, block, cell = (c.to_numpy() for c in batch.columns)
            for key in set(zip(block.tolist(), cell.tolist())):
                rows = node[(block == key[0]) & (cell == key[1])]
                own, after = numbered[key], numbered.get((key[0], key[1] + 1), range(0))
                before = numbered.get((key[0], key[1] - 1), range(0))
                tile = own.start + (rows.view(np.uint64) % np.uint64(len(own))).astype(np.int64)
                for t in own:
                    part = rows[tile == t]
                    pairs = [(t, u, 0) for u in [*range(t, own.stop), *after]] + [(u, t, 1) for u in [*before, *range(own.start, t)]]
                    for low, high, side in pairs:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(part), *(pa.array(np.full(len(part), x, np.int32)) for x in (key[0], low, high, side))],
                            names=["node", "block", "low", "high", "side"])

    def compare(table: pa.Table) -> pa.Table:
        side, k = table["side"].to_numpy(), table["block"][0].as_py()
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        unit = matrix(table["vector"].combine_chunks(), dim)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        parts = [unit @ axes[:, block] for block in blocks[:k + 1]]
        sizes = [(p * p).sum(1) for p in parts]
        same = table["low"][0].as_py() == table["high"][0].as_py()
        a = np.flatnonzero(side == 0)
        b = a if same else np.flatnonzero(side == 1)

        n, ends = np.zeros(len(node), np.int64), [(np.zeros(0, np.int64),) * 2]

        def link(x: np.ndarray, y: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
            """Count the links among the pairs of `x[i]` and `y[j]` that no earlier block finds."""
            chosen = _products(unit, x, y, i, j) >= least
            i, j = i[chosen], j[chosen]
            for block in range(k + 1):
                within = sizes[block][x[i]] + sizes[block][y[j]] - 2 * _products(parts[block], x, y, i, j) <= budget[block]
                chosen = within if block == k else ~within
                i, j = i[chosen], j[chosen]
            i, j = x[i], y[j]
            np.add.at(n, i, copies[j])
            np.add.at(n, j, copies[i])
            ends.append(forest(node[i], node[j]))

        # One product gives all squared distances; single precision only preselects, with a margin.
        p, size, one = parts[k], sizes[k][:, None], np.ones((len(unit), 1))
        left, right = np.hstack([-2 * p, size, one]).astype(np.float32)[a], np.hstack([p, one, size]).astype(np.float32)[b].T
        for top in range(0, len(a), SIDE):
            x, few = a[top:top + SIDE], [(np.zeros(0, np.int64),) * 2]
            for start in range(top if same else 0, len(b), SIDE):
                y = b[start:start + SIDE]
                near = left[top:top + SIDE] @ right[:, start:start + SIDE] <= np.float32(budget[k] + 1e-5)
                i, j = np.divmod(np.flatnonzero(near), len(y))
                if same and start == top:
                    i, j = i[i < j], j[i < j]
                if len(i) * FEW > near.size:
                    link(x, y, i, j)
                elif len(i):
                    few.append((i, j + start))
            link(x, b, *(np.concatenate(f) for f in zip(*few)))
        high, low = forest(*(np.concatenate(e) for e in zip(*ends)))
        root = dict(zip(high.tolist(), low.tolist()))
        hit = np.flatnonzero(n)
        return pa.table({"node": node[hit], "n": n[hit], "root": pa.array([root.get(x, x) for x in node[hit].tolist()], pa.int64())})

    routed = placed.mapInArrow(routes, "node long, block int, low int, high int, side int")
    return routed.join(classes, "node").groupBy("low", "high").applyInArrow(compare, "node long, n long, root long")


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9) -> DataFrame:
    """One row per input row: `id`, `n_links` (other rows at cosine `least` or more), `component_id`
    (smallest id reachable by links, its own included) and `kept` (whether that is its own).

    Vectors that are null, empty, zero, of another length than most, or that hold null or
    non-finite numbers link with nothing. Equal vectors are compared once. Repeated rows link
    with each other. Rows without an id count as links but have no component of their own. Other columns
    are ignored; an empty table gives an empty one."""
    # Single precision stays as it is until tasks compute with it: half as much to shuffle.
    kind = vectors.select(F.col(vector_col)).dtypes[0][1]
    vector = F.col(vector_col).cast(kind if kind == "array<float>" else "array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    rows, dim = usable(rows, "vector")
    keyed = rows.select("id", F.when(F.col("usable"), F.xxhash64("vector")).alias("node"), "vector")
    classes = stage(keyed.where("node is not null").groupBy("node").agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")), "near_vectors")
    found = stage(_links(classes.select("node", "copies", "vector"), dim, least), "near_vectors")
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    roots = connected_components(found, "node", "root")
    rooted = classes.select("node", "first", "copies").join(roots, "node", "left").join(counts, "node", "left").select(
        "node", "first", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    facts = rooted.join(smallest, "root").select("node", "n_links", "component_id")
    return keyed.select("id", "node").join(facts, "node", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"))

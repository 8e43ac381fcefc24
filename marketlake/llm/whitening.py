"""Whitening of embeddings with distributed block matrices.

Vectors are put on a grid of whole numbers, so that sums are exact and equal vectors can be
told. Each different vector counts once in the statistics and is projected once. Centred rows
are indexed into blocks of a `BlockMatrix`; the product of its transpose with itself is the
scatter matrix, whose eigenvectors are found on the Spark driver, as it has only one row per
dimension. A second product, with the whitening matrix, projects all rows.

`BlockMatrix` deals its blocks out by their place in a grid, and a matrix with a single column
of blocks would use few tasks, however many rows it has. So blocks are laid out in a square:
block g, one of at most side * side, has the coordinates g // side and g % side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.positions import with_positions
from marketlake.llm.storage import stage
from marketlake.llm.vectors import matrix

#: Steps of the grid in a unit, and what is added so that its numbers are positive.
STEPS, OFFSET = 64, 1_000_000
#: Rows of a block. Large tables have higher blocks, as the Spark driver plans a product block by block.
BLOCK_ROWS, MOST_BLOCKS = 512, 1 << 20
#: Directions with a smaller share of the largest variance have none but rounding.
NO_VARIANCE = 1e-12
BLOCK = "block long, data binary"


def _to_blocks(rows: DataFrame, centred: Column, height: int, dim: int) -> DataFrame:
    """The centred vectors as blocks of doubles, each in the row that its `position` names. The last
    block is filled up with zeros, which add nothing to a scatter matrix."""
    def fill(key: tuple, table: pa.Table) -> pa.Table:
        block = np.zeros((height, dim))
        block[np.asarray(table["row"])] = matrix(table["vector"].combine_chunks(), dim)
        return pa.table({"block": [key[0].as_py()], "data": [block.tobytes()]})
    placed = rows.select(F.floor(F.col("position") / height).alias("block"), (F.col("position") % height).alias("row"),
                         centred.alias("vector"))
    return stage(placed.groupBy("block").applyInArrow(fill, BLOCK), "whitening")


def _laid_out(blocks: DataFrame, height: int, width: int, across: int, down: int, place: Callable[[int], tuple[int, int]]) -> BlockMatrix:
    """The blocks as a matrix that is `down` blocks high and `across` blocks wide."""
    each: RDD = blocks.rdd.map(lambda b: (place(b["block"]), DenseMatrix(height, width, np.frombuffer(b["data"]), isTransposed=True)))
    return BlockMatrix(each, height, width, down * height, across * width)


def _scatter(blocks: DataFrame, height: int, width: int, side: int) -> np.ndarray:
    """The transpose of all rows times the rows. Each block is multiplied with itself alone, as it shares its
    row of the grid with no other, and the products are spread over the square."""
    left = _laid_out(blocks, height, width, side, side * side, lambda g: (g, g // side))
    right = _laid_out(blocks, height, width, side, side * side, lambda g: (g, g % side))
    return left.transpose().multiply(right).blocks.map(lambda b: b[1].toArray()).treeReduce(add)


def _project(blocks: DataFrame, height: int, width: int, side: int, projection: np.ndarray) -> DataFrame:
    """All rows times a matrix, as blocks again."""
    kept = projection.shape[1]
    square = _laid_out(blocks, height, width, side, side, lambda g: (g // side, g % side))
    context = blocks.sparkSession.sparkContext
    once = context.parallelize(range(side), min(side, context.defaultParallelism)).map(
        lambda k: ((k, k), DenseMatrix(width, kept, projection.ravel(order="F"))))
    found = square.multiply(BlockMatrix(once, width, kept, side * width, side * kept))
    return stage(found.blocks.map(lambda b: (b[0][0] * side + b[0][1], b[1].toArray().tobytes())).toDF(BLOCK), "whitening")


def _to_rows(blocks: DataFrame, height: int, width: int) -> DataFrame:
    """(position, whitened) of every row of the blocks."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch["block"].to_pylist(), batch["data"]):
                values = pa.FixedSizeListArray.from_arrays(np.frombuffer(data.as_buffer()), width).cast(pa.list_(pa.float64()))
                place = pa.array(block * height + np.arange(height))
                yield pa.RecordBatch.from_arrays([place, values], names=["position", "whitened"])
    return blocks.mapInArrow(spread, "position long, whitened array<double>")


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per input row: `id`, `n` (different vectors), `deviation` (squared distance from the
    mean, on the grid and times n squared, exact), `whitened` (the first `components` components, each with
    mean 0 and variance 1 over the different vectors), `explained` (each one's share of the
    variance) and `identity_error` (largest difference between the covariance of the components, measured
    after projection, and the identity).

    Rows are left out if their vector is null, empty, of another length than most, or holds null
    or non-finite numbers. Zero vectors and rows without an id stay, and repeated rows
    come back as often as they occur. A component without variance, as when there are fewer different
    vectors than components, is null and doesn't count in the error. An empty table gives
    an empty one. Other columns are ignored."""
    spark, vector = vectors.sparkSession, F.col("vector")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sizes = rows.groupBy(F.size(vector).alias("size")).count().where("size > 0").orderBy(F.desc("count"), "size").first()
    dim = sizes["size"] if sizes else 1
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    grid = F.transform(vector, lambda c: F.floor(c * STEPS) + OFFSET)
    rows = rows.where((F.size(vector) == dim) & finite).select("id", grid.alias("x"))
    fit = with_positions(rows.select("x").distinct(), "whitening")
    n, last, *sums = fit.agg(F.count("*"), F.max("position"), *(F.sum(F.col("x")[k]) for k in range(dim))).first()
    if not n:
        return spark.createDataFrame([], "id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, "
                                         "identity_error double")

    # n * x - sum is a whole number, so dividing it last loses nothing to the offset.
    far = F.zip_with("x", F.array(*(F.lit(s) for s in sums)), lambda x, s: x * n - s)
    height = max(BLOCK_ROWS, last // MOST_BLOCKS + 1)
    side = int(np.ceil(np.sqrt(last // height + 1)))
    blocks = _to_blocks(fit, F.transform(far, lambda d: d / F.lit(float(n))), height, dim)
    spread, axes = np.linalg.eigh(_scatter(blocks, height, dim, side) / n)
    spread, axes = spread[::-1], axes[:, ::-1]
    kept = min(components, dim)
    varies = spread[:kept] > NO_VARIANCE * max(spread[0], 0)
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, spread[:kept], 1)), 0)
    share = np.maximum(spread[:kept], 0) / max(np.maximum(spread, 0).sum(), 1e-300)

    projected = _project(blocks, height, dim, side, axes[:, :kept] * scale)
    error = float(np.abs(_scatter(projected, height, kept, side) / n - np.diag(varies.astype(float))).max())
    shown = F.array(*(F.col("whitened")[k] if varies[k] else F.lit(None).cast("double") for k in range(kept)))
    wide = F.transform(far, lambda d: d.cast("decimal(19,0)"))
    deviation = F.aggregate(wide, F.lit(0).cast("decimal(38,0)"), lambda so_far, d: (so_far + d * d).cast("decimal(38,0)"))
    facts = stage(fit.join(_to_rows(projected, height, kept), "position").select("x", deviation.alias("deviation"), shown.alias("whitened")), "whitening")
    return rows.join(facts, "x").select(
        "id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*(F.lit(float(s)) for s in share)).alias("explained"), F.lit(error).alias("identity_error"))

"""Reading embedding columns in tasks, and telling which vectors can be compared."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix(column: pa.Array, dim: int) -> np.ndarray:
    """A list column of vectors of `dim` numbers as a new matrix of doubles."""
    return np.array(column.flatten(), np.float64).reshape(-1, dim)


def usable(rows: DataFrame, vector_col: str) -> tuple[DataFrame, int]:
    """Add `usable`: whether a vector has the most frequent length, only finite numbers and not only
    zeros. Also returns that length (1 for a table without vectors)."""
    vector = F.col(vector_col)
    sizes = rows.groupBy(F.size(vector).alias("size")).count().where("size > 0").orderBy(F.desc("count"), "size").first()
    dim = sizes["size"] if sizes else 1
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = (F.size(vector) == dim) & finite & F.exists(vector, lambda x: x != 0)
    return rows.withColumn("usable", F.coalesce(good, F.lit(False))), dim

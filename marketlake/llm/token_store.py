"""Token ids of a corpus in binary segments, in document order, with Elias-Fano boundaries.

A store is a folder of Parquet files, so any storage that Spark reaches can hold it. Each row
is a segment: the concatenated ids of consecutive documents, in 16 bits if the vocabulary
allows it and else in 32, the ends of the documents as an `OffsetList`, and their own ids.
Segments hold about `SEGMENT` ids; a document is never split. `part` and `segment` order them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.offsets import OffsetList
from marketlake.llm.pieces import library_encoder
from marketlake.llm.words import slices

SEGMENT = 1 << 20
SCHEMA = "part int, segment int, width int, n_ids long, ids binary, ends binary, doc_ids binary, known binary"


def _segment(number: int, ids: list[bytes], docs: list[int | None]) -> pa.RecordBatch:
    tokens = np.frombuffer(b"".join(ids), "<u4")
    width = 2 if not len(tokens) or tokens.max() < 1 << 16 else 4
    ends = np.cumsum([len(x) // 4 for x in ids])
    known = np.array([d is not None for d in docs])
    row = [TaskContext.get().partitionId(), number, width, len(tokens), tokens.astype(f"<u{width}").tobytes(),
           OffsetList.encode(ends).to_bytes(), np.array([d or 0 for d in docs], "<i8").tobytes(), np.packbits(known).tobytes()]
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)],
                                      names=[x.split()[0] for x in SCHEMA.split(", ")])


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text with the tokenizer file `tokenizer`, add `end_id`, and write a new store.

    Documents lie in ascending order of their id; rows that share one are ordered by a hash
    of their text, and rows without one come last. Null and empty texts have the end id
    only. An empty table makes an empty store. Other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, end = library_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        number, size, ids, owners = 0, 0, [], []
        for batch in batches:
            for a, b in slices(batch.column(1), 1 << 22):
                for doc, tokens in zip(batch.column(0).slice(a, b - a).to_pylist(), cache.ids(batch.column(1).slice(a, b - a))):
                    ids.append(tokens + end)
                    owners.append(doc)
                    size += len(tokens) // 4 + 1
                    if size >= SEGMENT:
                        yield _segment(number, ids, owners)
                        number, size, ids, owners = number + 1, 0, [], []
        if ids:
            yield _segment(number, ids, owners)
    order = [F.col("id").asc_nulls_last(), F.xxhash64("text").asc()]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, SCHEMA)
         .write.option("compression", "zstd").parquet(path))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: `id`, `start` (ids of all documents before it) and `ids`
    (little-endian unsigned 32-bit integers, the end id included)."""
    segments = spark.read.schema(SCHEMA).parquet(path)
    sizes = segments.select("part", "segment", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))  # a row for each writing task
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_ids").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(parts, "part").select(
        "part", "segment", (F.col("part_start") + F.coalesce(F.sum("n_ids").over(inside), F.lit(0))).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                ends = OffsetList(row["ends"]).all()
                begins = np.append(0, ends[:-1])
                docs = np.frombuffer(row["doc_ids"], "<i8")
                known = np.unpackbits(np.frombuffer(row["known"], np.uint8), count=len(docs)).astype(bool)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, mask=~known), pa.array(row["start"] + begins),
                     pa.array([tokens[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary())], names=["id", "start", "ids"])
    return segments.join(starts, ["part", "segment"]).select(
        "start", "width", "ids", "ends", "doc_ids", "known").mapInArrow(run, "id long, start long, ids binary")

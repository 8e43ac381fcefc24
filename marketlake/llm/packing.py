"""Packing documents into as few token sequences as possible.

Texts are encoded and cut into pieces of at most `capacity` tokens. Only the number of pieces
of each length matters for the plan, so the plan is made on that histogram, which has at most
`capacity` entries for any corpus. First comes Martello and Toth's dominance reduction: for the
longest piece left, if one small set of pieces is at least as good as any other set that
shares its sequence, that set is fixed. What remains is packed best-fit, longest first. Equal
sets are planned once and repeated.

Spark then numbers the pieces of each length and looks up the place of every number.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.pieces import ROOM, library_encoder
from marketlake.llm.storage import stage
from marketlake.llm.words import slices

Plan = list[tuple[int, tuple[int, ...]]]


def reduce_dominated(counts: dict[int, int], capacity: int) -> tuple[Plan, dict[int, int]]:
    """Fix sets of pieces that some best packing has, longest piece first. Returns them with their
    number of repeats, and the pieces that are left.

    A piece is fixed with the longest piece that fits beside it, if that fills the sequence or
    if no two or more others that fit beside it are longer together."""
    left = {length: n for length, n in counts.items() if n > 0}
    lengths, fixed = sorted(left), []
    for long in sorted(left, reverse=True):
        while long in left:
            room = capacity - long
            others = lengths[:bisect_left(lengths, room + 1)]
            spare = {x: left[x] - (x == long) for x in others}
            if others and others[-1] == long and not spare[long]:
                others.pop()
            best = others[-1] if others else None
            if best is not None and best != room and not _outweighs(best, others, spare, room):
                break
            group = (long,) if best is None else (long, best)
            times = left[long] // 2 if best == long else min(left[x] for x in group)
            fixed.append((times, group))
            for x in group:
                left[x] -= times
            for x in set(group):
                if not left[x]:
                    del left[x]
                    lengths.remove(x)
    return fixed, left


def _outweighs(best: int, others: list[int], spare: dict[int, int], room: int) -> bool:
    """Whether no several pieces that fit in `room` together are longer than `best`."""
    smallest = [x for x in others[:4] for _ in range(min(spare[x], 3))][:3]
    if len(smallest) < 2 or sum(smallest[:2]) > room:
        return True
    if len(smallest) == 3 and sum(smallest) <= room:
        return False
    for k, x in enumerate(others):
        at = bisect_left(others, room - x + 1) - 1
        if at == k and spare[x] < 2:
            at -= 1
        if at >= 0 and x + others[at] > best:
            return False
    return True


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Put pieces, longest first, into the fullest sequence that has room; equal sequences are
    filled together."""
    open_at: dict[int, Plan] = {}  # by the room that is left
    rooms: list[int] = []

    def put(times: int, group: tuple[int, ...], room: int) -> None:
        if room not in open_at:
            open_at[room] = []
            insort(rooms, room)
        open_at[room].append((times, group))

    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(n, capacity // length)
                put(n // each, (length,) * each, capacity - each * length)
                n %= each
                continue
            room = rooms[at]
            times, group = open_at[room].pop()
            if not open_at[room]:
                del open_at[room]
                rooms.pop(at)
            filled = min(times, n)
            if times > filled:
                put(times - filled, group, room)
            put(filled, (*group, length), room - length)
            n -= filled
    return [entry for room in rooms for entry in open_at[room]]


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """Sets of piece lengths, each with the number of sequences that hold it."""
    fixed, left = reduce_dominated(counts, capacity)
    return fixed + best_fit(left, capacity)


def _slots(plan: Plan) -> dict[str, np.ndarray]:
    """The places of the plan: from piece number `first` of a length on, each next piece has the
    next sequence from `sequence` on and the same offset. Sorted by length and number."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for times, group in plan:
        offset = 0
        for length in group:
            rows.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("length", "first", "sequence", "offset"), table.T))


def tokenize_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str = "doc_id",
                    text_col: str = "text", room: int = ROOM) -> DataFrame:
    """Pieces of at most `capacity` tokens: `id`, `piece`, `start` (the document's tokens before it),
    `length` and `ids`. `block` and `nth` number the pieces of each length within a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, end = library_encoder(tokenizer, room), np.array([end_id], "<u4").tobytes()
        seen, block = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            for a, b in slices(batch.column(1), room // 2):
                rows = []
                for doc, ids in zip(batch.column(0).slice(a, b - a).to_pylist(), cache.ids(batch.column(1).slice(a, b - a))):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at:at + 4 * capacity]
                        rows.append((doc, piece, at // 4, len(part) // 4, part, block, int(seen[len(part) // 4])))
                        seen[len(part) // 4] += 1
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=["id", "piece", "start", "length", "ids", "block", "nth"])
        pa.default_memory_pool().release_unused()  # the worker lives on
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        run, "id long, piece int, start long, length long, ids binary, block int, nth long")


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, id_col: str = "doc_id",
         text_col: str = "text", room: int = ROOM) -> DataFrame:
    """One row per piece: `id`, `piece`, `start`, `length`, `ids` (little-endian unsigned 32-bit
    integers), `sequence_id`, and `offset`, its place in the sequence.

    A document is its ids by the tokenizer file `tokenizer` and then `end_id`; only longer ones
    than `capacity` are cut. Null and empty texts are the end id alone. Repeated rows are
    packed as often as they occur. An empty table gives an empty one. Other columns are ignored.
    `room` bounds the characters of text that a Python worker remembers."""
    pieces = stage(tokenize_pieces(docs, tokenizer, end_id, capacity, id_col, text_col, room), "packing")
    counts = stage(pieces.groupBy("block", "length").agg(F.count("*").alias("n")), "packing")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(plan_sequences(histogram, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        # A slot's key is its length and its first number; a piece's slot is the last one not after it.
        top = 1 << 48
        at = np.searchsorted(slots["length"] * top + slots["first"], length.to_numpy() * top + number.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": slots["sequence"][at] + number.to_numpy() - slots["first"][at],
                             "offset": slots["offset"][at]})

    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("block", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    placed = pieces.join(bases, ["block", "length"]).withColumn("at", place("length", F.col("base") + F.col("nth")))
    return placed.select("id", "piece", "start", "length", "ids", "at.sequence_id", "at.offset")

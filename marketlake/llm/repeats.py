"""Removal of long passages that an earlier document already has, by recompression.

A repeated passage is a run of `window` consecutive words that also starts in a document with
a smaller id. The search follows recompression: in each round, names are dealt to a left and a
right side, and every left name followed by a right one becomes one symbol with a name of its own,
so texts shrink into sequences of higher symbols. A name is a hash of what it stands for and its side
follows from the name, so all tasks of a Spark job give equal passages the same interior
symbols without sharing a dictionary. Equal neighbours never pair; a run of them is named once at the end.

Why no repeat is missed: two copies of a window can differ in one symbol at each end per round.
After `ROUNDS` rounds, `_common(window)` words of identical symbols are left. Each span
of `_span(window)` words marks its smallest symbol and names it with the `CONTEXT` words that
begin there. All of these lie in what is common, so both copies have a mark of the same name.

Marks that occur under more than one id reveal where repeats can be. Only windows that touch one
are then named and grouped by Spark, which verifies repeats word for word (up to collisions
of 64-bit names) and finds the smallest id that has each window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import join_checked, stage
from marketlake.llm.words import mix, powers, slices, word_names
from marketlake.llm.workers import free

ROUNDS = 3
#: Words that name a mark, at least as many as a symbol can have.
CONTEXT = 10
_PAIR = np.uint64(0xD6E8FEB86659FD93)
_WORD = np.uint64(0x2545F4914F6CDD1D)
_BACK = np.uint64(pow(int(_WORD), -1, 1 << 64))


def _common(window: int) -> int:
    """Words of a window whose symbols are sure to agree between two copies after all rounds."""
    return window - 2 * (2 ** ROUNDS - 1)


def _span(window: int) -> int:
    return _common(window) - CONTEXT + 1


def phrases(names: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Names of sequences of words, from their first word to the one before `stop`."""
    # The sum of name * _WORD**place over the words, moved to the start of the first one.
    total = np.append(np.uint64(0), np.cumsum(mix(names) * powers(len(names), _WORD), dtype=np.uint64))
    return mix((total[stop] - total[first]) * powers(len(names), _BACK)[first])


def recompress(names: np.ndarray, text: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """Name pairs for some rounds. `text` tells which text a word belongs to. Returns the name, first
    word and text of each final symbol."""
    start = np.arange(len(names))
    for level in range(rounds):
        left = (mix(names + np.uint64(level + 1)) & np.uint64(1)).astype(bool)
        joined = np.append(False, left[:-1] & ~left[1:] & (text[1:] == text[:-1]))  # with the symbol before it
        heads = np.flatnonzero(~joined)
        pairs = np.flatnonzero(joined)
        names = names.copy()
        names[pairs - 1] = mix(names[pairs - 1] * _PAIR + names[pairs])
        names, start, text = names[heads], start[heads], text[heads]
    return names, start, text


def marks(names: np.ndarray, text: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """The marks of word sequences: (name, first word, word after the last, text)."""
    if not len(names):
        return names, *(np.zeros(0, np.int64),) * 3
    name, start, owner = recompress(names, text)
    least, where = name.copy(), np.arange(len(name))
    for k in range(1, min(_span(window), len(name))):
        reach = (start[k:] < start[:-k] + _span(window)) & (owner[k:] == owner[:-k])
        if not reach.any():
            break
        better = np.flatnonzero(reach & (name[k:] < least[:-k]))
        least[better], where[better] = name[better + k], better + k
    chosen = np.unique(where)
    start, owner = start[chosen], owner[chosen]
    stop = np.minimum(start + CONTEXT, np.searchsorted(text, owner, side="right"))
    name = phrases(names, start, stop)
    # A run of equal marks is one.
    heads = np.flatnonzero(np.append(True, (name[1:] != name[:-1]) | (owner[1:] != owner[:-1])))
    return name[heads], start[heads], stop[np.append(heads[1:], len(name)) - 1], owner[heads]


def _named(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of the texts: first text, word names, text of each word, first word of each text."""
    for a, b in slices(texts, 1 << 18):
        names, counts = word_names(texts.slice(a, b - a))
        yield a, names, np.repeat(np.arange(len(counts)), counts), np.cumsum(counts) - counts


def _marks_of(docs: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            free()
            rows, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for a, names, text, first in _named(batch.column(2)):
                name, start, stop, owner = marks(names, text, window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name.view(np.int64)), pa.array(rows[a + owner]), pa.array(ids[a + owner]),
                     pa.array(_packed(start - first[owner], stop - first[owner]))], names=["name", "row", "id", "place"])
    return docs.select("row", "id", "text").mapInArrow(run, "name long, row long, id long, place long")


def _windows_of(docs: DataFrame, window: int) -> DataFrame:
    """Named windows that touch one of the word ranges of their row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids, ranges = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3)
            for a, names, text, first in _named(batch.column(2)):
                n = len(names) - window + 1
                if n <= 0:
                    continue
                part = ranges.slice(a, len(first))
                owner = np.repeat(np.arange(len(part)), np.asarray(pc.list_value_length(part)))
                low, high = _unpacked(np.asarray(part.flatten()))
                edge = np.zeros(len(names) + 1, np.int64)
                np.add.at(edge, first[owner] + np.maximum(low - window + 1, 0), 1)
                np.add.at(edge, first[owner] + high, -1)
                wanted = np.flatnonzero((np.cumsum(edge)[:n] > 0) & (text[:n] == text[window - 1:]))
                if not len(wanted):
                    continue
                name = phrases(names, wanted, wanted + window)
                start, owner = wanted - first[text[wanted]], a + text[wanted]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name.view(np.int64)), pa.array(rows[owner]), pa.array(ids[owner]),
                     pa.array(_packed(start, start + window))], names=["name", "row", "id", "place"])
    return docs.select("row", "id", "text", "ranges").mapInArrow(run, "name long, row long, id long, place long")


def _packed(first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A range of words as one sortable number."""
    return (first.astype(np.int64) << 32) | stop


def _unpacked(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return places >> 32, places & 0xFFFFFFFF


def _union(places: np.ndarray) -> np.ndarray:
    """The fewest ranges that cover the same words."""
    first, stop = _unpacked(np.sort(places))
    reach = np.maximum.accumulate(stop)
    heads = np.flatnonzero(np.append(True, first[1:] > reach[:-1]))
    return _packed(first[heads], reach[np.append(heads[1:], len(first)) - 1])


def _shared(found: DataFrame) -> DataFrame:
    """Rows whose name occurs under several ids, with the smallest of these as `least`."""
    names = found.groupBy("name").agg(F.min("id").alias("least"), F.max("id").alias("most"))
    # Staged, so that the join can split the rows of a very frequent name over tasks.
    return found.join(stage(names.where("least < most").select("name", "least"), "repeats"), "name")


def _ranges(found: DataFrame) -> DataFrame:
    """(row, ranges): the words that a row's places cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = [_union(np.asarray(places.values)) for places in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ranges, pa.list_(pa.int64()))], names=["row", "ranges"])
    places = found.groupBy("row").agg(F.collect_list("place").alias("places"))
    return stage(places.mapInArrow(run, "row long, ranges array<long>"), "repeats")


def _cutter(window: int):
    """A function of columns (text, is a copy, ranges) that removes the ranges, or all words of a copy."""
    kind = "struct<text: string, n_words: long, n_removed: long>"

    @F.arrow_udf(kind)
    def cut(texts: pa.Array, copies: pa.Array, all_ranges: pa.Array) -> pa.Array:
        kept_texts, words, removed = [], [], []
        for text, copy, ranges in zip(texts.to_pylist(), copies.to_pylist(), all_ranges.to_pylist()):
            parts = (text or "").encode().split()
            gone = [(r >> 32, r & 0xFFFFFFFF) for r in ranges or []]
            if copy and len(parts) >= window:
                gone = [(0, len(parts))]
            if gone:
                kept, at = [], 0
                for first, stop in [*gone, (len(parts), len(parts))]:
                    kept += parts[at:first]
                    at = stop
                text = b" ".join(kept).decode()
            kept_texts.append(text)
            words.append(len(parts))
            removed.append(sum(stop - first for first, stop in gone))
        return pa.StructArray.from_arrays([pa.array(kept_texts, pa.string()), pa.array(words, pa.int64()),
                                           pa.array(removed, pa.int64())], names=["text", "n_words", "n_removed"])
    return cut


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """All columns of `docs`, with repeated words removed from the text, and `n_words` before and
    `n_removed`, which replace columns of these names.

    A word goes if a window of `window` words that covers it also starts in a document with a
    smaller id. Texts that lose nothing stay as they are; else the kept words are joined by
    one space. Rows that share an id count as one document and don't remove each other's
    words; rows without an id neither lose words nor cause removals; null texts stay null. An
    empty table gives an empty one."""
    if _span(window) < 1:
        raise ValueError("window is too short for the number of rounds")
    # The caller's columns travel in one struct, so none clashes with those of this module.
    rows = docs.select(F.struct("*").alias("doc")).select(
        "doc", F.col("doc")[id_col].cast("long").alias("id"), F.col("doc")[text_col].alias("text")).withColumn("print", F.md5("text"))
    # Of whole copies, only those with the smallest id are searched.
    copies = rows.where("id is not null").groupBy("print").agg(F.min("id").alias("least"), F.max("id").alias("most"))
    copies = stage(copies.where("print is not null and least < most").select("print", "least"), "repeats")
    marked = join_checked(rows, copies, "print", "left", 100).select(
        "doc", "id", "text", F.xxhash64("id", "print").alias("row"), F.coalesce(F.col("id") > F.col("least"), F.lit(False)).alias("copy"))
    first = marked.where("not copy and id is not null and text is not null").select("row", "id", "text")

    ranges_bytes = 64 + 8 * F.size("ranges")
    spots = _ranges(_shared(stage(_marks_of(first, window), "repeats")))
    windows = stage(_windows_of(join_checked(first, spots, "row", "inner", ranges_bytes), window), "repeats")
    gone = _ranges(_shared(windows).where("id > least"))
    cut = join_checked(marked, gone, "row", "left", ranges_bytes).select("doc", _cutter(window)("text", "copy", "ranges").alias("cut"))
    kept = [F.col("cut.text").alias(c) if c == text_col else F.col("doc")[c].alias(c)
            for c in docs.columns if c not in ("n_words", "n_removed")]
    return cut.select(*kept, "cut.n_words", "cut.n_removed")

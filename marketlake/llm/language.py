"""Language identification by prediction by partial matching.

Each language gets a byte context tree of order `ORDER`: after the bytes seen before it, a byte is
predicted from the longest context in which it was seen, and every step to a shorter
context costs that context's escape probability (method C). Once trained, the counts are
frozen, so a text's code length under a language is a sum over its bytes, and all bytes of many
texts are looked up at once. The language that encodes a text in the fewest bits is its own.

Letters are lower-cased; other characters than letters separate words and count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.words import slices
from marketlake.llm.workers import keep

ORDER = 3
#: Most different training texts of a language, chosen by a hash of their text.
SAMPLE = 1000
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Sparse counts of (language, context, byte): cells[k] of languages[owner[k]] was seen n[k] times."""

    languages: tuple[str, ...]
    owner: bytes
    cells: bytes
    n: bytes


def _letters(text: Column) -> Column:
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "), F.lit(" "))


def _cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte with a full context: context and byte as one number, and its text."""
    data = [t.as_py().encode() for t in texts]
    symbols, ends = np.frombuffer(b"".join(data), np.uint8), np.cumsum([len(d) for d in data])
    cell = np.zeros(max(0, len(symbols) - ORDER), np.int64)
    for k in range(ORDER + 1):
        cell = cell << 8 | symbols[k:k + len(cell)]
    text = np.searchsorted(ends, np.arange(len(symbols)), side="right")
    inside = text[ORDER:] == text[:len(cell)]
    return cell[inside], text[ORDER:][inside]


def train(docs: DataFrame, text_col: str = "text", label_col: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Learn from at most `sample` different texts of each label; rows without text or label are left out."""
    rows = docs.select(F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text")).where(
        "label is not null and text is not null")
    rows = rows.withColumn("rank", F.xxhash64("text"))
    # Hashes below a limit for each label leave little more than the sample to be ranked. Copies count once.
    counts = rows.select("label", "rank").distinct().groupBy("label").count().collect()
    limits = [(F.lit(r["label"]), F.lit(int(min(1.0, 1.3 * sample / r["count"]) * (1 << 32)))) for r in counts]
    limit = F.create_map(*(x for pair in limits for x in pair))[F.col("label")] if limits else F.lit(0)
    rows = rows.where(F.pmod("rank", F.lit(1 << 32)) < limit).dropDuplicates(["label", "rank"])
    chosen = rows.withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy("rank"))).where(
        F.col("rank") <= sample).select("label", _letters(F.col("text")).alias("text"))
    texts = chosen.groupBy("label", F.spark_partition_id().alias("part"), F.pmod(F.xxhash64("text"), F.lit(64)).alias("slice")).agg(
        F.concat_ws("", F.collect_list("text")).alias("text")).select("label", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                cells, n = np.unique(_cells(batch.column(1).slice(k, 1))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([batch.column(0)[k].as_py()] * len(n), pa.string()),
                                                  pa.array(cells), pa.array(n)], names=["label", "cell", "n"])

    counted = texts.mapInArrow(count, "label string, cell long, n long").groupBy("label", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(counted["label"].unique()))
    owner = counted["label"].map({label: k for k, label in enumerate(languages)})
    return LanguageModel(languages, owner.to_numpy(np.int32).tobytes(), counted["cell"].to_numpy(np.int64).tobytes(),
                         counted["n"].to_numpy(np.int64).tobytes())


#: For each order: sorted cells that any language has seen with each language's bits for them, and
#: sorted contexts with each language's bits for escaping from them.
Tables = list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of some numbers in a sorted list, and whether they are there."""
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


def code_lengths(tables: Tables, cells: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Bits that each language spends on each text, whose bytes are given by `_cells`."""
    if not tables:
        return 8.0 * np.bincount(text, minlength=texts)[None]
    known, bits, contexts, escapes = tables[-1]
    at, hit = _find(known, cells)
    out = np.stack([np.bincount(text[hit], row[at[hit]], texts) for row in bits])
    if not hit.all():  # no language has seen these bytes here
        cells, text = cells[~hit], text[~hit]
        at, hit = _find(contexts, cells >> 8)
        out = out + np.stack([np.bincount(text[hit], row[at[hit]], texts) for row in escapes])
        out = out + code_lengths(tables[:-1], cells & (1 << 8 * (len(tables) - 1)) - 1, text, texts)
    return out


def code_tables(model: LanguageModel) -> Tables:
    """The context trees of all languages, from the empty context to the longest."""
    owner, cells, n = (np.frombuffer(x, t) for x, t in ((model.owner, np.int32), (model.cells, np.int64), (model.n, np.int64)))
    tables: Tables = []
    for order in range(ORDER + 1):
        known, place = np.unique(cells & (1 << 8 * (order + 1)) - 1, return_inverse=True)
        contexts, context = np.unique(known >> 8, return_inverse=True)
        below = np.broadcast_to(code_lengths(tables, known & (1 << 8 * order) - 1, np.arange(len(known)), len(known)),
                                (len(model.languages), len(known)))
        bits, escapes = [], []
        for k in range(len(model.languages)):
            counts = np.bincount(place[owner == k], n[owner == k], len(known))
            kinds = np.bincount(context, counts > 0, len(contexts))
            seen = np.bincount(context, counts, len(contexts)) + kinds
            escapes.append(np.log2(np.where(seen > 0, seen, 1) / np.where(seen > 0, kinds, 1)))
            bits.append(np.where(counts > 0, np.log2(np.maximum(seen[context], 1) / np.maximum(counts, 1)), escapes[k][context] + below[k]))
        tables.append((known, np.array(bits, np.float32), contexts, np.array(escapes, np.float32)))
    return tables


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All columns of `docs` with `lang_pred` and `score`, which replace columns of these names.

    `score` is the probability of the language given the text if all languages are equally
    likely. Null texts, texts without a letter and all texts of a model without languages are `und` with score 0."""
    @F.arrow_udf("struct<best: int, score: double>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = keep(model, lambda: code_tables(model))
        for texts in batches:
            best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for a, b in slices(texts, 1 << 18):
                spent = code_lengths(tables, *_cells(texts.slice(a, b - a)), b - a).T
                best.append(spent.argmin(1))
                score.append(1 / np.exp2(np.maximum(spent.min(1, keepdims=True) - spent, -1000)).sum(1))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(best).astype(np.int32)), pa.array(np.concatenate(score))],
                                             names=["best", "score"])
        pa.default_memory_pool().release_unused()  # the worker lives on

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    if not model.languages:
        return docs.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    names = F.array(*map(F.lit, model.languages))
    known = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    guess = found(_letters(F.coalesce(text_col, F.lit(""))))
    rows = docs.select(*kept, F.struct(guess.alias("at"), known.alias("known")).alias("lang_pred"))
    at, known = F.col("lang_pred.at"), F.col("lang_pred.known")
    return rows.select(*kept, F.when(known, F.get(names, at["best"])).otherwise(UNKNOWN).alias("lang_pred"),
                       F.when(known, at["score"]).otherwise(0.0).alias("score"))

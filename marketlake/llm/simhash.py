"""Near-duplicate documents by SimHash and a generalised pigeonhole search.

Each text gets a 64-bit fingerprint: bit i is set if it is set in over half of the hashes of
the text's word shingles. Texts whose fingerprints differ in at most `distance` bits are
linked. The search splits the bits into groups of correlated bits and gives group i a
threshold t_i with sum(t_i) = distance - groups + 1. Two linked fingerprints then differ by
at most t_i bits within some group i, so probing each group's values within its threshold
finds every link. A dynamic programme picks the thresholds (-1 skips a group) that lead to
the fewest candidates, estimated from the bit statistics of all fingerprints. Candidates are
verified on all 64 bits inside the join.

Only distinct fingerprints are searched, so exact copies cost nothing, and one fingerprint has
a bounded number of neighbours however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.links import connected_components
from marketlake.llm.storage import join_checked, stage
from marketlake.llm.workers import free

BITS = 64
SEED = 42
#: Shingles hashed and counted at a time.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The unsigned fingerprint of one text: lower-case A-Z, words between ASCII white space,
    shingles of `shingle` words with repeats (fewer words: one shingle), XXH64 with seed 42.
    Null, empty and blank texts give 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total, ones = len(words) - size + 1, np.zeros(BITS, np.int64)
    for start in range(0, total, CHUNK):
        part = words[start:start + CHUNK + size - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.dtype("<u8"))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of each text; its 64 bits are held in a signed long."""
    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        free()
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))
    return run(text)


def _bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both bits i and j set (64 x 64)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy()).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(both.ravel())],
                                         names=["cell", "n"])
    cells = prints.select("fingerprint").mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n")).collect()
    both = np.zeros(BITS * BITS)
    for cell, n in cells:
        both[cell] = n
    return prints.count(), both.reshape(BITS, BITS)


def group_bits(rows: int, both: np.ndarray, groups: int) -> list[list[int]]:
    """Split the bits into equal groups, each grown from its first free bit by the free bits
    that correlate most with it."""
    p = np.diag(both) / max(rows, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(both / max(rows, 1) - np.outer(p, p)) / np.outer(spread, spread)
    free, out = list(range(BITS)), []
    for g in range(groups):
        size, group = len(free) // (groups - g), [free.pop(0)]
        while len(group) < size:
            best = max(free, key=lambda b: related[b, group].mean())
            group.append(best)
            free.remove(best)
        out.append(sorted(group))
    return out


def allocate(rows: int, both: np.ndarray, parts: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """Thresholds per group that sum to distance - groups + 1 at the least estimated work:
    rows probed plus candidate pairs, taking bits as independent."""
    rows = max(rows, 1)
    p = np.diag(both) / rows
    total = distance - len(parts) + 1
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in parts:
        within, cost = np.zeros(distance + 2), {-1: 0.0}
        within[0] = 1.0
        for differs in (2 * p * (1 - p))[part]:
            within[1:] = within[1:] * (1 - differs) + within[:-1] * differs
            within[0] *= 1 - differs
        for t in range(distance + 1):
            probes = sum(comb(len(part), k) for k in range(t + 1))
            cost[t] = rows * (probes + 1.0) + rows * rows / 2 * within[:t + 1].sum()
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (so_far, chosen) in best.items():
            for t, c in cost.items():
                if spent + t not in step or so_far + c < step[spent + t][0]:
                    step[spent + t] = (so_far + c, [*chosen, t])
        best = step
    return best[total]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def close_pairs(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in 1 to `distance` bits."""
    rows, both = _bit_counts(prints)
    plans = []
    for groups in range(1, distance + 2):
        parts = group_bits(rows, both, groups)
        plans.append((*allocate(rows, both, parts, distance), parts))
    _, thresholds, parts = min(plans, key=lambda plan: plan[0])
    index, probe = [], []
    for g, (part, t) in enumerate(zip(parts, thresholds)):
        if t < 0:
            continue
        mask = sum(1 << b for b in part)
        value = F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))
        index.append(F.struct(F.lit(g).alias("g"), value.alias("value")))
        flips = [sum(1 << b for b in bits) for k in range(t + 1) for bits in combinations(part, k)]
        probe += [F.struct(F.lit(g).alias("g"), value.bitwiseXOR(F.lit(_signed(f))).alias("value")) for f in flips]

    def keys(structs: list, name: str) -> DataFrame:
        return prints.select(F.col("fingerprint").alias(name), F.explode(F.array(*structs)).alias("key")).select(
            name, "key.g", "key.value")

    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return keys(probe, "a").join(keys(index, "b"), ["g", "value"]).where((F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def _rooted(docs: DataFrame, id_col: str, text_col: str, shingle: int, distance: int) -> DataFrame:
    """The rows of `near_duplicates` with `root`, the smallest fingerprint of the component. Unlike
    the smallest id, which unrelated texts can share, it belongs to one component only."""
    marked = stage(docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"),
                               fingerprints(F.col(text_col), shingle).alias("fingerprint")), "simhash")
    classes = stage(marked.groupBy("fingerprint").agg(F.min("id").alias("first")), "simhash")
    roots = connected_components(close_pairs(classes, distance), "a", "b")
    rooted = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return marked.join(rooted.join(smallest, "root").select("fingerprint", "component", "root"), "fingerprint").select(
        "id", "text_hash", "fingerprint", "component", "root")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """One row per input row: `id`, `text_hash` (XXH64 of the text), `fingerprint` (signed long) and
    `component`, the smallest id reachable by links, its own included.

    Null and empty texts have fingerprint 0 and link like any other. Repeated rows give
    repeated results. Rows with a null id get the component of their fingerprint, which is null
    if no row that it links with has an id. Other columns are ignored; an empty table gives an
    empty one."""
    return _rooted(docs, id_col, text_col, shingle, distance).drop("root")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """The rows of `docs` without near-duplicates: of each component, the one with the smallest id.
    Of rows that repeat it, one stays. Rows without an id go if any row that they link with has one."""
    found = stage(_rooted(docs, id_col, text_col, shingle, distance), "simhash")
    kept = found.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "text_hash")).alias("row"))
    # Hashes of (id, text), since the caller's columns may have any name.
    kept = stage(kept.select(F.xxhash64("row.id", "row.text_hash").alias("kept_row")), "simhash")
    key = F.xxhash64(F.col(id_col).cast("long"), F.xxhash64(text_col))
    rows = docs.select(F.struct("*").alias("doc"), key.alias("kept_row"))
    repeated = found.groupBy("id", "text_hash").count().where("count > 1").limit(1).count()
    rows = join_checked(rows, kept, "kept_row", "left_semi", 32)
    return (rows.dropDuplicates(["kept_row"]) if repeated else rows).select("doc.*")

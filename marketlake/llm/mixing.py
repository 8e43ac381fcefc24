"""Mixing overlapping sources to target weights by a min-cost flow.

Documents are summed up by membership pattern, the set of sources that a document belongs to.
A flow then routes the words of each pattern to the quotas of its sources. Taking a document
once costs nothing, a second time costs more, and each further time more still, so the flow
repeats as few words as possible. Only the patterns' sums reach the Spark driver: a row for each
pattern, whatever the number of documents.

Each pattern then gives whole documents: all of them as often as its flow covers it, and once
more those that come first in a seeded order, until the rest of its flow is used up. The last one is
chosen by its size, so that the words taken come as near as they can.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import join_checked, stage

#: To find where a flow ends, the seeded order of 63 bits is cut in 2 ** CUT_BITS buckets again and again; only
#: the last bucket is sorted. CUTS has the lower bits that each cut leaves aside.
CUT_BITS = 10
CUTS = (53, 43, 33)

Source = str | None
Pattern = tuple[Source, ...]


def share_out(total: Fraction, sizes: Mapping[Source, int], weights: Mapping[Source, int], most: int) -> dict[Source, Fraction]:
    """Words for each source: `total` by weight, but at most `most` times a source's size. What a full
    source leaves is shared by the others in the same way."""
    found, open_sources = {}, {s for s in sizes}
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if total * weights[s] > most * sizes[s] * weight}
        if not full:
            return found | {s: total * weights[s] / weight for s in open_sources}
        for s in full:
            found[s] = Fraction(most * sizes[s])
            total -= found[s]
        open_sources -= full
    return found


def route(sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], most: int) -> dict[Pattern, dict[Source, int]]:
    """Words that each pattern gives to each of its sources: as much of the quotas as can be met with
    at most `most` uses of a word, and with as few repeats as possible.

    A path's cost is that of the repeat it begins with, since no shortest path comes back to the
    start. So the cheapest flow is found by allowing one more use at a time and
    filling the quotas as far as that goes."""
    flow = {p: dict.fromkeys(p, 0) for p in sizes}
    members = {s: [p for p in sizes if s in flow[p]] for s in quotas}
    missing = dict(quotas)
    for uses in range(1, most + 1):
        spare = {p: uses * n - sum(flow[p].values()) for p, n in sizes.items()}
        for start in sizes:
            while spare[start] > 0:
                # Breadth first: a pattern may give to its sources, and a source may give back what it has.
                came: dict = {("pattern", start): None}
                queue, end = deque(came), None
                while queue and end is None:
                    kind, at = here = queue.popleft()
                    if kind == "source" and missing[at] > 0:
                        end = here
                    ahead = [("source", s) for s in at] if kind == "pattern" else [("pattern", p) for p in members[at] if flow[p][at] > 0]
                    for node in ahead:
                        if node not in came:
                            came[node] = here
                            queue.append(node)
                if end is None:
                    break
                way = [end]
                while came[way[-1]] is not None:
                    way.append(came[way[-1]])
                steps = list(zip(way[1:], way))  # from the second node of each pair to the first, last step first
                amount = min([spare[start], missing[end[1]], *(flow[b][a] for (kind, a), (_, b) in steps if kind == "source")])
                for (kind, a), (_, b) in steps:
                    if kind == "pattern":
                        flow[a][b] += amount
                    else:
                        flow[b][a] -= amount
                spare[start] -= amount
                missing[end[1]] -= amount
    return flow


def mix(docs: DataFrame, members: Column, size: Column, quotas: Mapping[Source, int], most: int = 2, seed: int = 0,
        id_col: str = "doc_id") -> DataFrame:
    """One row per input row: `id`, `size`, `sources` (those of its sources that have a quota, sorted) and
    `copies`, how often the mix takes it, which is at most `most` times.

    `members` are the names of a document's sources, null being a name like any other, and `quotas`
    the words wanted of each. The same ids, sizes and seed give the same mix, however the rows are
    stored. Of rows that share id and size, any may be taken. Null sizes count as 0. An empty table gives
    an empty one."""
    named = F.array(*(F.lit(q).cast("string") for q in sorted(quotas, key=lambda q: (q is None, q or "")))).cast("array<string>")
    # Without its sign bit, a hash sorts as its upper bits do.
    rows = stage(docs.select(
        F.col(id_col).alias("id"), F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        F.array_intersect(named, members).alias("sources"), F.struct(
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 1).alias("place"),
            F.coalesce(size.cast("long"), F.lit(0)).alias("size"), F.monotonically_increasing_id().alias("row")).alias("key")), "mixing")
    # In a fixed order, as the flow may choose between equally cheap patterns.
    sums = {tuple(r["sources"]): r["n"] for r in rows.groupBy("sources").agg(F.sum("size").alias("n")).orderBy("sources").collect()}
    flow = {p: sum(given.values()) for p, given in route(sums, quotas, most).items()}
    plan = [(list(p), *(divmod(flow[p], n) if n else (0, 0))) for p, n in sums.items()]
    plan = stage(docs.sparkSession.createDataFrame(plan, "sources array<string>, full long, rest long"), "mixing")

    # The order is cut into buckets, the bucket in which the flow ends is cut again, and so on.
    ends = plan.select("sources", "rest", F.lit(0).cast("long").alias("bucket"), F.lit(0).cast("long").alias("before"))
    for shift in CUTS:
        inside = join_checked(rows, ends, "sources", "inner", 256).where(F.shiftright("key.place", shift + CUT_BITS) == F.col("bucket"))
        parts = inside.groupBy("sources", "rest", "before", F.shiftright("key.place", shift).alias("part")).agg(F.sum("size").alias("n"))
        earlier = Window.partitionBy("sources").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        parts = parts.withColumn("before", F.col("before") + F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        ends = stage(parts.where("before <= rest AND rest < before + n").select("sources", "rest", F.col("part").alias("bucket"), "before"), "mixing")
    so_far = F.col("before") + F.sum("size").over(
        Window.partitionBy("sources").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = join_checked(rows, ends, "sources", "inner", 256).where(F.shiftright("key.place", CUTS[-1]) == F.col("bucket"))
    inside = inside.withColumn("so_far", so_far)
    fits = F.col("so_far") <= F.col("rest")
    start = F.struct((F.shiftleft("bucket", CUTS[-1]) - 1).alias("place"), F.lit(0).cast("long").alias("size"), F.lit(0).cast("long").alias("row"))
    cuts = stage(inside.groupBy("sources", "bucket", "before", "rest").agg(
        F.max(F.when(fits, F.col("key"))).alias("last"), F.max(F.when(fits, F.col("so_far"))).alias("reached")).select(
        "sources", F.coalesce("last", start).alias("last"), (F.col("rest") - F.coalesce("reached", "before")).alias("gap")), "mixing")
    off = F.abs(F.col("size") - F.col("gap"))
    closing = join_checked(rows, cuts, "sources", "inner", 256).where((F.col("key") > F.col("last")) & (off < F.col("gap")))
    closing = closing.groupBy("sources").agg(F.min_by("key", F.struct(off, "key")).alias("closing"))
    cuts = stage(plan.join(cuts, "sources", "left").join(closing, "sources", "left").select("sources", "full", "last", "closing"), "mixing")
    once_more = F.coalesce(F.col("key") <= F.col("last"), F.lit(False)) | F.coalesce(F.col("key") == F.col("closing"), F.lit(False))
    copies = F.least(F.col("full") + once_more.cast("long"), F.lit(most))
    return join_checked(rows, cuts, "sources", "inner", 256).select("id", "size", "sources", copies.alias("copies"))

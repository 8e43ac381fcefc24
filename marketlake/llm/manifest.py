"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

The rows of each group are the leaves of a tree in which every `FAN` neighbours have their joint
digest as parent; the roots of all groups are in turn the leaves of a last tree. A manifest
stores every `STEP`-th level only. Between stored levels lie aligned subtrees of at most
`FAN ** STEP` nodes. A proof needs the neighbours on all levels: for each subtree, those
missing are computed again from the nodes stored below, used, and forgotten.

Digests are sha256 in hexadecimal. Large groups spread over all tasks by their subtrees.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.positions import with_positions
from marketlake.llm.storage import join_checked, stage

FAN, STEP = 3, 6
PATH = "array<struct<left:string,right:string>>"


def digest_of(*values: Column) -> Column:
    """Digest of some values: each as `-` if null, else its length in UTF-8 bytes, a colon and itself."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, values)), 256)


def siblings(path: Column) -> Column:
    """All neighbours on the way to the root as one text, level by level and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def root_of(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the neighbours on its way."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _levels(nodes: Column, steps: Column) -> Column:
    """The digests of neighbouring nodes and of the `steps` levels above them."""
    def parents(level: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(level) - 1, F.lit(FAN)), lambda at: F.sha2(
            F.array_join(F.slice(level, at + 1, FAN), ""), 256))
    return F.aggregate(F.sequence(F.lit(1), steps), F.array(nodes),
                       lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1)))))


def _path(levels: Column, place: Column, steps: Column) -> Column:
    """What stands left and right of a node and of its ancestors in their runs."""
    def step(up: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(float(FAN)), up)).cast("int")
        inside, level = at % FAN, levels[up]
        return F.struct(F.array_join(F.slice(level, at - inside + 1, inside), "").alias("left"),
                        F.array_join(F.slice(level, at + 2, FAN - 1 - inside), "").alias("right"))
    return F.transform(F.sequence(F.lit(0), steps - 1), step)


def _subtrees(nodes: DataFrame, level: int, *carried: str) -> DataFrame:
    """Nodes of a stored level by the node of the next stored one that they lead to."""
    block = F.floor(F.col("position") / FAN ** STEP).alias("position")
    return nodes.where(F.col("height") > level * STEP).groupBy("tree", "height", block).agg(
        F.array_sort(F.collect_list(F.struct(F.col("position").alias("at"), "digest", *carried))).alias("nodes")).withColumn(
        "steps", F.least(F.col("height") - level * STEP, F.lit(STEP)).cast("int"))


def _digests(nodes: Column) -> Column:
    return F.transform(nodes, lambda node: node["digest"])


def _stored_levels(spark: SparkSession, path: str) -> list[DataFrame]:
    """The stored levels of the trees at `path`, leaves first."""
    leaves = spark.read.parquet(f"{path}/0")
    tallest = leaves.agg(F.max("height")).first()[0] or 0
    return [leaves, *(spark.read.parquet(f"{path}/{k}") for k in range(1, -(-tallest // STEP) + 1))]


def _roots(levels: list[DataFrame]) -> DataFrame:
    """The root of each tree; it lies on the first stored level that is as high as the tree."""
    first, *rest = [nodes.where(F.ceil(F.col("height") / STEP) == k).select("tree", "position", "digest") for k, nodes in enumerate(levels)]
    for nodes in rest:
        first = first.unionAll(nodes)
    return first


def _write_trees(leaves: DataFrame, path: str) -> DataFrame:
    """Store the trees over leaves (tree, position, digest and others), and return their roots."""
    powers = F.array(*(F.lit(FAN ** k) for k in range(39)))
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("n")).select(
        "tree", F.size(F.filter(powers, lambda p: p < F.col("n"))).alias("height"))
    sizes = stage(sizes, "manifest")
    join_checked(leaves, sizes, "tree", "inner", 128).write.option("compression", "zstd").parquet(f"{path}/0")
    spark = leaves.sparkSession
    tallest = spark.read.parquet(f"{path}/0").agg(F.max("height")).first()[0] or 0
    for level in range(-(-tallest // STEP)):
        trees = _subtrees(spark.read.parquet(f"{path}/{level}"), level)
        top = F.element_at(_levels(_digests(F.col("nodes")), F.col("steps")), -1)[0]
        trees.select("tree", "height", "position", top.alias("digest")).write.parquet(f"{path}/{level + 1}")
    return _roots(_stored_levels(spark, path))


def write_manifest(leaves: DataFrame, path: str, group_col: str, id_col: str, digest_col: str) -> str:
    """Write the manifest of some leaves to the new folder `path` and return its root digest.

    Leaves stand in ascending order of their id, groups in that of their name in UTF-8 bytes, and null
    comes first in both. Rows that share an id are ordered by their digest. Other columns are
    stored with the leaves. An empty table has the digest of an empty text as its root."""
    columns = [c for c in leaves.columns if c not in (group_col, id_col, digest_col)]
    named = F.coalesce(F.concat(F.lit(":"), F.col(group_col)), F.lit("")).alias("tree")
    rows = leaves.select(named, F.col(group_col).alias("group"), F.col(id_col).alias("id"), F.col(digest_col).alias("digest"),
                         F.struct(F.lit(0).alias("none"), *columns).alias("carried"))
    # Sorting across tasks reads its input twice; staged, the leaves' digests are computed once.
    ordered = with_positions(stage(rows, "manifest"), "manifest", "tree", [F.col("id").asc_nulls_first(), F.col("digest").asc()])
    subroots = _write_trees(ordered, f"{path}/groups").select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    top = _write_trees(with_positions(subroots, "manifest", "tree", [F.col("group").asc()]), f"{path}/root").first()
    return top["digest"] if top else leaves.sparkSession.range(1).select(F.sha2(F.lit(""), 256)).first()[0]


def _paths(levels: list[DataFrame], above: DataFrame, *carried: str) -> DataFrame:
    """(tree, position, digest, carried columns, path) of all leaves. `above` has the path that each
    tree's root continues with."""
    upper = None
    for level in reversed(range(len(levels))):
        extra, nodes = carried if level == 0 else (), levels[level]
        # Trees that are no higher end here; only they have nodes on the topmost stored level.
        paths = join_checked(nodes.where(F.col("height") <= level * STEP), above, "tree", "inner", 4096).select(
            "tree", "position", "digest", *extra, "path")
        if upper is not None:
            each = _once(F.struct("nodes", _levels(_digests(F.col("nodes")), F.col("steps")).alias("levels")), lambda t: F.transform(
                t["nodes"], lambda node, place: F.struct(
                    node.alias("node"), F.concat(_path(t["levels"], place, F.col("steps")), F.col("path")).alias("path"))))
            trees = _subtrees(nodes, level, *extra).join(upper, ["tree", "position"])
            paths = paths.unionAll(trees.select("tree", F.explode(each).alias("x")).select(
                "tree", F.col("x.node.at"), "x.node.digest", *(f"x.node.{c}" for c in extra), "x.path"))
        upper = paths if level == 0 else stage(paths.select("tree", "position", "path"), "manifest")
    return upper


def proofs(spark: SparkSession, path: str) -> DataFrame:
    """Every leaf of a manifest with its proof: `id`, `group`, `digest`, `carried` (its other columns),
    `subroot` (of its group), `root`, and `path`, from which `root_of` computes the root."""
    end = spark.range(1).select(F.lit("").alias("tree"), F.array().cast(PATH).alias("path"))
    top = _stored_levels(spark, f"{path}/root")
    groups = stage(_paths(top, end, "group").select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "path"), "manifest")
    found = _paths(_stored_levels(spark, f"{path}/groups"), groups.select("tree", "path"), "id", "group", "carried")
    root = _roots(top).select(F.col("digest").alias("root"))
    return join_checked(found, groups.select("tree", "subroot"), "tree", "left", 128).crossJoin(F.broadcast(root)).select(
        "id", "group", "digest", "carried", "subroot", "root", "path")

"""Whitening, manifests and mixes of whole datasets, compared with plain versions."""

import hashlib
import itertools
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import manifest, mixing, queries, whitening


def whitened_by_numpy(vectors, components):
    x = np.floor(np.array(vectors, float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    spread, axes = np.linalg.eigh(np.cov((fit - 1_000_000).T.astype(float), bias=True))
    order = np.argsort(-spread)[:components]
    return n, ((n * x - total) ** 2).sum(1), (n * x - total) / n @ axes[:, order] / np.sqrt(spread[order]), spread[order] / spread.sum()


@pytest.mark.parametrize("block_rows", [16, 512])
def test_whitened_vectors_equal_numpy(spark, monkeypatch, block_rows):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5]).tolist()
    vectors += [[0.0] * 6] + vectors[:1] * 150
    odd = [None, [], [1.0, 2.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [None] + [0.0] * 5]
    rows = [(k, v, 0.5) for k, v in enumerate(vectors + odd)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n double"), components=4).collect()
    n, deviation, whitened, explained = whitened_by_numpy(vectors, 4)
    assert sorted(r["id"] for r in found) == list(range(len(vectors)))
    signs = None
    for r in sorted(found, key=lambda r: r["id"]):
        want = whitened[r["id"]]
        signs = np.sign(want) * np.sign(r["whitened"]) if signs is None else signs
        assert (r["n"], r["deviation"]) == (n, int(deviation[r["id"]]))
        assert np.allclose(np.array(r["whitened"]) * signs, want, atol=1e-9)
        assert np.allclose(r["explained"], explained, rtol=1e-9) and r["identity_error"] < 1e-9


def test_whitening_of_few_vectors_and_none(spark):
    schema = "vec_id long, embedding array<float>"
    few = whitening.whiten(spark.createDataFrame([(1, [1.0, 0.0, 0.0]), (None, [0.0, 0.0, 0.0]), (1, [1.0, 0.0, 0.0])], schema)).collect()
    assert len(few) == 3 and all(r["whitened"][1:] == [None, None] and abs(abs(r["whitened"][0]) - 1) < 1e-9 for r in few)
    assert all(r["identity_error"] < 1e-9 for r in few)
    (alone,) = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0])], schema)).collect()
    assert alone["whitened"] == [None, None] and alone["deviation"] == 0
    far = whitening.whiten(spark.createDataFrame([(1, [1e9]), (2, [0.0])], "vec_id long, embedding array<double>")).collect()
    assert {int(r["deviation"]) for r in far} == {(64 * 10 ** 9) ** 2}
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """Root and, for each leaf, its neighbours level by level."""
    beside, owners = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in owners[k]:
                    beside[leaf] += [nodes[j] for j in run if j != k]
        owners = [[leaf for k in run for leaf in owners[k]] for run in runs]
        nodes = [sha("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], beside


def plain_manifest(leaves):
    """{(group, id, digest): (subroot, root, joined neighbours)} of leaves (group, id, digest)."""
    by_group = {}
    for leaf in sorted(leaves, key=lambda x: (x[1] is not None, x[1] or 0, x[2])):
        by_group.setdefault(leaf[0], []).append(leaf)
    groups = sorted(by_group, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf[2] for leaf in by_group[g]]) for g in groups}
    root, above = tree([trees[g][0] for g in groups])
    return {leaf: (trees[g][0], root, "".join(beside + above[k])) for k, g in enumerate(groups)
            for leaf, beside in zip(by_group[g], trees[g][1])}


def proofs_of(spark, leaves):
    path = tempfile.mkdtemp(prefix="manifest-") + "/m"
    table = spark.createDataFrame(leaves, "place string, doc_id long, leaf string").withColumn("position", F.lit("own"))
    root = manifest.write_manifest(table, path, "place", "doc_id", "leaf")
    found = manifest.proofs(spark, path).select("*", manifest.siblings(F.col("path")).alias("beside"),
                                                manifest.root_of(F.col("digest"), F.col("path")).alias("folded"),
                                                manifest.root_of(F.lit(sha("forged")), F.col("path")).alias("forged")).collect()
    return root, found


def test_proofs_equal_plain_trees_of_all_shapes(spark):
    sizes = {None: 5, "": 1, "a": 2, "b": 3, "B": 4, "c": 9, "ä": 10, "\U0001f600": 27, "￿": 28, "large": 2300}
    leaves = [(g, k, sha(f"{g} {k}")) for g, n in sizes.items() for k in range(n)] + [("a", None, sha("no id")), ("a", 1, sha("same id"))]
    random.Random(1).shuffle(leaves)
    root, found = proofs_of(spark, leaves)
    want = plain_manifest(leaves)
    assert len(found) == len(want)
    for r in found:
        assert (r["subroot"], r["root"], r["beside"]) == want[r["group"], r["id"], r["digest"]]
        assert r["folded"] == r["root"] == root != r["forged"]
        assert r["carried"]["position"] == "own"


def test_manifest_of_one_row_and_of_none(spark):
    root, (only,) = proofs_of(spark, [("a", 7, sha("x"))])
    assert root == only["subroot"] == only["folded"] == sha("x") and only["path"] == []
    assert proofs_of(spark, []) == (sha(""), [])


def test_digest_tells_null_from_dash_and_counts_bytes(spark):
    row = spark.createDataFrame([(1, None, "é", "-")], "a long, b string, c string, d string").select(
        manifest.digest_of(*map(F.col, "abcd"))).first()
    assert row[0] == sha("1:1-2:é1:-")


def cheapest(sizes, quotas, most):
    """Largest flow and its least number of repeated words, by trying all flows."""
    arcs = [(p, s) for p in sizes for s in p]
    best = (-1, 0)
    for amounts in itertools.product(*(range(min(most * sizes[p], quotas[s]) + 1) for p, s in arcs)):
        used = {p: sum(a for a, (q, _) in zip(amounts, arcs) if q == p) for p in sizes}
        got = {s: sum(a for a, (_, t) in zip(amounts, arcs) if t == s) for s in quotas}
        if all(used[p] <= most * sizes[p] for p in sizes) and all(got[s] <= quotas[s] for s in quotas):
            repeated = sum(max(0, used[p] - k * sizes[p]) for p in sizes for k in range(1, most))
            best = max(best, (sum(amounts), -repeated))
    return best


def test_flow_is_the_cheapest():
    pick = random.Random(5)
    for _ in range(40):
        sizes = {p: pick.randint(0, 3) for p in [("a",), ("a", "b"), ("b", None)]}
        quotas = {s: pick.randint(0, 5) for s in ("a", "b", None)}
        flow = mixing.route(sizes, quotas, 2)
        used = {p: sum(flow[p].values()) for p in sizes}
        assert all(0 <= x for given in flow.values() for x in given.values())
        assert all(sum(flow[p].get(s, 0) for p in sizes) <= quotas[s] for s in quotas) and all(used[p] <= 2 * sizes[p] for p in sizes)
        assert (sum(used.values()), -sum(max(0, used[p] - sizes[p]) for p in sizes)) == cheapest(sizes, quotas, 2)


def test_full_sources_leave_their_words_to_others():
    found = mixing.share_out(180, {"a": 10, "b": 50, None: 60}, {"a": 5, "b": 2, None: 1}, 2)
    assert found == {"a": 20, "b": 100, None: 60}
    assert mixing.share_out(0, {"a": 0}, {"a": 1}, 2) == {"a": 0} and mixing.share_out(0, {}, {}, 2) == {}


def test_mix_meets_quotas_and_repeats_itself(spark):
    pick = random.Random(2)
    rows = [(k, pick.choice([["a"], ["b"], ["a", "b"], [None], ["b", None], ["unused"], []]), pick.choice([0, pick.randint(1, 400)])) for k in range(4000)]
    rows += [(5000, ["a"], None), (None, ["b"], 10), (1, rows[1][1], rows[1][2])]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, tags array<string>, words int, copies string")
    quotas = {"a": 200_000, "b": 150_000, None: 90_000}
    first, again = (sorted(map(tuple, mixing.mix(part, F.col("tags"), F.col("words"), quotas, 2, 7).select(
        F.coalesce("id", F.lit(-1)), "size", "copies").collect())) for part in (docs, docs.repartition(7)))
    assert first == again and len(first) == len(rows)
    assert all(0 <= copies <= 2 for _, _, copies in first)
    assert abs(sum(size * copies for _, size, copies in first) - sum(quotas.values())) <= 5 * 3
    other = mixing.mix(docs, F.col("tags"), F.col("words"), quotas, 2, 8).select("id", "copies").collect()
    assert {r["id"]: r["copies"] for r in other} != {i: copies for i, _, copies in first}
    assert mixing.mix(docs.limit(0), F.col("tags"), F.col("words"), quotas).count() == 0


def test_mixed_documents_come_near_their_targets(spark, odd):
    docs = queries.read(spark, odd, "documents").collect()
    found = queries.mixed_documents(spark, odd).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(d["doc_id"] for d in docs)
    source = {d["doc_id"]: d["source"] for d in docs}
    taken, target, longest = {}, {}, max(r["size"] for r in found)
    for r in found:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[source[r["doc_id"]]] = taken.get(source[r["doc_id"]], 0) + r["taken"]
        target[source[r["doc_id"]]] = (r["target"], r["source_size"])
    assert abs(sum(t for t, _ in target.values()) - 1.5 * sum(n for _, n in target.values())) < 1e-6
    assert all(t <= 2 * n and abs(taken[s] - t) < longest / 10 for s, (t, n) in target.items())


def test_proven_documents_equal_plain_trees(spark, odd):
    def part(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"
    docs = {d["doc_id"]: d for d in queries.read(spark, odd, "documents").collect()}
    digest = {k: sha("".join(map(part, (k, d["source"], d["lang"], d["n_chars"], d["text"])))) for k, d in docs.items()}
    want = plain_manifest([(d["source"], k, digest[k]) for k, d in docs.items()])
    found = queries.proven_documents(spark, odd).collect()
    assert len(found) == len(docs)
    for r in found:
        d = docs[r["doc_id"]]
        subroot, root, beside = want[d["source"], r["doc_id"], digest[r["doc_id"]]]
        assert (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) == (digest[r["doc_id"]], subroot, root, sha(beside))
        assert r["verified"] == (r["folded_root"] == root)
    assert {r["verified"] for r in found} == {True, False}

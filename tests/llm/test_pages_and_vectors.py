"""Main text of pages, near-duplicate vectors and nearest neighbours."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import hash_forest, near_vectors
from marketlake.llm.html_text import extract_text, main_text


def test_article_between_other_parts():
    page = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><header>Site</header>
        <nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
        <article><h1>Head &amp; tail</h1><p>One <b>t</b>wo\n  three.<p>Four<br>five.<div class="ad">Buy!</div><p>Six.</article>
        <div id="comments"><p>Nice article, thanks a lot for all of it.</p></div><form>Sign up</form><footer>&copy; us</footer>"""
    assert main_text(page) == "Head & tail One two three. Four five. Six."


def test_article_without_its_element():
    text = "This is a long enough sentence of the article. " * 3
    page = f"<div><a href=1>one</a></div><div><a href=2>two</a></div><p><p><p><div class='no-sidebar'><p>{text}</p><p>End.</p></div>" \
           "<div class=sidebar>Other things that are also long enough to be taken for text, one might think.</div>"
    assert main_text(page) == text + "End."


def test_article_in_several_parts():
    one, two = "The first part of the article goes on for a while. " * 4, "The second part is shorter, but it belongs to the article too, as anyone can see."
    skipped = "<div class=ad>Buy!</div><div class=share>Share</div><div class=newsletter>Sign up</div>"
    links = "".join(f"<li><a href={k}>Source {k}</a></li>" for k in range(3))
    whole = one + two
    assert main_text(f"<p>{one}</p>{skipped}<p>{two}</p>") == whole
    assert main_text(f"<article><p>{one}</p>{skipped}<p>{two}</p>{skipped}<p>End.</p></article>") == whole + " End."
    assert main_text(f"<article><p>{one}</p></article><p>Read on</p><article><p>{two}</p></article>") == whole
    assert main_text(f"<p>{one}</p><ul>{links}</ul><p>{two}</p>") == f"{one}Source 0 Source 1 Source 2 {two}"


def test_article_element_is_only_a_hint():
    text = "The article stands beside the element that should hold it. " * 8
    assert main_text(f"<article><p>Teaser</p></article><div><p>{text}</p></div>") == text.strip()
    assert main_text(f"<div>Some words about this site</div><article><p>{text}</p></article>") == text.strip()


def test_short_article_beside_unmarked_text():
    text = "A short article says what is new in one sentence, and then it ends before a reader has to scroll."
    comment = "A reader answers at length and tells of their own views. " * 8  # made up for the test
    assert main_text(f"<article><p>{text}</p></article><div>{comment}</div><div>Copyright, all rights reserved by the owner</div>") == text


def test_forms_that_wrap_the_page_or_do_not():
    text = "The text of the page stands in the form that wraps all of it. " * 3
    login = "<form><p>Sign in to read on, with the name and the password that you chose when you joined us.</p></form>"
    menu = "<nav>Home</nav>"
    assert main_text(f"<body><form>{menu}<article><p>{text}</p></article><input><button>Go</button></form>") == text.strip()
    assert main_text(f"<form>{menu}<div><p>{text}</p></div></form>") == text.strip()
    assert main_text(f"<form><div><p>{text}</p></div></form>") == text.strip()
    assert main_text(f"<p>{text}</p>{login}<p>{text}</p>") == text + text.strip()
    assert main_text(f"<p>{text}</p>{login[:-7]}") == text.strip()


def test_odd_pages(spark):
    assert [main_text(t) for t in (None, "", "plain", "<p", "&lt;", "<nav>x", "<article>cut o")] == ["", "", "plain", "<p", "<", "", "cut o"]
    pages = spark.createDataFrame([(1, None, "own"), (1, "<p>a", "own"), (2, "<p>" + "b " * 50000, "own")], "page_id long, html string, text string")
    rows = extract_text(pages).collect()
    assert [len(r["text"]) for r in rows] == [0, 1, 99999]
    assert extract_text(pages.limit(0)).count() == 0


def vectors(spark, seed=0, n=400, dim=16):
    """Random vectors, groups of near and exact copies, and unusable ones."""
    pick = np.random.default_rng(seed)
    x = pick.normal(size=(n, dim))
    x[50:90] = x[50] + pick.normal(scale=0.3, size=(40, dim))
    x[100:110] = x[100]
    x[120] = 0
    rows = [(k, v.tolist(), "own") for k, v in enumerate(x)]
    rows += [(n, None, "own"), (n + 1, [], "own"), (n + 2, [1.0], "own"), (n + 3, [None] + [1.0] * (dim - 1), "own"),
             (n + 4, [float("nan")] * dim, "own"), (n + 5, [float("inf")] * dim, "own"), (n + 6, (2 * x[3]).tolist(), "own")]
    return x, spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string")


def cosines(x):
    with np.errstate(invalid="ignore", divide="ignore"):
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    out = np.nan_to_num(unit @ unit.T, nan=-2)
    np.fill_diagonal(out, -2)
    return out


def test_vector_links_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE", 60)
    x, frame = vectors(spark)
    for least in (0.9, 0.6):
        close = cosines(np.vstack([x, 2 * x[3]])) >= least
        found = {r["id"]: r for r in near_vectors.near_duplicates(frame, least=least).collect()}
        assert len(found) == len(x) + 7
        ids = [*range(len(x)), len(x) + 6]
        assert [found[k]["n_links"] for k in ids] == close.sum(1).tolist()
        label = np.arange(len(ids))
        for _ in ids:
            label = np.minimum(label, np.where(close, label, len(ids)).min(1))
        assert [found[k]["component_id"] for k in ids] == [ids[k] for k in label]
        assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k in range(len(x), len(x) + 6))
    assert near_vectors.near_duplicates(frame.limit(0)).count() == 0


@pytest.mark.parametrize("few", [1, 256, 1 << 40])
def test_vector_links_of_single_precision_in_small_squares(spark, monkeypatch, few):
    """Squares with few and with many near pairs count the same links."""
    monkeypatch.setattr(near_vectors, "TILE", 90)
    monkeypatch.setattr(near_vectors, "SIDE", 16)
    monkeypatch.setattr(near_vectors, "FEW", few)
    x, frame = vectors(spark, seed=1)
    frame = frame.where(f"vec_id < {len(x)}").withColumn("embedding", F.col("embedding").cast("array<float>"))
    found = {r["id"]: r["n_links"] for r in near_vectors.near_duplicates(frame).collect()}
    assert [found[k] for k in range(len(x))] == (cosines(x.astype(np.float32).astype(float)) >= 0.9).sum(1).tolist()


def test_nearest_vectors_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hash_forest, "SHARD", 150)
    x, frame = vectors(spark, seed=1)
    near, hits = cosines(np.vstack([x, 2 * x[3]])), 0
    ids = np.array([*range(len(x)), len(x) + 6])
    found = {}
    for r in hash_forest.nearest(frame, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["id"], r["score"]))
    assert sorted(found) == [k for k in range(0, len(x), 20) if k != 120]
    for query, rows in found.items():
        rows.sort()
        assert [r[0] for r in rows] == [1, 2, 3, 4, 5]
        assert all(abs(near[query, np.flatnonzero(ids == i)[0]] - score) < 1e-12 for _, i, score in rows)
        hits += len({i for _, i, _ in rows} & set(ids[np.lexsort((ids, -near[query].round(12)))[:5]].tolist()))
    assert hits >= 0.9 * 5 * len(found)
    assert [i for _, i, _ in found[100]] == [101, 102, 103, 104, 105]
    few = hash_forest.nearest(frame.where("vec_id in (0, 1, 2)"), F.col("vec_id") == 0).collect()
    assert len(few) == 2
    assert hash_forest.nearest(frame.limit(0), F.col("vec_id") == 0).count() == 0

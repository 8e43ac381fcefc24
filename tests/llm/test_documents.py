"""Near-duplicate texts, repeated passages, languages and personal data."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketlake.llm import language, links, private_data, repeats, simhash
from tests.llm.samples import ODD_TEXTS, empty_documents, odd_documents, passages


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_by_definition():
    texts = [*ODD_TEXTS, "One TWO three Four", "ÉTUDE one two"]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("distance", [1, 3, 5])
def test_close_pairs_are_all_pairs_within_the_distance(spark, distance):
    pick = random.Random(distance)
    prints = {pick.getrandbits(64) for _ in range(200)}
    for p in list(prints):
        for bit in pick.sample(range(64), 6):
            p ^= 1 << bit
            prints.add(p)
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    found = simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), distance).collect()
    close = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= distance}
    assert len(found) == len(close) and {tuple(r) for r in found} == close


@pytest.mark.parametrize("at_once", [100, 1 << 20])
def test_components_of_chains_and_stars(spark, monkeypatch, at_once):
    monkeypatch.setattr(links, "AT_ONCE", at_once)
    chain = [(k, k + 1) for k in range(100, 400)]
    random.Random(1).shuffle(chain)
    pairs = [*chain, *((-5, k) for k in range(1000, 1200)), (7, 7), (2000, 2001), (2001, 2000)]
    frame = spark.createDataFrame(pairs, "a long, b long").repartition(7)
    found = {r["node"]: r["component"] for r in links.connected_components(frame, "a", "b").collect()}
    assert found == {**{k: 100 for k in range(101, 401)}, **{k: -5 for k in range(1000, 1200)}, 2001: 2000}


def test_near_duplicate_documents_keep_one(spark):
    base = "the quick brown fox jumps over the lazy dog and runs far away from here " * 20
    docs = odd_documents(spark, [(50, base), (40, base), (60, base + "again"), (70, "something else entirely " * 9)])
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    group = {r["id"]: r["component"] for r in found}
    assert group[40] == group[50] == group[60] == 40 and group[70] == 70
    assert group[0] == group[1] == group[2] == 0  # no words
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert {r["text"] for r in rows if r["doc_id"] == 4} == {ODD_TEXTS[4], "another text of id four"}  # unrelated texts
    ids = [r["doc_id"] for r in rows]
    assert 40 in ids and not {50, 60, 1, 2} & set(ids) and ids.count(3) == 1
    assert simhash.keep_one(empty_documents(spark)).count() == 0


def plain_removal(docs, window):
    first = {}
    for doc, text in docs:
        words = (text or "").split()
        for k in range(len(words) - window + 1):
            key = tuple(words[k:k + window])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, text in docs:
        words = (text or "").split()
        gone = {j for k in range(len(words) - window + 1) if first[tuple(words[k:k + window])] < doc for j in range(k, k + window)}
        out.append((doc, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return sorted(out)


@pytest.mark.parametrize("words", [2, 30, 400])
def test_repeated_passages_by_brute_force(spark, words):
    docs = passages(words, words=words)
    docs += [(500, docs[5][1]), (501, None), (502, ""), (17, docs[40][1] + " x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = [(r["doc_id"], r["n_words"], r["n_removed"], " ".join((r["text"] or "").split()))
             for r in repeats.remove_repeats(frame).collect()]
    assert sorted(found) == plain_removal(docs, 50)


def test_repeated_passages_of_odd_documents(spark):
    docs = odd_documents(spark, [(90, "no end " * 2999)])
    found = repeats.remove_repeats(docs)
    assert found.columns == [*docs.columns, "n_words", "n_removed"]
    rows = found.collect()
    assert len(rows) == docs.count() and all(r["id"] == "own" for r in rows)
    assert {r["doc_id"]: r["n_removed"] for r in rows}[90] == 2 * 2999
    assert repeats.remove_repeats(empty_documents(spark)).count() == 0


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language.train(docs.where("not held_out"))
    found = language.identify(docs.where("held_out"), model)
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97


def test_language_of_odd_documents(spark):
    # Two made-up languages.
    known = spark.createDataFrame([("abab baba ab " * 20, "x"), ("cdcd dcdc cd " * 20, "y"), (None, "x"), ("zz", None)], "text string, lang string")
    model = language.train(known)
    assert model.languages == ("x", "y")
    rows = language.identify(odd_documents(spark, [(80, "BABA, ab!"), (81, "dcd")]), model).collect()
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in rows}
    assert found[80][0] == "x" and found[81][0] == "y" and found[80][1] > 0.9
    assert all(found[k] == ("und", 0.0) for k in (0, 1, 2, 6))
    assert all(0 <= score <= 1 for _, score in found.values())
    nothing = language.train(empty_documents(spark))
    assert language.identify(known, nothing).select("lang_pred").distinct().collect() == [("und",)]
    assert language.identify(empty_documents(spark), model).count() == 0


def test_languages_of_several_scripts(spark):
    # Made-up languages: each pair shares a script and differs only in the order of two letters.
    scripts = ["abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "αβγδεζηθικλμνξοπρστυφχψω", "אבגדהוזחטיכלמנסעפצקרשת"]
    rows = []
    for k, letters in enumerate(scripts):
        pairs = [letters[j:j + 2] for j in range(0, len(letters) - 1, 2)]
        for j, pair in enumerate(pairs):
            often = 1 + 200 // (k * k * k + 1) // (j + 1)  # the last scripts are rare
            rows += [(f"{pair} " * often, f"{k} up"), (f"{pair[::-1]} " * often, f"{k} down")]
    known = spark.createDataFrame(rows, "text string, lang string")
    found = language.identify(known, language.train(known)).collect()
    assert [r for r in found if r["lang"] != r["lang_pred"]] == []


def test_copies_do_not_crowd_out_other_training_texts(spark):
    texts = [f"{a}{b}{a} " * 3 for a in "abcdefgh" for b in "ijklmnop"]
    for often in (texts[0], texts[1]):
        docs = spark.createDataFrame([(t, "x") for t in [*texts, *[often] * 500]], "text string, lang string")
        model = language.train(docs, sample=len(texts))
        alone = language.train(docs.distinct(), sample=len(texts))
        assert sorted(zip(np.frombuffer(model.cells, np.int64), np.frombuffer(model.n, np.int64))) == sorted(
            zip(np.frombuffer(alone.cells, np.int64), np.frombuffer(alone.n, np.int64)))


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for place, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else True,
                    "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]:
                out.append((m.start(), place, kind, m.end(), m[0]))
    return sorted(out)


def test_known_formats_by_plain_expressions(spark):
    pick = random.Random(2)
    parts = ["a", "b.", "@", "-", "_", "1", "23", "4.5.6", "192.168.0.1", " ", "+1", "(555)", "4111 1111 1111 1111", "é\U0001f600",
             "x@y.z", ".", "\n", "0", "00"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(1, 25))) for _ in range(1500)]
    texts += ["1" * 20000, "a" * 20000, "1 " * 5000, None, "", "a@b.c_d@e.f"]
    rows = private_data.find_private_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [tuple(s) for s in r["base_spans"]] == plain_spans(r["text"])


def test_context_gives_away_unknown_identifiers(spark):
    # Made-up numbers; the last ones lack the plus sign that the known format asks for.
    texts = [f"Bitte melden, phone: +1 (555) 010-00{k}{k} danke" for k in range(10, 19)]
    texts += ["Call phone: 5550109999 now", "the part 5550108888 is sold out", "nothing here"]
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, row string")
    rows = private_data.find_private_data(docs).withColumn("safe", private_data.masked(F.col("text"), F.col("spans"))).collect()
    safe = {r["doc_id"]: r["safe"] for r in rows}
    assert safe[0] == "Bitte melden, phone: <PHONE> danke"
    assert safe[9] == "Call phone: <PHONE> now"
    assert safe[10] == texts[10] and safe[11] == texts[11]
    assert private_data.find_private_data(odd_documents(spark)).count() == odd_documents(spark).count()
    assert private_data.find_private_data(empty_documents(spark)).count() == 0


def test_assigned_secrets_are_found_and_give_away_others(spark, odd):
    # The tokens in these documents are made up.
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    found = {r["doc_id"]: r for r in private_data.find_private_data(docs).where("text IS NOT NULL").collect()}
    secrets = {(i, m.start(1), m.end(1)) for i, r in found.items() for m in re.finditer(r'token = "([0-9a-f]{40})"', r["text"])}
    assert len(secrets) >= 10
    assert secrets <= {(i, s["start"], s["stop"]) for i, r in found.items() for s in r["spans"] if s["kind"] == "secret"}
    assert all([tuple(s) for s in r["base_spans"]] == plain_spans(r["text"]) for r in found.values())
    texts = [f"api_key = 'ab{k}123456cd' used" for k in range(10, 16)] + ["the api_key ef99887766 leaked", "order 99887755 sent"]
    rows = private_data.find_private_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r["text"]: [s["kind"] for s in r["spans"]] for r in rows} == {t: [] if t.startswith("order") else ["secret"] for t in texts}


def test_discoveries_go_on_until_none_is_left(spark):
    # Made-up numbers. Each word leads to the next one by numbers that stand beside both.
    texts = [f"phone: +1 (555) 010-00{k}{k} x{k}" for k in range(10, 40)]
    for step, (known, new) in enumerate(zip(["phone:", "aa", "bb", "cc", "dd", "ee"], ["aa", "bb", "cc", "dd", "ee", "ff"])):
        texts += [f"{word} 7{step}5010{k} y{step}{k}{word[0]}" for k in range(10, 20) for word in (known, new)]
    rows = private_data.find_private_data(spark.createDataFrame([(t,) for t in [*texts, "ff 123456789 last"]], "text string")).collect()
    assert all([s["kind"] for s in r["spans"]] == ["phone"] for r in rows)


def test_found_identifiers_lead_to_further_ones(spark):
    # Made-up numbers. "rueckruf" and "anrufen" never stand beside a known format.
    texts = [f"phone: +1 (555) 010-00{k}{k} w{k}" for k in range(10, 19)]
    texts += [f"phone: 555010{k}{k} v{k}" for k in range(10, 14)] + [f"rueckruf 555010{k}{k} u{k}" for k in range(10, 14)]
    texts += [f"t{k} 555010{k}{k} anrufen" for k in range(10, 14)]
    texts += ["rueckruf 5550109999 heute", "bitte (5550108888) anrufen", "part 5550107777 is sold out"]
    rows = private_data.find_private_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    kinds = {r["text"]: [s["kind"] for s in r["spans"]] for r in rows}
    assert kinds == {t: [] if t.startswith("part") else ["phone"] for t in texts}


def test_words_that_are_common_elsewhere_give_nothing_away(spark):
    # Made-up numbers. Most texts with the words beside them hold no digit.
    texts = [f"call +1 (555) 010-00{k}{k} now" for k in range(10, 15)] + ["call 5550109999 now"] + [f"we call it {w} now" for w in "abcdefghij"]
    rows = private_data.find_private_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r["text"]: len(r["spans"]) for r in rows} == {t: int("+" in t) for t in texts}
    # Copies of a text count on both sides of the share.
    rows = private_data.find_private_data(spark.createDataFrame([(t,) for t in texts[:6] * 9], "text string")).collect()
    assert all(len(r["spans"]) == 1 for r in rows)

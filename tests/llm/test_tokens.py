"""Tokenizing, token stores, packing and the pipeline."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from marketlake.llm import bpe, packing, pieces, token_store
from marketlake.llm.offsets import OffsetList
from marketlake.llm.queries import tokenizer_file
from marketlake.session import run_dir
from tests.llm.samples import ODD_TEXTS, empty_documents, odd_documents


def odd_texts():
    pick = random.Random(5)
    letters = " \n\t\x1c\x85 aAbéÉ×İжs'tre1!?_<|>中\U0001f600́"
    made = ["".join(pick.choice(letters) for _ in range(pick.randint(1, 30))) for _ in range(3000)]
    return [t or "" for t in ODD_TEXTS] + made + ["x <|endoftext|>y<|startoftext|>", "a  b \n\n c ", " don't  we'll"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    texts, path = odd_texts(), tokenizer_file(name)
    whole = [np.array(e.ids, "<u4").tobytes() for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert pieces.library_encoder(path).ids(pa.array(texts)) == whole


def test_own_encoding_and_decoding_match_the_library():
    texts, path = odd_texts(), tokenizer_file("word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), bpe.WordEncoder(path)
    found = pieces.PieceCache(own.encode, own.added).ids(pa.array(texts))
    for text, ids in zip(texts, found):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_encoding_of_odd_documents(spark):
    rows = bpe.encode_decode(odd_documents(spark), tokenizer_file("word_bpe_49k.json")).collect()
    assert len(rows) == odd_documents(spark).count()
    assert {r["id"]: r["decoded"] for r in rows}[0] == ""
    assert bpe.encode_decode(empty_documents(spark), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_offsets_round_trip():
    pick = np.random.default_rng(1)
    for size, top in [(0, 1), (1, 1), (1, 10 ** 12), (5, 3), (3000, 1), (3000, 10 ** 6), (5000, 2 ** 40)]:
        values = np.sort(pick.integers(0, top, size))
        offsets = OffsetList(OffsetList.encode(values).to_bytes())
        assert len(offsets) == size and (offsets.all() == values).all()
        assert all(offsets[i] == values[i] for i in range(0, size, 37))
        assert size < 3000 or 8 * len(offsets.to_bytes()) < size * (3 + np.log2(max(top / size, 1))) + 200


def test_token_store_round_trip(spark, monkeypatch):
    monkeypatch.setattr(token_store, "SEGMENT", 1000)
    path, library = run_dir(spark, "test"), Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    docs = odd_documents(spark)
    token_store.write_store(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    rows = sorted(token_store.read_store(spark, path).collect(), key=lambda r: r["start"])
    at = 0
    for r in rows:
        assert r["start"] == at
        at += len(r["ids"]) // 4
    assert [r["id"] for r in rows] == sorted(r["id"] for r in rows[:-1]) + [None]
    stored = Counter((r["id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in rows)
    assert stored == Counter((r["doc_id"], (*library.encode(r["text"] or "", add_special_tokens=False).ids, 2)) for r in docs.collect())
    empty = run_dir(spark, "test")
    token_store.write_store(empty_documents(spark), empty, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    assert token_store.read_store(spark, empty).count() == 0


def fewest_sequences(items, capacity):
    best = [len(items)]

    def go(k, rooms):
        if len(rooms) >= best[0]:
            return
        if k == len(items):
            best[0] = len(rooms)
            return
        for room in {r for r in rooms if r >= items[k]}:
            rest = list(rooms)
            rest.remove(room)
            go(k + 1, [*rest, room - items[k]])
        go(k + 1, [*rooms, capacity - items[k]])
    items = sorted(items, reverse=True)
    go(0, [])
    return best[0]


def test_reduction_keeps_the_optimum():
    pick = random.Random(3)
    for _ in range(300):
        capacity = pick.choice([10, 20, 37])
        items = [pick.randint(1, capacity) for _ in range(pick.randint(1, 9))]
        fixed, left = packing.reduce_dominated(Counter(items), capacity)
        rest = [length for length, n in left.items() for _ in range(n)]
        assert sum(times for times, _ in fixed) + (fewest_sequences(rest, capacity) if rest else 0) == fewest_sequences(items, capacity)
        placed = Counter()
        for times, group in packing.plan_sequences(Counter(items), capacity):
            assert times > 0 and sum(group) <= capacity
            for length in group:
                placed[length] += times
        assert placed == Counter(items)


def test_packed_sequences_are_whole_and_gapless(spark):
    docs = odd_documents(spark, [(k, "word " * (k % 37)) for k in range(100, 400)])
    rows = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=64).collect()
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    expected = Counter()
    for r in docs.collect():
        ids = [*library.encode(r["text"] or "", add_special_tokens=False).ids, 1]
        expected.update((r["doc_id"], k, 64 * k, tuple(ids[64 * k:64 * k + 64])) for k in range(-(-len(ids) // 64)))
    assert Counter((r["id"], r["piece"], r["start"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in rows) == expected
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 64 and len(ends) <= 1.02 * sum(ends.values()) / 64 + 1
    assert packing.pack(empty_documents(spark), tokenizer_file("word_bpe_49k.json"), end_id=1).count() == 0


def test_pipeline_on_dirty_and_empty_documents(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    for frame in (docs, docs.limit(0)):
        for name, apply in corpus_pipeline.STAGES[:-1]:
            frame = apply(spark, frame, odd)
            assert frame.schema.simpleString() == docs.schema.simpleString(), name
        frame = corpus_pipeline.STAGES[-1][1](spark, frame, odd)
        assert frame.count() >= 0
    assert corpus_pipeline.run(spark, odd).count() > 0

"""Byte-pair encoding by speculation and verification, and its decoding.

For each distinct word, greedy longest match proposes tokens. A token sequence is the
encoding of its text exactly if each neighbouring pair is the encoding of the pair's text, so
the proposals of a batch are verified by looking all their pairs up at once. A pair that
hasn't been seen is settled by merging its text once. Only words with a pair that fails are merged
in full.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.pieces import PieceCache
from marketlake.llm.words import slices
from marketlake.llm.workers import keep


class WordEncoder:
    """Encodes words with the vocabulary and merges of a tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, tokenizer = spec["model"], Tokenizer.from_file(path)
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.suffix = model.get("end_of_word_suffix") or ""
        self.vocab: dict[str, int] = model["vocab"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.longest = max(map(len, self.vocab))
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.strings = [""] * (max([*self.vocab.values(), *self.added.values()]) + 1)
        for text, token in [*self.vocab.items(), *self.added.items()]:
            self.strings[token] = text
        self.words: dict[str, tuple[int, ...]] = {}
        self.good = np.zeros(0, np.int64)  # sorted pairs that stay apart
        self.bad = np.zeros(0, np.int64)

    def merge(self, symbols: list[str]) -> list[int]:
        """Exact encoding: join the pair of lowest rank, everywhere, until none is left."""
        rank_of, none = self.ranks.get, len(self.ranks)
        while len(symbols) > 1:
            ranks = [rank_of(pair, none) for pair in zip(symbols, symbols[1:])]
            best = min(ranks)
            if best == none:
                break
            out, done = [], 0
            for k in [ranks.index(best)] if ranks.count(best) == 1 else [k for k, r in enumerate(ranks) if r == best]:
                if k >= done:  # else its first symbol has just been joined to the one before
                    out += symbols[done:k]
                    out.append(symbols[k] + symbols[k + 1])
                    done = k + 2
            symbols = out + symbols[done:]
        return [self.vocab[s] for s in symbols if s in self.vocab]

    def symbols(self, word: str) -> list[str]:
        return [*word[:-1], word[-1] + self.suffix]

    def propose(self, word: str) -> list[int] | None:
        """Greedy longest match; None if some character starts no token."""
        out, start, end, vocab = [], 0, len(word), self.vocab
        while start < end:
            last = word[start:] + self.suffix if end - start <= self.longest else ""
            if last in vocab:
                return [*out, vocab[last]]
            for stop in range(min(end - bool(self.suffix), start + self.longest), start, -1):
                if word[start:stop] in vocab:
                    out.append(vocab[word[start:stop]])
                    start = stop
                    break
            else:
                return None
        return out

    def _settle(self, pairs: np.ndarray) -> None:
        """Find out for new pairs whether the encoding of their text keeps them apart."""
        kept = []
        for pair in pairs.tolist():
            both = [pair >> 32, pair & 0xFFFFFFFF]
            text = "".join(self.strings[t] for t in both)
            ends = bool(self.suffix) and text.endswith(self.suffix)
            text = text[:-len(self.suffix)] if ends else text
            kept.append(self.merge(self.symbols(text) if ends else list(text)) == both)
        kept = np.array(kept, bool)
        self.good = np.union1d(self.good, pairs[kept])
        self.bad = np.union1d(self.bad, pairs[~kept])

    def learn(self, words: list[str]) -> None:
        """Encode words that aren't known yet."""
        proposed = [self.propose(word) for word in words]
        sizes = np.array([len(p or ()) for p in proposed], np.int64)
        tokens = np.array([t for p in proposed for t in p or ()], np.int64)
        owner = np.repeat(np.arange(len(words)), sizes)
        inside = owner[1:] == owner[:-1]
        pairs = ((tokens[:-1] << 32) | tokens[1:])[inside]
        distinct = np.unique(pairs)
        self._settle(distinct[~np.isin(distinct, self.good) & ~np.isin(distinct, self.bad)])
        fails = sizes == 0
        fails[owner[1:][inside][np.isin(pairs, self.bad)]] = True
        for word, guess, failed in zip(words, proposed, fails.tolist()):
            self.words[word] = tuple(self.merge(self.symbols(word))) if failed else tuple(guess)

    def encode(self, pieces: list[str]) -> Iterable[bytes]:
        """Ids of pieces of text that start and end where words do."""
        split = []
        for piece in pieces:
            parts = self.split_added.split(piece) if self.split_added and "<" in piece else [piece]
            row = []
            for part in parts:
                if part in self.added:
                    row.append(part)
                elif part:
                    part = self.normalizer.normalize_str(part) if self.normalizer else part
                    row += [word for word, _ in self.pre_tokenizer.pre_tokenize_str(part)]
            split.append(row)
        if len(self.words) > 500_000:
            self.words = {}
        self.learn([w for w in set().union(*split) if w not in self.words and w not in self.added])
        known, added = self.words, self.added
        for row in split:
            yield np.array([t for w in row for t in ((added[w],) if w in added else known[w])], "<u4").tobytes()

    def decode(self, ids: bytes) -> str:
        """The tokens of ids, with one space between them."""
        return " ".join([self.strings[t] for t in np.frombuffer(ids, "<u4").tolist()])


def _encoder(path: str) -> tuple[WordEncoder, PieceCache]:
    words = WordEncoder(path)
    return words, PieceCache(words.encode, words.added)


def encode_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: `id`, `ids` (little-endian unsigned 32-bit integers) and `decoded`.

    `tokenizer` is a tokenizer file whose model is BPE, whose pre-tokenizer drops white space
    and which has no decoder, so decoded tokens keep their word ends. Null and empty texts
    have no ids and decode to an empty text. Other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, cache = keep(("own", tokenizer), lambda: _encoder(tokenizer))
        for batch in batches:
            for a, b in slices(batch.column(1), 1 << 22):
                ids = cache.ids(batch.column(1).slice(a, b - a))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(ids, pa.binary()),
                                                  pa.array(map(words.decode, ids), pa.string())], names=["id", "ids", "decoded"])
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, "id long, ids binary, decoded string")

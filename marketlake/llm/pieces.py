"""Token ids of whole texts, encoding every distinct piece of text only once.

A piece is a word with the white space before it, or the punctuation beside it. Byte-pair tokenizers
split texts at least there, so a text's ids are those of its pieces in order. Words repeat so
often that looking pieces up is faster than encoding whole texts. Pieces are cut and
gathered for many texts at once with numpy and Arrow; only different ones become Python objects.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlake.llm.workers import keep

#: Most bytes of the pieces remembered at a time. Less room takes less memory and more time.
ROOM = 1 << 23
#: Stands between new words while the library encodes many at once, which takes less time than one by one.
MARKER = " !"

OTHER, SPACE, WORD, MARK, QUOTE, LEAD = range(6)
_KINDS = np.full(256, OTHER, np.uint8)
_KINDS[[9, 10, 11, 12, 13, 32]] = SPACE
for _byte in range(33, 127):
    _KINDS[_byte] = WORD if chr(_byte).isalnum() else MARK
_KINDS[ord("'")] = QUOTE
# First bytes of the Latin letters beyond ASCII and of basic Cyrillic; all other characters stay with their neighbours.
_KINDS[[*range(0xC3, 0xCA), 0xD0, 0xD1]] = LEAD
#: Characters of these ranges that aren't letters, or whose lower case has a combining mark.
_NO_LETTERS = np.array([int.from_bytes(c.encode(), "big") for c in "×÷İ"])
#: Whether a piece ends between bytes of two kinds. A quote stays with the letters after it, as in "don't".
_ENDS = np.zeros((6, 6), bool)
_ENDS[[WORD, MARK, QUOTE], SPACE] = True
_ENDS[WORD, [MARK, QUOTE]] = True
_ENDS[MARK, WORD] = True


def _ends(data: np.ndarray) -> np.ndarray:
    """For every byte but the first of some UTF-8 text, whether a piece begins there."""
    kinds = _KINDS[data]
    leads = np.flatnonzero(kinds == LEAD)
    if len(leads):
        letter = ~np.isin(data[leads].astype(np.int64) << 8 | data[leads + 1], _NO_LETTERS)
        kinds[leads] = kinds[leads + 1] = np.where(letter, WORD, OTHER)
    return _ENDS.ravel()[kinds[:-1] * np.uint8(6) + kinds[1:]]


class PieceCache:
    """Ids of texts as little-endian unsigned 32-bit integers; `encode` maps new pieces to theirs.

    Texts that hold one of the strings `added` are encoded whole, as it may span pieces."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], added: Iterable[str] = (), room: int = ROOM):
        self.encode, self.added, self.room, self.known, self.size = encode, list(added), room, {}, 0

    def ids(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text of a string array; none for null and empty texts."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else [0]
        if offsets[-1] == offsets[0]:
            return [b""] * len(texts)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-1] = _ends(data)
        for string in self.added:
            for k in np.flatnonzero(pc.match_substring(texts, string).to_numpy(zero_copy_only=False)):
                begins[offsets[k]:offsets[k + 1]] = False
        begins[offsets] = True
        bounds = np.flatnonzero(begins)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        pieces = pieces.dictionary_encode()
        ids = pa.array(self._look_up(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(pieces.indices)
        places = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(bounds, offsets)].tolist()
        found = memoryview(ids.buffers()[2] or b"")
        return [bytes(found[a:b]) for a, b in zip(places, places[1:])]

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        found = list(map(self.known.get, pieces))
        new = [k for k, ids in enumerate(found) if ids is None]
        for k, ids in zip(new, self.encode([pieces[k].decode() for k in new])):
            found[k] = ids
        added = sum(len(pieces[k]) for k in new)
        if self.size + added > self.room:  # go on with the pieces of these texts only
            self.known, self.size = dict(zip(pieces, found)), sum(map(len, pieces))
        else:
            self.known.update((pieces[k], found[k]) for k in new)
            self.size += added
        return found


def library_encoder(path: str, room: int = ROOM) -> PieceCache:
    """A cache over the tokenizer file at `path`, without special tokens, truncation and padding.

    The Python worker keeps it, so that later tasks know the pieces of earlier ones."""
    return keep(("library", path, room), lambda: _library_encoder(path, room))


def _library_encoder(path: str, room: int) -> PieceCache:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def each(pieces: list[str]) -> Iterable[bytes]:
        for encoded in tokenizer.encode_batch_fast(pieces, add_special_tokens=False):
            yield array("I", encoded.ids).tobytes()

    mark = tokenizer.encode(MARKER, add_special_tokens=False).ids

    def joined(words: list[str]) -> Iterable[bytes]:
        if len(mark) != 1:
            return each(words)
        lines = [MARKER.join([*words[k:k + 100], ""]) for k in range(0, len(words), 100)]
        ids = np.array([i for line in tokenizer.encode_batch_fast(lines, add_special_tokens=False) for i in line.ids], "<u4")
        ends = (4 * np.flatnonzero(ids == mark[0])).tolist()
        if len(ends) != len(words):
            return each(words)
        ids = ids.tobytes()
        return [ids[a:b] for a, b in zip([0, *(end + 4 for end in ends)], ends)]

    def encode(pieces: list[str]) -> Iterable[bytes]:
        for k in range(0, len(pieces), 10_000):
            part = pieces[k:k + 10_000]
            plain = [piece[0] == " " and piece[1:].isalnum() for piece in part]
            words = iter(joined(list(compress(part, plain))))
            others = iter(each([piece for piece, is_plain in zip(part, plain) if not is_plain]))
            yield from (next(words if is_plain else others) for is_plain in plain)
    return PieceCache(encode, [token.content for token in tokenizer.get_added_tokens_decoder().values()], room)

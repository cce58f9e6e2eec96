"""Token ids of whole texts, exactly as the tokenizers library encodes them.

The tokenizer drops white space and never joins characters across it, so the ids of
a text are the ids of its pieces in order.  Most pieces repeat; each worker process
therefore encodes a piece once and keeps the ids.  A piece is a run of letters, a
run of ASCII punctuation or one digit.  Chunks with anything else (apostrophes,
characters beyond Latin-1 letters, ``<``, which may open a special token) are kept
whole, from white space to white space, and encoded as they stand.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from cloakwork.llm.words import SPACE_SEPARATED, range_hashes, text_buffer

#: Pieces remembered by a worker process before it starts afresh (about 40 bytes each).
REMEMBERED_PIECES = 2_000_000

_SPACE, _LETTER, _DIGIT, _PUNCTUATION, _OTHER = range(5)
_CLASS = np.full(256, _OTHER, dtype=np.uint8)
_CLASS[~SPACE_SEPARATED] = _SPACE
_CLASS[0x21:0x7F] = _PUNCTUATION
_CLASS[0x30:0x3A] = _DIGIT
_CLASS[0x41:0x5B] = _CLASS[0x61:0x7B] = _LETTER
_CLASS[[0x27, 0x3C]] = _OTHER  # ' opens contractions, < opens special tokens
_LATIN1_LEAD = 0xC3


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each piece, and whether it is a chunk kept whole."""
    kind = _CLASS[data]
    latin = np.zeros(len(data), dtype=bool)
    latin[1:] = (data[:-1] == _LATIN1_LEAD) & (data[1:] >= 0x80) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    kind[latin] = _LETTER
    kind[:-1][latin[1:]] = _LETTER
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    edge = edge[:-1]

    filled = kind != _SPACE
    opens = filled & edge
    opens[1:] |= filled[1:] & ~filled[:-1]
    opens[:1] |= filled[:1]
    chunk = np.cumsum(opens) - 1
    odd = np.zeros(int(chunk[-1]) + 1 if len(chunk) else 0, dtype=bool)
    odd[chunk[kind == _OTHER]] = True
    whole = filled & odd[np.maximum(chunk, 0)] if len(odd) else filled
    kind[whole] = _OTHER

    begins = opens.copy()
    begins[1:] |= filled[1:] & (kind[1:] != kind[:-1])
    begins |= kind == _DIGIT
    start = np.flatnonzero(begins)
    goes_on = np.append(filled[1:] & ~begins[1:], False)
    stops = np.flatnonzero(filled & ~goes_on) + 1
    return start, stops, kind[start] == _OTHER


class TextEncoder:
    """Encodes Arrow batches of texts with one tokenizer file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        self.closes = np.zeros(max(names.values()) + 1, dtype=bool)
        self.closes[[i for name, i in names.items() if name.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.start = self.length = np.zeros(0, dtype=np.int64)
        self.pool = np.zeros(0, dtype=np.uint32)

    def _encode_new(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, whole: np.ndarray):
        """Ids of pieces, as one array and the number for each piece."""
        texts = [data[s:e].tobytes().decode("utf-8", "replace") for s, e in zip(start.tolist(), end.tolist())]
        count = np.zeros(len(texts), dtype=np.int64)
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        plain = np.flatnonzero(~whole)
        groups = [plain[i : i + 1000] for i in range(0, len(plain), 1000)]
        lines = [" ".join([texts[i] for i in g.tolist()]) for g in groups]
        for g, found in zip(groups, self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)):
            ids = np.array(found.ids, dtype=np.uint32)
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) != len(g):  # a piece that the tokenizer cuts further
                parts += self._one_by_one(texts, g, count)
                continue
            count[g] = np.diff(ends, prepend=0)
            parts.append((g, ids))
        parts += self._one_by_one(texts, np.flatnonzero(whole), count)
        order = np.concatenate([g for g, _ in parts]) if parts else np.zeros(0, dtype=np.int64)
        pool = np.concatenate([ids for _, ids in parts]) if parts else np.zeros(0, dtype=np.uint32)
        begin = np.empty(len(texts), dtype=np.int64)
        begin[order] = np.cumsum(count[order]) - count[order]
        return pool, begin, count

    def _one_by_one(self, texts: list[str], which: np.ndarray, count: np.ndarray) -> list:
        if not len(which):
            return []
        found = self.tokenizer.encode_batch_fast([texts[i] for i in which.tolist()], add_special_tokens=False)
        ids = [np.array(x.ids, dtype=np.uint32) for x in found]
        count[which] = [len(x) for x in ids]
        return [(which, np.concatenate(ids))]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one uint32 array, and where each text's ids begin (one more entry)."""
        data, offsets = text_buffer(texts)
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(texts) + 1, dtype=np.int64)
        start, end, whole = _pieces(data, offsets)
        codes, distinct = pd.factorize(range_hashes(data, start, end))
        at = np.searchsorted(self.known, distinct)
        seen = np.zeros(len(distinct), dtype=bool)
        inside = at < len(self.known)
        seen[inside] = self.known[at[inside]] == distinct[inside]
        if not seen.all():
            if len(self.known) > REMEMBERED_PIECES:
                self._forget()
                seen[:] = False
            first = np.full(len(distinct), len(codes), dtype=np.int64)
            first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
            new = np.flatnonzero(~seen)
            pool, begin, count = self._encode_new(data, start[first[new]], end[first[new]], whole[first[new]])
            known = np.concatenate([self.known, distinct[new]])
            order = np.argsort(known)
            self.known = known[order]
            self.start = np.concatenate([self.start, begin + len(self.pool)])[order]
            self.length = np.concatenate([self.length, count])[order]
            self.pool = np.concatenate([self.pool, pool])
            at = np.searchsorted(self.known, distinct)
        length, begin = self.length[at][codes], self.start[at][codes]
        stop = np.cumsum(length)
        ids = self.pool[np.repeat(begin - stop + length, length) + np.arange(stop[-1] if len(stop) else 0)]
        return ids, np.append(0, stop)[np.searchsorted(start, offsets)]


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The process's encoder for a tokenizer file; what it has learnt serves later batches and tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def with_end(ids: np.ndarray, begin: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts, each followed by ``end_id``."""
    return np.insert(ids, begin[1:], end_id), begin + np.arange(len(begin))


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

"""Words of whole texts as 64-bit hashes, computed over Arrow batches.

A batch of texts is one UTF-8 buffer plus offsets.  Word boundaries, word hashes
and hashes of word sequences are array operations over that buffer, so no text is
split into Python strings.  Every function works on any batch size and on texts of
any length; memory follows the batch, not the corpus.

Hashes are polynomial over odd 64-bit multipliers (prefix sums make any range one
subtraction and one product) and then mixed.  Equal sequences always have equal
hashes; jobs whose results must be exact compare words as well, or accept the
2**-64 chance per pair that different sequences agree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Separators are space, tab, line feed, vertical tab, form feed and carriage return.
SPACE_SEPARATED = np.ones(256, dtype=bool)
SPACE_SEPARATED[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: Words of digits, lower-case letters and any character beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = True
ALPHANUMERIC[0x61:0x7B] = True
ALPHANUMERIC[0x80:] = True

#: Maps A-Z to a-z and every other byte to itself.
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[0x41:0x5B] += 32

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1
_CHUNK = 1 << 18


def _powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64."""
    out = np.empty(count, dtype=np.uint64)
    out[0] = 1
    done = 1
    while done < count:
        step = min(done, count - done)
        out[done : done + step] = out[:step] * np.uint64(pow(base, done, 1 << 64))
        done += step
    return out


class _PowerTable:
    """Powers of a base and of its inverse, grown on demand and kept per process."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < count:
            size = 1 << (count - 1).bit_length()
            self.up, self.down = _powers(self.base, size), _powers(self.inverse, size)
        return self.up, self.down


_BYTES, _WORDS = _PowerTable(_BYTE_BASE), _PowerTable(_WORD_BASE)


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ np.uint64(seed * 0x9E3779B97F4A7C15 & _MASK)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of a batch: byte ranges in ``data``, hashes, and the first word of each text."""

    data: np.ndarray  # bytes of the whole batch, as matched (lower-cased if asked)
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    hash: np.ndarray  # uint64 of each word
    first: np.ndarray  # first[i]:first[i+1] are the words of text i

    def count(self) -> np.ndarray:
        return np.diff(self.first)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each text; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, word_bytes: np.ndarray = SPACE_SEPARATED, lower: bool = False) -> Words:
    """Words of every text: longest runs of bytes that ``word_bytes`` marks."""
    data, offsets = text_buffer(texts)
    if lower:
        data = LOWER_ASCII[data]
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] |= inside[edges]  # a word never crosses from one text into the next
    ends[edges - 1] |= inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, range_hashes(data, start, end), np.searchsorted(start, offsets))


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte range; ranges are in order and do not overlap."""
    out = np.empty(len(start), dtype=np.uint64)
    i = 0
    while i < len(start):  # in pieces, so that the 8-byte prefix sums stay small
        j = max(i + 1, int(np.searchsorted(end, start[i] + _CHUNK, side="right")))
        low, high = start[i], end[j - 1]
        up, down = _BYTES.upto(int(high - low) + 1)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * up[: high - low], out=sums[1:])
        s, e = start[i:j] - low, end[i:j] - low
        out[i:j] = mix((sums[e] - sums[s]) * down[s])
        i = j
    return out


def sequence_hashes(w: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` consecutive words of one text, and its first word.

    Texts with fewer words have none.
    """
    n = len(w.hash)
    if n < length:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    up, down = _WORDS.upto(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(w.hash * up[:n], out=sums[1:])
    whole = np.zeros(n + 1, dtype=np.int32)
    count = w.count()
    full = count >= length
    np.add.at(whole, w.first[:-1][full], 1)
    np.add.at(whole, w.first[1:][full] - length + 1, -1)
    at = np.flatnonzero(np.cumsum(whole[:n]) > 0)
    return mix((sums[at + length] - sums[at]) * down[at]), at


def text_of(w: Words, i: int) -> np.ndarray:
    """Indices of the words of text ``i``."""
    return np.arange(w.first[i], w.first[i + 1])


def small_batches(batches, column: str = "text", most: int = 1 << 21):
    """Cut Arrow record batches so that each piece holds about ``most`` bytes of text (one row at least)."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(column))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, side="right")) - 1)
            yield batch.slice(i, j - i)
            i = j

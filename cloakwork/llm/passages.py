"""Removing passages that an earlier document already has.

A window is 50 consecutive words.  Few windows repeat, so a count-min sketch decides
which ones are worth grouping exactly:

1. Every partition counts, in a sketch of its own, in how many documents each window's
   marker stands.  The marker is the window's least hash over runs of 16 words; equal
   windows have equal markers, so a marker's count is never below the window's.
   Neighbouring windows share markers, which keeps sketches small.
2. The partition sketches are merged slice by slice.  What remains is one bit per cell:
   counted twice or not.  A cell may be shared by chance, which only adds candidates.
3. A second pass groups exactly the windows whose marker was counted twice in every row
   of the sketch, finds each one's first document, and returns the rest to their
   documents, where every word they cover goes.

The bits are broadcast; ``MOST_CELLS`` bounds them.  Beyond that bound more windows
pass the sketch and are grouped, and the result stays the same.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakwork.llm.shared import map_batches
from cloakwork.llm.words import Words, mix, sequence_hashes, small_batches, words

WINDOW = 50
MARKER_WORDS = 16
#: Rows of the sketch; a window counts as repeated when all of them say so.
ROWS = 2
#: Cells in a row of the sketch: at least and at most.  At most, both rows take 128 MB.
LEAST_CELLS, MOST_CELLS = 1 << 20, 1 << 29
SLICE_CELLS = 1 << 18


def markers(w: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and marker of every window."""
    hashes, at = sequence_hashes(w, window)
    if not len(at):  # blank or short texts only
        return hashes, at, hashes
    runs, start = sequence_hashes(w, min(MARKER_WORDS, window))
    least = np.full(len(w.hash), np.iinfo(np.uint64).max, dtype=np.uint64)
    least[start] = runs
    reach, span = 1, window - min(MARKER_WORDS, window) + 1
    while reach < span:  # least over [i, i + reach), doubling reach
        step = min(reach, span - reach)
        least = np.minimum(least, np.append(least[step:], np.full(min(step, len(least)), least[-1])))
        reach += step
    return hashes, at, least[at]


def _cells(markers: np.ndarray, bits: int) -> np.ndarray:
    """The cell of each marker in every row, numbered across rows."""
    shift = np.uint64(64 - bits)
    return np.stack([(mix(markers, row + 1) >> shift) + np.uint64(row << bits) for row in range(ROWS)])


def repeated_cells(docs: DataFrame, window: int = WINDOW) -> tuple[np.ndarray, int]:
    """One bit for each cell of the merged sketch that counted twice, and the cells of a row as a power of two."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = int(np.clip(chars // 12, LEAST_CELLS, MOST_CELLS) - 1).bit_length()  # about eight cells for each marker

    def count(batches):
        seen = []
        for batch in small_batches(batches):
            w = words(batch.column("text"))
            _, at, marker = markers(w, window)
            doc = np.searchsorted(w.first, at, side="right").astype(np.uint64)
            new = np.ones(len(at), dtype=bool)
            new[1:] = (marker[1:] != marker[:-1]) | (doc[1:] != doc[:-1])
            marker, doc = marker[new], doc[new]
            _, once = np.unique(marker ^ mix(doc), return_index=True)  # a document counts once
            seen.append(_cells(marker[once], bits).ravel())
        cell, n = np.unique(np.concatenate(seen), return_counts=True) if seen else (np.zeros(0, np.uint64), np.zeros(0))
        part = (cell // np.uint64(SLICE_CELLS)).astype(np.int64)
        cut = np.flatnonzero(np.diff(part, prepend=-1))
        for a, b in zip(cut.tolist(), [*cut[1:].tolist(), len(cell)]):
            place = (cell[a:b] % np.uint64(SLICE_CELLS)).astype("<u4")
            yield pa.RecordBatch.from_pydict(
                {"slice": [int(part[a])], "once": [place.tobytes()], "again": [place[n[a:b] > 1].tobytes()]})

    def merge(batches):
        merged: dict[int, np.ndarray] = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            seen = merged.setdefault(row["slice"], np.zeros((2, SLICE_CELLS), dtype=bool))
            place = np.frombuffer(row["once"], dtype="<u4")
            seen[1, place] |= seen[0, place]
            seen[0, place] = True
            seen[1, np.frombuffer(row["again"], dtype="<u4")] = True
        for part, seen in merged.items():
            yield pa.RecordBatch.from_pydict({"slice": [part], "bits": [np.packbits(seen[1]).tobytes()]})

    partial = map_batches(docs.select("text"), count, "slice long, once binary, again binary")
    out = np.zeros(ROWS << bits >> 3, dtype=np.uint8)
    for row in map_batches(partial.repartition("slice"), merge, "slice long, bits binary").collect():
        out[row["slice"] * SLICE_CELLS >> 3 :][: SLICE_CELLS >> 3] = np.frombuffer(row["bits"], dtype=np.uint8)
    return out, bits


def _candidates(docs: DataFrame, window: int) -> DataFrame:
    """``hash, doc_id`` of every window that the sketch estimates to be in two documents."""
    found, bits = repeated_cells(docs, window)
    shared = docs.sparkSession.sparkContext.broadcast(found)

    def pick(batches):
        for batch in small_batches(batches):
            w = words(batch.column("text"))
            hashes, at, marker = markers(w, window)
            cell = _cells(marker, bits)
            twice = (shared.value[cell >> np.uint64(3)] >> (7 - (cell & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)
            hashes, doc = hashes[twice], np.searchsorted(w.first, at[twice], side="right") - 1
            once = ~pd.Series(hashes ^ mix(doc.astype(np.uint64))).duplicated().to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[once].view(np.int64)), batch.column("doc_id").take(pa.array(doc[once]))],
                names=["hash", "doc_id"])

    return map_batches(docs, pick, "hash long, doc_id long")


def _joined(w: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    start, size = w.start[keep], (w.end - w.start)[keep] + 1
    stop = np.cumsum(size)
    source = np.repeat(start - stop + size, size) + np.arange(stop[-1] if len(stop) else 0)
    out = w.data[np.minimum(source, len(w.data) - 1)] if len(source) else np.zeros(0, dtype=np.uint8)
    out[stop - 1] = 0x20
    kept = np.append(0, np.cumsum(keep))[w.first]  # kept words before each text
    edge = np.append(0, stop)[kept]
    drop = stop[kept[1:][np.diff(kept) > 0] - 1] - 1  # no space after a text's last word
    edge -= np.append(0, np.cumsum(np.diff(kept) > 0))
    out = np.delete(out, drop)
    return pa.Array.from_buffers(pa.large_string(), len(edge) - 1, [None, pa.py_buffer(edge.astype(np.int64)), pa.py_buffer(out)])


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove what earlier documents have: ``doc_id, n_words, n_removed, text``.

    Every word covered by a window that also starts in a document with a smaller doc_id
    goes; windows are judged on the input, not on what is left.  ``text`` is the
    remaining words joined by one space.  A null text has no words; documents shorter
    than a window stay whole; repeated rows (equal ids) do not remove each other; rows
    without an id come after all others; other columns are ignored.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), "text")
    found = _candidates(docs, window)
    first = found.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    later = found.join(first.select("hash", "first"), "hash").where("doc_id > first")
    gone = later.groupBy("doc_id").agg(F.collect_list("hash").alias("gone"))

    def cut(batches):
        for batch in small_batches(batches):
            w = words(batch.column("text"))
            hashes, at = sequence_hashes(w, window)
            repeated = np.zeros(len(w.hash) + 1, dtype=np.int64)
            gone, place = batch.column("gone"), np.searchsorted(at, w.first)
            for i in np.flatnonzero(gone.is_valid().to_numpy(zero_copy_only=False)).tolist():
                known = gone[i].values.to_numpy().view(np.uint64)
                hit = at[place[i] : place[i + 1]][np.isin(hashes[place[i] : place[i + 1]], known)]
                repeated[hit] += 1
                repeated[hit + window] -= 1
            keep = np.cumsum(repeated[:-1]) == 0
            kept = np.append(0, np.cumsum(keep))[w.first]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(w.count()), pa.array(w.count() - np.diff(kept)),
                 _joined(w, keep).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    cleaned = map_batches(docs.join(gone, "doc_id", "left").select("doc_id", "text", "gone"), cut,
                          "doc_id long, n_words long, n_removed long, text string")
    return cleaned.withColumn("doc_id", F.when(F.col("doc_id") != (1 << 63) - 1, F.col("doc_id")))

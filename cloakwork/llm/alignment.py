"""Lining up the tokens that two tokenizers give for the same texts.

Vocabulary A is a byte-level tokenizers file, vocabulary B a sentencepiece model.  Both
cover the same bytes, so their tokens can be compared by byte ranges: where tokens of both
end together, a group ends; tokens whose ranges overlap are linked.  How usual a link is
says the number of documents that hold the same pair of ids linked.

1. Every task aligns its documents and counts, for each pair, the documents that hold it.
2. The distinct pairs are dealt into slices, and each slice gets a minimal perfect hash:
   its pairs are numbered without gaps and without storing an index.  The pairs themselves
   are kept in that order, to tell unknown pairs apart.
3. Counts become dense vectors indexed by hash, which are summed in a tree.
4. A second pass aligns the documents again and looks the counts up.

Tokens never cross from a word into the space after it in either vocabulary, so a text is
aligned chunk by chunk (white space and what follows it), and each worker process aligns a
distinct chunk only once.  Vocabularies that do not promise this are aligned by whole texts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cloakwork.llm.shared import file_system, in_shared_folder, map_batches
from cloakwork.llm.words import mix, range_hashes, small_batches, text_buffer
from cloakwork.session import new_run_dir

#: Distinct pairs in a slice, roughly, and slices that a worker process keeps in memory.
SLICE_PAIRS, HELD_SLICES = 1 << 17, 32
#: Chunks that a worker process remembers before it starts afresh (about 100 bytes each).
REMEMBERED_CHUNKS = 1_000_000
#: Pair counts that a task gathers before it merges or hands them on.
GATHERED_PAIRS = 2_000_000
#: Tasks that the first turn of a tree sum deals each slice to.
LANES = 16


def _byte_characters() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes as: printable Latin-1 stands for itself, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Two tokenizers and the bytes of all their tokens."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a, self.b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        self.a.encode_special_tokens = True
        byte_of = _byte_characters()
        names = self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.a_bytes[i] = bytes(byte_of[c] for c in name)
        self.b_bytes = [
            bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(self.b.id_to_piece(i) for i in range(self.b.get_piece_size()))]
        with open(byte_level, encoding="utf-8") as file:
            rules = json.load(file)
        splits = (rules["pre_tokenizer"] or {}).get("type") == "ByteLevel" and rules["pre_tokenizer"].get("use_regex", True)
        #: Whether no token of either vocabulary holds a space after anything else.
        self.by_chunk = bool(splits) and not any(re.search(rb"[^ ] ", token) for token in self.b_bytes)
        self.n_b = len(self.b_bytes)
        self.a_size, self.b_size = (np.array([len(x) for x in tokens]) for tokens in (self.a_bytes, self.b_bytes))

    def align(self, chunks: list[bytes], write_groups: bool = False) -> dict[str, np.ndarray]:
        """What is known about each chunk (a space and the text after it), one row per chunk.

        ``good`` is false where a vocabulary does not give the bytes back; such chunks have no
        tokens.  ``pairs`` and, if wanted, ``groups`` are pools; rows hold the end of their part.
        """
        texts = [chunk.decode() for chunk in chunks]
        a = [x.ids for x in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        b = self.b.encode([text[1:] for text in texts], num_threads=1)
        good = np.array([
            b"".join([self.a_bytes[i] for i in x]) == chunk == b"".join([self.b_bytes[i] for i in y]) for x, y, chunk in zip(a, b, chunks)])
        a, b = [x if ok else [] for x, ok in zip(a, good)], [y if ok else [] for y, ok in zip(b, good)]
        n_a, n_b = (np.array([len(x) for x in ids]) for ids in (a, b))
        a_ids, b_ids = (np.array([i for x in ids for i in x], dtype=np.int64) for ids in (a, b))
        a_end, b_end = np.cumsum(self.a_size[a_ids]), np.cumsum(self.b_size[b_ids])
        cuts = np.union1d(a_end, b_end)  # between two cuts one token of A overlaps one of B
        in_a, in_b = np.searchsorted(a_end, cuts), np.searchsorted(b_end, cuts)
        both = (a_end[in_a] == cuts) & (b_end[in_b] == cuts)
        edge = np.append(0, a_end)[np.cumsum(n_a)]  # the byte after each chunk
        links_end = np.searchsorted(cuts, edge, side="right")
        found = {"good": good, "pairs_end": links_end, "pairs": a_ids[in_a] * self.n_b + b_ids[in_b]}
        if not write_groups:
            return found
        groups_end = np.searchsorted(cuts[both], edge, side="right")
        a_text, b_text = list(map(str, a_ids.tolist())), list(map(str, b_ids.tolist()))
        parts, i, j = [], 0, 0
        for i_next, j_next in zip((in_a[both] + 1).tolist(), (in_b[both] + 1).tolist()):
            parts.append(f"{','.join(a_text[i:i_next])}|{','.join(b_text[j:j_next])};")
            i, j = i_next, j_next
        written = np.append(0, np.cumsum([len(x) for x in parts])).astype(np.int64)
        return found | {
            "n_a": n_a, "n_b": n_b, "n_groups": np.diff(groups_end, prepend=0), "n_links": np.diff(links_end, prepend=0),
            "groups_end": written[groups_end], "groups": np.frombuffer("".join(parts).encode(), dtype=np.uint8)}


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def chunks_of(texts: pa.Array, by_chunk: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts, each with a space in front, the start and end of each chunk, and each text's first chunk.

    Chunks start at a space after a character that is not white space, but never at a last
    character.  Empty texts have none.
    """
    texts = texts.fill_null("")
    data, offsets = text_buffer(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")))
    starts = np.zeros(len(data) + 1, dtype=bool)
    if by_chunk and len(data):
        starts[3:-1] = (data[3:] == 0x20) & (data[2:-1] > 0x20) & (data[2:-1] != 0x7F)
        # White space beyond ASCII starts with C2, E1, E2 or E3; other characters that do just end no chunk.
        starts[3:-1] &= ~np.isin(data[:-3], [0xE1, 0xE2, 0xE3]) & (data[1:-2] != 0xC2)
        starts[offsets[1:] - 1] = False
    starts[offsets] = True
    start = np.flatnonzero(starts[:-1])
    return data, start, np.append(start[1:], len(data))[: len(start)], np.searchsorted(start, offsets)


class _Known:
    """What a worker process has learnt about the chunks it has met."""

    def __init__(self, learn):
        self.learn = learn
        self._forget()

    def _forget(self) -> None:
        self.hash, self.row = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.columns: dict[str, np.ndarray] = {}

    def rows(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The row of every chunk; ``columns`` holds what is known."""
        codes, distinct = pd.factorize(range_hashes(data, start, end))
        if len(self.hash) > REMEMBERED_CHUNKS:
            self._forget()
        at = np.searchsorted(self.hash, distinct)
        new = np.append(self.hash, np.uint64(0))[at] != distinct
        new |= at == len(self.hash)
        if new.any():
            first = np.empty(len(distinct), dtype=np.int64)
            first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
            found = self.learn([data[start[i] : end[i]].tobytes() for i in first[new].tolist()])
            n = len(self.row)
            for name, values in found.items():
                old = self.columns.get(name, values[:0])
                if name.endswith("_end"):  # the end of a part of a pool
                    values = values + (old[-1] if len(old) else 0)
                self.columns[name] = np.concatenate([old, values])
            known = np.concatenate([self.hash, distinct[new]])
            order = np.argsort(known)
            self.hash, self.row = known[order], np.concatenate([self.row, np.arange(n, n + new.sum())])[order]
            at = np.searchsorted(self.hash, distinct)
        return self.row[at][codes]

    def parts(self, pool: str, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pool's values for these rows, one after another, and the number for each row."""
        end = self.columns[f"{pool}_end"]
        begin = np.append(0, end)[rows]
        size = end[rows] - begin
        stop = np.cumsum(size)
        return self.columns[pool][np.repeat(begin - stop + size, size) + np.arange(stop[-1] if len(stop) else 0)], size


_LATEST: dict[tuple, _Known] = {}


def _known_chunks(purpose: tuple, learn) -> _Known:
    """What this process knows for ``purpose``; it serves later tasks until another purpose comes up."""
    if purpose not in _LATEST:
        _LATEST.clear()
        _LATEST[purpose] = _Known(learn)
    return _LATEST[purpose]


def _good_texts(known: _Known, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether both vocabularies give every chunk of a text back."""
    bad = np.append(0, np.cumsum(~known.columns["good"][rows])) if len(rows) else np.zeros(1, dtype=np.int64)
    return bad[first[1:]] == bad[first[:-1]]


def pair_counts(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """``pair, n`` for every task: in how many of its documents each pair of ids is linked."""

    def merged(parts):
        pair, n = (np.concatenate(x) for x in zip(*parts))
        code, distinct = pd.factorize(pair, sort=True)
        return distinct, np.bincount(code, n, minlength=len(distinct)).astype(np.int64)

    def count(batches):
        aligner = _aligner(byte_level, pieces)
        known, parts = _known_chunks((byte_level, pieces), aligner.align), [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for batch in small_batches(batches):
            data, start, end, first = chunks_of(batch.column("text"), aligner.by_chunk)
            if not len(start):
                continue
            rows = known.rows(data, start, end)
            text = np.repeat(np.arange(batch.num_rows), np.diff(first))
            use = _good_texts(known, rows, first)[text]
            size = len(known.row)
            once = pd.unique(text[use] * size + rows[use])  # a text's chunks, and then its pairs, count once
            pair, n = known.parts("pairs", once % size)
            code, distinct = pd.factorize(pair)
            held = pd.unique(np.repeat(once // size, n) * max(len(distinct), 1) + code)
            parts.append((distinct, np.bincount(held % max(len(distinct), 1), minlength=len(distinct))))
            if sum(len(p) for p, _ in parts) > GATHERED_PAIRS:
                parts = [merged(parts)]
                if len(parts[0][0]) > GATHERED_PAIRS // 2:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, parts.pop())), names=["pair", "n"])
                    parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, merged(parts))), names=["pair", "n"])

    return map_batches(docs.select("text"), count, "pair long, n long")


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """A minimal perfect hash of distinct keys, as levels of bits.

    Keys that are alone in their cell of a level set its bit; the others go on to the next.
    A key's number is the count of set bits before its own.
    """
    levels = []
    while len(keys):
        cell = mix(keys.astype(np.uint64), len(levels) + 1) % np.uint64(2 * len(keys))
        alone = np.bincount(cell.astype(np.int64), minlength=2 * len(keys)) == 1
        levels.append(alone)
        keys = keys[~alone[cell]]
    return levels


class PairSlice:
    """One slice of the pairs: their perfect hash, the pairs in its order, and their counts once known."""

    def __init__(self, path: str):
        system, inner = file_system(path)
        with system.open_input_file(inner) as source:
            row = pq.ParquetFile(source).read().to_pylist()[0]
        bits = np.unpackbits(np.frombuffer(row["bits"], dtype=np.uint8)).astype(bool)
        self.levels = np.split(bits[: sum(row["sizes"])], np.cumsum(row["sizes"])[:-1])
        before = np.append(0, np.cumsum([level.sum() for level in self.levels]))
        self.ranks = [np.cumsum(level, dtype=np.int32) - 1 + n for level, n in zip(self.levels, before.tolist())]
        self.keys = np.frombuffer(row["keys"], dtype="<i8")
        self.counts = np.frombuffer(row["counts"], dtype="<i8") if "counts" in row else None

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for keys that are not in the slice."""
        out, left = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for turn, (level, rank) in enumerate(zip(self.levels, self.ranks)):
            cell = (mix(keys[left].astype(np.uint64), turn + 1) % np.uint64(len(level))).astype(np.int64)
            hit = level[cell]
            out[left[hit]] = rank[cell[hit]]
            left = left[~hit]
        out[(out >= 0) & (self.keys[out] != keys)] = -1
        return out


@lru_cache(maxsize=HELD_SLICES)
def _pair_slice(path: str) -> PairSlice:
    return PairSlice(path)


def _slice_files(slices: DataFrame) -> dict[int, str]:
    """Write one file for each row of ``slices`` (``slice`` and more) to the shared folder: slice -> file."""
    path = new_run_dir(slices.sparkSession, "pairs")
    slices.write.partitionBy("slice").parquet(path)
    files = slices.sparkSession.read.parquet(path).inputFiles() if not slices.isEmpty() else []
    return {int(re.search(r"/slice=(\d+)/", file)[1]): file for file in files}


def _hashed_pairs(pairs: DataFrame, n_slices: int) -> DataFrame:
    """``slice, sizes, bits, keys``: a perfect hash for each slice of the distinct ``pair`` values."""

    def build(batches):
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            pair = batch.column("pair").to_numpy()
            for s in np.unique(pair % n_slices).tolist():
                held.setdefault(s, []).append(pair[pair % n_slices == s])
        for s, parts in held.items():
            keys = np.concatenate(parts)
            levels, left, order = perfect_hash(keys), keys, []
            for turn, level in enumerate(levels):
                cell = (mix(left.astype(np.uint64), turn + 1) % np.uint64(len(level))).astype(np.int64)
                hit = level[cell]
                order.append(left[hit][np.argsort(cell[hit])])
                left = left[~hit]
            yield pa.RecordBatch.from_pydict({
                "slice": [s], "sizes": [[len(level) for level in levels]],
                "bits": [np.packbits(np.concatenate(levels)).tobytes()], "keys": [np.concatenate(order).astype("<i8").tobytes()]})

    dealt = pairs.repartition(n_slices, F.pmod("pair", F.lit(n_slices)))
    return map_batches(dealt, build, "slice long, sizes array<long>, bits binary, keys binary")


def _summed_counts(counts: DataFrame, hashes: dict[int, str]) -> DataFrame:
    """``slice, counts``: for each slice a vector of counts in the order of its perfect hash."""

    def spread(batches):
        lane, vectors = TaskContext.get().partitionId() % LANES, {}

        def vectors_out():
            for s, vector in vectors.items():
                yield pa.RecordBatch.from_pydict({"slice": [s], "lane": [lane], "counts": [vector.tobytes()]})
            vectors.clear()

        def add(parts):
            pair, n = (np.concatenate(x) for x in zip(*parts))
            part = pair % len(hashes)
            order = np.argsort(part, kind="stable")
            edge = np.searchsorted(part[order], np.arange(len(hashes) + 1))
            for s in np.flatnonzero(np.diff(edge)).tolist():
                own = order[edge[s] : edge[s + 1]]
                pairs = _pair_slice(hashes[s])
                if s not in vectors and len(vectors) >= HELD_SLICES:
                    yield from vectors_out()
                vector = vectors.setdefault(s, np.zeros(len(pairs.keys), dtype="<i8"))
                np.add.at(vector, pairs.places(pair[own]), n[own])

        parts = []
        for batch in batches:
            parts.append((batch.column("pair").to_numpy(), batch.column("n").to_numpy()))
            if sum(len(p) for p, _ in parts) > GATHERED_PAIRS:
                yield from add(parts)
                parts = []
        if parts:
            yield from add(parts)
        yield from vectors_out()

    def total(batches):
        key, vector = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if (row["slice"], row["lane"]) != key:
                    if key:
                        yield pa.RecordBatch.from_pydict({"slice": [key[0]], "lane": [key[1]], "counts": [vector.tobytes()]})
                    key, vector = (row["slice"], row["lane"]), 0
                vector = vector + np.frombuffer(row["counts"], dtype="<i8")
        if key:
            yield pa.RecordBatch.from_pydict({"slice": [key[0]], "lane": [key[1]], "counts": [vector.tobytes()]})

    schema = "slice long, lane long, counts binary"
    rows = map_batches(counts, spread, schema)
    for lane in (F.col("lane"), F.lit(0).cast("long")):  # first within lanes, then across them
        rows = map_batches(rows.withColumn("lane", lane).repartition("slice", "lane").sortWithinPartitions("slice", "lane"), total, schema)
    return rows.drop("lane")


def _highest_counts(slices: DataFrame, n_b: int, n_a: int) -> np.ndarray:
    """The highest count of each id of A over all pairs; as long as the vocabulary."""

    def highest(batches):
        best = np.zeros(n_a, dtype=np.int64)
        for row in (row for batch in batches for row in batch.to_pylist()):
            np.maximum.at(best, np.frombuffer(row["keys"], "<i8") // n_b, np.frombuffer(row["counts"], "<i8"))
        used = np.flatnonzero(best)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(best[used])], names=["a", "n"])

    out = np.zeros(n_a, dtype=np.int64)
    for a, n in map_batches(slices.select("keys", "counts"), highest, "a long, n long").groupBy("a").agg(F.max("n")).collect():
        out[a] = n
    return out


def align_documents(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) and a sentencepiece model (B) in every text.

    Returns for every row ``doc_id, n_a, n_b, n_groups, n_links``, the links whose count is
    the highest of their A id in the whole corpus (``n_best``), the sum of counts over all
    links (``count_sum``), and ``groups_sha256``, a digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``.  Texts are encoded with a space in front; special tokens count as
    ordinary text.  Null and empty texts, and texts whose bytes a vocabulary does not give
    back, have no tokens: zeros and an empty digest.  Repeated rows count as documents of
    their own; an empty table gives no rows; other columns are ignored.
    """
    counts = in_shared_folder(pair_counts(docs, byte_level, pieces), "pair-counts")
    pairs = in_shared_folder(counts.select("pair").distinct(), "distinct-pairs")
    n_slices = pairs.count() // SLICE_PAIRS + 1 | 1
    hashes = in_shared_folder(_hashed_pairs(pairs, n_slices), "pair-hashes")
    files = _slice_files(hashes)
    if len(files) < n_slices:  # too few pairs to fill every slice
        n_slices = 1
        hashes = in_shared_folder(_hashed_pairs(pairs, n_slices), "pair-hashes")
        files = _slice_files(hashes)
    slices = in_shared_folder(hashes.join(_summed_counts(counts, files), "slice"), "pair-slices")
    local = _aligner(byte_level, pieces)
    best, files = _highest_counts(slices, local.n_b, len(local.a_bytes)), _slice_files(slices)

    def measure(batches):
        aligner = _aligner(byte_level, pieces)

        def learn(chunks: list[bytes]) -> dict[str, np.ndarray]:
            found = aligner.align(chunks, write_groups=True)
            pair, end = found.pop("pairs"), found.pop("pairs_end")
            count = np.zeros(len(pair), dtype=np.int64)
            for s in np.unique(pair % n_slices).tolist():
                own, table = np.flatnonzero(pair % n_slices == s), _pair_slice(files[s])
                place = table.places(pair[own])
                count[own] = np.where(place >= 0, table.counts[place], 0)
            sums = (np.append(0, np.cumsum(x))[end] for x in (count == best[pair // aligner.n_b], count))
            return found | {name: np.diff(x, prepend=0) for name, x in zip(("n_best", "count_sum"), sums)}

        known, names = _known_chunks(tuple(files.values()), learn), ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
        for batch in small_batches(batches):
            data, start, end, first = chunks_of(batch.column("text"), aligner.by_chunk)
            sums, digests = np.zeros((len(names), batch.num_rows), dtype=np.int64), [""] * batch.num_rows
            if len(start):
                rows = known.rows(data, start, end)
                good = _good_texts(known, rows, first) & (np.diff(first) > 0)
                for i, name in enumerate(names):
                    sums[i] = np.diff(np.append(0, np.cumsum(known.columns[name][rows]))[first]) * good
                groups, size = known.parts("groups", rows)
                edge = np.append(0, np.cumsum(size))[first].tolist()
                for i in np.flatnonzero(good).tolist():
                    digests[i] = hashlib.sha256(groups[edge[i] : edge[i + 1] - 1]).hexdigest()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *map(pa.array, sums), pa.array(digests)], names=["doc_id", *names, "groups_sha256"])

    return map_batches(docs.select("doc_id", "text"), measure, "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                       "n_best long, count_sum long, groups_sha256 string")

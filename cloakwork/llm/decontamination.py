"""Finding benchmark passages in training documents, and removing those documents.

Every Arrow batch of documents becomes a suffix array: its word positions sorted by the
words that follow.  Every suffix of every benchmark item is looked up in it by binary
search, which yields all places where the item's next ``WINDOW`` words stand verbatim.
Neighbouring finds on one diagonal are one longer match.  Documents are read once and
never shuffled; each batch is a shard of its own.

Benchmark items are hashed once into sorted blocks of bounded size in the shared
folder.  Tasks map them into memory and search them one after another, so the
benchmark may be of any size.
"""

from __future__ import annotations

import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakwork.llm.shared import columns_of, file_system, map_batches
from cloakwork.llm.words import ALPHANUMERIC, Words, mix, sequence_hashes, small_batches, words
from cloakwork.session import new_run_dir

WINDOW = 10
#: Characters of benchmark text in one block.
BLOCK_CHARS = 64_000_000

_BLOCK = pa.schema([("hash", pa.uint64()), ("check", pa.uint64()), ("length", pa.int32()),
                    ("place", pa.int64()), ("item", pa.string())])


def _check(w: Words, at: np.ndarray, length: int) -> np.ndarray:
    """A second hash of the same words, to confirm what the first one finds."""
    if not len(at):
        return np.zeros(0, dtype=np.uint64)
    rows = mix(w.hash[at[:, None] + np.arange(length)], 1)
    return (rows * mix(np.arange(length, dtype=np.uint64), 2)).sum(axis=1, dtype=np.uint64)


def _item_windows(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Windows of benchmark items, sorted by length and hash; a short item is one window."""
    w = words(batch.column("text"), ALPHANUMERIC, lower=True)
    count, parts = w.count(), []
    for length in np.unique(np.minimum(count[count > 0], window)).tolist():
        hashes, at = sequence_hashes(w, length)
        item = np.searchsorted(w.first, at, side="right") - 1
        keep = (count[item] == length) | (length == window)
        hashes, at, item = hashes[keep], at[keep], item[keep]
        order = np.argsort(hashes)
        parts.append(pa.RecordBatch.from_arrays(
            [pa.array(hashes[order]), pa.array(_check(w, at, length)[order]), pa.array(np.full(len(at), length, np.int32)),
             pa.array((at - w.first[item])[order]), batch.column("item").take(pa.array(item[order]))], schema=_BLOCK))
    return pa.Table.from_batches(parts, _BLOCK).combine_chunks()


def benchmark_blocks(items: DataFrame, window: int = WINDOW) -> list[str]:
    """Write the windows of ``item_id, text`` as sorted blocks and return their paths."""
    folder = new_run_dir(items.sparkSession, "benchmark")
    texts = items.select(F.col("item_id").cast("string").alias("item"), "text")

    def write(batches):
        for batch in small_batches(batches, most=BLOCK_CHARS):
            path = f"{folder}/{uuid.uuid4().hex}.arrow"
            system, inner = file_system(path)
            system.create_dir(inner.rpartition("/")[0], recursive=True)
            block = _item_windows(batch, window)
            with system.open_output_stream(inner) as sink, pa.ipc.new_file(sink, _BLOCK) as writer:
                writer.write_table(block)
            yield pa.RecordBatch.from_pydict({"path": [path]})

    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    return [row.path for row in map_batches(texts.repartition(1 + chars // BLOCK_CHARS), write, "path string").collect()]


@lru_cache(maxsize=1)
def _load(path: str) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
    """A block's windows by length: hash, check, place in the item, item.

    A worker process keeps the last block, so a benchmark of one block is read once per
    worker and not once per batch of documents.
    """
    system, inner = file_system(path)
    source = pa.memory_map(inner) if system.type_name == "local" else system.open_input_file(inner)
    block = {name: column.combine_chunks() for name, column in zip(_BLOCK.names, pa.ipc.open_file(source).read_all().columns)}
    lengths, start = np.unique(block["length"].to_numpy(), return_index=True)  # rows are sorted by length
    parts = []
    for length, low, high in zip(lengths.tolist(), start.tolist(), [*start[1:].tolist(), len(block["length"])]):
        numbers = (block[name][low:high].to_numpy() for name in ("hash", "check", "place"))
        parts.append((length, *numbers, block["item"][low:high]))
    return parts


def find_matches(w: Words, blocks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Every benchmark window in a batch: first word, number of words, place in the item, item."""
    at, size, place, item = [], [], [], []
    arrays = {}  # suffix arrays of the batch, by the number of leading words they are sorted on
    for path in blocks:
        for length, wanted, check, places, items in _load(path):
            if length not in arrays:
                hashes, start = sequence_hashes(w, length)
                order = np.argsort(hashes)
                arrays[length] = hashes[order], start[order]
            suffixes, start = arrays[length]
            low, high = np.searchsorted(suffixes, wanted), np.searchsorted(suffixes, wanted, side="right")
            n = high - low
            row = np.repeat(np.arange(len(wanted)), n)
            found = start[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
            same = _check(w, found, length) == check[row]
            row, found = row[same], found[same]
            at.append(found)
            size.append(np.full(len(found), length))
            place.append(places[row])
            item.append(items.take(pa.array(row)))
    if not at:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, pa.array([], pa.string())
    return np.concatenate(at), np.concatenate(size), np.concatenate(place), pa.concat_arrays(item)


def _words_hit(w: Words, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Words of each text that some match covers."""
    change = np.zeros(len(w.hash) + 1, dtype=np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + size, -1)
    covered = np.append(0, np.cumsum(np.cumsum(change[:-1]) > 0))
    return covered[w.first[1:]] - covered[w.first[:-1]]


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Benchmark overlap of every document: ``doc_id, n_words, n_hit, items``.

    A word counts as hit inside any run of ``window`` words that an item has too, or
    inside a whole item of fewer words.  ``items`` lists the ids of such items as text,
    sorted.  Words are runs of letters and digits, A-Z lower-cased.  Null and empty
    texts have no words and match nothing; items without an id count as hits but are not
    listed; repeated rows are each reported; other columns are ignored.
    """
    blocks = benchmark_blocks(items, window)

    def report(batches):
        for batch in small_batches(batches):
            w = words(batch.column("text"), ALPHANUMERIC, lower=True)
            at, size, _, item = find_matches(w, blocks)
            found = [set() for _ in range(batch.num_rows)]
            for i, name in zip((np.searchsorted(w.first, at, side="right") - 1).tolist(), item.to_pylist()):
                if name is not None:
                    found[i].add(name)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(w.count()), pa.array(_words_hit(w, at, size)),
                 pa.array([sorted(x) for x in found], pa.list_(pa.string()))],
                names=["doc_id", "n_words", "n_hit", "items"])

    return map_batches(docs.select("doc_id", "text"), report, "doc_id long, n_words long, n_hit long, items array<string>")


def longest_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where documents repeat items: ``doc_id, item, doc_word, item_word, n_words``, longest runs only."""
    blocks = benchmark_blocks(items, window)

    def locate(batches):
        for batch in small_batches(batches):
            w = words(batch.column("text"), ALPHANUMERIC, lower=True)
            at, size, place, item = find_matches(w, blocks)
            code = item.dictionary_encode().indices.fill_null(-1).to_numpy() if len(item) else at
            doc = np.searchsorted(w.first, at, side="right") - 1
            order = np.lexsort((at, at - place, code, doc))
            at, size, place, code, doc = at[order], size[order], place[order], code[order], doc[order]
            begins = np.ones(len(at), dtype=bool)
            begins[1:] = (np.diff(at) != 1) | (np.diff(at - place) != 0) | (np.diff(code) != 0) | (np.diff(doc) != 0)
            first = np.flatnonzero(begins)
            last = np.append(first[1:], len(at))[: len(first)] - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()).take(pa.array(doc[first])), item.take(pa.array(order[first])),
                 pa.array(at[first] - w.first[doc[first]]), pa.array(place[first]),
                 pa.array(at[last] + size[last] - at[first])],
                names=["doc_id", "item", "doc_word", "item_word", "n_words"])

    return map_batches(docs.select("doc_id", "text"), locate,
                       "doc_id long, item string, doc_word long, item_word long, n_words long")


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns are kept."""
    blocks = benchmark_blocks(items, window)

    def clean(batches):
        for batch in small_batches(batches):
            w = words(batch.column("text"), ALPHANUMERIC, lower=True)
            at, size, _, _ = find_matches(w, blocks)
            yield batch.filter(pc.equal(pa.array(_words_hit(w, at, size)), 0))

    return map_batches(docs, clean, columns_of(docs))

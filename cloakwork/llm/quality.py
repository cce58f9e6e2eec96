"""Text quality: counts of bad signs, and a classifier over hashed words and characters.

The classifier is a logistic regression.  Its features are shares: of a text's words and
word pairs, and of its runs of four bytes, that fall into each of 2**15 hashed slots.  It is
fitted in one task on at most ``SAMPLE`` labelled rows; a fifth of them, held back from
the fit, then maps its output to probabilities.  Texts are scored in Arrow batches.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakwork.llm.shared import map_batches
from cloakwork.llm.words import SPACE_SEPARATED, Words, mix, range_hashes, sequence_hashes, small_batches, text_buffer, words

#: Most labelled rows used for fitting, chosen by a hash of doc_id.
SAMPLE = 4000
SLOTS = 1 << 15
#: Least probability of good quality that keeps a document.
KEEP = 0.5
REPEAT_WORDS = 8

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _per_text(marked: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many entries of ``marked`` are set between consecutive edges."""
    total = np.append(0, np.cumsum(marked))
    return total[edges[1:]] - total[edges[:-1]]


def _again(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether its text has it more than once, and whether it is not the first."""
    code, distinct = pd.factorize(keys ^ mix(text.astype(np.uint64)))
    first = np.full(len(distinct), len(code))
    first[code[::-1]] = np.arange(len(code) - 1, -1, -1)
    return np.bincount(code, minlength=len(distinct))[code] > 1, np.arange(len(code)) > first[code]


def signs(w: Words, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts per text: words, their characters, symbols, repeated lines, words in repeated runs."""
    data = w.data
    letters = SPACE_SEPARATED[data] & ((data & 0xC0) != 0x80)  # continuation bytes start no character
    start = np.unique(np.concatenate([np.flatnonzero(data == 0x0A) + 1, offsets[:-1]]))
    end = np.append(start[1:], len(data))
    end = end - ((end > start) & (data[np.maximum(end, 1) - 1] == 0x0A)) if len(data) else end
    worded = np.searchsorted(w.start, end) > np.searchsorted(w.start, start)
    start, end = start[worded], end[worded]
    text = np.searchsorted(offsets, start, side="right") - 1
    later = _again(range_hashes(data, start, end), text)[1]

    runs, at = sequence_hashes(w, REPEAT_WORDS)
    twice = at[_again(runs, np.searchsorted(w.first, at, side="right"))[0]]
    change = np.zeros(len(w.hash) + 1, dtype=np.int64)
    np.add.at(change, twice, 1)
    np.add.at(change, twice + REPEAT_WORDS, -1)
    return {
        "n_words": w.count(), "word_chars": _per_text(letters, offsets), "n_symbols": _per_text(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(text[later], minlength=len(offsets) - 1),
        "n_repeat_words": _per_text(np.cumsum(change[:-1]) > 0, w.first),
    }


def _slots(w: Words, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed slots of words, word pairs and runs of four bytes, each with its edges by text."""
    pairs, at = sequence_hashes(w, 2)
    data = np.concatenate([w.data, np.zeros(3, np.uint8)]).astype(np.uint32)
    runs = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    return [((w.hash >> np.uint64(49)).astype(np.int32), w.first),
            ((pairs >> np.uint64(49)).astype(np.int32) + SLOTS, np.searchsorted(at, w.first)),
            ((runs * np.uint32(0x9E3779B1) >> np.uint32(17)).astype(np.int32) + 2 * SLOTS, offsets)]


def _raw_scores(w: Words, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    out = np.full(len(offsets) - 1, weights[-1], dtype=np.float64)
    for slot, edge in _slots(w, offsets):
        total = np.append(0.0, np.cumsum(weights[slot]))
        out += (total[edge[1:]] - total[edge[:-1]]) / np.maximum(np.diff(edge), 1)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(texts: pa.Array, good: np.ndarray, held: np.ndarray, turns: int = 120) -> np.ndarray:
    """Weights of all slots, then the base; scaled so that the sigmoid of a score is a probability."""
    w = words(texts)
    offsets = text_buffer(texts)[1]
    text, slot, share = [], [], []
    for slots, edge in _slots(w, offsets):
        doc = np.repeat(np.arange(len(texts)), np.diff(edge))
        keys, count = np.unique(doc * (3 * SLOTS) + slots, return_counts=True)
        text.append(keys // (3 * SLOTS))
        slot.append(keys % (3 * SLOTS))
        share.append(count / np.maximum(np.diff(edge), 1)[text[-1]])
    text, slot, share = np.concatenate(text), np.concatenate(slot), np.concatenate(share)
    weights, base = np.zeros(3 * SLOTS), 0.0
    learn = ~held
    spread = np.sqrt(np.bincount(slot, share**2 * learn[text], 3 * SLOTS) / max(1, learn.sum())) + 1e-4
    share = share / spread[slot]  # common and rare slots learn alike
    for turn in range(turns):
        miss = (_sigmoid(np.bincount(text, weights[slot] * share, len(texts)) + base) - good) * learn
        rate = 0.02 / (1 + turn / 40)
        weights -= rate * (np.bincount(slot, miss[text] * share, 3 * SLOTS) / max(1, learn.sum()) + 1e-3 * weights)
        base -= rate * miss.mean()
    raw = np.bincount(text, weights[slot] * share, len(texts)) + base
    a, b = 1.0, 0.0
    if held.any() and 0 < good[held].sum() < held.sum():  # Platt's scaling on rows that the fit has not seen
        x = np.stack([raw[held], np.ones(held.sum())], axis=1)
        both = np.array([1.0, 0.0])
        for _ in range(30):
            p = _sigmoid(x @ both)
            pull = 0.1 * (both - [1.0, 0.0])
            both = both - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (p - good[held]) + pull)
        a, b = both
    return np.append(a * weights / spread, a * base + b)


def learn(docs: DataFrame, labels: DataFrame) -> np.ndarray | None:
    """Classifier weights from ``labels`` (``doc_id, quality``), or None without both kinds of label."""
    chosen = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)

    def fit(batches):
        table = pa.Table.from_batches(list(batches))
        if not table.num_rows:
            return
        table = table.sort_by("doc_id")
        good = table["quality"].to_numpy() == 1
        held = np.array([zlib.crc32(b"%d" % i) % 5 == 1 for i in table["doc_id"].to_pylist()])
        if good[~held].any() and not good[~held].all():
            weights = _fit(table["text"].combine_chunks(), good.astype(float), held)
            yield pa.RecordBatch.from_pydict({"weights": [weights.astype("<f8").tobytes()]})

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("quality").cast("int").alias("quality"))
    found = map_batches(sample.repartition(1), fit, "weights binary").first()
    return np.frombuffer(found.weights, "<f8") if found else None


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, good`` for each row; ``good`` is the probability of good quality.
    A text fails outright with fewer than 20 words or with over 30 percent of its words in
    repeated runs of eight; of the others those with ``good`` of at least ``KEEP`` stay.
    A null text has no words and fails; without usable labels only outright failures go;
    other columns are ignored.
    """
    weights = learn(docs, labels)

    def judge(batches):
        for batch in small_batches(batches):
            texts = batch.column("text")
            w, offsets = words(texts), text_buffer(texts)[1]
            found = signs(w, offsets)
            good = np.ones(len(texts)) if weights is None else _sigmoid(_raw_scores(w, offsets, weights))
            failed = (found["n_words"] < 20) | (100 * found["n_repeat_words"] > 30 * found["n_words"])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").cast(pa.int64()), **{k: v.astype(np.int64) for k, v in found.items()},
                "base_failed": failed, "kept": ~failed & (good >= KEEP), "good": good})

    return map_batches(docs.select("doc_id", "text"), judge,
                       "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                       "base_failed boolean, kept boolean, good double")

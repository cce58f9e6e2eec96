"""Drawing documents that resemble a target, by importance resampling over hashed word runs.

Every text is a bag of features: its runs of one or more consecutive words.  Features are
hashed into buckets, and a bucket's gain says how much more often the target uses it than
the corpus does.  A document's weight is the mean gain of its features.  Adding Gumbel
noise to the weights and taking the highest scores draws documents without replacement,
each with a probability that grows with its weight.

Words are split and numbered by Arrow kernels.  Runs are formed from shifted word numbers,
so that only distinct runs are hashed; gains are then taken by bucket and summed by text.
The noise comes from a hash of the document's id, so a draw can be repeated anywhere.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakwork.llm.shared import in_shared_folder, map_batches
from cloakwork.llm.words import small_batches
from cloakwork.operators.reshape import row_index
from cloakwork.session import ensure_checkpoint_dir

BUCKETS = 10_000
#: What stands between words once A-Z are lower-cased: all ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def feature_buckets(texts: pa.Array, longest: int = 1, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every feature occurrence, and the number of words of each text."""
    parts = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), SEPARATORS)
    flat = pc.list_flatten(parts)
    filled = pc.greater(pc.binary_length(flat), 0)
    text = pc.filter(pc.list_parent_indices(parts), filled).to_numpy()
    words = pc.filter(flat, filled).dictionary_encode()
    index = words.indices.to_numpy().astype(np.int64)
    names = words.dictionary.cast(pa.binary()).to_pylist()

    run, crc = index, np.array([zlib.crc32(name) for name in names], dtype=np.int64)
    found, owner = [(crc % buckets)[run]], [text]
    for length in range(2, longest + 1):  # a run and the word after it
        run, pairs = pd.factorize(run[:-1] * len(names) + index[length - 1 :])
        before, word = np.divmod(pairs, max(len(names), 1))
        crc = np.array([zlib.crc32(b" " + names[w], c) for w, c in zip(word.tolist(), crc[before].tolist())], dtype=np.int64)
        whole = text[: len(run)] == text[length - 1 :]
        found.append((crc % buckets)[run[whole]])
        owner.append(text[: len(run)][whole])
    return np.concatenate(found), np.concatenate(owner), np.bincount(text, minlength=len(texts))


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches):
        total = np.zeros(buckets, dtype=np.int64)
        for batch in small_batches(batches):
            total += np.bincount(feature_buckets(batch.column("text"), longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    for bucket, n in map_batches(docs.select("text"), count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's share of the target and of the corpus, each count one higher."""
    s, t = corpus + 1.0, target + 1.0
    return np.floor(1000 * np.log(t * s.sum() / (s * t.sum()))).astype(np.int64)


def weigh_documents(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the floored mean gain of each document's features."""
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def weigh(batches):
        for batch in small_batches(batches):
            bucket, text, words = feature_buckets(batch.column("text"), longest, buckets)
            n = np.bincount(text, minlength=batch.num_rows)
            total = np.bincount(text, gains[bucket], minlength=batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(words), pa.array(n), pa.array(total // np.maximum(n, 1))],
                names=["doc_id", "n_words", "n_features", "weight"])

    return map_batches(docs.select("doc_id", "text"), weigh, "doc_id long, n_words long, n_features long, weight long")


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = BUCKETS,
                   least_words: int = 20, seed: str = "2024") -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words, those like ``target`` rather than others.

    Returns every row's ``doc_id, n_words, n_features, weight, score, rank``; ``rank``
    counts from 1 in the order of the draw (highest score first, ties to the smaller
    doc_id) and is null for documents that were not drawn.  Null, empty and wordless texts
    have no features and a weight of zero; repeated rows have equal scores and ranks of
    their own; an empty corpus gives no rows, an empty target favours rare words; other
    columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    drawn_by = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.ln(-F.ln((drawn_by.cast("double") + 0.5) / 4294967296.0)))
    weighed = weigh_documents(docs, target, longest, buckets).withColumn("score", F.col("weight") + noise)
    scores = in_shared_folder(weighed, "scores")
    enough = F.col("n_words") >= least_words
    drawn = scores.where(enough).count() * percent // 100
    ranked = row_index(scores, [~enough, F.desc("score"), F.col("doc_id")], "rank")
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))

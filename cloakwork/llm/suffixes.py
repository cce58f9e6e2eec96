"""Passages that stand in several places, found with a sparse suffix array.

A full suffix array has an entry for every word.  This one keeps suffixes at positions
that the content selects (minimisers): in every 35 starts the ones whose next 16 words
hash lowest.  Any passage of 50 words holds such a position, and equal passages hold it
at the same place.

1. The retained suffixes are sorted by their first 16 words.  Neighbours that agree on
   them are matches, in one document or in two.
2. Matches are extended left and right: every run of 50 words that a matched suffix was
   selected for is sorted and compared with its neighbours in the same way.  A passage
   may agree with one neighbour further to the left and with another further to the
   right; comparing each alignment finds both.
3. Neighbouring alignments that match are one longer passage.

Words are ordered by their hashes.  Sorting deals rows over tasks by range, down to the
document and place, so a passage that a third of all documents hold is spread over many
tasks.  What a task cannot see, the runs cut by its borders, is settled by a table of at
most two keys for each task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloakwork.llm.shared import in_shared_folder, map_batches
from cloakwork.llm.words import Words, sequence_hashes, small_batches, words

LENGTH = 50
HEAD_WORDS = 16
_HIGHEST = np.uint64((1 << 64) - 1)


def _least_ahead(values: np.ndarray, span: int) -> np.ndarray:
    """The least of ``values[i : i + span]`` for every i."""
    reach = 1
    while reach < span:
        step = min(reach, span - reach)
        values = np.minimum(values, np.append(values[step:], np.full(min(step, len(values)), _HIGHEST)))
        reach += step
    return values


def _heads(w: Words, length: int) -> tuple[np.ndarray, int]:
    """Hash of the words that follow each position (the highest number near a text's end), and starts in a passage."""
    size = min(HEAD_WORDS, length)
    hashes, at = sequence_hashes(w, size)
    head = np.full(len(w.hash), _HIGHEST)
    head[at] = hashes
    return head, length - size + 1


def _suffixes(docs: DataFrame, length: int) -> DataFrame:
    """``content, doc_id, place`` of the retained suffixes; ``content`` stands for their first words."""

    def select(batches):
        for batch in small_batches(batches):
            w = words(batch.column("text"))
            head, starts = _heads(w, length)
            _, at = sequence_hashes(w, length)
            least = np.zeros(len(head), dtype=np.uint64)
            least[at] = _least_ahead(head, starts)[at]
            # A position is retained if some passage around it has no lower head.
            kept = np.flatnonzero(~_least_ahead(~least[::-1], starts)[::-1] == head)
            yield _places(batch, w, head[kept], kept)

    return map_batches(docs, select, "content long, doc_id long, place long")


def _alignments(docs: DataFrame, length: int) -> DataFrame:
    """``content, doc_id, place`` of every run of ``length`` words selected by a suffix at one of ``places``."""

    def extend(batches):
        for batch in small_batches(batches):
            w = words(batch.column("text"))
            head, starts = _heads(w, length)
            content, at = sequence_hashes(w, length)
            n = batch.column("places").value_lengths().to_numpy()
            place = batch.column("places").flatten().to_numpy() + np.repeat(w.first[:-1], n)
            place = place[place < np.repeat(w.first[1:], n)]
            matched = np.full(len(head), _HIGHEST)
            matched[place] = head[place]
            kept = _least_ahead(matched, starts)[at] == _least_ahead(head, starts)[at]
            yield _places(batch, w, content[kept], at[kept])

    return map_batches(docs, extend, "content long, doc_id long, place long")


def _places(batch: pa.RecordBatch, w: Words, content: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    doc = np.searchsorted(w.first, at, side="right") - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(content.view(np.int64)), batch.column("doc_id").take(pa.array(doc)), pa.array(at - w.first[doc], pa.int64())],
        names=["content", "doc_id", "place"])


def _compare_neighbours(batches):
    """Rows, sorted by content and place, that agree with a neighbour, with the first document of their run.

    The partition's first run and last row keep their content, since they may go on in
    the partitions beside it.
    """
    held = None  # the last row waits for its next neighbour
    opening = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch.column(name).to_numpy() for name in ("content", "doc_id", "place")])
        agrees, first = False, rows[1, 0]
        if held is None:
            opening = rows[0, 0]
        else:
            row, agrees, first = held
            rows = np.concatenate([row, rows], axis=1)
        rows = rows[:, np.append(True, (np.diff(rows) != 0).any(axis=0))]  # a place counts once
        before = np.append(agrees, rows[0, 1:] == rows[0, :-1])
        run = np.maximum.accumulate(np.where(before, 0, np.arange(len(before))))
        firsts = np.where(run == 0, first, rows[1, run])
        alike = (before | np.append(before[1:], False))[:-1]
        border = rows[0, :-1] == opening
        found = alike | border
        yield _compared(rows[:, :-1][:, found], firsts[:-1][found], alike[found], border[found])
        held = rows[:, -1:], before[-1], firsts[-1]
    if held is not None:
        row, agrees, first = held
        yield _compared(row, np.array([first]), np.array([agrees]), np.array([True]))


def _compared(rows: np.ndarray, first: np.ndarray, alike: np.ndarray, border: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(rows[0], mask=~border), pa.array(rows[1]), pa.array(rows[2]), pa.array(first), pa.array(alike)],
        names=["border", "doc_id", "place", "first_doc", "alike"])


def repeated_places(rows: DataFrame) -> DataFrame:
    """``doc_id, place, first_doc`` of the rows whose ``content`` stands in two places or more.

    ``rows`` has ``content, doc_id, place``, all long and not null.  ``first_doc`` is the
    smallest document with that content.  Equal rows count as one place.
    """
    order = ["content", "doc_id", "place"]
    compared = in_shared_folder(map_batches(
        rows.repartitionByRange(*order).sortWithinPartitions(*order), _compare_neighbours,
        "border long, doc_id long, place long, first_doc long, alike boolean"), "neighbours")
    place = F.struct("doc_id", "place")
    # At most two keys for each sorted partition, so small enough to broadcast.
    borders = compared.where("border is not null").groupBy("border").agg(
        F.min("first_doc").alias("earliest"), (F.max("alike") | (F.min(place) < F.max(place))).alias("repeated"))
    return compared.join(F.broadcast(borders), "border", "left").where("alike or repeated").select(
        "doc_id", "place", F.least("first_doc", "earliest").alias("first_doc"))


def shared_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Passages of ``length`` words or more that stand in two places or more.

    One row for each passage of each document: ``doc_id, first_word, n_words, first_doc``;
    ``first_doc`` is the smallest id among documents that have some of its words, the
    document itself if it only repeats its own.  Texts are compared by words as written.
    Null, empty and shorter texts share nothing; rows without an id are left out; rows
    that share an id count as one document, and equal ones among them as one row; other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    matched = repeated_places(_suffixes(docs, length)).groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    shared = repeated_places(_alignments(docs.join(matched, "doc_id").select("doc_id", "text", "places"), length))
    in_text = Window.partitionBy("doc_id").orderBy("place")
    starts = F.coalesce(F.col("place") - F.lag("place").over(in_text) > length, F.lit(True))
    passages = shared.withColumn("starts", starts.cast("int")).withColumn("passage", F.sum("starts").over(in_text))
    return passages.groupBy("doc_id", "passage").agg(
        F.min("place").alias("first_word"), (F.max("place") - F.min("place") + length).alias("n_words"),
        F.min("first_doc").alias("first_doc")).drop("passage")

"""Packing token sequences: documents cut and laid into fixed-length training sequences.

Packing is online best fit in bounded space: pieces are placed one at a time as they
come, whatever follows.  A fixed number of sequences is open at a time; a
bitset holds one bit for each amount of free space that some open sequence has, so
the tightest fit is the lowest bit at or above the piece's length.  When another
sequence must open and the limit is reached, the fullest one closes.  Pieces that fill
a sequence alone never take part.

Pieces are a few numbers each, so only they move between tasks, in groups of
``GROUP_PIECES`` or fewer; a group leaves some dozens of loosely filled
sequences, which is why the result stays close to the least possible number.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cloakwork.llm.shared import columns_of, in_shared_folder, map_batches
from cloakwork.llm.tokens import encoder, with_end
from cloakwork.llm.words import small_batches

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 2048
GROUP_PIECES = 400_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenSequences:
    """The open sequences of one packing group: best fit over a bitset of free space."""

    def __init__(self, capacity: int, limit: int, first_id: int):
        self.capacity, self.limit, self.next_id = capacity, limit, first_id
        self.by_space: dict[int, list[int]] = {}  # free space -> open sequences with just that much
        self.spaces = 0  # bit s is set when some open sequence has s tokens free
        self.open = 0

    def _take(self, space: int) -> int:
        found = self.by_space[space].pop()
        if not self.by_space[space]:
            del self.by_space[space]
            self.spaces ^= 1 << space
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``length`` tokens."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if length < self.capacity and self.open >= self.limit:  # the fullest closes
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = space - length
        if left:
            self.by_space.setdefault(left, []).append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.capacity - space


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise ``doc_id, text`` and cut what exceeds ``capacity``: one row per piece."""

    def pieces(batches):
        for batch in small_batches(batches):
            ids, begin = with_end(*encoder(tokenizer).encode(batch.column("text")), end_id)
            size = np.diff(begin)
            count = -(-size // capacity)
            doc = np.repeat(np.arange(len(size)), count)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            start = piece * capacity
            length = np.minimum(capacity, size[doc] - start)
            low = begin[doc] + start
            raw = ids.astype("<u4", copy=False)
            crc = [zlib.crc32(raw[a:b]) for a, b in zip(low.tolist(), (low + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()).take(pa.array(doc)), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_batches(docs.select("doc_id", "text"), pieces, PIECES)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, limit: int = OPEN_SEQUENCES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``."""

    def pack(batches):
        group = TaskContext.get().partitionId()
        bins = OpenSequences(capacity, limit, group << 40)
        for batch in batches:
            length = batch.column("length").to_numpy()
            sequence, offset = np.empty((2, len(length)), dtype=np.int64)
            for i, tokens in enumerate(length.tolist()):
                sequence[i], offset[i] = bins.place(tokens)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"])

    return map_batches(pieces, pack, f"{columns_of(pieces)}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Lay whole documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``.  Every document ends with ``end_id``, so a null or empty text is one
    token.  Repeated rows and null ids are packed like any other row; an empty table
    gives no rows; other columns are ignored.
    """
    pieces = in_shared_folder(cut_documents(docs, tokenizer, end_id, capacity), "pieces")
    groups = -(-pieces.count() // GROUP_PIECES) or 1
    return pack_pieces(pieces.repartition(groups), capacity)

"""Token ids as flat binary files that training jobs map into memory.

A shard is two files: ``<name>.ids`` holds the ids of its documents back to back as
little-endian unsigned integers (two bytes each when the vocabulary allows), and
``<name>.docs`` holds 64-bit pairs ``(doc_id, tokens before the document in this
shard)``, closed by a pair whose second number is the shard's total.  A null doc_id is
stored as ``NO_ID``.  Shards follow ascending doc_id; a manifest table lists them with
the number of tokens before each, which is a prefix sum over the shards' totals.

Files get names of their own per attempt and count only when the manifest, published
by Spark's own commit, names them.  A lost or repeated task leaves at worst an
unlisted file.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloakwork.llm.shared import file_system, in_shared_folder, map_batches, mapped
from cloakwork.llm.tokens import encoder, with_end
from cloakwork.llm.words import small_batches
from cloakwork.session import new_run_dir

NO_ID = -(1 << 63)
SHARDS = "shard int, path string, id_type string, n_docs long, n_tokens long"


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 1, folder: str | None = None) -> DataFrame:
    """Tokenise ``doc_id, text`` into shards under ``folder`` and return their manifest.

    Columns: ``shard, path, id_type, n_docs, n_tokens, base`` (tokens of all earlier
    shards).  Null ids come first; rows with equal ids are ordered by text.
    """
    folder = folder or new_run_dir(docs.sparkSession, "tokens")

    def write(batches):
        name = f"{folder}/{uuid.uuid4().hex}"
        coder, system, inner = encoder(tokenizer), *file_system(name)
        id_type = "<u2" if len(coder.closes) <= 1 << 16 else "<u4"
        n_docs = total = 0
        system.create_dir(inner.rpartition("/")[0], recursive=True)
        with system.open_output_stream(inner + ".ids") as ids_file, system.open_output_stream(inner + ".docs") as docs_file:
            for batch in small_batches(batches):
                ids, begin = with_end(*coder.encode(batch.column("text")), end_id)
                ids_file.write(ids.astype(id_type).tobytes())
                doc_ids = batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)
                docs_file.write(np.stack([doc_ids, total + begin[:-1]], axis=1).astype("<i8").tobytes())
                n_docs, total = n_docs + batch.num_rows, total + len(ids)
            docs_file.write(np.array([NO_ID, total], dtype="<i8").tobytes())
        if n_docs:
            yield pa.RecordBatch.from_pylist([{
                "shard": TaskContext.get().partitionId(), "path": name, "id_type": id_type, "n_docs": n_docs, "n_tokens": total}],
                pa.schema([("shard", pa.int32()), ("path", pa.string()), ("id_type", pa.string()),
                           ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = in_shared_folder(map_batches(ordered, write, SHARDS), "token-shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    return shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(shards: DataFrame) -> DataFrame:
    """One row per document from the files a manifest lists: ``doc_id, start, n_tokens, ids_crc32``."""

    def read(batches):
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids = mapped(row["path"] + ".ids", row["id_type"])
            docs = mapped(row["path"] + ".docs", "<i8").reshape(-1, 2)
            for i in range(0, len(docs) - 1, 10_000):
                part = docs[i : i + 10_001]
                cuts = part[:, 1].tolist()
                crc = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(cuts, cuts[1:])]
                doc_id = part[:-1, 0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_id, pa.int64(), mask=doc_id == NO_ID), pa.array(row["base"] + part[:-1, 1]),
                     pa.array(np.diff(part[:, 1])), pa.array(crc, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = shards.select("path", "id_type", "base").repartition(max(1, shards.count()))
    return map_batches(spread, read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_index(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Write the token files of all documents and describe each document as the files hold it.

    ``start`` counts the ids of all documents before it, ``n_tokens`` includes the end
    id, ``ids_crc32`` is the checksum of its ids as 32-bit integers.  A null or empty
    text is its end id alone; repeated rows are kept; an empty table gives no rows.
    """
    return read_token_files(write_token_files(docs, tokenizer, end_id))

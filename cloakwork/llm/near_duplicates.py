"""Near-duplicate documents: five-word shingles, HyperMinHash sketches, exact confirmation.

1. Each document's distinct shingle hashes are dealt to 128 buckets.  A bucket keeps of
   its least hash only the number of leading zeros and ten bits after them, two bytes in
   all.  Documents with equal shingle sets become one node.
2. Bands of four registers find candidates (a pair at 85 percent shares at least one of
   32 bands but for about one pair in 10**10, at 80 percent one in 2 * 10**7; empty buckets borrow from full ones so
   that short texts band alike).  Each node is paired with the first node of its band,
   so pairs grow with documents.
3. The share of equal registers, less what chance makes equal, estimates similarity.
   Pairs well below the threshold go; connected components of the rest are families.
   Where a band still holds several families, their members are compared with each other
   too, so that families hold every pair that could be linked.
4. Families are confirmed on full shingle sets.  Large ones are dealt into blocks, and
   every two blocks meet in one task that outputs only the links that join something new.
   Components of those links are the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakwork.llm.components import components
from cloakwork.llm.shared import in_shared_folder, map_batches
from cloakwork.llm.words import mix, sequence_hashes, small_batches, words
from cloakwork.sources.tables import sized_broadcast

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 85
REGISTERS, BAND = 128, 4
EMPTY = np.uint16(0xFFFF)
#: Chance that different least hashes leave equal registers: same leading zeros, same ten bits.
CHANCE = 1 / 3 / 1024
#: Estimated similarity from which a pair joins a family; five standard errors below the threshold.
FAMILY = 0.5
#: Most documents and shingles in a block of a family, roughly.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 400_000
#: Most nodes in a block of a band, roughly.
BLOCK_NODES = 4000


def shingle_sets(texts: pa.Array, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and where each text's begin (one more entry).

    A text with fewer words is one shingle, its whole sequence; one without words has none.
    """
    w = words(texts, lower=True)
    count = w.count()
    size = np.where(count >= length, count - length + 1, (count > 0).astype(np.int64))
    begin = np.append(0, np.cumsum(size))
    out = np.zeros(begin[-1], dtype=np.uint64)
    for n in range(1, length + 1):
        hashes, at = sequence_hashes(w, n)
        text = np.searchsorted(w.first, at, side="right") - 1
        if n < length:
            hashes, text = hashes[count[text] == n], text[count[text] == n]
            out[begin[text]] = hashes
        else:
            out[begin[text] + at - w.first[text]] = hashes
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
        out[a:b].sort()
    new = np.ones(len(out), dtype=bool)
    new[1:] = out[1:] != out[:-1]
    new[begin[:-1][size > 0]] = True
    return out[new], np.append(0, np.cumsum(new))[begin]


def registers(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One row of ``REGISTERS`` 16-bit registers for each set."""
    doc = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    bucket = (hashes >> np.uint64(57)).astype(np.int64)
    first = np.ones(len(hashes), dtype=bool)  # sets are sorted, so a bucket's first hash is its least
    first[1:] = (bucket[1:] != bucket[:-1]) | (doc[1:] != doc[:-1])
    part, power = np.frexp((hashes[first] & np.uint64((1 << 57) - 1)).astype(np.float64))
    out = np.full((len(begin) - 1, REGISTERS), EMPTY)
    out[doc[first], bucket[first]] = power * 1024 + np.maximum(0, (2 * part - 1) * 1024).astype(np.int64)
    return out


_LENDERS = np.argsort(mix(np.arange(REGISTERS**2, dtype=np.uint64)).reshape(REGISTERS, REGISTERS), axis=1)


def bands(table: np.ndarray) -> np.ndarray:
    """Band keys of each row of registers; an empty register borrows from the first full one in an order of its own."""
    full = table.copy()
    for turn in range(REGISTERS):
        row, column = np.nonzero(full == EMPTY)
        row, column = row[(some := (table[row] != EMPTY).any(axis=1))], column[some]
        if not len(row):
            break
        full[row, column] = table[row, _LENDERS[column, turn]]
    packed = np.ascontiguousarray(full).view(np.uint64)  # four registers each
    return mix(packed ^ mix(np.arange(packed.shape[1], dtype=np.uint64), 7)).view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of rows of registers, corrected for chance matches."""
    filled = ((a != EMPTY) | (b != EMPTY)).sum(axis=1)
    equal = ((a == b) & (a != EMPTY)).sum(axis=1)
    return (equal / np.maximum(filled, 1) - CHANCE) / (1 - CHANCE)


def _sketches(docs: DataFrame) -> DataFrame:
    def sketch(batches):
        for batch in small_batches(batches):
            hashes, begin = shingle_sets(batch.column("text"))
            table = registers(hashes, begin)
            total = np.append(np.uint64(0), np.cumsum(mix(hashes, 3)))[begin]
            other = np.append(np.uint64(0), np.cumsum(mix(hashes, 4)))[begin]
            keys = bands(table)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(begin)),
                 pa.array(np.diff(total).view(np.int64)), pa.array(np.diff(other).view(np.int64)),
                 pa.array([row.tobytes() for row in table], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * keys.shape[1], pa.int32()), pa.array(keys.ravel()))],
                names=["doc_id", "n_shingles", "k1", "k2", "registers", "bands"])

    return map_batches(docs.select("doc_id", "text"), sketch,
                       "doc_id long, n_shingles long, k1 long, k2 long, registers binary, bands array<long>")


def _tables(registers: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(registers), np.uint16).reshape(-1, REGISTERS)


def _families(nodes: DataFrame) -> DataFrame:
    """``node, family``: nodes that may have a link, grouped so that linked ones are together."""
    rows = nodes.select("node", F.explode("bands").alias("band"))
    first = rows.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    pairs = rows.join(first, "band").where("node > first").select("node", "first").distinct()
    own = nodes.select("node", "registers")

    def close(batches):
        for batch in batches:
            a, b = (_tables(batch.column(c).to_pylist()) for c in ("registers", "others"))
            yield batch.select(["a", "b"]).filter(pa.array(similarity(a, b) >= FAMILY))

    both = pairs.join(own, "node").join(own.toDF("first", "others"), "first")
    near = in_shared_folder(map_batches(both.selectExpr("node a", "first b", "registers", "others"), close, "a long, b long"), "near")
    families = in_shared_folder(components(near).toDF("node", "family"), "families")
    more = in_shared_folder(_near_across(nodes, families), "near")
    return families if more.isEmpty() else components(near.union(more)).toDF("node", "family")


def _near_in(registers: list[bytes], nodes: np.ndarray, families: np.ndarray, askers: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that join all families with similar members; only pairs with an ``asker`` are sure to be compared."""
    table, group, out = _tables(registers), np.unique(families, return_inverse=True)[1], []
    small = group != np.bincount(group).argmax()  # of two families, one at least is not the largest
    for i in np.flatnonzero(min(small, askers, key=np.sum)).tolist():
        others = np.flatnonzero(group != group[i])
        if not len(others):
            break
        near = others[similarity(table[others], table[i : i + 1]) >= FAMILY]
        for g, j in zip(*np.unique(group[near], return_index=True)):
            out.append((int(nodes[i]), int(nodes[near[j]])))
            group[group == g] = group[i]
    return out


def _near_across(nodes: DataFrame, families: DataFrame) -> DataFrame:
    """``a, b``: similar nodes of one band that ``families`` keeps apart, enough to join their families."""
    rows = nodes.select("node", "bands").join(families, "node", "left").select(
        "node", F.coalesce("family", "node").alias("family"), F.explode("bands").alias("band"))
    # In a band of two, the first node has met the other.
    mixed = rows.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.min("family").alias("low"), F.max("family").alias("high")).where("n > 2 and low < high")
    dealt = rows.join(mixed.selectExpr("band", f"int(ceil(n / {BLOCK_NODES})) blocks"), "band").selectExpr(
        "band", "blocks", "int(pmod(xxhash64(node), blocks)) own", "node", "family")
    members = dealt.join(nodes.select("node", "registers"), "node")

    def near(askers, nodes, families, registers):
        return _near_in(registers, np.array(nodes), np.array(families), askers)

    return _where_blocks_meet(members.select("band", "blocks", "own", "node", "family", "registers"), near)


def _where_blocks_meet(members: DataFrame, find) -> DataFrame:
    """``a, b``: the pairs that ``find`` returns wherever two blocks of a group meet.

    ``members`` begins with the group, its number of blocks and the member's own block.
    ``find`` gets which rows are of the first block, and the values of each further column.
    """
    group, _, _, *rest = members.columns
    met = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).selectExpr(
        group, "least(own, other) i", "greatest(own, other) j", "own", *rest)

    def meet(batches):
        key, held = None, []

        def pairs():
            own, *values = zip(*held)
            return find(np.array(own) == key[1], *values)

        found = []
        for batch in batches:
            for *at, row in zip(*(batch.column(c).to_pylist() for c in (0, 1, 2)), zip(*(c.to_pylist() for c in batch.columns[3:]))):
                if at != key:
                    found += pairs() if len(held) > 1 else []
                    key, held = at, []
                held.append(row)
        found += pairs() if len(held) > 1 else []
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return map_batches(met.repartition(group, "i", "j").sortWithinPartitions(group, "i", "j"), meet, "a long, b long")


def _links_in(sets: list[np.ndarray], nodes: np.ndarray, askers: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the sets into components; only pairs with an ``asker`` are compared."""
    code = np.unique(np.concatenate(sets), return_inverse=True)[1]
    size = np.array([len(x) for x in sets])
    begin = np.cumsum(size) - size
    group, out = np.arange(len(sets)), []
    for i in np.flatnonzero(askers).tolist():
        if (group == group[i]).all():
            continue
        mark = np.zeros(code.max() + 1, dtype=np.int64)
        mark[code[begin[i] : begin[i] + size[i]]] = 1
        shared = np.add.reduceat(mark[code], begin)
        linked = 100 * shared >= percent * (size + size[i] - shared)
        for g in np.unique(group[linked & (group != group[i])]).tolist():
            j = int(np.flatnonzero(linked & (group == g))[0])
            out.append((int(nodes[i]), int(nodes[j])))
            group[group == g] = group[i]
    return out


def _links(docs: DataFrame, families: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """``a, b``: confirmed links, enough to connect all that is linked."""
    members = families.join(nodes.select("node", "n_shingles"), "node")
    size = members.groupBy("family").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("total"))
    blocks = members.join(size.selectExpr(
        "family", f"int(greatest(ceil(n / {BLOCK_DOCS}), ceil(total / {BLOCK_SHINGLES}))) blocks"), "family")
    dealt = blocks.selectExpr("node doc_id", "family", "blocks", "int(pmod(xxhash64(node), blocks)) own")

    def sets(batches):
        for batch in small_batches(batches):
            hashes, begin = shingle_sets(batch.column("text"))
            cuts = begin.tolist()
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "family", "blocks", "own")),
                 pa.array([hashes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                names=["node", "family", "blocks", "own", "shingles"])

    whole = map_batches(docs.select("doc_id", "text").join(sized_broadcast(dealt), "doc_id").select(
        "doc_id", "text", "family", "blocks", "own"), sets, "node long, family long, blocks int, own int, shingles binary")

    def links(askers, nodes, shingles):
        return _links_in([np.frombuffer(x, np.uint64) for x in shingles], np.array(nodes), askers, percent)

    return _where_blocks_meet(whole.select("family", "blocks", "own", "node", "shingles"), links)


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group documents that share at least ``percent`` of their distinct shingles.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row: ``component_id`` is
    the smallest doc_id that links lead to, and only that document is ``kept``.  Texts
    are compared by words with A-Z lower-cased; null and blank texts link with nothing.
    Rows that share an id count as one document for linking; a row without an id is kept
    and leads nowhere by itself; other columns are ignored.
    """
    sketches = in_shared_folder(_sketches(docs), "sketches")
    filled = sketches.where("n_shingles > 0")
    equal = filled.groupBy("k1", "k2").agg(F.min("doc_id").alias("node"))
    nodes = filled.join(equal.withColumnRenamed("node", "doc_id"), ["k1", "k2", "doc_id"]).withColumnRenamed("doc_id", "node")
    nodes = in_shared_folder(nodes.dropDuplicates(["k1", "k2"]), "nodes")
    families = in_shared_folder(_families(nodes), "families")
    linked = components(_links(docs, families, nodes, percent))
    groups = nodes.select("k1", "k2", "node").join(linked, "node", "left").select(
        "k1", "k2", F.coalesce("component", "node").alias("component_id"))
    named = sketches.select("doc_id", "n_shingles", "k1", "k2").join(groups, ["k1", "k2"], "left")
    leads = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    return named.select("doc_id", "n_shingles", F.coalesce(leads, "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns kept.

    Rows that share an id or have none are told apart by their texts, so that merged
    sources with their own numbering lose only real copies.  Null and blank texts stay; of
    rows with equal id and text, one stays.
    """
    key = F.xxhash64(F.col("doc_id"), F.coalesce("text", F.lit("")))
    texts = docs.select("doc_id", key.alias("key")).groupBy("doc_id").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    unclear = in_shared_folder(texts.where("doc_id is null or low != high").select(F.col("doc_id").alias("_shared"), F.lit(True).alias("_unclear")), "unclear")
    own = F.when(F.col("_unclear"), -1 - F.shiftrightunsigned(key, 1)).otherwise(F.col("doc_id"))  # ids of their own, below all others
    docs_by_own = docs.join(sized_broadcast(unclear), F.col("doc_id").eqNullSafe(F.col("_shared")), "left").withColumn("_own", own)

    found = near_duplicates(docs_by_own.select(F.col("_own").alias("doc_id"), "text"), percent)
    ids = found.groupBy(F.col("doc_id").alias("_own")).agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
    ids = in_shared_folder(ids.where("n > 1 or not kept"), "duplicates")
    gone, repeated = ids.where("not kept").select("_own"), ids.where("kept").select("_own")
    kept = docs_by_own.join(sized_broadcast(gone), "_own", "left_anti")
    if repeated.isEmpty():
        return kept.select(docs.columns)
    again = kept.join(repeated, "_own", "left_semi").dropDuplicates(["_own"])
    return kept.join(repeated, "_own", "left_anti").select(docs.columns).unionAll(again.select(docs.columns))

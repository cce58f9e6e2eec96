"""Masked data handed on: comparing and re-keying masked tables, releases, test copies.

All of these work on member tokens (keyed HMACs), so tables that are released together
still join and no clear member number leaves.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cloakwork.functions import masks
from cloakwork.sources.tables import bounded_rows, sized_broadcast, stored


def token_number(member: Column, key: str) -> Column:
    """A member's secret number from 0 to 2**32 - 1: the first eight hex digits of its token."""
    return token_prefix(masks.hmac_sha256(member, key))


def token_prefix(token: Column) -> Column:
    return F.conv(F.substring(token, 1, 8), 16, 10).cast("bigint")


def singling_out(rows: DataFrame, person: str, columns: list[str], at_once: int = 400_000) -> DataFrame:
    """How many persons each set of columns singles out: ``column_set, members, singled_out``.

    One row for every non-empty set of ``columns``.  A person is singled out if one of
    their rows has values in these columns, taken together, that no other person's row has.
    NULL is a value like any other; rows without a person are left out.

    A set is tested where its most varied column, its lead, has put the rows: rows with equal
    values there lie in one bucket, so a row moves once for each lead and not once for each
    set.  Buckets of more than ``at_once`` rows, which frequent values make, are grouped by
    Spark set by set instead, so no task holds one.
    """
    def plain(c: str) -> Column:  # 0.0 and -0.0 are one value
        return F.col(c) + F.lit(0.0) if rows.select(c).schema[0].dataType.typeName() in ("float", "double") else F.col(c)

    known = stored(rows.where(F.col(person).isNotNull()).select(
        F.col(person).alias("person"), *(plain(c).alias(f"_{i}") for i, c in enumerate(columns))), "singling-out")
    n = len(columns)
    members = known.select("person").distinct().count()
    n_rows, *variety = known.agg(F.count(F.lit(1)), *(F.approx_count_distinct(f"_{i}") for i in range(n))).first()
    order = sorted(range(n), key=lambda i: -variety[i])  # bit p of a set's number stands for column order[p]
    buckets = 1 + 4 * n_rows // at_once

    def led_by(p: int) -> Column:
        bucket = p * buckets + F.pmod(F.xxhash64(f"_{order[p]}"), F.lit(buckets))
        return F.struct(bucket.alias("bucket"), *(
            (F.col(f"_{i}") if q >= p else F.lit(None).cast(known.schema[f"_{i}"].dataType)).alias(f"c{q}") for q, i in enumerate(order)))

    led = known.select("person", F.explode(F.array(*map(led_by, range(n)))).alias("led")).select("person", "led.*")
    crowded = F.col("bucket").isin([r.bucket for r in bounded_rows(
        led.groupBy("bucket").count().where(F.col("count") > at_once).select("bucket"))])

    found = StructType([known.schema["person"], StructField("word", LongType()), StructField("flags", LongType())])
    in_buckets = led.where(~crowded).groupBy("bucket").applyInArrow(_alone_in_bucket(n, buckets), found)

    sets = F.array(*(F.array(*(F.lit(s) for s in range(1 << p, 1 << n, 2 << p))) for p in range(n)))
    tested = led.where(crowded).withColumn("s", F.explode(F.get(sets, F.floor(F.col("bucket") / buckets).cast("int"))))
    by_set = tested.groupBy("s", *(F.when(F.col("s").bitwiseAND(1 << p) != 0, F.col(f"c{p}")).alias(f"c{p}") for p in range(n))).agg(
        F.min("person").alias("person"), F.max("person").alias("greatest")).where("person = greatest").selectExpr(
        "person", "CAST(s DIV 64 AS BIGINT) AS word", "shiftleft(1L, s % 64) AS flags")

    persons = in_buckets.unionAll(by_set).groupBy("person", "word").agg(F.bit_or("flags").alias("flags"))
    counts = persons.groupBy("word").agg(F.array(*(F.count_if(F.getbit("flags", F.lit(b)) == 1) for b in range(64))).alias("counts"))
    alone = counts.select("word", F.posexplode("counts").alias("bit", "alone")).select((F.col("word") * 64 + F.col("bit")).alias("id"), "alone")
    names = [F.when(F.col("id").bitwiseAND(1 << order.index(i)) != 0, F.lit(c)) for i, c in enumerate(columns)]
    return rows.sparkSession.range(1, 1 << n).join(alone, "id", "left").select(
        F.concat_ws(",", *names).alias("column_set"), F.lit(members).cast("bigint").alias("members"),
        F.coalesce("alone", F.lit(0)).alias("singled_out"))


def _alone_in_bucket(n: int, buckets: int) -> Callable[[pa.Table], pa.Table]:
    """A function from one bucket's rows to its persons with the sets that single them out.

    Set number ``s`` is bit ``s % 64`` of ``flags`` in the row whose ``word`` is ``s // 64``.
    """
    def alone_in_bucket(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lead = table["bucket"][0].as_py() // buckets
        values = [table[f"c{p}"].combine_chunks().dictionary_encode("encode") for p in range(n)]
        codes = [v.indices.to_numpy().astype(np.int64) for v in values]
        person = table["person"].combine_chunks().dictionary_encode().indices.to_numpy()
        flags = np.zeros((max(1, (1 << n) // 64), len(person)), np.uint64)
        todo = [(np.arange(len(person)), codes[lead], lead, 1 << lead)]
        while todo:
            at, group, last, chosen = todo.pop()
            group = np.unique(group, return_inverse=True)[1]
            someone = np.empty(len(at), person.dtype)
            someone[group] = person[at]
            shared = np.zeros(len(at), bool)
            shared[group[someone[group] != person[at]]] = True
            alone = ~shared[group]
            # Who is alone with these values is so with any further column too; only the other rows are tested on.
            sets = sum(1 << s for s in range(chosen, 1 << n, 2 << last))
            for word in range(len(flags)):
                flags[word, at[alone]] |= np.uint64(sets >> 64 * word & 0xFFFFFFFFFFFFFFFF)
            at, group = at[~alone], group[~alone]
            if len(at):
                todo += [(at, group * len(values[p].dictionary) + codes[p][at], p, chosen | 1 << p) for p in range(last + 1, n)]
        word, row = np.nonzero(flags)
        return pa.table({"person": table["person"].take(pa.array(row)), "word": word, "flags": flags[word, row].view(np.int64)})

    return alone_in_bucket


def compare_tables(before: DataFrame, after: DataFrame, keys: list[str], named: list[str]) -> DataFrame:
    """Changed rows per column of either table: ``column_name, named, changed_rows, unexpected``.

    Rows with equal ``keys`` belong together, repeated ones pair one to one.  Values are
    compared as text and NULL equals only NULL.  A row or column that only one table has
    counts as changed.  Column names match ignoring case.

    Both tables are dealt out by ``keys`` together, and once: copies are numbered and paired where they lie.
    """
    spelled = {c.lower(): c for c in [*after.columns, *before.columns]}
    key_names, texts = [f"key_{i}" for i in range(len(keys))], {c: f"text_{i}" for i, c in enumerate(sorted(spelled))}

    def side(df: DataFrame, number: int) -> DataFrame:
        own = {c.lower(): F.col(f"`{c}`") for c in df.columns}
        return df.select(F.lit(number).alias("side"), *(F.col(k).alias(name) for k, name in zip(keys, key_names)),
                         *(own.get(c, F.lit(None)).cast("string").alias(text) for c, text in texts.items()))

    copies = Window.partitionBy(*key_names, "side").orderBy(*texts.values())
    pair = Window.partitionBy(*key_names, "copy").orderBy("side")
    paired = side(before, 0).unionByName(side(after, 1)).repartition(*key_names).withColumn("copy", F.row_number().over(copies)).select(
        *texts.values(), F.lead(F.struct(*texts.values())).over(pair).alias("other"), F.row_number().over(pair).alias("place")).where("place = 1")
    in_both = {c.lower() for c in before.columns} & {c.lower() for c in after.columns}

    def changed(c: str) -> Column:
        if c not in in_both:
            return F.count(F.lit(1))
        return F.count_if(F.col("other").isNull() | ~F.col(texts[c]).eqNullSafe(F.col(f"other.{texts[c]}")))

    names = {n.lower() for n in named}
    counts = paired.agg(*(changed(c).alias(c) for c in spelled))
    cells = F.array(*(F.struct(F.lit(name).alias("column_name"), F.lit(c in names).alias("named"), F.col(f"`{c}`").alias("changed_rows"))
                      for c, name in spelled.items()))
    return counts.select(F.explode(cells).alias("c")).select("c.*", (~F.col("c.named") & (F.col("c.changed_rows") > 0)).alias("unexpected"))


def rotated_vault(vault: DataFrame, key: str) -> DataFrame:
    """The vault (``member_id, member_token``) with the tokens that ``key`` gives."""
    return vault.select("member_id", masks.hmac_sha256(F.col("member_id"), key).alias("member_token"))


def missing_tokens(masked: DataFrame, token: str, vault: DataFrame) -> DataFrame:
    """Tokens of a masked table that the vault does not know."""
    used = masked.select(F.col(token).alias("member_token")).where("member_token is not null").distinct()
    return used.join(vault, "member_token", "left_anti")


def rotate_tokens(masked: DataFrame, token: str, vault: DataFrame, key: str) -> DataFrame:
    """``masked`` with every token in column ``token`` replaced by the member's token under ``key``."""
    pairs = vault.select(F.col("member_token").alias("_old"), masks.hmac_sha256(F.col("member_id"), key).alias("_new"))
    joined = masked.join(sized_broadcast(pairs), F.col(token) == F.col("_old"), "left")
    return joined.withColumn(token, F.col("_new")).drop("_old", "_new")


def k_anonymous(members: DataFrame, key: str, k: int = 5, band: int = 10_000) -> DataFrame:
    """Members whose attributes are coarsened until at least ``k`` members share them.

    ``members`` has one row per member.  Groups are tried by gender, department and salary
    band, then without the band, then by department alone, then all together; whoever is
    left is withheld.  Members are counted per combination first, so the levels work on
    those counts and no group of members is gathered anywhere.
    """
    full = ["gender", "dept", "salary_band"]
    banded = members.withColumn("salary_band", F.col("salary") - F.pmod("salary", F.lit(band)))
    left = banded.groupBy(*full).agg(F.count(F.lit(1)).alias("n"))
    released = []
    for level, columns in enumerate((full, full[:2], ["dept"], []), start=1):
        if columns:
            sizes = left.groupBy(*(F.col(c).alias(f"_{c}") for c in columns)).agg(F.sum("n").alias("group_size"))
            same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns))
            sized = left.join(sizes, same).drop(*(f"_{c}" for c in columns))
        else:
            sized = left.withColumn("group_size", left.agg(F.sum("n")).scalar())
        sized = sized.checkpoint()  # a short table that the next levels and the result all read
        released.append(sized.where(F.col("group_size") >= k).select(
            *(F.col(c).alias(f"_{c}") for c in full), F.lit(level).alias("level"), "group_size",
            *((F.col(c) if c in columns else F.lit(None).cast(banded.schema[c].dataType)).alias(f"out_{c}") for c in full)))
        left = sized.where(F.col("group_size") < k).drop("group_size")
    groups = sized_broadcast(reduce(DataFrame.unionByName, released))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in full))
    return banded.join(groups, same).select(
        masks.hmac_sha256(F.col("member_id"), key).alias("member_token"), "level",
        *(F.col(f"out_{c}").alias(c) for c in full), "group_size")


def moved_timelines(events: DataFrame, key: str, date_key: str) -> DataFrame:
    """Events (``member_id, event, day, diagnosis_code``) with each member's dates moved back by a secret 1 to 365 days."""
    members = events.groupBy("member_id").agg(F.min("day").alias("first")).select(
        F.col("member_id").alias("_member"), "first", masks.hmac_sha256(F.col("member_id"), key).alias("member_token"),
        (1 + token_number(F.col("member_id"), date_key) % 365).cast("int").alias("days"))
    return events.join(members, F.col("member_id") == F.col("_member")).select(
        "member_token", "event", F.date_sub("day", F.col("days")).alias("event_date"),
        F.date_diff("day", "first").cast("bigint").alias("days_since_first"), "diagnosis_code")

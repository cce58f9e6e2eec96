"""Row numbering, positional joins, swapping, transposition and partition reports."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from cloakwork.operators import reshape
from tests.helpers import plan_text


@pytest.fixture()
def skewed(spark):
    """A hot key holding most rows, plus NULL keys and singletons."""
    rows = [(7, i) for i in range(300)] + [(i, 0) for i in range(1, 50)] + [(None, 1), (None, 2)]
    return spark.createDataFrame(rows, "k bigint, t int").repartition(5)


def test_row_index_is_dense_and_ordered(skewed):
    out = reshape.row_index(skewed, ["k", "t"], partitions=6).collect()
    expected = sorted(((r.k is not None, r.k or 0, r.t) for r in skewed.collect()))
    got = sorted(out, key=lambda r: r.row_idx)
    assert [r.row_idx for r in got] == list(range(1, len(expected) + 1))
    assert [(r.k is not None, r.k or 0, r.t) for r in got] == expected


def test_row_index_does_not_use_a_single_partition_window(skewed):
    plan = plan_text(reshape.row_index(skewed, ["k", "t"]))
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_positional_join_stops_at_the_shorter_side(spark):
    left = spark.createDataFrame([(i,) for i in (5, 3, 9)], "a int")
    right = spark.createDataFrame([(c,) for c in "zyxw"], "b string")
    out = reshape.positional_join(left, right, ["a"], ["b"]).orderBy("row_idx").collect()
    assert [(r.row_idx, r.a, r.b) for r in out] == [(1, 3, "w"), (2, 5, "x"), (3, 9, "y")]


def test_swap_is_a_derangement_keeping_the_multiset(spark):
    rows = [(i, f"name{i % 7}" if i % 5 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, name string")
    out = reshape.swap_values(df, "name", ["id"], seed=3)
    got = {r.id: r.name for r in out.collect()}
    assert collections.Counter(got.values()) == collections.Counter(n for _, n in rows)
    # The same seed gives the same permutation whatever the partitioning.
    again = reshape.swap_values(df.repartition(7), "name", ["id"], seed=3)
    assert {r.id: r.name for r in again.collect()} == got


def test_swap_moves_every_row(spark):
    df = spark.createDataFrame([(i, f"v{i}") for i in range(50)], "id int, v string")
    out = reshape.swap_values(df, "v", ["id"], seed=1).collect()
    assert all(r.v != f"v{r.id}" for r in out)


def test_transpose_round_trip_and_cap(spark):
    df = spark.createDataFrame([("a", 1, None), ("b", 2, "x"), ("c", 3, "")], "s string, n int, t string")
    out = reshape.transpose(df, ["n"]).orderBy("position").collect()
    assert [r.column_name for r in out] == ["s", "n", "t"]
    assert [tuple(r)[2:] for r in out] == [("a", "b", "c"), ("1", "2", "3"), (None, "x", "")]
    with pytest.raises(ValueError):
        reshape.transpose(df, ["n"], max_rows=2)
    empty = reshape.transpose(df.limit(0), ["n"]).orderBy("position").collect()
    assert [(r.position, r.column_name) for r in empty] == [(1, "s"), (2, "n"), (3, "t")]


def test_partition_report_sums_to_the_row_count(spark):
    df = spark.range(1000).withColumn("v", F.lit("x"))
    out = reshape.partition_report(df, 10).collect()
    assert sum(r.rows for r in out) == 1000
    assert {r.partition_id for r in out} <= set(range(10))

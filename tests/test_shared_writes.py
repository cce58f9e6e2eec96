"""Tables written together, and plans that read only what they need."""

from __future__ import annotations

import pytest

from cloakwork.operators.tokens import leak_scan
from cloakwork.plans.pipeline import _commit_cuts
from cloakwork.sources.tables import write_together


def test_tables_written_together_are_all_whole(spark, tmp_path):
    write_together({f"{tmp_path}/{i}": spark.range(i) for i in range(9)}, at_most=3)
    assert [spark.read.schema("id long").parquet(f"{tmp_path}/{i}").count() for i in range(9)] == list(range(9))
    with pytest.raises(Exception, match="stopped"):
        write_together({f"{tmp_path}/a": spark.range(3).selectExpr("raise_error('stopped') x"), f"{tmp_path}/b": spark.range(3)})
    assert spark.read.parquet(f"{tmp_path}/b").count() == 3


def test_batches_are_dealt_into_commits_once(spark):
    data = spark.createDataFrame([(b,) for b in (5, 1, 9, 9, 3, 7, 1)], "batch_id long")
    assert _commit_cuts(data, None, 2) == [3, 7, 9]
    assert _commit_cuts(data, 3, 2) == [7, 9] and _commit_cuts(data, 9, 2) == []


def test_leak_scan_reads_no_clear_values_of_nullified_columns(spark):
    clear = spark.createDataFrame([("x", "s"), ("y", "t")], "a string, b string").selectExpr("a", "if(b = 't', raise_error('read'), b) b")
    masked = spark.createDataFrame([("x", None), ("z", None)], "a string, b string")
    got = {r.column_name: (r.masked_cells, r.leaked_cells) for r in leak_scan(masked, clear, ["a", "b"]).collect()}
    assert got == {"a": (2, 1), "b": (0, 0)}
    assert {r.masked_cells for r in leak_scan(masked.limit(0), clear.select("a", "a").toDF("a", "b"), ["a", "b"]).collect()} == {0}

"""Reports that say which masking is outdated and which clear columns still single people out."""

from __future__ import annotations

from datetime import datetime, timezone
from itertools import combinations

import pytest

from cloakwork.operators import audit, releases
from tests.helpers import plan_text


def test_singling_out_equals_counting_by_hand(spark):
    # Made-up claims: member, department, phone, amount.
    rows = [(1, "eye", None, 1.0), (1, "eye", None, 1.0), (2, "eye", "5", 1.0), (3, "Eye", "5", 2.0), (4, None, None, 2.0),
            (4, "eye", None, 1.0), (None, "ear", "7", 9.0), (5, "eye ", "5", None)]
    columns = ["dept", "phone", "amount"]
    table = spark.createDataFrame(rows, "member_id long, dept string, phone string, amount double")
    want = {}
    for n in range(1, 4):
        for chosen in combinations(range(3), n):
            holders = {}
            for member, *values in rows:
                if member is not None:
                    holders.setdefault(tuple(values[i] for i in chosen), set()).add(member)
            alone = {next(iter(m)) for m in holders.values() if len(m) == 1}
            want[",".join(columns[i] for i in chosen)] = (5, len(alone))
    got = {r.column_set: (r.members, r.singled_out) for r in releases.singling_out(table, "member_id", columns).collect()}
    assert got == want
    empty = releases.singling_out(table.where("false"), "member_id", columns).collect()
    assert len(empty) == 7 and {(r.members, r.singled_out) for r in empty} == {(0, 0)}


@pytest.mark.parametrize("at_once", [1, 20, 400_000])  # all values frequent, some, none
def test_singling_out_does_not_depend_on_how_frequent_values_are(spark, at_once):
    # Made-up claims of 40 members; 0.0 and -0.0 are one amount, as are all that are not a number.
    amounts = [0.0, -0.0, float("nan"), None, 7.5]
    rows = [(i % 40, f"p{i % 23}" if i % 3 else None, amounts[i * i % 5], "ab"[i % 2], i % 31) for i in range(130)]
    columns = ["phone", "amount", "gender", "day"]
    table = spark.createDataFrame(rows, "member_id long, phone string, amount double, gender string, day int")
    want = {}
    for n in range(1, 5):
        for chosen in combinations(range(4), n):
            holders = {}
            for member, *values in rows:
                holders.setdefault(tuple(str(abs(v)) if isinstance(v, float) else v for v in (values[i] for i in chosen)), set()).add(member)
            want[",".join(columns[i] for i in chosen)] = (40, len({next(iter(m)) for m in holders.values() if len(m) == 1}))
    report = releases.singling_out(table, "member_id", columns, at_once)
    assert {r.column_set: (r.members, r.singled_out) for r in report.collect()} == want
    assert "Expand" not in plan_text(report)  # rows are not copied for every set


def test_singling_out_by_more_sets_than_a_word_has_bits(spark):
    table = spark.range(6).selectExpr("id AS member_id", *(f"id DIV {i + 1} AS c{i}" for i in range(7)))  # made up
    for at_once in (1, 400_000):
        got = {r.column_set: r.singled_out for r in releases.singling_out(table, "member_id", [f"c{i}" for i in range(7)], at_once).collect()}
        assert len(got) == 127 and got["c0"] == got["c0,c1,c2,c3,c4,c5,c6"] == 6
        assert (got["c1"], got["c4"], got["c6"], got["c1,c2"], got["c5,c6"]) == (0, 1, 0, 2, 0)


def test_compared_tables_move_once(spark):
    # Made-up rows: key 1 repeats, a key is NULL, keys 3 and 4 are on one side only.
    before = spark.createDataFrame([(1, "a", "x"), (1, "b", "x"), (None, "c", None), (2, "d", "y"), (3, "e", "z")], "k int, A string, gone string")
    after = spark.createDataFrame([(1, "b", 1), (1, "a", 1), (None, None, 1), (2, "d ", 1), (4, "e", 1)], "k int, a string, new int")
    report = releases.compare_tables(before, after, ["k"], ["A", "GONE"])
    assert plan_text(report, "simple").count("Exchange hashpartitioning") == 1
    assert {tuple(r) for r in report.collect()} == {("k", False, 2, True), ("A", True, 4, False), ("gone", True, 6, False), ("new", False, 6, True)}
    back = releases.compare_tables(after, before, ["k"], [])
    assert {r.column_name.lower(): r.changed_rows for r in back.collect()} == {"k": 2, "a": 4, "gone": 6, "new": 6}
    assert {r.changed_rows for r in releases.compare_tables(before, before, ["k"], []).collect()} == {0}


def test_masking_gaps(spark):
    # Made-up audit rows: two maskings at the same latest time, an older one, a deleted one, one never written.
    def at(day):
        return datetime(2024, 5, day, tzinfo=timezone.utc)

    changes = spark.createDataFrame([
        ("a", "1", 0, "WRITE", True, "c", "claims", ["salary", "old"], at(1)),
        ("a", "2", 1, "WRITE", True, "c", "claims", [" Email", None], at(3)),
        ("b", "1", 0, "WRITE", True, "c", "claims", ["notes"], at(3)),
        ("b", "1", 0, "WRITE", True, "c", "claims", ["notes"], at(3)),
        ("b", "2", 0, "WRITE", True, "c", "claims", ["phone"], at(4)),
        ("b", "2", 1, "DELETE", False, "c", "claims", ["phone"], at(5)),
        ("b", "3", 0, "RESTORE", True, "c", "members", ["email"], at(6)),
    ], audit.CHANGE_SCHEMA)
    coverage = spark.createDataFrame(
        [("claims", ["salary", "email", "EMAIL "]), ("members", ["phone", "email"]), ("Claims", None)],
        "tablename string, crf_columns_list array<string>")
    got = {r[0]: tuple(r)[1:] for r in audit.masking_gaps(coverage, changes).selectExpr(
        "tablename", "day(to_utc_timestamp(last_masked_ts, current_timezone()))", "not_masked", "no_longer_ruled").collect()}
    assert got == {"claims": (3, ["salary"], ["notes"]), "members": (None, ["email", "phone"], []), "Claims": (None, [], [])}

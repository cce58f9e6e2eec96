"""Invented people: close to the real distributions, and no rare combination of real ones."""

from __future__ import annotations

import math
from collections import Counter
from statistics import median

import pytest

from cloakwork.operators import claims
from cloakwork.operators.synthetic import invent_people


def _check(real: list[tuple], made: list[tuple]) -> None:
    n = len(real)
    assert len(made) == n
    pairs, got = Counter((g, d) for g, d, _ in real), Counter((g, d) for g, d, _ in made)
    assert all(abs(pairs[p] - got[p]) / n <= 0.01 + 2 / math.sqrt(n) for p in pairs | got)
    assert all(pairs[p] >= 5 for p in got)
    combinations = Counter(real)
    assert not [c for c in made if c[2] is not None and 0 < combinations[c] < 5]
    for dept in {d for d, k in Counter(d for _, d, _ in real).items() if k >= 200}:
        old, new = ([s for _, d, s in rows if d == dept] for rows in (real, made))
        assert abs(old.count(None) / len(old) - new.count(None) / len(new)) <= 0.05
        a, b = (median([s for s in x if s is not None]) for x in (old, new))
        assert abs(a - b) <= 0.2 * abs(a)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_invented_members_follow_real_ones(spark, data_root, folder):
    people = claims.latest_members(spark.read.parquet(f"{data_root}/{folder}/member_history.parquet")).select("gender", "dept", "salary")
    made = invent_people(people)
    rows = made.collect()
    assert sorted(r.row_no for r in rows) == list(range(1, len(rows) + 1))
    _check([tuple(r) for r in people.collect()], [tuple(r)[1:] for r in rows])
    again = invent_people(people.repartition(3))
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in rows}


def test_rare_people_and_empty_tables(spark):
    schema = "gender string, dept string, salary long"
    few = spark.createDataFrame([("F", "a", 1)] * 4 + [("M", None, 2)] * 4, schema)
    assert invent_people(few).count() == 0 and invent_people(few.limit(0)).count() == 0
    rows = invent_people(few.unionAll(spark.createDataFrame([(None, None, -7)] * 6, schema))).collect()
    assert {tuple(r)[1:] for r in rows} == {(None, None, -7)} and len(rows) == 14

"""Validation flags from a table of checks: hand-computed flags, repeats, and checks that cannot be applied."""

from __future__ import annotations

import pytest

from cloakwork.operators.checks import Check, InvalidChecks, flag_rows, load_checks
from cloakwork.plans import intake
from tests.helpers import assert_matches_sql

# Made-up people and contact data.
PEOPLE = [(1, "a@b.ca", 5, "555-0101", "IT"), (1, "a@b.ca", 5, "555-0101", "IT"), (2, "a@b.ca\n", 0, "555-0102", "it"),
          (3, "x", 10, "555-0102", " IT"), (4, None, None, None, None), (5, "", 11, "", "Sales")]
DEPARTMENTS = [("IT",), ("Sales",), ("Sales",), (None,)]


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame([(*p, 1, "old") for p in PEOPLE], "id long, email string, pay long, phone string, dept string, flag_pay int, error string")


@pytest.fixture(scope="module")
def tables(spark):
    return lambda name: spark.createDataFrame(DEPARTMENTS, "name string")


def test_each_kind_of_check(people, tables):
    checks = [Check("email", "pattern", "[^@]+@b.ca|"), Check("pay", "range", "1 to 10.5"), Check("phone", "unique"), Check("dept", "exists", "d.name")]
    got = sorted(flag_rows(people, checks, "id", tables).collect(), key=lambda r: r.id)
    assert [(r.id, r.flag_email, r.flag_pay, r.flag_phone, r.flag_dept) for r in got] == [
        (1, 0, 0, 0, 0), (1, 0, 0, 0, 0), (2, 1, 1, 1, 1), (3, 1, 0, 1, 1), (4, None, None, None, None), (5, 0, 1, 0, 0)]
    assert [r.error for r in got] == ["", "", "email:a@b.ca\n,pay:0,phone:555-0102,dept:it,", "email:x,phone:555-0102,dept: IT,",
                                      "email:NULL,pay:NULL,phone:NULL,dept:NULL,", "pay:11,"]


def test_checks_on_one_column_share_its_flag(spark, people, tables):
    table = spark.createDataFrame([("phone", "pattern", r"[0-9-]+"), ("phone", "unique", None)], "column string, kind string, argument string")
    got = flag_rows(people, load_checks(table), "id", tables)
    assert {r.id: r.flag_phone for r in got.collect()} == {1: 0, 2: 1, 3: 1, 4: None, 5: 1}
    assert flag_rows(people.limit(0), load_checks(table), "id", tables).count() == 0


def test_checks_that_cannot_be_applied_are_all_reported(people, tables):
    wrong = [Check("email", "looks_fine"), Check("mail", "unique"), Check("pay", "range", "1-5"), Check("pay", "range", "a to b"),
             Check("email", "pattern", "("), Check("dept", "exists", "name"), Check("dept", "exists", "d.title"), Check("dept", "exists", "d.name")]
    with pytest.raises(InvalidChecks) as err:
        flag_rows(people, wrong, "id", tables)
    assert len(str(err.value).split("; ")) == len(wrong) - 1


def test_member_checks_match_sql(spark, sf001):
    assert_matches_sql(intake.checks_from_table(spark, sf001), intake.MEMBER_CHECK_FLAGS_SQL, sf001)

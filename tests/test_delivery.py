"""A delivered person file taken in: every line in one table, also after a stop at any point."""

from __future__ import annotations

import pytest

from cloakwork.functions import masks
from cloakwork.operators.checks import Check, InvalidChecks
from cloakwork.operators.rules import RuleSetError
from cloakwork.plans.delivery import take_in_delivery
from cloakwork.sources.tables import CommittedTable

# A made-up delivery: 1 is good and repeated, 2 and 3 share a phone, 4 and 5 cannot be read (4 has the phone of 6), 7 lacks a phone.
LINES = ["id, phone ,age,error", "1,11,30,x", "1,11,30,x", "2,22,30,", "3,22,30,", "4,66,old,", "5,55", "6,66,30,", "7,,30,"]
CHECKS = [Check("phone", "unique"), Check("age", "range", "1 to 120")]
STORES = ("masked", "failed", "unreadable")


@pytest.fixture
def take(spark, tmp_path):
    (tmp_path / "in.csv").write_text("\n".join(LINES) + "\n")
    catalog = spark.createDataFrame([("people", "c", 1), ("other", "c", 2)], "tablename string, clientname string, line_no int")
    families = spark.createDataFrame([("f", "peop", 1)], "family string, pattern string, run_order int")

    def run(folder, delivery="one", tablename="people", checks=CHECKS, field="phone"):
        field_rules = spark.createDataFrame([("f", field, "hmac", 1)], "family string, field_name string, rule_token string, line_no int")
        return take_in_delivery(spark, str(tmp_path / "in.csv"), {"id": "bigint", "age": "int"}, delivery, tablename, str(tmp_path / folder),
                                (catalog, families, field_rules), checks, "id", spark.table, "k")

    return run


def contents(taken):
    rows = {name: sorted(map(str, getattr(taken, name).read().collect())) for name in STORES}
    log = taken.audit.changes().select("tablename", "clientname", "crf_columns_list", "version").collect()
    return rows, log


def test_each_line_has_one_outcome(spark, take):
    taken = take("out")
    token = spark.range(1).select(masks.hmac_sha256(masks.F.lit("11"), "k")).first()[0]
    assert [(r.id, r.phone, r.age, r.error) for r in taken.masked.read().orderBy("id").collect()][:2] == [(1, token, 30, "")] * 2
    assert [r.id for r in taken.masked.read().orderBy("id").collect()] == [1, 1, 6]
    assert {(r.id, r.error) for r in taken.failed.read().collect()} == {(2, "phone:22,"), (3, "phone:22,"), (7, "phone:NULL,")}
    assert {(r._line, r._status) for r in taken.unreadable.read().collect()} == {("4,66,old,", "bad_value"), ("5,55", "field_count")}
    assert contents(taken)[1] == [("people", "c", ["phone"], 0)]


def test_a_stopped_run_goes_on_where_it_was(take, monkeypatch):
    whole, append = contents(take("whole")), CommittedTable.append
    for allowed in (0, 1, 1, 1, 1):  # stops before each table and the audit log in turn
        left = [allowed]

        def stopping(self, rows, *notes):
            if not left[0]:
                rows.write.parquet(f"{self.path}/rows/commit=cut-short-{allowed}")  # rows that no commit lists
                raise RuntimeError("stopped")
            left[0] -= 1
            append(self, rows, *notes)

        monkeypatch.setattr(CommittedTable, "append", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            take("stopped")
    monkeypatch.setattr(CommittedTable, "append", append)
    assert contents(take("stopped")) == whole
    assert contents(take("stopped")) == whole  # the same delivery again adds nothing
    both = take("stopped", delivery="two")
    assert {name: len(rows) for name, rows in contents(both)[0].items()} == {"masked": 6, "failed": 6, "unreadable": 4}


def test_invalid_settings_stop_the_run_before_it_writes(take, tmp_path):
    with pytest.raises(ValueError, match="other"):
        take("out", tablename="other")
    with pytest.raises(RuleSetError):
        take("out", field="no_such_column")
    with pytest.raises(InvalidChecks):
        take("out", checks=[Check("age", "odd")])
    assert not (tmp_path / "out").exists()

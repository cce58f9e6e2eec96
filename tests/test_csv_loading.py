"""Delivered CSV files: every line is either loaded whole or quarantined as it came."""

from __future__ import annotations

import datetime as dt

import pytest

from cloakwork.plans.intake import load_csv_delivery

TYPES = {"n": "bigint", "day": "date", "amount": "double"}
# A made-up delivery: good lines, missing and further fields, values that cannot be read, and quoted line breaks.
LINES = [' n ,day, name,amount', '1,2024-02-29,"a, ""b""",1.5', '2,,,', '3,2024-02-30,c,2', 'x,2024-01-01,d,y', '4,2024-01-01,e', '5,2024-01-01,f,1,',
         '6,2024-01-01,"two', 'lines",3', '7,soon,"two', 'lines",', '"",2024-01-01,"",4', '12.5,2024-01-01,g,1']


def _load(spark, tmp_path, lines, **options):
    (tmp_path / "in.csv").write_text("\n".join(lines) + "\n")
    return load_csv_delivery(spark, str(tmp_path / "in.csv"), TYPES, str(tmp_path / "out"), **options)


def test_lines_are_loaded_or_quarantined(spark, tmp_path):
    loaded, quarantine = _load(spark, tmp_path, LINES)
    day = dt.date(2024, 1, 1)
    assert loaded.columns == ["n", "day", "name", "amount"]
    assert {tuple(r) for r in loaded.collect()} == {
        (1, dt.date(2024, 2, 29), 'a, "b"', 1.5), (2, None, None, None), (6, day, "two\nlines", 3.0), (None, day, None, 4.0)}
    assert {(r._line, r._status, tuple(r._bad_columns), r.n) for r in quarantine.collect()} == {
        ('3,2024-02-30,c,2', "bad_value", ("day",), 3), ('x,2024-01-01,d,y', "bad_value", ("n", "amount"), None),
        ('4,2024-01-01,e', "field_count", (), 4), ('5,2024-01-01,f,1,', "field_count", (), 5),
        ('7,soon,"two\nlines",', "bad_value", ("day",), 7), ('12.5,2024-01-01,g,1', "bad_value", ("n",), None)}


def test_files_without_line_breaks_in_values_are_shared_by_tasks(spark, tmp_path):
    lines = [LINES[0], *(f"{i},2024-01-01,x{i}," + ("1" if i % 10 else "one") for i in range(200))]
    loaded, quarantine = _load(spark, tmp_path, lines, multi_line=False)
    assert loaded.count() == 180 and {r.n for r in quarantine.collect()} == set(range(0, 200, 10))


def test_empty_deliveries_and_unknown_columns(spark, tmp_path):
    loaded, quarantine = _load(spark, tmp_path, LINES[:1])
    assert loaded.isEmpty() and quarantine.isEmpty()
    with pytest.raises(ValueError, match="day"):
        (tmp_path / "other.csv").write_text("n,name,amount\n1,a,2\n")
        load_csv_delivery(spark, str(tmp_path / "other.csv"), TYPES)

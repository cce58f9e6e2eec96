"""Error-text accumulation and row classification."""

from __future__ import annotations

from cloakwork.operators import validation

SCHEMA = "error string, flag_v int, v string"
# (error before, flag, value, compat result, strict result)
CASES = [
    ("", 0, "x", "", ""),
    ("", 1, "x", "v:x,", "v:x,"),
    ("", None, "x", "v:x,", "v:x,"),
    ("p,", 2, "x", "p,v:x,", "p,v:x,"),
    ("p,", 0, None, "p,", "p,"),
    ("", 1, None, None, "v:NULL,"),
    (None, 0, "x", None, ""),
]


def _frame(spark):
    return spark.createDataFrame([c[:3] for c in CASES], SCHEMA)


def test_compat_follows_the_historical_expression(spark):
    out = validation.annotate_errors(_frame(spark), "compat", columns=("v",))
    assert [r.error for r in out.collect()] == [c[3] for c in CASES]


def test_strict_never_loses_text(spark):
    out = validation.annotate_errors(_frame(spark), "strict", columns=("v",))
    assert [r.error for r in out.collect()] == [c[4] for c in CASES]


def test_strict_can_withhold_clear_values(spark):
    out = validation.annotate_errors(_frame(spark), "strict", columns=("v",), withhold=("v",))
    got = [r.error for r in out.collect()]
    assert got == ["", "v:<withheld>,", "v:<withheld>,", "p,v:<withheld>,", "p,", "v:<withheld>,", ""]
    assert not any("x" in g for g in got)


def test_classify_puts_every_row_in_one_side(spark):
    out = validation.classify(_frame(spark), columns=("v",)).collect()
    assert [r.quarantined for r in out] == [False, True, True, True, False, True, False]
    # clean rows keep their error text unchanged
    assert [r.error for r in out if not r.quarantined] == ["", "p,", None]


def test_reported_error_is_the_strict_text_of_every_row(spark):
    out = validation.classify(_frame(spark), columns=("v",)).select(validation.reported_error()).collect()
    assert [r.error for r in out] == [c[4] for c in CASES]


def test_error_rates_add_up(spark):
    out = validation.error_rates(_frame(spark), columns=("v",)).collect()
    (row,) = out
    assert (row.rows_checked, row.rows_passed, row.rows_failed, row.rows_unknown) == (7, 3, 3, 1)

"""Masking inside structs and lists: the same values as on a flat table, everything else in place."""

from __future__ import annotations

import pytest

from cloakwork.operators.nested import mask_nested
from cloakwork.operators.rules import RuleLine, RuleSetError, apply_rules_strict

SCHEMA = "id int, `odd name` struct<Mail:string,tags:array<string>,inner:struct<pay:bigint,ip:string>>, list array<struct<k:string,deep:array<struct<v:string>>>>"
# Made-up records with NULLs at every depth.
ROWS = [(1, ("a@b.c", ["x", None], (5, "10.0.0.1")), [("p", [("v1",), None, (None,)]), None]), (2, None, None), (3, (None, None, None), []),
        (4, ("d", [], (None, None)), [("q", None)])]


def _lines(**rules):
    return [RuleLine(path.replace("__", "."), token, i) for i, (path, token) in enumerate(rules.items())]


def test_values_equal_those_of_a_flat_table(spark):
    records = spark.createDataFrame(ROWS, SCHEMA)
    lines = [RuleLine(" odd name.MAIL", "digest", 1), RuleLine("odd name.tags", "hmac", 2), RuleLine("Odd Name.inner.pay", "nullify", 3),
             RuleLine("odd name.inner.ip", "shift", 4), RuleLine("list.deep.v", "base64", 5)]
    masked = mask_nested(records, lines, "k")
    assert masked.schema.simpleString() == records.schema.simpleString()
    flat = spark.createDataFrame([("a@b.c", "x", "10.0.0.1", "v1"), ("d", None, None, None)], "m string, t string, i string, v string")
    one, two = apply_rules_strict(flat, _lines(m="digest", t="hmac", i="shift", v="base64"), "k").collect()
    got = {r.id: tuple(r)[1:] for r in masked.collect()}
    assert got[1] == ((one.m, [one.t, None], (None, one.i)), [("p", [(one.v,), None, (None,)]), None])
    assert got[2] == (None, None) and got[3] == ((None, None, None), []) and got[4] == ((two.m, [], (None, None)), [("q", None)])


@pytest.mark.parametrize("rules", [{"list__k": "unheard"}, {"list__missing": "hmac"}, {"list": "hmac"}, {"id": "hmac", " ID": "shift"}])
def test_rules_that_fail_stop_before_reading(spark, rules):
    with pytest.raises(RuleSetError):
        mask_nested(spark.createDataFrame(ROWS, SCHEMA), _lines(**rules))

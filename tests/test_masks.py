"""Column masks: fixed vectors, RFC test cases, edge cases and a Python brute force."""

from __future__ import annotations

import base64
import hashlib
import hmac
import random

import pytest
from pyspark.sql import functions as F

from cloakwork.functions import masks
from tests.helpers import plan_text


def _one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("out")).first().out


def _python_shift(text: str) -> str:
    out = []
    for ch in text:
        base = 65 if ch.isupper() else 97
        out.append(chr(base + (ord(ch) + 4 - base) % 26))
    return "".join(out)


@pytest.mark.parametrize("value, expected", [
    ("Sales", "selas"), ("Admin", "nimda"), ("IT", "ti"),
    ("Marketing", None), ("sales", None), ("Sales ", None), ("", None), (None, None),
])
def test_substitute_is_an_exact_lookup(spark, value, expected):
    assert _one(spark, value, lambda c: masks.substitute(c, masks.DEPT_ALIASES)) == expected


def test_substitute_default_applies_to_unmapped_but_not_null(spark):
    df = spark.createDataFrame([("Fin",), (None,)], "v string")
    got = [r.out for r in df.select(masks.substitute("v", masks.DEPT_ALIASES, "-").alias("out")).collect()]
    assert got == ["-", None]


@pytest.mark.parametrize("value, expected", [
    ("192.169.12.2", "iqjfinqfijfj"), ("192.169.67.2", "iqjfinqfnofj"), ("192.169.34.56", "iqjfinqfklfmn"),
    ("0123456789.", "hijklmnopqf"), ("https//", "lxxtwgg"), ("Zz", "Dd"), ("É é", "Krk"),
    ("😀", "f"), ("", ""), (None, None),
])
def test_shift_vectors(spark, value, expected):
    assert _one(spark, value, masks.shift) == expected


def test_shift_matches_python_on_mixed_scripts(spark):
    rng = random.Random(7)
    alphabet = "aZ09 .-_:/@ÉéßΣσДд中😀\t\n'\"\\"
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.out for r in df.select(masks.shift("v").alias("out")).collect()]
    assert got == [_python_shift(v) for v in values]


def test_base64_has_no_line_breaks_for_long_values(spark):
    for value in ["https//", "x" * 58, "y" * 4100, "ünïcødé " * 30, ""]:
        got = _one(spark, value, masks.base64_text)
        assert got == base64.b64encode(value.encode("utf-8")).decode("ascii")


@pytest.mark.parametrize("value, expected", [
    ("Smith", "48a942d94cb52f50ce05cb6b44126d85"),
    ("Rose", "c49ae5a0c21a463bd6071284092541fa"),
    ("Williams", "0e2e7ddea3b17644b90868287cd426e1"),
    ("", hashlib.md5(b"").hexdigest()),
])
def test_digest_hex_vectors(spark, value, expected):
    assert _one(spark, value, masks.digest_hex) == expected


def test_digest_literal_matches_python_bytes_repr(spark):
    rng = random.Random(11)
    values = ["Smith", "Rose", "", "O'Brien", 'say "hi"'] + [
        "".join(rng.choice("abcXYZ'\"\\ é0") for _ in range(rng.randint(0, 12))) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.out for r in df.select(masks.digest_literal("v").alias("out")).collect()]
    expected = []
    for v in values:
        h = hashlib.md5(v.encode("utf-8"))
        h.update(v.encode("utf-8"))
        expected.append(repr(h.digest()))
    assert got == expected
    assert any(g.startswith('b"') for g in got), "the double-quoted form should occur in 2000 digests"
    assert _one(spark, "Smith", masks.digest_literal) == "b'H\\xa9B\\xd9L\\xb5/P\\xce\\x05\\xcbkD\\x12m\\x85'"
    assert _one(spark, None, masks.digest_literal) is None


@pytest.mark.parametrize("value, key, algorithm, expected", [
    ("Sales", "abc", "md5", "b5583dcc45290eec5caa2ff08db68fbb"),
    ("Admin", "abc", "md5", "8e52129151c3fb2e51bfd8208564fd10"),
    ("what do ya want for nothing?", "Jefe", "md5", "750c783e6ab0b503eaa86e310a5db738"),
    ("what do ya want for nothing?", "Jefe", "sha256",
     "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843"),
])
def test_hmac_vectors(spark, value, key, algorithm, expected):
    assert _one(spark, value, lambda c: masks.hmac_hex(c, key, algorithm)) == expected


def test_hmac_long_key_and_unicode_match_python(spark):
    key = "k" * 100 + "é"
    for algorithm in ("md5", "sha256"):
        for value in ["", "émoji 😀", "555-0101"]:
            expected = hmac.new(key.encode(), value.encode(), getattr(hashlib, algorithm)).hexdigest()
            assert _one(spark, value, lambda c: masks.hmac_hex(c, key, algorithm)) == expected
    assert _one(spark, None, lambda c: masks.hmac_sha256(c, "abc")) is None


def test_integers_are_tokenised_as_decimal_text(spark):
    df = spark.createDataFrame([(7000000000000,), (-5,)], "v bigint")
    got = [r.t for r in df.select(masks.hmac_sha256("v", "abc").alias("t")).collect()]
    assert got == [hmac.new(b"abc", s.encode(), hashlib.sha256).hexdigest() for s in ("7000000000000", "-5")]


def test_nullify_keeps_the_type(spark):
    df = spark.createDataFrame([(1, "a")], "n bigint, s string")
    out = df.select(masks.nullify("n", "bigint").alias("n"), masks.nullify("s").alias("s"))
    assert out.dtypes == [("n", "bigint"), ("s", "string")]
    assert tuple(out.first()) == (None, None)


def test_hmac_pads_are_redacted_from_plans(spark):
    inner, outer = masks.hmac_pads("abc", "sha256")
    df = spark.createDataFrame([("a",)], "v string").select(masks.hmac_sha256("v", "abc").alias("t"))
    plan = plan_text(df).upper()
    assert inner.hex().upper() not in plan and outer.hex().upper() not in plan


def test_masks_need_no_python_worker_and_no_shuffle(spark):
    df = spark.createDataFrame([("a", 1)], "v string, n bigint")
    masked = df.select(masks.shift("v"), masks.base64_text("v"), masks.digest_literal("v"),
                       masks.hmac_sha256("n", "abc"), masks.substitute("v", masks.DEPT_ALIASES))
    plan = plan_text(masked)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan

"""Digits replaced under a key: format kept, restored by the key alone, spread over all digits."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from cloakwork.functions.formats import mask_digits, restore_digits


def _masked(spark, values, key="k"):
    rows = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    masked = rows.select("i", mask_digits(F.col("v"), key).alias("m"))
    return [tuple(r)[1:] for r in masked.select("i", "m", restore_digits(F.col("m"), key).alias("r")).orderBy("i").collect()]


def test_values_come_back_and_keep_their_format(spark):
    rng = random.Random(4)
    shapes = ["617-555-0101", "(617) 555-0101", "+1 617 555 0101 ext. 3", "٣123456é🎉7", "000000", "0" * 31, "9" * 80, "\n123-456-789 "]
    values = shapes + ["".join(rng.choices("0123456789- ", k=rng.randint(8, 40))) for _ in range(200)]
    values = [v for v in values if len(re.sub("[^0-9]", "", v)) >= 6]
    got = _masked(spark, values)
    assert [r for _, r in got] == values
    assert [re.sub("[0-9]", "0", m) for m, _ in got] == [re.sub("[0-9]", "0", v) for v in values]
    assert re.sub("[^0-9]", "", got[0][0]) == re.sub("[^0-9]", "", got[1][0])
    assert _masked(spark, [None, "", "12345", "1-2-3-4-5 x"]) == [(None, None)] * 4


def test_different_digits_never_meet(spark):
    numbers = spark.range(20_000).select(mask_digits(F.lpad(F.col("id").cast("string"), 6, F.lit("0")), "k").alias("m"))
    assert numbers.distinct().count() == 20_000


def test_one_digit_or_the_key_changes_nine_tenths_of_all_digits(spark):
    rng = random.Random(6)
    values = ["".join(rng.choices("0123456789", k=10)) for _ in range(400)]
    place = rng.choices(range(10), k=400)
    others = [v[:p] + str((int(v[p]) + 1) % 10) + v[p + 1 :] for v, p in zip(values, place)]
    base = "".join(m for m, _ in _masked(spark, values))
    for changed in (_masked(spark, others), _masked(spark, values, "other")):
        share = sum(a != b for a, b in zip(base, "".join(m for m, _ in changed))) / len(base)
        assert 0.87 < share < 0.93

"""Keyed replacement of the digits in a value, which keeps its format and can be turned back with the key.

The digits are cut into parts of at most 15.  In every step one part moves on by a number that
the key and all other parts decide, modulo its own range (a Feistel network on decimal
numbers).  Going through the steps backwards restores the value, so no table is stored and
different digits of equal length never meet.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cloakwork.functions.masks import hmac_sha256

#: Values with fewer digits could be found by trying all.
LEAST_DIGITS = 6
PART_DIGITS, PASSES = 15, 5


def _turned(value: Column, key: str, forward: bool) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")

    def let(of: Column, body) -> Column:
        """``body`` of a value that is computed once."""
        return F.transform(F.array(of), body)[0]

    def turn(digits: Column) -> Column:
        n = F.length(digits)
        count = F.greatest(F.lit(2), F.ceil(n / PART_DIGITS)).cast("int")
        edge = lambda i: F.floor(n * i / count).cast("int")
        texts = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(digits, edge(i) + 1, edge(i + 1) - edge(i)))

        def step(parts: Column, number: Column) -> Column:
            own = number % count
            others = F.array_join(F.transform(parts, lambda p, i: F.when(i == own, "").otherwise(p.cast("string"))), ",")
            keyed = F.conv(F.substring(hmac_sha256(F.concat_ws(":", number.cast("string"), n.cast("string"), others), key), 1, 15), 16, 10).cast("long")
            moved = lambda p, size: F.pmod(p + F.pmod(keyed, size) * (1 if forward else -1), size)
            return F.transform(parts, lambda p, i: F.when(i == own, moved(p, F.pow(F.lit(10.0), edge(i + 1) - edge(i)).cast("long"))).otherwise(p))

        steps = F.sequence(F.lit(0), count * PASSES - 1)
        done = F.aggregate(steps if forward else F.reverse(steps), F.transform(texts, lambda t: t.cast("long")), step)
        return F.array_join(F.transform(done, lambda p, i: F.lpad(p.cast("string"), edge(i + 1) - edge(i), F.lit("0"))), "")

    new = F.split(let(digits, turn), "")
    put_back = F.zip_with(F.split(value, "[0-9]", -1), new, lambda gap, digit: F.concat(F.coalesce(gap, F.lit("")), F.coalesce(digit, F.lit(""))))
    return F.when(F.length(digits) >= LEAST_DIGITS, F.array_join(put_back, ""))


def mask_digits(value: Column, key: str) -> Column:
    """``value`` with its digits 0 to 9 replaced by others; all other characters stay in place.

    The new digits depend on the key and on all digits of the value, not on how it is
    written.  Values with fewer than six digits become NULL.
    """
    return _turned(value, key, True)


def restore_digits(masked: Column, key: str) -> Column:
    """The value that :func:`mask_digits` masked with the same key."""
    return _turned(masked, key, False)

"""Column masks: each takes a Column and returns a Column.

All masks are built from Spark's own expressions, so they run inside whole-stage
code generation on the executors with no Python worker.  NULL input gives NULL
output for every mask.  Non-string input is masked as its text form (integers in
decimal).

Strength, for the record: ``shift`` and ``base64`` are reversible obfuscation and
``digest`` is unkeyed (open to guessing).  Use ``hmac`` or ``nullify`` for data that
must not be recoverable.  Keyed tokens are pseudonyms, not anonymisation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

#: The fixed legacy department dictionary (department -> alias).
DEPT_ALIASES = {"Sales": "selas", "Admin": "nimda", "IT": "ti"}

#: Letter-shift distance of the ``shift`` mask.
SHIFT_BY = 4

_HMAC_BLOCK_BYTES = 64


def _as_text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(StringType())


# --------------------------------------------------------------------------- substitute

def substitute(c: Column | str, mapping: Mapping[str, str | None], default: str | None = None) -> Column:
    """Replace values found in ``mapping`` (exact, case-sensitive); others become ``default``.

    NULL stays NULL.  For a dictionary held in a table use
    :func:`cloakwork.operators.rules.substitute_from_table`, which joins instead.
    """
    value = _as_text(c)
    expr = F.when(value.isNull(), F.lit(None).cast(StringType()))
    for key, alias in mapping.items():
        expr = expr.when(value == F.lit(key), F.lit(alias).cast(StringType()))
    return expr.otherwise(F.lit(default).cast(StringType()))


# --------------------------------------------------------------------------- nullify

def nullify(c: Column | str, data_type: DataType | str = StringType()) -> Column:
    """A NULL of ``data_type``: the column's own type keeps the schema stable."""
    return F.lit(None).cast(data_type)


# --------------------------------------------------------------------------- shift

def _shift_code_point(p: int, upper: bool) -> int:
    base = 65 if upper else 97
    return base + (p + SHIFT_BY - base) % 26


def ascii_shift_tables() -> tuple[str, str]:
    """translate() tables for the 128 ASCII characters, built from the shift rule."""
    source = "".join(chr(p) for p in range(128))
    target = "".join(chr(_shift_code_point(p, 65 <= p <= 90)) for p in range(128))
    return source, target


_ASCII_FROM, _ASCII_TO = ascii_shift_tables()


def shift(c: Column | str) -> Column:
    """Letter shift by four, one output letter per input code point.

    Upper-case letters (Unicode upper-case property) map to ``A``-``Z`` by
    ``65 + (p + 4 - 65) mod 26``; every other code point maps to ``a``-``z`` by
    ``97 + (p + 4 - 97) mod 26``.  All-ASCII values take a code-generated
    ``translate``; other values are shifted code point by code point.
    """
    value = _as_text(c)
    fast = F.translate(value, _ASCII_FROM, _ASCII_TO)

    def per_char(ch: Column) -> Column:
        p = F.ascii(ch)
        return F.when(
            ch.rlike(r"\p{IsUppercase}"), F.chr(F.pmod(p + (SHIFT_BY - 65), F.lit(26)) + 65)
        ).otherwise(F.chr(F.pmod(p + (SHIFT_BY - 97), F.lit(26)) + 97))

    general = F.array_join(F.transform(F.regexp_extract_all(value, F.lit("(?s)."), 0), per_char), "")
    return F.when(F.octet_length(value) == F.length(value), fast).otherwise(general)


# --------------------------------------------------------------------------- base64

def base64_text(c: Column | str) -> Column:
    """Standard padded Base64 of the UTF-8 bytes, on one line."""
    encoded = F.base64(F.encode(_as_text(c), "UTF-8"))
    return F.replace(encoded, F.lit("\r\n"), F.lit(""))


# --------------------------------------------------------------------------- digest

def digest_hex(c: Column | str) -> Column:
    """MD5 of the value written twice, as 32 lower-case hex digits (not MD5 of the value)."""
    value = _as_text(c)
    return F.md5(F.concat(value, value))


def literal_piece(b: int, quote: str) -> str:
    """How one byte prints inside a bytes literal delimited by ``quote``."""
    if b == 92 or chr(b) == quote:
        return "\\" + chr(b)
    named = {9: "\\t", 10: "\\n", 13: "\\r"}
    if b in named:
        return named[b]
    if 32 <= b <= 126:
        return chr(b)
    return f"\\x{b:02x}"


def _literal_table(quote: str) -> Column:
    return F.array(*[F.lit(literal_piece(b, quote)) for b in range(256)])


def digest_literal(c: Column | str) -> Column:
    """The 16 digest bytes of :func:`digest_hex` rendered as a Python bytes literal.

    ``b'...'`` unless the bytes hold ``'`` and no ``"``; backslash and the active
    quote are escaped; 9, 10, 13 print as ``\\t``, ``\\n``, ``\\r``; 32..126 print as
    themselves; other bytes as ``\\xNN`` in lower-case hex.
    """
    hexed = digest_hex(c)

    def body(table: Column) -> Column:
        # One table lookup per byte; every step is code-generated (no lambdas).
        pieces = [F.element_at(table, F.conv(F.substr(hexed, F.lit(pos), F.lit(2)), 16, 10).cast("int") + 1)
                  for pos in range(1, 33, 2)]
        return F.concat(*pieces)

    single = body(_literal_table("'"))
    # In the single-quoted rendering a bare quote character only comes from byte 39
    # (as \') and a double quote only from byte 34, so the rendering tells which occur.
    double_quoted = single.contains("'") & ~single.contains('"')
    return (
        F.when(hexed.isNull(), F.lit(None).cast(StringType()))
        .when(double_quoted, F.concat(F.lit('b"'), body(_literal_table('"')), F.lit('"')))
        .otherwise(F.concat(F.lit("b'"), single, F.lit("'")))
    )


# --------------------------------------------------------------------------- hmac

def hmac_pads(key: str, algorithm: str) -> tuple[bytes, bytes]:
    """Inner and outer HMAC pads for ``key`` (RFC 2104, 64-byte block)."""
    raw = key.encode("utf-8")
    if len(raw) > _HMAC_BLOCK_BYTES:
        raw = hashlib.new(algorithm, raw).digest()
    raw = raw.ljust(_HMAC_BLOCK_BYTES, b"\x00")
    return bytes(b ^ 0x36 for b in raw), bytes(b ^ 0x5C for b in raw)


def _hash_hex(data: Column, algorithm: str) -> Column:
    if algorithm == "md5":
        return F.md5(data)
    if algorithm == "sha256":
        return F.sha2(data, 256)
    raise ValueError(f"unsupported HMAC hash {algorithm!r}")


def hmac_hex(c: Column | str, key: str, algorithm: str = "sha256") -> Column:
    """Keyed token: HMAC (RFC 2104) of the UTF-8 text, as lower-case hex.

    ``algorithm`` is ``"sha256"`` (64 hex digits) or ``"md5"`` (32 hex digits).
    The pads are plan literals; set ``spark.sql.redaction.string.regex`` to hide
    them from ``explain()`` output where plans are shown to others.
    """
    inner_pad, outer_pad = hmac_pads(key, algorithm)
    message = F.encode(_as_text(c), "UTF-8")
    inner = F.unhex(_hash_hex(F.concat(F.lit(bytearray(inner_pad)), message), algorithm))
    return _hash_hex(F.concat(F.lit(bytearray(outer_pad)), inner), algorithm)


def hmac_md5(c: Column | str, key: str) -> Column:
    return hmac_hex(c, key, "md5")


def hmac_sha256(c: Column | str, key: str) -> Column:
    return hmac_hex(c, key, "sha256")


#: Masks by their plain rule names (the ``strict`` profile's new tokens).
MASKS_BY_NAME = {
    "substitute": lambda c, **kw: substitute(c, kw.get("mapping", DEPT_ALIASES), kw.get("default")),
    "nullify": lambda c, **kw: nullify(c, kw.get("data_type", StringType())),
    "shift": lambda c, **kw: shift(c),
    "base64": lambda c, **kw: base64_text(c),
    "digest": lambda c, **kw: digest_hex(c),
    "hmac": lambda c, **kw: hmac_hex(c, kw["key"], kw.get("algorithm", "sha256")),
}

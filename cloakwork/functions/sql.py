"""The masks as SQL functions, for teams that mask in SQL cells and views.

``register_masks(spark, key)`` creates temporary SQL functions (SQL-bodied, so
they run as native expressions with no Python worker) with the same results as
the Column masks in :mod:`cloakwork.functions.masks`::

    SELECT cw_hmac_sha256(CAST(member_id AS STRING)) AS member_token,
           cw_shift(ipaddress), cw_digest(email), cw_base64(url)
    FROM claims

Arguments are text; cast other types explicitly.  The key is baked into the
HMAC functions as pad literals when they are registered.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from cloakwork.functions import masks
from cloakwork.functions.masks import ascii_shift_tables, literal_piece, hmac_pads

_SAFE = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 .,:;/@#-_")


def sql_text(value: str) -> str:
    """A Spark SQL string literal for any text (unsafe characters as ``\\uXXXX``)."""
    out = []
    for ch in value:
        if ch in _SAFE:
            out.append(ch)
        elif ord(ch) <= 0xFFFF:
            out.append(f"\\u{ord(ch):04x}")
        else:
            raise ValueError("text outside the basic multilingual plane")
    return "'" + "".join(out) + "'"


def _substitute_body(mapping) -> str:
    cases = " ".join(f"WHEN v = {sql_text(k)} THEN {sql_text(a) if a is not None else 'NULL'}"
                     for k, a in mapping.items())
    return f"CASE WHEN v IS NULL THEN NULL {cases} ELSE NULL END"


def _shift_body() -> str:
    source, target = ascii_shift_tables()
    per_char = ("CASE WHEN ch RLIKE '\\\\p{IsUppercase}' THEN chr(pmod(ascii(ch) - 61, 26) + 65) "
                "ELSE chr(pmod(ascii(ch) - 93, 26) + 97) END")
    return (f"CASE WHEN octet_length(v) = length(v) THEN translate(v, {sql_text(source)}, {sql_text(target)}) "
            f"ELSE array_join(transform(regexp_extract_all(v, '(?s).', 0), ch -> {per_char}), '') END")


def _pieces_body(quote: str) -> str:
    return "array(" + ", ".join(sql_text(literal_piece(b, quote)) for b in range(256)) + ")"


def _lookup_body() -> str:
    lookups = ", ".join(f"element_at(t, CAST(conv(substr(h, {p}, 2), 16, 10) AS INT) + 1)" for p in range(1, 33, 2))
    return f"concat({lookups})"


def _hmac_body(key: str, algorithm: str) -> str:
    inner, outer = hmac_pads(key, algorithm)
    if algorithm == "md5":
        return (f"md5(concat(X'{outer.hex()}', unhex(md5(concat(X'{inner.hex()}', encode(v, 'UTF-8'))))))")
    return (f"sha2(concat(X'{outer.hex()}', unhex(sha2(concat(X'{inner.hex()}', encode(v, 'UTF-8')), 256))), 256)")


def register_masks(spark: SparkSession, key: str, prefix: str = "cw_") -> list[str]:
    """Create the temporary SQL mask functions; returns their names."""
    p = prefix
    definitions = {
        f"{p}substitute": ("v STRING", "STRING", _substitute_body(masks.DEPT_ALIASES)),
        f"{p}nullify": ("v STRING", "STRING", "CAST(NULL AS STRING)"),
        f"{p}shift": ("v STRING", "STRING", _shift_body()),
        f"{p}base64": ("v STRING", "STRING", "replace(base64(encode(v, 'UTF-8')), '\\r\\n', '')"),
        f"{p}digest": ("v STRING", "STRING", "md5(concat(v, v))"),
        f"{p}literal_single": ("", "ARRAY<STRING>", _pieces_body("'")),
        f"{p}literal_double": ("", "ARRAY<STRING>", _pieces_body('"')),
        f"{p}literal_lookup": ("h STRING, t ARRAY<STRING>", "STRING", _lookup_body()),
        f"{p}digest_literal": ("v STRING", "STRING", (
            f"CASE WHEN v IS NULL THEN NULL "
            f"WHEN contains({p}literal_lookup(md5(concat(v, v)), {p}literal_single()), '\\'') "
            f"AND NOT contains({p}literal_lookup(md5(concat(v, v)), {p}literal_single()), '\"') "
            f"THEN concat('b\"', {p}literal_lookup(md5(concat(v, v)), {p}literal_double()), '\"') "
            f"ELSE concat('b\\'', {p}literal_lookup(md5(concat(v, v)), {p}literal_single()), '\\'') END")),
        f"{p}hmac_md5": ("v STRING", "STRING", _hmac_body(key, "md5")),
        f"{p}hmac_sha256": ("v STRING", "STRING", _hmac_body(key, "sha256")),
    }
    for name, (params, returns, body) in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(definitions)

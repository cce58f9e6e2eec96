"""Masking identifiers embedded in free text.

Each finding is replaced by a tag (``[EMAIL]``, ``[PHONE]``, ...) and the rest of
the text is kept.  Everything is Java regular-expression replacement on the
executors over the whole text.  Secrets are replaced first so that a key's value is
removed as a unit before narrower patterns (such as digit runs) can split it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# (tag, Java regular expression), applied in this order.
SECRET_PATTERNS = [
    ("SECRET", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\s\S]*?-----END [A-Z ]*PRIVATE KEY-----"),
    ("SECRET", r"(?i)\b(?:api[_-]?key|secret|token|password|passwd|pwd)\b\s*[:=]\s*(?:\"[^\"]*\"|'[^']*'|\S+)"),
    ("SECRET", r"\bAKIA[0-9A-Z]{16}\b"),
    ("SECRET", r"\bgh[pousr]_[A-Za-z0-9]{20,}\b"),
    ("SECRET", r"\bsk-[A-Za-z0-9_-]{20,}\b"),
    ("SECRET", r"(?i)\bbearer\s+[A-Za-z0-9._~+/-]{16,}=*"),
]
IDENTIFIER_PATTERNS = [
    # An address cut off after its "@" still names a person.
    ("EMAIL", r"(?<![\p{L}\p{M}\p{N}._%+-])[\p{L}\p{M}\p{N}._%+-]+@(?:[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*)?"),
    # Zero-padded and out-of-range parts are mistyped addresses, not other numbers.
    ("IP", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d)"),
    ("IP", r"(?i)\b(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}\b|(?i)\b(?:[0-9a-f]{1,4}:){1,6}:(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4})*)?\b"),
    ("CARD", r"\b(?:\d[ -]?){12,18}\d\b"),
    ("SIN", r"\b\d{3}[ -]\d{3}[ -]\d{3}\b"),
    ("PHONE", r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\b\d{3})[ .-]?\d{3}[ .-]\d{4}\b"),
    ("PHONE", r"(?<![\d.-])\d{3}[.-]\d{4}(?![\d-])"),
]
TAG_PATTERN = r"\[(?:SECRET|EMAIL|IP|CARD|SIN|PHONE)\]"


def _lower_contains_any(*words: str):
    return lambda t: reduce(lambda a, b: a | b, [F.lower(t).contains(w) for w in words])


#: Cheap tests that must hold for a pattern to match; a text failing one skips that pass.
GUARDS = {
    SECRET_PATTERNS[0][1]: lambda t: t.contains("-----BEGIN"),
    SECRET_PATTERNS[1][1]: _lower_contains_any("key", "secret", "token", "passw", "pwd"),
    SECRET_PATTERNS[2][1]: lambda t: t.contains("AKIA"),
    SECRET_PATTERNS[3][1]: lambda t: t.contains("gh") & t.contains("_"),
    SECRET_PATTERNS[4][1]: lambda t: t.contains("sk-"),
    SECRET_PATTERNS[5][1]: _lower_contains_any("bearer"),
    IDENTIFIER_PATTERNS[0][1]: lambda t: t.contains("@"),
    IDENTIFIER_PATTERNS[2][1]: lambda t: t.contains(":"),
}
#: Fails at once, whatever the text.
NOTHING = r"\A(?!)"


def mask_identifiers(c: Column | str, secrets: bool = True) -> Column:
    """Replace e-mail and IP addresses, card, insurance and phone numbers (and secrets) by tags.

    Each pass uses the text of the one before it once, so the expression stays small when
    a filter repeats it.  A guard looks at the original text and, where it fails, swaps the
    pass's pattern for one that matches nothing.
    """
    source = F.col(c) if isinstance(c, str) else c
    text = source
    for tag, pattern in (SECRET_PATTERNS if secrets else []) + IDENTIFIER_PATTERNS:
        guard = GUARDS.get(pattern)
        used = F.lit(pattern) if guard is None else F.when(guard(source), F.lit(pattern)).otherwise(F.lit(NOTHING))
        text = F.regexp_replace(text, used, F.lit(f"[{tag}]"))
    return text


def count_tags(c: Column | str) -> Column:
    """Number of masking tags in a text."""
    text = F.col(c) if isinstance(c, str) else c
    return F.regexp_count(text, F.lit(TAG_PATTERN))

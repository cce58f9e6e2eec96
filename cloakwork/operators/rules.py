"""Applying rule sets to tables.

A rule set maps a column (``field_name``) to a rule token.  Two profiles:

``compat``
    The legacy layout: every input column is kept and each
    recognised legacy rule *adds* a prefixed masked column.  Only the four legacy
    tokens act, with their historical effects (the names mislead: the "URL" rule
    letter-shifts, the "HMAC" rule writes NULL).  Unknown tokens add nothing.

``strict``
    Masks replace columns in place, keep their names and positions, and every rule
    is checked against the table schema before a plan is built: an unknown token,
    a field given two different tokens, or a field the table lacks stops the job.

Either way the result is **one projection** over the input, so Catalyst keeps it in
a single whole-stage-codegen stage with no shuffle; filters on clear columns still
push below it to the scan.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cloakwork.functions import masks
from cloakwork.sources.tables import bounded_rows, sized_broadcast

# Legacy rule tokens, as existing rule files spell them (exact spelling matters).
URL_TOKEN = "udf_Url_Deidentification"
EMAIL_TOKEN = "udf_EmailAddress_Deidentification_InBinary"
NULLIFY_TOKEN = "udf_dept_nullification_desc"
SIN_TOKEN = "udf_SIN_Deidentification_InHmac"
LEGACY_TOKENS = (URL_TOKEN, EMAIL_TOKEN, NULLIFY_TOKEN, SIN_TOKEN)

#: Plain rule names accepted by the strict profile, besides the legacy tokens.
PLAIN_TOKENS = ("substitute", "nullify", "shift", "base64", "digest", "hmac")
KNOWN_TOKENS = LEGACY_TOKENS + PLAIN_TOKENS

#: compat: token -> (prefix of the added column, effect).
COMPAT_EFFECTS = {
    URL_TOKEN: ("Hashed_url", "shift"),
    EMAIL_TOKEN: ("Hashed_Email", "digest_literal"),
    NULLIFY_TOKEN: ("Hashed_url", "null"),
    SIN_TOKEN: ("Hashed_Email", "null"),
}

#: strict: token -> effect applied in place.
STRICT_EFFECTS = {
    URL_TOKEN: "shift",
    "shift": "shift",
    EMAIL_TOKEN: "digest",
    "digest": "digest",
    NULLIFY_TOKEN: "nullify",
    SIN_TOKEN: "nullify",
    "nullify": "nullify",
    "base64": "base64",
    "hmac": "hmac",
    "substitute": "substitute",
}

DEFAULT_KEY = "abc"


class RuleSetError(ValueError):
    """A rule set that the strict profile refuses; ``problems`` lists why."""

    def __init__(self, problems: list["RuleProblem"]):
        self.problems = problems
        lines = "; ".join(f"line {p.line_no}: {p.field_name!r} {p.status}" for p in problems)
        super().__init__(f"invalid rule set: {lines}")


@dataclass(frozen=True)
class RuleLine:
    field_name: str
    rule_token: str
    line_no: int


@dataclass(frozen=True)
class RuleProblem:
    line_no: int
    field_name: str
    status: str


def _index_ignoring_case(names: list[str], wanted: str) -> int | None:
    hits = [i for i, n in enumerate(names) if n.lower() == wanted.lower()]
    if len(hits) > 1:
        raise ValueError(f"column {wanted!r} is ambiguous: {[names[i] for i in hits]}")
    return hits[0] if hits else None


# --------------------------------------------------------------------------- rule sets

def family_rules(rule_sets: DataFrame, family: str) -> list[tuple[str, str]]:
    """One family's ``(field_name, rule_token)`` pairs from :func:`load_rule_sets`, in first-line order."""
    rows = bounded_rows(rule_sets.where(F.col("family") == family)
                        .select("field_name", "rule_token", "first_line"))
    return [(r.field_name, r.rule_token) for r in sorted(rows, key=lambda r: r.first_line)]


def family_lines(field_rules: DataFrame, family: str) -> list[RuleLine]:
    """Every raw line of one family, for the strict checks."""
    rows = bounded_rows(field_rules.where(F.col("family") == family)
                        .select("field_name", "rule_token", "line_no"))
    return [RuleLine(r.field_name, r.rule_token, r.line_no) for r in sorted(rows, key=lambda r: r.line_no)]


# --------------------------------------------------------------------------- compat

def apply_rules_compat(df: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Add one prefixed masked column per recognised legacy rule, in rule order.

    The source column is found ignoring case and masked as text; the added name is
    the prefix plus the field as written.  An added name equal to an existing
    column (ignoring case) replaces it in place and takes the new spelling.  A
    recognised rule on a missing column raises ``ValueError`` before any row is read.
    """
    names = list(df.columns)
    exprs: list[Column] = [F.col(f"`{n}`") for n in names]
    for field_name, token in rules:
        effect = COMPAT_EFFECTS.get(token)
        if effect is None:
            continue
        prefix, kind = effect
        source = _index_ignoring_case(names, field_name)
        if source is None:
            raise ValueError(f"rule {token!r} names missing column {field_name!r}")
        value = exprs[source].cast(StringType())
        if kind == "shift":
            masked = masks.shift(value)
        elif kind == "digest_literal":
            masked = masks.digest_literal(value)
        else:
            masked = F.lit(None).cast(StringType())
        target_name = prefix + field_name
        target = _index_ignoring_case(names, target_name)
        if target is None:
            names.append(target_name)
            exprs.append(masked)
        else:
            names[target] = target_name
            exprs[target] = masked
    return df.select(*[e.alias(n) for e, n in zip(exprs, names)])


def added_columns(before: DataFrame, after: DataFrame) -> list[str]:
    """Columns of ``after`` whose names (ignoring case) are not in ``before``, in order."""
    known = {c.lower() for c in before.columns}
    return [c for c in after.columns if c.lower() not in known]


# --------------------------------------------------------------------------- strict

def check_rules_strict(columns: list[str] | None, lines: list[RuleLine]) -> tuple[dict[str, tuple[str, str]], list[RuleProblem]]:
    """Validate one family's lines against a table's columns.

    Returns the winning ``{column: (field, token)}`` map (trimmed, per field ignoring
    case, highest line wins) and the list of problems, empty when the set is valid.
    With ``columns`` None only tokens and conflicts are checked.
    """
    if columns is None:
        keys = {line.field_name.strip().lower() for line in lines}
        _, problems = check_rules_strict(sorted(keys), lines)
        return {}, problems
    by_field: dict[str, list[RuleLine]] = defaultdict(list)
    for line in lines:
        by_field[line.field_name.strip().lower()].append(line)
    problems: list[RuleProblem] = []
    winners: dict[str, tuple[str, str]] = {}
    for key, group in by_field.items():
        tokens = {g.rule_token.strip() for g in group}
        column = _index_ignoring_case(columns, key)
        for g in group:
            token = g.rule_token.strip()
            if token not in KNOWN_TOKENS:
                problems.append(RuleProblem(g.line_no, g.field_name, "unknown_token"))
            elif column is None:
                problems.append(RuleProblem(g.line_no, g.field_name, "missing_field"))
            elif len(tokens) > 1:
                problems.append(RuleProblem(g.line_no, g.field_name, "conflict"))
        last = max(group, key=lambda g: g.line_no)
        if column is not None:
            winners[columns[column]] = (last.field_name.strip(), last.rule_token.strip())
    return winners, sorted(problems, key=lambda p: p.line_no)


def strict_mask(column: Column, data_type, effect: str, key: str) -> Column:
    """The in-place mask for one strict effect; only ``nullify`` keeps the column's type."""
    if effect == "nullify":
        return masks.nullify(column, data_type)
    if effect == "shift":
        return masks.shift(column)
    if effect == "digest":
        return masks.digest_hex(column)
    if effect == "base64":
        return masks.base64_text(column)
    if effect == "hmac":
        return masks.hmac_sha256(column, key)
    if effect == "substitute":
        return masks.substitute(column, masks.DEPT_ALIASES)
    raise ValueError(f"unknown effect {effect!r}")


def apply_rules_strict(df: DataFrame, lines: list[RuleLine], key: str = DEFAULT_KEY) -> DataFrame:
    """Mask columns in place after checking every rule; raise :class:`RuleSetError` if any fails."""
    winners, problems = check_rules_strict(df.columns, lines)
    if problems:
        raise RuleSetError(problems)
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        column = F.col(f"`{name}`")
        if name in winners:
            effect = STRICT_EFFECTS[winners[name][1]]
            column = strict_mask(column, types[name], effect, key)
        out.append(column.alias(name))
    return df.select(*out)


def merge_rule_lines(rule_sets: list[list[RuleLine]]) -> list[RuleLine]:
    """One line per field for a table that several rule sets reach, given in run order.

    Within a set a field's last line wins, and does nothing if its token is unknown; of
    several sets that mask a field the last one wins.  So every column is masked once.
    """
    merged: dict[str, RuleLine] = {}
    for lines in rule_sets:
        last = {line.field_name.strip().lower(): line for line in sorted(lines, key=lambda line: line.line_no)}
        merged |= {field: line for field, line in last.items() if line.rule_token.strip() in KNOWN_TOKENS}
    return list(merged.values())


def masked_columns_strict(columns: list[str], lines: list[RuleLine]) -> list[str]:
    """Names of the columns a valid strict rule set masks, in table order."""
    winners, problems = check_rules_strict(columns, lines)
    if problems:
        raise RuleSetError(problems)
    return [c for c in columns if c in winners]


def mask_columns(df: DataFrame, specs: dict, key: str | None = None) -> DataFrame:
    """Mask columns in place in one projection, without a rule table.

    ``specs`` maps a column name to a mask name from
    :data:`cloakwork.functions.masks.MASKS_BY_NAME` (``substitute``, ``nullify``,
    ``shift``, ``base64``, ``digest``, ``hmac``) or to ``(name, params)``.  Nullified
    columns keep their type; ``hmac`` needs ``key``.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        column = F.col(f"`{name}`")
        spec = specs.get(name)
        if spec is not None:
            mask_name, params = (spec, {}) if isinstance(spec, str) else spec
            params = {"data_type": types[name], **({"key": key} if key is not None else {}), **params}
            column = masks.MASKS_BY_NAME[mask_name](column, **params)
        out.append(column.alias(name))
    missing = set(specs) - set(df.columns)
    if missing:
        raise ValueError(f"columns not in the table: {sorted(missing)}")
    return df.select(*out)


# --------------------------------------------------------------------------- dictionaries

def substitute_from_table(df: DataFrame, column: str, dictionary: DataFrame, key: str, value: str,
                          out_name: str) -> DataFrame:
    """Add ``out_name`` = dictionary value for ``df[column]`` (exact match), NULL when absent.

    The dictionary must have unique keys (see :func:`load_dictionary`).  It is
    broadcast only when proven small; otherwise this is a shuffle join.
    """
    lookup = dictionary.select(F.col(key).alias("__dict_key"), F.col(value).alias(out_name))
    joined = df.join(sized_broadcast(lookup), F.col(f"`{column}`") == F.col("__dict_key"), "left")
    return joined.drop("__dict_key")


# --------------------------------------------------------------------------- reports over the rule table

def rule_matrix(field_rules: DataFrame, families: tuple[str, ...] = ("mbr", "clm", "prv")) -> DataFrame:
    """One row per normalised field (trimmed, lower case) with each family's winning trimmed token."""
    keyed = field_rules.select(
        F.lower(F.trim("field_name")).alias("field"),
        "family",
        "line_no",
        F.trim("rule_token").alias("token"),
    )
    aggs = [
        F.max(F.when(F.col("family") == fam, F.struct("line_no", "token"))).getField("token").alias(fam)
        for fam in families
    ]
    return keyed.groupBy("field").agg(*aggs)


def rule_schema_check(field_rules: DataFrame, bound_columns: DataFrame) -> DataFrame:
    """Status of every rule line: ``unknown_token``, ``missing_field``, ``conflict`` or ``ok``.

    ``bound_columns`` lists ``(family, column_name)`` for each family bound to a table;
    families absent from it are not checked for missing fields.
    """
    lines = field_rules.select(
        "family", "line_no", "field_name",
        F.trim("rule_token").alias("token"),
        F.lower(F.trim("field_name")).alias("field_key"),
    )
    known = F.col("token").isin(*KNOWN_TOKENS)
    tokens_per_field = lines.groupBy("family", "field_key").agg(
        F.count_distinct("token").alias("n_tokens"))
    bound = bound_columns.select("family", F.lower("column_name").alias("field_key"))
    bound_families = bound_columns.select("family").distinct().withColumn("has_table", F.lit(True))
    present = bound.distinct().withColumn("present", F.lit(True))
    checked = (
        lines.join(tokens_per_field, ["family", "field_key"], "left")
        .join(sized_broadcast(bound_families), "family", "left")
        .join(sized_broadcast(present), ["family", "field_key"], "left")
    )
    status = (
        F.when(~known, F.lit("unknown_token"))
        .when(F.coalesce("has_table", F.lit(False)) & F.col("present").isNull(), F.lit("missing_field"))
        .when(F.col("n_tokens") > 1, F.lit("conflict"))
        .otherwise(F.lit("ok"))
    )
    return checked.select("family", "line_no", "field_name", status.alias("status"))

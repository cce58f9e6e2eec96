"""Masking rules on fields inside structs and lists, applied in place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from cloakwork.operators.rules import DEFAULT_KEY, STRICT_EFFECTS, RuleLine, RuleSetError, check_rules_strict, strict_mask


def field_paths(kind: DataType, above: str = "") -> list[str]:
    """Dotted paths of all values in a type; a list's entries share one path."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, above)
    if isinstance(kind, StructType):
        return [path for f in kind.fields for path in field_paths(f.dataType, f"{above}.{f.name}" if above else f.name)]
    return [above]


def _masked(value: Column, kind: DataType, path: str, effects: dict[str, str], key: str) -> Column:
    if not any(p == path or p.startswith(f"{path}.") for p in effects):
        return value
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda entry: _masked(entry, kind.elementType, path, effects, key))
    if isinstance(kind, StructType):
        fields = [_masked(value[f.name], f.dataType, f"{path}.{f.name}", effects, key).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    return strict_mask(value, kind, effects[path], key)


def mask_nested(df: DataFrame, lines: list[RuleLine], key: str = DEFAULT_KEY) -> DataFrame:
    """Mask fields at any depth; raise :class:`RuleSetError` before any row is read if a rule fails.

    A rule names a value by its path, such as ``person.contact.email``, ignoring case and
    surrounding spaces.  A path through a list masks the field in every entry.  Effects and
    checks are those of :func:`cloakwork.operators.rules.apply_rules_strict`.  Field names
    and order, and the length and order of lists stay; NULL structs, entries and values stay
    NULL.
    """
    winners, problems = check_rules_strict(field_paths(df.schema), lines)
    if problems:
        raise RuleSetError(problems)
    effects = {path: STRICT_EFFECTS[token] for path, (_, token) in winners.items()}
    return df.select(*(_masked(F.col(f"`{f.name}`"), f.dataType, f.name, effects, key).alias(f.name) for f in df.schema.fields))

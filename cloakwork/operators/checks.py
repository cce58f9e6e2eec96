"""Validation flags computed from a table of checks.

A check names a column, a kind and an argument:

* ``pattern``: the regular expression matches the whole value;
* ``range``: the value lies between two bounds, written ``low to high``, both included;
* ``unique``: no row of another entity has the value (rows that repeat an entity never fail it);
* ``exists``: a column of another table, written ``table.column``, holds the value.

Each checked column gets a flag ``flag_<column>``: 0 passed, 1 failed, NULL where the value is
NULL.  Several checks on one column share its flag.  Patterns and ranges are expressions in one
projection.  The other kinds bring in only the values that decide: those that several entities
share, and those that the other table holds.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal, InvalidOperation
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cloakwork.operators.validation import error_text_strict, flag_column
from cloakwork.sources.tables import bounded_rows, sized_broadcast, stored


class Check(NamedTuple):
    column: str
    kind: str
    argument: str | None = None


class InvalidChecks(ValueError):
    """One or more checks cannot be applied; nothing has been read or written."""


def load_checks(table: DataFrame) -> list[Check]:
    """The rows of a configuration table ``column, kind, argument``."""
    return [Check(*r) for r in bounded_rows(table.select("column", "kind", "argument"))]


def _bounds(df: DataFrame, check: Check) -> tuple[Column, Column]:
    low, found, high = (check.argument or "").partition(" to ")
    if not found:
        raise ValueError("a range is written 'low to high'")
    kind = df.schema[check.column].dataType
    if isinstance(kind, NumericType):
        return F.lit(Decimal(low.strip())), F.lit(Decimal(high.strip()))
    return F.lit(low.strip()).cast(kind), F.lit(high.strip()).cast(kind)


def _whole(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"


def _reference(check: Check, tables: Callable[[str], DataFrame]) -> DataFrame:
    """The distinct values that an ``exists`` check looks for."""
    table, _, column = (check.argument or "").rpartition(".")
    if not table:
        raise ValueError("the other column is written 'table.column'")
    other = tables(table)
    if column not in other.columns:
        raise ValueError(f"{table} has no column {column!r}")
    return other.select(F.col(column).alias("value")).where("value is not null").distinct()


def check_problems(df: DataFrame, checks: list[Check], tables: Callable[[str], DataFrame]) -> list[str]:
    """Why checks cannot be applied to ``df``, in order; reads no rows of ``df``."""
    problems = []
    for check in checks:
        try:
            if check.column not in df.columns:
                raise ValueError(f"no column {check.column!r}")
            if check.kind == "pattern":
                df.sparkSession.range(1).select(F.col("id").cast("string").rlike(_whole(check.argument or ""))).collect()
            elif check.kind == "range":
                _bounds(df, check)
            elif check.kind == "exists":
                _reference(check, tables)
            elif check.kind != "unique":
                raise ValueError(f"unknown kind {check.kind!r}")
        except InvalidOperation:
            problems.append(f"{check.column} {check.kind}: {check.argument!r} has a bound that is no number")
        except Py4JJavaError:
            problems.append(f"{check.column} pattern: {check.argument!r} is no regular expression")
        except (ValueError, PySparkException) as err:
            problems.append(f"{check.column} {check.kind}: {str(err).splitlines()[0]}")
    return problems


def flag_rows(df: DataFrame, checks: list[Check], entity: str, tables: Callable[[str], DataFrame]) -> DataFrame:
    """``df`` with a flag for each checked column and ``error``, the text of all failures.

    ``entity`` names the column that says whose row it is; ``tables`` reads another table by
    name.  Flags and error text that ``df`` already has are replaced.  Stops before any
    output if a check is invalid.
    """
    problems = check_problems(df, checks, tables)
    if problems:
        raise InvalidChecks("; ".join(problems))
    columns = list(dict.fromkeys(c.column for c in checks))
    out = df.drop("error", *map(flag_column, columns))
    passes: dict[str, list[Column]] = {c: [] for c in columns}
    marks = []
    for i, check in enumerate(checks):
        value = F.col(check.column)
        if check.kind == "pattern":
            passes[check.column].append(value.cast("string").rlike(_whole(check.argument or "")))
        elif check.kind == "range":
            passes[check.column].append(value.between(*_bounds(df, check)))
        else:
            if check.kind == "unique":
                held = df.groupBy(value.alias("value")).agg(F.min(entity).alias("low"), F.max(entity).alias("high"))
                found = held.where("value is not null and low < high").select("value")
            else:
                found = _reference(check, tables)
            mark = f"_found_{i}"
            known = stored(found, "checked-values").select(F.col("value").alias(f"_value_{i}"), F.lit(True).alias(mark))
            out = out.join(sized_broadcast(known), value == F.col(f"_value_{i}"), "left")
            passes[check.column].append(F.col(mark).isNull() if check.kind == "unique" else F.col(mark).isNotNull())
            marks += [f"_value_{i}", mark]
    flags = {flag_column(c): F.when(F.col(c).isNotNull(), F.when(reduce(lambda a, b: a & b, p), 0).otherwise(1)) for c, p in passes.items()}
    return out.withColumns(flags).drop(*marks).withColumn("error", error_text_strict(columns, start=F.lit("")))

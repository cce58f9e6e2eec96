"""Row validation: accumulate per-column failures into an error text, and split rows.

Each checked column ``c`` has a flag column ``flag_c``: 0 passed, any other value
failed, NULL unknown (treated as failed).  The error text is built in one
projection -- no shuffle, fully code-generated.

``compat`` reproduces the legacy expression exactly: it appends ``c:value,`` for
each failing column with ``concat``, so a NULL start or a failing NULL value turns
the whole text NULL.  ``strict`` starts from ``''`` for a NULL start and writes
``c:NULL,`` for a failing NULL value, so the result is never NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECKED_COLUMNS = ("email", "phone", "sin", "ipaddress")


def flag_column(c: str) -> str:
    return f"flag_{c}"


def error_text_compat(columns=CHECKED_COLUMNS, start: Column | str = "error") -> Column:
    text = F.col(start) if isinstance(start, str) else start
    for c in columns:
        piece = F.when(F.col(flag_column(c)) == 0, F.lit("")).otherwise(
            F.concat(F.lit(f"{c}:"), F.col(c).cast("string"), F.lit(",")))
        text = F.concat(text, piece)
    return text


WITHHELD = "<withheld>"


def error_text_strict(columns=CHECKED_COLUMNS, start: Column | str = "error", withhold=()) -> Column:
    """Never-NULL error text; columns in ``withhold`` (e.g. masked ones) show no clear value."""
    text = F.coalesce(F.col(start) if isinstance(start, str) else start, F.lit(""))
    for c in columns:
        value = F.lit(WITHHELD) if c in withhold else F.coalesce(F.col(c).cast("string"), F.lit("NULL"))
        piece = F.when(F.col(flag_column(c)) == 0, F.lit("")).otherwise(
            F.concat(F.lit(f"{c}:"), value, F.lit(",")))
        text = F.concat(text, piece)
    return text


def failed(columns=CHECKED_COLUMNS) -> Column:
    """True when any flag is not 0 (NULL counts as a failure)."""
    passes = [F.coalesce(F.col(flag_column(c)) == 0, F.lit(False)) for c in columns]
    return ~reduce(lambda a, b: a & b, passes)


def annotate_errors(df: DataFrame, profile: str = "strict", columns=CHECKED_COLUMNS, withhold=()) -> DataFrame:
    """Replace ``error`` with the accumulated text of the chosen profile."""
    text = error_text_compat(columns) if profile == "compat" else error_text_strict(columns, withhold=withhold)
    return df.withColumn("error", text)


def classify(df: DataFrame, columns=CHECKED_COLUMNS, withhold=()) -> DataFrame:
    """Add ``quarantined``; failing rows get the strict error text, clean rows keep theirs."""
    bad = failed(columns)
    return df.withColumns({
        "quarantined": bad,
        "error": F.when(bad, error_text_strict(columns, withhold=withhold)).otherwise(F.col("error")),
    })


def reported_error() -> Column:
    """The strict error text of a classified row: clean rows were stored as they came, NULL text included."""
    return F.coalesce("error", F.lit("")).alias("error")


def error_rates(df: DataFrame, columns=CHECKED_COLUMNS) -> DataFrame:
    """Per checked column: rows checked, passed, failed, unknown -- one scan, one tiny aggregate."""
    aggs = [F.count(F.lit(1)).alias("rows_checked")]
    for c in columns:
        f = F.col(flag_column(c))
        aggs += [
            F.count_if(f == 0).alias(f"{c}__passed"),
            F.count_if(f.isNotNull() & (f != 0)).alias(f"{c}__failed"),
            F.count_if(f.isNull()).alias(f"{c}__unknown"),
        ]
    totals = df.agg(*aggs)
    stacked = ", ".join(
        f"'{c}', `{c}__passed`, `{c}__failed`, `{c}__unknown`" for c in columns)
    return totals.selectExpr(
        f"stack({len(columns)}, {stacked}) as (column_name, rows_passed, rows_failed, rows_unknown)",
        "rows_checked",
    ).select("column_name", "rows_checked", "rows_passed", "rows_failed", "rows_unknown")

"""Header CSV intake: inferred types, cleaned column names.

Delivered person tables often arrive as CSV with padded header names.  Reading
strips white space around column *names* only (values are left as they are) and
refuses a file whose stripped names collide, since masking rules address columns
by name.  Columns given in ``types`` are read as that type, whatever their values look
like, so text of digits keeps its leading zeros; only the others are inferred, which
costs an extra pass over the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

#: Microsecond timestamps with zone, used for both writing and reading.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class HeaderCollision(ValueError):
    """Two column names are equal once surrounding white space is removed."""


def clean_headers(df: DataFrame) -> DataFrame:
    """Strip white space around every column name; refuse names that then collide."""
    stripped = [c.strip() for c in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, stripped):
        key = name.lower()
        if key in seen:
            raise HeaderCollision(f"columns {seen[key]!r} and {original!r} both become {name!r}")
        seen[key] = original
    return df.toDF(*stripped)


def read_csv(spark: SparkSession, path: str, infer_schema: bool = True, sep: str = ",",
             types: dict[str, str] | None = None, multi_line: bool = True) -> DataFrame:
    """Read header CSV with cleaned names; empty fields read as NULL.

    ``types`` maps cleaned column names to Spark types.  Other columns are inferred, or
    text without ``infer_schema``.  With ``multi_line`` quoted values may hold line
    breaks, but one task reads each file; turn it off for large files without them.
    """
    types = types or {}

    def reader(infer: bool = False):
        return (spark.read.option("header", True).option("sep", sep).option("inferSchema", infer)
                .option("multiLine", multi_line).option("escape", '"').option("timestampFormat", TIMESTAMP_FORMAT))

    df = clean_headers(reader().csv(path))
    if infer_schema and set(df.columns) - set(types):
        df = clean_headers(reader(infer=True).csv(path))
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {types.get(f.name, f.dataType.simpleString())}" for f in df.schema)
    return reader().schema(schema).csv(path)


#: How a delivered line was read.
LOADED, FIELD_COUNT, BAD_VALUE = "loaded", "field_count", "bad_value"
BAD_COLUMNS = StructField("_bad_columns", ArrayType(StringType()))


def read_csv_lines(spark: SparkSession, path: str, types: dict[str, str], sep: str = ",", multi_line: bool = True) -> DataFrame:
    """Read header CSV so that nothing malformed turns into NULL unseen.

    Returns the file's columns in the types given (text for others) and, for every line,
    ``_status``, ``_bad_columns`` and ``_line``.  A line is ``loaded`` if it has as many
    fields as the header and every non-empty field is a value of its column's type.
    Otherwise ``_line`` holds it as delivered: with ``field_count``, or with ``bad_value``
    and the columns whose values cannot be read, in file order.  Fields that can be read
    are given for such lines too.  Empty fields are NULL, not errors.  See
    :func:`read_csv` for ``multi_line``.

    Write the result before selecting from it: Spark does not try to read the values of
    columns that a query leaves out, so it would take lines for loaded that are not.
    """
    options = {"header": True, "sep": sep, "multiLine": multi_line, "escape": '"', "timestampFormat": TIMESTAMP_FORMAT,
               "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_line", "columnPruning": False}
    names = clean_headers(spark.read.options(**options).csv(path)).columns
    unknown = set(types) - set(names)
    if unknown:
        raise ValueError(f"{path} has no columns {sorted(unknown)}")

    def schema(kinds: dict[str, str]) -> str:
        return ", ".join(f"`{name.replace('`', '``')}` {kinds.get(name, 'string')}" for name in [*names, "_line"])

    lines = spark.read.options(**options).schema(schema(types)).csv(path)
    # Only lines that Spark could not read are taken apart again, as text.
    fields = F.when(F.col("_line").isNotNull(), F.from_csv("_line", schema({}), {k: str(v) for k, v in options.items() if k != "header"}))
    unread = [F.when(F.col("_fields")[name].isNotNull() & F.col(f"`{name.replace('`', '``')}`").isNull(), F.lit(name)) for name in names]
    status = (F.when(F.col("_line").isNull(), LOADED).when(F.col("_fields._line").isNotNull(), FIELD_COUNT).otherwise(BAD_VALUE))
    bad = F.when(F.col("_status") == BAD_VALUE, F.array_compact(F.array(*unread))).otherwise(F.array().cast("array<string>"))
    return lines.withColumn("_fields", fields).withColumn("_status", status).withColumn("_bad_columns", bad).withColumn(
        "_line", F.regexp_replace("_line", r"[\r\n]+$", "")).drop("_fields")


def write_csv(df: DataFrame, path: str, header_pad: str = "") -> None:
    """Write header CSV that :func:`read_csv` reads back; NULL and empty text become empty fields."""
    renamed = df.toDF(*[f"{header_pad}{c}{header_pad}" for c in df.columns])
    (renamed.write.option("header", True).option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", TIMESTAMP_FORMAT).mode("errorifexists").csv(path))

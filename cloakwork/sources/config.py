"""Configuration tables: table catalog, rule sets, family markers, dictionaries.

Configuration arrives as header files read line by line into a dictionary, so a
key given twice keeps the value of its *last* line and the position of its *first*
line.  Every loader here reproduces that with a single aggregation over an explicit
``line_no`` ordinal: ``max(struct(line_no, value))`` picks the last line's value
even when that value is NULL, and ``min(line_no)`` keeps the first position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def last_line_wins(df: DataFrame, keys: list[str], value: str, order: str = "line_no",
                   first_name: str = "first_line") -> DataFrame:
    """One row per ``keys``: ``value`` from the highest ``order``, plus the lowest ``order``."""
    return df.groupBy(*keys).agg(
        F.max(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))).getField("v").alias(value),
        F.min(order).alias(first_name),
    )


def load_table_catalog(catalog: DataFrame) -> DataFrame:
    """Table name -> client, exact-string keys: ``tablename, clientname, first_line``.

    Only the table and client columns are used; names are not trimmed, so
    ``' clm_History '`` and ``'clm_History'`` are two keys, and ``'007'`` stays text.
    """
    return last_line_wins(catalog.select("tablename", "clientname", "line_no"),
                          ["tablename"], "clientname")


def load_rule_sets(field_rules: DataFrame) -> DataFrame:
    """Per family and exact field name, the last line's token: ``family, field_name, rule_token, first_line``."""
    return last_line_wins(field_rules.select("family", "field_name", "rule_token", "line_no"),
                          ["family", "field_name"], "rule_token")


def load_dictionary(aliases: DataFrame, key: str = "dept", value: str = "alias") -> DataFrame:
    """A substitution dictionary table: exact key -> value of its last line (may be NULL)."""
    return last_line_wins(aliases.select(key, value, "line_no"), [key], value).select(key, value)


def client_list(catalog: DataFrame) -> DataFrame:
    """Every catalog row's client as one column ``value``; duplicates and NULLs kept."""
    return catalog.select(F.col("clientname").cast("string").alias("value"))


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Table names given on more than one line (after trimming), with their client spread."""
    trimmed = catalog.select(
        F.trim("tablename").alias("tablename"),
        F.trim("clientname").alias("client_trimmed"),
        "clientname",
        "line_no",
    )
    return (
        trimmed.groupBy("tablename")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            # NULL counts as one distinct value: count distinct values, plus one if any NULL.
            (F.count_distinct("client_trimmed")
             + F.max(F.col("client_trimmed").isNull().cast("int"))).cast("bigint").alias("n_clients"),
            F.max(F.struct("line_no", "clientname")).getField("clientname").alias("winning_client"),
        )
        .where(F.col("n_lines") >= 2)
    )


# --------------------------------------------------------------------------- configuration files

#: Stands for quoted empty text while reading, which Spark would otherwise turn into NULL.
_EMPTY = "\x01"


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """The first two columns of a header CSV file by position: ``name, value, line_no`` from 1.

    Everything stays text as written; an empty field is NULL, two quotes are empty text.
    """
    lines = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
             .option("emptyValue", _EMPTY).csv(path))
    name, value = (F.when(F.col(f"`{c}`") == _EMPTY, "").otherwise(F.col(f"`{c}`")) for c in lines.columns[:2])
    # One task reads a multi-line file from its start, so its row numbers are the file's.
    return lines.select(name.alias("name"), value.alias("value"), (F.monotonically_increasing_id() + 1).cast("int").alias("line_no"))


def load_config_files(spark: SparkSession, catalog: str, rules: dict[str, str]) -> DataFrame:
    """Catalog file and one rule file per family, last line winning.

    Returns ``config`` ('catalog' or 'rules'), ``family`` (NULL for the catalog), ``name``,
    ``value`` and ``first_line``.
    """
    files = [("catalog", None, catalog), *(("rules", family, path) for family, path in rules.items())]
    loaded = [last_line_wins(read_key_values(spark, path), ["name"], "value").select(
        F.lit(kind).alias("config"), F.lit(family).cast("string").alias("family"), "name", "value", "first_line")
        for kind, family, path in files]
    return reduce(DataFrame.unionByName, loaded)

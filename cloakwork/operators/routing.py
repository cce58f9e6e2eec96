"""Routing catalog tables to rule families, and the reports built on routing.

A family (``mbr``, ``clm``, ...) owns a rule set and a marker.  Substring routing
sends a table to every family whose marker occurs in its name (case-sensitive, no
trimming); exact routing sends only the one table named by the family, and may
restrict which of the family's rules are honoured.

The family table is configuration: it is broadcast after a size check, so routing
never shuffles the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakwork.sources.tables import bounded_rows, sized_broadcast


def route_substring(entries: DataFrame, families: DataFrame) -> DataFrame:
    """``tablename, family, clientname, run_order`` for every entry whose name contains the marker.

    ``entries`` is a loaded catalog (one row per table name).  The markers are
    configuration (size-checked), so they become one projection: each catalog row
    is tested against each marker and the matches are exploded.  No join is needed.
    """
    markers = bounded_rows(families.select("family", "pattern", "run_order"))
    matches = F.array(*[
        F.when(F.col("tablename").contains(F.lit(m.pattern)),
               F.struct(F.lit(m.family).alias("family"), F.lit(m.run_order).cast("int").alias("run_order")))
        for m in markers if m.pattern is not None
    ]) if markers else F.array().cast("array<struct<family:string,run_order:int>>")
    routed = entries.select("tablename", "clientname", F.explode(F.array_compact(matches)).alias("m"))
    return routed.select("tablename", F.col("m.family").alias("family"), "clientname",
                         F.col("m.run_order").alias("run_order"))


def route_exact(entries: DataFrame, families: DataFrame, rule_sets: DataFrame) -> DataFrame:
    """Rules that reach each exactly-routed table, filtered by the family's allowed tokens.

    A NULL allow-list allows every token.  Output:
    ``tablename, clientname, family, field_name, rule_token``.
    """
    fam = sized_broadcast(families.where(F.col("exact_table").isNotNull())
                          .select("family", "exact_table", "allowed_tokens"))
    routed = entries.join(fam, F.col("tablename") == F.col("exact_table"), "inner")
    rules = rule_sets.select("family", "field_name", "rule_token")
    allowed = F.col("allowed_tokens").isNull() | F.array_contains("allowed_tokens", F.col("rule_token"))
    return (
        routed.join(sized_broadcast(rules), "family", "inner")
        .where(allowed)
        .select("tablename", "clientname", "family", "field_name", "rule_token")
    )


def client_lookup(table_names: DataFrame, entries: DataFrame) -> DataFrame:
    """Catalog client for each distinct table name: ``tablename, catalog_client, in_catalog``."""
    names = table_names.select("tablename").distinct()
    catalog = entries.select(
        "tablename", F.col("clientname").alias("catalog_client"), F.lit(True).alias("in_catalog"))
    return (
        names.join(sized_broadcast(catalog), "tablename", "left")
        .select("tablename", "catalog_client",
                F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"))
    )


def family_columns(rule_sets: DataFrame) -> DataFrame:
    """Per family, its distinct field names as written, ordered by first line: ``family, crf_columns_list``."""
    return rule_sets.groupBy("family").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("first_line", "field_name"))),
                    lambda s: s.getField("field_name")).alias("crf_columns_list"))


def coverage(entries: DataFrame, families: DataFrame, rule_sets: DataFrame) -> DataFrame:
    """For every catalog entry, the families and rule columns that reach it (empty when none).

    ``crf_columns_list`` concatenates the families' field names in run order and,
    within a family, first-line order, keeping each distinct name at its first place.
    """
    routed = route_substring(entries, families)
    fields = rule_sets.select("family", "field_name", "first_line")
    per_table = (
        routed.join(sized_broadcast(fields), "family", "left")
        .groupBy("tablename")
        .agg(
            F.array_distinct(F.transform(
                F.sort_array(F.collect_list(F.struct("run_order", "family"))),
                lambda s: s.getField("family"))).alias("families"),
            F.array_distinct(F.filter(F.transform(
                F.sort_array(F.collect_list(F.struct("run_order", "first_line", "field_name"))),
                lambda s: s.getField("field_name")), lambda name: name.isNotNull())).alias("crf_columns_list"),
        )
    )
    empty = F.array().cast("array<string>")
    return (
        entries.select("tablename", "clientname")
        .join(per_table, "tablename", "left")
        .select(
            "tablename", "clientname",
            F.coalesce("families", empty).alias("families"),
            F.coalesce("crf_columns_list", empty).alias("crf_columns_list"),
        )
    )


def stamp(df: DataFrame, run_label: str | None, column_list: list[str], run_ts) -> DataFrame:
    """Add a typed constant, an array literal and a run timestamp to every row.

    ``run_label`` becomes a string column (a typed NULL when None); ``column_list``
    an ``array<string>`` (empty, not NULL, when empty); ``run_ts`` a timestamp.
    """
    return df.withColumns({
        "run_label": F.lit(run_label).cast("string"),
        "crf_columns_list": F.array(*[F.lit(x) for x in column_list]).cast("array<string>"),
        "stamped_ts": F.lit(run_ts).cast("timestamp"),
    })

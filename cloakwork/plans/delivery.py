"""One run that takes a delivered person file in: read, check, mask, write and audit.

Every line of the file ends in exactly one of three tables, which all deliveries share:

* ``masked``: lines that passed all checks, masked by the rules of their catalog name;
* ``failed``: lines that were read but failed a check, with their error text;
* ``unreadable``: lines as delivered, with what is wrong with them.

The outcome of each line is decided and stored once, before anything else is written.  A
run that stopped is started again under the same delivery name; it goes on from there, so
the tables end up as after one uninterrupted run even if the reference tables of the checks
have changed meanwhile.  Only ``masked`` is free of clear values; the folder of the others
needs the same protection as the delivered file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from cloakwork.operators import audit, routing, rules
from cloakwork.operators.checks import Check, flag_rows
from cloakwork.operators.validation import failed, flag_column
from cloakwork.plans import run_timestamp
from cloakwork.plans.pipeline import AUDIT_LOG
from cloakwork.sources import config, csv
from cloakwork.sources.tables import CommittedTable, bounded_rows, stored

RELEASED, FAILED, UNREADABLE = "released", "failed", "unreadable"


def _rules_for(tablename: str, catalog: DataFrame, families: DataFrame, field_rules: DataFrame) -> tuple[str | None, list[rules.RuleLine]]:
    """Client and merged rules of one catalog name."""
    routed = bounded_rows(routing.route_substring(config.load_table_catalog(catalog).where(F.col("tablename") == tablename), families))
    if not routed:
        raise ValueError(f"no rule family reaches {tablename!r}, so its delivery cannot be masked")
    reached = sorted(routed, key=lambda r: r.run_order)
    return reached[0].clientname, rules.merge_rule_lines([rules.family_lines(field_rules, r.family) for r in reached])


class DeliveryTables:
    """The tables under ``path`` that deliveries of one kind of file are taken into."""

    def __init__(self, spark: SparkSession, path: str, file_columns: StructType, checks: list[Check], lines: list[rules.RuleLine], key: str):
        self.spark, self.checks = spark, checks
        self.columns = list(dict.fromkeys(c.column for c in checks))
        computed = {"error", *map(flag_column, self.columns)}
        delivered = [f for f in file_columns if f.name not in computed]
        flags = [StructField(flag_column(c), IntegerType()) for c in self.columns]
        whole = StructType([*delivered, *flags, StructField("error", StringType())])
        name = StructField("delivery", StringType())

        def table(folder: str, schema: StructType) -> CommittedTable:
            return CommittedTable(spark, f"{path}/{folder}", schema, "delivery string")

        wrong = [StructField("_line", StringType()), StructField("_status", StringType()), csv.BAD_COLUMNS]
        self.decided = table("decided", StructType([*whole, *wrong, StructField("outcome", StringType()), name]))
        self.mask = lambda rows: rules.apply_rules_strict(rows.select(*whole.names), lines, key)
        self.masked = table(RELEASED, StructType([*self.mask(spark.createDataFrame([], whole)).schema, name]))  # stops here if a rule is invalid
        self.failed = table(FAILED, StructType([*whole, name]))
        self.unreadable = table(UNREADABLE, StructType([*delivered, *wrong, name]))
        self.audit = audit.AuditStore(spark, f"{path}/audit")

    def add_once(self, table: CommittedTable, delivery: str, rows: Callable[[], DataFrame]) -> None:
        """Append a delivery's rows unless an earlier attempt has done so."""
        if table.commits().where(F.col("delivery") == delivery).isEmpty():
            table.append(rows().withColumn("delivery", F.lit(delivery)).select(*table.schema.names), delivery)

    def outcomes(self, lines: DataFrame, entity: str, tables: Callable[[str], DataFrame]) -> DataFrame:
        """Every line with its outcome; checks across rows compare readable lines only."""
        readable = F.col("_status") == csv.LOADED
        checked = flag_rows(lines.where(readable), self.checks, entity, tables)
        return checked.withColumn("outcome", F.when(failed(self.columns), FAILED).otherwise(RELEASED)).unionByName(
            lines.where(~readable).drop("error", *map(flag_column, self.columns)).withColumn("outcome", F.lit(UNREADABLE)), allowMissingColumns=True)


def take_in_delivery(spark: SparkSession, file_path: str, types: dict[str, str], delivery: str, tablename: str, path: str,
                     configuration: tuple[DataFrame, DataFrame, DataFrame], checks: list[Check], entity: str,
                     tables: Callable[[str], DataFrame], key: str = rules.DEFAULT_KEY, run_ts=None, multi_line: bool = True) -> DeliveryTables:
    """Take one delivered CSV file into the tables under ``path``; returns those tables.

    ``delivery`` names the file for good: a name taken in before adds nothing.
    ``tablename`` is the catalog name whose rules mask the file, ``configuration`` the
    catalog, rule families and field rules.  ``entity``, ``tables`` and ``checks`` are those
    of :func:`~cloakwork.operators.checks.flag_rows`, ``types`` and ``multi_line`` those of
    :func:`~cloakwork.sources.csv.read_csv`.  Invalid rules or checks stop the run before it
    writes.  The audit log gets one row, after the masked table is written.
    """
    client, rule_lines = _rules_for(tablename, *configuration)
    lines = csv.read_csv_lines(spark, file_path, types, multi_line=multi_line)
    file_columns = lines.drop("_line", "_status", "_bad_columns").schema
    out = DeliveryTables(spark, path, file_columns, checks, rule_lines, key)
    out.add_once(out.decided, delivery, lambda: out.outcomes(stored(lines, "delivered-lines"), entity, tables))
    decided = out.decided.read().where(F.col("delivery") == delivery)
    for table, outcome, shape in ((out.masked, RELEASED, out.mask), (out.failed, FAILED, None), (out.unreadable, UNREADABLE, None)):
        rows = decided.where(F.col("outcome") == outcome)
        out.add_once(table, delivery, lambda: shape(rows) if shape else rows)
    names = rules.masked_columns_strict(file_columns.names, rule_lines)
    entry = spark.createDataFrame([(f"{tablename}/{delivery}", client, tablename, names)],
                                  "entry_id string, clientname string, tablename string, crf_columns_list array<string>")
    out.audit.append_missing(AUDIT_LOG, entry, run_timestamp(run_ts))
    return out

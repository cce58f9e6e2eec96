"""Jobs on data as it arrives: checking records, and taking delivered CSV files apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakwork.operators.checks import Check, flag_rows
from cloakwork.operators.validation import flag_column
from cloakwork.session import new_run_dir
from cloakwork.sources import csv
from cloakwork.sources.tables import read_table

MEMBER_CHECKS = [
    Check("email", "pattern", "[^@]+@[^@]+[.][^@]+"),
    Check("salary", "range", "1 to 500000"),
    Check("phone", "unique"),
    Check("dept", "exists", "dept_aliases.dept"),
]


def checks_from_table(spark: SparkSession, data_dir: str, checks: list[Check] | None = None) -> DataFrame:
    """Every member record with flags and error text computed from ``checks``, whatever flags it came with."""
    checks = MEMBER_CHECKS if checks is None else checks
    flagged = flag_rows(read_table(spark, data_dir, "member_history"), checks, "member_id", lambda name: read_table(spark, data_dir, name))
    return flagged.select("member_id", "record_ts", *dict.fromkeys(flag_column(c.column) for c in checks), "error")


def load_csv_delivery(spark: SparkSession, path: str, types: dict[str, str], output_path: str | None = None,
                      multi_line: bool = True) -> tuple[DataFrame, DataFrame]:
    """Load a delivered CSV file: the good lines as a table, all others as a quarantine table.

    Writes both under ``output_path`` in one pass over the file and returns them.  The
    quarantine table has each line as delivered (``_line``), its ``_status`` and
    ``_bad_columns``, and the values that could be read.
    """
    root = output_path or new_run_dir(spark, "csv-load")
    lines = csv.read_csv_lines(spark, path, types, multi_line=multi_line)
    good = F.col("_status") == csv.LOADED
    lines.withColumn("part", F.when(good, "loaded").otherwise("quarantine")).write.partitionBy("part").parquet(root)

    def part(name: str, schema) -> DataFrame:
        return spark.read.schema(schema.add("part", "string")).parquet(root).where(F.col("part") == name).drop("part")

    return part("loaded", lines.drop("_status", "_bad_columns", "_line").schema), part("quarantine", lines.schema)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

MEMBER_CHECK_FLAGS_SQL = """
WITH shared AS (SELECT phone FROM member_history WHERE phone IS NOT NULL GROUP BY phone HAVING min(member_id) < max(member_id)),
f AS (
  SELECT member_id, record_ts, email, salary, phone, dept,
         CASE WHEN email IS NULL THEN NULL WHEN regexp_full_match(email, '[^@]+@[^@]+[.][^@]+') THEN 0 ELSE 1 END AS flag_email,
         CASE WHEN salary IS NULL THEN NULL WHEN salary BETWEEN 1 AND 500000 THEN 0 ELSE 1 END AS flag_salary,
         CASE WHEN phone IS NULL THEN NULL WHEN phone IN (SELECT phone FROM shared) THEN 1 ELSE 0 END AS flag_phone,
         CASE WHEN dept IS NULL THEN NULL WHEN dept IN (SELECT dept FROM dept_aliases) THEN 0 ELSE 1 END AS flag_dept
  FROM member_history)
SELECT member_id, record_ts, flag_email, flag_salary, flag_phone, flag_dept,
       CASE WHEN flag_email = 0 THEN '' ELSE 'email:' || coalesce(email, 'NULL') || ',' END
    || CASE WHEN flag_salary = 0 THEN '' ELSE 'salary:' || coalesce(CAST(salary AS VARCHAR), 'NULL') || ',' END
    || CASE WHEN flag_phone = 0 THEN '' ELSE 'phone:' || coalesce(phone, 'NULL') || ',' END
    || CASE WHEN flag_dept = 0 THEN '' ELSE 'dept:' || coalesce(dept, 'NULL') || ',' END AS error
FROM f"""

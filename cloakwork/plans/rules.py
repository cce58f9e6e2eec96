"""Jobs over the configuration tables and rule application to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakwork.operators import routing, rules, tokens
from cloakwork.plans import run_timestamp
from cloakwork.plans.sql_parts import CATALOG_CTE, RULES_CTE, strict_claims_sql
from cloakwork.sources import config
from cloakwork.sources.tables import bounded_rows, read_table

#: Which data table each family's rules are written for.
FAMILY_TABLES = {"mbr": "member_history", "clm": "claim_history"}


def _rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return config.load_rule_sets(read_table(spark, data_dir, "field_rules"))


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return config.load_table_catalog(read_table(spark, data_dir, "table_catalog"))


def load_table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table -> client dictionary: exact names, last line wins, first position kept."""
    return _entries(spark, data_dir)


def load_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family and exact field name, the last line's rule token and the first line."""
    return _rule_sets(spark, data_dir)


def client_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog's client values, one per catalog row."""
    return config.client_list(read_table(spark, data_dir, "table_catalog"))


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog names (trimmed) given on several lines, with their number of distinct clients."""
    return config.catalog_conflicts(read_table(spark, data_dir, "table_catalog"))


def rule_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule sets pivoted to one row per normalised field, one column per family."""
    return rules.rule_matrix(read_table(spark, data_dir, "field_rules"))


def _bound_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = []
    for family, table in FAMILY_TABLES.items():
        pairs += [(family, c) for c in read_table(spark, data_dir, table).columns]
    return spark.createDataFrame(pairs, "family string, column_name string")


def rule_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every rule line against known tokens, its family and its bound table's columns."""
    return rules.rule_schema_check(read_table(spark, data_dir, "field_rules"), _bound_columns(spark, data_dir))


def apply_rules_compat(spark: SparkSession, data_dir: str, family: str = "mbr",
                       table: str = "member_history") -> DataFrame:
    """A family's legacy rules applied the historical way: keys plus the added prefixed columns."""
    data = read_table(spark, data_dir, table)
    masked = rules.apply_rules_compat(data, rules.family_rules(_rule_sets(spark, data_dir), family))
    keys = ["member_id", "record_ts"] if table == "member_history" else ["claim_id", "received_ts"]
    return masked.select(*keys, *rules.added_columns(data, masked))


def apply_rules_strict(spark: SparkSession, data_dir: str, family: str = "clm",
                       table: str = "claim_history", key: str = rules.DEFAULT_KEY) -> DataFrame:
    """A family's rules checked, then applied in place (fails before reading rows if invalid)."""
    data = read_table(spark, data_dir, table)
    lines = rules.family_lines(read_table(spark, data_dir, "field_rules"), family)
    return rules.apply_rules_strict(data, lines, key)


def chain_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member rules then claim rules (in run order) applied the historical way to the claims table."""
    data = read_table(spark, data_dir, "claim_history")
    rule_sets = _rule_sets(spark, data_dir)
    families = bounded_rows(read_table(spark, data_dir, "family_markers")
                            .where(F.col("family").isin("mbr", "clm")).select("family", "run_order"))
    masked = data
    for fam in sorted(families, key=lambda r: r.run_order):
        masked = rules.apply_rules_compat(masked, rules.family_rules(rule_sets, fam.family))
    return masked.select("claim_id", "received_ts", *rules.added_columns(data, masked))


def route_tables_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog tables routed to every family whose marker their name contains."""
    return routing.route_substring(_entries(spark, data_dir), read_table(spark, data_dir, "family_markers"))


def route_tables_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules reaching each family's exactly-named table, limited to the family's allowed tokens."""
    return routing.route_exact(_entries(spark, data_dir), read_table(spark, data_dir, "family_markers"),
                               _rule_sets(spark, data_dir))


def client_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current catalog client of every table named in the audit log."""
    return routing.client_lookup(read_table(spark, data_dir, "audit_events"), _entries(spark, data_dir))


def audit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog table with the families and rule columns that reach it."""
    return routing.coverage(_entries(spark, data_dir), read_table(spark, data_dir, "family_markers"),
                            _rule_sets(spark, data_dir))


def stamp_columns(spark: SparkSession, data_dir: str, run_label: str | None = None,
                  column_list: list[str] | None = None, run_ts=None) -> DataFrame:
    """Catalog rows stamped with a typed label, a column-list array and the run time."""
    catalog = read_table(spark, data_dir, "table_catalog").select("tablename", "clientname")
    return routing.stamp(catalog, run_label, column_list or [], run_timestamp(run_ts))


def leak_scan(spark: SparkSession, data_dir: str, key: str = rules.DEFAULT_KEY) -> DataFrame:
    """Masked claims checked for any clear value of the same column surviving masking."""
    clear = read_table(spark, data_dir, "claim_history")
    lines = rules.family_lines(read_table(spark, data_dir, "field_rules"), "clm")
    masked = rules.apply_rules_strict(clear, lines, key)
    columns = rules.masked_columns_strict(clear.columns, lines)
    return tokens.leak_scan(masked, clear, columns)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

TABLE_CATALOG_SQL = f"WITH {CATALOG_CTE} SELECT * FROM catalog"

RULE_SETS_SQL = f"WITH {RULES_CTE} SELECT * FROM rule_sets"

CLIENT_VALUES_SQL = "SELECT clientname AS value FROM table_catalog"

CATALOG_CONFLICTS_SQL = """
SELECT trim(tablename) AS tablename, count(*) AS n_lines,
       count(DISTINCT trim(clientname)) + max(CASE WHEN clientname IS NULL THEN 1 ELSE 0 END) AS n_clients,
       (list(clientname ORDER BY line_no DESC))[1] AS winning_client
FROM table_catalog GROUP BY trim(tablename) HAVING count(*) >= 2"""

RULE_MATRIX_SQL = """
WITH r AS (SELECT lower(trim(field_name)) AS field, family, trim(rule_token) AS token, line_no FROM field_rules)
SELECT field,
  (list(token ORDER BY line_no DESC) FILTER (WHERE family = 'mbr'))[1] AS mbr,
  (list(token ORDER BY line_no DESC) FILTER (WHERE family = 'clm'))[1] AS clm,
  (list(token ORDER BY line_no DESC) FILTER (WHERE family = 'prv'))[1] AS prv
FROM r GROUP BY field"""

SUBSTRING_ROUTES_SQL = f"""
WITH {CATALOG_CTE}
SELECT c.tablename, f.family, c.clientname, f.run_order
FROM catalog c JOIN family_markers f ON contains(c.tablename, f.pattern)"""

EXACT_ROUTES_SQL = f"""
WITH {CATALOG_CTE}, {RULES_CTE}
SELECT c.tablename, c.clientname, f.family, r.field_name, r.rule_token
FROM catalog c JOIN family_markers f ON c.tablename = f.exact_table
JOIN rule_sets r ON r.family = f.family
WHERE f.allowed_tokens IS NULL OR list_contains(f.allowed_tokens, r.rule_token)"""

AUDITED_TABLE_CLIENTS_SQL = f"""
WITH {CATALOG_CTE}
SELECT t.tablename, c.clientname AS catalog_client, c.tablename IS NOT NULL AS in_catalog
FROM (SELECT DISTINCT tablename FROM audit_events) t LEFT JOIN catalog c ON t.tablename = c.tablename"""

CATALOG_COVERAGE_SQL = f"""
WITH {CATALOG_CTE}, {RULES_CTE},
routed AS (SELECT c.tablename, f.family, f.run_order FROM catalog c
           JOIN family_markers f ON contains(c.tablename, f.pattern)),
fams AS (SELECT tablename, list(family ORDER BY run_order) AS families FROM routed GROUP BY tablename),
placed AS (SELECT routed.tablename, r.field_name, min(routed.run_order * 1000000 + r.first_line) AS pos
           FROM routed JOIN rule_sets r ON r.family = routed.family GROUP BY routed.tablename, r.field_name),
cols AS (SELECT tablename, list(field_name ORDER BY pos) AS crf_columns_list FROM placed GROUP BY tablename)
SELECT c.tablename, c.clientname,
       coalesce(f.families, CAST([] AS VARCHAR[])) AS families,
       coalesce(l.crf_columns_list, CAST([] AS VARCHAR[])) AS crf_columns_list
FROM catalog c LEFT JOIN fams f ON c.tablename = f.tablename LEFT JOIN cols l ON c.tablename = l.tablename"""

STRICT_MASKED_CLAIMS_SQL = strict_claims_sql()

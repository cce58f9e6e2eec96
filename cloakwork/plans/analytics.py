"""Jobs over claims and member records: current versions, reports, joins through tokens,
validation, row numbering and reshaping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakwork.operators import claims as ops
from cloakwork.operators import identity, profiling, reshape, rules, tokens, validation
from cloakwork.plans.rules import FAMILY_TABLES
from cloakwork.plans.sql_parts import LATEST_CLAIMS_CTE, LATEST_MEMBERS_CTE, cents_sql, hmac_sql
from cloakwork.session import new_run_dir
from cloakwork.sources.config import load_rule_sets
from cloakwork.sources.tables import read_table

DEFAULT_KEY = "abc"

#: Segment dictionary of the customer-spend report.
SEGMENT_ALIASES = {"AUTOMOBILE": "seg_a", "BUILDING": "seg_b"}


def _claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claim_history")


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_history")


# --------------------------------------------------------------------------- claims

def claims_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every claim: resent copies and superseded corrections dropped."""
    return ops.latest_claims(_claims(spark, data_dir))


def late_claims_report(spark: SparkSession, data_dir: str, late_days: int = 30) -> DataFrame:
    """Per service month, current claims and those that arrived more than ``late_days`` late."""
    return ops.late_claims_report(_claims(spark, data_dir), late_days)


def top_members_by_claims(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The members carrying the most current claims (exposes placeholder and hot keys)."""
    return ops.top_members(_claims(spark, data_dir), k)


def approx_heavy_members(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Members holding more than ``threshold`` of all raw claim rows."""
    return ops.heavy_members(_claims(spark, data_dir), threshold)


def approx_members_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct members with claims, per department."""
    return ops.approx_members_by_dept(_claims(spark, data_dir))


def approx_billed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 billed amount per department."""
    return ops.approx_billed_quantiles(_claims(spark, data_dir))


def k_anonymity_report(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Members per (gender, dept) on latest records, flagging groups smaller than ``k``."""
    return ops.k_anonymity(_members(spark, data_dir), ["gender", "dept"], k)


def local_time(spark: SparkSession, data_dir: str, zone: str = "US/Central") -> DataFrame:
    """Claim arrival instants as wall-clock text in ``zone``, to the second."""
    # UTC wall clock built from epoch seconds (fractions dropped), so the session zone never
    # enters; then the UTC wall clock is converted to the target zone's wall clock.
    utc_wall = F.expr("timestampadd(SECOND, unix_seconds(received_ts), TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    wall = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    return _claims(spark, data_dir).select(
        "claim_id", "received_ts", F.date_format(wall, "yyyy-MM-dd HH:mm:ss").alias("received_local"))


def like_filter(spark: SparkSession, data_dir: str, pattern: str = "%ra%") -> DataFrame:
    """Claims whose first name matches a case-sensitive LIKE pattern (pushed to the scan).

    Only ``%`` and ``_`` are wildcards; every other character, backslash included,
    is literal (the escape character is NUL, which no pattern contains).
    """
    matches = F.like(F.col("firstname"), F.lit(pattern), F.lit("\u0000"))
    return _claims(spark, data_dir).where(matches).select("claim_id", "received_ts", "firstname")


def daily_claim_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC arrival day: claims, distinct members and billed cents (batch form of the stream)."""
    return ops.daily_totals(_claims(spark, data_dir))


# --------------------------------------------------------------------------- tokens and joins

def masked_member_claim_spend(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """What each member's current claims cost, keyed by member token, department masked."""
    return ops.member_claim_spend(_claims(spark, data_dir), _members(spark, data_dir), key)


def masked_claim_member_join(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Masked current claims joined to masked latest member records through the token."""
    # Copies of a member record are identical, so the latest-record window collapses them.
    return ops.masked_claim_member_join(_claims(spark, data_dir), _members(spark, data_dir), key)


def masked_customer_spend(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """What each customer spent on the shared order tables, identifiers replaced by tokens."""
    return ops.customer_spend(read_table(spark, data_dir, "customer"), read_table(spark, data_dir, "orders"),
                              key, SEGMENT_ALIASES)


def _vault(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    return tokens.token_vault([_members(spark, data_dir).select("member_id"),
                               _claims(spark, data_dir).select("member_id")], key)


def token_vault_build(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY,
                      vault_path: str | None = None) -> DataFrame:
    """Build the member-number -> token vault and write it as its own table."""
    path = vault_path or new_run_dir(spark, "token-vault")
    _vault(spark, data_dir, key).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def reidentify_claims(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Clear member numbers recovered on strictly masked claims through the token vault."""
    lines = rules.family_lines(read_table(spark, data_dir, "field_rules"), "clm")
    masked = rules.apply_rules_strict(_claims(spark, data_dir), lines, key)
    vault = token_vault_build(spark, data_dir, key)
    return tokens.reidentify(masked.select("claim_id", "received_ts", "member_id"), vault).select(
        "claim_id", "received_ts", F.col("member_id").cast("bigint"))


def member_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members grouped by shared normalised e-mail or insurance number (connected components)."""
    return identity.member_identity_groups(_members(spark, data_dir).select("member_id", "email", "sin"))


# --------------------------------------------------------------------------- validation

def error_annotation_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error text accumulated exactly as the historical expression does (NULLs propagate)."""
    return validation.annotate_errors(_members(spark, data_dir), "compat").select(
        "member_id", "record_ts", "error")


def error_annotation_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error text accumulated without losing it to NULLs."""
    return validation.annotate_errors(_members(spark, data_dir), "strict").select(
        "member_id", "record_ts", "error")


def error_rate_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation outcomes per checked column over all member records."""
    return validation.error_rates(_members(spark, data_dir))


def validate_and_quarantine(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Split member records into a clean table and an annotated quarantine table, in one write.

    Rows land under ``quarantined=false`` (clean, unchanged) or ``quarantined=true``
    (error text rewritten).  Each task writes at most one file per side, so the
    split needs no shuffle.  Returns what was written, read back.
    """
    path = output_path or new_run_dir(spark, "validation")
    classified = validation.classify(_members(spark, data_dir))
    classified.write.mode("errorifexists").partitionBy("quarantined").parquet(path)
    written = spark.read.schema(classified.schema).parquet(path)
    return written.select("member_id", "record_ts", "quarantined", validation.reported_error())


# --------------------------------------------------------------------------- reshaping

def partition_report(spark: SparkSession, data_dir: str, partitions: int = 10) -> DataFrame:
    """Claims spread round-robin over ``partitions`` partitions, with the rows in each."""
    return reshape.partition_report(_claims(spark, data_dir), partitions)


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct member records numbered 1..n by (member_id, record_ts), without a single-task window."""
    records = _members(spark, data_dir).select("member_id", "record_ts").dropDuplicates()
    return reshape.row_index(records, ["member_id", "record_ts"]).select("member_id", "record_ts", "row_idx")


def positional_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The i-th distinct claim id paired with the i-th distinct member record."""
    left = _claims(spark, data_dir).select("claim_id").distinct()
    right = _members(spark, data_dir).select("member_id", "record_ts").dropDuplicates()
    return reshape.positional_join(left, right, ["claim_id"], ["member_id", "record_ts"]).select(
        "row_idx", "claim_id", "member_id", "record_ts")


def transpose_table(spark: SparkSession, data_dir: str, max_rows: int = 1000) -> DataFrame:
    """The catalog transposed: one row per column, one column per catalog line (line order)."""
    return reshape.transpose(read_table(spark, data_dir, "table_catalog"), ["line_no"], max_rows)


# --------------------------------------------------------------------------- profiling

def pii_column_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns that look like personal data, their current rule, and a rule learned from the rule sets."""
    profiles = None
    for table in FAMILY_TABLES.values():
        p = profiling.profile_columns(read_table(spark, data_dir, table), table)
        profiles = p if profiles is None else profiles.unionByName(p)
    table_of = spark.createDataFrame(list(FAMILY_TABLES.items()), "family string, table_name string")
    table_rules = (
        load_rule_sets(read_table(spark, data_dir, "field_rules"))
        .select("family", F.lower(F.trim("field_name")).alias("column_key"),
                F.trim("rule_token").alias("rule_token"), "first_line")
        .join(table_of, "family")
        .groupBy("table_name", "column_key")
        .agg(F.max(F.struct("first_line", "rule_token")).getField("rule_token").alias("rule_token"))
    )
    return profiling.suggest_rules(profiles, table_rules, rules.KNOWN_TOKENS)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

LATEST_CLAIM_VERSIONS_SQL = f"WITH {LATEST_CLAIMS_CTE} SELECT * FROM latest_claims"

LATE_CLAIMS_BY_SERVICE_MONTH_SQL = f"""
WITH {LATEST_CLAIMS_CTE},
lags AS (SELECT strftime(service_date, '%Y-%m') AS service_month,
                epoch_us(received_ts) - epoch_us(CAST(service_date AS TIMESTAMP)) AS lag FROM latest_claims)
SELECT service_month, count(*) AS claims,
       count(*) FILTER (WHERE lag > CAST(30 AS BIGINT) * 86400 * 1000000) AS late_claims,
       CAST(floor(max(lag) / 86400000000.0) AS BIGINT) AS max_lag_days
FROM lags GROUP BY service_month"""

TOP_TEN_MEMBERS_BY_CLAIMS_SQL = f"""
WITH {LATEST_CLAIMS_CTE},
per_member AS (SELECT member_id, count(*) AS claims FROM latest_claims WHERE member_id IS NOT NULL GROUP BY member_id),
total AS (SELECT sum(claims) AS n FROM per_member)
SELECT CAST(row_number() OVER (ORDER BY claims DESC, member_id) AS INTEGER) AS rank, member_id, claims,
       claims / n AS share
FROM per_member, total ORDER BY claims DESC, member_id LIMIT 10"""

K_ANONYMITY_GROUPS_SQL = f"""
WITH {LATEST_MEMBERS_CTE}
SELECT gender, dept, count(*) AS members, count(*) < 5 AS below_k FROM latest_members GROUP BY gender, dept"""

CENTRAL_TIME_ARRIVALS_SQL = """
SELECT claim_id, received_ts, strftime(timezone('US/Central', received_ts), '%Y-%m-%d %H:%M:%S') AS received_local
FROM claim_history"""

FIRST_NAMES_LIKE_RA_SQL = """
SELECT claim_id, received_ts, firstname FROM claim_history WHERE firstname LIKE '%ra%'"""

MEMBER_CLAIM_SPEND_SQL = f"""
WITH {LATEST_CLAIMS_CTE}, {LATEST_MEMBERS_CTE},
per_member AS (SELECT member_id, count(*) AS claims,
                      coalesce(sum({cents_sql('billed_amount')}), 0) AS billed_cents
               FROM latest_claims WHERE member_id IS NOT NULL GROUP BY member_id)
SELECT {hmac_sql('p.member_id')} AS member_token,
       CASE m.dept WHEN 'Sales' THEN 'selas' WHEN 'Admin' THEN 'nimda' WHEN 'IT' THEN 'ti' END AS dept_masked,
       p.claims, p.billed_cents
FROM per_member p LEFT JOIN latest_members m ON p.member_id = m.member_id"""

CLAIM_MEMBER_TOKEN_JOIN_SQL = f"""
WITH {LATEST_CLAIMS_CTE}, {LATEST_MEMBERS_CTE}
SELECT c.claim_id, {hmac_sql('c.member_id')} AS member_token, m.record_ts AS member_record_ts,
       m.dept AS member_dept
FROM latest_claims c LEFT JOIN latest_members m ON c.member_id = m.member_id
WHERE c.member_id IS NOT NULL"""

CUSTOMER_SPEND_SQL = f"""
WITH per_customer AS (SELECT o_custkey, count(*) AS n, sum({cents_sql('o_totalprice')}) AS cents
                      FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey)
SELECT {hmac_sql('c.c_custkey')} AS customer_token,
       CASE c.c_mktsegment WHEN 'AUTOMOBILE' THEN 'seg_a' WHEN 'BUILDING' THEN 'seg_b' END AS segment_masked,
       coalesce(p.n, 0) AS orders, coalesce(p.cents, 0) AS revenue_cents
FROM customer c LEFT JOIN per_customer p ON c.c_custkey = p.o_custkey"""

MEMBER_TOKEN_VAULT_SQL = f"""
SELECT member_id, {hmac_sql('member_id')} AS member_token FROM (
  SELECT member_id FROM member_history UNION SELECT member_id FROM claim_history) WHERE member_id IS NOT NULL"""

REIDENTIFIED_CLAIMS_SQL = "SELECT claim_id, received_ts, member_id FROM claim_history"

ERROR_TEXT_COMPAT_SQL = """
SELECT member_id, record_ts,
  error || CASE WHEN flag_email = 0 THEN '' ELSE 'email:' || email || ',' END
        || CASE WHEN flag_phone = 0 THEN '' ELSE 'phone:' || phone || ',' END
        || CASE WHEN flag_sin = 0 THEN '' ELSE 'sin:' || sin || ',' END
        || CASE WHEN flag_ipaddress = 0 THEN '' ELSE 'ipaddress:' || ipaddress || ',' END AS error
FROM member_history"""

ERROR_TEXT_STRICT_EXPR = """coalesce(error, '')
        || CASE WHEN flag_email = 0 THEN '' ELSE 'email:' || coalesce(email, 'NULL') || ',' END
        || CASE WHEN flag_phone = 0 THEN '' ELSE 'phone:' || coalesce(phone, 'NULL') || ',' END
        || CASE WHEN flag_sin = 0 THEN '' ELSE 'sin:' || coalesce(sin, 'NULL') || ',' END
        || CASE WHEN flag_ipaddress = 0 THEN '' ELSE 'ipaddress:' || coalesce(ipaddress, 'NULL') || ',' END"""

ERROR_TEXT_STRICT_SQL = f"SELECT member_id, record_ts, {ERROR_TEXT_STRICT_EXPR} AS error FROM member_history"

QUARANTINE_SPLIT_SQL = f"""
SELECT member_id, record_ts, q AS quarantined, {ERROR_TEXT_STRICT_EXPR} AS error
FROM (SELECT *, NOT (coalesce(flag_email = 0, false) AND coalesce(flag_phone = 0, false)
                     AND coalesce(flag_sin = 0, false) AND coalesce(flag_ipaddress = 0, false)) AS q
      FROM member_history)"""

ERROR_RATES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE flag_{c} = 0) AS rows_passed,
       count(*) FILTER (WHERE flag_{c} <> 0) AS rows_failed, count(*) FILTER (WHERE flag_{c} IS NULL) AS rows_unknown
FROM member_history""" for c in validation.CHECKED_COLUMNS)

MEMBER_RECORD_NUMBERS_SQL = """
SELECT member_id, record_ts, row_number() OVER (ORDER BY member_id, record_ts) AS row_idx
FROM (SELECT DISTINCT member_id, record_ts FROM member_history)"""

CLAIMS_PAIRED_WITH_MEMBER_RECORDS_SQL = """
WITH l AS (SELECT claim_id, row_number() OVER (ORDER BY claim_id) AS row_idx
           FROM (SELECT DISTINCT claim_id FROM claim_history)),
r AS (SELECT member_id, record_ts, row_number() OVER (ORDER BY member_id, record_ts) AS row_idx
      FROM (SELECT DISTINCT member_id, record_ts FROM member_history))
SELECT l.row_idx, l.claim_id, r.member_id, r.record_ts FROM l JOIN r ON l.row_idx = r.row_idx"""

DAILY_CLAIM_TOTALS_SQL = f"""
SELECT CAST(timezone('UTC', received_ts) AS DATE) AS day, count(*) AS claims,
       count(DISTINCT member_id) AS members, coalesce(sum({cents_sql('billed_amount')}), 0) AS billed_cents
FROM claim_history GROUP BY 1"""

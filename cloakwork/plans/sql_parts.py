"""Fragments of the reference SQL (DuckDB dialect) that states what jobs return.

The reference SQL is an independent statement of each job's result over the same
tables, used to test the Spark plans; it is not used to run anything.
"""

from __future__ import annotations

from cloakwork.functions.masks import hmac_pads


def hmac_sql(expr: str, key: str = "abc", algorithm: str = "sha256") -> str:
    """HMAC of a text expression as hex, with the pads as blob literals."""
    inner, outer = hmac_pads(key, algorithm)
    fn = "sha256" if algorithm == "sha256" else "md5"
    return (f"{fn}(unhex('{outer.hex()}') || unhex({fn}(unhex('{inner.hex()}') || "
            f"encode(CAST({expr} AS VARCHAR)))))")


def shift_sql(expr: str) -> str:
    """Letter shift by four per code point; upper case when the character has a lower-case form."""
    per_char = ("CASE WHEN upper(ch) = ch AND lower(ch) <> ch "
                "THEN chr(65 + ((unicode(ch) + 4 - 65) % 26 + 26) % 26) "
                "ELSE chr(97 + ((unicode(ch) + 4 - 97) % 26 + 26) % 26) END")
    return (f"CASE WHEN {expr} IS NULL THEN NULL WHEN {expr} = '' THEN '' ELSE "
            f"array_to_string(list_transform(string_split({expr}, ''), lambda ch: {per_char}), '') END")


def cents_sql(expr: str) -> str:
    return f"CAST(round({expr} * 100) AS BIGINT)"


CATALOG_CTE = """catalog AS (
  SELECT tablename, clientname, first_line FROM (
    SELECT tablename, clientname,
           row_number() OVER (PARTITION BY tablename ORDER BY line_no DESC) AS rn,
           min(line_no) OVER (PARTITION BY tablename) AS first_line
    FROM table_catalog) WHERE rn = 1)"""

RULES_CTE = """rule_sets AS (
  SELECT family, field_name, rule_token, first_line FROM (
    SELECT family, field_name, rule_token,
           row_number() OVER (PARTITION BY family, field_name ORDER BY line_no DESC) AS rn,
           min(line_no) OVER (PARTITION BY family, field_name) AS first_line
    FROM field_rules) WHERE rn = 1)"""

LATEST_CLAIMS_CTE = """latest_claims AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY received_ts DESC) AS rn
    FROM claim_history) WHERE rn = 1)"""

LATEST_MEMBERS_CTE = """latest_members AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY record_ts DESC) AS rn
    FROM member_history) WHERE rn = 1)"""


def snapshot_cte(name: str, bound: str | None = None) -> str:
    """Audit contents at ``bound`` (a SQL expression over ``version``), or current contents."""
    where = f"WHERE version <= {bound}" if bound else ""
    return f"""{name} AS (
  SELECT log_name, entry_id, clientname, tablename, crf_columns_list FROM (
    SELECT *, row_number() OVER (PARTITION BY log_name, entry_id ORDER BY version DESC) AS rn
    FROM audit_events {where}) WHERE rn = 1 AND live)"""


def strict_claims_sql(key: str = "abc") -> str:
    """The claims table masked by the claim rule set in the strict profile."""
    return f"""SELECT claim_id, {hmac_sql('member_id', key)} AS member_id,
  CAST(NULL AS VARCHAR) AS firstname, md5(lastname || lastname) AS lastname, gender, dept,
  CAST(NULL AS BIGINT) AS salary, {shift_sql('ipaddress')} AS ipaddress, {shift_sql('url')} AS url,
  md5(email || email) AS email, phone, CAST(NULL AS VARCHAR) AS sin, diagnosis_code, billed_amount,
  service_date, received_ts, batch_id, CAST(NULL AS VARCHAR) AS notes
FROM claim_history"""

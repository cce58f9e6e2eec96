"""Jobs that mask one or two columns of a whole table, keyed by the row's identity.

Most are a single projection over a Parquet scan: only the key and source columns
are read (column pruning reaches the scan), nothing shuffles, and the masks run in
generated code.  Two need more: ``mask_substitute_table`` joins a size-checked
broadcast dictionary (still no shuffle of the member rows), and ``mask_swap``
numbers the records and joins each to its successor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakwork.functions import formats, masks, text
from cloakwork.operators import reshape
from cloakwork.operators.rules import substitute_from_table
from cloakwork.plans.sql_parts import hmac_sql, shift_sql
from cloakwork.sources.config import load_dictionary
from cloakwork.sources.tables import read_table

CLAIM_KEY = ["claim_id", "received_ts"]
MEMBER_KEY = ["member_id", "record_ts"]
DEFAULT_KEY = "abc"


def mask_substitute(spark: SparkSession, data_dir: str, default_value: str | None = None) -> DataFrame:
    """Claim departments replaced through the fixed department dictionary; others become ``default_value``."""
    claims = read_table(spark, data_dir, "claim_history")
    return claims.select(*CLAIM_KEY, masks.substitute("dept", masks.DEPT_ALIASES, default_value).alias("dept_masked"))


def mask_substitute_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member departments replaced through the ``dept_aliases`` table (last line wins per key)."""
    members = read_table(spark, data_dir, "member_history").select(*MEMBER_KEY, "dept")
    dictionary = load_dictionary(read_table(spark, data_dir, "dept_aliases"))
    return substitute_from_table(members, "dept", dictionary, "dept", "alias", "dept_masked").select(
        *MEMBER_KEY, "dept_masked")


def mask_nullify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary and first name blanked on every claim, each keeping its type."""
    claims = read_table(spark, data_dir, "claim_history")
    types = dict(claims.dtypes)
    return claims.select(
        *CLAIM_KEY,
        masks.nullify("salary", types["salary"]).alias("salary"),
        masks.nullify("firstname", types["firstname"]).alias("firstname"),
    )


def mask_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member IP addresses and first names letter-shifted by four."""
    members = read_table(spark, data_dir, "member_history")
    return members.select(*MEMBER_KEY, masks.shift("ipaddress").alias("ipaddress_masked"),
                          masks.shift("firstname").alias("firstname_masked"))


def mask_base64(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim portal URLs as one-line Base64 of their UTF-8 bytes."""
    claims = read_table(spark, data_dir, "claim_history")
    return claims.select(*CLAIM_KEY, masks.base64_text("url").alias("url_masked"))


def mask_digest_hex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member e-mail addresses replaced by the unkeyed doubled-value MD5 digest, as hex."""
    members = read_table(spark, data_dir, "member_history")
    return members.select(*MEMBER_KEY, masks.digest_hex("email").alias("email_masked"))


def mask_digest_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member last names as the digest's bytes-literal text (the historical output form)."""
    members = read_table(spark, data_dir, "member_history")
    return members.select(*MEMBER_KEY, masks.digest_literal("lastname").alias("lastname_masked"))


def mask_hmac_md5(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Claim phone numbers tokenised with HMAC-MD5."""
    claims = read_table(spark, data_dir, "claim_history")
    return claims.select(*CLAIM_KEY, masks.hmac_md5("phone", key).alias("phone_token"))


def mask_hmac_sha256(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Claim member numbers tokenised with HMAC-SHA-256, so masked tables still join."""
    claims = read_table(spark, data_dir, "claim_history")
    return claims.select(*CLAIM_KEY, masks.hmac_sha256("member_id", key).alias("member_token"))


def mask_swap(spark: SparkSession, data_dir: str, seed: int = 20240101) -> DataFrame:
    """First names moved between distinct member records by a seeded derangement."""
    members = read_table(spark, data_dir, "member_history").select(*MEMBER_KEY, "firstname")
    distinct_records = members.dropDuplicates(MEMBER_KEY)
    return reshape.swap_values(distinct_records, "firstname", MEMBER_KEY, seed)


def mask_keep_format(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Phone and insurance numbers as keyed ones of the same format, and turned back with the key alone."""
    masked = read_table(spark, data_dir, "member_history").select(
        "member_id", "record_ts", *(formats.mask_digits(F.col(c), key).alias(f"{c}_masked") for c in ("phone", "sin")))
    return masked.select("*", *(formats.restore_digits(F.col(f"{c}_masked"), key).alias(f"{c}_restored") for c in ("phone", "sin")))


def mask_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone numbers, e-mail and IP addresses (and other identifiers) inside claim notes replaced by tags."""
    claims = read_table(spark, data_dir, "claim_history").select(*CLAIM_KEY, "notes")
    masked = claims.withColumn("notes_masked", text.mask_identifiers("notes"))
    return masked.select(*CLAIM_KEY, "notes_masked").withColumn(
        "identifiers_masked", text.count_tags("notes_masked"))


def mask_documents_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal identifiers and secrets inside every shared document replaced by tags, whole texts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    masked = docs.withColumn("text_masked", text.mask_identifiers("text"))
    return masked.select("doc_id", "lang", "text_masked").withColumn(
        "identifiers_masked", text.count_tags("text_masked"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

SUBSTITUTED_DEPARTMENTS_SQL = """
SELECT claim_id, received_ts,
       CASE dept WHEN 'Sales' THEN 'selas' WHEN 'Admin' THEN 'nimda' WHEN 'IT' THEN 'ti' END AS dept_masked
FROM claim_history"""

TABLE_SUBSTITUTED_DEPARTMENTS_SQL = """
WITH aliases AS (
  SELECT dept, alias FROM (
    SELECT dept, alias, row_number() OVER (PARTITION BY dept ORDER BY line_no DESC) AS rn
    FROM dept_aliases) WHERE rn = 1)
SELECT m.member_id, m.record_ts, a.alias AS dept_masked
FROM member_history m LEFT JOIN aliases a ON m.dept = a.dept"""

NULLIFIED_CLAIM_COLUMNS_SQL = """
SELECT claim_id, received_ts, CAST(NULL AS BIGINT) AS salary, CAST(NULL AS VARCHAR) AS firstname
FROM claim_history"""

SHIFTED_MEMBER_COLUMNS_SQL = f"""
SELECT member_id, record_ts, {shift_sql('ipaddress')} AS ipaddress_masked,
       {shift_sql('firstname')} AS firstname_masked
FROM member_history"""

BASE64_URLS_SQL = """
SELECT claim_id, received_ts, to_base64(encode(url)) AS url_masked FROM claim_history"""

DIGESTED_EMAILS_SQL = """
SELECT member_id, record_ts, md5(email || email) AS email_masked FROM member_history"""

PHONE_TOKENS_MD5_SQL = f"""
SELECT claim_id, received_ts, {hmac_sql('phone', DEFAULT_KEY, 'md5')} AS phone_token FROM claim_history"""

MEMBER_TOKENS_SHA256_SQL = f"""
SELECT claim_id, received_ts, {hmac_sql('member_id', DEFAULT_KEY, 'sha256')} AS member_token
FROM claim_history"""

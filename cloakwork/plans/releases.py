"""Jobs that release, re-key or cut masked tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakwork.operators import claims, releases, suppression, synthetic
from cloakwork.plans.pipeline import DEFAULT_KEY, member_latest_masked
from cloakwork.plans.rules import apply_rules_strict
from cloakwork.plans.sql_parts import LATEST_CLAIMS_CTE, LATEST_MEMBERS_CTE, hmac_sql
from cloakwork.session import new_run_dir
from cloakwork.sources.tables import read_table


def rotate_member_tokens(vault: DataFrame, tables: dict[str, tuple[DataFrame, str]], new_key: str,
                         output_path: str | None = None) -> dict[str, DataFrame]:
    """Write a new vault and the given masked tables with tokens under ``new_key``; returns what was written.

    ``tables`` maps a name to a masked table and its token column.  Stops before any write
    if a table has a token that the vault lacks.  The vault lies apart from the tables and
    alone holds clear member numbers.
    """
    spark = vault.sparkSession
    for name, (masked, token) in tables.items():
        if not releases.missing_tokens(masked, token, vault).isEmpty():
            raise ValueError(f"{name}: a token is missing from the vault")
    root = output_path or new_run_dir(spark, "token-rotation")
    releases.rotated_vault(vault, new_key).write.parquet(f"{root}/vault")
    out = {}
    for name, (masked, token) in tables.items():
        releases.rotate_tokens(masked, token, vault, new_key).write.parquet(f"{root}/masked/{name}")
        out[name] = spark.read.schema(masked.schema).parquet(f"{root}/masked/{name}")
    return out


def k_anonymous_release(spark: SparkSession, data_dir: str, k: int = 5, key: str = DEFAULT_KEY) -> DataFrame:
    """Latest member attributes, coarsened until at least ``k`` members share each combination."""
    return releases.k_anonymous(claims.latest_members(read_table(spark, data_dir, "member_history")), key, k)


def masked_test_subset(spark: SparkSession, data_dir: str, share: float = 0.1, key: str = DEFAULT_KEY,
                       output_path: str | None = None) -> DataFrame:
    """Write a repeatable share of members, masked, with all their claims; returns the claims.

    A member's token alone decides, so new data never changes who is chosen and a greater
    share only adds members.
    """
    root = output_path or new_run_dir(spark, "test-subset")
    masked = {"claims": (apply_rules_strict(spark, data_dir, key=key), "member_id"),
              "members": (member_latest_masked(spark, data_dir, key), "member_token")}
    written = {}
    for name, (table, token) in masked.items():
        table.where(releases.token_prefix(F.col(token)) < share * 2**32).write.parquet(f"{root}/{name}")
        written[name] = spark.read.schema(table.schema).parquet(f"{root}/{name}")
    known = written["members"].select("member_token", F.lit(True).alias("known"))
    return written["claims"].withColumnRenamed("member_id", "member_token").join(known, "member_token", "left").select(
        "claim_id", "received_ts", "member_token", "service_date", "diagnosis_code", "billed_amount",
        F.coalesce("known", F.lit(False)).alias("has_member"))


#: Columns that the claim rules leave clear.
CLEAR_CLAIM_COLUMNS = ("gender", "dept", "phone", "diagnosis_code", "billed_amount", "service_date")


def singling_out_report(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = CLEAR_CLAIM_COLUMNS) -> DataFrame:
    """How many members each set of clear columns still singles out in current claims, to decide which need a rule."""
    return releases.singling_out(claims.latest_claims(read_table(spark, data_dir, "claim_history")), "member_id", list(columns))


def member_timeline_release(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY, date_key: str = "days") -> DataFrame:
    """Each member's records and current claims by token, with dates moved but all intervals kept."""
    current = claims.latest_claims(read_table(spark, data_dir, "claim_history")).where("member_id is not null")
    records = read_table(spark, data_dir, "member_history").select("member_id", "record_ts").distinct()
    events = current.select("member_id", F.lit("claim").alias("event"), F.col("service_date").alias("day"), "diagnosis_code").unionByName(
        records.select("member_id", F.lit("record").alias("event"), claims.utc_day("record_ts").alias("day"),
                       F.lit(None).cast("string").alias("diagnosis_code")))
    return releases.moved_timelines(events, key, date_key)


def claim_statistics_release(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Current claims by department and month of service with totals, for publication.

    Counts that rest on fewer than ``k`` members are withheld, and so many more that nobody
    can work them out from the rest.
    """
    current = claims.latest_claims(read_table(spark, data_dir, "claim_history")).withColumn(
        "service_month", F.date_format("service_date", "yyyy-MM"))
    counted = suppression.counts_with_totals(current, "member_id", "dept", "service_month", k)
    return counted.select(F.when(F.col("level") == "service_month", "month").otherwise(F.col("level")).alias("level"),
                          "dept", "service_month", F.col("n").alias("claims"))


def synthetic_members(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Invented members, as many as there are real ones, that follow the latest records' distributions."""
    return synthetic.invent_people(claims.latest_members(read_table(spark, data_dir, "member_history")), k, seed)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

CLAIMS_OF_CHOSEN_MEMBERS_SQL = f"""
WITH c AS (SELECT *, {hmac_sql('member_id')} AS member_token FROM claim_history WHERE member_id IS NOT NULL)
SELECT claim_id, received_ts, member_token, service_date, diagnosis_code, billed_amount,
       member_id IN (SELECT member_id FROM member_history) AS has_member
FROM c WHERE CAST('0x' || member_token[1:8] AS BIGINT) < 0.1 * 4294967296"""

SINGLED_OUT_MEMBERS_SQL = f"""
WITH {LATEST_CLAIMS_CTE}, c AS (SELECT * FROM latest_claims WHERE member_id IS NOT NULL),
g AS (SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in CLEAR_CLAIM_COLUMNS)}) AS column_set,
             count(DISTINCT member_id) AS n, any_value(member_id) AS member_id
      FROM c GROUP BY CUBE ({", ".join(CLEAR_CLAIM_COLUMNS)}))
SELECT column_set, (SELECT count(DISTINCT member_id) FROM c) AS members, count(DISTINCT member_id) FILTER (WHERE n = 1) AS singled_out
FROM g WHERE column_set <> '' GROUP BY column_set"""

MOVED_MEMBER_TIMELINES_SQL = f"""
WITH {LATEST_CLAIMS_CTE},
e AS (SELECT member_id, 'claim' AS event, service_date AS day, diagnosis_code FROM latest_claims WHERE member_id IS NOT NULL
      UNION ALL SELECT member_id, 'record', CAST(timezone('UTC', record_ts) AS DATE), NULL
      FROM (SELECT DISTINCT member_id, record_ts FROM member_history))
SELECT {hmac_sql('member_id')} AS member_token, event,
       CAST(day - CAST(1 + CAST('0x' || {hmac_sql('member_id', 'days')}[1:8] AS BIGINT) % 365 AS INTEGER) AS DATE) AS event_date,
       date_diff('day', min(day) OVER (PARTITION BY member_id), day) AS days_since_first, diagnosis_code
FROM e"""

COARSENED_MEMBERS_SQL = f"""
WITH {LATEST_MEMBERS_CTE},
m AS (SELECT member_id, gender, dept, CAST(floor(salary / 10000.0) * 10000 AS BIGINT) AS salary_band FROM latest_members),
a AS (SELECT *, count(*) OVER (PARTITION BY gender, dept, salary_band) AS n1 FROM m),
b AS (SELECT *, count(*) FILTER (WHERE n1 < 5) OVER (PARTITION BY gender, dept) AS n2 FROM a),
c AS (SELECT *, count(*) FILTER (WHERE n1 < 5 AND n2 < 5) OVER (PARTITION BY dept) AS n3 FROM b),
d AS (SELECT *, count(*) FILTER (WHERE n1 < 5 AND n2 < 5 AND n3 < 5) OVER () AS n4 FROM c),
l AS (SELECT *, CASE WHEN n1 >= 5 THEN 1 WHEN n2 >= 5 THEN 2 WHEN n3 >= 5 THEN 3 WHEN n4 >= 5 THEN 4 END AS level FROM d)
SELECT {hmac_sql('member_id')} AS member_token, level, CASE WHEN level <= 2 THEN gender END AS gender,
       CASE WHEN level <= 3 THEN dept END AS dept, CASE WHEN level = 1 THEN salary_band END AS salary_band,
       CASE level WHEN 1 THEN n1 WHEN 2 THEN n2 WHEN 3 THEN n3 ELSE n4 END AS group_size
FROM l WHERE level IS NOT NULL"""

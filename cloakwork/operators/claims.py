"""Claims and member analytics that masking runs depend on.

Hot keys are the norm in claims intake (a placeholder member can carry a tenth of
all rows, a busy member many more), so every operator here reduces before it
shuffles: latest-row selection is a top-1-per-key window, which Spark plans with a
partial ``WindowGroupLimit`` on the map side; counts and sums are hash aggregates
with map-side combining; joins happen after reduction, with one row per key on at
least one side, and a hot key on the other side is split by AQE's skew handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloakwork.functions import masks

_MICROS_PER_DAY = 86_400 * 1_000_000


def utc_day(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    value = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(value) / _MICROS_PER_DAY).cast("int"))


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Per key, the row with the greatest ``order_col`` (ties: rows must be copies)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_claims(claims: DataFrame) -> DataFrame:
    """Current version of each claim: the row with the greatest ``received_ts`` per ``claim_id``."""
    return latest_per_key(claims, ["claim_id"], "received_ts")


def latest_members(members: DataFrame) -> DataFrame:
    """Latest record of each member: the row with the greatest ``record_ts`` per ``member_id``."""
    return latest_per_key(members, ["member_id"], "record_ts")


def cents(amount: Column | str) -> Column:
    """Amount times 100, rounded half away from zero, as a whole number."""
    value = F.col(amount) if isinstance(amount, str) else amount
    return F.round(value * 100, 0).cast("bigint")


def late_claims_report(claims: DataFrame, late_days: int = 30) -> DataFrame:
    """Per service month: current claims, those received more than ``late_days`` after service, max lag."""
    current = latest_claims(claims)
    # Lag from 00:00 UTC of the service day, in microseconds; independent of the session zone.
    lag = F.unix_micros(F.col("received_ts")) - F.unix_date(F.col("service_date")).cast("bigint") * _MICROS_PER_DAY
    return (
        current.select(F.date_format("service_date", "yyyy-MM").alias("service_month"), lag.alias("_lag"))
        .groupBy("service_month")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.count_if(F.col("_lag") > late_days * _MICROS_PER_DAY).alias("late_claims"),
            F.floor(F.max("_lag") / _MICROS_PER_DAY).cast("bigint").alias("max_lag_days"),
        )
    )


def top_members(claims: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` members with most current claims: ``rank, member_id, claims, share``."""
    per_member = (
        latest_claims(claims).where(F.col("member_id").isNotNull())
        .groupBy("member_id").agg(F.count(F.lit(1)).alias("claims"))
    )
    total = per_member.agg(F.sum("claims")).scalar()
    # Only the k selected rows reach the ranking window.
    top = per_member.orderBy(F.col("claims").desc(), F.col("member_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("claims").desc(), F.col("member_id").asc())))
    return ranked.select(F.col("rank").cast("int"), "member_id", "claims",
                         (F.col("claims") / total).cast("double").alias("share"))


def heavy_members(claims: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Members whose share of all claim rows exceeds ``threshold``: ``member_id, count_est``.

    Counts are exact (one hash aggregate with map-side combining, so the output of
    each task is one row per member it saw); exact counts sit inside any
    approximation bound.  NULL members count toward the total only.
    """
    per_member = claims.groupBy("member_id").agg(F.count(F.lit(1)).alias("_n"))
    total = claims.agg(F.count(F.lit(1))).scalar()  # reads no column
    return (
        per_member.where(F.col("member_id").isNotNull() & (F.col("_n") > F.lit(threshold) * total))
        .select("member_id", F.col("_n").cast("double").alias("count_est"))
    )


def approx_members_by_dept(claims: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL members per department (dept as stored)."""
    return claims.groupBy("dept").agg(
        F.approx_count_distinct("member_id", relative_sd).cast("double").alias("members_est"))


def approx_billed_quantiles(claims: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of non-NULL billed amounts per department (values from the data)."""
    q = F.percentile_approx("billed_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        claims.groupBy("dept")
        .agg(q.alias("_q"), F.count("billed_amount").alias("_n"))
        .where(F.col("_n") >= 1)
        .select("dept", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def k_anonymity(members: DataFrame, quasi_identifiers: list[str], k: int = 5) -> DataFrame:
    """Size of each quasi-identifier group over latest member records, flagged when below ``k``."""
    return (
        latest_members(members)
        .groupBy(*quasi_identifiers)
        .agg(F.count(F.lit(1)).alias("members"))
        .withColumn("below_k", F.col("members") < k)
    )


def member_claim_spend(claims: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Per member with current claims: token, masked department, claim count, billed cents.

    Claims are reduced to one row per member before the join with each member's
    latest record, so neither side of the join carries a hot key.
    """
    per_member = (
        latest_claims(claims).where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("claims"),
             F.coalesce(F.sum(cents("billed_amount")), F.lit(0)).cast("bigint").alias("billed_cents"))
    )
    depts = latest_members(members).select("member_id", "dept")
    return per_member.join(depts, "member_id", "left").select(
        masks.hmac_sha256(F.col("member_id"), key).alias("member_token"),
        masks.substitute(F.col("dept"), masks.DEPT_ALIASES).alias("dept_masked"),
        "claims", "billed_cents",
    )


def masked_claim_member_join(claims: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Join masked current claims to masked member records through the member token.

    Both sides carry only tokens.  The member side is one row per token (latest
    record); a hot token on the claim side is split by AQE's skew-join handling.
    """
    claim_side = latest_claims(claims).where(F.col("member_id").isNotNull()).select(
        "claim_id", masks.hmac_sha256(F.col("member_id"), key).alias("member_token"))
    member_side = latest_members(members.select("member_id", "record_ts", "dept")).select(
        masks.hmac_sha256(F.col("member_id"), key).alias("member_token"),
        F.col("record_ts").alias("member_record_ts"),
        F.col("dept").alias("member_dept"),
    )
    return claim_side.join(member_side, "member_token", "left").select(
        "claim_id", "member_token", "member_record_ts", "member_dept")


def customer_spend(customers: DataFrame, orders: DataFrame, key: str,
                   segment_aliases: dict[str, str]) -> DataFrame:
    """Per customer: token, masked segment, order count and revenue in cents; no clear identifier."""
    per_customer = (
        orders.where(F.col("o_custkey").isNotNull())
        .groupBy("o_custkey")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum(cents("o_totalprice")).alias("revenue_cents"))
    )
    return (
        customers.select("c_custkey", "c_mktsegment")
        .join(per_customer, F.col("c_custkey") == F.col("o_custkey"), "left")
        .select(
            masks.hmac_sha256(F.col("c_custkey"), key).alias("customer_token"),
            masks.substitute(F.col("c_mktsegment"), segment_aliases).alias("segment_masked"),
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce("revenue_cents", F.lit(0)).cast("bigint").alias("revenue_cents"),
        )
    )


def daily_totals(claims: DataFrame) -> DataFrame:
    """Per UTC arrival day: claims, distinct members, billed cents."""
    return (
        claims.groupBy(utc_day("received_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.count_distinct("member_id").alias("members"),
            F.coalesce(F.sum(cents("billed_amount")), F.lit(0)).cast("bigint").alias("billed_cents"),
        )
    )

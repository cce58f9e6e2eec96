"""Plans stay distributed when one key holds a third of all rows."""

from __future__ import annotations

import contextlib
import datetime as dt

from pyspark.sql import functions as F

from cloakwork.operators import claims, reshape
from tests.helpers import plan_text

T = dt.datetime(2024, 1, 1)


@contextlib.contextmanager
def session_conf(spark, **settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _hot_claims(spark, n):
    return spark.range(n).select(
        F.col("id").alias("claim_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("member_id"),
        F.lit(T).alias("received_ts"))


def test_hot_member_token_join_is_split(spark):
    n = 300_000
    members = spark.range(n).select(F.col("id").alias("member_id"), F.lit(T).alias("record_ts"),
                                    F.lit("Sales").alias("dept"))
    with session_conf(spark, **{
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }):
        out = claims.masked_claim_member_join(_hot_claims(spark, n), members, "abc")
        assert len(out.collect()) == n  # run the plan, so explain shows the final adaptive plan
        assert "SortMergeJoin(skew=true)" in plan_text(out, "simple")


def test_latest_rows_are_reduced_before_the_shuffle(spark):
    plan = plan_text(claims.latest_claims(_hot_claims(spark, 1000)))
    before_shuffle = plan.split("Exchange")[-1]
    assert "WindowGroupLimit" in before_shuffle


def test_row_index_splits_a_hot_key_across_partitions(spark):
    rows = _hot_claims(spark, 30_000).select("member_id", "claim_id")
    indexed = reshape.row_index(rows, ["member_id", "claim_id"], partitions=8)
    per_partition = indexed.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in per_partition) < 30_000 / 3

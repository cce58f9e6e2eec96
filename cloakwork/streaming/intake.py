"""Structured Streaming versions of the intake jobs.

Every stream reads Parquet files as they arrive in a folder, keeps its progress in
a checkpoint folder, and can be stopped and restarted at any point:

* :func:`mask_stream` and :func:`dedupe_stream` write to a file sink, which records
  each committed micro-batch in its own log, so replays after a failure never
  duplicate rows;
* :func:`validate_stream` writes one file sink partitioned by ``quarantined``: the
  clean and quarantine folders receive every row exactly once, in one pass;
* :func:`latest_claims_stream` and :func:`daily_claims_stream` merge each
  micro-batch into a stored table that is append-only and resolved on read
  (latest row per key), which makes a replayed micro-batch harmless.

``run_available`` processes everything present and stops (``availableNow``), which
is how scheduled intake runs; a long-running deployment uses a processing-time
trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cloakwork.operators import claims, rules, validation
from cloakwork.sources.tables import read_parquet_or_empty


def read_intake(spark: SparkSession, source_path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files landing in ``source_path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query


def mask_stream(stream: DataFrame, lines: list[rules.RuleLine], sink_path: str, checkpoint_path: str,
                key: str = rules.DEFAULT_KEY) -> StreamingQuery:
    """Mask each arriving row with a strict rule set (fixed at start) and append it to a file sink."""
    masked = rules.apply_rules_strict(stream, lines, key)
    return (masked.writeStream.format("parquet").option("path", sink_path)
            .option("checkpointLocation", checkpoint_path).outputMode("append")
            .trigger(availableNow=True).start())


def dedupe_stream(stream: DataFrame, keys: list[str], sink_path: str, checkpoint_path: str,
                  event_time: str | None = None, max_lateness: str | None = None) -> StreamingQuery:
    """Emit each distinct row once.

    By default every key stays in the state store, so copies are dropped however
    late they come.  When copies are known to arrive within ``max_lateness`` of
    ``event_time`` (e.g. ``"7 days"``), keys expire behind a watermark and the
    state stays bounded.
    """
    if max_lateness:
        distinct = stream.withWatermark(event_time, max_lateness).dropDuplicatesWithinWatermark(keys)
    else:
        distinct = stream.dropDuplicates(keys)
    return (distinct.writeStream.format("parquet").option("path", sink_path)
            .option("checkpointLocation", checkpoint_path).outputMode("append")
            .trigger(availableNow=True).start())


def validate_stream(stream: DataFrame, sink_path: str, checkpoint_path: str) -> StreamingQuery:
    """Annotate rows and route each once to ``quarantined=false`` (clean) or ``=true`` folders."""
    return (validation.classify(stream).writeStream.format("parquet").option("path", sink_path)
            .partitionBy("quarantined")
            .option("checkpointLocation", checkpoint_path).outputMode("append")
            .trigger(availableNow=True).start())


def read_validated(spark: SparkSession, sink_path: str, schema: StructType) -> DataFrame:
    """Both sinks of :func:`validate_stream`, tagged by ``quarantined``."""
    return spark.read.schema(schema).parquet(sink_path)


def latest_claims_stream(stream: DataFrame, table_path: str, checkpoint_path: str) -> StreamingQuery:
    """Upsert each micro-batch into a table of the current version of every claim.

    A row replaces the stored one only when its ``received_ts`` is greater, so a
    correction arriving before the version it supersedes still wins.  The current
    version of every claim lives in the stream's state store (one row per claim),
    and in update mode each micro-batch emits only the claims whose current
    version changed; those rows are appended to the table, and readers take the
    latest row per claim.  A micro-batch never reads the stored table.
    """
    columns = stream.columns
    current = stream.groupBy("claim_id").agg(
        F.max_by(F.struct(*columns), "received_ts").alias("_row"))

    def merge(batch: DataFrame, _epoch: int) -> None:
        batch.select("_row.*").write.mode("append").parquet(table_path)

    return (current.writeStream.outputMode("update").foreachBatch(merge)
            .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())


def read_latest_claims(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    return claims.latest_claims(read_parquet_or_empty(spark, table_path, schema))


_DAILY_SCHEMA = "day date, member_id bigint, claims bigint, billed_cents bigint"


def daily_claims_stream(stream: DataFrame, table_path: str, checkpoint_path: str) -> StreamingQuery:
    """Running per-(UTC day, member) totals kept in the state store; updates merged into a table.

    No watermark is set, so rows arriving out of order, however late, still count
    in their own day.  State holds one row per (day, member).
    """
    totals = stream.groupBy(claims.utc_day("received_ts").alias("day"), "member_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.coalesce(F.sum(claims.cents("billed_amount")), F.lit(0)).cast("bigint").alias("billed_cents"),
    )

    def merge(batch: DataFrame, _epoch: int) -> None:
        batch.select("day", "member_id", "claims", "billed_cents").write.mode("append").parquet(table_path)

    return (totals.writeStream.outputMode("update").foreachBatch(merge)
            .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())


def read_daily_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """Per day: claims, distinct members and billed cents from the merged running totals.

    Counts only grow, so the latest state of a (day, member) is its largest count.
    """
    stored = read_parquet_or_empty(spark, table_path, StructType.fromDDL(_DAILY_SCHEMA))
    latest = stored.groupBy("day", "member_id").agg(
        F.max(F.struct("claims", "billed_cents")).alias("s"))
    return latest.groupBy("day").agg(
        F.sum("s.claims").cast("bigint").alias("claims"),
        F.count("member_id").cast("bigint").alias("members"),
        F.sum("s.billed_cents").cast("bigint").alias("billed_cents"),
    )


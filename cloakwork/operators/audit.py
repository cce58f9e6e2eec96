"""Versioned audit logs kept as change tables.

A change table holds, for several logs, one row per entry added (``live`` true) or
removed (``live`` false) at a version::

    log_name, entry_id, version, operation, live, <payload>, event_ts

with payload ``clientname, tablename, crf_columns_list``.  Versions count commits
per log from 0.  Rows equal in ``(log_name, entry_id, version)`` are copies.

The snapshot of a log at version ``v`` is, per entry, its row with the greatest
version not above ``v``; the entry is present when that row is live.  Every query
here is a DataFrame plan over that definition: time travel is a pushed-down
``version <= v`` filter plus a top-1-per-entry window (Spark plans a partial
``WindowGroupLimit`` before the shuffle), restore and delete produce the rows of
one new commit, and history/summary are hash aggregates.  Work is keyed by
``(log_name, entry_id)``, so a very large or hot log still spreads over all tasks.

:class:`AuditStore` persists change tables as append-only Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, LongType, StringType, StructField,
                               StructType, TimestampType)

from cloakwork.session import new_run_dir
from cloakwork.sources.tables import CommittedTable, read_parquet_or_empty, sized_broadcast, with_files

PAYLOAD = ["clientname", "tablename", "crf_columns_list"]
KEY = ["log_name", "entry_id"]
CHANGE_COLUMNS = ["log_name", "entry_id", "version", "operation", "live", *PAYLOAD, "event_ts"]

CHANGE_SCHEMA = StructType([
    StructField("log_name", StringType()),
    StructField("entry_id", StringType()),
    StructField("version", LongType()),
    StructField("operation", StringType()),
    StructField("live", BooleanType()),
    StructField("clientname", StringType()),
    StructField("tablename", StringType()),
    StructField("crf_columns_list", ArrayType(StringType())),
    StructField("event_ts", TimestampType()),
])


def _latest_rows(changes: DataFrame) -> DataFrame:
    """Per (log, entry), its row with the greatest version."""
    w = Window.partitionBy(*KEY).orderBy(F.col("version").desc())
    return changes.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def snapshot(changes: DataFrame, version: int | None = None) -> DataFrame:
    """Contents of every log at ``version`` (its last version when None or above it)."""
    scoped = changes if version is None else changes.where(F.col("version") <= F.lit(version))
    return _latest_rows(scoped).where(F.col("live")).select(*KEY, *PAYLOAD)


def commits(changes: DataFrame) -> DataFrame:
    """``log_name, version, commit_ts`` -- a version's commit time is its least event time."""
    return changes.groupBy("log_name", "version").agg(F.min("event_ts").alias("commit_ts"))


def latest_maskings(changes: DataFrame) -> DataFrame:
    """When each table was last masked, and its columns then: ``tablename, last_masked_ts, masked_columns``.

    A masking is a current entry of any log, made at its last ``WRITE``; entries without
    one do not count.  Maskings that share the latest time count together, so
    ``masked_columns`` may repeat a name.  Copies of a change row change nothing.
    """
    entry = F.max_by(F.struct("live", "tablename", "crf_columns_list"), "version")
    written = F.max(F.when(F.col("operation") == "WRITE", F.col("event_ts")))
    maskings = changes.groupBy(*KEY).agg(entry.alias("entry"), written.alias("last_masked_ts")).where(
        "entry.live and last_masked_ts is not null")
    at_once = maskings.groupBy(F.col("entry.tablename").alias("tablename"), "last_masked_ts").agg(
        F.flatten(F.collect_set("entry.crf_columns_list")).alias("masked_columns"))
    latest = at_once.groupBy("tablename").agg(F.max(F.struct("last_masked_ts", "masked_columns")).alias("last"))
    return latest.select("tablename", "last.*")


def masking_gaps(coverage: DataFrame, changes: DataFrame) -> DataFrame:
    """Where today's rules and each table's last masking differ: ``tablename, last_masked_ts, not_masked, no_longer_ruled``.

    ``coverage`` lists each table's ruled columns in ``crf_columns_list``.  Names are
    compared trimmed and in lower case.  A table that was never masked has a NULL time and
    all of its ruled columns in ``not_masked``.
    """
    def names(columns: str) -> Column:
        cleaned = F.transform(F.coalesce(columns, F.array().cast("array<string>")), lambda c: F.lower(F.trim(c)))
        return F.sort_array(F.array_distinct(F.filter(cleaned, lambda c: c.isNotNull())))

    ruled, masked = names("crf_columns_list"), names("masked_columns")
    return coverage.join(latest_maskings(changes), "tablename", "left").select(
        "tablename", "last_masked_ts", F.array_except(ruled, masked).alias("not_masked"),
        F.array_except(masked, ruled).alias("no_longer_ruled"))


def snapshot_at_time(changes: DataFrame, instant) -> DataFrame:
    """Contents of every log at its last version committed at or before ``instant``.

    Logs with no such version give no rows.  The per-log version table has one row
    per log and is broadcast after a size check, so change rows are not dealt by log.
    """
    chosen = (
        commits(changes).where(F.col("commit_ts") <= F.lit(instant).cast("timestamp"))
        .groupBy("log_name").agg(F.max("version").alias("_as_of"))
    )
    scoped = changes.join(sized_broadcast(chosen), "log_name", "inner").where(F.col("version") <= F.col("_as_of"))
    return _latest_rows(scoped.drop("_as_of")).where(F.col("live")).select(*KEY, *PAYLOAD)


def history(changes: DataFrame) -> DataFrame:
    """Every version of every log: operation, commit time, entries added and removed."""
    # Copies are identical, so a distinct over the few columns needed removes them;
    # every row of a version shares its operation, so it can be a grouping key.
    # Both steps are hash aggregates combined map-side.
    distinct_rows = changes.select("log_name", "version", "entry_id", "operation", "live", "event_ts").distinct()
    return distinct_rows.groupBy("log_name", "version", "operation").agg(
        F.min("event_ts").alias("commit_ts"),
        F.count_if(F.col("live")).alias("rows_added"),
        F.count_if(~F.col("live")).alias("rows_removed"),
    )


def last_versions(changes: DataFrame) -> DataFrame:
    """``log_name, last_version`` for every log."""
    return changes.groupBy("log_name").agg(F.max("version").alias("last_version"))


def previous_version(changes: DataFrame) -> DataFrame:
    """The version before each log's latest (-1 when only version 0 exists)."""
    return changes.groupBy("log_name").agg((F.max("version") - 1).alias("previous_version"))


def summary(changes: DataFrame) -> DataFrame:
    """One row per log: current size, distinct change rows, version and commit-time range."""
    distinct_rows = changes.select("log_name", "entry_id", "version", "event_ts").distinct()
    ranges = distinct_rows.groupBy("log_name").agg(
        F.count(F.lit(1)).alias("change_rows"),
        F.min("version").alias("min_version"),
        F.max("version").alias("max_version"),
        F.min("event_ts").alias("first_commit_ts"),
        F.max("event_ts").alias("last_commit_ts"),
    )
    sizes = snapshot(changes).groupBy("log_name").agg(F.count(F.lit(1)).alias("current_entries"))
    return ranges.join(sizes, "log_name", "left").select(
        "log_name",
        F.coalesce("current_entries", F.lit(0)).cast("bigint").alias("current_entries"),
        "change_rows", "min_version", "max_version", "first_commit_ts", "last_commit_ts",
    )


def _state_code(bound: int | None) -> Column:
    """``version * 2 + live`` for rows at or below ``bound``: its max says whether the entry is live."""
    code = F.col("version") * 2 + F.col("live").cast("long")
    return code if bound is None else F.when(F.col("version") <= F.lit(bound), code)


def version_diff(changes: DataFrame, v1: int, v2: int) -> DataFrame:
    """Entries present in exactly one of the snapshots at ``v1`` and ``v2``: ``change`` added/removed.

    Presence at both versions comes from one hash aggregate per entry (map-side
    combined), with no payload carried through the shuffle.
    """
    states = changes.groupBy(*KEY).agg(
        F.max(_state_code(v1)).alias("_s1"), F.max(_state_code(v2)).alias("_s2"))
    in1 = F.coalesce(F.pmod(F.col("_s1"), F.lit(2)) == 1, F.lit(False))
    in2 = F.coalesce(F.pmod(F.col("_s2"), F.lit(2)) == 1, F.lit(False))
    return states.where(in1 != in2).select(
        *KEY, F.when(in2, F.lit("added")).otherwise(F.lit("removed")).alias("change"))


def delete_rows(changes: DataFrame, client: str, run_ts) -> DataFrame:
    """Rows of one new version per log marking every current entry of ``client`` removed.

    Matching is exact; NULL clients never match.  Logs without a match get no rows.
    """
    current = _latest_rows(changes).where(F.col("live") & (F.col("clientname") == F.lit(client)))
    return (
        current.select(*KEY, *PAYLOAD)
        .join(last_versions(changes), "log_name", "inner")
        .select(
            *KEY,
            (F.col("last_version") + 1).alias("version"),
            F.lit("DELETE").alias("operation"),
            F.lit(False).alias("live"),
            *PAYLOAD,
            F.lit(run_ts).cast("timestamp").alias("event_ts"),
        )
    )


def restore_rows(changes: DataFrame, target_version: int, run_ts) -> DataFrame:
    """Rows of one new version per log that bring its contents back to ``target_version``.

    Entries in the target snapshot but not the current one come back live with the
    target payload; entries only in the current snapshot are removed with the current
    payload.  Logs whose last version is not above the target, or whose contents
    already match, get no rows.
    """
    row = F.struct("version", "live", *PAYLOAD)
    per_entry = changes.groupBy(*KEY).agg(
        F.max(row).alias("_cur"),
        F.max(F.when(F.col("version") <= F.lit(target_version), row)).alias("_tgt"),
    )
    in_target = F.coalesce(F.col("_tgt.live"), F.lit(False))
    in_current = F.col("_cur.live")
    changed = per_entry.where(in_target != in_current)
    payload = [F.when(in_target, F.col(f"_tgt.{p}")).otherwise(F.col(f"_cur.{p}")).alias(p) for p in PAYLOAD]
    return (
        changed.join(last_versions(changes), "log_name", "inner")
        .where(F.col("last_version") > F.lit(target_version))
        .select(
            *KEY,
            (F.col("last_version") + 1).alias("version"),
            F.lit("RESTORE").alias("operation"),
            in_target.alias("live"),
            *payload,
            F.lit(run_ts).cast("timestamp").alias("event_ts"),
        )
    )


def write_rows(records: DataFrame, log_name: str, version: int, run_ts, operation: str = "WRITE") -> DataFrame:
    """Turn payload records into the rows of one commit, each with a fresh entry id."""
    return records.select(
        F.lit(log_name).alias("log_name"),
        F.expr("uuid()").alias("entry_id"),
        F.lit(version).cast("bigint").alias("version"),
        F.lit(operation).alias("operation"),
        F.lit(True).alias("live"),
        F.col("clientname").cast("string").alias("clientname"),
        F.col("tablename").cast("string").alias("tablename"),
        F.col("crf_columns_list").cast("array<string>").alias("crf_columns_list"),
        F.lit(run_ts).cast("timestamp").alias("event_ts"),
    )


class AuditStore:
    """Append-only Parquet store of change tables, one folder per store.

    Layout: ``<path>/changes`` holds change rows tagged with the log's ``generation``;
    ``<path>/generations`` records drops.  Dropping a log appends a new generation,
    after which scans ignore the old rows; no file is ever rewritten or deleted.  Each
    append counts only once its commit row is written, so a job that stops inside a
    write leaves the store as it was.  ``base`` is an existing change table, read in
    place as generation 0; the store writes only new rows.  One writer per log is
    assumed, as with any commit-numbered log.
    """

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base
        schema = StructType(CHANGE_SCHEMA.fields + [StructField("generation", LongType())])
        self._changes = CommittedTable(spark, f"{self.path}/changes", schema)

    @classmethod
    def create(cls, spark: SparkSession, initial: DataFrame | None = None, path: str | None = None) -> "AuditStore":
        """A new store in a fresh folder, optionally on top of existing change rows."""
        return cls(spark, path or new_run_dir(spark, "audit-store"), initial)

    # ---- reading
    def _read(self, sub: str, schema: StructType) -> DataFrame:
        return read_parquet_or_empty(self.spark, f"{self.path}/{sub}", schema)

    def _all_changes(self, files: bool = False) -> DataFrame:
        rows = self._changes.read(files)
        if self.base is None:
            return rows
        old = (with_files(self.base) if files else self.base).withColumn("generation", F.lit(0).cast("bigint"))
        return old.select(rows.columns).unionAll(rows)

    def _generations(self) -> DataFrame:
        """Current generation per log: one row per dropped log, broadcast after a size check,
        so reading change rows never shuffles them."""
        schema = StructType([StructField("log_name", StringType()), StructField("generation", LongType()),
                             StructField("event_ts", TimestampType())])
        return sized_broadcast(self._read("generations", schema).groupBy("log_name").agg(
            F.max("generation").alias("current_generation")))

    def changes(self) -> DataFrame:
        """Change rows of every log's current generation."""
        rows = self._all_changes()
        gens = self._generations()
        live_gen = F.coalesce(F.col("current_generation"), F.lit(0))
        return (rows.join(gens, "log_name", "left")
                .where(F.col("generation") == live_gen)
                .select(*CHANGE_COLUMNS))

    def snapshot(self, version: int | None = None) -> DataFrame:
        """Contents of every log in the store at ``version`` (current contents when None)."""
        return snapshot(self.changes(), version)

    def history(self) -> DataFrame:
        return history(self.changes())

    def restore(self, target_version: int, run_ts) -> DataFrame:
        """Commit one compensating version per log that returns it to ``target_version``."""
        return self._commit_fixed(restore_rows(self.changes(), target_version, run_ts))

    def delete_client(self, client: str, run_ts) -> DataFrame:
        """Commit one version per log that removes the client's current entries."""
        return self._commit_fixed(delete_rows(self.changes(), client, run_ts))

    def _commit_fixed(self, rows: DataFrame) -> DataFrame:
        # Materialised first, so the returned rows do not re-read the grown store.
        fixed = rows.checkpoint(eager=True)
        self.commit(fixed)
        return fixed

    def register_view(self, name: str) -> None:
        """Expose the current change rows to SQL as the temporary view ``name``."""
        self.changes().createOrReplaceTempView(name)

    def detail(self) -> DataFrame:
        """Per log: change rows, version range, and the data files and bytes behind them."""
        rows = self._all_changes(files=True)
        live = rows.join(self._generations(), "log_name", "left").where(
            F.col("generation") == F.coalesce(F.col("current_generation"), F.lit(0)))
        files = live.select("log_name", "_file", "_bytes").distinct().groupBy("log_name").agg(
            F.count(F.lit(1)).alias("files"), F.sum("_bytes").alias("bytes"))
        stats = live.groupBy("log_name").agg(
            F.count(F.lit(1)).alias("change_rows"), F.min("version").alias("min_version"),
            F.max("version").alias("max_version"))
        return stats.join(files, "log_name", "left")

    def current_generation(self, log_name: str) -> int:
        row = self._generations().where(F.col("log_name") == log_name).first()
        return int(row.current_generation) if row else 0

    def last_version(self, log_name: str) -> int | None:
        row = self.changes().where(F.col("log_name") == log_name).agg(F.max("version").alias("v")).first()
        return None if row is None or row.v is None else int(row.v)

    # ---- writing
    def commit(self, rows: DataFrame) -> None:
        """Append prepared change rows (one or more logs' next versions) in one job."""
        gens = self._generations()
        tagged = (rows.select(*CHANGE_COLUMNS).join(gens, "log_name", "left")
                  .withColumn("generation", F.coalesce(F.col("current_generation"), F.lit(0)).cast("bigint"))
                  .drop("current_generation"))
        self._changes.append(tagged.select(*CHANGE_COLUMNS, "generation"), None)

    def append(self, log_name: str, records: DataFrame, run_ts) -> DataFrame:
        """Append payload records to ``log_name`` as one new version; return the stored rows.

        The first write to a log creates it at version 0.
        """
        last = self.last_version(log_name)
        version = 0 if last is None else last + 1
        commit_id = uuid.uuid4().hex
        rows = write_rows(records, log_name, version, run_ts).withColumn(
            "entry_id", F.concat(F.lit(commit_id + "-"), F.col("entry_id")))
        self.commit(rows)
        return self.changes().where((F.col("log_name") == log_name) & (F.col("version") == version))

    def append_missing(self, log_name: str, records: DataFrame, run_ts) -> int:
        """Append records (carrying their own ``entry_id``) not yet in ``log_name``, as one version.

        Retrying with the same entry ids appends nothing twice; when every entry is
        already logged, no version is added.  Returns the number of rows appended.
        """
        logged = self.changes().where(F.col("log_name") == log_name).select("entry_id").distinct()
        missing = records.join(logged, "entry_id", "left_anti").checkpoint(eager=True)
        count = missing.count()
        if count == 0:
            return 0
        last = self.last_version(log_name)
        version = 0 if last is None else last + 1
        self.commit(missing.select(
            F.lit(log_name).alias("log_name"), "entry_id", F.lit(version).cast("bigint").alias("version"),
            F.lit("WRITE").alias("operation"), F.lit(True).alias("live"),
            F.col("clientname").cast("string").alias("clientname"),
            F.col("tablename").cast("string").alias("tablename"),
            F.col("crf_columns_list").cast("array<string>").alias("crf_columns_list"),
            F.lit(run_ts).cast("timestamp").alias("event_ts")))
        return count

    def drop(self, log_name: str, run_ts=None) -> None:
        """Drop every version of ``log_name``; other logs are untouched."""
        generation = self.current_generation(log_name) + 1
        marker = self.spark.createDataFrame(
            [(log_name, generation)], "log_name string, generation bigint").withColumn(
            "event_ts", F.coalesce(F.lit(run_ts).cast("timestamp"), F.current_timestamp()))
        marker.write.mode("append").parquet(f"{self.path}/generations")

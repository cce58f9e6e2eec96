"""Jobs over the audit change table: current contents, time travel, history, restore, delete."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakwork.operators import audit
from cloakwork.plans import run_timestamp
from cloakwork.plans.rules import CATALOG_COVERAGE_SQL, audit_coverage
from cloakwork.plans.sql_parts import snapshot_cte
from cloakwork.session import new_run_dir
from cloakwork.sources.tables import CommittedTable, read_table, sized_broadcast


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_events")


def audit_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current contents of every audit log."""
    return audit.snapshot(_changes(spark, data_dir))


def audit_as_of(spark: SparkSession, data_dir: str, version: int = 20) -> DataFrame:
    """Contents of every audit log as of a version number."""
    return audit.snapshot(_changes(spark, data_dir), version)


def audit_as_of_time(spark: SparkSession, data_dir: str,
                     instant: datetime = datetime(2024, 7, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Contents of every audit log as of an instant (last version committed by then)."""
    return audit.snapshot_at_time(_changes(spark, data_dir), instant)


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every log with operation, commit time and entries added/removed."""
    return audit.history(_changes(spark, data_dir))


def audit_previous_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The version before each log's latest one."""
    return audit.previous_version(_changes(spark, data_dir))


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, version range and commit-time range of every log."""
    return audit.summary(_changes(spark, data_dir))


def audit_version_diff(spark: SparkSession, data_dir: str, v1: int = 10, v2: int = 40) -> DataFrame:
    """Entries added or removed between two versions of each log."""
    return audit.version_diff(_changes(spark, data_dir), v1, v2)


def audit_delete_client(spark: SparkSession, data_dir: str, client: str = "client_alder",
                        run_ts=None, store_path: str | None = None) -> DataFrame:
    """Logically delete a client's current entries as one new version per log, and commit it.

    The change table is loaded into an :class:`~cloakwork.operators.audit.AuditStore`
    (a fresh one unless ``store_path`` names an existing store) and the new rows
    are appended there.  Returns the committed rows.
    """
    return _store(spark, data_dir, store_path).delete_client(client, run_timestamp(run_ts))


def audit_restore(spark: SparkSession, data_dir: str, version: int = 10, run_ts=None,
                  store_path: str | None = None) -> DataFrame:
    """Restore every log to its contents at ``version`` by committing one compensating version."""
    return _store(spark, data_dir, store_path).restore(version, run_timestamp(run_ts))


def outdated_masking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog table with the columns that today's rules name but its last logged masking did not, and the reverse."""
    return audit.masking_gaps(audit_coverage(spark, data_dir), _changes(spark, data_dir))


def _store(spark: SparkSession, data_dir: str, store_path: str | None) -> audit.AuditStore:
    """The named store, or a new one loaded with the folder's change table."""
    if store_path:
        return audit.AuditStore(spark, store_path)
    return audit.AuditStore.create(spark, _changes(spark, data_dir))


def audit_compaction(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write an audit store's current generations to a new store and report what was retired per log.

    A log's current generation is its greatest one; a log whose greatest generation was
    dropped has none.  The old store is left as it is and the new one counts only once
    committed, so a stop leaves one of them whole.
    """
    stored = read_table(spark, data_dir, "audit_generations")
    rows = stored.dropDuplicates(["log_name", "generation", "entry_id", "version"])
    sizes = rows.groupBy("log_name", "generation").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("operation") == "DROP").alias("dropped")).checkpoint()
    last = sizes.groupBy("log_name").agg(F.max(F.struct("generation", "dropped")).alias("last")).select(
        "log_name", F.when(~F.col("last.dropped"), F.col("last.generation")).alias("current_generation"))
    current = last.where("current_generation is not null").withColumnRenamed("current_generation", "generation")
    compacted = CommittedTable(spark, output_path or new_run_dir(spark, "audit-compacted"), stored.schema)
    compacted.append(rows.join(sized_broadcast(current), ["log_name", "generation"], "left_semi").select(*stored.columns), None)
    kept = F.coalesce(F.col("generation") == F.col("current_generation"), F.lit(False))
    return sizes.join(last, "log_name").groupBy("log_name", "current_generation").agg(
        F.sum(F.when(kept, F.col("n")).otherwise(0)).alias("kept_rows"), F.sum(F.when(kept, 0).otherwise(F.col("n"))).alias("retired_rows"),
        F.count_if(~kept).alias("retired_generations"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

CURRENT_AUDIT_CONTENTS_SQL = f"WITH {snapshot_cte('current_contents')} SELECT * FROM current_contents"

AUDIT_CONTENTS_AT_VERSION_20_SQL = f"WITH {snapshot_cte('contents', '20')} SELECT * FROM contents"

AUDIT_CONTENTS_AT_JULY_2024_SQL = """
WITH commits AS (SELECT log_name, version, min(event_ts) AS commit_ts FROM audit_events GROUP BY ALL),
chosen AS (SELECT log_name, max(version) AS as_of FROM commits
           WHERE commit_ts <= TIMESTAMPTZ '2024-07-01 00:00:00+00' GROUP BY log_name)
SELECT log_name, entry_id, clientname, tablename, crf_columns_list FROM (
  SELECT a.*, row_number() OVER (PARTITION BY a.log_name, a.entry_id ORDER BY a.version DESC) AS rn
  FROM audit_events a JOIN chosen c ON a.log_name = c.log_name WHERE a.version <= c.as_of)
WHERE rn = 1 AND live"""

AUDIT_VERSION_HISTORY_SQL = """
SELECT log_name, version, max(operation) AS operation, min(event_ts) AS commit_ts,
       count(*) FILTER (WHERE live) AS rows_added, count(*) FILTER (WHERE NOT live) AS rows_removed
FROM (SELECT DISTINCT * FROM audit_events) GROUP BY log_name, version"""

AUDIT_PREVIOUS_VERSIONS_SQL = """
SELECT log_name, max(version) - 1 AS previous_version FROM audit_events GROUP BY log_name"""

AUDIT_LOG_SUMMARY_SQL = f"""
WITH {snapshot_cte('current_contents')},
sizes AS (SELECT log_name, count(*) AS n FROM current_contents GROUP BY log_name)
SELECT d.log_name, coalesce(s.n, 0) AS current_entries, count(*) AS change_rows,
       min(version) AS min_version, max(version) AS max_version,
       min(event_ts) AS first_commit_ts, max(event_ts) AS last_commit_ts
FROM (SELECT DISTINCT * FROM audit_events) d LEFT JOIN sizes s ON d.log_name = s.log_name
GROUP BY d.log_name, s.n"""

AUDIT_CHANGES_BETWEEN_VERSIONS_10_AND_40_SQL = f"""
WITH {snapshot_cte('v1', '10')}, {snapshot_cte('v2', '40')}
SELECT coalesce(v1.log_name, v2.log_name) AS log_name, coalesce(v1.entry_id, v2.entry_id) AS entry_id,
       CASE WHEN v1.entry_id IS NULL THEN 'added' ELSE 'removed' END AS change
FROM v1 FULL OUTER JOIN v2 ON v1.log_name = v2.log_name AND v1.entry_id = v2.entry_id
WHERE v1.entry_id IS NULL OR v2.entry_id IS NULL"""

OUTDATED_MASKINGS_SQL = f"""
WITH covered AS ({CATALOG_COVERAGE_SQL}), {snapshot_cte('current_contents')},
written AS (SELECT log_name, entry_id, max(event_ts) AS ts FROM audit_events WHERE operation = 'WRITE' GROUP BY ALL),
maskings AS (SELECT c.tablename, w.ts, c.crf_columns_list FROM current_contents c
             JOIN written w ON c.log_name = w.log_name AND c.entry_id = w.entry_id),
latest AS (SELECT tablename, max(ts) AS ts FROM maskings GROUP BY tablename),
masked AS (SELECT DISTINCT m.tablename, lower(trim(u.name)) AS name
           FROM maskings m JOIN latest l ON m.tablename = l.tablename AND m.ts = l.ts, unnest(m.crf_columns_list) u(name)),
ruled AS (SELECT DISTINCT c.tablename, lower(trim(u.name)) AS name FROM covered c, unnest(c.crf_columns_list) u(name)),
missing AS (SELECT tablename, list(name ORDER BY name) AS names FROM (FROM ruled EXCEPT FROM masked) WHERE name IS NOT NULL GROUP BY ALL),
extra AS (SELECT tablename, list(name ORDER BY name) AS names FROM (FROM masked EXCEPT FROM ruled) WHERE name IS NOT NULL GROUP BY ALL)
SELECT c.tablename, l.ts AS last_masked_ts, coalesce(m.names, CAST([] AS VARCHAR[])) AS not_masked,
       coalesce(e.names, CAST([] AS VARCHAR[])) AS no_longer_ruled
FROM covered c LEFT JOIN latest l ON c.tablename = l.tablename
LEFT JOIN missing m ON c.tablename = m.tablename LEFT JOIN extra e ON c.tablename = e.tablename"""

RETIRED_AUDIT_GENERATIONS_SQL = """
WITH r AS (SELECT DISTINCT log_name, generation, entry_id, version, operation FROM audit_generations),
g AS (SELECT log_name, generation, count(*) AS n, bool_or(operation = 'DROP') AS dropped FROM r GROUP BY ALL),
c AS (SELECT *, generation = max(generation) OVER (PARTITION BY log_name) AND NOT dropped AS kept FROM g)
SELECT log_name, max(generation) FILTER (WHERE kept) AS current_generation,
       CAST(coalesce(sum(n) FILTER (WHERE kept), 0) AS BIGINT) AS kept_rows,
       CAST(coalesce(sum(n) FILTER (WHERE NOT kept), 0) AS BIGINT) AS retired_rows,
       count(*) FILTER (WHERE NOT kept) AS retired_generations
FROM c GROUP BY log_name"""

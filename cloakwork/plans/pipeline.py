"""Masking runs that write: catalog runs, resumable runs, exports, incremental intake, merges.

Write discipline, used throughout:

* nothing is rewritten in place: a rerun writes a new attempt folder and a small
  commit-marker table says which attempt counts, so readers never see half a table
  and no earlier output is ever deleted;
* audit rows are appended after the writes they describe, with entry ids derived
  from the run, so a retry appends only what is missing.

Routing and rule sets are configuration (a few rows), so deciding *which* tables a
run writes happens on the driver; the masking itself is one projection per table.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cloakwork.functions import masks
from cloakwork.operators import audit, claims, routing, rules
from cloakwork.plans import run_timestamp
from cloakwork.plans.sql_parts import (CATALOG_CTE, LATEST_MEMBERS_CTE, hmac_sql, shift_sql,
                                       strict_claims_sql)
from cloakwork.session import new_run_dir, work_root
from cloakwork.sources import config
from cloakwork.sources.tables import CommittedTable, bounded_rows, read_parquet_or_empty, read_table, sized_broadcast, write_together

#: Catalog names whose data is present, and the table holding it.
DATA_BINDINGS = {"mbr_History": "member_history", "clm_History": "claim_history"}
AUDIT_LOG = "LogEvents"
DEFAULT_KEY = "abc"


def _routed_audit_rows(spark: SparkSession, data_dir: str, run_ts) -> tuple[DataFrame, DataFrame]:
    entries = config.load_table_catalog(read_table(spark, data_dir, "table_catalog"))
    families = read_table(spark, data_dir, "family_markers")
    rule_sets = config.load_rule_sets(read_table(spark, data_dir, "field_rules"))
    routed = routing.route_substring(entries, families)
    empty = F.array().cast("array<string>")
    rows = routed.join(routing.family_columns(rule_sets), "family", "left").select(
        "clientname", "tablename", "family",
        F.coalesce("crf_columns_list", empty).alias("crf_columns_list"),
        F.lit(run_ts).cast("timestamp").alias("audit_ts"),
        "run_order",
    )
    return rows, rule_sets


def _bound_rows(routed: DataFrame, bindings: dict[str, str]) -> list:
    """Routed rows of the names bound to data; the rest of the catalog stays on the cluster."""
    return bounded_rows(routed.where(F.col("tablename").isin(*bindings)).select("tablename", "family", "run_order"))


def _bound_plan(routed_rows: list) -> dict[str, list[str]]:
    """Bound table name -> its families in run order."""
    plan: dict[str, list[tuple[int, str]]] = {}
    for r in routed_rows:
        plan.setdefault(r.tablename, []).append((r.run_order, r.family))
    return {t: [f for _, f in sorted(fams)] for t, fams in plan.items()}


def deidentify_catalog_run(spark: SparkSession, data_dir: str, run_ts=None, output_path: str | None = None,
                           bindings: dict[str, str] = DATA_BINDINGS) -> DataFrame:
    """Route the catalog, mask bound tables with the legacy rules, write them, and audit.

    ``bindings`` says which catalog names have data, and in which table.
    One audit row per routed (table, family), also for names without data, is
    appended to the run's audit log as one version.  Returns those rows.
    """
    ts = run_timestamp(run_ts)
    root = output_path or new_run_dir(spark, "catalog-run")
    audit_rows, rule_sets = _routed_audit_rows(spark, data_dir, ts)
    routed, writes = _bound_rows(audit_rows, bindings), {}
    for table, fams in _bound_plan(routed).items():
        masked = read_table(spark, data_dir, bindings[table])
        for fam in fams:
            masked = rules.apply_rules_compat(masked, rules.family_rules(rule_sets, fam))
        writes[f"{root}/tables/{table}"] = masked
    write_together(writes)
    result = audit_rows.drop("run_order")
    audit.AuditStore(spark, f"{root}/audit").append(AUDIT_LOG, result, ts)
    return result


def _strict_validity(spark: SparkSession, data_dir: str, routed: list, bindings: dict[str, str]) -> tuple[dict, list]:
    """Per family: valid or not, checked against every bound table it routes to."""
    field_rules = read_table(spark, data_dir, "field_rules")
    families = sorted({r.family for r in routed})
    valid: dict[str, bool] = {}
    problems: list[tuple] = []
    for fam in families:
        lines = rules.family_lines(field_rules, fam)
        bound = sorted({r.tablename for r in routed if r.family == fam})
        found = list(rules.check_rules_strict(None, lines)[1])
        for table in bound:
            columns = read_table(spark, data_dir, bindings[table]).columns
            found += [p for p in rules.check_rules_strict(columns, lines)[1] if p.status == "missing_field"]
        valid[fam] = not found
        problems += [(fam, p.line_no, p.field_name, p.status) for p in found]
    return valid, problems


def deidentify_catalog_strict(spark: SparkSession, data_dir: str, run_ts=None, key: str = DEFAULT_KEY, output_path: str | None = None,
                              bindings: dict[str, str] = DATA_BINDINGS) -> DataFrame:
    """Catalog run in the strict profile: check every rule, write only valid bound tables.

    Status per routed (table, family): ``written`` (bound, all its families valid),
    ``rejected`` (bound, some family invalid) or ``unbound``.  The offending rules
    are written to ``<run>/problems``; audit rows are appended for written tables only.
    """
    ts = run_timestamp(run_ts)
    root = output_path or new_run_dir(spark, "catalog-strict")
    audit_rows, _ = _routed_audit_rows(spark, data_dir, ts)
    routed = _bound_rows(audit_rows, bindings)
    valid, problems = _strict_validity(spark, data_dir, routed, bindings)
    spark.createDataFrame(problems, "family string, line_no int, field_name string, status string") \
        .write.mode("errorifexists").parquet(f"{root}/problems")
    field_rules = read_table(spark, data_dir, "field_rules")
    status, writes = {}, {}
    for table, fams in _bound_plan(routed).items():
        ok = all(valid[f] for f in fams)
        status[table] = "written" if ok else "rejected"
        if ok:  # every family was checked before this first write
            lines = rules.merge_rule_lines([rules.family_lines(field_rules, fam) for fam in fams])
            writes[f"{root}/tables/{table}"] = rules.apply_rules_strict(read_table(spark, data_dir, bindings[table]), lines, key)
    write_together(writes)
    labels = spark.createDataFrame(list(status.items()), "tablename string, status string")
    result = audit_rows.join(labels, "tablename", "left").select(
        "clientname", "tablename", "family",
        F.coalesce("status", F.lit("unbound")).alias("status"),
        "crf_columns_list",
    )
    written = result.where(F.col("status") == "written")
    if status and any(s == "written" for s in status.values()):
        audit.AuditStore(spark, f"{root}/audit").append(AUDIT_LOG, written, ts)
    return result.select("clientname", "tablename", "family", "status")


#: Person columns that the report over chosen tables shows after masking.
PERSON_COLUMNS = ["member_id", "firstname", "lastname", "gender", "dept", "salary", "email", "phone", "sin", "ipaddress", "url"]


def deidentify_chosen_tables(catalog: DataFrame, field_rules: DataFrame, families: DataFrame, tables: dict[str, DataFrame],
                             row_time: dict[str, str], key: str = DEFAULT_KEY, run_ts=None,
                             output_path: str | None = None) -> DataFrame:
    """Mask the data given for catalog names, each column once, and show the written person columns.

    ``tables`` maps catalog names to their data and ``row_time`` to the column that dates
    its rows.  All rule sets that reach a name are merged; a rule for a column that the
    table lacks stops the run before anything is written.  Names that no family reaches
    are left out.  One audit row is appended per written table and family.
    """
    spark = catalog.sparkSession
    ts, root = run_timestamp(run_ts), output_path or new_run_dir(spark, "chosen-tables")
    routed = routing.route_substring(config.load_table_catalog(catalog).where(F.col("tablename").isin(*tables)), families)
    plan = _bound_plan(bounded_rows(routed))
    masked = {
        name: rules.apply_rules_strict(tables[name], rules.merge_rule_lines([rules.family_lines(field_rules, f) for f in reached]), key)
        for name, reached in plan.items()}
    # A catalog name need not be a valid folder name.
    write_together({f"{root}/tables/{i}": rows for i, rows in enumerate(masked.values())})
    columns = routing.family_columns(config.load_rule_sets(field_rules))
    audit.AuditStore(spark, f"{root}/audit").append(AUDIT_LOG, routed.join(columns, "family", "left").select(
        "clientname", "tablename", F.coalesce("crf_columns_list", F.array().cast("array<string>")).alias("crf_columns_list")), ts)
    shown = spark.createDataFrame([], "tablename string, row_ts timestamp, " + ", ".join(f"{c} string" for c in PERSON_COLUMNS))
    for i, (name, rows) in enumerate(masked.items()):
        written = spark.read.schema(rows.schema).parquet(f"{root}/tables/{i}")
        shown = shown.unionByName(written.select(
            F.lit(name).alias("tablename"), F.col(row_time[name]).alias("row_ts"), *(F.col(c).cast("string").alias(c) for c in PERSON_COLUMNS)))
    clients = sized_broadcast(routed.select("tablename", "clientname").distinct())
    return shown.join(clients, "tablename").select("tablename", "clientname", "row_ts", *PERSON_COLUMNS)


def _entry_id_column(run_id: str):
    """Entry id of a catalog run's audit row: depends only on run, table and family."""
    return F.substring(F.sha2(F.concat_ws("\x1f", F.lit(run_id), F.col("tablename"), F.col("family")), 256), 1, 32)


_COMMIT_SCHEMA = StructType([StructField("tablename", StringType()), StructField("path", StringType())])


def resume_catalog_run(spark: SparkSession, data_dir: str, run_id: str | None = None, run_ts=None,
                       output_path: str | None = None, max_steps: int | None = None,
                       bindings: dict[str, str] = DATA_BINDINGS) -> DataFrame:
    """A catalog run that can stop anywhere and be rerun under the same ``run_id``.

    The first attempt stores the audit rows it is going to log, so later changes of the
    configuration do not alter them.  Steps, in order: write each bound masked table (to a fresh attempt folder, then
    record it in ``<run>/commits``), then append the audit rows not yet logged.
    A rerun skips committed tables and logged entries, so the end state equals one
    uninterrupted run.  ``max_steps`` stops after that many steps.  Returns the
    run's logged audit rows with their entry ids.  Without a ``run_id`` the run is
    named after ``data_dir``, so reruns over the same folder resume the same run.
    """
    run_id = run_id or "catalog-run-" + hashlib.sha256(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    root = output_path or f"{work_root(spark)}/cloakwork/catalog-runs/{run_id}"
    store = audit.AuditStore(spark, f"{root}/audit")
    logged = store.changes().where(F.col("log_name") == AUDIT_LOG).select(
        "entry_id", F.col("event_ts").alias("logged_ts"))
    first_ts = logged.agg(F.min("logged_ts")).first()[0]
    ts = first_ts or run_timestamp(run_ts)
    audit_rows, rule_sets = _routed_audit_rows(spark, data_dir, ts)
    audit_rows = audit_rows.withColumn("entry_id", _entry_id_column(run_id))
    planned = CommittedTable(spark, f"{root}/plan", audit_rows.schema)
    if planned.commits().isEmpty():
        planned.append(audit_rows, run_id)
    audit_rows = planned.read()
    routed = _bound_rows(audit_rows, bindings)
    steps = 0

    def budget_left() -> bool:
        return max_steps is None or steps < max_steps

    committed = {r.tablename for r in bounded_rows(
        read_parquet_or_empty(spark, f"{root}/commits", _COMMIT_SCHEMA).select("tablename"))}
    for table, fams in _bound_plan(routed).items():
        if table in committed:
            continue
        if not budget_left():
            break
        masked = read_table(spark, data_dir, bindings[table])
        for fam in fams:
            masked = rules.apply_rules_compat(masked, rules.family_rules(rule_sets, fam))
        attempt = f"{root}/tables/{table}/attempt={uuid.uuid4().hex}"
        masked.write.mode("errorifexists").parquet(attempt)
        spark.createDataFrame([(table, attempt)], _COMMIT_SCHEMA).write.mode("append").parquet(f"{root}/commits")
        committed.add(table)
        steps += 1
    all_written = all(t in committed for t in _bound_plan(routed))
    if all_written and budget_left():
        store.append_missing(AUDIT_LOG, audit_rows, ts)
    logged = store.changes().where(F.col("log_name") == AUDIT_LOG).select(
        "entry_id", F.col("event_ts").alias("logged_ts"))
    return audit_rows.join(logged, "entry_id", "inner").select(
        "entry_id", "clientname", "tablename", "family", "crf_columns_list",
        F.col("logged_ts").alias("audit_ts"))


def committed_table(spark: SparkSession, root: str, tablename: str) -> DataFrame:
    """The committed attempt of a table written by :func:`resume_catalog_run`."""
    rows = read_parquet_or_empty(spark, f"{root}/commits", _COMMIT_SCHEMA).where(
        F.col("tablename") == tablename).select("path").collect()
    if not rows:
        raise ValueError(f"{tablename!r} has no committed write under {root}")
    return spark.read.parquet(rows[0].path)



# --------------------------------------------------------------------------- export

EXPORT_TABLE = "clm_History"


def masked_export_by_client(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY,
                            output_path: str | None = None, max_records_per_file: int = 1_000_000) -> DataFrame:
    """Write strictly masked claims under client / table / service-month folders and count them.

    Rewriting a folder replaces its contents (dynamic partition overwrite); folders
    not in the new data are left alone.  Rows are rebalanced by folder before the
    write: AQE sizes the write tasks to the advisory partition size, splitting a
    hot client-month over several tasks and merging small ones, so each folder
    gets a few well-sized files instead of one per input task.  Files are also
    capped at ``max_records_per_file`` rows.
    """
    path = output_path or new_run_dir(spark, "export")
    data = read_table(spark, data_dir, "claim_history")
    lines = rules.family_lines(read_table(spark, data_dir, "field_rules"), "clm")
    masked = rules.apply_rules_strict(data, lines, key)
    entries = config.load_table_catalog(read_table(spark, data_dir, "table_catalog"))
    client_rows = bounded_rows(entries.where(F.col("tablename") == EXPORT_TABLE).select("clientname"), 1)
    client = client_rows[0].clientname if client_rows else None
    out = masked.withColumns({
        "clientname": F.lit(client).cast("string"),
        "tablename": F.lit(EXPORT_TABLE),
        "service_month": F.date_format("service_date", "yyyy-MM"),
    })
    out = out.hint("rebalance", "clientname", "tablename", "service_month")
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("clientname", "tablename", "service_month").parquet(path))
    months = out.select("service_month").distinct()  # other folders are left from earlier runs
    written = spark.read.schema(out.schema).parquet(path).where(
        F.col("clientname").eqNullSafe(F.lit(client)) & (F.col("tablename") == EXPORT_TABLE)).join(
        sized_broadcast(months), "service_month", "left_semi")
    # The report is fixed now: a later rewrite of the same folders must not change it.
    return written.groupBy("clientname", "tablename", "service_month").agg(
        F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)


# --------------------------------------------------------------------------- incremental intake

def mask_claims_incremental(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY,
                            output_path: str | None = None, batches_per_commit: int = 128,
                            max_commits: int | None = None) -> DataFrame:
    """Mask claims intake batch by batch into a masked table, resuming after the last committed batch.

    Each commit appends whole batches (at most ``batches_per_commit``) and the last
    batch's number in one step, so a stop at any point, inside a write too, neither
    loses nor repeats rows.  ``max_commits`` stops early.  Returns the masked table.
    """
    path = output_path or new_run_dir(spark, "masked-claims")
    data = read_table(spark, data_dir, "claim_history")
    lines = rules.family_lines(read_table(spark, data_dir, "field_rules"), "clm")
    schema = rules.apply_rules_strict(data, lines, key).schema
    masked_table = CommittedTable(spark, path, schema, "high_water bigint")
    high_water = masked_table.commits().agg(F.max("high_water")).first()[0]
    for cut in _commit_cuts(data, high_water, batches_per_commit)[:max_commits]:
        chunk = data.where(F.col("batch_id") <= F.lit(cut))
        if high_water is not None:
            chunk = chunk.where(F.col("batch_id") > F.lit(high_water))
        masked_table.append(rules.apply_rules_strict(chunk, lines, key), cut)
        high_water = cut
    return masked_table.read()


def _commit_cuts(data: DataFrame, high_water: int | None, batches_per_commit: int) -> list[int]:
    """The last batch of every commit still to come, from one scan of the batch numbers."""
    pending = data.select("batch_id").distinct()
    if high_water is not None:
        pending = pending.where(F.col("batch_id") > F.lit(high_water))
    numbered = pending.withColumn("commit", F.floor((F.row_number().over(Window.orderBy("batch_id")) - 1) / batches_per_commit))
    return [r.cut for r in numbered.groupBy("commit").agg(F.max("batch_id").alias("cut")).orderBy("cut").collect()]


# --------------------------------------------------------------------------- latest masked members

MEMBER_COLUMNS = ["member_token", "record_ts", "gender", "dept", "salary", "email", "phone", "ipaddress"]


def mask_member_records(history: DataFrame, key: str) -> DataFrame:
    """Member records with identifiers replaced: token, digests, keyed phone, shifted address."""
    return history.select(
        masks.hmac_sha256(F.col("member_id"), key).alias("member_token"),
        "record_ts", "gender", "dept", "salary",
        masks.digest_hex("email").alias("email"),
        masks.hmac_sha256(F.col("phone"), key).alias("phone"),
        masks.shift("ipaddress").alias("ipaddress"),
    )


class MaskedMemberTable:
    """One row per member (by token) holding its latest masked record, maintained by merges.

    Storage is append-only: a merge appends the rows that are new or newer than the
    stored ones, and reading keeps the latest row per token.  The result does not
    depend on how history is split into loads.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = DEFAULT_KEY):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key

    def _stored(self, schema) -> DataFrame:
        return read_parquet_or_empty(self.spark, self.path, schema)

    def merge(self, history: DataFrame) -> int:
        """Insert new members and newer records from ``history``; returns rows appended."""
        incoming = mask_member_records(claims.latest_members(history), self.key)
        stored = self._stored(incoming.schema).groupBy("member_token").agg(F.max("record_ts").alias("_stored_ts"))
        newer = (incoming.join(stored, "member_token", "left")
                 .where(F.col("_stored_ts").isNull() | (F.col("record_ts") > F.col("_stored_ts")))
                 .drop("_stored_ts").checkpoint(eager=True))
        count = newer.count()
        if count:
            newer.write.mode("append").parquet(self.path)
        return count

    def current(self) -> DataFrame:
        schema = mask_member_records(
            self.spark.createDataFrame([], "member_id bigint, record_ts timestamp, gender string, dept string, "
                                           "salary bigint, email string, phone string, ipaddress string"),
            self.key).schema
        return claims.latest_per_key(self._stored(schema), ["member_token"], "record_ts").select(*MEMBER_COLUMNS)


def member_latest_masked(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY,
                         table_path: str | None = None) -> DataFrame:
    """Merge all member history into the masked latest-member table and return it."""
    table = MaskedMemberTable(spark, table_path or new_run_dir(spark, "member-latest"), key)
    table.merge(read_table(spark, data_dir, "member_history"))
    return table.current()


# --------------------------------------------------------------------------- reference SQL (DuckDB)

EXPORTED_ROWS_PER_FOLDER_SQL = f"""
WITH {CATALOG_CTE}
SELECT (SELECT clientname FROM catalog WHERE tablename = 'clm_History') AS clientname,
       'clm_History' AS tablename, strftime(service_date, '%Y-%m') AS service_month, count(*) AS rows
FROM claim_history GROUP BY service_month"""

STRICT_MASKED_CLAIMS_SQL = strict_claims_sql()

LATEST_MASKED_MEMBERS_SQL = f"""
WITH {LATEST_MEMBERS_CTE}
SELECT {hmac_sql('member_id')} AS member_token, record_ts, gender, dept, salary,
       md5(email || email) AS email, {hmac_sql('phone')} AS phone, {shift_sql('ipaddress')} AS ipaddress
FROM latest_members"""

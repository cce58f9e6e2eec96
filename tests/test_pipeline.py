"""Runs that write: resumable catalog runs, incremental masking, merges, exports, catalog runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cloakwork.operators import audit
from cloakwork.plans import pipeline, rules
from cloakwork.session import new_run_dir
from cloakwork.sources.tables import read_table
from tests.helpers import normalised_rows

RUN_TS = dt.datetime(2024, 5, 1, 12, 0, tzinfo=dt.timezone.utc)


def _audit_rows(df):
    return normalised_rows(df.drop("audit_ts").collect())


def _tables(spark, root):
    return {t: normalised_rows(pipeline.committed_table(spark, root, t).collect())
            for t in pipeline.DATA_BINDINGS}


def test_resume_after_any_stop_equals_one_uninterrupted_run(spark, sf0001):
    clean_root = new_run_dir(spark, "resume-test")
    complete = pipeline.resume_catalog_run(spark, sf0001, run_id="r1", run_ts=RUN_TS, output_path=clean_root)
    expected_rows, expected_tables = _audit_rows(complete), _tables(spark, clean_root)
    log_rows = audit.AuditStore(spark, f"{clean_root}/audit").changes().count()
    assert log_rows == len(expected_rows)
    for stop_after in range(0, 4):
        root = new_run_dir(spark, "resume-test")
        pipeline.resume_catalog_run(spark, sf0001, run_id="r1", run_ts=RUN_TS, output_path=root,
                                    max_steps=stop_after)
        rerun = pipeline.resume_catalog_run(spark, sf0001, run_id="r1", run_ts=RUN_TS, output_path=root)
        assert _audit_rows(rerun) == expected_rows
        assert _tables(spark, root) == expected_tables
        assert audit.AuditStore(spark, f"{root}/audit").changes().count() == log_rows
    # A rerun after a complete run changes nothing.
    again = pipeline.resume_catalog_run(spark, sf0001, run_id="r1", output_path=clean_root)
    assert _audit_rows(again) == expected_rows
    assert audit.AuditStore(spark, f"{clean_root}/audit").changes().count() == log_rows


def test_incremental_masking_resumes_without_loss_or_duplicates(spark, sf0001):
    full = rules.apply_rules_strict(spark, sf0001)
    path = new_run_dir(spark, "incremental-test")
    pipeline.mask_claims_incremental(spark, sf0001, output_path=path, batches_per_commit=50, max_commits=1)
    partial = pipeline.mask_claims_incremental(spark, sf0001, output_path=path, max_commits=0).count()
    assert 0 < partial < full.count()
    # A write that stopped before its commit row: its last batches are there, the mark is not.
    full.orderBy(F.desc("batch_id")).limit(20).write.parquet(f"{path}/rows/commit=c-stopped")
    done = pipeline.mask_claims_incremental(spark, sf0001, output_path=path, batches_per_commit=50)
    assert normalised_rows(done.collect()) == normalised_rows(full.collect())


def test_member_merge_does_not_depend_on_the_split(spark, sf0001):
    history = read_table(spark, sf0001, "member_history")
    one = pipeline.MaskedMemberTable(spark, new_run_dir(spark, "merge-test"))
    one.merge(history)
    split = pipeline.MaskedMemberTable(spark, new_run_dir(spark, "merge-test"))
    cut = history.agg(F.percentile_approx("record_ts", 0.5)).first()[0]
    split.merge(history.where(F.col("record_ts") > cut))   # later records first
    split.merge(history.where(F.col("record_ts") <= cut))
    split.merge(history)                                    # and everything again
    assert normalised_rows(split.current().collect()) == normalised_rows(one.current().collect())
    assert one.current().count() == history.select("member_id").distinct().count()


def test_export_rewrite_replaces_folders(spark, sf0001):
    path = new_run_dir(spark, "export-test")
    first = pipeline.masked_export_by_client(spark, sf0001, output_path=path)
    second = pipeline.masked_export_by_client(spark, sf0001, output_path=path)
    assert normalised_rows(first.collect()) == normalised_rows(second.collect())
    assert sum(r.rows for r in second.collect()) == read_table(spark, sf0001, "claim_history").count()


def test_export_reports_only_the_folders_it_wrote(spark, sf0001):
    path, january = new_run_dir(spark, "export-test"), new_run_dir(spark, "january")
    whole = pipeline.masked_export_by_client(spark, sf0001, output_path=path).collect()
    for name in ("field_rules", "table_catalog"):
        read_table(spark, sf0001, name).write.parquet(f"{january}/{name}.parquet")
    claims = read_table(spark, sf0001, "claim_history").where("month(service_date) = 1")
    claims.write.parquet(f"{january}/claim_history.parquet")
    report = pipeline.masked_export_by_client(spark, january, output_path=path).collect()
    assert [(r.service_month, r.rows) for r in report] == [("2024-01", claims.count())]
    assert spark.read.parquet(path).count() == sum(r.rows for r in whole)


def test_catalog_run_writes_bound_tables_and_audits_every_route(spark, sf0001):
    root = new_run_dir(spark, "catalog-test")
    out = pipeline.deidentify_catalog_run(spark, sf0001, run_ts=RUN_TS, output_path=root)
    members = spark.read.parquet(f"{root}/tables/mbr_History")
    assert members.count() == read_table(spark, sf0001, "member_history").count()
    assert "Hashed_urlipaddress" in members.columns
    logged = audit.AuditStore(spark, f"{root}/audit").changes()
    assert logged.count() == out.count()
    assert {r.version for r in logged.collect()} == {0}


def test_strict_run_writes_only_valid_tables(spark, sf0001):
    root = new_run_dir(spark, "strict-test")
    status = {(r.tablename, r.family): r.status
              for r in pipeline.deidentify_catalog_strict(spark, sf0001, run_ts=RUN_TS, output_path=root).collect()}
    assert status[("clm_History", "clm")] == "written"
    assert status[("mbr_History", "mbr")] == "rejected"
    assert spark.read.parquet(f"{root}/tables/clm_History").count() == \
        read_table(spark, sf0001, "claim_history").count()
    with pytest.raises(Exception):
        spark.read.parquet(f"{root}/tables/mbr_History").count()
    problems = spark.read.parquet(f"{root}/problems")
    assert problems.where(F.col("family") == "mbr").count() > 0
    logged = audit.AuditStore(spark, f"{root}/audit").changes()
    assert {r.tablename for r in logged.collect()} == {"clm_History"}

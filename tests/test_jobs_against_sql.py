"""Every job with reference SQL returns exactly what the SQL returns over the same tables."""

from __future__ import annotations

import pytest

from cloakwork.plans import analytics, audit, masking, pipeline, releases, rules
from tests.helpers import assert_matches_sql, plan_text

CASES = [
    (masking.mask_substitute, masking.SUBSTITUTED_DEPARTMENTS_SQL),
    (masking.mask_substitute_table, masking.TABLE_SUBSTITUTED_DEPARTMENTS_SQL),
    (masking.mask_nullify, masking.NULLIFIED_CLAIM_COLUMNS_SQL),
    (masking.mask_shift, masking.SHIFTED_MEMBER_COLUMNS_SQL),
    (masking.mask_base64, masking.BASE64_URLS_SQL),
    (masking.mask_digest_hex, masking.DIGESTED_EMAILS_SQL),
    (masking.mask_hmac_md5, masking.PHONE_TOKENS_MD5_SQL),
    (masking.mask_hmac_sha256, masking.MEMBER_TOKENS_SHA256_SQL),
    (rules.load_table_catalog, rules.TABLE_CATALOG_SQL),
    (rules.load_rule_sets, rules.RULE_SETS_SQL),
    (rules.client_list, rules.CLIENT_VALUES_SQL),
    (rules.catalog_conflicts, rules.CATALOG_CONFLICTS_SQL),
    (rules.rule_matrix, rules.RULE_MATRIX_SQL),
    (rules.route_tables_substring, rules.SUBSTRING_ROUTES_SQL),
    (rules.route_tables_exact, rules.EXACT_ROUTES_SQL),
    (rules.client_lookup, rules.AUDITED_TABLE_CLIENTS_SQL),
    (rules.audit_coverage, rules.CATALOG_COVERAGE_SQL),
    (rules.apply_rules_strict, rules.STRICT_MASKED_CLAIMS_SQL),
    (audit.audit_log_scan, audit.CURRENT_AUDIT_CONTENTS_SQL),
    (audit.audit_as_of, audit.AUDIT_CONTENTS_AT_VERSION_20_SQL),
    (audit.audit_as_of_time, audit.AUDIT_CONTENTS_AT_JULY_2024_SQL),
    (audit.audit_history, audit.AUDIT_VERSION_HISTORY_SQL),
    (audit.audit_previous_version, audit.AUDIT_PREVIOUS_VERSIONS_SQL),
    (audit.audit_summary, audit.AUDIT_LOG_SUMMARY_SQL),
    (audit.audit_version_diff, audit.AUDIT_CHANGES_BETWEEN_VERSIONS_10_AND_40_SQL),
    (audit.audit_compaction, audit.RETIRED_AUDIT_GENERATIONS_SQL),
    (audit.outdated_masking_report, audit.OUTDATED_MASKINGS_SQL),
    (releases.singling_out_report, releases.SINGLED_OUT_MEMBERS_SQL),
    (releases.k_anonymous_release, releases.COARSENED_MEMBERS_SQL),
    (releases.masked_test_subset, releases.CLAIMS_OF_CHOSEN_MEMBERS_SQL),
    (releases.member_timeline_release, releases.MOVED_MEMBER_TIMELINES_SQL),
    (analytics.claims_latest_version, analytics.LATEST_CLAIM_VERSIONS_SQL),
    (analytics.late_claims_report, analytics.LATE_CLAIMS_BY_SERVICE_MONTH_SQL),
    (analytics.top_members_by_claims, analytics.TOP_TEN_MEMBERS_BY_CLAIMS_SQL),
    (analytics.k_anonymity_report, analytics.K_ANONYMITY_GROUPS_SQL),
    (analytics.local_time, analytics.CENTRAL_TIME_ARRIVALS_SQL),
    (analytics.like_filter, analytics.FIRST_NAMES_LIKE_RA_SQL),
    (analytics.daily_claim_totals, analytics.DAILY_CLAIM_TOTALS_SQL),
    (analytics.masked_member_claim_spend, analytics.MEMBER_CLAIM_SPEND_SQL),
    (analytics.masked_claim_member_join, analytics.CLAIM_MEMBER_TOKEN_JOIN_SQL),
    (analytics.masked_customer_spend, analytics.CUSTOMER_SPEND_SQL),
    (analytics.token_vault_build, analytics.MEMBER_TOKEN_VAULT_SQL),
    (analytics.reidentify_claims, analytics.REIDENTIFIED_CLAIMS_SQL),
    (analytics.error_annotation_compat, analytics.ERROR_TEXT_COMPAT_SQL),
    (analytics.error_annotation_strict, analytics.ERROR_TEXT_STRICT_SQL),
    (analytics.error_rate_by_column, analytics.ERROR_RATES_SQL),
    (analytics.validate_and_quarantine, analytics.QUARANTINE_SPLIT_SQL),
    (analytics.row_index, analytics.MEMBER_RECORD_NUMBERS_SQL),
    (analytics.positional_join, analytics.CLAIMS_PAIRED_WITH_MEMBER_RECORDS_SQL),
    (pipeline.masked_export_by_client, pipeline.EXPORTED_ROWS_PER_FOLDER_SQL),
    (pipeline.mask_claims_incremental, pipeline.STRICT_MASKED_CLAIMS_SQL),
    (pipeline.member_latest_masked, pipeline.LATEST_MASKED_MEMBERS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job, sql", [
    (analytics.local_time, analytics.CENTRAL_TIME_ARRIVALS_SQL),
    (analytics.late_claims_report, analytics.LATE_CLAIMS_BY_SERVICE_MONTH_SQL),
    (analytics.daily_claim_totals, analytics.DAILY_CLAIM_TOTALS_SQL),
    (audit.audit_as_of_time, audit.AUDIT_CONTENTS_AT_JULY_2024_SQL),
], ids=["local_time", "late_claims_report", "daily_claim_totals", "audit_as_of_time"])
def test_time_jobs_do_not_depend_on_the_session_zone(spark, sf001, job, sql):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_matches_sql(job(spark, sf001), sql, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_like_filter_reaches_the_scan_and_prunes_columns(spark, sf001):
    plan = plan_text(analytics.like_filter(spark, sf001))
    assert "PushedFilters: [IsNotNull(firstname), StringContains(firstname,ra)]" in plan
    assert "ReadSchema: struct<claim_id:bigint,firstname:string,received_ts:timestamp>" in plan


def test_like_filter_takes_backslashes_literally(spark, sf001):
    assert analytics.like_filter(spark, sf001, pattern="%\\%").count() == 0
    named = spark.read.parquet(f"{sf001}/claim_history.parquet").where("firstname IS NOT NULL")
    assert analytics.like_filter(spark, sf001, pattern="%").count() == named.count()


def test_column_masks_read_only_their_columns(spark, sf001):
    plan = plan_text(masking.mask_hmac_md5(spark, sf001))
    assert "ReadSchema: struct<claim_id:bigint,phone:string,received_ts:timestamp>" in plan
    assert "Exchange" not in plan


def test_latest_version_reduces_before_the_shuffle(spark, sf001):
    plan = plan_text(analytics.claims_latest_version(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2  # partial limit on the map side, final after the shuffle


def test_customer_spend_aggregates_orders_before_the_join(spark, sf001):
    plan = plan_text(analytics.masked_customer_spend(spark, sf001))
    assert "partial_count" in plan and "partial_sum" in plan
    assert "BatchEvalPython" not in plan

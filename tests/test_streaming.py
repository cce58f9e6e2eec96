"""Streaming intake: each stream restarted midway ends equal to its batch counterpart."""

from __future__ import annotations

from pyspark.sql import functions as F

from cloakwork.operators import claims, rules, validation
from cloakwork.session import new_run_dir
from cloakwork.sources.tables import read_table
from cloakwork.streaming import intake
from tests.helpers import normalised_rows


def _land_and_run(spark, table, start, drops=3):
    """Land ``table`` in several drops, restarting the stream after each from its checkpoint."""
    source = new_run_dir(spark, "stream-test-source")
    parts = table.randomSplit([1.0] * drops, seed=5)
    for part in parts:
        part.repartition(3).write.mode("append").parquet(source)
        intake.run_available(start(intake.read_intake(spark, source, table.schema, max_files_per_trigger=2)))


def test_mask_stream_writes_each_row_once(spark, sf0001):
    table = read_table(spark, sf0001, "claim_history")
    lines = rules.family_lines(read_table(spark, sf0001, "field_rules"), "clm")
    sink, ckpt = new_run_dir(spark, "sink"), new_run_dir(spark, "ckpt")
    _land_and_run(spark, table, lambda s: intake.mask_stream(s, lines, sink, ckpt))
    expected = rules.apply_rules_strict(table, lines)
    assert normalised_rows(spark.read.schema(expected.schema).parquet(sink).collect()) == \
        normalised_rows(expected.collect())


def test_dedupe_stream_emits_distinct_rows(spark, sf0001):
    table = read_table(spark, sf0001, "claim_history")
    sink, ckpt = new_run_dir(spark, "sink"), new_run_dir(spark, "ckpt")
    _land_and_run(spark, table, lambda s: intake.dedupe_stream(s, ["claim_id", "received_ts"], sink, ckpt))
    assert normalised_rows(spark.read.schema(table.schema).parquet(sink).collect()) == \
        normalised_rows(table.distinct().collect())


def test_dedupe_stream_with_bounded_lateness(spark, sf0001):
    table = read_table(spark, sf0001, "claim_history")
    sink, ckpt = new_run_dir(spark, "sink"), new_run_dir(spark, "ckpt")
    _land_and_run(spark, table, lambda s: intake.dedupe_stream(
        s, ["claim_id", "received_ts"], sink, ckpt, event_time="received_ts", max_lateness="1000 days"))
    assert normalised_rows(spark.read.schema(table.schema).parquet(sink).collect()) == \
        normalised_rows(table.distinct().collect())


def test_latest_claims_stream_matches_batch(spark, sf0001):
    table = read_table(spark, sf0001, "claim_history")
    store, ckpt = new_run_dir(spark, "latest"), new_run_dir(spark, "ckpt")
    _land_and_run(spark, table, lambda s: intake.latest_claims_stream(s, store, ckpt))
    assert normalised_rows(intake.read_latest_claims(spark, store, table.schema).collect()) == \
        normalised_rows(claims.latest_claims(table).collect())


def test_validate_stream_routes_each_row_once(spark, sf0001):
    table = read_table(spark, sf0001, "member_history")
    sink, ckpt = new_run_dir(spark, "sink"), new_run_dir(spark, "ckpt")
    _land_and_run(spark, table, lambda s: intake.validate_stream(s, sink, ckpt))
    got = intake.read_validated(spark, sink, table.schema.add("quarantined", "boolean"))
    cols = ["member_id", "record_ts", "quarantined", "error"]
    assert normalised_rows(got.select(*cols).collect()) == \
        normalised_rows(validation.classify(table).select(*cols).collect())


def test_daily_stream_counts_late_rows_in_their_day(spark, sf0001):
    table = read_table(spark, sf0001, "claim_history")
    store, ckpt = new_run_dir(spark, "daily"), new_run_dir(spark, "ckpt")
    _land_and_run(spark, table, lambda s: intake.daily_claims_stream(s, store, ckpt))
    got = intake.read_daily_totals(spark, store)
    assert normalised_rows(got.collect()) == normalised_rows(claims.daily_totals(table).collect())
    assert got.agg(F.sum("claims")).first()[0] == table.count()

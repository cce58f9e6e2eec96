"""Audit change tables: snapshots, time travel, history, delete, restore and the store."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cloakwork.operators import audit
from cloakwork.session import new_run_dir

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
PAYLOAD = {
    "e1": ("client_a", "mbr_History", ["Ipaddress", "lastname", "dept"]),
    "e2": ("client_a", "mbr_clm_link", ["Ipaddress", "lastname", "dept"]),
    "e3": ("client_b", "clm_History", ["salary", "firstname"]),
    "e4": ("client_a", "mbr_clm_link", ["salary", "firstname"]),
}


def _row(log, entry, version, operation, live, day):
    client, table, cols = PAYLOAD[entry]
    return (log, entry, version, operation, live, client, table, cols, T0 + dt.timedelta(days=day))


@pytest.fixture()
def changes(spark):
    """Versions 0-3 append e1..e4, 4 deletes client_a, 5 restores version 1 (plus a copy and a second log)."""
    rows = [
        _row("L", "e1", 0, "WRITE", True, 0), _row("L", "e2", 1, "WRITE", True, 1),
        _row("L", "e3", 2, "WRITE", True, 2), _row("L", "e4", 3, "WRITE", True, 3),
        _row("L", "e1", 4, "DELETE", False, 4), _row("L", "e2", 4, "DELETE", False, 4),
        _row("L", "e4", 4, "DELETE", False, 4),
        _row("L", "e1", 5, "RESTORE", True, 5), _row("L", "e2", 5, "RESTORE", True, 5),
        _row("L", "e3", 5, "RESTORE", False, 5),
        _row("L", "e3", 5, "RESTORE", False, 5),  # exact copy
        _row("l", "e1", 0, "WRITE", True, 0),     # a log whose name differs only in case
    ]
    return spark.createDataFrame(rows, audit.CHANGE_SCHEMA)


def _entries(df):
    return sorted((r.log_name, r.entry_id) for r in df.collect())


def test_snapshots_follow_the_versions(changes):
    assert _entries(audit.snapshot(changes)) == [("L", "e1"), ("L", "e2"), ("l", "e1")]
    assert _entries(audit.snapshot(changes, 3)) == [("L", "e1"), ("L", "e2"), ("L", "e3"), ("L", "e4"), ("l", "e1")]
    assert _entries(audit.snapshot(changes, 4)) == [("L", "e3"), ("l", "e1")]
    assert _entries(audit.snapshot(changes, 100)) == _entries(audit.snapshot(changes))


def test_time_travel_by_instant(changes):
    at = T0 + dt.timedelta(days=2, hours=1)
    assert _entries(audit.snapshot_at_time(changes, at)) == [("L", "e1"), ("L", "e2"), ("L", "e3"), ("l", "e1")]
    assert audit.snapshot_at_time(changes, T0 - dt.timedelta(days=1)).count() == 0


def test_history_counts_copies_once(changes):
    got = {(r.log_name, r.version): (r.operation, r.rows_added, r.rows_removed)
           for r in audit.history(changes).collect()}
    assert got[("L", 4)] == ("DELETE", 0, 3)
    assert got[("L", 5)] == ("RESTORE", 2, 1)
    assert len(got) == 7


def test_previous_version_and_summary(changes):
    prev = {r.log_name: r.previous_version for r in audit.previous_version(changes).collect()}
    assert prev == {"L": 4, "l": -1}
    summary = {r.log_name: (r.current_entries, r.change_rows, r.min_version, r.max_version)
               for r in audit.summary(changes).collect()}
    assert summary == {"L": (2, 10, 0, 5), "l": (1, 1, 0, 0)}


def test_version_diff(changes):
    got = sorted((r.entry_id, r.change) for r in audit.version_diff(changes, 1, 3).collect())
    assert got == [("e3", "added"), ("e4", "added")]


def test_delete_rows_mark_current_entries_of_one_client(changes):
    out = audit.delete_rows(changes, "client_b", T0)
    assert out.count() == 0  # e3 is not current any more
    out = audit.delete_rows(changes, "client_a", T0).collect()
    assert sorted((r.log_name, r.entry_id, r.version) for r in out) == [("L", "e1", 6), ("L", "e2", 6),
                                                                         ("l", "e1", 1)]
    assert {(r.operation, r.live) for r in out} == {("DELETE", False)}


def test_restore_law_contents_equal_the_target_snapshot(spark, changes):
    for target in range(0, 5):
        rows = audit.restore_rows(changes, target, T0)
        after = changes.unionByName(rows)
        assert _entries(audit.snapshot(after).where(F.col("log_name") == "L")) == \
            _entries(audit.snapshot(changes, target).where(F.col("log_name") == "L"))
        assert {r.version for r in rows.collect()} <= {6}


def test_restore_to_current_contents_adds_nothing(changes):
    # Version 5 equals version 1's contents: restoring to 1 changes nothing.
    assert audit.restore_rows(changes, 1, T0).count() == 0


def test_store_append_numbers_versions_and_reset_starts_over(spark, changes):
    store = audit.AuditStore.create(spark, changes)
    batch = spark.createDataFrame([("client_x", "t1", []), ("client_x", "t1", [])],
                                  "clientname string, tablename string, crf_columns_list array<string>")
    first = store.append("new_log", batch, T0)
    second = store.append("new_log", batch, T0)
    assert {r.version for r in first.collect()} == {0} and {r.version for r in second.collect()} == {1}
    assert first.select("entry_id").distinct().count() == 2  # repeats kept, each its own entry
    store.drop("L")
    assert store.changes().where(F.col("log_name") == "L").count() == 0
    assert store.changes().where(F.col("log_name") == "l").count() == 1  # other logs untouched
    again = store.append("L", batch, T0)
    assert {r.version for r in again.collect()} == {0}
    assert store.changes().where(F.col("log_name") == "L").count() == 2


def test_store_restore_and_delete_commit_new_versions(spark, changes):
    store = audit.AuditStore.create(spark, changes)
    deleted = store.delete_client("client_b", T0)
    assert deleted.count() == 0  # nothing current for client_b: no version added
    restored = store.restore(3, T0)
    assert {r.version for r in restored.collect()} == {6}
    assert _entries(store.snapshot().where(F.col("log_name") == "L")) == \
        _entries(audit.snapshot(changes, 3).where(F.col("log_name") == "L"))
    assert store.history().where(F.col("log_name") == "L").count() == 7
    # The rows returned by restore stay fixed after the store grows.
    store.delete_client("client_a", T0)
    assert {r.version for r in restored.collect()} == {6}


def test_store_view_and_detail(spark, changes):
    path = new_run_dir(spark, "change-table")
    changes.write.parquet(path)  # the store reads an existing table where it lies
    store = audit.AuditStore.create(spark, spark.read.parquet(path))
    store.register_view("logevents_view")
    assert spark.sql("SELECT count(*) AS n FROM logevents_view WHERE log_name = 'L'").first().n == 11
    spark.catalog.dropTempView("logevents_view")  # other tests list all names
    detail = {r.log_name: (r.change_rows, r.min_version, r.max_version, r.files > 0, r.bytes > 0)
              for r in store.detail().collect()}
    assert detail == {"L": (11, 0, 5, True, True), "l": (1, 0, 0, True, True)}


def test_store_append_missing_is_idempotent(spark):
    store = audit.AuditStore.create(spark)
    records = spark.createDataFrame([("id-1", "c", "t", ["a"]), ("id-2", "c", "u", [])],
                                    "entry_id string, clientname string, tablename string, crf_columns_list array<string>")
    assert store.append_missing("log", records.limit(1), T0) == 1
    assert store.append_missing("log", records, T0) == 1
    assert store.append_missing("log", records, T0) == 0
    assert store.changes().count() == 2
    assert sorted(r.version for r in store.changes().collect()) == [0, 1]

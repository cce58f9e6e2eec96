"""Property tests against brute-force models: audit snapshots, restore, row numbering."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cloakwork.operators import audit, reshape

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

change_rows = st.lists(
    st.tuples(st.sampled_from(["L", "l"]), st.sampled_from(["e1", "e2", "e3", "e4"]),
              st.integers(0, 6), st.booleans()),
    min_size=1, max_size=40,
).map(lambda rows: list({(log, e, v): live for log, e, v, live in rows}.items()))


def _frame(spark, rows):
    data = [(log, e, v, "WRITE" if live else "DELETE", live, "c", f"t_{e}", [e], T0 + dt.timedelta(days=v))
            for (log, e, v), live in rows]
    return spark.createDataFrame(data, audit.CHANGE_SCHEMA)


def _model_snapshot(rows, bound=None):
    latest = {}
    for (log, e, v), live in rows:
        if bound is not None and v > bound:
            continue
        if (log, e) not in latest or v > latest[(log, e)][0]:
            latest[(log, e)] = (v, live)
    return sorted(k for k, (_, live) in latest.items() if live)


def _entries(df):
    return sorted((r.log_name, r.entry_id) for r in df.collect())


@SETTINGS
@given(rows=change_rows, bound=st.integers(0, 7))
def test_snapshot_matches_model(spark, rows, bound):
    changes = _frame(spark, rows)
    assert _entries(audit.snapshot(changes, bound)) == _model_snapshot(rows, bound)
    assert _entries(audit.snapshot(changes)) == _model_snapshot(rows)


@SETTINGS
@given(rows=change_rows, target=st.integers(0, 6))
def test_restore_law(spark, rows, target):
    changes = _frame(spark, rows)
    restored = changes.unionByName(audit.restore_rows(changes, target, T0))
    assert _entries(audit.snapshot(restored)) == _model_snapshot(rows, target)


@SETTINGS
@given(rows=change_rows, v1=st.integers(0, 6), v2=st.integers(0, 6))
def test_version_diff_matches_model(spark, rows, v1, v2):
    changes = _frame(spark, rows)
    a, b = set(_model_snapshot(rows, v1)), set(_model_snapshot(rows, v2))
    expected = sorted([(k, "added") for k in b - a] + [(k, "removed") for k in a - b])
    got = sorted(((r.log_name, r.entry_id), r.change) for r in audit.version_diff(changes, v1, v2).collect())
    assert got == expected


@SETTINGS
@given(keys=st.lists(st.tuples(st.sampled_from([1, 1, 1, 2, 3, None]), st.integers(-50, 50)),
                     min_size=1, max_size=60, unique=True),
       partitions=st.integers(1, 7))
def test_row_index_matches_sorted_enumeration(spark, keys, partitions):
    df = spark.createDataFrame(keys, "k bigint, t int")
    got = sorted((r.row_idx, r.k, r.t) for r in reshape.row_index(df, ["k", "t"], partitions=partitions).collect())
    ordered = sorted(keys, key=lambda kt: (kt[0] is not None, kt[0] or 0, kt[1]))
    assert got == [(i, k, t) for i, (k, t) in enumerate(ordered, start=1)]

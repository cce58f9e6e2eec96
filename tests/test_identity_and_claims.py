"""Identity groups against a union-find brute force; claims analytics on small and real tables."""

from __future__ import annotations

import collections
import datetime as dt
import os

import duckdb
import pytest

from cloakwork.operators import claims, identity
from cloakwork.plans import analytics
from cloakwork.sources.tables import read_table


def _union_find(members):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owners = collections.defaultdict(list)
    for member_id, email, sin in members:
        parent.setdefault(member_id, member_id)
        e = (email or "").strip().lower()
        if email is not None and e.count("@") == 1 and e.split("@")[0] and "." in e.split("@")[1]:
            owners["e:" + e].append(member_id)
        digits = "".join(ch for ch in (sin or "") if ch.isdigit())
        if sin is not None and len(digits) == 9:
            owners["s:" + digits].append(member_id)
    for ids in owners.values():
        for other in ids[1:]:
            union(ids[0], other)
    groups = {m: find(m) for m in parent}
    sizes = collections.Counter(groups.values())
    return {m: (g, sizes[g]) for m, g in groups.items()}


def test_identity_groups_match_union_find(spark):
    # Made-up contact data for the test: a long chain, a hot shared address, junk values.
    members = [(i, f"user{i}@x.test", f"{i:09d}") for i in range(1, 40)]
    members += [(i, f"user{i - 1}@x.test", None) for i in range(40, 60)]         # chain 39 <- 40 <- ... <- 59
    members += [(100 + i, " SHARED@Hot.Test ", None) for i in range(30)]         # one hot address
    members += [(200, "no-at-sign", "12-34"), (201, "a@b@c.test", "123 456 789"), (202, None, "123-456-789")]
    members += [(203, "@x.test", None), (204, "x@test", None), (1, "user1@x.test", None)]
    df = spark.createDataFrame(members, "member_id bigint, email string, sin string")
    got = {r.member_id: (r.group_id, r.group_size) for r in identity.member_identity_groups(df).collect()}
    assert got == _union_find(members)


def test_latest_per_key_keeps_one_row_per_key(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, t, 10.0), (1, t + dt.timedelta(days=1), 11.0), (1, t + dt.timedelta(days=1), 11.0),
            (2, t, None)]
    df = spark.createDataFrame(rows, "claim_id bigint, received_ts timestamp, billed_amount double")
    got = sorted((r.claim_id, r.billed_amount) for r in claims.latest_claims(df).collect())
    assert got == [(1, 11.0), (2, None)]


def test_cents_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (-0.125,), (10.005,), (None,)], "a double")
    got = [r.c for r in df.select(claims.cents("a").alias("c")).collect()]
    assert got[0] == 13 and got[1] == -13 and got[3] is None


@pytest.fixture(scope="module")
def real_claims(spark, sf001):
    return read_table(spark, sf001, "claim_history")


def test_approx_members_by_dept_within_five_percent(spark, sf001):
    est = {r.dept: r.members_est for r in analytics.approx_members_by_dept(spark, sf001).collect()}
    con = duckdb.connect()
    exact = dict(con.execute(
        f"SELECT dept, count(DISTINCT member_id) FROM '{os.path.join(sf001, 'claim_history.parquet')}' GROUP BY dept"
    ).fetchall())
    assert est.keys() == exact.keys()
    for dept, n in exact.items():
        assert abs(est[dept] - n) <= 0.05 * n


def test_approx_quantiles_are_within_rank_tolerance(spark, sf001):
    con = duckdb.connect()
    values = collections.defaultdict(list)
    path = os.path.join(sf001, "claim_history.parquet")
    for dept, amount in con.execute(f"SELECT dept, billed_amount FROM '{path}' WHERE billed_amount IS NOT NULL").fetchall():
        values[dept].append(amount)
    for row in analytics.approx_billed_quantiles(spark, sf001).collect():
        data = sorted(values[row.dept])
        n = len(data)
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(data) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_heavy_members_match_exact_shares(spark, sf001):
    con = duckdb.connect()
    path = os.path.join(sf001, "claim_history.parquet")
    n = con.execute(f"SELECT count(*) FROM '{path}'").fetchone()[0]
    exact = dict(con.execute(f"SELECT member_id, count(*) FROM '{path}' WHERE member_id IS NOT NULL "
                             f"GROUP BY member_id HAVING count(*) > {0.01 * n}").fetchall())
    got = {r.member_id: r.count_est for r in analytics.approx_heavy_members(spark, sf001).collect()}
    assert got == {k: float(v) for k, v in exact.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_identity_groups_on_real_members_match_union_find(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    members = read_table(spark, data_dir, "member_history").select("member_id", "email", "sin")
    expected = _union_find([tuple(r) for r in members.collect()])
    got = {r.member_id: (r.group_id, r.group_size)
           for r in analytics.member_identity_groups(spark, data_dir).collect()}
    assert got == expected


def test_pii_detection_suggests_rules_learned_from_existing_ones(spark, sf001):
    rows = {(r.table_name, r.column_name): r for r in analytics.pii_column_detection(spark, sf001).collect()}
    email = rows[("member_history", "email")]
    assert email.kind == "email" and email.current_rule is not None
    notes = rows[("claim_history", "notes")]
    assert notes.kind == "none" and notes.suggested_rule is None
    for row in rows.values():
        if row.current_rule is not None:
            assert row.suggested_rule is None


def test_pii_detection_does_not_depend_on_table_size(spark, sf0001, sf001):
    def found(folder):
        return {(r.table_name, r.column_name): (r.kind, r.suggested_rule) for r in analytics.pii_column_detection(spark, folder).collect()}

    small = found(sf0001)
    assert small == found(sf001)
    assert small["claim_history", "firstname"][0] == "person_name" and small["member_history", "dept"][0] == "category"
    assert small["member_history", "member_id"][1] == "hmac" and ("member_history", "salary") in small

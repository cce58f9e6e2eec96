"""Erasing members: nothing of them stays in any table, and everything else does."""

from __future__ import annotations

import uuid

import pytest

from cloakwork.functions.masks import hmac_sha256
from cloakwork.plans.erasure import erase_members
from cloakwork.sources.named_tables import NamedTables


@pytest.fixture
def stores(spark):
    name, before = f"stores_{uuid.uuid4().hex}", spark.catalog.currentDatabase()
    spark.sql(f"CREATE DATABASE {name}")
    spark.sql(f"USE {name}")
    members = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d"), (3, "d")], "member_id long, t string")  # made-up people
    claims = spark.createDataFrame([(1, 1.5), (4, 2.5), (4, 3.5), (None, 4.5), (2, 5.5), (2, 5.5)], "member long, amount double")
    published = NamedTables(spark, "tests")
    published.publish({
        "person": members, "claim": claims, "masked": claims.select(hmac_sha256("member", "k").alias("who"), "amount"),
        "vault": members.select("member_id", hmac_sha256("member_id", "k").alias("token")).distinct()})
    yield published
    spark.sql(f"USE {before}")


CLEAR, MASKED = {"person": "member_id", "claim": "member"}, {"masked": "who", "vault": "token"}


def test_requested_members_go_and_all_else_stays(spark, stores):
    requests = spark.createDataFrame([(1,), (4,), (9,), (1,), (None,)], "member_id long")
    token = {r.member_id: r.t for r in requests.select("member_id", hmac_sha256("member_id", "k").alias("t")).collect()}
    before = {name: sorted(map(tuple, stores.read(name).collect()), key=repr) for name in (*CLEAR, *MASKED)}
    report = erase_members(stores, requests, CLEAR, MASKED, "k")
    assert report.columns == ["member_token", "person_rows", "claim_rows"]
    assert {tuple(r) for r in report.collect()} == {(token[1], 2, 1), (token[4], 0, 2), (token[9], 0, 0)}
    gone = {1, 4, 9, token[1], token[4], token[9]}
    for name, rows in before.items():
        assert sorted(map(tuple, stores.read(name).collect()), key=repr) == [r for r in rows if not gone & set(r)]
    assert stores.read("claim").where("member is null").count() == 1

    again = erase_members(stores, requests, CLEAR, MASKED, "k")
    assert {(r.person_rows, r.claim_rows) for r in again.collect()} == {(0, 0)} and again.count() == 3


def test_a_stop_while_writing_erases_nothing(spark, stores):
    broken = stores.read("vault").selectExpr("member_id", "if(member_id = 2, raise_error('stopped'), token) token")
    stores.switch({"other": spark.range(1)})
    with pytest.raises(Exception, match="stopped"):
        stores.switch({"person": stores.read("person").limit(0), "vault": broken})
    assert stores.read("person").count() == 5 and stores.read("vault").count() == 3

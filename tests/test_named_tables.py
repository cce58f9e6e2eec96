"""Published names: whole editions, retired names, tables of others, appends and stops."""

from __future__ import annotations

import uuid

import pytest

from cloakwork.sources.named_tables import NamedTables, NameTaken


@pytest.fixture
def tables(spark):
    """A publisher in a database of its own."""
    name, before = f"published_{uuid.uuid4().hex}", spark.catalog.currentDatabase()
    spark.sql(f"CREATE DATABASE {name}")
    spark.sql(f"USE {name}")
    yield NamedTables(spark, "tests of token tables")
    spark.sql(f"USE {before}")


def _rows(spark, *values):
    return spark.createDataFrame([(v, str(v)) for v in values], "n long, t string")


def _report(df):
    return {r.table_name: (r.action, r.rows_before, r.rows_after) for r in df.collect()}


def test_editions_replace_each_other(spark, tables):
    first = {"claims": _rows(spark, 1, 2, 2), "Draft": _rows(spark, 1)}
    assert _report(tables.publish(first)) == {"claims": ("created", 0, 3), "draft": ("created", 0, 1)}
    assert _report(tables.publish(first)) == {"claims": ("replaced", 3, 3), "draft": ("replaced", 1, 1)}
    # The new edition may be made from the old one.
    second = {"claims": tables.read("claims").where("n = 2"), "by_token": _rows(spark)}
    assert _report(tables.publish(second)) == {"claims": ("replaced", 3, 2), "draft": ("dropped", 1, 0), "by_token": ("created", 0, 0)}
    assert [r.n for r in spark.table("claims").collect()] == [2, 2]
    assert not spark.catalog.tableExists("draft")
    assert len(spark.sql("SHOW TABLES").collect()) == 4  # two names and their rows: nothing of earlier editions


def test_tables_of_others_stay_untouched(spark, tables):
    _rows(spark, 7).write.saveAsTable("theirs")
    NamedTables(spark, "someone else").publish({"shared": _rows(spark, 8)})
    for name in ("theirs", "THEIRS", "shared"):
        with pytest.raises(NameTaken):
            tables.publish({"own": _rows(spark, 1), name: _rows(spark, 1)})
    assert not spark.catalog.tableExists("own")
    tables.publish({"own": _rows(spark, 1)})
    tables.publish({})
    assert [r.n for r in spark.table("theirs").collect()] == [7] and [r.n for r in spark.table("shared").collect()] == [8]
    with pytest.raises(NameTaken):
        tables.drop("theirs")


def test_a_stop_while_writing_leaves_the_earlier_edition(spark, tables):
    tables.publish({"a": _rows(spark, 1), "b": _rows(spark, 2)})
    broken = _rows(spark, 3).selectExpr("n", "raise_error('stopped') t")
    with pytest.raises(Exception, match="stopped"):
        tables.publish({"a": _rows(spark, 4), "b": broken})
    assert [r.n for r in spark.table("a").collect()] == [1] and [r.n for r in spark.table("b").collect()] == [2]
    tables.publish({"a": _rows(spark, 5)})
    assert len(spark.sql("SHOW TABLES").where("tableName like 'a%'").collect()) == 2


def test_append_and_drop_by_name(spark, tables):
    tables.append("log", _rows(spark, 1))
    tables.append("LOG", _rows(spark, 2).select("t", "n"))
    assert sorted((r.n, r.t) for r in spark.table("log").collect()) == [(1, "1"), (2, "2")]
    with pytest.raises(ValueError):
        tables.append("log", _rows(spark, 3).select("n"))
    tables.drop("log")
    assert spark.sql("SHOW TABLES").isEmpty()

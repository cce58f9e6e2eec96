"""Tables that others query by name, published as editions in the session's table catalog.

Each table's rows lie in a managed table of their own, with a name that is never used again.
The published name is a view of it.  A new edition is written in full before any name moves
to it, so a stop while writing leaves the earlier edition as it was, and readers never find
half a table.  Rows of an earlier edition go when its managed table is dropped, which the
catalog does together with the files.

Everything published carries the publisher's mark.  Names without it belong to others: they
are never replaced, dropped or appended to.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

# Both are stored as hex digits: Spark blanks out properties that hold words such as "token".
_MARK, _EDITION = "cloakwork.publisher", "cloakwork.edition"
_PART = "__edition_"

REPORT = "table_name string, action string, rows_before bigint, rows_after bigint"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class NameTaken(ValueError):
    """A name that should be published belongs to a table of someone else."""


class NamedTables:
    """What one publisher has published in the current database of the session's catalog."""

    def __init__(self, spark: SparkSession, publisher: str = "cloakwork"):
        self.spark, self.publisher = spark, publisher
        self._own = hashlib.sha256(publisher.encode()).hexdigest()
        self.database = spark.catalog.currentDatabase()

    def _full(self, name: str) -> str:
        """The name with its database, so that a temporary view of that name is not taken for it."""
        return f"{_quoted(self.database)}.{_quoted(name)}"

    def _marks(self, name: str) -> dict[str, str]:
        return {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self._full(name)}").collect()}

    def _is_own(self, name: str) -> bool:
        return self._marks(name).get(_MARK) == self._own

    def published(self) -> dict[str, str]:
        """Every published name and the managed table behind it."""
        views = self.spark.sql(f"SHOW VIEWS IN {_quoted(self.database)}").where("not isTemporary").collect()
        marks = {r.viewName: self._marks(r.viewName) for r in views}
        return {name: f"{name}{_PART}{m[_EDITION]}" for name, m in marks.items() if m.get(_MARK) == self._own}

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._full(name))

    def _check_names(self, names) -> None:
        own = self.published()
        listed = {r.tableName for r in self.spark.sql(f"SHOW TABLES IN {_quoted(self.database)}").where("not isTemporary").collect()}
        taken = sorted(n for n in names if n.lower() in listed and n.lower() not in own)
        if taken:
            raise NameTaken(f"not published by {self.publisher!r}: {', '.join(taken)}")

    def _write(self, name: str, rows: DataFrame) -> str:
        """Write ``rows`` to a managed table of its own; returns its name."""
        table = f"{name.lower()}{_PART}{uuid.uuid4().hex}"
        rows.write.format("parquet").saveAsTable(self._full(table))
        self.spark.sql(f"ALTER TABLE {self._full(table)} SET TBLPROPERTIES ('{_MARK}' = '{self._own}')")
        return table

    def _show(self, name: str, table: str) -> None:
        """Let ``name`` lead to the rows of ``table`` from now on."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._full(name)} TBLPROPERTIES "
            f"('{_MARK}' = '{self._own}', '{_EDITION}' = '{table.rpartition(_PART)[2]}') "
            f"AS SELECT * FROM {self._full(table)}")

    def _drop_unused(self) -> None:
        """Drop own managed tables that no name leads to: earlier editions, and what a stopped run left."""
        used = set(self.published().values())
        tables = self.spark.sql(f"SHOW TABLES IN {_quoted(self.database)} LIKE '*{_PART}*'").where("not isTemporary").collect()
        for r in tables:
            if r.tableName not in used and self._is_own(r.tableName):
                self.spark.sql(f"DROP TABLE {self._full(r.tableName)}")

    def switch(self, edition: dict[str, DataFrame], retired=()) -> None:
        """Write new rows for the given names, then move all of them over and withdraw ``retired`` ones; other names stay."""
        self._check_names(edition)
        written = {name: self._write(name, rows) for name, rows in edition.items()}
        for name, table in written.items():
            self._show(name, table)
        for name in retired:
            self.spark.sql(f"DROP VIEW {self._full(name)}")
        self._drop_unused()

    def publish(self, edition: dict[str, DataFrame]) -> DataFrame:
        """Make ``edition`` all that is published: other published names go, with their rows.

        Returns ``table_name, action, rows_before, rows_after`` for every name in the
        earlier or the new edition; ``action`` is ``created``, ``replaced`` or ``dropped``.
        Names are not case-sensitive, as everywhere in the catalog.
        """
        edition = {name.lower(): rows for name, rows in edition.items()}
        earlier = self.published()
        before = {name: self.read(name).count() for name in earlier}
        self.switch(edition, earlier.keys() - edition.keys())
        after = {name: self.read(name).count() for name in edition}
        action = {name: "dropped" if name not in edition else "replaced" if name in earlier else "created" for name in {**earlier, **edition}}
        return self.spark.createDataFrame([(n, a, before.get(n, 0), after.get(n, 0)) for n, a in sorted(action.items())], REPORT)

    def append(self, name: str, rows: DataFrame) -> None:
        """Add ``rows`` under a published name; the first rows create it.  Columns are matched by name."""
        table = self.published().get(name.lower())
        if table is None:
            self.switch({name: rows})
            return
        stored = self.spark.table(self._full(table))
        if {c.lower() for c in rows.columns} != {c.lower() for c in stored.columns}:
            raise ValueError(f"{name} has the columns {stored.columns}, not {rows.columns}")
        rows.select(stored.columns).write.insertInto(self._full(table))

    def drop(self, name: str) -> None:
        """Withdraw one name together with its rows; a name that is not published is an error."""
        if name.lower() not in self.published():
            raise NameTaken(f"{name} is not published by {self.publisher!r}")
        self.switch({}, [name])

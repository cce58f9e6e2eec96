"""Erasing members on request from every table that still knows them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakwork.functions.masks import hmac_sha256
from cloakwork.plans.pipeline import DEFAULT_KEY
from cloakwork.sources.named_tables import NamedTables
from cloakwork.sources.tables import sized_broadcast, stored


def erase_members(stores: NamedTables, requests: DataFrame, clear: dict[str, str], masked: dict[str, str],
                  key: str = DEFAULT_KEY) -> DataFrame:
    """Remove all rows of the members in ``requests`` (``member_id``) from published tables.

    ``clear`` maps table names to their column of member numbers, ``masked`` to their column
    of member tokens.  Every table is written anew without the members before any name moves
    to its new rows, and the earlier rows are dropped, so a stop leaves each table as it was or
    finished, and repeating the request completes it.  Other rows stay, those without a
    member too.

    Returns ``member_token`` and, for every clear table, ``<name>_rows``: how many rows were
    removed, 0 if none.  No clear number is returned or kept.
    """
    wanted = requests.select("member_id").where("member_id is not null").distinct().withColumn("member_token", hmac_sha256("member_id", key))
    report = wanted
    for name, column in clear.items():
        counts = stores.read(name).groupBy(F.col(column).alias("member_id")).agg(F.count(F.lit(1)).alias(f"{name}_rows"))
        report = report.join(counts, "member_id", "left")
    report = stored(report.drop("member_id").fillna(0), "erased-members")

    def without(name: str, column: str, known_by: str) -> DataFrame:
        gone = wanted.select(F.col(known_by).alias("_gone"))
        return stores.read(name).join(sized_broadcast(gone), F.col(column) == F.col("_gone"), "left_anti")

    stores.switch({name: without(name, column, "member_id") for name, column in clear.items()}
                  | {name: without(name, column, "member_token") for name, column in masked.items()})
    return report

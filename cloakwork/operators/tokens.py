"""Token vault, re-identification and leak checks for masked output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakwork.functions import masks
from cloakwork.sources.tables import sized_broadcast, stored


def token_vault(id_columns: list[DataFrame], key: str) -> DataFrame:
    """``member_id, member_token`` for every distinct non-NULL id found in the given single-column frames."""
    ids = None
    for frame in id_columns:
        part = frame.select(F.col(frame.columns[0]).alias("member_id"))
        ids = part if ids is None else ids.unionByName(part)
    return (
        ids.where(F.col("member_id").isNotNull()).distinct()
        .select("member_id", masks.hmac_sha256(F.col("member_id"), key).alias("member_token"))
    )


def reidentify(masked: DataFrame, vault: DataFrame, token_column: str = "member_id") -> DataFrame:
    """Replace tokens in ``token_column`` with clear ids through the vault (NULL stays NULL).

    The vault has one row per token; it is broadcast when proven small, otherwise
    the join shuffles and AQE splits any hot token.
    """
    lookup = vault.select(F.col("member_token").alias("_token"), F.col("member_id").alias("_clear"))
    joined = masked.join(sized_broadcast(lookup), F.col(token_column) == F.col("_token"), "left")
    return joined.withColumn(token_column, F.col("_clear")).drop("_token", "_clear")


def leak_scan(masked: DataFrame, clear: DataFrame, columns: list[str]) -> DataFrame:
    """Per masked column: non-NULL masked cells, and those equal (as text) to any clear value of that column.

    Both sides are unpivoted to ``(column_name, value)``; the masked side is counted
    per distinct value *before* the join, so repeated values (hot keys) cost one row.
    Clear values are read only for columns that still have masked values.
    """
    def long(df: DataFrame, columns: list[str]) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                          for c in columns])
        return df.select(F.explode(cells).alias("cell")).select("cell.*").where(F.col("value").isNotNull())

    masked_counts = stored(long(masked, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n")), "masked-values")
    filled = {r.column_name for r in masked_counts.select("column_name").distinct().collect()}  # some of ``columns``
    clear_values = long(clear, [c for c in columns if c in filled] or columns[:1]).distinct().withColumn("_seen", F.lit(True))
    checked = masked_counts.join(clear_values, ["column_name", "value"], "left")
    totals = checked.groupBy("column_name").agg(
        F.sum("_n").cast("bigint").alias("masked_cells"),
        F.coalesce(F.sum(F.when(F.col("_seen"), F.col("_n"))), F.lit(0)).cast("bigint").alias("leaked_cells"),
    )
    names = masked.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(totals, "column_name", "left").select(
        "column_name",
        F.coalesce("masked_cells", F.lit(0)).cast("bigint").alias("masked_cells"),
        F.coalesce("leaked_cells", F.lit(0)).cast("bigint").alias("leaked_cells"),
    )

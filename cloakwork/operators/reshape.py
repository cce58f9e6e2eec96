"""Row order, positional pairing, transposition, swapping and partition reports.

A DataFrame has no row order, so every positional operator here takes an explicit
order.  :func:`row_index` numbers rows 1..n without a global single-partition
window: rows are range-partitioned on the order keys (so even one very hot key is
split by the later keys), the partitioning is fixed once with a reliable
``checkpoint()`` (range boundaries come from sampling and must not be recomputed),
and each row's number is its partition's offset plus its position inside the
sorted partition.  Only one small table -- one count per partition -- is combined
on the driver side of the plan, as a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloakwork.sources.tables import row_count_at_most


def _order_columns(order_by: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def row_index(df: DataFrame, order_by: list[str | Column], name: str = "row_idx",
              partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order_by`` order (ties: any order).

    Cost: one range shuffle, one checkpoint write, one tiny aggregate of per-partition
    counts.  The result keeps the range partitioning.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _order_columns(order_by)
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumns({
        "_pid": F.spark_partition_id(),
        "_mono": F.monotonically_increasing_id(),
    }).checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so the running sum and broadcast are cheap.
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    # monotonically_increasing_id is documented to hold the partition id in its upper
    # 31 bits and the row's position within the partition in the lower 33 bits.
    position = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), "_pid", "inner")
        .withColumn(name, (F.col("_off") + position + 1).cast("bigint"))
        .drop("_pid", "_mono", "_off")
    )


def positional_join(left: DataFrame, right: DataFrame, left_order: list[str | Column],
                    right_order: list[str | Column], name: str = "row_idx") -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right``; the shorter side sets the length."""
    a = row_index(left, left_order, name)
    b = row_index(right, right_order, name)
    return a.join(b, name, "inner")


def swap_values(df: DataFrame, column: str, keys: list[str], seed: int) -> DataFrame:
    """Move ``column``'s values between rows by a seeded permutation with no fixed point.

    Rows are ordered by a seeded hash of their keys (then the keys), and each row
    takes the value of the next row in that order, the last row the first's.  The
    multiset of values is unchanged; the result depends only on the seed and the
    data, never on partitioning.  ``keys`` must identify rows.
    """
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]))
    indexed = row_index(hashed, ["_h", *keys], name="_pos").drop("_h")
    total = indexed.count()  # the indexed rows are checkpointed, so this is a cheap scan
    donors = indexed.select(
        F.when(F.col("_pos") == 1, F.lit(total)).otherwise(F.col("_pos") - 1).alias("_pos"),
        F.col(column).alias("_value"),
    )
    return (
        indexed.drop(column).join(donors, "_pos", "inner")
        .withColumnRenamed("_value", column)
        .select(*df.columns)
    )


def partition_report(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows round-robin over ``partitions`` and count the rows of each."""
    return (
        df.select(F.lit(1).alias("_one")).repartition(partitions)
        .groupBy(F.spark_partition_id().alias("partition_id"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def transpose(df: DataFrame, order_by: list[str | Column], max_rows: int = 1000) -> DataFrame:
    """Columns become rows and rows become columns ``_1.._n`` (values as text).

    Each output row carries ``position`` (1-based, schema order) and ``column_name``.
    The width grows with the row count, so tables above ``max_rows`` are refused.
    """
    if not row_count_at_most(df, max_rows):
        raise ValueError(f"transpose refuses more than {max_rows} rows")
    indexed = row_index(df, order_by, name="_i")
    n = indexed.count()
    cells = F.array(*[
        F.struct(F.lit(pos).alias("position"), F.lit(name).alias("column_name"),
                 F.col(f"`{name}`").cast("string").alias("value"))
        for pos, name in enumerate(df.columns, start=1)
    ])
    # Every input column gives a row, even when the table has no rows.
    columns = df.sparkSession.createDataFrame(list(enumerate(df.columns, start=1)), "position int, column_name string")
    if n == 0:
        return columns
    long = indexed.select("_i", F.explode(cells).alias("cell")).select("_i", "cell.*")
    wide = long.groupBy("position").agg(*[
        F.max(F.when(F.col("_i") == i, F.col("value"))).alias(f"_{i}") for i in range(1, n + 1)
    ])
    return columns.join(wide, "position", "left").select(
        F.col("position").cast("int"), "column_name", *[f"_{i}" for i in range(1, n + 1)])

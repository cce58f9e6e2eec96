"""Invented person rows that follow a real table's distributions without holding any real person.

Only counts leave the real table: people for each pair of attributes, and for each
department people for each salary band.  Pairs that fewer than ``k`` people share are left
out.  Invented salaries are drawn from a few values per band, none of which fewer than ``k``
real people have together with the same attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloakwork.sources.tables import stored

#: Rows that are matched with the pair they belong to at a time.
BLOCK = 1000
#: Salaries tried for each band; those that too few real people have are struck.
CANDIDATES = 16


def salary_band(salary: Column) -> tuple[Column, Column]:
    """Lowest value and width of a salary's band: a twentieth of its power of ten, 1 at least."""
    size = F.greatest(F.abs(salary), F.lit(1))
    width = F.greatest(F.lit(1), F.floor(F.pow(F.lit(10), F.length(size.cast("string")) - 1) / 20)).cast("long")
    return salary - F.pmod(salary, width), width


def _running(group: str | None, order: list[str]) -> Column:
    window = Window.partitionBy(*([group] if group else [])).orderBy(*order)
    return F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _salaries(counts: DataFrame, k: int, seed: int) -> DataFrame:
    """``dept, total, bands``: how often each band is drawn, up to which number, and the values to draw from."""
    low, width = salary_band(F.col("salary"))
    bands = counts.groupBy("dept", low.alias("low"), width.alias("width")).agg(F.sum("n").alias("n"))
    tried = F.transform(F.sequence(F.lit(1), F.lit(CANDIDATES)), lambda i: F.col("low") + F.pmod(F.xxhash64(F.lit(seed), "dept", "low", i), F.col("width")))
    rare = counts.where(F.col("salary").isNotNull() & (F.col("n") < k)).select(F.col("dept").alias("rare_dept"), F.col("salary").alias("rare_salary")).distinct()
    values = bands.where("low is not null").withColumn("value", F.explode(F.array_distinct(tried))).join(
        rare, F.col("dept").eqNullSafe(F.col("rare_dept")) & (F.col("value") == F.col("rare_salary")), "left_anti")
    usable = values.groupBy("dept", "low", "width", "n").agg(F.array_sort(F.collect_set("value")).alias("choice")).unionByName(
        bands.where("low is null").withColumn("choice", F.array(F.lit(None).cast("long"))))
    numbered = usable.withColumn("upto", _running("dept", ["low"]) + F.col("n"))
    return numbered.groupBy("dept").agg(F.max("upto").alias("total"), F.array_sort(F.collect_list(F.struct("upto", "choice"))).alias("bands"))


def invent_people(people: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """As many invented rows as ``people`` has: ``row_no, gender, dept, salary``.

    ``people`` has one row per person.  Pairs of gender and department keep their shares, but
    for the rare ones; salaries follow the person's department, NULLs included.  The same
    seed and counts give the same rows.  Without a pair that ``k`` people share there are none.
    """
    counts = stored(people.groupBy("gender", "dept", "salary").agg(F.count(F.lit(1)).alias("n")), "people-counts")
    pairs = counts.groupBy("gender", "dept").agg(F.sum("n").alias("real"))
    totals = pairs.agg(F.coalesce(F.sum("real"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("real") >= k, F.col("real"))), F.lit(0))).first()
    everyone, kept = totals
    spark = people.sparkSession
    if not kept:
        return spark.createDataFrame([], "row_no long, gender string, dept string, salary long")
    # Each pair gets a run of row numbers in proportion to its people.  The running sum goes over one row per pair.
    shared = pairs.where(F.col("real") >= k).withColumn("n", F.col("real"))
    before = _running(None, ["gender", "dept"])
    runs = shared.withColumn("before", before).select(
        "gender", "dept", F.expr(f"before * {everyone} div {kept}").alias("first"), F.expr(f"(before + n) * {everyone} div {kept}").alias("end"))
    runs = stored(runs, "invented-pairs")
    salaries = stored(_salaries(counts, k, seed), "invented-salaries").withColumnRenamed("dept", "of")
    blocks = runs.join(salaries, F.col("dept").eqNullSafe(F.col("of")), "left").where("end > first").withColumn(
        "block", F.explode(F.expr(f"sequence(first div {BLOCK}, (end - 1) div {BLOCK})")))

    rows = spark.range(everyone).withColumn("block", F.expr(f"id div {BLOCK}")).join(blocks, "block").where("id >= first and id < end")
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.lit("band"), "id"), F.col("total"))
    choice = F.element_at(F.filter("bands", lambda b: b["upto"] > F.col("drawn")), 1)["choice"]
    return rows.withColumn("drawn", drawn).withColumn("choice", choice).select(
        (F.col("id") + 1).alias("row_no"), "gender", "dept",
        F.get("choice", F.pmod(F.xxhash64(F.lit(seed), F.lit("value"), "id"), F.size("choice")).cast("int")).alias("salary"))

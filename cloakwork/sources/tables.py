"""Reading tables from a folder, and the size guards for small tables.

Two guards keep small-table shortcuts honest at any scale:

* :func:`sized_broadcast` broadcasts a table only after proving it has at most
  ``max_rows`` rows; otherwise the caller's join stays a shuffle join that AQE can
  still turn into a broadcast at run time from measured sizes.
* :func:`bounded_rows` brings configuration rows to the driver (rules decide the
  output schema, so they must be known when the plan is built) and fails loudly if
  a "small" table is not small.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cloakwork.session import new_run_dir

#: Largest configuration table (catalog, rule set, dictionary) accepted.
CONFIG_MAX_ROWS = 100_000

#: Largest table broadcast to every executor by :func:`sized_broadcast`: a few tens of
#: megabytes for the narrow tables it is used on (dictionaries, routing, token vaults).
BROADCAST_MAX_ROWS = 250_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows+1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it is proven to hold at most ``max_rows`` rows."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def bounded_rows(df: DataFrame, max_rows: int = CONFIG_MAX_ROWS) -> list:
    """Collect a configuration table, refusing one larger than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"configuration table exceeds {max_rows} rows")
    return rows


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet folder with a fixed schema; a folder not written yet reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        text = str(err)
        if "PATH_NOT_FOUND" in text or "does not exist" in text.lower():
            return spark.createDataFrame([], schema)
        raise


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    An aggregate that is joined to its own input on the grouping key would tie the join to
    the aggregate's partitioning; read from files, it leaves Spark free to broadcast it or
    to split a hot key.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_together(tables: dict[str, DataFrame], at_most: int = 4) -> None:
    """Write each DataFrame to the path that names it, ``at_most`` at a time.

    Every write is a Spark job of its own in a scheduler pool of its own, so with
    ``spark.scheduler.mode=FAIR`` small tables finish while a large one is still being
    written.  If writes fail, the first error is raised once all others have ended.
    """
    def write(path: str, df: DataFrame) -> None:
        df.sparkSession.sparkContext.setLocalProperty("spark.scheduler.pool", f"write-{path}")
        df.write.mode("errorifexists").parquet(path)

    with ThreadPoolExecutor(at_most) as pool:
        jobs = [pool.submit(inheritable_thread_target(df.sparkSession)(write), path, df) for path, df in tables.items()]
    for job in jobs:
        job.result()


def with_files(df: DataFrame) -> DataFrame:
    """Add the file of each row and its size in bytes (``_file, _bytes``); NULL for rows that no file holds."""
    if df.inputFiles():
        return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_bytes"))
    return df.select("*", F.lit(None).cast("string").alias("_file"), F.lit(None).cast("bigint").alias("_bytes"))


class CommittedTable:
    """A table that grows by whole appends: a stop inside a write leaves nothing to read.

    Each append writes its rows to a folder of its own under ``<path>/rows`` and then adds
    one row to ``<path>/commits``, a single file that Spark publishes by renaming it.
    Readers take only rows whose folder is listed there.
    """

    def __init__(self, spark: SparkSession, path: str, schema, notes: str = "note string"):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.notes = f"commit string, {notes}"

    def commits(self) -> DataFrame:
        """One row per finished append: its folder and the notes stored with it."""
        return read_parquet_or_empty(self.spark, f"{self.path}/commits", self.notes)

    def append(self, rows: DataFrame, *notes) -> None:
        commit = f"c-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/rows/commit={commit}")
        self.spark.createDataFrame([(commit, *notes)], self.notes).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def read(self, files: bool = False) -> DataFrame:
        """All rows of finished appends, on request with their files (see :func:`with_files`)."""
        stored = StructType([*self.schema.fields, StructField("commit", StringType())])
        rows = read_parquet_or_empty(self.spark, f"{self.path}/rows", stored)
        listed = sized_broadcast(self.commits().select("commit"))
        return (with_files(rows) if files else rows).join(listed, "commit", "left_semi").drop("commit")

"""Session construction and the shared working folder.

Jobs that write (masked tables, audit logs, stream checkpoints) put their output
under a working folder that every executor can reach.  It is taken from the
session, in this order:

1. ``cloakwork.work.dir`` -- an explicit setting for this library;
2. ``spark.checkpoint.dir`` -- the shared folder the cluster names for lineage cuts.

Nothing falls back to a machine-local temporary folder: when neither is set the
job fails and says which setting is missing.  Tests and local runs set their own
folder with :func:`local_session`.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_KEY = "cloakwork.work.dir"

#: Hides HMAC pads (64-byte binary literals) wherever Spark prints plans.
KEY_REDACTION_REGEX = r"(?i)(0x|X')[0-9A-F]{128}"


def local_session(
    master: str = "local[8]",
    shuffle_partitions: int = 8,
    app_name: str = "cloakwork",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session for local runs and tests: UTC clock, AQE on, no web UI.

    A checkpoint folder is created only when the session has none configured.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.redaction.string.regex", KEY_REDACTION_REGEX)
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def cluster_settings(shuffle_partitions: int = 4000, partition_bytes: str = "256m") -> dict[str, str]:
    """Session settings these jobs are designed around on a large cluster.

    * AQE re-plans at stage boundaries: it coalesces the (deliberately many)
      initial shuffle partitions to ``partition_bytes`` each, turns joins with a
      small measured side into broadcasts, and splits skewed join partitions
      (one key holding a large share of the rows).
    * Scans are split into ``partition_bytes`` input partitions.
    * Jobs that write several tables at a time share the cluster fairly.
    * Streaming state (de-duplication keys, per-claim current versions, daily
      totals) lives in RocksDB, off the JVM heap.
    * HMAC pads are redacted wherever plans are printed.

    Pass the result to ``SparkSession.builder.config(map=...)``; set
    ``spark.checkpoint.dir`` to a shared folder as well.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.scheduler.mode": "FAIR",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.redaction.string.regex": KEY_REDACTION_REGEX,
    }


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only if unset.

    Only local-mode sessions get a folder of their own; a cluster session without
    ``spark.checkpoint.dir`` is a configuration error.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    folder = tempfile.mkdtemp(prefix="cloakwork-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write their tables."""
    explicit = spark.conf.get(WORK_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for one job run (never reused, never cleared)."""
    return f"{work_root(spark)}/cloakwork/{purpose}/{uuid.uuid4().hex}"

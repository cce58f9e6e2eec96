"""End-to-end jobs over a folder of Parquet tables.

Every job is a function ``job(spark, data_dir, **params) -> DataFrame`` that reads
whole tables from ``data_dir`` (``<data_dir>/<table>.parquet``), builds one lazy
plan, and returns it.  Jobs that must write (masked tables, audit logs, exports)
write under the session's working folder (see :mod:`cloakwork.session`) and return
what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone


def run_timestamp(run_ts=None) -> datetime:
    """The run's timestamp: the given one, or now (UTC, microseconds)."""
    if run_ts is not None:
        return run_ts
    return datetime.now(timezone.utc)

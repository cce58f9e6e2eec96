"""Intermediate tables and files in the folder that the cluster's executors share."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

import cloakwork
from cloakwork.session import new_run_dir

_LIBRARY = os.path.dirname(os.path.dirname(os.path.abspath(cloakwork.__file__)))


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``df.mapInArrow(function, schema)`` whose Python workers find this library where the session does."""
    settings = df.sparkSession.sparkContext.environment
    found = settings.get("PYTHONPATH", "")
    if _LIBRARY not in found.split(os.pathsep):
        settings["PYTHONPATH"] = os.pathsep.join(filter(None, [_LIBRARY, found]))
    return df.mapInArrow(function, schema)


def columns_of(df: DataFrame) -> str:
    """The columns of ``df`` as a schema text."""
    return ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in df.schema)


def in_shared_folder(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back.

    Cuts the lineage for good: later steps reread files and survive lost executors.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def mapped(path: str, dtype: str) -> np.ndarray:
    """A flat file as an array: memory-mapped on a mounted file system, read whole from a remote store."""
    system, inner = file_system(path)
    if isinstance(system, fs.LocalFileSystem):
        with pa.memory_map(inner) as source:
            return np.frombuffer(source.read_buffer(), dtype=dtype)
    with system.open_input_file(inner) as source:
        return np.frombuffer(source.read_buffer(), dtype=dtype)

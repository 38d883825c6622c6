"""Readers for the stored tables of a data set folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table, read as Parquet so filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_glob(path: str) -> str:
    """A path a file stream source can watch.

    A stream source watches a folder or a glob. A folder is returned as is; a
    single file becomes a one-file glob, so new files written beside it under
    the same name pattern are not picked up by accident.
    """
    if os.path.isdir(path) or any(ch in path for ch in "*?["):
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"

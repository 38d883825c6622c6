"""Shared helpers: intermediate tables on shared storage and Arrow text batches."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache, wraps
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from mixlens.session import checkpoint_root


_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()   # of tables written in this process


def fresh_dir(df: DataFrame, name: str) -> str:
    """A new folder on the shared storage that all executors see."""
    return f"{checkpoint_root(df.sparkSession)}/mixlens/llm/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """The frame written once as Parquet on shared storage and read back.

    This cuts the lineage in a way that survives lost executors, and gives
    Spark a measured size, from which it decides whether to broadcast a join
    side and how to split a skewed one.
    """
    path = fresh_dir(df, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes tables that ``saved`` wrote, once nothing that is still to be computed reads them."""
    for table in tables:
        path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the shuffle files of each action in this block when the action ends.

    Otherwise they stay until the driver collects its garbage, and a job of
    many steps holds those of all steps at once.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def release_memory() -> None:
    """Gives freed memory back to the system; otherwise idle Python workers would keep it beside the next stage."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):   # with the GNU C library
        trim(0)


_tables: list = []   # of each operator that keeps some in its workers


def kept_in_worker[**P, T](build: Callable[P, T]) -> Callable[P, T]:
    """Remembers the last result, so that tasks of one operator that run in the same Python worker share it.

    Spark uses workers again for other operators. The first such call drops
    what the operators before it left, so a worker holds one's tables at most.
    """
    cached = lru_cache(maxsize=1)(build)
    _tables.append(cached)

    @wraps(build)
    def get(*args: P.args, **kwargs: P.kwargs) -> T:
        for other in _tables:
            if other is not cached and other.cache_info().currsize:
                other.cache_clear()
        return cached(*args, **kwargs)

    return get


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = 2 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut record batches into row runs of about ``limit`` text bytes.

    Yields (rows, bytes, offsets): the UTF-8 bytes of the run's texts laid end
    to end, and where each text begins. A text longer than the limit forms a
    run of its own; a null text is empty.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        row = 0
        while row < len(texts):
            stop = int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1
            stop = min(max(stop, row + 1), len(texts))
            yield batch.slice(row, stop - row), raw[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
            row = stop
        del texts, offsets, data, ends, raw
        release_memory()

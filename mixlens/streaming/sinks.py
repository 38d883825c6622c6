"""Idempotent streaming sinks.

``BatchLogSink`` is a ``foreachBatch`` writer that stores every micro-batch
in its own ``_batch=<id>`` partition with dynamic partition overwrite. A
batch that is replayed after a failure rewrites exactly its own partition,
so retries never duplicate rows. Stateful stream operators in update mode
emit the new full value of every key they touch, so the current table is
the row of each key from its highest batch (merge on read).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "_batch"
# Snapshots of a log live beside it, one folder per newest batch they include.
SNAPSHOTS = "_snapshots"


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """Newest batch id covered by a complete snapshot of the log at ``path``."""
    root, fs = _fs(spark, path + SNAPSHOTS)
    if not fs.exists(root):
        return None
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    return max(done) if done else None


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes one micro-batch into its own partition, replacing a previous attempt of it."""
    (df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COL).parquet(path))


class BatchLogSink:
    """A ``foreachBatch`` function appending each micro-batch idempotently to ``path``."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, self.path, batch_id)


def read_log(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Every stored batch of a log, or an empty table of ``schema`` before the first batch."""
    full = f"{schema}, {BATCH_COL} long" if schema else None
    if path_exists(spark, path):
        return spark.read.schema(full).parquet(path) if full else spark.read.parquet(path)
    if full is None:
        raise FileNotFoundError(path)
    return spark.createDataFrame([], full)


def _resolve(log: DataFrame, keys: Sequence[str], sums: Sequence[str], mostly_once: bool) -> DataFrame:
    if sums:
        return totals_by_key(log, keys, sums)
    return latest_of_repeated(log, keys) if mostly_once else latest_by_key(log, keys)


def current_table(spark: SparkSession, path: str, keys: Sequence[str], schema: str,
                  sums: Sequence[str] = (), mostly_once: bool = False) -> DataFrame:
    """The current row of every key: the newest snapshot plus the batches after it.

    Without ``sums`` a key's row comes from its latest batch; with ``sums``
    those columns are added up over all batches (counts kept per batch).
    ``mostly_once`` suits wide tables whose keys, never NULL, seldom come again.
    """
    upto = latest_snapshot(spark, path)
    log = read_log(spark, path, schema)
    if upto is None:
        return _resolve(log, keys, sums, mostly_once)
    base = spark.read.schema(schema).parquet(f"{path}{SNAPSHOTS}/upto={upto}").withColumn(
        BATCH_COL, F.lit(upto).cast("long"))
    return _resolve(base.unionByName(log.filter(F.col(BATCH_COL) > upto)), keys, sums, mostly_once)


def compact(spark: SparkSession, path: str, keys: Sequence[str], schema: str, every: int = 50,
            sums: Sequence[str] = (), mostly_once: bool = False) -> None:
    """Snapshots the current table once ``every`` batches have arrived since the last snapshot.

    Reads then start from the snapshot instead of replaying every batch. A
    snapshot counts only once complete (its success marker written), so an
    interrupted compaction is ignored and redone; stored batches are kept.
    """
    if not path_exists(spark, path):
        return
    newest = read_log(spark, path, schema).agg(F.max(BATCH_COL)).first()[0]
    upto = latest_snapshot(spark, path)
    if newest is None or newest - (upto if upto is not None else -1) < every:
        return
    table = current_table(spark, path, keys, schema, sums, mostly_once)
    table.write.mode("overwrite").parquet(f"{path}{SNAPSHOTS}/upto={newest}")


def resolved_table(spark: SparkSession, path: str, keys: Sequence[str], schema: str,
                   compact_every: int = 50, sums: Sequence[str] = (), mostly_once: bool = False) -> DataFrame:
    """The current table of a batch log, snapshotting it first when enough batches piled up."""
    compact(spark, path, keys, schema, compact_every, sums, mostly_once)
    return current_table(spark, path, keys, schema, sums, mostly_once)


def totals_by_key(log: DataFrame, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Per key, ``sums`` added over all batches and the other columns from the latest batch."""
    values = [c for c in log.columns if c not in keys and c not in sums and c != BATCH_COL]
    aggs = [F.sum(c).alias(c) for c in sums]
    if values:
        aggs.append(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
    out = log.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], *sums)


def latest_by_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of each key from its highest batch.

    A ``max_by`` aggregate keeps one candidate per key in each task before
    the shuffle, so a key updated in many batches costs one row per task.
    """
    values = [c for c in log.columns if c not in keys and c != BATCH_COL]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def latest_of_repeated(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of each key from its highest batch, where few keys have more than one row.

    Only the keys are grouped, to find those that came again. All other rows
    stay as they are stored, so wide rows are not sorted to compare them.
    """
    repeated = log.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(*keys)
    if repeated.isEmpty():
        return log.drop(BATCH_COL)
    once = log.join(repeated, list(keys), "left_anti").drop(BATCH_COL)
    return once.unionByName(latest_by_key(log.join(repeated, list(keys), "left_semi"), keys))

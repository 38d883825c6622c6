"""Session defaults and the shared working folder of a job.

Jobs that write tables (partitioned readings, streaming targets, the data
card) put them under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage visible to every executor. Only when the
setting is absent, as in a local session, a fresh folder is created and
registered as the checkpoint directory.
"""

from __future__ import annotations

import hashlib
import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

from mixlens import __version__

log = logging.getLogger(__name__)

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "mixlens",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the defaults the jobs assume (AQE, UTC, dynamic overwrite)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, from the session."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="mixlens-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s", local)
    sc.setCheckpointDir(local)
    return local


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable output folder for one job over given inputs.

    The same job over the same inputs reuses the folder, so a rerun replaces
    its earlier output and a stream resumes from its saved progress. The
    package version is part of the key: stream state written by another
    version (whose state layout may differ) is never resumed.
    """
    key = "\x00".join([__version__, *inputs])
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/mixlens/{job}-{digest}"



def run_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A new folder under the job's own, so that results of earlier runs stay readable."""
    return f"{job_dir(spark, job, *inputs)}/run-{uuid.uuid4().hex}"

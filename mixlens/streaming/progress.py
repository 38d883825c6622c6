"""Working folders of stream jobs that notice when their source was replaced.

A stream resumes by file name, so a table written anew at the same path would
count as already read. Each job therefore keeps the length and modification
time of the files it has read; when one of them has changed, the job starts
over in a fresh folder. Files added to the source resume as usual, and files
removed from it stay loaded, so a landing folder can be cleaned up. Only a table
that was written anew as a whole, with none of the earlier files left, counts
as replaced too.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from mixlens.operators.card import write_text_file
from mixlens.session import job_dir

WRITTEN = "/_SUCCESS"  # the marker that Spark writes anew with each write into a folder


def source_files(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Length and modification time of every file at or under ``path``."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listing = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    found = {}
    while listing.hasNext():
        status = listing.next()
        found[status.getPath().toString()] = [status.getLen(), status.getModificationTime()]
    return found


def _read_json(spark: SparkSession, path: str) -> dict:
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(target):
        return {"run": 0, "files": {}}
    stream = fs.open(target)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def was_replaced(seen: dict[str, list[int]], files: dict[str, list[int]]) -> bool:
    """Whether the files ``seen`` by earlier runs were changed, or gave way to a table written anew."""
    changed = {name for name in seen.keys() & files.keys() if seen[name] != files[name]}
    marked = {name for name in changed if name.endswith(WRITTEN)}
    read = {name for name in seen if not _is_hidden(name)}
    return any(not _is_hidden(name) for name in changed) or bool(marked and read and not read & files.keys())


def _is_hidden(name: str) -> bool:
    """Spark does not read files whose names begin so."""
    return name.rsplit("/", 1)[-1].startswith(("_", "."))


def resumable_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder in which ``job`` resumes reading ``source``, or a fresh one if read files have changed."""
    base = job_dir(spark, job, source)
    record = _read_json(spark, f"{base}/source.json")
    files = source_files(spark, source)
    if was_replaced(record["files"], files):
        record = {"run": record["run"] + 1, "files": {}}
    write_text_file(spark, f"{base}/source.json", json.dumps({"run": record["run"], "files": record["files"] | files}))
    return f"{base}/run-{record['run']}"

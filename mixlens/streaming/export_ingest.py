"""Incremental loading of export files as they land, exactly once per line.

Raw export lines land as Parquet files of (file_name, line_no, raw) under a
folder. A file stream source tracks which landed files were processed, and
``foreachBatch`` parses the new lines with the same header-by-name parser as
the batch loader. The lines of one export file may be split over several
landed files and micro-batches, header included.

Each micro-batch writes into its own ``_batch`` partition of four tables:

* ``header_lines``: header lines (line 1) that arrived in the batch;
* ``readings``: typed data lines whose file header is known by then;
* ``pending``: lines whose header has not arrived yet; they are parsed in
  the batch that brings their header;
* ``loaded_files``: the ledger of export files with lines loaded in the batch.

A batch interrupted midway is replayed by the stream with the same id and
overwrites its own partitions, so a restart neither loses nor repeats work.
A line delivered again (same file name and line number) is stored once: the
table keeps, per (file_name, line_no), the row of the latest batch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.functions.catalog import DOUBLE, EXPORT_COLUMNS
from mixlens.sources import exports
from mixlens.streaming.sinks import BATCH_COL, latest_by_key, read_log, resolved_table, write_batch

LINES_SCHEMA = "file_name string, line_no bigint, raw binary"
READINGS_SCHEMA = "file_name string, line_no bigint, " + ", ".join(
    f"{c.name} {'double' if c.kind == DOUBLE else 'string'}" for c in EXPORT_COLUMNS)


class ExportLoadSink:
    """``foreachBatch`` function loading the lines of one micro-batch."""

    def __init__(self, work: str):
        self.work = work

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        w = self.work
        # The micro-batch (bounded by the files taken per trigger) feeds four
        # writes; keeping it and the file layouts avoids reading it four times.
        lines = batch.select("file_name", "line_no", "raw").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            new_headers = lines.filter(F.col("line_no") == 1)
            write_batch(new_headers, f"{w}/header_lines", batch_id)
            # Lines parked earlier whose header arrives in this batch.
            waiting = (read_log(spark, f"{w}/pending", LINES_SCHEMA).filter(F.col(BATCH_COL) < batch_id)
                       .join(new_headers.select("file_name").distinct(), "file_name", "left_semi")
                       .drop(BATCH_COL))
            body = lines.filter(F.col("line_no") > 1).unionByName(waiting)
            # Of all headers landed so far, only those of the files in this batch are parsed.
            headers = (read_log(spark, f"{w}/header_lines", LINES_SCHEMA).filter(F.col(BATCH_COL) <= batch_id)
                       .join(body.select("file_name").distinct(), "file_name", "left_semi"))
            layouts = exports.header_layouts(latest_by_key(headers, ["file_name", "line_no"])).persist(
                StorageLevel.MEMORY_AND_DISK)
            known = layouts.select("file_name")
            parsable = body.join(known, "file_name", "left_semi")
            write_batch(body.join(known, "file_name", "left_anti"), f"{w}/pending", batch_id)
            readings = exports.typed_readings(exports.classified_lines(parsable, layouts))
            write_batch(readings, f"{w}/readings", batch_id)
            write_batch(parsable.select("file_name").distinct(), f"{w}/loaded_files", batch_id)
            layouts.unpersist()
        finally:
            lines.unpersist()


def incremental_load(spark: SparkSession, source: str, work: str, files_per_batch: int = 64) -> DataFrame:
    """Loads every export line that landed at ``source`` since the last run; returns the table."""
    stream = spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    (stream.writeStream.option("checkpointLocation", f"{work}/checkpoint")
     .foreachBatch(ExportLoadSink(work)).trigger(availableNow=True).start().awaitTermination())
    return loaded_readings(spark, work)


def loaded_readings(spark: SparkSession, work: str) -> DataFrame:
    """The loaded readings: one row per (file_name, line_no), from its latest batch."""
    return resolved_table(spark, f"{work}/readings", ["file_name", "line_no"], READINGS_SCHEMA, mostly_once=True)

"""Reading export files from storage as numbered raw lines.

Exports are tab-separated Latin-1 text. Spark's text source splits large files
over many tasks and hands on each line's bytes as they are. It does not number
lines, though, so the lines of every split are counted first; a line's number
is then its place in its split plus the lines of the splits before. The result
has the same shape as the stored ``export_lines`` table, so every export job
runs on files from disk too.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixlens.sources.exports import (ENCODING, NULL_TOKENS, SEPARATOR, classified_lines, other_columns,
                                     typed_columns)


def fixed_folder(spark: SparkSession, pattern: str) -> str:
    """The folder above the first wildcard of ``pattern``, as Spark spells it in file paths."""
    steps = pattern.split("/")
    wild = next((k for k, step in enumerate(steps) if re.search(r"[*?\[{]", step)), None)
    above = pattern if wild is None else "/".join(steps[:wild]) or "/" * min(wild, 1) or "."
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(above)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if wild is None and fs.exists(folder) and fs.getFileStatus(folder).isFile():
        folder = folder.getParent()
    return fs.makeQualified(folder).toString().rstrip("/")


def read_export_lines(spark: SparkSession, pattern: str, recursive: bool = False) -> DataFrame:
    """(file_name, line_no, raw) for every line of the files matching ``pattern``.

    ``file_name`` is the file's path below the fixed part of the pattern, so
    files of the same name in several folders stay apart; ``raw`` holds the
    line's bytes without the line break (a '\\r' before it is dropped too), in
    any encoding that writes line breaks as ASCII does. The final line break
    of a file does not start an extra empty line.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", str(recursive).lower())
    # Row ids grow by one from line to line within a split, and are the same in both scans of the files.
    lines = reader.text(pattern).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"), F.col("value").cast("binary").alias("raw"))
    splits = lines.groupBy("path", "split").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("split")) - F.col("n")
    splits = splits.select("path", "split", (before - F.col("first") + 1).alias("shift"))

    # Metadata paths are written as in a URL, in which a plus sign stands for itself.
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    folder = fixed_folder(spark, pattern) + "/"
    name = F.when(F.startswith(path, F.lit(folder)), F.substr(path, F.lit(len(folder) + 1))).otherwise(path)
    ends_in_return = F.expr("substring(raw, length(raw), 1) = X'0D'")
    return lines.join(splits, ["path", "split"]).select(
        name.alias("file_name"), (F.col("row") + F.col("shift")).alias("line_no"),
        F.when(ends_in_return, F.expr("substring(raw, 1, length(raw) - 1)")).otherwise(F.col("raw")).alias("raw"))


def read_exports(spark: SparkSession, pattern: str, null_tokens=NULL_TOKENS, separator: str = SEPARATOR,
                 encoding: str = ENCODING) -> DataFrame:
    """Typed readings of every export file matching ``pattern``, columns matched by header name.

    Files whose headers differ are combined by column name; columns a file
    lacks are NULL. Columns the catalogue does not know are kept as text in
    the map ``other_columns``, by header label. Footers, blank lines and other
    non-data lines are left out.
    """
    lines = classified_lines(read_export_lines(spark, pattern), None, separator, encoding)
    return lines.filter("is_data").select("file_name", "line_no", *typed_columns(null_tokens),
                                          other_columns(null_tokens).alias("other_columns"))

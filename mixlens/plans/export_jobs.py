"""Jobs over raw export lines: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixlens.functions.exprs import kept
from mixlens.operators import energy, table_card
from mixlens.plans.card_jobs import CARD_META, build_and_write_card, write_card
from mixlens.session import run_dir
from mixlens.sources import exports
from mixlens.sources.tables import read_table, stream_glob, table_path
from mixlens.streaming.export_ingest import incremental_load
from mixlens.streaming.progress import resumable_dir


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def load_exports_to(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Parses export lines once and writes readings, non-data lines and header columns.

    ``lines/is_data=true`` holds the typed readings, ``lines/is_data=false``
    the text of all other lines. Returns the readings read back from there,
    so later steps start from stored data rather than from the parsing lineage.
    """
    layouts = exports.header_layouts(lines)
    parsed = exports.parsed_lines(exports.classified_lines(lines, layouts))
    parsed.write.partitionBy("is_data").parquet(f"{out_dir}/lines")
    exports.header_columns(layouts).write.parquet(f"{out_dir}/header_columns")
    return spark.read.schema(parsed.schema).parquet(f"{out_dir}/lines").filter("is_data").drop("is_data", "text")


def load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_exports_to(spark, _lines(spark, data_dir), run_dir(spark, "load_exports", data_dir))


def incremental_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the export files landed in the stored lines table, resuming from earlier runs."""
    source = table_path(data_dir, "export_lines")
    return incremental_load(spark, stream_glob(source), resumable_dir(spark, "incremental_export_load", source))


def export_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.file_inventory(_lines(spark, data_dir))


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.header_drift(_lines(spark, data_dir))


def malformed_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.malformed_lines(_lines(spark, data_dir))


def export_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.duplicate_files(_lines(spark, data_dir))


def mix_report_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run: load exports, keep rows with consumption, report yearly energy.

    Alongside the returned yearly table it writes the monthly profile and
    the data card (type labels over all loaded rows, statistics over kept
    rows, descriptions from the column dictionary).
    """
    out = run_dir(spark, "mix_report_from_exports", data_dir)
    loaded = load_exports_to(spark, _lines(spark, data_dir), f"{out}/load")
    readings = loaded.withColumnRenamed("file_name", "source_file")
    energy.monthly_profile(readings).write.parquet(f"{out}/monthly_profile")
    build_and_write_card(spark, readings, read_table(spark, data_dir, "column_notes"),
                         f"{out}/card.yaml", CARD_META)
    return energy.annual_energy(kept(readings))


def profile_raw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles the raw export files, whatever columns their headers name, and writes their card document."""
    features = table_card.raw_export_card(_lines(spark, data_dir), read_table(spark, data_dir, "column_notes"))
    return write_card(spark, features, f"{run_dir(spark, 'profile_raw_exports', data_dir)}/card.yaml",
                      {**CARD_META, "name": "export_lines"})

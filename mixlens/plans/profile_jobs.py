"""Column profiling jobs over a data set folder: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixlens.operators import profiling
from mixlens.sources.tables import read_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mix_readings")


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_types(_readings(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(_readings(spark, data_dir))


def column_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_samples(_readings(spark, data_dir))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_histogram_report(_readings(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_summary(_readings(spark, data_dir)).drop("position")


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_quartiles(_readings(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_column_profile(_readings(spark, data_dir))


def mixed_type_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.mixed_type_values(_readings(spark, data_dir))


def coerce_detail_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.coerce_detail_columns(_readings(spark, data_dir))

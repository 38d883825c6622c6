"""Energy-mix jobs over a data set folder: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixlens.operators import energy
from mixlens.sources.tables import read_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mix_readings")


def annual_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.annual_energy(_readings(spark, data_dir))


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.monthly_profile(_readings(spark, data_dir))


def stacked_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.stacked_series(_readings(spark, data_dir))


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.period_labels(_readings(spark, data_dir))


def required_value_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.required_value_filter(_readings(spark, data_dir)).select(
        "source_file", "line_no", "zone_id", "date_text", "heures", "consommation")


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.calendar_columns(_readings(spark, data_dir))


def monthly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.monthly_energy(_readings(spark, data_dir))


def annual_energy_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.annual_energy_by_zone(_readings(spark, data_dir))


def region_annual_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.region_annual_energy(_readings(spark, data_dir))


def energy_mix_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.energy_mix_shares(_readings(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.year_over_year_change(_readings(spark, data_dir))


def consumption_by_zone_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.consumption_by_zone_kind(_readings(spark, data_dir),
                                           read_table(spark, data_dir, "zones"))


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.daily_energy(_readings(spark, data_dir))


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.hourly_resample(_readings(spark, data_dir))


def daily_profile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.daily_profile_by_month(_readings(spark, data_dir))


def net_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.net_load(_readings(spark, data_dir))


def exchange_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.exchange_balance(_readings(spark, data_dir))


def storage_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.storage_energy(_readings(spark, data_dir))


def co2_intensity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.co2_intensity_profile(_readings(spark, data_dir))


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.region_rollup(_readings(spark, data_dir))

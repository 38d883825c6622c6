"""Quality, time-series and forecast jobs over a data set folder: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.operators import correlation, current_series, forecast, quality, reexports, timeseries
from mixlens.session import job_dir, run_dir
from mixlens.sources.published import publish
from mixlens.sources.tables import read_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mix_readings")


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zones")


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the rows failing any rule to a quarantine table, then counts rows per rule from it."""
    out = f"{run_dir(spark, 'validate_readings', data_dir)}/quarantine"
    quality.quarantine_rows(_readings(spark, data_dir), _zones(spark, data_dir)).write.parquet(out)
    return quality.rule_counts(spark.read.parquet(out))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_readings(_readings(spark, data_dir))


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes one reading per zone and slot and returns the stored table."""
    out = f"{run_dir(spark, 'dedup_readings', data_dir)}/readings"
    quality.dedup_readings(_readings(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def grid_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.grid_completeness(_readings(spark, data_dir))


def detail_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.detail_consistency_check(_readings(spark, data_dir))


def balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.balance_check(_readings(spark, data_dir))


def zone_monthly_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.zone_monthly_energy_balance(_readings(spark, data_dir))


def forecast_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.forecast_outliers(_readings(spark, data_dir))


def orphan_zone_references(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {"mix_readings": _readings(spark, data_dir),
              "realtime_updates": read_table(spark, data_dir, "realtime_updates")}
    return quality.orphan_zone_references(tables, _zones(spark, data_dir))


def stream_export_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.stream_export_agreement(_readings(spark, data_dir),
                                           read_table(spark, data_dir, "realtime_updates"))


def zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.zone_coverage(_readings(spark, data_dir), _zones(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.preview_rows(_readings(spark, data_dir))


def write_readings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the kept readings as a table partitioned by year and counts its rows per year.

    Spark sizes the files: small parts of a year are joined and large ones
    split, whatever a year's share of the rows.
    """
    rows = quality.readings_by_year(_readings(spark, data_dir)).hint("rebalance", "year")
    table = publish(spark, f"{job_dir(spark, 'write_readings_by_year', data_dir)}/readings",
                    lambda path: rows.write.partitionBy("year").parquet(path))
    return spark.read.parquet(table).groupBy("year").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.col("year").cast("int").alias("year"), "n_rows")


def reexport_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reexports.reexport_changes(_readings(spark, data_dir))


def peak_demand_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.peak_demand_top(_readings(spark, data_dir))


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.load_duration_curve(_readings(spark, data_dir))


def approx_load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.approx_load_duration_curve(_readings(spark, data_dir))


def ramp_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.ramp_rates(_readings(spark, data_dir))


def rolling_weekly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.rolling_weekly_mean(_readings(spark, data_dir))


def forecast_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_error_metrics(_readings(spark, data_dir))


def forecast_bias_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_bias_by_hour(_readings(spark, data_dir))


def consumption_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.consumption_trends(_readings(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.measure_correlations(_readings(spark, data_dir))


def missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_series.missing_periods(_readings(spark, data_dir), read_table(spark, data_dir, "realtime_updates"))


def current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes exports and live feed merged into one series and returns the stored table."""
    rows = current_series.current_readings(_readings(spark, data_dir), read_table(spark, data_dir, "realtime_updates"))
    table = publish(spark, f"{job_dir(spark, 'current_readings', data_dir)}/readings", rows.write.parquet)
    return spark.read.schema(rows.schema).parquet(table)

"""Jobs over the real-time update stream of a data set folder: each takes (spark, data_dir).

The stream jobs watch the stored update table as their landing path and keep
their checkpoint and output under the job's shared working folder, so a
rerun resumes from saved progress; if the table was replaced, it starts over.
The reports at the end all read the table that ``streaming_dedup`` keeps, after
bringing it up to date; like any stream job, it runs once at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixlens.sources.tables import read_table, stream_glob, table_path
from mixlens.streaming import energy_totals, forecast_check, realtime
from mixlens.streaming.progress import resumable_dir


def _source(data_dir: str) -> str:
    return stream_glob(table_path(data_dir, "realtime_updates"))


def _work(spark: SparkSession, job: str, data_dir: str) -> str:
    return resumable_dir(spark, job, table_path(data_dir, "realtime_updates"))


def realtime_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return realtime.latest_values(spark, _source(data_dir), _work(spark, "realtime_latest_values", data_dir))


def realtime_merge_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return realtime.merge_readings(spark, _source(data_dir), _work(spark, "realtime_merge_readings", data_dir))


def streaming_hourly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return realtime.hourly_consumption(spark, _source(data_dir),
                                       _work(spark, "streaming_hourly_consumption", data_dir))


def streaming_late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return realtime.late_updates(spark, _source(data_dir), _work(spark, "streaming_late_updates", data_dir))


def streaming_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return realtime.deduplicated(spark, _source(data_dir), _work(spark, "streaming_dedup", data_dir))


def realtime_revision_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return realtime.revision_stats(streaming_dedup(spark, data_dir))


def publication_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return realtime.publication_latency(streaming_dedup(spark, data_dir))


def zone_stream_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return realtime.zone_activity(streaming_dedup(spark, data_dir), read_table(spark, data_dir, "zones"))


def live_energy_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy_totals.live_energy_mix(spark, _source(data_dir), _work(spark, "live_energy_mix", data_dir))


def live_forecast_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_check.live_forecast_check(
        spark, _source(data_dir), _work(spark, "live_forecast_check", data_dir), read_table(spark, data_dir, "mix_readings"),
        read_table(spark, data_dir, "zones"))

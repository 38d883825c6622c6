"""Every job that has result SQL returns the same rows as DuckDB over the same tables."""

import pytest
from support import assert_same, duck

from mixlens.operators import card, correlation, current_series, energy, forecast, profiling, quality, reexports, timeseries
from mixlens.plans import card_jobs, energy_jobs, profile_jobs, quality_jobs, stream_jobs
from mixlens.streaming import energy_totals, realtime

CASES = [
    (energy_jobs.annual_energy, energy.ANNUAL_ENERGY_SQL),
    (energy_jobs.monthly_profile, energy.MONTHLY_PROFILE_SQL),
    (energy_jobs.stacked_series, energy.STACKED_SERIES_SQL),
    (energy_jobs.period_labels, energy.PERIOD_LABELS_SQL),
    (energy_jobs.required_value_filter, energy.REQUIRED_VALUE_FILTER_SQL),
    (energy_jobs.calendar_columns, energy.CALENDAR_COLUMNS_SQL),
    (energy_jobs.annual_energy_by_zone, energy.ANNUAL_ENERGY_BY_ZONE_SQL),
    (energy_jobs.monthly_energy, energy.MONTHLY_ENERGY_SQL),
    (energy_jobs.region_annual_energy, energy.REGION_ANNUAL_ENERGY_SQL),
    (energy_jobs.energy_mix_shares, energy.ENERGY_MIX_SHARES_SQL),
    (energy_jobs.year_over_year_change, energy.YEAR_OVER_YEAR_CHANGE_SQL),
    (energy_jobs.consumption_by_zone_kind, energy.CONSUMPTION_BY_ZONE_KIND_SQL),
    (energy_jobs.daily_energy, energy.DAILY_ENERGY_SQL),
    (energy_jobs.hourly_resample, energy.HOURLY_RESAMPLE_SQL),
    (energy_jobs.daily_profile_by_month, energy.DAILY_PROFILE_BY_MONTH_SQL),
    (energy_jobs.net_load, energy.NET_LOAD_SQL),
    (energy_jobs.exchange_balance, energy.EXCHANGE_BALANCE_SQL),
    (energy_jobs.storage_energy, energy.STORAGE_ENERGY_SQL),
    (energy_jobs.co2_intensity_profile, energy.CO2_INTENSITY_PROFILE_SQL),
    (energy_jobs.region_rollup, energy.REGION_ROLLUP_SQL),
    (profile_jobs.column_types, profiling.COLUMN_TYPES_SQL),
    (profile_jobs.column_profile, profiling.COLUMN_PROFILE_SQL),
    (profile_jobs.column_samples, profiling.COLUMN_SAMPLES_SQL),
    (profile_jobs.value_histogram, profiling.VALUE_HISTOGRAM_SQL),
    (profile_jobs.numeric_summary, profiling.NUMERIC_SUMMARY_SQL),
    (profile_jobs.mixed_type_values, profiling.MIXED_TYPE_VALUES_SQL),
    (profile_jobs.coerce_detail_columns, profiling.COERCE_DETAIL_COLUMNS_SQL),
    (card_jobs.dictionary_lookup, card.DICTIONARY_LOOKUP_SQL),
    (card_jobs.dictionary_coverage, card.DICTIONARY_COVERAGE_SQL),
    (card_jobs.data_card_header, card.DATA_CARD_HEADER_SQL),
    (quality_jobs.validate_readings, quality.VALIDATE_READINGS_SQL),
    (quality_jobs.duplicate_readings, quality.DUPLICATE_READINGS_SQL),
    (quality_jobs.dedup_readings, quality.DEDUP_READINGS_SQL),
    (quality_jobs.grid_completeness, quality.GRID_COMPLETENESS_SQL),
    (quality_jobs.detail_consistency_check, quality.DETAIL_CONSISTENCY_CHECK_SQL),
    (quality_jobs.balance_check, quality.BALANCE_CHECK_SQL),
    (quality_jobs.zone_monthly_energy_balance, quality.ZONE_MONTHLY_ENERGY_BALANCE_SQL),
    (quality_jobs.forecast_outliers, quality.FORECAST_OUTLIERS_SQL),
    (quality_jobs.orphan_zone_references, quality.ORPHAN_ZONE_REFERENCES_SQL),
    (quality_jobs.zone_coverage, quality.ZONE_COVERAGE_SQL),
    (quality_jobs.stream_export_agreement, quality.STREAM_EXPORT_AGREEMENT_SQL),
    (quality_jobs.preview_rows, quality.PREVIEW_ROWS_SQL),
    (quality_jobs.reexport_changes, reexports.REEXPORT_CHANGES_SQL),
    (stream_jobs.live_energy_mix, energy_totals.LIVE_ENERGY_MIX_SQL),
    (quality_jobs.write_readings_by_year, quality.WRITE_READINGS_BY_YEAR_SQL),
    (quality_jobs.peak_demand_top, timeseries.PEAK_DEMAND_TOP_SQL),
    (quality_jobs.load_duration_curve, timeseries.LOAD_DURATION_CURVE_SQL),
    (quality_jobs.ramp_rates, timeseries.RAMP_RATES_SQL),
    (quality_jobs.rolling_weekly_mean, timeseries.ROLLING_WEEKLY_MEAN_SQL),
    (quality_jobs.forecast_error_metrics, forecast.FORECAST_ERROR_METRICS_SQL),
    (quality_jobs.forecast_bias_by_hour, forecast.FORECAST_BIAS_BY_HOUR_SQL),
    (quality_jobs.measure_correlations, correlation.MEASURE_CORRELATIONS_SQL),
    (quality_jobs.missing_periods, current_series.MISSING_PERIODS_SQL),
    (quality_jobs.current_readings, current_series.CURRENT_READINGS_SQL),
    (stream_jobs.realtime_latest_values, realtime.REALTIME_LATEST_VALUES_SQL),
    (stream_jobs.realtime_merge_readings, realtime.REALTIME_MERGE_READINGS_SQL),
    (stream_jobs.streaming_hourly_consumption, realtime.STREAMING_HOURLY_CONSUMPTION_SQL),
    (stream_jobs.streaming_late_updates, realtime.STREAMING_LATE_UPDATES_SQL),
    (stream_jobs.streaming_dedup, realtime.STREAMING_DEDUP_SQL),
    (stream_jobs.realtime_revision_stats, realtime.REALTIME_REVISION_STATS_SQL),
    (stream_jobs.publication_latency, realtime.PUBLICATION_LATENCY_SQL),
    (stream_jobs.zone_stream_activity, realtime.ZONE_STREAM_ACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_result_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_result_sql_on_odd_rows(spark, data_root, job, sql):
    """The small table with nulls, repeated rows and repeated keys gives the same answers."""
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), duck(odd), sql)

"""Plan checks: filters and projections reach the scan, no Python UDFs, bounded shuffles."""

from __future__ import annotations

import pytest

from mixlens.plans import energy_jobs, profile_jobs, quality_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ENERGY = [energy_jobs.annual_energy, energy_jobs.monthly_profile, energy_jobs.region_annual_energy,
          energy_jobs.daily_energy, energy_jobs.region_rollup, quality_jobs.forecast_error_metrics,
          quality_jobs.balance_check, profile_jobs.column_profile, profile_jobs.column_types]


@pytest.mark.parametrize("job", ENERGY, ids=[j.__name__ for j in ENERGY])
def test_no_python_udf_in_plan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_consumption_filter_and_projection_reach_the_scan(spark, sf0001):
    plan = _plan(energy_jobs.annual_energy(spark, sf0001))
    assert "PushedFilters: [IsNotNull(consommation)]" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read_schema = scan.split("ReadSchema: ")[1]
    assert "perimetre" not in read_schema and "gaz_cogen" not in read_schema


def test_yearly_energy_shuffles_once_with_partial_aggregation(spark, sf0001):
    plan = _plan(energy_jobs.annual_energy(spark, sf0001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan


def test_column_profile_aggregates_all_columns_in_one_pass(spark, sf0001):
    plan = _plan(profile_jobs.column_profile(spark, sf0001))
    assert plan.count("FileScan parquet") == 1


def test_job_folders_change_with_the_version(spark, monkeypatch):
    import mixlens.session as session

    before = session.job_dir(spark, "x", "/data")
    monkeypatch.setattr(session, "__version__", "other")
    assert session.job_dir(spark, "x", "/data") != before

"""Gaps, merged series, trends and correlations against values worked out by hand or with numpy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from mixlens.functions.catalog import DOUBLE_COLUMNS
from mixlens.operators.correlation import measure_correlations
from mixlens.operators.current_series import current_readings, missing_periods
from mixlens.operators.timeseries import consumption_trends
from mixlens.streaming.realtime import UPDATE_SCHEMA

FINAL, CONSOLIDATED, LIVE = "Données définitives", "Données consolidées", "Données temps réel"
NOON = dt.datetime(2024, 6, 1, 12)


def updates_of(spark, rows):
    """Updates from (zone, date, slot, nature, measure, value), published one minute after another."""
    return spark.createDataFrame(
        [(i, zone, dt.date.fromisoformat(date), slot, nature, measure, value, NOON + dt.timedelta(minutes=i), NOON)
         for i, (zone, date, slot, nature, measure, value) in enumerate(rows)], UPDATE_SCHEMA)


def test_missing_periods_by_hand(spark):
    readings = spark.createDataFrame([
        (1, "2020-12-30", "23:30", 5.0), (1, "2020-12-30", "23:30", 5.0),   # a repeated row
        (1, "2021-01-01", "00:30", 5.0), (1, "2021-01-01", "01:00", 5.0),   # a whole day and a half-hour are missing
        (1, "2021-01-01", "01:15", 5.0), (1, "2021-01-01", "01:30", math.nan), (1, "2021-01-01", "02:00", None),
        (1, "2021-01-01", "02:30", 0.0), (1, "2021-02-30", "02:30", 5.0),
        (2, "2021-01-01", "00:00", 1.0), (3, "2021-01-01", "00:00", None)],
        "zone_id bigint, date_text string, heures string, consommation double")
    updates = updates_of(spark, [
        (1, "2020-12-31", "00:00", LIVE, "Consommation", 4.0), (1, "2021-01-01", "00:00", LIVE, "Consommation", 4.0),
        (1, "2020-12-31", "00:30", LIVE, "Gaz", 4.0),
        (1, "2020-12-31", "01:00", LIVE, "Consommation", 4.0), (1, "2020-12-31", "01:00", FINAL, "Consommation", None),
        (1, "2021-01-01", "00:30", LIVE, "Consommation", 4.0), (1, "2021-01-01", "03:00", LIVE, "Consommation", 4.0),
        (1, "2020-12-30", "12:00", LIVE, "Consommation", 4.0), (4, "2021-01-01", "00:00", LIVE, "Consommation", 4.0)])
    got = sorted(tuple(r) for r in missing_periods(readings, updates).collect())
    assert got == [(1, dt.datetime(2020, 12, 31), dt.datetime(2021, 1, 1, 0, 30), 49, 2),
                   (1, dt.datetime(2021, 1, 1, 1, 30), dt.datetime(2021, 1, 1, 2, 30), 2, 0)]


def test_the_most_final_value_of_both_sides_counts(spark):
    measures = "consommation double, nucleaire double, eolien double, solaire double, gaz double, hydraulique double"
    readings = spark.createDataFrame([
        (1, "2021-01-01", "00:00", "a.xls", 2, CONSOLIDATED, 10.0, 20.0, None, math.nan, 50.0, 60.0),
        (1, "2021-01-01", "00:00", "b.xls", 2, LIVE, 11.0, 21.0, 31.0, 41.0, 51.0, 61.0)],   # less final as a whole
        f"zone_id bigint, date_text string, heures string, source_file string, line_no bigint, nature string, {measures}")
    updates = updates_of(spark, [
        (1, "2021-01-01", "00:00", CONSOLIDATED, "Consommation", 12.0),    # as final as the export
        (1, "2021-01-01", "00:00", FINAL, "Nucléaire", 22.0),
        (1, "2021-01-01", "00:00", LIVE, "Eolien", 32.0),
        (1, "2021-01-01", "00:00", FINAL, "Gaz", None), (1, "2021-01-01", "00:00", FINAL, "Charbon", 1.0),
        (9, "2021-01-01", "00:30", LIVE, "Solaire", 42.0), (9, "2021-01-01", "00:30", LIVE, "Solaire", 43.0)])
    expected = {
        (1, "00:00", "consommation", 10.0, CONSOLIDATED, "export"), (1, "00:00", "nucleaire", 22.0, FINAL, "feed"),
        (1, "00:00", "eolien", 32.0, LIVE, "feed"), (1, "00:00", "gaz", 50.0, CONSOLIDATED, "export"),
        (1, "00:00", "hydraulique", 60.0, CONSOLIDATED, "export"), (9, "00:30", "solaire", 43.0, LIVE, "feed")}
    for left, right in [(readings, updates), (readings.union(readings), updates.union(updates).orderBy("value_mw"))]:
        rows = current_readings(left, right).drop("date_text").collect()
        assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_both_sides_are_dealt_before_they_are_combined(spark, capsys):
    readings = spark.createDataFrame([], "source_file string, line_no long, zone_id long, date_text string, heures string, "
                                     "nature string, " + ", ".join(f"{c} double" for c in DOUBLE_COLUMNS))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        current_readings(readings, updates_of(spark, [(1, "2024-01-01", "00:00", LIVE, "Gaz", 1.0)])).explain()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    above = capsys.readouterr().out.split("Union")[0]
    # All measures of all slots would be sorted in the tasks that make them, though no two of a side can be combined.
    assert above.rindex("Exchange") > above.rindex("SortAggregate")


def test_trend_and_season_are_told_apart_in_spite_of_gaps(spark):
    first = dt.date(2015, 3, 1)
    rows = []
    for day in [*range(0, 200), *range(420, 800), *range(801, 1100, 7)]:
        date = first + dt.timedelta(days=day)
        t = (date - dt.date(2012, 1, 1)).days
        wave = 2 * math.pi * t / 365.25
        rows += [(1, str(date), 500 + 0.25 * t + 80 * math.cos(wave) - 30 * math.sin(wave))]
    rows += [(2, "2015-01-01", 1.0), (2, "2019-02-01", 2.0), (2, "2019-03-01", 3.0)]           # three months of the year
    rows += [(3, f"2015-{m:02}-01", float(m)) for m in range(1, 13)] + [(3, "not a date", 1.0)]  # less than two years
    got = consumption_trends(spark.createDataFrame(rows, "zone_id bigint, date_text string, consommation double")).collect()
    assert len(got) == len(rows) - 1
    for r in got:
        if r.zone_id > 1:
            assert (r.trend, r.season, r.residual) == (None, None, None)
            continue
        t = (r.date - dt.date(2012, 1, 1)).days
        assert r.trend == pytest.approx(500 + 0.25 * t, abs=0.002)
        assert r.season == pytest.approx(r.daily_mean - 500 - 0.25 * t, abs=0.002)
        assert abs(r.residual) <= 0.001


def test_correlations_match_numpy(spark):
    rng = np.random.default_rng(5)
    values = rng.normal(size=(60, len(DOUBLE_COLUMNS))).round(3)
    values[:, 2] = 1e9 + values[:, 0] * 3       # far from zero
    values[:, 3] = 0.1                          # never changes
    values[:, 4] = np.nan
    values[rng.random(60) < 0.3, 5] = np.nan
    rows = [(1, *map(float, v)) for v in values] + [(2, 1.0, *[None] * 13), (3, None, *[1.0] * 13)]
    df = spark.createDataFrame(rows, "zone_id bigint, " + ", ".join(f"{c} double" for c in DOUBLE_COLUMNS)).repartition(7)
    got = {(r.zone_id, r.measure_a, r.measure_b): (r.n, r.correlation) for r in measure_correlations(df).collect()}
    assert len(got) == 2 * 91
    for i, a in enumerate(DOUBLE_COLUMNS):
        for j, b in enumerate(DOUBLE_COLUMNS[i + 1:], i + 1):
            both = ~np.isnan(values[:, i]) & ~np.isnan(values[:, j])
            n, r = got[1, a, b]
            assert n == both.sum() and got[2, a, b] == (0, None)
            if 3 in (i, j) or n < 2:
                assert r is None
            else:
                assert r == pytest.approx(np.corrcoef(values[both, i], values[both, j])[0, 1], abs=2e-6)

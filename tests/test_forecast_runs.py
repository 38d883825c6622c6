"""The model trained from raw files, and the one that follows the live feed."""

from __future__ import annotations

import datetime as dt

import pytest

from mixlens.operators.forecast import errors_by_zone
from mixlens.operators.quality import dedup_readings
from mixlens.sources.exports import zones_of_files
from mixlens.streaming.forecast_check import live_forecast_check
from mixlens.streaming.realtime import UPDATE_SCHEMA

LIVE, FINAL = "Données temps réel", "Données définitives"


def test_files_belong_to_the_zone_whose_code_they_name(spark):
    names = ["mix_Z1_2020.xls", "mix_Z1_2020.xls", "mix_z1_2020.xls", "mix_Z2.xls", "mix__2020.xls", "Z1.xls", "mix_Z3_a_b.xls"]
    lines = spark.createDataFrame([(n,) for n in names], "file_name string")
    zones = spark.createDataFrame([(7, "Z1"), (5, "Z1"), (8, "Z2"), (9, "Z3")], "zone_id bigint, zone_code string")
    assert {tuple(r) for r in zones_of_files(lines, zones).collect()} == {
        ("mix_Z1_2020.xls", 5), ("mix_z1_2020.xls", None), ("mix_Z2.xls", None), ("mix__2020.xls", None), ("Z1.xls", None),
        ("mix_Z3_a_b.xls", 9)}


def test_errors_by_zone_by_hand(spark):
    before, after = dt.date(2022, 12, 31), dt.date(2023, 1, 1)
    rows = [(1, before, 5.0, 9.0), (1, after, 1.0, 2.0), (1, after, 3.0, 3.0), (2, before, 1.0, 1.0), (3, after, 4.0, 2.0)]
    got = errors_by_zone(spark.createDataFrame(rows, "zone_id bigint, date date, consommation double, prediction double"))
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 1, 2, 0.5, pytest.approx(0.5 ** 0.5), 0.5), (2, 1, 0, None, None, None), (3, 0, 1, 2.0, 2.0, None)]


def test_revisions_correct_the_error_and_not_the_prediction(spark, tmp_path):
    days = [dt.date(2022, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    readings = spark.createDataFrame(
        [(zone, str(d), slot, zone * load) for zone in (1, 2) for d in days for slot, load in (("00:00", 100.0), ("12:00", 200.0))]
        + [(1, "2023-05-01", "00:00", 9e9), (1, "2022-01-01", "00:00", None)],   # neither is a training row
        "zone_id bigint, date_text string, heures string, consommation double")
    zones = spark.createDataFrame([(1, "city", "North"), (2, "city", "South")], "zone_id bigint, kind string, region string")

    def land(*rows):
        published = dt.datetime(2023, 1, 2)
        spark.createDataFrame(
            [(i, zone, dt.date.fromisoformat(date), slot, nature, measure, value, published, published)
             for i, zone, date, slot, nature, measure, value in rows], UPDATE_SCHEMA).write.mode("append").parquet(str(tmp_path / "in"))

    def check():
        rows = live_forecast_check(spark, str(tmp_path / "in"), str(tmp_path / "work"), readings, zones).collect()
        assert len(rows) == len({(r.zone_id, r.reading_date, r.slot_start) for r in rows})
        return {(r.zone_id, r.slot_start): r for r in rows}

    land((1, 1, "2023-01-01", "00:00", LIVE, "Consommation", 110.0), (2, 2, "2023-01-01", "12:00", LIVE, "Consommation", None),
         (3, 99, "2023-01-01", "12:00", LIVE, "Consommation", 5.0), (4, 1, "2022-12-31", "00:00", LIVE, "Consommation", 1.0),
         (5, 1, "2023-01-01", "12:00", LIVE, "Gaz", 1.0))
    first = check()
    assert set(first) == {(1, "00:00"), (2, "12:00"), (99, "12:00")}
    assert first[1, "00:00"].predicted_mw == pytest.approx(100, rel=0.2)
    assert first[2, "12:00"].predicted_mw == pytest.approx(400, rel=0.2) and first[2, "12:00"].error_mw is None
    assert first[99, "12:00"].predicted_mw is not None

    land((6, 1, "2023-01-01", "00:00", FINAL, "Consommation", 90.0))
    land((7, 1, "2023-01-01", "00:00", LIVE, "Consommation", 500.0))   # late, and less final
    again = check()
    assert again[1, "00:00"].predicted_mw == first[1, "00:00"].predicted_mw
    assert (again[1, "00:00"].nature, again[1, "00:00"].actual_mw) == (FINAL, 90.0)
    assert again[1, "00:00"].error_mw == pytest.approx(again[1, "00:00"].predicted_mw - 90)
    assert again[2, "12:00"] == first[2, "12:00"]

"""Cards of any table, the line reader with small splits, the transformed data set and model selection.

All rows are made up for the tests.
"""

import math
import random

import pytest
import yaml
from pyspark.sql import functions as F

from mixlens.operators import reexports, table_card
from mixlens.plans import card_jobs, export_jobs, quality_jobs
from mixlens.sources.exports import header_layouts, load_exports
from mixlens.sources.files import read_export_lines


def test_card_of_a_frame_with_awkward_columns(spark):
    nan = float("nan")
    rows = [(1, "a", 1.0, None), (1, "a ", 2.0, None), (2, None, 3.0, None), (2, "a", 10.0, None), (3, "é", nan, None)]
    df = spark.createDataFrame(rows, "`key.1` long, `a``b` string, `mean` double, void date").coalesce(1)
    key, text, mean, void = table_card.frame_card(df).orderBy("position").collect()
    assert (key.column_name, key.type_label, key["count"], key.unique_count, key.duplicate_ratio, key["mean"]) == \
        ("key.1", "bigint", 5, 3, 0.4, None)
    assert (text.column_name, text.unique_count, text.missing_count, text.samples) == ("a`b", 3, 1, ["a", "a ", "é"])
    assert (mean["count"], mean.missing_ratio, mean["mean"], mean.q25, mean.q50, mean.q75) == (4, 0.2, 4.0, 1.75, 2.5, 4.75)
    assert mean["std"] == pytest.approx(math.sqrt(50 / 3)) and mean.samples == ["1.0", "2.0", "3.0", "10.0"]
    assert (void["count"], void.duplicate_ratio, void.missing_ratio, void.samples) == (0, None, 1.0, [])
    assert [r["count"] for r in table_card.frame_card(df.limit(0)).collect()] == [0, 0, 0, 0]


def test_card_of_exports_with_unknown_columns(spark):
    files = {"a.xls": ["Date\tHeures\tConsommation\tGaz", "2020-01-01\t00:00\t5\t1\t", "2020-01-01\t00:30\t\tND\t", "footer"],
             "b.xls": ["Date\tNouveau\tConsommation\tHeures\tNouveau", "2021-01-01\tx\t5.0\t00:00\ty", "2021-01-02\tNA\t7\t01:00",
                       "2021-01-03\t3\tNaN\t01:00"]}
    lines = spark.createDataFrame([(f, k, bytearray(t.encode("latin-1"))) for f, own in files.items() for k, t in enumerate(own, 1)],
                                  "file_name string, line_no long, raw binary")
    notes = spark.createDataFrame([("Nouveau", "a new column"), ("gaz", "other case")], "column_name string, description string")
    card = {r.column_name: r for r in table_card.raw_export_card(lines, notes).collect()}
    assert {n: r.position for n, r in card.items()} == {"Date": 1, "Heures": 2, "Consommation": 3, "Gaz": 4, "Nouveau": 5}
    use, gas, new = card["Consommation"], card["Gaz"], card["Nouveau"]
    # Three lines have a consumption; 5 and 5.0 are one number, shown as first written.
    assert (use.type_label, use["count"], use.unique_count, use["mean"], use.samples) == ("float64", 3, 2, pytest.approx(17 / 3), ["5", "7"])
    assert (gas.type_label, gas["count"], gas.missing_count, gas["mean"], gas.description) == ("object", 1, 2, None, "")
    assert (new.type_label, new["count"], new.samples, new.description) == ("object", 1, ["x"], "a new column")


def test_fields_of_raw_exports_are_counted_without_sorting_them(spark, capsys):
    lines = spark.createDataFrame([(f, n, text.encode()) for f in ("b", "a") for n, text in enumerate(
        ["Date\tConsommation", "2024-01-01\t5", f"2024-01-02\t{f}", "2024-01-03\t5"], 1)], "file_name string, line_no long, raw binary")
    layouts = header_layouts(lines)
    values = table_card.raw_export_values(lines, layouts, table_card.header_columns(layouts).checkpoint())
    assert [(r.value, r.freq) for r in values.filter("position = 2").orderBy("place").collect()] == [("5", 4), ("a", 1), ("b", 1)]
    values.explain()
    assert "SortAggregate" not in capsys.readouterr().out


def test_profiles_of_stored_tables(spark, sf0001):
    raw = export_jobs.profile_raw_exports(spark, sf0001).collect()
    readings, _, _ = load_exports(spark.read.parquet(f"{sf0001}/export_lines.parquet"))
    use = readings.filter("consommation is not null and not isnan(consommation)").agg(
        F.count("consommation"), F.count_distinct("consommation"), F.avg("consommation"), F.count("gaz_tac")).first()
    by_name = {r.column_name: r for r in raw}
    assert len(raw) == 40
    assert tuple(use)[:2] == (by_name["Consommation"]["count"], by_name["Consommation"].unique_count)
    assert by_name["Consommation"]["mean"] == pytest.approx(use[2]) and by_name["Gaz - TAC"]["count"] == use[3]
    cards = card_jobs.dataset_cards(spark, sf0001).collect()
    zones = spark.read.parquet(f"{sf0001}/zones.parquet")
    assert {r.column_name: r["count"] for r in cards if r.table_name == "zones"} == \
        zones.agg(*[F.count(c).alias(c) for c in zones.columns]).first().asDict()


def test_lines_keep_their_numbers_in_small_splits(spark, tmp_path):
    rng = random.Random(1)
    files = {f"plus+ %41 é ({k}).xls": [bytes(rng.choices(b"ab\t\xe9\xff;", k=rng.randint(0, 40))) for _ in range(n)]
             for k, n in enumerate([1, 500, 2000])}
    for k, (name, own) in enumerate(files.items()):
        end = (b"\n", b"\r\n", b"\n")[k]
        (tmp_path / name).write_bytes(end.join(own) + end * (k > 0))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_export_lines(spark, f"{tmp_path}/*.xls")
        assert spark.read.option("lineSep", "\n").text(str(tmp_path)).rdd.getNumPartitions() > 10
        found = sorted((r.file_name, r.line_no, bytes(r.raw)) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == sorted((name, k, line) for name, own in files.items() for k, line in enumerate(own, 1))


def readings(spark, rows):
    """Readings from (file, line, zone, date, time, status, {measure: value}); other columns are empty."""
    from mixlens.functions.catalog import EXPORT_COLUMNS
    kinds = {c.name: "double" if c.kind == "double" else "string" for c in EXPORT_COLUMNS}
    schema = "source_file string, line_no long, zone_id long, " + ", ".join(f"{c} {k}" for c, k in kinds.items())
    full = [(f, n, z, *[{"date_text": d, "heures": t, "nature": s, "perimetre": "r", **m}.get(c) for c in kinds]) for f, n, z, d, t, s, m in rows]
    return spark.createDataFrame(full, schema)


LAST, LIVE = "Données définitives", "Données temps réel"


def test_reexport_changes_by_hand(spark):
    slot = lambda f, n, t, m: (f, n, 1, "2024-01-01", t, LAST, m)
    rows = reexports.reexport_changes(readings(spark, [
        slot("x.xls", 2, "00:00", {"gaz": 1.0, "gaz_tac": "12"}), slot("x.xls", 3, "00:30", {"gaz": 2.0}),
        slot("x.xls", 4, "01:00", {"gaz": 5.0}), slot("x (1).xls", 2, "00:00", {"gaz": 4.0, "gaz_tac": "12.0"}),
        slot("x (1).xls", 3, "00:30", {"gaz": 7.0}), slot("x (1).xls", 9, "00:30", {}), slot("x (1).xls", 5, "02:00", {}),
        slot("y (1).xls", 2, "00:00", {"gaz": 1.0})])).collect()
    assert len(rows) == 36 and {r.source_file for r in rows} == {"x (1).xls"}
    by = {r.measure: tuple(r)[2:] for r in rows}
    assert by["gaz"] == (1, 1, 2, 2, 3.0, 3.0)          # a number became missing, another one rose by 3
    assert by["gaz_tac"] == (1, 1, 2, 0, 0.0, 0.0) and by["fioul"] == (1, 1, 2, 0, None, None)


def test_written_years_are_replaced_but_stay_readable(spark, sf0001):
    first = quality_jobs.write_readings_by_year(spark, sf0001)
    again = quality_jobs.write_readings_by_year(spark, sf0001).collect()
    assert sorted(first.collect()) == sorted(again)

"""Raw export parsing against a plain-Python reading of the same lines, and edge cases."""

from __future__ import annotations

import datetime as dt
import random
import re

import pyarrow.parquet as pq
import pytest

from mixlens.functions.catalog import DOUBLE, EXPORT_COLUMNS
from mixlens.plans import export_jobs
from mixlens.sources import exports

DATE_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _fields(text: str) -> list[str]:
    parts = text.split("\t")
    if parts and parts[-1] == "":
        parts = parts[:-1]
    return parts


def _date(s):
    if s is None or not DATE_RE.match(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def _num(s):
    try:
        return float(s)
    except (TypeError, ValueError):
        return None


def brute_force_load(files: dict[str, dict[int, bytes]]):
    """Readings, inventory and malformed lines computed line by line in Python."""
    readings, inventory, malformed = [], {}, []
    for name, lines in files.items():
        header = _fields(lines[1].decode("latin-1")) if 1 in lines else None
        pos = {label: header.index(label) for label in header} if header else {}
        dates, n_data = [], 0
        for no in sorted(lines):
            if no == 1:
                continue
            text = lines[no].decode("latin-1")
            f = _fields(text)
            d = _date(f[pos["Date"]] if "Date" in pos and pos["Date"] < len(f) else None)
            if d is not None:
                n_data += 1
                dates.append(d)
                row = [name, no]
                for c in EXPORT_COLUMNS:
                    i = pos.get(c.label)
                    v = f[i] if i is not None and i < len(f) else None
                    v = v if v != "" else None
                    row.append(_num(v) if c.kind == DOUBLE else v)
                readings.append(tuple(row))
            if not (d is not None and header is not None and len(f) >= len(header)):
                reason = "blank" if text == "" else ("short" if d is not None else "other")
                malformed.append((name, no, reason, len(f), len(header) if header else None))
        inventory[name] = (name, len(lines), len(header) if header else None, n_data,
                           min(dates) if dates else None, max(dates) if dates else None)
    return readings, inventory, malformed


def _files(path):
    t = pq.read_table(path).to_pylist()
    files: dict[str, dict[int, bytes]] = {}
    for r in t:
        files.setdefault(r["file_name"], {})[r["line_no"]] = r["raw"]
    return files


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _eq(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (a != a and b != b)
    return a == b


def test_load_exports_matches_line_by_line_parse(spark, sf001):
    files = _files(f"{sf001}/export_lines.parquet")
    expected, inventory, malformed = brute_force_load(files)
    got = export_jobs.load_exports(spark, sf001)
    assert got.columns == ["file_name", "line_no"] + [c.name for c in EXPORT_COLUMNS]
    got_rows = sorted((tuple(r) for r in got.collect()), key=_key)
    expected = sorted(expected, key=_key)
    assert len(got_rows) == len(expected)
    for g, e in zip(got_rows, expected):
        assert all(_eq(x, y) for x, y in zip(g, e)), (g, e)

    inv = {r["file_name"]: r for r in export_jobs.export_file_inventory(spark, sf001).collect()}
    assert set(inv) == set(inventory)
    for name, (_, n_lines, n_cols, n_data, first, last) in inventory.items():
        r = inv[name]
        assert (r["n_lines"], r["n_columns"], r["n_data_lines"], r["first_date"], r["last_date"]) == (
            n_lines, n_cols, n_data, first, last)

    bad = sorted(tuple(r) for r in export_jobs.malformed_export_lines(spark, sf001).collect())
    assert bad == sorted(malformed)


def _lines_df(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, bytearray(text.encode("latin-1"))) for name, lines in files.items()
            for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, raw binary")


# Two small exports written for this test: trailing tabs, a footer, reordered and
# added columns, a dotted name, a leading space, 'ND', and rows without consumption.
EDGE_FILES = {
    "export_2012.xls": [
        "Date\tHeures\tConsommation\tGaz\tSolaire\tGaz - Cogén.",
        "2012-01-01\t00:00\t100\t10\t\tND\t",
        "2012-01-01\t00:15\t\t999\t\t\t",
        "2012-01-01\t00:30\t200\t20\t\tND\t",
        "2012-02-29\t00:00\t300\t\t\t5\t",
        "end of export",
    ],
    "export_2019.xls": [
        "Date\tHeures\tGaz\tConsommation\tSolaire\tGaz - Cogén.\t Stockage batterie",
        "2019-01-01\t00:00\t60\t1000\t8\t5\t0\t",
        "2019-01-01\t00:15\t\t\t\t\t\t",
    ],
}


def test_edge_case_exports(spark):
    readings, rejected, headers = exports.load_exports(_lines_df(spark, EDGE_FILES))
    rows = {(r["file_name"], r["line_no"]): r for r in readings.collect()}
    assert len(rows) == 6
    a = rows[("export_2012.xls", 2)]
    assert (a["consommation"], a["gaz"], a["solaire"], a["gaz_cogen"], a["stockage_batterie"]) == (
        100.0, 10.0, None, "ND", None)
    b = rows[("export_2019.xls", 2)]
    assert (b["consommation"], b["gaz"], b["solaire"], b["gaz_cogen"], b["stockage_batterie"]) == (
        1000.0, 60.0, 8.0, "5", "0")
    assert [(r["file_name"], r["line_no"]) for r in rejected.collect()] == [("export_2012.xls", 6)]
    assert headers.filter("column_name = ' Stockage batterie'").count() == 1

    from mixlens.operators import energy
    kept = readings.withColumnRenamed("file_name", "source_file")
    annual = {r["year"]: r for r in energy.annual_energy(kept).collect()}
    assert annual[2012]["gaz"] == pytest.approx(1.5e-05) and annual[2012]["solaire"] == 0.0
    assert annual[2019]["gaz"] == pytest.approx(3e-05) and annual[2019]["solaire"] == pytest.approx(4e-06)
    monthly = {r["month"]: r for r in energy.monthly_profile(kept).collect()}
    assert (monthly[1]["gaz"], monthly[1]["solaire"]) == (30.0, 8.0)
    assert (monthly[2]["gaz"], monthly[2]["solaire"]) == (None, None)


def test_lines_look_up_the_layout_of_their_file(spark, capsys):
    lines = _lines_df(spark, {"a": ["Date\tHeures", "2024-01-01\t00:00"]})
    exports.classified_lines(lines).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan  # else a header is read anew for each line


def test_duplicate_files_are_confirmed_line_by_line(spark):
    base = EDGE_FILES["export_2012.xls"]
    files = {
        "a.xls": base,
        "a (1).xls": list(base),
        "b.xls": base[:-1] + ["other footer"],
        "c.xls": list(base),
        "d.xls": EDGE_FILES["export_2019.xls"],
    }
    got = sorted(tuple(r) for r in exports.duplicate_files(_lines_df(spark, files)).collect())
    assert got == [("a (1).xls", "a (1).xls", 3), ("a.xls", "a (1).xls", 3), ("c.xls", "a (1).xls", 3)]


def test_header_drift_counts_positions(spark):
    drift = {r["column_name"]: r for r in exports.header_drift(_lines_df(spark, EDGE_FILES)).collect()}
    assert drift["Gaz"]["n_files"] == 2 and drift["Gaz"]["n_positions"] == 2
    assert (drift["Gaz"]["min_year"], drift["Gaz"]["max_year"]) == (2012, 2019)
    assert drift[" Stockage batterie"]["n_files"] == 1


def test_incremental_load_survives_replays_and_new_files(spark, tmp_path):
    from mixlens.streaming.export_ingest import ExportLoadSink, incremental_load

    landing = tmp_path / "landing"
    work = str(tmp_path / "work")
    first = _lines_df(spark, {"export_2012.xls": EDGE_FILES["export_2012.xls"]}).coalesce(1)
    first.write.parquet(str(landing / "part1"))
    out = incremental_load(spark, str(landing / "*"), work)
    assert out.count() == 4
    # A second landing with a new file and a copy under another name.
    more = _lines_df(spark, {"export_2019.xls": EDGE_FILES["export_2019.xls"],
                             "export_2012 (1).xls": EDGE_FILES["export_2012.xls"]}).coalesce(1)
    more.write.parquet(str(landing / "part2"))
    out = incremental_load(spark, str(landing / "*"), work)
    assert out.count() == 4 + 2 + 4
    # Replaying the last batch (as after a crash before its commit) changes nothing.
    ExportLoadSink(work)(spark.read.parquet(str(landing / "part2")), 1)
    again = incremental_load(spark, str(landing / "*"), work)
    assert again.count() == 10
    assert again.select("file_name", "line_no").distinct().count() == 10
    # Lines delivered again under the same name and line number are stored once.
    first.write.parquet(str(landing / "part3"))
    assert incremental_load(spark, str(landing / "*"), work).count() == 10


def test_incremental_load_of_files_split_across_landings(spark, tmp_path):
    """Data lines may land before their header; they load once the header arrives."""
    from mixlens.streaming.export_ingest import incremental_load

    landing = tmp_path / "landing"
    work = str(tmp_path / "work")
    lines = _lines_df(spark, EDGE_FILES)
    lines.filter("line_no > 2").coalesce(1).write.parquet(str(landing / "a"))
    assert incremental_load(spark, str(landing / "*"), work).count() == 0
    lines.filter("line_no <= 2").coalesce(1).write.parquet(str(landing / "b"))
    out = incremental_load(spark, str(landing / "*"), work)
    expected = exports.load_exports(lines)[0]
    assert out.count() == expected.count() == 6
    assert out.exceptAll(expected.select(*out.columns)).count() == 0


def test_export_files_read_from_disk(spark, tmp_path):
    """Latin-1 files with trailing tabs, a CRLF line, a blank line and a final line break."""
    from mixlens.sources.files import read_export_lines

    folder = tmp_path / "exports"
    folder.mkdir()
    for name, lines in EDGE_FILES.items():
        text = "\n".join(lines) + "\n"
        if name == "export_2019.xls":
            text = text.replace("\n", "\r\n", 1) + "\n"
        (folder / name).write_bytes(text.encode("latin-1"))
    got = read_export_lines(spark, str(folder / "*.xls"))
    rows = {(r["file_name"], r["line_no"]): bytes(r["raw"]).decode("latin-1") for r in got.collect()}
    assert rows[("export_2012.xls", 1)] == EDGE_FILES["export_2012.xls"][0]
    assert rows[("export_2019.xls", 1)].endswith(" Stockage batterie")
    assert ("export_2012.xls", 7) not in rows
    assert rows[("export_2019.xls", 4)] == ""
    assert len(rows) == 6 + 4
    readings = exports.load_exports(got)[0]
    expected = exports.load_exports(_lines_df(spark, EDGE_FILES))[0]
    assert readings.exceptAll(expected).count() == 0 and expected.exceptAll(readings).count() == 0


def test_null_tokens_are_optional(spark):
    lines = _lines_df(spark, {"f.xls": ["Date\tHeures\tConsommation\tGaz - TAC", "2012-01-01\t00:00\t5\tND"]})
    plain = exports.load_exports(lines)[0].first()
    assert plain["gaz_tac"] == "ND"
    nulled = exports.load_exports(lines, null_tokens=("", "ND"))[0].first()
    assert nulled["gaz_tac"] is None and nulled["consommation"] == 5.0


def test_duplicate_files_match_grouping_by_content(spark, data_root):
    d = f"{data_root}/sf0.1"
    files = _files(f"{d}/export_lines.parquet")
    groups: dict[tuple, list[str]] = {}
    for name, lines in files.items():
        groups.setdefault(tuple(sorted(lines.items())), []).append(name)
    expected = sorted((f, min(g), len(g)) for g in groups.values() if len(g) > 1 for f in g)
    got = sorted(tuple(r) for r in export_jobs.export_duplicate_files(spark, d).collect())
    assert got == expected


def _random_exports(seed: int, n_files: int) -> dict[str, list[str]]:
    """Small made-up exports with shuffled and missing columns, odd lines and 'ND' values."""
    rng = random.Random(seed)
    labels = [c.label for c in EXPORT_COLUMNS]
    files = {}
    for i in range(n_files):
        cols = ["Date"] + rng.sample([x for x in labels if x != "Date"], rng.randint(3, 12))
        rng.shuffle(cols)
        lines = ["\t".join(cols) + ("\t" if rng.random() < 0.5 else "")]
        for j in range(rng.randint(0, 12)):
            kind = rng.random()
            if kind < 0.08:
                lines.append("")
                continue
            if kind < 0.14:
                lines.append("Fin de fichier")
                continue
            values = []
            for c in cols:
                if c == "Date":
                    values.append(rng.choice(["2015-03-0%d" % rng.randint(1, 9), "2015-02-30", "15/03/2015"]))
                else:
                    values.append(rng.choice(["", "ND", str(rng.randint(-50, 500)), "%d.0" % rng.randint(0, 9),
                                              "x1"]))
            if rng.random() < 0.2:
                values = values[:rng.randint(1, len(values))]
            lines.append("\t".join(values) + ("\t" if rng.random() < 0.5 else ""))
        files[f"rand_{seed}_{i}.xls"] = lines
    return files


@pytest.mark.parametrize("seed", [1, 2])
def test_random_exports_match_line_by_line_parse(spark, seed):
    files = _random_exports(seed, 40)
    as_bytes = {name: {i + 1: t.encode("latin-1") for i, t in enumerate(lines)} for name, lines in files.items()}
    expected, inventory, malformed = brute_force_load(as_bytes)
    df = _lines_df(spark, files)
    got = sorted((tuple(r) for r in exports.load_exports(df)[0].collect()), key=_key)
    expected = sorted(expected, key=_key)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert all(_eq(x, y) for x, y in zip(g, e)), (g, e)
    bad = sorted(tuple(r) for r in exports.malformed_lines(df).collect())
    assert bad == sorted(malformed)


def test_union_by_name_fills_missing_columns(spark):
    a = spark.createDataFrame([("2012-01-01", 1.0), ("2012-01-01", 1.0)], "date_text string, gaz double")
    b = spark.createDataFrame([(2.0, "2019-01-01", "0")], "gaz double, date_text string, stockage_batterie string")
    out = exports.union_by_name([a, b])
    assert out.columns == ["date_text", "gaz", "stockage_batterie"]
    assert sorted(tuple(r) for r in out.collect()) == [
        ("2012-01-01", 1.0, None), ("2012-01-01", 1.0, None), ("2019-01-01", 2.0, "0")]


def test_edge_case_exports_profile_and_summary(spark):
    from mixlens.operators import profiling

    readings = exports.load_exports(_lines_df(spark, EDGE_FILES))[0].withColumnRenamed("file_name", "source_file")
    assert readings.count() == 6
    summary = {r["column_name"]: r for r in profiling.numeric_summary(readings).collect()}
    c = summary["consommation"]
    assert (c["count"], c["mean"], c["q25"], c["q50"], c["q75"]) == (4, 400.0, 175.0, 250.0, 475.0)
    assert c["std"] == pytest.approx(408.248290463863)
    assert summary["pompage"]["count"] == 0 and summary["pompage"]["mean"] is None
    prof = {r["column_name"]: (r["count"], r["unique_count"]) for r in profiling.column_profile(readings).collect()}
    assert prof["date_text"] == (4, 3) and prof["heures"] == (4, 2) and prof["consommation"] == (4, 4)
    assert prof["gaz"] == (3, 3) and prof["solaire"] == (1, 1) and prof["gaz_cogen"] == (4, 2)
    assert prof["stockage_batterie"] == (1, 1)


def test_same_named_files_of_several_folders_stay_apart(spark, tmp_path):
    from mixlens.sources.files import read_exports

    for year in ("2012", "2013"):
        (tmp_path / year).mkdir()
        (tmp_path / year / "x.xls").write_bytes(f"Date\tGaz\n{year}-01-01\t5\n".encode("latin-1"))
    got = read_exports(spark, f"{tmp_path}/*/x.xls").select("file_name", "line_no", "date_text", "gaz")
    assert sorted(tuple(r) for r in got.collect()) == [
        ("2012/x.xls", 2, "2012-01-01", 5.0), ("2013/x.xls", 2, "2013-01-01", 5.0)]
    one = read_exports(spark, f"{tmp_path}/2012/x.xls").first()
    assert one["file_name"] == "x.xls"


def test_unknown_columns_separator_and_encoding(spark, tmp_path):
    from mixlens.sources.files import read_exports

    text = "Date|Nucléaire|Hydrogène|Hydrogène|Note\n2030-01-01|7|12|13|é\n2030-01-02|8\nfin\n"
    (tmp_path / "new.csv").write_bytes(text.encode("utf-8"))
    rows = read_exports(spark, f"{tmp_path}/*.csv", separator="|", encoding="UTF-8").orderBy("line_no").collect()
    assert [(r["nucleaire"], r["other_columns"]) for r in rows] == [
        (7.0, {"Hydrogène": "12", "Note": "é"}), (8.0, {"Hydrogène": None, "Note": None})]


def test_load_writes_readings_other_lines_and_headers(spark, tmp_path):
    out = str(tmp_path / "load")
    assert export_jobs.load_exports_to(spark, _lines_df(spark, EDGE_FILES), out).count() == 6
    other = spark.read.parquet(f"{out}/lines").filter("NOT is_data").select("file_name", "line_no", "text")
    assert [tuple(r) for r in other.collect()] == [("export_2012.xls", 6, "end of export")]
    assert spark.read.parquet(f"{out}/header_columns").count() == 6 + 7
    empty = export_jobs.load_exports_to(spark, _lines_df(spark, EDGE_FILES).limit(0), str(tmp_path / "none"))
    assert empty.count() == 0


def test_earlier_loads_stay_readable(spark, sf0001):
    first = export_jobs.load_exports(spark, sf0001)
    second = export_jobs.load_exports(spark, sf0001)
    assert first.count() == second.count() > 0

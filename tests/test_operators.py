"""Operators checked against brute-force answers on rows built here or read from the tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import yaml

from mixlens.functions.exprs import round_ratio
from mixlens.operators import card, profiling, quantiles, timeseries
from mixlens.plans import card_jobs, profile_jobs, quality_jobs


def test_exact_quantiles_match_numpy_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(3000)]
    rows += [(f"g{i % 7}", rng.random() * 100) for i in range(700)]
    rows += [("one", 5.0), ("nulls", None), ("two", 1.0), ("two", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.95, 1.0]
    sorted_path = quantiles.exact_quantiles(df, ["g"], "v", probs, num_partitions=5).collect()
    default_path = quantiles.exact_quantiles(df, ["g"], "v", probs).collect()
    got = sorted_path + default_path
    by = {}
    for r in rows:
        if r[1] is not None:
            by.setdefault(r[0], []).append(r[1])
    assert {r["g"] for r in sorted_path} == {r["g"] for r in default_path} == set(by)
    for r in got:
        expected = float(np.quantile(by[r["g"]], probs[r["q_index"]], method="linear"))
        assert r["value"] == pytest.approx(expected, rel=1e-12, abs=1e-12)


def test_sorted_quantiles_split_a_run_of_equal_values(spark):
    rows = [("g", 7.0)] * 4000 + [("g", float(i)) for i in range(100)] + [("h", 1.0), ("h", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    probs = [0.0, 0.01, 0.5, 0.99, 1.0]
    got = quantiles.exact_quantiles(df, ["g"], "v", probs, num_partitions=8).collect()
    vals = {"g": [r[1] for r in rows if r[0] == "g"], "h": [1.0, 3.0]}
    assert len(got) == 10
    for r in got:
        assert r["value"] == pytest.approx(float(np.quantile(vals[r["g"]], probs[r["q_index"]])))


def test_quartiles_follow_linear_interpolation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double").selectExpr("'c' AS g", "v")
    got = {r["q_index"]: r["value"] for r in quantiles.exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    assert got == {0: 1.75, 1: 2.5, 2: 4.75}


def test_ratio_rounding_halves_to_even(spark):
    df = spark.createDataFrame([(1, 200), (25, 200), (109, 200), (115, 200), (0, 0)], "a long, b long")
    got = [r[0] for r in df.select(round_ratio(df.a, df.b)).collect()]
    assert got == [0.0, 0.12, 0.55, 0.57, None]


def test_profile_laws_hold(spark, sf001):
    prof = profile_jobs.column_profile(spark, sf001).collect()
    n = spark.read.parquet(f"{sf001}/mix_readings.parquet").filter(
        "consommation IS NOT NULL AND NOT isnan(consommation)").count()
    assert len(prof) == 40
    for r in prof:
        assert r["count"] + r["missing_count"] == n
        assert r["unique_count"] + r["duplicate_count"] == r["count"]


def test_approx_column_profile_stays_within_five_percent(spark, sf001):
    exact = {r["column_name"]: r for r in profile_jobs.column_profile(spark, sf001).collect()}
    approx = profile_jobs.approx_column_profile(spark, sf001).collect()
    for r in approx:
        e = exact[r["column_name"]]
        assert (r["count"], r["missing_count"], r["missing_ratio"]) == (
            e["count"], e["missing_count"], e["missing_ratio"])
        assert r["unique_count"] <= r["count"]
        if e["unique_count"] <= 1:
            assert r["unique_count"] == e["unique_count"]
        else:
            assert abs(r["unique_count"] - e["unique_count"]) <= 0.05 * e["unique_count"]


def _rank_ok(sorted_vals, v, p, tol=0.01):
    n = len(sorted_vals)
    lo = np.searchsorted(sorted_vals, v, side="left") + 1
    hi = np.searchsorted(sorted_vals, v, side="right")
    return lo <= hi and any(abs(k / n - p) <= tol + 1e-12 for k in (lo, hi, min(max(round(p * n), lo), hi)))


def test_approx_quartiles_rank_error(spark, sf001):
    t = pq.read_table(f"{sf001}/mix_readings.parquet").to_pandas()
    t = t[t.consommation.notna()]
    for r in profile_jobs.approx_quartiles(spark, sf001).collect():
        vals = np.sort(t[r["column_name"]].dropna().to_numpy())
        assert r["count"] == len(vals)
        assert r["q25"] <= r["q50"] <= r["q75"]
        for p, v in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert _rank_ok(vals, v, p)


def test_approx_load_duration_curve_rank_error(spark, sf001):
    t = pq.read_table(f"{sf001}/mix_readings.parquet").to_pandas()
    t = t[t.consommation.notna()]
    t["year"] = t.date_text.str[:4].astype(int)
    groups = {k: np.sort(g.consommation.to_numpy()) for k, g in t.groupby(["zone_id", "year"])}
    rows = quality_jobs.approx_load_duration_curve(spark, sf001).collect()
    assert len(rows) == 11 * len(groups)
    curves = {}
    for r in rows:
        vals = groups[(r["zone_id"], r["year"])]
        if r["pct"] == 0:
            assert r["mw"] == vals[0]
        elif r["pct"] == 100:
            assert r["mw"] == vals[-1]
        else:
            assert _rank_ok(vals, r["mw"], r["pct"] / 100)
        curves.setdefault((r["zone_id"], r["year"]), []).append((r["pct"], r["mw"]))
    for pts in curves.values():
        mws = [m for _, m in sorted(pts)]
        assert mws == sorted(mws)


def _lloyd(points, k=5, rounds=100):
    pts = sorted(points)
    ids = [p[0] for p in pts]
    xy = np.array([[p[1], p[2]] for p in pts])
    k = min(k, len(pts))
    centres = xy[:k].copy()
    prev = None
    for _ in range(rounds):
        d = ((xy[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        for i in range(k):
            if (a == i).any():
                centres[i] = xy[a == i].mean(axis=0)
        if prev is not None and (a == prev).all():
            break
        prev = a
    return {z: (int(c), tuple(centres[c])) for z, c in zip(ids, a)}


def test_data_card_document_round_trip(spark, sf001):
    feats = card_jobs.data_card(spark, sf001)
    rows = feats.collect()
    assert [r["position"] for r in rows] == list(range(1, 41))
    back = {r["column_name"]: r for r in card_jobs.data_card_export(spark, sf001).collect()}
    assert len(back) == 40 and " Stockage batterie" in back
    for r in rows:
        b = back[r["column_name"]]
        assert b["position"] == r["position"] and b["type_label"] == r["type_label"]
        assert b["description"] == r["description"]
        assert b["n_stats"] == (13 if r["sample_double"] is not None else 6)
        assert b["n_sample"] == len(r["sample_double"] if r["sample_double"] is not None else r["sample_text"])


def test_card_document_layout(spark, sf001):
    from mixlens.sources.tables import read_table

    readings = read_table(spark, sf001, "mix_readings")
    feats = card.card_features(readings, read_table(spark, sf001, "column_notes")).collect()
    header = card.card_header(readings, "n", "1", "energy", "p", created="2000-01-01 00:00:00").first()
    doc = yaml.safe_load(card.card_document(header, feats))
    assert list(doc) == ["name", "version", "created", "domain", "period", "data"]
    assert list(doc["data"]) == ["instance_count", "feature_count", "feature_list"]
    first = doc["data"]["feature_list"]["Consommation"]
    assert list(first) == ["description", "type", "stats", "sample"]
    assert list(first["stats"])[6:] == ["mean", "std", "min", "25%", "50%", "75%", "max"]
    assert "mean" not in doc["data"]["feature_list"]["Nature"]["stats"]
    assert all(isinstance(v, float) for v in first["sample"])


def test_samples_are_first_appearances(spark):
    rows = [("f1", 3, "b"), ("f1", 1, "a"), ("f1", 2, "a"), ("f2", 1, "c"), ("f0", 9, None)]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, perimetre string")
    from pyspark.sql import functions as F

    from mixlens.functions.catalog import EXPORT_COLUMNS
    full = df.select("source_file", "line_no", "perimetre",
                     *[F.lit(None).cast("double" if c.kind == "double" else "string").alias(c.name)
                       for c in EXPORT_COLUMNS[1:]])
    hist = profiling.value_histogram(full)
    got = profiling.samples_from_histogram(hist).filter("position = 1").orderBy("rank").collect()
    assert [r["value_text"] for r in got] == ["a", "b", "c"]


def test_peak_ranks_ignore_repeated_rows(spark, sf001):
    rows = timeseries.peak_demand_top(spark.read.parquet(f"{sf001}/mix_readings.parquet")).collect()
    seen = {}
    for r in rows:
        seen.setdefault((r["zone_id"], r["year"]), []).append((r["rank"], r["peak_mw"], r["date_text"], r["heures"]))
    for ranks in seen.values():
        ranks.sort()
        assert [x[0] for x in ranks] == list(range(1, len(ranks) + 1))
        assert len({(x[2], x[3]) for x in ranks}) == len(ranks)
        assert all(a[1] >= b[1] for a, b in zip(ranks, ranks[1:]))
        assert not any(math.isnan(x[1]) for x in ranks)


def test_months_add_up_to_the_year(spark, sf001):
    from mixlens.plans import energy_jobs

    yearly = {r["year"]: r for r in energy_jobs.annual_energy(spark, sf001).collect()}
    monthly: dict[tuple, float] = {}
    for r in energy_jobs.monthly_energy(spark, sf001).collect():
        monthly[(r["year"], r["source"])] = monthly.get((r["year"], r["source"]), 0.0) + r["twh"]
    for (year, source), twh in monthly.items():
        assert twh == pytest.approx(yearly[year][source], rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_card_agrees_with_the_separate_views(spark, data_root, folder):
    """The single-pass card equals the type, profile, summary and sample views computed apart."""
    d = f"{data_root}/{folder}"
    feats = {r["position"]: r for r in card_jobs.data_card(spark, d).collect()}
    assert sorted(feats) == list(range(1, 41))
    for r in profile_jobs.column_types(spark, d).collect():
        assert feats[r["position"]]["type_label"] == r["type_label"]
    for r in profile_jobs.column_profile(spark, d).collect():
        f = feats[r["position"]]
        for k in ("count", "unique_count", "duplicate_count", "duplicate_ratio", "missing_count", "missing_ratio"):
            assert f[k] == r[k], (r["column_name"], k)
    by_name = {f["position"]: f for f in feats.values()}
    from mixlens.functions.catalog import EXPORT_COLUMNS
    pos = {c.name: c.position for c in EXPORT_COLUMNS}
    for r in profile_jobs.numeric_summary(spark, d).collect():
        f = by_name[pos[r["column_name"]]]
        for k in ("mean", "std", "min", "q25", "q50", "q75", "max"):
            if r[k] is None:
                assert f[k] is None
            else:
                assert f[k] == pytest.approx(r[k], rel=1e-9, abs=1e-9), (r["column_name"], k)
    samples: dict[str, list] = {}
    for r in sorted(profile_jobs.column_samples(spark, d).collect(), key=lambda x: x["rank"]):
        samples.setdefault(r["column_name"], []).append(r["value_text"] if r["value_text"] is not None
                                                        else r["value_double"])
    for c in EXPORT_COLUMNS:
        f = feats[c.position]
        got = f["sample_double"] if c.kind == "double" else f["sample_text"]
        assert list(got) == samples.get(c.name, [])


def test_ratio_rounding_matches_numpy_on_many_fractions(spark):
    rng = random.Random(11)
    pairs = [(rng.randint(0, b), b) for b in (rng.randint(1, 250000) for _ in range(3000))]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(round_ratio(df.a, df.b)).collect()]
    expected = [float(np.round(a / b, 2)) for a, b in pairs]
    assert got == expected


def test_only_whole_numbers_in_text_count_as_numbers(spark):
    from mixlens.functions.exprs import is_numeric_text, numeric_text

    df = spark.createDataFrame([("12",), ("12\n",), ("\t12 ",), ("12d",), ("ND",), (None,)], "t string")
    assert [r[0] for r in df.select(is_numeric_text(df.t)).collect()] == [True, False, False, False, False, False]
    assert [r[0] for r in df.select(numeric_text(df.t)).collect()] == [12.0, 12.0, 12.0, None, None, None]


def test_date_parsing_lenient_or_strict(spark):
    import datetime as dt

    from mixlens.functions.exprs import parse_date

    df = spark.createDataFrame([("2012-02-29",), ("2012-02-30",), ("15/03/2015",)], "d string")
    assert [r[0] for r in df.select(parse_date(df.d)).collect()] == [dt.date(2012, 2, 29), None, None]
    with pytest.raises(Exception):
        df.select(parse_date(df.d, strict=True)).collect()


def test_monthly_balance_by_hand(spark):
    """Made-up rows: a repeated one, a NaN source, an unmet balance and a row without consumption."""
    from mixlens.operators import quality

    def row(zone, date, consumption, gas, wind, pumping=0.0, imports=0.0):
        return (zone, date, consumption, 0.0, 0.0, gas, 0.0, wind, 0.0, 0.0, 0.0, pumping, imports)

    nan = float("nan")
    rows = [row(1, "2020-01-01", 10.0, 8.0, 4.0, -2.0), row(1, "2020-01-01", 10.0, 8.0, 4.0, -2.0),
            row(1, "2020-01-02", 10.0, 4.0, nan), row(1, "2020-01-03", 10.0, 4.0, 2.0, 0.0, 1.0),
            row(1, "2020-02-01", 6.0, 6.0, None), row(1, "2020-02-01", nan, 6.0, 1.0), row(2, "2021-01-01", None, 1.0, 1.0)]
    names = ["consommation", *quality.PRODUCTION, "pompage", "ech_physiques"]
    order = ["consommation", "fioul", "charbon", "gaz", "nucleaire", "eolien", "solaire", "hydraulique", "bioenergies",
             "pompage", "ech_physiques"]
    assert sorted(names) == sorted(order)
    readings = spark.createDataFrame(rows, "zone_id long, date_text string, " + ", ".join(f"{c} double" for c in order))
    got = sorted(tuple(r) for r in quality.zone_monthly_energy_balance(readings).collect())
    assert got == [(1, 2020, 1, 20.0, 17.0, -2.0, 0.5, 1.5, 3, 1), (1, 2020, 2, 3.0, 3.0, 0.0, 0.0, None, 0, 0)]

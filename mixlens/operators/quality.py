"""Data-quality checks on readings: rules, duplicates, grid coverage, balances.

Checks that count rows use one wide aggregate (a single pass, no shuffle of
rows); checks per slot or zone aggregate in two steps, first per detail key
then per report key, so distinct counts never need a per-row distinct pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixlens.functions.catalog import DETAIL_FAMILIES, STREAM_MEASURES, TEXT_MEASURES, family_details
from mixlens.functions.exprs import (
    trimmed,
    HALF_HOUR_TEXT,
    NUMERIC_TEXT,
    QUARTER_HOUR_TEXT,
    kept,
    nature_rank,
    no_nan,
    numeric_text,
    parse_date,
)
from mixlens.operators.energy import with_calendar

PRODUCTION = ["fioul", "charbon", "gaz", "nucleaire", "eolien", "solaire", "hydraulique", "bioenergies"]
HORIZONS = [("J-1", "prevision_j1"), ("J", "prevision_j")]
RULES = ["bad_date", "bad_time", "no_consumption", "negative_output", "bad_text_measure", "orphan_zone"]


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def rule_flags(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Readings with one boolean column per rule and the array of failed rule names."""
    known = zones.select("zone_id").distinct().withColumn("_known", F.lit(True))
    rows = readings.join(known, "zone_id", "left")
    bad_text = []
    for n in TEXT_MEASURES:
        t = trimmed(F.col(n))
        bad_text.append(F.col(n).isNotNull() & ~t.rlike(NUMERIC_TEXT) & (t != "ND"))
    flags = {
        "bad_date": parse_date(F.col("date_text")).isNull(),
        "bad_time": ~F.coalesce(F.col("heures").rlike(QUARTER_HOUR_TEXT), F.lit(False)),
        "no_consumption": F.col("consommation").isNull() | F.isnan(F.col("consommation")),
        "negative_output": F.coalesce(_any([F.col(c) < 0 for c in PRODUCTION]), F.lit(False)),
        "bad_text_measure": F.coalesce(_any(bad_text), F.lit(False)),
        "orphan_zone": F.col("_known").isNull(),
    }
    rows = rows.withColumns({f"_r_{k}": v for k, v in flags.items()})
    failed = F.filter(F.array(*[F.when(F.col(f"_r_{k}"), F.lit(k)) for k in RULES]), lambda x: x.isNotNull())
    return rows.withColumn("failed_rules", failed).drop("_known")


def quarantine_rows(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows failing at least one rule, with the array of their rule names."""
    flagged = rule_flags(readings, zones)
    return flagged.filter(F.size("failed_rules") > 0).drop(*[f"_r_{k}" for k in RULES])


def rule_counts(quarantine: DataFrame) -> DataFrame:
    """Rows failing each rule, every rule present, from the quarantined rows.

    Every failing row is quarantined, so the counts need only the stored
    ``failed_rules`` column, not another pass over the readings.
    """
    counts = quarantine.agg(*[F.count_if(F.array_contains("failed_rules", k)).alias(k) for k in RULES])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("rule"), F.col(k).alias("n_rows")) for k in RULES])))


def validate_readings(readings: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows failing each rule, quarantined rows with their rule names)."""
    quarantine = quarantine_rows(readings, zones)
    return rule_counts(quarantine), quarantine


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Slots (zone, date, time) with more than one kept row."""
    slot = ["zone_id", "date_text", "heures"]
    detail = kept(readings).groupBy(*slot, "source_file", "consommation", "nature").agg(
        F.count(F.lit(1)).alias("n"))
    per_slot = detail.groupBy(*slot).agg(
        F.sum("n").alias("n_rows"), F.count_distinct("source_file").alias("n_files"),
        F.count_distinct("consommation").alias("n_consumption_values"),
        F.count_distinct("nature").alias("n_natures"))
    return per_slot.filter(F.col("n_rows") > 1)


def dedup_readings(readings: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One kept reading per slot: most final status, then latest file, then last line.

    A max over an ordering struct is an ordinary aggregate, so each task
    keeps one candidate per slot before the shuffle. ``carry`` names further
    columns of the chosen row.
    """
    slot = ["zone_id", "date_text", "heures"]
    columns = ["source_file", "line_no", "nature", "consommation", *carry]
    best = F.max(F.struct(nature_rank(F.col("nature")).alias("r"), *columns)).alias("_b")
    return kept(readings).groupBy(*slot).agg(best).select(*slot, *[f"_b.{c}" for c in columns])


def grid_completeness(readings: DataFrame) -> DataFrame:
    """Per zone and day: half-hours present, missing, repeated and off-grid rows."""
    per_label = kept(readings).groupBy("zone_id", "date_text", "heures").agg(F.count(F.lit(1)).alias("n"))
    half = F.coalesce(F.col("heures").rlike(HALF_HOUR_TEXT), F.lit(False))
    per_day = per_label.groupBy("zone_id", "date_text").agg(
        F.count_if(half).alias("n_half_hours"),
        F.coalesce(F.sum(F.when(half, F.col("n"))), F.lit(0)).alias("_half_rows"),
        F.coalesce(F.sum(F.when(~half, F.col("n"))), F.lit(0)).alias("n_off_grid"))
    return per_day.select(
        "zone_id", "date_text", "n_half_hours", (F.lit(48) - F.col("n_half_hours")).alias("n_missing"),
        (F.col("_half_rows") - F.col("n_half_hours")).alias("n_repeated"), "n_off_grid")


def detail_consistency_check(readings: DataFrame) -> DataFrame:
    """Per source family: rows whose technology details do not add up to the total."""
    rows = kept(readings)
    aggs = []
    for fam in DETAIL_FAMILIES:
        total = no_nan(F.col(fam))
        details = [numeric_text(F.col(d)) for d in family_details(fam)]
        checked = total.isNotNull() & _all([d.isNotNull() for d in details])
        diff = F.abs(reduce(lambda a, b: a + b, details) - total)
        aggs += [F.count_if(checked).alias(f"{fam}__n"),
                 F.count_if(checked & (diff > 0.5)).alias(f"{fam}__bad"),
                 F.max(F.when(checked, diff)).alias(f"{fam}__max")]
    wide = rows.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("family"), F.col(f"{f}__n").alias("n_checked"),
                 F.col(f"{f}__bad").alias("n_mismatch"), F.col(f"{f}__max").alias("max_abs_diff"))
        for f in DETAIL_FAMILIES])))


def _balance_gap() -> Column:
    """Consumption minus production, pumping and net imports; NULL unless all of them are known."""
    parts = [no_nan(F.col(c)) for c in PRODUCTION + ["pompage", "ech_physiques"]]
    return F.when(_all([p.isNotNull() for p in parts]), F.col("consommation") - reduce(lambda a, b: a + b, parts))


def balance_check(readings: DataFrame) -> DataFrame:
    """Per zone and year: rows where consumption differs from production + pumping + imports."""
    rows = with_calendar(kept(readings)).filter(F.col("year").isNotNull())
    rows = rows.select("zone_id", "year", F.abs(_balance_gap()).alias("gap"))
    return rows.groupBy("zone_id", "year").agg(
        F.count("gap").alias("n_checked"), F.count_if(F.col("gap") > 0.5).alias("n_imbalanced"),
        F.max("gap").alias("max_abs_gap"))


def zone_monthly_energy_balance(readings: DataFrame) -> DataFrame:
    """Monthly energy per zone in MWh, with the gap left between consumption and its supply.

    Follows failures of ``balance_check`` over time: the gap and the two
    counts cover the rows in which every measure of the balance is known.
    """
    rows = with_calendar(kept(readings)).filter(F.col("year").isNotNull())
    known = {c: F.coalesce(no_nan(F.col(c)), F.lit(0.0)) for c in PRODUCTION + ["pompage", "ech_physiques"]}
    rows = rows.select("zone_id", "year", "month", "consommation", _balance_gap().alias("gap"),
                       reduce(lambda a, b: a + b, [known[c] for c in PRODUCTION]).alias("production"),
                       known["pompage"].alias("pumping"), known["ech_physiques"].alias("net_imports"))

    def energy(c: str) -> Column:
        return F.sum(c) * F.lit(0.5)

    return rows.groupBy("zone_id", "year", "month").agg(
        energy("consommation").alias("consumption_mwh"), energy("production").alias("production_mwh"),
        energy("pumping").alias("pumping_mwh"), energy("net_imports").alias("net_imports_mwh"),
        energy("gap").alias("gap_mwh"), F.count("gap").alias("n_checked"),
        F.count_if(F.abs("gap") > 0.5).alias("n_imbalanced"))


def forecast_outliers(readings: DataFrame) -> DataFrame:
    """Kept rows whose forecast is zero or more than 20% away from consumption, per horizon."""
    rows = kept(readings)
    stacked = rows.select("source_file", "line_no", "zone_id", "date_text", "heures", "consommation",
                          F.inline(F.array(*[F.struct(F.lit(h).alias("horizon"),
                                                      no_nan(F.col(c)).alias("forecast"))
                                             for h, c in HORIZONS])))
    f, c = F.col("forecast"), F.col("consommation")
    reason = (F.when(f == 0, F.lit("zero"))
              .when(F.abs(f - c) > F.lit(0.2) * F.abs(c), F.lit("deviation")))
    out = stacked.filter(f.isNotNull()).withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return out.select("source_file", "line_no", "zone_id", "date_text", "heures", "horizon", "forecast",
                      "consommation", "reason")


def orphan_zone_references(tables: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Zone ids used by each table that the zone register does not know.

    Each table is first reduced to one row per zone id, so the anti join
    compares zone ids, not rows.
    """
    known = zones.select("zone_id").distinct()
    parts = []
    for name, df in tables.items():
        per_zone = df.groupBy("zone_id").agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(per_zone.join(known, "zone_id", "left_anti")
                     .select(F.lit(name).alias("table_name"), "zone_id", "n_rows"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def zone_coverage(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Per registered zone: days with kept readings, first and last day, days before opening."""
    days = kept(readings).select("zone_id", "date_text").distinct()
    days = days.join(zones.select("zone_id", "opened_on"), "zone_id")
    d = parse_date(F.col("date_text"))
    per_zone = days.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.min(d).alias("first_date"), F.max(d).alias("last_date"),
        F.count_if(F.col("opened_on").isNotNull() & (d < F.col("opened_on"))).alias("n_before_opening"))
    out = zones.select("zone_id").join(per_zone, "zone_id", "left")
    return out.select("zone_id", F.coalesce(F.col("n_days"), F.lit(0)).alias("n_days"), "first_date",
                      "last_date", F.coalesce(F.col("n_before_opening"), F.lit(0)).alias("n_before_opening"))


def preview_rows(readings: DataFrame, n: int = 10) -> DataFrame:
    """The first n rows in input order (file, then line), before and after the consumption filter.

    ``orderBy(...).limit(n)`` runs as a per-task top-n merged once, so no
    full sort of the table happens.
    """
    cols = ["source_file", "line_no", "zone_id", "date_text", "heures", "consommation"]
    stages = []
    for stage, df in (("raw", readings), ("kept", kept(readings))):
        top = df.select(*cols).orderBy("source_file", "line_no").limit(n)
        stages.append(top.withColumn("stage", F.lit(stage)))
    both = stages[0].unionByName(stages[1])
    rank = F.row_number().over(Window.partitionBy("stage").orderBy("source_file", "line_no"))
    return both.select("stage", rank.cast("int").alias("rank"), *cols)


def stream_export_agreement(readings: DataFrame, updates: DataFrame, tolerance_mw: float = 0.5) -> DataFrame:
    """How often the stream's definitive values agree with the definitive readings, per measure.

    Stream side: per (zone, date, slot, measure) the definitive update
    published last (ties by update id). Export side: per (zone, date, slot)
    the kept definitive reading of the latest file and line. Both sides are
    reduced to one row per key before the join, so the join is one-to-one.
    """
    final = "Données définitives"
    stream = (updates.filter((F.col("nature") == final) & F.col("value_mw").isNotNull())
              .groupBy("zone_id", "reading_date", "slot_start", "measure")
              .agg(F.max(F.struct("published_at", "update_id", "value_mw")).alias("u"))
              .select("zone_id", F.col("reading_date").cast("string").alias("date_text"),
                      F.col("slot_start").alias("heures"), "measure", F.col("u.value_mw").alias("stream_mw")))
    cols = [c for _, c in STREAM_MEASURES]
    chosen = (kept(readings).filter(F.col("nature") == final)
              .groupBy("zone_id", "date_text", "heures")
              .agg(F.max(F.struct("source_file", "line_no", *[no_nan(F.col(c)).alias(c) for c in cols])).alias("r")))
    export = chosen.select("zone_id", "date_text", "heures", F.inline(F.array(*[
        F.struct(F.lit(label).alias("measure"), F.col(f"r.{c}").alias("export_mw")) for label, c in STREAM_MEASURES])))
    both = stream.join(export, ["zone_id", "date_text", "heures", "measure"]).filter(
        F.col("export_mw").isNotNull())
    diff = F.abs(F.col("stream_mw") - F.col("export_mw"))
    return both.groupBy("measure").agg(
        F.count(F.lit(1)).alias("n_compared"), F.count_if(diff > tolerance_mw).alias("n_disagree"),
        F.avg(diff).alias("mean_abs_diff"), F.max(diff).alias("max_abs_diff"))


def readings_by_year(readings: DataFrame) -> DataFrame:
    """Kept readings with a year column, ready for a year-partitioned table."""
    return with_calendar(kept(readings)).drop("date", "month")


# Result SQL (DuckDB dialect) for the checks above.

_KEPT = "consommation IS NOT NULL AND NOT isnan(consommation)"
_NUM_RE = "'-?[0-9]+(\\.[0-9]+)?'"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), {_NUM_RE}) THEN CAST(trim({c}) AS DOUBLE) END"


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


VALIDATE_READINGS_SQL = (
    "WITH f AS (SELECT r.*, z.zone_id IS NULL AS orphan FROM mix_readings r "
    "LEFT JOIN (SELECT DISTINCT zone_id FROM zones) z ON z.zone_id = r.zone_id), "
    "c AS (SELECT "
    "count(*) FILTER (WHERE NOT coalesce(regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false) "
    "OR try_strptime(date_text, '%Y-%m-%d') IS NULL) AS bad_date, "
    "count(*) FILTER (WHERE NOT coalesce(regexp_full_match(heures, '([01][0-9]|2[0-3]):(00|15|30|45)'), false)) "
    "AS bad_time, "
    "count(*) FILTER (WHERE consommation IS NULL OR isnan(consommation)) AS no_consumption, "
    "count(*) FILTER (WHERE " + " OR ".join(f"coalesce({c} < 0, false)" for c in PRODUCTION) + ") "
    "AS negative_output, "
    "count(*) FILTER (WHERE " + " OR ".join(
        f"({n} IS NOT NULL AND NOT regexp_full_match(trim({n}), {_NUM_RE}) AND trim({n}) <> 'ND')"
        for n in TEXT_MEASURES) + ") AS bad_text_measure, "
    "count(*) FILTER (WHERE orphan) AS orphan_zone FROM f) "
    "SELECT rule, n_rows FROM c UNPIVOT (n_rows FOR rule IN "
    "(bad_date, bad_time, no_consumption, negative_output, bad_text_measure, orphan_zone))")

DUPLICATE_READINGS_SQL = f"""
SELECT zone_id, date_text, heures, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       count(DISTINCT consommation) AS n_consumption_values, count(DISTINCT nature) AS n_natures
FROM mix_readings WHERE {_KEPT}
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

DEDUP_READINGS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (
           PARTITION BY zone_id, date_text, heures
           ORDER BY CASE nature WHEN 'Données définitives' THEN 3 WHEN 'Données consolidées' THEN 2
                                WHEN 'Données temps réel' THEN 1 ELSE 0 END DESC,
                    source_file DESC, line_no DESC) AS rn
  FROM mix_readings WHERE {_KEPT})
SELECT zone_id, date_text, heures, source_file, line_no, nature, consommation FROM r WHERE rn = 1
"""

GRID_COMPLETENESS_SQL = f"""
WITH k AS (SELECT *, coalesce(regexp_full_match(heures, '([01][0-9]|2[0-3]):(00|30)'), false) AS half
           FROM mix_readings WHERE {_KEPT})
SELECT zone_id, date_text, count(DISTINCT heures) FILTER (WHERE half) AS n_half_hours,
       48 - count(DISTINCT heures) FILTER (WHERE half) AS n_missing,
       count(*) FILTER (WHERE half) - count(DISTINCT heures) FILTER (WHERE half) AS n_repeated,
       count(*) FILTER (WHERE NOT half) AS n_off_grid
FROM k GROUP BY 1, 2
"""


def _detail_sql() -> str:
    parts = []
    for fam in DETAIL_FAMILIES:
        details = family_details(fam)
        checked = " AND ".join([f"{_nn(fam)} IS NOT NULL"] + [f"{_num(d)} IS NOT NULL" for d in details])
        diff = f"abs(({' + '.join(_num(d) for d in details)}) - {fam})"
        parts.append(f"SELECT '{fam}' AS family, count(*) FILTER (WHERE {checked}) AS n_checked, "
                     f"count(*) FILTER (WHERE {checked} AND {diff} > 0.5) AS n_mismatch, "
                     f"max(CASE WHEN {checked} THEN {diff} END) AS max_abs_diff "
                     f"FROM mix_readings WHERE {_KEPT}")
    return " UNION ALL ".join(parts)


DETAIL_CONSISTENCY_CHECK_SQL = _detail_sql()

_BAL_PARTS = PRODUCTION + ["pompage", "ech_physiques"]
BALANCE_CHECK_SQL = (
    "WITH k AS (SELECT zone_id, CAST(year(try_cast(date_text AS DATE)) AS INTEGER) AS year, "
    "CASE WHEN " + " AND ".join(f"{_nn(c)} IS NOT NULL" for c in _BAL_PARTS)
    + " THEN abs(consommation - " + " - ".join(_BAL_PARTS) + ") END AS gap "
    f"FROM mix_readings WHERE {_KEPT}) "
    "SELECT zone_id, year, count(gap) AS n_checked, count(*) FILTER (WHERE gap > 0.5) AS n_imbalanced, "
    "max(gap) AS max_abs_gap FROM k GROUP BY 1, 2")

_KNOWN = {c: f"coalesce({_nn(c)}, 0)" for c in _BAL_PARTS}
ZONE_MONTHLY_ENERGY_BALANCE_SQL = (
    "WITH k AS (SELECT zone_id, try_cast(date_text AS DATE) AS d, consommation, "
    + " + ".join(_KNOWN[c] for c in PRODUCTION) + " AS production, "
    f"{_KNOWN['pompage']} AS pumping, {_KNOWN['ech_physiques']} AS net_imports, CASE WHEN "
    + " AND ".join(f"{_nn(c)} IS NOT NULL" for c in _BAL_PARTS)
    + " THEN consommation - " + " - ".join(_BAL_PARTS) + " END AS gap "
    f"FROM mix_readings WHERE {_KEPT}) "
    "SELECT zone_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, "
    "sum(consommation) * 0.5 AS consumption_mwh, sum(production) * 0.5 AS production_mwh, "
    "sum(pumping) * 0.5 AS pumping_mwh, sum(net_imports) * 0.5 AS net_imports_mwh, sum(gap) * 0.5 AS gap_mwh, "
    "count(gap) AS n_checked, count(*) FILTER (WHERE abs(gap) > 0.5) AS n_imbalanced FROM k GROUP BY 1, 2, 3")

FORECAST_OUTLIERS_SQL = f"""
WITH k AS (
  SELECT source_file, line_no, zone_id, date_text, heures, u.horizon, u.forecast, consommation
  FROM mix_readings,
       LATERAL (VALUES ('J-1', {_nn('prevision_j1')}), ('J', {_nn('prevision_j')})) AS u(horizon, forecast)
  WHERE {_KEPT} AND u.forecast IS NOT NULL),
r AS (SELECT *, CASE WHEN forecast = 0 THEN 'zero'
                     WHEN abs(forecast - consommation) > 0.2 * abs(consommation) THEN 'deviation' END AS reason
      FROM k)
SELECT * FROM r WHERE reason IS NOT NULL
"""

ORPHAN_ZONE_REFERENCES_SQL = """
SELECT 'mix_readings' AS table_name, zone_id, count(*) AS n_rows FROM mix_readings
WHERE zone_id NOT IN (SELECT zone_id FROM zones) GROUP BY 2
UNION ALL
SELECT 'realtime_updates', zone_id, count(*) FROM realtime_updates
WHERE zone_id NOT IN (SELECT zone_id FROM zones) GROUP BY 2
"""

ZONE_COVERAGE_SQL = f"""
WITH d AS (SELECT DISTINCT zone_id, date_text FROM mix_readings WHERE {_KEPT})
SELECT z.zone_id, count(d.date_text) AS n_days, min(try_cast(d.date_text AS DATE)) AS first_date,
       max(try_cast(d.date_text AS DATE)) AS last_date,
       count(*) FILTER (WHERE z.opened_on IS NOT NULL AND try_cast(d.date_text AS DATE) < z.opened_on)
         AS n_before_opening
FROM zones z LEFT JOIN d ON d.zone_id = z.zone_id
GROUP BY 1
"""

PREVIEW_ROWS_SQL = f"""
WITH raw AS (SELECT source_file, line_no, zone_id, date_text, heures, consommation FROM mix_readings
             ORDER BY source_file, line_no LIMIT 10),
kept AS (SELECT source_file, line_no, zone_id, date_text, heures, consommation FROM mix_readings
         WHERE {_KEPT} ORDER BY source_file, line_no LIMIT 10)
SELECT 'raw' AS stage, CAST(row_number() OVER (ORDER BY source_file, line_no) AS INTEGER) AS rank, *
FROM raw
UNION ALL
SELECT 'kept', CAST(row_number() OVER (ORDER BY source_file, line_no) AS INTEGER), * FROM kept
"""

WRITE_READINGS_BY_YEAR_SQL = f"""
SELECT CAST(year(try_cast(date_text AS DATE)) AS INTEGER) AS year, count(*) AS n_rows
FROM mix_readings WHERE {_KEPT} GROUP BY 1
"""

STREAM_EXPORT_AGREEMENT_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM realtime_updates
           WHERE nature = 'Données définitives' AND value_mw IS NOT NULL),
s AS (SELECT zone_id, CAST(reading_date AS VARCHAR) AS date_text, slot_start AS heures, measure, value_mw
      FROM (SELECT *, row_number() OVER (PARTITION BY zone_id, reading_date, slot_start, measure
                                         ORDER BY published_at DESC, update_id DESC) AS rn FROM u)
      WHERE rn = 1),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY zone_id, date_text, heures
                                                  ORDER BY source_file DESC, line_no DESC) AS rn
                     FROM mix_readings WHERE {_KEPT} AND nature = 'Données définitives') WHERE rn = 1),
e AS (SELECT zone_id, date_text, heures, m.measure, m.export_mw FROM r,
      LATERAL (VALUES ('Consommation', consommation), ('Nucléaire', {_nn('nucleaire')}),
                      ('Eolien', {_nn('eolien')}), ('Solaire', {_nn('solaire')}), ('Gaz', {_nn('gaz')}),
                      ('Hydraulique', {_nn('hydraulique')})) AS m(measure, export_mw))
SELECT s.measure, count(*) AS n_compared, count(*) FILTER (WHERE abs(value_mw - export_mw) > 0.5) AS n_disagree,
       avg(abs(value_mw - export_mw)) AS mean_abs_diff, max(abs(value_mw - export_mw)) AS max_abs_diff
FROM s JOIN e USING (zone_id, date_text, heures, measure)
WHERE export_mw IS NOT NULL
GROUP BY 1
"""

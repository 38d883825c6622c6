"""Energy-mix views: yearly energy, monthly power and their derived series.

Each view starts from readings (rows shaped like the stored readings table),
keeps the rows that carry a consumption value, aggregates with partial
(map-side) aggregation and returns a small table. Long forms are produced by
unpivoting the small aggregated table, never the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixlens.functions.catalog import EXCHANGES, SOURCES
from mixlens.functions.exprs import (
    trimmed,
    kept,
    month_label,
    no_nan,
    numeric_text,
    parse_date,
    to_twh,
)


def with_calendar(readings: DataFrame, date_col: str = "date_text",
                  fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Adds date, year and month parsed from the text date; unparseable dates give NULL."""
    d = parse_date(F.col(date_col), fmt)
    return readings.withColumns({"date": d, "year": F.year(d), "month": F.month(d)})


def calendar_columns(readings: DataFrame) -> DataFrame:
    """Date, year and calendar month of each kept reading."""
    return with_calendar(kept(readings)).select("source_file", "line_no", "date", "year", "month")


def required_value_filter(readings: DataFrame, measure: str = "consommation") -> DataFrame:
    """Readings that carry the required value; repeated rows stay."""
    return kept(readings, measure)


def _stack(df: DataFrame, keys: Sequence[str], pairs: Sequence[tuple[str, Column]],
           name_col: str, value_col: str) -> DataFrame:
    """Wide to long: one output row per (key, name) from an array of structs."""
    rows = F.array(*[F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in pairs])
    return df.select(*keys, F.inline(rows))


def energy_by(readings: DataFrame, keys: Sequence[str], sources: Sequence[str] = SOURCES,
              step_hours: float = 0.5, divisor: float = 1e6) -> DataFrame:
    """Energy per group and source, wide: sum of MW readings * step hours / divisor.

    ``keys`` may name ``year``/``month``/``date`` (derived from the text date)
    or any readings column. An all-NULL source sums to 0.0.
    """
    rows = with_calendar(kept(readings))
    rows = rows.select(*keys, *[no_nan(F.col(s)).alias(s) for s in sources])
    rows = rows.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    aggs = [to_twh(F.coalesce(F.sum(s), F.lit(0.0)), step_hours, divisor).alias(s) for s in sources]
    return rows.groupBy(*keys).agg(*aggs)


def annual_energy(readings: DataFrame, sources: Sequence[str] = SOURCES,
                  step_hours: float = 0.5, divisor: float = 1e6) -> DataFrame:
    """Yearly energy per generation source in TWh (absolute, not shares), by ascending year."""
    return energy_by(readings, ["year"], sources, step_hours, divisor).orderBy("year")


def annual_energy_long(readings: DataFrame, keys: Sequence[str] = ("year",),
                       sources: Sequence[str] = SOURCES) -> DataFrame:
    """Yearly energy in long form: one row per group and source."""
    wide = energy_by(readings, list(keys), sources)
    return _stack(wide, list(keys), [(s, F.col(s)) for s in sources], "source", "twh")


def monthly_energy(readings: DataFrame) -> DataFrame:
    """Energy per year, calendar month and source in TWh; the months of a year add up to it."""
    return annual_energy_long(readings, ["year", "month"])


def annual_energy_by_zone(readings: DataFrame) -> DataFrame:
    return annual_energy_long(readings, ["zone_id", "year"])


def region_annual_energy(readings: DataFrame) -> DataFrame:
    """Yearly energy per region (the trimmed perimeter label) and source.

    A dominant region is handled by partial aggregation: each task combines
    its rows before the shuffle, so the hot key moves one row per task.
    """
    with_region = readings.withColumn("region", trimmed(F.col("perimetre")))
    return annual_energy_long(with_region, ["region", "year"])


def monthly_profile(readings: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Mean MW per calendar month pooled over years; NULL when all values are NULL."""
    rows = with_calendar(kept(readings)).filter(F.col("month").isNotNull())
    rows = rows.select("month", *[no_nan(F.col(s)).alias(s) for s in sources])
    return rows.groupBy("month").agg(*[F.avg(s).alias(s) for s in sources]).orderBy("month")


def period_labels(readings: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Monthly mean power in long form with a month abbreviation and a MW label."""
    wide = monthly_profile(readings, sources)
    long = _stack(wide, ["month"], [(s, F.col(s)) for s in sources], "source", "mean_mw")
    return long.select(
        "month", "source", month_label(F.col("month")).alias("month_label"), "mean_mw",
        F.when(F.col("mean_mw").isNotNull(), F.format_string("%.4f MW", F.col("mean_mw")))
        .alias("value_label"),
    )


def stacked_series(readings: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Bar segments of a stacked yearly chart.

    Non-negative values stack upward from 0 in source order and negative
    values stack downward, each over the earlier sources of the same sign.
    The window runs over the small yearly table, partitioned by year.
    """
    wide = annual_energy(readings, sources)
    pairs = [F.struct(F.lit(s).alias("source"), F.lit(i + 1).alias("position"), F.col(s).alias("twh"))
             for i, s in enumerate(sources)]
    long = wide.select("year", F.inline(F.array(*pairs)))
    before = (Window.partitionBy("year", F.col("twh") >= 0).orderBy("position")
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = F.coalesce(F.sum("twh").over(before), F.lit(0.0))
    positive = F.col("twh") >= 0
    return long.select(
        "year", "source", "position", "twh",
        F.when(positive, earlier).otherwise(earlier + F.col("twh")).alias("lower"),
        F.when(positive, earlier + F.col("twh")).otherwise(earlier).alias("upper"),
        F.col("year").cast("string").alias("period_label"),
        F.format_string("%.0f TWh", F.col("twh")).alias("value_label"),
    ).orderBy("year", "position")


def energy_mix_shares(readings: DataFrame) -> DataFrame:
    """Share of each source in the year's energy of the seven sources."""
    long = annual_energy_long(readings)
    total = F.sum("twh").over(Window.partitionBy("year"))
    return long.select("year", "source", "twh",
                       F.when(total != 0, F.col("twh") / total).alias("share"))


def year_over_year_change(readings: DataFrame) -> DataFrame:
    """Each source's yearly energy against the previous calendar year."""
    last_year = Window.partitionBy("source").orderBy("year").rangeBetween(-1, -1)
    out = annual_energy_long(readings).withColumn("prev_twh", F.max("twh").over(last_year))
    return out.select(
        "year", "source", "twh", "prev_twh",
        F.when(F.col("prev_twh") != 0,
               (F.col("twh") - F.col("prev_twh")) / F.col("prev_twh")).alias("change_ratio"),
    )


def consumption_by_zone_kind(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Yearly consumption per kind of zone.

    Readings are first reduced to one row per (zone, year), so the join with
    the zone register moves one row per zone and year, not every reading.
    """
    per_zone = (with_calendar(kept(readings)).filter(F.col("year").isNotNull())
                .groupBy("zone_id", "year")
                .agg(F.sum("consommation").alias("mw"), F.count(F.lit(1)).alias("n")))
    joined = per_zone.join(zones.select("zone_id", "kind"), "zone_id")
    return joined.groupBy("kind", "year").agg(
        to_twh(F.sum("mw")).alias("consumption_twh"),
        F.count(F.lit(1)).alias("n_zones"),
        F.sum("n").alias("n_rows"),
    )


DAILY_MEASURES = ["consommation", *SOURCES]


def daily_energy(readings: DataFrame) -> DataFrame:
    """Daily energy in MWh per zone for consumption and each source."""
    rows = with_calendar(kept(readings)).filter(F.col("date").isNotNull())
    rows = rows.select("zone_id", "date", *[no_nan(F.col(m)).alias(m) for m in DAILY_MEASURES])
    wide = rows.groupBy("zone_id", "date").agg(
        *[(F.coalesce(F.sum(m), F.lit(0.0)) * F.lit(0.5)).alias(m) for m in DAILY_MEASURES])
    return _stack(wide, ["zone_id", "date"], [(m, F.col(m)) for m in DAILY_MEASURES],
                  "measure", "mwh")


def hourly_resample(readings: DataFrame) -> DataFrame:
    """Hourly mean consumption per zone; quarter-hour rows fall in their hour."""
    rows = kept(readings).withColumn("hour", F.substring("heures", 1, 2).try_cast("int"))
    return rows.groupBy("zone_id", "date_text", "hour").agg(
        F.avg("consommation").alias("mean_mw"), F.count(F.lit(1)).alias("n_rows"))


def daily_profile_by_month(readings: DataFrame) -> DataFrame:
    """Typical daily curve per zone and calendar month: mean MW at each time of day."""
    rows = with_calendar(kept(readings)).filter(F.col("month").isNotNull())
    return rows.groupBy("zone_id", "month", "heures").agg(
        F.avg("consommation").alias("mean_mw"), F.count(F.lit(1)).alias("n_rows"))


def net_load(readings: DataFrame) -> DataFrame:
    """Consumption left after wind and solar, summarised per zone and year."""
    rows = with_calendar(kept(readings)).filter(F.col("year").isNotNull())
    net = F.col("consommation") - no_nan(F.col("eolien")) - no_nan(F.col("solaire"))
    rows = rows.select("zone_id", "year", net.alias("net"))
    return rows.groupBy("zone_id", "year").agg(
        F.count("net").alias("n_rows"), F.avg("net").alias("mean_net"),
        F.min("net").alias("min_net"), F.max("net").alias("max_net"))


def exchange_balance(readings: DataFrame) -> DataFrame:
    """Yearly scheduled exchange energy per link from the text exchange columns."""
    rows = with_calendar(kept(readings)).filter(F.col("year").isNotNull())
    rows = rows.select("year", *[numeric_text(F.col(c)).alias(c) for c, _ in EXCHANGES])
    aggs = []
    for c, _ in EXCHANGES:
        aggs += [F.count(c).alias(f"{c}__n"), to_twh(F.coalesce(F.sum(c), F.lit(0.0))).alias(f"{c}__twh")]
    wide = rows.groupBy("year").agg(*aggs)
    pairs = [F.struct(F.lit(name).alias("counterpart"), F.col(f"{c}__n").alias("n_values"),
                      F.col(f"{c}__twh").alias("twh")) for c, name in EXCHANGES]
    return wide.select("year", F.inline(F.array(*pairs)))


def storage_energy(readings: DataFrame) -> DataFrame:
    """Yearly energy drawn by pumping and batteries and released by batteries."""
    rows = with_calendar(kept(readings)).filter(F.col("year").isNotNull())
    rows = rows.select("year", no_nan(F.col("pompage")).alias("p"),
                       numeric_text(F.col("stockage_batterie")).alias("c"),
                       numeric_text(F.col("destockage_batterie")).alias("d"))
    return rows.groupBy("year").agg(
        to_twh(F.coalesce(F.sum("p"), F.lit(0.0))).alias("pumping_twh"),
        to_twh(F.coalesce(F.sum("c"), F.lit(0.0))).alias("battery_charge_twh"),
        to_twh(F.coalesce(F.sum("d"), F.lit(0.0))).alias("battery_discharge_twh"))


def co2_intensity_profile(readings: DataFrame) -> DataFrame:
    """Mean and consumption-weighted carbon intensity per year and month."""
    rows = with_calendar(kept(readings)).filter(F.col("year").isNotNull())
    t = no_nan(F.col("taux_co2"))
    both = t.isNotNull()
    rows = rows.select("year", "month", t.alias("t"),
                       F.when(both, t * F.col("consommation")).alias("tc"),
                       F.when(both, F.col("consommation")).alias("c"))
    return rows.groupBy("year", "month").agg(
        F.avg("t").alias("mean_co2"),
        F.try_divide(F.sum("tc"), F.sum("c")).alias("weighted_co2"),
        F.count("t").alias("n_rows"))


def region_rollup(readings: DataFrame) -> DataFrame:
    """Total consumption per region and half-hour over all zones of the region.

    Rows are first combined per (region, slot, zone), so the distinct zone
    count needs no second distinct pass over the raw rows.
    """
    rows = kept(readings).withColumn("region", trimmed(F.col("perimetre")))
    per_zone = rows.groupBy("region", "date_text", "heures", "zone_id").agg(
        F.sum("consommation").alias("mw"), F.count(F.lit(1)).alias("n"))
    return per_zone.groupBy("region", "date_text", "heures").agg(
        F.sum("mw").alias("total_mw"), F.count(F.lit(1)).alias("n_zones"),
        F.sum("n").alias("n_rows"))


# Result SQL (DuckDB dialect) stating what the views above return, over
# tables registered under their stored names. Tests compare each view with it.

KEPT_SQL = "consommation IS NOT NULL AND NOT isnan(consommation)"

ANNUAL_ENERGY_SQL = """
SELECT CAST(year(try_cast(date_text AS DATE)) AS INTEGER) AS year,
       coalesce(sum(CASE WHEN isnan(fioul) THEN NULL ELSE fioul END), 0) * 0.5 / 1e6 AS fioul,
       coalesce(sum(CASE WHEN isnan(charbon) THEN NULL ELSE charbon END), 0) * 0.5 / 1e6 AS charbon,
       coalesce(sum(CASE WHEN isnan(gaz) THEN NULL ELSE gaz END), 0) * 0.5 / 1e6 AS gaz,
       coalesce(sum(CASE WHEN isnan(nucleaire) THEN NULL ELSE nucleaire END), 0) * 0.5 / 1e6 AS nucleaire,
       coalesce(sum(CASE WHEN isnan(eolien) THEN NULL ELSE eolien END), 0) * 0.5 / 1e6 AS eolien,
       coalesce(sum(CASE WHEN isnan(solaire) THEN NULL ELSE solaire END), 0) * 0.5 / 1e6 AS solaire,
       coalesce(sum(CASE WHEN isnan(hydraulique) THEN NULL ELSE hydraulique END), 0) * 0.5 / 1e6 AS hydraulique
FROM mix_readings
WHERE consommation IS NOT NULL AND NOT isnan(consommation)
GROUP BY 1
"""

MONTHLY_PROFILE_SQL = """
SELECT CAST(month(try_cast(date_text AS DATE)) AS INTEGER) AS month,
       avg(CASE WHEN isnan(fioul) THEN NULL ELSE fioul END) AS fioul,
       avg(CASE WHEN isnan(charbon) THEN NULL ELSE charbon END) AS charbon,
       avg(CASE WHEN isnan(gaz) THEN NULL ELSE gaz END) AS gaz,
       avg(CASE WHEN isnan(nucleaire) THEN NULL ELSE nucleaire END) AS nucleaire,
       avg(CASE WHEN isnan(eolien) THEN NULL ELSE eolien END) AS eolien,
       avg(CASE WHEN isnan(solaire) THEN NULL ELSE solaire END) AS solaire,
       avg(CASE WHEN isnan(hydraulique) THEN NULL ELSE hydraulique END) AS hydraulique
FROM mix_readings
WHERE consommation IS NOT NULL AND NOT isnan(consommation)
GROUP BY 1
"""

STACKED_SERIES_SQL = """
WITH yearly AS (""" + ANNUAL_ENERGY_SQL + """),
long AS (
  SELECT year, source, twh,
         CASE source WHEN 'fioul' THEN 1 WHEN 'charbon' THEN 2 WHEN 'gaz' THEN 3
                     WHEN 'nucleaire' THEN 4 WHEN 'eolien' THEN 5 WHEN 'solaire' THEN 6
                     ELSE 7 END AS position
  FROM (UNPIVOT yearly ON fioul, charbon, gaz, nucleaire, eolien, solaire, hydraulique
        INTO NAME source VALUE twh)
),
stacked AS (
  SELECT *, coalesce(sum(twh) OVER (PARTITION BY year, twh >= 0 ORDER BY position
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM long
)
SELECT year, source, CAST(position AS INTEGER) AS position, twh,
       CASE WHEN twh >= 0 THEN earlier ELSE earlier + twh END AS lower,
       CASE WHEN twh >= 0 THEN earlier + twh ELSE earlier END AS upper,
       CAST(year AS VARCHAR) AS period_label,
       printf('%.0f TWh', twh) AS value_label
FROM stacked
"""

PERIOD_LABELS_SQL = """
WITH monthly AS (""" + MONTHLY_PROFILE_SQL + """)
SELECT month, source,
       (['Jan', 'Fév', 'Mar', 'Avr', 'Mai', 'Jun', 'Jul', 'Aoû', 'Sep', 'Oct', 'Nov', 'Déc'])[month]
         AS month_label,
       mean_mw,
       CASE WHEN mean_mw IS NOT NULL THEN printf('%.4f MW', mean_mw) END AS value_label
FROM monthly UNPIVOT INCLUDE NULLS
     (mean_mw FOR source IN (fioul, charbon, gaz, nucleaire, eolien, solaire, hydraulique))
"""

REQUIRED_VALUE_FILTER_SQL = """
SELECT source_file, line_no, zone_id, date_text, heures, consommation
FROM mix_readings
WHERE consommation IS NOT NULL AND NOT isnan(consommation)
"""

CALENDAR_COLUMNS_SQL = """
SELECT source_file, line_no, try_cast(date_text AS DATE) AS date,
       CAST(year(try_cast(date_text AS DATE)) AS INTEGER) AS year,
       CAST(month(try_cast(date_text AS DATE)) AS INTEGER) AS month
FROM mix_readings
WHERE consommation IS NOT NULL AND NOT isnan(consommation)
"""

_SOURCE_SUMS_SQL = """
       coalesce(sum(CASE WHEN isnan(fioul) THEN NULL ELSE fioul END), 0) * 0.5 / 1e6 AS fioul,
       coalesce(sum(CASE WHEN isnan(charbon) THEN NULL ELSE charbon END), 0) * 0.5 / 1e6 AS charbon,
       coalesce(sum(CASE WHEN isnan(gaz) THEN NULL ELSE gaz END), 0) * 0.5 / 1e6 AS gaz,
       coalesce(sum(CASE WHEN isnan(nucleaire) THEN NULL ELSE nucleaire END), 0) * 0.5 / 1e6 AS nucleaire,
       coalesce(sum(CASE WHEN isnan(eolien) THEN NULL ELSE eolien END), 0) * 0.5 / 1e6 AS eolien,
       coalesce(sum(CASE WHEN isnan(solaire) THEN NULL ELSE solaire END), 0) * 0.5 / 1e6 AS solaire,
       coalesce(sum(CASE WHEN isnan(hydraulique) THEN NULL ELSE hydraulique END), 0) * 0.5 / 1e6 AS hydraulique
"""

MONTHLY_ENERGY_SQL = """
UNPIVOT (
  SELECT CAST(year(try_cast(date_text AS DATE)) AS INTEGER) AS year,
         CAST(month(try_cast(date_text AS DATE)) AS INTEGER) AS month,""" + _SOURCE_SUMS_SQL + """
  FROM mix_readings
  WHERE consommation IS NOT NULL AND NOT isnan(consommation)
  GROUP BY 1, 2)
ON fioul, charbon, gaz, nucleaire, eolien, solaire, hydraulique INTO NAME source VALUE twh
"""

ANNUAL_ENERGY_BY_ZONE_SQL = """
UNPIVOT (
  SELECT zone_id, CAST(year(try_cast(date_text AS DATE)) AS INTEGER) AS year,""" + _SOURCE_SUMS_SQL + """
  FROM mix_readings
  WHERE consommation IS NOT NULL AND NOT isnan(consommation)
  GROUP BY 1, 2)
ON fioul, charbon, gaz, nucleaire, eolien, solaire, hydraulique INTO NAME source VALUE twh
"""

REGION_ANNUAL_ENERGY_SQL = """
UNPIVOT (
  SELECT trim(perimetre) AS region, CAST(year(try_cast(date_text AS DATE)) AS INTEGER) AS year,"""\
    + _SOURCE_SUMS_SQL + """
  FROM mix_readings
  WHERE consommation IS NOT NULL AND NOT isnan(consommation)
  GROUP BY 1, 2)
ON fioul, charbon, gaz, nucleaire, eolien, solaire, hydraulique INTO NAME source VALUE twh
"""

ENERGY_MIX_SHARES_SQL = """
WITH long AS (UNPIVOT (""" + ANNUAL_ENERGY_SQL + """)
              ON fioul, charbon, gaz, nucleaire, eolien, solaire, hydraulique
              INTO NAME source VALUE twh)
SELECT year, source, twh,
       CASE WHEN sum(twh) OVER (PARTITION BY year) <> 0
            THEN twh / sum(twh) OVER (PARTITION BY year) END AS share
FROM long
"""

YEAR_OVER_YEAR_CHANGE_SQL = """
WITH long AS (UNPIVOT (""" + ANNUAL_ENERGY_SQL + """)
              ON fioul, charbon, gaz, nucleaire, eolien, solaire, hydraulique
              INTO NAME source VALUE twh)
SELECT a.year, a.source, a.twh, b.twh AS prev_twh,
       CASE WHEN b.twh <> 0 THEN (a.twh - b.twh) / b.twh END AS change_ratio
FROM long a LEFT JOIN long b ON b.year = a.year - 1 AND b.source = a.source
"""

CONSUMPTION_BY_ZONE_KIND_SQL = """
SELECT z.kind, CAST(year(try_cast(r.date_text AS DATE)) AS INTEGER) AS year,
       sum(r.consommation) * 0.5 / 1e6 AS consumption_twh,
       count(DISTINCT r.zone_id) AS n_zones, count(*) AS n_rows
FROM mix_readings r JOIN zones z ON z.zone_id = r.zone_id
WHERE r.consommation IS NOT NULL AND NOT isnan(r.consommation)
GROUP BY 1, 2
"""

DAILY_ENERGY_SQL = """
UNPIVOT (
  SELECT zone_id, try_cast(date_text AS DATE) AS date,
         coalesce(sum(consommation), 0) * 0.5 AS consommation,
         coalesce(sum(CASE WHEN isnan(fioul) THEN NULL ELSE fioul END), 0) * 0.5 AS fioul,
         coalesce(sum(CASE WHEN isnan(charbon) THEN NULL ELSE charbon END), 0) * 0.5 AS charbon,
         coalesce(sum(CASE WHEN isnan(gaz) THEN NULL ELSE gaz END), 0) * 0.5 AS gaz,
         coalesce(sum(CASE WHEN isnan(nucleaire) THEN NULL ELSE nucleaire END), 0) * 0.5 AS nucleaire,
         coalesce(sum(CASE WHEN isnan(eolien) THEN NULL ELSE eolien END), 0) * 0.5 AS eolien,
         coalesce(sum(CASE WHEN isnan(solaire) THEN NULL ELSE solaire END), 0) * 0.5 AS solaire,
         coalesce(sum(CASE WHEN isnan(hydraulique) THEN NULL ELSE hydraulique END), 0) * 0.5 AS hydraulique
  FROM mix_readings
  WHERE consommation IS NOT NULL AND NOT isnan(consommation)
  GROUP BY 1, 2)
ON consommation, fioul, charbon, gaz, nucleaire, eolien, solaire, hydraulique
INTO NAME measure VALUE mwh
"""

HOURLY_RESAMPLE_SQL = """
SELECT zone_id, date_text, CAST(substr(heures, 1, 2) AS INTEGER) AS hour,
       avg(consommation) AS mean_mw, count(*) AS n_rows
FROM mix_readings
WHERE consommation IS NOT NULL AND NOT isnan(consommation)
GROUP BY 1, 2, 3
"""

DAILY_PROFILE_BY_MONTH_SQL = """
SELECT zone_id, CAST(month(try_cast(date_text AS DATE)) AS INTEGER) AS month, heures,
       avg(consommation) AS mean_mw, count(*) AS n_rows
FROM mix_readings
WHERE consommation IS NOT NULL AND NOT isnan(consommation)
GROUP BY 1, 2, 3
"""

NET_LOAD_SQL = """
SELECT zone_id, CAST(year(try_cast(date_text AS DATE)) AS INTEGER) AS year,
       count(net) AS n_rows, avg(net) AS mean_net, min(net) AS min_net, max(net) AS max_net
FROM (SELECT *, consommation - CASE WHEN isnan(eolien) THEN NULL ELSE eolien END - CASE WHEN isnan(solaire) THEN NULL ELSE solaire END AS net
      FROM mix_readings
      WHERE consommation IS NOT NULL AND NOT isnan(consommation))
GROUP BY 1, 2
"""

_NUM = "CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+(\\.[0-9]+)?') THEN CAST(trim({c}) AS DOUBLE) END"

EXCHANGE_BALANCE_SQL = """
WITH v AS (
  SELECT CAST(year(try_cast(date_text AS DATE)) AS INTEGER) AS year, u.counterpart, u.value
  FROM mix_readings,
       LATERAL (VALUES ('Angleterre', """ + _NUM.format(c="ech_comm_angleterre") + """),
                       ('Espagne', """ + _NUM.format(c="ech_comm_espagne") + """),
                       ('Italie', """ + _NUM.format(c="ech_comm_italie") + """),
                       ('Suisse', """ + _NUM.format(c="ech_comm_suisse") + """),
                       ('Allemagne-Belgique', """ + _NUM.format(c="ech_comm_allemagne_belgique") + """))
         AS u(counterpart, value)
  WHERE consommation IS NOT NULL AND NOT isnan(consommation))
SELECT year, counterpart, count(value) AS n_values, coalesce(sum(value), 0) * 0.5 / 1e6 AS twh
FROM v GROUP BY 1, 2
"""

STORAGE_ENERGY_SQL = """
SELECT CAST(year(try_cast(date_text AS DATE)) AS INTEGER) AS year,
       coalesce(sum(CASE WHEN isnan(pompage) THEN NULL ELSE pompage END), 0) * 0.5 / 1e6 AS pumping_twh,
       coalesce(sum(""" + _NUM.format(c="stockage_batterie") + """), 0) * 0.5 / 1e6 AS battery_charge_twh,
       coalesce(sum(""" + _NUM.format(c="destockage_batterie") + """), 0) * 0.5 / 1e6
         AS battery_discharge_twh
FROM mix_readings
WHERE consommation IS NOT NULL AND NOT isnan(consommation)
GROUP BY 1
"""

CO2_INTENSITY_PROFILE_SQL = """
SELECT CAST(year(try_cast(date_text AS DATE)) AS INTEGER) AS year,
       CAST(month(try_cast(date_text AS DATE)) AS INTEGER) AS month,
       avg(t) AS mean_co2,
       CASE WHEN sum(CASE WHEN t IS NOT NULL THEN consommation END) <> 0
            THEN sum(t * consommation) / sum(CASE WHEN t IS NOT NULL THEN consommation END) END
         AS weighted_co2,
       count(t) AS n_rows
FROM (SELECT *, CASE WHEN isnan(taux_co2) THEN NULL ELSE taux_co2 END AS t FROM mix_readings
      WHERE consommation IS NOT NULL AND NOT isnan(consommation))
GROUP BY 1, 2
"""

REGION_ROLLUP_SQL = """
SELECT trim(perimetre) AS region, date_text, heures, sum(consommation) AS total_mw,
       count(DISTINCT zone_id) AS n_zones, count(*) AS n_rows
FROM mix_readings
WHERE consommation IS NOT NULL AND NOT isnan(consommation)
GROUP BY 1, 2, 3
"""

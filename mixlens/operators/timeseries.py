"""Per-zone time-series views: peaks, load duration curves, ramps, rolling means."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixlens.functions.exprs import HALF_HOUR_TEXT, kept, no_nan
from mixlens.operators.energy import with_calendar
from mixlens.operators.quantiles import approx_grid, exact_quantiles, nearest_rank_value

DECILES = [i / 10 for i in range(11)]
MONTHS_FOR_SEASON = 4
DAYS_FOR_TREND = 730


def _kept_with_year(readings: DataFrame) -> DataFrame:
    return with_calendar(kept(readings)).filter(F.col("year").isNotNull())


def peak_demand_top(readings: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-consumption slots per zone and year (a slot's value is its largest reading).

    The rank filter becomes a window group limit: each task keeps only its
    k best slots per zone and year before the shuffle.
    """
    slots = _kept_with_year(readings).groupBy("zone_id", "year", "date_text", "heures").agg(
        F.max("consommation").alias("peak_mw"))
    order = Window.partitionBy("zone_id", "year").orderBy(F.col("peak_mw").desc(), "date_text", "heures")
    ranked = slots.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("zone_id", "year", F.col("rank").cast("int").alias("rank"), "date_text", "heures",
                         "peak_mw")


def load_duration_curve(readings: DataFrame) -> DataFrame:
    """Exact consumption deciles (0 = minimum, 100 = maximum) per zone and year."""
    rows = _kept_with_year(readings).select("zone_id", "year", "consommation")
    q = exact_quantiles(rows, ["zone_id", "year"], "consommation", DECILES)
    return q.select("zone_id", "year", (F.col("q_index") * 10).cast("int").alias("pct"),
                    F.col("value").alias("mw"))


def approx_load_duration_curve(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Consumption deciles per zone and year from a bounded-memory quantile sketch.

    Inner deciles come from one ``percentile_approx`` sketch per group (rank
    error 1/accuracy plus the grid step), taken at the nearest rank; the
    ends are the exact minimum and maximum.
    """
    rows = _kept_with_year(readings)
    inner = DECILES[1:-1]
    agg = rows.groupBy("zone_id", "year").agg(
        F.min("consommation").alias("_min"), F.max("consommation").alias("_max"),
        F.count("consommation").alias("_n"), approx_grid("consommation", accuracy).alias("_g"))
    points = [F.struct(F.lit(0).alias("pct"), F.col("_min").alias("mw"))]
    points += [F.struct(F.lit(int(round(p * 100))).alias("pct"),
                        nearest_rank_value(F.col("_g"), F.col("_n"), p).alias("mw"))
               for p in inner]
    points += [F.struct(F.lit(100).alias("pct"), F.col("_max").alias("mw"))]
    return agg.select("zone_id", "year", F.inline(F.array(*points)))


def ramp_rates(readings: DataFrame) -> DataFrame:
    """Largest change between consecutive half-hours per zone and day (no pair spans midnight)."""
    rows = kept(readings).filter(F.coalesce(F.col("heures").rlike(HALF_HOUR_TEXT), F.lit(False)))
    idx = F.substring("heures", 1, 2).cast("int") * 2 + (F.substring("heures", 4, 2) == "30").cast("int")
    slots = rows.groupBy("zone_id", "date_text", idx.alias("slot")).agg(F.avg("consommation").alias("mw"))
    order = Window.partitionBy("zone_id", "date_text").orderBy("slot")
    prev_slot, prev_mw = F.lag("slot").over(order), F.lag("mw").over(order)
    pairs = slots.select("zone_id", "date_text",
                         F.when(prev_slot == F.col("slot") - 1, F.abs(F.col("mw") - prev_mw)).alias("ramp"),
                         (prev_slot == F.col("slot") - 1).alias("pair"))
    return pairs.groupBy("zone_id", "date_text").agg(
        F.count_if(F.coalesce(F.col("pair"), F.lit(False))).alias("n_pairs"),
        F.max("ramp").alias("max_ramp_mw"))


def daily_means(readings: DataFrame) -> DataFrame:
    """Mean consumption per zone and date, of the kept readings with a valid date."""
    return with_calendar(kept(readings)).filter(F.col("date").isNotNull()).groupBy("zone_id", "date").agg(
        F.avg("consommation").alias("daily_mean"))


def rolling_weekly_mean(readings: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean of daily mean consumption over the zone's dates within the last week.

    The window is partitioned by zone over one row per day, so even the
    largest zone contributes only one row per calendar day.
    """
    daily = daily_means(readings)
    order = Window.partitionBy("zone_id").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return daily.select("zone_id", "date", "daily_mean",
                        F.avg("daily_mean").over(order).alias("rolling_mean"),
                        F.count("daily_mean").over(order).cast("int").alias("n_days"))


def _with_trend(days: pd.DataFrame) -> pd.DataFrame:
    """One zone's daily means, split into trend, season and residual where its dates can tell them apart."""
    t = days["day"].to_numpy(np.float64)
    parts = np.full((3, len(t)), np.nan)
    if days["month"].nunique() >= MONTHS_FOR_SEASON and t.max() - t.min() >= DAYS_FOR_TREND:
        year = 2 * np.pi * t / 365.25
        years_from_middle = (t - t.mean()) / 365.25   # keeps the equations well-conditioned
        terms = np.column_stack([np.ones(len(t)), years_from_middle, np.cos(year), np.sin(year)])
        mean = days["daily_mean"].to_numpy(np.float64)
        factors = np.linalg.lstsq(terms, mean, rcond=None)[0]
        trend, season = terms[:, :2] @ factors[:2], terms[:, 2:] @ factors[2:]
        parts = np.round([trend, season, mean - trend - season], 3)
    return days[["zone_id", "date", "daily_mean"]].assign(trend=parts[0], season=parts[1], residual=parts[2])


def consumption_trends(readings: DataFrame) -> DataFrame:
    """Daily mean consumption per zone as a straight trend, a yearly wave and what is left.

    Both are fitted together by least squares, so missing days do not bend
    them. They are NULL for a zone with dates in fewer than four calendar
    months or over less than two years. Readings shrink to a row per date
    first, so the fit of the largest zone takes as many rows as its calendar has days.
    """
    days = daily_means(readings).select("zone_id", "date", "daily_mean", F.month("date").alias("month"),
                                        F.date_diff("date", F.lit("2012-01-01").cast("date")).alias("day"))
    fitted = days.groupBy("zone_id").applyInPandas(
        _with_trend, "zone_id bigint, date date, daily_mean double, trend double, season double, residual double")
    return fitted.select("zone_id", "date", "daily_mean", *[no_nan(F.col(c)).alias(c) for c in ("trend", "season", "residual")])


PEAK_DEMAND_TOP_SQL = """
WITH slots AS (
  SELECT zone_id, CAST(year(try_cast(date_text AS DATE)) AS INTEGER) AS year, date_text, heures,
         max(consommation) AS peak_mw
  FROM mix_readings WHERE consommation IS NOT NULL AND NOT isnan(consommation)
  GROUP BY 1, 2, 3, 4),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY zone_id, year ORDER BY peak_mw DESC, date_text, heures) AS rank
  FROM slots)
SELECT zone_id, year, CAST(rank AS INTEGER) AS rank, date_text, heures, peak_mw FROM ranked WHERE rank <= 3
"""

LOAD_DURATION_CURVE_SQL = """
WITH k AS (
  SELECT zone_id, CAST(year(try_cast(date_text AS DATE)) AS INTEGER) AS year, consommation
  FROM mix_readings WHERE consommation IS NOT NULL AND NOT isnan(consommation)),
q AS (
  SELECT zone_id, year,
         quantile_cont(consommation, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS qs
  FROM k GROUP BY 1, 2)
SELECT zone_id, year, CAST((i - 1) * 10 AS INTEGER) AS pct, qs[i] AS mw
FROM q, range(1, 12) AS t(i)
"""

RAMP_RATES_SQL = """
WITH slots AS (
  SELECT zone_id, date_text,
         CAST(substr(heures, 1, 2) AS INTEGER) * 2 + CASE WHEN substr(heures, 4, 2) = '30' THEN 1 ELSE 0 END
           AS slot,
         avg(consommation) AS mw
  FROM mix_readings
  WHERE consommation IS NOT NULL AND NOT isnan(consommation)
    AND regexp_full_match(heures, '([01][0-9]|2[0-3]):(00|30)')
  GROUP BY 1, 2, 3),
pairs AS (
  SELECT zone_id, date_text,
         lag(slot) OVER (PARTITION BY zone_id, date_text ORDER BY slot) = slot - 1 AS pair,
         CASE WHEN lag(slot) OVER (PARTITION BY zone_id, date_text ORDER BY slot) = slot - 1
              THEN abs(mw - lag(mw) OVER (PARTITION BY zone_id, date_text ORDER BY slot)) END AS ramp
  FROM slots)
SELECT zone_id, date_text, count(*) FILTER (WHERE pair) AS n_pairs, max(ramp) AS max_ramp_mw
FROM pairs GROUP BY 1, 2
"""

ROLLING_WEEKLY_MEAN_SQL = """
WITH daily AS (
  SELECT zone_id, try_cast(date_text AS DATE) AS date, avg(consommation) AS daily_mean
  FROM mix_readings WHERE consommation IS NOT NULL AND NOT isnan(consommation)
  GROUP BY 1, 2)
SELECT zone_id, date, daily_mean,
       avg(daily_mean) OVER w AS rolling_mean, CAST(count(daily_mean) OVER w AS INTEGER) AS n_days
FROM daily
WINDOW w AS (PARTITION BY zone_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

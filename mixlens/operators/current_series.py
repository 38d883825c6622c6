"""Exports and the live feed side by side: the most final value of each slot, and the time that no export covers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixlens.functions.catalog import STREAM_MEASURES
from mixlens.functions.exprs import HALF_HOUR_TEXT, kept, nature_rank, no_nan, parse_date, present
from mixlens.operators.quality import dedup_readings
from mixlens.streaming.realtime import REALTIME_LATEST_VALUES_SQL, current_values, slot_start_time

SLOT_MINUTES = 30


def current_readings(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per zone, half-hour and measure, at its most final value, and where that came from.

    Each side first settles on its own row or update for a slot; if that has no
    value, the side has none. Of two equally final values the export's counts.
    """
    slot = ["zone_id", "date_text", "heures"]
    columns = [c for _, c in STREAM_MEASURES]
    exported = dedup_readings(readings, [c for c in columns if c != "consommation"]).select(
        *slot, "nature", F.lit("export").alias("origin"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("value_mw")) for c in columns])))
    column_of = F.create_map(*[F.lit(x) for pair in STREAM_MEASURES for x in pair])
    fed = current_values(updates.filter(F.col("measure").isin([label for label, _ in STREAM_MEASURES]))).select(
        "zone_id", F.col("reading_date").cast("string").alias("date_text"), F.col("slot_start").alias("heures"), "nature",
        F.lit("feed").alias("origin"), column_of[F.col("measure")].alias("measure"), "value_mw")
    best = F.max(F.struct(nature_rank(F.col("nature")), F.col("origin") == "export", "value_mw", "nature", "origin"))
    # Each side has a measure of a slot once, so combining rows before they are dealt would only cost a sort of them all.
    known = exported.unionByName(fed).filter(present(F.col("value_mw"))).repartition(*slot, "measure")
    return (known.groupBy(*slot, "measure").agg(best.alias("best"))
            .select(*slot, "measure", "best.value_mw", "best.nature", "best.origin"))


def missing_periods(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Stretches of half-hours without consumption between a zone's first and last reading.

    ``n_in_feed`` counts the half-hours of a stretch for which the live feed has
    a value. Both tables shrink to one row per half-hour before they are put in
    order, so a zone has no more rows than its calendar has half-hours. The
    stretches themselves are never filled with rows, however long they are.
    """
    def at(date: Column, time: Column) -> Column:
        return F.when(time.rlike(HALF_HOUR_TEXT), slot_start_time(date, time)).alias("at")

    covered = kept(readings).select("zone_id", at(parse_date(F.col("date_text")), F.col("heures")), F.lit(True).alias("covered"))
    fed = current_values(updates.filter(F.col("measure") == "Consommation")).filter(present(F.col("value_mw"))).select(
        "zone_id", at(F.col("reading_date"), F.col("slot_start")), F.lit(False).alias("covered"))
    slots = covered.unionAll(fed).filter("at is not null").groupBy("zone_id", "at").agg(F.max("covered").alias("covered"))
    in_order = Window.partitionBy("zone_id").orderBy("at")
    last_covered = F.last(F.when(F.col("covered"), F.col("at")), ignorenulls=True).over(in_order)
    runs = slots.withColumn("since", last_covered).filter("since is not null").groupBy("zone_id", "since").agg(
        F.count_if(~F.col("covered")).alias("n_in_feed"))
    until = F.lead("since").over(Window.partitionBy("zone_id").orderBy("since"))
    minutes = F.timestamp_diff("MINUTE", F.col("since"), F.col("ends_at"))
    return (runs.withColumn("ends_at", until).withColumn("n_slots", F.floor(minutes / SLOT_MINUTES) - 1).filter("n_slots > 0")
            .select("zone_id", (F.col("since") + F.make_dt_interval(mins=F.lit(SLOT_MINUTES))).alias("starts_at"), "ends_at",
                    "n_slots", "n_in_feed"))


_FINALITY = """CASE nature WHEN 'Données définitives' THEN 3 WHEN 'Données consolidées' THEN 2
                        WHEN 'Données temps réel' THEN 1 ELSE 0 END"""
_EXPORTED = " UNION ALL ".join(
    f"SELECT zone_id, date_text, heures, '{c}' AS measure, {c} AS value_mw, nature, 'export' AS origin FROM chosen"
    for _, c in STREAM_MEASURES)
_COLUMN_OF = " ".join(f"WHEN '{label}' THEN '{c}'" for label, c in STREAM_MEASURES)
CURRENT_READINGS_SQL = f"""
WITH chosen AS (
  SELECT * FROM mix_readings WHERE consommation IS NOT NULL AND NOT isnan(consommation)
  QUALIFY row_number() OVER (PARTITION BY zone_id, date_text, heures
                             ORDER BY {_FINALITY} DESC, source_file DESC, line_no DESC) = 1),
fed AS ({REALTIME_LATEST_VALUES_SQL}),
both_sides AS (
  {_EXPORTED}
  UNION ALL
  SELECT zone_id, strftime(reading_date, '%Y-%m-%d'), slot_start, CASE measure {_COLUMN_OF} END, value_mw, nature, 'feed'
  FROM fed)
SELECT zone_id, date_text, heures, measure, value_mw, nature, origin FROM both_sides
WHERE measure IS NOT NULL AND value_mw IS NOT NULL AND NOT isnan(value_mw)
QUALIFY row_number() OVER (PARTITION BY zone_id, date_text, heures, measure ORDER BY {_FINALITY} DESC, origin) = 1
"""

MISSING_PERIODS_SQL = f"""
WITH slots AS (
  SELECT DISTINCT zone_id, try_cast(date_text AS DATE) + CAST(heures AS TIME) AS slot_at FROM mix_readings
  WHERE consommation IS NOT NULL AND NOT isnan(consommation)
    AND regexp_full_match(heures, '([01][0-9]|2[0-3]):(00|30)') AND try_cast(date_text AS DATE) IS NOT NULL),
gaps AS (
  SELECT zone_id, slot_at + INTERVAL 30 MINUTE AS starts_at,
         lead(slot_at) OVER (PARTITION BY zone_id ORDER BY slot_at) AS ends_at FROM slots),
fed AS (
  SELECT zone_id, reading_date + CAST(slot_start AS TIME) AS slot_at FROM ({REALTIME_LATEST_VALUES_SQL})
  WHERE measure = 'Consommation' AND value_mw IS NOT NULL AND NOT isnan(value_mw))
SELECT g.zone_id, starts_at, ends_at, date_diff('minute', starts_at, ends_at) // 30 AS n_slots, count(f.slot_at) AS n_in_feed
FROM gaps g LEFT JOIN fed f ON f.zone_id = g.zone_id AND f.slot_at >= starts_at AND f.slot_at < ends_at
WHERE ends_at > starts_at GROUP BY ALL
"""

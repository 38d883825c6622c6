"""Yearly energy from the live feed, corrected as values are revised.

The stream keeps one winning update per zone, half-hour and measure. When a
batch changes a winner, the totals take back what the earlier one had added
and add the new one. Each batch's corrections are stored on their own, and the
totals are their sum, so a replayed batch replaces its own corrections and a
restart counts nothing twice. Values are added as decimals: the sum is then
the same in whatever order they arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.functions.catalog import SOURCES, STREAM_MEASURES
from mixlens.functions.exprs import no_nan
from mixlens.streaming.realtime import DEFINITIVE, FILES_PER_BATCH, KEY, _winner, run_to_end, update_stream
from mixlens.streaming.sinks import BATCH_COL, latest_by_key, read_log, write_batch

# Stream measures that are generation sources, with the name of the source.
SOURCE_MEASURES = [(label, name) for label, name in STREAM_MEASURES if name in SOURCES]
WINNERS = "zone_id bigint, reading_date date, slot_start string, measure string, nature string, value_mw double"
CORRECTIONS = "year int, source string, n_slots bigint, n_definitive bigint, mw decimal(38,9)"


class CorrectionSink:
    """``foreachBatch`` function storing the winners a batch changed and what they change in the totals."""

    def __init__(self, path: str):
        self.winners, self.corrections = f"{path}/winners", f"{path}/corrections"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, self.winners, batch_id)
        log = read_log(spark, self.winners, WINNERS)
        changed = log.filter(F.col(BATCH_COL) == batch_id).drop(BATCH_COL)
        dates = changed.agg(F.min("reading_date").alias("first"), F.max("reading_date").alias("last")).first()
        if dates["first"] is not None:
            # Only stored files that reach into the batch's days are read; feeds mostly revise recent ones.
            earlier = log.filter((F.col(BATCH_COL) < batch_id) & F.col("reading_date").between(dates["first"], dates["last"]))
            replaced = latest_by_key(earlier.join(changed.select(*KEY), KEY, "left_semi"), KEY)
            write_batch(corrections(changed, 1).unionByName(corrections(replaced, -1)).groupBy("year", "source").agg(
                *[F.sum(c).alias(c) for c in ("n_slots", "n_definitive")], F.sum("mw").cast("decimal(38,9)").alias("mw")),
                self.corrections, batch_id)


def corrections(winners: DataFrame, sign: int) -> DataFrame:
    """What winning updates add to (1) or take from (-1) the totals: year, source, n_slots, n_definitive, mw."""
    source = F.create_map(*[F.lit(x) for pair in SOURCE_MEASURES for x in pair])[F.col("measure")]
    mw = F.coalesce(no_nan(F.col("value_mw")).cast("decimal(28,9)"), F.lit(0).cast("decimal(28,9)"))
    return winners.select(
        F.year("reading_date").alias("year"), source.alias("source"), F.lit(sign).cast("long").alias("n_slots"),
        (F.lit(sign) * (F.col("nature") == DEFINITIVE).cast("long")).alias("n_definitive"),
        (mw if sign > 0 else -mw).alias("mw"))


def live_energy_mix(spark: SparkSession, source: str, work: str, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Energy per year and generation source of the current values, and how many of them are definitive."""
    stream = update_stream(spark, source, files_per_batch).filter(F.col("measure").isin(*[m for m, _ in SOURCE_MEASURES]))
    winners = stream.groupBy(*KEY).agg(F.max(_winner(["nature", "value_mw"])).alias("w")).select(*KEY, "w.nature", "w.value_mw")
    run_to_end(winners, f"{work}/checkpoint", CorrectionSink(f"{work}/table"))
    log = read_log(spark, f"{work}/table/corrections", CORRECTIONS)
    return log.groupBy("year", "source").agg(
        F.sum("n_slots").alias("n_slots"), F.sum("n_definitive").alias("n_definitive"),
        (F.sum("mw").cast("double") * F.lit(0.5) / F.lit(1e6)).alias("twh"))


LIVE_ENERGY_MIX_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY zone_id, reading_date, slot_start, measure
      ORDER BY CASE nature WHEN 'Données définitives' THEN 3 WHEN 'Données consolidées' THEN 2
                           WHEN 'Données temps réel' THEN 1 ELSE 0 END DESC, published_at DESC, update_id DESC) AS place
  FROM realtime_updates
  WHERE measure IN ('Nucléaire', 'Eolien', 'Solaire', 'Gaz', 'Hydraulique'))
SELECT CAST(year(reading_date) AS INTEGER) AS year,
       CASE measure WHEN 'Nucléaire' THEN 'nucleaire' WHEN 'Eolien' THEN 'eolien' WHEN 'Solaire' THEN 'solaire'
                    WHEN 'Gaz' THEN 'gaz' ELSE 'hydraulique' END AS source,
       count(*) AS n_slots, count(*) FILTER (WHERE nature = 'Données définitives') AS n_definitive,
       coalesce(sum(CASE WHEN NOT isnan(value_mw) THEN value_mw END), 0) * 0.5 / 1e6 AS twh
FROM ranked WHERE place = 1 GROUP BY 1, 2
"""

"""The real-time revision stream: current values, wide upserts, hourly energy, side outputs.

Updates arrive as files of rows (update_id, zone, date, half-hour slot,
status, measure, value, published_at, received_at). Redeliveries repeat an
update with the same update_id and identical content. Each stream job reads
the landing path with a file source, keeps its progress in a checkpoint, and
writes through an idempotent batch-log sink, so a job can be stopped and
restarted at any point and replayed batches change nothing.

Winners are chosen with a max over an ordering struct (status rank, then
publication time, then update id): the aggregate is order-independent and
idempotent, so late, out-of-order and repeated updates all resolve to the
same final state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.functions.catalog import STREAM_MEASURES
from mixlens.functions.exprs import nature_rank
from mixlens.operators.quantiles import exact_quantiles, quantile_columns
from mixlens.sources.published import publish
from mixlens.streaming.sinks import BatchLogSink, resolved_table, write_batch

UPDATE_SCHEMA = ("update_id bigint, zone_id bigint, reading_date date, slot_start string, nature string, "
                 "measure string, value_mw double, published_at timestamp_ntz, received_at timestamp_ntz")
KEY = ["zone_id", "reading_date", "slot_start", "measure"]
SLOT = ["zone_id", "reading_date", "slot_start"]
REALTIME = "Données temps réel"
DEFINITIVE = "Données définitives"
# Landed files taken per micro-batch, so a large backlog is worked off in bounded steps.
FILES_PER_BATCH = 1000


def update_stream(spark: SparkSession, source: str, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """A streaming DataFrame over the update files landing at ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(UPDATE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_to_end(stream_df: DataFrame, checkpoint: str, sink, output_mode: str = "update",
               name: str | None = None) -> None:
    """Processes everything available at the source, then stops; resumes from ``checkpoint``."""
    writer = (stream_df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(sink).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


def _winner(value_cols: list[str]) -> Column:
    return F.struct(nature_rank(F.col("nature")).alias("rank"), "published_at", "update_id",
                    *value_cols)


def slot_start_time(date: Column, slot: Column) -> Column:
    """The start of a half-hour slot as a timestamp without time zone."""
    hours = F.substring(slot, 1, 2).try_cast("int")
    mins = F.substring(slot, 4, 2).try_cast("int")
    return date.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hours, mins, F.lit(0))


def current_values(updates: DataFrame) -> DataFrame:
    """The winning update per zone, date, slot and measure, of a table of updates or of a stream so far."""
    return updates.groupBy(*KEY).agg(F.max(_winner(["nature", "value_mw"])).alias("w")).select(
        *KEY, "w.nature", "w.value_mw", "w.published_at", "w.update_id")


# ---- stream jobs -----------------------------------------------------------------


def latest_values(spark: SparkSession, source: str, work: str, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Current value per (zone, date, slot, measure) after every update that has arrived.

    State holds one winner per key; each batch emits the keys it changed.
    """
    winners = current_values(update_stream(spark, source, files_per_batch))
    run_to_end(winners, f"{work}/checkpoint", BatchLogSink(f"{work}/table"))
    schema = ("zone_id bigint, reading_date date, slot_start string, measure string, nature string, "
              "value_mw double, published_at timestamp_ntz, update_id bigint")
    return resolved_table(spark, f"{work}/table", KEY, schema)


def merge_readings(spark: SparkSession, source: str, work: str, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Wide table keyed by (zone, date, slot), one column per measure.

    Each batch upserts the current values it changed. A run ends by storing
    the wide table as a new version, which replaces the one before it.
    """
    values = [F.max(F.when(F.col("measure") == label, F.col("value_mw"))).alias(col)
              for label, col in STREAM_MEASURES]
    wide = latest_values(spark, source, work, files_per_batch).groupBy(*SLOT).agg(
        *values, F.max("published_at").alias("last_published_at"))
    return spark.read.schema(wide.schema).parquet(publish(spark, f"{work}/wide", wide.write.parquet))


def hourly_consumption(spark: SparkSession, source: str, work: str, allowed_lateness_hours: int = 2,
                       files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Hourly real-time consumption energy per zone.

    An update counts when it arrives at most ``allowed_lateness_hours``
    after the end of its clock hour. The stream step is a stateless filter;
    redeliveries are identical rows and count once when the table is read.
    """
    stream = update_stream(spark, source, files_per_batch)
    rows = stream.filter((F.col("measure") == "Consommation") & (F.col("nature") == REALTIME)
                         & F.col("value_mw").isNotNull())
    hour = F.substring("slot_start", 1, 2).try_cast("int")
    rows = rows.withColumn("window_start", F.col("reading_date").cast("timestamp_ntz")
                           + F.make_dt_interval(F.lit(0), hour))
    deadline = F.col("window_start") + F.make_dt_interval(F.lit(0), F.lit(1 + allowed_lateness_hours))
    rows = rows.filter(F.col("received_at") <= deadline).select("update_id", "zone_id", "window_start", "value_mw")
    run_to_end(rows, f"{work}/checkpoint", BatchLogSink(f"{work}/table"), output_mode="append")
    schema = "update_id bigint, zone_id bigint, window_start timestamp_ntz, value_mw double"
    updates = resolved_table(spark, f"{work}/table", ["update_id"], schema)
    return updates.groupBy("zone_id", "window_start").agg(
        (F.sum("value_mw") * F.lit(0.5)).alias("mwh"), F.count(F.lit(1)).alias("n_updates"))


def late_updates(spark: SparkSession, source: str, work: str, max_delay_s: float = 3600.0,
                 files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Side table of updates received more than ``max_delay_s`` after publication.

    The stream step is a stateless filter appended batch by batch;
    redeliveries are identical rows and collapse to one row per update_id
    when the table is read, whatever order they arrived in.
    """
    stream = update_stream(spark, source, files_per_batch)
    delay = F.timestamp_diff("MICROSECOND", F.col("published_at"), F.col("received_at")) / F.lit(1e6)
    late = (stream.withColumn("delay_seconds", delay).filter(F.col("delay_seconds") > max_delay_s)
            .select("update_id", "zone_id", "measure", "nature", "delay_seconds"))
    run_to_end(late, f"{work}/checkpoint", BatchLogSink(f"{work}/table"), output_mode="append")
    schema = "update_id bigint, zone_id bigint, measure string, nature string, delay_seconds double"
    return resolved_table(spark, f"{work}/table", ["update_id"], schema)


DEDUP_COLUMNS = ["zone_id", "reading_date", "slot_start", "nature", "measure", "value_mw", "published_at",
                 "received_at"]


class DeliveryCountSink:
    """``foreachBatch`` function storing, per micro-batch, each update once with its copies counted.

    Counting inside the batch keeps no stream state; the stored per-batch
    counts are summed when the table is read, and a replayed batch rewrites
    its own counts, so the totals are exact in any arrival order.
    """

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        counted = batch.groupBy("update_id").agg(
            F.first(F.struct(*DEDUP_COLUMNS)).alias("u"), F.count(F.lit(1)).alias("n_deliveries"))
        rows = counted.select("update_id", *[F.col(f"u.{c}").alias(c) for c in DEDUP_COLUMNS], "n_deliveries")
        write_batch(rows, self.path, batch_id)


def deduplicated(spark: SparkSession, source: str, work: str,
                 files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Each update once, with the number of times it was delivered."""
    stream = update_stream(spark, source, files_per_batch)
    run_to_end(stream, f"{work}/checkpoint", DeliveryCountSink(f"{work}/table"), output_mode="append")
    schema = ("update_id bigint, zone_id bigint, reading_date date, slot_start string, nature string, "
              "measure string, value_mw double, published_at timestamp_ntz, received_at timestamp_ntz, "
              "n_deliveries bigint")
    return resolved_table(spark, f"{work}/table", ["update_id"], schema, sums=["n_deliveries"])


# ---- reports over the deduplicated stream: each update once ------------------------------


def revision_stats(updates: DataFrame) -> DataFrame:
    """How far definitive values move from real-time values, per measure."""
    rows = updates.filter(F.col("nature").isin(REALTIME, DEFINITIVE))
    last = rows.groupBy(*KEY, "nature").agg(
        F.max(F.struct("published_at", "update_id", "value_mw")).alias("u"))
    per_slot = last.groupBy(*KEY).agg(
        F.max(F.when(F.col("nature") == REALTIME, F.col("u.value_mw"))).alias("rt"),
        F.max(F.when(F.col("nature") == DEFINITIVE, F.col("u.value_mw"))).alias("df"))
    rev = per_slot.filter(F.col("rt").isNotNull() & F.col("df").isNotNull()).withColumn(
        "rev", F.col("df") - F.col("rt"))
    return rev.groupBy("measure").agg(
        F.count(F.lit(1)).alias("n_slots"), F.avg("rev").alias("mean_revision"),
        F.avg(F.abs("rev")).alias("mean_abs_revision"), F.max(F.abs("rev")).alias("max_abs_revision"))


def publication_latency(updates: DataFrame) -> DataFrame:
    """Seconds from the end of each half-hour to publication, per data status.

    Quantiles use the distributed exact operator: each status holds about a
    third of all updates, far too many values for one task's buffer. The
    latencies are checkpointed, so the updates are read once.
    """
    end = slot_start_time(F.col("reading_date"), F.col("slot_start")) + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(30))
    latency = F.timestamp_diff("MICROSECOND", end, F.col("published_at")) / F.lit(1e6)
    rows = updates.select("nature", latency.alias("latency_s")).checkpoint(eager=True)
    stats = rows.groupBy("nature").agg(F.count(F.lit(1)).alias("n"), F.max("latency_s").alias("max_s"))
    q = quantile_columns(exact_quantiles(rows, ["nature"], "latency_s", [0.5, 0.95]), ["nature"],
                         ["p50_s", "p95_s"])
    return stats.join(q, "nature", "left").select("nature", "n", "p50_s", "p95_s", "max_s")


def zone_activity(updates: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone of the stream: updates, slots touched, last arrival, registered or not."""
    per_slot = updates.groupBy("zone_id", "reading_date", "slot_start").agg(
        F.count(F.lit(1)).alias("n"), F.max("received_at").alias("last"))
    per_zone = per_slot.groupBy("zone_id").agg(
        F.sum("n").alias("n_updates"), F.count(F.lit(1)).alias("n_slots"),
        F.max("last").alias("last_received_at"))
    known = zones.select("zone_id").distinct().withColumn("known_zone", F.lit(True))
    out = per_zone.join(known, "zone_id", "left")
    return out.select("zone_id", "n_updates", "n_slots", "last_received_at",
                      F.coalesce(F.col("known_zone"), F.lit(False)).alias("known_zone"))


# Result SQL (DuckDB dialect): the final state each job must reach.

_RANK_SQL = ("CASE nature WHEN 'Données définitives' THEN 3 WHEN 'Données consolidées' THEN 2 "
             "WHEN 'Données temps réel' THEN 1 ELSE 0 END")

REALTIME_LATEST_VALUES_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM realtime_updates),
r AS (SELECT *, row_number() OVER (PARTITION BY zone_id, reading_date, slot_start, measure
                                   ORDER BY {_RANK_SQL} DESC, published_at DESC, update_id DESC) AS rn
      FROM u)
SELECT zone_id, reading_date, slot_start, measure, nature, value_mw, published_at, update_id
FROM r WHERE rn = 1
"""

REALTIME_MERGE_READINGS_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM realtime_updates),
r AS (SELECT *, row_number() OVER (PARTITION BY zone_id, reading_date, slot_start, measure
                                   ORDER BY {_RANK_SQL} DESC, published_at DESC, update_id DESC) AS rn
      FROM u),
w AS (SELECT * FROM r WHERE rn = 1)
SELECT zone_id, reading_date, slot_start,
       max(value_mw) FILTER (WHERE measure = 'Consommation') AS consommation,
       max(value_mw) FILTER (WHERE measure = 'Nucléaire') AS nucleaire,
       max(value_mw) FILTER (WHERE measure = 'Eolien') AS eolien,
       max(value_mw) FILTER (WHERE measure = 'Solaire') AS solaire,
       max(value_mw) FILTER (WHERE measure = 'Gaz') AS gaz,
       max(value_mw) FILTER (WHERE measure = 'Hydraulique') AS hydraulique,
       max(published_at) AS last_published_at
FROM w GROUP BY 1, 2, 3
"""

STREAMING_HOURLY_CONSUMPTION_SQL = """
WITH u AS (SELECT DISTINCT * FROM realtime_updates
           WHERE measure = 'Consommation' AND nature = 'Données temps réel' AND value_mw IS NOT NULL),
h AS (SELECT *, reading_date + to_hours(CAST(substr(slot_start, 1, 2) AS INTEGER)) AS window_start FROM u)
SELECT zone_id, window_start, sum(value_mw) * 0.5 AS mwh, count(*) AS n_updates
FROM h WHERE received_at <= window_start + INTERVAL 3 HOUR
GROUP BY 1, 2
"""

STREAMING_LATE_UPDATES_SQL = """
SELECT DISTINCT update_id, zone_id, measure, nature,
       (epoch_us(received_at) - epoch_us(published_at)) / 1e6 AS delay_seconds
FROM realtime_updates
WHERE (epoch_us(received_at) - epoch_us(published_at)) / 1e6 > 3600
"""

STREAMING_DEDUP_SQL = """
SELECT update_id, any_value(zone_id) AS zone_id, any_value(reading_date) AS reading_date,
       any_value(slot_start) AS slot_start, any_value(nature) AS nature, any_value(measure) AS measure,
       any_value(value_mw) AS value_mw, any_value(published_at) AS published_at,
       any_value(received_at) AS received_at, count(*) AS n_deliveries
FROM realtime_updates GROUP BY update_id
"""

REALTIME_REVISION_STATS_SQL = """
WITH u AS (SELECT DISTINCT * FROM realtime_updates
           WHERE nature IN ('Données temps réel', 'Données définitives')),
r AS (SELECT *, row_number() OVER (PARTITION BY zone_id, reading_date, slot_start, measure, nature
                                   ORDER BY published_at DESC, update_id DESC) AS rn FROM u),
s AS (SELECT measure,
             max(value_mw) FILTER (WHERE nature = 'Données temps réel') AS rt,
             max(value_mw) FILTER (WHERE nature = 'Données définitives') AS df
      FROM r WHERE rn = 1 GROUP BY zone_id, reading_date, slot_start, measure)
SELECT measure, count(*) AS n_slots, avg(df - rt) AS mean_revision, avg(abs(df - rt)) AS mean_abs_revision,
       max(abs(df - rt)) AS max_abs_revision
FROM s WHERE rt IS NOT NULL AND df IS NOT NULL GROUP BY 1
"""

PUBLICATION_LATENCY_SQL = """
WITH u AS (SELECT DISTINCT * FROM realtime_updates),
l AS (SELECT nature, (epoch_us(published_at)
                      - epoch_us(reading_date + CAST(slot_start AS TIME) + INTERVAL 30 MINUTE)) / 1e6 AS latency_s
      FROM u)
SELECT nature, count(*) AS n, quantile_cont(latency_s, 0.5) AS p50_s, quantile_cont(latency_s, 0.95) AS p95_s,
       max(latency_s) AS max_s
FROM l GROUP BY 1
"""

ZONE_STREAM_ACTIVITY_SQL = """
SELECT zone_id, count(DISTINCT update_id) AS n_updates, count(DISTINCT (reading_date, slot_start)) AS n_slots,
       max(received_at) AS last_received_at, zone_id IN (SELECT zone_id FROM zones) AS known_zone
FROM realtime_updates GROUP BY zone_id
"""

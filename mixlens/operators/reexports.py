"""What changed when a window of readings was exported again.

A re-export carries the name of its original with `` (1)`` before ``.xls``.
Both versions of a slot meet in one aggregation that holds all measures side
by side, so the readings are shuffled once, not once per measure or version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.functions.catalog import DOUBLE_COLUMNS, TEXT_MEASURES
from mixlens.functions.exprs import no_nan, numeric_text

AGAIN = " (1).xls"
SLOT = ["zone_id", "date_text", "heures"]


def reexport_changes(readings: DataFrame) -> DataFrame:
    """Per re-exported file and measure: slots in one version or both, and how values differ.

    Re-exports without their original are left out. Of several lines for a
    slot the last one of the file stands for it. A missing value against a
    number is a change; text measures count as the numbers they hold.
    """
    name = F.col("source_file")
    is_again = F.endswith(name, F.lit(AGAIN))
    original = F.when(is_again, F.concat(F.expr(f"left(source_file, length(source_file) - {len(AGAIN)})"), F.lit(".xls")))
    windows = readings.filter(is_again).select(original.alias("file")).distinct()

    measures = [no_nan(F.col(c)).alias(c) for c in DOUBLE_COLUMNS] + [numeric_text(F.col(c)).alias(c) for c in TEXT_MEASURES]
    # A file can be the re-export of one file and the original of another.
    parts = F.inline(F.array(F.struct(name.alias("file"), F.lit(False).alias("again")),
                             F.struct(original.alias("file"), F.lit(True).alias("again"))))
    rows = (readings.select(*SLOT, F.struct("line_no", *measures).alias("line"), parts)
            .join(windows, "file", "left_semi"))
    slots = rows.groupBy("file", *SLOT).agg(F.max(F.when(~F.col("again"), F.col("line"))).alias("old"),
                                            F.max(F.when(F.col("again"), F.col("line"))).alias("new"))
    pairs = F.inline(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(f"old.{c}").alias("before"), F.col(f"new.{c}").alias("after"))
        for c in DOUBLE_COLUMNS + TEXT_MEASURES]))
    in_old, in_new = F.col("in_old"), F.col("in_new")
    both, change = in_old & in_new, F.col("after") - F.col("before")
    return (slots.select("file", F.col("old").isNotNull().alias("in_old"), F.col("new").isNotNull().alias("in_new"), pairs)
            .groupBy("file", "measure").agg(
                F.count_if(in_old & ~in_new).alias("n_old_only"), F.count_if(in_new & ~in_old).alias("n_new_only"),
                F.count_if(both).alias("n_both"),
                F.count_if(both & ~F.col("before").eqNullSafe(F.col("after"))).alias("n_changed"),
                F.avg(change).alias("mean_change"), F.max(F.abs(change)).alias("max_abs_change"))
            .filter(F.col("n_old_only") + F.col("n_both") > 0)
            .withColumn("source_file", F.concat(F.expr("left(file, length(file) - 4)"), F.lit(AGAIN)))
            .select("source_file", "measure", "n_old_only", "n_new_only", "n_both", "n_changed", "mean_change", "max_abs_change"))


def _number(column: str) -> str:
    if column in DOUBLE_COLUMNS:
        return f"CASE WHEN NOT isnan({column}) THEN {column} END"
    return f"CASE WHEN regexp_full_match(trim({column}), '-?[0-9]+(\\.[0-9]+)?') THEN CAST(trim({column}) AS DOUBLE) END"


REEXPORT_CHANGES_SQL = f"""
WITH lines AS (
  SELECT source_file, zone_id, date_text, heures, m.measure, m.value
  FROM (SELECT *, row_number() OVER (PARTITION BY source_file, zone_id, date_text, heures ORDER BY line_no DESC) AS place
        FROM mix_readings) AS r,
       LATERAL (VALUES {', '.join(f"('{c}', {_number(c)})" for c in DOUBLE_COLUMNS + TEXT_MEASURES)}) AS m(measure, value)
  WHERE place = 1),
again AS (SELECT *, replace(source_file, ' (1).xls', '.xls') AS original FROM lines WHERE source_file LIKE '% (1).xls'),
files AS (SELECT DISTINCT source_file, original FROM again WHERE original IN (SELECT source_file FROM mix_readings)),
before AS (SELECT f.source_file AS again_file, l.* FROM files f JOIN lines l ON l.source_file = f.original),
after AS (SELECT a.* FROM again a JOIN files f ON f.source_file = a.source_file)
SELECT coalesce(a.source_file, b.again_file) AS source_file, coalesce(a.measure, b.measure) AS measure,
       count(*) FILTER (WHERE a.measure IS NULL) AS n_old_only, count(*) FILTER (WHERE b.measure IS NULL) AS n_new_only,
       count(*) FILTER (WHERE a.measure IS NOT NULL AND b.measure IS NOT NULL) AS n_both,
       count(*) FILTER (WHERE a.measure IS NOT NULL AND b.measure IS NOT NULL
                        AND a.value IS DISTINCT FROM b.value) AS n_changed,
       avg(a.value - b.value) AS mean_change, max(abs(a.value - b.value)) AS max_abs_change
FROM after a FULL JOIN before b
  ON a.source_file = b.again_file AND a.zone_id = b.zone_id AND a.date_text = b.date_text AND a.heures = b.heures
     AND a.measure = b.measure
GROUP BY 1, 2
"""

"""Which measures move together: correlation of every pair of numeric measures per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.functions.catalog import DOUBLE_COLUMNS
from mixlens.functions.exprs import kept, no_nan


def measure_correlations(readings: DataFrame) -> DataFrame:
    """Pearson's coefficient per zone and pair of measures, over the kept rows that have both.

    It is NULL where fewer than two rows have both measures, or one of them
    never changes. Each row meets the aggregate once per first measure, which
    keeps that to a dozen coefficients at a time; tasks combine their rows
    before the shuffle, so the size of a zone does not matter.
    """
    known = kept(readings).select("zone_id", *[no_nan(F.col(c)).alias(c) for c in DOUBLE_COLUMNS])
    firsts = F.array(*[F.struct(F.lit(i).alias("at"), F.col(c).alias("first")) for i, c in enumerate(DOUBLE_COLUMNS[:-1])])
    rows = known.select("zone_id", *DOUBLE_COLUMNS[1:], F.inline(firsts))
    found = []
    for i, c in enumerate(DOUBLE_COLUMNS[1:], 1):
        second = F.when((F.col("at") < i) & F.col("first").isNotNull(), F.col(c))
        first = F.when(second.isNotNull(), F.col("first"))
        spread = F.stddev_pop(first) * F.stddev_pop(second)
        found += [F.count(second).alias(f"n_{i}"), F.try_divide(F.covar_pop(first, second), spread).alias(f"r_{i}"),
                  ((F.min(first) < F.max(first)) & (F.min(second) < F.max(second))).alias(f"varies_{i}")]
    pairs = F.array(*[F.struct(F.lit(i).alias("other"), F.lit(c).alias("measure_b"), F.col(f"n_{i}").alias("n"),
                               F.when(F.col(f"varies_{i}"), F.round(f"r_{i}", 6)).alias("correlation"))
                      for i, c in enumerate(DOUBLE_COLUMNS[1:], 1)])
    name = F.element_at(F.array(*map(F.lit, DOUBLE_COLUMNS)), F.col("at") + 1)
    return (rows.groupBy("zone_id", "at").agg(*found).select("zone_id", "at", name.alias("measure_a"), F.inline(pairs))
            .filter("at < other").select("zone_id", "measure_a", "measure_b", "n", "correlation"))


_MEASURES = ", ".join(f"({i}, '{c}', CASE WHEN NOT isnan({c}) THEN {c} END)" for i, c in enumerate(DOUBLE_COLUMNS))
MEASURE_CORRELATIONS_SQL = f"""
WITH k AS (
  SELECT *, row_number() OVER () AS r FROM mix_readings WHERE consommation IS NOT NULL AND NOT isnan(consommation)),
m AS (SELECT r, zone_id, u.i, u.measure, u.v FROM k, LATERAL (VALUES {_MEASURES}) AS u(i, measure, v)),
pairs AS (
  SELECT a.zone_id, a.measure AS measure_a, b.measure AS measure_b,
         CASE WHEN b.v IS NOT NULL THEN a.v END AS x, CASE WHEN a.v IS NOT NULL THEN b.v END AS y
  FROM m a JOIN m b ON a.r = b.r AND a.i < b.i)
SELECT zone_id, measure_a, measure_b, count(x) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 6) END AS correlation
FROM pairs GROUP BY 1, 2, 3
"""

"""Exact quantiles with linear interpolation, from the frequencies of distinct values.

Spark's ``percentile`` aggregate keeps a map of every distinct value of a
group in one task, which breaks when one group holds a large share of all
rows. Here equal values are counted first, combined before the shuffle, so a
value that fills a third of the table is one row. The distinct values are then
dealt into ranges; the sum of the frequencies of each range tells which ones
hold the wanted ranks, and only those are put in order. Quantile p of n sorted
values lies at position (n - 1) * p, with linear interpolation between its
neighbours (the definition used by pandas and by SQL ``quantile_cont``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[float],
                    freq_col: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """One row per (group, quantile index): ``q_index``, ``prob`` and ``value``.

    With ``freq_col`` a row stands for so many equal values. NULL values are
    ignored; groups without values produce no rows. Memory per task does not
    depend on the size of a group.
    """
    groups = list(group_cols)
    freq = F.count(F.lit(1)) if freq_col is None else F.sum(freq_col)
    counted = (df.filter(F.col(value_col).isNotNull()).groupBy(*groups, F.col(value_col).alias("_v"))
               .agg(freq.alias("_f")).select(F.struct(*groups).alias("_g"), "_v", "_f"))
    # A range's number follows from a sample of the values, so it is stored with them.
    by_range = ["_g", "_v"] if num_partitions is None else [num_partitions, "_g", "_v"]
    ranges = (counted.repartitionByRange(*by_range).withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))

    in_group = Window.partitionBy("_g")
    sums = ranges.groupBy("_g", "_range").agg(F.sum("_f").alias("_c")).select(
        "_g", "_range", "_c", (F.sum("_c").over(in_group.orderBy("_range")) - F.col("_c")).alias("_before"),
        F.sum("_c").over(in_group).alias("_n"))
    position = (F.col("_n") - 1).cast("double") * F.col("prob")
    # Interpolation needs the values on both sides of the position, whose ranks count from 0.
    wanted = F.inline(F.array(*[F.struct(F.lit(i).alias("q_index"), F.lit(float(p)).alias("prob"), F.lit(up).alias("_up"))
                                for i, p in enumerate(probs) for up in (False, True)]))
    targets = (sums.select("*", wanted).withColumn("_pos", position)
               .withColumn("_rank", F.when(F.col("_up"), F.ceil("_pos")).otherwise(F.floor("_pos")))
               .filter((F.col("_rank") >= F.col("_before")) & (F.col("_rank") < F.col("_before") + F.col("_c")))
               .groupBy("_g", "_range", "_before")
               .agg(F.collect_list(F.struct("q_index", "prob", "_pos", "_rank")).alias("_wanted")))

    upto = F.col("_before") + F.sum("_f").over(Window.partitionBy("_g", "_range").orderBy("_v"))
    placed = ranges.join(targets, ["_g", "_range"]).withColumn("_upto", upto)
    here = F.filter("_wanted", lambda t: (t["_rank"] < F.col("_upto")) & (t["_rank"] >= F.col("_upto") - F.col("_f")))
    low, high = F.min("_v"), F.max("_v")
    part = F.col("_pos") - F.floor("_pos")
    value = F.when(low == high, low).otherwise(low + (high - low) * F.first(part))
    return (placed.select("_g", "_v", F.inline(here)).groupBy("_g", "q_index", "prob").agg(value.alias("value"))
            .select(*[F.col(f"_g.{g}").alias(g) for g in groups], "q_index", "prob", "value"))


def quantile_columns(quantiles: DataFrame, group_cols: Sequence[str],
                     names: Sequence[str]) -> DataFrame:
    """Pivots ``exact_quantiles`` output to one column per quantile, named by ``names``."""
    aggs = [F.max(F.when(F.col("q_index") == i, F.col("value"))).alias(n) for i, n in enumerate(names)]
    return quantiles.groupBy(*group_cols).agg(*aggs)


# Probability grid queried from one quantile sketch; its step bounds the extra rank error.
GRID_STEP = 0.001
GRID = [round(i * GRID_STEP, 3) for i in range(int(round(1 / GRID_STEP)) + 1)]


def approx_grid(value: str, accuracy: int = 10000):
    """Aggregate: the sketch's values at every grid probability (one sketch per group)."""
    return F.percentile_approx(value, GRID, accuracy)


def nearest_rank_value(grid, n, p: float):
    """The grid value whose rank is closest to p * n.

    ``percentile_approx`` at probability q returns the value of rank
    ceil(q * n); asking for q = (k - 0.5) / n with k = round(p * n) lands on
    rank k, the nearest rank to p * n, instead of up to one rank above it.
    """
    k = F.greatest(F.lit(1), F.least(n, F.round(F.lit(p) * n)))
    idx = F.round((k - F.lit(0.5)) / n / F.lit(GRID_STEP)).cast("int")
    return F.element_at(grid, F.least(idx, F.lit(len(GRID) - 1)) + 1)

"""Column profiling: types, value histograms, quality counts, samples, summaries.

The per-value work runs on a long form of the table, one row per (row,
column), produced by a single generator over the 40 export columns. The
value histogram (frequency and first appearance of each distinct value of
each column) is the shared base: quality counts and samples derive from it,
so the table is aggregated once instead of once per column.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixlens.functions.catalog import DOUBLE, EXPORT_COLUMNS, TEXT_MEASURES, ExportColumn
from mixlens.functions.exprs import NUMERIC_TEXT, is_numeric_text, kept, no_nan, numeric_text, round_ratio
from mixlens.operators.quantiles import (
    approx_grid,
    exact_quantiles,
    nearest_rank_value,
    quantile_columns,
)

QUARTILES = [0.25, 0.5, 0.75]


def column_list(spark: SparkSession, columns: Sequence[ExportColumn] = EXPORT_COLUMNS,
                use_labels: bool = False) -> DataFrame:
    """The export columns as a small table: position, column_name, kind."""
    rows = [(c.position, c.label if use_labels else c.name, c.kind) for c in columns]
    return spark.createDataFrame(rows, "position int, column_name string, kind string")


def long_values(readings: DataFrame, columns: Sequence[ExportColumn] = EXPORT_COLUMNS,
                use_labels: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """One row per (reading, export column): position, column_name, value_text, value_double.

    Text values are kept exactly; doubles keep their numeric value with NaN
    turned into NULL. Each row keeps source_file and line_no for ordering,
    and the ``carry`` columns of its reading.
    """
    items = []
    for c in columns:
        is_double = c.kind == DOUBLE
        items.append(F.struct(
            F.lit(c.position).alias("position"),
            F.lit(c.label if use_labels else c.name).alias("column_name"),
            (F.lit(None).cast("string") if is_double else F.col(c.name).cast("string")).alias("value_text"),
            (no_nan(F.col(c.name).cast("double")) if is_double else F.lit(None).cast("double"))
            .alias("value_double"),
        ))
    return readings.select("source_file", "line_no", *carry, F.inline(F.array(*items)))


def value_histogram(readings: DataFrame, use_labels: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Frequency and first appearance of every distinct value of every column, NULL included.

    Two aggregation steps: per (column, value, file) a hash aggregate with
    map-side combining counts rows and keeps the first line; then per
    (column, value) the earliest (file, line) is taken over those few rows.
    Repeated values therefore cost one row per task and file before any
    shuffle, and the order-preserving minimum over a (file, line) pair only
    runs on the reduced rows. ``by`` names reading columns that split the
    histogram further (for example a flag marking kept rows).
    """
    long = long_values(readings, use_labels=use_labels, carry=by)
    keys = ["position", "column_name", *by, "value_text", "value_double"]
    per_file = long.groupBy(*keys, "source_file").agg(
        F.count(F.lit(1)).alias("freq"), F.min("line_no").alias("line_no"))
    hist = per_file.groupBy(*keys).agg(
        F.sum("freq").alias("freq"), F.min(F.struct("source_file", "line_no")).alias("_first"))
    return hist.select(*keys, "freq",
                       F.col("_first.source_file").alias("first_source_file"),
                       F.col("_first.line_no").alias("first_line_no"))


def value_counts(readings: DataFrame, use_labels: bool = False) -> DataFrame:
    """Frequency of every distinct value of every column, NULL included (hash aggregate only)."""
    long = long_values(readings, use_labels=use_labels)
    return long.groupBy("position", "column_name", "value_text", "value_double").agg(
        F.count(F.lit(1)).alias("freq"))


def profile_from_histogram(hist: DataFrame, columns: DataFrame) -> DataFrame:
    """Six quality statistics per column from its value histogram."""
    is_value = F.col("value_text").isNotNull() | F.col("value_double").isNotNull()
    per_col = hist.groupBy("position").agg(
        F.sum("freq").alias("n"),
        F.sum(F.when(is_value, F.col("freq")).otherwise(F.lit(0))).alias("count"),
        F.count(F.when(is_value, F.lit(1))).alias("unique_count"))
    out = columns.join(per_col, "position", "left").select(
        "position", "column_name",
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        F.coalesce(F.col("count"), F.lit(0)).alias("count"),
        F.coalesce(F.col("unique_count"), F.lit(0)).alias("unique_count"))
    return finish_profile(out)


def finish_profile(counts: DataFrame) -> DataFrame:
    """Adds duplicate and missing counts and their rounded ratios."""
    dup = F.col("count") - F.col("unique_count")
    missing = F.col("n") - F.col("count")
    return counts.select(
        F.col("position").cast("int").alias("position"), "column_name",
        F.col("count").cast("long").alias("count"),
        F.col("unique_count").cast("long").alias("unique_count"),
        dup.cast("long").alias("duplicate_count"),
        round_ratio(dup, F.col("count")).alias("duplicate_ratio"),
        missing.cast("long").alias("missing_count"),
        round_ratio(missing, F.col("n")).alias("missing_ratio"))


def column_profile(readings: DataFrame, use_labels: bool = False) -> DataFrame:
    """Quality statistics of every export column over the kept readings."""
    spark = readings.sparkSession
    counts = value_counts(kept(readings), use_labels)
    return profile_from_histogram(counts, column_list(spark, use_labels=use_labels).drop("kind"))


def samples_from_histogram(hist: DataFrame, k: int = 5) -> DataFrame:
    """The first k distinct non-NULL values of each column in order of first appearance."""
    values = hist.filter(F.col("value_text").isNotNull() | F.col("value_double").isNotNull())
    order = Window.partitionBy("position").orderBy("first_source_file", "first_line_no")
    ranked = values.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("position", "column_name", F.col("rank").cast("int").alias("rank"),
                         "value_text", "value_double")


def _place(file: str | None, line: int | None) -> tuple:
    """Sort key of a row in input order, NULLs first."""
    return file is not None, file, line is not None, line


def _first_values(columns: Sequence[ExportColumn], k: int):
    """An Arrow function keeping, per task and column, the k distinct values that appear first.

    A value among the first k of the table is among the first k of the task
    that holds its first appearance, so no more than those need to leave it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, dict] = {c.name: {} for c in columns}
        for batch in batches:
            order = pc.sort_indices(batch, sort_keys=[("source_file", "ascending"), ("line_no", "ascending")],
                                    null_placement="at_start")
            files, lines = batch.column("source_file"), batch.column("line_no")
            for name, firsts in found.items():
                values = batch.column(name).take(order).dictionary_encode()
                for i, value in enumerate(values.dictionary[:k].to_pylist()):
                    row = order[pc.index(values.indices, i).as_py()].as_py()
                    place = files[row].as_py(), lines[row].as_py()
                    firsts[value] = min(firsts.get(value, place), place, key=lambda at: _place(*at))
                found[name] = dict(sorted(firsts.items(), key=lambda item: _place(*item[1]))[:k])
        rows = [{"position": c.position, "value_text": None if c.kind == DOUBLE else value,
                 "value_double": value if c.kind == DOUBLE else None, "source_file": file, "line_no": line}
                for c in columns for value, (file, line) in found[c.name].items()]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("position", pa.int32()), ("value_text", pa.string()), ("value_double", pa.float64()),
            ("source_file", pa.string()), ("line_no", pa.int64())]))
    return run


def column_samples(readings: DataFrame, k: int = 5, use_labels: bool = False,
                   columns: Sequence[ExportColumn] = EXPORT_COLUMNS) -> DataFrame:
    """The first k distinct non-NULL values of each column in order of first appearance.

    Tasks pass on at most k values for each column, so only those are shuffled.
    """
    values = [(no_nan(F.col(c.name).cast("double")) + F.lit(0.0) if c.kind == DOUBLE  # -0.0 counts as 0.0
               else F.col(c.name).cast("string")).alias(c.name) for c in columns]
    firsts = kept(readings).select("source_file", "line_no", *values).mapInArrow(
        _first_values(columns, k), "position int, value_text string, value_double double, source_file string, line_no long")
    merged = firsts.groupBy("position", "value_text", "value_double").agg(
        F.min(F.struct("source_file", "line_no")).alias("first"))
    names = F.create_map(*[F.lit(x) for c in columns for x in (c.position, c.label if use_labels else c.name)])
    return samples_from_histogram(merged.select(
        "position", names[F.col("position")].alias("column_name"), "value_text", "value_double",
        F.col("first.source_file").alias("first_source_file"), F.col("first.line_no").alias("first_line_no")),
        k).drop("position")


def value_histogram_report(readings: DataFrame) -> DataFrame:
    return value_histogram(kept(readings)).drop("position")


def column_types(readings: DataFrame, use_labels: bool = False) -> DataFrame:
    """Type label of each export column from its values, over all rows.

    'float64' when every value is a number (also when there is no value),
    'str' when none is, 'object' when some are. Double columns are float64.
    """
    aggs = []
    for c in EXPORT_COLUMNS:
        v = F.col(c.name)
        if c.kind == DOUBLE:
            present = v.isNotNull() & ~F.isnan(v)
            aggs += [F.count_if(present).alias(f"{c.name}__nn"), F.count_if(present).alias(f"{c.name}__num")]
        else:
            aggs += [F.count(v).alias(f"{c.name}__nn"),
                     F.count_if(is_numeric_text(v)).alias(f"{c.name}__num")]
    wide = readings.agg(*aggs)
    items = [F.struct(F.lit(c.position).alias("position"),
                      F.lit(c.label if use_labels else c.name).alias("column_name"),
                      F.lit(c.kind).alias("kind"),
                      F.col(f"{c.name}__nn").alias("non_null"),
                      F.col(f"{c.name}__num").alias("numeric_non_null")) for c in EXPORT_COLUMNS]
    long = wide.select(F.inline(F.array(*items)))
    label = (F.when(F.col("kind") == DOUBLE, F.lit("float64"))
             .when(F.col("numeric_non_null") == F.col("non_null"), F.lit("float64"))
             .when(F.col("numeric_non_null") == 0, F.lit("str"))
             .otherwise(F.lit("object")))
    return long.select(F.col("position").cast("int").alias("position"), "column_name",
                       "non_null", "numeric_non_null", label.alias("type_label"))


def types_from_histogram(hist: DataFrame, columns: DataFrame) -> DataFrame:
    """Type label of each column from a value histogram (see ``column_types``)."""
    has_value = F.col("value_text").isNotNull() | F.col("value_double").isNotNull()
    numeric = F.col("value_double").isNotNull() | is_numeric_text(F.col("value_text"))
    per_col = hist.groupBy("position").agg(
        F.sum(F.when(has_value, F.col("freq")).otherwise(F.lit(0))).alias("non_null"),
        F.sum(F.when(numeric, F.col("freq")).otherwise(F.lit(0))).alias("numeric_non_null"))
    out = columns.join(per_col, "position", "left").fillna(0, ["non_null", "numeric_non_null"])
    label = (F.when(F.col("kind") == DOUBLE, F.lit("float64"))
             .when(F.col("numeric_non_null") == F.col("non_null"), F.lit("float64"))
             .when(F.col("numeric_non_null") == 0, F.lit("str"))
             .otherwise(F.lit("object")))
    return out.select("position", "column_name", F.col("non_null").cast("long").alias("non_null"),
                      F.col("numeric_non_null").cast("long").alias("numeric_non_null"), label.alias("type_label"))


def _double_long(readings: DataFrame, use_labels: bool = False) -> DataFrame:
    cols = [c for c in EXPORT_COLUMNS if c.kind == DOUBLE]
    items = [F.struct(F.lit(c.label if use_labels else c.name).alias("column_name"),
                      no_nan(F.col(c.name)).alias("value")) for c in cols]
    return readings.select(F.inline(F.array(*items)))


def numeric_summary(readings: DataFrame, use_labels: bool = False) -> DataFrame:
    """count, mean, std (n - 1), min, exact quartiles and max of each double column.

    Moments come from one wide aggregate; quartiles from the distributed
    exact-quantile operator over the long form, so no column's distinct
    values have to fit in one task.
    """
    rows = kept(readings)
    cols = [c for c in EXPORT_COLUMNS if c.kind == DOUBLE]
    aggs = []
    for c in cols:
        v = no_nan(F.col(c.name))
        aggs += [F.count(v).alias(f"{c.name}__count"), F.avg(v).alias(f"{c.name}__mean"),
                 F.stddev_samp(v).alias(f"{c.name}__std"), F.min(v).alias(f"{c.name}__min"),
                 F.max(v).alias(f"{c.name}__max")]
    stats = ("count", "mean", "std", "min", "max")
    wide = rows.agg(*aggs).first()
    spark = readings.sparkSession
    moments = spark.createDataFrame(
        [(c.position, c.label if use_labels else c.name, *[wide[f"{c.name}__{s}"] for s in stats]) for c in cols],
        "position int, column_name string, count bigint, mean double, std double, min double, max double")
    quart = quantile_columns(exact_quantiles(_double_long(rows, use_labels), ["column_name"], "value",
                                             QUARTILES),
                             ["column_name"], ["q25", "q50", "q75"])
    out = moments.join(quart, "column_name", "left")
    return out.select("position", "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def approx_quartiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of each double column within a rank error of 1/accuracy."""
    long = _double_long(kept(readings))
    agg = long.groupBy("column_name").agg(
        F.count("value").alias("count"), approx_grid("value", accuracy).alias("_g"))
    names = column_list(readings.sparkSession).filter(F.col("kind") == DOUBLE).select("column_name")
    out = names.join(agg, "column_name", "left")
    n = F.col("count")
    return out.select("column_name", F.coalesce(n, F.lit(0)).alias("count"),
                      *[F.when(n > 0, nearest_rank_value(F.col("_g"), n, p)).alias(name)
                        for p, name in zip(QUARTILES, ["q25", "q50", "q75"])])


def approx_column_profile(readings: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Column profile with HyperLogLog distinct counts; counts of values stay exact.

    One aggregate over the table holds a sketch of at most 2^sketch_bits bytes
    for each column, whatever the data size. Sketches of few values are exact.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in EXPORT_COLUMNS:
        v = no_nan(F.col(c.name)) if c.kind == DOUBLE else F.col(c.name)
        sketch = F.hll_sketch_agg(F.when(v.isNotNull(), F.xxhash64(v)), F.lit(sketch_bits))
        aggs += [F.count(v).alias(f"{c.name}__count"), F.hll_sketch_estimate(sketch).alias(f"{c.name}__unique")]
    columns = [F.struct(F.lit(c.position).alias("position"), F.lit(c.name).alias("column_name"), F.col("n"),
                        F.col(f"{c.name}__count").alias("count"),
                        F.least(F.coalesce(f"{c.name}__unique", F.lit(0)), f"{c.name}__count").alias("unique_count"))
               for c in EXPORT_COLUMNS]
    return finish_profile(kept(readings).agg(*aggs).select(F.inline(F.array(*columns))))


def mixed_type_values(readings: DataFrame) -> DataFrame:
    """Breakdown of each text measure into NULL, numeric, decimal, 'ND' and other values."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    for name in TEXT_MEASURES:
        v = F.col(name)
        num = v.rlike(NUMERIC_TEXT)
        aggs += [F.count_if(v.isNull()).alias(f"{name}__null"),
                 F.count_if(num).alias(f"{name}__num"),
                 F.count_if(num & v.contains(".")).alias(f"{name}__dec"),
                 F.count_if(v == "ND").alias(f"{name}__nd")]
    wide = readings.agg(*aggs)
    items = [F.struct(F.lit(n).alias("column_name"), F.col(f"{n}__null").alias("n_null"),
                      F.col(f"{n}__num").alias("n_numeric"), F.col(f"{n}__dec").alias("n_decimal"),
                      F.col(f"{n}__nd").alias("n_nd"),
                      (F.col("__n") - F.col(f"{n}__null") - F.col(f"{n}__num") - F.col(f"{n}__nd"))
                      .alias("n_other")) for n in TEXT_MEASURES]
    return wide.select(F.inline(F.array(*items)))


def coerce_detail_columns(readings: DataFrame) -> DataFrame:
    """Kept readings with the 22 text measures turned into doubles ('ND' and text give NULL)."""
    return kept(readings).select("source_file", "line_no", "zone_id",
                                 *[numeric_text(F.col(n)).alias(n) for n in TEXT_MEASURES])


# Result SQL (DuckDB dialect) for the profiles above. The statements are
# spelled out per column from the column catalogue.

_KEPT = "consommation IS NOT NULL AND NOT isnan(consommation)"
_NUMERIC_RE = "'-?[0-9]+(\\.[0-9]+)?'"


def _long_sql(where: str) -> str:
    values = []
    for c in EXPORT_COLUMNS:
        if c.kind == DOUBLE:
            values.append(f"({c.position}, '{c.name}', NULL::VARCHAR, "
                          f"CASE WHEN isnan({c.name}) THEN NULL ELSE {c.name} END)")
        else:
            values.append(f"({c.position}, '{c.name}', {c.name}, NULL::DOUBLE)")
    return (f"SELECT source_file, line_no, u.* FROM mix_readings, LATERAL (VALUES "
            + ", ".join(values) + ") AS u(position, column_name, value_text, value_double)"
            + f" WHERE {where}")


COLUMN_PROFILE_SQL = f"""
WITH long AS ({_long_sql(_KEPT)}),
total AS (SELECT count(*) AS n FROM mix_readings WHERE {_KEPT}),
per_col AS (
  SELECT position, column_name,
         count(value_text) + count(value_double) AS cnt,
         count(DISTINCT value_text) + count(DISTINCT value_double) AS uniq
  FROM long GROUP BY 1, 2)
SELECT CAST(position AS INTEGER) AS position, column_name, cnt AS count, uniq AS unique_count,
       cnt - uniq AS duplicate_count,
       CASE WHEN cnt > 0 THEN round_even((cnt - uniq)::DOUBLE / cnt * 100, 0) / 100 END
         AS duplicate_ratio,
       n - cnt AS missing_count,
       CASE WHEN n > 0 THEN round_even((n - cnt)::DOUBLE / n * 100, 0) / 100 END AS missing_ratio
FROM per_col, total
"""

VALUE_HISTOGRAM_SQL = f"""
WITH long AS ({_long_sql(_KEPT)}),
ranked AS (
  SELECT *, count(*) OVER w AS freq,
         row_number() OVER (w ORDER BY source_file, line_no) AS rn
  FROM long
  WINDOW w AS (PARTITION BY position, value_text, value_double))
SELECT column_name, value_text, value_double, freq,
       source_file AS first_source_file, line_no AS first_line_no
FROM ranked WHERE rn = 1
"""

COLUMN_SAMPLES_SQL = f"""
WITH long AS ({_long_sql(_KEPT)}),
firsts AS (
  SELECT position, column_name, value_text, value_double, source_file, line_no,
         row_number() OVER (PARTITION BY position, value_text, value_double
                            ORDER BY source_file, line_no) AS rn
  FROM long WHERE value_text IS NOT NULL OR value_double IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY position ORDER BY source_file, line_no) AS rank
  FROM firsts WHERE rn = 1)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value_text, value_double
FROM ranked WHERE rank <= 5
"""


def _types_sql() -> str:
    parts = []
    for c in EXPORT_COLUMNS:
        if c.kind == DOUBLE:
            nn = f"count(*) FILTER (WHERE {c.name} IS NOT NULL AND NOT isnan({c.name}))"
            parts.append(f"SELECT {c.position} AS position, '{c.name}' AS column_name, {nn} AS non_null, "
                         f"{nn} AS numeric_non_null, 'double' AS kind FROM mix_readings")
        else:
            parts.append(f"SELECT {c.position} AS position, '{c.name}' AS column_name, "
                         f"count({c.name}) AS non_null, count(*) FILTER (WHERE "
                         f"regexp_full_match({c.name}, {_NUMERIC_RE})) AS numeric_non_null, "
                         f"'text' AS kind FROM mix_readings")
    return ("SELECT CAST(position AS INTEGER) AS position, column_name, non_null, numeric_non_null, "
            "CASE WHEN kind = 'double' OR numeric_non_null = non_null THEN 'float64' "
            "WHEN numeric_non_null = 0 THEN 'str' ELSE 'object' END AS type_label FROM ("
            + " UNION ALL ".join(parts) + ")")


COLUMN_TYPES_SQL = _types_sql()


def _summary_sql() -> str:
    parts = []
    for c in EXPORT_COLUMNS:
        if c.kind != DOUBLE:
            continue
        v = f"CASE WHEN isnan({c.name}) THEN NULL ELSE {c.name} END"
        parts.append(
            f"SELECT {c.position} AS position, '{c.name}' AS column_name, count({v}) AS count, "
            f"avg({v}) AS mean, stddev_samp({v}) AS std, min({v}) AS min, "
            f"quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, "
            f"quantile_cont({v}, 0.75) AS q75, max({v}) AS max FROM mix_readings WHERE {_KEPT}")
    return ("SELECT column_name, count, mean, std, min, q25, q50, q75, max FROM ("
            + " UNION ALL ".join(parts) + ")")


NUMERIC_SUMMARY_SQL = _summary_sql()


def _mixed_sql() -> str:
    parts = []
    for n in TEXT_MEASURES:
        num = f"regexp_full_match({n}, {_NUMERIC_RE})"
        parts.append(
            f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE {n} IS NULL) AS n_null, "
            f"count(*) FILTER (WHERE {num}) AS n_numeric, "
            f"count(*) FILTER (WHERE {num} AND contains({n}, '.')) AS n_decimal, "
            f"count(*) FILTER (WHERE {n} = 'ND') AS n_nd, "
            f"count(*) FILTER (WHERE {n} IS NOT NULL AND NOT {num} AND {n} <> 'ND') AS n_other "
            f"FROM mix_readings")
    return " UNION ALL ".join(parts)


MIXED_TYPE_VALUES_SQL = _mixed_sql()

COERCE_DETAIL_COLUMNS_SQL = (
    "SELECT source_file, line_no, zone_id, "
    + ", ".join(f"CASE WHEN regexp_full_match(trim({n}), {_NUMERIC_RE}) THEN CAST(trim({n}) AS DOUBLE) END "
                f"AS {n}" for n in TEXT_MEASURES)
    + f" FROM mix_readings WHERE {_KEPT}")

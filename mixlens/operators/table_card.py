"""Data cards of tables whose columns are known only from the data.

Every card is built from a *value table*: one row per distinct value of each
column with its frequency and the place where it first appears. It is computed
in one pass over the table, whatever its columns are, and everything a card
says follows from it: types, quality counts, numeric summary and samples.

A value table has position, value_text or value_double (the other one NULL,
both NULL for a missing value), freq and place, which may be of any type that
can be ordered.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from mixlens.functions.exprs import is_numeric_text, no_nan, parse_date
from mixlens.operators.profiling import finish_profile
from mixlens.operators.quantiles import exact_quantiles, quantile_columns
from mixlens.sources import exports

QUARTILES = [0.25, 0.5, 0.75]
SUMMARY = ["mean", "std", "min", "q25", "q50", "q75", "max"]
# Field values of raw exports that mean "no value".
MISSING = ("", "NA", "NaN", "NULL")


def frame_columns(df: DataFrame) -> DataFrame:
    """The columns of any frame: position, column_name and type_label (Spark's name of the type)."""
    rows = [(k, field.name, field.dataType.simpleString().replace("timestamp_ntz", "timestamp"))
            for k, field in enumerate(df.schema, 1)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, type_label string")


def frame_values(df: DataFrame, summarised: Sequence[type[DataType]] = (DoubleType, FloatType)) -> DataFrame:
    """The value table of any frame, in one pass.

    Columns of the ``summarised`` types are measures and compare as numbers;
    all others compare as text. Pass ``NumericType`` to treat whole numbers as
    measures too; they are not by default, since they are mostly keys.
    """
    cells = []
    for k, field in enumerate(df.schema, 1):
        value = F.col("`" + field.name.replace("`", "``") + "`")
        number = isinstance(field.dataType, tuple(summarised))
        cells.append(F.struct(
            F.lit(k).alias("position"),
            (F.lit(None) if number else value).cast("string").alias("value_text"),
            (no_nan(value.cast("double")) if number else F.lit(None).cast("double")).alias("value_double")))
    return (df.select(F.monotonically_increasing_id().alias("place"), F.array(*cells).alias("cells"))
            .select("place", F.inline("cells")).groupBy("position", "value_text", "value_double")
            .agg(F.count(F.lit(1)).alias("freq"), F.min("place").alias("place")))


def summary_from_values(values: DataFrame) -> DataFrame:
    """position, mean, std (n - 1), min, q25, q50, q75 and max of each column with numbers."""
    numbers = values.filter(F.col("value_double").isNotNull()).select("position", F.col("value_double").alias("v"), "freq")
    freq, v = F.col("freq"), F.col("v")
    first = numbers.groupBy("position").agg(
        F.sum("freq").alias("n"), (F.sum(v * freq) / F.sum("freq")).alias("mean"), F.min("v").alias("min"), F.max("v").alias("max"))
    # Squares are summed about the mean: sums of plain squares would cancel out for values of little spread.
    spread = (numbers.join(first.select("position", "n", "mean"), "position").groupBy("position")
              .agg(F.when(F.first("n") > 1, F.sqrt(F.sum(freq * (v - F.col("mean")) ** 2) / (F.first("n") - 1))).alias("std")))
    quartiles = quantile_columns(exact_quantiles(numbers, ["position"], "v", QUARTILES, "freq"), ["position"],
                                 ["q25", "q50", "q75"])
    return first.join(spread, "position").join(quartiles, "position").select("position", *SUMMARY)


def card_from_values(values: DataFrame, columns: DataFrame, k: int = 5, sample: Column | None = None) -> DataFrame:
    """One row per column: its row of ``columns``, quality counts, numeric summary and samples.

    ``values`` is a stored value table. ``columns`` has position, column_name,
    n (the table's rows, those without the column included) and any others.
    ``samples`` holds the first k distinct values in order of appearance, as
    text, or as the expression ``sample`` gives them.
    """
    known = values.filter(F.col("value_text").isNotNull() | F.col("value_double").isNotNull())
    counts = known.groupBy("position").agg(F.sum("freq").alias("count"), F.count(F.lit(1)).alias("unique_count"))
    profile = finish_profile(columns.join(counts, "position", "left").select(
        "position", "column_name", "n", F.coalesce("count", F.lit(0)).alias("count"),
        F.coalesce("unique_count", F.lit(0)).alias("unique_count"))).drop("column_name")
    text = F.coalesce("value_text", F.col("value_double").cast("string")) if sample is None else sample
    rank = F.row_number().over(Window.partitionBy("position").orderBy("place"))
    samples = (known.select("position", "place", text.alias("text")).withColumn("rank", rank).filter(F.col("rank") <= k)
               .groupBy("position").agg(F.sort_array(F.collect_list(F.struct("rank", "text")))["text"].alias("samples")))
    described = [c for c in columns.columns if c not in ("position", "n")]
    return (columns.join(profile, "position").join(summary_from_values(values), "position", "left")
            .join(samples, "position", "left")
            .select("position", *described, *[c for c in profile.columns if c != "position"], *SUMMARY,
                    F.coalesce("samples", F.array().cast("array<string>")).alias("samples")))


def frame_card(df: DataFrame, summarised: Sequence[type[DataType]] = (DoubleType, FloatType)) -> DataFrame:
    """The card of any frame, one row per column; repeated rows count each time.

    A table without rows has a card too: all counts are 0 and all ratios NULL.
    """
    values = frame_values(df, summarised).checkpoint(eager=True)
    rows = values.groupBy("position").agg(F.sum("freq").alias("n"))
    columns = frame_columns(df).join(rows, "position", "left").fillna(0, ["n"])
    return card_from_values(values, columns)


def header_columns(layouts: DataFrame) -> DataFrame:
    """Every column name of any header, numbered by first appearance, files in order of their names."""
    names = layouts.select("file_name", F.posexplode("header").alias("at", "column_name"))
    # One row per column name is left here, so the window is small.
    first = names.groupBy("column_name").agg(F.min(F.struct("file_name", "at")).alias("first"))
    return first.select(F.row_number().over(Window.orderBy("first")).alias("position"), "column_name")


def raw_export_values(lines: DataFrame, layouts: DataFrame, names: DataFrame, required: str = "Consommation",
                      missing: Sequence[str] = MISSING) -> DataFrame:
    """The value table of raw export lines, with a row for kept lines and one for the others (kept).

    Fields belong to the column that the file's own header names, whatever its
    place. A line is kept if it has a value in the ``required`` column.
    ``names`` numbers the columns. Missing values have no row.
    """
    # A place is one number, the file's in order of names and then the line's. So what is known of a value has
    # a fixed width, and a task keeps one entry per value in a hash table instead of sorting all its fields.
    files = layouts.orderBy("file_name").withColumn("file_no", F.monotonically_increasing_id()).checkpoint(eager=True)
    place = F.col("file_no").cast("decimal(19,0)") * F.lit(Decimal(1 << 63)) + F.col("line_no")
    own = files.select(
        "file_name", "header", F.min("file_no").over(Window.partitionBy("file_name")).alias("file_no"),
        F.array_position("header", exports.DATE_LABEL).cast("int").alias("date_at"),
        F.array_position("header", required).cast("int").alias("required_at"))

    def field(at: str) -> Column:
        value = F.try_element_at("fields", F.nullif(at, F.lit(0)))
        return F.when(~value.isin(*missing), value)

    # The files are the side to look up, also where Spark takes their lines for the smaller table.
    data = (exports.decoded_lines(lines.filter(F.col("line_no") > 1)).join(own.hint("shuffle_hash"), "file_name")
            .filter(parse_date(field("date_at")).isNotNull())
            .select(place.alias("place"), field("required_at").isNotNull().alias("kept"),
                    F.posexplode(F.slice("fields", F.lit(1), F.size("header"))).alias("at", "value"), "header"))
    name = F.element_at("header", F.col("at") + 1)
    # Of columns that share a name in one header the first counts.
    cells = data.filter(~F.col("value").isin(*missing) & (F.array_position("header", name) == F.col("at") + 1))
    return (cells.groupBy(name.alias("column_name"), "kept", "value").agg(F.count(F.lit(1)).alias("freq"), F.min("place").alias("place"))
            .join(names, "column_name").select("position", "kept", "value", "freq", "place"))


def raw_export_card(lines: DataFrame, notes: DataFrame) -> DataFrame:
    """The card of raw export files, with whatever columns their headers name.

    Types are decided over all data lines: ``float64`` if every value is a
    number (or there is none), ``str`` if none is, else ``object``. All else
    covers the lines with a consumption. Values of ``float64`` columns are
    equal if their numbers are, and appear in the samples as first written.
    """
    layouts = exports.header_layouts(lines)
    names = header_columns(layouts).checkpoint(eager=True)
    values = raw_export_values(lines, layouts, names).checkpoint(eager=True)
    numeric = is_numeric_text(F.col("value"))
    label = (F.when(F.coalesce(F.bool_and(numeric), F.lit(True)), "float64").when(~F.bool_or(numeric), "str").otherwise("object"))
    types = values.groupBy("position").agg(label.alias("type_label"))
    kept = values.filter("kept").join(types, "position").withColumn(
        "number", F.when(F.col("type_label") == "float64", F.col("value").try_cast("double")))
    typed = (kept.groupBy("position", F.when(F.col("number").isNull(), F.col("value")).alias("value_text"),
                          F.col("number").alias("value_double"))
             .agg(F.sum("freq").alias("freq"), F.min(F.struct("place", "value")).alias("first"))
             .select("position", "value_text", "value_double", "freq", "first.place", F.col("first.value").alias("written"))
             .checkpoint(eager=True))
    # Every kept line has one value in the required column, so its frequencies add up to the number of lines.
    total = (kept.join(names.filter(F.col("column_name") == "Consommation"), "position")
             .agg(F.coalesce(F.sum("freq"), F.lit(0)).alias("n")).first()["n"])
    columns = (names.join(notes.select("column_name", "description"), "column_name", "left").join(types, "position", "left")
               .select("position", "column_name", F.coalesce("description", F.lit("")).alias("description"),
                       F.coalesce("type_label", F.lit("float64")).alias("type_label"), F.lit(total).alias("n")))
    return card_from_values(typed, columns, sample=F.col("written"))


def documented(cards: list[Row]) -> list[dict]:
    """The rows of a card in the form in which ``card.card_document`` writes them, numbers as numbers."""
    out = []
    for row in cards:
        number = row["type_label"] in ("float64", "double", "float")
        out.append({"description": "", **row.asDict(), "sample_text": None if number else row["samples"],
                    "sample_double": [float(x) for x in row["samples"]] if number else None})
    return out

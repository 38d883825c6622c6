"""Parser for raw export files stored as lines.

An export is tab-separated Latin-1 text with a header on line 1. Headers
drift between files (columns added in 2019, two columns swapped in some
years), so fields are matched to columns by header name, never by position:
the header of each file is turned into a small layout row (the position of
every known column in that file) and joined to the file's data lines. The
layout table has one row per file and is always the side to look up. Left to
itself, Spark may send the lines to the layouts instead, and then reads a
file's header anew for each of its lines. Adaptive execution splits the
partitions of very large files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixlens.functions.catalog import DOUBLE, EXPORT_COLUMNS, LABEL_OF, LATE_COLUMNS
from mixlens.functions.exprs import parse_date

ENCODING = "ISO-8859-1"
SEPARATOR = "\t"
DATE_LABEL = "Date"


def split_fields(text: Column, separator: str = SEPARATOR) -> Column:
    """The separated fields of a line, one trailing empty field (from a final separator) dropped."""
    parts = F.split(text, rf"\Q{separator}\E", -1)
    n = F.size(parts)
    return F.when((n > 0) & (F.element_at(parts, -1) == ""), F.slice(parts, 1, n - 1)).otherwise(parts)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """All rows of ``frames`` stacked by column name, repeated rows kept.

    Columns appear in order of first appearance; a frame lacking a column
    contributes NULL for it, as exports that predate a column do.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def decoded_lines(lines: DataFrame, separator: str = SEPARATOR, encoding: str = ENCODING) -> DataFrame:
    """file_name, line_no, text and fields of each raw line."""
    text = F.decode(F.col("raw"), encoding)
    return lines.select("file_name", "line_no", text.alias("text")).withColumn(
        "fields", split_fields(F.col("text"), separator))


def header_layouts(lines: DataFrame, separator: str = SEPARATOR, encoding: str = ENCODING) -> DataFrame:
    """One row per file: its header fields, their count, the position of every column, and other labels."""
    headers = decoded_lines(lines.filter(F.col("line_no") == 1), separator, encoding).select(
        "file_name", F.col("fields").alias("header"))
    positions = {c.name: F.array_position(F.col("header"), c.label).cast("int") for c in EXPORT_COLUMNS}
    return headers.select(
        "file_name", "header", F.size("header").alias("n_header"),
        F.array_position(F.col("header"), DATE_LABEL).cast("int").alias("date_pos"),
        F.struct(*[v.alias(k) for k, v in positions.items()]).alias("pos"),
        F.array_except("header", F.array(*[F.lit(c.label) for c in EXPORT_COLUMNS])).alias("other_labels"))


# Field values read as missing. Only the empty field by default: 'ND' and
# other tokens stay as written unless a caller lists them.
NULL_TOKENS = ("",)
# Numbers as exports write them; casts alone would also take 12d or 0x1p3.
NUMBER_TEXT = r"\A\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\s*\z"


def _field(pos: Column, null_tokens=NULL_TOKENS) -> Column:
    v = F.try_element_at(F.col("fields"), pos)
    return F.when((pos > 0) & ~v.isin(*null_tokens), v)


def classified_lines(lines: DataFrame, layouts: DataFrame | None = None, separator: str = SEPARATOR,
                     encoding: str = ENCODING) -> DataFrame:
    """Every line after the header with its file layout, its date and whether it is data.

    A data line is one whose field at the header position of Date holds a
    valid yyyy-MM-dd date.
    """
    layouts = layouts if layouts is not None else header_layouts(lines, separator, encoding)
    body = decoded_lines(lines.filter(F.col("line_no") > 1), separator, encoding)
    joined = body.join(layouts.hint("shuffle_hash"), "file_name")
    date = parse_date(_field(F.col("date_pos")))
    return joined.withColumn("date", date).withColumn("is_data", F.col("date").isNotNull())


def typed_columns(null_tokens=NULL_TOKENS) -> list[Column]:
    """The 40 export columns of a classified line: 14 doubles, 22 text measures as written.

    Fields equal to one of ``null_tokens`` become NULL; numbers that do not
    parse in a double column become NULL as well.
    """
    cols = []
    for c in EXPORT_COLUMNS:
        v = _field(F.col(f"pos.{c.name}"), null_tokens)
        number = F.when(v.rlike(NUMBER_TEXT), v.try_cast("double"))
        cols.append((number if c.kind == DOUBLE else v).alias(c.name))
    return cols


def other_columns(null_tokens=NULL_TOKENS) -> Column:
    """Header label to field text for the columns the catalogue does not know; the first of equal labels counts."""
    fields = F.transform("other_labels", lambda label: _field(
        F.array_position(F.col("header"), label).cast("int"), null_tokens))
    return F.map_from_arrays("other_labels", fields)


def typed_readings(classified: DataFrame, null_tokens=NULL_TOKENS) -> DataFrame:
    """The 40 export columns of each data line."""
    return classified.filter(F.col("is_data")).select("file_name", "line_no", *typed_columns(null_tokens))


def parsed_lines(classified: DataFrame, null_tokens=NULL_TOKENS) -> DataFrame:
    """Every line after the header, parsed once: is_data, the text of other lines, the columns of data lines."""
    is_data = F.col("is_data")
    names = [c.name for c in EXPORT_COLUMNS]
    typed = classified.select("file_name", "line_no", "is_data", "text", *typed_columns(null_tokens))
    return typed.select("file_name", "line_no", "is_data", F.when(~is_data, F.col("text")).alias("text"),
                        *[F.when(is_data, F.col(n)).alias(n) for n in names])


def header_columns(layouts: DataFrame) -> DataFrame:
    """Each file's header columns with their 1-based positions."""
    return layouts.select("file_name", F.posexplode("header").alias("position", "column_name")) \
        .withColumn("position", F.col("position") + 1)


def load_exports(lines: DataFrame, null_tokens=NULL_TOKENS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(readings, non-data lines, header columns) of a set of export files."""
    layouts = header_layouts(lines)
    classified = classified_lines(lines, layouts)
    rejected = classified.filter(~F.col("is_data")).select("file_name", "line_no", "text")
    return typed_readings(classified, null_tokens), rejected, header_columns(layouts)


def file_inventory(lines: DataFrame) -> DataFrame:
    """Per file: line counts, header width, date range of data lines, late columns present."""
    layouts = header_layouts(lines)
    classified = classified_lines(lines, layouts)
    per_file = classified.groupBy("file_name").agg(
        F.count_if(F.col("is_data")).alias("n_data_lines"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    late = F.lit(True)
    for name in LATE_COLUMNS:
        late = late & F.array_contains(F.col("header"), LABEL_OF[name])
    heads = layouts.select("file_name", F.col("n_header").cast("long").alias("n_columns"),
                           late.alias("has_late_columns"))
    out = counts.join(heads, "file_name", "left").join(per_file, "file_name", "left")
    return out.select("file_name", "n_lines", "n_columns",
                      F.coalesce(F.col("n_data_lines"), F.lit(0)).alias("n_data_lines"),
                      "first_date", "last_date", "has_late_columns")


def header_drift(lines: DataFrame) -> DataFrame:
    """Per column name found in any header: files holding it, year span and positions."""
    layouts = header_layouts(lines)
    classified = classified_lines(lines, layouts)
    first_year = classified.filter(F.col("is_data")).groupBy("file_name").agg(
        F.year(F.min_by("date", "line_no")).alias("first_year"))
    names = layouts.select("file_name", F.posexplode("header").alias("position", "column_name"))
    joined = names.join(first_year, "file_name", "left")
    return joined.groupBy("column_name").agg(
        F.count_distinct("file_name").alias("n_files"),
        F.min("first_year").alias("min_year"), F.max("first_year").alias("max_year"),
        F.count_distinct("position").alias("n_positions"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not clean data lines, with the reason."""
    classified = classified_lines(lines)
    n_fields = F.size("fields").cast("long")
    clean = F.col("is_data") & (n_fields >= F.col("n_header"))
    reason = (F.when(F.col("text") == "", F.lit("blank"))
              .when(F.col("is_data"), F.lit("short"))
              .otherwise(F.lit("other")))
    return classified.filter(~clean).select(
        "file_name", "line_no", reason.alias("reason"), n_fields.alias("n_fields"),
        F.col("n_header").cast("long").alias("n_header_fields"))


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files with identical content (same lines, same bytes at every line number).

    A file's digest adds up four 60-bit parts of the SHA-256 of each line and
    its number, so it does not depend on the order of rows, repeated rows
    count, and lines combine before the only shuffle that grows with them.
    """
    line = F.concat(F.encode(F.concat(F.col("line_no").cast("string"), F.when(F.col("raw").isNull(), F.lit("-"))
                                      .otherwise(F.lit(":"))), "UTF-8"), F.coalesce("raw", F.lit(b"")))
    hashed = lines.select("file_name", F.sha2(line, 256).alias("h"))
    parts = [F.sum(F.conv(F.substring("h", 1 + 15 * i, 15), 16, 10).cast("decimal(19,0)")).alias(f"h{i}")
             for i in range(4)]
    prints = hashed.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"), *parts)
    same = Window.partitionBy("n_lines", "h0", "h1", "h2", "h3")
    return prints.select("file_name", F.min("file_name").over(same).alias("group_first"),
                         F.count(F.lit(1)).over(same).alias("group_size")).filter(F.col("group_size") > 1)


def zones_of_files(lines: DataFrame, zones: DataFrame) -> DataFrame:
    """file_name and zone_id of each export file; the id is NULL if no zone has the code in the file's name.

    The code stands between the first two underscores. The least id counts if zones share a code.
    """
    parts = F.split("file_name", "_")
    codes = zones.groupBy("zone_code").agg(F.min("zone_id").alias("zone_id"))
    files = lines.select("file_name").distinct().withColumn("zone_code", F.when(F.size(parts) > 2, parts[1]))
    return files.join(codes, "zone_code", "left").select("file_name", "zone_id")

"""The data card: per export column its description, type, statistics and samples.

All statistics are Spark aggregates over the table. Only the finished card,
one row per export column, reaches the driver, where it is rendered as a
YAML document and written through the Hadoop file system API, so the card
lands on whatever shared storage the cluster uses.
"""

from __future__ import annotations

from datetime import datetime

import yaml
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from mixlens.functions.catalog import DOUBLE, EXPORT_COLUMNS
from mixlens.functions.exprs import kept, present
from mixlens.operators.profiling import (
    column_list,
    profile_from_histogram,
    samples_from_histogram,
    types_from_histogram,
    value_histogram,
)
from mixlens.operators.table_card import summary_from_values

PROFILE_STATS = ["count", "unique_count", "duplicate_count", "duplicate_ratio", "missing_count",
                 "missing_ratio"]
# Numeric statistics and the key each one has in the card document.
SUMMARY_STATS = [("mean", "mean"), ("std", "std"), ("min", "min"), ("q25", "25%"), ("q50", "50%"),
                 ("q75", "75%"), ("max", "max")]


def dictionary_lookup(spark: SparkSession, notes: DataFrame) -> DataFrame:
    """Description of each export column by exact, byte-for-byte name match; '' when none."""
    labels = column_list(spark, use_labels=True).drop("kind")
    joined = labels.join(notes.select("column_name", "description"), "column_name", "left")
    return joined.select("position", "column_name",
                         F.coalesce(F.col("description"), F.lit("")).alias("description"))


def dictionary_coverage(spark: SparkSession, notes: DataFrame) -> DataFrame:
    """Export columns without a dictionary entry and entries naming no export column."""
    labels = column_list(spark, use_labels=True).select("column_name")
    names = notes.select("column_name")
    missing = labels.join(names, "column_name", "left_anti").select(
        F.lit("column_without_entry").alias("side"), "column_name")
    unused = names.join(labels, "column_name", "left_anti").select(
        F.lit("entry_without_column").alias("side"), "column_name")
    return missing.unionByName(unused)


def card_features(readings: DataFrame, notes: DataFrame) -> DataFrame:
    """One row per export column, in position order, with every card field.

    Statistics and samples are over the kept rows of ``readings``, type
    labels over all of them. All of it derives from one value histogram of all
    rows (split by a kept flag), so the table is read once.
    """
    spark = readings.sparkSession
    columns = column_list(spark, use_labels=True)
    keep = present(F.col("consommation"))
    # Rows without consumption only feed the type labels: dropping their file
    # lets their values combine across files before the shuffle.
    flagged = readings.withColumns({"kept": keep, "source_file": F.when(keep, F.col("source_file"))})
    hist = value_histogram(flagged, use_labels=True, by=["kept"]).checkpoint(eager=True)
    kept_hist = hist.filter(F.col("kept")).drop("kept")
    types = types_from_histogram(hist, columns).select("position", "type_label")
    profile = profile_from_histogram(kept_hist, columns.drop("kind")).drop("column_name")
    samples = (samples_from_histogram(kept_hist)
               .groupBy("position")
               .agg(F.sort_array(F.collect_list(F.struct("rank", "value_text", "value_double"))).alias("_s")))
    summary = summary_from_values(kept_hist)
    described = dictionary_lookup(spark, notes).select("position", "description")
    card = (columns.join(described, "position", "left")
            .join(types, "position", "left")
            .join(profile, "position", "left")
            .join(summary, "position", "left")
            .join(samples, "position", "left"))
    is_double = F.col("kind") == DOUBLE
    values = F.coalesce(F.col("_s"), F.array().cast("array<struct<rank:int,value_text:string,value_double:double>>"))
    return card.select(
        "position", "column_name", "description", "type_label", *PROFILE_STATS,
        *[name for name, _ in SUMMARY_STATS],
        F.when(~is_double, F.transform(values, lambda s: s["value_text"])).alias("sample_text"),
        F.when(is_double, F.transform(values, lambda s: s["value_double"])).alias("sample_double"),
    ).orderBy("position")


def header_from_features(features: list[Row], name: str, version: str, domain: str, period: str,
                         created: str | None = None) -> dict:
    """The card header built from computed features: the shape comes from any column's counts."""
    first = min(features, key=lambda r: r["position"])
    return {"name": name, "version": version,
            "created": created or datetime.now().strftime("%Y-%m-%d %H:%M:%S"),
            "domain": domain, "period": period,
            "instance_count": first["count"] + first["missing_count"], "feature_count": len(features)}


def card_header(readings: DataFrame, name: str, version: str, domain: str, period: str,
                created: str | None = None, feature_count: int = len(EXPORT_COLUMNS)) -> DataFrame:
    """The card header: caller metadata, creation stamp and the kept table's shape."""
    stamp = created or datetime.now().strftime("%Y-%m-%d %H:%M:%S")
    return kept(readings).agg(F.count(F.lit(1)).alias("instance_count")).select(
        F.lit(name).alias("name"), F.lit(version).alias("version"), F.lit(stamp).alias("created"),
        F.lit(domain).alias("domain"), F.lit(period).alias("period"), "instance_count",
        F.lit(feature_count).cast("long").alias("feature_count"))


def card_document(header, features: list[Row]) -> str:
    """The card as YAML: header keys, then the features keyed by column name in order.

    Numeric statistics appear only for double columns; samples keep their type.
    """
    feature_list = {}
    for f in sorted(features, key=lambda r: r["position"]):
        is_double = f["sample_text"] is None
        stats = {k: f[k] for k in PROFILE_STATS}
        if is_double:
            stats.update({key: f[name] for name, key in SUMMARY_STATS})
        sample = list(f["sample_double"] if is_double else f["sample_text"] or [])
        feature_list[f["column_name"]] = {
            "description": f["description"], "type": f["type_label"], "stats": stats, "sample": sample}
    card = {
        "name": header["name"], "version": header["version"], "created": header["created"],
        "domain": header["domain"], "period": header["period"],
        "data": {"instance_count": header["instance_count"], "feature_count": header["feature_count"],
                 "feature_list": feature_list},
    }
    return yaml.safe_dump(card, sort_keys=False, allow_unicode=True)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Writes one UTF-8 file through the Hadoop file system, replacing an earlier one."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(target, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> DataFrame:
    """A one-row DataFrame holding a whole text file, decoded as UTF-8."""
    return spark.read.text(path, wholetext=True)


def parse_card(text: str) -> tuple[dict, list[tuple]]:
    """Header fields and, per feature in document order, its read-back summary."""
    card = yaml.safe_load(text)
    features = card["data"]["feature_list"]
    rows = []
    for i, (name, f) in enumerate(features.items(), start=1):
        rows.append((i, name, f.get("description"), f.get("type"), len(f.get("stats") or {}),
                     len(f.get("sample") or [])))
    header = {k: v for k, v in card.items() if k != "data"}
    header.update({k: v for k, v in card["data"].items() if k != "feature_list"})
    return header, rows


READBACK_SCHEMA = ("position int, column_name string, description string, type_label string, "
                   "n_stats int, n_sample int")


# Result SQL (DuckDB dialect) for the dictionary views and the header.

_LABELS_SQL = ("SELECT * FROM (VALUES "
               + ", ".join(f"({c.position}, '{c.label}')" for c in EXPORT_COLUMNS)
               + ") AS t(position, column_name)")

DICTIONARY_LOOKUP_SQL = f"""
SELECT CAST(l.position AS INTEGER) AS position, l.column_name, coalesce(n.description, '') AS description
FROM ({_LABELS_SQL}) l LEFT JOIN column_notes n ON n.column_name = l.column_name
"""

DICTIONARY_COVERAGE_SQL = f"""
SELECT 'column_without_entry' AS side, column_name FROM ({_LABELS_SQL}) l
WHERE column_name NOT IN (SELECT column_name FROM column_notes)
UNION ALL
SELECT 'entry_without_column', column_name FROM column_notes
WHERE column_name NOT IN (SELECT column_name FROM ({_LABELS_SQL}))
"""

DATA_CARD_HEADER_SQL = """
SELECT 'mix_readings' AS name, '1.0' AS version, '2000-01-01 00:00:00' AS created, 'energy' AS domain,
       '2012-2024' AS period, count(*) AS instance_count, CAST(40 AS BIGINT) AS feature_count
FROM mix_readings WHERE consommation IS NOT NULL AND NOT isnan(consommation)
"""

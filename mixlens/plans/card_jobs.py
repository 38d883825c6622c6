"""Data-card jobs over a data set folder: each takes (spark, data_dir)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.operators import card, table_card
from mixlens.session import job_dir, run_dir
from mixlens.sources.tables import read_table

# Header metadata of the card built for the stored readings table.
CARD_META = {"name": "mix_readings", "version": "1.0", "domain": "energy", "period": "2012-2024",
             "created": "2000-01-01 00:00:00"}


def dictionary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return card.dictionary_lookup(spark, read_table(spark, data_dir, "column_notes"))


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return card.dictionary_coverage(spark, read_table(spark, data_dir, "column_notes"))


def data_card_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return card.card_header(read_table(spark, data_dir, "mix_readings"), **CARD_META)


def build_and_write_card(spark: SparkSession, readings: DataFrame, notes: DataFrame, path: str,
                         meta: dict) -> DataFrame:
    """Computes the card, writes its YAML document to ``path`` and returns the features.

    The 40-row feature table is checkpointed, so the document and the
    returned table come from one computation.
    """
    features = card.card_features(readings, notes).checkpoint(eager=True)
    rows = features.collect()
    header = card.header_from_features(rows, **meta)
    card.write_text_file(spark, path, card.card_document(header, rows))
    return features


def data_card(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{job_dir(spark, 'data_card', data_dir)}/card.yaml"
    return build_and_write_card(spark, read_table(spark, data_dir, "mix_readings"),
                                read_table(spark, data_dir, "column_notes"), path, CARD_META)


def data_card_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the card document, reads it back and lists what survived per feature."""
    path = f"{job_dir(spark, 'data_card_export', data_dir)}/card.yaml"
    build_and_write_card(spark, read_table(spark, data_dir, "mix_readings"),
                         read_table(spark, data_dir, "column_notes"), path, CARD_META)
    text = card.read_text_file(spark, path).first()["value"]
    _, rows = card.parse_card(text)
    return spark.createDataFrame(rows, card.READBACK_SCHEMA)


def write_card(spark: SparkSession, features: DataFrame, path: str, meta: dict) -> DataFrame:
    """Computes a table's card, writes its YAML document to ``path`` and returns the features."""
    features = features.checkpoint(eager=True)
    rows = table_card.documented(features.collect())
    # A table may have no column at all, as when no export file has a header.
    header = card.header_from_features(rows or [{"position": 0, "count": 0, "missing_count": 0}], **meta)
    card.write_text_file(spark, path, card.card_document({**header, "feature_count": len(rows)}, rows))
    return features


def dataset_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards of the update feed, the zone register and the column dictionary, one document each."""
    out = run_dir(spark, "dataset_cards", data_dir)
    cards = [write_card(spark, table_card.frame_card(read_table(spark, data_dir, name)), f"{out}/{name}.yaml",
                        {**CARD_META, "name": name}).select(F.lit(name).alias("table_name"), "*")
             for name in ("realtime_updates", "zones", "column_notes")]
    return reduce(DataFrame.unionAll, cards)

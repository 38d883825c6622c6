"""Exact duplicates by progressive refinement, with DataFrame operations only.

Texts can only be equal if their lengths are; among those of a repeated length,
only if the hashes of their first characters are; only what is left is
compared by the hash of the whole text. Each step passes on the keys that
occur more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.llm.work import saved
from mixlens.sources.tables import read_table

PREFIX_CHARS = 64


def digest(text: str | Column) -> Column:
    """Lower-case hex SHA-256 of a text in UTF-8; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per text that occurs more than once: text_sha256, keep_id, group_size.

    ``docs`` has ``doc_id`` and ``text``; a null text is empty. ``keep_id`` is
    the largest id of the group (null if all its ids are null). Repeated rows
    count each time. Counts are combined before each shuffle, so a text that
    fills a third of the table is no bottleneck; and each step's keys are
    written first, so that Spark broadcasts them only when they are measured
    to be small and splits the joins' skewed partitions otherwise.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.octet_length(text).alias("n_bytes"),
                        F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("head"))
    repeated = F.count("*") > 1
    lengths = saved(keyed.groupBy("n_bytes").agg(repeated.alias("repeated"))
                    .filter("repeated").select("n_bytes"), "lengths")
    heads = saved(keyed.select("n_bytes", "head").join(lengths, "n_bytes", "left_semi")
                  .groupBy("n_bytes", "head").agg(repeated.alias("repeated"))
                  .filter("repeated").select("n_bytes", "head"), "heads")
    return (keyed.join(heads, ["n_bytes", "head"], "left_semi")
            .groupBy(digest("text").alias("text_sha256"))
            .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
            .filter("group_size > 1"))


def label_duplicates(docs: DataFrame) -> DataFrame:
    """Every row's doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the largest id is kept; rows that repeat that
    very id are all marked kept. Only ids and digests are shuffled here.
    """
    groups = saved(duplicate_groups(docs), "groups").withColumn("found", F.lit(True))
    keep_id = F.when(F.col("found"), F.col("keep_id")).otherwise(F.col("doc_id"))
    return (docs.select("doc_id", digest("text").alias("text_sha256"))
            .join(groups, "text_sha256", "left")
            .select("doc_id", keep_id.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, without those whose text a row of larger id has.

    Texts are compared as digests, and what is dropped is stored as one hash of
    id and text a row, with the text's length. So whole documents only meet a
    narrow table, and need no shuffle as long as Spark finds that to be small.
    """
    groups = saved(duplicate_groups(docs), "groups").select("text_sha256", "keep_id")
    own, n_bytes = F.xxhash64("doc_id", "text"), F.octet_length(F.coalesce("text", F.lit("")))
    dropped = saved(docs.select("doc_id", own.alias("__row"), n_bytes.alias("__bytes"), digest("text").alias("text_sha256"))
                    .join(groups, "text_sha256").filter(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
                    .select("__row", "__bytes").distinct(), "dropped")
    return docs.join(dropped, (own == dropped["__row"]) & (n_bytes == dropped["__bytes"]), "left_anti")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text, and which of them stays."""
    return label_duplicates(read_table(spark, data_dir, "documents"))

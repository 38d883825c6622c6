"""Prepares the stored documents for training: filter, deduplicate, mix and tokenize.

Each stage takes the documents that the stage before it kept and is written
before the next one begins, so a run can lose executors, or be looked into,
at any stage. All stages but the last return whole documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.llm import byte_bpe, exact_dedup, mixing, ngram_join, toxicity
from mixlens.llm.work import saved
from mixlens.sources.tables import read_table

TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below the toxicity threshold; a null text is not toxic."""
    score = toxicity.toxicity_score(toxicity.documents_model(spark, sf_dir))
    return docs.withColumn("__score", score("text")).filter(F.col("__score") < TOXIC).drop("__score")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-identical texts, by five-word shingles and a similarity of 0.8."""
    return ngram_join.drop_near_duplicates(docs, words=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources in their target proportions; a document comes as often as the mix takes it."""
    return mixing.mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and the digest of the text decoded from them."""
    vocabulary = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    return (byte_bpe.both_ways(docs.select("doc_id", "source", "text"), vocabulary)
            .select("doc_id", "source", "ids", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("source_mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents stored in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs

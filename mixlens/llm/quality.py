"""Text quality from compression: does a text resemble good or bad writing?

Two zstandard dictionaries are built, one from good and one from bad labelled
texts. A text is compressed with each; the dictionary of the kind it resembles
makes it smaller. The normalised difference of the two sizes, together with
the compression ratio (which tells endless repetition), is calibrated into a
probability by logistic regression on labelled texts kept out of the
dictionaries.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.llm.labelled import fit_logistic, labelled_sample, logistic
from mixlens.sources.tables import read_table

LEVEL = 3
PIECE_BYTES = 1024       # texts are compressed in pieces this long, so the dictionary matters throughout
PIECES_PER_TEXT = 4      # of each sampled text, at most so many pieces feed a dictionary
PIECES_PER_CLASS = 8_000
DICTIONARY_BYTES = 112 << 10


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    beta: tuple[float, ...]


@lru_cache(maxsize=4)
def _compressors(good: bytes, bad: bytes) -> tuple[zstandard.ZstdCompressor, ...]:
    out = []
    for content in (good, bad):
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary,
                                            write_content_size=False, write_dict_id=False))
    return tuple(out)


def compressed_features(text: bytes, good: bytes, bad: bytes) -> tuple[float, float]:
    """The normalised size difference (higher: nearer to good text) and bytes out per byte in."""
    with_good, with_bad = _compressors(good, bad)
    g = b = 0
    for at in range(0, max(len(text), 1), PIECE_BYTES):
        piece = text[at:at + PIECE_BYTES]
        g += len(with_good.compress(piece))
        b += len(with_bad.compress(piece))
    return (b - g) / (b + g), min(g, b) / (len(text) + 16)


def _pieces(batches):
    for batch in batches:
        pieces, labels = [], []
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            raw = text.encode()
            step = max(PIECE_BYTES, len(raw) // PIECES_PER_TEXT)
            for at in list(range(0, len(raw), step))[:PIECES_PER_TEXT]:
                pieces.append(raw[at:at + PIECE_BYTES])
                labels.append(label)
        yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.binary()), pa.array(labels, pa.int32())],
                                         ["piece", "label"])


def _dictionary(pieces: list[bytes]) -> bytes:
    """A trained dictionary; from too few texts to train on, their own content."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[:DICTIONARY_BYTES] or b"\n" * 8


def train(sample: DataFrame) -> QualityModel:
    """Fit on (text, label, part) rows; label 1 is good text.

    The driver receives at most ``PIECES_PER_CLASS`` pieces of 1 KB for each
    label and two numbers for each calibration text.
    """
    pieces = (sample.filter("part < 2").mapInArrow(_pieces, "piece binary, label int")
              .withColumn("draw", F.xxhash64("piece")))
    good, bad = (_dictionary([bytes(r.piece) for r in pieces.filter(F.col("label") == label)
                              .orderBy("draw", "piece").limit(PIECES_PER_CLASS).select("piece").collect()])
                 for label in (1, 0))

    def measured(batches):
        for batch in batches:
            values = [compressed_features(t.encode(), good, bad) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v[0] for v in values], pa.float64()), pa.array([v[1] for v in values], pa.float64()),
                 batch.column("label")], ["difference", "ratio", "label"])

    rows = (sample.filter("part = 2")
            .mapInArrow(measured, "difference double, ratio double, label int")
            .orderBy("difference", "ratio", "label").toPandas())
    beta = fit_logistic(rows[["difference", "ratio"]].to_numpy(float), rows["label"].to_numpy(float))
    return QualityModel(good, bad, beta)


def quality_score(model: QualityModel):
    """A column function from text to the probability of good quality; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        values = np.array([compressed_features((t or "").encode(), model.good, model.bad)
                           for t in texts.to_pylist()]).reshape(-1, 2)
        return pa.array(logistic(values, model.beta))

    return score.asNondeterministic()  # keeps the optimiser from evaluating it more than once a row


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learnt from the labelled rows outside the held-out third."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality", ~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))

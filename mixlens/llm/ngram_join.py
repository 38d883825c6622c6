"""Groups of near-identical texts by an exact Jaccard join on word shingles.

Two texts link if the distinct shingles (runs of a few words) they share make
up a given part of all their shingles. Shingles are ordered from rare to
frequent; two texts that link must then share one among the first few of each.
Only such pairs are looked at, and length, position and range filters drop
most of them before their shingle sets are compared, once per pair.

Texts with equal shingle sets are one class and joined as one. A large group
of near copies would still form pairs by the square of its size, so each
shared shingle first links its texts to the one text that differs least from
the common stock; afterwards only pairs that are still in different components
need a comparison. No link between two components can be missed that way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.llm.components import components
from mixlens.llm.words import joined, mixed, word_hashes
from mixlens.llm.work import saved, text_slices
from mixlens.sources.tables import read_table

WORDS = 4
PERCENT = 85
SLOTS = 1 << 20     # counters of shingle frequency; shingles that share one only make the order less sharp
BLOCKS = 256
RANGES = 16


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; a text of fewer words is one shingle, without words none."""
    hashes, first = word_hashes(data, offsets)
    runs = hashes[:max(len(hashes) - words + 1, 0)]
    for k in range(1, words):
        runs = joined(runs, hashes[k:len(runs) + k])
    out = []
    for start, end in zip(first, first[1:]):
        if end - start >= words:
            out.append(np.unique(runs[start:end - words + 1]))
        else:
            whole = hashes[start:start + 1]
            for k in range(start + 1, end):
                whole = joined(whole, hashes[k:k + 1])
            out.append(whole[:end - start] ^ np.uint64(end - start))
    return out


def _arrays(sets: list[np.ndarray], dtype=np.int64) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, dtype), *sets])))


def shingle_frequency(docs: DataFrame, words: int = WORDS) -> np.ndarray:
    """In how many texts the shingles of each counter occur; each task adds up its own texts first."""

    def counted(batches):
        counts = np.zeros(SLOTS, np.int64)
        for _, data, offsets in text_slices(batches):
            found = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(data, offsets, words)])
            counts += np.bincount((found & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(BLOCKS), pa.int32()),
             pa.array([part.astype(np.int32).tobytes() for part in np.split(counts, BLOCKS)])], ["block", "counts"])

    def added(key, parts):
        total = np.zeros(SLOTS // BLOCKS, np.int64)
        for part in parts.column("counts"):
            total += np.frombuffer(part.as_py(), np.int32)
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([total.tobytes()])})

    rows = (docs.select("text").mapInArrow(counted, "block int, counts binary")
            .groupBy("block").applyInArrow(added, "block int, counts binary")
            .orderBy("block").collect())
    return np.concatenate([np.frombuffer(r.counts, np.int64) for r in rows]) if rows else np.zeros(SLOTS, np.int64)


def _signatures(frequency: np.ndarray, words: int, percent: int):
    """Per text the size and two hashes of its shingle set, and its rarest shingles."""

    def signed(batches):
        for rows, data, offsets in text_slices(batches):
            sets = shingle_sets(data, offsets, words)
            prefixes = []
            for found in sets:
                # One more than the shingles that a linked text may lack.
                length = len(found) - (percent * len(found) + 99) // 100 + 1 if len(found) else 0
                order = np.lexsort((found, frequency[(found & np.uint64(SLOTS - 1)).astype(np.int64)]))
                prefixes.append(found[order[:length]].view(np.int64))
            total = lambda f: pa.array(np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 total(mixed), total(lambda s: mixed(s ^ np.uint64(0xA5A5A5A5))), _arrays(prefixes)],
                ["doc_id", "n", "key", "key2", "prefix"])

    return signed


def _sets(words: int):
    def listed(batches):
        for rows, data, offsets in text_slices(batches):
            sets = shingle_sets(data, offsets, words)
            ranges = [np.bincount((s >> np.uint64(60)).astype(np.int64), minlength=RANGES) for s in sets]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), _arrays([s.view(np.int64) for s in sets]),
                                              _arrays(ranges)], ["id", "shingles", "ranges"])

    return listed


def _may_link(shared: Column, percent: int) -> Column:
    """Whether texts of n and m shingles can reach the similarity with at most ``shared`` in common."""
    return (100 + percent) * shared >= percent * (F.col("n") + F.col("m"))


def _filtered(pairs: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) that their lengths and the place of their first shared shingle allow to link."""
    rest = F.least(F.col("n") - F.col("place"), F.col("m") - F.col("other_place"))
    return (pairs.filter((100 * F.least("n", "m") >= percent * F.greatest("n", "m")) & _may_link(rest, percent))
            .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())


def _linked(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of ``docs`` whose shingle sets are similar enough."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    used = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "used")
    sets = saved(docs.join(used, "doc_id", "left_semi")
                 .mapInArrow(_sets(words), f"id {id_type}, shingles array<long>, ranges array<long>"), "sets")
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"), F.col("ranges").alias("rx"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"), F.col("ranges").alias("ry"))
    # Shingles fall into ranges of hash values; texts share at most the smaller count of each range.
    most = F.aggregate(F.zip_with("rx", "ry", lambda x, y: F.least(x, y)), F.lit(0).cast("long"), lambda s, x: s + x)
    shared = F.when(_may_link(most, percent), F.size(F.array_intersect("x", "y"))).otherwise(0)
    return (pairs.join(one, "a").join(two, "b").withColumn("n", F.size("x")).withColumn("m", F.size("y"))
            .filter(_may_link(shared, percent)).select("a", "b"))


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to, for every row.

    ``docs`` has ``doc_id`` (a whole number) and ``text``; null texts and texts
    without words link with nothing. Rows with a null doc_id stay alone, with a
    null component_id.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = saved(docs.mapInArrow(_signatures(shingle_frequency(docs, words), words, percent),
                                   f"doc_id {id_type}, n long, key long, key2 long, prefix array<long>"), "signatures")
    classes = saved(signed.filter("n > 0 and doc_id is not null").groupBy("key", "key2", "n")
                    .agg(F.min("doc_id").alias("id")), "classes")
    members = saved(signed.select("doc_id", "n", "key", "key2").join(classes, ["key", "key2", "n"], "left")
                    .select("doc_id", "n", "id"), "members")
    copies = saved(members.filter("id <> doc_id").select("doc_id"), "copies")
    firsts = signed.filter("doc_id is not null").select("doc_id", "n", "prefix").join(copies, "doc_id", "left_anti")
    entries = firsts.select(F.col("doc_id").alias("id"), "n", F.posexplode("prefix").alias("place", "shingle"))
    repeated = saved(entries.groupBy("shingle").agg(F.count("*").alias("texts")).filter("texts > 1").select("shingle"), "repeated")
    entries = saved(entries.join(repeated, "shingle", "left_semi"), "entries")

    # Each shingle's centre: the text with the smallest part of rarer shingles before it.
    centres = saved(entries.groupBy("shingle").agg(F.min(F.struct(
        (F.col("place") / F.col("n")).alias("part"), "id", "n", "place")).alias("c"))
        .select("shingle", F.col("c.id").alias("other"), F.col("c.n").alias("m"), F.col("c.place").alias("other_place")), "centres")
    stars = saved(_filtered(entries.join(centres, "shingle").filter("id <> other"), percent), "pairs")
    links = saved(_linked(stars, docs, words, percent), "links")

    # What is left: texts that share a shingle with texts of other components.
    reached = saved(components(links), "components").withColumnRenamed("node", "id")
    placed = saved(entries.join(reached, "id", "left").withColumn("component", F.coalesce("component", "id")), "placed")
    parts = placed.groupBy("shingle", "component").agg(F.count("*").alias("texts"))
    mixed_up = saved(parts.groupBy("shingle").agg(F.count("*").alias("parts"), F.max(F.struct("texts", "component")).alias("main"))
                     .filter("parts > 1").select("shingle", F.col("main.component").alias("main")), "mixed")
    open_entries = saved(placed.join(mixed_up, "shingle"), "open")
    others = open_entries.select("shingle", F.col("id").alias("other"), F.col("n").alias("m"),
                                 F.col("place").alias("other_place"), F.col("component").alias("other_component"))
    crossing = (open_entries.filter("component <> main").join(others, "shingle")
                .filter((F.col("component") != F.col("other_component"))
                        & ((F.col("other_component") == F.col("main")) | (F.col("id") < F.col("other")))))
    rest = saved(_filtered(crossing, percent).join(stars, ["a", "b"], "left_anti"), "pairs")
    found = saved(components(links.unionAll(_linked(rest, docs, words, percent))), "components")
    return (members.join(found.withColumnRenamed("node", "id"), "id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "id", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs``, all columns, without those that links lead to a smaller doc_id."""
    dropped = saved(near_duplicates(docs, words, percent).filter("component_id < doc_id")
                    .select(F.col("doc_id").alias("__dropped")).distinct(), "dropped")
    return docs.join(dropped, docs["doc_id"] == dropped["__dropped"], "left_anti")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-identical texts that each document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))

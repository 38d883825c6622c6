"""Removal of long passages that occur more than once, by suffix order.

A stretch is repeated if a string of ``length`` bytes beginning there also
begins elsewhere. Comparing every suffix of the corpus with every other is not
needed: each string of that length contains one anchor, its 40-byte part of
smallest hash, and equal strings have equal anchors at the same place. Anchors
that occur once settle their surroundings; copies whose whole surroundings
agree are settled by their hash. What is left, the edges of copied passages,
is gathered by anchor and put into suffix order. Among suffixes with the same
first ``length`` bytes, which lie next to each other in that order, the
previous smaller position is the earlier match and the next greater one the
later match: the longest-previous-factor array and its mirror image, as far as
the length asked for. An anchor with very many different surroundings would
overburden one task; there, the strings themselves are counted by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.llm.words import mixed, prefix_hashes, stretch_hashes
from mixlens.llm.work import saved, text_slices
from mixlens.sources.tables import read_table

LENGTH = 200
ANCHOR_BYTES = 40
BLOCK = 1 << 20
SORTED_BYTES = 4 << 20      # text put into suffix order at once
CROWDED = 10_000            # with more different surroundings than fit one sort, an anchor's strings are counted instead
_RAW = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def segments(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of string starts with a common anchor: text, first start, number of starts, anchor and content hash."""
    width = length - ANCHOR_BYTES + 1
    for block in range(0, max(len(data) - length + 1, 0), BLOCK):
        part = data[block:block + BLOCK + length - 1]
        sums = prefix_hashes(part, _RAW)
        at = np.arange(len(part) - ANCHOR_BYTES + 1)
        grams = stretch_hashes(sums, at, at + ANCHOR_BYTES)
        # The place in the low bits makes the leftmost of equal parts the anchor.
        low = np.uint64((1 << 21) - 1)
        least = (grams & ~low) | at.astype(np.uint64)
        span = 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if width > span:
            least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
        anchor = (least & low).astype(np.int64)
        start = np.arange(len(anchor)) + block
        text = np.searchsorted(offsets, start, side="right") - 1
        inside = start + length <= offsets[text + 1]
        change = np.ones(len(anchor), bool)
        change[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(change & inside)
        # A run ends before the next change or the next start that is not inside its text.
        stops = np.append(np.flatnonzero(change | ~inside), len(anchor))
        end = stops[np.searchsorted(stops, first, side="right")]
        content = mixed(stretch_hashes(sums, first, end + length - 1) + (anchor[first] - first).astype(np.uint64))
        yield text[first], first + block - offsets[text[first]], end - first, grams[anchor[first]], content


def _segments(length: int, with_place: bool):
    def listed(batches):
        for rows, data, offsets in text_slices(batches):
            for text, start, count, anchor, content in segments(data, offsets, length):
                columns = {"anchor": pa.array(anchor.view(np.int64))}
                if with_place:
                    columns |= {"content": pa.array(content.view(np.int64)), "doc_id": rows.column("doc_id").take(pa.array(text)),
                                "place": pa.array(start << 10 | count)}
                yield pa.RecordBatch.from_pydict(columns)

    return listed


def prefix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """For each position the rank of its next ``length`` (8 or more) bytes in suffix order, by prefix doubling."""
    padded = np.concatenate([data, np.zeros(length, np.uint8)])
    ranks = np.zeros(len(data), np.uint64)
    for k in range(8):
        ranks = ranks << np.uint64(8) | padded[k:k + len(data)]
    known = 8
    while True:
        ranks = np.unique(ranks, return_inverse=True)[1].astype(np.uint64)
        if known == length:
            return ranks
        step = min(known, length - known)
        later = np.concatenate([ranks[step:], np.zeros(min(step, len(ranks)), np.uint64)])[:len(ranks)]
        ranks, known = ranks << np.uint64(32) | later, known + step


def repeated_starts(contexts: list[bytes], length: int, keep_first: bool) -> np.ndarray:
    """Which string starts, context after context, have a match; with ``keep_first`` only an earlier one counts."""
    sizes = np.array([len(c) for c in contexts])
    begin = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    starts = np.arange(counts.sum()) + np.repeat(begin - (np.cumsum(counts) - counts), counts)
    ranks = prefix_ranks(np.frombuffer(b"".join(contexts), np.uint8), length)[starts]
    order = np.argsort(ranks, kind="stable")  # the suffix array; equal strings stay in text order
    same = ranks[order][1:] == ranks[order][:-1]
    out = np.zeros(len(starts), bool)
    out[order[1:][same]] = True
    if not keep_first:
        out[order[:-1][same]] = True
    return out


def _runs(hit: np.ndarray, start: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of hits on consecutive starts of one group."""
    at = np.flatnonzero(hit)
    cut = np.flatnonzero((np.diff(start[at]) != 1) | (np.diff(group[at]) != 0)) + 1
    return at[np.concatenate([[0], cut]).astype(int)[:len(at)]], at[np.concatenate([cut - 1, [len(at) - 1]]).astype(int)[:len(at) and None]]


def _sorted_contexts(length: int, keep_first: bool):
    """Spans of repeated strings from rows ordered by anchor; whole anchors are sorted together."""

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        rows.sort(key=lambda r: (r[1], r[2]))
        hit = repeated_starts([r[3] for r in rows], length, keep_first)
        counts = np.array([len(r[3]) - length + 1 for r in rows])
        group = np.repeat(np.arange(len(rows)), counts)
        start = np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts) + np.array([r[2] for r in rows])[group]
        wanted = hit & np.array([r[4] for r in rows])[group]
        first, last = _runs(wanted, start, group) if wanted.any() else (np.zeros(0, int),) * 2
        return pa.RecordBatch.from_pydict({"doc_id": pa.array([rows[g][1] for g in group[first]], pa.int64()),
                                           "start": start[first], "stop": start[last] + length})

    def run(batches):
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc_id", "start", "context", "open"))):
                if size > SORTED_BYTES and row[0] != rows[-1][0]:
                    yield spans(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield spans(rows)

    return run


def _contexts(length: int):
    """The text around each listed segment; of crowded anchors the hash of every string instead."""

    def cut(batches):
        for batch in batches:
            out = []
            for doc_id, text, listed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "segments"))):
                raw = text.encode()
                for s in listed:
                    start, count = s["place"] >> 10, s["place"] & 1023
                    context = raw[start:start + count + length - 1]
                    if s["crowded"]:
                        data = np.frombuffer(context, np.uint8)
                        at = np.arange(count)
                        hashes = stretch_hashes(prefix_hashes(data, _RAW), at, at + length).view(np.int64)
                        out.extend((h, doc_id, start + k, None, s["open"]) for k, h in enumerate(hashes.tolist()))
                    else:
                        out.append((s["anchor"], doc_id, start, context, s["open"]))
                    if len(out) >= 20_000:
                        yield _context_batch(out)
                        out = []
            yield _context_batch(out)

    return cut


def _context_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.bool_())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      ["anchor", "doc_id", "start", "context", "open"])


def repeated_spans(docs: DataFrame, length: int = LENGTH, keep_first: bool = False) -> DataFrame:
    """(doc_id, start, stop) byte spans, possibly overlapping, covered by strings that occur more than once.

    ``docs`` has a unique whole-number ``doc_id`` and ``text``. With
    ``keep_first`` the first occurrence, by doc_id and place, is left out.
    ``length`` is from 80 to 1,000 bytes.
    """
    docs = docs.select("doc_id", "text").filter(F.octet_length("text") >= length)
    anchors = saved(docs.mapInArrow(_segments(length, False), "anchor long").groupBy("anchor")
                    .agg(F.count("*").alias("n")).filter("n > 1").select("anchor"), "anchors")
    shared = saved(docs.mapInArrow(_segments(length, True), "anchor long, content long, doc_id long, place long")
                   .join(anchors, "anchor", "left_semi"), "shared")
    contents = shared.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "place")).alias("first"))
    contents = saved(contents, "contents")
    variants = saved(contents.groupBy("anchor").agg(F.count("*").alias("variants")), "variants")
    contents = saved(contents.join(variants, "anchor"), "contents")

    # Surroundings that occur again as a whole are repeated throughout.
    whole = (shared.join(contents.filter("copies > 1").select("content", "anchor", "first"), ["anchor", "content"])
             .filter(F.lit(not keep_first) | (F.struct("doc_id", "place") != F.col("first")))
             .select("doc_id", F.shiftright("place", 10).alias("start"),
                     (F.shiftright("place", 10) + F.col("place").bitwiseAND(1023) + (length - 1)).alias("stop")))

    # Of anchors with differing surroundings, one of each kind is compared with the others.
    listed = (contents.filter("variants > 1")
              .select("first.doc_id", F.struct("anchor", "first.place", (F.col("variants") > CROWDED).alias("crowded"),
                                               (F.lit(keep_first) | (F.col("copies") == 1)).alias("open")).alias("segment"))
              .groupBy("doc_id").agg(F.collect_list("segment").alias("segments")))  # bounded by the text's length
    cut = saved(docs.join(saved(listed, "listed"), "doc_id").mapInArrow(
        _contexts(length), "anchor long, doc_id long, start long, context binary, open boolean"), "contexts")
    by_order = (cut.filter("context is not null").repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(_sorted_contexts(length, keep_first), "doc_id long, start long, stop long"))
    strings = cut.filter("context is null").select(F.col("anchor").alias("string"), "doc_id", "start", "open")
    again = saved(strings.groupBy("string").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first"))
                  .filter("n > 1").drop("n"), "strings")
    by_count = (strings.filter("open").join(again, "string")
                .filter(F.lit(not keep_first) | (F.struct("doc_id", "start") != F.col("first")))
                .select("doc_id", "start", (F.col("start") + length).alias("stop")))
    return whole.unionAll(by_order).unionAll(by_count)


def merged_spans(spans: DataFrame) -> DataFrame:
    """(doc_id, spans) with each text's spans in order, overlapping and touching ones joined."""
    in_order = F.array_sort(F.collect_set(F.struct("start", "stop")))
    return spans.groupBy("doc_id").agg(in_order.alias("spans"))


def _without_spans(batches):
    """Each text's remaining bytes, and what was removed."""
    for batch in batches:
        out = []
        for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
            raw, kept, at, n_spans = (text or "").encode(), [], 0, 0
            for span in spans or ():
                if span["start"] > at or not n_spans:
                    kept.append(raw[at:span["start"]])
                    n_spans += 1
                at = max(at, span["stop"])
            kept = b"".join([*kept, raw[at:]])
            out.append((doc_id, len(raw), len(raw) - len(kept), n_spans, kept))
        columns = list(zip(*out)) or [()] * 5
        types = (batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated(docs: DataFrame, length: int = LENGTH, keep_first: bool = False) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the kept bytes of every text; null texts are empty."""
    spans = saved(merged_spans(repeated_spans(docs, length, keep_first)), "spans")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text").join(spans, "doc_id", "left")
            .mapInArrow(_without_spans, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes or more that occur again anywhere."""
    return (remove_repeated(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))

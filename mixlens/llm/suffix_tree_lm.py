"""A probabilistic suffix tree as a language model over words.

The root predicts words by their smoothed frequency. A context of one or more
words becomes a state of the tree if what follows it differs enough from what
its shorter context predicts: the test is the log-likelihood that the state
gains on the training words, its length times the divergence of the two
distributions. A word is scored by the state of the longest suffix of the
words before it; what a state has not seen often goes to its shorter context.

Every word sequence that occurs a few times in all training texts is tested,
so the tree grows with the corpus. It is a stored table that gives each
sequence what it adds to a text's score wherever it occurs; a text's score is
the sum over its sequences. The most frequent entries also travel to the
executors, in tables of bounded size. The others are looked up in the stored
table: keys are dealt by their first bits, and those that a run of texts asks
of one part travel together, as does the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.llm.key_filter import KeyFilter, filter_bits, frequent_keys, gathered, packed, summed, unpacked
from mixlens.llm.words import joined, word_hashes
from mixlens.llm.work import discard, saved, shuffles_dropped, text_slices
from mixlens.sources.tables import read_table

LEAST = 5                 # occurrences from which a word sequence is tested
LONGEST = 4               # words of a sequence: a context and the word after it
GAIN = 6.0                # log-likelihood a state must gain for itself and for each of its continuations
RESERVE = 4.0             # counts set aside in each state for what it has not seen
SMOOTHING = 0.1
END = np.uint64(0x5EED0E2D)  # the token that ends every text
ON_EXECUTORS = 1 << 20    # entries of the tree that every executor has at most
SLOTS = 1 << 22
SHARES = 4                # of the texts, scored one after the other: the lookups of one are on disk at a time


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with END after each text, and each text's first token (one entry more than texts)."""
    words, first = word_hashes(data, offsets)
    texts = np.arange(len(offsets))
    tokens = np.full(len(words) + len(offsets) - 1, END)
    is_word = np.ones(len(tokens), bool)
    is_word[first[1:] + texts[:-1]] = False
    tokens[is_word] = words
    return tokens, first + texts


def _batch(*columns: np.ndarray, names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names.split())


def _word_counts(batches):
    for _, data, offsets in text_slices(batches, limit=4 << 20):
        yield _batch(*np.unique(tokens_of(data, offsets)[0], return_counts=True), names="word n")


def frequent_sequences(texts: DataFrame, total: int, pairs: KeyFilter | None = None) -> KeyFilter:
    """A filter that all word pairs with at least LEAST occurrences pass, and few others.

    With the filter of pairs it is one of all longer sequences.
    """

    def found_keys(batches):
        for _, data, offsets in text_slices(batches):
            tokens, first = tokens_of(data, offsets)
            if pairs is None:
                at = np.flatnonzero(_has_previous(first))
                keys = joined(tokens[at - 1], tokens[at])
            else:
                keys = np.concatenate([ending[at] for at, ending, _ in list(sequences(tokens, first, (pairs,)))[1:]])
            yield keys, np.ones(len(keys), np.int64)

    return frequent_keys(texts, found_keys, total, LEAST)


def key_filter(keys: DataFrame, n: int) -> KeyFilter:
    """The filter of a table's ``word`` column, which has ``n`` rows."""
    bits = filter_bits(16 * n)
    place = F.shiftrightunsigned("word", 64 - bits)
    rows = (keys.groupBy(F.shiftright(place, 15).alias("part"))
            .agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit(32767))).alias("found")).collect())
    data = np.zeros((1 << (bits - 15), 4096), np.uint8)
    for row in rows:
        data[row.part] = np.frombuffer(row.found, np.uint8)
    return KeyFilter(bits, data.reshape(-1))


def _has_previous(first: np.ndarray) -> np.ndarray:
    """Which tokens are not the first of their text."""
    there = np.ones(first[-1], bool)
    there[first[:-1]] = False
    return there


def sequences(tokens: np.ndarray, first: np.ndarray, filters: tuple[KeyFilter, ...]) -> Iterator[tuple[np.ndarray, ...]]:
    """For each length from 2, where sequences end that pass the filters, and the keys that end at each token.

    Yields (places, keys, keys of one word less). The filters are that of
    pairs and, if known, that of longer sequences; all parts of a sequence
    have to pass too.
    """
    shorter, passing = tokens, _has_previous(first)
    for length in range(2, LONGEST + 1):
        at = np.flatnonzero(passing)
        key = joined(shorter[at - 1], shorter[at])
        for known in filters[:1] if length == 2 else filters[1:]:
            found = known.passes(key)
            at, key = at[found], key[found]
        keys = np.zeros(len(tokens), np.uint64)
        keys[at] = key
        yield at, keys, shorter
        ends = np.zeros(len(tokens), bool)
        ends[at] = True
        passing = ends & np.concatenate([np.zeros(1, bool), ends[:-1]])[:len(ends)]
        shorter = keys


def _sequence_counts(filters: tuple[KeyFilter, ...], shortest: int, longest: int):
    def found(batches):
        for _, data, offsets in text_slices(batches):
            tokens, first = tokens_of(data, offsets)
            by_length = zip(range(2, longest + 1), sequences(tokens, first, filters))
            for length, (at, keys, shorter) in islice(by_length, shortest - 2, None):
                yield keys[at], shorter[at - 1], shorter[at], np.full(len(at), length, np.int8)

    def counted(batches):
        for keys, context, shorter, length in gathered(found(batches)):
            _, n, example = summed(keys, np.ones(len(keys), np.int64))
            yield _batch(context[example], shorter[example], length[example].astype(np.int64), n, names="context shorter length n")

    return counted


def _with_keys(batches):
    """Adds each sequence's key, which follows from its context and what it is without its first word."""
    for rows in batches:
        context, shorter = (rows.column(c).to_numpy().view(np.uint64) for c in ("context", "shorter"))
        yield pa.RecordBatch.from_arrays([pa.array(joined(context, shorter).view(np.int64)), *rows.columns],
                                         ["key", *rows.schema.names])


def root_score(counts: np.ndarray | int, total: int, distinct: int) -> np.ndarray:
    return np.log10((counts + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))


@dataclass(frozen=True)
class SuffixTree:
    """The most frequent words and sequences by slot of a hash table, and a filter of all sequences in the tree."""

    total: int
    distinct: int
    slots: np.ndarray    # places in the arrays below; an entry that finds its slot taken counts as rare
    keys: np.ndarray
    counts: np.ndarray
    gains: np.ndarray
    known: KeyFilter
    frequent: tuple[KeyFilter, ...]  # all frequent pairs, and all longer frequent sequences

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's place among the frequent entries, and whether it is there."""
        place = self.slots[keys & np.uint64(SLOTS - 1)]
        return place, self.keys[place] == keys


def grow(counted: DataFrame, words: DataFrame, frequency: Column) -> tuple[DataFrame, list[DataFrame]]:
    """What each sequence of the tree adds to the score of a text where it occurs: word (its key), n and gain.

    ``counted`` has key, context, shorter (the key without the first word),
    length and n; ``words`` has word and count, from which ``frequency``
    follows. A state's own entry is what it passes on, its continuations make
    up for that. So the sum over the sequences that end at a word is the
    probability that the longest state gives it. Also returns the stored
    tables that the result reads.
    """
    below = words.select(F.col("word").alias("key"), F.col("count").alias("n"), frequency.alias("p"))
    found, stored = [], []
    for length in range(2, LONGEST + 1):
        rows = counted.filter(F.col("length") == length).select("key", "context", "shorter", "n")
        contexts = saved(
            rows.groupBy("context").agg(F.sum("n").alias("kept"), F.count("*").alias("ways"))
            .join(below.select(F.col("key").alias("context"), F.col("n").alias("seen")), "context")
            .select("context", "seen", "ways", (F.col("seen") - F.col("kept")).alias("rest"),
                    ((F.col("seen") - F.col("kept") + RESERVE) / (F.col("seen") + RESERVE)).alias("passed_on")), "contexts")
        own = F.col("n") / (F.col("seen") + RESERVE) + F.col("passed_on") * F.col("below")
        rows = saved(rows.join(below.select(F.col("key").alias("shorter"), F.col("p").alias("below")), "shorter")
                     .join(contexts, "context").select("key", "context", "n", "below", own.alias("own")), "continuations")
        states = saved(
            rows.groupBy("context").agg(F.sum(F.col("n") * F.log(F.col("own") / F.col("below"))).alias("won"))
            .join(contexts, "context")
            .filter(F.col("won") + F.col("rest") * F.log("passed_on") >= GAIN * (1 + F.col("ways")))
            .select("context", "seen", "passed_on"), "states")
        below = saved(rows.join(states.select("context", "passed_on"), "context", "left").select(
            "key", "n", F.when(F.col("passed_on").isNull(), F.col("below")).otherwise(F.col("own")).alias("p"),
            F.log10(F.col("own") / (F.col("below") * F.col("passed_on"))).alias("gain")), "sequences")
        discard(contexts, rows)
        stored += [states, below]
        found += [below.filter("gain is not null").select(F.col("key").alias("word"), "n", "gain"),
                  states.select(F.col("context").alias("word"), F.col("seen").alias("n"), F.log10("passed_on").alias("gain"))]
    return reduce(DataFrame.unionAll, found), stored


def train(texts: DataFrame) -> tuple[SuffixTree, DataFrame]:
    """The model of a text column: what travels to the executors, and the table of all its entries.

    The table has the key of each word or sequence (word), a word's count, and
    what the entry adds to a score (gain).
    """
    with shuffles_dropped(texts.sparkSession):
        return _trained(texts.select("text"))


def _trained(texts: DataFrame) -> tuple[SuffixTree, DataFrame]:
    words = saved(texts.mapInArrow(_word_counts, "word long, n long").groupBy("word")
                  .agg(F.sum("n").alias("count")), "words")
    size = words.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
    total, distinct = int(size["total"]), int(size["distinct"])
    pairs = frequent_sequences(texts, total)
    filters = pairs, frequent_sequences(texts, total, pairs)
    columns = "context long, shorter long, length long, n long"
    counted = [saved(texts.mapInArrow(_sequence_counts(filters, *lengths), columns)
                     .groupBy("context", "shorter", "length").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST)
                     .mapInArrow(_with_keys, f"key long, {columns}"), "counted") for lengths in ((2, 2), (3, LONGEST))]
    tree, stored = grow(reduce(DataFrame.unionAll, counted), words, (F.col("count") + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))
    entries = saved(words.select("word", "count", F.col("count").alias("n"), F.lit(0.0).alias("gain"))
                    .unionAll(tree.select("word", F.lit(0).cast("long"), "n", "gain"))
                    .groupBy("word").agg(F.sum("count").alias("count"), F.max("n").alias("n"), F.sum("gain").alias("gain")),
                    "entries")
    discard(words, *counted, *stored)

    # The most frequent entries, down to the last power of two at which they are few enough.
    least, room = 1 << 62, ON_EXECUTORS
    power = F.floor(F.log2("n")).cast("int")
    for row in entries.groupBy(power.alias("power")).agg(F.count("*").alias("rows")).orderBy(F.desc("power")).collect():
        room -= row["rows"]
        if room < 0:
            break
        least = row["power"]
    top = entries.filter(power >= min(least, 99)).toArrow()
    column = lambda name: top.column(name).to_numpy()
    order = np.argsort(column("n"), kind="stable")
    keys = np.append(column("word")[order].view(np.uint64), np.uint64(0))  # the last place is that of empty slots
    slots = np.full(SLOTS, len(order), np.int32)
    slots[keys[:-1] & np.uint64(SLOTS - 1)] = np.arange(len(order))  # the more frequent entry keeps a shared slot
    in_tree = entries.filter("gain <> 0 and count = 0").select("word")
    return SuffixTree(total, distinct, slots, keys, np.append(column("count")[order], 0), np.append(column("gain")[order], 0.0),
                      key_filter(in_tree, in_tree.count()), filters), entries.select("word", "count", "gain")


def _part_bits(total: int) -> int:
    """By how many first bits lookups are dealt, so that a part has a few million at most."""
    return min(max(6, (total >> 22).bit_length()), 16)


def _asked(shared: Broadcast[SuffixTree], bits: int):
    """Per run of texts a row with their ids and own sums, and a row of keys for each part of the table that it asks.

    ``own`` has each text's token count and its sums over frequent entries. A
    run is known by its task and its number there, a text by its place in the
    run. Words that are not frequent count as unknown until they are found.
    """

    def asked(batches):
        tree = shared.value
        batches = (batch.slice(k, 1 << 16) for batch in batches for k in range(0, len(batch), 1 << 16))
        for run, (rows, data, offsets) in enumerate(text_slices(batches), TaskContext.get().partitionId() << 32):
            tokens, first = tokens_of(data, offsets)
            n_texts = len(first) - 1
            text = np.repeat(np.arange(n_texts, dtype=np.uint16), np.diff(first))
            place, frequent = tree.find(tokens)
            root = root_score(np.where(frequent, tree.counts[place], 0), tree.total, tree.distinct)
            gain = np.where(frequent, tree.gains[place], 0.0)
            keys, texts = [tokens[~frequent]], [text[~frequent]]
            for at, ending, _ in sequences(tokens, first, tree.frequent):
                at = at[tree.known.passes(ending[at])]
                place, there = tree.find(ending[at])
                gain[at[there]] += tree.gains[place[there]]
                keys.append(ending[at[~there]])
                texts.append(text[at[~there]])
            keys, texts = np.concatenate(keys), np.concatenate(texts)
            part = (keys >> np.uint64(64 - bits)).astype(np.uint16)
            order = np.argsort(part, kind="stable")
            lookups = packed(part[order], keys=keys[order], texts=texts[order])
            own = np.stack([np.diff(first), *(np.bincount(text, x, n_texts) for x in (frequent, root, gain))])
            n = len(lookups)
            yield pa.RecordBatch.from_arrays(
                [pa.array([run % (1 << bits), *lookups.column("part").to_pylist()], pa.int32()), pa.array([run] * (n + 1)),
                 pa.ListArray.from_arrays(pa.array([0] + [n_texts] * (n + 1), pa.int32()), rows.column("doc_id")),
                 pa.array([own.astype(np.float64).tobytes()] + [b""] * n),
                 *(pa.array([b"", *lookups.column(c).to_pylist()], pa.binary()) for c in ("keys", "texts"))],
                ["part", "run", "ids", "own", "keys", "texts"])

    return asked


def _dealt(bits: int):
    """The table's entries by part, many to a row."""

    def dealt(batches):
        for words, counts, gains in gathered((tuple(c.to_numpy() for c in batch.columns) for batch in batches), 1 << 18):
            part = (words.view(np.uint64) >> np.uint64(64 - bits)).astype(np.uint16)
            order = np.argsort(part, kind="stable")
            yield packed(part[order], words=words[order], counts=counts[order], gains=gains[order])

    return dealt


def _answered(total: int, distinct: int):
    """What the entries of one part add to the texts that ask for them."""

    def answered(rows: pa.Table, entries: pa.Table) -> pa.Table:
        words, counts, gains = unpacked(entries, words=np.uint64, counts=np.int64, gains=np.float64)
        order = np.argsort(words)
        keys, texts = unpacked(rows, keys=np.uint64, texts=np.uint16)
        row = np.repeat(np.arange(len(rows)), pc.binary_length(rows.column("keys")).to_numpy() // 8)
        place = np.searchsorted(words, keys, sorter=order)
        found = np.flatnonzero(place < len(words))
        place = order[place[found]]
        there = words[place] == keys[found]
        found, place = found[there], place[there]
        cells, cell = np.unique(row[found] << 16 | texts[found], return_inverse=True)
        known, root = counts[place] > 0, root_score(counts[place], total, distinct) - root_score(0, total, distinct)
        ends = np.searchsorted(cells, np.arange(1, len(rows)) << 16)
        split = lambda x: pa.array([piece.tobytes() for piece in np.split(x, ends)][:len(rows)], pa.binary())
        sums = (np.bincount(cell, x, len(cells)) for x in (known, np.where(known, root, 0.0), gains[place]))
        return pa.table([*(rows.column(c) for c in ("run", "ids", "own")), split((cells & 0xFFFF).astype(np.uint16)),
                         *map(split, sums)], ["run", "ids", "own", "texts", "n_known", "base", "gain"])

    return answered


def _added_up(rows: pa.Table) -> pa.Table:
    """The sums of one run's texts over their own rows and all answers."""
    ids = pa.concat_arrays([chunk.flatten() for chunk in rows.column("ids").chunks])
    n_tokens, *own = unpacked(rows, own=np.float64)[0].reshape(4, -1)
    texts, *more = unpacked(rows, texts=np.uint16, n_known=np.float64, base=np.float64, gain=np.float64)
    n_known, base, gain = (a + np.bincount(texts, b, len(ids)) for a, b in zip(own, more))
    return pa.table([ids, n_tokens.astype(np.int64), np.rint(n_known).astype(np.int64), base, gain],
                    ["doc_id", "n_tokens", "n_known", "base", "gain"])


def score(docs: DataFrame, tree: SuffixTree, entries: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score, in log10, of each document.

    Null texts are empty: their only token is the end. Rows that share a
    doc_id are scored as one document, their values added up. A task that runs
    again has to get its rows in the same order, as from a stored table.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    bits, shared = _part_bits(tree.total), docs.sparkSession.sparkContext.broadcast(tree)
    dealt = entries.select("word", "count", "gain").mapInArrow(_dealt(bits), "part int, words binary, counts binary, gains binary")
    own = f"run long, ids array<{id_type}>, own binary"

    def scored(docs: DataFrame) -> DataFrame:
        asked = docs.select("doc_id", "text").mapInArrow(_asked(shared, bits), f"part int, {own}, keys binary, texts binary")
        return (asked.groupBy("part").cogroup(dealt.groupBy("part"))
                .applyInArrow(_answered(tree.total, tree.distinct), f"{own}, texts binary, n_known binary, base binary, gain binary")
                .groupBy("run").applyInArrow(_added_up, f"doc_id {id_type}, n_tokens long, n_known long, base double, gain double")
                .groupBy("doc_id").agg(F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
                                       F.sum("base").alias("base_score"), F.sum(F.col("base") + F.col("gain")).alias("score")))

    share = F.pmod(F.xxhash64("doc_id"), F.lit(SHARES))
    with shuffles_dropped(docs.sparkSession):
        shares = [saved(scored(docs.filter(share == k)), "scores") for k in range(SHARES)]
    shared.destroy()
    return reduce(DataFrame.unionAll, shares)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, by a model of all but the held-out tenth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    tree, entries = train(docs.filter(~held_out))
    return score(docs, tree, entries).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(tree.total).cast("long").alias("train_tokens"),
        "base_score", "score")

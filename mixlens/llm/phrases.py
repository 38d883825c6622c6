"""Phrases whose words keep together, mined from a prefix-free parse of the texts.

Texts are cut into chunks wherever the next few words have a certain hash, so
equal passages are cut alike wherever they stand. A chunk ends with the words
that open the next one. That overlap is as long as a phrase can reach past its
first word: every phrase lies whole in the chunk where it begins, and only
there. Equal chunks are stored once with the number of times they occur; the
phrases of this dictionary are then counted by that weight, so a passage that
is repeated a thousand times is read once.

Only phrases all of whose word pairs are frequent can be frequent themselves.
A filter of the frequent pairs, learnt in a pass of its own, spares the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixlens.llm.key_filter import KeyFilter, frequent_keys, gathered, packed, part_bits, summed, unpacked
from mixlens.llm.words import joined, prefix_hashes, stretch_hashes
from mixlens.llm.work import saved, text_slices
from mixlens.sources.tables import read_table

LONGEST = 5               # words of a phrase
LEAST = 100               # occurrences of a phrase
TOP = 2_000               # phrases reported for a language
OVERLAP = LONGEST - 1
PERIOD = 16               # a chunk has about so many words before the overlap
BUCKETS = 64              # parts in which a language's phrases are ranked first
_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_GAPS = _BREAKS | np.isin(np.arange(256), list(b" \t"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts and ends, and the number of the piece it stands in.

    Pieces are what lies between punctuation marks or line breaks; neither
    words nor pieces cross texts.
    """
    inside = ~_GAPS[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    before, after = np.append(False, inside), np.append(inside, False)
    starts = np.flatnonzero(after & (~before | border))
    ends = np.flatnonzero(before & (~after | border))
    pieces = np.cumsum(border[:-1] + _BREAKS[data].astype(np.int64)) if len(data) else np.zeros(0, np.int64)
    # A text that begins with a break counts two borders there, which does no harm.
    return starts, ends, pieces[starts]


def chunks(words: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end (exclusive), and whether the piece ends there, of each chunk of the hashed words."""
    n = len(words)
    first = np.append(True, pieces[1:] != pieces[:-1])[:n]
    opening = words[:max(n - OVERLAP + 1, 0)]
    for k in range(1, OVERLAP):
        opening = joined(opening, words[k:len(opening) + k])
    cut = first.copy()
    whole = pieces[:len(opening)] == pieces[OVERLAP - 1:][:len(opening)]
    cut[:len(opening)] |= whole & (opening % np.uint64(PERIOD) == 0)
    starts = np.flatnonzero(cut)
    following = np.append(starts[1:], n)
    last = np.append(first, True)[following]
    return starts, np.where(last, following, following + OVERLAP), last


def dictionary(docs: DataFrame) -> DataFrame:
    """The distinct chunks of the texts and how often each occurs: lang, chunk, last, n.

    ``docs`` has lang and text; a null lang is ``und``, a null text is empty.
    A-Z are in lower case. Repeated rows count each time.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, limit=1 << 22):
            data = _LOWER[data]
            starts, ends, pieces = words_of(data, offsets)
            if not len(starts):
                continue
            sums = prefix_hashes(data)
            begin, end, last = chunks(stretch_hashes(sums, starts, ends), pieces)
            begin, end = starts[begin], ends[end - 1]
            langs = rows.column("lang").dictionary_encode()
            lang = langs.indices.to_numpy()[np.searchsorted(offsets, begin, side="right") - 1]
            key = joined(stretch_hashes(sums, begin, end), (2 * lang + last).astype(np.uint64))
            _, n, example = summed(key, np.ones(len(key), np.int64))
            raw = data.tobytes()
            text = [raw[a:b] for a, b in zip(begin[example].tolist(), end[example].tolist())]
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(lang[example])), pa.array(text, pa.binary()).cast(pa.string()),
                 pa.array(last[example]), pa.array(n)], ["lang", "chunk", "last", "n"])

    return (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
            .mapInArrow(parsed, "lang string, chunk string, last boolean, n long")
            .groupBy("lang", "chunk", "last").agg(F.sum("n").alias("n")))


def _read(batches: Iterator[pa.RecordBatch], size: int = 1 << 16) -> Iterator[tuple[np.ndarray, ...]]:
    """The dictionary's words, many chunks at a time.

    Yields for each word its key, how many words of the chunk follow it, its
    weight if a phrase may begin with it here (else 0), and its text's place:
    (keys, rest, weight, starts, ends, data, langs).
    """

    def tables() -> Iterator[pa.Table]:
        gathered: list[pa.RecordBatch] = []
        for batch in batches:
            gathered.append(batch)
            if sum(b.num_rows for b in gathered) >= size:
                yield pa.Table.from_batches(gathered)
                gathered = []
        if gathered:
            yield pa.Table.from_batches(gathered)

    for table in tables():
        for rows, data, offsets in text_slices(iter(table.combine_chunks().to_batches()), "chunk", 1 << 24):
            starts, ends, _ = words_of(data, offsets)
            chunk = np.searchsorted(offsets, starts, side="right") - 1
            rest = np.searchsorted(chunk, chunk, side="right") - np.arange(len(chunk)) - 1
            n, last = rows.column("n").to_numpy(), rows.column("last").to_numpy(zero_copy_only=False)
            weight = np.where(last[chunk] | (rest >= OVERLAP), n[chunk], 0)
            langs = rows.column("lang").dictionary_encode()
            names = [lang.encode() for lang in langs.dictionary.to_pylist()]
            name_ends = np.cumsum([0, *map(len, names)])
            own = stretch_hashes(prefix_hashes(np.frombuffer(b"".join(names), np.uint8)), name_ends[:-1], name_ends[1:])
            keys = joined(own[langs.indices.to_numpy()[chunk]], stretch_hashes(prefix_hashes(data), starts, ends))
            yield keys, rest, weight, starts, ends, data, rows.column("lang").take(pa.array(chunk))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for keys, _, weight, starts, ends, data, langs in _read(batches):
        keys, n, example = summed(keys, weight)
        raw = data.tobytes()
        words = [raw[a:b] for a, b in zip(starts[example].tolist(), ends[example].tolist())]
        yield pa.RecordBatch.from_arrays(
            [langs.take(pa.array(example)), pa.array(words, pa.binary()).cast(pa.string()), pa.array(keys.view(np.int64)),
             pa.array(n)], ["lang", "word", "key", "n"])


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for keys, rest, weight, *_ in _read(batches):
        at = np.flatnonzero((rest > 0) & (weight > 0))
        yield joined(keys[at], keys[at + 1]), weight[at]


def _phrases_in(batches: Iterator[pa.RecordBatch], frequent: KeyFilter) -> Iterator[tuple[np.ndarray, ...]]:
    """Key, key without the last word, last word, length and weight of each phrase of frequent pairs."""
    for keys, rest, weight, *_ in _read(batches):
        at = np.flatnonzero(rest > 0)
        follows = np.zeros(len(keys), bool)     # whether the word and the next one are a frequent pair
        follows[at] = frequent.passes(joined(keys[at], keys[at + 1]))
        at = np.flatnonzero(weight > 0)
        phrase = keys[at]
        for length in range(2, LONGEST + 1):
            longer = (rest[at] >= length - 1) & follows[np.minimum(at + length - 2, len(keys) - 1)]
            at, before = at[longer], phrase[longer]
            word = keys[at + length - 1]
            phrase = joined(before, word)
            yield phrase, before, word, np.full(len(at), length, np.int8), weight[at]


def phrase_counts(parse: DataFrame, frequent: KeyFilter, total: int, least: int) -> DataFrame:
    """The phrases of at least ``least`` occurrences: key, before, word, length, n.

    Tasks add up their own phrases and send them packed, dealt by their keys'
    first bits, so each part is added up in one task of bounded size.
    """
    first = part_bits(total)
    kinds = {"key": np.uint64, "before": np.uint64, "word": np.uint64, "length": np.int8, "n": np.int64}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, *others, weight in gathered(_phrases_in(batches, frequent)):
            key, n, example = summed(key, weight)
            before, word, length = (x[example] for x in others)
            yield packed(key >> np.uint64(64 - first), key=key, before=before, word=word, length=length, n=n)

    def added(part: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        key, before, word, length, n = unpacked(rows, **kinds)
        key, n, example = summed(key, n)
        often = n >= least
        example = example[often]
        return pa.table([*(pa.array(x.view(np.int64)) for x in (key[often], before[example], word[example])),
                         pa.array(length[example], pa.int64()), pa.array(n[often])], [*kinds])

    return (parse.mapInArrow(counted, "part int, " + ", ".join(f"{c} binary" for c in kinds))
            .groupBy("part").applyInArrow(added, ", ".join(f"{c} long" for c in kinds)))


def frequent_phrases(docs: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """The phrases of at least ``least`` occurrences, single words included, and each language's number of words.

    Returns (lang, words, n) with the phrase's words as an array, and (lang, total).
    """
    parse = saved(dictionary(docs), "dictionary")
    words = saved(parse.mapInArrow(_word_counts, "lang string, word string, key long, n long")
                  .groupBy("lang", "word", "key").agg(F.sum("n").alias("n")), "words")
    totals = saved(words.groupBy("lang").agg(F.sum("n").alias("total")), "totals")
    total = int(totals.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0])
    pairs = frequent_keys(parse, _pairs, total, min(least, 255))
    counts = saved(phrase_counts(parse, pairs, total, least), "counts")

    # The texts follow from those of the phrase without its last word, which is at least as frequent.
    found = [saved(words.filter(F.col("n") >= least).select("key", "lang", F.array("word").alias("words"), "n"), "phrases")]
    ending = found[0].select(F.col("key").alias("word"), F.col("words").alias("ending"))
    for length in range(2, LONGEST + 1):
        before = found[-1].select(F.col("key").alias("before"), "lang", "words")
        found.append(saved(counts.filter(F.col("length") == length).join(before, "before").join(ending, "word")
                           .select("key", "lang", F.concat("words", "ending").alias("words"), "n"), "phrases"))
    return reduce(DataFrame.unionAll, found).select("lang", "words", "n"), totals


def scored_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """The phrases of two words or more that keep together: lang, phrase, a, l, r, n, score.

    A phrase scores 1000 times the ratio of its count (a) to the one expected
    if its two parts (l, r) met by chance among n words, rounded down, at the
    cut where that is least, the first of equal ones. Phrases that only ever
    occur inside one longer phrase of the list are left out. All arithmetic is
    on whole decimals, since the products can pass 64 bits.
    """
    text = lambda words: F.array_join(words, " ")
    counts = saved(phrases.select("lang", text("words").alias("phrase"), "words", "n"), "phrases")
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    longer = counts.filter(F.size("words") > 1)
    cuts = (longer.select("lang", "phrase", "words", F.col("n").alias("a"),
                          F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .withColumn("left", text(F.slice("words", F.lit(1), F.col("k"))))
            .withColumn("right", text(F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))))
            .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang"))
    whole = lambda c: f"cast({c} as decimal(18, 0))"
    score = F.expr(f"cast(1000 * {whole('a')} * {whole('total')} as decimal(38, 0)) div ({whole('l')} * {whole('r')})")
    best = (cuts.withColumn("score", score).groupBy("lang", "phrase")
            .agg(F.first("a").alias("a"), F.first("total").alias("n"), F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    # An occurrence of a longer phrase is one of each phrase inside it. So if any longer phrase is as
    # frequent, one that is longer by a single word is.
    inner = F.explode(F.array(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1)))
    covered = (longer.filter(F.size("words") > 2).select("lang", inner.alias("inner"), F.col("n").alias("a"))
               .select("lang", text("inner").alias("phrase"), "a").distinct())
    return (best.join(covered, ["lang", "phrase", "a"], "left_anti")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def top_phrases(scored: DataFrame, top: int = TOP) -> DataFrame:
    """The first ``top`` phrases of each language by score, then count, then text, with their rank.

    Each language is ranked in parts first, so one task sees a bounded number
    of phrases however many there are.
    """
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    bucket = F.pmod(F.xxhash64("phrase"), F.lit(BUCKETS))
    return (scored.withColumn("bucket", bucket)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "bucket").orderBy(*order)))
            .filter(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of the stored documents."""
    return top_phrases(scored_phrases(*frequent_phrases(read_table(spark, data_dir, "documents"))))

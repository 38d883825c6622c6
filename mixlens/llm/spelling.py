"""Groups spelling variants by a bit-sliced position index.

Words within one edit of each other share their first or their last three
letters if both have at least six. So the vocabulary is dealt into groups by
those, and a large group into blocks. A block's index has, for each position
and letter, a bit set of the words that have the letter there. A word is looked
up by reading it once: all words of the block that agree with it so far, and
those that differ by one edit so far, are followed together as bit sets, 64
words at a time. Words of one length are looked up side by side.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.llm.work import saved, text_slices
from mixlens.sources.tables import read_table

RUN = re.compile("[a-zÀ-ÿ]+")   # after A-Z were lower-cased
MIN_LETTERS = 6
MIN_COUNT = 5
TIMES = 5             # a variant's form occurs at least so many times as often
DROP_ONE_IN = 199     # share of runs that lose a letter
SHARED = 3            # letters that two near words share at their beginning or end
GROUP = 1 << 12       # words of a group on average
BLOCK = 1 << 14       # words of a block's index, and words looked up in one task
TOGETHER = 1 << 9     # words looked up side by side


def word_counts(docs: DataFrame) -> DataFrame:
    """The words of at least MIN_LETTERS letters and MIN_COUNT occurrences: word, n.

    Words are the texts' runs of letters with A-Z in lower case. Of about one
    run in 199, chosen by a hash of document and run, a letter is left out, so
    every frequent word also has misspelt forms. Null and empty texts have no
    words; repeated rows count each time. Each task adds up its own words first.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, limit=1 << 24):
            counts: Counter[str] = Counter()
            raw = data.tobytes().lower()      # of bytes, only A-Z change
            for doc_id, a, b in zip(rows.column("doc_id").to_pylist(), offsets.tolist(), offsets[1:].tolist()):
                start = zlib.crc32(f"{doc_id}:".encode())
                runs = Counter(RUN.findall(raw[a:b].decode()))
                for run in [run for run in runs if zlib.crc32(run.encode(), start) % DROP_ONE_IN == 0]:
                    at = zlib.crc32(run.encode(), start) % len(run)
                    counts[run[:at] + run[at + 1:]] += runs.pop(run)
                counts.update(runs)
            kept = [word for word in counts if len(word) >= MIN_LETTERS]
            yield pa.RecordBatch.from_arrays(
                [pa.array(kept, pa.string()), pa.array([counts[word] for word in kept], pa.int64())], ["word", "n"])

    return (docs.select("doc_id", "text").mapInArrow(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT))


class PositionIndex:
    """Bit sets over a list of words: which have a letter at a position, and which have a length."""

    def __init__(self, words: list[str]):
        self.size = -(-len(words) // 64)
        letters, lengths = code_points(words)
        owner = np.repeat(np.arange(len(words)), lengths)
        position = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.keys, row = np.unique(position << 32 | letters, return_inverse=True)
        self.rows = self.bits(row, owner, len(self.keys) + 1)   # the last row is empty
        self.of_length = self.bits(lengths, np.arange(len(words)), int(lengths.max(initial=0)) + 2)

    def bits(self, row: np.ndarray, member: np.ndarray, rows: int) -> np.ndarray:
        """One bit set a row, with the given members."""
        out = np.zeros((rows, 8 * self.size), np.uint8)
        np.bitwise_or.at(out, (row, member >> 3), (1 << (member & 7)).astype(np.uint8))
        return out.view(np.uint64)

    def _at(self, position: int, letters: np.ndarray) -> np.ndarray:
        keys = position << 32 | letters
        row = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.rows[np.where(self.keys[row] == keys, row, len(self.keys))]

    def _of_length(self, n: int) -> np.ndarray:
        return self.of_length[n if n < len(self.of_length) else -1]

    def near(self, words: np.ndarray) -> np.ndarray:
        """The indexed words one insertion, deletion or replacement away, as a bit set for each word.

        ``words`` has the letters of words of one length, a word a row.
        ``same`` has the indexed words that agree with all letters read so far.
        One with an error is followed in step after a replaced letter, one
        position on after an inserted one, and one position back after a
        deleted one. A word can be reached in several of these ways, such as
        "aab" from "ab"; its length tells which counts.
        """
        same = np.full((len(words), self.size), ~np.uint64(0))
        replaced, inserted, deleted = (np.zeros_like(same) for _ in range(3))
        n = words.shape[1]
        here = self._at(0, words[:, 0])
        for k in range(n):
            inserted = (inserted | same) & self._at(k + 1, words[:, k])
            deleted = (deleted & self._at(k - 1, words[:, k]) if k else deleted) | same
            replaced = replaced & here | same & ~here
            same &= here
            if k + 1 < n:
                here = self._at(k + 1, words[:, k + 1])
        return (replaced & self._of_length(n) | (inserted | same) & self._of_length(n + 1)
                | deleted & self._of_length(n - 1))


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words' letters end to end, and how many each has."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    return letters, np.fromiter(map(len, words), np.int64, len(words))


def _looked_up(rows: pa.Table) -> pa.Table:
    """What the rows' queries find among their indexed words: word, n_near, form_n, form."""
    rows = rows.sort_by([("n", "descending"), ("word", "ascending")])   # the first near word is then the best
    indexed, queries = rows.filter(pc.invert(rows["query"])), rows.filter(rows["query"])
    none = pa.table([pa.array([], pa.string()), *2 * [pa.array([], pa.int64())], pa.array([], pa.string())],
                    ["word", "n_near", "form_n", "form"])
    if not indexed.num_rows:
        return none
    index = PositionIndex(indexed["word"].to_pylist())
    # What shares its beginning too is left to the groups by beginning.
    starts, own_start = (x["start"].to_numpy() for x in (indexed, queries))
    groups, row = np.unique(starts, return_inverse=True)
    alike = index.bits(row, np.arange(len(starts)), len(groups) + 1)
    words = queries["word"].to_pylist()
    letters, lengths = code_points(words)
    first = np.cumsum(lengths) - lengths
    out = []
    for n in np.unique(lengths).tolist():
        same_length = np.flatnonzero(lengths == n)
        for at in np.split(same_length, range(TOGETHER, len(same_length), TOGETHER)):
            found = index.near(letters[first[at][:, None] + np.arange(n)])
            if rows["side"][0].as_py() == "end":
                row = np.minimum(np.searchsorted(groups, own_start[at]), len(groups) - 1)
                found &= ~alike[np.where(groups[row] == own_start[at], row, len(groups))]
            counts = np.bitwise_count(found).sum(axis=1, dtype=np.int64)
            at, found, counts = at[counts > 0], found[counts > 0], counts[counts > 0]
            place = np.argmax(found != 0, axis=1)
            lowest = found[np.arange(len(at)), place]
            lowest = np.bitwise_count((lowest & -lowest) - np.uint64(1))
            form = indexed.take(pa.array(64 * place + lowest))
            out.append(pa.table([queries["word"].take(pa.array(at)), pa.array(counts), form["n"], form["word"]],
                                ["word", "n_near", "form_n", "form"]))
    return pa.concat_tables([none, *out])


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near words: n_near, and the most frequent of them with its count (form, form_n).

    ``words`` is a stored table of distinct words of at least MIN_LETTERS
    letters and their counts. A group is all words whose beginnings, or ends,
    share a hash value. One with a very common ending is cut into blocks, and
    each block's words are looked up in each block's index.
    """
    groups = max(1, words.count() // GROUP)
    hashed = lambda letters: F.pmod(F.xxhash64(letters), F.lit(groups))
    start, end = hashed(F.substring("word", 1, SHARED)), hashed(F.expr(f"right(word, {SHARED})"))
    sides = F.explode(F.array(F.struct(F.lit("start").alias("side"), start.alias("key")),
                              F.struct(F.lit("end").alias("side"), end.alias("key"))))
    placed = words.select("word", "n", start.alias("start"), sides.alias("s")).select("word", "n", "start", "s.*")
    sizes = saved(placed.groupBy("side", "key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "groups")
    placed = placed.join(sizes, ["side", "key"])
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    columns = "side", "key", "start", "word", "n"
    indexed = placed.select(*columns, own.alias("block"), every.alias("run"), F.lit(False).alias("query"))
    queries = placed.select(*columns, every.alias("block"), own.alias("run"), F.lit(True).alias("query"))
    found = (indexed.unionAll(queries).groupBy("side", "key", "block", "run")
             .applyInArrow(_looked_up, "word string, n_near long, form_n long, form string"))
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("form")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", (-F.col("best.n")).alias("form_n"), F.col("best.form").alias("form")))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each row of (word, form): where the chain of forms ends.

    Each round joins every word to what its present root leads to, which
    doubles the distance; a form is several times as frequent as its word, so
    few rounds are needed and no chain comes back to itself.
    """
    reached = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(reached.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        reached = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return reached


def group_variants(words: DataFrame) -> DataFrame:
    """Each word of (word, n) with its spelling group: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent near word if it occurs at least TIMES times
    as often (of equal counts the first by code points), else null; ``root``
    is where the forms lead, the word itself without one. Words that are null
    or too short for the index have no place in ``words``.
    """
    near = saved(words.join(near_words(words), "word", "left"), "near")
    near = near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                       F.when(F.col("form_n") >= TIMES * F.col("n"), F.struct("form", "form_n")).alias("f"))
    near = near.select("word", "n", "n_near", "f.form", "f.form_n")
    return (near.join(roots(near.filter("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of all documents, grouped with their frequent spellings."""
    return group_variants(saved(word_counts(read_table(spark, data_dir, "documents")), "words"))

"""Toxic text by misspelling-tolerant lexicon matching.

A lexicon of abusive terms is learnt from labelled texts. Its trie is
intersected with Levenshtein automata of distance one: a state is a set of
(trie node, edits so far), made only when some text reaches it and kept in a
transition table, so all words of a batch are matched together by table
look-ups. What is found is weighed by context: terms close between quotation
marks count apart from the rest, and the densest window of a text tells abuse
from a passing mention. Logistic regression turns these measures into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.llm.labelled import fit_evidence, labelled_sample, logistic
from mixlens.llm.work import kept_in_worker, release_memory
from mixlens.sources.tables import read_table

FUZZY_LETTERS = 5      # from this length on, one edit is allowed
WINDOW_WORDS = 50      # context window of the densest passage
QUOTE_REACH = 60       # a term is quoted if marks lie this near on both sides, in characters
QUOTES = "\"“”„«»‹›"
SLICE_CHARS = 1 << 20
NOTHING_KNOWN = -10.0  # log odds of any text if there are no labels
SCORED_ROWS = 500      # texts held as Python strings at a time


@lru_cache(maxsize=1)
def _word_characters() -> np.ndarray:
    """For each code point up to U+FFFF: 1 if letter or digit, else 0; later ones share the last entry."""
    return np.fromiter((chr(c).isalnum() for c in range(1 << 16)), np.int32, 1 << 16)


class LexiconAutomaton:
    """Finds the words within one edit of a lexicon term."""

    def __init__(self, terms: tuple[str, ...]):
        self.lengths = [len(t) for t in terms]
        letters = sorted({c for t in terms for c in t if ord(c) < 0xFFFF})
        self.classes = _word_characters().copy()  # 0 ends words, 1 is any letter outside the lexicon
        for k, c in enumerate(letters):
            self.classes[ord(c)] = k + 2
        self.children: list[dict[int, int]] = [{}]
        self.term_at: dict[int, int] = {}
        for k, term in enumerate(terms):
            node = 0
            for c in term:
                c = int(self.classes[min(ord(c), 0xFFFF)])
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                node = self.children[node][c]
            self.term_at[node] = k
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.table = np.full((1024, len(letters) + 2), -1, np.int32)
        self.term = np.full(1024, -1, np.int32)
        self.edits = np.zeros(1024, np.int8)
        self._state(frozenset())  # state 0 is dead
        self.start = self._state(self._closed({(0, 0)}))

    def _closed(self, found: set) -> frozenset:
        """With terms' letters that the word may lack; a node reached without edit needs no second entry."""
        found |= {(child, 1) for node, edits in found if not edits for child in self.children[node].values()}
        return frozenset(x for x in found if not x[1] or (x[0], 0) not in found)

    def _state(self, members: frozenset) -> int:
        if members in self.states:
            return self.states[members]
        number = self.states[members] = len(self.members)
        self.members.append(members)
        if number == len(self.table):
            self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
            self.term = np.concatenate([self.term, np.full_like(self.term, -1)])
            self.edits = np.concatenate([self.edits, np.zeros_like(self.edits)])
        ends = sorted((edits, self.term_at[node]) for node, edits in members if node in self.term_at
                      and (not edits or self.lengths[self.term_at[node]] >= FUZZY_LETTERS))
        if ends:
            self.edits[number], self.term[number] = ends[0]
        return number

    def _step(self, state: int, letter: int) -> int:
        found = set()
        for node, edits in self.members[state]:
            if letter in self.children[node]:
                found.add((self.children[node][letter], edits))
            if not edits:
                found.add((node, 1))
                found.update((child, 1) for child in self.children[node].values())
        return self._state(self._closed(found))

    def match(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """(word number, term, edits) of each matching word; letters are character classes."""
        alive, state = np.arange(len(starts)), np.full(len(starts), self.start, np.int32)
        found = []
        offset = 0
        while len(alive):
            letter = letters[starts[alive] + offset]
            following = self.table[state, letter]
            if (missing := following < 0).any():
                for s, c in set(zip(state[missing].tolist(), letter[missing].tolist())):
                    to = self._step(s, c)
                    self.table[s, c] = to
                following = self.table[state, letter]
            offset += 1
            keep = following > 0
            alive, state = alive[keep], following[keep]
            over = ends[alive] - starts[alive] == offset
            if over.any():
                hit = over & (self.term[state] >= 0)
                found.append((alive[hit], self.term[state[hit]], self.edits[state[hit]]))
                alive, state = alive[~over], state[~over]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int8)
        words, terms, edits = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(words, kind="stable")
        return words[order], terms[order], edits[order]


@kept_in_worker
def _automaton(terms: tuple[str, ...]) -> LexiconAutomaton:
    return LexiconAutomaton(terms)


@dataclass(frozen=True)
class ToxicityModel:
    terms: tuple[str, ...]
    weights: tuple[float, ...]
    beta: tuple[float, ...]


def _slices(texts: list[str]) -> Iterator[list[str]]:
    run, size = [], 0
    for text in texts:
        run.append(text.lower())
        size += len(text)
        if size >= SLICE_CHARS:
            yield run
            run, size = [], 0
    if run:
        yield run


def lexicon_features(texts: list[str], terms: tuple[str, ...], weights: tuple[float, ...]) -> np.ndarray:
    """Per text: evidence of exact, misspelt and quoted terms, of its densest window, and per word."""
    automaton, weight = _automaton(terms), np.array(weights or (0.0,))
    out = [np.zeros((0, 5))]
    for run in _slices(texts):
        codes = np.frombuffer("\n".join(run).encode("utf-32-le", "surrogatepass") + b"\n\0\0\0", np.uint32)
        letters = automaton.classes[np.minimum(codes, 0xFFFF)]
        edges = np.flatnonzero(np.diff((letters > 0).astype(np.int8), prepend=0))
        starts, ends = edges[::2], edges[1::2]
        lengths = np.fromiter((len(t) + 1 for t in run), np.int64, len(run))
        text_ends = np.cumsum(lengths)
        words, term, edits = automaton.match(letters, starts, ends)
        quotes = np.flatnonzero(np.isin(codes, [ord(q) for q in QUOTES])) if len(words) else np.zeros(0, int)
        marks = np.concatenate([[-QUOTE_REACH * 2], quotes, [len(codes) + QUOTE_REACH * 2]])
        text_of = np.searchsorted(text_ends, starts[words], side="right")
        before = np.maximum(marks[np.searchsorted(marks, starts[words]) - 1], -QUOTE_REACH * 2)
        after = marks[np.searchsorted(marks, ends[words])]
        quoted = ((starts[words] - before <= QUOTE_REACH) & (after - ends[words] <= QUOTE_REACH)
                  & (before >= text_ends[text_of] - lengths[text_of]) & (after < text_ends[text_of]))
        value = weight[term]
        sums = [np.bincount(text_of, value * kind, len(run))
                for kind in (~quoted & (edits == 0), ~quoted & (edits > 0), quoted)]
        open_value = np.concatenate([[0.0], np.cumsum(value * ~quoted)])
        window_end = np.minimum(np.searchsorted(words, words + WINDOW_WORDS),
                                np.searchsorted(text_of, text_of, side="right"))
        densest = np.zeros(len(run))
        np.maximum.at(densest, text_of, open_value[window_end] - open_value[:-1])
        n_words = np.diff(np.searchsorted(starts, np.concatenate([[0], text_ends])))
        share = 100 * (sums[0] + sums[1]) / (n_words + 20)
        out.append(np.log1p(np.column_stack([*sums, densest, share])))
    return np.concatenate(out)


def learn_lexicon(sample: DataFrame) -> tuple[tuple[str, ...], tuple[float, ...]]:
    """The words that tell toxic texts from others, with their log odds ratios.

    A word's share of toxic and of other texts is compared; it becomes a term
    if its odds are at least eight times higher in toxic texts, by over 3.2
    standard errors. Every such word is one; the bounded sample bounds their
    number.
    """
    totals = sample.agg(F.coalesce(F.sum("label"), F.lit(0)).alias("toxic"), F.count("*").alias("all")).first()
    toxic, clean = float(totals["toxic"]), float(totals["all"] - totals["toxic"])
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    a, b = F.col("in_toxic") + 0.5, F.col("in_clean") + 0.5
    odds = F.log(a / (toxic + 1 - a)) - F.log(b / (clean + 1 - b))
    rows = (sample.select(F.explode(words).alias("word"), "label")
            .groupBy("word").agg(F.sum("label").alias("in_toxic"), F.sum(1 - F.col("label")).alias("in_clean"))
            .select("word", odds.alias("odds"), (odds / F.sqrt(1 / a + 1 / b)).alias("strength"))
            .filter((F.col("strength") > 3.2) & (F.col("odds") >= float(np.log(8))))
            .orderBy(F.desc("strength"), "word").collect())
    return tuple(r.word for r in rows), tuple(float(r.odds) for r in rows)


def train(sample: DataFrame) -> ToxicityModel:
    """Fit on (text, label, part) rows; label 1 is toxic text. Without any labels nothing is known to be toxic."""
    terms, weights = learn_lexicon(sample.filter("part < 2"))

    def measured(batches):
        for batch in batches:
            x = lexicon_features(batch.column("text").to_pylist(), terms, weights)
            yield pa.RecordBatch.from_arrays([*(pa.array(x[:, k]) for k in range(5)), batch.column("label")],
                                             [*"abcde", "label"])

    rows = (sample.filter("part = 2")
            .mapInArrow(measured, "a double, b double, c double, d double, e double, label int")
            .orderBy(*"abcde", "label").toPandas())
    if not len(rows):
        return ToxicityModel(terms, weights, (NOTHING_KNOWN, *5 * (0.0,)))
    return ToxicityModel(terms, weights, fit_evidence(rows[[*"abcde"]].to_numpy(float), rows["label"].to_numpy(float)))


def toxicity_score(model: ToxicityModel):
    """A column function from text to the probability that it is toxic; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = (texts.slice(k, SCORED_ROWS) for k in range(0, len(texts), SCORED_ROWS))
        scores = np.concatenate([np.zeros(0), *(
            logistic(lexicon_features([t or "" for t in part.to_pylist()], model.terms, model.weights), model.beta)
            for part in parts)])
        release_memory()
        return pa.array(scores)

    return score.asNondeterministic()  # keeps the optimiser from evaluating it more than once a row


def documents_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The model learnt from the stored documents' labels, without the held-out quarter."""
    training = F.crc32(F.col("doc_id").cast("string")) % 4 != 2
    return train(labelled_sample(read_table(spark, data_dir, "documents"),
                                 read_table(spark, data_dir, "labels"), "toxic", training))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score; a score of 0.3 or more predicts toxic text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return (docs.select("doc_id", held_out.alias("held_out"),
                        toxicity_score(documents_model(spark, data_dir))("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))

"""Byte-level BPE by a pair occurrence index.

The distinct pieces of a run of texts are laid end to end as one chain of
symbols. An index lists, for each pair of neighbours that can be merged, all
places where it occurs. The merges are then applied in the order of their
ranks, each at all its places at once; a merge only changes the pairs beside
it, whose new places are added to the index. So the cost follows the number of
merges made, however long a piece is.

The vocabulary is a tokenizer file in JSON with a byte-level BPE model. Its
added tokens are cut out of a text before it is split into pieces.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from mixlens.llm.work import kept_in_worker, text_slices
from mixlens.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
# How byte-level tokenizers of this kind split a text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RUN_BYTES = 1 << 24      # text whose new pieces are merged together
MAX_KNOWN = 400_000      # pieces remembered from earlier runs; beyond, they are forgotten and encoded anew
BLOCK_ROWS = 500         # texts that leave a task together
GONE, EDGE = -1, -2      # a symbol merged into the one before it; the border between two pieces


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary: token bytes by id, merges in rank order, and added tokens' texts."""

    tokens: tuple[tuple[int, bytes], ...]
    merges: tuple[tuple[int, int, int], ...]    # left id, right id, merged id
    added: tuple[tuple[str, int], ...]


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write the 256 byte values.

    Printable Latin-1 characters stand for themselves, the other bytes in turn
    for the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def load_vocabulary(path: str) -> Vocabulary:
    """Reads a tokenizer file on the driver; the vocabulary travels with the tasks.

    Refuses files whose merges are not in the order they were learnt in, since
    a rank could then become active again after it was applied.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters, ids = byte_letters(), content["model"]["vocab"]
    merges, made = [], {letter: -1 for letter in letters}
    for rank, pair in enumerate(content["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        if left not in made or right not in made:
            raise ValueError(f"merge {rank} uses a token that no earlier merge makes")
        made.setdefault(left + right, rank)
        merges.append((ids[left], ids[right], ids[left + right]))
    tokens = tuple((number, bytes(letters[c] for c in token)) for token, number in ids.items())
    added = tuple((token["content"], token["id"]) for token in content.get("added_tokens", []))
    return Vocabulary(tokens, tuple(merges), added)


class PairIndexBpe:
    """Encodes texts to ids and decodes ids to text."""

    def __init__(self, vocabulary: Vocabulary):
        self.merges = vocabulary.merges
        self.size = 1 + max(number for number, _ in vocabulary.tokens)
        pairs = np.array([left * self.size + right for left, right, _ in self.merges] or [-1], np.int64)
        self.pairs, self.ranks = np.unique(pairs, return_index=True)
        self.token_bytes = dict(vocabulary.tokens) | {number: text.encode() for text, number in vocabulary.added}
        self.byte_ids = np.zeros(256, np.int64)
        for number, token in vocabulary.tokens:
            if len(token) == 1:
                self.byte_ids[token[0]] = number
        self.pieces_of = regex.compile(SPLIT_PATTERN).findall
        self.added = dict(vocabulary.added)
        longest_first = sorted(self.added, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")").split if self.added else None
        self._forget()

    def _forget(self) -> None:
        """Empties the table of known pieces: each one's number, and by number where its ids begin in ``ids``."""
        self.known = {text: k for k, text in enumerate(self.added)}
        self.ids = np.array([*self.added.values()], np.int32)
        self.starts = np.arange(len(self.added) + 1)

    def _listed(self, at: np.ndarray, pairs: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """The places of each rank among the given pairs that begin at ``at``."""
        found = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        there = self.pairs[found] == pairs
        ranks, at = self.ranks[found[there]], at[there]
        order = np.argsort(ranks, kind="stable")
        ranks, at = ranks[order], at[order]
        cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        return [(rank, at[a:b]) for rank, a, b in zip(ranks[cuts].tolist(), cuts, [*cuts[1:], len(at)])]

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and how many each piece has."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbols = np.full(lengths.sum() + len(pieces) + 1, EDGE)
        inside = np.ones(len(symbols), bool)
        inside[np.cumsum([0, *(lengths + 1)])] = False
        symbols[inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        following, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        places = {rank: [at] for rank, at in self._listed(
            np.arange(len(symbols) - 1), self._pairs(symbols[:-1], symbols[1:]))}
        active = list(places)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank]
            at = places.pop(rank)
            at = np.unique(np.concatenate(at)) if len(at) > 1 else at[0]
            at = at[(symbols[at] == left) & (symbols[following[at]] == right)]  # others were taken by earlier merges
            if left == right and len(at) > 1:
                # Of overlapping pairs ("aaa") every other one is merged, from the first on.
                begins = np.flatnonzero(np.append(True, following[at[:-1]] != at[1:]))
                place = np.arange(len(at))
                at = at[(place - begins[np.searchsorted(begins, place, side="right") - 1]) % 2 == 0]
            gone = following[at]
            after = following[gone]
            symbols[at], symbols[gone] = merged, GONE
            following[at], before[after] = after, at
            beside = np.concatenate([before[at], at])
            for found, new in self._listed(beside, self._pairs(symbols[beside], symbols[following[beside]])):
                if found not in places:
                    places[found] = []
                    heapq.heappush(active, found)
                places[found].append(new)
        left_over = symbols[symbols != GONE]
        return left_over[left_over != EDGE].astype(np.int32), np.diff(np.flatnonzero(left_over == EDGE)) - 1

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Each pair as one number; a pair with an edge is none of the vocabulary's."""
        return np.where((left < 0) | (right < 0), -2, left * self.size + right)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; all pieces not met lately are merged together, each of them once."""
        if len(self.known) > MAX_KNOWN:
            self._forget()
        first_new, numbers, known = len(self.known), [], self.known
        for text in texts:
            pieces = self._pieces(text)
            for piece in set(pieces).difference(known):
                known[piece] = len(known)
            numbers.append(np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces)))
        if len(known) > first_new:
            ids, counts = self.merge([piece.encode() for piece in [*known][first_new:]])
            self.ids = np.concatenate([self.ids, ids])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
        return [self._ids_of(pieces) for pieces in numbers]

    def _ids_of(self, pieces: np.ndarray) -> np.ndarray:
        starts = self.starts[pieces]
        counts = self.starts[pieces + 1] - starts
        return self.ids[np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)]

    def _pieces(self, text: str) -> list[str]:
        if not any(token in text for token in self.added):
            return self.pieces_of(text)
        return [piece for part in self.cut(text) for piece in ([part] if part in self.added else self.pieces_of(part))]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@kept_in_worker
def _coder(vocabulary: Vocabulary) -> PairIndexBpe:
    return PairIndexBpe(vocabulary)


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id with each text's token ids and the text decoded from them (doc_id, ids, decoded).

    A null or empty text has no ids and decodes to an empty text. Repeated rows
    stay repeated; columns other than doc_id and text are not read.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(vocabulary)
        for rows, data, offsets in text_slices(batches, limit=RUN_BYTES):
            raw = data.tobytes()
            ids = coder.encode([raw[a:b].decode() for a, b in zip(offsets.tolist(), offsets[1:].tolist())])
            for row in range(0, len(ids), BLOCK_ROWS):
                block = ids[row:row + BLOCK_ROWS]
                ends = np.cumsum([0, *map(len, block)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").slice(row, len(block)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(block))),
                     pa.array(map(coder.decode, block), pa.string())], ["doc_id", "ids", "decoded"])

    docs = docs.select("doc_id", "text")
    schema = docs.select("doc_id").schema.add("ids", ArrayType(IntegerType())).add("decoded", StringType())
    return docs.mapInArrow(coded, schema)


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count and the digests of its ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    coded = encode_and_decode(read_table(spark, data_dir, "documents"), load_vocabulary(path))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))

"""Byte-level BPE as a lazily built finite-state transducer.

Encoding by merges has a useful property: the last token of every prefix of a
text follows from the last tokens of shorter prefixes, because a token may end
a prefix exactly if it and its predecessor would not be merged differently
side by side. The transducer reads a piece byte by byte and keeps only the
boundaries from which a token may still grow. When none but the present one is
left, the tokens up to it are certain and are emitted; at the latest, the end
of the piece settles them. States and moves are made when a text first needs
them and then looked up.

Decoding joins the tokens' bytes and passes them through an incremental UTF-8
decoder, so text can be emitted block by block without cutting characters.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from mixlens.llm.work import kept_in_worker, text_slices
from mixlens.sources.tables import read_table

# How texts are split before encoding; the pattern belongs to the vocabulary files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Beyond these sizes the tables are emptied and grow anew; results stay the same.
MAX_MOVES = 400_000
MAX_KNOWN = 100_000
MOVE_SLOTS = 1 << 20
SHORT = 64               # longer pieces are encoded one by one
RUN_CHARS = 1 << 18
DECODE_BLOCK = 1 << 16


class BpeTransducer:
    """Encodes pieces of bytes to token ids; ``ranks`` maps each token's bytes to its merge rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        # The beginnings of tokens, each by itself, so that all states share one object of each.
        self.growing = {text: text for text in {token[:k] for token in ranks for k in range(1, len(token))}}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.token_sizes = np.zeros(max(self.tokens) + 1, np.int64)
        self.token_sizes[list(self.lengths)] = list(self.lengths.values())
        self.halves: dict[int, tuple[int, int] | None] = {}
        self._clear()

    def _clear(self) -> None:
        self.fits: dict[tuple[int | None, int], bool] = {}
        # A state is the boundaries from which a token may still grow, the farthest first and the
        # present one last: for each, the bytes read since and the token that ends there.
        self.states: dict[tuple[tuple[bytes, int | None], ...], int] = {}
        self.parts: dict[tuple[bytes, int | None], tuple[bytes, int | None]] = {}  # shared by the states
        self.boundaries: list[tuple[tuple[bytes, int | None], ...]] = []
        # By 256 * state + byte: the next state, the last token of the text so far, and whether
        # the text is settled up to here.
        self.moves: dict[int, tuple[int, int, bool]] = {}
        self.start = self._state(((b"", None),))
        # The same moves as a hash table of arrays: key, next state, token. A later move takes over a shared slot.
        self.table = np.full((3, MOVE_SLOTS), -1, np.int64)

    def _state(self, boundaries: tuple[tuple[bytes, int | None], ...]) -> int:
        number = self.states.setdefault(boundaries, len(self.boundaries))
        if number == len(self.boundaries):
            self.boundaries.append(boundaries)
        return number

    def merged(self, text: bytes, until: int = 1) -> list[int]:
        """Encoding by the definition: merge the neighbours of lowest rank, until ``until`` parts are left."""
        parts = [text[k:k + 1] for k in range(len(text))]
        while len(parts) > until:
            best = min(range(len(parts) - 1), key=lambda k: self.ranks.get(parts[k] + parts[k + 1], 1 << 62))
            if parts[best] + parts[best + 1] not in self.ranks:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return [self.ranks[p] for p in parts]

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge completes this one; None for a single byte."""
        if token not in self.halves:
            self.halves[token] = tuple(self.merged(self.tokens[token], 2)) if self.lengths[token] > 1 else None
        return self.halves[token]

    def _fits(self, before: int | None, token: int) -> bool:
        """Whether the two stay as they are when encoded side by side.

        The merges that made them are undone from the last to the first. They
        stay apart if at no time the parts that meet at the boundary could have
        been merged sooner than the merge just undone; of equal ranks the left
        one comes first.
        """
        if before is None:
            return self.merged(self.tokens[token]) == [token]
        left, right, sooner = before, token, 1 << 62
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], 1 << 62) < sooner:
                return False
            left_halves, right_halves = self._halves(left), self._halves(right)
            if left_halves and (left > right or not right_halves):
                left, sooner = left_halves[1], left
            elif right_halves:
                right, sooner = right_halves[0], right + 1
            else:
                return True

    def _move(self, state: int, byte: int) -> tuple[int, int, bool]:
        token, growing = None, []
        for text, before in self.boundaries[state]:
            text += bytes((byte,))
            if token is None and (rank := self.ranks.get(text)) is not None:
                pair = (before, rank)
                if pair not in self.fits:
                    self.fits[pair] = self._fits(*pair)
                if self.fits[pair]:
                    token = rank
            if (shared := self.growing.get(text)) is not None:
                part = (shared, before)
                growing.append(self.parts.setdefault(part, part))
        found = self.moves[256 * state + byte] = self._state((*growing, (b"", token))), token, not growing
        return found

    def encode(self, piece: bytes) -> list[int]:
        if len(self.moves) > MAX_MOVES:
            self._clear()
        state, out, moves = self.start, [], self.moves
        last: list[int] = []  # the last token of each unsettled prefix
        for byte in piece:
            state, token, settled = moves.get(256 * state + byte) or self._move(state, byte)
            last.append(token)
            if settled:
                self._emit(last, out)
        self._emit(last, out)
        return out

    def _look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states and tokens of many moves."""
        slots = (keys * 0x9E3779B1 >> 7) % MOVE_SLOTS
        key, state, token = self.table[:, slots]
        if len(missing := np.flatnonzero(key != keys)):
            new, which = np.unique(keys[missing], return_inverse=True)
            found = np.array([(self.moves.get(k) or self._move(k >> 8, k & 255))[:2] for k in new.tolist()])
            state[missing], token[missing] = found[which].T
            self.table[:, slots[missing]] = keys[missing], state[missing], token[missing]
        return state, token

    def encode_many(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of many short pieces as int32 bytes; all pieces move on by one byte at a time."""
        if len(self.moves) > MAX_MOVES:
            self._clear()
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
        data = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64)
        last = np.zeros(len(data), np.int64)  # the last token of each prefix
        state = np.full(len(pieces), self.start)
        for k in range(int(sizes.max(initial=0))):
            active = int(np.searchsorted(-sizes, -k))  # pieces longer than k come first
            at = starts[:active] + k
            state[:active], last[at] = self._look_up(state[:active] * 256 + data[at])
        # Read the tokens off backwards, again for all pieces at once.
        piece, rest, found = np.arange(len(pieces)), sizes.copy(), []
        while len(piece := piece[rest[piece] > 0]):
            token = last[starts[piece] + rest[piece] - 1]
            rest[piece] -= self.token_sizes[token]
            found.append((piece, token))
        counts = np.zeros(len(pieces), np.int64)
        for piece, _ in found:
            counts[piece] += 1
        ends = np.cumsum(counts)
        ids = np.zeros(int(counts.sum()), "<i4")
        for back, (piece, token) in enumerate(found):
            ids[ends[piece] - 1 - back] = token
        raw, out = ids.tobytes(), [b""] * len(pieces)
        for place, start, end in zip(order.tolist(), (4 * (ends - counts)).tolist(), (4 * ends).tolist()):
            out[place] = raw[start:end]
        return out

    def _emit(self, last: list[int], out: list[int]) -> None:
        """Moves the tokens of the unsettled bytes to ``out``."""
        at, first = len(last), len(out)
        while at:
            out.insert(first, token := last[at - 1])
            at -= self.lengths[token]
        last.clear()


class ByteBpe:
    """Whole-text encoder and decoder."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = BpeTransducer(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.token_bytes = self.transducer.tokens.__getitem__
        self.known: dict[str, bytes] = {}  # ids of recent pieces, as int32 bytes

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; every piece not met lately goes through the transducer once."""
        out = []
        for run in _runs(texts):
            split = [self.split(text) for text in run]
            if len(self.known) > MAX_KNOWN:
                self.known.clear()
            new = [piece for piece in set().union(*split) if piece not in self.known]
            short = [piece for piece in new if len(piece) <= SHORT]
            self.known.update(zip(short, self.transducer.encode_many([piece.encode() for piece in short])))
            self.known.update((piece, array("i", self.transducer.encode(piece.encode())).tobytes())
                              for piece in new if len(piece) > SHORT)
            out += (np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<i4") for pieces in split)
        return out

    def decode_stream(self, blocks: Iterable[list[int]]) -> Iterator[str]:
        """Text of consecutive id blocks; a character cut by a block's end comes with the next one."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in blocks:
            yield decoder.decode(b"".join(map(self.token_bytes, ids)))
        yield decoder.decode(b"", final=True)

    def decode(self, ids: np.ndarray) -> str:
        return "".join(self.decode_stream(ids[k:k + DECODE_BLOCK].tolist() for k in range(0, len(ids), DECODE_BLOCK)))


def _runs(texts: list[str]) -> Iterator[list[str]]:
    """The texts in runs of about RUN_CHARS characters."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= RUN_CHARS:
            yield run
            run, size = [], 0
    if run:
        yield run


@kept_in_worker
def _bpe(tokens: tuple[bytes, ...], ranks: tuple[int, ...]) -> ByteBpe:
    return ByteBpe(dict(zip(tokens, ranks)))


def load_ranks(path: str) -> tuple[tuple[bytes, ...], tuple[int, ...]]:
    """Tokens and ranks of a file with one base64 token and its rank a line, read on the driver.

    The vocabulary travels with the tasks, so executors need no copy of the file.
    """
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return tuple(base64.b64decode(token) for token, _ in pairs), tuple(int(rank) for _, rank in pairs)


def _id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))


def both_ways(docs: DataFrame, vocabulary: tuple[tuple[bytes, ...], tuple[int, ...]]) -> DataFrame:
    """The other columns of ``docs`` with each text's ids and the text decoded from them (ids, decoded).

    Both ways run in one Python process per task, which holds one set of
    tables and one run of texts at a time. A null text counts as empty.
    """
    others = [c for c in docs.columns if c != "text"]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(*vocabulary)
        for rows, data, offsets in text_slices(batches, limit=RUN_CHARS):
            ids = bpe.encode([data[a:b].tobytes().decode() for a, b in zip(offsets, offsets[1:])])
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in others), _id_lists(ids), pa.array(map(bpe.decode, ids), pa.string())],
                [*others, "ids", "decoded"])

    schema = docs.select(*others).schema.add("ids", ArrayType(IntegerType())).add("decoded", StringType())
    return docs.mapInArrow(coded, schema)


def round_trip(docs: DataFrame, vocabulary: tuple[tuple[bytes, ...], tuple[int, ...]]) -> DataFrame:
    """Encodes each text and decodes the ids: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    return (both_ways(docs.select("doc_id", "text"), vocabulary)
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count and the digests of its ids and of the text decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip(read_table(spark, data_dir, "documents"), load_ranks(os.path.join(folder, RANKS_FILE)))

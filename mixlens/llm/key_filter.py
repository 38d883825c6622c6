"""Filters of 64-bit keys: which keys occur often, in a bounded number of bits."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

GATHERED = 1 << 21        # keys that a task counts at once
FILTER_BITS = 29          # a filter has at most 2^29 bits; a fuller one only lets more candidates pass


@dataclass(frozen=True)
class KeyFilter:
    """A bit for each value of the first bits of a key: keys without theirs are not in the set."""

    bits: int
    data: np.ndarray

    def passes(self, keys: np.ndarray) -> np.ndarray:
        at = keys >> np.uint64(64 - self.bits)
        return (self.data[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def filter_bits(n: int) -> int:
    return min(max(n.bit_length() - 1, 16), FILTER_BITS)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, the sum of each one's counts, and a place where it occurs."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts, order[starts]


def gathered(runs: Iterator[tuple[np.ndarray, ...]], size: int = GATHERED) -> Iterator[tuple[np.ndarray, ...]]:
    """The runs' columns joined until they have about ``size`` rows."""
    kept: list[tuple[np.ndarray, ...]] = []
    for run in runs:
        kept.append(run)
        if sum(len(columns[0]) for columns in kept) >= size:
            yield tuple(np.concatenate(x) for x in zip(*kept))
            kept = []
    if kept:
        yield tuple(np.concatenate(x) for x in zip(*kept))


def part_bits(total: int) -> int:
    """By how many first bits ``total`` keys are dealt, so that a part has about a million at most."""
    return min(max(8, (total >> 20).bit_length()), filter_bits(total) - 3)


def packed(parts: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per part, in whose order the columns are: its number, and its stretch of each column as bytes."""
    starts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])) if len(parts) else np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(parts[starts].astype(np.int32)),
         *(pa.array([piece.tobytes() for piece in np.split(x, starts[1:])][:len(starts)], pa.binary()) for x in columns.values())],
        ["part", *columns])


def unpacked(rows: pa.Table, **kinds: type) -> tuple[np.ndarray, ...]:
    """The columns of all rows of one part."""
    return tuple(np.frombuffer(b"".join(rows.column(c).to_pylist()), kind) for c, kind in kinds.items())


def frequent_keys(rows: DataFrame, keys_of: Callable[..., Iterator[tuple[np.ndarray, np.ndarray]]], total: int,
                  least: int) -> KeyFilter:
    """A filter that all keys with at least ``least`` (up to 255) occurrences pass, and few others.

    ``keys_of`` turns a task's record batches into keys and their counts, about
    ``total`` in all. Keys are dealt by their first bits, and each part counts
    the 32 bits after those; keys that agree in all of them are counted together.
    """
    bits, first = filter_bits(total), part_bits(total)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in gathered(keys_of(batches)):
            keys, counts, _ = summed(keys >> np.uint64(32 - first), counts)
            yield packed(keys >> np.uint64(32), keys=keys.astype(np.uint32), counts=np.minimum(counts, least).astype(np.uint8))

    def added(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        keys, counts = unpacked(rows, keys=np.uint32, counts=np.uint8)
        keys, counts, _ = summed(keys, counts.astype(np.int64))
        found = np.zeros(1 << (bits - first), bool)
        found[keys[counts >= least] >> np.uint32(32 - bits + first)] = True
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()),
                         "found": pa.array([np.packbits(found, bitorder="little").tobytes()])})

    rows = (rows.mapInArrow(counted, "part int, keys binary, counts binary")
            .groupBy("part").applyInArrow(added, "part int, found binary").collect())
    data = np.zeros((1 << first, 1 << (bits - first - 3)), np.uint8)
    for row in rows:
        data[row.part] = np.frombuffer(row.found, np.uint8)
    return KeyFilter(bits, data.reshape(-1))

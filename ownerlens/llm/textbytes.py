"""Texts of an Arrow column as one byte array, for numpy work on whole batches.

A batch is cut into slices of whole texts of a few megabytes, so that the
arrays derived from them stay small however many rows Spark puts in a batch.  A
single long text makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20


@dataclass
class Texts:
    """UTF-8 bytes of consecutive texts; text i is data[offsets[i]:offsets[i+1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Maximal runs of bytes other than space and control white space."""

    starts: np.ndarray
    ends: np.ndarray
    # Index of the first word of each text, with the word count at the end.
    first: np.ndarray


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """Slices of whole texts with the row each starts at; null texts are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset :][: len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        base = offsets[row]
        yield row, Texts(data[base : offsets[stop]], offsets[row : stop + 1] - base)
        row = stop


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def find_words(texts: Texts) -> Words:
    solid = ~is_space(texts.data)
    if not solid.any():
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(texts) + 1, np.int64))
    before = np.empty_like(solid)
    before[0] = False
    before[1:] = solid[:-1]
    edges = texts.offsets[:-1]
    before[edges[edges < len(solid)]] = False
    starts = np.flatnonzero(solid & ~before)
    after = np.empty_like(solid)
    after[-1] = False
    after[:-1] = solid[1:]
    edges = texts.offsets[1:]
    after[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(solid & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def join_words(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words in a new byte array with one space after each, and their places there."""
    lengths = words.ends - words.starts
    ends = np.cumsum(lengths + 1) - 1
    joined = np.full(int(ends[-1]) + 1 if len(ends) else 0, 32, np.uint8)
    into = np.ones(len(joined), bool)
    into[ends] = False
    joined[into] = texts.data[~is_space(texts.data)]
    return joined, ends - lengths, ends


def sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` rows between consecutive positions in ``first``."""
    out = np.zeros((len(first) - 1, *values.shape[1:]), values.dtype if values.dtype.kind == "f" else np.int64)
    full = np.flatnonzero(first[1:] > first[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, first[full], axis=0, dtype=out.dtype)
    return out


_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (
        11400714785074694791,
        14029467366897019727,
        1609587929392839161,
        9650029242287828579,
        2870177450012600261,
    )
)


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _lane(x: np.ndarray) -> np.ndarray:
    return _rotate(x * _P2, 31) * _P1


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of many byte ranges of one array at once (Spark's ``xxhash64`` of a string)."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    four = np.ndarray((len(data) + 1,), "<u4", padded, strides=(1,))
    length = ends - starts
    at = starts.copy()
    with np.errstate(over="ignore"):
        s = np.uint64(seed)
        h = np.full(len(starts), s + _P5)
        long = np.flatnonzero((length >= 32) & (length <= 512))
        if len(long):
            acc = np.empty((4, len(long)), np.uint64)
            acc[0], acc[1], acc[2], acc[3] = s + _P1 + _P2, s + _P2, s, s - _P1
            live = np.arange(len(long))
            while len(live):
                rows = long[live]
                for k in range(4):
                    acc[k, live] = _rotate(acc[k, live] + eight[at[rows] + 8 * k] * _P2, 31) * _P1
                at[rows] += 32
                live = live[ends[rows] - at[rows] >= 32]
            mixed = _rotate(acc[0], 1) + _rotate(acc[1], 7) + _rotate(acc[2], 12) + _rotate(acc[3], 18)
            for k in range(4):
                mixed = (mixed ^ _lane(acc[k])) * _P1 + _P4
            h[long] = mixed
        h += length.astype(np.uint64)
        huge = np.flatnonzero(length > 512)
        at[huge] = ends[huge]
        live = np.flatnonzero(ends - at >= 8)
        while len(live):
            h[live] = _rotate(h[live] ^ _lane(eight[at[live]]), 27) * _P1 + _P4
            at[live] += 8
            live = live[ends[live] - at[live] >= 8]
        live = np.flatnonzero(ends - at >= 4)
        if len(live):
            h[live] = _rotate(h[live] ^ four[at[live]].astype(np.uint64) * _P1, 23) * _P2 + _P3
            at[live] += 4
        live = np.flatnonzero(ends > at)
        while len(live):
            h[live] = _rotate(h[live] ^ padded[at[live]].astype(np.uint64) * _P5, 11) * _P1
            at[live] += 1
            live = live[ends[live] > at[live]]
        h = (h ^ (h >> np.uint64(33))) * _P2
        h = (h ^ (h >> np.uint64(29))) * _P3
        h ^= h >> np.uint64(32)
    for i in huge:
        h[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]].tobytes(), seed)
    return h

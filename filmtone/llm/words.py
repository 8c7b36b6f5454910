"""Words of Arrow text columns, found and hashed in bulk with numpy.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D).  The
hash of a span is a polynomial of its bytes modulo 2**64, taken from running
sums, so the cost does not depend on how many spans overlap.  Every executor
computes the same values, in any session.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Rows are handled in runs of about so many bytes, which bounds the working arrays.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_powers = {}


class Words(NamedTuple):
    """Words of consecutive texts: text i has those from bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows; a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right") - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the sequences ``values[start:end]``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(values))[:len(values)],
              out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(values) + 1)[starts])


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> Words:
    """The words of texts that lie one after the other in ``data``.

    With ``fold_case``, A-Z and a-z have the same hash; other letters keep theirs.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    first = np.unique(offsets)
    begins = inside[1:-1] & ~inside[:-2]
    begins[first[:-1]] = inside[first[:-1] + 1]
    stops = inside[1:-1] & ~inside[2:]
    stops[first[1:] - 1] = inside[first[1:]]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(hash_spans(_FOLD[data] if fold_case else data, starts, ends),
                 np.searchsorted(starts, offsets), starts, ends)


def windows(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, position of the first word) of every run of ``size`` words within one text."""
    count = max(0, len(hashes) - size + 1)
    at = np.flatnonzero(rows[:count] == rows[len(rows) - count:])
    h = np.zeros(len(at), np.uint64)
    for i in range(size):
        h = mix(h * np.uint64(3) + hashes[at + i])
    return h, at


def within(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes of the same text."""
    return mix(hashes + rows.astype(np.uint64) * np.uint64(_BASE))

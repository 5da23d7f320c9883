"""Texts as flat numpy arrays, for Arrow-batched functions on whole texts.

A word is a run of characters other than the space and the ASCII controls
9 to 13. Those are single bytes in UTF-8, so words, lines and their hashes
are found on the bytes of many texts at once, without a loop over texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
"""Bytes of text handled at once; one longer text is handled alone."""

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Texts:
    """Some whole texts, end to end in one byte array."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        self.bounds = bounds
        """Where each text begins, and the end of the last."""
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of every word, in order."""
        inside = ~IS_SPACE[self.data]
        return self.runs(inside)

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of every run of marked bytes; no run crosses texts."""
        n = len(inside)
        edge = np.zeros(n + 1, bool)
        edge[1:n] = inside[1:] != inside[:-1]
        if n:
            edge[0], edge[n] = inside[0], inside[-1]
        begins = np.zeros(n + 1, bool)
        begins[:n] = edge[:n] & inside
        ends = np.zeros(n + 1, bool)
        ends[1:] = edge[1:] & inside
        cuts = self.bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < n)]
        cuts = cuts[inside[cuts] & inside[cuts - 1]]
        begins[cuts] = ends[cuts] = True
        return np.flatnonzero(begins), np.flatnonzero(ends)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that holds each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def hashes(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span, wherever it stands."""
        global _powers, _inverses
        n = len(self.data)
        if len(_powers) <= n:
            size = max(n + 1, SLICE_BYTES + 1)
            _powers = np.full(size, _BASE)
            _inverses = np.full(size, _INVERSE)
            _powers[0] = _inverses[0] = 1
            np.cumprod(_powers, out=_powers)
            np.cumprod(_inverses, out=_inverses)
        if self._sums is None:
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _powers[:n], out=self._sums[1:])
        value = (self._sums[ends] - self._sums[begins]) * _inverses[begins]
        return mix(value + (ends - begins).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def code_points(self) -> np.ndarray:
        """Code points before each byte position, and in all."""
        sums = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=sums[1:])
        return sums


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string column into (first row, end row, texts); null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = len(column)
    if not rows:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, rows + 1, column.offset * 8)
    everything = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        end = int(np.searchsorted(bounds, bounds[first] + most, side="right")) - 1
        end = min(max(end, first + 1), rows)
        yield first, end, Texts(everything[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first])
        first = end


def counts_by(owner: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Rows, or their summed weights, of each of n owners, as 64-bit integers."""
    if weights is None:
        return np.bincount(owner, minlength=n).astype(np.int64)
    sums = np.zeros(len(weights) + 1, np.int64)
    np.cumsum(weights, out=sums[1:])
    cuts = np.searchsorted(owner, np.arange(n + 1))
    return sums[cuts[1:]] - sums[cuts[:-1]]

"""Texts of an Arrow batch as flat byte blocks, and hashes of their words.

The operators of this package read texts through Arrow batches.  A block is a
run of whole texts laid end to end in one byte array; every word, line or
window of the block is then found and hashed by array operations instead of a
loop over texts.  A block holds about ``BLOCK_BYTES``, or one text if that is
longer, so memory follows the longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

# ASCII white space: space and the control characters tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_STEP = np.uint64(0x5851F42D4C957F2D)
_BACK = np.uint64(pow(0x5851F42D4C957F2D, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]


def _power(kind: str, base: np.uint64, size: int) -> np.ndarray:
    known = _powers.get(kind)
    if known is None or len(known) < size:
        grown = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        grown[0] = 1
        known = np.cumprod(grown, dtype=np.uint64)
        if size <= 8 * BLOCK_BYTES:
            _powers[kind] = known
    return known[:size]


class Spans:
    """Hashes of any span of a sequence of 64-bit values, in constant time each."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power("step", _STEP, len(values)), out=self.sums[1:])
        self.back = _power("back", _BACK, len(values) + 1)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self.sums[ends] - self.sums[starts]) * self.back[starts]
        return mix(raw + (ends - starts).astype(np.uint64))


class Block:
    """Whole texts laid end to end: ``data`` and the ``bounds`` between them."""

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first, self.data, self.bounds = first, data, bounds
        self.rows = len(bounds) - 1

    def text(self, row: int) -> bytes:
        return self.data[self.bounds[row]:self.bounds[row + 1]].tobytes()

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that holds each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def runs(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of marked bytes that stay in one text."""
        if not len(member):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        first, last = member.copy(), member.copy()
        first[1:] &= ~member[:-1]
        last[:-1] &= ~member[1:]
        inner = self.bounds[(self.bounds > 0) & (self.bounds < len(member))]
        first[inner] = member[inner]
        last[inner - 1] = member[inner - 1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of every word: a run of bytes without ASCII white space."""
        starts, ends = self.runs(~SPACE[self.data])
        return starts, ends, self.row_of(starts)

    def marked(self, member: np.ndarray) -> np.ndarray:
        """Number of marked bytes in each text."""
        return np.bincount(self.row_of(np.flatnonzero(member)), minlength=self.rows)


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    if column.null_count:
        column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, raw = column.buffers()
    bounds = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Block(row, data[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row])
        row = stop


def character_positions(data: np.ndarray) -> np.ndarray:
    """For each byte position, the code points that begin before it; one more entry for the end."""
    count = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=count[1:])
    return count

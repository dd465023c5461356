"""Whole batches of texts as byte arrays, so that tasks hash words and windows in bulk.

An Arrow string column already holds its texts end to end in one buffer.  The helpers here
cut such a column into blocks of whole texts (about a megabyte each, which bounds the
working memory whatever the batch size) and compute word boundaries and 64-bit names of
words, word windows and byte windows for a block with a few numpy passes.

Names are polynomial hashes modulo 2**64 over a random substitution of the bytes, followed by
a mixing step.  They depend only on the text, so the same string has the same name in every
task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_RANDOM = np.random.Generator(np.random.PCG64(20_240_117))
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = int(_RANDOM.integers(2**40, 2**61)) * 8 + 5
_BASE_INVERSE = pow(_BASE, -1, 2**64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, _BASE_INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


#: The longest tables so far, up to those for a block; shorter ranges use their first part.
_KEPT_POWERS = [_powers(1 << 16)]


def _powers_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Tables of more than n powers.  Tasks stay alive between jobs, so those of very long texts are not kept."""
    if n < len(_KEPT_POWERS[0][0]):
        return _KEPT_POWERS[0]
    found = _powers(1 << int(n + 1).bit_length())
    if n <= BLOCK_BYTES:
        _KEPT_POWERS[0] = found
    return found


def names_of_ranges(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit names of codes[start:end] for every range; equal content has equal names."""
    up, down = _powers_for(len(codes))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    value = (sums[ends] - sums[starts]) * down[starts]
    return mix(value + (ends - starts).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@dataclass
class TextBlock:
    """Some consecutive texts of a column: their bytes end to end, and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> np.ndarray:
        """The bytes with A-Z in lower case."""
        return _LOWER[self.data]

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and the index of each text's first word.

        Words are runs of bytes other than space, tab and the line-break characters; they
        never reach across two texts.
        """
        inside = ~_IS_SPACE[self.data]
        n = len(inside)
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:]
        cuts = self.offsets[(self.offsets > 0) & (self.offsets < n)]
        begins[cuts] = inside[cuts]
        stops[cuts - 1] = inside[cuts - 1]
        starts = np.flatnonzero(begins)
        ends = np.flatnonzero(stops) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def word_names(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Names of the words, A-Z counting as a-z."""
        return names_of_ranges(_BYTE_CODES[self.lowered()], starts, ends)

    def byte_names(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Names of exact byte ranges."""
        return names_of_ranges(_BYTE_CODES[self.data], starts, ends)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and the offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole texts; a longer text is a block of its own."""
    data, offsets = column_bytes(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), rows)
        at = offsets[first : last + 1]
        yield TextBlock(first, data[at[0] : at[-1]], at - at[0])
        first = last


def group_slices(first_of_group: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of each text's items, from the offsets that ``words`` returns."""
    bounds = first_of_group.tolist()
    return zip(bounds[:-1], bounds[1:], strict=True)


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit names as the signed integers that Spark's bigint holds."""
    return np.ascontiguousarray(x).view(np.int64)

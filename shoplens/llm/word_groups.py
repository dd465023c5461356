"""Texts in groups of some megabytes, with each group's distinct words numbered.

Operators that need a fact about every word of a corpus (its tokens, its count) ask for it once
for each distinct word of a group, and then look it up by the word numbers of the texts.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext

from shoplens.llm.text_blocks import TextBlock, mix, signed, text_blocks

GROUP_BYTES = 32 << 20


@dataclass
class NumberedBlock:
    """A block's rows without the text, its distinct words, and the words of its texts by number.

    ``numbers`` count within the block; ``in_group`` has the group's number of each.
    """

    rows: pa.RecordBatch
    names: np.ndarray
    numbers: np.ndarray
    first: np.ndarray
    words: pa.Array | None
    in_group: np.ndarray | None = None


def _numbered(rows: pa.RecordBatch, block: TextBlock, fold_case: bool, with_words: bool) -> tuple[NumberedBlock, np.ndarray]:
    starts, ends, first = block.words()
    names = block.word_names(starts, ends) if fold_case else block.byte_names(starts, ends)
    distinct, at, numbers, counts = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
    words = _slices(block.data, starts, ends).take(pa.array(at)) if with_words else None
    return NumberedBlock(rows, distinct, numbers.astype(np.uint32), first, words), counts


class WordGroup:
    """Distinct words of consecutive texts, and for every text the numbers of its words.

    ``key`` names the group: it depends on the task, the place in it and the words themselves,
    so two readings of the same texts agree on it only if they saw them in the same order.
    """

    def __init__(self, blocks: list[tuple[NumberedBlock, np.ndarray]], number: int):
        self.blocks = [b for b, _ in blocks]
        names = np.concatenate([b.names for b in self.blocks])
        distinct, first, numbers = np.unique(names, return_index=True, return_inverse=True)
        counts = np.bincount(numbers, weights=np.concatenate([c for _, c in blocks]), minlength=len(distinct))
        # Frequent words get small numbers, which pack well.
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order), dtype=np.uint32)
        bounds = np.cumsum([len(b.names) for b in self.blocks])[:-1]
        for block, in_group in zip(self.blocks, np.split(rank[numbers], bounds), strict=True):
            block.in_group = in_group
        self.names = distinct[order]
        self.first = first[order]
        place = np.array([(TaskContext.get().partitionId() << 24) + number + 1], np.uint64)
        self.key = int(signed(mix(mix(place) + np.add.reduce(mix(distinct), dtype=np.uint64)))[0])

    def words(self) -> pa.Array:
        """The distinct words themselves, in the order of their numbers."""
        return pa.chunked_array([b.words for b in self.blocks]).take(pa.array(self.first)).combine_chunks()

    def packed_texts(self) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        """The rows of each block (without the text) and the packed word numbers of its texts."""
        for block in self.blocks:
            numbers = block.in_group[block.numbers]
            bounds = zip(block.first[:-1].tolist(), block.first[1:].tolist(), strict=True)
            yield block.rows, pa.array([pack_numbers(numbers[a:b]) for a, b in bounds], pa.binary())


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit integers, their bytes ordered by significance and compressed."""
    planes = np.ascontiguousarray(numbers, np.uint32).view(np.uint8).reshape(-1, 4).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack_numbers(packed: bytes | pa.Buffer) -> np.ndarray:
    """The integers that ``pack_numbers`` packed."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(4, -1).T
    return np.ascontiguousarray(planes).view(np.uint32).ravel()


def word_groups(
    batches: Iterator[pa.RecordBatch],
    fold_case: bool = False,
    with_words: bool = False,
    group_bytes: int = GROUP_BYTES,
) -> Iterator[WordGroup]:
    """Read (key columns..., text) batches as word groups; the text is the last column."""
    warnings.simplefilter("ignore", RuntimeWarning)  # 64-bit names wrap around by design
    held, size, number = [], 0, 0
    for batch in batches:
        keys = batch.select(list(range(batch.num_columns - 1)))
        for block in text_blocks(batch.column(batch.num_columns - 1)):
            held.append(_numbered(keys.slice(block.first, len(block)), block, fold_case, with_words))
            size += len(block.data)
            if size >= group_bytes:
                yield WordGroup(held, number)
                held, size, number = [], 0, number + 1
    if held:
        yield WordGroup(held, number)


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words as a string array: the text's bytes without the white space between words."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    kept = np.ascontiguousarray(data[np.cumsum(inside[:-1], dtype=np.int8) > 0])
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(kept))

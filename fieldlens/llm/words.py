"""Hashes of the words, and of runs of words, of many whole texts at once.

A batch of texts is read as one block of UTF-8 bytes.  A table gives each byte
its value, or zero where the byte separates words, so a word's hash is a
polynomial over its bytes taken from running sums, without a Python step per
word.  Runs of words are hashed in the same way over the words' hashes.  Equal
words or runs always have equal hashes; unequal ones share a 64-bit hash by
chance only, and operators that must be sure compare the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts of one batch are worked on in slices of about so many bytes.  Their words take some twenty times that much memory.
SLICE_BYTES = 1_000_000
CHUNK_BYTES = 1 << 18
BYTE_BASE = np.uint64(0x9E3779B97F4A7C17)
WORD_BASE = np.uint64(0xD6E8FEB86659FD93)

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def byte_values(separators: bytes, fold_case: bool) -> np.ndarray:
    """Value of each byte in a word's hash; zero for separators."""
    code = np.arange(256)
    if fold_case:
        code[0x41:0x5B] += 0x20
    values = mix((code + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    values[list(separators)] = 0
    return values


class _Powers:
    """Powers of a base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: np.uint64):
        self.base = base
        self.inverse_base = np.uint64(pow(int(base), -1, 1 << 64))
        self.powers = self.inverses = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.powers) < n:
            size = 1 << (n - 1).bit_length()
            for name, base in (("powers", self.base), ("inverses", self.inverse_base)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.powers, self.inverses


_BYTE_POWERS, _WORD_POWERS = _Powers(BYTE_BASE), _Powers(WORD_BASE)


@dataclass
class Words:
    """Words of a slice of texts: text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``.

    ``first`` is the place of the slice's first text in the batch.  Text ``i`` begins at
    byte ``text_starts[i]`` of ``data``, and word ``j`` covers bytes ``starts[j]`` to ``ends[j]``.
    """

    first: int
    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + CHUNK_BYTES, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        powers, inverses = _BYTE_POWERS.upto(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * powers[:high - low], out=sums[1:])
        begin, end = starts[i:j] - low, ends[i:j] - low
        hashes[i:j] = (sums[end] - sums[begin]) * inverses[begin]
        i = j
    return mix(hashes)


def _words(data: np.ndarray, offsets: np.ndarray, first: int, values: np.ndarray) -> Words:
    inside = (values != 0)[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts = inside & ~before[:-1]
    starts[edges] = inside[edges]
    ends = inside & ~after[1:]
    ends[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(first, data, offsets, starts, ends, _hash_words(data, starts, ends, values),
                 np.searchsorted(starts, offsets))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one block, and where each text begins; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, values: np.ndarray) -> Iterator[Words]:
    """The words of every text of ``column``, in slices of whole texts."""
    if not len(column):
        return
    data, offsets = text_bytes(column)
    i = 0
    while i < len(offsets) - 1:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, "right")) - 1)
        yield _words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], i, values)
        i = j


def span_hashes(words: Words, length: int | None = None, first: np.ndarray | None = None,
                end: np.ndarray | None = None) -> np.ndarray:
    """Hash of the words from each ``first`` to before each ``end``, or of ``length`` words from every word on.

    The hash is that of the words in order, wherever they stand.  A span over the end of
    the slice has a hash without meaning.
    """
    n = len(words.hashes)
    powers, inverses = _WORD_POWERS.upto(n + 1)
    sums = np.zeros(n + (length or 0) + 1, np.uint64)
    np.cumsum(words.hashes * powers[:n], out=sums[1:n + 1])
    if length is None:
        return mix((sums[end] - sums[first]) * inverses[first])
    sums[n + 1:] = sums[n]
    return mix((sums[length:length + n] - sums[:n]) * inverses[:n])


def run_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``length`` words from each word on, and whether they lie within one text.

    Where they do not, the hash means nothing.
    """
    within = np.arange(len(words.hashes)) + length <= np.repeat(words.offsets[1:], np.diff(words.offsets))
    return span_hashes(words, length), within

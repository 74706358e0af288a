"""Finding benchmark passages in training documents.

Every run of ten words of a benchmark item is a window; a shorter item is one
window.  Windows are hashed into a set that each task holds, documents are
scanned for runs of words with those hashes, and the words of each hit are
compared before it counts.  The words of a text are its runs of letters, digits
and non-ASCII characters, with A-Z in lower case.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.words import NOT_ALPHANUMERIC, Words, byte_values, run_hashes, slices
from fieldlens.session import materialize

WINDOW_WORDS = 10
#: Benchmark text that one set of windows may hold.  A larger benchmark is scanned for in several sets.
SET_BYTES = 32_000_000

_VALUES = byte_values(NOT_ALPHANUMERIC, fold_case=True)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_FILTER_BITS = 20


def _spelled(words: Words, first: int, length: int) -> bytes:
    return b" ".join(_LOWER[words.data[words.starts[i]:words.ends[i]]].tobytes() for i in range(first, first + length))


@dataclass
class WindowSet:
    """Windows of one length: distinct hashes in order, each with its words and the items that have it."""

    length: int
    hashes: np.ndarray
    present: np.ndarray
    spelled: list[bytes]
    items: list[tuple[str, ...]]

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and window number of every occurrence."""
        hashes, within = run_hashes(words, self.length)
        at = np.flatnonzero(within & self.present[(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
        window = np.searchsorted(self.hashes, hashes[at])
        equal = self.hashes[np.minimum(window, len(self.hashes) - 1)] == hashes[at]
        at, window = at[equal], window[equal]
        same = np.array([_spelled(words, i, self.length) == self.spelled[w]
                         for i, w in zip(at.tolist(), window.tolist(), strict=True)], bool)
        return (at[same], window[same]) if len(at) else (at, window)


def window_sets(items: list[tuple[str | None, str | None]]) -> list[WindowSet]:
    """The windows of benchmark items given as (id, text), by length.

    Items without words have no window.  Windows of an item without an id count
    as hits but name no item.
    """
    found: dict[int, dict[int, tuple[bytes, set[str]]]] = {}
    first = 0
    for words in slices(pa.array([text for _, text in items], pa.string()), _VALUES):
        lengths = np.diff(words.offsets)
        for length in {min(int(n), WINDOW_WORDS) for n in lengths if n}:
            hashes, within = run_hashes(words, length)
            for i in np.flatnonzero(np.minimum(lengths, WINDOW_WORDS) == length):
                name = items[first + i][0]
                for at in range(words.offsets[i], words.offsets[i + 1] - length + 1):
                    _, names = found.setdefault(length, {}).setdefault(int(hashes[at]), (_spelled(words, at, length), set()))
                    if name is not None:
                        names.add(name)
        first += len(words)
    sets = []
    for length, windows in sorted(found.items()):
        hashes = np.array(sorted(windows), np.uint64)
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
        sets.append(WindowSet(length, hashes, present, [windows[int(h)][0] for h in hashes],
                              [tuple(sorted(windows[int(h)][1])) for h in hashes]))
    return sets


HITS = "n_words long, n_hit long, items array<string>, hit_runs array<struct<first: long, end: long>>, clean string"


def _summary(words: Words, i: int, hit: np.ndarray, items: list[str]) -> tuple:
    """The output row of text ``i``, whose words are marked in ``hit``."""
    if not hit.any():
        return len(hit), 0, [], [], None
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]))).tolist()
    runs = list(zip(edges[::2], edges[1::2], strict=True))
    first, done, clean = int(words.offsets[i]), int(words.text_starts[i]), []
    for a, b in runs:
        clean.append(words.data[done:words.starts[first + a]].tobytes())
        done = int(words.ends[first + b - 1])
    clean.append(words.data[done:words.text_starts[i + 1]].tobytes())
    return len(hit), int(hit.sum()), items, [{"first": a, "end": b} for a, b in runs], b"".join(clean).decode()


def _as_struct(rows: list[tuple]) -> pa.Array:
    columns = list(zip(*rows, strict=True)) or [[]] * 5
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()),
             pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])), pa.string()]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      names=["n_words", "n_hit", "items", "hit_runs", "clean"])


def _scan(text: Column, sets: list[WindowSet]) -> Column:
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for words in slices(texts, _VALUES):
            change = np.zeros(len(words.hashes) + 1, np.int64)
            named: dict[int, set[str]] = {}
            for windows in sets:
                at, window = windows.find(words)
                np.add.at(change, at, 1)
                np.add.at(change, at + windows.length, -1)
                texts_hit = np.searchsorted(words.offsets, at, "right") - 1
                for i, w in set(zip(texts_hit.tolist(), window.tolist(), strict=True)):
                    named.setdefault(i, set()).update(windows.items[w])
            hit = np.cumsum(change[:-1]) > 0
            rows += [_summary(words, i, hit[words.offsets[i]:words.offsets[i + 1]], sorted(named.get(i, ())))
                     for i in range(len(words))]
        return _as_struct(rows)

    return F.arrow_udf(scan, HITS)(text)


def find_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", name: str = "overlap", set_bytes: int = SET_BYTES) -> DataFrame:
    """Add the struct ``name`` to every document.

    It holds ``n_words``, ``n_hit`` (words inside any benchmark window), ``items`` (ids,
    as sorted strings, of the items with a window in the text), ``hit_runs`` (the hit
    words as ranges of word numbers, end exclusive) and ``clean`` (the text without them,
    or null where nothing was hit).  A null or empty text, or an empty benchmark, gives
    no hits.  Items without an id are found but not named.

    The benchmark reaches every task only after its size was measured.  Beyond
    ``set_bytes`` it is dealt into several sets by a hash of its text, and documents
    are scanned for one set after the other, so no task holds more than one.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = int(size // set_bytes) + 1
    block = F.pmod(F.xxhash64(item_text), F.lit(blocks))
    found = docs
    for i in range(blocks):
        rows = benchmark.where(block == i).select(F.col(item).cast("string"), item_text).distinct().collect()
        hits = _scan(F.col(text), window_sets([tuple(r) for r in rows]))
        if blocks == 1:
            return docs.withColumn(name, hits)
        found = materialize(found.withColumn(f"{name}_{i}", hits))
    return found.withColumn(name, _joined([F.col(f"{name}_{i}") for i in range(blocks)], text)).drop(
        *(f"{name}_{i}" for i in range(blocks)))


def _joined(parts: list[Column], text: str) -> Column:
    """One struct from those of several window sets; the texts are cut again at all runs."""
    def join(texts: pa.Array, runs: pa.Array, items: pa.Array) -> pa.Array:
        rows = []
        for words in slices(texts, _VALUES):
            for i in range(len(words)):
                first, end = int(words.offsets[i]), int(words.offsets[i + 1])
                hit = np.zeros(end - first, bool)
                for run in runs[words.first + i].as_py():
                    hit[run["first"]:run["end"]] = True
                rows.append(_summary(words, i, hit, sorted(set(items[words.first + i].as_py()))))
        return _as_struct(rows)

    return F.arrow_udf(join, HITS)(F.col(text), F.flatten(F.array(*(p["hit_runs"] for p in parts))),
                                   F.flatten(F.array(*(p["items"] for p in parts))))

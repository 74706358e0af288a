"""Finding stretches of a text that repeat one passage over and over, and keeping that passage once.

A run is a stretch in which words some distance apart, its period, are equal, and
which no word beside it extends.  Runs are found by block convolution.  At each scale
the text is cut into blocks of a power of two of words.  A block's number of mismatches
at every distance up to four blocks ahead is zero exactly where the sum of squared
differences of word numbers is, and these sums come from one convolution, taken modulo
primes by a number-theoretic transform and so free of rounding.  A run of at least two
periods holds a whole block of some scale together with its next occurrence.  Each such
pair is a seed that is extended word by word to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlens.llm.words import WHITE_SPACE, Words, byte_values, mix, slices

#: A run has at least so many words, and at least two periods.
LEAST_WORDS = 12
#: Primes k * 2**m + 1 with a primitive root; as many are used as the largest possible sum needs.
PRIMES = ((2013265921, 31), (469762049, 3), (167772161, 3))
#: Blocks are transformed together up to so many numbers, which bounds memory.
BATCH_NUMBERS = 1 << 20
#: Longer periods are looked for with blocks of this size, at more distances; the primes allow transforms of 2**25 numbers.
LARGEST_BLOCK = 1 << 20

RUNS = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_VALUES = byte_values(WHITE_SPACE, fold_case=False)


@cache
def _roots(size: int, prime: int, root: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a root of unity of order ``size``, and of its inverse."""
    found = []
    for base in (pow(root, (prime - 1) // size, prime), pow(root, (prime - 1) // size * (size - 1), prime)):
        powers = np.ones(1, np.int64)
        while len(powers) < max(1, size // 2):
            powers = np.concatenate([powers, powers * pow(base, len(powers), prime) % prime])
        found.append(powers)
    return found[0], found[1]


def _forward(rows: np.ndarray, prime: int, root: int) -> np.ndarray:
    """Transform each row; the values come out in bit-reversed order."""
    size = length = rows.shape[1]
    powers = _roots(size, prime, root)[0]
    while length > 1:
        parts = rows.reshape(len(rows), -1, 2, length // 2)
        low, high = parts[:, :, 0], parts[:, :, 1]
        rows = np.stack([(low + high) % prime, (low - high) * powers[::size // length] % prime], axis=2)
        length //= 2
    return rows.reshape(-1, size)


def _backward(rows: np.ndarray, prime: int, root: int) -> np.ndarray:
    """Undo ``_forward``."""
    size, length = rows.shape[1], 2
    powers = _roots(size, prime, root)[1]
    while length <= size:
        parts = rows.reshape(len(rows), -1, 2, length // 2)
        low, high = parts[:, :, 0], parts[:, :, 1] * powers[::size // length] % prime
        rows = np.stack([(low + high) % prime, (low - high) % prime], axis=2)
        length *= 2
    return rows.reshape(-1, size) * pow(size, -1, prime) % prime


def _matches(codes: np.ndarray, blocks: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a block's start and a distance from ``low`` to ``high`` at which the block occurs again.

    ``codes`` are positive, so words past the end, which count as 0, match nothing.
    """
    width, distances = 4 * size, high - low + 1
    padded = np.concatenate([codes, np.zeros(width + high, np.int64)])
    largest, primes, product = size * int(codes.max()) ** 2, [], 1
    for prime in PRIMES:
        if product <= largest:
            primes.append(prime)
            product *= prime[0]
    starts, found = [], []
    step = max(1, BATCH_NUMBERS // width)
    for i in range(0, len(blocks), step):
        at = blocks[i:i + step, None]
        own = padded[at + np.arange(size)]
        ahead = padded[at + low + np.arange(width)]
        same = np.ones((len(at), distances), bool)
        for prime, root in primes:
            reverse = np.zeros((len(at), width), np.int64)
            reverse[:, :size] = own[:, ::-1] % prime
            product_ = _backward(_forward(reverse, prime, root) * _forward(ahead % prime, prime, root) % prime, prime, root)
            squares = np.zeros((len(at), width + 1), np.int64)
            np.cumsum((ahead % prime) ** 2 % prime, axis=1, out=squares[:, 1:])
            sums = (squares[:, size:] - squares[:, :-size])[:, :distances] + ((own % prime) ** 2 % prime).sum(axis=1)[:, None]
            same &= (sums - 2 * product_[:, size - 1:size - 1 + distances]) % prime == 0
        row, distance = np.nonzero(same)
        starts.append(at[row, 0]), found.append(distance + low)
    return np.concatenate(starts), np.concatenate(found)


def _equal_ahead(first: np.ndarray, second: np.ndarray) -> int:
    """How many leading items are equal."""
    done, step, most = 0, 64, min(len(first), len(second))
    while done < most:
        differ = np.flatnonzero(first[done:done + step][:most - done] != second[done:done + step][:most - done])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return most


class _Found:
    """Runs in order of their period, and how far they reach."""

    def __init__(self) -> None:
        self.rows: list[tuple[int, int, int]] = []
        self.starts = self.reach = np.zeros(0, np.int64)

    def add(self, rows: list[tuple[int, int, int]]) -> None:
        self.rows += rows
        order = sorted((start, start + length) for start, length, _ in self.rows)
        self.starts = np.array([s for s, _ in order], np.int64)
        self.reach = np.maximum.accumulate(np.array([e for _, e in order], np.int64))

    def until(self, at: np.ndarray) -> np.ndarray:
        """The furthest end of a run that covers each place from its start on; 0 if none does."""
        before = np.searchsorted(self.starts, at, "right")
        return np.where(before > 0, self.reach[before - 1], 0) if len(self.reach) else np.zeros(len(at), np.int64)


def _extended(codes: np.ndarray, starts: np.ndarray, size: int, period: int) -> Iterator[tuple[int, int, int]]:
    """The stretches of a period around blocks that occur again one period later."""
    while len(starts):
        at = int(starts[0])
        end = at + size + _equal_ahead(codes[at + size:], codes[at + size + period:])
        start = at - _equal_ahead(codes[:at][::-1], codes[:at + period][::-1])
        yield start, end - start + period, period
        starts = starts[starts + size > end]


def find_runs(codes: np.ndarray, gaps: np.ndarray, ends: np.ndarray,
              largest_block: int = LARGEST_BLOCK) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a row of positive word numbers.

    ``gaps`` are the distances to each word's next occurrence, and ``ends`` the ends of the
    texts that the words belong to; texts share no word numbers.  A seed inside a known
    run is left out: that run's smaller period divides the seed's distance, so the seed
    would only give the same stretch again.
    """
    found, size, low, high = _Found(), 2, 1, 6
    longest = int(np.max(ends - np.arange(len(ends)), initial=0))
    widest = gaps[:len(gaps) // 2 * 2].reshape(-1, 2).max(axis=1)
    while len(widest) and 2 * low <= longest:
        # A block can only occur again within reach if each of its words does.
        blocks = np.flatnonzero(widest <= high) * size
        blocks = blocks[found.until(blocks) < np.minimum(blocks + size + high, ends[blocks])]
        for near in range(low, high + 1, 3 * size) if len(blocks) else ():
            starts, periods = _matches(codes, blocks, size, near, min(near + 3 * size - 1, high))
            for period in np.unique(periods).tolist():
                at = starts[periods == period]
                at = at[found.until(at) < at + size + period]
                runs = [r for r in _extended(codes, at, size, period) if r[1] >= max(LEAST_WORDS, 2 * period)]
                if runs:
                    found.add(runs)
        low, high = high + 1, 2 * high + 2
        if size < largest_block:
            widest, size = widest[:len(widest) // 2 * 2].reshape(-1, 2).max(axis=1), 2 * size
    return sorted(found.rows)


def _numbered(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A number for each different word of each text, and the distance to its next occurrence."""
    keys = mix(words.hashes ^ mix((words.text_of_word() + 1).astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    codes, gaps = np.empty(len(keys), np.int64), np.full(len(keys), np.iinfo(np.int64).max)
    codes[order] = np.cumsum(np.concatenate([[1], ~same])[:len(keys)])
    gaps[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return codes, gaps


def _scan(texts: pa.Array) -> pa.Array:
    counts, lists, collapsed = [], [], []
    for words in slices(texts, _VALUES):
        codes, gaps = _numbered(words)
        runs = find_runs(codes, gaps, np.repeat(words.offsets[1:], np.diff(words.offsets)))
        change = np.zeros(len(codes) + 1, np.int64)
        of_text: dict[int, list[dict[str, int]]] = {}
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
            text = int(np.searchsorted(words.offsets, start, "right")) - 1
            of_text.setdefault(text, []).append({"start": start - int(words.offsets[text]), "length": length, "period": period})
        dropped = np.cumsum(change[:-1]) > 0
        for i in range(len(words)):
            first, end = int(words.offsets[i]), int(words.offsets[i + 1])
            kept = words.data[words.text_starts[i]:words.text_starts[i + 1]].tobytes().split()
            if i in of_text:
                kept = [kept[j] for j in np.flatnonzero(~dropped[first:end])]
            counts.append(end - first), lists.append(of_text.get(i, [])), collapsed.append(b" ".join(kept).decode())
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(lists, pa.list_(run)),
                                       pa.array(collapsed, pa.string())], names=["n_words", "runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """A struct with the runs of each text and the text without their repetitions.

    ``runs`` lists the first word, the length and the smallest period of every run of at
    least ``LEAST_WORDS`` words and two periods, by start and then period.  Words are
    split at white space, counted from 0 and compared unchanged, by 64-bit hashes.
    ``collapsed`` has the words, joined by one space, that no run holds after its first
    period.  A null, empty or blank text has no words and no runs.
    """
    return F.arrow_udf(_scan, RUNS)(text)

"""Packing tokenised documents into training sequences of fixed length.

The packing is planned on the number of pieces of each length, which has no more
entries than a sequence has tokens, however many documents there are.  Large
lengths are sorted into groups of equal cardinality and rounded up to the largest
in their group.  Configurations of these few sizes are then chosen to fill
sequences, and actual lengths take the place of the rounded ones.  Sequences that
these leave with a gap are opened again: their pieces go where they fit best, the
longest first, and the small ones after them.  The plan says which sequence the
n-th piece of each length joins, and documents meet it in one join.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.ranks import number_rows
from fieldlens.llm.tokens import token_bytes
from fieldlens.session import materialize

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
#: Lengths above this share of a sequence are large, and are rounded within so many groups.
LARGE_SHARE = 1 / 16
GROUPS = 256
#: Pieces of one length are numbered in parts of about so many.
PART_PIECES = 100_000
PIECES = "array<struct<piece: int, start: long, length: long, ids_crc32: long>>"

Run = tuple[int, tuple[int, ...]]


def pieces_of(text: Column, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> Column:
    """The pieces of each tokenised text, which ends with ``end_token``.

    Only a text with more than ``capacity`` tokens is cut.  All its pieces are full but
    the first, which has the rest.  A null text counts as empty: one piece with the end token.
    """
    end = end_token.to_bytes(4, "little")

    def cut(texts: pa.Array) -> pa.Array:
        found = []
        for text in (t.as_py() for t in texts):
            ids = token_bytes(text or "", tokenizer) + end
            total = len(ids) // 4
            edges = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
            found.append([{"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a:4 * b])}
                          for i, (a, b) in enumerate(zip(edges, edges[1:]))])
        return pa.array(found, pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                                                   ("ids_crc32", pa.int64())])))

    return F.arrow_udf(cut, PIECES)(text)


def _round_up(counts: dict[int, int], groups: int) -> dict[int, list[tuple[int, int]]]:
    """Groups of about equal cardinality: the largest length of each, and its (length, count) in falling order."""
    share = -(-sum(counts.values()) // groups) if counts else 1
    found: dict[int, list[tuple[int, int]]] = {}
    largest, room = 0, 0
    for length in sorted(counts, reverse=True):
        if room <= 0:
            largest, room = length, share
        found.setdefault(largest, []).append((length, counts[length]))
        room -= counts[length]
    return found


def _configuration(demand: dict[int, int], capacity: int) -> dict[int, int]:
    """The largest size in demand, with those others that fill the rest of the sequence best.

    Sums that the sizes can reach are bits of an integer.  Larger sizes are preferred.
    """
    sizes = sorted(demand, reverse=True)
    first, room = sizes[0], capacity - sizes[0]
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for size in sizes:
        steps.append(reach)
        for _ in range(min(demand[size] - (size == first), room // size)):
            if (wider := (reach | reach << size) & mask) == reach:
                break
            reach = wider
        if reach >> room:
            break
    rest, chosen = reach.bit_length() - 1, {first: 1}
    for size, before in zip(reversed(sizes[:len(steps)]), reversed(steps), strict=True):
        while not before >> rest & 1:
            rest -= size
            chosen[size] = chosen.get(size, 0) + 1
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS, groups: int = GROUPS) -> list[Run]:
    """Sequences that hold ``counts[length]`` pieces of every length, as (how many, lengths in each)."""
    least = max(1, int(capacity * LARGE_SHARE))
    grouped = _round_up({n: c for n, c in counts.items() if n > least and c}, groups)
    demand = {size: sum(c for _, c in actual) for size, actual in grouped.items()}
    actual = {size: [[n, c] for n, c in reversed(lengths)] for size, lengths in grouped.items()}
    runs: list[Run] = []
    while demand:
        chosen = _configuration(demand, capacity)
        times = min(demand[size] // n for size, n in chosen.items())
        slots = [size for size, n in chosen.items() for _ in range(n)]
        for size, n in chosen.items():
            demand[size] -= n * times
            if not demand[size]:
                del demand[size]
        runs += _substitute(slots, times, actual)
    full, loose = [], {n: c for n, c in counts.items() if n <= least and c}
    for times, lengths in runs:
        if sum(lengths) == capacity:
            full.append((times, lengths))
            continue
        for length in lengths:
            loose[length] = loose.get(length, 0) + times
    return _best_fit(loose, full, capacity)


def _substitute(slots: list[int], times: int, actual: dict[int, list[list[int]]]) -> list[Run]:
    """Put actual lengths in the slots of ``times`` equal configurations."""
    taken = []
    for size in slots:
        parts, need = [], times
        while need:
            length, count = actual[size][-1]
            parts.append((length, min(count, need)))
            need -= parts[-1][1]
            actual[size][-1][1] -= parts[-1][1]
            if not actual[size][-1][1]:
                actual[size].pop()
        taken.append(parts)
    runs, done = [], 0
    while done < times:
        step = min(parts[0][1] for parts in taken)
        runs.append((step, tuple(parts[0][0] for parts in taken)))
        for parts in taken:
            length, count = parts[0]
            parts[:1] = [(length, count - step)] if count > step else []
        done += step
    return runs


def _best_fit(counts: dict[int, int], runs: list[Run], capacity: int) -> list[Run]:
    """Put each piece, the longest first, where it leaves the least room."""
    open_runs = sorted((capacity - sum(lengths), times, lengths) for times, lengths in runs)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(open_runs, (length,))
            if at == len(open_runs):
                insort(open_runs, (capacity, -(-left * length // capacity), ()))
                continue
            room, times, lengths = open_runs.pop(at)
            filled = min(times, left)
            if filled < times:
                insort(open_runs, (room, times - filled, lengths))
            insort(open_runs, (room - length, filled, (*lengths, length)))
            left -= filled
    return [(times, lengths) for _, times, lengths in open_runs if lengths]


def _places(runs: list[Run]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, sequence of the first, offset) of each slot of each run."""
    places, ranks, sequence = [], {}, 0
    for times, lengths in runs:
        offset = 0
        for length in lengths:
            rank = ranks.get(length, 0)
            places.append((length, rank, rank + times, sequence, offset))
            ranks[length] = rank + times
            offset += length
        sequence += times
    return places


def pack_pieces(pieces: DataFrame, keys: list[str], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Offsets in a sequence have no gaps.  ``keys`` tell pieces apart.  ``pieces`` is read
    several times, so it should be a stored table.  No pieces give an empty result.
    The plan that every task gets has a few thousand slots, however many pieces there are.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = pieces.sparkSession.createDataFrame(
        _places(plan_sequences(counts, capacity)),
        "place_length long, first_rank long, end_rank long, first_sequence long, offset long")
    ranked = number_rows(pieces, ["length"], keys, "rank", parts=max(256, sum(counts.values()) // PART_PIECES))
    at = ((F.col("length") == F.col("place_length")) & (F.col("rank") >= F.col("first_rank"))
          & (F.col("rank") < F.col("end_rank")))
    return ranked.join(F.broadcast(places), at).select(
        *pieces.columns, (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                   capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """Every piece of every document with its sequence: ``key``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.

    Rows that repeat a document are packed as documents of their own.
    """
    pieces = materialize(docs.select(key, F.explode(pieces_of(F.col(text), tokenizer, capacity, end_token)).alias("p"))
                         .select(key, "p.*"))
    return pack_pieces(pieces, [key, "piece"], capacity)

"""Near-duplicate documents by sketches of their word shingles.

A document's set is its distinct runs of a few words.  Its sketch has registers
that hold the minimum of an exponential hash over the set, truncated to an
exponentially spaced scale: sketches of parts merge by taking the extreme of each
register, and two sets agree in a register about as often as their similarity
says.  Documents that agree in a whole band of registers are candidates, unless
the likelihood of the two sketches puts their similarity far below the bar.
Candidates are then compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.groups import block_pairs, connected, each_group
from fieldlens.llm.words import WHITE_SPACE, Words, byte_values, mix, run_hashes, slices
from fieldlens.session import materialize

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
#: Two sets that share 80% agree in none of 32 bands of 6 registers once in 16,000 times.
BANDS, BAND_REGISTERS = 32, 6
REGISTERS = BANDS * BAND_REGISTERS
#: Ratio between steps of the registers' scale, and the rate of the exponential hash.
SCALE_BASE, RATE = 1.001, 20.0
#: Sketches this many standard errors below the bar are not compared further.
ERRORS_BELOW = 6
#: Shingles of the documents that are compared in one block.
BLOCK_SHINGLES = 2_000_000

_VALUES = byte_values(WHITE_SPACE, fold_case=True)
_FACTORS = (mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) << np.uint64(20)) >> np.uint64(32)).astype(np.uint32)


def shingle_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and where each text's begin; a text with fewer words is one shingle."""
    hashes, wanted = run_hashes(words, length)
    counts = np.diff(words.offsets)
    for n in range(1, length):
        short = words.offsets[:-1][counts == n]
        if len(short):
            hashes[short] = run_hashes(words, n)[0][short]
            wanted[short] = True
    return hashes[wanted], np.concatenate([[0], np.cumsum(wanted)])[words.offsets]


def registers_of(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The registers of each text's set, as rows; texts must have a shingle."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(offsets) - 1, REGISTERS), np.uint32)
    for i in range(REGISTERS):
        least[:, i] = np.minimum.reduceat(low * _FACTORS[i] + _SHIFTS[i], offsets[:-1])
    exponential = -np.log1p(-(least + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(SCALE_BASE)), 0, 65535).astype(np.uint16)


def likely_similarity(first: np.ndarray, second: np.ndarray, n_first: np.ndarray, n_second: np.ndarray) -> np.ndarray:
    """Maximum-likelihood similarity of sets of known sizes, from how many registers are above, below and equal."""
    above, below = (first > second).sum(-1), (first < second).sum(-1)
    equal, total = first.shape[-1] - above - below, first.shape[-1]
    u, v = n_first / (n_first + n_second), n_second / (n_first + n_second)
    b = u * u * (equal + below) + v * v * (equal + above)
    return (b - np.sqrt(np.maximum(0, b * b - 4 * u * u * v * v * total * equal))) / (2 * u * v * total)


SKETCH = "n_shingles long, set_sum long, set_mix long, bands array<long>, registers binary"


def _sketch(length: int):
    def sketch(texts: pa.Array) -> pa.Array:
        columns: list[list] = [[] for _ in range(5)]
        for words in slices(texts, _VALUES):
            hashes, offsets = shingle_hashes(words, length)
            filled = np.flatnonzero(np.diff(offsets))
            rows: list[tuple] = [(0, 0, 0, [], None)] * len(words)
            if len(filled):
                registers = registers_of(hashes, np.append(offsets[filled], len(hashes)))
                bands = registers.reshape(len(filled), BANDS, BAND_REGISTERS).astype(np.uint64)
                key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
                for i in range(BAND_REGISTERS):
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
                for row, i in enumerate(filled):
                    distinct = np.unique(hashes[offsets[i]:offsets[i + 1]])
                    rows[i] = (len(distinct), distinct.sum().astype(np.int64), mix(distinct).sum().astype(np.int64),
                               key[row].view(np.int64), registers[row].tobytes())
            for column, values in zip(columns, zip(*rows, strict=True), strict=True):
                column += values
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                          names=["n_shingles", "set_sum", "set_mix", "bands", "registers"])

    return F.arrow_udf(sketch, SKETCH)


def linked_within(sets: list[np.ndarray], registers: np.ndarray, least_percent: int) -> np.ndarray:
    """For each of these sets of distinct hashes, the first set that links lead to.

    Sets are linked if they share ``least_percent`` of their union, which is counted where
    the likelihood of their sketches leaves it open.  Each set that is reached is compared
    with those not yet reached, so groups that hang together take few comparisons.
    """
    bar = least_percent / 100
    floor = bar - ERRORS_BELOW * np.sqrt(bar * (1 - bar) / REGISTERS)
    sizes = np.array([len(s) for s in sets])
    distinct = np.unique(np.concatenate(sets))
    # Looked up set by set, as numbering all hashes at once takes several times their memory.
    owned = [np.searchsorted(distinct, s) for s in sets]
    marked = np.zeros(len(distinct), bool)
    del distinct
    label, left = np.full(len(sets), -1), np.arange(len(sets))
    for seed in range(len(sets)):
        if label[seed] >= 0:
            continue
        label[seed], queue = seed, [seed]
        while queue:
            at = queue.pop()
            left = left[label[left] < 0]
            if not len(left):
                return label
            likely = likely_similarity(registers[at], registers[left], sizes[at], sizes[left])
            near = left[likely >= floor]
            if not len(near):
                continue
            marked[owned[at]] = True
            starts = np.cumsum(sizes[near]) - sizes[near]
            shared = np.add.reduceat(marked[np.concatenate([owned[i] for i in near])], starts, dtype=np.int64)
            marked[owned[at]] = False
            near = near[100 * shared >= least_percent * (sizes[at] + sizes[near] - shared)]
            label[near] = seed
            queue += near.tolist()
    return label


def _compare(length: int, least_percent: int):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in each_group(batches, "block"):
            ids = group.column("node").to_numpy()
            if len(ids) < 2:
                continue
            registers = np.frombuffer(b"".join(group.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
            sets = []
            for words in slices(group.column("text"), _VALUES):
                hashes, offsets = shingle_hashes(words, length)
                sets += [np.unique(hashes[a:b]) for a, b in zip(offsets, offsets[1:])]
            label = linked_within(sets, registers, least_percent)
            linked = np.flatnonzero(label != np.arange(len(ids)))
            if len(linked):
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]])], names=["a", "b"])

    return compare


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    least_percent: int = LEAST_PERCENT) -> DataFrame:
    """One row per document: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of distinct shingles share at least
    ``least_percent`` of their union.  ``component_id`` is the smallest key that links
    lead to, the document's own included, and ``kept`` marks that document.  Words are
    split at white space, with A-Z in lower case.  A document with fewer words than a
    shingle has one shingle; one without words or text has none and is linked with nothing.
    Keys are whole numbers that tell documents apart.
    """
    docs = docs.select(F.col(key).alias("node"), F.col(text).alias("text"))
    sketches = materialize(docs.select("node", _sketch(shingle_words)("text").alias("s")).select("node", "s.*"))
    same = ["n_shingles", "set_sum", "set_mix"]
    # Tables of distinct keys are stored before a join, so that Spark can split the rows of a very common key.
    first = materialize(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("node").alias("first")))
    chosen = materialize(sketches.join(first.select(F.col("first").alias("node")), "node", "left_semi"))

    members = chosen.select("node", F.explode("bands").alias("band"))
    leaders = materialize(members.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("n"))
                          .where("n > 1").drop("n"))
    pairs = members.join(leaders, "band").where("node != leader").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    group = connected(pairs)

    sized = group.join(chosen.select("node", "n_shingles"), "node")
    weights = sized.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("long").alias("chunks"))
    placed = (group.join(weights, "component").select("node", "component", "chunks", F.explode(
        block_pairs(F.col("node"), F.col("chunks"))).alias("p"))
        .where("p.low != p.high OR chunks = 1").select("node", F.xxhash64("component", "p.low", "p.high").alias("block")))
    blocks = (placed.join(chosen.select("node", "registers"), "node").join(docs, "node")
              .select("block", "node", "registers", "text").repartition("block").sortWithinPartitions("block", "node"))
    components = connected(blocks.mapInArrow(_compare(shingle_words, least_percent), "a long, b long"))

    firsts = first.join(components, first["first"] == components["node"], "left").select(
        *same, F.coalesce("component", "first").alias("component_id"))
    return sketches.join(firsts, same, "left").select(
        F.col("node").alias(key), "n_shingles", F.coalesce("component_id", "node").alias("component_id"),
        (F.coalesce("component_id", "node") == F.col("node")).alias("kept"))

"""Connected groups of rows, and blocks in which the members of a group are compared."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; a component is its smallest node.

    Links are rewired in turn to the smallest neighbour of each node, first for the
    larger and then for the smaller neighbours, until nothing changes.  Each step is a
    partial minimum and a join on the node, which holds no list of neighbours, and is
    stored, so a lost executor repeats one step.
    """
    stars, seen = materialize(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while True:
        state = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if state == seen or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy(F.col("a").alias("n")).agg(F.least(F.col("n"), F.min("b")).alias("m"))
        large = (both.join(least, F.col("a") == F.col("n")).where("b > a AND b != m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        small = large.join(least, F.col("a") == F.col("n"))
        stars = materialize(small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
                            .union(small.select("a", F.col("m").alias("b"))).distinct())


def block_pairs(member: Column, chunks: Column) -> Column:
    """An array of the pairs of chunks that a member takes part in, when a group has this many chunks.

    Every two members of the group, and every two of one chunk, meet in a pair.
    """
    chunk = F.pmod(F.xxhash64(member, F.lit("chunk")), chunks)
    return F.transform(F.sequence(F.lit(0).cast("long"), chunks - 1),
                       lambda other: F.struct(F.least(chunk, other).alias("low"), F.greatest(chunk, other).alias("high"),
                                              chunk.alias("own")))


def each_group(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches in which equal keys lie together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(edges, edges[1:]):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)

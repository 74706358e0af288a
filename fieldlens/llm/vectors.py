"""Near-duplicate embeddings by quantised random projections.

Vectors are scaled to length one.  Each of several tables projects them on random
directions and cuts each projection into steps of fixed width, so vectors at a small
Euclidean distance often share all steps of a table.  Vectors that do, and have the
same label, are compared by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.groups import block_pairs, connected, each_group
from fieldlens.llm.words import mix
from fieldlens.session import materialize

LEAST_COSINE = 0.93
#: At the least cosine two vectors share no table once in 150 times, and at 0.95 once in 2,500.
TABLES, PROJECTIONS, STEP = 64, 16, 2.0
#: Vectors that are compared in one block.
BLOCK_VECTORS = 2000
SEED = 20


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Places of the vectors that can be compared, and those vectors scaled to length one.

    Left out are nulls, zero vectors, and those with null or non-finite components.
    """
    by_width: dict[int, list[int]] = {}
    rows = column.to_pylist()
    for i, row in enumerate(rows):
        if row and None not in row:
            by_width.setdefault(len(row), []).append(i)
    if len(by_width) > 1:
        raise ValueError(f"embeddings differ in width: {sorted(by_width)}")
    if not by_width:
        return np.zeros(0, np.int64), np.zeros((0, 0))
    (places,) = by_width.values()
    vectors = np.array([rows[i] for i in places], np.float64)
    largest = np.abs(vectors).max(axis=1)
    usable = np.isfinite(largest) & (largest > 0)
    vectors = vectors[usable] / largest[usable, None]
    return np.array(places)[usable], vectors / np.linalg.norm(vectors, axis=1)[:, None]


def table_keys(vectors: np.ndarray) -> np.ndarray:
    """The 64-bit bucket of each vector in each table."""
    random = np.random.default_rng(SEED)
    directions = random.standard_normal((vectors.shape[1], TABLES * PROJECTIONS))
    shifts = random.uniform(0, STEP, TABLES * PROJECTIONS)
    keys = np.empty((len(vectors), TABLES), np.int64)
    for start in range(0, len(vectors), 2000):
        steps = np.floor((vectors[start:start + 2000] @ directions + shifts) / STEP).astype(np.int64).view(np.uint64)
        steps = steps.reshape(-1, TABLES, PROJECTIONS)
        key = np.broadcast_to(np.arange(1, TABLES + 1, dtype=np.uint64), steps.shape[:2])
        for i in range(PROJECTIONS):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + steps[:, :, i])
        keys[start:start + 2000] = key.view(np.int64)
    return keys


def _hashed(column: pa.Array) -> pa.Array:
    places, vectors = unit_vectors(column)
    units, keys = [None] * len(column), [None] * len(column)
    for i, unit, key in zip(places.tolist(), vectors, table_keys(vectors) if len(vectors) else (), strict=True):
        units[i], keys[i] = unit.tobytes(), key
    return pa.StructArray.from_arrays([pa.array(units, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                                      names=["unit", "keys"])


def _linked(least: float):
    """Links of each block: how many each vector has there, and one neighbour it hangs together with."""
    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in each_group(batches, "block"):
            own, low, high = (group.column(n).to_numpy() for n in ("own", "low", "high"))
            table = int(group.column("place")[0].as_py())
            ids, copies = group.column("node").to_numpy(), group.column("copies").to_numpy()
            units = np.frombuffer(b"".join(group.column("unit").to_pylist())).reshape(len(ids), -1)
            keys = np.array(group.column("keys").to_pylist(), np.int64)
            rows, columns = np.flatnonzero(own == low), np.flatnonzero(own == high)
            near = units[rows] @ units[columns].T >= least
            if low[0] == high[0]:
                near = np.triu(near, 1)
            a, b = np.nonzero(near)
            a, b = rows[a], columns[b]
            new = np.ones(len(a), bool)
            for earlier in range(table):
                new &= keys[a, earlier] != keys[b, earlier]
            a, b = a[new], b[new]
            if len(a):
                counts = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
                yield from _spanning(ids, a, b, counts.astype(np.int64))

    return linked


def _spanning(ids: np.ndarray, a: np.ndarray, b: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each linked vector with its count and the first vector that links lead to."""
    label = np.arange(len(ids))
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (label == before).all():
            break
    at = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(ids[label[at]]), pa.array(counts[at])],
                                     names=["a", "b", "links"])


def near_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 least_cosine: float = LEAST_COSINE) -> DataFrame:
    """One row per vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Vectors with equal labels are linked if their cosine in double precision is at least
    ``least_cosine``.  ``component_id`` is the smallest key that links lead to, the
    vector's own included, and ``kept`` marks that vector.  Vectors without a label, and
    those that are null, zero, or hold null or non-finite components, are linked with
    nothing.  Keys are whole numbers that tell vectors apart.  Copies of a vector are
    compared once and counted as often as they occur.
    """
    named = rows.select(F.col(key).alias("node"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    hashed = materialize(named.select("node", "label", F.arrow_udf(_hashed, "unit binary, keys array<long>")("vector").alias("h"))
                         .select("node", "label", "h.*"))
    usable = hashed.where("unit IS NOT NULL AND label IS NOT NULL")
    copies = materialize(usable.groupBy("label", "unit").agg(F.min("node").alias("first"), F.count("*").alias("copies")))
    distinct = usable.join(copies.select(F.col("first").alias("node"), "copies"), "node")

    members = distinct.select("node", "label", F.posexplode("keys").alias("place", "bucket"))
    buckets = members.groupBy("label", "place", "bucket").count().where("count > 1").withColumn(
        "chunks", F.ceil(F.col("count") / BLOCK_VECTORS).cast("long")).drop("count")
    placed = (members.join(buckets, ["label", "place", "bucket"])
              .select("node", "place", "label", "bucket", F.explode(block_pairs(F.col("node"), F.col("chunks"))).alias("p"))
              .select("node", "place", "p.*", F.xxhash64("label", "place", "bucket", "p.low", "p.high").alias("block")))
    blocks = placed.join(distinct.select("node", "unit", "keys", "copies"), "node").repartition(
        "block").sortWithinPartitions("block", "node")
    links = materialize(blocks.select("block", "place", "low", "high", "own", "node", "copies", "unit", "keys")
                        .mapInArrow(_linked(least_cosine), "a long, b long, links long"))

    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("others"))
    found = (copies.join(counts, "first", "left").join(connected(links).withColumnRenamed("node", "first"), "first", "left")
             .select("label", "unit", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    return hashed.join(found, ["label", "unit"], "left").select(
        F.col("node").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"),
        (F.coalesce("component_id", "node") == F.col("node")).alias("kept"))

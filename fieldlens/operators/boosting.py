"""Boosted trees and stumps, each model trained in one Spark job.

The rows are dealt over the tasks of a barrier stage, which run at the same time.  Each
task holds its rows as bucket numbers.  For every level of every tree the tasks sum
gradients by node, feature and bucket, exchange these small histograms and add them up
in the same order.  So all of them choose the same splits without a job or a trip to the
driver per level.  If a task is lost, Spark starts the stage again, and it ends with the
same model.  Barrier stages need all their tasks at once, so a cluster that adds and
removes executors on its own has to keep them fixed for tables of over ``ROWS_PER_TASK`` rows.

* ``fit_boosted``  - depth-limited tree boosting of log loss
* ``fit_adaboost`` - real AdaBoost over decision stumps
"""

from __future__ import annotations

import base64
import json
import math
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.operators.learn import FEATURES, LABEL
from fieldlens.session import materialize

#: Rows that one task works on, as far as the cluster has tasks.
ROWS_PER_TASK = 500_000
LEAST_GAIN = 1e-12


@dataclass
class Ensemble:
    """Boosted trees of one depth.  A tree's inner nodes are numbered like a heap, and its leaves from left to right.

    Node ``n`` sends ``x[features[n]] < thresholds[n]`` to the left; ``values`` are those of the leaves.
    """

    base: float
    rate: float
    names: tuple[str, ...] = ()
    depth: int = 0
    trees: list[dict[str, list]] = field(default_factory=list)

    def margin(self) -> Column:
        """The score before the sigmoid, as an expression whose size doesn't depend on the number of trees."""
        if not self.trees:
            return F.lit(float(self.base))
        stored = F.from_json(F.lit(json.dumps(self.trees)),
                             "array<struct<features: array<int>, thresholds: array<double>, values: array<double>>>")

        def value(tree: Column, x: Column) -> Column:
            leaf = F.aggregate(F.sequence(F.lit(1), F.lit(self.depth)), F.lit(0), lambda node, _: 2 * node + F.when(
                F.get(x, F.get(tree["features"], node)) < F.get(tree["thresholds"], node), 1).otherwise(2))
            return F.get(tree["values"], leaf - (2 ** self.depth - 1))

        return F.transform(F.array(F.array(*(F.col(f).cast("double") for f in self.names))), lambda x: F.aggregate(
            stored, F.lit(float(self.base)), lambda sum_, tree: sum_ + F.lit(float(self.rate)) * value(tree, x)))[0]


@dataclass(frozen=True)
class Rules:
    """How trees are grown: sums over rows by label and margin, and what to make of them.

    ``stats`` gives one column a sum, of which the last is the number of rows.  The others
    take such sums as an array with the sums last.
    """

    stats: Callable[[np.ndarray, np.ndarray], np.ndarray]
    gain: Callable[[np.ndarray], np.ndarray]
    valid: Callable[[np.ndarray], np.ndarray]
    leaf: Callable[[np.ndarray], float]


def split_points(rows: DataFrame, features=FEATURES, bins: int = 32,
                 rel_error: float = 1e-3) -> dict[str, list[float]]:
    """Candidate thresholds per feature: its distinct approximate quantiles."""
    probs = [i / bins for i in range(1, bins)]
    qs = rows.approxQuantile(list(features), probs, rel_error)
    return {f: sorted(set(q)) for f, q in zip(features, qs)}


def with_buckets(rows: DataFrame, points: dict[str, list[float]]) -> DataFrame:
    """Add ``_b_<feature>``: the bucket ``j`` with ``t[j-1] <= x < t[j]`` of the thresholds ``t``."""
    feats = list(points)
    splits = [[-math.inf, *points[f], math.inf] for f in feats]
    return Bucketizer(splitsArray=splits, inputCols=feats,
                      outputCols=[f"_b_{f}" for f in feats]).transform(rows)


def _best_split(sums: np.ndarray, rules: Rules) -> tuple[int, int, int] | None:
    """Feature, last bucket on the left and first on the right of a node's best split, from its histogram."""
    left = np.cumsum(sums, axis=1)
    total = left[:, -1:]
    right = total - left
    used = sums[:, :, -1] > 0
    gains = rules.gain(left) + rules.gain(right) - rules.gain(total)
    gains = np.where(used & (right[:, :, -1] > 0.5) & rules.valid(left) & rules.valid(right), gains, -np.inf)
    feature, bucket = np.unravel_index(np.argmax(gains), gains.shape)
    if not gains[feature, bucket] > LEAST_GAIN:
        return None
    return int(feature), int(bucket), int(bucket + 1 + np.argmax(used[feature, bucket + 1:]))


def _histogram(nodes: np.ndarray, buckets: np.ndarray, stats: np.ndarray, level: int, bins: int) -> np.ndarray:
    """Sums of each statistic by node of the level, feature and bucket."""
    first, count = 2 ** level - 1, 2 ** level
    here = nodes >= first
    cells, own = (nodes[here] - first) * bins, stats[here]
    found = [[np.bincount(cells + b, own[:, s], count * bins) for s in range(stats.shape[1])] for b in buckets[:, here]]
    return np.array(found).reshape(len(buckets), stats.shape[1], count, bins).transpose(2, 0, 3, 1)


def grow_tree(buckets: np.ndarray, stats: np.ndarray, depth: int, bins: int, rules: Rules,
              total: Callable[[np.ndarray], np.ndarray]) -> tuple[dict[int, tuple], np.ndarray]:
    """A tree as ``{node: (feature, bucket) or (value,)}``, numbered like a heap, and the value of each row.

    ``total`` adds an array to those of all other tasks.
    """
    nodes, tree, sums = np.zeros(buckets.shape[1], np.int64), {}, {}
    for level in range(depth):
        histogram = total(_histogram(nodes, buckets, stats, level, bins))
        for i, of_node in enumerate(histogram):
            node = 2 ** level - 1 + i
            if not of_node[0, :, -1].sum():
                continue
            sums.setdefault(node, of_node[0].sum(axis=0))
            split = _best_split(of_node, rules)
            if split is None:
                continue
            feature, last, onward = split
            tree[node] = (feature, onward)
            sums[2 * node + 1] = of_node[feature, :last + 1].sum(axis=0)
            sums[2 * node + 2] = of_node[feature, last + 1:].sum(axis=0)
            inside = nodes == node
            nodes[inside] = 2 * node + 1 + (buckets[feature, inside] >= onward)
        if not any(2 ** level - 1 <= node for node in tree):
            break
    values = np.zeros(2 ** (depth + 1) - 1)
    for node, own in sums.items():
        if node not in tree:
            values[node] = rules.leaf(own)
            tree[node] = (float(values[node]),)
    tree.setdefault(0, (0.0,))
    return tree, values[nodes]


def _exchange(tasks: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function that adds an array to those of the other tasks, always in the same order."""
    if tasks == 1:
        return lambda own: own
    context = BarrierTaskContext.get()

    def total(own: np.ndarray) -> np.ndarray:
        parts = context.allGather(base64.b64encode(own.tobytes()).decode())
        return np.sum([np.frombuffer(base64.b64decode(p)).reshape(own.shape) for p in parts], axis=0)

    return total


def _train(train: DataFrame, features, label: str, bins: int, trees: int, depth: int, base: float, rate: float,
           rules: Rules) -> Ensemble:
    points = split_points(train, features, bins)
    names = [f"_b_{f}" for f in features]
    rows = materialize(with_buckets(train.select(*features, F.col(label).cast("double").alias("_y")), points).select(
        *(F.col(n).cast("int") for n in names), "_y"))
    tasks = min(train.sparkSession.sparkContext.defaultParallelism, 1 + rows.count() // ROWS_PER_TASK)
    width = max(map(len, points.values())) + 1

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(batches, pa.schema([*((n, pa.int32()) for n in names), ("_y", pa.float64())]))
        buckets = np.stack([held.column(n).to_numpy().astype(np.uint8 if width < 256 else np.int32) for n in names])
        y, total = held.column("_y").to_numpy(), _exchange(tasks)
        margin, found = np.full(len(y), base), []
        for _ in range(trees):
            tree, values = grow_tree(buckets, rules.stats(y, margin), depth, width, rules, total)
            margin += rate * values
            found.append(json.dumps(tree))
        if tasks == 1 or BarrierTaskContext.get().partitionId() == 0:
            yield pa.RecordBatch.from_arrays([pa.array(range(trees), pa.int32()), pa.array(found)], names=["number", "tree"])

    grown = rows.repartition(tasks).mapInArrow(learn, "number int, tree string", barrier=tasks > 1).orderBy("number").collect()
    return Ensemble(base, rate, tuple(features), depth, [
        _padded({int(k): v for k, v in json.loads(r["tree"]).items()}, depth, [points[f] for f in features]) for r in grown])


def _padded(nodes: dict[int, list], depth: int, points: list[list[float]]) -> dict[str, list]:
    """A tree with all leaves at full depth; nodes below an earlier leaf send every row to the left."""
    inner = 2 ** depth - 1
    tree = {"features": [0] * inner, "thresholds": [sys.float_info.max] * inner, "values": [0.0] * (inner + 1)}
    for at, node in nodes.items():
        if len(node) == 2:
            tree["features"][at], tree["thresholds"][at] = node[0], points[node[0]][node[1] - 1]
            continue
        while at < inner:
            at = 2 * at + 1
        tree["values"][at - inner] = node[0]
    return tree


def _ratio(over: np.ndarray, under: np.ndarray) -> np.ndarray:
    return np.divide(over, under, out=np.zeros_like(over), where=under > 0)


def fit_boosted(train: DataFrame, features=FEATURES, label: str = LABEL, trees: int = 100,
                depth: int = 3, rate: float = 0.1, second_order: bool = True, l2: float = 1.0,
                min_child_hessian: float = 1.0, bins: int = 32) -> Ensemble:
    """Tree boosting of log loss on gradient histograms.

    ``second_order=True`` (Newton boosting): splits maximise
    ``G_L^2/(H_L+l2) + G_R^2/(H_R+l2) - G^2/(H+l2)`` under a minimum child
    Hessian, leaves are ``-G/(H+l2)``, and the start is score 0.5.
    ``second_order=False`` (gradient boosting): regression trees on the
    gradient chosen by squared-error reduction, leaves take one Newton step
    ``-G/H``, and the start is the log-odds of the training completion share.
    Without training rows the model gives the start.
    """
    def stats(y, margin):
        p = 1 / (1 + np.exp(-margin))
        return np.column_stack([p - y, p * (1 - p), np.ones(len(y))])

    share = train.agg(F.avg(F.col(label).cast("double"))).first()[0]
    if share is None:
        return Ensemble(0.0, rate)
    if second_order:
        return _train(train, features, label, bins, trees, depth, 0.0, rate, Rules(
            stats, lambda s: s[..., 0] ** 2 / (s[..., 1] + l2), lambda s: s[..., 1] >= min_child_hessian,
            lambda s: -s[0] / (s[1] + l2)))
    share = min(max(share, 1e-12), 1 - 1e-12)
    return _train(train, features, label, bins, trees, depth, math.log(share / (1 - share)), rate, Rules(
        stats, lambda s: _ratio(s[..., 0] ** 2, s[..., 2]), lambda s: s[..., 2] >= 1,
        lambda s: -s[0] / s[1] if s[1] > 1e-12 else 0.0))


def fit_adaboost(train: DataFrame, features=FEATURES, label: str = LABEL, rounds: int = 200, bins: int = 32) -> Ensemble:
    """Real AdaBoost (SAMME.R) over stumps; the ensemble margin is ``sum h`` and score ``sigmoid(2 sum h)``.

    Rows weigh ``exp(-y* F)`` (``y*`` = +-1, ``F`` the running sum of stump outputs).
    The stump of lowest weighted Gini impurity is chosen and each leaf scores
    ``0.5 ln(p / (1 - p))`` of its weighted completion share, clipped off 0 and 1.
    Without training rows the margin is 0.
    """
    clip = 2.220446049250313e-16  # float64 machine epsilon

    def stats(y, margin):
        weight = np.exp((1 - 2 * y) * margin)
        return np.column_stack([weight, weight * y, np.ones(len(y))])

    def leaf(s):
        p = min(max(s[1] / s[0] if s[0] > 0 else 0.5, clip), 1 - clip)
        return 0.5 * math.log(p / (1 - p))

    if train.isEmpty():
        return Ensemble(0.0, 1.0)
    # minus the weighted Gini impurity W * 2 p (1 - p) = 2 wy (w - wy) / w
    return _train(train, features, label, bins, rounds, 1, 0.0, 1.0, Rules(
        stats, lambda s: -2 * _ratio(s[..., 1] * (s[..., 0] - s[..., 1]), s[..., 0]), lambda s: s[..., 0] > 0, leaf))

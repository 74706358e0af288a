"""Bootstrap fits of lines and logistic curves, with exact resamples of n rows.

Equal rows are counted first.  A resample of n rows with replacement then is a
multinomial draw over the counted rows.  It is split: n is first dealt over the parts
of a hash, whose sizes are a small table, and each part deals its share over its own
rows.  Draws are seeded by fit and part, so tasks agree without talking to each other,
and a task that is run again draws the same.  A part works on all resamples at once, in
arrays of bounded size, and returns sums only.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.session import materialize

#: A part has about so many distinct rows, or more where there would be over ``MOST_PARTS``.
ROWS_PER_PART, MOST_PARTS = 50_000, 4096
#: A part works on so many distinct rows at a time; the resamples of these are held together.
ROWS_AT_ONCE = 1000

Weighted = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


def _seeded(*names: object) -> np.random.Generator:
    return np.random.default_rng(zlib.crc32("|".join(map(str, names)).encode()))


@lru_cache(maxsize=16)
def _dealt(sizes: tuple[int, ...], replicates: int, seed: tuple) -> np.ndarray:
    """How many rows each resample takes from each part."""
    return _seeded(*seed).multinomial(sum(sizes), np.array(sizes) / sum(sizes), size=replicates)


def resampled(x: np.ndarray, y: np.ndarray, times: np.ndarray, drawn: np.ndarray, seed: tuple) -> Weighted:
    """``(x, y, weights)`` in pieces; ``weights`` says how often each of ``drawn`` resamples holds each row.

    ``drawn`` has the number of rows that each resample takes from these.  Pieces get their
    share by a binomial draw each, given what is left, which is the same as one
    multinomial draw over all rows.
    """
    draw, left, rows_left = _seeded(*seed), drawn.copy(), int(times.sum())
    for i in range(0, len(x), ROWS_AT_ONCE):
        counts = times[i:i + ROWS_AT_ONCE]
        own = int(counts.sum())
        share = draw.binomial(left, own / rows_left)
        yield x[i:i + ROWS_AT_ONCE], y[i:i + ROWS_AT_ONCE], draw.multinomial(share, counts / own)
        left, rows_left = left - share, rows_left - own


class Resamples:
    """Reproducible resamples of ``rows (fit_name, x, y)``, fit by fit, and sums over them."""

    def __init__(self, rows: DataFrame, replicates: int, seed: int):
        self.replicates, self.seed = replicates, seed
        counted = materialize(rows.groupBy("fit_name", "x", "y").agg(F.count(F.lit(1)).alias("times")))
        parts = min(MOST_PARTS, 1 + counted.count() // ROWS_PER_PART)
        self.rows = counted.withColumn("part", F.pmod(F.xxhash64("x", "y"), F.lit(parts)).cast("int"))
        sizes: dict[str, list[int]] = {}
        for r in self.rows.groupBy("fit_name", "part").agg(F.sum("times").alias("n")).collect():
            sizes.setdefault(r["fit_name"], [0] * parts)[r["part"]] = r["n"]
        self.sizes = {fit: tuple(n) for fit, n in sizes.items()}

    def sums(self, measure: Callable[[str, np.ndarray, np.ndarray, np.ndarray], np.ndarray], width: int,
             fits: list[str] | None = None) -> dict[str, np.ndarray]:
        """For each fit, or each of ``fits``, the sums over each resample of the ``width`` columns that ``measure(fit, x, y, weights)`` gives.

        The last two columns are not added up: the lowest of the one and the highest of the other is kept.
        """
        sizes, replicates, seed = self.sizes, self.replicates, self.seed

        def part_sums(key: tuple, table: pa.Table) -> pa.Table:
            fit, part = (k.as_py() for k in key)
            drawn = _dealt(sizes[fit], replicates, (seed, fit))[:, part]
            table = table.sort_by([("x", "ascending"), ("y", "ascending")])
            columns = [table.column(c).to_numpy() for c in ("x", "y", "times")]
            total = np.zeros((replicates, width))
            total[:, -2], total[:, -1] = np.inf, -np.inf
            for piece in resampled(*columns, drawn, (seed, fit, part)):
                found = measure(fit, *piece)
                total[:, :-2] += found[:, :-2]
                total[:, -2] = np.minimum(total[:, -2], found[:, -2])
                total[:, -1] = np.maximum(total[:, -1], found[:, -1])
            return pa.table({"fit_name": [fit] * replicates, "replicate": np.arange(replicates, dtype=np.int32),
                             **{f"c{i}": total[:, i] for i in range(width)}})

        schema = "fit_name string, replicate int, " + ", ".join(f"c{i} double" for i in range(width))
        kept = {f"c{i}": (F.min if i == width - 2 else F.max if i == width - 1 else F.sum) for i in range(width)}
        chosen = self.rows if fits is None else self.rows.where(F.col("fit_name").isin(fits))
        rows = (chosen.groupBy("fit_name", "part").applyInArrow(part_sums, schema)
                .groupBy("fit_name", "replicate").agg(*(f(c).alias(c) for c, f in kept.items())).toPandas())
        return {fit: group.sort_values("replicate")[list(kept)].to_numpy() for fit, group in rows.groupby("fit_name")}


def _range(x: np.ndarray, weights: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest ``x`` of the rows ``of`` that each resample holds."""
    held = (weights > 0) & of
    return np.where(held, x, np.inf).min(axis=1), np.where(held, x, -np.inf).max(axis=1)


def line_fits(resamples: Resamples) -> dict[str, np.ndarray]:
    """Intercept and slope of the least-squares line of each resample; NaN where ``x`` is constant."""
    def measure(fit, x, y, w):
        return np.column_stack([w.sum(axis=1), w @ x, w @ y, w @ (x * x), w @ (x * y), *_range(x, w, np.ones(len(x), bool))])

    found = {}
    for fit, sums in resamples.sums(measure, 7).items():
        n, sx, sy, sxx, sxy, low, high = sums.T
        with np.errstate(invalid="ignore", divide="ignore"):
            slope = np.where(low < high, (n * sxy - sx * sy) / (n * sxx - sx * sx), np.nan)
            found[fit] = np.column_stack([(sy - slope * sx) / n, slope])
    return found


def curve_fits(resamples: Resamples, tolerance: float = 1e-8) -> dict[str, np.ndarray]:
    """Intercept and slope of the logistic curve of each resample, by Newton's method on all of them at once.

    NaN where a resample has no finite best fit: one outcome is missing, or some point parts the outcomes.
    A step that lowers the likelihood is halved until it doesn't.
    """
    def measure(side):
        return lambda fit, x, y, w: np.column_stack([w.sum(axis=1), w @ x, w @ (x * x), *_range(x, w, y == side)])

    zeros, ones = resamples.sums(measure(0), 5), resamples.sums(measure(1), 5)
    scale, best, step, active = {}, {}, {}, {}
    for fit in ones:
        n, sx, sxx, low1, high1 = ones[fit].T
        low0, high0 = zeros[fit][:, -2:].T
        mean = sx / n
        scale[fit] = (mean, np.sqrt(np.maximum(sxx / n - mean ** 2, 0)))
        active[fit] = (low0 < high1) & (low1 < high0) & (scale[fit][1] > 0)
        best[fit] = np.column_stack([np.zeros((len(n), 2)), np.full(len(n), -np.inf)])
        step[fit] = np.zeros((len(n), 2))
    while any(a.any() for a in active.values()):
        tried = {fit: best[fit][:, :2] + step[fit] for fit in active if active[fit].any()}

        def slopes(fit, x, y, w, tried=tried):
            mean, deviation = scale[fit]
            z1 = (x - mean[:, None]) / np.where(deviation > 0, deviation, 1)[:, None]
            z = tried[fit][:, :1] + tried[fit][:, 1:] * z1
            p = 1 / (1 + np.exp(-np.clip(z, -700, 700)))
            rest, curve = w * (y - p), w * p * (1 - p)
            likelihood = w * (y * z - np.maximum(z, 0) - np.log1p(np.exp(-np.abs(z))))
            sums = (rest, rest * z1, curve, curve * z1, curve * z1 * z1, likelihood)
            return np.column_stack([*(s.sum(axis=1) for s in sums), np.zeros((len(w), 2))])

        for fit, sums in resamples.sums(slopes, 8, list(tried)).items():
            g0, g1, h00, h01, h11, likelihood = sums.T[:6]
            small = np.abs(step[fit]).sum(axis=1) <= tolerance * (1 + np.abs(tried[fit]).sum(axis=1))
            worse = (likelihood < best[fit][:, 2]) & ~small
            first = np.isneginf(best[fit][:, 2])
            move = active[fit] & ~worse
            best[fit][move] = np.column_stack([tried[fit], likelihood])[move]
            with np.errstate(invalid="ignore", divide="ignore"):
                onward = np.column_stack([h11 * g0 - h01 * g1, h00 * g1 - h01 * g0]) / (h00 * h11 - h01 * h01)[:, None]
            stuck = ~np.isfinite(onward).all(axis=1)
            step[fit] = np.where(worse[:, None], step[fit] / 2, np.where(stuck[:, None], 0, onward))
            active[fit] = active[fit] & (worse | ~(stuck | (small & ~first)))
            step[fit][~active[fit]] = 0
    found = {}
    for fit, (mean, deviation) in scale.items():
        with np.errstate(invalid="ignore", divide="ignore"):
            slope = best[fit][:, 1] / deviation
        values = np.column_stack([best[fit][:, 0] - slope * mean, slope])
        found[fit] = np.where(np.isfinite(best[fit][:, 2:]), values, np.nan)
    return found


def bands(parameters: np.ndarray, x: np.ndarray, logistic: bool, level: float = 0.95) -> tuple[np.ndarray, np.ndarray]:
    """Percentiles of the refitted predictions at each ``x``; resamples without a fit are left out."""
    fits = parameters[np.isfinite(parameters).all(axis=1)]
    if not len(fits):
        return np.full(len(x), math.nan), np.full(len(x), math.nan)
    z = fits[:, :1] + fits[:, 1:] * x
    predicted = 1 / (1 + np.exp(-np.clip(z, -700, 700))) if logistic else z
    edge = (1 - level) / 2
    return np.quantile(predicted, edge, axis=0), np.quantile(predicted, 1 - edge, axis=0)

"""Distribution summaries and fits against brute-force numpy versions on small built inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldlens.operators import stats as ST


def frame(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def test_histogram_counts_every_value_once(spark):
    vals = [0.0, 0.1, 0.1, 0.35, 1.0, 1.0, 2.9, 3.0, 3.0, None]
    rows = ST.histogram(frame(spark, vals), "v", 30).collect()
    assert [r.bin for r in rows] == list(range(30))
    assert sum(r.rows for r in rows) == 9
    present = np.array([v for v in vals if v is not None])
    lo, hi = present.min(), present.max()
    w = (hi - lo) / 30
    expect = np.zeros(30, dtype=int)
    for v in present:
        i = min(int(math.floor((v - lo) / w)), 29)
        if v < lo + i * w:
            i -= 1
        expect[i] += 1
    assert [r.rows for r in rows] == list(expect)
    assert rows[-1].upper == pytest.approx(3.0)


def test_histogram_constant_column(spark):
    rows = ST.histogram(frame(spark, [2.0, 2.0]), "v", 30).collect()
    assert rows[0].lower == pytest.approx(1.5) and rows[-1].upper == pytest.approx(2.5)
    assert sum(r.rows for r in rows) == 2


def test_kernel_density_matches_formula(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=40)
    df = spark.createDataFrame([("g", "f", float(v)) for v in x] + [("g", "f", None)],
                               "group_name string, feature string, value double")
    out = sorted(ST.kernel_density(df.where(F.col("value").isNotNull()), 100).collect(),
                 key=lambda r: r.point)
    h = x.std(ddof=1) * len(x) ** -0.2
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 100)
    dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).mean(axis=1) / (h * math.sqrt(2 * math.pi))
    assert np.allclose([r.x for r in out], grid)
    assert np.allclose([r.density for r in out], dens)


def test_kernel_density_skips_groups_without_spread(spark):
    df = spark.createDataFrame([("a", "f", 1.0), ("a", "f", 1.0), ("b", "f", 2.0)],
                               "group_name string, feature string, value double")
    assert ST.kernel_density(df, 100).count() == 0


def test_pair_bins_cover_all_rows(spark):
    rng = np.random.default_rng(2)
    data = [(float(a), float(b), float(c)) for a, b, c in rng.normal(size=(200, 3))]
    data.append((None, 1.0, 1.0))
    df = spark.createDataFrame(data, "a double, b double, pass_time double")
    rows = ST.pair_bins(df, [("a", "b")], bins=20).collect()
    assert sum(r.rows for r in rows) == 200
    assert max(r.x_bin for r in rows) == 19 and min(r.x_bin for r in rows) == 0


def test_linear_fits_match_polyfit(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=50)
    y = 2.0 - 0.5 * x + rng.normal(scale=0.1, size=50)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)] + [(1.0, None)],
                               "x double, y double")
    out = {r.fit_name: r for r in ST.linear_fits(df, [("y~x", "x", "y", None),
                                                        ("y~x|none", "x", "y", F.lit(False))]).collect()}
    slope, intercept = np.polyfit(x, y, 1)
    assert out["y~x"].n == 50
    assert out["y~x"].slope == pytest.approx(slope) and out["y~x"].intercept == pytest.approx(intercept)
    assert out["y~x|none"].n == 0 and out["y~x|none"].slope is None


def newton_1d(x, y):
    b = np.zeros(2)
    X = np.column_stack([np.ones_like(x), x])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ b))
        g = X.T @ (y - p)
        H = (X.T * (p * (1 - p))) @ X
        step = np.linalg.solve(H, g)
        b += step
        if np.abs(step).max() < 1e-12:
            break
    return b


def test_logistic_fits_match_newton(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(loc=3.0, scale=2.0, size=300)
    y = (rng.random(300) < 1 / (1 + np.exp(-(0.5 - 0.8 * (x - 3))))).astype(float)
    df = spark.createDataFrame([("f", float(a), float(b)) for a, b in zip(x, y)],
                               "feature string, x double, y double")
    n, b0, b1, ll = ST.logistic_fits(df)[("f",)]
    want = newton_1d(x, y)
    assert n == 300 and b0 == pytest.approx(want[0], abs=1e-6) and b1 == pytest.approx(want[1], abs=1e-6)
    p = 1 / (1 + np.exp(-(want[0] + want[1] * x)))
    assert ll == pytest.approx(np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)))


def test_logistic_fits_separated_data_give_nulls(spark):
    df = spark.createDataFrame([("f", float(v), float(v > 0)) for v in range(-5, 6) if v != 0],
                               "feature string, x double, y double")
    _, b0, b1, _ = ST.logistic_fits(df)[("f",)]
    assert b0 is None and b1 is None


def test_logistic_fits_steep_curves_are_finite(spark):
    # outcomes that overlap in a narrow middle only, far steeper than x is wide
    data = [("f", v / 1000, float(v > 0)) for v in range(-2000, 2001) if v] + [("f", 0.001, 0.0), ("f", -0.001, 1.0)]
    df = spark.createDataFrame(data, "feature string, x double, y double")
    _, b0, b1, loglik = ST.logistic_fits(df)[("f",)]
    x, y = np.array([r[1] for r in data]), np.array([r[2] for r in data])
    p = 1 / (1 + np.exp(-np.clip(b0 + b1 * x, -700, 700)))
    assert b1 > 200 and abs(np.sum(y - p)) < 1e-4 and abs(np.sum((y - p) * x)) < 1e-4 and loglik < 0

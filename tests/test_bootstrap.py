"""Resamples and bootstrap bands against resampling rows one by one in numpy."""

from __future__ import annotations

import numpy as np
import pytest

from fieldlens.operators import bootstrap as B
from fieldlens.plans import explore


def rows_of(n: int = 400) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    draw = np.random.default_rng(3)
    x = np.round(draw.normal(2, 1, n), 1)
    return x, 1 + 0.5 * x + draw.normal(0, 1, n), (draw.random(n) < 1 / (1 + np.exp(1 - x))).astype(float)


def frame(spark, **fits):
    rows = [(name, float(a), float(b)) for name, (x, y) in fits.items() for a, b in zip(x, y)]
    return spark.createDataFrame(rows, "fit_name string, x double, y double").repartition(3)


def test_resamples_have_as_many_rows_as_the_fit(spark, monkeypatch):
    monkeypatch.setattr(B, "ROWS_PER_PART", 40)
    x, y, _ = rows_of()
    sample = B.Resamples(frame(spark, line=(x, y), other=(x[:50], y[:50])), 300, 1)
    assert len(sample.sizes["line"]) > 5
    sums = sample.sums(lambda fit, x, y, w: np.column_stack([w.sum(axis=1), w @ x, w.min(axis=1), w.max(axis=1)]), 4)
    assert (sums["line"][:, 0] == 400).all() and (sums["other"][:, 0] == 50).all()
    means = sums["line"][:, 1] / 400
    assert means.mean() == pytest.approx(x.mean(), abs=0.01)
    assert means.std() == pytest.approx(x.std() / 20, rel=0.15)


def test_a_row_is_drawn_as_often_as_in_single_draws():
    x, times = np.arange(5000.0), np.arange(5000) % 3 + 1
    pieces = list(B.resampled(x, x, times, np.full(400, times.sum()), (7,)))
    weights = np.concatenate([w for _, _, w in pieces], axis=1)
    assert (weights.sum(axis=1) == times.sum()).all() and len(pieces) == 5
    for k in (1, 2, 3):
        assert weights[:, times == k].mean() == pytest.approx(k, rel=0.01)
        assert weights[:, times == k].var() == pytest.approx(k, rel=0.02)


def test_refits_equal_those_of_the_resampled_rows(spark):
    x, y, outcome = rows_of(60)
    drawn = {}

    class Watched(B.Resamples):
        """Resamples whose weights are known, as one part holds all rows."""

        def sums(self, measure, width, fits=None):
            counted = sorted({(a, b) for a, b in zip(*drawn["rows"])})
            xs, ys = np.array(counted).T
            times = np.array([sum((a, b) == row for row in zip(*drawn["rows"])) for a, b in counted])
            ((px, py, drawn["w"]),) = B.resampled(xs, ys, times, np.full(self.replicates, 60), (5, "f", 0))
            drawn["x"], drawn["y"] = px, py
            return super().sums(measure, width, fits)

    for values, fit in ((y, B.line_fits), (outcome, B.curve_fits)):
        drawn["rows"] = (x, values)
        found = fit(Watched(frame(spark, f=(x, values)), 20, 5))["f"]
        for (intercept, slope), weights in zip(found, drawn["w"]):
            if np.isnan(slope):
                continue
            z = intercept + slope * drawn["x"]
            rest = weights * (drawn["y"] - (z if fit is B.line_fits else 1 / (1 + np.exp(-z))))
            assert abs(rest.sum()) < 1e-5 and abs((rest * drawn["x"]).sum()) < 1e-5
        assert np.isfinite(found).all(axis=1).sum() >= 18


def test_separated_outcomes_have_no_curve(spark):
    x = np.arange(20.0)
    assert np.isnan(B.curve_fits(B.Resamples(frame(spark, f=(x, (x > 9).astype(float))), 10, 1))["f"]).all()


def test_bands_of_two_seeds_agree(spark, data_root):
    first, second = ({(r.fit_name, r.point): r for r in explore.fit_confidence_bands(spark, f"{data_root}/sf0.1", seed=seed).collect()}
                     for seed in (1, 2))
    assert len(first) == 900 and first.keys() == second.keys()
    for key, a in first.items():
        b = second[key]
        assert a.lower <= a.upper and a.fitted == pytest.approx(b.fitted) and a.x == b.x
        assert max(abs(a.lower - b.lower), abs(a.upper - b.upper)) <= 0.1 * (b.upper - b.lower)

"""Metric tables against hand-computed cases and brute force; learners on synthetic rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldlens.operators import boosting as B
from fieldlens.operators import learn as L
from fieldlens.operators import metrics as M
from fieldlens.plans import models as P


def scored(spark, pairs):
    data = [(s, y, 1 if s >= 0.5 else 0) for s, y in pairs]
    return spark.createDataFrame(data, "score double, label int, prediction int")


def test_roc_auc_small_case(spark):
    roc = M.roc_curve(scored(spark, [(0.9, 1), (0.8, 0), (0.7, 1), (0.1, 0)]))
    aucs = {r.curve: r.auc for r in roc.collect()}
    assert aucs["complete"] == pytest.approx(0.75)
    assert aucs["not-complete"] == pytest.approx(0.75)
    assert aucs["macro"] == pytest.approx(0.75)


def test_average_precision_small_case(spark):
    pr = M.precision_recall_curve(scored(spark, [(0.9, 1), (0.8, 0), (0.7, 1), (0.1, 0)])).collect()
    assert {round(r.average_precision, 6) for r in pr} == {0.833333}
    assert len(pr) == 4


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_roc_matches_pairwise_count_with_ties(spark):
    rng = random.Random(7)
    pairs = [(round(rng.random(), 1), rng.randint(0, 1)) for _ in range(300)]
    roc = M.roc_curve(scored(spark, pairs)).where("curve = 'complete'").collect()
    assert roc[0].auc == pytest.approx(brute_auc(pairs))
    # one point per distinct score plus the origin
    assert len(roc) == len({s for s, _ in pairs}) + 1


def test_running_totals_match_sorted_sums(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    rng = random.Random(3)
    rows = [("a" if i % 3 else "b", float(rng.randint(0, 40)), rng.randint(0, 1)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v double, pos bigint")
    out = M.running_totals(df, "g", "v", ["pos"]).collect()
    for r in out:
        expect = sum(p for g, v, p in rows if g == r.g and v >= r.v)
        assert r.pos_cum == expect
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_classification_report_and_errors(spark):
    df = scored(spark, [(0.9, 1), (0.8, 0), (0.7, 1), (0.1, 0), (0.2, 1)])
    rep = {r.class_name: r for r in M.classification_report(df).collect()}
    assert rep["complete"].precision == pytest.approx(2 / 3)
    assert rep["complete"].recall == pytest.approx(2 / 3)
    assert rep["not-complete"].precision == pytest.approx(1 / 2)
    assert rep["accuracy"].f1 == pytest.approx(3 / 5)
    assert rep["weighted avg"].support == 5
    cells = {(r.actual_class, r.predicted_class): r.rows for r in M.class_prediction_error(df).collect()}
    assert cells == {("complete", "complete"): 2, ("complete", "not-complete"): 1,
                     ("not-complete", "complete"): 1, ("not-complete", "not-complete"): 1}


def synthetic(spark, n=400, seed=5):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 5))
    logit = 1.5 * x[:, 0] - x[:, 4] + 0.5 * x[:, 1]
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    data = [(1000 + i // 50, i, *map(float, x[i]), int(y[i])) for i in range(n)]
    cols = ", ".join(["game_id bigint", "play_id bigint"] + [f"{f} double" for f in L.FEATURES]
                     + [f"{L.LABEL} int"])
    return spark.createDataFrame(data, cols), x, y


def test_scalers_obey_their_laws(spark):
    df, x, _ = synthetic(spark, 100)
    std = np.array(L.scale(df, "standard").select(*L.FEATURES).collect())
    assert np.allclose(std.mean(axis=0), 0, atol=1e-9) and np.allclose(std.std(axis=0), 1)
    mm = np.array(L.scale(df, "minmax").select(*L.FEATURES).collect())
    assert mm.min() == pytest.approx(0) and mm.max() == pytest.approx(1)
    ma = np.array(L.scale(df, "maxabs").select(*L.FEATURES).collect())
    assert np.allclose(np.abs(ma).max(axis=0), 1)


def test_holdout_split_is_stable(spark):
    df, _, _ = synthetic(spark, 400)
    a = {(r.game_id, r.play_id): r.split for r in L.holdout_split(df).collect()}
    b = {(r.game_id, r.play_id): r.split
         for r in L.holdout_split(df.repartition(7).orderBy(F.rand())).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.2) <= 3 * math.sqrt(0.16 / len(a))


def newton_logistic(x, y, c=1.0):
    w = np.zeros(x.shape[1])
    s = 2 * y - 1
    for _ in range(100):
        m = s * (x @ w)
        sig = 1 / (1 + np.exp(m))
        grad = w - c * x.T @ (s * sig)
        hess = np.eye(len(w)) + c * (x.T * (sig * (1 - sig))) @ x
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_logistic_matches_newton(spark):
    df, x, y = synthetic(spark, 300)
    w = L.fit_logistic(df)
    assert np.allclose(w, newton_logistic(x, y), atol=1e-5)


def auc_np(score, y):
    return brute_auc(list(zip(score, y)))


@pytest.mark.parametrize("kind", ["newton", "gradient", "adaboost", "forest"])
def test_learners_rank_held_out_rows(spark, kind):
    df, _, _ = synthetic(spark, 400)
    train, test = df.where("play_id % 5 != 0"), df.where("play_id % 5 = 0")
    if kind == "forest":
        out = L.score_forest(L.fit_forest(train), test)
    elif kind == "adaboost":
        ens = B.fit_adaboost(train, rounds=30)
        out = test.withColumn("score", L.sigmoid(F.lit(2.0) * ens.margin()))
    else:
        ens = B.fit_boosted(train, trees=20, second_order=(kind == "newton"))
        out = test.withColumn("score", L.sigmoid(ens.margin()))
    rows = out.select("score", L.LABEL).collect()
    assert auc_np([r.score for r in rows], [r[L.LABEL] for r in rows]) > 0.7


def plain_boosting(x, y, points, trees, rate=0.3):
    """Depth-2 Newton boosting by trying every split of every node on the rows themselves."""
    margin = np.zeros(len(y))
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        g, h = p - y, p * (1 - p)
        worth = lambda rows: g[rows].sum() ** 2 / (h[rows].sum() + 1)

        def grow(rows, depth):
            best = (1e-12, None)
            for f, cuts in enumerate(points if depth else []):
                for cut in cuts:
                    low, high = rows[x[rows, f] < cut], rows[x[rows, f] >= cut]
                    if len(low) and len(high) and min(h[low].sum(), h[high].sum()) >= 1:
                        gain = worth(low) + worth(high) - worth(rows)
                        best = (gain, (low, high)) if gain > best[0] + 1e-12 else best
            if best[1]:
                grow(best[1][0], depth - 1), grow(best[1][1], depth - 1)
            else:
                margin[rows] += rate * -g[rows].sum() / (h[rows].sum() + 1)

        grow(np.arange(len(y)), 2)
    return margin


@pytest.mark.parametrize("per_task", [10_000, 100])
def test_boosting_equals_trying_every_split(spark, monkeypatch, per_task):
    monkeypatch.setattr(B, "ROWS_PER_TASK", per_task)
    df, x, y = synthetic(spark, 350)
    points = list(B.split_points(df, bins=8).values())
    model = B.fit_boosted(df, trees=6, depth=2, rate=0.3, bins=8)
    found = {r["play_id"]: r["m"] for r in df.select("play_id", model.margin().alias("m")).collect()}
    assert [found[i] for i in range(350)] == pytest.approx(plain_boosting(x, y, points, 6).tolist())


def test_boosting_without_rows(spark):
    df, _, _ = synthetic(spark, 10)
    assert not B.fit_boosted(df.limit(0)).trees and not B.fit_adaboost(df.limit(0)).trees


def test_weeks_are_forecast_from_earlier_ones(spark):
    df, x, y = synthetic(spark, 240)
    week = np.arange(240) % 4 + 2 * (np.arange(240) % 4 > 1)
    rows = df.withColumn("week", (F.col("play_id") % 4 + F.when(F.col("play_id") % 4 > 1, 2).otherwise(0)).cast("long"))
    found = {r["play_id"]: r for r in P.forecast_weeks(rows).collect()}
    assert set(found) == set(np.flatnonzero(week > 0).tolist())
    for w in (1, 4, 5):
        past = week < w
        mean, deviation = x[past].mean(axis=0), x[past].std(axis=0)
        weights = newton_logistic((x[past] - mean) / deviation, y[past])
        for i in np.flatnonzero(week == w).tolist():
            assert found[i]["score"] == pytest.approx(1 / (1 + np.exp(-(x[i] - mean) / deviation @ weights)), abs=1e-5)
            assert (found[i]["training_rows"], found[i]["label"], found[i]["week"]) == (past.sum(), y[i], w)
    assert P.forecast_weeks(rows.where("week = 1")).count() == 0


def test_quality_tables_keep_models_apart(spark):
    schema = "game_id long, play_id long, label int, score double, prediction int"
    right = spark.createDataFrame([(1, 1, 1, 0.9, 1), (1, 2, 0, 0.2, 0), (1, 3, 1, 0.8, 1)], schema)
    wrong = spark.createDataFrame([(1, 1, 1, 0.1, 0), (1, 2, 0, 0.7, 1), (1, 3, 1, 0.3, 0)], schema)
    tables = P.quality_tables({"right": right, "wrong": wrong})
    errors = {(r.model, r.actual_class, r.predicted_class): r.rows
              for r in tables["completion_class_errors"].where("rows > 0").collect()}
    assert errors == {("right", "complete", "complete"): 2, ("right", "not-complete", "not-complete"): 1,
                      ("wrong", "complete", "not-complete"): 2, ("wrong", "not-complete", "complete"): 1}
    accuracy = {r.model: r.precision
                for r in tables["completion_class_reports"].where("class_name = 'accuracy'").collect()}
    assert accuracy == {"right": 1.0, "wrong": 0.0}
    areas = {r.model: r.auc for r in tables["completion_roc_curves"].where("curve = 'complete'").collect()}
    assert areas == {"right": 1.0, "wrong": 0.0}
    assert {r.model for r in tables["completion_precision_recall_curves"].collect()} == {"right", "wrong"}


def test_completions_over_expected(spark):
    scores = spark.createDataFrame([(1, 1, 1, 0.75), (1, 2, 0, 0.5), (1, 3, 1, 0.5)],
                                   "game_id long, play_id long, label int, score double")
    roles = spark.createDataFrame([(1, 1, 10, 20), (1, 2, 10, None)],
                                  "game_id long, play_id long, passer long, receiver long")
    tracking = spark.createDataFrame([(10, "B"), (10, "A"), (10, None), (20, None)], "nfl_id long, display_name string")
    found = {tuple(r) for r in P.over_expected(scores, roles, tracking).collect()}
    assert found == {("passer", 10, "A", 2, 1, 1.25, -0.25), ("receiver", 20, None, 1, 1, 0.75, 0.25)}


def test_scaling_by_training_rows(spark):
    rows = spark.createDataFrame([(1, n, *[float(n)] * 5, 0) for n in (1, 2, 4)],
                                 "game_id long, play_id long, " + ", ".join(f"{f} double" for f in L.FEATURES) + ", "
                                 + L.LABEL + " int")
    scaled = L.scale(rows, "maxabs", fit_on=rows.where("play_id < 4")).orderBy("play_id").collect()
    assert [r[L.FEATURES[0]] for r in scaled] == [0.5, 1.0, 2.0]


def test_reports_are_read_from_the_quality_tables(spark):
    schema = "label int, score double, prediction int"
    right = spark.createDataFrame([(1, 0.9, 1), (0, 0.2, 0), (0, 0.1, 0)], schema)
    mixed = spark.createDataFrame([(1, 0.9, 1), (0, 0.8, 1), (1, 0.7, 1)], schema)
    tables = P.quality_tables({"logistic_completion_model": right, "adaboost_completion_model": mixed})
    found = {(r["model"].split("_")[0], r["class_name"]): tuple(r)[2:] for r in P.class_quality(tables).collect()}
    assert found == {
        ("logistic", "complete"): (1, 1, 1, 1.0, 1.0, 1.0, 1.0, 1.0),
        ("logistic", "not-complete"): (2, 2, 2, 1.0, 1.0, 1.0, 1.0, 1.0),
        ("adaboost", "complete"): (2, 3, 2, 2 / 3, 1.0, 0.8, 0.5, pytest.approx(5 / 6)),
        ("adaboost", "not-complete"): (1, 0, 0, 0.0, 0.0, 0.0, 0.5, pytest.approx(5 / 6))}
    rows = spark.range(50).select(F.lit(1).alias("game_id"), F.col("id").alias("play_id"))
    report = {r["model"].split("_")[0]: r for r in P.compare_models(rows, tables).collect()}
    assert {m: tuple(r)[4:] for m, r in report.items()} == {
        "logistic": (1.0, 1.0, 1.0, 1.0), "adaboost": (2 / 3, 0.5, 2 / 3, 1.0)}
    assert all(r["train_rows"] + r["test_rows"] == 50 for r in report.values())

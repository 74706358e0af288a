"""Completion-model building blocks: feature scaling, the holdout split and the learners.

Everything runs as Spark aggregations over the feature rows.  What reaches the
driver is bounded by the model, never by the data: one row of column
statistics per scaler, and the weights or trees of a model.

* ``model_rows``     - feature rows with every model feature and the label present
* ``scale``          - standard, min-max or max-abs scaling with statistics over all rows
* ``holdout_split``  - a reproducible hash-based train/test assignment
* ``fit_logistic``   - no-intercept L2 logistic regression (MLlib)
* ``fit_forest``     - random forest (MLlib)
* ``score_*``        - the fitted models as Spark column expressions
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("yardline_true", "snap_y_diff", "pass_x_diff", "pass_coord_area", "pass_time")
LABEL = "pass_complete_flag"
KEYS = ("game_id", "play_id")


# ------------------------------------------------------------------ rows and scaling

def model_rows(feats: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """Keys, features as doubles and the integer label, for rows with all of them present."""
    present = F.col(label).isNotNull()
    for f in features:
        present = present & F.col(f).isNotNull()
    return feats.where(present).select(*KEYS, *[F.col(f).cast("double").alias(f) for f in features],
                                       F.col(label).cast("int").alias(label))


def scale(rows: DataFrame, method: str, features=FEATURES, fit_on: DataFrame | None = None) -> DataFrame:
    """Scale each feature with statistics taken over all of ``rows``, or over ``fit_on`` where given.

    ``standard``: (x - mean) / population sd; ``minmax``: (x - min) / (max - min);
    ``maxabs``: x / max|x|.  A feature with no spread (or all zeros) becomes 0.
    The statistics are one aggregate row; the scaling itself is a projection.
    """
    aggs = []
    for f in features:
        if method == "standard":
            aggs += [F.avg(f).alias(f"{f}__a"), F.stddev_pop(f).alias(f"{f}__b")]
        elif method == "minmax":
            aggs += [F.min(f).alias(f"{f}__a"), F.max(f).alias(f"{f}__b")]
        elif method == "maxabs":
            aggs += [F.max(F.abs(F.col(f))).alias(f"{f}__a")]
        else:
            raise ValueError(f"unknown scaling {method!r}")
    stats = (rows if fit_on is None else fit_on).agg(*aggs).first()
    out = []
    for f in features:
        x = F.col(f)
        if method == "standard":
            mean, sd = stats[f"{f}__a"], stats[f"{f}__b"]
            expr = F.lit(0.0) if not sd else (x - F.lit(mean)) / F.lit(sd)
        elif method == "minmax":
            lo, hi = stats[f"{f}__a"], stats[f"{f}__b"]
            expr = F.lit(0.0) if lo is None or hi == lo else (x - F.lit(lo)) / F.lit(hi - lo)
        else:
            top = stats[f"{f}__a"]
            expr = F.lit(0.0) if not top else x / F.lit(top)
        out.append(expr.cast("double").alias(f))
    others = [c for c in rows.columns if c not in features]
    return rows.select(*[c for c in rows.columns if c in KEYS], *out,
                       *[c for c in others if c not in KEYS])


def holdout_split(rows: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' or 'test') drawn from a hash of the row key and the seed.

    The draw depends on nothing but ``(game_id, play_id)`` and ``seed``, so it
    is stable across reruns, partitionings and later additions of rows.
    """
    u = F.pmod(F.xxhash64(*[F.col(k) for k in KEYS], F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.withColumn("split", F.when(u < F.lit(test_share), F.lit("test")).otherwise(F.lit("train")))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


# ------------------------------------------------------------------ logistic regression

def fit_logistic(train: DataFrame, features=FEATURES, label: str = LABEL, c: float = 1.0,
                 max_iter: int = 1000, tol: float = 1e-12) -> list[float]:
    """Weights minimising ``0.5 |w|^2 + C * sum log(1 + exp(-s w.x))`` with no intercept.

    MLlib minimises ``mean loss + reg / 2 |w|^2``; the two agree with
    ``reg = 1 / (C n)``.  The problem is strictly convex, so the solution is unique.
    """
    n = train.count()
    if n == 0:
        return [0.0] * len(features)
    data = VectorAssembler(inputCols=list(features), outputCol="_features").transform(
        train.select(*features, F.col(label).cast("double").alias("_label")))
    model = LogisticRegression(featuresCol="_features", labelCol="_label", fitIntercept=False,
                               standardization=False, elasticNetParam=0.0, regParam=1.0 / (c * n),
                               maxIter=max_iter, tol=tol).fit(data)
    return [float(v) for v in model.coefficients]


def score_linear(weights, features=FEATURES) -> Column:
    """The logistic score ``1 / (1 + exp(-w.x))`` as a column."""
    z = F.lit(0.0)
    for w, f in zip(weights, features):
        z = z + F.lit(float(w)) * F.col(f)
    return sigmoid(z)


# ------------------------------------------------------------------ random forest

def fit_forest(train: DataFrame, features=FEATURES, label: str = LABEL, trees: int = 10,
               seed: int = 42, max_depth: int = 30):
    """A bootstrap random forest with Gini splits and sqrt(features) tried per split."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    data = assembler.transform(train.select(*features, F.col(label).cast("double").alias("_label")))
    model = RandomForestClassifier(featuresCol="_features", labelCol="_label", numTrees=trees,
                                   impurity="gini", featureSubsetStrategy="sqrt", bootstrap=True,
                                   maxDepth=max_depth, seed=seed).fit(data)
    return assembler, model


def score_forest(fitted, rows: DataFrame) -> DataFrame:
    """``rows`` with ``score``: the forest's mean leaf share of completions."""
    assembler, model = fitted
    out = model.transform(assembler.transform(rows))
    return out.withColumn("score", vector_to_array("probability")[1]).drop(
        "_features", "rawPrediction", "probability", "prediction")

"""Completion-model jobs; each takes ``(spark, base_dir)``.

The per-play completion features are computed from tracking once per job and
stored in the checkpoint folder; scaling, the holdout split, the five
classifiers and their quality tables all read that stored table.

Scalers compute their statistics over all feature rows, test rows included,
and the split is a hash of the play key, so every model sees the same
training and test rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.operators import boosting as B
from fieldlens.operators import learn as L
from fieldlens.operators import metrics as M
from fieldlens.operators import spatial as S
from fieldlens.plans import receivers as R
from fieldlens.plans import views as V
from fieldlens.session import materialize
from fieldlens.sources.catalog import register_tables
from fieldlens.sources.tables import Tables

SCALER_OF = {
    "logistic": "standard",
    "random_forest": "maxabs",
    "adaboost": "minmax",
    "gradient_boosting": "maxabs",
    "newton_boosting": "standard",
}

# The quality tables that the report of all models publishes, by view name.
QUALITY_VIEWS = {
    "completion_class_errors": M.class_prediction_error,
    "completion_class_reports": M.classification_report,
    "completion_roc_curves": M.roc_curve,
    "completion_precision_recall_curves": M.precision_recall_curve,
}


def feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model rows (keys, five features, label), stored once for the repeated passes over them."""
    return materialize(L.model_rows(R.features_frame(Tables.load(spark, base_dir))))


def _scaled(spark, base_dir, method):
    return L.scale(feature_rows(spark, base_dir), method)


def standard_scale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each model feature centred and divided by its population standard deviation."""
    return _scaled(spark, base_dir, "standard")


def minmax_scale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each model feature mapped onto [0, 1] by its minimum and maximum."""
    return _scaled(spark, base_dir, "minmax")


def maxabs_scale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each model feature divided by its largest absolute value."""
    return _scaled(spark, base_dir, "maxabs")


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train or test (about 20%) per feature row, from a hash of the play key and seed 42."""
    return L.holdout_split(feature_rows(spark, base_dir)).select("game_id", "play_id", "split")


def _labelled(scored: DataFrame) -> DataFrame:
    return scored.select("game_id", "play_id", F.col(L.LABEL).alias("label"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("prediction"))


def _train_test(rows: DataFrame, method: str | None, scale_on_training: bool = False):
    split = L.holdout_split(rows)
    if method:
        split = L.scale(split, method, fit_on=split.where("split = 'train'") if scale_on_training else None)
    split = materialize(split)
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test"), split


def _logistic(rows: DataFrame):
    train, _, split = _train_test(rows, "standard")
    return L.fit_logistic(train), split


def logistic_completion_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weights of the no-intercept L2 logistic model fitted on the training rows."""
    weights, _ = _logistic(feature_rows(spark, base_dir))
    return _weights_table(spark, weights)


def _weights_table(spark: SparkSession, weights: list[float]) -> DataFrame:
    data = [("intercept", 0.0)] + [(f, float(w)) for f, w in zip(L.FEATURES, weights)]
    return spark.createDataFrame(data, "term string, weight double")


def _logistic_scores(rows: DataFrame) -> DataFrame:
    weights, split = _logistic(rows)
    scored = split.withColumn("score", L.score_linear(weights))
    return scored.select("game_id", "play_id", "split", F.col(L.LABEL).alias("label"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("prediction"))


def completion_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feature row scored by the fitted logistic model, with its split."""
    return _logistic_scores(feature_rows(spark, base_dir))


def _test_scores(spark, base_dir):
    return completion_model_scores(spark, base_dir).where(F.col("split") == "test").drop("split")


def class_prediction_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out rows by actual and predicted completion class."""
    return M.class_prediction_error(_test_scores(spark, base_dir))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the held-out predictions."""
    return M.classification_report(_test_scores(spark, base_dir))


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points and areas of the held-out completion scores."""
    return M.roc_curve(_test_scores(spark, base_dir))


def precision_recall_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall per score threshold of the held-out completions."""
    return M.precision_recall_curve(_test_scores(spark, base_dir))


# ------------------------------------------------------------------ tree and boosted models

def _model_scores(rows: DataFrame, model: str, scaling: bool = True, scale_on_training: bool = False) -> DataFrame:
    """Test rows of ``model`` with label, score and prediction."""
    train, test, _ = _train_test(rows, SCALER_OF[model] if scaling else None, scale_on_training)
    if model == "logistic":
        return _labelled(test.withColumn("score", L.score_linear(L.fit_logistic(train))))
    if model == "random_forest":
        return _labelled(L.score_forest(L.fit_forest(train), test))
    if model == "adaboost":
        ens = B.fit_adaboost(train)
        return _labelled(test.withColumn("score", L.sigmoid(F.lit(2.0) * ens.margin())))
    ens = B.fit_boosted(train, second_order=(model == "newton_boosting"))
    return _labelled(test.withColumn("score", L.sigmoid(ens.margin())))


def random_forest_completion_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out scores of a 10-tree random forest on max-abs-scaled features."""
    return _model_scores(feature_rows(spark, base_dir), "random_forest")


def adaboost_completion_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out scores of 200 rounds of real AdaBoost over stumps on min-max-scaled features."""
    return _model_scores(feature_rows(spark, base_dir), "adaboost")


def gradient_boosting_completion_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out scores of 100 depth-3 gradient-boosted trees on max-abs-scaled features."""
    return _model_scores(feature_rows(spark, base_dir), "gradient_boosting")


def newton_boosting_completion_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out scores of 100 depth-3 second-order boosted trees on standard-scaled features."""
    return _model_scores(feature_rows(spark, base_dir), "newton_boosting")


def all_model_scores(rows: DataFrame, scaling: bool = True, scale_on_training: bool = False) -> dict[str, DataFrame]:
    """Stored held-out scores of all five classifiers by model name.

    The models are trained side by side: each runs many short jobs, which leave most of a cluster idle.
    """
    def score(model):
        return materialize(_model_scores(rows, model, scaling, scale_on_training))

    with ThreadPoolExecutor(len(SCALER_OF)) as pool:
        found = {f"{model}_completion_model": pool.submit(score, model) for model in SCALER_OF}
        return {name: scores.result() for name, scores in found.items()}


def quality_tables(scores: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each quality table over the held-out scores of all models, with the model's name in front."""
    return {view: reduce(DataFrame.unionByName, [
        table(scored).select(F.lit(model).alias("model"), "*") for model, scored in scores.items()])
        for view, table in QUALITY_VIEWS.items()}


def _areas(tables: dict[str, DataFrame]) -> DataFrame:
    """Area under the ROC curve of each model and class."""
    return (tables["completion_roc_curves"].groupBy("model", F.col("curve").alias("class_name"))
            .agg(F.first("auc").alias("auc")))


def compare_models(rows: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per model from the quality tables: scaler, sizes, accuracy, AUC, precision and recall."""
    sizes = {r["split"]: r["count"] for r in L.holdout_split(rows).groupBy("split").count().collect()}
    reports = tables["completion_class_reports"]
    scalers = rows.sparkSession.createDataFrame(
        [(f"{model}_completion_model", scaler) for model, scaler in SCALER_OF.items()], "model string, scaler string")
    accuracy = reports.where("class_name = 'accuracy'").select("model", F.col("precision").alias("accuracy"))
    complete = reports.where("class_name = 'complete'").select("model", "class_name", "precision", "recall")
    return (scalers.join(accuracy, "model").join(complete, "model").join(_areas(tables), ["model", "class_name"], "left")
            .select("model", "scaler", F.lit(sizes.get("train", 0)).cast("bigint").alias("train_rows"),
                    F.lit(sizes.get("test", 0)).cast("bigint").alias("test_rows"), "accuracy", "auc", "precision", "recall"))


def _stored(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: materialize(table) for name, table in tables.items()}


def completion_models_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All five classifiers on the same split: sizes, accuracy, AUC, precision and recall.

    The class errors, per-class reports, ROC and precision-recall curves of every model
    are published as the temporary views of ``QUALITY_VIEWS``.
    """
    rows = feature_rows(spark, base_dir)
    tables = _stored(quality_tables(all_model_scores(rows)))
    register_tables(tables)
    return compare_models(rows, tables)


def completion_models_report_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report of all models on the features as written and on the corrected ones, side by side.

    On the corrected features, scalers take their statistics from training rows only.  The quality
    tables of both are published as the views of ``QUALITY_VIEWS`` with ``_by_rules`` added to the name.
    """
    corrected = materialize(L.model_rows(R.corrected_features_frame(Tables.load(spark, base_dir))))
    reports, views = [], []
    for rules, rows in (("written", feature_rows(spark, base_dir)), ("corrected", corrected)):
        tables = _stored(quality_tables(all_model_scores(rows, scale_on_training=rules == "corrected")))
        named = F.lit(rules).alias("rules")
        views.append({f"{name}_by_rules": table.select(named, "*") for name, table in tables.items()})
        reports.append(compare_models(rows, tables).select(named, "*"))
    register_tables({name: table.unionByName(views[1][name]) for name, table in views[0].items()})
    return reports[0].unionByName(reports[1])


def completion_models_evaluation(spark: SparkSession, base_dir: str, scaling: bool = True) -> DataFrame:
    """Support, hits, precision, recall, F1 and areas of each classifier and class on the held-out rows.

    The views of ``QUALITY_VIEWS`` hold the full tables of every model, and ``completion_logistic_weights``
    the logistic model's coefficients.  With ``scaling`` off, the models are trained on the features as they are.
    """
    rows = feature_rows(spark, base_dir)
    tables = _stored(quality_tables(all_model_scores(rows, scaling)))
    train, _, _ = _train_test(rows, SCALER_OF["logistic"] if scaling else None)
    register_tables({**tables, "completion_logistic_weights": _weights_table(spark, L.fit_logistic(train))})
    return class_quality(tables)


def class_quality(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per model and class from the quality tables."""
    predicted = tables["completion_class_errors"].groupBy("model", F.col("predicted_class").alias("class_name")).agg(
        F.sum("rows").alias("predicted_rows"),
        F.sum(F.when(F.col("actual_class") == F.col("predicted_class"), F.col("rows")).otherwise(0)).alias("correct_rows"))
    average = tables["completion_precision_recall_curves"].groupBy("model").agg(
        F.first("average_precision").alias("average_precision"))
    return (tables["completion_class_reports"].join(predicted, ["model", "class_name"])
            .join(_areas(tables), ["model", "class_name"], "left").join(average, "model", "left")
            .select("model", "class_name", "support", "predicted_rows", "correct_rows", "precision", "recall", "f1",
                    "auc", "average_precision"))


def completion_over_expected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per passer and per targeted receiver, completions against those the logistic model expected."""
    tables = Tables.load(spark, base_dir)
    view = S.with_target_flags(V.pass_view(tables), tie_break=True)
    roles = view.groupBy("game_id", "play_id").agg(
        F.min(F.when(F.col("position") == "QB", F.col("nfl_id"))).alias("passer"),
        F.min(F.when(F.col("targeted_receiver_flag") == 1, F.col("nfl_id"))).alias("receiver"))
    return over_expected(completion_model_scores(spark, base_dir), roles, tables.tracking)


def over_expected(scores: DataFrame, roles: DataFrame, tracking: DataFrame) -> DataFrame:
    """Sum labels and scores of plays by role and player; ``roles`` has a column of player ids for each role."""
    names = ("passer", "receiver")
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("role"), F.col(n).alias("nfl_id")) for n in names]))
    totals = (scores.join(roles, ["game_id", "play_id"]).select("label", "score", each.alias("r"))
              .where("r.nfl_id IS NOT NULL").groupBy("r.role", "r.nfl_id").agg(
                  F.count(F.lit(1)).alias("plays"), F.sum("label").cast("bigint").alias("completions"),
                  F.sum("score").alias("expected_completions")))
    players = tracking.groupBy("nfl_id").agg(F.min("display_name").alias("player_name"))
    return totals.join(players, "nfl_id", "left").select(
        "role", "nfl_id", "player_name", "plays", "completions", "expected_completions",
        (F.col("completions") - F.col("expected_completions")).alias("over_expected"))


def weekly_completion_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each week's completions as predicted by a model of all earlier weeks."""
    games = Tables.load(spark, base_dir).games.groupBy("game_id").agg(F.max("week").alias("week")).where("week IS NOT NULL")
    return forecast_weeks(materialize(feature_rows(spark, base_dir).join(games, "game_id")))


def forecast_weeks(rows: DataFrame) -> DataFrame:
    """Score the rows of each ``week`` with the logistic model trained on the rows of earlier weeks.

    Features are scaled with statistics of the training rows alone.  The first week has no
    model and gives no rows.  The models, one for each week of a season, are trained side by side.
    """
    sizes = sorted((r["week"], r["count"]) for r in rows.groupBy("week").count().collect())

    def score(at: int) -> DataFrame:
        week, before = sizes[at][0], F.col("week") < sizes[at][0]
        scaled = materialize(L.scale(rows.where(F.col("week") <= week), "standard", fit_on=rows.where(before)))
        weights = L.fit_logistic(scaled.where(before))
        return scaled.where(F.col("week") == week).select(
            "game_id", "play_id", "week", F.lit(sum(n for _, n in sizes[:at])).cast("long").alias("training_rows"),
            F.col(L.LABEL).alias("label"), L.score_linear(weights).alias("score"))

    with ThreadPoolExecutor(4) as pool:
        scored = list(pool.map(score, range(1, len(sizes))))
    schema = "game_id long, play_id long, week long, training_rows long, label int, score double"
    return reduce(DataFrame.unionByName, scored) if scored else rows.sparkSession.createDataFrame([], schema)

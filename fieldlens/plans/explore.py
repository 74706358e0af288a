"""Exploration jobs on the per-play completion features; each takes ``(spark, base_dir)``.

They produce the tables behind the exploratory plots: the time-to-throw
histogram, kernel densities, pairwise 2-D bins, least-squares and logistic fits
and bootstrap bands around those fits.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.operators import bootstrap as B
from fieldlens.operators import geometry as G
from fieldlens.operators import stats as ST
from fieldlens.plans import receivers as R
from fieldlens.session import materialize
from fieldlens.sources.tables import Tables

DENSITY_FEATURES = ("pass_time", "snap_coord_area", "pass_coord_area", "play_epa",
                    "play_comp_air_epa", "play_comp_yac_epa")
MODEL_FEATURES = ("yardline_true", "snap_y_diff", "pass_x_diff", "pass_coord_area", "pass_time")
LOGISTIC_FEATURES = ("yardline_true", "pass_time", "snap_y_diff", "pass_x_diff", "pass_coord_area")
HUE_PAIRS = (("snap_y_diff", "pass_coord_area"), ("snap_coord_area", "pass_coord_area"),
             ("snap_y_diff", "pass_x_diff"))
LABEL = "pass_complete_flag"


def features_with_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completion features with cohort flags, stored once for the repeated passes over it."""
    return materialize(G.with_cohorts(R.features_frame(Tables.load(spark, base_dir))))


def pass_time_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of time to throw in 30 equal-width bins."""
    return ST.histogram(features_with_cohorts(spark, base_dir), "pass_time", 30)


def feature_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kernel densities of six features: three-plus receivers, and per receiver count for 1-4 s throws."""
    rows = features_with_cohorts(spark, base_dir)
    three = rows.where("three_plus").withColumn("group_name", F.lit("three_plus"))
    by_count = (rows.where(F.col("over_1s") & F.col("under_4s"))
                .withColumn("group_name", F.col("receiver_count").cast("string")))
    values = ST.long_values(three.unionByName(by_count), DENSITY_FEATURES)
    return ST.kernel_density(values, 100)


def feature_pair_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """2-D bins of every pair of six features (three-plus receivers) and of three pairs over all rows.

    ``part`` tells the two sets of rows apart, as one pair is binned over both.
    """
    rows = features_with_cohorts(spark, base_dir)
    three_plus = ST.pair_bins(rows.where("three_plus"), list(combinations(DENSITY_FEATURES, 2)))
    every = ST.pair_bins(rows, list(HUE_PAIRS))
    return (three_plus.select(F.lit("three_plus").alias("part"), "*")
            .unionByName(every.select(F.lit("all").alias("part"), "*")))


def _linear_specs():
    return [
        ("play_epa~pass_time", "pass_time", "play_epa", None),
        ("play_comp_air_epa~pass_time", "pass_time", "play_comp_air_epa", None),
        ("play_comp_yac_epa~pass_time", "pass_time", "play_comp_yac_epa", None),
        ("play_comp_air_epa~pass_coord_area", "pass_coord_area", "play_comp_air_epa",
         F.col("area_cohort")),
    ]


def epa_linear_fits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares lines of play value on time to throw, and completed air value on hull area."""
    return ST.linear_fits(features_with_cohorts(spark, base_dir), _linear_specs())


def _logistic_long(rows: DataFrame) -> DataFrame:
    items = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x"))
             for f in LOGISTIC_FEATURES]
    return (rows.select(F.col(LABEL).alias("y"), "game_id", "play_id",
                        F.explode(F.array(*items)).alias("r"))
            .select("game_id", "play_id", "r.feature", "r.x", "y")
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))


def completion_logistic_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-variable logistic curves of completion on each of the five model features."""
    rows = features_with_cohorts(spark, base_dir)
    fits = ST.logistic_fits(_logistic_long(rows))
    data = [(f, fits.get((f,), (0, None, None, None))[0],
             *fits.get((f,), (0, None, None, None))[1:]) for f in LOGISTIC_FEATURES]
    return spark.createDataFrame(
        data, "feature string, n bigint, intercept double, slope double, log_likelihood double")


def _fit_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(fit_name, x, y)`` of all rows of the lines, and of the logistic curves."""
    lines = [rows.where(F.lit(True) if cond is None else cond).select(
        F.lit(name).alias("fit_name"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
        for name, x, y, cond in _linear_specs()]
    curves = _logistic_long(rows).select(F.concat(F.lit(LABEL + "~"), "feature").alias("fit_name"), "x", F.col("y").cast("double"))
    return reduce(DataFrame.unionByName, lines).where(F.col("x").isNotNull() & F.col("y").isNotNull()), curves


def fit_confidence_bands(spark: SparkSession, base_dir: str, replicates: int = 1000,
                         points: int = 100, seed: int = 42) -> DataFrame:
    """95% bootstrap bands around the four lines and five logistic curves.

    Each resample has as many rows as its fit, drawn with replacement, and is refitted in
    the same way.  Resamples depend on the seed only, not on how rows are stored.
    """
    found = []
    for logistic, long in enumerate(_fit_rows(features_with_cohorts(spark, base_dir))):
        resamples = B.Resamples(long, replicates, seed)
        parameters = B.curve_fits(resamples) if logistic else B.line_fits(resamples)
        full = {r["fit_name"]: r for r in long.groupBy("fit_name").agg(
            F.min("x").alias("low"), F.max("x").alias("high"), F.regr_slope("y", "x").alias("slope"),
            F.regr_intercept("y", "x").alias("intercept")).collect()}
        curves = ST.logistic_fits(long, group_cols=("fit_name",)) if logistic else {}
        for name, row in sorted(full.items()):
            x = np.array(ST.grid_points(row["low"], row["high"], points))
            intercept, slope = curves[(name,)][1:3] if logistic else (row["intercept"], row["slope"])
            fitted = np.full(len(x), np.nan)
            if slope is not None:
                z = intercept + slope * x
                fitted = 1 / (1 + np.exp(-np.clip(z, -700, 700))) if logistic else z
            lower, upper = B.bands(parameters[name], x, bool(logistic))
            found += [(name, k, *(None if np.isnan(v) else float(v) for v in values))
                      for k, values in enumerate(zip(x, fitted, lower, upper))]
    return spark.createDataFrame(found, "fit_name string, point int, x double, fitted double, lower double, upper double")

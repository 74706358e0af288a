"""Receiver-geometry jobs on downfield passes; each takes ``(spark, base_dir)``.

The chain is: exploratory per-player view ->
route runners -> one row per play with extents and point lists -> hull area
and centre -> the per-play completion feature matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.functions import columns as C
from fieldlens.functions import hull as H
from fieldlens.operators import geometry as G
from fieldlens.operators import plays as P
from fieldlens.plans import views as V
from fieldlens.sources.tables import Tables

PLAY = list(C.PLAY)


def runner_rows(tables: Tables) -> DataFrame:
    return G.route_runners(V.exploratory_view(tables))


def geometry_frame(tables: Tables) -> DataFrame:
    """One row per downfield pass with route runners: extents, lists, hulls and centres."""
    return G.with_hulls(G.play_formations(runner_rows(tables)))


def features_frame(tables: Tables) -> DataFrame:
    return G.completion_features(geometry_frame(tables))


def corrected_features_frame(tables: Tables) -> DataFrame:
    """The feature matrix from the corrected pass view, for attempts that are also downfield passes."""
    downfield = P.filter_downfield_passes(tables.plays).select(*PLAY)
    rows = V.pass_view(tables, corrected=True).join(downfield, PLAY, "left_semi")
    return G.completion_features(G.with_hulls(G.play_formations(G.route_runners(rows))))


def route_runners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receivers who ran a route on each downfield pass."""
    rows = runner_rows(Tables.load(spark, base_dir))
    return rows.select("game_id", "play_id", "nfl_id", "snap_x", "snap_y", "pass_x", "pass_y",
                       "arrived_x", "arrived_y", "crossed_line", "swing")


def formation_extents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread of the route runners along and across the field at snap, pass and arrival."""
    df = G.play_formations(runner_rows(Tables.load(spark, base_dir)))
    cols = ["game_id", "play_id", "receiver_count"]
    for s in G.STAGES:
        for a in ("x", "y"):
            cols += [f"{s}_{a}_min", f"{s}_{a}_max", f"{s}_{a}_diff"]
    return df.select(*cols)


def receiver_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per downfield pass and stage, the route runners' positions as a sorted point list."""
    df = G.play_formations(runner_rows(Tables.load(spark, base_dir)))
    return G.stage_rows(df, ("coords",))


def receiver_hull_area(spark: SparkSession, base_dir: str) -> DataFrame:
    pts = receiver_points(spark, base_dir)
    return pts.select(*PLAY, "stage", "receiver_count", H.hull_area("coords").alias("coord_area"))


def receiver_hull_center(spark: SparkSession, base_dir: str) -> DataFrame:
    pts = receiver_points(spark, base_dir)
    return (pts.select(*PLAY, "stage", H.hull_center("coords").alias("coord_center"))
            .withColumns({"center_x": F.col("coord_center.x"),
                          "center_y": F.col("coord_center.y")}))


def formation_center_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    return geometry_frame(Tables.load(spark, base_dir)).select(
        *PLAY, "center_x_diff", "center_y_diff")


def receiver_geometry(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full per-play geometry row: context, extents, lists, point lists, hulls, centres."""
    return geometry_table(Tables.load(spark, base_dir))


def geometry_table(tables: Tables) -> DataFrame:
    df = geometry_frame(tables)
    cols = ["game_id", "play_id", "down", "yards_to_go", "yardline_true", "snap_frame",
            "pass_frame", "snap_speed", "pass_speed", "pass_complete_flag", "play_epa",
            "play_comp_air_epa", "play_comp_yac_epa"]
    for s in G.STAGES:
        for a in ("x", "y"):
            cols += [f"{s}_{a}_min", f"{s}_{a}_max", f"{s}_{a}_list", f"{s}_{a}_diff"]
    for s in G.STAGES:
        cols += [f"{s}_coords", f"{s}_coord_area", f"{s}_coord_center", f"{s}_coord_center_x",
                 f"{s}_coord_center_y"]
    cols += ["pass_time", "receiver_count", "center_x_diff", "center_y_diff"]
    return df.select(*cols)


def completion_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-play feature matrix of the completion models and plots."""
    return features_frame(Tables.load(spark, base_dir))


def completion_features_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature matrix under the corrected snapshot rules, to compare models under both rule sets."""
    return corrected_features_frame(Tables.load(spark, base_dir))


def play_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.play_cohorts(features_frame(Tables.load(spark, base_dir)))

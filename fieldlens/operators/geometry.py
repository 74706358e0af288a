"""Receiver formation geometry on downfield passes.

Route runners are offensive skill players of conventional personnel who
crossed the line of scrimmage between snap and pass or moved more than five
yards across the field.  Per play their positions are gathered at each stage
(a bounded list: at most the eleven players on offense), then spread, hull
area and centre are column expressions on those lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions import columns as C
from fieldlens.functions import hull as H

PLAY = list(C.PLAY)
STAGES = ("snap", "pass", "arrived")
SWING_YARDS = 5


def crossed_line():
    sx, px, bx = F.col("snap_x"), F.col("pass_x"), F.col("snap_ball_x")
    return ((sx < bx) & (px > bx)) | ((sx > bx) & (px < bx))


def swing():
    return F.abs(F.col("pass_y") - F.col("snap_y")) > SWING_YARDS


def route_runners(rows: DataFrame) -> DataFrame:
    """Offensive skill players of conventional personnel who ran a route; flags kept."""
    eligible = ((F.col("player_side") == "offense")
                & (F.col("personnel_offense_type") == "conventional")
                & F.col("position").isin(*C.SKILL_POSITIONS))
    return (rows.where(eligible)
            .withColumns({"crossed_line": F.coalesce(crossed_line(), F.lit(False)),
                          "swing": F.coalesce(swing(), F.lit(False))})
            .where(F.col("crossed_line") | F.col("swing")))


def _points(stage: str):
    return F.sort_array(F.collect_list(F.struct(F.col(f"{stage}_x").alias("x"),
                                                F.col(f"{stage}_y").alias("y"))))


def play_formations(runners: DataFrame) -> DataFrame:
    """One row per play with route runners: counts, maxima of play context, extents and point lists."""
    aggs = [F.count(F.lit(1)).alias("receiver_count")]
    for c in ("down", "yards_to_go", "yardline_true", "snap_frame", "pass_frame", "snap_speed",
              "pass_speed", "pass_complete_flag", "play_epa", "play_comp_air_epa",
              "play_comp_yac_epa"):
        aggs.append(F.max(c).alias(c))
    for s in STAGES:
        for axis in ("x", "y"):
            aggs += [F.min(f"{s}_{axis}").alias(f"{s}_{axis}_min"),
                     F.max(f"{s}_{axis}").alias(f"{s}_{axis}_max"),
                     F.sort_array(F.collect_list(f"{s}_{axis}")).alias(f"{s}_{axis}_list")]
        aggs.append(_points(s).alias(f"{s}_coords"))
    df = runners.groupBy(*PLAY).agg(*aggs)
    diffs = {f"{s}_{a}_diff": F.col(f"{s}_{a}_max") - F.col(f"{s}_{a}_min")
             for s in STAGES for a in ("x", "y")}
    return df.withColumns(diffs)


def with_hulls(formations: DataFrame) -> DataFrame:
    """Hull area and centre per stage; each stage's hull is built once and read twice."""
    shapes = formations.withColumns({f"_{s}_shape": H.hull_shape(f"{s}_coords") for s in STAGES})
    cols = {}
    for s in STAGES:
        cols[f"{s}_coord_area"] = F.col(f"_{s}_shape.area")
        cols[f"{s}_coord_center"] = F.col(f"_{s}_shape.center")
    df = shapes.withColumns(cols).drop(*[f"_{s}_shape" for s in STAGES])
    more = {}
    for s in STAGES:
        more[f"{s}_coord_center_x"] = F.col(f"{s}_coord_center.x")
        more[f"{s}_coord_center_y"] = F.col(f"{s}_coord_center.y")
    more["pass_time"] = (F.col("pass_frame") - F.col("snap_frame")) / F.lit(10.0)
    more["center_x_diff"] = F.abs(F.col("pass_coord_center_x") - F.col("snap_coord_center_x"))
    more["center_y_diff"] = F.abs(F.col("pass_coord_center_y") - F.col("snap_coord_center_y"))
    return df.withColumns(more)


def stage_rows(formations: DataFrame, value_columns=("coords",)) -> DataFrame:
    """Unpivot per-stage columns ``{stage}_{value}`` into rows with a ``stage`` column."""
    items = [F.struct(F.lit(s).alias("stage"),
                      *[F.col(f"{s}_{v}").alias(v) for v in value_columns]) for s in STAGES]
    return (formations.select(*PLAY, "receiver_count", F.explode(F.array(*items)).alias("r"))
            .select(*PLAY, "r.stage", "receiver_count", *[f"r.{v}" for v in value_columns]))


FEATURE_COLUMNS = ("game_id", "play_id", "down", "yardline_true", "receiver_count", "pass_time",
                   "snap_y_diff", "pass_x_diff", "snap_coord_area", "pass_coord_area",
                   "pass_complete_flag", "play_epa", "play_comp_air_epa", "play_comp_yac_epa")


def completion_features(geometry: DataFrame) -> DataFrame:
    return geometry.select(*[F.col(c).cast("int") if c == "pass_complete_flag" else F.col(c)
                             for c in FEATURE_COLUMNS])


COHORTS = ("one_receiver", "two_receivers", "three_plus", "over_1s", "under_4s", "area_cohort")


def with_cohorts(features: DataFrame) -> DataFrame:
    """Add receiver-count and time-to-throw flags, and the cohort of the hull-area fit; NULL gives false."""
    n, t = F.col("receiver_count"), F.col("pass_time")
    flags = {"one_receiver": n == 1, "two_receivers": n == 2, "three_plus": n > 2, "over_1s": t > 1, "under_4s": t < 4}
    flags["area_cohort"] = (flags["over_1s"] & flags["under_4s"] & flags["three_plus"]
                            & (F.col("pass_coord_area") > 0) & (F.col("down") == 1))
    return features.withColumns({name: F.coalesce(c, F.lit(False)) for name, c in flags.items()})


def play_cohorts(features: DataFrame) -> DataFrame:
    """The flags of ``with_cohorts`` for each play."""
    return with_cohorts(features).select(*PLAY, *COHORTS)

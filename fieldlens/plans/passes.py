"""Pass-play jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is the folder holding the five Parquet tables.  Repeated game
rows count once, so the per-player jobs return one row per play and kept player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.functions import columns as C
from fieldlens.operators import plays as P
from fieldlens.operators import spatial as S
from fieldlens.operators import trajectory as TR
from fieldlens.plans import views as V
from fieldlens.session import materialize
from fieldlens.sources.tables import Tables

PLAY = list(C.PLAY)
PLAYER_KEY = PLAY + ["nfl_id"]


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables.load(spark, base_dir)


# ---------------------------------------------------------------- plays

def pass_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per downfield pass play with clock seconds and yards to goal."""
    return P.pass_plays(_tables(spark, base_dir).plays)


def preview_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` downfield pass plays by (game_id, play_id): a quick look at the table."""
    return (P.pass_plays(_tables(spark, base_dir).plays)
            .select("game_id", "play_id", "quarter", "game_clock", "pass_result", "yardline_true")
            .orderBy("game_id", "play_id").limit(n))


def pass_attempt_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per pass attempt with its game, as the pass view selects plays."""
    t = _tables(spark, base_dir)
    plays = P.pass_attempt_plays(t.plays)
    games = P.unique_games(t.games).select("game_id", "home_team_abbr")
    return (plays.join(games, "game_id", "inner")
            .select(C.play_key().alias("gameplay_id"), "game_id", "play_id", "home_team_abbr",
                    "possession_team", "down", "quarter_seconds", "game_seconds", "yardline_true",
                    "pass_result", C.completion_flag().alias("pass_complete_flag"),
                    C.personnel_type().alias("personnel_offense_type")))


def play_personnel_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.personnel_types(_tables(spark, base_dir).plays)


def player_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.player_dimension(_tables(spark, base_dir).players)


def play_epa(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.play_values(_tables(spark, base_dir).play_by_play)


# ---------------------------------------------------------------- trajectories

def ball_track(spark: SparkSession, base_dir: str) -> DataFrame:
    return TR.ball_track(_tables(spark, base_dir).tracking)


def player_kinematics(spark: SparkSession, base_dir: str) -> DataFrame:
    return TR.player_kinematics(_tables(spark, base_dir).tracking)


def player_kinematics_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    return TR.player_kinematics(_tables(spark, base_dir).tracking, corrected=True)


def event_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each player's state at each tagged stage, separate minima per column."""
    return TR.tracking_snapshots(_tables(spark, base_dir).tracking)


def event_snapshots_earliest_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each player's state at each tagged stage, every value from the earliest tagged row."""
    return TR.tracking_snapshots(_tables(spark, base_dir).tracking, corrected=True)


def tracking_frame_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return TR.frame_gaps(_tables(spark, base_dir).tracking)


# ---------------------------------------------------------------- pass view parts

def pass_rows(spark, base_dir, corrected=False) -> DataFrame:
    return V.pass_view(_tables(spark, base_dir), corrected=corrected)


STAGE_POSITION_COLUMNS = (
    "snap_frame", "pass_frame", "arrived_frame", "snap_x", "snap_y", "pass_x", "pass_y",
    "arrived_x", "arrived_y", "snap_direction", "snap_ball_x", "snap_ball_y", "pass_ball_x",
    "pass_ball_y", "arrived_ball_x", "arrived_ball_y",
)


def pass_player_stages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players kept by the pass view with stage and ball positions, side and play direction."""
    return pass_rows(spark, base_dir).select(
        "gameplay_id", "game_id", "play_id", "nfl_id", "position", "player_side",
        *STAGE_POSITION_COLUMNS, "play_direction_multiplier")


def play_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per attempt, the quarterbacks' votes on the direction of attack (NULL without a quarterback)."""
    base = V.stage_players(_tables(spark, base_dir), V.PASS_VIEW)
    vote = S.qb_vote("position", "snap_direction")
    return base.groupBy(*PLAY).agg(
        F.count_if(vote == 1).cast("bigint").alias("qb_votes_up"),
        F.count_if(vote == -1).cast("bigint").alias("qb_votes_down"),
        F.max(vote).alias("play_direction_multiplier"))


def player_side_and_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every player seen at a snap: offense or defense and position group."""
    t = _tables(spark, base_dir)
    snap = (TR.player_rows(t.tracking).where(F.col("event") == "ball_snap")
            .groupBy(*PLAYER_KEY).agg(F.min("team").alias("team")))
    possession = t.plays.groupBy(*PLAY).agg(F.max("possession_team").alias("possession_team"))
    home = P.unique_games(t.games).select("game_id", "home_team_abbr")
    dim = P.player_dimension(t.players).select("nfl_id", "position")
    df = (snap.join(possession, PLAY, "left").join(home, "game_id", "left")
          .join(dim, "nfl_id", "left"))
    return df.select(*PLAYER_KEY, "team",
                     C.player_side("team", "possession_team", "home_team_abbr").alias("player_side"),
                     C.position_group("position").alias("position_group"))


BALL_DISTANCE_COLUMNS = ("snap_ball_distance", "pass_ball_distance", "arrived_ball_distance",
                         "throw_distance", "time_to_pass", "time_to_arrival", "pass_air_time")


def player_ball_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    return pass_rows(spark, base_dir).select(*PLAYER_KEY, *BALL_DISTANCE_COLUMNS)


TARGET_COLUMNS = (*PLAYER_KEY, "player_side", "arrived_ball_distance", "min_arrived_ball_distance",
                  "targeted_receiver_flag", "targeted_defender_flag")


def targeted_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest offensive and defensive players to the ball at arrival; ties all flagged."""
    return pass_rows(spark, base_dir).select(*TARGET_COLUMNS)


def targeted_players_tiebroken(spark: SparkSession, base_dir: str) -> DataFrame:
    """As targeted_players, but only the smallest player id among tied nearest players is flagged."""
    rows = pass_rows(spark, base_dir).drop("targeted_receiver_flag", "targeted_defender_flag")
    return S.with_target_flags(rows, tie_break=True).select(*TARGET_COLUMNS)


def closest_defender_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    defense = F.col("player_side") == "defense"
    return pass_rows(spark, base_dir).groupBy(*PLAY).agg(
        F.min(F.when(defense, F.col("pass_ball_distance"))).alias("closest_pass_rusher_distance"),
        F.min(F.when(defense, F.col("arrived_ball_distance"))).alias("closest_pass_defender_distance"))


def defenders_within_radius(spark: SparkSession, base_dir: str) -> DataFrame:
    """Defenders strictly within 1, 2, 3 yards of the ball at the pass and 2, 4, 5 at arrival."""
    defense = F.col("player_side") == "defense"

    def within(c, r):
        return F.count_if(defense & (F.col(c) < r)).cast("bigint")

    return pass_rows(spark, base_dir).groupBy(*PLAY).agg(
        within("pass_ball_distance", 1).alias("pass_rushers_1yd"),
        within("pass_ball_distance", 2).alias("pass_rushers_2yd"),
        within("pass_ball_distance", 3).alias("pass_rushers_3yd"),
        within("arrived_ball_distance", 2).alias("pass_defenders_2yd"),
        within("arrived_ball_distance", 4).alias("pass_defenders_4yd"),
        within("arrived_ball_distance", 5).alias("pass_defenders_5yd"))


def throw_bearing(spark: SparkSession, base_dir: str) -> DataFrame:
    return pass_rows(spark, base_dir).groupBy(*PLAY).agg(
        F.max("throw_direction_raw").alias("throw_direction_raw"),
        F.max("throw_direction").alias("throw_direction"),
        F.max("throw_distance").alias("throw_distance"))


def field_boundary_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    return pass_rows(spark, base_dir).groupBy(*PLAY).agg(
        F.max("arrived_endline_distance").alias("arrived_endline_distance"),
        F.max("arrived_sideline_distance").alias("arrived_sideline_distance"),
        F.max(F.floor("arrived_ball_x").cast("double")).alias("arrived_x"),
        F.max(F.floor("arrived_ball_y").cast("double")).alias("arrived_y"))


PREDICTED_COLUMNS = ("arrived_pred_x", "arrived_pred_y", "arrived_pred_ball_distance")
RELATIVE_COLUMNS = ("snap_x_rel", "pass_x_rel", "arrived_x_rel", "pass_ball_x_rel",
                    "arrived_ball_x_rel", "snap_direction_rel", "pass_direction_rel",
                    "arrived_direction_rel")


def closest_predicted_defender():
    """Per pass, the smallest predicted-arrival distance of a defender to the ball."""
    defense = F.col("player_side") == "defense"
    return F.min(F.when(defense, F.col("arrived_pred_ball_distance"))).over(S.play_window())


def predicted_arrival_position(spark: SparkSession, base_dir: str) -> DataFrame:
    return pass_rows(spark, base_dir).select(
        *PLAYER_KEY, *PREDICTED_COLUMNS,
        closest_predicted_defender().alias("closest_pred_defender_distance"))


def play_relative_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    return pass_rows(spark, base_dir).select(*PLAYER_KEY, *RELATIVE_COLUMNS)


def pass_player_features(rows: DataFrame) -> DataFrame:
    """Stage positions, ball distances, target flags, relative coordinates and predicted
    arrival of each player of the pass view, in one projection of the view's rows
    (equal to joining those five outputs on the player key, without recomputing the view)."""
    seen, cols = set(), []
    groups = (("gameplay_id", "game_id", "play_id", "nfl_id", "position", "player_side",
               *STAGE_POSITION_COLUMNS, "play_direction_multiplier"),
              BALL_DISTANCE_COLUMNS, TARGET_COLUMNS, RELATIVE_COLUMNS, PREDICTED_COLUMNS)
    for group in groups:
        for c in group:
            if c not in seen:
                seen.add(c)
                cols.append(F.col(c))
    return rows.select(*cols, closest_predicted_defender().alias("closest_pred_defender_distance"))


def _qb_throw(rows: DataFrame, corrected: bool) -> DataFrame:
    qb = F.col("position") == "QB"
    agg = rows.groupBy(*PLAY).agg(
        F.max(F.when(qb, F.col("pass_speed"))).alias("qb_pass_speed"),
        F.max(F.when(qb, F.col("pass_direction"))).alias("qb_pass_direction"),
        F.max("throw_direction").alias("throw_direction"))
    par, orth = S.qb_velocity_split("qb_pass_speed", "qb_pass_direction", "throw_direction",
                                    corrected)
    return agg.withColumns({"qb_pass_velo_par": par, "qb_pass_velo_orth": orth})


def qb_throw_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passer speed at release along and across the throw (degrees used as radians, as written)."""
    return _qb_throw(pass_rows(spark, base_dir), corrected=False)


def pass_role_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passer and targeted receiver lifted to play level, for conventional passes with a play value."""
    rows = pass_rows(spark, base_dir).where(
        (F.col("personnel_offense_type") == "conventional") & F.col("play_epa").isNotNull())
    qb = F.col("position") == "QB"
    target = F.col("targeted_receiver_flag") == 1
    return rows.groupBy("gameplay_id").agg(
        F.max(F.when(qb, F.col("nfl_id"))).alias("qb_nfl_id"),
        F.max(F.when(qb, F.col("display_name"))).alias("qb_name"),
        F.max(F.when(target, F.col("nfl_id"))).alias("receiver_nfl_id"),
        F.max(F.when(target, F.col("display_name"))).alias("receiver_name"),
        F.max("pass_complete_flag").alias("pass_complete_flag"),
        F.max("play_epa").alias("play_epa"))


def receiver_defender_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = S.target_pairs(pass_rows(spark, base_dir))
    return pairs.select("game_id", "play_id", "rec_nfl_id", "def_nfl_id", "rec_jersey_number",
                        "def_jersey_number", "diff_pass_x_rel", "diff_arrived_x_rel",
                        "diff_arrived_direction_rel")


def pass_geometry_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bearing, extrapolated arrival and passer velocity split under the corrected rules."""
    rows = pass_rows(spark, base_dir, corrected=True)
    throw = _qb_throw(rows, corrected=True).select(*PLAY, "qb_pass_velo_par", "qb_pass_velo_orth")
    return rows.join(throw, PLAY, "inner").select(
        *PLAYER_KEY, "throw_direction", "arrived_pred_x", "arrived_pred_y", "qb_pass_velo_par",
        "qb_pass_velo_orth", "pass_direction_rel", "arrived_direction_rel")


# ---------------------------------------------------------------- whole views and reports

def passes_enhanced(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-player pass view as published (132 columns)."""
    return V.pass_view(_tables(spark, base_dir))


def passes_enhanced_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pass view under the corrected angle, motion, snapshot and tie rules."""
    return V.pass_view(_tables(spark, base_dir), corrected=True)


def passes_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exploratory per-player view of downfield passes (118 columns)."""
    return V.exploratory_view(_tables(spark, base_dir))


def runs_enhanced(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-player run view (90 columns)."""
    return V.run_view(_tables(spark, base_dir))


def valued_attempts(rows: DataFrame) -> DataFrame:
    """Pass view rows of conventional personnel whose play has a value."""
    return rows.where((F.col("personnel_offense_type") == "conventional") & F.col("play_epa").isNotNull())


def expected_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of completion features per conventional pass with a play value (32 columns)."""
    return S.attempt_summary(valued_attempts(pass_rows(spark, base_dir)))


def expected_completion_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """As expected_completion, under the corrected angle, motion, snapshot and tie rules.

    One receiver is targeted, so id and name are always those of the same player.
    """
    return S.attempt_summary(valued_attempts(pass_rows(spark, base_dir, corrected=True)), corrected=True)


def relative_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Targeted receiver and defender pairs with both states at pass and arrival (63 columns)."""
    return S.target_pairs(passes_enhanced(spark, base_dir))


def target_separation_track(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per frame of a pass in the air, the targeted receiver's distance to the ball and the nearest defender."""
    t = _tables(spark, base_dir)
    players = materialize(S.with_target_flags(V.pass_view(t), tie_break=True).select(
        *PLAYER_KEY, "player_side", "pass_frame", "arrived_frame", "targeted_receiver_flag"))
    return S.separation_track(t.tracking, players)


def run_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per designed run: ball carrier, time and distance from handoff to tackle, nearest defender, situation."""
    t = _tables(spark, base_dir)
    # A play's rows may disagree on who has the ball; sides go by all of them, not only those of the run filter.
    possession = t.plays.groupBy(*PLAY).agg(F.max("possession_team").alias("possession_team"))
    rows = V.run_view(t).drop("possession_team").join(possession, PLAY, "left")
    return S.run_summary(rows.withColumn(
        "player_side", C.player_side("team", "possession_team", "home_team_abbr")))


def downfield_pass_stages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players of the exploratory downfield-pass view with stage, ball and play context."""
    rows = V.exploratory_view(_tables(spark, base_dir))
    return rows.select(
        "event_id", "game_id", "play_id", "nfl_id", "position", "player_side",
        *[c for c in STAGE_POSITION_COLUMNS], "play_direction_multiplier", "pass_result",
        "personnel_offense_type", "yardline_true", "down", "yards_to_go", "pass_complete_flag",
        "play_epa", "play_comp_air_epa", "play_comp_yac_epa", "pass_speed", "snap_speed")


def run_play_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players of each designed run with their positions and the ball's at snap, handoff and tackle."""
    rows = V.run_view(_tables(spark, base_dir))
    return rows.select(
        "event_id", "game_id", "play_id", "nfl_id", "position", "team", "snap_frame",
        "handoff_frame", "tackled_frame", "snap_x", "snap_y", "handoff_x", "handoff_y",
        "tackled_x", "tackled_y", "snap_ball_x", "handoff_ball_x", "tackled_ball_x", "play_epa")

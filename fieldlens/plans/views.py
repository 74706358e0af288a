"""The three player-level feature views, built from one stage-driven pipeline.

* pass view: pass attempts, stages snap / pass / arrived (pass outcome tags),
  direction of attack voted by the quarterbacks, target flags;
* exploratory view: downfield passes, arrival at ``pass_arrived``, direction
  of attack from the ball's movement;
* run view: designed runs, stages snap / handoff / tackled.

Plan shape: the tracking rows of the selected plays are shuffled once by
trajectory, as sorted arrays that give every stage's snapshot.  The ball's rows are collapsed per play and frame once and joined at
each stage frame.  Everything after that works on one row per player per play
(about 1/60 of tracking).  Small dimension tables are joined without hints:
adaptive execution measures them at run time and broadcasts only those under
the broadcast threshold, falling back to a shuffle join otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions import columns as C
from fieldlens.operators import plays as P
from fieldlens.operators import spatial as S
from fieldlens.operators import trajectory as TR
from fieldlens.sources.tables import Tables

PLAY = list(C.PLAY)

GAME_COLUMNS = (
    "season", "week", "game_date", "game_time_eastern", "home_score", "visitor_score",
    "home_team_abbr", "visitor_team_abbr", "home_display_name", "visitor_display_name",
    "stadium", "location", "stadium_type", "turf", "game_length", "game_weather",
    "temperature", "humidity", "wind_speed", "wind_direction",
)
PLAYER_COLUMNS = ("position", "height", "height_inches", "weight")
SNAP_IDENTITY = ("nfl_id", "jersey_number", "display_name", "team")

TRACKING_COLUMNS = ("game_id", "play_id", "nfl_id", "frame_id", "time", "x", "y", "speed",
                    "direction", "event", "display_name", "jersey_number", "team")


@dataclass(frozen=True)
class ViewSpec:
    """Which plays, which stages, and the name of the key column."""

    key: str
    plays: str  # "attempts", "downfield" or "runs"
    stages: tuple  # ((prefix, tags), ...)

    @property
    def stage_tags(self) -> dict:
        return dict(self.stages)

    @property
    def prefixes(self) -> tuple:
        return tuple(s for s, _ in self.stages)


PASS_VIEW = ViewSpec("gameplay_id", "attempts", (
    ("snap", TR.STAGE_TAGS["snap"]),
    ("pass", TR.STAGE_TAGS["pass"]),
    ("arrived", TR.STAGE_TAGS["arrived"]),
))
EXPLORATORY_VIEW = ViewSpec("event_id", "downfield", (
    ("snap", TR.STAGE_TAGS["snap"]),
    ("pass", TR.STAGE_TAGS["pass"]),
    ("arrived", TR.STAGE_TAGS["pass_arrived"]),
))
RUN_VIEW = ViewSpec("event_id", "runs", (
    ("snap", TR.STAGE_TAGS["snap"]),
    ("handoff", TR.STAGE_TAGS["handoff"]),
    ("tackled", TR.STAGE_TAGS["tackled"]),
))


def selected_plays(tables: Tables, spec: ViewSpec) -> DataFrame:
    if spec.plays == "attempts":
        return P.pass_attempt_plays(tables.plays)
    if spec.plays == "downfield":
        return P.pass_plays(tables.plays)
    return P.run_plays(tables.plays)


def play_columns(spec: ViewSpec) -> tuple:
    return P.RUN_PLAY_COLUMNS if spec.plays == "runs" else P.PASS_PLAY_COLUMNS


def stage_players(tables: Tables, spec: ViewSpec, corrected: bool = False) -> DataFrame:
    """The joined base of a view: one row per kept player per play.

    Kept players have every stage, a ``players`` row and a ball row at each of
    their stage frames.  Repeated games count once.  Columns: the key, the play's columns, the game's, the
    player's dimension, snap identity, every stage snapshot, the ball at each
    stage and the play values.
    """
    plays = selected_plays(tables, spec)
    plays_games = plays.join(P.unique_games(tables.games), "game_id", "inner")

    # Only the tracking rows of selected plays are shuffled.
    play_keys = plays.select(*PLAY)
    tracking = tables.tracking.select(*TRACKING_COLUMNS).join(play_keys, PLAY, "left_semi")

    snaps = TR.stage_snapshots(TR.player_rows(tracking), spec.stage_tags, corrected=corrected)
    ball = TR.ball_track(tracking)

    base = plays_games.join(snaps, PLAY, "inner")
    base = TR.attach_ball(base, ball, spec.prefixes)
    base = base.join(P.player_dimension(tables.players), "nfl_id", "inner")
    base = base.join(P.play_values(tables.play_by_play), PLAY, "left")
    base = base.withColumn(spec.key, C.play_key())

    cols = [spec.key, *play_columns(spec), *GAME_COLUMNS, *PLAYER_COLUMNS, *SNAP_IDENTITY]
    for s in spec.prefixes:
        cols += TR.stage_columns(s)
    for s in spec.prefixes:
        cols += [f"{s}_ball_x", f"{s}_ball_y"]
    cols += list(P.PLAY_VALUE_COLUMNS)
    if corrected:
        cols.append("snap_direction_min")
    return base.select(*cols)


def _common_derived(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "player_side": C.player_side("team", "possession_team", "home_team_abbr"),
        "position_group": C.position_group("position"),
        "personnel_offense_type": C.personnel_type("personnel_offense"),
        "pass_complete_flag": C.completion_flag("pass_result"),
    })


PASS_VIEW_EXTRA = (
    "qb_direction_multiplier", "player_side", "position_group", "personnel_offense_type",
    "pass_complete_flag", "time_to_pass", "time_to_arrival", "pass_air_time",
    "snap_ball_distance", "pass_ball_distance", "arrived_ball_distance", "throw_distance",
    "throw_direction_raw", "arrived_pred_x", "arrived_pred_y",
    "play_direction_multiplier", "throw_direction", "arrived_pred_ball_distance",
    "snap_x_rel", "pass_x_rel", "arrived_x_rel",
    "snap_velocity_x_rel", "pass_velocity_x_rel", "arrived_velocity_x_rel",
    "snap_accel_x_rel", "pass_accel_x_rel", "arrived_accel_x_rel",
    "pass_ball_x_rel", "arrived_ball_x_rel",
    "snap_direction_rel", "pass_direction_rel", "arrived_direction_rel",
    "arrived_endline_distance", "arrived_sideline_distance",
    "min_pass_ball_distance", "min_arrived_ball_distance", "min_arrived_pred_ball_distance",
    "targeted_receiver_flag", "targeted_defender_flag",
)
CORRECTED_EXTRA = tuple(f"{s}_{m}" for m in ("y_rel", "velocity_y_rel", "accel_y_rel")
                        for s in ("snap", "pass", "arrived"))


def pass_view(tables: Tables, corrected: bool = False) -> DataFrame:
    """The per-player pass view (132 columns; corrected adds the mirrored y columns)."""
    base = stage_players(tables, PASS_VIEW, corrected=corrected)
    df = _common_derived(base)
    df = S.with_durations(df)
    df = S.with_ball_distances(df)
    df = S.with_throw(df, corrected=corrected)
    vote_col = "snap_direction_min" if corrected else "snap_direction"
    df = S.with_qb_direction(df, vote_col)
    df = df.where(F.col("play_direction_multiplier").isNotNull())
    df = S.with_relative(df, corrected=corrected)
    df = S.with_boundaries(df, by_sign=True)
    df = S.with_side_minima(df)
    df = S.with_target_flags(df, tie_break=corrected)
    cols = [c for c in base.columns if c != "snap_direction_min"] + list(PASS_VIEW_EXTRA)
    if corrected:
        cols += list(CORRECTED_EXTRA)
    return df.select(*cols)


EXPLORATORY_EXTRA = (
    "play_direction_multiplier", "player_side", "position_group", "personnel_offense_type",
    "pass_complete_flag", "time_to_pass", "time_to_arrival", "pass_air_time",
    "snap_ball_distance", "pass_ball_distance", "arrived_ball_distance", "throw_distance",
    "throw_direction_raw", "arrived_pred_x", "arrived_pred_y",
    "throw_direction", "snap_x_rel", "pass_x_rel", "arrived_x_rel", "arrived_pred_ball_distance",
    "arrived_endline_distance", "arrived_sideline_distance",
    "min_pass_ball_distance", "min_arrived_ball_distance", "min_arrived_pred_ball_distance",
)


def exploratory_view(tables: Tables) -> DataFrame:
    """The exploratory per-player view of downfield passes (118 columns)."""
    base = stage_players(tables, EXPLORATORY_VIEW)
    df = base.withColumn("play_direction_multiplier", S.ball_direction())
    df = _common_derived(df)
    df = S.with_durations(df)
    df = S.with_ball_distances(df)
    df = S.with_throw(df)
    df = S.with_relative(df, origin=None, kinematics=False)
    df = S.with_boundaries(df, by_sign=False)
    df = S.with_side_minima(df)
    return df.select(*base.columns, *EXPLORATORY_EXTRA)


def run_view(tables: Tables) -> DataFrame:
    """The per-player run view (90 columns)."""
    return stage_players(tables, RUN_VIEW)

"""Spatial operators on per-player stage rows: distances, play direction,
relative coordinates, target flags and the per-attempt summaries.

Inputs are one row per player per play with ``{stage}_x``, ``{stage}_y``,
``{stage}_ball_x`` and friends.  Play-wide values (direction of attack, side
minima) are window aggregates partitioned by play, so they ride on one
exchange of the (small) per-player rows rather than on the tracking table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions import columns as C
from fieldlens.operators.trajectory import BALL_NAME

PLAY = list(C.PLAY)


def play_window():
    return Window.partitionBy(*PLAY)


def side_window():
    return Window.partitionBy(*PLAY, "player_side")


def qb_vote(position="position", snap_direction="snap_direction"):
    """A quarterback votes +1 when his snap heading exceeds 180, else -1 (NULL heading: no vote)."""
    is_qb = F.col(position) == "QB"
    return (F.when(is_qb & (F.col(snap_direction) > 180), F.lit(1))
            .when(is_qb & (F.col(snap_direction) <= 180), F.lit(-1))).cast("int")


def with_qb_direction(df: DataFrame, vote_direction: str = "snap_direction") -> DataFrame:
    """Add ``qb_direction_multiplier`` and the play's maximum vote ``play_direction_multiplier``."""
    df = df.withColumn("qb_direction_multiplier", qb_vote("position", vote_direction))
    return df.withColumn("play_direction_multiplier",
                         F.max("qb_direction_multiplier").over(play_window()))


def ball_direction(snap_ball_x="snap_ball_x", pass_ball_x="pass_ball_x"):
    """Direction of attack from the ball: +1 when it moved towards smaller x, else -1 (never NULL)."""
    return F.when(F.col(snap_ball_x) > F.col(pass_ball_x), F.lit(1)).otherwise(F.lit(-1)).cast("int")


def with_ball_distances(df: DataFrame, stages=("snap", "pass", "arrived")) -> DataFrame:
    cols = {f"{s}_ball_distance": C.distance(f"{s}_x", f"{s}_y", f"{s}_ball_x", f"{s}_ball_y")
            for s in stages}
    return df.withColumns(cols)


def with_durations(df: DataFrame, first="snap", second="pass", third="arrived") -> DataFrame:
    ten = F.lit(10.0)
    return df.withColumns({
        "time_to_pass": (F.col(f"{second}_frame") - F.col(f"{first}_frame")) / ten,
        "time_to_arrival": (F.col(f"{third}_frame") - F.col(f"{first}_frame")) / ten,
        "pass_air_time": (F.col(f"{third}_frame") - F.col(f"{second}_frame")) / ten,
    })


def air_time():
    return (F.col("arrived_frame") - F.col("pass_frame")) / F.lit(10.0)


def with_throw(df: DataFrame, corrected: bool = False) -> DataFrame:
    """Ball travel, its bearing, and each player's extrapolated arrival point."""
    t = air_time()
    if corrected:
        raw = F.atan2(F.col("arrived_ball_x") - F.col("pass_ball_x"),
                      F.col("arrived_ball_y") - F.col("pass_ball_y")) * F.lit(180.0) / C.pi()
    else:
        raw = C.bearing_as_written("pass_ball_x", "pass_ball_y", "arrived_ball_x", "arrived_ball_y")
    df = df.withColumns({
        "throw_distance": C.distance("arrived_ball_x", "arrived_ball_y", "pass_ball_x", "pass_ball_y"),
        "throw_direction_raw": raw,
        "arrived_pred_x": C.extrapolate("pass_x", "pass_velocity_x", "pass_accel_x", t, corrected),
        "arrived_pred_y": C.extrapolate("pass_y", "pass_velocity_y", "pass_accel_y", t, corrected),
    })
    direction = (F.pmod(F.col("throw_direction_raw"), F.lit(360.0)) if corrected
                 else C.wrap_bearing("throw_direction_raw"))
    return df.withColumns({
        "throw_direction": direction,
        "arrived_pred_ball_distance": C.distance("arrived_pred_x", "arrived_pred_y",
                                                 "arrived_ball_x", "arrived_ball_y"),
    })


def with_relative(df: DataFrame, corrected: bool = False, stages=("snap", "pass", "arrived"),
                  origin: str = "snap", kinematics: bool = True) -> DataFrame:
    """Coordinates from the ball at ``origin`` in the direction of attack, headings turned to it.

    With ``origin=None`` each stage is measured from the ball at that same stage.
    """
    m = F.col("play_direction_multiplier")
    cols = {}
    for s in stages:
        ox = f"{origin}_ball_x" if origin else f"{s}_ball_x"
        cols[f"{s}_x_rel"] = (F.col(f"{s}_x") - F.col(ox)) * m
    if kinematics:
        for s in stages:
            cols[f"{s}_velocity_x_rel"] = F.col(f"{s}_velocity_x") * m
        for s in stages:
            cols[f"{s}_accel_x_rel"] = F.col(f"{s}_accel_x") * m
        cols["pass_ball_x_rel"] = (F.col("pass_ball_x") - F.col("snap_ball_x")) * m
        cols["arrived_ball_x_rel"] = (F.col("arrived_ball_x") - F.col("snap_ball_x")) * m
        for s in stages:
            cols[f"{s}_direction_rel"] = C.relative_heading(f"{s}_direction", m, corrected)
        if corrected:
            for s in stages:
                cols[f"{s}_y_rel"] = (F.col(f"{s}_y") - F.col("snap_ball_y")) * m
                cols[f"{s}_velocity_y_rel"] = F.col(f"{s}_velocity_y") * m
                cols[f"{s}_accel_y_rel"] = F.col(f"{s}_accel_y") * m
    return df.withColumns(cols)


def with_boundaries(df: DataFrame, by_sign: bool = True) -> DataFrame:
    """Distance of the arrival point to the attacked end line and the nearer sideline."""
    m = F.col("play_direction_multiplier")
    if by_sign:
        endline = C.endline_distance("arrived_ball_x", "play_direction_multiplier")
    else:
        endline = F.when(m < 0, F.col("arrived_ball_x")).otherwise(F.lit(C.FIELD_LENGTH) - F.col("arrived_ball_x"))
    return df.withColumns({
        "arrived_endline_distance": endline,
        "arrived_sideline_distance": C.sideline_distance("arrived_ball_y"),
    })


def with_side_minima(df: DataFrame) -> DataFrame:
    w = side_window()
    return df.withColumns({
        "min_pass_ball_distance": F.min("pass_ball_distance").over(w),
        "min_arrived_ball_distance": F.min("arrived_ball_distance").over(w),
        "min_arrived_pred_ball_distance": F.min("arrived_pred_ball_distance").over(w),
    })


def with_target_flags(df: DataFrame, tie_break: bool = False) -> DataFrame:
    """Flag the offensive and defensive players nearest the ball at arrival.

    Rounded distances are compared, so ties are all flagged; with ``tie_break``
    only the smallest ``nfl_id`` among the nearest is flagged.
    """
    nearest = F.col("arrived_ball_distance") == F.col("min_arrived_ball_distance")
    if tie_break:
        first_id = F.min(F.when(nearest, F.col("nfl_id"))).over(side_window())
        nearest = nearest & (F.col("nfl_id") == first_id)
    side = F.col("player_side")
    return df.withColumns({
        "targeted_receiver_flag": F.when(nearest & (side == "offense"), 1).otherwise(0).cast("int"),
        "targeted_defender_flag": F.when(nearest & (side == "defense"), 1).otherwise(0).cast("int"),
    })


def qb_velocity_split(speed, direction, bearing, corrected: bool = False):
    """Passer speed along and across the throw.

    As written the degree difference goes to cosine and sine unconverted.
    """
    d = F.col(direction) - F.col(bearing)
    if corrected:
        d = F.radians(d)
    return F.cos(d) * F.col(speed), F.sin(d) * F.col(speed)


def attempt_summary(df: DataFrame, corrected: bool = False) -> DataFrame:
    """One row per attempt: passer and target, throw, closest defenders and radius counts."""
    qb = F.col("position") == "QB"
    target = F.col("targeted_receiver_flag") == 1
    defense = F.col("player_side") == "defense"

    def within(col, r):
        return F.count_if(defense & (F.col(col) < r)).cast("bigint")

    out = df.groupBy("gameplay_id").agg(
        F.max(F.when(qb, F.col("nfl_id"))).alias("qb_nfl_id"),
        F.max(F.when(qb, F.col("display_name"))).alias("qb_name"),
        F.max(F.when(target, F.col("nfl_id"))).alias("receiver_nfl_id"),
        F.max(F.when(target, F.col("display_name"))).alias("receiver_name"),
        F.max("pass_complete_flag").alias("pass_complete_flag"),
        *[F.max(c).alias(c) for c in ("play_epa", "play_air_epa", "play_yac_epa",
                                      "play_comp_air_epa", "play_comp_yac_epa")],
        F.max("time_to_pass").alias("time_to_pass"),
        F.max(F.when(qb, F.col("pass_speed"))).alias("qb_pass_speed"),
        F.max(F.when(qb, F.col("pass_direction"))).alias("qb_pass_direction"),
        F.max("throw_direction").alias("throw_direction"),
        F.max("throw_distance").alias("throw_distance"),
        F.max("arrived_endline_distance").alias("arrived_endline_distance"),
        F.max("arrived_sideline_distance").alias("arrived_sideline_distance"),
        F.max(F.floor("arrived_ball_x").cast("double")).alias("arrived_x"),
        F.max(F.floor("arrived_ball_y").cast("double")).alias("arrived_y"),
        F.max("yardline_true").alias("yardline_true"),
        F.min(F.when(defense, F.col("pass_ball_distance"))).alias("closest_pass_rusher_distance"),
        F.min(F.when(defense, F.col("arrived_ball_distance"))).alias("closest_pass_defender_distance"),
        F.min(F.when(defense, F.col("arrived_pred_ball_distance"))).alias(
            "closest_pred_pass_defender_distance"),
        within("pass_ball_distance", 1).alias("pass_rushers_1yd"),
        within("pass_ball_distance", 2).alias("pass_rushers_2yd"),
        within("pass_ball_distance", 3).alias("pass_rushers_3yd"),
        within("arrived_ball_distance", 2).alias("pass_defenders_2yd"),
        within("arrived_ball_distance", 4).alias("pass_defenders_4yd"),
        within("arrived_ball_distance", 5).alias("pass_defenders_5yd"),
    )
    par, orth = qb_velocity_split("qb_pass_speed", "qb_pass_direction", "throw_direction", corrected)
    return out.withColumns({"qb_pass_velo_par": par, "qb_pass_velo_orth": orth})


PAIR_MEASURES = ("x_rel", "y", "speed", "direction_rel", "velocity_x_rel", "velocity_y",
                 "accel_x_rel", "accel_y")


def target_pairs(df: DataFrame, corrected: bool = False) -> DataFrame:
    """Every targeted receiver paired with every targeted defender of the same attempt.

    The flagged players of a play, about one on each side, are gathered in one
    aggregate and paired there, so ``df`` is read once and not joined to itself.
    Inputs and differences are rounded to 3 decimals; heading differences are
    absolute and, when corrected, take the shorter arc.
    """
    def player(prefix):
        fields = [F.col("nfl_id").alias(f"{prefix}_nfl_id"), F.col("display_name").alias(f"{prefix}_display_name"),
                  F.col("jersey_number").cast("bigint").alias(f"{prefix}_jersey_number")]
        return fields + [C.round_half_away(F.col(f"{stage}_{m}"), 3).alias(f"{prefix}_{stage}_{m}")
                         for stage in ("pass", "arrived") for m in PAIR_MEASURES]

    carry = ["time_to_pass", "pass_complete_flag", "play_epa", "play_air_epa", "play_yac_epa",
             "play_comp_air_epa", "play_comp_yac_epa"]
    receiver, defender = F.col("targeted_receiver_flag") == 1, F.col("targeted_defender_flag") == 1
    sides = df.where(receiver | defender).groupBy(*PLAY).agg(
        F.collect_list(F.when(receiver, F.struct(*carry, *player("rec")))).alias("_receivers"),
        F.collect_list(F.when(defender, F.struct(*player("def")))).alias("_defenders"))
    pairs = (sides.select(*PLAY, F.explode("_receivers").alias("_receiver"), "_defenders")
             .select(*PLAY, "_receiver.*", F.explode("_defenders").alias("_defender")).select("*", "_defender.*"))
    diffs = {}
    for stage in ("pass", "arrived"):
        for m in PAIR_MEASURES:
            a, b = F.col(f"rec_{stage}_{m}"), F.col(f"def_{stage}_{m}")
            if m == "direction_rel":
                gap = F.abs(a - b)
                if corrected:
                    gap = F.least(gap, F.lit(360.0) - gap)
                diffs[f"diff_{stage}_{m}"] = C.round_half_away(gap, 3)
            else:
                diffs[f"diff_{stage}_{m}"] = C.round_half_away(a - b, 3)
    pairs = pairs.withColumns(diffs)
    ordered = ["game_id", "play_id", "time_to_pass", "pass_complete_flag", "play_epa",
               "play_air_epa", "play_yac_epa", "play_comp_air_epa", "play_comp_yac_epa"]
    for prefix in ("rec", "def"):
        ordered += [f"{prefix}_nfl_id", f"{prefix}_display_name", f"{prefix}_jersey_number"]
    for prefix in ("rec", "def", "diff"):
        ordered += [f"{prefix}_{stage}_{m}" for stage in ("pass", "arrived") for m in PAIR_MEASURES]
    return pairs.select(*ordered)


def separation_track(tracking: DataFrame, players: DataFrame) -> DataFrame:
    """Per frame from pass to arrival, the targeted receiver's distance to the ball and to the nearest defender.

    ``players`` has one row per attempt and player with side, pass and arrival frame and
    ``targeted_receiver_flag``, set on at most one player of an attempt.  Only tracking rows of
    those frames are shuffled.  A frame without the receiver gives no row.  A player's position
    is the minimum x and y of their rows, so repeated rows change nothing.
    """
    flights = players.where("targeted_receiver_flag = 1").select(
        *PLAY, F.col("nfl_id").alias("receiver_nfl_id"), "pass_frame", "arrived_frame")
    defenders = players.where("player_side = 'defense'").select(*PLAY, "nfl_id", F.lit(True).alias("defends"))
    is_ball = F.col("display_name") == BALL_NAME
    places = (tracking.where(F.col("display_name").isNotNull())
              .select(*PLAY, "frame_id", "x", "y", is_ball.alias("is_ball"), F.when(~is_ball, F.col("nfl_id")).alias("nfl_id"))
              .join(flights, PLAY).where(F.col("frame_id").between(F.col("pass_frame"), F.col("arrived_frame")))
              .groupBy(*PLAY, "frame_id", "receiver_nfl_id", "pass_frame", "is_ball", "nfl_id")
              .agg(F.min("x").alias("x"), F.min("y").alias("y"))
              .join(defenders, [*PLAY, "nfl_id"], "left"))
    place = F.struct("x", "y")
    # At most one position of each defender on the field is listed for a frame.
    frames = places.groupBy(*PLAY, "frame_id", "receiver_nfl_id", "pass_frame").agg(
        F.max(F.when(F.col("nfl_id") == F.col("receiver_nfl_id"), place)).alias("receiver"),
        F.max(F.when(F.col("is_ball"), place)).alias("ball"),
        F.collect_list(F.when(F.col("defends"), F.struct("nfl_id", "x", "y"))).alias("defenders"),
    ).where(F.col("receiver").isNotNull())

    def from_receiver(other):
        return C.distance(F.col("receiver.x"), F.col("receiver.y"), other["x"], other["y"])

    gaps = F.transform("defenders", lambda d: F.struct(from_receiver(d).alias("separation"), d["nfl_id"].alias("nfl_id")))
    nearest = F.array_min(F.filter(gaps, lambda g: g["separation"].isNotNull()))
    return frames.withColumn("nearest", nearest).select(
        *PLAY, "frame_id", "receiver_nfl_id",
        ((F.col("frame_id") - F.col("pass_frame")) / F.lit(10.0)).alias("seconds_since_pass"),
        from_receiver(F.col("ball")).alias("ball_distance"), F.col("nearest.separation").alias("separation"),
        F.col("nearest.nfl_id").alias("defender_nfl_id"))


def run_summary(rows: DataFrame) -> DataFrame:
    """One row per run: its carrier (the offensive player nearest the ball at the tackle, ties to the
    smallest id), time and ball travel from handoff to tackle, nearest defender at the handoff and situation."""
    rows = with_ball_distances(rows, ("handoff", "tackled"))
    seen = F.col("tackled_ball_distance").isNotNull() & (F.col("player_side") == "offense")
    carrier = F.min(F.when(seen, F.struct("tackled_ball_distance", "nfl_id", "position")))
    travel = C.distance("handoff_ball_x", "handoff_ball_y", "tackled_ball_x", "tackled_ball_y")
    situation = ("down", "yards_to_go", "yardline_true", "play_result", "play_epa")
    return (rows.groupBy("event_id", *PLAY).agg(
        carrier.alias("carrier"),
        F.max((F.col("tackled_frame") - F.col("handoff_frame")) / F.lit(10.0)).alias("run_time"),
        F.max(travel).alias("carry_distance"),
        F.min(F.when(F.col("player_side") == "defense", F.col("handoff_ball_distance"))).alias(
            "closest_handoff_defender_distance"),
        *[F.max(c).alias(c) for c in situation])
        .select("event_id", *PLAY, F.col("carrier.nfl_id").alias("carrier_nfl_id"),
                F.col("carrier.position").alias("carrier_position"), "run_time", "carry_distance",
                "closest_handoff_defender_distance", *situation))

"""Trajectory operators over the tracking table.

A trajectory is one entity's rows within one play, ordered by ``frame_id``.
Velocity and acceleration of every row come from a window partitioned by
``(game_id, play_id, nfl_id)``, which takes one shuffle of the columns in use (see
``with_kinematics``).  Feature views need them at a few tagged rows only, so they
gather each trajectory as a sorted array, which takes one shuffle (see
``stage_snapshots``).  The ball's rows are collapsed per play and frame separately.

Stages are named sets of event tags.  A tagged frame carries the same tag on
every entity of that frame, but dirty data can drop an entity at a tagged
frame or tag two frames with one stage (a catch and then a touchdown).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from fieldlens.functions import columns as C

PLAY = list(C.PLAY)
TRAJECTORY = PLAY + ["nfl_id"]
BALL_NAME = "football"

# Event tags that mark each stage of a play.
STAGE_TAGS = {
    "snap": ("ball_snap",),
    "pass": ("pass_forward",),
    "arrived": ("pass_outcome_caught", "pass_outcome_incomplete",
                "pass_outcome_touchdown", "pass_outcome_interception"),
    "pass_arrived": ("pass_arrived",),
    "handoff": ("handoff",),
    "tackled": ("tackle",),
}

# Value columns of a snapshot, in output order.
SNAPSHOT_VALUES = ("time", "frame", "x", "y", "speed", "direction",
                   "velocity_x", "velocity_y", "accel_x", "accel_y")
_SOURCE = {"frame": "frame_id"}

KINEMATIC_COLUMNS = ("game_id", "play_id", "nfl_id", "frame_id", "time",
                     "velocity_x", "velocity_y", "accel_x", "accel_y")


def player_rows(tracking: DataFrame) -> DataFrame:
    """Rows of players: the ball's rows and rows without a name are left out."""
    return tracking.where(F.col("display_name") != BALL_NAME)


def ball_rows(tracking: DataFrame) -> DataFrame:
    return tracking.where(F.col("display_name") == BALL_NAME)


def trajectory_window(columns: list[str], copies_together: bool = False) -> WindowSpec:
    """Rows of one trajectory ordered by frame, then time, speed and heading.

    Copies of a row that differ only in the event tag put the tagged copy
    first, so the tagged row keeps its acceleration and the copy gets 0.  The rest of
    ``columns`` is needed only to have exact copies next to each other.
    """
    first = ["frame_id", "time", "speed", "direction"]
    rest = [c for c in columns if c not in (*TRAJECTORY, *first, "event")] if copies_together else []
    tag = [F.col("event").asc_nulls_last()] if "event" in columns else []
    return Window.partitionBy(*TRAJECTORY).orderBy(*first, *tag, *rest)


def _kinematics(rows: DataFrame, corrected: bool, frame_seconds: float, w: WindowSpec) -> DataFrame:
    vx, vy = C.velocity("speed", "direction", corrected=corrected)
    df = rows.withColumns({"velocity_x": vx, "velocity_y": vy})
    prev_vx = F.lag("velocity_x").over(w)
    prev_vy = F.lag("velocity_y").over(w)
    dt = F.lit(frame_seconds)
    if corrected:
        prev_frame = F.lag("frame_id").over(w)
        gap = (F.col("frame_id") - prev_frame).cast("double")
        step = dt * gap
        ax = F.when(gap > 0, (F.col("velocity_x") - prev_vx) / step)
        ay = F.when(gap > 0, (F.col("velocity_y") - prev_vy) / step)
    else:
        ax = (F.col("velocity_x") - prev_vx) / dt
        ay = (F.col("velocity_y") - prev_vy) / dt
    return df.withColumns({"accel_x": F.coalesce(ax, F.lit(0.0)),
                           "accel_y": F.coalesce(ay, F.lit(0.0))})


def with_kinematics(rows: DataFrame, corrected: bool = False,
                    frame_seconds: float = C.FRAME_SECONDS,
                    copies: int | None = None) -> DataFrame:
    """Add ``velocity_x/y`` and ``accel_x/y`` to player rows.

    As written, acceleration is the change in velocity over one frame time even
    across missing frames.  Corrected, it divides by the real gap and is 0
    between two rows of the same frame.  The first row of a trajectory, or a
    NULL velocity on either side, gives 0.

    A copy of a row follows an identical one, so its acceleration is 0.  All copies are
    returned, or at most ``copies`` of each row: the earliest row of a stage needs
    the first only.  Rows are shuffled before velocities are added, without the columns that are not used later.
    """
    w = trajectory_window(rows.columns, copies_together=copies is not None)
    moving = _kinematics(rows.repartition(*TRAJECTORY), corrected, frame_seconds, w)
    if copies is None:
        return moving
    row = F.struct(*rows.columns)
    return moving.withColumn("_more", F.lag(row, copies).over(w).eqNullSafe(row)).where("NOT _more").drop("_more")


def player_kinematics(tracking: DataFrame, corrected: bool = False) -> DataFrame:
    """Per player row: velocities and accelerations (repeated rows kept)."""
    return with_kinematics(player_rows(tracking).drop("event"), corrected).select(*KINEMATIC_COLUMNS)


def tracking_snapshots(tracking: DataFrame, corrected: bool = False) -> DataFrame:
    """The stage snapshots of every player: separate minima, or corrected, each stage's earliest row.

    A position is used in tagged rows only, so the others go into the shuffle without it.
    """
    place = (F.when(F.col("event").isNotNull(), F.col(c)).alias(c) for c in ("x", "y"))
    rows = player_rows(tracking).select(*TRAJECTORY, "frame_id", "time", "speed", "direction", "event", *place)
    return event_snapshots(with_kinematics(rows, corrected, copies=1 if corrected else None), earliest_row=corrected)


def stage_of(event="event", stages=STAGE_TAGS) -> Column:
    """The stage a tag belongs to, or NULL for an untagged or unlisted event."""
    expr = None
    for stage, tags in stages.items():
        cond = F.col(event).isin(*tags)
        expr = F.when(cond, F.lit(stage)) if expr is None else expr.when(cond, F.lit(stage))
    return expr


def _value(name: str) -> Column:
    return F.col(_SOURCE.get(name, name))


def event_snapshots(kinematic_rows: DataFrame, stages=STAGE_TAGS,
                    earliest_row: bool = False) -> DataFrame:
    """One row per player, play and stage that has at least one tagged row.

    By default every value is its own minimum over the stage's rows, as the
    feature views take them.  With ``earliest_row`` every value comes from the
    one row with the smallest ``(frame_id, time, speed, direction)``.
    """
    tagged = kinematic_rows.withColumn("stage", stage_of("event", stages)).where(
        F.col("stage").isNotNull())
    keys = TRAJECTORY + ["stage"]
    if earliest_row:
        ordered = F.struct(F.col("frame_id").alias("o_frame"), F.col("time").alias("o_time"),
                           F.col("speed").alias("o_speed"), F.col("direction").alias("o_dir"),
                           *[_value(v).alias(v) for v in SNAPSHOT_VALUES])
        return (tagged.groupBy(*keys).agg(F.min(ordered).alias("r"))
                .select(*keys, *[F.col("r." + v).alias(v) for v in SNAPSHOT_VALUES]))
    return tagged.groupBy(*keys).agg(*[F.min(_value(v)).alias(v) for v in SNAPSHOT_VALUES])


def stage_columns(stage: str) -> list[str]:
    return [f"{stage}_{v}" for v in SNAPSHOT_VALUES]


def _acceleration(now: Column, before: Column, corrected: bool) -> tuple[Column, Column]:
    """The change in velocity from the row before, under the rules of ``with_kinematics``."""
    seconds = F.lit(C.FRAME_SECONDS)
    if corrected:
        frames = now["frame_id"] - before["frame_id"]
        seconds = F.when(frames > 0, frames * seconds)
    changes = (v - u for v, u in zip(C.velocity(now["speed"], now["direction"], corrected),
                                     C.velocity(before["speed"], before["direction"], corrected)))
    return tuple(F.coalesce(change / seconds, F.lit(0.0)) for change in changes)


def _moments(path: Column, tags: list[str], corrected: bool) -> Column:
    """The tagged rows of a sorted trajectory with their velocity and acceleration."""
    def moment(pair: Column) -> Column:
        now = pair["now"]
        vx, vy = C.velocity(now["speed"], now["direction"], corrected)
        ax, ay = _acceleration(now, pair["before"], corrected)
        values = (now["time"], now["frame_id"], now["x"], now["y"], now["speed"], now["direction"], vx, vy, ax, ay)
        return F.struct(now["event"].alias("event"), *(v.alias(name) for v, name in zip(values, SNAPSHOT_VALUES)))

    pairs = F.transform(path, lambda now, i: F.struct(now.alias("now"), F.get(path, i - 1).alias("before")))
    return F.transform(F.filter(pairs, lambda pair: pair["now"]["event"].isin(*tags)), moment)


def stage_snapshots(rows: DataFrame, stages: dict, corrected: bool = False, snap_stage: str = "snap") -> DataFrame:
    """Each player's snapshots side by side, one row per player and play, from one shuffle of ``rows``.

    A trajectory's distinct rows are gathered as a set, partly before the shuffle, and
    sorted by frame.  So a row's acceleration comes from the one before it in the
    array, and only tagged rows are worked on.  By default every value is its own
    minimum over the stage's rows; a repeated row stands still, so it counts with an
    acceleration of 0.  Corrected, all values come from the stage's earliest row, and
    ``snap_direction_min`` is added.  The snap stage also carries the minimum jersey
    number, name and team.  A player missing any stage is dropped.
    """
    event, identity = F.col("event"), ("jersey_number", "display_name", "team")
    step = F.struct("frame_id", "time", "speed", "direction", event.isNull().alias("untagged"), "event", "x", "y")
    seen = {stage: f"_{stage}_rows" for stage in stages}
    paths = rows.groupBy(*TRAJECTORY).agg(
        F.sort_array(F.collect_set(step)).alias("_path"),
        *(F.count_if(event.isin(*tags)).alias(seen[stage]) for stage, tags in stages.items()),
        *(F.min(F.when(event.isin(*stages[snap_stage]), F.col(c))).alias(c) for c in identity))
    every = [tag for tags in stages.values() for tag in tags]
    moments = paths.where(" AND ".join(f"`{c}` > 0" for c in seen.values())).withColumn(
        "_moments", _moments(F.col("_path"), every, corrected))
    split = moments.withColumns({f"_{stage}": F.filter("_moments", lambda m: m["event"].isin(*tags))
                                 for stage, tags in stages.items()})
    values = {}
    for stage in stages:
        own = F.col(f"_{stage}")
        if corrected:
            earliest = F.array_min(F.transform(own, lambda m: F.struct(
                m["frame"].alias("o_frame"), m["time"].alias("o_time"), m["speed"].alias("o_speed"),
                m["direction"].alias("o_direction"), *(m[v].alias(v) for v in SNAPSHOT_VALUES))))
            values |= {f"{stage}_{v}": earliest[v] for v in SNAPSHOT_VALUES}
            continue
        for v in SNAPSHOT_VALUES:
            least = F.array_min(F.transform(own, lambda m: m[v]))
            if v.startswith("accel"):
                least = F.when(F.col(seen[stage]) > F.size(own), F.least(least, F.lit(0.0))).otherwise(least)
            values[f"{stage}_{v}"] = least
    if corrected:
        values[f"{snap_stage}_direction_min"] = F.array_min(F.transform(f"_{snap_stage}", lambda m: m["direction"]))
    return (split.select(*TRAJECTORY, *identity, *(c.alias(name) for name, c in values.items()))
            .where(" AND ".join(f"`{stage}_frame` IS NOT NULL" for stage in stages)))


def ball_track(tracking: DataFrame) -> DataFrame:
    """The ball's position per play and frame (minimum x and y of its rows)."""
    return (ball_rows(tracking).groupBy(*PLAY, "frame_id")
            .agg(F.min("x").alias("ball_x"), F.min("y").alias("ball_y")))


def attach_ball(players: DataFrame, ball: DataFrame, stages) -> DataFrame:
    """Add ``{stage}_ball_x/y``: the ball at each of the player's stage frames.

    The ball's positions are gathered by frame for each play, at most one for each
    frame, so one join serves every stage.  A player with a stage frame that has no
    ball row is dropped.  Ball rows without a frame number are left out.
    """
    frames = ball.where("frame_id IS NOT NULL").groupBy(*PLAY).agg(F.map_from_entries(F.collect_list(F.struct(
        F.col("frame_id"), F.struct("ball_x", "ball_y")))).alias("_ball"))
    out = players.join(frames, PLAY, "inner")
    at = {stage: F.try_element_at("_ball", F.col(f"{stage}_frame")) for stage in stages}
    for place in at.values():
        out = out.where(place.isNotNull())
    return out.withColumns({f"{stage}_ball_{axis}": place[f"ball_{axis}"]
                            for stage, place in at.items() for axis in ("x", "y")}).drop("_ball")


def frame_gaps(tracking: DataFrame) -> DataFrame:
    """Per trajectory (the ball's rows form one per play): frame range, distinct frames, gaps, repeats."""
    df = (tracking.groupBy(*TRAJECTORY).agg(
        F.min("frame_id").alias("first_frame"),
        F.max("frame_id").alias("last_frame"),
        F.count_distinct("frame_id").alias("frames"),
        F.count(F.lit(1)).alias("rows")))
    return df.withColumns({
        "missing_frames": F.col("last_frame") - F.col("first_frame") + 1 - F.col("frames"),
        "repeated_frames": F.col("rows") - F.col("frames"),
    })

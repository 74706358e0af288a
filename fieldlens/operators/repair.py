"""Repairing tracking: one row for each player or ball and frame, with gaps filled.

A play's entities are the ball and every player with an id.  Rows are shuffled once, by play.  An
entity's distinct rows are gathered as an array, which covers one play; gaps are filled there, and
the array is turned into rows again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions import columns as C
from fieldlens.operators.trajectory import BALL_NAME

PLAY = list(C.PLAY)
ENTITY = PLAY + ["nfl_id"]
MEASURES = ("x", "y", "speed", "direction")
FRAMES = ("array<struct<frame_id: long, time: timestamp, x: double, y: double, speed: double, direction: double, "
          "filled: boolean>>")


def _entities(tracking: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of the ball, without an id, and of players; and the rows that belong to neither or lack a frame number."""
    ball = F.coalesce(F.col("display_name") == BALL_NAME, F.lit(False))
    known = (ball | F.col("nfl_id").isNotNull()) & F.col("frame_id").isNotNull()
    return tracking.where(known).withColumn("nfl_id", F.when(~ball, F.col("nfl_id"))), tracking.where(~known)


def _between(frames: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``values`` with missing ones taken from the straight line between their neighbours."""
    known = ~np.isnan(values)
    if known.all() or not known.any():
        return values
    return np.where(known, values, np.interp(frames, frames[known], values[known], left=np.nan, right=np.nan))


def _turning(frames: np.ndarray, headings: np.ndarray) -> np.ndarray:
    """As ``_between`` for headings, which turn the shorter way, and clockwise if both are equal to 2 decimals."""
    known = ~np.isnan(headings)
    if known.all() or not known.any():
        return headings
    turns = np.diff(headings[known]) % 360
    turns = np.where(np.round(turns, 2) > 180, turns - 360, turns)
    path = np.full(len(headings), np.nan)
    path[known] = headings[known][0] + np.concatenate([[0], np.cumsum(turns)])
    found = _between(frames, path) % 360
    return np.where(known, headings, np.where(found >= 360, 0, found))


def _fill(paths: pa.Array) -> pa.Array:
    """All frames of each entity from its first to its last."""
    rows, ends = paths.flatten(), np.cumsum([0, *(len(p) for p in paths)])
    frame = rows.field("frame_id").to_numpy()
    unset = np.iinfo(np.int64).max
    time = rows.field("time").cast(pa.int64()).fill_null(unset).to_numpy()
    given = [rows.field(m).cast(pa.float64()).to_numpy(zero_copy_only=False) for m in MEASURES]
    columns, lengths = [[] for _ in range(len(MEASURES) + 3)], [0]
    for i, j in zip(ends, ends[1:]):
        seen, starts = np.unique(frame[i:j], return_index=True)
        every = np.arange(seen[0], seen[-1] + 1)
        at = seen - seen[0]
        times, filled = np.full(len(every), unset), np.ones(len(every), bool)
        times[at], filled[at] = np.minimum.reduceat(time[i:j], starts), False
        measures = []
        for name, values in zip(MEASURES, given):
            own = np.full(len(every), np.nan)
            own[at] = np.fmin.reduceat(values[i:j], starts)
            measures.append((_turning if name == "direction" else _between)(every, own))
        for column, values in zip(columns, (every, times, *measures, filled)):
            column.append(values)
        lengths.append(len(every))
    joined = [np.concatenate(c) if c else np.zeros(0) for c in columns]
    kind = rows.type.field("time").type
    made = [pa.array(joined[0], pa.int64()), pa.array(joined[1], pa.int64(), mask=joined[1] == unset).cast(kind),
            *(pa.array(c, pa.float64(), from_pandas=True) for c in joined[2:-1]), pa.array(joined[-1], pa.bool_())]
    return pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()),
                                    pa.StructArray.from_arrays(made, names=["frame_id", "time", *MEASURES, "filled"]))


def repaired_paths(tracking: DataFrame, plays: DataFrame | None = None) -> DataFrame:
    """One row per entity with ``path``, the array of its frames from first to last; see ``repair_tracking``.

    Columns of ``plays``, one row per play, are added before the gaps are filled, while rows are still
    partitioned by play, so this takes no further shuffle of them.
    """
    rows, _ = _entities(tracking)
    names = ("display_name", "jersey_number", "team")
    paths = rows.select(*ENTITY, "frame_id", "time", *MEASURES, *names).repartition(*PLAY).groupBy(*ENTITY).agg(
        F.sort_array(F.collect_set(F.struct("frame_id", "time", *MEASURES))).alias("_path"), *(F.min(c).alias(c) for c in names))
    if plays is not None:
        paths = paths.join(plays, PLAY, "left")
    return paths.withColumn("path", F.arrow_udf(_fill, FRAMES)("_path")).drop("_path")


def repair_tracking(tracking: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired table, and the rows set aside because they name neither the ball nor a player's id.

    Values are the minimum over an entity's rows of a frame.  A missing position, speed or
    heading lies between the nearest earlier and later ones; before the first and after
    the last it stays null.  ``filled`` marks frames without a row.  ``event`` is the play's smallest
    tag of the frame.  Name, number and team are the entity's smallest in the play.
    """
    tags = (tracking.where("event IS NOT NULL AND frame_id IS NOT NULL").groupBy(*PLAY, "frame_id").agg(F.min("event").alias("event"))
            .groupBy(*PLAY).agg(F.map_from_entries(F.collect_list(F.struct("frame_id", "event"))).alias("_tags")))
    # No path is empty.  Spark would check that before the join too for a plain explode, and fill all gaps twice.
    frames = repaired_paths(tracking, tags).withColumn("_frame", F.explode_outer("path"))
    repaired = frames.select(*ENTITY, "_frame.frame_id", "_frame.time", *(f"_frame.{m}" for m in MEASURES),
                             F.try_element_at("_tags", F.col("_frame.frame_id")).alias("event"),
                             "display_name", "jersey_number", "team", "_frame.filled")
    return repaired, _entities(tracking)[1]

"""Season jobs against plain computations in numpy and pandas, on small built rows and on the tables with odd rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldlens.operators import repair
from fieldlens.sources.tables import Tables

TRACKING = ("game_id long, play_id long, nfl_id long, frame_id long, time timestamp, x double, y double, speed double, direction double, "
            "event string, display_name string, jersey_number long, team string")
START = dt.datetime(2031, 9, 1)


def row(nfl_id, frame, x=0.0, direction=0.0, event=None, name="A", play=1):
    return (1, play, nfl_id, frame, START + dt.timedelta(seconds=frame / 10), x, 2 * x if x is not None else None, 1.0, direction, event, name, 9, "home")


def test_gaps_are_filled_on_the_straight_line(spark):
    rows = [row(7, 1, 1.0, 350.0, "ball_snap"), row(7, 4, 4.0, 20.0), row(7, 4, 3.0, 30.0, name="B"), row(7, 5, None, None), row(7, 6, 5.0, 200.0),
            row(None, 1, 9.0, name="football"), row(None, 2, 9.0, name="football", event="run"), row(None, 1, name="C"), row(8, 3, None, None)]
    repaired, aside = repair.repair_tracking(spark.createDataFrame(rows + rows[:2], TRACKING).repartition(3))
    found = {(r["nfl_id"], r["frame_id"]): r for r in repaired.collect()}
    assert set(found) == {*((7, f) for f in range(1, 7)), (None, 1), (None, 2), (8, 3)} and aside.count() == 1
    player = [found[7, f] for f in range(1, 7)]
    assert [r["x"] for r in player] == pytest.approx([1, 1 + 2 / 3, 1 + 4 / 3, 3, 4, 5])
    # by way of 0 to 20 degrees, and then on the turn of exactly half a circle clockwise
    assert [r["direction"] for r in player] == pytest.approx([350, 0, 10, 20, 110, 200])
    assert [r["filled"] for r in player] == [False, True, True, False, False, False]
    assert [r["event"] for r in player] == ["ball_snap", "run", None, None, None, None]
    assert player[1]["time"] is None and player[3]["time"] == START + dt.timedelta(seconds=0.4)
    assert {r["display_name"] for r in player} == {"A"} and found[8, 3]["x"] is None


def test_a_faultless_play_comes_back_unchanged(spark, data_root):
    tracking = Tables.load(spark, f"{data_root}/sf0.01").tracking
    entities = tracking.groupBy("game_id", "play_id", F.coalesce("nfl_id", F.lit(0))).agg(
        F.count("*").alias("n"), F.count_distinct("frame_id").alias("d"), (F.max("frame_id") - F.min("frame_id") + 1).alias("span"),
        F.count("x").alias("x"), F.count("display_name").alias("named"))
    sound = entities.groupBy("game_id", "play_id").agg(F.min(F.expr("n = d AND n = span AND n = x AND n = named")).alias("sound")).where("sound")
    chosen = tracking.join(sound, ["game_id", "play_id"], "left_semi")
    repaired, aside = repair.repair_tracking(chosen)
    columns = [c for c in repaired.columns if c not in ("filled", "event")]
    assert chosen.count() > 1000 and aside.count() == 0
    assert repaired.select(columns).exceptAll(chosen.select(columns)).count() == 0 == chosen.select(columns).exceptAll(repaired.select(columns)).count()


def test_repaired_frames_are_not_shuffled_again(spark):
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        repaired, _ = repair.repair_tracking(spark.createDataFrame([], TRACKING))
        plan = repaired._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert "Exchange" not in plan[:plan.index("ArrowEvalPython")]
    # one shuffle of all rows, and two for the tags
    assert plan.count("Exchange hashpartitioning") == 3

"""Pass features of made-up plays, with results worked out by hand.

The offense is the home team and attacks towards larger x.  The ball is snapped at
(50, 25), thrown in frame 21 from (44, 25) and arrives in frame 31 at (70, 11).
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from fieldlens.operators import trajectory
from fieldlens.plans import passes, receivers, views

START = dt.datetime(2030, 1, 1)
TAGS = {1: "ball_snap", 21: "pass_forward", 31: "pass_outcome_caught"}
RUN_TAGS = {1: "ball_snap", 21: "handoff", 31: "tackle"}
#: Positions at the snap, the pass and the arrival.
PLACES = {
    1: ("home", "QB", (45.0, 25.0), (44.0, 25.0), (43.0, 25.0)),
    2: ("home", "WR", (50.0, 10.0), (62.0, 10.0), (70.0, 10.0)),
    3: ("away", "CB", (57.0, 11.0), (64.0, 13.0), (71.0, 12.0)),
    4: ("away", "LB", (55.0, 25.0), (47.0, 29.0), (70.0, 14.0)),
}
BALL = ((50.0, 25.0), (44.0, 25.0), (70.0, 11.0))


def tracking_of(play, without_ball_at=None, repeated=False, second_passer=False, tags=TAGS):
    rows = []
    for i, (frame, tag) in enumerate(tags.items()):
        seen = {"frame_id": frame, "event": tag, "time": START + dt.timedelta(seconds=frame / 10),
                "game_id": 1, "play_id": play, "speed": 0.0, "distance": 0.0}
        if frame != without_ball_at:
            rows.append({**seen, "display_name": "football", "team": "ball", "x": BALL[i][0], "y": BALL[i][1]})
        for player, (team, _, *places) in PLACES.items():
            rows.append({**seen, "nfl_id": player, "display_name": f"Player {player}", "team": team,
                         "jersey_number": player, "direction": 270.0, "x": places[i][0], "y": places[i][1]})
        if second_passer:
            rows.append({**seen, "nfl_id": 5, "display_name": "Player 5", "team": "home", "jersey_number": 5,
                         "direction": 270.0, "x": 40.0, "y": 30.0})
    return rows * 3 if repeated else rows


@pytest.fixture(scope="module")
def league(spark, sf001, tmp_path_factory):
    """The game is listed twice, and a ball row of play 1 lacks its frame number.

    Play 1 is plain, 2 repeats all rows, 3 lacks the ball at the arrival, 4 has a second quarterback, and 5 is a run.
    """
    folder = str(tmp_path_factory.mktemp("league"))
    play = {"game_id": 1, "quarter": 1, "game_clock": "10:00:00", "down": 1, "yards_to_go": 10.0, "possession_team": "AAA",
            "yardline_side": "AAA", "yardline_number": 40.0, "pass_result": "C", "pass_length": 20.0, "is_penalty": False,
            "personnel_offense": "1 RB, 1 TE, 3 WR", "number_of_pass_rushers": 4}
    tables = {
        "games": [{"game_id": 1, "home_team_abbr": "AAA", "visitor_team_abbr": "BBB"}] * 2,
        "players": [{"nfl_id": n, "position_abbr": p[1], "height": "6-2", "weight": 200} for n, p in PLACES.items()]
                   + [{"nfl_id": 5, "position_abbr": "QB", "height": "74", "weight": 210}],
        "plays": [{**play, "play_id": n} for n in (1, 2, 2, 3, 4)]
                 + [{**play, "play_id": 5, "pass_result": None, "pass_length": None, "number_of_pass_rushers": None}] * 2,
        "tracking": (tracking_of(5, repeated=True, tags=RUN_TAGS) + tracking_of(1) + tracking_of(2, repeated=True) + tracking_of(3, without_ball_at=31)
                     + tracking_of(4, second_passer=True)
                     + [{"game_id": 1, "play_id": 1, "display_name": "football", "team": "ball", "x": 1.0, "y": 1.0}]),
        "play_by_play": [{"game_id": 1, "play_id": n, "epa": 1.5} for n in (1, 2, 2, 3, 4)],
    }
    for name, rows in tables.items():
        schema = spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).schema
        data = [tuple(row.get(field) for field in schema.names) for row in rows]
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def by_play(df):
    found = {}
    for row in df.collect():
        found.setdefault(row["play_id"], []).append(row)
    return found


#: The same on every play whose ball is seen at each stage, however often its rows repeat.
COMPLETE = {1, 2, 4}


def test_attempts_and_sides(spark, league):
    attempts = {r["play_id"]: tuple(r) for r in passes.pass_attempt_plays(spark, league).collect()}
    assert attempts == {n: (f"1-{n}", 1, n, "AAA", "AAA", 1, 600, 3300, 60.0, "C", 1, "conventional") for n in range(1, 5)}
    found = by_play(passes.player_side_and_group(spark, league))
    sides = {1: ("home", "offense", "QB"), 2: ("home", "offense", "SKILL"), 3: ("away", "defense", "DB"), 4: ("away", "defense", "LB")}
    for play in range(1, 6):
        assert {r["nfl_id"]: tuple(r)[3:] for r in found[play]} == sides | ({5: ("home", "offense", "QB")} if play == 4 else {})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_attempts_and_sides_of_whole_tables(spark, data_root, folder):
    """Both jobs again in pandas, where each team's name tells who attacks."""
    t = {n: pd.read_parquet(f"{data_root}/{folder}/{n}.parquet") for n in ("games", "plays", "tracking")}
    key = ["game_id", "play_id"]
    homes = t["games"].drop_duplicates("game_id").set_index("game_id").home_team_abbr
    chosen = t["plays"][t["plays"].pass_result.isin(["C", "I", "IN"]) & (t["plays"].down > 0) & t["plays"].is_penalty.eq(False)]
    chosen = chosen[chosen.game_id.isin(homes.index)]
    away_half = chosen.yardline_side != chosen.possession_team
    yards = chosen.yardline_number.where(away_half, 100 - chosen.yardline_number).where(chosen.yardline_side.notna(), 50)
    attempts = passes.pass_attempt_plays(spark, f"{data_root}/{folder}").toPandas().set_index(key)
    assert attempts.yardline_true.dropna().to_dict() == yards.groupby([chosen.game_id, chosen.play_id]).max().dropna().to_dict()
    assert len(attempts) == len(chosen.drop_duplicates(key)) > 20
    team = t["plays"].groupby(key).possession_team.max()
    snap = t["tracking"][(t["tracking"].event == "ball_snap") & t["tracking"].display_name.ne("football") & t["tracking"].display_name.notna()]
    sides = passes.player_side_and_group(spark, f"{data_root}/{folder}").toPandas()
    assert len(sides) == len(snap.drop_duplicates([*key, "nfl_id"])) > 500
    for r in sides.itertuples():
        ball, home = team.get((r.game_id, r.play_id)), homes.get(r.game_id)
        known = isinstance(ball, str) and isinstance(home, str) and r.team in ("home", "away")
        assert r.player_side == ("other" if not known else "offense" if (ball == home) == (r.team == "home") else "defense")


def test_distances_to_the_ball(spark, league):
    found = by_play(passes.player_ball_distances(spark, league))
    assert set(found) == COMPLETE
    for rows in found.values():
        at = {r["nfl_id"]: (r["snap_ball_distance"], r["pass_ball_distance"], r["arrived_ball_distance"]) for r in rows}
        assert at[1] == (5.0, 0.0, 30.41) and at[2] == (15.0, 23.43, 1.0) and at[4] == (5.0, 5.0, 3.0)
        assert {(r["time_to_pass"], r["pass_air_time"], r["throw_distance"]) for r in rows} == {(2.0, 1.0, 29.53)}


def test_targets_and_defenders(spark, league):
    found = by_play(passes.targeted_players(spark, league))
    assert set(found) == COMPLETE
    for rows in found.values():
        assert [r["nfl_id"] for r in rows if r["targeted_receiver_flag"]] == [2]
        assert [r["nfl_id"] for r in rows if r["targeted_defender_flag"]] == [3]
    for (row,) in by_play(passes.closest_defender_distances(spark, league)).values():
        assert (row["closest_pass_rusher_distance"], row["closest_pass_defender_distance"]) == (5.0, 1.41)
    for (row,) in by_play(passes.defenders_within_radius(spark, league)).values():
        assert [row[f"pass_rushers_{n}yd"] for n in (1, 2, 3)] == [0, 0, 0]
        assert [row[f"pass_defenders_{n}yd"] for n in (2, 4, 5)] == [1, 2, 2]
    for (row,) in by_play(passes.receiver_defender_pairs(spark, league)).values():
        assert (row["rec_nfl_id"], row["def_nfl_id"], row["diff_pass_x_rel"], row["diff_arrived_x_rel"]) == (2, 3, -2.0, -1.0)


def test_throw_and_field(spark, league):
    for (row,) in by_play(passes.throw_bearing(spark, league)).values():
        assert (row["throw_direction_raw"], row["throw_direction"], row["throw_distance"]) == (-118.3, 241.7, 29.53)
    for (row,) in by_play(passes.field_boundary_distances(spark, league)).values():
        assert (row["arrived_endline_distance"], row["arrived_sideline_distance"]) == (50.0, 11.0)
    votes = {play: (row["qb_votes_up"], row["qb_votes_down"], row["play_direction_multiplier"])
             for play, (row,) in by_play(passes.play_direction(spark, league)).items()}
    assert votes == {1: (1, 0, 1), 2: (1, 0, 1), 4: (2, 0, 1)}


def test_completion_features(spark, league):
    found = {r["gameplay_id"]: r for r in passes.expected_completion(spark, league).collect()}
    assert {key: r["qb_nfl_id"] for key, r in found.items()} == {"1-1": 1, "1-2": 1, "1-4": 5}
    for row in found.values():
        assert (row["receiver_nfl_id"], row["pass_complete_flag"], row["play_epa"], row["yardline_true"]) == (2, 1, 1.5, 60.0)
        assert row["closest_pred_pass_defender_distance"] == 6.32


def test_player_view_keeps_players_seen_at_every_stage(spark, league):
    rows = passes.passes_enhanced(spark, league).select(
        "play_id", "nfl_id", "arrived_pred_x", "arrived_pred_y", "arrived_pred_ball_distance").collect()
    assert len(rows) == len({(r["play_id"], r["nfl_id"]) for r in rows})
    assert {(r["play_id"], r["nfl_id"]) for r in rows} == {(p, n) for p in COMPLETE for n in range(1, 6) if n < 5 or p == 4}
    assert {tuple(r)[2:] for r in rows if r["nfl_id"] == 3} == {(64.0, 13.0, 6.32)}


def test_exploratory_and_run_views(spark, league):
    """``pass_arrived`` is not tagged here, so only runs have all their stages."""
    assert passes.passes_base(spark, league).count() == 0
    rows = {r["nfl_id"]: r for r in passes.runs_enhanced(spark, league).collect()}
    assert set(rows) == set(PLACES) and passes.runs_enhanced(spark, league).count() == len(PLACES)
    assert {(r["event_id"], r["handoff_ball_x"], r["tackled_frame"], r["snap_accel_x"]) for r in rows.values()} == {("1-5", 44.0, 31, 0.0)}
    assert (rows[3]["handoff_x"], rows[3]["tackled_y"], rows[3]["position"]) == (64.0, 12.0, "CB")


def test_acceleration_comes_from_the_row_before(spark):
    """One player speeds up from frame to frame; frame 3 is missing, and the row of frame 5 is there twice."""
    speeds = {1: 1.0, 2: 3.0, 4: 4.0, 5: 8.0, 6: 9.0}
    tags = {2: "ball_snap", 5: "pass_forward", 6: "pass_outcome_caught"}
    rows = [(1, 1, 7, frame, START, float(frame), 2.0, speed, 90.0, tags.get(frame), "Player 7", 7, "home")
            for frame, speed in speeds.items()]
    tracking = spark.createDataFrame(rows + rows[3:4], "game_id long, play_id long, nfl_id long, frame_id long, time timestamp, x double, "
                                     "y double, speed double, direction double, event string, display_name string, jersey_number long, team string")
    for corrected, expected in ((False, {"snap": -20.0, "pass": -40.0, "arrived": -10.0}), (True, {"snap": 20.0, "pass": 40.0, "arrived": 10.0})):
        (row,) = trajectory.stage_snapshots(tracking.repartition(3), dict(views.PASS_VIEW.stages), corrected).collect()
        assert {s: row[f"{s}_accel_x"] for s in expected} == pytest.approx(expected)
        assert (row["pass_frame"], row["pass_speed"], row["jersey_number"]) == (5, 8.0, 7)


def test_separation_while_the_pass_is_in_the_air(spark, league):
    found = by_play(passes.target_separation_track(spark, league))
    assert set(found) == COMPLETE
    for rows in found.values():
        assert {(r["frame_id"], r["receiver_nfl_id"], r["seconds_since_pass"], r["ball_distance"], r["separation"],
                 r["defender_nfl_id"]) for r in rows} == {(21, 2, 0.0, 23.43, 3.61, 3), (31, 2, 1.0, 1.0, 2.24, 3)}
        assert len(rows) == 2


def test_run_features(spark, league):
    (row,) = passes.run_features(spark, league).collect()
    assert tuple(row) == ("1-5", 1, 5, 2, "WR", 1.0, 29.53, 5.0, 1, 10.0, 60.0, None, None)


def test_corrected_completion_features(spark, league):
    found = {r["gameplay_id"]: r for r in passes.expected_completion_corrected(spark, league).collect()}
    assert {key: r["qb_nfl_id"] for key, r in found.items()} == {"1-1": 1, "1-2": 1, "1-4": 5}
    for row in found.values():
        assert (row["receiver_nfl_id"], row["receiver_name"]) == (2, "Player 2")
        assert row["throw_direction"] == pytest.approx(118.3, abs=0.01)


def test_corrected_features_follow_the_earliest_rows(spark, sf001):
    """The spread of the route runners, worked out again in pandas from the snapshots and the pass view's players."""
    stages = passes.pass_player_stages(spark, sf001).toPandas()
    shots = passes.event_snapshots_earliest_row(spark, sf001).toPandas()
    key = ["game_id", "play_id", "nfl_id"]
    rows = stages.drop(columns=["snap_x", "snap_y", "pass_x", "pass_y"])
    for stage in ("snap", "pass"):
        rows = rows.merge(shots[shots.stage == stage][[*key, "x", "y"]].rename(
            columns={"x": f"{stage}_x", "y": f"{stage}_y"}), on=key)
    kinds = passes.play_personnel_types(spark, sf001).toPandas()
    downfield = passes.pass_plays(spark, sf001).toPandas()[key[:2]]
    rows = rows.merge(kinds[kinds.personnel_offense_type == "conventional"], on=key[:2]).merge(downfield, on=key[:2])
    crossed = (rows.snap_x - rows.snap_ball_x) * (rows.pass_x - rows.snap_ball_x) < 0
    runs = rows[(rows.player_side == "offense") & rows.position.isin(["RB", "WR", "FB", "TE"])
                & (crossed | ((rows.pass_y - rows.snap_y).abs() > 5))]
    expected = {k: (len(g), g.snap_y.max() - g.snap_y.min(), g.pass_x.max() - g.pass_x.min())
                for k, g in runs.groupby(key[:2])}
    found = {(r["game_id"], r["play_id"]): (r["receiver_count"], r["snap_y_diff"], r["pass_x_diff"])
             for r in receivers.completion_features_corrected(spark, sf001).collect()}
    assert found.keys() == expected.keys() and len(found) > 10
    for play, values in found.items():
        assert values == pytest.approx(expected[play])

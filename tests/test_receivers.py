"""Formations of made-up plays: spread, point lists, hulls, centres and cohorts, with results worked out by hand."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fieldlens.operators import geometry as G
from fieldlens.plans import passes, receivers

#: Play 1 is a triangle that shifts by (2, 1), play 2 a pair, play 3 a single runner, play 4 three runners on one line.
PLACES = {1: [(0.0, 0.0), (6.0, 0.0), (0.0, 3.0)], 2: [(1.0, 1.0), (3.0, 5.0)], 3: [(4.0, 4.0)], 4: [(0.0, 0.0), (2.0, 2.0), (8.0, 8.0)]}


@pytest.fixture(scope="module")
def formations(spark):
    rows = [(1, play, n, x, y, x + 2, y + 1, x + 2, y + 1, play, 10.0, 40.0, 1, 1 + 10 * play, 2.0, 3.0, play % 2, 0.5, 0.1, None)
            for play, places in PLACES.items() for n, (x, y) in enumerate(places)]
    names = ("game_id long, play_id long, nfl_id long, snap_x double, snap_y double, pass_x double, pass_y double, arrived_x double, "
             "arrived_y double, down int, yards_to_go double, yardline_true double, snap_frame long, pass_frame long, snap_speed double, "
             "pass_speed double, pass_complete_flag int, play_epa double, play_comp_air_epa double, play_comp_yac_epa double")
    return G.with_hulls(G.play_formations(spark.createDataFrame(rows, names).repartition(3)))


def test_hulls_centres_and_shift(formations):
    found = {r["play_id"]: r for r in formations.collect()}
    assert {p: r["receiver_count"] for p, r in found.items()} == {p: len(v) for p, v in PLACES.items()}
    assert {p: r["snap_coord_area"] for p, r in found.items()} == pytest.approx({1: 9.0, 2: 0.0, 3: 0.0, 4: 0.0})
    centres = {1: (2.0, 1.0), 2: (2.0, 3.0), 3: (4.0, 4.0), 4: (4.0, 4.0)}
    for play, r in found.items():
        assert (r["snap_coord_center_x"], r["snap_coord_center_y"]) == pytest.approx(centres[play])
        assert (r["pass_coord_center"]["x"], r["pass_coord_center"]["y"]) == pytest.approx((centres[play][0] + 2, centres[play][1] + 1))
        assert (r["center_x_diff"], r["center_y_diff"], r["pass_time"]) == pytest.approx((2.0, 1.0, play))
        assert [tuple(p) for p in r["snap_coords"]] == sorted(PLACES[play]) and r["snap_y_list"] == sorted(y for _, y in PLACES[play])


def test_point_lists_of_each_stage(formations):
    found = {(r["play_id"], r["stage"]): [tuple(p) for p in r["coords"]] for r in G.stage_rows(formations).collect()}
    assert len(found) == 12 and found[2, "snap"] == PLACES[2] and found[2, "arrived"] == [(3.0, 2.0), (5.0, 6.0)]


def test_cohorts(spark, formations):
    features = G.completion_features(formations)
    slow = features.where("play_id = 1").withColumns({"play_id": F.lit(5).cast("long"), "pass_time": F.lit(2.5)})
    unknown = features.where("play_id = 1").withColumns({"play_id": F.lit(6).cast("long"), "pass_time": F.lit(None).cast("double")})
    found = {r["play_id"]: tuple(r)[2:] for r in G.play_cohorts(features.unionByName(slow).unionByName(unknown)).collect()}
    # one receiver, two, three or more, over 1 s, under 4 s, first down with an area
    assert found == {1: (False, False, True, False, True, False), 2: (False, True, False, True, True, False),
                     3: (True, False, False, True, True, False), 4: (False, False, True, True, False, False),
                     5: (False, False, True, True, True, True), 6: (False, False, True, False, False, False)}


def test_geometry_jobs_agree_with_the_players_of_the_view(spark, data_root):
    """Each job against the positions of the exploratory view's route runners, gathered in pandas."""
    base = os.path.join(data_root, "sf0.01")
    runners = receivers.route_runners(spark, base).toPandas()
    view = passes.passes_base(spark, base).toPandas()
    assert len(view) == len(view.drop_duplicates(["game_id", "play_id", "nfl_id"])) > len(runners) > 50
    groups = dict(list(runners.groupby(["game_id", "play_id"])))
    table = {(r["game_id"], r["play_id"]): r for r in receivers.receiver_geometry(spark, base).collect()}
    points = {(r["game_id"], r["play_id"], r["stage"]): r for r in receivers.receiver_points(spark, base).collect()}
    assert set(table) == set(groups) and len(points) == 3 * len(groups)
    for play, rows in groups.items():
        for stage in G.STAGES:
            places = sorted(zip(rows[f"{stage}_x"], rows[f"{stage}_y"]))
            assert [tuple(p) for p in points[*play, stage]["coords"]] == places == [tuple(p) for p in table[play][f"{stage}_coords"]]
            assert table[play][f"{stage}_x_diff"] == pytest.approx(places[-1][0] - places[0][0])

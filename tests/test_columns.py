"""Hand-computed cases for the column expressions, in both rule sets."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fieldlens.functions import columns as C
from fieldlens.functions import hull as H
from fieldlens.operators import spatial as S


def one(spark, exprs, data, schema):
    return spark.createDataFrame(data, schema).select(*exprs).collect()


def test_clock_seconds(spark):
    rows = one(spark, [C.quarter_seconds("game_clock").alias("q"),
                       C.game_seconds("game_clock", "quarter").alias("g")],
               [("14:05:00", 2), ("08:00:00", 5), ("8:05:00", 1), (None, 1)],
               "game_clock string, quarter bigint")
    assert [(r.q, r.g) for r in rows] == [(845, 2645), (480, -420), (None, None), (None, None)]


def test_height_inches(spark):
    rows = one(spark, [C.height_inches("height").alias("h")],
               [("6-2",), ("6-02",), ("5-11",), ("74",), ("6'02\"",), (None,)], "height string")
    assert [r.h for r in rows] == [74, 74, 71, None, 74, None]


def test_yards_to_goal(spark):
    rows = one(spark, [C.yards_to_goal().alias("y")],
               [("AAA", "AAA", 25.0), ("BBB", "AAA", 25.0), (None, "AAA", 50.0)],
               "yardline_side string, possession_team string, yardline_number double")
    assert [r.y for r in rows] == [75.0, 25.0, 50.0]


def test_velocity_both_rules(spark):
    written = C.velocity("speed", "direction")
    fixed = C.velocity("speed", "direction", corrected=True)
    rows = one(spark, [written[0].alias("a"), written[1].alias("b"), fixed[0].alias("c"),
                       fixed[1].alias("d")], [(5.0, 90.0)], "speed double, direction double")
    r = rows[0]
    assert r.a == pytest.approx(-5.0) and r.b == pytest.approx(0.0, abs=1e-12)
    assert r.c == pytest.approx(5.0) and r.d == pytest.approx(0.0, abs=1e-12)


def test_velocity_length_equals_speed(spark):
    vx, vy = C.velocity("speed", "direction", corrected=True)
    data = [(s / 3.0, d * 7.3) for s in range(1, 6) for d in range(0, 50)]
    rows = one(spark, [F.col("speed"), vx.alias("vx"), vy.alias("vy")], data,
               "speed double, direction double")
    for r in rows:
        assert math.hypot(r.vx, r.vy) == pytest.approx(r.speed)


def test_bearing(spark):
    rows = one(spark, [C.bearing_as_written("x0", "y0", "x1", "y1").alias("raw"),
                       C.bearing_clockwise("x0", "y0", "x1", "y1").alias("cw")],
               [(30.0, 20.0, 40.0, 20.0), (5.0, 5.0, 5.0, 5.0)],
               "x0 double, y0 double, x1 double, y1 double")
    assert rows[0].raw == -90.0 and rows[0].cw == pytest.approx(90.0)
    assert rows[1].raw == -90.0 and rows[1].cw == 0.0


def test_extrapolate(spark):
    rows = one(spark, [C.extrapolate("p", "v", "a", "t").alias("w"),
                       C.extrapolate("p", "v", "a", "t", corrected=True).alias("c")],
               [(30.0, 2.0, 1.0, 1.0)], "p double, v double, a double, t double")
    assert rows[0].w == 33.0 and rows[0].c == 32.5


def test_relative_heading(spark):
    rows = one(spark, [C.relative_heading("d", "m").alias("w"),
                       C.relative_heading("d", "m", corrected=True).alias("c")],
               [(90.0, -1), (180.0, -1), (270.0, -1), (180.0, 1)], "d double, m int")
    assert [r.w for r in rows] == [270.0, None, 90.0, 180.0]
    assert [r.c for r in rows] == [270.0, 0.0, 90.0, 180.0]


def test_boundaries(spark):
    rows = one(spark, [C.endline_distance("x", "m").alias("e"), C.sideline_distance("y").alias("s")],
               [(100.0, 50.0, 1), (100.0, 60.0, -1)], "x double, y double, m int")
    assert rows[0].e == pytest.approx(20.0) and rows[0].s == pytest.approx(3.3)
    assert rows[1].e == pytest.approx(100.0) and rows[1].s == pytest.approx(-6.7)


def test_qb_velocity_split(spark):
    w = S.qb_velocity_split("s", "a", "b")
    c = S.qb_velocity_split("s", "a", "b", corrected=True)
    rows = one(spark, [w[0].alias("p"), w[1].alias("o"), c[0].alias("cp"), c[1].alias("co")],
               [(2.0, 180.0, 90.0)], "s double, a double, b double")
    r = rows[0]
    assert round(r.p, 6) == -0.896147 and round(r.o, 6) == 1.787993
    assert r.cp == pytest.approx(0.0, abs=1e-12) and r.co == pytest.approx(2.0)


def test_round_half_away(spark):
    rows = one(spark, [C.round_half_away("x", 2).alias("r2"), C.round_half_away("x", 0).alias("r0")],
               [(1.005,), (-2.5,), (-0.0004,), (0.125,)], "x double")
    assert [r.r0 for r in rows] == [1.0, -3.0, 0.0, 0.0]
    assert rows[3].r2 == 0.13 and rows[2].r2 == 0.0 and math.copysign(1, rows[2].r2) == 1.0


def test_personnel_and_groups(spark):
    rows = one(spark, [C.personnel_type("p").alias("t"), C.position_group("pos").alias("g")],
               [("6 OL, 1 RB, 1 TE, 2 WR", "WR"), ("2 QB, 1 RB, 1 TE, 2 WR", "HB"), (None, None)],
               "p string, pos string")
    assert [(r.t, r.g) for r in rows] == [("non-conventional", "SKILL"), ("conventional", "OTHER"),
                                         ("conventional", "OTHER")]


HULL_CASES = [
    ([(0.0, 0.0), (6.0, 0.0), (2.0, 3.0), (0.0, 3.0), (1.0, 1.0)], 12.0, (2.166667, 1.25)),
    ([(0.0, 0.0), (4.0, 2.0)], 0.0, (2.0, 1.0)),
    ([(0.0, 0.0), (1.0, 1.0), (4.0, 4.0)], 0.0, (2.0, 2.0)),
    ([(3.0, 1.0)], 0.0, (3.0, 1.0)),
    ([(1.0, 1.0), (1.0, 1.0), (1.0, 1.0)], 0.0, (1.0, 1.0)),
    ([(2.0, 5.0), (2.0, 1.0), (2.0, 3.0)], 0.0, (2.0, 3.0)),
]


def test_hull_cases(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in HULL_CASES],
                               "coords array<struct<x:double,y:double>>")
    rows = df.select(H.hull_area("coords").alias("a"), H.hull_center("coords").alias("c")).collect()
    for r, (_, area, centre) in zip(rows, HULL_CASES):
        assert r.a == pytest.approx(area)
        assert (round(r.c.x, 6), round(r.c.y, 6)) == centre


def _brute_area(points):
    """Area of the convex hull by gift wrapping over all directed edges (a check, not the job)."""
    pts = sorted(set(points))
    if len(pts) < 3:
        return 0.0
    edges = []
    for a in pts:
        for b in pts:
            if a == b:
                continue
            ok = True
            for p in pts:
                cross = (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])
                if cross < 0:
                    ok = False
                    break
                if cross == 0 and not (min(a[0], b[0]) <= p[0] <= max(a[0], b[0])
                                       and min(a[1], b[1]) <= p[1] <= max(a[1], b[1])):
                    ok = False
                    break
            if ok:
                edges.append((a, b))
    return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in edges)) / 2.0


def test_hull_area_matches_brute_force_and_ignores_order(spark):
    import random
    rnd = random.Random(7)
    cases = []
    for _ in range(60):
        n = rnd.randint(1, 9)
        pts = [(round(rnd.uniform(0, 120), 2), round(rnd.uniform(0, 53.3), 2)) for _ in range(n)]
        if n > 3 and rnd.random() < 0.3:
            pts.append(pts[0])
        cases.append(pts)
    shuffled = [rnd.sample(c, len(c)) for c in cases]
    moved = [[(x + 3.5, y - 1.25) for x, y in c] for c in cases]
    df = spark.createDataFrame([(a, b, c) for a, b, c in zip(cases, shuffled, moved)],
                               "a array<struct<x:double,y:double>>, b array<struct<x:double,y:double>>, "
                               "c array<struct<x:double,y:double>>")
    rows = df.select(H.hull_area("a").alias("a"), H.hull_area("b").alias("b"),
                     H.hull_area("c").alias("c")).collect()
    for r, pts in zip(rows, cases):
        expected = _brute_area(pts)
        assert r.a == pytest.approx(expected, abs=1e-6)
        assert r.b == pytest.approx(r.a, abs=1e-9)
        assert r.c == pytest.approx(r.a, abs=1e-6)


def test_kinematics_return_every_copy(spark):
    from fieldlens.operators import trajectory as TR
    import datetime as dt
    t0 = dt.datetime(2030, 1, 1)
    rows = []
    # made-up trajectory whose frames are copied many times, next to an ordinary one
    for f in range(1, 6):
        row = (7, 1, 100, f, t0 + dt.timedelta(seconds=f / 10), 1.0 + f, 2.0 * f, 90.0 + 10 * f, None)
        rows += [row] * (1 + (f % 3) * 4)
        rows.append((7, 1, 200, f, t0 + dt.timedelta(seconds=f / 10), 0.5 * f, 1.0, 45.0, None))
    df = spark.createDataFrame(rows, "game_id bigint, play_id bigint, nfl_id bigint, frame_id bigint, "
                                     "time timestamp, speed double, x double, direction double, event string")
    cols = ["game_id", "play_id", "nfl_id", "frame_id", "velocity_x", "velocity_y", "accel_x", "accel_y"]
    for corrected in (False, True):
        every = [tuple(r) for r in TR.with_kinematics(df, corrected).select(*cols).collect()]
        assert len(every) == len(rows)
        for frame in range(2, 6):
            copies = [r for r in every if r[2:4] == (100, frame)]
            before = next(r for r in every if r[2:4] == (100, frame - 1))
            moved = pytest.approx((copies[0][4] - before[4]) / 0.1)
            assert len(copies) == 1 + (frame % 3) * 4
            assert [r[6] for r in copies if r[6] != 0] == [moved]
        two = TR.with_kinematics(df, corrected, copies=2).where("nfl_id = 100").groupBy("frame_id").count()
        assert {r["frame_id"]: r["count"] for r in two.collect()} == {1: 2, 2: 2, 3: 1, 4: 2, 5: 2}


def test_hull_uses_points_as_given_and_skips_incomplete_ones(spark):
    points = [([(0.0, 0.0), (0.333, 0.0), (0.0, 1.0)], 0.1665), ([(0.0, 0.0), (0.004, 0.0), (0.0, 0.004)], 8e-6),
              ([(0.0, 0.0), (None, 9.0), (4.0, 0.0), (0.0, 3.0)], 6.0), ([(0.1, 0.1), (0.2, 0.2), (0.7, 0.7)], 0.0)]
    df = spark.createDataFrame([(p,) for p, _ in points], "coords array<struct<x:double,y:double>>")
    for row, (_, area) in zip(df.select(H.hull_area("coords").alias("a"), H.hull_center("coords").alias("c")).collect(), points):
        assert row.a == pytest.approx(area, abs=1e-12)
        assert row.c.x is not None and row.c.y is not None


def _shuffles(rows):
    return rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

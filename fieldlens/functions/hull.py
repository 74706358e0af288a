"""Convex hull area and centre of a point list, as Spark higher-order functions.

The hull is Andrew's monotone chain run inside ``aggregate``: points are sorted
by (x, y) and each new point drops the top of the chain back to the last
strict left turn, so the lower and upper chains together give the hull in
counter-clockwise order.  Coordinates are used as given; a turn no larger than
the rounding error of its two products counts as straight.  Points that lack a
coordinate are left out.

Degenerate lists follow fixed rules: fewer than three points or points on one
line have area 0; the centre of one point is the point, of two listed points
their midpoint, and of a zero-area list the midpoint of its two extreme
points; otherwise it is the area centroid of the filled hull.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDING = 1e-12
_POINT = "struct<x:double,y:double>"


def _turns_left(o: str, a: str, b: str) -> str:
    """Whether the path from ``o`` by ``a`` to ``b`` turns left by more than rounding error."""
    first = f"({a}.x - {o}.x) * ({b}.y - {o}.y)"
    second = f"({a}.y - {o}.y) * ({b}.x - {o}.x)"
    return f"{first} - {second} > {ROUNDING} * (abs({first}) + abs({second}))"


def _chain(points: str) -> str:
    """One monotone chain over an already sorted point array."""
    keep = (f"CASE WHEN size(s) < 2 THEN size(s) ELSE coalesce(array_max(filter("
            f"sequence(2, size(s)), i -> {_turns_left('element_at(s, i - 1)', 'element_at(s, i)', 'p')}"
            f")), 1) END")
    return (f"aggregate({points}, CAST(array() AS array<{_POINT}>), "
            f"(s, p) -> concat(slice(s, 1, {keep}), array(p)))")


def _complete(coords: str) -> str:
    """The points that have both coordinates, as doubles."""
    return (f"transform(filter({coords}, q -> q.x IS NOT NULL AND q.y IS NOT NULL), "
            f"q -> named_struct('x', CAST(q.x AS DOUBLE), 'y', CAST(q.y AS DOUBLE)))")


def _hull(coords: str) -> str:
    pts = f"array_sort(array_distinct({_complete(coords)}))"
    lower = _chain(pts)
    upper = _chain(f"reverse({pts})")
    return (f"concat(slice({lower}, 1, greatest(size({lower}) - 1, 0)), "
            f"slice({upper}, 1, greatest(size({upper}) - 1, 0)))")


def _edge_sum(hull: str, term: str) -> str:
    """Sum over the edges (p, nx) of the vertex array ``hull`` of ``term``; nx is the next vertex."""
    nx = f"element_at({hull}, (i + 1) % size({hull}) + 1)"
    body = term.replace("NX", nx)
    return (f"aggregate(transform({hull}, (p, i) -> {body}), CAST(0 AS DOUBLE), (acc, v) -> acc + v)")


_TWICE_AREA = "(p.x * NX.y - NX.x * p.y)"


def _center(axis: str) -> str:
    """One coordinate of the centre, given the points ``s.c``, their hull ``s.h`` and twice its area ``s.w``."""
    moment = _edge_sum("s.h", f"(p.{axis} + NX.{axis}) * {_TWICE_AREA}")
    return (f"CASE WHEN size(s.c) = 1 THEN get(s.c, 0).{axis} "
            f"WHEN size(s.c) = 2 THEN (get(s.c, 0).{axis} + get(s.c, 1).{axis}) / 2.0 "
            f"WHEN s.w != 0 THEN {moment} / (3.0 * s.w) "
            f"WHEN size(s.c) > 2 THEN (array_min(s.c).{axis} + array_max(s.c).{axis}) / 2.0 END")


def hull_shape(coords: str = "coords") -> Column:
    """Area in square yards and centre of a formation as ``struct<area, center: struct<x, y>>``.

    See the module notes for degenerate lists.  The hull is an element of an array with
    this one element, which gives it a name: an expression that is only written out
    again would be computed again for every vertex.
    """
    hull = f"array(named_struct('c', {_complete(coords)}, 'h', {_hull(coords)}))"
    sized = f"transform({hull}, b -> named_struct('c', b.c, 'h', b.h, 'w', {_edge_sum('b.h', _TWICE_AREA)}))"
    shape = (f"named_struct('area', CASE WHEN size(s.c) < 3 THEN CAST(0 AS DOUBLE) ELSE abs(s.w) / 2.0 END, "
             f"'center', named_struct('x', {_center('x')}, 'y', {_center('y')}))")
    return F.expr(f"get(transform({sized}, s -> {shape}), 0)")


def hull_area(coords: str = "coords") -> Column:
    """Area in square yards of the convex hull of the distinct points in ``coords``."""
    return hull_shape(coords)["area"]


def hull_center(coords: str = "coords") -> Column:
    """Centre of a formation as ``struct<x, y>`` (see the module notes for degenerate lists)."""
    return hull_shape(coords)["center"]

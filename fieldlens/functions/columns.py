"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so
it runs inside whole-stage code generation.  Parsing uses ``try_cast`` so that
malformed text gives NULL instead of failing the job.

Two rule sets exist for angles and motion.  The *as written* rules are those
the published feature views use: headings turned by +90 degrees before the
cosine, a bearing measured from +x minus 90, acceleration over a fixed 0.1 s
and extrapolation without the half on acceleration.  The *corrected* rules
measure headings clockwise from +y (so 90 points along +x), divide by the real
frame gap and use ``p + v t + a t^2 / 2``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAY = ("game_id", "play_id")
FRAME_SECONDS = 0.1
FIELD_LENGTH = 120.0
FIELD_WIDTH = 53.3
QUARTER_SECONDS = 900

# Position codes by group, as the feature views classify them.
POSITION_GROUPS = (
    ("QB", ("QB",)),
    ("SKILL", ("RB", "WR", "FB", "TE")),
    ("OL", ("T", "G", "C")),
    ("DL", ("DT", "DE", "NT")),
    ("LB", ("LB", "MLB", "OLB", "ILB")),
    ("DB", ("DB", "CB", "SS", "FS")),
    ("ST", ("K", "P", "LS")),
)
SKILL_POSITIONS = ("RB", "WR", "FB", "TE")

# Personnel text containing any of these marks a non-conventional grouping.
NON_CONVENTIONAL_PATTERN = "OL|DL|LB|DB"

# Pass results that count as an attempt: complete, incomplete, intercepted.
PASS_ATTEMPT_RESULTS = ("C", "I", "IN")

def pi() -> Column:
    return F.lit(math.pi)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c, digits: int = 0) -> Column:
    """Round to ``digits`` decimals with halves away from zero; -0 becomes 0.

    Written as ``sign(x) * floor(|x| * 10^d + 0.5) / 10^d + 0.0`` so that the
    same arithmetic gives the same bits in any engine.
    """
    x = col(c)
    scale = F.lit(float(10 ** digits))
    return (F.signum(x) * F.floor(F.abs(x) * scale + F.lit(0.5)).cast("double")
            / scale + F.lit(0.0))


def play_key(game_id="game_id", play_id="play_id") -> Column:
    """``game_id-play_id`` as text; NULL when either id is NULL."""
    return F.concat(col(game_id).cast("string"), F.lit("-"), col(play_id).cast("string"))


def clock_parts(clock="game_clock") -> tuple[Column, Column]:
    """Minutes and seconds from characters 1-2 and 4-5 of an ``MM:SS`` clock."""
    minutes = F.expr("try_cast(substring({0}, 1, 2) AS BIGINT)".format(_sql(clock)))
    seconds = F.expr("try_cast(substring({0}, 4, 2) AS BIGINT)".format(_sql(clock)))
    return minutes, seconds


def quarter_seconds(clock="game_clock") -> Column:
    minutes, seconds = clock_parts(clock)
    return minutes * F.lit(60) + seconds


def game_seconds(clock="game_clock", quarter="quarter") -> Column:
    """Seconds left in regulation: negative in overtime (quarter 5)."""
    return (F.lit(4) - col(quarter)) * F.lit(QUARTER_SECONDS) + quarter_seconds(clock)


def yards_to_goal(side="yardline_side", team="possession_team", number="yardline_number") -> Column:
    """Yards to the opponent's goal: 50 at midfield, ``100 - n`` in the team's own half."""
    return (F.when(col(side).isNull(), F.lit(50.0))
            .when(col(side) == col(team), F.lit(100.0) - col(number))
            .otherwise(col(number)))


def height_inches(height="height") -> Column:
    """12 x the first character plus characters 3-4: ``6-2`` and ``6-02`` give 74."""
    feet = F.expr("try_cast(substring({0}, 1, 1) AS BIGINT)".format(_sql(height)))
    inches = F.expr("try_cast(substring({0}, 3, 2) AS BIGINT)".format(_sql(height)))
    return feet * F.lit(12) + inches


def personnel_type(personnel="personnel_offense") -> Column:
    return (F.when(col(personnel).rlike(NON_CONVENTIONAL_PATTERN), F.lit("non-conventional"))
            .otherwise(F.lit("conventional")))


def position_group(position="position") -> Column:
    expr = None
    for group, codes in POSITION_GROUPS:
        cond = col(position).isin(*codes)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit("OTHER"))


def player_side(team="team", possession="possession_team", home="home_team_abbr") -> Column:
    """Offense or defense from the tracking team and which side has the ball."""
    own = col(possession) == col(home)
    other = col(possession) != col(home)
    t = col(team)
    return (F.when(own & (t == "home"), F.lit("offense"))
            .when(own & (t == "away"), F.lit("defense"))
            .when(other & (t == "home"), F.lit("defense"))
            .when(other & (t == "away"), F.lit("offense"))
            .otherwise(F.lit("other")))


def completion_flag(result="pass_result") -> Column:
    return F.when(col(result) == "C", F.lit(1)).otherwise(F.lit(0)).cast("int")


def velocity(speed="speed", direction="direction", corrected: bool = False) -> tuple[Column, Column]:
    """Velocity components from speed and heading in degrees."""
    s, d = col(speed), col(direction)
    if corrected:
        rad = d * pi() / F.lit(180.0)
        return s * F.sin(rad), s * F.cos(rad)
    rad = (d + F.lit(90.0)) * pi() / F.lit(180.0)
    return F.cos(rad) * s, F.sin(rad) * s


def distance(x1, y1, x2, y2, digits: int | None = 2) -> Column:
    d = F.sqrt(F.pow(col(x1) - col(x2), 2) + F.pow(col(y1) - col(y2), 2))
    return d if digits is None else round_half_away(d, digits)


def bearing_as_written(x0, y0, x1, y1) -> Column:
    """Angle of travel from +x in degrees, rounded to 2 decimals, minus 90."""
    deg = F.atan2(col(y1) - col(y0), col(x1) - col(x0)) * F.lit(180.0) / pi()
    return round_half_away(deg, 2) - F.lit(90.0)


def wrap_bearing(raw) -> Column:
    return F.when(col(raw) < 0, col(raw) + F.lit(360.0)).otherwise(col(raw))


def bearing_clockwise(x0, y0, x1, y1) -> Column:
    """Heading of travel clockwise from +y in [0, 360): +x is 90."""
    deg = F.atan2(col(x1) - col(x0), col(y1) - col(y0)) * F.lit(180.0) / pi()
    return F.pmod(deg, F.lit(360.0))


def extrapolate(p, v, a, t, corrected: bool = False) -> Column:
    """Position after ``t`` seconds: as written ``round(p + v t + a t^2)``, corrected ``p + v t + a t^2 / 2``."""
    p, v, a, t = col(p), col(v), col(a), col(t)
    if corrected:
        return p + v * t + a * t * t / F.lit(2.0)
    return round_half_away(p + v * t + a * t * t, 0)


def relative_heading(direction, m, corrected: bool = False) -> Column:
    """Heading turned to the direction of attack.

    As written a heading of exactly 180 on a -x play gives NULL; corrected uses
    ``(direction + 180) mod 360``.
    """
    d, m = col(direction), col(m)
    if corrected:
        return F.when(m > 0, d).otherwise(F.pmod(d + F.lit(180.0), F.lit(360.0)))
    return (F.when(m > 0, d)
            .when(d > 180, d - F.lit(180.0))
            .when(d < 180, d + F.lit(180.0)))


def endline_distance(x, m) -> Column:
    return (F.when(col(m) > 0, F.lit(FIELD_LENGTH) - col(x))
            .when(col(m) < 0, col(x)))


def sideline_distance(y) -> Column:
    return F.least(F.lit(FIELD_WIDTH) - col(y), col(y))


def degrees_diff_as_radians(a, b) -> Column:
    """As written, a degree difference handed to cosine and sine unconverted."""
    return col(a) - col(b)


def _sql(c) -> str:
    if isinstance(c, str):
        return "`" + c.replace("`", "``") + "`"
    raise TypeError("text parsing helpers take a column name")

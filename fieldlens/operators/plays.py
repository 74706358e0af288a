"""Play-level and dimension operators: play filters and the collapses by maxima.

Every input table may repeat its grain key (repeated or edited rows).  The
collapses take the maximum of each per-row value per key, so conflicting rows
fold into one; Spark runs them as partial (map-side) then final aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions import columns as C

PLAY = list(C.PLAY)

# Columns of a collapsed downfield-pass play, in output order.
PASS_PLAY_COLUMNS = (
    "game_id", "play_id", "quarter", "game_clock", "quarter_seconds", "game_seconds",
    "down", "yards_to_go", "possession_team", "yardline_side", "yardline_number",
    "yardline_true", "offense_formation", "personnel_offense", "defenders_in_the_box",
    "number_of_pass_rushers", "personnel_defense", "home_score_before_play",
    "visitor_score_before_play", "pass_length", "pass_result", "yards_after_catch",
    "play_result",
)
# Run plays carry no pass columns.
RUN_PLAY_COLUMNS = tuple(c for c in PASS_PLAY_COLUMNS
                         if c not in ("pass_length", "pass_result", "yards_after_catch"))

_DERIVED = {
    "quarter_seconds": lambda: C.quarter_seconds("game_clock"),
    "game_seconds": lambda: C.game_seconds("game_clock", "quarter"),
    "yardline_true": lambda: C.yards_to_goal(),
}


def filter_downfield_passes(plays: DataFrame) -> DataFrame:
    """Positive air yards, a recorded result, and no penalty (a NULL flag drops the row)."""
    return plays.where((F.col("pass_length") > 0) & F.col("pass_result").isNotNull()
                       & ~F.col("is_penalty"))


def filter_pass_attempts(plays: DataFrame) -> DataFrame:
    """Complete, incomplete or intercepted passes on a down, without penalty."""
    return plays.where(F.col("pass_result").isin(*C.PASS_ATTEMPT_RESULTS)
                       & (F.col("down") > 0) & ~F.col("is_penalty"))


def filter_run_plays(plays: DataFrame) -> DataFrame:
    """Designed runs: no pass rush count, no pass result, a down, no penalty."""
    return plays.where(F.col("number_of_pass_rushers").isNull() & F.col("pass_result").isNull()
                       & (F.col("down") > 0) & ~F.col("is_penalty"))


def collapse_plays(plays: DataFrame, columns=PASS_PLAY_COLUMNS) -> DataFrame:
    """One row per play with the maximum of each per-row value (clock and yard line derived first)."""
    aggs = []
    for name in columns:
        if name in PLAY:
            continue
        expr = _DERIVED[name]() if name in _DERIVED else F.col(name)
        aggs.append(F.max(expr).alias(name))
    return plays.groupBy(*PLAY).agg(*aggs).select(*columns)


def pass_plays(plays: DataFrame) -> DataFrame:
    """Downfield pass plays collapsed to one row each."""
    return collapse_plays(filter_downfield_passes(plays))


def pass_attempt_plays(plays: DataFrame) -> DataFrame:
    return collapse_plays(filter_pass_attempts(plays))


def run_plays(plays: DataFrame) -> DataFrame:
    return collapse_plays(filter_run_plays(plays), RUN_PLAY_COLUMNS)


def unique_games(games: DataFrame) -> DataFrame:
    """Games with repeated copies removed (rows equal in ``game_id`` are copies)."""
    return games.dropDuplicates(["game_id"])


def player_dimension(players: DataFrame) -> DataFrame:
    """One row per player id: maxima of position, height, height in inches and weight."""
    return players.groupBy("nfl_id").agg(
        F.max("position_abbr").alias("position"),
        F.max("height").alias("height"),
        F.max(C.height_inches("height")).alias("height_inches"),
        F.max("weight").alias("weight"),
    )


PLAY_VALUE_COLUMNS = ("play_epa", "play_air_epa", "play_yac_epa", "play_comp_air_epa",
                      "play_comp_yac_epa")


def play_values(play_by_play: DataFrame) -> DataFrame:
    """One row per play of the play-by-play feed with the maxima of its expected-points values."""
    return play_by_play.groupBy(*PLAY).agg(
        F.max("epa").alias("play_epa"),
        F.max("air_epa").alias("play_air_epa"),
        F.max("yac_epa").alias("play_yac_epa"),
        F.max("comp_air_epa").alias("play_comp_air_epa"),
        F.max("comp_yac_epa").alias("play_comp_yac_epa"),
    )


def personnel_types(plays: DataFrame) -> DataFrame:
    """Per play, the maximum offensive personnel text and whether it is conventional."""
    return (plays.groupBy(*PLAY).agg(F.max("personnel_offense").alias("personnel_offense"))
            .withColumn("personnel_offense_type", C.personnel_type("personnel_offense")))

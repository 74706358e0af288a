"""Reading the five project tables from a folder of Parquet files.

A base folder holds ``games.parquet``, ``players.parquet``, ``plays.parquet``,
``tracking.parquet`` and ``play_by_play.parquet``.  Reads are lazy: Catalyst
prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


@dataclass
class Tables:
    """The five input DataFrames of one data set."""

    games: DataFrame
    players: DataFrame
    plays: DataFrame
    tracking: DataFrame
    play_by_play: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "Tables":
        return cls(**{name: read_table(spark, base_dir, name)
                      for name in ("games", "players", "plays", "tracking", "play_by_play")})

    def as_dict(self) -> dict[str, DataFrame]:
        return {"games": self.games, "players": self.players, "plays": self.plays,
                "tracking": self.tracking, "play_by_play": self.play_by_play}

"""Current state of landed feeds: the latest report of each game and the
latest delivery of each player week.

Both feeds deliver copies and later corrections.  The latest row per key is
the first row of the key in delivery-time order (``row_number() == 1``).
Spark plans this filter as a window group limit, which already drops
superseded rows on the map side before the shuffle, and, unlike an aggregate
over a struct of all columns, it lets column pruning reach the Parquet scan:
a job that needs five columns reads five columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` values.

    Rows equal in ``keys`` and ``order`` must be copies; then the result does
    not depend on row order or partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_latest", F.row_number().over(w)).where(F.col("_latest") == 1).drop("_latest")


def flat_reports(reports: DataFrame) -> DataFrame:
    """Game reports with the nested home and away clubs flattened."""
    return reports.select(
        "season_id",
        F.col("season").alias("Season"),
        F.col("gamecode").alias("Gamecode"),
        F.col("round").alias("Round"),
        F.col("utc_date").alias("DateTime"),
        F.col("phase_name").alias("PhaseDesc"),
        F.col("home.club.name").alias("HomeTeamName"),
        F.col("home.club.code").alias("HomeTeamCode"),
        F.col("home.score").alias("HomeTeamScore"),
        F.col("away.club.name").alias("AwayTeamName"),
        F.col("away.club.code").alias("AwayTeamCode"),
        F.col("away.score").alias("AwayTeamScore"),
        "status",
        "reported_at",
    )


def current_games(reports: DataFrame, scored_only: bool = True) -> DataFrame:
    """The latest report of every game, flattened.

    With ``scored_only`` games whose latest report has no score (postponed)
    are left out, as every standings table needs.
    """
    games = latest_per_key(flat_reports(reports), ["season_id", "Gamecode"], ["reported_at"])
    if scored_only:
        games = games.where(F.col("HomeTeamScore").isNotNull() & F.col("AwayTeamScore").isNotNull())
    return games


def current_player_weeks(stats: DataFrame) -> DataFrame:
    """One row per (season_id, slug, week): the latest delivery, ties by greatest id."""
    return latest_per_key(stats, ["season_id", "slug", "week"], ["fetched_at", "id"])

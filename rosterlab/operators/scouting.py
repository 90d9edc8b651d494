"""Scouting tables: what teams allow by position, who steps up for an absent player, and ratings adjusted for opponents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlab.operators.players import expanding_mean

POSITIONS = ["G", "F", "C"]


def opponent_allowance(pw: DataFrame, team_games: DataFrame) -> DataFrame:
    """How far above their own earlier mean players of each position have played against each team so far.

    One row per team, position and week in which the team plays, and one for the
    week after the season's last round.  A player's first appearance has no
    earlier mean and doesn't count.  Only sums per week meet in the running
    window, at most one per team, position and week.  The mean is rounded to ten
    decimals, so that it doesn't depend on the order of the sums.
    """
    key = ["season_id", "team_code", "position", "week"]
    against = F.when(F.col("home_away") == "H", F.col("awayteamcode")).otherwise(F.col("hometeamcode"))
    faced = pw.select("season_id", "week", "position", against.alias("team_code"),
                      (F.col("valuation") - expanding_mean(F.col("valuation"))).alias("surplus"))
    sums = faced.where(F.col("position").isin(POSITIONS)).dropna(subset=["surplus", "team_code"]).groupBy(*key).agg(
        F.count("*").alias("n"), F.sum("surplus").alias("total"))
    last = team_games.groupBy("season_id").agg((F.max("Round") + 1).alias("week"))
    teams = team_games.where("TeamCode is not null").select("season_id", F.col("TeamCode").alias("team_code"), F.col("Round").alias("week")).distinct()
    weeks = teams.unionByName(teams.select("season_id", "team_code").distinct().join(last, "season_id"))
    rows = weeks.select("*", F.explode(F.array(*map(F.lit, POSITIONS))).alias("position"), F.lit(True).alias("asked"))
    before = Window.partitionBy(*key[:3]).orderBy("week").rangeBetween(Window.unboundedPreceding, -1)
    n = F.coalesce(F.sum("n").over(before), F.lit(0))
    return rows.join(sums, key, "full").select(
        "season_id", "week", "team_code", "position", n.alias("n"), F.round(F.sum("total").over(before) / n, 10).alias("allowed"), "asked",
    ).where("asked").drop("asked")


def _mean(weeks: Column, name: str) -> Column:
    """Mean of a field over an array of player weeks, nulls skipped; null without values."""
    own = F.filter(F.transform(weeks, lambda w: w[name].cast("double")), lambda v: v.isNotNull())
    return F.when(F.size(own) > 0, F.aggregate(own, F.lit(0.0), lambda total, v: total + v) / F.size(own))


def absence_effect(pw: DataFrame) -> DataFrame:
    """Each player's valuation and minutes with and without each teammate, between that teammate's first and last week.

    A player's weeks for a team travel as one row with a short array, so
    teammates are paired once and nothing is grouped after the join.
    """
    team = ["season_id", "team_code"]
    players = pw.groupBy(*team, "slug").agg(F.array_sort(F.collect_list(F.struct("week", "valuation", "min"))).alias("weeks"))
    absent = players.select(*team, F.col("slug").alias("absent"), F.col("weeks.week").alias("played"))
    pairs = players.join(absent, team).where("slug <> absent").withColumn("spanned", F.filter(
        "weeks", lambda w: w["week"].between(F.element_at("played", 1), F.element_at("played", -1))))
    kinds = pairs.select(*team, "absent", "slug",
                         F.filter("spanned", lambda w: F.array_contains("played", w["week"])).alias("with"),
                         F.filter("spanned", lambda w: ~F.array_contains("played", w["week"])).alias("without"))
    with_, without = F.col("with"), F.col("without")
    return kinds.where((F.size(with_) > 0) & (F.size(without) > 0)).select(
        *team, "absent", "slug", F.size(with_).cast("long").alias("n_with"), F.size(without).cast("long").alias("n_without"),
        _mean(with_, "valuation").alias("valuation_with"), _mean(without, "valuation").alias("valuation_without"),
        (_mean(without, "valuation") - _mean(with_, "valuation")).alias("valuation_change"),
        (_mean(without, "min") - _mean(with_, "min")).alias("min_change"))


def least_squares(a: np.ndarray, b: np.ndarray, n: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Shortest ratings that fit the summed ``margins`` of teams when ``a`` met ``b`` in ``n`` games, by conjugate gradients.

    Only the games played are ever multiplied, not a matrix of all teams.
    """
    played = np.bincount(a, n, len(margins))
    rating, left = np.zeros(len(margins)), margins.copy()
    step, size = left, left @ left
    least = 1e-24 * size
    for _ in range(10 * len(margins) + 100):
        if size <= least:
            break
        change = played * step - np.bincount(a, n * step[b], len(margins))
        length = size / (step @ change)
        rating, left = rating + length * step, left - length * change
        size, before = left @ left, size
        step = left + size / before * step
    return rating


def team_ratings(team_games: DataFrame) -> DataFrame:
    """Ratings after every round whose differences fit the season's point margins best, in least squares.

    Teams linked by games sum to 0; that is the shortest solution, so ratings
    are unique however few games have been played.  Games are added up per
    round and pair of teams first; a season's rounds are then solved in order
    in one task, whose memory grows with these pairs.
    """
    pairs = team_games.where("TeamCode <> OppCode").groupBy("season_id", "Round", "TeamCode", "OppCode").agg(
        F.count("*").alias("n"), F.sum("ScoreDiff").cast("double").alias("margin"))

    def rate(season: pd.DataFrame) -> pd.DataFrame:
        season = season.sort_values("Round", kind="stable")
        teams, out = np.unique(season["TeamCode"]), []
        a, b = np.searchsorted(teams, season["TeamCode"]), np.searchsorted(teams, season["OppCode"])
        rounds, n, margin = (season[c].to_numpy() for c in ("Round", "n", "margin"))
        for week in np.unique(rounds):
            so_far = slice(np.searchsorted(rounds, week, side="right"))
            home, away, games = a[so_far], b[so_far], n[so_far]
            played, margins = np.bincount(home, games, len(teams)), np.bincount(home, margin[so_far], len(teams))
            rating = least_squares(home, away, games, margins)
            faced, seen = np.bincount(home, games * rating[away], len(teams)), played > 0
            out.append(pd.DataFrame({
                "season_id": season["season_id"].iloc[0], "Round": week, "TeamCode": teams[seen], "GamesPlayed": played[seen].astype(int),
                "mean_margin": margins[seen] / played[seen], "schedule": faced[seen] / played[seen], "rating": rating[seen]}))
        return pd.concat(out)

    return pairs.groupBy("season_id").applyInPandas(rate, "season_id long, Round int, TeamCode string, GamesPlayed long, "
                                                          "mean_margin double, schedule double, rating double")

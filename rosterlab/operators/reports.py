"""Reports for people who watch a season: form alerts, bargain players and feeds that disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlab.functions.scoring import safe_ratio
from rosterlab.operators import explore as X
from rosterlab.operators.players import KEY, player_window, rolling_mean

#: A change in form smaller than this is rounding, not a trend.
NO_CHANGE = 1e-9


def weekly_form(pw: DataFrame) -> DataFrame:
    """Season mean and three-game form after every appearance, and how both changed since the one before."""
    def change(value: str) -> Column:
        return F.col(value) - F.lag(value).over(player_window())

    def both(up: int) -> Column:
        return (up * F.col("mean_change") >= NO_CHANGE) & (up * F.col("form_change") >= NO_CHANGE)

    so_far = player_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    form = pw.select(*KEY, "valuation", F.avg("valuation").over(so_far).alias("season_mean"),
                     rolling_mean(F.col("valuation")).alias("form_3"))
    return form.select("*", change("season_mean").alias("mean_change"), change("form_3").alias("form_change")).withColumn(
        "trend", F.when(both(1), "up").when(both(-1), "down"))


def bargain_profile(pw: DataFrame) -> DataFrame:
    """Mean and spread of every review statistic for players of low, medium and high valuation per credit.

    The players are the twenty per season and position with the most minutes, so
    each tier is small and its edges need no distributed quantiles.
    """
    by = ["season_id", "position"]
    weeks = X.cohort_filter(pw, X.top_entities(pw))
    worth = weeks.groupBy(*by, "slug").agg(F.avg(safe_ratio(F.col("valuation"), F.col("cr"))).alias("worth"))
    tiers = X.quantile_tiers(worth.where("worth is not null"), "worth", by, small_groups=True)
    figures = [(f"{tier}_{name}", tier, of) for tier in X.TIERS for name, of in (("mean", F.avg), ("std", F.stddev_samp))]
    rows = weeks.join(tiers.select(*by, "slug", "tier"), [*by, "slug"]).groupBy(*by).agg(*[
        F.struct(F.lit(stat).alias("stat"), *[of(F.when(F.col("tier") == tier, F.col(stat))).alias(name) for name, tier, of in figures])
        .alias(stat) for stat in X.REVIEW_STATS])
    return rows.select(*by, F.inline(F.array(*X.REVIEW_STATS)))


def reconcile_feeds(games: DataFrame, stats: DataFrame, fetches: DataFrame) -> DataFrame:
    """Every team's week in the game reports next to its week in the player statistics, and what is wrong between them.

    ``games`` and ``stats`` hold current rows, games without a score included.
    """
    key = ["season_id", "week", "team_code"]
    scored = F.col("HomeTeamScore").isNotNull() & F.col("AwayTeamScore").isNotNull()
    sides = games.select("season_id", F.col("Round").alias("week"), F.col("Gamecode").alias("gamecode"), scored.alias("scored"), F.inline(F.array(*[
        F.struct(F.col(f"{side}TeamCode").alias("team_code"), F.col(f"{side}TeamScore").alias("score")) for side in ("Home", "Away")])))
    teams = stats.groupBy(*key).agg(F.count("*").alias("n_players"), F.sum(F.coalesce("pts", F.lit(0))).alias("player_pts"))
    good = (fetches.where("http_status = 200 and n_records > 0").select("season_id", "week").distinct()
            .withColumn("downloaded", F.lit(True)))
    rows = sides.where("team_code is not null").join(teams, key, "full").join(good, ["season_id", "week"], "left")
    diff = F.col("player_pts") - F.col("score")
    issue = (F.when(F.col("gamecode").isNull(), "no_report").when(~F.col("scored"), "no_score")
             .when(F.col("n_players").isNull(), "no_stats").when(diff != 0, "differs").otherwise("ok"))
    return rows.select(*key, "gamecode", "score", F.coalesce("n_players", F.lit(0)).alias("n_players"), "player_pts",
                       diff.alias("diff"), issue.alias("issue"), F.coalesce("downloaded", F.lit(False)).alias("downloaded"))

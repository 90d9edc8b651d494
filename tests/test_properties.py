"""Properties: point-in-time features, season independence, consistent tables, and scalar rules."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterlab.functions.scoring import margin_points, margin_points_value, rate
from rosterlab.operators import league
from rosterlab.operators import players as P
from rosterlab.operators.current import current_games
from rosterlab.plans import player_jobs
from rosterlab.sources.tables import read_table


def test_last_running_row_equals_standings(spark, root_mid):
    games = current_games(read_table(spark, root_mid, "game_reports"))
    tg = league.team_games(games)
    running = league.running_standings(tg)
    last = running.groupBy("season_id").agg(F.max("Round").alias("Round"))
    final = running.join(last, ["season_id", "Round"]).where(F.col("GamesPlayed").isNotNull())
    cols = ["season_id", "TeamCode", "CoachScore", "GamesPlayed", "Won", "PointsDiff", "WinsLast5Games"]
    table = league.standings(tg).select(*cols)
    assert final.select(*cols).exceptAll(table).count() == 0
    assert table.exceptAll(final.select(*cols)).count() == 0


def test_softmax_sums_to_one(spark, root_small):
    pw = player_jobs.build_player_weeks(spark, root_small)
    sm = pw.select(*P.SOFTMAX_GROUP, P.group_softmax(F.col("valuation")).alias("s")).where(F.col("s").isNotNull())
    sums = sm.groupBy(*P.SOFTMAX_GROUP).agg(F.sum("s").alias("t")).toPandas()
    assert ((sums.t - 1).abs() < 1e-9).all()


def test_seasons_are_independent(spark, root_small):
    games = current_games(read_table(spark, root_small, "game_reports"))
    one = games.select("season_id").distinct().orderBy("season_id").first()[0]
    alone = league.running_standings(league.team_games(games.where(F.col("season_id") == one)))
    together = league.running_standings(league.team_games(games)).where(F.col("season_id") == one)
    assert alone.exceptAll(together).count() == 0 and together.exceptAll(alone).count() == 0


def test_repartitioning_does_not_change_results(spark, root_small):
    reports = read_table(spark, root_small, "game_reports")
    a = league.standings(league.team_games(current_games(reports)))
    b = league.standings(league.team_games(current_games(reports.repartition(7, "round"))))
    assert a.exceptAll(b).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.integers(min_value=-80, max_value=80))
def test_margin_bands(m):
    want = 25 if m > 20 else 20 if m > 10 else 10 if m > 0 else -5 if m >= -10 else -10 if m >= -20 else -20
    assert margin_points_value(m) == want


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(1, 60)), min_size=1, max_size=30))
def test_rate_and_bands_in_spark(spark, pairs):
    pdf = pd.DataFrame(pairs, columns=["a", "b"])
    got = spark.createDataFrame(pdf).select(
        rate(F.col("a"), F.col("b")).alias("r"), margin_points(F.col("a") - F.col("b")).alias("m")
    ).collect()
    for (a, b), row in zip(pairs, got):
        want = float((Decimal(a) * 100 / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))
        assert abs(row.r - want) < 1e-9, (a, b, row.r, want)
        assert row.m == margin_points_value(a - b)

"""Team ratings equal a least-squares fit of all games so far, for linked and separate groups of teams."""

from __future__ import annotations

import numpy as np
import pandas as pd

from rosterlab.operators import scouting

# Round, home, away, home margin; made up: two groups that meet in round 3, a repeated pair, a team without a code
GAMES = [(1, "A", "B", 10), (1, "C", "D", -4), (2, "B", "A", 3), (2, "C", "E", 7), (3, "A", "E", 1), (3, "F", None, 5), (3, "D", "D", 2)]


def test_ratings_fit_all_games_so_far(spark):
    sides = [(7, w, a, b, m) for w, a, b, m in GAMES] + [(7, w, b, a, -m) for w, a, b, m in GAMES]
    table = spark.createDataFrame(sides, "season_id long, Round int, TeamCode string, OppCode string, ScoreDiff int")
    got = {(r["Round"], r["TeamCode"]): r for r in scouting.team_ratings(table).collect()}
    seen = 0
    for week in (1, 2, 3):
        games = [g for g in GAMES if g[0] <= week and g[2] and g[1] != g[2]]
        teams = sorted({t for g in games for t in g[1:3]})
        design = np.array([[(t == home) - (t == away) for t in teams] for _, home, away, _ in games], float)
        want = np.linalg.lstsq(design, np.array([g[3] for g in games], float), rcond=None)[0]
        for team, rating in zip(teams, want):
            row = got[week, team]
            own = [m if team == home else -m for _, home, away, m in games if team in (home, away)]
            assert (row["GamesPlayed"], row["mean_margin"]) == (len(own), np.mean(own))
            np.testing.assert_allclose([row["rating"], row["mean_margin"] + row["schedule"]], rating, atol=1e-9)
        seen += len(teams)
    assert len(got) == seen


def test_ratings_of_a_season_with_very_many_teams(spark):
    rng, teams = np.random.default_rng(5), 20_000
    strength = rng.integers(-20, 20, teams)
    a, b = np.tile(np.arange(teams), 4), np.concatenate([rng.permutation(teams) for _ in range(4)])
    a, b = np.concatenate((a, b)), np.concatenate((b, a))
    games = pd.DataFrame({"season_id": 7, "Round": 1, "TeamCode": a.astype(str), "OppCode": b.astype(str), "ScoreDiff": strength[a] - strength[b]})
    got = scouting.team_ratings(spark.createDataFrame(games)).toPandas()
    want = strength - strength.mean()
    assert len(got) == teams
    np.testing.assert_allclose(got["rating"], want[got["TeamCode"].astype(int)], atol=1e-8)

"""Exploration tables whose results have no single SQL form: seeded splits and approximate aggregates."""

from __future__ import annotations

import numpy as np
import pandas as pd

from rosterlab.operators.explore import exact_quantiles
from rosterlab.plans import explore_jobs
from rosterlab.plans.player_jobs import build_player_weeks


def test_holdout_split_is_stable_and_near_share(spark, root_mid):
    a = explore_jobs.holdout_split(spark, root_mid).toPandas()
    b = explore_jobs.holdout_split(spark, root_mid).repartition(7).toPandas()
    merged = a.merge(b, on=["season_id", "slug", "week"])
    assert len(merged) == len(a) == len(b)
    assert (merged.side_x == merged.side_y).all()
    assert abs((a.side == "test").mean() - 0.2) < 0.01
    sizes = a.groupby(["season_id", "week", "position"], dropna=False).side.value_counts().unstack(fill_value=0)
    row = a.iloc[0]
    key = (row.season_id, row.week, row.position)
    assert sizes.loc[key].get("test", 0) == row.n_group_test
    assert sizes.loc[key].get("train", 0) == row.n_group_train


def test_approx_quantiles_rank_error(spark, root_mid):
    got = explore_jobs.approx_valuation_quantiles(spark, root_mid).toPandas()
    pw = build_player_weeks(spark, root_mid).select("season_id", "position", "valuation").toPandas()
    for _, r in got.iterrows():
        v = pw[(pw.season_id == r.season_id) & (pw.position == r.position)].valuation.dropna().to_numpy()
        assert len(v) == r.n
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            rank_lo, rank_hi = np.sum(v < r[col]) + 1, np.sum(v <= r[col])
            target = p * len(v)
            assert r[col] in v
            assert rank_lo - 0.01 * len(v) - 1 <= target <= rank_hi + 0.01 * len(v) + 1


def test_approx_distinct_within_two_percent(spark, root_mid):
    got = explore_jobs.approx_distinct_players(spark, root_mid).toPandas()
    stats = pd.read_parquet(f"{root_mid}/player_week_stats.parquet", columns=["season_id", "slug", "team_code"])
    comps = pd.read_parquet(f"{root_mid}/competitions.parquet", columns=["season_id", "league_code", "season"])
    exact = stats.merge(comps, on="season_id").groupby(["league_code", "season"]).agg(
        players=("slug", "nunique"), teams=("team_code", "nunique")).reset_index()
    m = got.merge(exact, on=["league_code", "season"], suffixes=("", "_exact"))
    assert len(m) == len(exact)
    assert ((m.players - m.players_exact).abs() <= 0.02 * m.players_exact).all()
    assert ((m.teams - m.teams_exact).abs() <= 0.02 * m.teams_exact).all()


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(4)
    # Made-up groups: one large with many ties, one tiny, one with a single value.
    rows = [(1, float(v)) for v in rng.integers(0, 50, size=20000)]
    rows += [(2, v) for v in (3.0, 1.0, 2.0)] + [(3, 7.5)] + [(1, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [0.0, 1 / 3, 0.5, 2 / 3, 0.999, 1.0]
    got = exact_quantiles(df, "v", ["g"], probs, accuracy=100).toPandas().set_index("g")
    pdf = pd.DataFrame(rows, columns=["g", "v"]).dropna()
    for g, grp in pdf.groupby("g"):
        want = np.quantile(grp.v.to_numpy(), probs)
        np.testing.assert_allclose(got.loc[g, [f"q{i}" for i in range(len(probs))]].to_numpy(float), want, rtol=1e-12)

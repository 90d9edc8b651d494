"""Plan checks: the table and feature jobs run without Python workers and without single-partition steps."""

from __future__ import annotations

import pytest

from rosterlab.plans import explore_jobs, league_jobs, model_jobs, player_jobs

JVM_ONLY = [
    league_jobs.games_tidy, league_jobs.standings, league_jobs.running_standings, league_jobs.matchup_prior_standings,
    league_jobs.league_table_ranked, player_jobs.build_player_weeks, player_jobs.peer_ranks,
    player_jobs.contribution_features, player_jobs.temporal_features, player_jobs.matchup_features,
    player_jobs.design_matrix, explore_jobs.top_entities, explore_jobs.season_overview, explore_jobs.value_picks,
    model_jobs.walk_forward_folds, model_jobs.target_encode, model_jobs.standard_scale,
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_and_no_single_partition(spark, root_small, job):
    plan = physical_plan(job(spark, root_small))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "SinglePartition" not in plan


def test_scans_read_only_needed_columns(spark, root_small):
    plan = physical_plan(player_jobs.value_for_credit(spark, root_small))
    assert "fgm_tot" not in plan and "first_name" not in plan


def test_week_cutoff_reaches_the_scan(spark, root_small):
    plan = physical_plan(player_jobs.panel_slice(spark, root_small))
    assert "LessThanOrEqual(week,19)" in plan


def test_features_read_stored_player_weeks(spark, root_small):
    files = player_jobs.feature_table(spark, root_small).inputFiles()
    assert files and not any("player_week_stats" in f for f in files)


def test_peer_ranks_shuffle_the_rows_once(spark, root_small):
    assert physical_plan(player_jobs.peer_ranks(spark, root_small)).count("Exchange ") == 1


def test_clustered_columns_read_a_stored_design(spark, root_small):
    assert model_jobs.feature_agglomeration(spark, root_small).inputFiles()

"""Work is divided by the size of the tables, and wide rows are not moved more often than needed."""

from __future__ import annotations

from rosterlab import session
from rosterlab.plans.player_jobs import build_player_weeks
from rosterlab.sources.tables import SCHEMAS, read_table


def test_shuffles_start_with_more_partitions_for_a_larger_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    own, start = spark.newSession(), "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    for name, rows in (("large", 1000), ("small", 200)):
        fetches = own.createDataFrame([(1, week, 200, 5, None) for week in range(rows)], SCHEMAS["stat_fetches"])
        fetches.write.parquet(f"{tmp_path}/{name}/stat_fetches.parquet")
        assert read_table(own, f"{tmp_path}/{name}", "stat_fetches").count() == rows
        assert own.conf.get(start) == "100"


def shuffles(df) -> int:
    """How often the plan of ``df`` deals rows to tasks by key."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning")


def test_player_weeks_are_gathered_before_metrics_widen_them(spark, root_small):
    gathered = build_player_weeks(spark, root_small, gather=True)
    plan = gathered._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("RebalancePartitions")
    assert "cast(pts" in above and "cast(pts" not in below
    assert_same(gathered, build_player_weeks(spark, root_small))


def assert_same(a, b) -> None:
    assert a.columns == b.columns and a.dtypes == b.dtypes
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()

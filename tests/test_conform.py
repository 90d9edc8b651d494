"""Conforming raw rows: bad values are quarantined, good rows match the plain conform, fills leave text alone."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlab.operators import explore
from rosterlab.operators import players as P
from rosterlab.plans import player_jobs
from rosterlab.sources.tables import read_csv, read_table


def test_quarantine_splits_bad_rows(spark, root_small):
    stats = read_table(spark, root_small, "player_week_stats")
    # One made-up corrupted value: a price that is not a number.
    texty = stats.withColumn("cr", F.col("cr").cast("string"))
    first = texty.select("season_id", "slug", "week", "fetched_at").first()
    broken = texty.withColumn(
        "cr",
        F.when((F.col("slug") == first.slug) & (F.col("week") == first.week), F.lit("12,5")).otherwise(F.col("cr")),
    )
    good, bad = P.conform_with_quarantine(broken)
    assert bad.count() >= 1
    assert bad.select(F.explode("bad_columns")).distinct().collect()[0][0] == "cr"
    assert good.count() + bad.count() == stats.count()
    with pytest.raises(Exception):
        P.schema_conform(broken).collect()


def test_fill_missing_keeps_text_nulls(spark):
    df = spark.createDataFrame([(None, None), (1.5, "x")], "v double, s string")
    out = P.fill_missing(df).collect()
    assert out[0].v == 0.0 and out[0].s is None


def test_csv_scan_round_trip(spark, root_small):
    path = tempfile.mkdtemp(prefix="csv-test-") + "/leagues"
    leagues = read_table(spark, root_small, "leagues")
    leagues.write.option("header", True).csv(path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in leagues.columns])
    back = read_csv(spark, path, schema)
    assert back.exceptAll(leagues).count() == 0 and leagues.exceptAll(back).count() == 0
    assert read_csv(spark, path).count() == leagues.count()


def test_missing_column_fails(spark, root_small, tmp_path):
    read_table(spark, root_small, "player_week_stats").drop("pts").write.parquet(str(tmp_path / "player_week_stats.parquet"))
    with pytest.raises(ValueError, match="pts"):
        player_jobs.schema_conform(spark, str(tmp_path))


def test_holdout_counts_rows_without_position(spark):
    rows = spark.createDataFrame([(1, f"p{i}", 1, None) for i in range(30)], "season_id long, slug string, week int, position string")
    out = explore.holdout_split(rows).collect()
    assert len(out) == 30 and all(r.n_group_train + r.n_group_test == 30 for r in out)

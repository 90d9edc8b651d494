"""Walk-forward forecasts and model stages against independent NumPy computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterlab.operators import forecast as FC
from rosterlab.plans import model_jobs


@pytest.fixture(scope="module")
def rows_and_preds(spark, root_small):
    rows = model_jobs.model_rows(spark, root_small).toPandas()
    preds = model_jobs.ols_predictions(spark, root_small).toPandas()
    return rows, preds


def test_ols_matches_lstsq_per_fold(rows_and_preds):
    rows, preds = rows_and_preds
    checked = 0
    for (season, week), test in preds.groupby(["season_id", "week"]):
        train = rows[(rows.season_id == season) & (rows.week < week) & rows.y.notna()]
        a = np.column_stack([np.ones(len(train))] + [train[f].to_numpy() for f in FC.FEATURES])
        coef, *_ = np.linalg.lstsq(a, train.y.to_numpy(), rcond=None)
        x = np.column_stack([np.ones(len(test))] + [test[f].to_numpy() for f in FC.FEATURES])
        np.testing.assert_allclose(test.pred.to_numpy(), x @ coef, rtol=1e-6, atol=1e-6)
        checked += 1
    assert checked > 0


def test_no_prediction_before_min_weeks(rows_and_preds):
    _, preds = rows_and_preds
    assert preds.week.min() > FC.MIN_WEEKS


def test_fold_fit_ignores_its_test_week(spark, root_small):
    rows = model_jobs.model_rows(spark, root_small)
    base = FC.ols_forecast(rows).toPandas().set_index(["season_id", "slug", "week"]).pred
    # Corrupting every target of one test week must not change that week's predictions.
    week = int(base.index.get_level_values("week").min())
    moved = rows.withColumn("y", F.when(F.col("week") == week, F.col("y") + 1000.0).otherwise(F.col("y")))
    again = FC.ols_forecast(moved).toPandas().set_index(["season_id", "slug", "week"]).pred
    same = base[base.index.get_level_values("week") == week]
    np.testing.assert_allclose(same.to_numpy(), again.loc[same.index].to_numpy(), rtol=1e-9)


def yj(y, lam):
    out = np.empty_like(y)
    pos = y >= 0
    out[pos] = np.log1p(y[pos]) if abs(lam) < 1e-12 else ((y[pos] + 1) ** lam - 1) / lam
    out[~pos] = -np.log1p(-y[~pos]) if abs(lam - 2) < 1e-12 else -((1 - y[~pos]) ** (2 - lam) - 1) / (2 - lam)
    return out


def loglik(y, lam):
    psi = yj(y, lam)
    return -len(y) / 2 * np.log(psi.var()) + (lam - 1) * np.sum(np.sign(y) * np.log1p(np.abs(y)))


def test_yeo_johnson_lambda_is_the_maximizer(spark, root_small):
    out = model_jobs.yeo_johnson(spark, root_small).toPandas()
    pw = model_jobs.build_player_weeks(spark, root_small).select("season_id", "valuation").toPandas()
    for season, grp in out.groupby("season_id"):
        y = pw[(pw.season_id == season) & pw.valuation.notna()].valuation.to_numpy(dtype=float)
        lam = grp["lambda"].iloc[0]
        grid = np.linspace(lam - 0.05, lam + 0.05, 2001)
        best = grid[np.argmax([loglik(y, g) for g in grid])]
        assert abs(best - lam) < 1e-3
        assert abs(grp.z.mean()) < 1e-9 and abs(grp.z.std(ddof=0) - 1) < 1e-9


def test_histogram_counts_every_value(spark, root_small):
    hist = model_jobs.prediction_histogram(spark, root_small).toPandas()
    preds = model_jobs.ols_predictions(spark, root_small).toPandas()
    for (season, series), grp in hist.groupby(["season_id", "series"]):
        assert sorted(grp["bin"]) == list(range(1, 31))
        col = "pred" if series == "pred" else "y"
        values = preds[preds.season_id == season][col].dropna().to_numpy()
        assert grp["count"].sum() == len(values)
        lo, hi = values.min(), values.max()
        want, _ = np.histogram(values, bins=30, range=(lo, hi)) if hi > lo else (None, None)
        if want is not None:
            assert list(grp.sort_values("bin")["count"]) == list(want)

"""Forecast evaluation tables against pandas, feature families against pandas, and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from rosterlab.operators import forecast as FC
from rosterlab.plans import model_jobs


@pytest.fixture(scope="module")
def preds(spark, root_small):
    return model_jobs.ols_predictions(spark, root_small).toPandas()


def test_weekly_and_running_mae(spark, root_small, preds):
    got = model_jobs.weekly_mae(spark, root_small).toPandas().set_index(["season_id", "week"]).sort_index()
    p = preds.assign(em=(preds.y - preds.pred).abs(), eb=(preds.y - preds.baseline.fillna(0)).abs())
    want = p.groupby(["season_id", "week"]).agg(mae_model=("em", "mean"), mae_baseline=("eb", "mean"), n=("em", "size"))
    np.testing.assert_allclose(got.mae_model, want.mae_model, rtol=1e-9)
    np.testing.assert_allclose(got.mae_baseline, want.mae_baseline, rtol=1e-9)
    assert (got.n == want.n).all()
    running = model_jobs.running_mae(spark, root_small).toPandas().set_index(["season_id", "week"]).sort_index()
    for season, grp in want.groupby(level=0):
        m = grp.mae_model.to_numpy()
        exp_mean = np.cumsum(m) / np.arange(1, len(m) + 1)
        exp_std = [np.std(m[: i + 1]) for i in range(len(m))]
        np.testing.assert_allclose(running.loc[season].model_mean.to_numpy(), exp_mean, rtol=1e-9)
        np.testing.assert_allclose(running.loc[season].model_std.to_numpy(), exp_std, rtol=1e-7, atol=1e-9)


def test_residuals(spark, root_small, preds):
    got = model_jobs.residuals(spark, root_small).toPandas()
    span = preds.groupby("season_id").y.agg(["min", "max"])
    assert len(got) == len(preds)
    np.testing.assert_allclose(got.error, got.actual - got.pred)
    assert (got.actual_min.to_numpy() == span.loc[got.season_id, "min"].to_numpy()).all()
    assert (got.actual_max.to_numpy() == span.loc[got.season_id, "max"].to_numpy()).all()


def test_chain_beats_the_mean_on_held_out_weeks(spark, root_small):
    out = model_jobs.regression_model_chain(spark, root_small, transform_target=False).toPandas()
    train = model_jobs.chain_design(spark, root_small)[0].select("season_id", "week", "target").toPandas()
    assert set(out.season_id) == set(train.season_id)
    assert len(out) > 0 and out.pred.notna().all()
    mae = (out.actual - out.pred).abs().mean()
    mean_only = (out.actual - train.target.mean()).abs().mean()
    assert mae < mean_only


def test_boosted_trees_beat_the_mean(spark, root_small):
    out = model_jobs.boosted_trees_forecast(spark, root_small, trees=20, refit_every=8).toPandas()
    rows = model_jobs.model_rows(spark, root_small).toPandas()
    assert out.pred.notna().all()
    assert (out.actual - out.pred).abs().mean() < (out.actual - rows.y.mean()).abs().mean()


def test_min_weeks_respected(preds):
    assert preds.week.min() > FC.MIN_WEEKS
    assert not pd.isna(preds.pred).any()

"""Walk-forward forecasts of weekly valuation and their evaluation.

Every season is backtested week by week: a fold's test week ``t`` is an
observed week after ``min_weeks``, and its training rows are the season's rows
of earlier weeks.  Folds are never materialized as copies of the training
rows.  Least squares needs only sums of products, and sums over "all earlier
weeks" are running sums over weekly aggregates, so one aggregation per
(season, week) and one cumulative window give every fold's normal equations
at once.  Only the small per-fold systems (six unknowns) are solved in Python,
in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlab.operators import players as P

FEATURES = ["valuation_lag_1", "valuation_lag_3", "valuation_expanding_mean", "valuation_roll_3", "cr"]
MIN_WEEKS = 5


def model_rows(pw: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Player weeks with form features (earlier appearances only), nulls as 0, and the target."""
    v = F.col("valuation")
    form = {
        "valuation_lag_1": P.lag_n(v, 1),
        "valuation_lag_3": P.lag_n(v, 3),
        "valuation_expanding_mean": P.expanding_mean(v),
        "valuation_expanding_std": P.expanding_std(v),
        "valuation_roll_3": P.rolling_mean_prior(v, 3),
        "cr": F.col("cr"),
    }
    return pw.select(
        *P.KEY, "position", "team_code",
        *[F.coalesce(form[f], F.lit(0.0)).cast("double").alias(f) for f in features],
        F.coalesce(form["valuation_expanding_mean"], F.lit(0.0)).cast("double").alias("baseline"),
        v.cast("double").alias("y"),
    )


def walk_forward_folds(rows: DataFrame, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """One row per (season_id, test_week): the training span and the row counts."""
    weekly = rows.groupBy("season_id", "week").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("season_id").orderBy("week")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    folds = weekly.select(
        "season_id",
        F.col("week").alias("test_week"),
        F.min("week").over(before).alias("train_first_week"),
        F.max("week").over(before).alias("train_last_week"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).cast("bigint").alias("n_train"),
        F.col("n").cast("bigint").alias("n_test"),
    )
    return folds.where(F.col("test_week") > min_weeks)


def gram_terms(features: Sequence[str]) -> tuple[list[str], list[F.Column]]:
    """Names and expressions of the upper-triangular entries of [1, x]'[1, x] and [1, x]'y."""
    cols = [F.lit(1.0)] + [F.col(f) for f in features]
    names, exprs = [], []
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            names.append(f"g_{i}_{j}")
            exprs.append(cols[i] * cols[j])
    for i in range(len(cols)):
        names.append(f"r_{i}")
        exprs.append(cols[i] * F.col("y"))
    return names, exprs


def fold_normal_equations(rows: DataFrame, features: Sequence[str] = FEATURES,
                          min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Per (season_id, test week): the normal equations of all earlier weeks' rows.

    Weekly partial sums are aggregated map side; the running sum over weeks is
    a window over one small row per (season, week).
    """
    names, exprs = gram_terms(features)
    train = rows.where(F.col("y").isNotNull())
    weekly = train.groupBy("season_id", "week").agg(*[F.sum(e).alias(n) for n, e in zip(names, exprs)])
    observed = rows.select("season_id", "week").distinct()
    weekly = observed.join(weekly, ["season_id", "week"], "left")
    w = Window.partitionBy("season_id").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    folds = weekly.select(
        "season_id", "week", *[F.coalesce(F.sum(n).over(w), F.lit(0.0)).alias(n) for n in names]
    )
    return folds.where(F.col("week") > min_weeks)


def solve_folds(eqs: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Least-squares coefficients per fold (minimum-norm when the fit is not unique)."""
    k = len(features) + 1
    schema = T.StructType(
        [T.StructField("season_id", T.LongType()), T.StructField("week", T.IntegerType())]
        + [T.StructField(f"b_{i}", T.DoubleType()) for i in range(k)]
    )

    def solve(batches):
        for pdf in batches:
            g = np.zeros((len(pdf), k, k))
            for i in range(k):
                for j in range(i, k):
                    g[:, i, j] = g[:, j, i] = pdf[f"g_{i}_{j}"].to_numpy()
            r = np.stack([pdf[f"r_{i}"].to_numpy() for i in range(k)], axis=1)
            out = {"season_id": pdf["season_id"], "week": pdf["week"]}
            coef = np.full((len(pdf), k), np.nan)
            for row in range(len(pdf)):
                if g[row, 0, 0] > 0:
                    coef[row] = np.linalg.pinv(g[row], rcond=1e-12, hermitian=True) @ r[row]
            for i in range(k):
                out[f"b_{i}"] = coef[:, i]
            yield pd.DataFrame(out)

    return eqs.mapInPandas(solve, schema)


def ols_forecast(rows: DataFrame, features: Sequence[str] = FEATURES, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Walk-forward least-squares predictions for every test row."""
    coefs = solve_folds(fold_normal_equations(rows, features, min_weeks), features)
    pred = F.col("b_0")
    for i, f in enumerate(features, start=1):
        pred = pred + F.col(f"b_{i}") * F.col(f)
    test = rows.where(F.col("week") > min_weeks)
    # A fold with no training rows has no fit; its predictions are null, not NaN.
    return test.join(coefs, ["season_id", "week"], "inner").select(
        *test.columns, F.when(~F.isnan(pred), pred).alias("pred")
    )


def weekly_mae(preds: DataFrame, baseline: str = "baseline") -> DataFrame:
    """Per season and test week: model and baseline mean absolute error."""
    base = F.coalesce(F.col(baseline), F.lit(0.0))
    out = preds.groupBy("season_id", "week").agg(
        F.avg(F.abs(F.col("y") - F.col("pred"))).alias("mae_model"),
        F.avg(F.abs(F.col("y") - base)).alias("mae_baseline"),
        F.count(F.lit(1)).alias("n"),
    )
    return out.select(
        "season_id", "week", "mae_model", "mae_baseline",
        (F.col("mae_model") - F.col("mae_baseline")).alias("mae_diff"),
        (F.col("mae_model") < F.col("mae_baseline")).alias("model_better"),
        F.col("n").cast("bigint").alias("n"),
    )


def running_mae(weekly: DataFrame) -> DataFrame:
    """Running mean and population std of the weekly errors, each week counting once."""
    w = Window.partitionBy("season_id").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weekly.select(
        "season_id", "week",
        F.avg("mae_model").over(w).alias("model_mean"),
        F.stddev_pop("mae_model").over(w).alias("model_std"),
        F.avg("mae_baseline").over(w).alias("baseline_mean"),
        F.stddev_pop("mae_baseline").over(w).alias("baseline_std"),
    )


def residuals(preds: DataFrame) -> DataFrame:
    """Error per test row, with the season's range of actual values (aggregate, then join)."""
    span = preds.groupBy("season_id").agg(F.min("y").alias("actual_min"), F.max("y").alias("actual_max"))
    return preds.join(span, "season_id").select(
        "season_id", "slug", "week", F.col("y").alias("actual"), "pred",
        (F.col("y") - F.col("pred")).alias("error"), "actual_min", "actual_max",
    )


def prediction_histogram(preds: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width counts of predicted and actual values per season, empty bins included.

    Bin edges are lo + i * w with w = (hi - lo) / bins; a value is placed by
    arithmetic and then checked against its edges, so float error never moves
    it out of the bin whose edges contain it.  The maximum falls in the last bin.
    """
    long = preds.select(
        "season_id",
        F.inline(F.array(
            F.struct(F.lit("pred").alias("series"), F.col("pred").alias("v")),
            F.struct(F.lit("actual").alias("series"), F.col("y").alias("v")),
        )),
    ).where(F.col("v").isNotNull())
    span = long.groupBy("season_id", "series").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))

    def edge(i):
        return F.col("lo") + i * width

    guess = F.floor((F.col("v") - F.col("lo")) * F.lit(float(bins)) / (F.col("hi") - F.col("lo"))).cast("int")
    placed = long.join(span, ["season_id", "series"]).withColumn("i", F.when(F.col("hi") > F.col("lo"), guess).otherwise(0))
    placed = placed.withColumn("i", F.least(F.greatest(F.col("i"), F.lit(0)), F.lit(bins - 1)))
    placed = placed.withColumn("i", F.when(F.col("v") < edge(F.col("i")), F.col("i") - 1).otherwise(F.col("i")))
    placed = placed.withColumn(
        "i", F.when((F.col("i") < bins - 1) & (F.col("v") >= edge(F.col("i") + 1)), F.col("i") + 1).otherwise(F.col("i"))
    )
    placed = placed.withColumn("i", F.least(F.greatest(F.col("i"), F.lit(0)), F.lit(bins - 1)))
    counts = placed.groupBy("season_id", "series", "i").agg(F.count(F.lit(1)).alias("count"))
    grid = span.select("season_id", "series", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("i"))
    out = grid.join(counts, ["season_id", "series", "i"], "left")
    return out.select(
        "season_id", "series", (F.col("i") + 1).cast("int").alias("bin"),
        edge(F.col("i")).alias("bin_lo"), edge(F.col("i") + 1).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )

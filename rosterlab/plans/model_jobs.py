"""Forecast jobs: walk-forward folds, least-squares forecasts, their errors and model stages."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlab.operators import calibration as CA
from rosterlab.operators import chain as CH
from rosterlab.operators import features
from rosterlab.operators import forecast as FC
from rosterlab.operators import neighbors as NB
from rosterlab.operators import refits as RF
from rosterlab.operators import stages as ST
from rosterlab.operators.players import CONTRIB_STATS, KEY
from rosterlab.plans.player_jobs import PLAYER_WEEKS_SQL, build_player_weeks, feature_table, game_context
from rosterlab.session import durable, run_folder, stored
from rosterlab.sources import runlog


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    return FC.model_rows(build_player_weeks(spark, root))


def ols_predictions(spark: SparkSession, root: str) -> DataFrame:
    return FC.ols_forecast(model_rows(spark, root))


def walk_forward_folds(spark: SparkSession, root: str) -> DataFrame:
    return FC.walk_forward_folds(model_rows(spark, root))


def linear_regression_forecast(spark: SparkSession, root: str) -> DataFrame:
    return ols_predictions(spark, root).select(*KEY, F.col("y").alias("actual"), "pred")


def weekly_mae(spark: SparkSession, root: str) -> DataFrame:
    return FC.weekly_mae(ols_predictions(spark, root))


def running_mae(spark: SparkSession, root: str) -> DataFrame:
    return FC.running_mae(FC.weekly_mae(ols_predictions(spark, root)))


def forecast_calibration(spark: SparkSession, root: str) -> DataFrame:
    """How often actual valuations fall inside the band that the forecast's earlier errors suggest."""
    return CA.forecast_calibration(durable(
        ols_predictions(spark, root).select("season_id", "week", (F.col("y") - F.col("pred")).alias("error"))))


def residuals(spark: SparkSession, root: str) -> DataFrame:
    return FC.residuals(ols_predictions(spark, root))


def prediction_histogram(spark: SparkSession, root: str) -> DataFrame:
    return FC.prediction_histogram(ols_predictions(spark, root))


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    return ST.standard_scale(build_player_weeks(spark, root))


def pairwise_interactions(spark: SparkSession, root: str) -> DataFrame:
    return ST.pairwise_interactions(build_player_weeks(spark, root), ST.SCALE_COLUMNS, KEY)


def target_encode(spark: SparkSession, root: str) -> DataFrame:
    return ST.target_encode(build_player_weeks(spark, root), ["team_code", "slug"])


def yeo_johnson(spark: SparkSession, root: str) -> DataFrame:
    return ST.yeo_johnson(build_player_weeks(spark, root), KEY)


# Expected-result SQL (DuckDB) for the jobs that SQL can state.

WALK_FORWARD_FOLDS_SQL = "WITH " + PLAYER_WEEKS_SQL + """
, wk AS (SELECT season_id, week, count(*) AS n FROM pw GROUP BY 1, 2)
SELECT t.season_id, t.week AS test_week, min(p.week) AS train_first_week, max(p.week) AS train_last_week,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS n_train, CAST(t.n AS BIGINT) AS n_test
FROM wk t LEFT JOIN wk p ON p.season_id = t.season_id AND p.week < t.week
WHERE t.week > 5
GROUP BY t.season_id, t.week, t.n
"""

STANDARD_SCALE_SQL = "WITH " + PLAYER_WEEKS_SQL + """
, m AS (SELECT season_id, """ + ", ".join(
    f"avg({c}) AS {c}_m, stddev_pop({c}) AS {c}_s" for c in ST.SCALE_COLUMNS
) + """ FROM pw GROUP BY 1)
SELECT pw.season_id, slug, week, """ + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN {c}_s > 0 THEN ({c} - {c}_m) / {c}_s ELSE 0.0 END AS {c}_z"
    for c in ST.SCALE_COLUMNS
) + " FROM pw JOIN m ON m.season_id = pw.season_id"

PAIRWISE_INTERACTIONS_SQL = "WITH " + PLAYER_WEEKS_SQL + """
, f AS (SELECT season_id, slug, week, """ + ", ".join(
    f"coalesce({c}, 0.0) AS {c}" for c in ST.SCALE_COLUMNS
) + """ FROM pw)
SELECT season_id, slug, week, """ + ", ".join(ST.SCALE_COLUMNS) + ", " + ", ".join(
    f"{a} * {b} AS {a}_x_{b}" for i, a in enumerate(ST.SCALE_COLUMNS) for b in ST.SCALE_COLUMNS[i + 1:]
) + " FROM f"

TARGET_ENCODE_SQL = "WITH " + PLAYER_WEEKS_SQL + """
, r AS (SELECT * FROM pw WHERE valuation IS NOT NULL),
gm AS (SELECT season_id, avg(valuation) AS g FROM r GROUP BY 1),
l AS (
  SELECT season_id, 'team_code' AS "column", team_code AS value, valuation FROM r
  UNION ALL SELECT season_id, 'slug', slug, valuation FROM r
),
c AS (SELECT season_id, "column", value, count(*) AS n, avg(valuation) AS m FROM l GROUP BY 1, 2, 3)
SELECT c.season_id, "column", value, CAST(n AS BIGINT) AS n,
       (1 / (1 + exp(-(n - 20) / 10.0))) * m + (1 - 1 / (1 + exp(-(n - 20) / 10.0))) * g AS encoding
FROM c JOIN gm ON gm.season_id = c.season_id
"""


# Columns a reviewer reads next to each forecast: who, which game, the matchup
# features, the actual valuation, its prior rolling mean and the prediction.
REVIEW_COLUMNS = [
    "season_id", "slug", "first_name", "last_name", "id", "position", "position_id", "team_code", "team_name",
    "team_id", "week", "game_code", "home_away", "hometeamcode", "awayteamcode", "home_away_factor_lnp_sttc",
    "win_diff_lnp_sttc", "win_rate_diff_lnp_sttc", "win_rate_ha_diff_lnp_sttc", "win_last1games_lnp_sttc",
    "win_last3games_lnp_sttc", "win_last5games_lnp_sttc", "valuation", "valuation_roll_3_plr_tmpr", "pred",
]


def prediction_review(spark: SparkSession, root: str) -> DataFrame:
    """Review table of forecasts with their features, keeping only rows with no missing value."""
    pw = build_player_weeks(spark, root)
    pw = stored(pw.select(*[c for c in pw.columns if c in {*REVIEW_COLUMNS, *CONTRIB_STATS, "pts", "cr"}]))
    table = features.feature_table(pw, *game_context(spark, root, pw))
    preds = FC.ols_forecast(FC.model_rows(pw)).select(*KEY, "pred")
    return table.join(preds, KEY, "inner").select(*REVIEW_COLUMNS).na.drop()


def knn_forecast(spark: SparkSession, root: str) -> DataFrame:
    return NB.knn_forecast(model_rows(spark, root))


def approx_knn_forecast(spark: SparkSession, root: str) -> DataFrame:
    return NB.approx_knn_forecast(model_rows(spark, root))


# The full regression chain over the 65 feature columns, with team and player encodings.

CHAIN_CATEGORIES = ["team_code", "slug"]
#: The share of each season's weeks that a single fit trains on.
TRAIN_SHARE = 0.8


def chain_design(spark: SparkSession, root: str, drop_same_week: bool = True) -> tuple[DataFrame, list[str]]:
    """The design matrix and its numeric feature columns, without those that describe the week to predict."""
    dm = features.design_matrix(feature_table(spark, root), drop_same_week=drop_same_week)
    nums = [c for c in dm.columns if any(s in c for s in features.FAMILY_SUFFIXES)]
    return dm, nums


def regression_model_chain(spark: SparkSession, root: str, regressor: str = "ols",
                           transform_target: bool = True) -> DataFrame:
    """Fit each season's own chain on the first four fifths of its weeks and predict the others."""
    dm, nums = chain_design(spark, root)
    dm = stored(dm)
    first = F.floor(F.max("week") * TRAIN_SHARE) + 1
    folds = dm.groupBy("season_id").agg(first.alias("fold"), F.max("week").alias("until"))
    return RF.refit_forecast(dm, nums, CHAIN_CATEGORIES, folds, transform_target=transform_target, regressor=regressor)


def feature_agglomeration(spark: SparkSession, root: str, n_clusters: int = 10) -> DataFrame:
    """The feature columns clustered into ten groups, each replaced by its row mean."""
    dm, nums = chain_design(spark, root, drop_same_week=False)
    out, _ = CH.feature_agglomeration(stored(dm.select(*KEY, *nums)), nums, KEY, n_clusters)
    return out


def fold_starts(first: int, last: int, every: int) -> list[int]:
    return list(range(first, last + 1, every))


def walk_forward_chain(spark: SparkSession, root: str, transform_target: bool = True) -> DataFrame:
    """Refit each season's chain on its earlier weeks for every test week, and predict that week."""
    dm, nums = chain_design(spark, root)
    dm = stored(dm)
    folds = FC.walk_forward_folds(dm).select("season_id", F.col("test_week").alias("fold"), F.col("test_week").alias("until"))
    return RF.refit_forecast(dm, nums, CHAIN_CATEGORIES, folds, transform_target=transform_target)


def walk_forward_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Publish the walk-forward predictions in a new folder, log the run, and return what the log names as latest."""
    run = run_folder(spark, "predictions")
    write_predictions(spark, root, run, f"{run}/data_log")
    return runlog.read_latest(spark, f"{run}/data_log", "predictions")


def write_predictions(spark: SparkSession, root: str, out_root: str, log_path: str) -> str:
    """The prediction job: walk-forward predictions published under a new run tag and logged."""
    return runlog.publish(spark, walk_forward_chain(spark, root), out_root, "predictions", log_path)


# Boosting presets: 1,000 trees at rate 0.001 with 0.8 row and column sampling.
GBT_PRESETS = {
    "lgbm": {"maxIter": 1000, "stepSize": 0.001, "subsamplingRate": 0.8, "featureSubsetStrategy": "0.8",
             "maxDepth": 7, "minInstancesPerNode": 10, "seed": 1990},
    "xgb": {"maxIter": 1000, "stepSize": 0.001, "subsamplingRate": 0.8, "featureSubsetStrategy": "0.8",
            "maxDepth": 20, "minInstancesPerNode": 1, "seed": 1990},
}


def boosted_params(preset: str = "lgbm", trees: int | None = None) -> dict:
    """A preset, optionally with fewer trees at a proportionally larger rate (same total shrinkage)."""
    params = dict(GBT_PRESETS[preset])
    if trees is not None and trees != params["maxIter"]:
        params["stepSize"] = params["stepSize"] * params["maxIter"] / trees
        params["maxIter"] = trees
    return params


def boosted_trees_forecast(spark: SparkSession, root: str, preset: str = "lgbm", trees: int | None = None,
                           refit_every: int = 1) -> DataFrame:
    """Walk-forward boosted-tree forecast on the form features, refitted for every test week, or every ``refit_every`` weeks."""
    rows = durable(model_rows(spark, root))
    last = rows.agg(F.max("week")).first()[0] or 0
    params = boosted_params(preset, trees)
    vec = VectorAssembler(inputCols=FC.FEATURES, outputCol="_x")
    parts = []
    for t in fold_starts(FC.MIN_WEEKS + 1, last, refit_every):
        train = vec.transform(rows.where((F.col("week") < t) & F.col("y").isNotNull()))
        model = GBTRegressor(featuresCol="_x", labelCol="y", predictionCol="pred", **params).fit(train)
        block = vec.transform(rows.where((F.col("week") >= t) & (F.col("week") < t + refit_every)))
        parts.append(durable(model.transform(block).select(*KEY, F.col("y").alias("actual"), "pred")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

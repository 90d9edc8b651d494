"""Exploration jobs over the player-week fact table, with expected-result SQL where SQL can state them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlab.operators import current, league
from rosterlab.operators import explore as X
from rosterlab.operators import forecast as FC
from rosterlab.operators import ranking as RK
from rosterlab.plans.player_jobs import PLAYER_WEEKS_SQL, build_player_weeks
from rosterlab.sources.tables import read_table


def top_entities(spark: SparkSession, root: str) -> DataFrame:
    return X.top_entities(build_player_weeks(spark, root)).select("season_id", "position", "slug", "mean_min", "rank")


def top_metrics(spark: SparkSession, root: str) -> DataFrame:
    return X.top_metrics(build_player_weeks(spark, root)).select("season_id", "position", "stat", "value", "rank")


def cohort_filter(spark: SparkSession, root: str) -> DataFrame:
    pw = build_player_weeks(spark, root)
    return X.cohort_filter(pw, X.top_entities(pw)).select("season_id", "slug", "week", "position", "min", "valuation")


def quantile_tiers(spark: SparkSession, root: str) -> DataFrame:
    prices = X.player_mean_price(build_player_weeks(spark, root))
    return X.quantile_tiers(prices, "avg_cr", ["season_id"]).select("season_id", "slug", "avg_cr", "tier")


def cohort_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return X.cohort_box_stats(build_player_weeks(spark, root))


def player_trends(spark: SparkSession, root: str) -> DataFrame:
    return X.player_trends(build_player_weeks(spark, root))


def player_averages(spark: SparkSession, root: str) -> DataFrame:
    return X.player_averages(build_player_weeks(spark, root))


def team_averages(spark: SparkSession, root: str) -> DataFrame:
    return X.team_averages(build_player_weeks(spark, root))


def dense_ids(spark: SparkSession, root: str) -> DataFrame:
    return X.dense_ids(build_player_weeks(spark, root))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return X.holdout_split(build_player_weeks(spark, root))


def approx_valuation_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_quantiles(build_player_weeks(spark, root))


def approx_distinct_players(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_distinct(read_table(spark, root, "player_week_stats"), read_table(spark, root, "competitions"))


def season_overview(spark: SparkSession, root: str) -> DataFrame:
    games = current.current_games(read_table(spark, root, "game_reports"))
    comps = read_table(spark, root, "competitions")
    table = league.league_table_ranked(league.standings(league.team_games(games)), comps)
    return X.season_overview(comps, games, build_player_weeks(spark, root), table)


# Expected-result SQL (DuckDB).

TOP_PLAYERS_CTE = """
, means AS (
  SELECT season_id, position, slug, avg("min") AS mean_min FROM pw WHERE position IS NOT NULL
  GROUP BY 1, 2, 3 HAVING avg("min") IS NOT NULL
),
top AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY season_id, position ORDER BY mean_min DESC, slug) AS INT) AS rank
    FROM means) WHERE rank <= 20
)
"""

TOP_ENTITIES_SQL = "WITH " + PLAYER_WEEKS_SQL + TOP_PLAYERS_CTE + "SELECT season_id, position, slug, mean_min, rank FROM top"

COHORT_FILTER_SQL = "WITH " + PLAYER_WEEKS_SQL + TOP_PLAYERS_CTE + """
SELECT pw.season_id, pw.slug, pw.week, pw.position, pw."min", pw.valuation
FROM pw SEMI JOIN top ON top.season_id = pw.season_id AND top.position = pw.position AND top.slug = pw.slug
"""

_STATS = X.REVIEW_STATS
_UNPIVOT = "UNPIVOT m ON " + ", ".join(_STATS) + " INTO NAME stat VALUE value"

TOP_METRICS_SQL = "WITH " + PLAYER_WEEKS_SQL + """
, m AS (SELECT season_id, position, """ + ", ".join(f"avg({s}) AS {s}" for s in _STATS) + """
        FROM pw WHERE position IS NOT NULL GROUP BY 1, 2),
l AS (SELECT * FROM (""" + _UNPIVOT + """) WHERE value IS NOT NULL)
SELECT * FROM (
  SELECT season_id, position, stat, value,
         CAST(row_number() OVER (PARTITION BY season_id, position ORDER BY value DESC, stat) AS INT) AS rank
  FROM l) WHERE rank <= 5
"""

QUANTILE_TIERS_SQL = "WITH " + PLAYER_WEEKS_SQL + """
, p AS (SELECT season_id, slug, avg(cr) AS avg_cr FROM pw GROUP BY 1, 2 HAVING avg(cr) IS NOT NULL),
e AS (SELECT season_id, quantile_cont(avg_cr, 1/3) AS e1, quantile_cont(avg_cr, 2/3) AS e2 FROM p GROUP BY 1)
SELECT p.season_id, slug, avg_cr,
       CASE WHEN round(avg_cr, 9) <= round(e1, 9) THEN 'low' WHEN round(avg_cr, 9) <= round(e2, 9) THEN 'medium'
            ELSE 'high' END AS tier
FROM p JOIN e ON e.season_id = p.season_id
"""

COHORT_BOX_STATS_SQL = "WITH " + PLAYER_WEEKS_SQL + TOP_PLAYERS_CTE + """
, rows AS (SELECT pw.* FROM pw SEMI JOIN top ON top.season_id = pw.season_id AND top.position = pw.position
           AND top.slug = pw.slug WHERE pw.position = 'G'),
p AS (SELECT season_id, slug, avg(cr) AS avg_cr FROM rows GROUP BY 1, 2 HAVING avg(cr) IS NOT NULL),
e AS (SELECT season_id, quantile_cont(avg_cr, 1/3) AS e1, quantile_cont(avg_cr, 2/3) AS e2 FROM p GROUP BY 1),
hi AS (SELECT p.* FROM p JOIN e ON e.season_id = p.season_id
       WHERE round(avg_cr, 9) > round(e2, 9)),
chosen AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY season_id ORDER BY avg_cr DESC, slug) AS r FROM hi)
           WHERE r <= 8),
cohort AS (SELECT rows.* FROM rows SEMI JOIN chosen ON chosen.season_id = rows.season_id AND chosen.slug = rows.slug),
m AS (SELECT season_id, """ + ", ".join(f"avg({s}) AS {s}" for s in _STATS) + """ FROM cohort GROUP BY 1),
ml AS (SELECT * FROM (""" + _UNPIVOT + """) WHERE value IS NOT NULL),
picked AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY season_id ORDER BY value DESC, stat) AS r FROM ml)
           WHERE r <= 5),
long AS (SELECT season_id, slug, stat, CAST(value AS DOUBLE) AS value FROM (
           SELECT season_id, slug, """ + ", ".join(f"CAST({s} AS DOUBLE) AS {s}" for s in _STATS) + """ FROM cohort)
         UNPIVOT INCLUDE NULLS (value FOR stat IN (""" + ", ".join(_STATS) + """))),
kept AS (SELECT long.* FROM long SEMI JOIN picked ON picked.season_id = long.season_id AND picked.stat = long.stat),
q AS (SELECT season_id, slug, stat, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM kept WHERE value IS NOT NULL GROUP BY 1, 2, 3)
SELECT q.season_id, q.slug, q.stat, q1, median, q3,
       min(CASE WHEN k.value >= q1 - 1.5 * (q3 - q1) THEN k.value END) AS whisker_lo,
       max(CASE WHEN k.value <= q3 + 1.5 * (q3 - q1) THEN k.value END) AS whisker_hi
FROM q JOIN kept k ON k.season_id = q.season_id AND k.slug = q.slug AND k.stat = q.stat
GROUP BY q.season_id, q.slug, q.stat, q1, median, q3
"""

PLAYER_TRENDS_SQL = "WITH " + PLAYER_WEEKS_SQL + """
, m AS (SELECT season_id, slug, """ + ", ".join(f"avg({s}) AS {s}" for s in _STATS) + """ FROM pw GROUP BY 1, 2),
ml AS (SELECT * FROM (""" + _UNPIVOT + """) WHERE value IS NOT NULL),
own AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY season_id, slug ORDER BY value DESC, stat) AS r
        FROM ml) WHERE r <= 3),
long AS (SELECT season_id, slug, week, variable, value FROM (
           SELECT season_id, slug, week, CAST(valuation AS DOUBLE) AS valuation, CAST(cr AS DOUBLE) AS cr, """ + ", ".join(
    f"CAST({s} AS DOUBLE) AS {s}" for s in _STATS) + """ FROM pw)
         UNPIVOT INCLUDE NULLS (value FOR variable IN (valuation, cr, """ + ", ".join(_STATS) + """)))
SELECT * FROM long WHERE variable IN ('valuation', 'cr')
UNION ALL
SELECT long.* FROM long SEMI JOIN own ON own.season_id = long.season_id AND own.slug = long.slug
  AND own.stat = long.variable
"""

PLAYER_AVERAGES_SQL = "WITH " + PLAYER_WEEKS_SQL + """
, a AS (
  SELECT season_id, position, count("min") AS games, avg("min") AS mins_avg, sum("min") AS mins_ttl, avg(cr) AS cr,
         avg(valuation) AS valuation_mean, stddev_samp(valuation) AS valuation_std,
         avg(plus_minus) AS plus_minus_avg, stddev_samp(plus_minus) AS plus_minus_std
  FROM pw WHERE position IS NOT NULL GROUP BY 1, 2
)
SELECT season_id, position, CAST(games AS BIGINT) AS games, coalesce(mins_avg, 0) AS mins_avg,
       coalesce(mins_ttl, 0) AS mins_ttl, coalesce(cr, 0) AS cr, coalesce(valuation_mean, 0) AS valuation_mean,
       coalesce(valuation_std, 0) AS valuation_std, coalesce(plus_minus_avg, 0) AS plus_minus_avg,
       coalesce(plus_minus_std, 0) AS plus_minus_std, coalesce(valuation_mean / nullif(cr, 0), 0) AS value_for_credit
FROM a
"""

TEAM_AVERAGES_SQL = "WITH " + PLAYER_WEEKS_SQL + """
SELECT season_id, team_name, position, """ + ", ".join(f"avg({c}) AS {c}" for c in X.TEAM_MEANS) + """,
       stddev_samp(plus_minus) AS plus_minus, avg(valuation) AS valuation,
       avg(fgm) / nullif(avg(fga), 0) AS fgp, avg(tpm) / nullif(avg(tpa), 0) AS tpp, avg(ftm) / nullif(avg(fta), 0) AS ftp
FROM pw WHERE position IS NOT NULL GROUP BY 1, 2, 3
"""

DENSE_IDS_SQL = "WITH " + PLAYER_WEEKS_SQL + """
, t AS (SELECT season_id, team_code, CAST(dense_rank() OVER (PARTITION BY season_id ORDER BY team_code) - 1 AS INT) AS team_idx
        FROM (SELECT DISTINCT season_id, team_code FROM pw)),
grp AS (SELECT season_id, week, position,
             CAST(dense_rank() OVER (PARTITION BY season_id ORDER BY week, position) - 1 AS INT) AS group_idx
      FROM (SELECT DISTINCT season_id, week, position FROM pw WHERE position IS NOT NULL))
SELECT pw.season_id, pw.slug, pw.week, t.team_idx, grp.group_idx
FROM pw LEFT JOIN t ON t.season_id = pw.season_id AND t.team_code = pw.team_code
LEFT JOIN grp ON grp.season_id = pw.season_id AND grp.week = pw.week AND grp.position = pw.position
"""

SEASON_OVERVIEW_SQL = "WITH " + PLAYER_WEEKS_SQL + """
, tg2 AS (SELECT season_id, "HomeTeamCode" AS t FROM g UNION ALL SELECT season_id, "AwayTeamCode" FROM g),
counts AS (SELECT season_id, count(*) AS n_games FROM g GROUP BY 1),
teams AS (SELECT season_id, count(DISTINCT t) AS n_teams FROM tg2 GROUP BY 1),
players AS (SELECT season_id, count(DISTINCT slug) AS n_players FROM pw GROUP BY 1),
side AS (
  SELECT season_id, "HomeTeamCode" AS code, CASE WHEN "HomeTeamScore" > "AwayTeamScore" THEN 1 ELSE 0 END AS win,
         "HomeTeamScore" - "AwayTeamScore" AS diff FROM g
  UNION ALL
  SELECT season_id, "AwayTeamCode", CASE WHEN "AwayTeamScore" > "HomeTeamScore" THEN 1 ELSE 0 END,
         "AwayTeamScore" - "HomeTeamScore" FROM g
),
st AS (SELECT season_id, code, sum(win) AS won, sum(diff) AS pd FROM side GROUP BY 1, 2),
leader AS (SELECT season_id, code AS leader FROM (
  SELECT *, row_number() OVER (PARTITION BY season_id ORDER BY won DESC, pd DESC, code) AS r FROM st) WHERE r = 1),
pmean AS (SELECT season_id, slug, avg(valuation) AS m, count(*) AS n FROM pw GROUP BY 1, 2),
best AS (SELECT season_id, slug AS top_player, m AS top_value FROM (
  SELECT *, row_number() OVER (PARTITION BY season_id ORDER BY m DESC, slug) AS r FROM pmean
  WHERE n >= 5 AND m IS NOT NULL) WHERE r = 1)
SELECT c.season_id, c.league_code, c.season, c.division,
       CAST(coalesce(n_games, 0) AS BIGINT) AS n_games, CAST(coalesce(n_teams, 0) AS BIGINT) AS n_teams,
       CAST(coalesce(n_players, 0) AS BIGINT) AS n_players, leader, top_player, top_value
FROM competitions c
LEFT JOIN counts USING (season_id) LEFT JOIN teams USING (season_id) LEFT JOIN players USING (season_id)
LEFT JOIN leader USING (season_id) LEFT JOIN best USING (season_id)
"""


RANK_FEATURES = ["valuation_lag_1", "valuation_lag_3", "valuation_expanding_mean", "valuation_roll_3", "cr"]


def pairwise_ranker(spark: SparkSession, root: str) -> DataFrame:
    """Order players within (season, week, position) by form features; score the held-out 20%."""
    rows = FC.model_rows(build_player_weeks(spark, root)).where(F.col("position").isNotNull())
    side = X.holdout_side(["season_id", "slug", "week"])
    out = RK.rank_held_out(rows, RANK_FEATURES, "y", ["season_id", "week", "position"], side)
    return out.select("season_id", "slug", "week", "position", F.col("y").alias("valuation"), "score",
                      "pred_rank", "true_rank")


def value_picks(spark: SparkSession, root: str) -> DataFrame:
    return X.value_picks(build_player_weeks(spark, root)).select(
        "season_id", "week", "position", "slug", "cr", "expected", "value_per_credit", "rank"
    )


def player_consistency(spark: SparkSession, root: str) -> DataFrame:
    return X.player_consistency(build_player_weeks(spark, root))


VALUE_PICKS_SQL = "WITH " + PLAYER_WEEKS_SQL + """
, e AS (
  SELECT season_id, week, position, slug, cr,
         avg(valuation) OVER (PARTITION BY season_id, slug ORDER BY week
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS expected
  FROM pw
),
v AS (SELECT *, expected / cr AS value_per_credit FROM e WHERE expected IS NOT NULL AND cr > 0 AND position IS NOT NULL)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY season_id, week, position ORDER BY value_per_credit DESC, slug) AS INT)
         AS rank FROM v) WHERE rank <= 5
"""

PLAYER_CONSISTENCY_SQL = "WITH " + PLAYER_WEEKS_SQL + """
, a AS (SELECT season_id, slug, count(valuation) AS games, avg(valuation) AS mean, stddev_samp(valuation) AS std
        FROM pw GROUP BY 1, 2)
SELECT season_id, slug, CAST(games AS BIGINT) AS games, mean, std, CASE WHEN mean > 0 THEN std / mean END AS cv
FROM a WHERE games >= 5
"""

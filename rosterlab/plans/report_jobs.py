"""Report jobs: form alerts, bargain profiles and feed reconciliation, with expected-result SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlab.operators import current, reports, scouting
from rosterlab.operators import explore as X
from rosterlab.plans.explore_jobs import TOP_PLAYERS_CTE
from rosterlab.plans.league_jobs import team_games
from rosterlab.plans.player_jobs import CURRENT_WEEKS_SQL, PLAYER_WEEKS_SQL, build_player_weeks, current_weeks
from rosterlab.sources.tables import read_table


def weekly_form_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekly_form(build_player_weeks(spark, root))


def bargain_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.bargain_profile(build_player_weeks(spark, root))


def feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    games = current.current_games(read_table(spark, root, "game_reports"), scored_only=False)
    return reports.reconcile_feeds(games, current_weeks(spark, root), read_table(spark, root, "stat_fetches"))


def opponent_allowance(spark: SparkSession, root: str) -> DataFrame:
    return scouting.opponent_allowance(build_player_weeks(spark, root), team_games(spark, root))


def absence_effect(spark: SparkSession, root: str) -> DataFrame:
    return scouting.absence_effect(build_player_weeks(spark, root))


def team_ratings(spark: SparkSession, root: str) -> DataFrame:
    return scouting.team_ratings(team_games(spark, root))


# Expected-result SQL (DuckDB).

WEEKLY_FORM_REPORT_SQL = "WITH " + PLAYER_WEEKS_SQL + """
, f AS (
  SELECT season_id, slug, week, valuation, avg(valuation) OVER (p ROWS UNBOUNDED PRECEDING) AS season_mean,
         CASE WHEN row_number() OVER p >= 3 THEN avg(valuation) OVER (p ROWS 2 PRECEDING) END AS form_3
  FROM pw WINDOW p AS (PARTITION BY season_id, slug ORDER BY week)
),
c AS (
  SELECT *, season_mean - lag(season_mean) OVER p AS mean_change, form_3 - lag(form_3) OVER p AS form_change
  FROM f WINDOW p AS (PARTITION BY season_id, slug ORDER BY week)
)
SELECT *, CASE WHEN least(mean_change, form_change) >= 1e-9 AND mean_change + form_change IS NOT NULL THEN 'up'
               WHEN greatest(mean_change, form_change) <= -1e-9 AND mean_change + form_change IS NOT NULL THEN 'down' END AS trend
FROM c
"""

BARGAIN_PROFILE_SQL = "WITH " + PLAYER_WEEKS_SQL + TOP_PLAYERS_CTE + """
, rows AS (SELECT pw.* FROM pw SEMI JOIN top USING (season_id, position, slug)),
w AS (SELECT season_id, position, slug, avg(valuation / nullif(cr, 0)) AS worth FROM rows GROUP BY ALL HAVING worth IS NOT NULL),
e AS (SELECT season_id, position, quantile_cont(worth, 1/3) AS e1, quantile_cont(worth, 2/3) AS e2 FROM w GROUP BY ALL),
t AS (SELECT w.*, CASE WHEN round(worth, 9) <= round(e1, 9) THEN 'low' WHEN round(worth, 9) <= round(e2, 9) THEN 'medium'
                       ELSE 'high' END AS tier FROM w JOIN e USING (season_id, position)),
l AS (UNPIVOT (SELECT season_id, position, tier, """ + ", ".join(f"coalesce(CAST({s} AS DOUBLE), 'nan') AS {s}" for s in X.REVIEW_STATS) + """
               FROM rows JOIN t USING (season_id, position, slug)) ON """ + ", ".join(X.REVIEW_STATS) + """ INTO NAME stat VALUE value)
SELECT season_id, position, stat, """ + ", ".join(
    f"{of}(value) FILTER (tier = '{tier}' AND NOT isnan(value)) AS {tier}_{name}"
    for tier in X.TIERS for name, of in (("mean", "avg"), ("std", "stddev_samp"))) + """
FROM l GROUP BY ALL
"""

FEED_RECONCILIATION_SQL = "WITH " + CURRENT_WEEKS_SQL + """
, g AS (
  SELECT *, home.score IS NOT NULL AND away.score IS NOT NULL AS scored FROM game_reports
  QUALIFY row_number() OVER (PARTITION BY season_id, gamecode ORDER BY reported_at DESC) = 1
),
s AS (SELECT season_id, round AS week, home.club.code AS team_code, gamecode, home.score AS score, scored FROM g
      UNION ALL SELECT season_id, round, away.club.code, gamecode, away.score, scored FROM g),
t AS (SELECT season_id, week, team_code, count(*) AS n, CAST(sum(coalesce(pts, 0)) AS BIGINT) AS player_pts FROM cw GROUP BY ALL)
SELECT season_id, week, team_code, gamecode, score, coalesce(n, 0) AS n_players, player_pts, player_pts - score AS diff,
       CASE WHEN gamecode IS NULL THEN 'no_report' WHEN NOT scored THEN 'no_score' WHEN n IS NULL THEN 'no_stats'
            WHEN player_pts <> score THEN 'differs' ELSE 'ok' END AS issue,
       EXISTS (SELECT 1 FROM stat_fetches f WHERE f.season_id = r.season_id AND f.week = r.week AND http_status = 200
               AND n_records > 0) AS downloaded
FROM ((SELECT * FROM s WHERE team_code IS NOT NULL) FULL JOIN t USING (season_id, week, team_code)) r
"""

OPPONENT_ALLOWANCE_SQL = "WITH " + PLAYER_WEEKS_SQL + """
, e AS (
  SELECT season_id, week, position, CASE home_away WHEN 'H' THEN awayteamcode ELSE hometeamcode END AS team_code,
         valuation - avg(valuation) OVER (PARTITION BY season_id, slug ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS surplus
  FROM pw
),
t AS (SELECT DISTINCT season_id, "TeamCode" AS team_code, "Round" AS week FROM tgs WHERE "TeamCode" IS NOT NULL),
w AS (SELECT * FROM t UNION SELECT season_id, team_code, (SELECT max("Round") + 1 FROM tgs WHERE tgs.season_id = t.season_id) FROM t)
SELECT w.season_id, CAST(w.week AS INT) AS week, w.team_code, p.position, count(surplus) AS n, round(avg(surplus), 10) AS allowed
FROM w CROSS JOIN (VALUES ('G'), ('F'), ('C')) p(position)
LEFT JOIN e ON e.season_id = w.season_id AND e.team_code = w.team_code AND e.position = p.position AND e.week < w.week
GROUP BY ALL
"""

ABSENCE_EFFECT_SQL = "WITH " + PLAYER_WEEKS_SQL + """
, s AS (SELECT season_id, team_code, slug AS absent, min(week) AS first, max(week) AS last, list(week) AS played FROM pw GROUP BY ALL),
r AS (
  SELECT season_id, team_code, absent, slug, valuation, "min", list_contains(played, week) AS present
  FROM s JOIN pw USING (season_id, team_code) WHERE slug <> absent AND week BETWEEN first AND last
)
SELECT season_id, team_code, absent, slug, count(*) FILTER (present) AS n_with, count(*) FILTER (NOT present) AS n_without,
       avg(valuation) FILTER (present) AS valuation_with, avg(valuation) FILTER (NOT present) AS valuation_without,
       valuation_without - valuation_with AS valuation_change,
       avg("min") FILTER (NOT present) - avg("min") FILTER (present) AS min_change
FROM r GROUP BY ALL HAVING n_with > 0 AND n_without > 0
"""

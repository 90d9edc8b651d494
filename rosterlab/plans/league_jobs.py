"""League-table jobs over a folder of landed tables.

Each job takes a session and the folder holding the landed tables and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlab.operators import current, league
from rosterlab.sources.tables import read_table


def _games(spark: SparkSession, root: str) -> DataFrame:
    return current.current_games(read_table(spark, root, "game_reports"))


def _team_games(spark: SparkSession, root: str) -> DataFrame:
    return league.team_games(_games(spark, root))


def games_tidy(spark: SparkSession, root: str) -> DataFrame:
    return league.games_tidy(_games(spark, root))


def game_codes(spark: SparkSession, root: str) -> DataFrame:
    return league.game_codes(_games(spark, root))


def team_games(spark: SparkSession, root: str) -> DataFrame:
    return _team_games(spark, root)


def standings(spark: SparkSession, root: str) -> DataFrame:
    return league.standings(_team_games(spark, root))


def last_n_wins(spark: SparkSession, root: str) -> DataFrame:
    return league.last_n_wins(_team_games(spark, root))


def panel_densify(spark: SparkSession, root: str) -> DataFrame:
    return league.panel_densify(_team_games(spark, root))


def running_standings(spark: SparkSession, root: str) -> DataFrame:
    return league.running_standings(_team_games(spark, root))


def matchup_prior_standings(spark: SparkSession, root: str) -> DataFrame:
    games = _games(spark, root)
    return league.prior_standings(games, league.running_standings(league.team_games(games)))


def league_table_ranked(spark: SparkSession, root: str) -> DataFrame:
    table = league.standings(_team_games(spark, root))
    return league.league_table_ranked(table, read_table(spark, root, "competitions"))


# Expected-result SQL (DuckDB) for the league jobs, over views named like the tables.

CURRENT_GAMES_SQL = """
cur AS (
  SELECT season_id, season AS "Season", gamecode AS "Gamecode", round AS "Round",
         utc_date AS "DateTime", phase_name AS "PhaseDesc",
         home.club.name AS "HomeTeamName", home.club.code AS "HomeTeamCode", home.score AS "HomeTeamScore",
         away.club.name AS "AwayTeamName", away.club.code AS "AwayTeamCode", away.score AS "AwayTeamScore",
         status, reported_at
  FROM game_reports
  QUALIFY row_number() OVER (PARTITION BY season_id, gamecode ORDER BY reported_at DESC) = 1
),
g AS (SELECT * FROM cur WHERE "HomeTeamScore" IS NOT NULL AND "AwayTeamScore" IS NOT NULL),
tg AS (
  SELECT season_id, "Round", "Gamecode", "HomeTeamName" AS "TeamName", "HomeTeamCode" AS "TeamCode",
         "AwayTeamCode" AS "OppCode", "HomeTeamScore" AS "Score",
         "HomeTeamScore" - "AwayTeamScore" AS "ScoreDiff", 1 AS "Venue_is_home" FROM g
  UNION ALL
  SELECT season_id, "Round", "Gamecode", "AwayTeamName", "AwayTeamCode", "HomeTeamCode", "AwayTeamScore",
         "AwayTeamScore" - "HomeTeamScore", -1 FROM g
),
tgs AS (
  SELECT *, CASE WHEN "ScoreDiff" > 0 THEN 1 ELSE 0 END AS "TeamWin",
         CASE WHEN "ScoreDiff" > 20 THEN 25 WHEN "ScoreDiff" > 10 THEN 20 WHEN "ScoreDiff" > 0 THEN 10
              WHEN "ScoreDiff" >= -10 THEN -5 WHEN "ScoreDiff" >= -20 THEN -10 ELSE -20 END AS "CoachScore"
  FROM tg
)
"""

TEAM_GAMES_SQL = "WITH " + CURRENT_GAMES_SQL + """
SELECT season_id, "Round", "Gamecode", "TeamName", "TeamCode", "OppCode", "Score", "ScoreDiff",
       "TeamWin", "CoachScore", "Venue_is_home", "Venue_is_home" * "TeamWin" AS "VenueWL"
FROM tgs
"""

GAMES_TIDY_SQL = "WITH " + CURRENT_GAMES_SQL + """
, d AS (SELECT *, CAST(strptime("DateTime", '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS "Date" FROM g)
SELECT season_id, "Season", "Gamecode", "Round", "DateTime", "PhaseDesc", "HomeTeamName", "HomeTeamCode",
       "HomeTeamScore", "AwayTeamName", "AwayTeamCode", "AwayTeamScore", "Date",
       CAST(CASE WHEN "Date" IS NOT NULL THEN dense_rank() OVER (PARTITION BY season_id, "Round" ORDER BY "Date") END AS INT) AS "Turn"
FROM d
"""

GAME_CODES_SQL = "WITH " + CURRENT_GAMES_SQL + """
SELECT season_id, "Round", "Gamecode", 'HomeTeamCode' AS home_away, "HomeTeamCode" AS team FROM g
UNION ALL
SELECT season_id, "Round", "Gamecode", 'AwayTeamCode', "AwayTeamCode" FROM g
"""

_RATE = "round_even(CAST({a} AS DOUBLE) / nullif({b}, 0) * 100 * 100, 0) / 100"

STANDINGS_SQL = "WITH " + CURRENT_GAMES_SQL + """
, num AS (SELECT *, row_number() OVER (PARTITION BY season_id, "TeamCode" ORDER BY "Gamecode" DESC) AS back FROM tgs),
agg AS (
  SELECT season_id, "TeamCode", arg_max("TeamName", "Gamecode") AS "TeamName",
         sum("CoachScore") AS cs, count(*) AS gp, sum("TeamWin") AS won, sum("ScoreDiff") AS pd,
         sum(CASE WHEN "ScoreDiff" > 0 THEN "ScoreDiff" ELSE 0 END) AS pp,
         sum(CASE WHEN "ScoreDiff" < 0 THEN "ScoreDiff" ELSE 0 END) AS pm,
         sum(CASE WHEN "Venue_is_home" = 1 THEN 1 ELSE 0 END) AS hg,
         sum(CASE WHEN "Venue_is_home" = 1 THEN "TeamWin" ELSE 0 END) AS hw,
         sum(CASE WHEN "Venue_is_home" = -1 THEN 1 ELSE 0 END) AS ag,
         sum(CASE WHEN "Venue_is_home" = -1 THEN "TeamWin" ELSE 0 END) AS aw,
         sum(CASE WHEN back <= 1 THEN "TeamWin" ELSE 0 END) AS w1,
         sum(CASE WHEN back <= 3 THEN "TeamWin" ELSE 0 END) AS w3,
         sum(CASE WHEN back <= 5 THEN "TeamWin" ELSE 0 END) AS w5
  FROM num GROUP BY season_id, "TeamCode"
)
SELECT season_id, "TeamName", "TeamCode", CAST(cs AS BIGINT) AS "CoachScore", CAST(gp AS BIGINT) AS "GamesPlayed",
       CAST(won AS BIGINT) AS "Won", CAST(gp - won AS BIGINT) AS "Lost", CAST(pd AS BIGINT) AS "PointsDiff",
       CAST(pp AS BIGINT) AS "PointsPlus", CAST(pm AS BIGINT) AS "PointsMinus",
       CAST(hg AS BIGINT) AS "HomeGames", CAST(hw AS BIGINT) AS "HomeWins", CAST(hg - hw AS BIGINT) AS "HomeLosses",
       """ + _RATE.format(a="hw", b="hg") + """ AS "HomeWinRate",
       CAST(ag AS BIGINT) AS "AwayGames", CAST(aw AS BIGINT) AS "AwayWins", CAST(ag - aw AS BIGINT) AS "AwayLosses",
       """ + _RATE.format(a="aw", b="ag") + """ AS "AwayWinRate",
       """ + _RATE.format(a="won", b="gp") + """ AS "WinRate",
       CAST(CASE WHEN gp >= 1 THEN w1 ELSE 0 END AS BIGINT) AS "WinsLast1Games",
       CAST(CASE WHEN gp >= 3 THEN w3 ELSE 0 END AS BIGINT) AS "WinsLast3Games",
       CAST(CASE WHEN gp >= 5 THEN w5 ELSE 0 END AS BIGINT) AS "WinsLast5Games"
FROM agg
"""

LAST_N_WINS_SQL = "WITH " + CURRENT_GAMES_SQL + """
, num AS (SELECT *, row_number() OVER (PARTITION BY season_id, "TeamCode" ORDER BY "Gamecode" DESC) AS back FROM tgs),
ns AS (SELECT unnest([1, 3, 5]) AS n)
SELECT season_id, "TeamCode", CAST(n AS INT) AS n, CAST(count(*) AS BIGINT) AS games,
       CAST(CASE WHEN count(*) >= n THEN sum(CASE WHEN back <= n THEN "TeamWin" ELSE 0 END) ELSE 0 END AS BIGINT) AS wins_last_n
FROM num, ns GROUP BY season_id, "TeamCode", n
"""

PANEL_DENSIFY_SQL = "WITH " + CURRENT_GAMES_SQL + """
, rounds AS (SELECT DISTINCT season_id, "Round" FROM tgs),
teams AS (SELECT DISTINCT season_id, "TeamCode" FROM tgs)
SELECT r.season_id, r."Round", t."TeamCode", x."Gamecode",
       CASE WHEN x."Venue_is_home" = 1 THEN 'H' WHEN x."Venue_is_home" = -1 THEN 'A' END AS "HomeAway"
FROM rounds r JOIN teams t ON r.season_id = t.season_id
LEFT JOIN tgs x ON x.season_id = r.season_id AND x."Round" = r."Round" AND x."TeamCode" = t."TeamCode"
"""

_RUNNING_CORE = CURRENT_GAMES_SQL + """
, rounds AS (SELECT DISTINCT season_id, "Round" FROM tgs),
teams AS (SELECT DISTINCT season_id, "TeamCode" FROM tgs),
grid AS (SELECT r.season_id, r."Round", t."TeamCode" FROM rounds r JOIN teams t ON r.season_id = t.season_id),
latest AS (
  SELECT grid.season_id, grid."Round", grid."TeamCode", max(x."Round") AS last_round
  FROM grid LEFT JOIN tgs x ON x.season_id = grid.season_id AND x."TeamCode" = grid."TeamCode" AND x."Round" <= grid."Round"
  GROUP BY 1, 2, 3
),
cum AS (
  SELECT grid.season_id, grid."Round", grid."TeamCode",
         count(x."Gamecode") AS gp, sum(x."CoachScore") AS cs, sum(x."TeamWin") AS won, sum(x."ScoreDiff") AS pd,
         sum(CASE WHEN x."ScoreDiff" > 0 THEN x."ScoreDiff" ELSE 0 END) AS pp,
         sum(CASE WHEN x."ScoreDiff" < 0 THEN x."ScoreDiff" ELSE 0 END) AS pm,
         sum(CASE WHEN x."Venue_is_home" = 1 THEN 1 ELSE 0 END) AS hg,
         sum(CASE WHEN x."Venue_is_home" = 1 THEN x."TeamWin" ELSE 0 END) AS hw,
         sum(CASE WHEN x."Venue_is_home" = -1 THEN 1 ELSE 0 END) AS ag,
         sum(CASE WHEN x."Venue_is_home" = -1 THEN x."TeamWin" ELSE 0 END) AS aw
  FROM grid LEFT JOIN tgs x ON x.season_id = grid.season_id AND x."TeamCode" = grid."TeamCode" AND x."Round" <= grid."Round"
  GROUP BY 1, 2, 3
),
lastn AS (
  SELECT grid.season_id, grid."Round", grid."TeamCode",
         sum(CASE WHEN k <= 1 THEN x."TeamWin" ELSE 0 END) AS w1,
         sum(CASE WHEN k <= 3 THEN x."TeamWin" ELSE 0 END) AS w3,
         sum(CASE WHEN k <= 5 THEN x."TeamWin" ELSE 0 END) AS w5
  FROM grid JOIN (
    SELECT g2.season_id, g2."Round" AS at_round, t2."TeamCode", t2."TeamWin",
           row_number() OVER (PARTITION BY g2.season_id, g2."Round", t2."TeamCode" ORDER BY t2."Gamecode" DESC) AS k
    FROM rounds g2 JOIN tgs t2 ON t2.season_id = g2.season_id AND t2."Round" <= g2."Round"
  ) x ON x.season_id = grid.season_id AND x.at_round = grid."Round" AND x."TeamCode" = grid."TeamCode"
  GROUP BY 1, 2, 3
),
running AS (
  SELECT c.season_id, c."Round", CAST(lt."Gamecode" AS BIGINT) AS "Gamecode",
         CASE WHEN lt."Venue_is_home" = 1 THEN 'H' WHEN lt."Venue_is_home" = -1 THEN 'A' END AS "HomeAway",
         lt."TeamName", c."TeamCode",
         CASE WHEN c.gp > 0 THEN CAST(c.cs AS BIGINT) END AS "CoachScore",
         CASE WHEN c.gp > 0 THEN CAST(c.gp AS BIGINT) END AS "GamesPlayed",
         CASE WHEN c.gp > 0 THEN CAST(c.won AS BIGINT) END AS "Won",
         CASE WHEN c.gp > 0 THEN CAST(c.gp - c.won AS BIGINT) END AS "Lost",
         CASE WHEN c.gp > 0 THEN CAST(c.pd AS BIGINT) END AS "PointsDiff",
         CASE WHEN c.gp > 0 THEN CAST(c.pp AS BIGINT) END AS "PointsPlus",
         CASE WHEN c.gp > 0 THEN CAST(c.pm AS BIGINT) END AS "PointsMinus",
         CASE WHEN c.gp > 0 THEN CAST(c.hg AS BIGINT) END AS "HomeGames",
         CASE WHEN c.gp > 0 THEN CAST(c.hw AS BIGINT) END AS "HomeWins",
         CASE WHEN c.gp > 0 THEN CAST(c.hg - c.hw AS BIGINT) END AS "HomeLosses",
         CASE WHEN c.gp > 0 THEN coalesce(""" + _RATE.format(a="c.hw", b="c.hg") + """, 0) END AS "HomeWinRate",
         CASE WHEN c.gp > 0 THEN CAST(c.ag AS BIGINT) END AS "AwayGames",
         CASE WHEN c.gp > 0 THEN CAST(c.aw AS BIGINT) END AS "AwayWins",
         CASE WHEN c.gp > 0 THEN CAST(c.ag - c.aw AS BIGINT) END AS "AwayLosses",
         CASE WHEN c.gp > 0 THEN coalesce(""" + _RATE.format(a="c.aw", b="c.ag") + """, 0) END AS "AwayWinRate",
         CASE WHEN c.gp > 0 THEN coalesce(""" + _RATE.format(a="c.won", b="c.gp") + """, 0) END AS "WinRate",
         CASE WHEN c.gp > 0 THEN CAST(CASE WHEN c.gp >= 1 THEN n.w1 ELSE 0 END AS BIGINT) END AS "WinsLast1Games",
         CASE WHEN c.gp > 0 THEN CAST(CASE WHEN c.gp >= 3 THEN n.w3 ELSE 0 END AS BIGINT) END AS "WinsLast3Games",
         CASE WHEN c.gp > 0 THEN CAST(CASE WHEN c.gp >= 5 THEN n.w5 ELSE 0 END AS BIGINT) END AS "WinsLast5Games"
  FROM cum c
  JOIN latest l ON l.season_id = c.season_id AND l."Round" = c."Round" AND l."TeamCode" = c."TeamCode"
  LEFT JOIN tgs lt ON lt.season_id = l.season_id AND lt."TeamCode" = l."TeamCode" AND lt."Round" = l.last_round
  LEFT JOIN lastn n ON n.season_id = c.season_id AND n."Round" = c."Round" AND n."TeamCode" = c."TeamCode"
)
"""

RUNNING_STANDINGS_SQL = "WITH " + _RUNNING_CORE + "SELECT * FROM running"

MATCHUP_PRIOR_STANDINGS_SQL = "WITH " + _RUNNING_CORE + """
SELECT g.season_id, g."Gamecode", g."Round", g."HomeTeamCode", g."AwayTeamCode",
       CAST(coalesce(h."Won", 0) AS BIGINT) AS home_won, coalesce(h."WinRate", 0) AS home_win_rate,
       coalesce(h."HomeWinRate", 0) AS home_venue_win_rate,
       CAST(coalesce(h."WinsLast1Games", 0) AS BIGINT) AS home_last1,
       CAST(coalesce(h."WinsLast3Games", 0) AS BIGINT) AS home_last3,
       CAST(coalesce(h."WinsLast5Games", 0) AS BIGINT) AS home_last5,
       CAST(coalesce(a."Won", 0) AS BIGINT) AS away_won, coalesce(a."WinRate", 0) AS away_win_rate,
       coalesce(a."AwayWinRate", 0) AS away_venue_win_rate,
       CAST(coalesce(a."WinsLast1Games", 0) AS BIGINT) AS away_last1,
       CAST(coalesce(a."WinsLast3Games", 0) AS BIGINT) AS away_last3,
       CAST(coalesce(a."WinsLast5Games", 0) AS BIGINT) AS away_last5
FROM g
LEFT JOIN running h ON h.season_id = g.season_id AND h."Round" = g."Round" - 1 AND h."TeamCode" = g."HomeTeamCode"
LEFT JOIN running a ON a.season_id = g.season_id AND a."Round" = g."Round" - 1 AND a."TeamCode" = g."AwayTeamCode"
"""

LEAGUE_TABLE_RANKED_SQL = "WITH st AS (" + STANDINGS_SQL.replace("WITH ", "WITH ", 1) + """)
SELECT st.season_id, c.league_code, c.season, st."TeamCode",
       CAST(row_number() OVER (PARTITION BY st.season_id ORDER BY st."Won" DESC, st."PointsDiff" DESC, st."TeamCode") AS INT) AS position,
       st."Won", st."PointsDiff", st."WinRate"
FROM st LEFT JOIN competitions c ON c.season_id = st.season_id
"""

"""Player-week jobs: the fact table and the measures and features built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlab.operators import current, features, league
from rosterlab.operators import players as P
from rosterlab.plans.league_jobs import CURRENT_GAMES_SQL
from rosterlab.session import run_folder, stored
from rosterlab.sources import ingest, runlog
from rosterlab.sources.tables import MEASURES, read_table


def current_weeks(spark: SparkSession, root: str) -> DataFrame:
    return current.current_player_weeks(read_table(spark, root, "player_week_stats"))


def build_player_weeks(spark: SparkSession, root: str, up_to: int | None = None, gather: bool = False) -> DataFrame:
    """Current player weeks joined to their games; optionally only weeks <= ``up_to``, or gathered by season.

    The week cutoff is applied to the raw scans, before any player window,
    so it reaches the Parquet reader as a pushed filter.
    """
    stats = read_table(spark, root, "player_week_stats")
    reports = read_table(spark, root, "game_reports")
    if up_to is not None:
        stats = stats.where(F.col("week") <= up_to)
        reports = reports.where(F.col("round") <= up_to)
    return P.player_weeks_build(current.current_player_weeks(stats), current.current_games(reports), gather)


def game_context(spark: SparkSession, root: str, pw: DataFrame, up_to: int | None = None):
    """Prior standings per game, team totals and team history for ``pw``."""
    reports = read_table(spark, root, "game_reports")
    if up_to is not None:
        reports = reports.where(F.col("round") <= up_to)
    games = current.current_games(reports)
    running = league.running_standings(league.team_games(games))
    prior = league.prior_standings(games, running)
    totals = P.team_game_totals(pw)
    history = P.team_history(totals)
    return prior, totals, history


def schema_conform(spark: SparkSession, root: str) -> DataFrame:
    """Write the conformed raw player weeks to a new table and return it; a bad cast fails the write."""
    return ingest.landed(P.schema_conform(read_table(spark, root, "player_week_stats")), run_folder(spark, "conformed"))


def panel_slice(spark: SparkSession, root: str, up_to: int = 19) -> DataFrame:
    stats = read_table(spark, root, "player_week_stats").where(F.col("week") <= up_to)
    return current.current_player_weeks(stats)


def player_weeks_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the player-week fact table, partitioned by season, and return it."""
    return ingest.landed(build_player_weeks(spark, root, gather=True), run_folder(spark, "player_weeks"), gathered=True)


def box_score_metrics(spark: SparkSession, root: str) -> DataFrame:
    return P.box_score_metrics(current_weeks(spark, root))


def team_game_totals(spark: SparkSession, root: str) -> DataFrame:
    return P.team_game_totals(build_player_weeks(spark, root))


def team_history(spark: SparkSession, root: str) -> DataFrame:
    return P.team_history(P.team_game_totals(build_player_weeks(spark, root)))


def peer_ranks(spark: SparkSession, root: str) -> DataFrame:
    pw = build_player_weeks(spark, root)
    ranked = P.with_peer_ranks(pw.select(*P.KEY, "position", "team_name", *P.CONTRIB_STATS))
    return ranked.select(*P.KEY, *[f"{c}_{g}" for c in P.CONTRIB_STATS for g in P.RANK_GROUPS])


def group_softmax(spark: SparkSession, root: str) -> DataFrame:
    pw = build_player_weeks(spark, root)
    return pw.select(*P.KEY, *[P.group_softmax(F.col(c)).alias(f"{c}_sft") for c in P.CONTRIB_STATS])


def group_share(spark: SparkSession, root: str) -> DataFrame:
    pw = build_player_weeks(spark, root)
    return pw.select(*P.KEY, *[P.group_share(F.col(c)).alias(f"{c}_share") for c in P.CONTRIB_STATS])


def entity_lags(spark: SparkSession, root: str) -> DataFrame:
    pw = build_player_weeks(spark, root)
    v = F.col("valuation")
    return pw.select(*P.KEY, P.lag_n(v, 1).alias("valuation_lag_1"), P.lag_n(v, 3).alias("valuation_lag_3"))


def expanding_stats(spark: SparkSession, root: str) -> DataFrame:
    pw = build_player_weeks(spark, root)
    v = F.col("valuation")
    return pw.select(
        *P.KEY, P.expanding_mean(v).alias("valuation_expanding_mean"), P.expanding_std(v).alias("valuation_expanding_std")
    )


def rolling_mean_prior(spark: SparkSession, root: str) -> DataFrame:
    pw = build_player_weeks(spark, root)
    return pw.select(*P.KEY, P.rolling_mean_prior(F.col("valuation"), 3).alias("valuation_roll_3"))


def rolling_mean(spark: SparkSession, root: str) -> DataFrame:
    weeks = current_weeks(spark, root)
    return weeks.select(*P.KEY, P.rolling_mean(F.col("min"), 3).alias("min_rolling_3"))


def value_for_credit(spark: SparkSession, root: str) -> DataFrame:
    return P.value_for_credit(build_player_weeks(spark, root))


def matchup_features(spark: SparkSession, root: str) -> DataFrame:
    pw = build_player_weeks(spark, root)
    prior, totals, history = game_context(spark, root, pw)
    return features.matchup_features(pw, prior, totals, history)


def contribution_features(spark: SparkSession, root: str) -> DataFrame:
    return features.contribution_features(build_player_weeks(spark, root))


def temporal_features(spark: SparkSession, root: str) -> DataFrame:
    pw = build_player_weeks(spark, root).select(*P.KEY, "position", "team_name", "team_code", *P.CONTRIB_STATS)
    base = features.add_contribution(pw)
    return features.temporal_features(base, features.temporal_inputs())


def feature_table(spark: SparkSession, root: str, up_to: int | None = None) -> DataFrame:
    """The player weeks, optionally only weeks <= ``up_to``, with all feature columns.

    Every family of features reads the player weeks, so these are stored once
    instead of being shuffled together again for each.
    """
    pw = stored(build_player_weeks(spark, root, up_to))
    prior, totals, history = game_context(spark, root, pw, up_to)
    return features.feature_table(pw, prior, totals, history)


def design_matrix(spark: SparkSession, root: str, up_to: int | None = None, drop_same_week: bool = False) -> DataFrame:
    """All feature columns of every player week, or of those up to a week; optionally without features of the week itself."""
    return features.design_matrix(feature_table(spark, root, up_to), drop_same_week=drop_same_week)


# Expected-result SQL (DuckDB) for the player-week jobs.

CURRENT_WEEKS_SQL = """
cw AS (
  SELECT * FROM player_week_stats
  QUALIFY row_number() OVER (PARTITION BY season_id, slug, week ORDER BY fetched_at DESC, id DESC) = 1
)
"""

_MEAS = ", ".join(f"CAST(w.{m} AS DOUBLE) AS {m}" for m in MEASURES)

PLAYER_WEEKS_SQL = CURRENT_GAMES_SQL + "," + CURRENT_WEEKS_SQL + """
, codes AS (
  SELECT season_id, "Round" AS week, "HomeTeamCode" AS team, "Gamecode" AS game_code, 'H' AS home_away,
         "HomeTeamCode" AS hometeamcode, "AwayTeamCode" AS awayteamcode FROM g
  UNION ALL
  SELECT season_id, "Round", "AwayTeamCode", "Gamecode", 'A', "HomeTeamCode", "AwayTeamCode" FROM g
),
pj AS (
  SELECT w.season_id, w.slug, w.first_name, w.last_name, w.id, w.position, w.position_id, w.team_id,
         w.team_code, w.team_name, w.week, """ + _MEAS + """,
         CAST(c.game_code AS BIGINT) AS game_code, c.home_away, c.hometeamcode, c.awayteamcode
  FROM cw w JOIN codes c ON c.season_id = w.season_id AND c.week = w.week AND c.team = w.team_code
),
pm AS (
  SELECT *, coalesce(fga, 0) - coalesce(fgm, 0) AS fgl, coalesce(tpa, 0) - coalesce(tpm, 0) AS tpl,
         coalesce(fta, 0) - coalesce(ftm, 0) AS ftl,
         coalesce(pts, 0) + coalesce(ast, 0) + coalesce(oreb, 0) AS offensive_stats,
         coalesce(reb, 0) + coalesce(stl, 0) + coalesce(blk, 0) + coalesce(blka, 0) + coalesce(dreb, 0)
           + coalesce(fouls_received, 0) AS defensive_stats,
         coalesce(pts, 0) + coalesce(reb, 0) + coalesce(ast, 0) + coalesce(stl, 0) + coalesce(blk, 0)
           + coalesce(fouls_received, 0) AS valuation_plus
  FROM pj
),
pw AS (
  SELECT * EXCLUDE (vm), vm AS valuation_minus, valuation_plus - vm AS valuation FROM (
    SELECT *, coalesce(tov, 0) + coalesce(blka, 0) + coalesce(pf, 0) + fgl + tpl + ftl AS vm FROM pm)
)
"""

PLAYER_WEEKS_BUILD_SQL = "WITH " + PLAYER_WEEKS_SQL + "SELECT * FROM pw"

SCHEMA_CONFORM_SQL = """
SELECT season_id, slug, first_name, last_name, id, position, position_id, team_id, team_code, team_name, week,
       """ + ", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in MEASURES) + """, fetched_at
FROM player_week_stats
"""

PANEL_SLICE_SQL = "WITH " + CURRENT_WEEKS_SQL + "SELECT * FROM cw WHERE week <= 19"

BOX_SCORE_METRICS_SQL = "WITH " + CURRENT_WEEKS_SQL + """
, m AS (
  SELECT season_id, slug, week,
         CAST(coalesce(fga, 0) - coalesce(fgm, 0) AS DOUBLE) AS fgl, CAST(coalesce(tpa, 0) - coalesce(tpm, 0) AS DOUBLE) AS tpl,
         CAST(coalesce(fta, 0) - coalesce(ftm, 0) AS DOUBLE) AS ftl,
         coalesce(pts, 0) + coalesce(reb, 0) + coalesce(ast, 0) + coalesce(stl, 0) + coalesce(blk, 0)
           + coalesce(fouls_received, 0) AS valuation_plus,
         coalesce(pts, 0) + coalesce(ast, 0) + coalesce(oreb, 0) AS offensive_stats,
         coalesce(reb, 0) + coalesce(stl, 0) + coalesce(blk, 0) + coalesce(blka, 0) + coalesce(dreb, 0)
           + coalesce(fouls_received, 0) AS defensive_stats,
         coalesce(tov, 0) + coalesce(blka, 0) + coalesce(pf, 0) AS vm0
  FROM cw
)
SELECT season_id, slug, week, fgl, tpl, ftl, CAST(valuation_plus AS DOUBLE) AS valuation_plus,
       CAST(vm0 + fgl + tpl + ftl AS DOUBLE) AS valuation_minus,
       CAST(valuation_plus - (vm0 + fgl + tpl + ftl) AS DOUBLE) AS valuation,
       CAST(offensive_stats AS DOUBLE) AS offensive_stats, CAST(defensive_stats AS DOUBLE) AS defensive_stats
FROM m
"""

_TOTALS_SQL = """
, tt AS (
  SELECT season_id, game_code, team_code, coalesce(sum(pts), 0) AS team_pts,
         coalesce(sum(valuation), 0) AS team_valuation
  FROM pw GROUP BY 1, 2, 3
),
ttw AS (
  SELECT *, CAST(CASE WHEN team_pts = max(team_pts) OVER (PARTITION BY season_id, game_code) THEN 1 ELSE 0 END AS INT) AS is_winner
  FROM tt
),
th AS (
  SELECT season_id, game_code, team_code, team_valuation,
         lag(team_valuation) OVER (PARTITION BY season_id, team_code ORDER BY game_code) AS team_valuation_lag_1,
         avg(team_valuation) OVER (PARTITION BY season_id, team_code ORDER BY game_code
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS team_valuation_expanding
  FROM tt
)
"""

TEAM_GAME_TOTALS_SQL = "WITH " + PLAYER_WEEKS_SQL + _TOTALS_SQL + "SELECT * FROM ttw"
TEAM_HISTORY_SQL = "WITH " + PLAYER_WEEKS_SQL + _TOTALS_SQL + "SELECT * FROM th"


def _rank_sql(c: str, by: list[str]) -> str:
    keys = ", ".join(["season_id"] + by)
    guard = " AND ".join([f"{c} IS NOT NULL"] + [f"{b} IS NOT NULL" for b in by])
    return (f"CASE WHEN {guard} THEN CAST(rank() OVER (PARTITION BY {keys} ORDER BY {c} DESC NULLS LAST) AS DOUBLE) END")


PEER_RANKS_SQL = "WITH " + PLAYER_WEEKS_SQL + "SELECT season_id, slug, week, " + ", ".join(
    f"{_rank_sql(c, by)} AS {c}_{g}" for c in P.CONTRIB_STATS for g, by in P.RANK_GROUPS.items()
) + " FROM pw"


def _sft_sql(c: str) -> str:
    part = "PARTITION BY season_id, week, team_name, team_code, position"
    return (f"CASE WHEN {c} IS NOT NULL AND position IS NOT NULL THEN exp({c} - max({c}) OVER ({part})) / "
            f"sum(exp({c} - max({c}) OVER ({part}))) OVER ({part}) END")


GROUP_SOFTMAX_SQL = "WITH " + PLAYER_WEEKS_SQL + """
, s AS (SELECT *, """ + ", ".join(
    f"exp({c} - max({c}) OVER (PARTITION BY season_id, week, team_name, team_code, position)) AS e_{c}"
    for c in P.CONTRIB_STATS
) + """ FROM pw)
SELECT season_id, slug, week, """ + ", ".join(
    f"CASE WHEN {c} IS NOT NULL AND position IS NOT NULL THEN e_{c} / sum(e_{c}) OVER "
    f"(PARTITION BY season_id, week, team_name, team_code, position) END AS {c}_sft"
    for c in P.CONTRIB_STATS
) + " FROM s"

GROUP_SHARE_SQL = "WITH " + PLAYER_WEEKS_SQL + "SELECT season_id, slug, week, " + ", ".join(
    f"{c} / nullif(sum({c}) OVER (PARTITION BY season_id, week, team_name, team_code), 0) AS {c}_share"
    for c in P.CONTRIB_STATS
) + " FROM pw"

_PW = "(PARTITION BY season_id, slug ORDER BY week"

ENTITY_LAGS_SQL = "WITH " + PLAYER_WEEKS_SQL + f"""
SELECT season_id, slug, week, lag(valuation, 1) OVER {_PW}) AS valuation_lag_1,
       lag(valuation, 3) OVER {_PW}) AS valuation_lag_3 FROM pw
"""

EXPANDING_STATS_SQL = "WITH " + PLAYER_WEEKS_SQL + f"""
SELECT season_id, slug, week,
       avg(valuation) OVER {_PW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS valuation_expanding_mean,
       stddev_samp(valuation) OVER {_PW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS valuation_expanding_std
FROM pw
"""

ROLLING_MEAN_PRIOR_SQL = "WITH " + PLAYER_WEEKS_SQL + f"""
SELECT season_id, slug, week,
       CASE WHEN count(valuation) OVER {_PW} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
            THEN avg(valuation) OVER {_PW} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS valuation_roll_3
FROM pw
"""

ROLLING_MEAN_SQL = "WITH " + CURRENT_WEEKS_SQL + f"""
SELECT season_id, slug, week,
       CASE WHEN count(min) OVER {_PW} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
            THEN avg(min) OVER {_PW} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS min_rolling_3
FROM cw
"""

VALUE_FOR_CREDIT_SQL = "WITH " + PLAYER_WEEKS_SQL + """
SELECT season_id, slug, week, valuation, cr, valuation / nullif(cr, 0) AS valuation_per_cr FROM pw
"""


FEATURE_ORDER = ["season_id", "week", "team_name", "position", "slug"]


def sorted_features(spark: SparkSession, root: str, up_to: int = 19) -> DataFrame:
    """The 113-column feature table of weeks up to ``up_to``, sorted by season, week, team, position, player.

    The sort is a range-partitioned global sort, so writing it keeps the
    files in table order without funnelling rows through one task.
    """
    return feature_table(spark, root, up_to).orderBy(*FEATURE_ORDER)


def write_feature_table(spark: SparkSession, root: str, out_root: str, log_path: str, up_to: int = 19) -> str:
    """Publish the feature table under a new run tag and commit the tag in the log."""
    return runlog.publish(spark, sorted_features(spark, root, up_to), out_root, "features", log_path)


def feature_table_build(spark: SparkSession, root: str, up_to: int = 19) -> DataFrame:
    """Publish the feature table in a new folder, log the run, and return what the log names as latest."""
    run = run_folder(spark, "features")
    write_feature_table(spark, root, run, f"{run}/data_log", up_to)
    return runlog.read_latest(spark, f"{run}/data_log", "features")


def write_conformed(spark: SparkSession, root: str, path: str) -> None:
    """Write the conformed raw player weeks, partitioned by season; a bad cast fails the write."""
    ingest.write_partitioned(P.schema_conform(read_table(spark, root, "player_week_stats")), path)


def write_player_weeks(spark: SparkSession, root: str, path: str) -> None:
    """Write the player-week fact table partitioned by season."""
    ingest.write_partitioned(build_player_weeks(spark, root, gather=True), path, gathered=True)

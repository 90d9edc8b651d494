"""Games, team games and league tables.

Every operator works on all competition seasons at once: ``season_id`` leads
every join, group and window key, so seasons never mix and each season (and
each team within it) is an independent unit of parallel work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlab.functions.scoring import game_date, margin_points, rate

STREAKS = (1, 3, 5)

STANDING_COUNTS = [
    "CoachScore", "GamesPlayed", "Won", "Lost", "PointsDiff", "PointsPlus", "PointsMinus",
    "HomeGames", "HomeWins", "HomeLosses",
]
AWAY_COUNTS = ["AwayGames", "AwayWins", "AwayLosses"]


def games_tidy(games: DataFrame) -> DataFrame:
    """Current games with a calendar ``Date`` and the match day ``Turn``.

    ``Turn`` is the dense rank of the date among the games of the same
    (season_id, Round); a null date gets no rank.  A round of a large open
    season can hold very many games, so the rank is taken over the round's
    distinct dates and joined back, never over the games themselves.
    """
    dated = games.withColumn("Date", game_date(F.col("DateTime")))
    days = dated.where(F.col("Date").isNotNull()).select("season_id", "Round", "Date").distinct()
    w = Window.partitionBy("season_id", "Round").orderBy("Date")
    turns = days.withColumn("Turn", F.dense_rank().over(w).cast("int"))
    return dated.join(turns, ["season_id", "Round", "Date"], "left").select(
        "season_id", "Season", "Gamecode", "Round", "DateTime", "PhaseDesc",
        "HomeTeamName", "HomeTeamCode", "HomeTeamScore", "AwayTeamName", "AwayTeamCode", "AwayTeamScore",
        "Date", "Turn",
    )


def game_codes(games: DataFrame, with_codes: bool = False) -> DataFrame:
    """Two rows per game, one per side, with the side as text.

    ``home_away`` is ``HomeTeamCode`` or ``AwayTeamCode``.  With
    ``with_codes`` both team codes of the game are kept on each row, so a
    later join to players needs no second lookup.
    """
    extra = ["HomeTeamCode", "AwayTeamCode"] if with_codes else []
    sides = F.explode(
        F.array(
            F.struct(F.lit("HomeTeamCode").alias("home_away"), F.col("HomeTeamCode").alias("team")),
            F.struct(F.lit("AwayTeamCode").alias("home_away"), F.col("AwayTeamCode").alias("team")),
        )
    ).alias("side")
    return games.select("season_id", "Round", "Gamecode", *extra, sides).select(
        "season_id", "Round", "Gamecode", "side.home_away", "side.team", *extra
    )


def team_games(games: DataFrame) -> DataFrame:
    """One row per team and game: margin, win flag, coach score and venue signs.

    Both sides come from one scan of the games (``inline`` of a two-element
    array), not from a union of two scans.  A tie is a loss (win 0) and gives
    both teams the tie coach score.
    """
    home = F.struct(
        F.col("HomeTeamName").alias("TeamName"),
        F.col("HomeTeamCode").alias("TeamCode"),
        F.col("AwayTeamCode").alias("OppCode"),
        F.col("HomeTeamScore").alias("Score"),
        (F.col("HomeTeamScore") - F.col("AwayTeamScore")).alias("ScoreDiff"),
        F.lit(1).alias("Venue_is_home"),
    )
    away = F.struct(
        F.col("AwayTeamName").alias("TeamName"),
        F.col("AwayTeamCode").alias("TeamCode"),
        F.col("HomeTeamCode").alias("OppCode"),
        F.col("AwayTeamScore").alias("Score"),
        (F.col("AwayTeamScore") - F.col("HomeTeamScore")).alias("ScoreDiff"),
        F.lit(-1).alias("Venue_is_home"),
    )
    long = games.select("season_id", "Round", "Gamecode", F.inline(F.array(home, away)))
    win = F.when(F.col("ScoreDiff") > 0, 1).otherwise(0)
    return long.select(
        "season_id", "Round", "Gamecode", "TeamName", "TeamCode", "OppCode", "Score", "ScoreDiff",
        win.cast("int").alias("TeamWin"),
        margin_points(F.col("ScoreDiff")).cast("int").alias("CoachScore"),
        F.col("Venue_is_home").cast("int").alias("Venue_is_home"),
        (F.col("Venue_is_home") * win).cast("int").alias("VenueWL"),
    )


def _standing_terms() -> dict[str, F.Column]:
    """Per team-game contributions whose sums are the standings counts."""
    home = F.col("Venue_is_home") == 1
    away = F.col("Venue_is_home") == -1
    won = F.col("TeamWin") == 1
    return {
        "CoachScore": F.col("CoachScore"),
        "GamesPlayed": F.lit(1),
        "Won": F.col("TeamWin"),
        "PointsDiff": F.col("ScoreDiff"),
        "PointsPlus": F.when(F.col("ScoreDiff") > 0, F.col("ScoreDiff")).otherwise(0),
        "PointsMinus": F.when(F.col("ScoreDiff") < 0, F.col("ScoreDiff")).otherwise(0),
        "HomeGames": F.when(home, 1).otherwise(0),
        "HomeWins": F.when(home & won, 1).otherwise(0),
        "AwayGames": F.when(away, 1).otherwise(0),
        "AwayWins": F.when(away & won, 1).otherwise(0),
    }


def _rates_and_losses(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("Lost", F.col("GamesPlayed") - F.col("Won"))
        .withColumn("HomeLosses", F.col("HomeGames") - F.col("HomeWins"))
        .withColumn("AwayLosses", F.col("AwayGames") - F.col("AwayWins"))
        .withColumn("HomeWinRate", rate(F.col("HomeWins"), F.col("HomeGames")))
        .withColumn("AwayWinRate", rate(F.col("AwayWins"), F.col("AwayGames")))
        .withColumn("WinRate", rate(F.col("Won"), F.col("GamesPlayed")))
    )


STANDINGS_COLUMNS = [
    "TeamName", "TeamCode", "CoachScore", "GamesPlayed", "Won", "Lost", "PointsDiff", "PointsPlus",
    "PointsMinus", "HomeGames", "HomeWins", "HomeLosses", "HomeWinRate", "AwayGames", "AwayWins",
    "AwayLosses", "AwayWinRate", "WinRate",
]


def _streak_cols(ns: Sequence[int]) -> list[str]:
    return [f"WinsLast{n}Games" for n in ns]


def standings(tgames: DataFrame, ns: Sequence[int] = STREAKS) -> DataFrame:
    """Season standings per (season_id, TeamCode) over all its games.

    Counts are plain sums.  Recent form needs order: each team game is
    numbered from the team's last game backwards by game code (one window,
    partitioned like the aggregation that follows, so no extra shuffle), and
    the last-n win counts are conditional sums guarded by the game count.
    """
    terms = _standing_terms()
    w = Window.partitionBy("season_id", "TeamCode").orderBy(F.col("Gamecode").desc())
    numbered = tgames.select(
        "season_id", "TeamCode", "TeamName", "Gamecode", "TeamWin",
        *[v.alias(f"_t_{k}") for k, v in terms.items()],
        F.row_number().over(w).alias("_back"),
    )
    agg = numbered.groupBy("season_id", "TeamCode").agg(
        *[F.sum(f"_t_{k}").cast("bigint").alias(k) for k in terms],
        F.max_by("TeamName", "Gamecode").alias("TeamName"),
        *[F.sum(F.when(F.col("_back") <= n, F.col("TeamWin")).otherwise(0)).alias(f"_w{n}") for n in ns],
    )
    for n, c in zip(ns, _streak_cols(ns)):
        agg = agg.withColumn(c, F.when(F.col("GamesPlayed") >= n, F.col(f"_w{n}")).otherwise(0).cast("bigint"))
    out = _rates_and_losses(agg)
    return out.select(
        "season_id",
        *[F.col(c).cast("bigint") if c in STANDING_COUNTS + AWAY_COUNTS else F.col(c) for c in STANDINGS_COLUMNS],
        *_streak_cols(ns),
    )


def last_n_wins(tgames: DataFrame, ns: Sequence[int] = STREAKS) -> DataFrame:
    """Wins among each team's last n games by game code; 0 with fewer than n games."""
    w = Window.partitionBy("season_id", "TeamCode").orderBy(F.col("Gamecode").desc())
    ranked = tgames.select("season_id", "TeamCode", "TeamWin", F.row_number().over(w).alias("_back"))
    nlist = F.array(*[F.lit(int(n)) for n in ns])
    per = ranked.groupBy("season_id", "TeamCode").agg(
        F.count(F.lit(1)).alias("games"),
        *[F.sum(F.when(F.col("_back") <= n, F.col("TeamWin")).otherwise(0)).alias(f"_w{i}") for i, n in enumerate(ns)],
    )
    rows = per.select(
        "season_id", "TeamCode", "games",
        F.inline(F.arrays_zip(nlist.alias("n"), F.array(*[F.col(f"_w{i}") for i in range(len(ns))]).alias("w"))),
    )
    return rows.select(
        "season_id", "TeamCode", F.col("n").cast("int").alias("n"), F.col("games").cast("bigint").alias("games"),
        F.when(F.col("games") >= F.col("n"), F.col("w")).otherwise(0).cast("bigint").alias("wins_last_n"),
    )


def round_team_grid(tgames: DataFrame) -> DataFrame:
    """Every observed round x every observed team, within each season only.

    The grid is the requested output shape (one row per round and team);
    the join is an equi-join on ``season_id``, never a cross join of seasons.
    """
    rounds = tgames.select("season_id", "Round").distinct()
    teams = tgames.select("season_id", "TeamCode").distinct()
    return rounds.join(teams, "season_id")


def panel_densify(tgames: DataFrame) -> DataFrame:
    """Round-by-team grid of each season with the team's game that round, or nulls."""
    grid = round_team_grid(tgames)
    played = tgames.select(
        "season_id", "Round", "TeamCode", "Gamecode",
        F.when(F.col("Venue_is_home") == 1, "H").otherwise("A").alias("HomeAway"),
    )
    return grid.join(played, ["season_id", "Round", "TeamCode"], "left").select(
        "season_id", "Round", "TeamCode", "Gamecode", "HomeAway"
    )


RUNNING_COLUMNS = [
    "season_id", "Round", "Gamecode", "HomeAway", "TeamName", "TeamCode", "CoachScore", "GamesPlayed",
    "Won", "Lost", "PointsDiff", "PointsPlus", "PointsMinus", "HomeGames", "HomeWins", "HomeLosses",
    "HomeWinRate", "AwayGames", "AwayWins", "AwayLosses", "AwayWinRate", "WinRate",
]


def running_standings(tgames: DataFrame, ns: Sequence[int] = STREAKS) -> DataFrame:
    """The league table after every observed round of each season.

    One cumulative window pass per team (rounds in order) gives the
    standings as of each game; a team plays at most once per round, so each
    team game is the team's state at that round.  Missing rates and counts
    become 0, the state is placed on the round-by-team grid and carried
    forward over rounds the team missed; rounds before its first game stay
    null.  Recent form uses a bounded frame guarded by the game count, so a
    short history gives 0, not a partial count.
    """
    terms = _standing_terms()
    w = Window.partitionBy("season_id", "TeamCode").orderBy("Round", "Gamecode")
    cum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n_so_far = F.count(F.lit(1)).over(cum)
    state = tgames.select(
        "season_id", "Round", "Gamecode", "TeamName", "TeamCode",
        F.when(F.col("Venue_is_home") == 1, "H").otherwise("A").alias("HomeAway"),
        *[F.sum(v).over(cum).alias(k) for k, v in terms.items()],
        *[
            F.when(n_so_far >= n, F.sum("TeamWin").over(w.rowsBetween(-(n - 1), Window.currentRow))).otherwise(0).alias(c)
            for n, c in zip(ns, _streak_cols(ns))
        ],
    )
    state = _rates_and_losses(state)
    state = state.fillna(0, subset=["HomeWinRate", "AwayWinRate", "WinRate"])
    value_cols = RUNNING_COLUMNS[2:] + _streak_cols(ns)
    value_cols = [c for c in value_cols if c != "TeamCode"]
    packed = state.select("season_id", "Round", "TeamCode", F.struct(*value_cols).alias("_s"))
    grid = round_team_grid(tgames)
    dense = grid.join(packed, ["season_id", "Round", "TeamCode"], "left")
    fill = Window.partitionBy("season_id", "TeamCode").orderBy("Round").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    dense = dense.withColumn("_s", F.last("_s", ignorenulls=True).over(fill))
    counts = set(terms) | {"Lost", "HomeLosses", "AwayLosses"} | set(_streak_cols(ns))
    cols = []
    for c in RUNNING_COLUMNS + _streak_cols(ns):
        if c in ("season_id", "Round", "TeamCode"):
            cols.append(F.col(c))
        elif c == "Gamecode":
            cols.append(F.col("_s.Gamecode").cast("bigint").alias(c))
        elif c in counts:
            cols.append(F.col(f"_s.{c}").cast("bigint").alias(c))
        else:
            cols.append(F.col(f"_s.{c}").alias(c))
    return dense.select(*cols)


PRIOR_FIELDS = {
    "won": "Won",
    "win_rate": "WinRate",
    "last1": "WinsLast1Games",
    "last3": "WinsLast3Games",
    "last5": "WinsLast5Games",
}


def prior_standings(games: DataFrame, running: DataFrame) -> DataFrame:
    """Each game with both teams' running standings as of the previous round.

    An equi-join on ``Round - 1`` is a point-in-time lookup that can never
    see the game's own round or later.  A missing row or value gives 0.
    """
    prev = running.select(
        "season_id", (F.col("Round") + 1).alias("Round"), "TeamCode",
        "Won", "WinRate", "HomeWinRate", "AwayWinRate", "WinsLast1Games", "WinsLast3Games", "WinsLast5Games",
    )

    def side(prefix: str, code: str, venue_rate: str) -> DataFrame:
        return prev.select(
            "season_id", "Round", F.col("TeamCode").alias(code),
            *[F.col(src).alias(f"{prefix}_{dst}") for dst, src in PRIOR_FIELDS.items()],
            F.col(venue_rate).alias(f"{prefix}_venue_win_rate"),
        )

    g = games.select("season_id", "Gamecode", "Round", "HomeTeamCode", "AwayTeamCode")
    g = g.join(side("home", "HomeTeamCode", "HomeWinRate"), ["season_id", "Round", "HomeTeamCode"], "left")
    g = g.join(side("away", "AwayTeamCode", "AwayWinRate"), ["season_id", "Round", "AwayTeamCode"], "left")
    out = ["season_id", "Gamecode", "Round", "HomeTeamCode", "AwayTeamCode"]
    for prefix in ("home", "away"):
        for name in ("won", "win_rate", "venue_win_rate", "last1", "last3", "last5"):
            col = F.col(f"{prefix}_{name}")
            if "rate" in name:
                out.append(F.coalesce(col, F.lit(0.0)).cast("double").alias(f"{prefix}_{name}"))
            else:
                out.append(F.coalesce(col, F.lit(0)).cast("bigint").alias(f"{prefix}_{name}"))
    return g.select(*out)


def league_table_ranked(table: DataFrame, competitions: DataFrame) -> DataFrame:
    """Final table with a unique position per season: wins, then margin, then code."""
    w = Window.partitionBy("season_id").orderBy(F.col("Won").desc(), F.col("PointsDiff").desc(), F.col("TeamCode"))
    comp = competitions.select("season_id", "league_code", "season")
    return table.join(comp, "season_id", "left").select(
        "season_id", "league_code", "season", "TeamCode",
        F.row_number().over(w).cast("int").alias("position"),
        "Won", "PointsDiff", "WinRate",
    )

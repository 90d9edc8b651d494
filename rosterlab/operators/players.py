"""The player-week fact table and the per-player and per-team measures on it.

Player windows are partitioned by (season_id, slug) and ordered by week;
group windows by (season_id, week, ...).  Frames are row based, so lags and
rolling means count appearances, not calendar weeks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlab.functions.scoring import box_score_columns, safe_ratio
from rosterlab.operators.league import game_codes
from rosterlab.session import stored
from rosterlab.sources.tables import MEASURES, TOTALS

ID_COLUMNS = [
    "season_id", "slug", "first_name", "last_name", "id", "position", "position_id",
    "team_id", "team_code", "team_name", "week",
]
REQUIRED_COLUMNS = ID_COLUMNS + MEASURES + TOTALS + ["gp", "fetched_at"]
DROPPED_COLUMNS = ["gp"] + TOTALS
METRIC_COLUMNS = [
    "fgl", "tpl", "ftl", "offensive_stats", "defensive_stats", "valuation_plus", "valuation_minus", "valuation",
]
GAME_COLUMNS = ["game_code", "home_away", "hometeamcode", "awayteamcode"]
PLAYER_WEEK_COLUMNS = ID_COLUMNS + MEASURES + GAME_COLUMNS + METRIC_COLUMNS

PLAYER = ["season_id", "slug"]
KEY = ["season_id", "slug", "week"]


def player_window() -> Window:
    return Window.partitionBy(*PLAYER).orderBy("week")


def check_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> None:
    """Raise when a required column is missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")


def schema_conform(stats: DataFrame) -> DataFrame:
    """Conform raw player weeks: measures cast to double, bookkeeping columns dropped.

    The casts are ANSI casts, so a value that cannot be cast fails the job
    instead of silently becoming null.
    """
    check_columns(stats)
    return stats.select(
        *[F.col(c) for c in ID_COLUMNS],
        *[F.col(m).cast("double").alias(m) for m in MEASURES],
        "fetched_at",
    )


def conform_with_quarantine(stats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conformed rows, and the quarantined rows holding a value that cannot be cast.

    ``try_cast`` turns a bad value into null; a row is quarantined when a
    cast gave null for a value that was not null.  The quarantine keeps the
    raw row as landed, with the names of the offending columns.
    """
    check_columns(stats)
    casts = {m: F.col(m).try_cast("double") for m in MEASURES}
    bad = F.array_compact(F.array(*[F.when(F.col(m).isNotNull() & c.isNull(), F.lit(m)) for m, c in casts.items()]))
    flagged = stats.withColumn("_bad", bad)
    good = flagged.where(F.size("_bad") == 0).select(
        *[F.col(c) for c in ID_COLUMNS], *[casts[m].alias(m) for m in MEASURES], "fetched_at"
    )
    quarantined = flagged.where(F.size("_bad") > 0).withColumnRenamed("_bad", "bad_columns")
    return good, quarantined


def fill_missing(df: DataFrame, value: float = 0.0, columns: Sequence[str] | None = None) -> DataFrame:
    """Nulls (and NaN) in numeric columns become ``value``; text columns keep their nulls."""
    return df.na.fill(value, subset=list(columns) if columns is not None else None)


def box_score_metrics(weeks: DataFrame) -> DataFrame:
    """Per player week: misses, valuation halves, valuation and totals."""
    cols = box_score_columns()
    return weeks.select(*KEY, *[cols[c].alias(c) for c in METRIC_COLUMNS[:3]],
                        *[cols[c].alias(c) for c in ("valuation_plus", "valuation_minus", "valuation",
                                                      "offensive_stats", "defensive_stats")])


def player_weeks_build(weeks: DataFrame, games: DataFrame, gather: bool = False) -> DataFrame:
    """Current player weeks joined to their team's game that week.

    Games are unpivoted to one row per (season_id, Round, team), which is
    unique, so the join is a plain equi-join that can neither duplicate nor
    fan out player rows; weeks without a game are dropped.  With ``gather``, the
    rows of a season lie in few tasks, ready to be written.  They are moved as
    landed, and the casts and metrics that widen them come last.
    """
    codes = game_codes(games, with_codes=True).select(
        "season_id",
        F.col("Round").alias("week"),
        F.col("team").alias("team_code"),
        F.col("Gamecode").cast("bigint").alias("game_code"),
        F.when(F.col("home_away") == "HomeTeamCode", "H").otherwise("A").alias("home_away"),
        F.col("HomeTeamCode").alias("hometeamcode"),
        F.col("AwayTeamCode").alias("awayteamcode"),
    )
    joined = weeks.select(*ID_COLUMNS, *MEASURES).join(codes, ["season_id", "week", "team_code"], "inner")
    if gather:
        joined = joined.hint("rebalance", "season_id")
    conformed = joined.select(*ID_COLUMNS, *[F.col(m).cast("double").alias(m) for m in MEASURES], *GAME_COLUMNS)
    metrics = box_score_columns()
    return conformed.select(*ID_COLUMNS, *MEASURES, *GAME_COLUMNS, *[metrics[c].alias(c) for c in METRIC_COLUMNS])


def team_game_totals(pw: DataFrame) -> DataFrame:
    """Summed player points and valuation per game and team, with a winner flag.

    The flag compares the two teams' summed player points (equal sums give
    both teams 1); it does not read the report's scores.
    """
    totals = pw.groupBy("season_id", "game_code", "team_code").agg(
        F.coalesce(F.sum("pts"), F.lit(0.0)).alias("team_pts"),
        F.coalesce(F.sum("valuation"), F.lit(0.0)).alias("team_valuation"),
    )
    w = Window.partitionBy("season_id", "game_code")
    return totals.withColumn(
        "is_winner", F.when(F.col("team_pts") == F.max("team_pts").over(w), 1).otherwise(0).cast("int")
    )


def team_history(totals: DataFrame) -> DataFrame:
    """Team valuation in its previous game and the mean over all earlier games."""
    w = Window.partitionBy("season_id", "team_code").orderBy("game_code")
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        "season_id", "game_code", "team_code", "team_valuation",
        F.lag("team_valuation", 1).over(w).alias("team_valuation_lag_1"),
        F.avg("team_valuation").over(prior).alias("team_valuation_expanding"),
    )


# Peer groups for same-week ranks: name suffix and partition columns.
RANK_GROUPS = {
    "rank_week_pos_team": ["week", "position", "team_name"],
    "rank_week_team": ["week", "team_name"],
    "rank_week_pos": ["week", "position"],
    "rank_week": ["week"],
}
CONTRIB_STATS = ["plus_minus", "valuation", "min"]


def desc_rank(value: Column, by: Sequence[str]) -> Column:
    """1 + the number of non-null values in the group strictly greater than this one.

    Ties share the lowest rank; a null value (or a null group key) gets a
    null rank and is never counted.
    """
    w = Window.partitionBy("season_id", *by).orderBy(value.desc_nulls_last())
    ok = value.isNotNull()
    for c in by:
        ok = ok & F.col(c).isNotNull()
    return F.when(ok, F.rank().over(w)).cast("double")


# Groups whose size is bounded by a team's roster are always ranked with a
# window; week-wide groups only up to ``WEEK_ROWS`` rows a week.  The weeks of a
# huge season are ranked from value counts instead (see ``with_peer_ranks``).
TEAM_RANK_GROUPS = ("rank_week_pos_team", "rank_week_team")
WEEK = ["season_id", "week"]
WEEK_ROWS = 100_000


def peer_rank_columns(cols: Sequence[str] = CONTRIB_STATS) -> dict[str, Column]:
    return {f"{c}_{name}": desc_rank(F.col(c), by) for c in cols for name, by in RANK_GROUPS.items()}


def with_count_rank(df: DataFrame, value: str, by: Sequence[str], name: str) -> DataFrame:
    """Adds ``name`` = 1 + the number of non-null values in the group greater than this row's.

    Rows are first counted per (group, value), a running sum over the
    group's distinct values (largest first) gives each value's rank, and the
    ranks are joined back.  No task ever sorts a whole group's rows, only its
    distinct values.  A null value or group key gets a null rank.
    """
    grp = ["season_id", *by]
    ok = F.col(value).isNotNull()
    for c in by:
        ok = ok & F.col(c).isNotNull()
    counts = df.where(ok).groupBy(*grp, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(*grp).orderBy(F.col("_v").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        *[F.col(g).alias(f"_k_{g}") for g in grp], "_v",
        (F.lit(1) + F.coalesce(F.sum("_n").over(above), F.lit(0))).cast("double").alias(name),
    )
    cond = [df[g] == ranks[f"_k_{g}"] for g in grp] + [df[value] == ranks["_v"]]
    return df.join(ranks, cond, "left").drop(*[f"_k_{g}" for g in grp], "_v")


def with_peer_ranks(df: DataFrame, cols: Sequence[str] = CONTRIB_STATS, others: Sequence[Column] = (),
                    week_rows: int = WEEK_ROWS) -> DataFrame:
    """All twelve peer ranks, and ``others``: further columns that only look at a player's team in that week.

    A week is dealt to one task, which takes all windows from a single shuffle.
    Weeks of more than ``week_rows`` rows are spread over tasks by team and
    value.  The input is read several times, so it is first written once to the
    checkpoint folder (pass a narrow frame: the key, the group columns and the
    ranked statistics).
    """
    df = stored(df)
    large = stored(df.groupBy(*WEEK).count().where(F.col("count") > week_rows).select(*WEEK))
    ranks = peer_rank_columns(cols)

    def whole(rows: DataFrame) -> DataFrame:
        return rows.repartition(*WEEK).select("*", *[c.alias(n) for n, c in ranks.items()], *others)

    if large.isEmpty():
        return whole(df)
    spread = df.join(large, WEEK, "left_semi").select(
        "*", *[ranks[f"{c}_{g}"].alias(f"{c}_{g}") for c in cols for g in TEAM_RANK_GROUPS], *others)
    for c in cols:
        for g, by in RANK_GROUPS.items():
            if g not in TEAM_RANK_GROUPS:
                spread = with_count_rank(spread, c, by, f"{c}_{g}")
    return whole(df.join(large, WEEK, "left_anti")).unionByName(spread)


SOFTMAX_GROUP = ["season_id", "week", "team_name", "team_code", "position"]
SHARE_GROUP = ["season_id", "week", "team_name", "team_code"]


def group_softmax(value: Column, by: Sequence[str] = SOFTMAX_GROUP) -> Column:
    """exp(x - max) / sum(exp(v - max)) over the group's non-null values.

    Subtracting the group maximum keeps large values from overflowing.
    """
    w = Window.partitionBy(*by)
    shifted = F.exp(value - F.max(value).over(w))
    ok = value.isNotNull()
    for c in by:
        ok = ok & F.col(c).isNotNull()
    return F.when(ok, shifted / F.sum(shifted).over(w))


def group_share(value: Column, by: Sequence[str] = SHARE_GROUP) -> Column:
    """x / (sum of the group's non-null values); null for a zero total."""
    w = Window.partitionBy(*by)
    return safe_ratio(value, F.sum(value).over(w))


def lag_n(value: Column, n: int) -> Column:
    return F.lag(value, n).over(player_window())


def expanding_mean(value: Column) -> Column:
    return F.avg(value).over(player_window().rowsBetween(Window.unboundedPreceding, -1))


def expanding_std(value: Column) -> Column:
    return F.stddev_samp(value).over(player_window().rowsBetween(Window.unboundedPreceding, -1))


def rolling_mean_prior(value: Column, n: int = 3) -> Column:
    """Mean of the n previous appearances; null unless all n exist and are non-null."""
    frame = player_window().rowsBetween(-n, -1)
    return F.when(F.count(value).over(frame) == n, F.avg(value).over(frame))


def rolling_mean(value: Column, n: int = 3) -> Column:
    """Mean of the current and n - 1 previous appearances, with no partial windows."""
    frame = player_window().rowsBetween(-(n - 1), Window.currentRow)
    return F.when(F.count(value).over(frame) == n, F.avg(value).over(frame))


def value_for_credit(pw: DataFrame) -> DataFrame:
    return pw.select(*KEY, "valuation", "cr", safe_ratio(F.col("valuation"), F.col("cr")).alias("valuation_per_cr"))

"""Exploration tables: cohorts, top players and statistics, averages, tiers and overviews.

These are the tables behind position reviews and charts.  Every ranking is
taken over aggregated rows (one per player or statistic), and every top-k is
a ``row_number`` filter that Spark turns into a per-partition group limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The thirteen box-score counts compared in reviews and trend charts.
REVIEW_STATS = ["fgm", "tpm", "ftm", "ast", "reb", "stl", "blk", "blka", "oreb", "dreb", "tov", "pf", "fouls_received"]
TIERS = ("low", "medium", "high")


def top_entities(pw: DataFrame, metric: str = "min", k: int = 20, by: Sequence[str] = ("season_id", "position"),
                 entity: str = "slug") -> DataFrame:
    """The k entities with the greatest mean ``metric`` per group, ties by entity."""
    by = list(by)
    means = pw.where(F.col("position").isNotNull()).groupBy(*by, entity).agg(F.avg(metric).alias(f"mean_{metric}"))
    means = means.where(F.col(f"mean_{metric}").isNotNull())
    w = Window.partitionBy(*by).orderBy(F.col(f"mean_{metric}").desc(), F.col(entity))
    return means.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def stat_means_long(df: DataFrame, by: Sequence[str], stats: Sequence[str] = REVIEW_STATS) -> DataFrame:
    """Mean of each statistic per group, one row per (group, stat)."""
    by = list(by)
    wide = df.groupBy(*by).agg(*[F.avg(s).alias(s) for s in stats])
    return wide.unpivot(by, list(stats), "stat", "value")


def top_stats(means: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """The k statistics with the greatest value per group, ties by name; null values never chosen."""
    w = Window.partitionBy(*by).orderBy(F.col("value").desc(), F.col("stat"))
    ranked = means.where(F.col("value").isNotNull()).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)


def top_metrics(pw: DataFrame, k: int = 5, stats: Sequence[str] = REVIEW_STATS) -> DataFrame:
    by = ["season_id", "position"]
    return top_stats(stat_means_long(pw.where(F.col("position").isNotNull()), by, stats), by, k)


def cohort_filter(pw: DataFrame, members: DataFrame, keys: Sequence[str] = ("season_id", "position", "slug")) -> DataFrame:
    """All rows whose key is in ``members`` (a semi-join: no duplication, no member columns)."""
    return pw.join(members.select(*keys), list(keys), "left_semi")


def tier_of(value: Column, e1: Column, e2: Column, places: int = 9) -> Column:
    """'low' up to e1, 'medium' up to e2, else 'high', comparing values rounded to ``places``."""
    v, a, b = F.round(value, places), F.round(e1, places), F.round(e2, places)
    return F.when(v <= a, F.lit(TIERS[0])).when(v <= b, F.lit(TIERS[1])).otherwise(F.lit(TIERS[2]))


def exact_quantiles(df: DataFrame, col: str, by: Sequence[str], probs: Sequence[float],
                    accuracy: int = 10_000) -> DataFrame:
    """Exact quantiles of ``col`` per group (linear interpolation between order statistics).

    Returns the group columns and ``q0, q1, ...``.  An exact percentile sorts
    a whole group in one task, which is fine for a group of at most
    ``2 * accuracy`` values.  For a larger group an approximate sketch (rank
    error at most n / accuracy) brackets each wanted order statistic, an
    exact count places the bracket, and only the few rows inside the bracket
    are ranked.
    """
    by = list(by)
    k = len(probs)
    vals = df.where(F.col(col).isNotNull()).select(*by, F.col(col).cast("double").alias("_x"))
    margin = 2.0 / accuracy
    sketch = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_x", [max(p - margin, 0.0) for p in probs], accuracy).alias("_lo"),
        F.percentile_approx("_x", [min(p + margin, 1.0) for p in probs], accuracy).alias("_hi"),
    )
    large = F.col("_n") > 2 * accuracy
    small = vals.join(sketch.where(~large).select(*by), by, "left_semi").groupBy(*by).agg(
        F.percentile("_x", list(probs)).alias("_q")
    ).select(*by, *[F.col("_q")[i].alias(f"q{i}") for i in range(k)])
    wanted = sketch.where(large).select(
        *by, "_n", F.inline(F.arrays_zip(F.sequence(F.lit(0), F.lit(k - 1)).alias("qi"),
                                         F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                                         F.col("_lo").alias("lo"), F.col("_hi").alias("hi"))),
    ).withColumn("h", (F.col("_n") - 1) * F.col("p"))
    x = vals.join(wanted, by)
    below = x.groupBy(*by, "qi").agg(F.sum(F.when(F.col("_x") < F.col("lo"), 1).otherwise(0)).alias("_below"))
    inside = x.where((F.col("_x") >= F.col("lo")) & (F.col("_x") <= F.col("hi")))
    w = Window.partitionBy(*by, "qi").orderBy("_x")
    ranked = inside.join(below, [*by, "qi"]).withColumn("_r", F.col("_below") + F.row_number().over(w) - 1)
    lo_r, hi_r = F.floor(F.col("h")), F.ceil(F.col("h"))
    picks = ranked.where((F.col("_r") == lo_r) | (F.col("_r") == hi_r)).groupBy(*by, "qi").agg(
        F.first("h").alias("h"),
        F.max(F.when(F.col("_r") == lo_r, F.col("_x"))).alias("a"),
        F.max(F.when(F.col("_r") == hi_r, F.col("_x"))).alias("b"),
    )
    value = F.col("a") + (F.col("h") - F.floor(F.col("h"))) * (F.col("b") - F.col("a"))
    big = picks.select(*by, "qi", value.alias("v")).groupBy(*by).pivot("qi", list(range(k))).agg(
        F.first("v")).select(*by, *[F.col(str(i)).alias(f"q{i}") for i in range(k)])
    return small.unionByName(big)


def quantile_tiers(values: DataFrame, col: str, by: Sequence[str], small_groups: bool = False) -> DataFrame:
    """Tercile tier of ``col`` within each group, edges by exact linear interpolation.

    With ``small_groups`` (every group known to be small, such as a top-k
    cohort) the edges come from one plain ``percentile`` aggregate.
    """
    by = list(by)
    if small_groups:
        edges = values.groupBy(*by).agg(F.percentile(col, [1 / 3, 2 / 3]).alias("_e")).select(
            *by, F.col("_e")[0].alias("q0"), F.col("_e")[1].alias("q1"))
    else:
        edges = exact_quantiles(values, col, by, [1 / 3, 2 / 3])
    return values.join(edges, by).withColumn("tier", tier_of(F.col(col), F.col("q0"), F.col("q1"))).drop("q0", "q1")


def player_mean_price(pw: DataFrame) -> DataFrame:
    return pw.groupBy("season_id", "slug").agg(F.avg("cr").alias("avg_cr")).where(F.col("avg_cr").isNotNull())


def box_figures(long: DataFrame, by: Sequence[str]) -> DataFrame:
    """Quartiles (linear interpolation) and 1.5 IQR whiskers of ``value`` per group."""
    by = list(by)
    q = long.where(F.col("value").isNotNull()).groupBy(*by).agg(
        F.percentile("value", [0.25, 0.5, 0.75]).alias("_q")
    ).select(*by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    whiskers = long.join(q, by).groupBy(*by).agg(
        F.min(F.when(F.col("value") >= F.col("q1") - 1.5 * iqr, F.col("value"))).alias("whisker_lo"),
        F.max(F.when(F.col("value") <= F.col("q3") + 1.5 * iqr, F.col("value"))).alias("whisker_hi"),
    )
    return q.join(whiskers, by)


def cohort_box_stats(pw: DataFrame, position: str = "G", tier: str = "high", presence: int = 20,
                     max_players: int = 8, n_stats: int = 5, stats: Sequence[str] = REVIEW_STATS) -> DataFrame:
    """Box-plot figures of the top statistics of one price tier of a position's regulars."""
    members = top_entities(pw, "min", presence).where(F.col("position") == position)
    rows = cohort_filter(pw, members)
    prices = rows.groupBy("season_id", "slug").agg(F.avg("cr").alias("avg_cr")).where(F.col("avg_cr").isNotNull())
    # The cohort holds at most ``presence`` players per season, so plain percentiles suffice.
    tiered = quantile_tiers(prices, "avg_cr", ["season_id"], small_groups=True).where(F.col("tier") == tier)
    w = Window.partitionBy("season_id").orderBy(F.col("avg_cr").desc(), F.col("slug"))
    chosen = tiered.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_players).select("season_id", "slug")
    cohort = rows.join(chosen, ["season_id", "slug"], "left_semi")
    picked = top_stats(stat_means_long(cohort, ["season_id"], stats), ["season_id"], n_stats).select("season_id", "stat")
    long = cohort.select("season_id", "slug", *stats).unpivot(["season_id", "slug"], list(stats), "stat", "value")
    long = long.join(picked, ["season_id", "stat"], "left_semi")
    return box_figures(long, ["season_id", "slug", "stat"]).select(
        "season_id", "slug", "stat", "q1", "median", "q3", "whisker_lo", "whisker_hi"
    )


def player_trends(pw: DataFrame, k: int = 3, stats: Sequence[str] = REVIEW_STATS) -> DataFrame:
    """Weekly valuation, price and each player's own k largest statistics, as long rows."""
    key = ["season_id", "slug"]
    own = top_stats(stat_means_long(pw, key, stats), key, k).select(*key, "stat")
    long = pw.select(*key, "week", F.col("valuation").cast("double"), F.col("cr").cast("double"),
                     *[F.col(s).cast("double") for s in stats])
    long = long.unpivot([*key, "week"], ["valuation", "cr", *stats], "variable", "value")
    base = long.where(F.col("variable").isin("valuation", "cr"))
    mine = long.join(own.withColumnRenamed("stat", "variable"), [*key, "variable"], "left_semi")
    return base.unionByName(mine)


def player_averages(pw: DataFrame, by: Sequence[str] = ("season_id", "position")) -> DataFrame:
    """Appearances, minutes, price, valuation and plus-minus per group; nulls become 0."""
    by = list(by)
    agg = pw.where(F.col("position").isNotNull()).groupBy(*by).agg(
        F.count("min").alias("games"),
        F.avg("min").alias("mins_avg"),
        F.sum("min").alias("mins_ttl"),
        F.avg("cr").alias("cr"),
        F.avg("valuation").alias("valuation_mean"),
        F.stddev_samp("valuation").alias("valuation_std"),
        F.avg("plus_minus").alias("plus_minus_avg"),
        F.stddev_samp("plus_minus").alias("plus_minus_std"),
    )
    agg = agg.withColumn("value_for_credit", F.try_divide(F.col("valuation_mean"), F.col("cr")))
    cols = ["mins_avg", "mins_ttl", "cr", "valuation_mean", "valuation_std", "plus_minus_avg", "plus_minus_std",
            "value_for_credit"]
    return agg.select(
        *by, F.col("games").cast("bigint"),
        *[F.coalesce(F.when(~F.isnan(F.col(c)), F.col(c)), F.lit(0.0)).alias(c) for c in cols],
    )


TEAM_MEANS = ["cr", "pts", "ast", "reb", "stl", "blk", "blka", "oreb", "dreb", "tov", "pf", "fouls_received"]


def team_averages(pw: DataFrame) -> DataFrame:
    """Per team and position: means, the sample std of plus-minus and shooting ratios of means."""
    by = ["season_id", "team_name", "position"]
    agg = pw.where(F.col("position").isNotNull()).groupBy(*by).agg(
        *[F.avg(c).alias(c) for c in TEAM_MEANS],
        F.stddev_samp("plus_minus").alias("plus_minus"),
        F.avg("valuation").alias("valuation"),
        *[F.avg(c).alias(f"_{c}") for c in ("fgm", "fga", "tpm", "tpa", "ftm", "fta")],
    )

    def ratio(a: str, b: str) -> Column:
        return F.when(F.col(f"_{b}") != 0, F.col(f"_{a}") / F.col(f"_{b}"))

    return agg.select(
        *by, *TEAM_MEANS, F.when(~F.isnan("plus_minus"), F.col("plus_minus")).alias("plus_minus"), "valuation",
        ratio("fgm", "fga").alias("fgp"), ratio("tpm", "tpa").alias("tpp"), ratio("ftm", "fta").alias("ftp"),
    )


def dense_ids(pw: DataFrame) -> DataFrame:
    """Zero-based sorted ids of teams and of (week, position) groups within each season.

    Ids are ranked over the distinct keys (a small table), then joined back.
    """
    teams = pw.select("season_id", "team_code").distinct()
    teams = teams.withColumn(
        "team_idx", (F.dense_rank().over(Window.partitionBy("season_id").orderBy("team_code")) - 1).cast("int")
    )
    groups = pw.where(F.col("position").isNotNull()).select("season_id", "week", "position").distinct()
    groups = groups.withColumn(
        "group_idx",
        (F.dense_rank().over(Window.partitionBy("season_id").orderBy("week", "position")) - 1).cast("int"),
    )
    out = pw.select("season_id", "slug", "week", "team_code", "position")
    out = out.join(teams, ["season_id", "team_code"], "left").join(groups, ["season_id", "week", "position"], "left")
    return out.select("season_id", "slug", "week", "team_idx", "group_idx")


def holdout_side(keys: Sequence[str], seed: int = 42, test: float = 0.2) -> Column:
    """'test' or 'train' from a 64-bit hash of the key and the seed alone."""
    h = F.xxhash64(*[F.col(k) for k in keys], F.lit(seed))
    u = F.pmod(h, F.lit(1_000_000_007)).cast("double") / F.lit(1_000_000_007.0)
    return F.when(u < F.lit(test), F.lit("test")).otherwise(F.lit("train"))


def holdout_split(pw: DataFrame, seed: int = 42, test: float = 0.2) -> DataFrame:
    """Seeded split of player weeks with the size of each (season, week, position) group per side."""
    sided = pw.select("season_id", "slug", "week", "position", holdout_side(["season_id", "slug", "week"], seed, test).alias("side"))
    grp = ["season_id", "week", "position"]
    sizes = sided.groupBy(*grp).agg(
        F.sum(F.when(F.col("side") == "train", 1).otherwise(0)).cast("bigint").alias("n_group_train"),
        F.sum(F.when(F.col("side") == "test", 1).otherwise(0)).cast("bigint").alias("n_group_test"),
    ).withColumnsRenamed({c: f"_{c}" for c in grp})
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in grp))  # rows without a position are a group too
    return sided.join(sizes, same, "left").select(
        *sided.columns, "n_group_train", "n_group_test"
    )


def approx_quantiles(pw: DataFrame, col: str = "valuation", probs: Sequence[float] = (0.25, 0.5, 0.75),
                     accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles per season and position (rank error about 1/accuracy)."""
    agg = pw.where(F.col("position").isNotNull() & F.col(col).isNotNull()).groupBy("season_id", "position").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(col, list(probs), accuracy).alias("_q")
    )
    names = [f"q{int(round(p * 100))}" for p in probs]
    return agg.select("season_id", "position", "n", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def approx_distinct(stats: DataFrame, competitions: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct players and teams per league and season (HyperLogLog++)."""
    comp = competitions.select("season_id", "league_code", "season")
    return stats.select("season_id", "slug", "team_code").join(comp, "season_id").groupBy("league_code", "season").agg(
        F.approx_count_distinct("slug", rsd).alias("players"),
        F.approx_count_distinct("team_code", rsd).alias("teams"),
    )


def season_overview(competitions: DataFrame, games: DataFrame, pw: DataFrame, table: DataFrame,
                    min_weeks: int = 5) -> DataFrame:
    """One line per competition season: volume, table leader and best player by mean valuation."""
    g = games.select("season_id", "HomeTeamCode", "AwayTeamCode")
    n_games = g.groupBy("season_id").agg(F.count(F.lit(1)).alias("n_games"))
    teams = g.select("season_id", F.explode(F.array("HomeTeamCode", "AwayTeamCode")).alias("t")).groupBy(
        "season_id").agg(F.count_distinct("t").alias("n_teams"))
    players = pw.groupBy("season_id").agg(F.count_distinct("slug").alias("n_players"))
    leader = table.where(F.col("position") == 1).select("season_id", F.col("TeamCode").alias("leader"))
    means = pw.groupBy("season_id", "slug").agg(F.avg("valuation").alias("m"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("season_id").orderBy(F.col("m").desc(), F.col("slug"))
    best = means.where((F.col("n") >= min_weeks) & F.col("m").isNotNull()).withColumn("_r", F.row_number().over(w))
    best = best.where(F.col("_r") == 1).select("season_id", F.col("slug").alias("top_player"), F.col("m").alias("top_value"))
    out = competitions.select("season_id", "league_code", "season", "division")
    for part in (n_games, teams, players, leader, best):
        out = out.join(part, "season_id", "left")
    return out.select(
        "season_id", "league_code", "season", "division",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_games", "n_teams", "n_players")],
        "leader", "top_player", "top_value",
    )


def value_picks(pw: DataFrame, k: int = 5) -> DataFrame:
    """Per season, week and position: the k best expected valuations per credit of price.

    The expectation is the player's mean valuation over earlier appearances
    (known before the week), so the list can guide picks for that week.
    Players with no earlier appearance or no positive price are left out.
    """
    w = Window.partitionBy("season_id", "slug").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    rows = pw.select("season_id", "week", "position", "slug", "cr", F.avg("valuation").over(w).alias("expected"))
    rows = rows.where(F.col("expected").isNotNull() & (F.col("cr") > 0) & F.col("position").isNotNull())
    rows = rows.withColumn("value_per_credit", F.col("expected") / F.col("cr"))
    rank = Window.partitionBy("season_id", "week", "position").orderBy(F.col("value_per_credit").desc(), F.col("slug"))
    return rows.withColumn("rank", F.row_number().over(rank).cast("int")).where(F.col("rank") <= k)


def player_consistency(pw: DataFrame, min_games: int = 5) -> DataFrame:
    """Per season and player: appearances, mean and sample std of valuation, and their ratio.

    The coefficient of variation (std / mean, for a positive mean) tells a
    steady scorer from a streaky one of the same average.
    """
    agg = pw.groupBy("season_id", "slug").agg(
        F.count("valuation").alias("games"), F.avg("valuation").alias("mean"), F.stddev_samp("valuation").alias("std")
    )
    return agg.where(F.col("games") >= min_games).select(
        "season_id", "slug", F.col("games").cast("bigint"), "mean", "std",
        F.when(F.col("mean") > 0, F.col("std") / F.col("mean")).alias("cv"),
    )

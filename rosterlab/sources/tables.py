"""Declared schemas of the landed tables and a reader that enforces them.

Reading with a declared schema (instead of inferring one) keeps every job's
types fixed, lets Spark prune columns at the Parquet scan and makes a missing
or mistyped column an error at plan time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rosterlab.session import size_shuffles

CLUB = T.StructType([T.StructField("name", T.StringType()), T.StructField("code", T.StringType())])
SIDE = T.StructType([T.StructField("club", CLUB), T.StructField("score", T.IntegerType())])

LEAGUES = T.StructType(
    [
        T.StructField("league_code", T.StringType()),
        T.StructField("league_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
    ]
)

COMPETITIONS = T.StructType(
    [
        T.StructField("season_id", T.LongType()),
        T.StructField("league_code", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("division", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("rounds", T.IntegerType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

GAME_REPORTS = T.StructType(
    [
        T.StructField("season_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("gamecode", T.LongType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("utc_date", T.StringType()),
        T.StructField("phase_name", T.StringType()),
        T.StructField("home", SIDE),
        T.StructField("away", SIDE),
        T.StructField("status", T.StringType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

# The 32 box-score measures and ratings of a player week, in their landed order.
MEASURES = [
    "cr", "pdk", "plus", "min", "starter", "plus_minus",
    "pts", "ast", "reb", "oreb", "dreb", "stl", "blk", "blka", "tov", "pf", "fouls_received",
    "fgm", "fga", "fgp", "tpm", "tpa", "tpp", "ftm", "fta", "ftp",
]
TOTALS = ["fgm_tot", "fga_tot", "tpm_tot", "tpa_tot", "ftm_tot", "fta_tot"]

_INT_MEASURES = {"pts", "ast", "reb", "oreb", "dreb", "stl", "tov", "pf", "fgm", "fga", "tpm", "tpa", "ftm", "fta"}

PLAYER_WEEK_STATS = T.StructType(
    [
        T.StructField("season_id", T.LongType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("slug", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("position_id", T.IntegerType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("team_code", T.StringType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("gp", T.IntegerType()),
    ]
    + [T.StructField(m, T.IntegerType() if m in _INT_MEASURES else T.DoubleType()) for m in MEASURES]
    + [T.StructField(t, T.DoubleType()) for t in TOTALS]
    + [T.StructField("fetched_at", T.TimestampType())]
)

STAT_FETCHES = T.StructType(
    [
        T.StructField("season_id", T.LongType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("n_records", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

FORCED_PICKS = T.StructType(
    [
        T.StructField("season_id", T.LongType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("slug", T.StringType()),
        T.StructField("picked_at", T.TimestampType()),
    ]
)

DATA_LOG = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("run_tag", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed", T.BooleanType()),
        T.StructField("row_count", T.LongType()),
    ]
)

SCHEMAS = {
    "leagues": LEAGUES,
    "competitions": COMPETITIONS,
    "game_reports": GAME_REPORTS,
    "player_week_stats": PLAYER_WEEK_STATS,
    "stat_fetches": STAT_FETCHES,
    "forced_picks": FORCED_PICKS,
    "data_log": DATA_LOG,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from ``root`` with its declared schema.

    The columns are checked against the files' own, because a declared column
    that a file lacks would otherwise be read as nulls.  Shuffles are sized for
    the table's row count, which comes from the files' footers.
    """
    path = table_path(root, name)
    landed = spark.read.parquet(path)
    missing = set(SCHEMAS[name].names) - set(landed.columns)
    if missing:
        raise ValueError(f"missing required columns: {sorted(missing)}")
    size_shuffles(spark, landed.count())
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read delimited text with a header, with a declared schema or inferred types."""
    reader = spark.read.option("header", True).option("encoding", "UTF-8")
    return reader.schema(schema).csv(path) if schema is not None else reader.option("inferSchema", True).csv(path)

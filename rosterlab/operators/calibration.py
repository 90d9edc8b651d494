"""Whether a forecast's error band holds: exact quantiles of all earlier weeks' errors, for every week at once.

Errors are counted per week and value bin, so the bin that holds a wanted order
statistic of "all earlier weeks" follows from running sums of small counts.
Only the errors of that bin are then put in order.  No week sorts the errors of
all weeks before it, and no task holds a season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlab.session import stored

#: The quantiles that bound the band, and the value bins between a season's least and greatest error.
EDGES, BINS = (0.1, 0.9), 256

#: An error this close to an edge counts as inside.
CLOSE = 1e-9


def error_bands(errors: DataFrame, edges: tuple[float, float] = EDGES, bins: int = BINS) -> DataFrame:
    """(season_id, week, lo, hi): quantiles of the ``error`` of all rows of earlier weeks, interpolated between order statistics.

    Weeks without earlier errors have no row; null errors don't count.
    """
    errors = errors.where("error is not null").select("season_id", "week", "error")
    season = errors.groupBy("season_id").agg(F.min("error").alias("least"), F.max("error").alias("most"), F.sort_array(F.collect_set("week")).alias("weeks"))
    place = (F.col("error") - F.col("least")) / (F.col("most") - F.col("least")) * bins
    bin_ = F.when(F.col("most") > F.col("least"), F.least(F.floor(place), F.lit(bins - 1))).otherwise(0).cast("int")
    binned = stored(errors.join(season.drop("weeks"), "season_id").select("season_id", "week", "error", bin_.alias("bin")))

    def earlier(week: Column) -> Column:
        return F.aggregate(F.filter("own", lambda o: o["week"] < week), F.lit(0).cast("long"), lambda n, o: n + o["n"])

    counts = binned.groupBy("season_id", "bin", "week").agg(F.count("*").alias("n"))
    counts = counts.groupBy("season_id", "bin").agg(F.collect_list(F.struct("week", "n")).alias("own")).join(season.select("season_id", "weeks"), "season_id")
    counts = counts.select("season_id", "bin", F.inline(F.transform("weeks", lambda t: F.struct(t.alias("for_week"), earlier(t).alias("n"))))).where("n > 0")

    fold = Window.partitionBy("season_id", "for_week")
    counts = counts.withColumn("total", F.sum("n").over(fold)).withColumn("before", F.sum("n").over(fold.orderBy("bin")) - F.col("n"))
    wanted = F.array(*(F.struct(F.lit(2 * i + above).alias("edge"), F.least(F.floor((F.col("total") - 1) * q) + above, F.col("total") - 1).alias("rank"))
                       for i, q in enumerate(edges) for above in (0, 1)))
    here = F.filter(wanted, lambda w: (w["rank"] >= F.col("before")) & (w["rank"] < F.col("before") + F.col("n")))
    places = counts.select("season_id", "for_week", "bin", "total", "before", here.alias("wanted")).where(F.size("wanted") > 0)

    order = Window.partitionBy("season_id", "for_week", "bin").orderBy("error")
    ranked = binned.join(places, ["season_id", "bin"]).where("week < for_week").withColumn("rank", F.col("before") + F.row_number().over(order) - 1)
    found = ranked.select("season_id", "for_week", "total", "error", F.explode(F.filter("wanted", lambda w: w["rank"] == F.col("rank"))).alias("w"))
    value = [F.max(F.when(F.col("w.edge") == i, F.col("error"))) for i in range(4)]
    part = [(F.max("total") - 1) * q - F.floor((F.max("total") - 1) * q) for q in edges]
    return found.groupBy("season_id", F.col("for_week").alias("week")).agg(
        *((value[2 * i] + part[i] * (value[2 * i + 1] - value[2 * i])).alias(name) for i, name in enumerate(("lo", "hi"))))


def forecast_calibration(errors: DataFrame) -> DataFrame:
    """Per season and week: the band from earlier errors and how many of the week's own errors lie inside.

    ``errors`` has season_id, week and error, one row per forecast.  The first
    week has no band, so its lo, hi, inside and coverage are null.
    """
    bands = error_bands(errors)
    inside = F.count_if(F.col("error").between(F.col("lo") - CLOSE, F.col("hi") + CLOSE))
    weeks = errors.join(bands, ["season_id", "week"], "left").groupBy("season_id", "week").agg(
        F.max("lo").alias("lo"), F.max("hi").alias("hi"), F.count("*").alias("n"), inside.alias("found"))
    inside = F.when(F.col("lo").isNotNull(), F.col("found"))
    return weeks.select("season_id", "week", "lo", "hi", "n", inside.alias("inside"), (inside / F.col("n")).alias("coverage"))

"""Repeated runs of consecutive text units, found over a whole corpus with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlab.session import stored

#: A row's identity.  Rows that agree in key and text are one document delivered twice.
DOC = ("doc_id", "text_hash")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def hashed(units: Column, start: Column, size: int | Column, place: Column) -> Column:
    """(place, hash) of the run of ``size`` consecutive units from ``start``.  Two seeds give the hash 128 bits."""
    return let(F.array_join(F.slice(units, start, size), "\n"), lambda run: F.struct(
        place.alias("place"), F.xxhash64(run).alias("h1"), F.xxhash64(size if isinstance(size, Column) else F.lit(size), run).alias("h2")))


def later_repeats(docs: DataFrame, units: Column, size: int) -> DataFrame:
    """Per document, the 1-based positions of units inside a run of ``size`` units that occurred before.

    ``units`` is an array of strings.
    """
    def every(units: Column) -> Column:
        starts = F.when(F.size(units) >= size, F.sequence(F.lit(1), F.size(units) - (size - 1)))
        return F.transform(starts, lambda i: hashed(units, i, size, i))

    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(let(units, every)).alias("r"))
    return covered_later(found, lambda start: F.sequence(start, start + (size - 1)))


def covered_later(found: DataFrame, positions: Callable[[Column], Column]) -> DataFrame:
    """Per document, the ``positions`` of the places whose run occurred before; ``found`` has DOC and the hashed run ``r``.

    Occurrences are ordered by key (null first), then place; the first one
    of each run stays.  Only the first occurrence per run is aggregated, so a
    run shared by a third of the corpus gathers nowhere.  It is stored before the
    join back to the occurrences, which adaptive execution can only then split.
    """
    found = found.select(*DOC, "r.place", "r.h1", "r.h2")
    first = stored(found.groupBy("h1", "h2").agg(F.min(F.struct(*DOC, "place")).alias("first"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"))
    later = found.join(first, ["h1", "h2"]).where(~F.struct(*DOC, "place").eqNullSafe(F.col("first")))
    return (later.groupBy(*DOC).agg(F.collect_set("place").alias("places"))
            .select(*DOC, F.array_distinct(F.flatten(F.transform("places", positions))).alias("covered")))


def with_covered(docs: DataFrame, covered: DataFrame) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with its ``covered`` positions (null if none)."""
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    same = F.col("hash").eqNullSafe(F.col("text_hash")) & F.col("id").eqNullSafe(F.col("doc_id"))
    return rows.join(covered, same, "left").select("doc", "covered")


def without(units: Column, positions: Column, separator: str) -> Column:
    """The units at other than the given 1-based positions, joined."""
    kept = F.array_except(F.sequence(F.lit(1), F.size(units)), positions)
    return F.array_join(F.transform(kept, lambda i: units[i - 1]), separator)

"""Line deduplication by overlapping windows of three lines.

A boilerplate block repeats as consecutive lines, while single lines repeat by
chance.  Every run of three lines is hashed, and each line inside a run that
occurred before, in this or another document, is removed.  Blank lines take no
part: they neither fill a window nor get removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlab.llm.spans import later_repeats, let, with_covered, without

WINDOW = 3


def _with_word(lines: Column) -> Column:
    """1-based numbers of the lines that have a word."""
    return F.filter(F.sequence(F.lit(1), F.size(lines)), lambda i: lines[i - 1].rlike(r"[^\x20\x09-\x0D]"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with its new ``text`` and the removed line numbers as ``removed``.

    The first occurrence by ``doc_id`` (null first) and position stays.  Rows
    that agree in key and text get the same result.  A null text stays null, and
    a text of fewer than three lines with a word cannot lose any.
    """
    lines = F.split("text", "\n")
    full = let(lines, lambda ls: F.transform(_with_word(ls), lambda i: ls[i - 1]))
    rows = with_covered(docs, later_repeats(docs, full, WINDOW))
    lines = F.split("doc.text", "\n")
    rows = rows.withColumn("removed", F.when(F.col("covered").isNotNull(), let(lines, lambda ls: let(
        _with_word(ls), lambda full: F.array_sort(F.transform("covered", lambda c: full[c - 1]))))))
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(
        let(lines, lambda ls: without(ls, F.col("removed"), "\n")))
    return rows.select("doc", text.alias("text"), F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the new text, and ``n_chars`` counted again where that column exists."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return drop_repeated_lines(docs).select([new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated lines, and how many it lost."""
    rows = drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return rows.select("doc.doc_id", "text", F.size("removed").alias("n_removed"), "removed")

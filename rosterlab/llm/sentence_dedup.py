"""Removal of passages that repeat across a corpus, by sliding spans of sentences.

A run of consecutive sentences is a passage if it has enough characters; the
fewer sentences it has, the more characters it needs.  The shortest
passages from and up to every sentence are hashed and looked up among all
documents.  A sentence is removed if any of them that covers it occurred before,
so every repeated passage goes as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from rosterlab.llm.spans import covered_later, hashed, let, with_covered, without

#: Sentences in a passage -> the characters that it must have, breaks between them included, so that chance repeats don't count.
#: A run of ``SPAN`` sentences with fewer grows by further ones.
LEAST_CHARS = {1: 200, 2: 120, 3: 80}
SPAN = max(LEAST_CHARS)

#: After the blank that ends a sentence, or after a line feed; nothing is lost where a text is cut.
CUT = r"(?<=[.!?][\x20\t])|(?<=\n)"


PLACES = ArrayType(StructType([StructField("start", IntegerType()), StructField("size", IntegerType())]))


@F.arrow_udf(PLACES)
def passages(lengths: pa.Array) -> pa.Array:
    """Start (from 1) and size of the shortest passages from and up to every sentence, given the sentences' lengths.

    Beyond or below three sentences a passage neither starts nor ends with a blank one,
    so long stretches of blank lines are not hashed again and again.
    """
    counts = lengths.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    chars = lengths.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(counts)), counts)
    bounds = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
    total, at = np.concatenate(([0], np.cumsum(chars))), np.arange(len(chars))
    needs = [(n, least - (n - 1)) for n, least in LEAST_CHARS.items()]
    ends = np.min([np.maximum(at + n, np.searchsorted(total, total[:-1] + least)) for n, least in needs], axis=0)
    starts = np.max([np.minimum(at + 1 - n, np.searchsorted(total, total[1:] - least, side="right") - 1) for n, least in needs], axis=0)
    onward, back = ends <= bounds[row + 1], starts >= bounds[row]
    both = np.concatenate((at[onward] << 32 | ends[onward], starts[back] << 32 | at[back] + 1))
    start, end = np.divmod(np.unique(both), 1 << 32)
    good = (end - start == SPAN) | (chars[start] > 0) & (chars[end - 1] > 0)
    start, end = start[good], end[good]
    found = pa.StructArray.from_arrays([pa.array((start - bounds[row[start]] + 1).astype(np.int32)), pa.array((end - start).astype(np.int32))],
                                       ["start", "size"])
    offsets = np.concatenate(([0], np.cumsum(np.bincount(row[start], minlength=len(counts)))))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found)


def drop_repeated_sentences(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with its new ``text`` and the removed sentence numbers as ``removed``.

    The first occurrence by ``doc_id`` (null first) and position stays.  Rows
    that agree in key and text get the same result, and a null text stays null.
    """
    units = let(F.split("text", CUT), lambda parts: F.transform(parts, lambda s: F.trim(s, F.lit(" \t\r\n"))))
    cut = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), units.alias("units"))
    cut = cut.withColumn("places", passages(F.transform("units", F.length)))
    found = cut.select("doc_id", "text_hash", F.explode(F.transform(
        "places", lambda p: hashed(F.col("units"), p["start"], p["size"], p))).alias("r"))
    rows = with_covered(docs, covered_later(found, lambda p: F.sequence(p["start"], p["start"] + p["size"] - 1)))
    text = F.when(F.col("covered").isNull(), F.col("doc.text")).otherwise(
        let(F.split("doc.text", CUT), lambda parts: without(parts, F.col("covered"), "")))
    return rows.select("doc", text.alias("text"), F.coalesce(F.array_sort("covered"), F.array().cast("array<int>")).alias("removed"))


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated passages, and how many sentences it lost."""
    rows = drop_repeated_sentences(spark.read.parquet(f"{folder}/documents.parquet"))
    return rows.select("doc.doc_id", "text", F.size("removed").alias("n_removed"), "removed")

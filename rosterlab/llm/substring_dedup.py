"""Exact removal of byte strings that an earlier document already has.

A byte goes if any string of 50 bytes over it also starts in a document with a
smaller key.  Comparing every position would shuffle the corpus many times over,
so positions are grouped first, in passages and in stretches:

1. Passages begin where the text itself says so, so copied text has the same
   ones.  A passage that an earlier document has in full is removed in full,
   and takes no further part: the earlier document has all its strings.
2. The anchor of a 50-byte string is its 24-byte substring of smallest hash;
   equal strings have equal anchors, and neighbouring strings mostly share
   theirs.  A run of strings with one anchor is a stretch.  Anchors that only
   one document still has rule out their stretches, and a stretch that an
   earlier document has in full is removed in full.
3. Single 50-byte strings are compared only where different stretches share an
   anchor, which is at the edges of repeated text.  Only the first document
   with a stretch takes part.  The strings of an anchor meet in one task,
   unless it has very many stretches; those are compared string by string.

What tells shared from unshared travels packed, four bytes each.  Passages,
stretches and the strings of crowded anchors keep one smallest key per string,
so text that a third of all documents share is never gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from rosterlab.llm.filters import GROUP_BYTES, LEAST_GROUPS, bit_filter, in_filter, in_several, slots_for, text_bytes
from rosterlab.llm.text import Block, blocks, mix
from rosterlab.session import stored

LENGTH, ANCHOR = 50, 24

#: Mean number of strings in a passage, and the different stretches from which an anchor is crowded.
PASSAGE, CROWD = 128, 1 << 12

RANGES = "doc_id long, text_hash long, start int, size int"


def strings_of(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Start and row of every 50-byte string that lies within one row."""
    rows = np.repeat(np.arange(len(block)), np.diff(block.offsets))[: max(0, len(block.data) - LENGTH + 1)]
    starts = np.flatnonzero(np.arange(len(rows)) + LENGTH <= block.offsets[1:][rows])
    return starts, rows[starts]


def runs(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of strings begin, and the number of strings of each."""
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(new)))


def content(block: Block, starts: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Hash of the text that ``many`` consecutive strings cover."""
    return mix(block.hashes(starts, starts + many - 1 + LENGTH) + many.astype(np.uint64))


def passages(block: Block, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First string, number of strings and hash of every passage; one begins with a row, or where a hash of the next bytes says so."""
    begins = (block.hashes(starts, starts + ANCHOR) >> np.uint64(32)) % np.uint64(PASSAGE) == 0
    first, many = runs(begins | (np.diff(rows, prepend=-1) != 0))
    return first, many, content(block, starts[first], many)


def anchors(block: Block, starts: np.ndarray) -> np.ndarray:
    """Anchor hash of the 50-byte strings at ``starts``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    at = np.arange(len(block.data) - ANCHOR + 1)
    least, width, span = block.hashes(at, at + ANCHOR), 1, LENGTH - ANCHOR + 1
    while width < span:
        step = min(width, span - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return least[starts]


def once_per_row(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    return values[(np.diff(values, prepend=~values[:1]) != 0) | (np.diff(rows, prepend=rows[:1]) != 0)]


@dataclass(frozen=True)
class Copied:
    """Tells which passages an earlier document has: those in ``shared`` that are not in ``first`` with their own document."""

    shared: np.ndarray
    first: np.ndarray

    def stretches(self, block: Block, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, row, number of strings and anchor of every stretch outside copied passages."""
        starts, rows = strings_of(block)
        first, many, passage = passages(block, starts, rows)
        own = passage ^ doc_ids[block.first + rows[first]].astype(np.uint64)
        left = np.repeat(~in_filter(passage, self.shared) | in_filter(own, self.first), many)
        starts, rows = starts[left], rows[left]
        anchor = anchors(block, starts)
        first, many = runs((np.diff(anchor, prepend=~anchor[:1]) != 0) | (np.diff(starts, prepend=-2) != 1))
        return starts[first], rows[first], many, anchor[first]


def _ranges(batch: pa.RecordBatch, block: Block, starts: np.ndarray, rows: np.ndarray, many: np.ndarray, **more: pa.Array) -> pa.RecordBatch:
    """Runs of strings as (doc_id, text_hash, start, size), and ``more`` columns before them."""
    row = pa.array(block.first + rows)
    columns = more | {"doc_id": batch["doc_id"].take(row), "text_hash": batch["text_hash"].take(row),
                      "start": pa.array((starts - block.offsets[rows]).astype(np.int32)), "size": pa.array((many - 1 + LENGTH).astype(np.int32))}
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _passages(batches: Iterator[pa.RecordBatch], shared: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Passages of every text that are in the filter ``shared``."""
    for batch in batches:
        for block in blocks(batch["text"]):
            starts, rows = strings_of(block)
            first, many, passage = passages(block, starts, rows)
            good = in_filter(passage, shared)
            first, many, passage = first[good], many[good], passage[good]
            yield _ranges(batch, block, starts[first], rows[first], many, string=pa.array(passage.view(np.int64)))


def _stretches(batches: Iterator[pa.RecordBatch], copied: Copied, wanted: np.ndarray, ends: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Stretches outside copied passages whose anchor is in the filter ``wanted``.

    With ``ends``, only those that are in that filter with their document, and the hashes of their single strings.
    """
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        for block in blocks(batch["text"]):
            starts, rows, many, anchor = copied.stretches(block, doc_ids)
            good = in_filter(anchor, wanted)
            starts, rows, many, anchor = starts[good], rows[good], many[good], anchor[good]
            string = content(block, starts, many)
            if ends is None:
                more = {"string": pa.array(string.view(np.int64))}
            else:
                good = in_filter(string ^ doc_ids[block.first + rows].astype(np.uint64), ends)
                starts, rows, many, anchor = starts[good], rows[good], many[good], anchor[good]
                last = np.cumsum(many)
                at = np.repeat(starts - last + many, many) + np.arange(many.sum())
                single = content(block, at, np.ones(len(at), np.int64))
                more = {"strings": pa.ListArray.from_arrays(pa.array(np.append(0, last), pa.int32()), pa.array(single.view(np.int64)))}
            yield _ranges(batch, block, starts, rows, many, anchor=pa.array(anchor.view(np.int64)), **more)


def _later_strings(group: pa.Table) -> pa.Table:
    """Runs of single strings that start in an earlier document of the group as well."""
    group = group.combine_chunks()
    sizes = pc.list_value_length(group["strings"]).to_numpy()
    string = pc.list_flatten(group["strings"]).to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    doc = group["doc_id"].to_numpy()[row]
    order = np.lexsort((doc, string))
    first, many = runs(np.diff(string[order], prepend=~string[order][:1]) != 0)
    later = np.empty(len(string), bool)
    later[order] = doc[order] > np.repeat(doc[order][first], many)
    at = np.flatnonzero(later)
    first, many = runs((np.diff(at, prepend=-2) != 1) | (np.diff(row[at], prepend=-1) != 0))
    at = at[first]
    start = group["start"].to_numpy()[row[at]] + at - (np.cumsum(sizes) - sizes)[row[at]]
    return pa.table({"doc_id": group["doc_id"].take(pa.array(row[at])), "text_hash": group["text_hash"].take(pa.array(row[at])),
                     "start": pa.array(start.astype(np.int32)), "size": pa.array((many - 1 + LENGTH).astype(np.int32))})


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, size) of strings that start in an earlier document as well; they may overlap."""
    texts = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    size = text_bytes(texts)

    def firsts(found: DataFrame, *keys: str) -> DataFrame:
        return found.groupBy("string", *keys).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))

    def later(found: DataFrame, first: DataFrame) -> DataFrame:
        repeated = first.where("first < last").select("string", "first")
        return stored(found.join(repeated, "string").where("doc_id > first").select("doc_id", "text_hash", "start", "size"))

    def own(first: DataFrame) -> DataFrame:
        return first.select(F.col("string").bitwiseXOR(F.col("first")).alias("key"))

    def passages_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in blocks(batch["text"]):
            starts, rows = strings_of(block)
            first, _, passage = passages(block, starts, rows)
            yield once_per_row(passage, rows[first])

    shared = in_several(texts.select("text"), passages_of, size)
    whole = stored(texts.mapInArrow(lambda batches: _passages(batches, shared), f"string long, {RANGES}"))
    first = stored(firsts(whole))
    copied = Copied(shared, bit_filter(own(first), slots_for(size)))

    def anchors_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in blocks(batch["text"]):
            _, rows, _, anchor = copied.stretches(block, batch["doc_id"].to_numpy())
            yield once_per_row(anchor, rows)

    wanted = in_several(texts.select("doc_id", "text"), anchors_of, size)
    stretches = stored(texts.mapInArrow(lambda batches: _stretches(batches, copied, wanted, None), f"anchor long, string long, {RANGES}"))
    distinct = stored(firsts(stretches, "anchor"))
    several = distinct.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    open_ends = stored(distinct.join(several, "anchor").select("n", "string", "first"))

    def ends(among: DataFrame) -> DataFrame:
        bits = bit_filter(own(among), slots_for(size))
        return texts.mapInArrow(lambda batches: _stretches(batches, copied, wanted, bits), f"anchor long, strings array<long>, {RANGES}")

    groups = max(LEAST_GROUPS, size // GROUP_BYTES)
    found = ends(open_ends.where(F.col("n") < CROWD)).groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("group"))
    found = stored(found.applyInArrow(_later_strings, RANGES))
    crowded = open_ends.where(F.col("n") >= CROWD)
    if not crowded.isEmpty():
        singles = stored(ends(crowded).select("doc_id", "text_hash", "start", F.posexplode("strings").alias("at", "string")).select(
            "string", "doc_id", "text_hash", (F.col("start") + F.col("at")).alias("start"), F.lit(LENGTH).alias("size")))
        found = found.unionByName(later(singles, firsts(singles)))
    return later(whole, first).unionByName(later(stretches, distinct)).unionByName(found)


RESULT = StructType([StructField("n_bytes", LongType()), StructField("n_removed", LongType()),
                     StructField("n_spans", LongType()), StructField("kept", BinaryType())])


@F.arrow_udf(RESULT)
def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Remove the ranges (start, size) from each text."""
    rows = []
    for text, own in zip(texts, ranges):
        data = np.frombuffer(text.as_py() or b"", np.uint8)
        depth = np.zeros(len(data) + 1, np.int64)
        if own.is_valid and len(own):
            start, size = (own.values.field(i).to_numpy() for i in range(2))
            np.add.at(depth, start, 1)
            np.add.at(depth, start + size, -1)
        gone = np.cumsum(depth)[:-1] > 0
        spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
        rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                                      if rows else [pa.array([], f) for f in (pa.int64(), pa.int64(), pa.int64(), pa.binary())], RESULT.names)


def drop_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, and as ``cut`` its bytes, removed bytes, removed runs and what is kept.

    Kept bytes need not be valid UTF-8, as a cut can fall inside a character.
    Rows with a null key are neither cut nor compared; rows that share a key
    don't count as earlier than each other.  A null text is empty.
    """
    ranges = repeated_ranges(docs).groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "size")).alias("ranges"))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("hash"))
    return (rows.join(ranges, (F.col("doc.doc_id") == F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left")
            .select("doc", cut(F.col("doc.text").cast("binary"), "ranges").alias("cut")))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to earlier ones, and a digest of the rest."""
    rows = drop_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return rows.select("doc.doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))

"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

Two sets of similar size whose similarity reaches the threshold differ in at
most H shingles.  If the universe of shingles is cut into more segments than
that allows, the two sets must agree in at least one segment (pigeonhole), so
documents that share no segment are never compared.  A segment may also be
indexed with every shingle left out once.  It then tolerates one difference,
which saves a segment and makes the others larger and more selective.  A cost
model picks the mix for every band of set sizes.

All candidates are verified on their full shingle sets.  Documents with equal
sets are one node, so copies cost nothing further.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField, StructType

from rosterlab.llm.components import components
from rosterlab.llm.filters import bit_filter, in_filter, in_several, slots_for, text_bytes
from rosterlab.llm.text import Block, blocks, mix, shingle_hashes
from rosterlab.session import stored

#: Shingles that a task indexes at once, and the members of a key that all others are compared with first.
SHINGLES, LEADERS = 1 << 18, 8

#: Bits that rule out pairs before their sets are read.
PARITY_BITS = 256

#: What the index carries of every set.
TRAITS = ("node", "n", "common", "parity")


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``words`` words; documents link at ``percent`` per cent Jaccard similarity or more."""

    words: int = 5
    percent: int = 80


def shingle_sets(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every row, in order of row and hash, and their rows.

    Letters A-Z count as a-z.  A row with fewer words than a shingle has its whole sequence as one.
    """
    starts, ends, rows = block.words()
    hashes = block.hashes(starts, ends, lower=True)
    shingles = shingle_hashes(hashes, words)
    same = rows[: len(shingles)] == rows[len(rows) - len(shingles) :]
    shingles, owner = shingles[same], rows[: len(same)][same]
    counts = np.bincount(rows, minlength=len(block))
    first = np.concatenate(([0], np.cumsum(counts)))
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):
        whole = np.array([shingle_hashes(hashes[first[r] : first[r + 1]], int(counts[r]))[0] for r in short], np.uint64)
        shingles, owner = np.concatenate((shingles, whole)), np.concatenate((owner, short))
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.concatenate(([True], (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])))[: len(shingles)]
    return shingles[new], owner[new]


def sums(values: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
    """Sum of 64-bit values per group, modulo 2**64; exact, as each half sums below 2**53."""
    low = np.bincount(groups, values & np.uint64(0xFFFFFFFF), n).astype(np.uint64)
    high = np.bincount(groups, values >> np.uint64(32), n).astype(np.uint64)
    return low + (high << np.uint64(32))


def nodes(shingles: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Fingerprint of every row's set."""
    return mix(sums(mix(shingles), owner, n)).view(np.int64)


def profile(similarity: Similarity, shared: np.ndarray):
    """Column function: size and fingerprint of each text's shingle set, and how many of its shingles are in the filter ``shared``."""
    @F.arrow_udf(StructType([StructField(name, LongType()) for name in ("n_shingles", "node", "common")]))
    def sizes(texts: pa.Array) -> pa.Array:
        parts = [(np.zeros(0, np.int64),) * 3]
        for block in blocks(texts):
            shingles, owner = shingle_sets(block, similarity.words)
            n = len(block)
            parts.append((np.bincount(owner, minlength=n), nodes(shingles, owner, n), np.bincount(owner[in_filter(shingles, shared)], minlength=n)))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], ["n_shingles", "node", "common"])
    return sizes


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Rows (node, shingles) of every text, a block at a time."""
    for batch in batches:
        for block in blocks(batch["text"]):
            shingles, owner = shingle_sets(block, words)
            ends = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(block)))))
            yield pa.RecordBatch.from_arrays([
                batch["node"].slice(block.first, len(block)),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(shingles.view(np.int64)))], ["node", "shingles"])


def pieces(sets: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Consecutive sets with up to ``SHINGLES`` shingles in all, or one larger set: which rows, their shingles, and the row in the piece of each."""
    sizes = sets.value_lengths().to_numpy()
    ends, cuts = np.append(0, np.cumsum(sizes)), [0]
    while cuts[-1] < len(sizes):
        cuts.append(max(cuts[-1] + 1, int(np.searchsorted(ends, ends[cuts[-1]] + SHINGLES, side="right")) - 1))
    for first, last in zip(cuts, cuts[1:] or cuts):
        yield (slice(first, last), sets.slice(first, last - first).flatten().to_numpy().view(np.uint64),
               np.repeat(np.arange(last - first), sizes[first:last]))


@dataclass(frozen=True)
class Bands:
    """How sets are segmented, by size.

    A set of band k can only link with sets of bands k - 1 to k + 1, so it is
    indexed for group k and group k + 1.  Group g has ``segments[g]`` segments,
    of which the first ``loose[g]`` tolerate one difference.
    """

    edges: np.ndarray
    segments: np.ndarray
    loose: np.ndarray


def size_bands(largest: int, percent: int) -> np.ndarray:
    """Lower edges of the bands; the last edge is above ``largest`` and all its partners."""
    edges = [1, 2]
    while edges[-2] <= largest:
        edges.append(max(edges[-1] + 1, (edges[-1] - 1) * 100 // percent + 1))
    return np.array([*edges, (edges[-1] - 1) * 100 // percent + 2])


def allocate(edges: np.ndarray, counts: np.ndarray, percent: int) -> Bands:
    """The cheapest mix of strict and loose segments for every group.

    With sets of n shingles, m segments and d of them loose, a document has
    m + d n / m index rows.  It meets by chance the documents that are empty in
    the same segment: about m N exp(-2 n / m) of N.
    """
    segments, loose = [], []
    for g in range(len(edges) - 1):
        n, differences = int(edges[g]), 2 * int(edges[g + 1] - 1) * (100 - percent) // (100 + percent)
        m = np.arange(differences // 2 + 1, differences + 2)
        d = differences + 1 - m
        near = counts[max(0, g - 1) : g + 1].sum()
        best = int(np.argmin(m + d * n / m + near * m * np.exp(-2 * n / m)))
        segments.append(int(m[best]))
        loose.append(int(d[best]))
    return Bands(edges, np.array(segments), np.array(loose))


def _index(batches: Iterator[pa.RecordBatch], bands: Bands, wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Index rows (key, node) of every set; with ``wanted``, only those whose key may be in that filter."""
    for batch in batches:
        for rows, shingles, owner in pieces(batch["shingles"]):
            node = batch["node"].to_numpy()[rows]
            n = len(node)
            sizes = np.bincount(owner, minlength=n)
            values, band = mix(shingles), np.searchsorted(bands.edges, sizes, side="right") - 1
            keys, owners = [], []
            for group in (band, band + 1):
                many = bands.segments[group]
                first = np.concatenate(([0], np.cumsum(many)))
                segment = ((shingles >> np.uint64(32)) * many[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
                at = first[owner] + segment
                content = sums(values, at, first[-1])
                row = np.repeat(np.arange(n), many)
                salt = mix((group[row] << 32 | np.arange(first[-1]) - first[row]).astype(np.uint64))
                keys.append(mix(content + salt))
                owners.append(node[row])
                out = np.flatnonzero(segment < bands.loose[group][owner])
                keys.append(mix(content[at[out]] - values[out] + salt[at[out]]))
                owners.append(node[owner[out]])
            key, own = np.concatenate(keys), np.concatenate(owners)
            if wanted is not None:
                good = in_filter(key, wanted)
                key, own = key[good], own[good]
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(own)], ["key", "node"])


def index(sets: DataFrame, similarity: Similarity, size: int) -> DataFrame:
    """Keys that several of the different ``sets`` share: (key, node), stored.

    The sizes of all sets decide the segments.  Only their histogram per size
    band, a few hundred rows, reaches Spark's driver.
    """
    largest = sets.agg(F.max("n")).first()[0] or 0
    edges = size_bands(largest, similarity.percent)
    bounds = F.array(*map(F.lit, edges.tolist()))
    band = F.size(F.filter(bounds, lambda e: e <= F.col("n"))) - 1
    counts = np.zeros(len(edges))
    for row in sets.groupBy(band.alias("band")).count().collect():
        counts[row["band"]] = row["count"]
    bands = allocate(edges, counts, similarity.percent)

    def keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (part["key"].to_numpy().view(np.uint64) for part in _index(iter([batch]), bands, None))

    sets = sets.select("node", "shingles")
    wanted = in_several(sets, keys, size)
    found = stored(sets.mapInArrow(lambda batches: _index(batches, bands, wanted), "key long, node long"))
    shared = found.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    return stored(found.join(shared.select("key"), "key").distinct())


def linkable(sets: DataFrame, similarity: Similarity, size: int) -> DataFrame:
    """The sets that can have a link, with their size ``n``, how many of their shingles another set may have (``common``), and ``parity``.

    ``parity`` has a bit for every share of the universe: whether the set has
    an odd number of shingles there.  One different shingle changes one bit, so
    two sets differ in at least as many shingles as bits.

    This drops what only shares a common passage with others, and edited copies
    that have drifted too far from all others, before they form any pair.  The
    count comes from a bit filter, so it is never too small and loses no link.
    """
    bits = in_several(sets.select("shingles"), lambda batch: (shingles for _, shingles, _ in pieces(batch["shingles"])), size)

    @F.arrow_udf(LongType())
    def common(sets: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.bincount(owner[in_filter(shingles, bits)], minlength=rows.stop - rows.start)
                                        for rows, shingles, owner in pieces(sets)]))

    @F.arrow_udf(ArrayType(LongType()))
    def parity(sets: pa.Array) -> pa.Array:
        words = []
        for rows, shingles, owner in pieces(sets):
            bit = owner * PARITY_BITS + (mix(shingles) % np.uint64(PARITY_BITS)).astype(np.int64)
            odd = np.bincount(bit, minlength=(rows.stop - rows.start) * PARITY_BITS) % 2 == 1
            words.append(np.packbits(odd).view(np.int64))
        ends = np.arange(len(sets) + 1, dtype=np.int32) * (PARITY_BITS // 64)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(words)))

    return (sets.withColumn("n", F.size("shingles")).withColumn("common", common("shingles")).withColumn("parity", parity("shingles"))
            .where(F.col("common") * 100 >= F.col("n") * similarity.percent))


def verified(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return pairs.join(a, "a").join(b, "b").where(
        100 * both >= similarity.percent * (F.size("x") + F.size("y") - both)).select("a", "b")


def links(shared: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Enough verified links to connect every two nodes that any links connect.

    The leaders of a key are the members that have most of their shingles in
    common with others.  Among near copies those are the least edited ones, so
    nearly all that can link at all link with one of them.  All members are
    compared with the first leader, those still apart from a leader with the
    next ones, and only what is then still apart with each other.
    """
    order = Window.partitionBy("key").orderBy(F.desc(F.col("common") / F.col("n")), "node")
    leads = stored(shared.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= LEADERS).select(
        "key", "nth", *(F.col(c).alias(f"other_{c}") for c in TRAITS)))
    both = F.col("n") + F.col("other_n")
    differ = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("other_parity")[i])) for i in range(PARITY_BITS // 64))
    possible = (((100 + similarity.percent) * F.least("common", "other_common") >= similarity.percent * both)
                & ((100 + similarity.percent) * differ <= (100 - similarity.percent) * both))

    def compared(members: DataFrame, others: DataFrame) -> DataFrame:
        pairs = members.join(others, "key").where((F.col("node") != F.col("other_node")) & possible)
        if "component" in members.columns:
            pairs = pairs.where(F.col("component") != F.col("other_component"))
        pairs = pairs.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct()
        return stored(verified(pairs, sets, similarity))

    def apart(found: DataFrame) -> DataFrame:
        """Members of keys whose members are not all connected yet, with their component."""
        members = stored(shared.join(components(found), "node", "left").withColumn("component", F.coalesce("component", "node")))
        open_ = members.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
        return stored(members.join(open_.select("key"), "key"))

    found = compared(shared, leads.where("nth = 1"))
    rest = apart(found)
    further = leads.where("nth > 1").join(rest.select("key", F.col("node").alias("other_node"), F.col("component").alias("other_component")), ["key", "other_node"])
    found = found.unionByName(compared(rest, further))
    rest = apart(found)
    others = rest.select("key", *(F.col(c).alias(f"other_{c}") for c in (*TRAITS, "component")))
    return found.unionByName(compared(rest, others.join(leads.select("key", "other_node", "nth"), ["key", "other_node"], "left_anti")))


def grouped(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Per row of ``docs``: doc_id, text_hash, n_shingles, and the smallest node that links reach as ``component``.

    Most documents share too few shingles with any other to link at all.  They
    are told apart first, so only the rest is indexed, one row of each set.
    """
    size = text_bytes(docs)
    bits = in_several(docs.select("text"), lambda batch: (shingle_sets(block, similarity.words)[0] for block in blocks(batch["text"])), size)
    text_hash = F.xxhash64("text")
    sizes = stored(docs.select("doc_id", text_hash.alias("text_hash"), profile(similarity, bits)("text").alias("p")).select("doc_id", "text_hash", "p.*"))
    able = sizes.where((F.col("n_shingles") > 0) & (F.col("common") * 100 >= F.col("n_shingles") * similarity.percent))
    wanted = stored(able.groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("one")).select("node", "one.*"))

    def place(doc_id: str, text: Column) -> Column:
        return text.bitwiseXOR(F.coalesce(doc_id, F.lit(0)))

    chosen = bit_filter(wanted.select(place("doc_id", F.col("text_hash")).alias("place")), slots_for(size))

    @F.arrow_udf(BooleanType())
    def may_be_chosen(places: pa.Array) -> pa.Array:
        return pa.array(in_filter(places.to_numpy(zero_copy_only=False).view(np.uint64), chosen))

    texts = docs.select(F.col("doc_id").alias("id"), "text").where(may_be_chosen(place("doc_id", text_hash)))
    texts = texts.join(wanted, F.col("id").eqNullSafe(F.col("doc_id")) & (text_hash == F.col("text_hash")))
    texts = texts.select("node", "text").dropDuplicates(["node"])
    sets = stored(texts.mapInArrow(lambda batches: _sets(batches, similarity.words), "node long, shingles array<long>"))
    sets = stored(linkable(sets, similarity, size))
    shared = stored(index(sets, similarity, size).join(sets.select(*TRAITS), "node"))
    group = components(links(shared, sets, similarity))
    return sizes.drop("common").join(group, "node", "left").withColumn("component", F.coalesce("component", "node"))


def near_duplicates(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Per row of ``docs``: doc_id, text_hash, n_shingles and component_id.

    ``component_id`` is the smallest ``doc_id`` that links reach.  A document
    without words has no links; its component is its own key.  A null key can
    belong to a component but never names one, unless there is no other.
    """
    rows = grouped(docs, similarity)
    least = rows.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "component", "left").select(
        "doc_id", "text_hash", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """``docs`` with exactly one row of each group of near-duplicates, columns unchanged.

    The smallest ``doc_id`` stays (null last), then the smallest text hash, and
    any one of the rows that agree in both.  Documents without words are no
    duplicates of each other, but of rows with their own key and text.
    """
    key = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    keys = stored(grouped(docs, similarity).groupBy("doc_id", "text_hash", "n_shingles", "component").agg(F.count("*").alias("copies")))
    worded = keys.where("n_shingles > 0")
    least = worded.groupBy("component").agg(F.min(key).alias("least"), F.count("*").alias("n")).where("n > 1").drop("n")
    rest = keys.join(least, "component", "left").withColumn(
        "gone", (F.col("n_shingles") > 0) & F.col("least").isNotNull() & ~key.eqNullSafe(F.col("least")))
    rest = stored(rest.where("gone or copies > 1").select("doc_id", "text_hash", "gone"))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("hash"))
    same = (F.col("hash") == F.col("text_hash")) & F.col("doc.doc_id").eqNullSafe(F.col("doc_id"))
    copied = rows.join(rest.where("not gone"), same).groupBy("doc_id", "text_hash").agg(F.first("doc").alias("doc"))
    return rows.join(rest, same, "left_anti").select("doc.*").unionByName(copied.select("doc.*"))


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose three-word shingles agree to nine tenths or more."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), Similarity(words=3, percent=90))
    return found.select("doc_id", "n_shingles", "component_id")

"""Whitening of embeddings: uncorrelated components of unit variance, by distributed block matrices.

Executors collect rows in blocks of a thousand.  The centred blocks form a
BlockMatrix; its transpose times itself gives the scatter of all dimensions,
whose eigenvectors, a small local problem, give the whitening matrix, and a
second multiplication projects every row.

A block matrix one block wide would be multiplied in few tasks, because the
result of such a product is a single column of blocks.  So blocks are dealt over
``side`` columns of a wide matrix.  Every block then meets only its own
counterpart, and the work spreads over all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlab.session import durable, stored

#: Rows of a block, and bytes of centred values that a task works on.
ROWS, TASK_BYTES = 1024, 1 << 22

#: Embeddings are counted in steps of this size, so that equal ones are equal whole numbers.
STEPS = 256

#: Eigenvalues below this part of the largest count as zero.
TINY = 1e-12

BLOCKS = "part int, nth int, ids array<long>, fit array<boolean>, x binary"
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, a ``row`` number and the vector ``x`` in whole steps.

    Rows with a null vector, a null or non-finite entry, or another length than most vectors are left out.
    """
    good = F.forall("embedding", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < math.inf), F.lit(False)))
    found = embeddings.where(F.size("embedding") > 0).where(good)
    length = found.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS))
    return found.where(F.size("embedding") == (length["d"] if length else 0)).select(
        "vec_id", F.monotonically_increasing_id().alias("row"), x.alias("x"))


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Collect the task's rows in blocks."""
    part, nth, rest = TaskContext.get().partitionId(), 0, None

    def block(rows: pa.Table) -> pa.RecordBatch:
        ids, fit, x = (rows[c].combine_chunks() for c in ("vec_id", "fit", "x"))
        ends = pa.array([0, len(rows)], pa.int32())
        return pa.RecordBatch.from_arrays([
            pa.array([part], pa.int32()), pa.array([nth], pa.int32()), pa.ListArray.from_arrays(ends, ids),
            pa.ListArray.from_arrays(ends, fit), pa.array([x.flatten().to_numpy().tobytes()])], ["part", "nth", "ids", "fit", "x"])

    for batch in batches:
        own = pa.Table.from_batches([batch])
        rest = own if rest is None else pa.concat_tables([rest, own])
        while len(rest) >= size:
            yield block(rest.slice(0, size))
            rest, nth = rest.slice(size), nth + 1
    if rest is not None and len(rest):
        yield block(rest)


def row_blocks(vectors: DataFrame, size: int) -> DataFrame:
    """``vectors`` in blocks of ``size`` rows; ``fit`` marks one row of every distinct vector."""
    n, d = vectors.agg(F.count("*"), F.max(F.size("x"))).first()
    parts = max(1, -(-n * (d or 1) * 8 // TASK_BYTES))
    hashes = [F.xxhash64("x").alias("h1"), F.xxhash64(F.lit(1), "x").alias("h2")]
    first = vectors.groupBy(*hashes).agg(F.min("row").alias("row")).select("row", F.lit(True).alias("fit"))
    marked = vectors.repartition(parts, "row").join(first.repartition(parts, "row"), "row", "left")
    return durable(marked.select("vec_id", F.coalesce("fit", F.lit(False)).alias("fit"), "x").mapInArrow(
        lambda batches: _blocks(batches, size), BLOCKS))


def fit_sums(blocks: DataFrame) -> tuple[int, np.ndarray]:
    """How many distinct vectors there are, and their sum per dimension."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fit, x in zip(batch["fit"].to_pylist(), batch["x"].to_pylist()):
                own = np.frombuffer(x, np.int64).reshape(len(fit), -1)[np.array(fit)]
                total = np.append(own.sum(axis=0), len(own))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["dimension", "total"])

    total = blocks.mapInArrow(sums, "dimension long, total long").groupBy("dimension").agg(F.sum("total").alias("total"))
    values = np.array([r["total"] for r in total.orderBy("dimension").collect()], np.int64)  # one row per dimension
    return (int(values[-1]), values[:-1]) if len(values) else (0, values)


def block_matrix(blocks: DataFrame, side: int, mean: np.ndarray, size: int, fit_only: bool) -> BlockMatrix:
    """The centred rows as a block matrix ``side`` blocks wide; with ``fit_only``, all but the marked rows are zero."""
    d = len(mean)

    def block(row):
        values = np.zeros((size, d))
        own = np.frombuffer(row["x"], np.int64).reshape(-1, d) - mean
        values[: len(own)] = own * np.array(row["fit"])[:, None] if fit_only else own
        column = row["at"] // side % side if fit_only else row["at"] % side
        return (row["at"], column), DenseMatrix(size, d, values.ravel(order="F"))

    return BlockMatrix(blocks.rdd.map(block), size, d, 0, side * d).persist(StorageLevel.MEMORY_AND_DISK)


def _unpacked(batches: Iterator[pa.RecordBatch], n: int, total: np.ndarray, many: int) -> Iterator[pa.RecordBatch]:
    """One row per vector, with its projections and its squared distance from the mean, times n squared."""
    for batch in batches:
        for ids, fit, x, y in zip(*(batch[c] for c in ("ids", "fit", "x", "y"))):
            x = np.frombuffer(x.as_buffer(), np.int64).reshape(len(ids), -1)
            away = n * x - total  # whole numbers wrap around, so a sum that fits is exact
            near = np.square(n * x.astype(float) - total).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            y = y.values.to_numpy().reshape(-1, many)[: len(ids)]
            yield pa.RecordBatch.from_arrays([
                ids.values, fit.values, pa.array((away * away).sum(axis=1), mask=~near),
                pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1) * y.shape[1], pa.int32()), pa.array(y.ravel()))],
                ["vec_id", "fit", "deviation", "y"])


def whitened(embeddings: DataFrame, components: int = 4, rows_per_block: int = ROWS) -> DataFrame:
    """Every usable row of ``embeddings`` (vec_id, embedding) on the directions of most variance.

    One row per vector and component: vec_id, component (from 1), n (distinct
    vectors), deviation (squared distance of n times the vector from the sum of
    all, null if too large for a long), whitened, explained (the component's
    part of all variance) and identity_error (how far the whitened rows are from
    uncorrelated unit variance).  Copies of a vector get the same values but
    count once in every mean and covariance.  Directions without any variance
    have null values.  An empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    blocks = row_blocks(stored(whole_vectors(embeddings)), rows_per_block)
    n, total = fit_sums(blocks)
    if not n:
        return spark.createDataFrame([], RESULT)
    mean, width = total / n, blocks.agg(F.max("nth")).first()[0] + 1
    blocks = blocks.select((F.col("part") * F.lit(width) + F.col("nth")).alias("at"), "ids", "fit", "x")
    side = math.isqrt(blocks.rdd.getNumPartitions() - 1) + 1

    rows, fit = (block_matrix(blocks, side, mean, rows_per_block, fit_only) for fit_only in (False, True))
    scatter = fit.transpose().multiply(rows).blocks.map(lambda b: b[1].toArray()).treeReduce(np.add)
    variance, directions = (part[..., ::-1] for part in np.linalg.eigh(scatter / n))
    sound = variance[:components] > TINY * variance[0]
    scale = np.divide(1, np.sqrt(variance[:components], where=sound), where=sound, out=np.zeros(len(sound)))
    weights = DenseMatrix(len(mean), len(sound), (directions[:, :components] * scale).ravel(order="F"))
    diagonal = BlockMatrix(spark.sparkContext.parallelize([((i, i), weights) for i in range(side)]), len(mean), len(sound))
    products = rows.multiply(diagonal).blocks.map(lambda b: (b[0][0], b[1].toArray().ravel().tolist()))

    projected = stored(blocks.join(spark.createDataFrame(products, "at int, y array<double>"), "at").mapInArrow(
        lambda batches: _unpacked(batches, n, total, len(sound)), "vec_id long, fit boolean, deviation long, y array<double>"))
    pairs = [(i, j) for i in np.flatnonzero(sound).tolist() for j in np.flatnonzero(sound).tolist() if i <= j]
    spread = projected.where("fit").agg(*(F.covar_pop(F.col("y")[i], F.col("y")[j]) for i, j in pairs)).first() if pairs else ()
    error = max((abs(value - (i == j)) for value, (i, j) in zip(spread, pairs)), default=None)
    explained = [float(v / variance.sum()) if ok else None for v, ok in zip(variance, sound)]
    each = F.explode(F.array(*(F.struct(
        F.lit(i + 1).alias("component"), (F.col("y")[i] if sound[i] else F.lit(None)).cast("double").alias("whitened"),
        F.lit(explained[i]).cast("double").alias("explained")) for i in range(len(sound)))))
    return projected.select("vec_id", "deviation", each.alias("c")).select(
        "vec_id", "c.component", F.lit(n).cast("long").alias("n"), "deviation", "c.whitened", "c.explained",
        F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their four whitened components of most variance."""
    return whitened(spark.read.parquet(f"{folder}/embeddings.parquet"))

"""Packing of tokenised documents into sequences of fixed length, with almost no padding.

A set of piece lengths that fits one sequence is a configuration.  The fewest
sequences follow from a linear program over configurations that covers the
histogram of lengths.  It is solved by multiplicative weights: every length has
a price, a knapsack finds the configuration worth most, that configuration is
used, and the prices of the lengths it covers fall.  Rounding the solution down
leaves a few pieces per configuration; best fit places those.

The histogram has at most one entry per length, so planning needs the same
memory for any corpus.  Executors tokenise, number the pieces of each length,
and look up each piece's place in the plan.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from rosterlab.session import stored

SEQUENCE = 4096

#: The id that ends every document.
END_ID = 1

#: Words whose ids a worker remembers; beyond that it forgets them all.
MAX_WORDS = 600_000

#: How fast prices fall in the linear program's solver, and how many lengths each knapsack chooses from.
RATE, CHOICES = 4.0, 160

#: Configurations that leave room are used only for at least so many sequences.
SMALL = 64

PIECES = pa.schema([("part", pa.int64()), ("rank", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()),
                    ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


class WordIds(dict):
    """Token ids of words as little-endian 32-bit integers, encoded when first seen.

    Only for tokenizers that never join text across white space; their ids of a
    text are those of its words in a row.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)

    def encode(self, text: bytes) -> bytes:
        words = text.split()
        ids = list(map(self.get, words))
        if None in ids:
            new = list({word for word, own in zip(words, ids) if own is None})
            if len(self) + len(new) > MAX_WORDS:
                self.clear()
                new = list(set(words))
            self.learn(new)
            ids = map(self.get, words)
        return b"".join(ids)

    def learn(self, words: list[bytes]) -> None:
        """Encode all ``words`` as one text and cut its ids where the words start."""
        names = [w.decode() for w in words]
        encoded = self.tokenizer.encode(" ".join(names), add_special_tokens=False)
        begins = np.fromiter((begin for begin, _ in encoded.offsets), np.int64, len(encoded.ids))
        cuts = np.searchsorted(begins, np.cumsum([0, *(len(name) + 1 for name in names)])) * 4
        ids = np.array(encoded.ids, "<u4").tobytes()
        self.update((word, ids[a:b]) for word, a, b in zip(words, cuts, cuts[1:]))


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    """Tokenise documents and cut them; number the pieces of equal length within the task."""
    words = _worker_words(tokenizer)
    part, seen = TaskContext.get().partitionId(), [0] * (SEQUENCE + 1)
    end = np.array([END_ID], "<u4").tobytes()
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids = words.encode(text.as_py() or b"") + end
            for piece, at in enumerate(range(0, len(ids), 4 * SEQUENCE)):
                own = ids[at : at + 4 * SEQUENCE]
                length = len(own) // 4
                rows.append((part, seen[length], doc_id, piece, at // 4, length, zlib.crc32(own)))
                seen[length] += 1
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)


@cache
def _worker_words(tokenizer: str) -> WordIds:
    """One memory of words per Python worker, which serves many tasks."""
    return WordIds(tokenizer)


def knapsack(lengths: np.ndarray, prices: np.ndarray, supply: np.ndarray) -> dict[int, int]:
    """The configuration worth most: index of a length -> how often it is used, at most ``supply`` times."""
    items = []
    for i, length in enumerate(lengths):
        left, many = min(int(supply[i]), SEQUENCE // int(length)), 1
        while left > 0:
            items.append((i, min(many, left)))
            left, many = left - many, 2 * many
    best, taken = np.zeros(SEQUENCE + 1), np.zeros((len(items), SEQUENCE + 1), bool)
    for row, (i, many) in enumerate(items):
        size = many * int(lengths[i])
        worth = best[:-size] + many * prices[i]
        taken[row, size:] = worth > best[size:]
        np.maximum(best[size:], worth, out=best[size:])
    room, used = SEQUENCE, {}
    for row in reversed(range(len(items))):
        if taken[row, room]:
            i, many = items[row]
            used[i] = used.get(i, 0) + many
            room -= many * int(lengths[i])
    return used


def solve(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """Configurations (length -> pieces) and how many sequences use each, covering ``counts[length]`` exactly."""
    plan = [(int(counts[SEQUENCE]), {SEQUENCE: 1})] if counts[SEQUENCE] else []
    lengths = np.flatnonzero(counts[:SEQUENCE])
    need = counts[lengths].astype(float)
    left, whole = need.copy(), counts[lengths].astype(np.int64)
    for step in count():  # every step uses up at least one length
        open_ = np.flatnonzero(left >= 1)
        stride = -(-len(open_) // CHOICES)
        if not stride:
            break
        some = open_[step % stride :: stride]
        prices = lengths[some] * np.exp(-RATE * (1 - left[some] / need[some]))
        used = {int(some[i]): many for i, many in knapsack(lengths[some], prices, left[some]).items()}
        amount, scarce = min((left[i] / many, i) for i, many in used.items())
        if amount < SMALL and sum(lengths[i] * many for i, many in used.items()) < SEQUENCE:
            left[scarce] = 0  # so few that best fit finds them better partners
            continue
        for i, many in used.items():
            left[i] -= amount * many
            whole[i] -= int(amount) * many
        plan.append((int(amount), {int(lengths[i]): many for i, many in used.items()}))
    return plan + [(1, config) for config in best_fit(np.repeat(lengths, whole)[::-1])]


def best_fit(lengths: np.ndarray) -> list[dict[int, int]]:
    """Put each piece, longest first, into the fullest sequence that has room for it."""
    rooms: list[tuple[int, int]] = []
    configs: list[dict[int, int]] = []
    for length in map(int, lengths):
        i = bisect_left(rooms, (length, -1))
        room, k = rooms.pop(i) if i < len(rooms) else (SEQUENCE, len(configs))
        if k == len(configs):
            configs.append({})
        configs[k][length] = configs[k].get(length, 0) + 1
        insort(rooms, (room - length, k))
    return configs


def places(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """For runs of equally long pieces: length, first rank, first sequence, pieces per sequence, offset of the first."""
    rows, rank, sequence = [], np.zeros(SEQUENCE + 1, np.int64), 0
    for amount, config in plan:
        offset = 0
        for length, many in config.items() if amount else ():
            rows.append((length, rank[length], sequence, many, offset))
            rank[length] += amount * many
            offset += many * length
        sequence += amount
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most 4096 tokens.

    A document is its token ids and then ``END_ID``; a null text is empty.  Only
    longer documents are cut.  Rows that repeat are packed as often as they occur.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    pieces = stored(texts.mapInArrow(lambda batches: _pieces(batches, tokenizer), from_arrow_schema(PIECES)))
    sums = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(SEQUENCE + 1, np.int64)
    for row in sums.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length, 4096 at most
        counts[row["length"]] = row["n"]
    table = places(solve(counts))
    keys = table[:, 0] << 48 | table[:, 1]

    @F.arrow_udf(StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())]))
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        _, first, sequence, many, offset = table[np.searchsorted(keys, length << 48 | rank, side="right") - 1].T
        nth = rank - first
        return pa.StructArray.from_arrays([pa.array(sequence + nth // many), pa.array(offset + nth % many * length)], ["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = sums.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    return (pieces.join(earlier, ["length", "part"])
            .withColumn("place", place("length", F.col("rank") + F.col("earlier")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.*"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed, with the tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")

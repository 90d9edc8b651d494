"""Finds benchmark items in documents, also with other numbers, names and units.

Text becomes a template: numbers, names and units turn into typed placeholders.
Windows of eight template words are hash-joined with those of the benchmark.
The values behind the placeholders (slots) then have to be consistent: within
one match, each name of the item stands for one name in the document.  Where it
does not, only windows without any change count.  Numbers and units may change
one by one, since equal numbers in a question are often equal by chance.  That
catches a question whose parameters were changed, and lets go of text that only
has the same shape.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlab.llm.text import Block, blocks, mix, shingle_hashes
from rosterlab.session import stored

WINDOW = 8

#: Words in a window that must be literal, so that a list of numbers or names matches nothing.
LEAST_LITERAL = 4

#: An item is found if half of its windows match, or so many of them.
LEAST_SHARE, MANY_WINDOWS = 0.5, 20

#: Words that are units when they follow a number.
UNITS = """% percent km m cm mm mi miles mile feet foot ft inches inch yards yard kg g mg lb lbs pounds pound ounces ounce oz tons ton
    l ml liters litres liter litre gallons gallon cups cup seconds second sec minutes minute min hours hour days day weeks week
    months month years year dollars dollar cents cent euros euro usd eur degrees degree mph kmh watts volts""".split()

#: Words that are no names although they are capitalised, mostly because they open a sentence.
OPENERS = """a about after all also although an and another any are as assume at back because before both but by calculate can choose
    compute consider could describe determine did do does during each either estimate evaluate every explain express few find finally
    first for from given had has have he her here his how however i if in initially into is it its last later let list many more most
    my name next no not now of on once one only or other our out over prove select several she should show simplify since so solve some
    suppose that the their then there these they this those three to today together two under until use was we were what when where
    which while who whose why with within would write yesterday yet you your
    das der die ein eine er es ich ist sie und warum was welche wenn wer wie wir wo
    ce combien comment dans elle est et il ils je la le les nous pour quel quelle quelles quels qui si un une
    con cuando cuál cuánto cuántos cómo de el ella en los las para por qué quién se una y""".split()

NUMBER, NAME, UNIT = np.array([1, 2, 3], np.uint64)

#: Slots of the filter that decides which document windows are worth shuffling; its size never changes.
FILTER_SLOTS = 1 << 22

WINDOWS = pa.schema([("row", pa.int64()), ("at", pa.int32()), ("window", pa.int64()), ("slots", pa.list_(pa.int64()))])


def _hash_words(words: list[str]) -> np.ndarray:
    block = next(blocks(pa.array([" ".join(words)])))
    starts, ends, _ = block.words()
    return block.hashes(starts, ends)


_UNITS, _OPENERS = np.sort(_hash_words(UNITS)), np.sort(_hash_words(OPENERS))


def template(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template hash, slot value (0 for a literal word) and row of every word.

    Punctuation around a word and the case of A-Z don't count.  A word that
    starts with a digit is a number.  A capitalised word is a name unless it is
    a common opener; several in a row are one name within a sentence.  Slot
    values of names are odd, all others even.
    """
    data = block.data
    starts, ends, rows = block.words()
    letter = (data >= 128) | ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 48) & (data <= 57) | (data == 37)
    inside = np.concatenate((np.flatnonzero(letter), [len(data)]))
    first = inside[np.searchsorted(inside, starts)]
    full = first < ends
    starts, ends, rows, first = starts[full], ends[full], rows[full], first[full]
    last = inside[np.searchsorted(inside, ends) - 1] + 1
    values = block.hashes(first, last, lower=True)
    if not len(values):
        return values, values, rows
    head = data[first]
    second = data[np.minimum(first + 1, len(data) - 1)]
    capital = (head >= 65) & (head <= 90) | (head == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    follows = np.concatenate(([False], rows[1:] == rows[:-1]))
    feeds = np.concatenate(([0], np.cumsum(data == 10)))[starts]
    ended = np.isin(data[ends - 1], list(b".!?:"))
    opens = ~follows | np.concatenate(([True], ended[:-1] | (feeds[1:] != feeds[:-1])))
    number = (head >= 48) & (head <= 57)
    name = capital & ~np.isin(values, _OPENERS)
    unit = np.isin(values, _UNITS) & follows & np.concatenate(([False], number[:-1]))
    hashes = np.select([number, name, unit], [NUMBER, NAME, UNIT], values)
    kept = np.flatnonzero(~(name & ~opens & np.concatenate(([False], name[:-1]))))
    part = np.arange(len(values)) - np.repeat(kept, np.diff(np.append(kept, len(values))))
    whole = np.add.reduceat(mix(values + part.astype(np.uint64)), kept) << np.uint64(2)
    slots = np.where(name[kept], whole | np.uint64(1), np.where((number | unit)[kept], whole | np.uint64(2), np.uint64(0)))
    return hashes[kept], slots, rows[kept]


def _runs(hashes: np.ndarray, slots: np.ndarray, rows: np.ndarray, size: int, strict: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` template words, whether it lies in one row, and its number of literal words.

    A strict hash covers the slot values too.  Hashes of different kinds never agree.
    """
    runs = shingle_hashes(np.where(slots == 0, hashes, slots) if strict else hashes, size)
    n = len(runs)
    literal = np.concatenate(([0], np.cumsum(slots == 0)))
    return mix(runs + np.uint64(2 * size + strict)), rows[:n] == rows[len(rows) - n :], literal[size : size + n] - literal[:n]


def _batch(keys: np.ndarray, rows: np.ndarray, slots: np.ndarray, at: np.ndarray, runs: np.ndarray, size: int) -> pa.RecordBatch:
    """The runs that start at the template words ``at``; ``keys`` names the rows."""
    values = slots[at[:, None] + np.arange(size)].view(np.int64)
    return pa.RecordBatch.from_arrays([
        pa.array(keys[rows[at]], pa.int64()), pa.array((at - np.searchsorted(rows, rows[at])).astype(np.int32)), pa.array(runs[at].view(np.int64)),
        pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, size), pa.int32()), pa.array(values.ravel())),
    ], schema=WINDOWS)


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of every item.

    An item shorter than a window is one window as a whole.  Where no window of
    an item has enough literal words, strict ones stand in.
    """
    for batch in batches:
        keys = batch["row"].to_numpy(zero_copy_only=False)
        for block in blocks(batch["text"]):
            hashes, slots, rows = template(block)
            counts = np.bincount(rows, minlength=len(block))
            for size in np.unique(np.minimum(counts[counts > 0], WINDOW)).tolist():
                found = np.zeros(len(block), bool)
                for strict in (False, True):
                    runs, inside, literal = _runs(hashes, slots, rows, size, strict)
                    owner = rows[: len(runs)]
                    at = np.flatnonzero(inside & (np.minimum(counts, WINDOW)[owner] == size) & ~found[owner] & (strict | (literal >= LEAST_LITERAL)))
                    found[owner[at]] = True
                    yield _batch(keys[block.first :], rows, slots, at, runs, size)


def _document_windows(batches: Iterator[pa.RecordBatch], wanted: np.ndarray, kinds: list[tuple[int, bool]]) -> Iterator[pa.RecordBatch]:
    """Windows of every text, of the given sizes and strictness, whose filter slot is set."""
    for batch in batches:
        keys = batch["row"].to_numpy(zero_copy_only=False)
        for block in blocks(batch["text"]):
            hashes, slots, rows = template(block)
            for size, strict in kinds:
                runs, inside, literal = _runs(hashes, slots, rows, size, strict)
                good = inside & (strict | (literal >= LEAST_LITERAL)) & wanted[(runs % np.uint64(FILTER_SLOTS)).astype(np.int64)]
                yield _batch(keys[block.first :], rows, slots, np.flatnonzero(good), runs, size)


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents hold which items: text_hash, item_id, share of the item's windows, and whether it was changed.

    Documents are named by the hash of their text, since the text alone decides;
    copies need one answer.  An item of a few words is held by every text that
    has these words in a row.  Null texts hold nothing.
    """
    items = benchmark.where("item_id is not null").select(F.col("item_id").alias("row"), "text").mapInArrow(
        _item_windows, from_arrow_schema(WINDOWS))
    items = stored(items.select(F.col("row").alias("item_id"), F.col("at").alias("item_at"), "window", F.col("slots").alias("item_slots")))
    slots = items.select(F.pmod(F.col("window"), F.lit(FILTER_SLOTS)).alias("slot")).distinct().toPandas()["slot"]
    wanted = np.zeros(FILTER_SLOTS, bool)
    wanted[slots.to_numpy(np.int64)] = True
    literal = F.size(F.filter("item_slots", lambda s: s == 0))
    kinds = [(r["size"], r["strict"]) for r in items.select(F.size("item_slots").alias("size"), (literal < LEAST_LITERAL).alias("strict"))
             .distinct().collect()]
    found = docs.select(F.xxhash64("text").alias("row"), "text").mapInArrow(
        lambda batches: _document_windows(batches, wanted, kinds), from_arrow_schema(WINDOWS)).distinct()
    pairs = found.join(items, "window").select(
        F.col("row").alias("text_hash"), "item_id", (F.col("at") - F.col("item_at")).alias("shift"), "item_at",
        F.filter(F.arrays_zip("item_slots", "slots"), lambda s: s["item_slots"] != 0).alias("slots"))
    same = F.forall("slots", lambda s: s["item_slots"] == s["slots"])
    runs = pairs.groupBy("text_hash", "item_id", "shift").agg(
        F.count_distinct("item_at").alias("n"), F.count_distinct(F.when(same, F.col("item_at"))).alias("n_same"),
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
    names = F.filter("slots", lambda s: s["item_slots"].bitwiseAND(F.lit(1)) == 1)
    consistent = F.size(F.array_distinct(F.transform(names, lambda s: s["item_slots"]))) == F.size(names)
    runs = runs.withColumn("n", F.when(consistent, F.col("n")).otherwise(F.col("n_same"))).where("n > 0")
    changed = F.exists("slots", lambda s: s["item_slots"] != s["slots"])
    sizes = items.groupBy("item_id").agg(F.count_distinct("item_at").alias("size"))
    return (runs.groupBy("text_hash", "item_id").agg(F.sum("n").alias("n"), F.min(changed).alias("changed"))
            .join(sizes, "item_id").where(F.col("n") >= F.least(F.col("size") * LEAST_SHARE, F.lit(MANY_WINDOWS)))
            .select("text_hash", "item_id", F.least(F.col("n") / F.col("size"), F.lit(1.0)).alias("share"), "changed"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, their columns unchanged."""
    held = stored(leaks(docs, benchmark).select("text_hash").distinct())
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("hash"))
    return rows.join(held, F.col("hash") == F.col("text_hash"), "left_anti").select("doc.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held = stored(leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))
    keys = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    return keys.join(held, "text_hash").select("doc_id", "item_id", "share", "changed")

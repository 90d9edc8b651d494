"""Spelling variants: which words of a corpus differ by one inserted, deleted or replaced letter.

Every word is a path through a trie of beginnings and a path through a trie of
endings.  Both tries' nodes are numbered, so "this beginning, then that ending"
is a pair of whole numbers.  A word has a pair for every place between two
letters, and another for every letter left out:

- words that share a pair with a letter left out on both sides differ in that letter;
- a pair with a letter left out that equals another word's undivided pair is that word plus a letter.

Shared pairs are therefore exact neighbours, with nothing to verify.  All words
that share one pair differ in a single letter, so there are at most as many of
them as the alphabet has letters, plus one.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlab.session import stored

#: A run of letters A to Z, a to z and U+00C0 to U+00FF, in UTF-8.
RUN = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")

#: One run in so many, picked by checksum, loses a letter before it is counted.
TYPO_RATE = 199

#: Different words that a task counts before it passes its counts on.
MOST_WORDS = 500_000

#: A form is at least so many times as frequent as its variant.
RATIO = 5


def _counted(batches: Iterator[pa.RecordBatch], typo_rate: int) -> Iterator[pa.RecordBatch]:
    """Words and their occurrences, added up within the task."""
    counts: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            key = b"" if doc_id is None else b"%d" % doc_id
            for run, n in Counter(RUN.findall((text.as_py() or b"").lower())).items():
                word, checksum = run.decode(), zlib.crc32(key + b":" + run)
                if typo_rate and checksum % typo_rate == 0:
                    at = checksum % len(word)
                    word = word[:at] + word[at + 1 :]
                counts[word] += n
            if len(counts) > MOST_WORDS:
                yield counted()
                counts.clear()
    yield counted()


def word_counts(docs: DataFrame, letters: int = 6, occurrences: int = 5, typo_rate: int = 0) -> DataFrame:
    """(word, n) of all words of at least ``letters`` letters that occur often enough in ``docs`` (doc_id, text).

    A word is a run of Latin letters, A-Z as a-z.  A null text has none.  With
    ``typo_rate``, one in so many words of a document, chosen by checksum, first
    loses one letter; that gives a known set of misspellings to find.
    """
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    counts = rows.mapInArrow(lambda batches: _counted(batches, typo_rate), "word string, n long")
    return (counts.where(F.char_length("word") >= letters).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= occurrences))


def numbered(parts: DataFrame, name: str) -> DataFrame:
    """``parts`` with the number of the trie node that the string column ``name`` leads to, as ``name``_node."""
    nodes = stored(parts.select(name).distinct().withColumn(f"{name}_node", F.monotonically_increasing_id()))
    return parts.join(nodes, name).drop(name)


def node_pairs(words: DataFrame) -> DataFrame:
    """(beginning_node, ending_node, word, n, whole, last) for every place of every word.

    ``whole`` says that no letter is left out; ``last`` that the letter left
    out isn't followed by the same one, so that a word that loses one of
    several equal letters in a row counts as one neighbour.
    """
    def cut(at: Column, skip: int) -> Column:
        return F.struct((at - 1).alias("i"), (at - 1 + skip).alias("j"), F.lit(skip == 0).alias("whole"),
                        (F.lit(skip == 1) & (F.substr("word", at, F.lit(1)) != F.substr("word", at + 1, F.lit(1)))).alias("last"))

    size = F.char_length("word")
    cuts = F.concat(F.transform(F.sequence(F.lit(1), size + 1), lambda at: cut(at, 0)),
                    F.transform(F.sequence(F.lit(1), size), lambda at: cut(at, 1)))
    places = stored(words.select("word", "n", F.explode(cuts).alias("c")).select(
        "word", "n", "c.whole", "c.last", F.substr("word", F.lit(1), F.col("c.i")).alias("beginning"),
        F.substr("word", F.col("c.j") + 1).alias("ending")))
    return numbered(numbered(places, "beginning"), "ending")


def near_words(words: DataFrame) -> DataFrame:
    """Per word with neighbours: n_near, and the most frequent neighbour as ``best`` (less, near): minus its count, and the word."""
    member = F.struct((-F.col("n")).alias("less"), F.col("word").alias("near"), "whole", "last")
    groups = (node_pairs(words).groupBy("beginning_node", "ending_node")
              .agg(F.sort_array(F.collect_list(member)).alias("members")).where(F.size("members") > 1))

    def others(own: Column) -> Column:
        return F.filter("members", lambda m: (m["near"] != own["near"]) & F.when(own["whole"], m["last"]).when(m["whole"], own["last"]).otherwise(True))

    near = F.transform("members", lambda own: F.struct(own["near"].alias("word"), others(own).alias("found")))
    each = groups.select(F.explode(near).alias("m")).where(F.size("m.found") > 0)
    return each.groupBy("m.word").agg(
        F.sum(F.size("m.found")).alias("n_near"), F.min(F.struct(F.col("m.found")[0]["less"].alias("less"), F.col("m.found")[0]["near"].alias("near"))).alias("best"))


def variants(words: DataFrame) -> DataFrame:
    """``words`` (word, n) with their form, its count form_n, the number of near words n_near, and their root.

    The form is the most frequent near word (ties: the smallest), if it is
    ``RATIO`` times as frequent as the word or more; the root is where forms of
    forms lead.  Words without a form are their own root.
    """
    words = stored(words)
    found = F.col("n") * RATIO <= -F.col("best.less")
    forms = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(found, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(found, -F.col("best.less")).alias("form_n")))
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each step doubles how many forms have been followed; counts grow fivefold with every form
        roots = stored(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents grouped by spelling, with a known share of misspellings among them."""
    return variants(word_counts(spark.read.parquet(f"{folder}/documents.parquet"), typo_rate=TYPO_RATE))

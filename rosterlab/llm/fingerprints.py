"""Order MinHash: document fingerprints that are sensitive to the order of the text, as edit distance is.

The elements of a text are its runs of ``RUN`` words, each numbered by how often
the run occurred before, so repeats count.  All elements are put in one random
order, the same for every text.  A component of the fingerprint starts at its
own point of that order, takes the next ``TUPLE`` elements, puts those back in
text order and hashes them.  Two texts agree in a component if they have the
same elements there in the same order.

Each component thus sees its own rotation of one random order, which needs one
sort per text instead of one pass per component.  Everything is built from
Spark's own functions.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlab.llm.spans import let

#: Components of a fingerprint, words of an element, elements of a component.
COMPONENTS, RUN, TUPLE = 64, 3, 2

#: Longer words count as several, so that text without blanks has elements too.
LETTERS = 24

#: An element is a long: its place in the random order above, its position in the text below.
POSITION_BITS = 30
POSITION = (1 << POSITION_BITS) - 1

#: Text that is put in order together, and the most such parts.
PART_BYTES, MOST_PARTS = 1 << 23, 1 << 14


def _element(place: Column, position: Column) -> Column:
    return place.bitwiseAND(F.lit(~POSITION)).bitwiseOR(position.cast("long"))


def _position(element: Column) -> Column:
    return element.bitwiseAND(F.lit(POSITION)).cast("int")


def _indices(size: Column) -> Column:
    return F.sequence(F.lit(0), size - 1)


def _numbered(runs: Column) -> Column:
    """Elements of the hashes ``runs``, in no particular order."""
    def number(same: Column) -> Column:
        def new(i: Column) -> Column:
            return (i == 0) | (F.shiftright(F.get(same, i), POSITION_BITS) != F.shiftright(F.get(same, i - 1), POSITION_BITS))

        def each(starts: Column) -> Column:
            return F.flatten(F.transform(starts, lambda start, k: F.transform(
                F.sequence(start, F.coalesce(F.get(starts, k + 1), F.size(same)) - 1),
                lambda i: _element(F.xxhash64(F.shiftright(F.get(same, i), POSITION_BITS), i - start), _position(F.get(same, i))))))

        return let(F.filter(_indices(F.size(same)), new), each)

    return let(F.sort_array(F.transform(runs, _element)), number)


def _components(runs: Column) -> Column:
    """The fingerprint of a text from the hashes of its runs, in text order."""
    step = 2**64 // COMPONENTS
    marks = F.array(*(F.lit((-(2**63) + i * step) | POSITION) for i in range(COMPONENTS)))

    def pick(ordered: Column, elements: Column) -> Column:
        marked = F.filter(_indices(F.size(ordered)), lambda i: _position(F.get(ordered, i)) == POSITION)

        def component(at: Column, nth: Column) -> Column:
            own = F.sort_array(F.transform(F.array(*map(F.lit, range(TUPLE))), lambda i: _position(F.get(elements, (at - nth + i) % F.size(elements)))))
            return F.shiftright(F.xxhash64(F.transform(own, lambda i: F.get(runs, i))), 32).cast("int")

        return F.transform(marked, component)

    return let(F.sort_array(F.concat(_numbered(runs), marks)), lambda ordered: let(
        F.filter(ordered, lambda e: _position(e) != POSITION), lambda elements: pick(ordered, elements)))


def order_minhash(text: Column) -> Column:
    """Fingerprint of a text: an array of ``COMPONENTS`` integers, all zero if the text is null or has no words."""
    def runs(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - RUN, F.lit(0))),
                           lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(RUN))))

    words = F.regexp_extract_all(text, F.lit(rf"\S{{1,{LETTERS}}}"), F.lit(0))
    empty = F.array_repeat(F.lit(0), COMPONENTS)
    return let(F.coalesce(words, F.array().cast("array<string>")),
               lambda w: F.when(F.size(w) > 0, let(runs(w), _components)).otherwise(empty))


def likeness(a: Column, b: Column) -> Column:
    """Share of components in which two fingerprints agree."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, same: n + same) / COMPONENTS


def as_text(fingerprint: Column) -> Column:
    """A fingerprint in hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda c: F.lpad(F.hex(c.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def with_next(docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` with the ``columns`` of the next row as ``next_``..., by falling ``doc_id`` (nulls last); the first row follows the last.

    Rows are cut into ranges of keys, each put in order by itself.  The first
    row of every range goes to the range before it as well, as that range's
    last successor.  Rows with equal keys are ordered by their text.
    """
    size, few, many = docs.agg(F.sum(F.octet_length("text")), F.min("doc_id"), F.max("doc_id")).first()
    parts = min(MOST_PARTS, (size or 0) // PART_BYTES + 1)
    cuts = docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.25 / parts) if parts > 1 else []
    splits = [-float("inf"), *sorted(set(cuts) | {float(many or 0) + 1}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="range_key", outputCol="range").transform(
        docs.withColumn("range_key", F.coalesce("doc_id", F.lit((few or 0) - 1)).cast("double")))
    order = F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", F.xxhash64("text").alias("tie"))
    ranged = ranged.withColumn("place", order)

    firsts = ranged.groupBy("range").agg(F.max("place").alias("place")).orderBy(F.desc("range")).collect()  # one row per range
    before = [(row["place"], firsts[i - 1]["range"]) for i, row in enumerate(firsts)]
    ends = docs.sparkSession.createDataFrame(before, "place struct<known: boolean, doc_id: long, tie: long>, `before` double")
    rows = ranged.join(F.broadcast(ends), ranged["place"].eqNullSafe(ends["place"]), "left").select(
        ranged["*"], F.explode(F.array_compact(F.array(
            F.struct(ranged["range"].alias("part"), F.lit(False).alias("extra")),
            F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("part"), F.lit(True).alias("extra")))))).alias("to"))
    window = Window.partitionBy("to.part").orderBy("to.extra", F.desc("place"))
    following = [F.lead(c).over(window).alias(f"next_{c}") for c in columns]
    return rows.select("*", *following).where("not to.extra").drop("range", "range_key", "place", "to")


def half_replaced(docs: DataFrame) -> DataFrame:
    """Fingerprints of all ``docs`` and of an edited text of each.

    The edited text has the last half of the characters replaced by the start
    of the next document.  A null text is empty.
    """
    known = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = with_next(known.withColumn("own", order_minhash(F.col("text"))), "text", "own")
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), size - half), F.substr("next_text", F.lit(1), half))
    known = known.select("doc_id", size.alias("n_chars"), edited.alias("edited"), "own", "next_own")
    return known.withColumn("other", order_minhash(F.col("edited")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How well fingerprints tell a half-replaced text and an unrelated one from each document."""
    rows = half_replaced(spark.read.parquet(f"{folder}/documents.parquet"))
    return rows.select("doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       as_text(F.col("own")).alias("fingerprint"), as_text(F.col("other")).alias("edited_fingerprint"),
                       likeness(F.col("own"), F.col("other")).alias("near_edited"), likeness(F.col("own"), F.col("next_own")).alias("near_next"))

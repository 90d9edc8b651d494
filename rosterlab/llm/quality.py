"""Quality rules whose cutoffs come with a proven limit on the good documents they reject.

Every rule compares one measured rate of a document with a cutoff.  Labelled
documents are split into two halves by a hash of their key.  The first half
picks a stratum's cutoffs by how well they separate bad from good, best first.
The second half certifies them together: the exact binomial test has to show
that they reject at most ``risk`` of the stratum's good documents.  Cutoffs are
added in the fixed order until a test fails, which needs no correction.  The
error probability ``delta`` is divided by the number of strata (Bonferroni), so
all strata hold together with probability 1 - delta.
A stratum without enough labels to prove anything rejects nothing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rosterlab.llm.text import SPACE, Block, blocks, repeated, shingle_hashes, within_rows
from rosterlab.session import stored

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

MEASURES = StructType([StructField(name, LongType()) for name in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")])

#: Rates that rules test, as SQL over the measures, with the candidate cutoffs; a document above its cutoff is rejected.
RULES = {
    "symbols": ("q.n_symbols / q.n_words", (0.1, 0.2, 0.3, 0.4, 0.5, 0.75, 1.0, 2.0)),
    "capitals": ("q.n_capitals / q.word_chars", (0.2, 0.3, 0.4, 0.5, 0.6, 0.7)),
    "repeats": ("q.n_repeat_words / q.n_words", (0.1, 0.2, 0.3, 0.4)),
    "lines": ("q.n_dup_lines / q.n_words", (0.01, 0.02, 0.05, 0.1)),
}


def _measure(block: Block) -> np.ndarray:
    n, data = len(block), block.data
    starts, ends, rows = block.words()
    windows = shingle_hashes(block.hashes(starts, ends), 3)
    whole = np.flatnonzero(rows[: len(windows)] == rows[len(rows) - len(windows) :])
    again = whole[repeated(within_rows(windows[whole], rows[whole]))[0]]
    covered = np.zeros(len(rows), bool)
    for i in range(3):
        covered[again + i] = True
    first, last, line_rows = block.lines()
    full = np.searchsorted(starts, last) > np.searchsorted(starts, first)
    later = ~repeated(within_rows(block.hashes(first[full], last[full]), line_rows[full]))[1]
    return np.stack((
        np.bincount(rows, minlength=n),
        block.per_row(~SPACE[data] & ((data & 0xC0) != 0x80)),
        block.per_row(SYMBOLS[data]),
        np.bincount(line_rows[full][later], minlength=n),
        np.bincount(rows[covered], minlength=n),
        block.per_row((data >= 65) & (data <= 90)),
    ))


@F.arrow_udf(MEASURES)
def measures(texts: pa.Array) -> pa.Array:
    """Counts over each whole text.

    ``n_words`` words, ``word_chars`` characters in words, ``n_symbols``
    characters of ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an
    earlier line, ``n_repeat_words`` words in three-word windows found twice or
    more, ``n_capitals`` letters A-Z.  A null text counts as empty.
    """
    parts = [_measure(block) for block in blocks(texts)]
    counts = np.concatenate(parts, axis=1) if parts else np.zeros((6, 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in counts.astype(np.int64)], MEASURES.names)


def tail(k: int, n: int, risk: float) -> float:
    """P(X <= k) for X ~ Binomial(n, risk): how likely so few rejections are if the true rate is ``risk``."""
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
            + i * math.log(risk) + (n - i) * math.log1p(-risk) for i in range(k + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in logs))


@dataclass(frozen=True)
class Limits:
    """What the cutoffs promise.

    All rules together reject at most ``risk`` of a stratum's good documents,
    except with probability ``delta``.  ``cost`` says how many bad documents one
    wrongly rejected good document outweighs when cutoffs are ranked.
    """

    risk: float = 0.04
    delta: float = 0.05
    cost: float = 10.0


def planned(good: Row, bad: Row, limits: Limits, level: float) -> list[tuple[str, float]]:
    """The cutoffs, at most one a rule and best first, that together would pass the test on the documents they are picked on."""
    plan, spent, rules = [], 0, dict(RULES)
    while rules:
        gains = [(bad[f"{rule}_{i}"] / bad["n"] - limits.cost * good[f"{rule}_{i}"] / good["n"], cutoff, rule, good[f"{rule}_{i}"])
                 for rule, (_, cutoffs) in rules.items() for i, cutoff in enumerate(cutoffs)]
        gains = [g for g in gains if g[0] > 0 and tail(spent + g[3], good["n"], limits.risk) <= level]
        if not gains:
            break
        _, cutoff, rule, lost = max(gains)
        plan.append((rule, cutoff))
        spent += lost
        del rules[rule]
    return plan


def fit_cutoffs(docs: DataFrame, labels: DataFrame, stratum: str = "lang", limits: Limits = Limits()) -> dict[str, dict[str, float]]:
    """Certified cutoffs, as rule -> stratum -> cutoff.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows without
    either are left out, and a null stratum is a stratum of its own.  Executors
    count rejections per stratum, rule and cutoff.  Only strata with enough good
    documents for a proof reach Spark's driver, one row each.
    """
    marked = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
    measured = docs.select("doc_id", F.coalesce(F.col(stratum), F.lit("")).alias("stratum"), measures("text").alias("q"))
    rows = stored(measured.join(marked, "doc_id").where("q.n_words > 0").select(
        "stratum", "quality", "q", F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half")))
    counts = [F.sum((F.expr(rate) > cutoff).cast("long")).alias(f"{rule}_{i}")
              for rule, (rate, cutoffs) in RULES.items() for i, cutoff in enumerate(cutoffs)]
    sums = rows.groupBy("stratum", "half", "quality").agg(F.count("*").alias("n"), *counts)
    parts = sums.groupBy("stratum").agg(F.collect_list(F.struct("*")).alias("parts"))  # four at most
    least = math.log(limits.delta) / math.log1p(-limits.risk)
    provable = parts.where(F.exists("parts", lambda p: (p["half"] == 1) & (p["quality"] == 1) & (p["n"] >= least)))
    seen = {row["stratum"]: {(p["half"], p["quality"]): p for p in row["parts"]} for row in provable.collect()}
    seen = {name: part for name, part in seen.items() if (0, 1) in part and (0, 0) in part}
    sizes = sorted((part[1, 1]["n"] for part in seen.values()), reverse=True)
    many = max((i for i, n in enumerate(sizes, 1) if tail(0, n, limits.risk) <= limits.delta / i), default=0)
    if not many:
        return {rule: {} for rule in RULES}
    tested = sorted(seen, key=lambda name: (-seen[name][1, 1]["n"], name))[:many]
    level = limits.delta / many
    plans = {name: planned(seen[name][0, 1], seen[name][0, 0], limits, level) for name in tested}
    step = F.coalesce(*(F.when((F.col("stratum") == name) & (F.expr(RULES[rule][0]) > cutoff), F.lit(i))
                        for name, plan in plans.items() for i, (rule, cutoff) in enumerate(plan)), F.lit(len(RULES)))
    lost = {(r["stratum"], r["step"]): r["count"] for r in rows.where("half = 1 and quality = 1").where(F.col("stratum").isin(tested))
            .groupBy("stratum", step.alias("step")).count().collect()}
    chosen: dict[str, dict[str, float]] = {rule: {} for rule in RULES}
    for name, plan in plans.items():
        rejections = 0
        for i, (rule, cutoff) in enumerate(plan):
            rejections += lost.get((name, i), 0)
            if tail(rejections, seen[name][1, 1]["n"], limits.risk) > level:
                break
            chosen[rule][name] = cutoff
    return chosen


def base_failed(q: str = "q") -> Column:
    """Too short, or more than half of the words in repeated three-word windows."""
    return F.expr(f"{q}.n_words < 50 or 100 * {q}.n_repeat_words > 50 * {q}.n_words")


def rejected(cutoffs: dict[str, dict[str, float]], stratum: Column) -> Column:
    """Whether a measured document (struct ``q``) is above any cutoff of its stratum."""
    stratum = F.coalesce(stratum, F.lit(""))
    tests = [F.coalesce(F.when(stratum == name, F.expr(RULES[rule][0]) > cutoff), F.lit(False))
             for rule, by_stratum in cutoffs.items() for name, cutoff in by_stratum.items()]
    return reduce(Column.__or__, tests, F.lit(False))


def judge(docs: DataFrame, cutoffs: dict[str, dict[str, float]], stratum: str = "lang") -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, its measures as ``q``, and ``base_failed`` and ``kept``."""
    rows = docs.select(F.struct("*").alias("doc"), measures("text").alias("q"))
    failed = base_failed()
    return rows.select("doc", "q", failed.alias("base_failed"), (~failed & ~rejected(cutoffs, F.col("doc")[stratum])).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and the cutoffs fitted on the labelled ones."""
    return judge(docs, fit_cutoffs(docs, labels)).where("kept").select("doc.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, with cutoffs fitted on the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    cutoffs = fit_cutoffs(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge(docs, cutoffs).select("doc.doc_id", "q.*", "base_failed", "kept").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_capitals")

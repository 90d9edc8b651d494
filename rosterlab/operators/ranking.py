"""A pairwise ranker: a linear scorer that orders players within each group.

For every pair (i, j) of one group (season, week, position) where i has the
better label, the scorer s(x) = w . z(x) should give s(i) - s(j) = 1; w
minimizes the squared error over all such pairs (least-squares ranking).
The sum over pairs never needs the pairs themselves: for the rows with label
L, the pairs against lower labels contribute

    A += c_L q_L - s_L S_L' - S_L s_L' + n_L Q_L,     b += c_L s_L - n_L S_L

where n_L, s_L, q_L are the count, sum and sum of outer products of the rows
at L, and c_L, S_L, Q_L the same over all lower labels of the group.  So rows
are first aggregated per (group, label), a running sum over the distinct
labels of each group gives the lower-label totals, and one aggregate gives
the normal equations (A + ridge I) w = b.  Work is linear in the rows, and a
group with many rows never has to sit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlab.operators.chain import column_moments


def standardized(cols: Sequence[str], means: np.ndarray, stds: np.ndarray) -> list[Column]:
    out = []
    for c, m, s in zip(cols, means, stds):
        x = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        out.append(((x - F.lit(float(m))) / F.lit(float(s)) if s > 0 else F.lit(0.0)).alias(c))
    return out


def fit_pairwise_ranker(train: DataFrame, features: Sequence[str], label: str, group: Sequence[str],
                        higher_is_better: bool = True, ridge: float = 1e-6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights of the least-squares pairwise ranker, and the feature means and stds it standardizes with."""
    feats, group = list(features), list(group)
    rows = train.where(F.col(label).isNotNull())
    means, stds = column_moments(rows, feats)
    lab = F.col(label).cast("double") * (1.0 if higher_is_better else -1.0)
    z = rows.select(*group, lab.alias("_l"), *standardized(feats, means, stds))
    p = len(feats)
    pairs_idx = [(a, b) for a in range(p) for b in range(a, p)]
    per = z.groupBy(*group, "_l").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        *[F.sum(feats[a]).alias(f"s{a}") for a in range(p)],
        *[F.sum(F.col(feats[a]) * F.col(feats[b])).alias(f"q{a}_{b}") for a, b in pairs_idx],
    )
    lower = Window.partitionBy(*group).orderBy("_l").rowsBetween(Window.unboundedPreceding, -1)
    names = ["n"] + [f"s{a}" for a in range(p)] + [f"q{a}_{b}" for a, b in pairs_idx]
    cum = per.select("*", *[F.coalesce(F.sum(c).over(lower), F.lit(0.0)).alias(f"lo_{c}") for c in names])
    terms = []
    for a, b in pairs_idx:
        terms.append(F.sum(
            F.col("lo_n") * F.col(f"q{a}_{b}") - F.col(f"s{a}") * F.col(f"lo_s{b}")
            - F.col(f"lo_s{a}") * F.col(f"s{b}") + F.col("n") * F.col(f"lo_q{a}_{b}")
        ).alias(f"A{a}_{b}"))
    terms += [F.sum(F.col("lo_n") * F.col(f"s{a}") - F.col("n") * F.col(f"lo_s{a}")).alias(f"b{a}") for a in range(p)]
    row = cum.agg(*terms).first()
    a_mat = np.zeros((p, p))
    for a, b in pairs_idx:
        a_mat[a, b] = a_mat[b, a] = row[f"A{a}_{b}"] or 0.0
    b_vec = np.array([row[f"b{a}"] or 0.0 for a in range(p)])
    w = np.linalg.solve(a_mat + ridge * np.eye(p) * max(1.0, np.trace(a_mat) / p), b_vec)
    return w, means, stds


def score(df: DataFrame, features: Sequence[str], w: np.ndarray, means: np.ndarray, stds: np.ndarray) -> Column:
    total = F.lit(0.0)
    for c, wc in zip(standardized(features, means, stds), w):
        total = total + F.lit(float(wc)) * c
    return total


def rank_held_out(df: DataFrame, features: Sequence[str], label: str, group: Sequence[str], side: Column,
                  higher_is_better: bool = True) -> DataFrame:
    """Fit on the 'train' side and score the 'test' side, ranking test rows within their group."""
    sided = df.withColumn("side", side)
    w, means, stds = fit_pairwise_ranker(sided.where(F.col("side") == "train"), features, label, group, higher_is_better)
    test = sided.where(F.col("side") == "test").withColumn("score", score(sided, features, w, means, stds))
    order = F.col(label).desc() if higher_is_better else F.col(label).asc()
    wg = Window.partitionBy(*group)
    return test.select(
        *df.columns, "score",
        F.rank().over(wg.orderBy(F.col("score").desc())).cast("int").alias("pred_rank"),
        F.rank().over(wg.orderBy(order)).cast("int").alias("true_rank"),
    )

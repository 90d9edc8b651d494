"""The pairwise ranker's weights equal a brute-force fit over every pair, and it finds a planted order."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd

from rosterlab.operators import ranking as RK


def made_up_rows(rng, n_groups=6, size=7):
    # Made-up groups whose label follows a planted linear score plus noise, with tied labels.
    rows = []
    for g in range(n_groups):
        for i in range(size):
            x = rng.normal(size=3)
            label = float(np.round(2 * x[0] - x[1] + 0.3 * rng.normal()))
            rows.append({"grp": g, "slug": f"p{g}-{i}", "a": x[0], "b": x[1], "c": x[2], "label": label})
    return pd.DataFrame(rows)


def test_weights_equal_all_pairs_fit(spark):
    rng = np.random.default_rng(5)
    pdf = made_up_rows(rng)
    w, means, stds = RK.fit_pairwise_ranker(spark.createDataFrame(pdf), ["a", "b", "c"], "label", ["grp"], ridge=0.0)
    z = (pdf[["a", "b", "c"]].to_numpy() - means) / stds
    diffs = []
    for _, grp in pdf.groupby("grp"):
        idx = grp.index.to_numpy()
        for i, j in itertools.permutations(idx, 2):
            if pdf.label[i] > pdf.label[j]:
                diffs.append(z[i] - z[j])
    d = np.array(diffs)
    want = np.linalg.solve(d.T @ d, d.sum(axis=0))
    np.testing.assert_allclose(w, want, rtol=1e-8, atol=1e-10)
    assert w[0] > 0 > w[1]

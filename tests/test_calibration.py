"""Error bands equal NumPy's quantiles of all earlier weeks."""

import numpy as np
import pytest

from rosterlab.operators import calibration


def test_bands_match_quantiles_of_earlier_weeks(spark):
    dice, rows = np.random.default_rng(4), []
    for season, weeks, size in ((1, (6, 7, 9, 10, 12), 300), (2, (6, 8), 3), (3, (6, 7, 8), 1)):
        for week in weeks:
            own = np.round(dice.normal(0, 5, size), 1) if season < 3 else [2.5]
            rows += [(season, week, float(e)) for e in own] + [(season, week, None)] * (season == 1)
    found = calibration.forecast_calibration(spark.createDataFrame(rows, "season_id long, week int, error double")).collect()
    assert len(found) == 10
    for r in found:
        before = [e for s, w, e in rows if s == r["season_id"] and w < r["week"] and e is not None]
        own = [e for s, w, e in rows if (s, w) == (r["season_id"], r["week"])]
        assert r["n"] == len(own)
        if not before:
            assert (r["lo"], r["hi"], r["inside"], r["coverage"]) == (None,) * 4
            continue
        lo, hi = np.quantile(before, [0.1, 0.9])
        assert (r["lo"], r["hi"]) == pytest.approx((lo, hi))
        assert r["inside"] == sum(e is not None and lo - 1e-9 <= e <= hi + 1e-9 for e in own) and r["coverage"] == r["inside"] / len(own)
    assert calibration.forecast_calibration(spark.createDataFrame([], "season_id long, week int, error double")).count() == 0

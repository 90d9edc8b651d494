"""Peer ranks are the same whether a week is ranked in one task or spread over several."""

from __future__ import annotations

import random

from rosterlab.operators import players as P

COLUMNS = ["season_id", "slug", "week", "position", "team_name", *P.CONTRIB_STATS]
SCHEMA = "season_id long, slug string, week int, position string, team_name string, plus_minus double, valuation double, min double"


def test_ranks_of_large_and_small_weeks(spark):
    rng = random.Random(3)
    rows = [(1, f"p{i}", w, rng.choice("GFC") if i % 7 else None, rng.choice("XYZ"),
             *[rng.choice([None, -2.0, 0.0, 1.5, 4.0]) for _ in P.CONTRIB_STATS]) for w, n in ((1, 40), (2, 12)) for i in range(n)]
    rows += rows[:3]
    df = spark.createDataFrame(rows, SCHEMA)
    for limit in (5, 20, 100):
        got = P.with_peer_ranks(df, week_rows=limit).collect()
        assert len(got) == len(rows)
        for r in got:
            for c in P.CONTRIB_STATS:
                for name, by in P.RANK_GROUPS.items():
                    group = [r[k] for k in by]
                    peers = [x[COLUMNS.index(c)] for x in rows if [x[COLUMNS.index(k)] for k in by] == group]
                    above = sum(v is not None and v > r[c] for v in peers) if r[c] is not None else None
                    assert r[f"{c}_{name}"] == (None if above is None or None in group else above + 1), (limit, c, name)

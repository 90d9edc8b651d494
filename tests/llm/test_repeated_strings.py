"""Repeated strings: copied passages take no part again, and anchors with many stretches lose no string."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rosterlab.llm import filters, substring_dedup
from rosterlab.llm.text import blocks


def test_copied_passages_have_no_stretches():
    text = " ".join(f"w{i * 7919 % 1009}" for i in range(500))
    block = next(blocks(pa.array([text, text])))
    starts, rows = substring_dedup.strings_of(block)
    first, _, passage = substring_dedup.passages(block, starts, rows)
    kept = np.zeros(filters.SLOTS, bool)
    kept[((passage ^ np.uint64(1))[rows[first] == 0] % np.uint64(filters.SLOTS)).astype(np.int64)] = True
    copied = substring_dedup.Copied(np.full(filters.SLOTS // 8, 255, np.uint8), np.packbits(kept, bitorder="little"))
    _, rows, _, _ = copied.stretches(block, np.array([1, 2]))
    assert set(rows) == {0}


@pytest.mark.parametrize("crowd", [2, substring_dedup.CROWD])
def test_repeated_strings_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(substring_dedup, "CROWD", crowd)
    rng = random.Random(3)
    words = [f"w{rng.randrange(9999)}" for _ in range(1000)]
    rows = [(k, " ".join(w for _ in range(4) for a in [rng.randrange(900)] for w in [*words[a : a + rng.randrange(5, 90)], str(rng.random())]))
            for k in range(40)] + [(50, "ab" * 300), (51, "ab" * 200)]
    first = {}
    for k, text in rows:
        for i in range(len(text) - 49):
            first.setdefault(text[i : i + 50], k)
    expected = {k: len({j for i in range(len(text) - 49) if first[text[i : i + 50]] < k for j in range(i, i + 50)}) for k, text in rows}
    found = substring_dedup.drop_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert dict(map(tuple, found.select("doc.doc_id", "cut.n_removed").collect())) == expected

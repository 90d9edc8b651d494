"""Filters of shared values."""

import numpy as np
import pyarrow as pa

from rosterlab.llm import filters
from rosterlab.llm.jaccard import SHINGLES, pieces


def test_filters_grow_with_the_text(spark):
    slots = filters.slots_for(10 << 30)
    assert filters.slots_for(1 << 20) < slots <= filters.MOST_SLOTS
    keys = np.array([5, 5 + filters.SLOTS], np.uint64)
    bits = filters.bit_filter(spark.createDataFrame([(5,)], "key long"), slots)
    assert filters.in_filter(keys, bits).tolist() == [True, False]


def test_sets_are_read_in_pieces_of_bounded_size():
    sizes = [SHINGLES // 2] * 5 + [0, 3]
    ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
    sets = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.arange(ends[-1])))
    found = list(pieces(sets))
    assert max(len(shingles) for _, shingles, _ in found) <= SHINGLES
    assert np.concatenate([shingles for _, shingles, _ in found]).tolist() == list(range(ends[-1]))
    assert np.concatenate([owner + rows.start for rows, _, owner in found]).tolist() == np.repeat(np.arange(7), sizes).tolist()

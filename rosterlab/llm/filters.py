"""A bit filter that tells tasks which 64-bit keys are worth shuffling, and what several rows share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Least and most slots of a filter: 4 MB of bits up to 2 GB of text, 32 MB from 8 GB on.  A full filter costs time, never a result.
SLOTS, MOST_SLOTS = 1 << 25, 1 << 28

#: Bytes of text per slot, and per group of packed values; the least number of groups, and the values that a task packs together.
SLOT_BYTES, GROUP_BYTES, LEAST_GROUPS, VALUES = 1 << 6, 1 << 24, 1 << 10, 1 << 20


def text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def slots_for(size: int) -> int:
    """Slots of a filter for what ``size`` bytes of text share; a power of two."""
    return min(MOST_SLOTS, max(SLOTS, 1 << (size // SLOT_BYTES).bit_length()))


def bit_filter(keys: DataFrame, slots: int = SLOTS) -> np.ndarray:
    """The only column of ``keys``, longs, as a bit per slot; gathered as words of 64 bits."""
    key = F.col(keys.columns[0])
    slot = key.bitwiseAND(F.lit(slots - 1))
    words = keys.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(({keys.columns[0]} & 63) as int))")).alias("bits")).toArrow()
    out = np.zeros(slots // 64, np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.view(np.uint8)


def in_filter(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit key may be in the filter; never false for one that is."""
    slot = (keys & np.uint64(len(bits) * 8 - 1)).astype(np.int64)
    return bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1


def _packed(batches: Iterator[pa.RecordBatch], values: Callable[[pa.RecordBatch], Iterable[np.ndarray]], bits: int) -> Iterator[pa.RecordBatch]:
    """The values of all rows, grouped by their upper ``bits`` and packed as their lower 32 bits."""
    def packed(parts: list[np.ndarray]) -> pa.RecordBatch:
        value = np.sort(np.concatenate(parts))
        group = (value >> np.uint64(64 - bits)).astype(np.int64)
        first = np.flatnonzero(np.diff(group, prepend=-1))
        ends = np.append(first, len(value)).astype(np.int32) * 4
        rows = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(value.astype(np.uint32))])
        return pa.RecordBatch.from_arrays([pa.array(group[first]), rows], ["group", "packed"])

    parts, n = [], 0
    for batch in batches:
        for part in values(batch):
            parts.append(part)
            n += len(part)
            if n >= VALUES:
                yield packed(parts)
                parts, n = [], 0
    if parts:
        yield packed(parts)


def _in_several(group: pa.Table) -> pa.Table:
    """The packed values of a group that occur more than once."""
    value = np.sort(np.concatenate([np.frombuffer(a.as_buffer(), np.uint32) for a in group["packed"]]))
    return pa.table({"value": np.unique(value[1:][value[1:] == value[:-1]]).astype(np.int64)})


def in_several(rows: DataFrame, values: Callable[[pa.RecordBatch], Iterable[np.ndarray]], size: int) -> np.ndarray:
    """Filter of all 64-bit ``values`` that more than one row has; ``size`` is the bytes of text that they come from.

    ``values`` gives the values of a batch in parts, each value once per row.
    They travel packed, four bytes each, in groups small enough for one task.
    """
    bits = (max(LEAST_GROUPS, size // GROUP_BYTES) - 1).bit_length()
    packed = rows.mapInArrow(lambda batches: _packed(batches, values, bits), "group long, packed binary")
    return bit_filter(packed.groupBy("group").applyInArrow(_in_several, "value long"), slots_for(size))

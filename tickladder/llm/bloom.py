"""A fixed-size Bloom filter over 64-bit hashes, built with Spark and probed with NumPy.

The upper 32 bits of a hash select a 64-bit slot and the lower 32 select four bits in it, so each
probe needs one memory read. At 16 bits per hash, the false positive rate is about 1 in 200.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Offsets of the 6-bit hash fields that select the bits to set in a slot.
_SHIFTS = (8, 14, 20, 26)


def build_filter(df: DataFrame, n_bytes: int) -> np.ndarray:
    """Build a Bloom filter of `n_bytes` from the `hash` column and return its slots."""
    slots = np.zeros(max(n_bytes // 8, 1), np.uint64)
    slot = (F.shiftrightunsigned("hash", 32) % len(slots)).cast("int").alias("slot")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _SHIFTS
    )
    slot_masks = df.groupBy(slot).agg(F.bit_or(F.expr(mask)).alias("bits")).toArrow()
    slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy().view(np.uint64)
    return slots


def passing(slots: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return indices of the unsigned `hashes` the filter may contain, with no false negatives."""
    indices = np.arange(len(hashes))
    slot_values = slots[(hashes >> 32) % len(slots)]
    for shift in _SHIFTS:
        bit_positions = hashes[indices] >> shift & 63
        indices = indices[slot_values[indices] >> bit_positions & 1 == 1]
    return indices

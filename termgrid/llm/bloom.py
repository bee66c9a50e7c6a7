"""A size-bounded Bloom filter for dropping most non-matching rows at scan time, before a join."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_SLOTS = 1 << 22

# Each hash sets one bit per shift within a 64-bit slot; its higher bits select the slot.
_BIT_SHIFTS = (0, 6, 12, 18)
_SLOT_SHIFT = 24


def broadcast_bloom_filter(hashes: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter (at most 32 MB) from a single column of 64-bit hashes."""
    hashes = hashes.toDF("hash")
    num_slots = min(_MAX_SLOTS, 1 << hashes.count().bit_length())
    masks = [
        F.expr(f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))")
        for shift in _BIT_SHIFTS
    ]
    populated_slots = (
        hashes.groupBy(
            F.shiftright("hash", _SLOT_SHIFT).bitwiseAND(num_slots - 1).alias("slot")
        )
        .agg(F.bit_or(reduce(lambda a, b: a.bitwiseOR(b), masks)).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_slots, np.int64)
    bitset[populated_slots["slot"].to_numpy()] = populated_slots["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bitset)


def probe_bloom_filter(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the positions of the ``hashes`` found in the filter, including false positives."""
    positions = np.arange(len(hashes))
    hashes = hashes.view(np.int64)
    slots = bitset[(hashes >> _SLOT_SHIFT) & (len(bitset) - 1)]
    for shift in _BIT_SHIFTS:
        (hits,) = ((slots >> ((hashes >> shift) & 63)) & 1).nonzero()
        positions = positions[hits]
        hashes = hashes[hits]
        slots = slots[hits]
    return positions

"""A set of 64-bit keys as a bit table small enough for every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# So many bits for each key, at most 16 MB in all: the driver holds the table several times over while it is sent out.
BITS_PER_KEY, MAX_BITS = 32, 1 << 27


class KeyTable:
    """A bit table of keys; ``has`` is never false for a key in it and rarely true for another.

    With more keys than the table has room for, it is true more often. Callers
    therefore use it to pass over rows early and check the rest exactly.
    """

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def of(cls, keys: DataFrame) -> KeyTable:
        """Build the table from one column of 64-bit keys. At most ``MAX_BITS`` bits reach the driver."""
        size = 1 << 16
        while size < min(MAX_BITS, BITS_PER_KEY * keys.count()):
            size *= 2
        key = F.col(keys.columns[0])
        slots = F.array(key.bitwiseAND(F.lit(size - 1)), F.shiftrightunsigned(key, 32).bitwiseAND(F.lit(size - 1)))
        rows = (
            keys.select(F.explode(slots).alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
        )
        bits = np.zeros(size // 64, np.int64)
        bits[rows["word"].to_numpy()] = rows["bits"].to_numpy()
        return cls(bits.view(np.uint64))

    def has(self, keys: np.ndarray) -> np.ndarray:
        size = np.uint64(len(self.bits) * 64 - 1)
        found = np.ones(len(keys), bool)
        for slot in (keys & size, (keys >> np.uint64(32)) & size):
            found &= (self.bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
        return found

"""A set of 64-bit hashes as one bit array of fixed size, small enough for every task.

It never misses a member; now and then it takes a stranger for one.  Whoever uses
it to pass fewer rows on must therefore still decide exactly afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 27        # 2^27 bits, 16 MB
ROW = 15         # bits that one row of the aggregate holds, as a power of two


def bit_set(rows: DataFrame, of: Column) -> Broadcast[np.ndarray]:
    """The hashes ``of`` all ``rows``, sent to every executor; nulls are no members."""
    place = F.shiftrightunsigned(of, 64 - SIZE)
    found = rows.select(place.alias("place")).where("place IS NOT NULL").groupBy(F.shiftright("place", ROW).alias("at")).agg(
        F.bitmap_construct_agg(F.col("place").bitwiseAND(F.lit((1 << ROW) - 1))).alias("bits")
    )
    bits = np.zeros((1 << SIZE - ROW, 1 << ROW - 3), np.uint8)
    for row in found.toLocalIterator():
        bits[row.at] = np.frombuffer(row.bits, np.uint8)
    return rows.sparkSession.sparkContext.broadcast(bits.reshape(-1))


def holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each unsigned 64-bit hash, whether it may be a member."""
    place = hashes >> np.uint64(64 - SIZE)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1

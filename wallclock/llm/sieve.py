"""A bitmap of fixed size that tells executors which hashes are worth emitting.

A hash that was put in always passes; others pass now and then, so results must not
depend on what is held back. With more hashes than bits everything passes: the sieve
then saves nothing and costs its fixed size.
"""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 4 MB, whatever the data.
BITS = 1 << 25


def sieve(hashes: DataFrame) -> Broadcast:
    """The bitmap of the one column of 64-bit hashes, built by the executors and sent to all of them."""
    h = F.col(hashes.columns[0])
    place = h.bitwiseAND(BITS - 1)
    words = hashes.groupBy(F.shiftright(place, 6).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast({hashes.columns[0]} & 63 as int))")).alias("bits")
    )
    found = words.toArrow()
    bitmap = np.zeros(BITS // 64, np.uint64)
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy().astype(np.int64).view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(bitmap)


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit hash may have been put in."""
    place = hashes & np.uint64(BITS - 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1

"""A bitmap of bounded size that lets most rows without a partner stay out of a shuffle.

The bitmap grows with the number of hashes in it, but never beyond ``BITS``
(16 MB), so it may go to every task. A set bit only means "maybe": the join
that follows decides. When a very large input fills the bitmap, more rows
pass and results stay the same.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27
LEAST_BITS = 1 << 20


def build(hashes: DataFrame) -> np.ndarray:
    """Bitmap of the 64-bit hashes in the only column of ``hashes``."""
    value = F.col("hash")
    words = (
        hashes.toDF("hash").where(value.isNotNull())
        .select(value.bitwiseAND(BITS // 64 - 1).cast("int").alias("word"), F.shiftrightunsigned(value, 58).cast("int").alias("bit"))
        .select("word", F.expr("shiftleft(1L, bit)").alias("bits"))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    size = min(BITS, max(LEAST_BITS, 1 << (64 * words.num_rows).bit_length())) // 64
    bitmap = np.zeros(size, np.uint64)
    np.bitwise_or.at(bitmap, words["word"].to_numpy() & (size - 1), words["bits"].to_numpy().view(np.uint64))
    return bitmap


def holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which unsigned 64-bit ``hashes`` may have been in the input."""
    words = bitmap[(hashes & np.uint64(len(bitmap) - 1)).astype(np.int64)]
    return ((words >> (hashes >> np.uint64(58))) & np.uint64(1)).astype(bool)

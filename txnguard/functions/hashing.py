"""Seeded, content-independent pseudo-random numbers derived from a row id.

A row's draw depends only on the seed, a stream tag and the id, so splits and
samples do not change with row order, partitioning or re-execution after a lost
executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def seeded_hash(seed: int, *cols: Column | str, tag: int = 0) -> Column:
    """64-bit xxhash of (seed, tag, cols)."""
    return F.xxhash64(F.lit(int(seed)), F.lit(int(tag)), *cols)


def seeded_uniform(seed: int, *cols: Column | str, tag: int = 0) -> Column:
    """Uniform double in [0, 1) from the top 53 bits of the seeded hash."""
    return F.shiftrightunsigned(seeded_hash(seed, *cols, tag=tag), 11).cast("double") / F.lit(_TWO_53)

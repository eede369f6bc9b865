"""Deterministic pseudorandom numbers derived from a seed and a row's id or coordinates.

Unlike `rand`, they are stable across repartitioning and task retries.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from farpoint.defaults import SEED


def quick_draw(id_col: str, seed: int = SEED) -> Column:
    """Return a uniform value in [0, 1) from a fast hash (xxHash64) of the seed and id."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 11) / float(2**53)


def hash_points_to_uniform(points: np.ndarray, seed: int) -> np.ndarray:
    """Hash each row of a matrix to a uniform value in (0, 1]. Equal rows get equal values."""
    state = np.full(len(points), seed % 2**64, np.uint64)
    # Adding zero normalizes -0.0 to 0.0. The constants come from SplitMix64.
    for bits in [0, *(points + 0.0).view(np.uint64).T]:
        state = state + np.uint64(0x9E3779B97F4A7C15) + bits
        state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
    return ((state >> 11) + 1) / 2.0**53


def portable_draw(id_col: str, seed: int = SEED) -> Column:
    """Return a 32-bit uniform value in [0, 1) that is reproducible in any tool with MD5."""
    hex_prefix = F.substring(portable_digest(id_col, "sample", seed), 1, 8)
    return F.conv(hex_prefix, 16, 10).cast("long") / float(2**32)


def portable_digest(id_col: str, namespace: str, seed: int) -> Column:
    """Return the MD5 hex digest of `<namespace>:<seed>:<id>`."""
    return F.md5(F.concat(F.lit(f"{namespace}:{seed}:"), F.col(id_col).cast("string")))

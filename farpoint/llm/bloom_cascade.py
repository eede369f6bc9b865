"""A Bloom filter cascade for exact membership tests over a known universe of keys.

The first level stores the member keys. The second stores the first level's false positives among
the non-members, the third stores the second level's false positives among the members, and so on
until a level has no false positives (Larisch et al., "CRLite", 2017). A key is a member if the
first level to reject it is even-numbered, counting from 1.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm.tables import broadcast_model, scratch_tables
from farpoint.llm.words import counts_to_offsets, mix64

# Each probe halves a level's false positive rate and costs 1.44 bits per key.
MIN_PROBES = 4


class CascadeTooLarge(ValueError):
    """Raised when the filters would exceed the memory limit."""


def digest(key: Column) -> Column:
    """Return the 128-bit hash that identifies a key in the cascade."""
    return F.struct(
        F.xxhash64(key).alias("low"), F.xxhash64(F.lit(1), key).alias("high")
    )


@dataclass(frozen=True)
class BloomLevel:
    depth: int
    probes: int
    words: np.ndarray

    def contains(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        positions = _probe_positions(
            low, high, self.depth, self.probes, len(self.words)
        )
        return (self.words[positions >> 6] >> (positions & 63) & 1).all(axis=1)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomLevel, ...]

    @classmethod
    def build(
        cls, members_df: DataFrame, universe_df: DataFrame, max_bytes: int
    ) -> "BloomCascade":
        """Build a cascade that encodes which keys of `universe_df` are in `members_df`.

        Both inputs need a `digest` column and may contain duplicates. Bits are set on the
        executors, and only the filters are collected. Raises `CascadeTooLarge` before building a
        level that would take the total size over `max_bytes`.
        """
        with scratch_tables(members_df.sparkSession) as store:
            include_df, exclude_df = store(
                members_df.select("digest").distinct()
            ), universe_df.select("digest")
            levels, n_exclude = [], exclude_df.count()
            while n_include := include_df.count():
                # Use enough probes that the next level has fewer keys than this one.
                n_probes = MIN_PROBES + math.ceil(
                    math.log2(max(n_exclude / n_include, 1))
                )
                n_words = math.ceil(n_include * n_probes / math.log(2) / 64)
                if (
                    8 * (n_words + sum(len(level.words) for level in levels))
                    > max_bytes
                ):
                    raise CascadeTooLarge(
                        f"the cascade needs more than {max_bytes} bytes"
                    )
                levels.append(_build_level(include_df, len(levels), n_probes, n_words))
                is_match = cls((levels[-1],)).members(
                    members_df.sparkSession, F.array("digest")
                )[0]
                false_positives_df = exclude_df.filter(is_match).distinct()
                if len(levels) == 1:
                    false_positives_df = false_positives_df.join(
                        include_df, "digest", "anti"
                    )
                include_df, exclude_df, n_exclude = (
                    store(false_positives_df),
                    include_df,
                    n_include,
                )
        return cls(tuple(levels))

    def contains(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        is_member = np.zeros(len(low), bool)
        pending = np.arange(len(low))
        for level in self.levels:
            pending = pending[level.contains(low[pending], high[pending])]
            is_member[pending] ^= True
        return is_member

    def members(self, spark: SparkSession, digests: Column) -> Column:
        """Map an array of digests to an array of boolean membership flags."""
        cascade = broadcast_model(spark, self)

        @F.arrow_udf("array<boolean>")
        def check_membership(digests: pa.Array) -> pa.Array:
            is_member = cascade.value.contains(*_split_digests(digests.flatten()))
            return pa.ListArray.from_arrays(
                counts_to_offsets(digests.value_lengths().to_numpy()), is_member
            )

        return check_membership(digests)


def _split_digests(digests: pa.StructArray) -> list[np.ndarray]:
    return [half.to_numpy().view(np.uint64) for half in digests.flatten()]


def _probe_positions(
    low: np.ndarray, high: np.ndarray, depth: int, n_probes: int, n_words: int
) -> np.ndarray:
    """Return the bit positions to probe for each key, salted so that levels are independent."""
    salts = np.arange(n_probes, dtype=np.uint64) + np.uint64(depth << 32)
    return (mix64(mix64(low[:, None] + salts) ^ high[:, None]) % (64 * n_words)).astype(
        np.int64
    )


def _build_level(
    keys_df: DataFrame, depth: int, n_probes: int, n_words: int
) -> BloomLevel:
    @F.arrow_udf("array<long>")
    def compute_positions(digests: pa.Array) -> pa.Array:
        positions = _probe_positions(
            *_split_digests(digests), depth, n_probes, n_words
        ).ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(digests) + 1) * n_probes, positions
        )

    bits_df = keys_df.select(compute_positions("digest").alias("bits")).select(
        F.explode("bits").alias("bit")
    )
    words_df = bits_df.groupBy(F.shiftright("bit", 6)).agg(
        F.expr("bit_or(shiftleft(1L, bit % 64))")
    )
    indices, values = (column.to_numpy() for column in words_df.toArrow().columns)
    words = np.zeros(n_words, np.int64)
    words[indices] = values
    return BloomLevel(depth, n_probes, words)

"""Points packed for algorithms that pass over them many times."""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farpoint.functions.arrays import to_matrix
from farpoint.functions.runs import in_compact_runs
from farpoint.operators.scaling import ScaledPoints

# Executors merge the summaries of the partitions until at most this many are left to collect.
COLLECTED_SUMMARIES = 32

T = TypeVar("T")


@dataclass(frozen=True)
class PointBlocks:
    """A table with one matrix of points per row.

    Converting rows to Arrow costs more than the arithmetic of a k-means pass. Blocks pay for that
    once, and take eight bytes per coordinate in the cache.
    """

    blocks: DataFrame
    partitions: int
    count: int
    dims: int

    def fold(
        self, summarise: Callable[[np.ndarray], T], merge: Callable[[T, T], T]
    ) -> T:
        """Summarise every block and merge the summaries, whose size must not grow by merging."""
        dims = self.dims

        def of_block(block: bytes) -> T:
            return summarise(np.frombuffer(block).reshape(-1, dims))

        partials, partitions = (
            _reduce_partitions(self.blocks, of_block, merge),
            self.partitions,
        )
        while partitions > COLLECTED_SUMMARIES:
            partitions = math.isqrt(partitions)
            partials = _reduce_partitions(
                partials.repartition(partitions), pickle.loads, merge
            )
        return reduce(
            merge,
            (pickle.loads(row.value) for row in partials.collect()),
            of_block(b""),
        )


@contextmanager
def cached_blocks(
    points: ScaledPoints,
    transform: Callable[[np.ndarray], np.ndarray] = in_compact_runs,
) -> Iterator[PointBlocks]:
    """Keep the points, or a transform of them, packed for the length of a `with` block.

    The cache keeps its lineage, so the partitions of a lost executor are rebuilt.
    """
    rows = points.rows.select("scaled")
    dims = points.bounds.dims

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = transform(to_matrix(batch["scaled"], dims))
            yield pa.record_batch({"value": [block.tobytes()]})

    blocks = rows.mapInArrow(pack, "value binary").persist()
    width = transform(np.empty((0, dims))).shape[1]
    try:
        yield PointBlocks(
            blocks, rows.rdd.getNumPartitions(), points.bounds.count, width
        )
    finally:
        blocks.unpersist()


def _reduce_partitions(
    rows: DataFrame, read: Callable[[bytes], T], merge: Callable[[T, T], T]
) -> DataFrame:
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = (
            read(value.as_py()) for batch in batches for value in batch["value"]
        )
        for first in summaries:
            yield pa.record_batch(
                {"value": [pickle.dumps(reduce(merge, summaries, first))]}
            )

    return rows.mapInArrow(fold, "value binary")

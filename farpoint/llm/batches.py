"""Helpers that run NumPy routines on small slices of text batches to limit Python worker memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Target slice size, small enough for the working arrays to fit in the CPU cache.
SLICE_BYTES = 2**19

_ROW_BYTES = 64


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch of texts at row boundaries into slices of about `slice_bytes` bytes."""
    lengths = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(np.diff(np.cumsum(lengths) // slice_bytes, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches by `text` size, then release unused memory to the OS.

    Workers are reused across tasks, and their allocators would otherwise retain peak memory that
    the JVM needs in later stages. Slices are copied so that they do not pin the parent batch.
    """
    yield from (
        batch.take(np.arange(row_slice.start, row_slice.stop))
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], slice_bytes)
    )
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def apply_text_udf(
    func: Callable[..., pa.Array],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    **columns: Column
) -> Column:
    """Apply `func` as a scalar Arrow UDF to slices of `columns`, which must include `text`."""

    @F.arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, batches), slice_bytes
        ):
            yield func(*batch.columns)

    return process_batches(
        F.struct(*(column.alias(name) for name, column in columns.items()))
    )

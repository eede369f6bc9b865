"""Exact top-k search by integer inner product over a bit-sliced index.

The index is a table with one row per block of vectors. Work is split into *tiles*, each holding a
few blocks and a few thousand queries and emitting only `k` rows per query. Nothing is broadcast.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.llm.bit_slices import BitSlices
from farpoint.llm.columns import named
from farpoint.llm.tables import materialize

# Number of queries scored together, chosen so that their bitmaps fit in the CPU cache.
_QUERY_BATCH_SIZE = 32

# Maximum number of tasks per core, regardless of the number of tiles.
_TASKS_PER_CORE = 16

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(
    vectors_df: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: float = 64
) -> DataFrame:
    """Quantize each component to `floor(scale * x)` and materialize `vec_id` and `vector`.

    Drops rows with a null id, null vectors, vectors with a null or non-finite component, and
    vectors large enough for a score to overflow a long. Rows are deduplicated by id, keeping the
    greatest vector. Other columns are ignored.
    """
    scaled = F.transform(named(vector_col).cast("array<double>"), lambda x: x * scale)
    df = vectors_df.select(
        named(id_col).cast("long").alias("vec_id"), scaled.alias("scaled")
    )
    # A null or non-finite component makes the sum null or non-finite.
    squared_norm = F.aggregate(
        "scaled", F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    df = df.filter(F.isnotnull("vec_id") & (squared_norm < 2.0**63))
    vector = F.max(F.transform("scaled", lambda x: F.floor(x)))
    return materialize(df.groupBy("vec_id").agg(vector.alias("vector")))


def build_index(vectors_df: DataFrame, block_rows: int = 8192) -> DataFrame:
    """Build a materialized index of the `quantize` output, in blocks of about `block_rows` rows."""

    def encode_block(table: pa.Table) -> pa.Table:
        index = BitSlices.of(
            table["vec_id"].to_numpy(), _to_matrix(table["vector"].combine_chunks())
        )
        arrays = {name: [array.tobytes()] for name, array in vars(index).items()}
        return pa.table({"block": table["block"][:1], **arrays})

    num_blocks = _num_partitions(vectors_df.count(), block_rows)
    blocks = vectors_df.withColumn("block", _hash_partition_id(num_blocks)).groupBy(
        "block"
    )
    schema = "block long, ids binary, base binary, slices binary"
    return materialize(blocks.applyInArrow(encode_block, schema))


def search_index(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    block_rows: int = 8192,
    tile_blocks: int = 16,
) -> DataFrame:
    """Return the `k` indexed rows with the highest inner product for each query from `quantize`.

    The output columns are `query_id`, `rank` (1-based), `vec_id` and `score`. The row with the
    query's own id is excluded, and ties go to the smaller id. If there are fewer than `k`
    candidates, all are returned; with no queries or no candidates the result is empty. Shorter or
    empty vectors are treated as zero-padded.

    A tile holds at most `tile_blocks` blocks and about `block_rows` queries. Larger tiles use more
    memory and shuffle less data; the result is the same.
    """

    def search_tile(blocks: pa.Table, queries: pa.Table) -> pa.Table:
        ids = queries["vec_id"].to_numpy()
        vectors = queries["vector"].combine_chunks()
        indexes = map(_read_block, blocks.to_pylist())
        batches = (
            batch
            for block in indexes
            for batch in _search_block(block, ids, vectors, k)
        )
        return _top_k_per_query(pa.Table.from_batches(batches, _RESULT_SCHEMA), k)

    num_cores = index_df.sparkSession.sparkContext.defaultParallelism
    num_shards = _num_partitions(
        (index_df.agg(F.max("block")).first()[0] or 0) + 1, tile_blocks
    )
    num_groups = max(
        _num_partitions(queries_df.count(), block_rows),
        _num_partitions(2 * num_cores, num_shards),
    )
    index_df = _replicate_rows(
        index_df.withColumn("shard", F.col("block") % num_shards), "group", num_groups
    )
    queries_df = _replicate_rows(
        queries_df.withColumn("group", _hash_partition_id(num_groups)),
        "shard",
        num_shards,
    )
    # Set the task count explicitly: tiles need far more compute than their size in bytes suggests.
    num_tasks = min(num_shards * num_groups, _TASKS_PER_CORE * num_cores)
    tile_keys = ["shard", "group"]
    blocks, queries = (
        df.repartition(num_tasks, *tile_keys).groupBy(*tile_keys)
        for df in (index_df, queries_df)
    )
    matches_df = blocks.cogroup(queries).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _num_partitions(total: int, partition_size: int) -> int:
    return max(math.ceil(total / partition_size), 1)


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))


def _replicate_rows(df: DataFrame, replica_col: str, num_replicas: int) -> DataFrame:
    return df.withColumn(
        replica_col,
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_replicas - 1))),
    )


def _to_matrix(vectors: pa.ListArray, min_width: int = 1) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _read_block(row: dict) -> BitSlices:
    ids, base = (np.frombuffer(row[name], np.int64) for name in ("ids", "base"))
    slices = np.frombuffer(row["slices"], np.uint64)
    return BitSlices(ids, base, slices.reshape(-1, len(base), math.ceil(len(ids) / 64)))


def _search_block(
    index: BitSlices, query_ids: np.ndarray, vectors: pa.ListArray, k: int
) -> Iterator[pa.RecordBatch]:
    width = len(index.base)
    for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        matches = index.top(
            query_ids[batch], _to_matrix(vectors[batch], width)[:, :width], k
        )
        yield pa.record_batch(list(matches), _RESULT_SCHEMA)


def _top_k_per_query(matches: pa.Table, k: int) -> pa.Table:
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("vec_id", "ascending"),
    ]
    matches = matches.sort_by(sort_keys)
    query_ids = matches["query_id"].to_numpy()
    return matches.filter(
        np.arange(len(matches)) - query_ids.searchsorted(query_ids) < k
    )

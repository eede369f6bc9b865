import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farpoint.llm import build_index, quantize, queries, search_index
from farpoint.llm.bit_slices import BitSlices
from tests.llm.corpus import make_df, read_rows, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
MAGNITUDES = st.sampled_from([0, 1, 40, 10**8])


def brute_force(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in sorted(query_ids):
        candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def is_valid_embedding(embedding: list[float | None] | None) -> bool:
    return embedding is not None and np.isfinite(np.array(embedding, float)).all()


def quantized(embedding: list[float]) -> list[int]:
    return [math.floor(64 * x) for x in embedding]


@given(st.integers(0, 10**6), st.integers(1, 150), MAGNITUDES, st.integers(1, 9))
@settings(deadline=None, max_examples=60)
def test_block_top_k_matches_brute_force(seed, n_rows, magnitude, k):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(n_rows)
    vectors = rng.integers(-magnitude, magnitude + 1, (n_rows, 3))
    actual = BitSlices.of(ids, vectors).top(ids[:4], vectors[:4], k)
    expected = brute_force(
        dict(zip(ids.tolist(), vectors.tolist())), ids[:4].tolist(), k
    )
    assert sorted(zip(*actual)) == sorted(
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        row
        for row in read_rows(sample_dir, "embeddings")
        if is_valid_embedding(row["embedding"])
    ]
    vectors = {row["vec_id"]: quantized(row["embedding"]) for row in rows}
    top_k_df = queries.top_inner_products(spark, sample_dir)
    assert [dtype for _, dtype in top_k_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    expected = brute_force(vectors, [n for n in vectors if n % 20 == 0], 20)
    assert sorted(map(tuple, top_k_df.collect())) == expected


@pytest.mark.parametrize("tile_blocks", [1, 3, 16])
def test_handles_edge_case_vectors_and_ties_across_blocks(spark, tile_blocks):
    rng = np.random.default_rng(1)
    valid_vectors = {n - 50: (rng.integers(-2, 3, 3) / 4).tolist() for n in range(200)}
    valid_vectors |= {500: [], 501: [1.0], 502: [0.5] * 9, 503: [-4096.0, 0.0, 4096.0]}
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan],
        [math.inf, 1.0],
        [-math.inf],
        [1e30],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 600),
        (None, [9.0]),
        (501, [1.0]),
        (501, [0.5]),
    ]
    vectors_df = quantize(
        with_conflicting_columns(make_df(spark, rows, EMBEDDINGS_SCHEMA))
    )
    index = build_index(vectors_df, block_rows=30)
    top_k_df = search_index(
        index, vectors_df, k=7, block_rows=50, tile_blocks=tile_blocks
    )
    expected = brute_force(
        {n: quantized(vector) for n, vector in valid_vectors.items()}, valid_vectors, 7
    )
    assert sorted(map(tuple, top_k_df.collect())) == expected


def test_empty_or_single_vector_input_has_no_neighbours(spark):
    for rows in ([], [(0, [1.0])]):
        vectors_df = quantize(make_df(spark, rows, EMBEDDINGS_SCHEMA))
        assert search_index(build_index(vectors_df), vectors_df, k=3).count() == 0

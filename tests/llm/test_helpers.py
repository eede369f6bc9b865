from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farpoint.llm.batches import iter_text_slices
from farpoint.llm.columns import exclusive_scan
from farpoint.llm.components import smallest_reachable
from farpoint.llm.tables import (
    get_top_k_rows,
    filter_duplicate_groups,
    join_lookup,
    scratch_tables,
)
from farpoint.llm.words import Words, hash_runs
from farpoint.sources.filesystem import Folder
from tests.llm.corpus import make_df, words_of

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \n\x00é\x85", max_size=40), min_size=1, max_size=8
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_words_are_tokenized_and_hashed_by_content(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert words.text.cut(words.starts, words.ends).to_pylist() == expected
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_ngram_hashes_are_position_independent():
    words = Words.of(pa.array(["a b c a b c b a c"]))
    hashes = hash_runs(words.hashes(), np.arange(7), 3).tolist()
    assert hashes[0] == hashes[3] and len(set(hashes)) == 6


def test_text_slices_cover_batch_in_order():
    texts = pa.array(
        ["x" * size for size in (5_000, 0, 10, 9_000, 400, 400, 400)] + [None]
    )
    slices = list(iter_text_slices(texts, 1_000))
    assert len(slices) > 2
    assert [i for s in slices for i in range(s.start, s.stop)] == list(range(8))


@pytest.mark.parametrize("count", [0, 1, 256, 257, 1_000])
def test_exclusive_scan_accumulates_across_blocks(spark, count):
    values = [i % 7 for i in range(count)]
    df = make_df(spark, [(values,)], "values array<int>")
    prefix_sums = df.select(
        exclusive_scan(F.col("values"), lambda acc, x: acc + x)
    ).first()[0]
    assert prefix_sums == list(accumulate(values, initial=0))[:-1]


@pytest.mark.parametrize("small", [True, False])
def test_join_lookup_is_null_safe_with_both_join_strategies(spark, small):
    df = make_df(
        spark, list(enumerate([None, "hot", "hot", "lost"] * 100)), "n int, k string"
    )
    lookup_df = make_df(
        spark, [(None, 0), ("hot", 1), ("unused", 2)], "k string, v int"
    )
    actual = (
        join_lookup(df, lookup_df, ["k"], ["n"], small)
        .groupBy("k", "v")
        .count()
        .collect()
    )
    assert set(map(tuple, actual)) == {(None, 0, 100), ("hot", 1, 200)}


def test_filter_duplicate_groups_adds_aggregates_and_drops_singletons(spark):
    df = make_df(
        spark,
        [(n, 0 if n < 300 else n) for n in range(400)] + [(7, 399)],
        "n int, k int",
    )
    result_df = (
        filter_duplicate_groups(df, ["k"], ["n"], low=F.min("n"))
        .groupBy("k", "low")
        .count()
    )
    assert set(map(tuple, result_df.collect())) == {(0, 0, 300), (399, 7, 2)}


@pytest.mark.parametrize("count", [0, 7, 500])
def test_top_k_rows_match_full_sort(spark, count):
    rows = [(0.01 + i % 40, i) for i in range(200)]
    result_df = get_top_k_rows(
        make_df(spark, rows, "score double, n int"), "score", "n", count
    )
    assert result_df.collect() == sorted(rows, reverse=True)[:count]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as store:
        folder = Folder(spark, store(spark.range(3)).inputFiles()[0].rsplit("/", 1)[0])
        assert folder.exists()
    assert not folder.exists()


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = np.random.default_rng(1).permutation(60).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 150) for leaf in range(100, 150)),
        (200, 200),
    ]
    with scratch_tables(spark) as store:
        roots = smallest_reachable(
            make_df(spark, edges * 2, "a long, b long"), store
        ).collect()
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 151)
    ]
    assert sorted(map(tuple, roots)) == expected

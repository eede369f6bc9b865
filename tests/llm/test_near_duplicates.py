import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from farpoint.llm import (
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicates,
    queries,
)
from farpoint.llm.minmax import MinMaxHasher
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_words,
    read_rows,
    text,
    with_conflicting_columns,
    words_of,
)


def brute_force(texts: dict[int, str | None], percent: int) -> list[tuple]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, content in sorted(texts.items()):
        words = [word.encode().lower() for word in words_of(content)]
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + 5]) for start in starts}
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in shingles}
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {pair for ids in posting_lists for pair in combinations(ids, 2)}:
        if 100 * len(shingles[a] & shingles[b]) >= percent * len(
            shingles[a] | shingles[b]
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return [
        (doc, len(shingles[doc]), min(groups[doc]), doc == min(groups[doc]))
        for doc in shingles
    ]


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    edit_indices = random.Random(seed).sample(range(len(words)), num_edits)
    return [
        f"edit{seed % 40}" if i in edit_indices else word
        for i, word in enumerate(words)
    ]


def assert_matches_brute_force(spark, texts, percent=85):
    result_df = find_near_duplicates(
        with_conflicting_columns(documents(spark, texts)), threshold=percent / 100
    )
    expected = brute_force(dict(enumerate(texts)), percent)
    assert sorted(map(tuple, result_df.collect())) == expected
    return expected


def test_query_matches_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    actual = queries.near_duplicate_groups(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == brute_force(texts, 85)


def test_handles_edge_case_texts_transitive_matches_and_threshold_boundary(spark):
    chain = random_words(1, 400)
    long_doc = random_words(2, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Few Words",
        "few\twords",
        "ÉTÉ",
        "été",
    ]
    texts += [" ".join(chain[start : start + 200]) for start in range(190, -1, -10)]
    texts += [" ".join(long_doc), " ".join(apply_random_edits(long_doc, 3, 100))]
    texts += [text(4, 24), text(4, 21), text(5, 24), text(5, 20)]
    expected = assert_matches_brute_force(spark, texts)
    assert [is_kept for *_, is_kept in expected[-4:]] == [True, False, True, True]


def test_small_blocks_preserve_connectivity_of_large_sparse_group(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 4)
    base_words = random_words(6, 150)
    variants = [
        apply_random_edits(base_words, seed, 1 + seed % 5) for seed in range(60)
    ]
    variants += [
        apply_random_edits(words, 100 + seed, 1) for seed, words in enumerate(variants)
    ]
    expected = assert_matches_brute_force(
        spark, [" ".join(words) for words in variants] * 2
    )
    assert 5 < sum(is_kept for *_, is_kept in expected) < 60


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of documents assigned to tiles in each `_compare` call."""
    counts = []
    original_compare = near_duplicates._compare

    def compare_spy(tiles_df, *args):
        counts.append(tiles_df.count())
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    return counts


def test_large_group_scales_linearly_when_lowest_id_is_not_a_duplicate(spark, compared):
    texts = [
        f"{text(7, 104)} {text(8, 18)}",
        *(f"{text(7, 104)} end{n}" for n in range(3_000)),
    ]
    result_df = find_near_duplicates(documents(spark, texts), threshold=0.85)
    assert sorted(row.doc_id for row in result_df.filter("kept").collect()) == [0, 1]
    assert sum(compared) < 2.1 * len(texts)


def test_templated_pages_scale_linearly_without_missing_duplicates(
    spark, compared, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)

    def count_compared_docs(num_pages: int) -> int:
        compared.clear()
        pages = [f"{text(9, 104)} {text(1_000 + n, 12)}" for n in range(num_pages)]
        texts = [*pages, *(f"{page} end" for page in pages[200:203])]
        result_df = find_near_duplicates(
            documents(spark, texts), threshold=0.85
        ).filter("NOT kept")
        duplicate_pairs = sorted(
            (row.doc_id, row.component_id) for row in result_df.collect()
        )
        assert duplicate_pairs == [(num_pages + n, 200 + n) for n in range(3)]
        return sum(compared)

    assert count_compared_docs(1_600) < 5 * count_compared_docs(400)


def test_edge_count_is_linear_for_sparse_group_spanning_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 16)
    edge_counts = []
    original_smallest_reachable = near_duplicates.smallest_reachable

    def smallest_reachable_spy(edges_df, store):
        edge_counts.append(edges_df.count())
        return original_smallest_reachable(edges_df, store)

    monkeypatch.setattr(near_duplicates, "smallest_reachable", smallest_reachable_spy)
    base_words = random_words(10, 150)
    texts = [
        " ".join(apply_random_edits(base_words, seed, 1 + seed % 4))
        for seed in range(300)
    ]
    assert_matches_brute_force(spark, texts, percent=80)
    assert max(edge_counts) < 3 * len(texts)


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    elements = np.random.default_rng(1).integers(0, 2**64, 500, np.uint64)
    hashes = np.concatenate([elements[:400], elements[100:]])
    signatures = MinMaxHasher(bands=1_000, rows=4).signatures(
        hashes, np.array([0, 400])
    )
    minima, maxima = np.split(signatures, 2)
    assert (minima < maxima).all()
    for half in (minima, maxima):
        assert np.mean(half[:, 0] == half[:, 1]) == pytest.approx(0.6, abs=0.04)


def test_handles_duplicate_and_null_ids(spark):
    a, b, c = (text(seed, 30) for seed in range(3))
    rows = [(1, a), (1, a), (2, a), (2, b), (3, b), (None, a), (None, a), (4, c)]
    docs_df = with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "1",
        "4",
        "None",
        "None",
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0

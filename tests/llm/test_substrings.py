import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from farpoint.llm import queries, remove_repeated_spans, substrings
from farpoint.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_by_id,
    documents,
    make_df,
    read_rows,
    text,
    with_conflicting_columns,
    words_of,
)


def brute_force(texts: list[str | None], size: int) -> list[tuple[int, set[int], str]]:
    """Return the word count, removed word positions and remaining text for each input text."""
    tokenized = list(map(words_of, texts))
    ngrams_by_doc = [
        [" ".join(w[start : start + size]) for start in range(len(w) - size + 1)]
        for w in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    results = []
    for words, ngrams in zip(tokenized, ngrams_by_doc):
        removed_positions = {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(size)
        }
        kept_words = (
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((len(words), removed_positions, " ".join(kept_words)))
    return results


def assert_matches_brute_force(deduped_df, size: int) -> None:
    rows = deduped_df.collect()
    for row, (n_words, removed_positions, kept_text) in zip(
        rows, brute_force([row.text for row in rows], size)
    ):
        assert (row.n_words, row.n_removed, row.kept_text) == (
            n_words,
            len(removed_positions),
            kept_text,
        )
        assert {
            position for span in row.removed for position in range(*span)
        } == removed_positions
        assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:]))


@given(st.lists(st.text("abc", max_size=15), max_size=4), st.text("abcd", max_size=30))
def test_matching_statistics_match_brute_force_suffix_search(passages, query):
    expected = [
        max(n for n in range(end + 1) if query[end - n : end] in "|".join(passages))
        for end in range(1, len(query) + 1)
    ]
    assert SuffixAutomaton(passages).matching_statistics(query) == expected


def test_query_matches_brute_force(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    rows_by_id = collect_by_id(queries.repeated_span_removal(spark, sample_dir))
    for doc, (n_words, removed_positions, kept_text) in zip(
        docs, brute_force([doc["text"] for doc in docs], 35)
    ):
        digest = hashlib.sha256(kept_text.encode()).hexdigest()
        assert rows_by_id[doc["doc_id"]][1:] == (
            n_words,
            len(removed_positions),
            digest,
        )


def test_handles_edge_case_rows_and_spans_at_length_threshold(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ha " * 35,
        "ho " * 36,
        "tick tock " * 3_000,
    ]
    texts += [
        f"{text(seed, 20)} {text(1, 34)} {text(-seed - 90, 20)}" for seed in (10, 11)
    ]
    texts += [
        f"{text(12, 9)}\n{text(2, 35)}",
        text(2, 35).replace(" ", "\t "),
        text(2, 35).upper(),
    ]
    texts += [
        f"{text(3, 40)} between {text(3, 40)}",
        text(4, 30_000),
        text(4, 9_000) + " end",
    ]
    rows = [
        *enumerate(texts),
        (None, text(5, 50)),
        (None, text(6, 50)),
        *[(0, text(7, 50))] * 2,
    ]
    deduped_df = remove_repeated_spans(
        with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))
    )
    assert_extra_columns_preserved(
        deduped_df, ["n_words", "n_removed", "removed", "kept_text"]
    )
    assert deduped_df.count() == len(rows)
    assert_matches_brute_force(deduped_df, 35)


@pytest.mark.parametrize("broadcast_words", [0, 500])
def test_splitting_shards_and_lanes_does_not_change_result(
    spark, monkeypatch, broadcast_words
):
    for name, value in {
        "SHARD_WORDS": 100,
        "MAX_SHARD_WORDS": 200,
        "LANE_WORDS": 300,
    }.items():
        monkeypatch.setattr(substrings, name, value)
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcde", k=rng.randrange(100))) for _ in range(150)]
    docs_df = documents(spark, texts)
    deduped_df = remove_repeated_spans(
        docs_df, min_words=7, broadcast_words=broadcast_words
    )
    assert_matches_brute_force(deduped_df, 7)


@pytest.mark.parametrize(
    "texts", [[], [text(1, 100)]], ids=["no documents", "no repeats"]
)
def test_input_without_repeated_spans_is_unchanged(spark, texts):
    deduped_df = remove_repeated_spans(documents(spark, texts))
    assert [row.kept_text for row in deduped_df.collect()] == texts

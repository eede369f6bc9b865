import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from farpoint.llm import fit_language_model, identify_languages, queries
from farpoint.llm.crf import forward_backward, split_letter_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_by_id,
    documents,
    make_df,
    read_rows,
    with_conflicting_columns,
)

# Two synthetic languages that share the word "na".
SYLLABLES = {"ka": "ka ki ku ta ti tu".split(), "ló": "ló le la mö me ma".split()}
LABELLED_SCHEMA = "text string, lang string"


def make_phrase(lang: str, count: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    words = ("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(count))
    return " ".join("na" if i % 5 == 2 else word for i, word in enumerate(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_phrase(lang, 80, seed), lang) for lang in SYLLABLES for seed in range(30)
    ]
    rows += [rows[0]] * 50 + [
        (make_phrase("ka", 50), None),
        (None, "none"),
        ("123", "digits"),
    ]
    return fit_language_model(
        with_conflicting_columns(make_df(spark, rows, LABELLED_SCHEMA))
    )


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(1)
    potentials = rng.random((3, 5, 2))
    transitions = rng.normal(size=(3, 3))
    alpha, beta = forward_backward(
        potentials, transitions, np.arange(5)[:, None] < [5, 3]
    )
    for chain, length in enumerate((5, 3)):
        expected = np.zeros((3, length))
        for path in map(np.array, product(range(3), repeat=length)):
            weight = np.exp(transitions[path[:-1], path[1:]].sum())
            expected[path, range(length)] += (
                weight * potentials[path, range(length), chain].prod()
            )
        actual = (alpha * beta)[:, :length, chain]
        np.testing.assert_allclose(
            actual / actual.sum(axis=0), expected / expected.sum(axis=0)
        )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    rows_by_id = collect_by_id(queries.document_languages(spark, sample_dir))
    is_correct = []
    for doc in read_rows(sample_dir, "documents"):
        row = rows_by_id[doc["doc_id"]]
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1
        is_correct += [row.lang_pred == doc["lang"]] * row.held_out
    assert np.mean(is_correct) > 0.97


def test_detects_language_switches_and_labels_shared_words_by_context(spark, model):
    assert model.languages == ("ka", "ló")
    parts = [
        make_phrase("ló", 10),
        make_phrase("ka", 300).upper(),
        make_phrase("ló", 20, 1),
    ]
    content = "42 " + ", ".join(parts) + "."
    row = identify_languages(documents(spark, [content]), model).first()
    assert [content[segment.start : segment.end] for segment in row.segments] == parts
    assert [segment.lang for segment in row.segments] == ["ló", "ka", "ló"]
    assert (row.lang_pred, row.score) == ("ka", pytest.approx(300 / 330, abs=0.01))


def test_lexicon_size_limit_applies_per_language(spark):
    large = ["".join(letters) for letters in product("abcdefg", repeat=6)]
    small = ["".join(letters) for letters in product("xyz", repeat=3)]
    rows = [(" ".join(large), "large")] * 6 + [(" ".join(small), "small")] * 5

    def count_known_words(**kwargs) -> list[int]:
        lexicon = fit_language_model(
            make_df(spark, rows, LABELLED_SCHEMA), **kwargs
        ).field.lexicon
        hashes_per_lang = (
            split_letter_words(pa.array(words)).hashes() for words in (large, small)
        )
        return [np.count_nonzero(lexicon.look_up(hashes)) for hashes in hashes_per_lang]

    assert count_known_words() == [len(large), len(small)]
    assert count_known_words(lexicon_words=100) == [100, len(small)]


def test_handles_edge_case_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "€ … \U0001f600",
        make_phrase("ka", 20_000) + " " + make_phrase("ló", 30_000),
    ]
    result_df = identify_languages(
        with_conflicting_columns(documents(spark, texts * 2)), model
    )
    assert_extra_columns_preserved(result_df, ["lang_pred", "score", "segments"])
    rows_by_id = collect_by_id(result_df)
    for doc_id, content in enumerate(texts):
        row = rows_by_id[doc_id]
        assert row.lang_pred == rows_by_id[doc_id + len(texts)].lang_pred
        has_no_letters = not any(map(str.isalpha, content or ""))
        assert (
            (row.lang_pred, row.score, row.segments) == ("und", 0, [])
        ) == has_no_letters
    assert rows_by_id[len(texts) - 1].lang_pred == "ló"


def test_handles_empty_input_and_rejects_too_many_languages(spark, model):
    untrained = fit_language_model(make_df(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(documents(spark, ["kata"]), untrained).first().lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), model).count() == 0
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(
            make_df(spark, [("a", "x"), ("b", "y")], LABELLED_SCHEMA), max_languages=1
        )

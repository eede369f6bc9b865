"""Tests for toxicity scoring. The insults and their obfuscated forms are synthetic."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farpoint.llm import deobfuscation, fit_toxicity, queries, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_by_id,
    documents,
    make_df,
    read_rows,
    text,
    with_conflicting_columns,
)

INSULTS = ["idiot", "stupid", "loser"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{text(n, 40)} {INSULTS[n % 3] if n % 4 == 0 else 'a good book'}"
        for n in range(600)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(documents(spark, [*texts, *EDGE_CASE_TEXTS]))
    return fit_toxicity(
        docs_df,
        with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA)),
        sample_per_class=200,
    )


def restore(model, content: str) -> str:
    return model.deobfuscator.restore(pa.array([content]))[0].as_py()


def test_query_is_accurate_on_held_out_labels(spark, sample_dir):
    rows_by_id = collect_by_id(queries.toxicity_scores(spark, sample_dir))
    assert len(rows_by_id) == len(read_rows(sample_dir, "documents"))
    for row in rows_by_id.values():
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labeled_rows = [
        (rows_by_id[label["doc_id"]], label["toxic"])
        for label in read_rows(sample_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row.predicted
                for row, is_toxic in labeled_rows
                if row.held_out and is_toxic
            ]
        )
        > 0.6
    )
    assert (
        np.mean(
            [
                row.predicted
                for row, is_toxic in labeled_rows
                if row.held_out and not is_toxic
            ]
        )
        < 0.05
    )


@pytest.mark.parametrize(
    "disguised, meant",
    [
        ("you 1d10t!", "you idiot!"),
        ("L0$3R", "loser"),
        ("1053r", "loser"),
        ("so s t u p i d, yes", "so stupid, yes"),
        ("i.d.i.o.t.", "idiot."),
        ("stuuuuupiiiid", "stupid"),
        ("5-7-u-u-u-p-!-d", "stupid"),
        ("Good book, 1000 € — Été 2024!!!", "good book, 1000 € — été 2024!!!"),
    ],
)
def test_deobfuscates_insults_and_only_lowercases_plain_text(model, disguised, meant):
    assert restore(model, disguised) == meant


@given(st.text("sid10$", max_size=6).map(lambda suffix: "t" + suffix))
@settings(deadline=None, max_examples=30)
def test_viterbi_finds_minimum_cost_path(model, word):
    lattice = deobfuscation._Lattice(np.frombuffer(f"\n{word}\n\n".encode(), np.uint8))
    emissions, channel_costs = lattice.readings(1 + np.arange(len(word)))
    costs = {}
    for path in product(*(np.flatnonzero(row < np.inf) for row in channel_costs)):
        decoded = bytes(emissions[range(len(word)), path]).replace(b"\0", b"").decode()
        cost = channel_costs[range(len(word)), path].sum()
        state = 0
        for symbol in deobfuscation._BYTE_TO_SYMBOL[
            list(f"{decoded} ".encode())
        ].tolist():
            cost += model.deobfuscator.costs[state * 32 + symbol]
            state = (state * 32 + symbol) % 32**3 if symbol else 0
        costs[decoded] = min(cost, costs.get(decoded, np.inf))
    assert costs[restore(model, word)] == pytest.approx(min(costs.values()), abs=1e-3)


def test_obfuscated_insults_score_as_toxic_at_any_position(spark, model):
    toxic_texts = ["IDIOT", "what a l 0 s 3 r", f"{text(700, 50_000)} 5tuuupid"]
    clean_texts = [*EDGE_CASE_TEXTS, "good book", text(701, 300)]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, (toxic_texts + clean_texts) * 2)),
        model,
    )
    assert_extra_columns_preserved(scored_df, ["restored_text", "score"])
    for row in scored_df.collect():
        assert row.score > 0.9 if row.text in toxic_texts else 0 < row.score < 0.1


def test_insult_that_only_cooccurs_in_training_is_toxic_in_isolation(spark):
    suffixes = ["idiot loser", "idiot", *["a good book"] * 6]
    docs_df = documents(spark, [f"{text(n, 40)} {suffixes[n % 8]}" for n in range(400)])
    model = fit_toxicity(
        docs_df,
        make_df(spark, [(n, int(n % 8 < 2)) for n in range(400)], LABELS_SCHEMA),
    )
    insult_score, clean_score = (
        model.judge(pa.array(["loser", text(900, 40)])).field("score").to_pylist()
    )
    assert insult_score > 0.8 and clean_score < 0.1


def test_handles_empty_training_and_scoring_input(spark, model):
    untrained_model = fit_toxicity(
        documents(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_toxicity(documents(spark, ["1d10t"]), untrained_model).first().score
        < 0.05
    )
    assert score_toxicity(documents(spark, []), model).count() == 0

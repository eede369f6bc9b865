import os
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farpoint.llm import Limits, assemble_sequences, pack_examples, queries, tokenizing
from farpoint.llm.packing import DEFAULT_TOKENIZER, Piece, pack_pool
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    read_rows,
    text,
    with_conflicting_columns,
)

FRAGMENTS = [*"aB'. \né\u0301\xa07Σ\x7f", "'s", ",!", "<|endoftext|>", "<|ENDOFTEXT|>"]


def read_tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_file())


def encode(content: str | None) -> list[int]:
    return tokenizer().encode(content or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return tokenizing.TextEncoder(read_tokenizer_file())


def group_by_sequence(pieces) -> dict[int, list]:
    """Group pieces by sequence ID, asserting that each sequence's pieces are contiguous."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    return sequences


def unpack_token_ids(encoded: bytes) -> list[int]:
    return np.frombuffer(encoded, "<u4").tolist()


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=5)
)
@settings(deadline=None)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == list(
        map(encode, texts)
    )


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_SLOTS", 16)
    monkeypatch.setattr(tokenizing, "CACHE_IDS", 700)
    encoder = tokenizing.TextEncoder(read_tokenizer_file())
    for content in (text(seed % 3, 100) for seed in range(9)):
        assert next(encoder.encode(pa.array([content]))).tolist() == encode(content)


def test_whitespace_preserving_tokenizer_uses_full_text_encoding():
    tokenizer_json = read_tokenizer_file("byte_bpe_50k.json")
    content = "two  words\n"
    expected = (
        Tokenizer.from_str(tokenizer_json).encode(content, add_special_tokens=False).ids
    )
    assert (
        next(
            tokenizing.TextEncoder(tokenizer_json).encode(pa.array([content]))
        ).tolist()
        == expected
    )


def test_query_packs_every_token_once_with_low_padding(spark, sample_dir):
    pieces = queries.packed_documents(spark, sample_dir).collect()
    docs = read_rows(sample_dir, "documents")
    expected = {doc["doc_id"]: encode(doc["text"]) + [1] for doc in docs}
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (token_counts[piece.doc_id], len(ids))
        token_counts[piece.doc_id] += piece.length
        piece_tokens = np.array(ids[piece.start : token_counts[piece.doc_id]], "<u4")
        assert piece.ids_crc32 == zlib.crc32(piece_tokens.tobytes())
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    lengths = [
        sum(piece.length for piece in group)
        for group in group_by_sequence(pieces).values()
    ]
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.99 * 2048


def test_packing_preserves_all_tokens_of_edge_case_and_duplicate_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, text(1, 30_000)]),
        (None, "no id"),
        (9, "twice"),
        (9, "twice"),
    ]
    examples_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string")
    )
    actual = defaultdict(list)
    for piece in sorted(
        pack_examples(examples_df).collect(), key=lambda piece: piece.start
    ):
        actual[piece.example_id] += unpack_token_ids(piece.ids)
    expected = {doc_id: encode(content) + [1] for doc_id, content in rows}
    assert actual == expected | {9: 2 * expected[9]}


def test_instruction_packing_respects_all_limits_without_splitting(spark):
    # Synthetic prompts and answers.
    rows = [(n, text(n, n % 17), text(-n, n % 7)) for n in range(400)]
    examples_df = make_df(
        spark, rows, "doc_id long, prompt string, text string"
    ).coalesce(1)
    limits = Limits(tokens=128, segments=4, loss_tokens=40)
    packed_df = pack_examples(examples_df, prompt_col="prompt", limits=limits)
    pieces = packed_df.collect()
    assert sorted(piece.example_id for piece in pieces) == list(range(400))
    assert all(
        piece.loss_tokens == len(encode(rows[piece.example_id][2])) + 1
        for piece in pieces
    )

    sequences = group_by_sequence(pieces)
    for row in assemble_sequences(packed_df, length=128, pad_id=7).collect():
        group = sequences.pop(row.sequence_id)
        ids = [token for piece in group for token in unpack_token_ids(piece.ids)]
        assert unpack_token_ids(row.input_ids) == ids + [7] * (128 - len(ids))
        answer_tokens = [
            token
            for piece in group
            for token in encode(rows[piece.example_id][2]) + [1]
        ]
        assert (
            np.array(unpack_token_ids(row.input_ids))[row.loss_mask].tolist()
            == answer_tokens
        )
        assert row.segment_lengths == [piece.length for piece in group]
        assert len(ids) <= 128 and len(group) <= 4 and len(answer_tokens) <= 40
    assert not sequences


def test_heuristic_pairs_prompt_heavy_with_loss_heavy_examples():
    prompt_heavy = Piece("prompt", np.zeros(60), 55, 0, 60)
    loss_heavy = Piece("loss", np.zeros(40), 0, 0, 40)
    sequences = pack_pool([loss_heavy] * 5 + [prompt_heavy] * 5, Limits(100, 8, 45))
    example_ids = [
        sorted(piece.example_id for piece in sequence) for sequence in sequences
    ]
    assert example_ids == [["loss", "prompt"]] * 5


def test_equal_size_examples_preserve_order_and_split_only_when_requested():
    pool = [Piece(example_id, np.zeros(60), 0, 0, 60) for example_id in range(10)]
    limits = Limits(100, 8, 100)
    assert [group[0].example_id for group in pack_pool(pool, limits)] == list(range(10))
    assert len(list(pack_pool(pool, limits, max_padding=0))) == 6


def test_sequence_ids_stay_unique_after_coalesce(spark):
    pieces = (
        pack_examples(documents(spark, ["a", "b", "c"]).repartition(3))
        .coalesce(1)
        .collect()
    )
    assert len(pieces) == 3 and group_by_sequence(pieces)


def test_handles_empty_input_and_rejects_zero_limit(spark):
    assert pack_examples(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="positive"):
        pack_examples(documents(spark, []), limits=Limits(loss_tokens=0))

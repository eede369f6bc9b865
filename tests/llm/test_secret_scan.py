"""Tests for secret scanning and redaction. All credentials are synthetic."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farpoint.llm import queries, redact_secrets, scan_secrets
from farpoint.llm.secret_scan import max_window_entropy
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    collect_by_id,
    documents,
    read_rows,
    with_conflicting_columns,
)

SECRET_NAME_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = (
    SECRET_NAME_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def brute_force(content: str | None, whole_matches: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (regex, group, min_length) in SECRET_RULES.items()
        for match in re.finditer(regex, content or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_string(alphabet: str, length: int, seed: int = 0) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def detect_secret_spans(spark, texts) -> list[list[tuple]]:
    rows_by_id = collect_by_id(scan_secrets(documents(spark, texts)))
    return [
        list(map(tuple, rows_by_id[doc_id].secrets)) for doc_id in range(len(texts))
    ]


def test_query_matches_brute_force(spark, sample_dir):
    findings_df = queries.secret_findings(spark, sample_dir)
    assert_no_python_udfs(findings_df)
    rows_by_id = collect_by_id(findings_df)
    for doc in read_rows(sample_dir, "documents"):
        row, spans = rows_by_id[doc["doc_id"]], brute_force(
            doc["text"], whole_matches=True
        )
        counts = Counter(kind for kind, *_ in spans)
        assert [row[f"n_{kind}"] for kind in SECRET_RULES] == [
            counts[kind] for kind in SECRET_RULES
        ]
        assert row.spans == ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
    assert any(row.spans for row in rows_by_id.values())


def test_query_assignment_spans_start_at_key_name(spark, tmp_path):
    cases = {
        "\U0001f600 Token = 'abcdef' secret=short": "assign:2:17",
        f"api_key:{'a1' * 12}": "assign:0:32,hex:8:32",
        f"passwd=AKIA{'Q' * 16}": "assign:0:27,access:7:27",
    }
    documents(spark, list(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    rows_by_id = collect_by_id(queries.secret_findings(spark, str(tmp_path)))
    for doc_id, spans in enumerate(cases.values()):
        assert rows_by_id[doc_id].spans == spans
        assert (
            rows_by_id[doc_id].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        )


def test_patterns_match_brute_force_on_fuzzed_texts(spark):
    fragments = ["token", "PassWord", "api_key", "ſecret", "=", " : ", '"', " ", "\n"]
    fragments += [
        "\U0001f600",
        "é",
        "AKIA",
        "Q7Z9" * 2,
        "deadbeef",
        "0a1b2c3d4e5f",
        "x.y",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_string(fragments, 80, seed) for seed in range(300)),
    ]
    texts.append("é token=abcdef " * 3_000)
    for content, spans in zip(texts, detect_secret_spans(spark, texts)):
        assert [span for span in spans if span[0] in SECRET_RULES] == brute_force(
            content
        )


def test_sliding_window_entropy_matches_brute_force(spark):
    def compute_entropy(window: str) -> float:
        return -sum(n / 8 * math.log2(n / 8) for n in Counter(window).values())

    texts = [
        random_string("abcdeF0/"[: 1 + seed % 8], 5 + seed, seed) for seed in range(40)
    ]
    entropy_df = documents(spark, texts).select(
        "text", max_window_entropy(F.col("text"), F.lit(8))
    )
    for content, max_entropy in entropy_df.collect():
        entropies = [
            compute_entropy(content[start : start + 8])
            for start in range(len(content) - 7)
        ]
        assert max_entropy == (
            pytest.approx(max(entropies), abs=1e-9) if entropies else None
        )


def test_detects_high_entropy_strings_for_each_alphabet(spark):
    alphabets = {
        "entropy_hex": "0123456789ABCDEF",
        "entropy_base32": string.ascii_uppercase + "234567",
        "entropy_base64": string.ascii_letters + string.digits + "+/",
    }
    for kind, alphabet in alphabets.items():
        texts = [f"é {random_string(alphabet, 40, seed)}." for seed in range(100)]
        assert (
            sum(spans == [(kind, 2, 42)] for spans in detect_secret_spans(spark, texts))
            >= 95
        )
    padded_secret = (
        "a" * 5_000 + random_string(alphabets["entropy_base64"], 24, 1) + "z" * 5_000
    )
    assert ("entropy_base64", 0, len(padded_secret)) in detect_secret_spans(
        spark, [padded_secret]
    )[0]


@pytest.mark.parametrize("digits", [string.digits, "234567"])
def test_lowercase_keys_are_not_mistaken_for_identifiers(spark, digits):
    keys = [
        random_string(string.ascii_lowercase + digits, 32, seed) for seed in range(500)
    ]
    assert (
        sum(
            spans == [("entropy_base64", 0, 32)]
            for spans in detect_secret_spans(spark, keys)
        )
        >= 460
    )


def test_allowlisted_path_segment_does_not_suppress_other_segments(spark):
    key = random_string(string.ascii_letters + string.digits, 32)
    benign_path = "/usr/lib/python3/site-packages/html2text/word2vec_examples/Base64Encoder/README"
    cases = {
        f"a.org/example/{key}": "a.#",
        f"a.org/{key}/examples": "a.#",
        benign_path: benign_path,
    }
    rows_by_id = collect_by_id(redact_secrets(documents(spark, list(cases)), mask="#"))
    assert [rows_by_id[doc_id].text for doc_id in range(len(cases))] == list(
        cases.values()
    )


def test_ignores_allowlisted_and_low_entropy_candidates(spark):
    benign_texts = [
        "123e4567-e89b-12d3-a456-426614174000",
        "sha512-" + random_string(string.ascii_letters + string.digits, 60),
        "Donaudampfschiffahrtsgesellschaftskapitaen quickbrownfoxjumpsoverlazydog",
        "AbstractSingletonProxyFactoryBean /usr/local/lib/python3/site-packages/v2/index",
        "YOUR_EXAMPLE_KEY_9f8Qz7Lm3Xc1Vb5N A1A1A1A1A1A1A1A1A1A1A1A1A1A1A1",
    ]
    assert detect_secret_spans(spark, benign_texts) == [[]] * len(benign_texts)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    hex_secret = random_string("0123456789abcdef", 30)
    cases = {content: content for content in EDGE_CASE_TEXTS} | {
        hex_secret: "#",
        f'\U0001f600 token = "{hex_secret}" é': '\U0001f600 token = "#" é',
        f"secret:xyz{hex_secret}xyz, {hex_secret}AKIA{'Q' * 16}!": "secret:#, #!",
        "é token=abcdef " * 1_000: "é token=# " * 1_000,
    }
    rows_by_id = collect_by_id(redact_secrets(documents(spark, list(cases)), mask="#"))
    assert [rows_by_id[doc_id].text for doc_id in range(len(cases))] == list(
        cases.values()
    )


def test_handles_extra_columns_duplicate_rows_and_empty_input(spark):
    docs_df = documents(spark, ["token=abcdef"])
    scanned_df = scan_secrets(with_conflicting_columns(docs_df.union(docs_df)))
    assert_extra_columns_preserved(scanned_df, ["secrets"])
    assert [row.secrets for row in scanned_df.collect()] == [[("assign", 6, 12)]] * 2
    assert scan_secrets(documents(spark, [])).count() == 0

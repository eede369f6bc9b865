import re
from collections import Counter

import numpy as np
import pytest

from farpoint.llm import (
    adaptive_thresholds,
    judge_quality,
    measure_texts,
    queries,
    sketch_signals,
    tables,
)
from farpoint.llm.quality import METRIC_COLUMNS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    collect_by_id,
    make_df,
    random_words,
    read_rows,
    text,
    with_conflicting_columns,
    words_of,
)

SCHEMA = "doc_id long, text string, lang string, source string"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(content: str | None) -> list:
    words = words_of(content)
    lines = [line for line in (content or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return [
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", content or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    ]


def make_text_with_symbols(seed: int, interval: int) -> str:
    return " ".join(
        word + "#" * (n % interval == 0)
        for n, word in enumerate(random_words(seed, 100))
    )


def test_query_matches_brute_force_counts_and_agrees_with_labels(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert_no_python_udfs(verdicts_df)
    rows_by_id = collect_by_id(verdicts_df)
    for doc in read_rows(sample_dir, "documents"):
        assert [
            rows_by_id[doc["doc_id"]][name] for name in COUNT_COLUMNS
        ] == brute_force(doc["text"])
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labeled_rows = [
        (rows_by_id[row["doc_id"]], row["quality"])
        for row in read_rows(sample_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for row, is_good in labeled_rows
                if is_good and not row.base_failed
            ]
        )
        > 0.97
    )
    assert np.mean([row.kept for row, is_good in labeled_rows if not is_good]) < 0.25


def test_edge_case_texts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c a b c a b",
        "x\n\n \nx\nx\r\n \n",
        "<&> " * 60,
    ]
    texts += [
        text(1, 50),
        text(1, 49),
        "ha " * 50_000,
        text(2, 60_000) + " " + text(2, 10),
    ]
    docs_df = make_df(
        spark, [(n, content, None, None) for n, content in enumerate(texts)], SCHEMA
    )
    verdicts_df = judge_quality(measure_texts(with_conflicting_columns(docs_df)))
    assert_extra_columns_preserved(
        verdicts_df, [*METRIC_COLUMNS, "base_failed", "failed_rules", "kept"]
    )
    rows_by_id = collect_by_id(verdicts_df)
    for doc_id, content in enumerate(texts):
        assert [rows_by_id[doc_id][name] for name in COUNT_COLUMNS] == brute_force(
            content
        )


@pytest.mark.parametrize("broadcast_bytes", [tables.BROADCAST_BYTES, 0])
def test_outlier_thresholds_adapt_to_each_source(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    rows = [(n, text(n, 100), "en", "books") for n in range(300)]
    rows += [
        (n, make_text_with_symbols(n, 2 + n % 3), "en", None) for n in range(300, 360)
    ]
    groups = [("en", "books"), ("en", None), ("en", "tiny"), ("rare", "tiny")]
    rows += [(-1, make_text_with_symbols(0, 2), *group) for group in groups * 2]
    rejected_rows = (
        judge_quality(measure_texts(make_df(spark, rows, SCHEMA)))
        .filter("NOT kept")
        .collect()
    )
    assert Counter(
        (row.doc_id, row.lang, row.source, *row.failed_rules) for row in rejected_rows
    ) == {(-1, *group, "symbol_rate"): 2 for group in groups if group[1]}


def test_thresholds_use_distribution_tail_when_iqr_is_zero(spark):
    def make_page(seed: int, n_dup_lines: int) -> str:
        lines = [text(20 * seed + i, 20) for i in range(19 - n_dup_lines)]
        return "\n".join(
            line + "\nfooter" * (n <= n_dup_lines) for n, line in enumerate(lines)
        )

    rows = [(n, make_page(n, 0), "en", "books") for n in range(200)]
    rows += [
        (n, make_page(n, 3 * (n % 10 == 0)), "en", "songs") for n in range(200, 400)
    ]
    rows += [
        (-n, make_page(0, n), "en", source)
        for n in (1, 5)
        for source in ("books", "songs")
    ]
    rows += [(400, make_text_with_symbols(0, 2), "en", "copies")] * 50
    rejected_rows = (
        judge_quality(measure_texts(make_df(spark, rows, SCHEMA)))
        .filter("NOT kept")
        .collect()
    )
    assert [(row.doc_id, row.source, *row.failed_rules) for row in rejected_rows] == [
        (-5, "books", "dup_line_share")
    ]


def test_merged_sketches_match_full_dataset_thresholds(spark):
    rows = [(n, make_text_with_symbols(n, 1 + n % 9), "en", "web") for n in range(200)]
    metrics_df = tables.materialize(measure_texts(make_df(spark, rows, SCHEMA)))
    partial_sketches = [
        sketch_signals(metrics_df.filter(f"doc_id % 2 = {parity}")) for parity in (0, 1)
    ]
    thresholds_df = adaptive_thresholds(partial_sketches[0].union(partial_sketches[1]))
    assert (
        thresholds_df.collect()
        == adaptive_thresholds(sketch_signals(metrics_df)).collect()
    )
    symbol_rates = [content.count("#") / 100 for _, content, *_ in rows]
    q1, q3 = np.quantile(symbol_rates, [0.25, 0.75], method="inverted_cdf")
    assert thresholds_df.first().symbol_rate_high == pytest.approx(
        q3 + 3 * (q3 - q1), rel=0.02
    )

    spam = " ".join(word[:3] + "###" for word in random_words(1, 100))
    new_batch_df = measure_texts(
        make_df(spark, [(0, spam, "en", "web"), (1, spam, "en", "new")], SCHEMA)
    )
    rows_by_id = collect_by_id(judge_quality(new_batch_df, thresholds_df))
    assert not rows_by_id[0].kept and rows_by_id[1].kept


def test_handles_empty_input(spark):
    assert judge_quality(measure_texts(make_df(spark, [], SCHEMA))).count() == 0

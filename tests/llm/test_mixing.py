import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from farpoint.llm import cycle_weights, mix_sources, queries, repeat_copies, tables
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    collect_by_id,
    make_df,
    read_rows,
    with_conflicting_columns,
    words_of,
)

SIZED_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def brute_force_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_meets_targets(rows_by_source: dict[str | None, list]) -> None:
    sizes = {
        source: sum(row.size or 0 for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in brute_force_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(row.source_size == sizes[source] for row in rows)
        assert all(row.target == pytest.approx(target) for row in rows)
        assert all(
            0 <= row.copies <= 2 and abs(row.copies - row.rate) < 1 for row in rows
        )
        assert sum((row.size or 0) * row.rate for row in rows) == pytest.approx(
            target, rel=2e-4
        )
        sampled_size = sum((row.size or 0) * row.copies for row in rows)
        assert (
            abs(sampled_size - target) <= max(row.size or 0 for row in rows) / 2 + 1e-6
        )


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot"] * 8 + [
        "a",
        "a",
        "B",
        "b",
        "b",
        "b",
        "é",
        "\U0001f600",
        "\uffff",
        None,
        None,
    ]
    rows = [
        (n, rng.choice(sources), int(rng.lognormvariate(5, 1))) for n in range(1_500)
    ]
    rows = [
        (n, source, size * (3 if source == "hot" else 1)) for n, source, size in rows
    ]
    return [
        *rows,
        (-1, "empty", 0),
        (-2, "a", None),
        (None, "hot", 30_000),
        (-3, "lone", 11),
    ]


def test_query_meets_all_source_targets(spark, sample_dir):
    mixed_df = queries.source_mix(spark, sample_dir)
    assert_no_python_udfs(mixed_df)
    rows_by_id = collect_by_id(mixed_df)
    rows_by_source = defaultdict(list)
    for doc in read_rows(sample_dir, "documents"):
        row = rows_by_id[doc["doc_id"]]
        assert (row.size, row.taken) == (
            len(words_of(doc["text"])),
            row.size * row.copies,
        )
        rows_by_source[doc["source"]].append(row)
    assert_meets_targets(rows_by_source)
    for rows in rows_by_source.values():
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.02)


def test_sampling_preserves_feature_mean_regardless_of_partitioning(spark, monkeypatch):
    docs_df = with_conflicting_columns(make_df(spark, make_skewed_rows(), SIZED_SCHEMA))
    mixed_df = queries.apply_standard_mix(docs_df)
    assert_extra_columns_preserved(
        mixed_df, ["source_size", "target", "rate", "copies"]
    )
    rows_by_id = collect_by_id(mixed_df)
    rows_by_source = defaultdict(list)
    for row in rows_by_id.values():
        rows_by_source[row.source].append(row)
    assert_meets_targets(rows_by_source)

    nonempty = [row for row in rows_by_id.values() if row.size]
    size, rate, base_rate = np.array(
        [(r.size, r.rate, r.target / r.source_size) for r in nonempty]
    ).T
    original, balanced, unbalanced = (
        np.average(np.log1p(size), weights=size * w) for w in (1, rate, base_rate)
    )
    assert abs(balanced - original) < 0.05 * abs(unbalanced - original)
    uncapped = np.log(
        [(1 + row.size, row.rate) for row in rows_by_source["hot"] if row.rate < 2]
    )
    assert np.corrcoef(uncapped.T)[0, 1] == pytest.approx(1)

    monkeypatch.setattr(tables, "BROADCAST_BYTES", 0)
    repartitioned = collect_by_id(queries.apply_standard_mix(docs_df.repartition(5)))
    assert all(
        repartitioned[doc_id].copies == row.copies for doc_id, row in rows_by_id.items()
    )


def test_targets_take_precedence_over_infeasible_feature_balance(spark):
    rows = [(n, "ab"[n % 2], 10) for n in range(200)] + [
        (7, "b", 10),
        (300, "unweighted", 990),
    ]
    weights_df = make_df(
        spark, [("a", 1.0), ("a", 1.0), ("b", 1.0), ("absent", 9.0)], WEIGHTS_SCHEMA
    )
    features = [F.col("source") == "a", F.lit(3.0), F.lit(math.nan)]
    mixed_df = mix_sources(
        make_df(spark, rows, SIZED_SCHEMA), weights_df, budget=0.5, balance=features
    )
    totals = (
        repeat_copies(mixed_df)
        .groupBy("source")
        .agg(F.sum("size"), F.max("copy"))
        .collect()
    )
    assert sorted(map(tuple, totals)) == [("a", 1_000, 0), ("b", 500, 0)]


def test_handles_empty_input(spark):
    docs_df = make_df(spark, [], SIZED_SCHEMA)
    assert (
        mix_sources(
            docs_df, cycle_weights(docs_df, [1]), balance=[F.col("size")]
        ).count()
        == 0
    )

"""Tests for the physical plan properties that determine how the queries scale."""

import re

import pytest

from farpoint.plans import centroid_scores, clusters, neighbor_scores, tables, tuning

SHUFFLE_EXCHANGE_PATTERN = re.compile(r"\bExchange (hash|range|Single)")

# The JVM does not JIT-compile larger methods; interpreting them is about 30x slower.
MAX_COMPILED_BYTES = 8_000


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        centroid_scores.flag_sigma,
        centroid_scores.flag_grouped_scores,
        centroid_scores.sigma_clipping,
        clusters.micro_cluster_dissolve,
        clusters.stratified_sample,
    ],
)
def test_2d_queries_avoid_python_udfs_nested_loop_joins_and_shuffles(
    spark, sample_dir, query
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert "Python" not in plan and "NestedLoop" not in plan
    assert not SHUFFLE_EXCHANGE_PATTERN.search(plan)


@pytest.mark.parametrize(
    "query", [neighbor_scores.knn_sample_neighbors, tables.detect_vector_outliers]
)
def test_filter_does_not_duplicate_search_udf(spark, skewed_dir, query):
    df = query(spark, skewed_dir)
    plan = get_physical_plan(df.filter(df[3] > 0))
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1
    assert not SHUFFLE_EXCHANGE_PATTERN.search(plan)


@pytest.mark.parametrize(
    "query",
    [
        clusters.micro_cluster_dissolve,
        clusters.stratified_sample,
        centroid_scores.flag_sigma,
    ],
)
def test_codegen_method_size_is_below_jit_limit(spark, sample_dir, capsys, query):
    df = query(spark, sample_dir).filter("cluster_id % 2 = 0")
    df.collect()
    df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 1_000 < max(map(int, method_sizes)) < MAX_COMPILED_BYTES


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, skewed_dir, capsys):
    centroid_scores.flag_sigma(spark, skewed_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<point_id:bigint,x:double,y:double>" in plan
    assert re.search(
        r"PushedFilters: .*GreaterThan\(x,-Infinity\).*LessThan\(y,Infinity\)", plan
    )


@pytest.mark.parametrize(
    "query",
    [centroid_scores.top_scores_per_cluster, clusters.stratified_sample_fixed_size],
)
def test_top_n_per_cluster_applies_partial_limit_before_shuffle(
    spark, skewed_dir, query
):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(query(spark, skewed_dir)),
    )


def test_all_models_share_one_scan(spark, sample_dir):
    assert (
        get_physical_plan(tuning.consensus_outliers(spark, sample_dir)).count(
            "FileScan"
        )
        == 1
    )

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farpoint.functions.rules import min_flaggable_group_size
from farpoint.operators import lookup
from farpoint.operators.statistics import (
    flag_mean_ratio,
    flag_sigma,
    with_score_statistics,
)
from tests import brute_force as brute
from tests.frames import collect_sorted


def get_flagged_cluster_ids(
    flag_fn, spark, scores_by_cluster: dict[int, list[float]]
) -> list[int]:
    rows = [
        (cluster_id, score)
        for cluster_id, scores in scores_by_cluster.items()
        for score in scores
    ]
    result = flag_fn(
        spark.createDataFrame(rows, "cluster_id int, score double")
    ).collect()
    assert all(row.is_outlier is not None for row in result)
    return sorted(row.cluster_id for row in result if row.is_outlier)


@pytest.mark.parametrize(
    ("flag", "sizes"), [(flag_sigma, [27]), (flag_mean_ratio, [7, 26, 27])]
)
def test_flagging_single_outlier_requires_min_group_size(spark, flag, sizes):
    scores_by_cluster = {size: [1.0] + [0.0] * (size - 1) for size in (1, 6, 7, 26, 27)}
    assert get_flagged_cluster_ids(flag, spark, scores_by_cluster) == sizes


@pytest.mark.parametrize("flag", [flag_sigma, flag_mean_ratio])
def test_equal_nearly_equal_and_null_scores_are_not_flagged(spark, flag):
    nearly_equal = [0.1, float(np.nextafter(0.1, 1))] * 1_000
    scores_by_cluster = dict(
        enumerate([[0.0] * 50, [0.1] * 1_000, nearly_equal, [None] * 50])
    )
    assert get_flagged_cluster_ids(flag, spark, scores_by_cluster) == []


@pytest.mark.parametrize(("factor", "size"), [(0.5, 2), (1.5, 5), (3, 11), (5, 27)])
def test_min_flaggable_group_size(factor, size):
    assert min_flaggable_group_size(factor) == size


@pytest.mark.parametrize("hot_group_rows", [5, 100, 10**6])
def test_statistics_are_correct_above_broadcast_limit(
    spark, monkeypatch, hot_group_rows
):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(lookup, "HOT_GROUP_ROWS", hot_group_rows)
    rng = np.random.default_rng(0)
    keys = rng.integers(-100, 100, 3_000).clip(-1, 30)
    scores = rng.random(3_000)
    columns = {
        "id": np.arange(3_000),
        "key": pa.array(keys, mask=keys < 0),
        "score": scores,
    }
    df = spark.createDataFrame(pa.table(columns))
    result = collect_sorted(with_score_statistics(df, ["key"]), "id")
    assert list(result) == [*columns, "score_mean", "score_std"]
    brute.assert_close(
        result[["score_mean", "score_std"]].T, brute.statistics(scores, keys)
    )


@pytest.mark.parametrize(
    "broadcast_rows", [10, 0], ids=["hot groups listed", "too many to list"]
)
def test_shuffle_join_spreads_skewed_key_across_partitions(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(lookup, "HOT_GROUP_ROWS", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(6_000, numPartitions=30).selectExpr("if(id % 3 = 0, id, -1) key")
    joined_df = lookup.join_group_lookup(
        df, df.groupBy("key").count(), ["key"], size_col="count"
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id()).agg(F.count("count")).collect()
    )
    assert sum(n_rows for _, n_rows in partition_counts) == 6_000
    assert max(n_rows for _, n_rows in partition_counts) < 1_500


def test_collect_enforces_size_limits_without_truncating(spark, monkeypatch):
    df = spark.range(100)
    assert lookup.collect_if_within_limit(df, 100).num_rows == 100
    assert lookup.collect_if_within_limit(df, 99) is None
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 5_000)
    with pytest.raises(ValueError, match="too many centres"):
        lookup.collect_or_raise(df.select(F.array_repeat("id", 10)), "centres")

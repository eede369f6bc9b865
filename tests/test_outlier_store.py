"""Tests for edge cases and scan counts when upserting a feed. All test data is synthetic."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import DataFrame

from farpoint.jobs.outlier_store import OutlierStore
from farpoint.operators.centers import Centers
from farpoint.sources.tables import SCHEMAS
from tests.reading import rows_read

# All points are collinear, so each score is the square of the scaled x.
CENTERS = Centers.numbered(np.array([[0, 0.5]]))
INLIERS = [(point_id, 0.0) for point_id in range(100, 1_100)]


def make_collinear_points_df(spark, points: list[tuple]) -> DataFrame:
    rows = [(point_id, None, None, x, 1.0) for point_id, x in points]
    return spark.createDataFrame(rows, SCHEMAS["points"])


def create_loaded_store(spark, path, history: list[tuple]) -> OutlierStore:
    store = OutlierStore(spark, path, CENTERS)
    store.load(make_collinear_points_df(spark, history))
    return store


def apply_feed_and_count_changes(
    spark, store: OutlierStore, feed: list[tuple]
) -> Counter:
    return Counter(
        map(tuple, store.apply_feed(make_collinear_points_df(spark, feed)).collect())
    )


@pytest.mark.parametrize(
    ("history", "feed", "expected"),
    [
        pytest.param(
            [*INLIERS, (1, 8.0), (2, 8.0), (3, 8.0), (4, 1.0), (5, None), (7, 8.0)],
            [
                (1, None),
                (2, 2.0),
                (4, 64.0),
                (4, 64.0),
                (5, 64.0),
                (6, 64.0),
                (7, 48.0),
            ],
            [
                (1, "cleared", 1, None),
                (2, "cleared", 1, 1 / 1024),
                (3, "cleared", 1, 1 / 64),
                (4, "added", 1 / 64, 1),
                (5, "added", None, 1),
                (6, "added", None, 1),
                (7, "kept", 1, 9 / 16),
            ],
            id="corrected and unusable rows",
        ),
        pytest.param(
            [*INLIERS, (1, 64.0), (2, 8.0), (2, 1.0), (3, 8.0), (3, 1.0)],
            [(1, 0.0), (3, 8.0)],
            [
                (1, "cleared", 1, 0),
                *product([2], ["added"], [1 / 64, 1 / 4096], [1, 1 / 64]),
                *product([3], ["added"], [1 / 64, 1 / 4096], [1]),
            ],
            id="repeated ids",
        ),
        pytest.param(
            [*INLIERS, (None, 8.0)],
            [(None, 4.0)],
            [(None, "cleared", None, None), (None, "added", None, None)],
            id="null ids",
        ),
        pytest.param([*INLIERS, (1, 8.0)], [], [(1, "kept", 1, 1)], id="empty feed"),
        pytest.param(
            [], [*INLIERS, (1, 8.0)], [(1, "added", None, 1)], id="empty history"
        ),
        pytest.param(
            [*INLIERS, (1, 8.0)],
            [(point_id, np.nan) for point_id in range(1_100)],
            [(1, "cleared", 1, None)],
            id="nothing stays usable",
        ),
    ],
)
def test_apply_feed_reports_old_and_new_scores(
    spark, tmp_path, history, feed, expected
):
    assert apply_feed_and_count_changes(
        spark, create_loaded_store(spark, tmp_path, history), feed
    ) == Counter(expected)


def test_store_reads_writes_from_another_instance(spark, tmp_path):
    store = create_loaded_store(spark, tmp_path, [*INLIERS, (1, 8.0)])
    OutlierStore(spark, tmp_path, CENTERS).apply_feed(
        make_collinear_points_df(spark, [(2, 16.0)])
    )
    assert apply_feed_and_count_changes(spark, store, []) == Counter(
        [(1, "kept", 1 / 4, 1 / 4), (2, "kept", 1, 1)]
    )


def test_apply_feed_scans_points_five_times(spark, tmp_path):
    """Expect one scan each for the upsert, bounds, statistics, flags and outlier positions."""
    store = create_loaded_store(spark, tmp_path, [*INLIERS, (1, 8.0)])
    with rows_read(spark) as rows_per_stage:
        apply_feed_and_count_changes(spark, store, [(2, 16.0)])
    assert sum(rows_per_stage) // len(INLIERS) == 5

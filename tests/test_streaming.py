"""Check that streaming results are independent of micro-batch boundaries, restarts and failures."""

import re
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from farpoint import Bounds, Centers, CentroidDetector, NeighborDetector, scale_columns
from farpoint.operators import lookup
from farpoint.plans import inputs, streams
from farpoint.sources.stored import AppendTable, Journal, KeyedTable
from farpoint.sources.tables import stream_table
from farpoint.sources.text import stream_lines
from farpoint.streaming import alerts, monitors, ordered, refitting
from farpoint.streaming.adaptive import adaptive_alerts
from farpoint.streaming.following import following_centers
from farpoint.streaming.ingest import ingest_lines, open_quarantine_table
from farpoint.streaming.refitting import RefitPolicy, refitting_scorer
from tests.comparing import assert_same_rows
from tests.frames import make_points_df, collect_sorted
from tests.made_up import (
    MALFORMED_LINES,
    MICROS_PER_DAY,
    FEED_START_MICROS,
    MICROS_PER_MINUTE,
    TIMESTAMP_TYPE,
)
from tests.stopping import InjectedFailure, inject_failure_at_call

UNIT_SQUARE = Bounds(2, (0.0, 0.0), (1.0, 1.0))
ORIGIN = Centers.numbered([(0, 0)])
ALWAYS_ALERT_DETECTOR = CentroidDetector(UNIT_SQUARE, ORIGIN, np.array([0.0]))

CRASH_AFTER_UPSERT = (KeyedTable, "upsert", 1, True)
# An ordered job saves its step plan in the first journal append and its state in the second.
CRASH_BEFORE_PLANNING = (Journal, "append", 1, False)
CRASH_BEFORE_SAVING = (Journal, "append", 2, False)
CRASH_AFTER_SAVING = (Journal, "append", 2, True)


@dataclass
class FileStreamSource:
    """A Parquet streaming source that receives one file at a time."""

    spark: SparkSession
    folder: Path
    name: str = "point_feed"

    def __post_init__(self):
        self._files, self._numbers = self.folder / f"{self.name}.parquet", count()
        self._files.mkdir(parents=True)

    def deliver(self, batch: pa.Table) -> DataFrame:
        """Write the batch as a Parquet file and return a new stream over the whole table."""
        pq.write_table(batch, self._files / "_incoming")
        (self._files / "_incoming").rename(
            self._files / f"{next(self._numbers)}.parquet"
        )
        return stream_table(self.spark, str(self.folder), self.name)


def make_feed(ids, minutes, positions) -> pa.Table:
    timestamps = pa.array(
        FEED_START_MICROS + np.array(minutes) * MICROS_PER_MINUTE, TIMESTAMP_TYPE
    )
    x, y = np.array(positions, float).T
    metadata = {
        "source_id": [1] * len(ids),
        "observed_at": timestamps,
        "received_at": timestamps,
    }
    return pa.table({"point_id": ids, **metadata, "x": x, "y": y})


def run_in_three_batches(
    build_job, feed: pa.Table, source: FileStreamSource, crash: tuple | None
) -> DataFrame:
    """Run the sorted feed in three batches with replayed rows, optionally failing once in the second."""
    feed = feed.sort_by([("received_at", "ascending"), ("point_id", "ascending")])
    job_dir = source.folder / "job"
    for batch_index, indices in enumerate(np.array_split(np.arange(feed.num_rows), 3)):
        stream_df = source.deliver(
            feed.take(np.append(indices[::-1], np.arange(0, indices[0], 2)))
        )
        if batch_index == 1 and crash:
            with pytest.MonkeyPatch.context() as patch:
                inject_failure_at_call(patch, *crash)
                with pytest.raises(
                    (StreamingQueryException, InjectedFailure), match="stopped at"
                ):
                    build_job(stream_df, str(job_dir)).catch_up()
        result = build_job(stream_df, str(job_dir)).catch_up()
    return result


@pytest.fixture(scope="module")
def settings(spark, skewed_dir):
    history = inputs.points(spark, skewed_dir)
    centers = inputs.model(spark, skewed_dir, "k70")
    landmarks = inputs.landmarks(spark, skewed_dir)
    return {
        "nothing": [],
        "space": [history.bounds, centers],
        "centroid": [CentroidDetector.calibrate(history, centers, factor=1)],
        "neighbor": [NeighborDetector.calibrate(history, centers, landmarks)],
    }


@pytest.mark.parametrize(
    ("job", "needs", "crash"),
    [
        (monitors.running_bounds, "nothing", CRASH_AFTER_UPSERT),
        (monitors.cluster_statistics, "space", CRASH_AFTER_UPSERT),
        (monitors.micro_cluster_watch, "space", CRASH_AFTER_UPSERT),
        (alerts.raise_alerts, "centroid", None),
        (alerts.raise_alerts, "neighbor", None),
        (alerts.hourly_alert_rates, "centroid", CRASH_AFTER_UPSERT),
        (alerts.alert_bursts, "centroid", CRASH_AFTER_UPSERT),
        (adaptive_alerts, "space", CRASH_BEFORE_SAVING),
        (following_centers, "space", CRASH_BEFORE_PLANNING),
        (following_centers, "space", CRASH_AFTER_SAVING),
    ],
)
def test_results_are_independent_of_batching_and_failures(
    spark, skewed_dir, settings, tmp_path, job, needs, crash
):
    def build_job(stream_df, job_dir):
        return job(stream_df, *settings[needs], job_dir)

    single_batch_job = build_job(
        stream_table(spark, skewed_dir, "point_feed"), str(tmp_path / "once")
    )
    expected = single_batch_job.catch_up().toArrow()
    feed = pq.read_table(f"{skewed_dir}/point_feed.parquet")
    assert expected.num_rows > 5
    assert_same_rows(
        run_in_three_batches(build_job, feed, FileStreamSource(spark, tmp_path), crash),
        expected,
    )


@pytest.mark.parametrize(
    "query", [streams.stream_adaptive_alerts, streams.stream_kmeans_update]
)
def test_out_of_order_files_give_same_results_with_small_batches_and_steps(
    spark, skewed_dir, monkeypatch, query
):
    expected = query(spark, skewed_dir).toArrow()
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)
    monkeypatch.setattr(ordered, "STEP_ROWS", 700)
    assert_same_rows(query(spark, skewed_dir), expected)


def test_alerts_are_unchanged_when_landmarks_exceed_broadcast_limit(
    spark, skewed_dir, monkeypatch
):
    expected = streams.stream_knn_alerts(spark, skewed_dir).toArrow()
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 100)
    assert_same_rows(streams.stream_knn_alerts(spark, skewed_dir), expected)


def test_ingestion_is_exactly_once_after_failure_between_sink_writes(
    spark, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path, "plain_lines")
    job_dir = str(tmp_path / "job")
    lines = ["1,2", "1,2", *MALFORMED_LINES]
    batch = pa.table({"file_name": ["a.txt"] * len(lines), "line": lines})
    inject_failure_at_call(monkeypatch, AppendTable, "append", 2)
    with pytest.raises(StreamingQueryException, match="stopped at"):
        ingest_lines(source.deliver(batch), job_dir).catch_up()
    points_df = ingest_lines(source.deliver(batch), job_dir).catch_up()
    assert points_df.collect() == [("a.txt", 1, 2)] * 4
    quarantined_rows = open_quarantine_table(spark, job_dir).read().collect()
    assert sorted(row.line for row in quarantined_rows) == sorted(MALFORMED_LINES * 2)


def test_text_files_are_ingested_incrementally(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # Each synthetic file contains one deliberately malformed line.
    for name, content in {"a.txt": "1,2\n3,", "b.txt": "x,y\n.5,-4"}.items():
        (input_dir / name).write_text(content)
        points_df = ingest_lines(
            stream_lines(spark, str(input_dir)), str(tmp_path / "job")
        ).catch_up()
    assert sorted(points_df.collect()) == [("a.txt", 1, 2), ("b.txt", 0.5, -4)]


def test_late_alert_merges_adjacent_bursts(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)

    def ingest_and_collect_bursts(minutes: list[int]) -> list[tuple[float, int]]:
        stream_df = source.deliver(make_feed(minutes, minutes, [(1, 1)] * len(minutes)))
        job = alerts.alert_bursts(
            stream_df, ALWAYS_ALERT_DETECTOR, str(tmp_path / "job")
        )
        bursts = collect_sorted(job.catch_up(), "first_at")
        durations = (bursts.last_at - bursts.first_at).dt.total_seconds() / 60
        return list(zip(durations, bursts.n_alerts))

    assert ingest_and_collect_bursts([0, 30, 90, 121, 50_000]) == [
        (30, 2),
        (0, 1),
        (0, 1),
        (0, 1),
    ]
    assert ingest_and_collect_bursts([5, 60, 30]) == [(90, 5), (0, 1), (0, 1)]


def test_constant_scores_do_not_trigger_adaptive_alerts(spark, tmp_path):
    positions = [(0.1, 0.3)] * 400 + [(0.1, 0.3000001)]
    stream_df = FileStreamSource(spark, tmp_path).deliver(
        make_feed(range(401), [0] * 401, positions)
    )
    alerts_df = adaptive_alerts(
        stream_df, UNIT_SQUARE, ORIGIN, str(tmp_path / "job")
    ).catch_up()
    assert alerts_df.select("point_id", "n_before").collect() == [(400, 400)]


def test_running_job_processes_new_files(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    stream_df = source.deliver(make_feed([1], [0], [(1, 1)]))
    job = alerts.raise_alerts(stream_df, ALWAYS_ALERT_DETECTOR, str(tmp_path / "job"))
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        source.deliver(make_feed([1, 2], [0, 5], [(1, 1), (2, 2)]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(row.point_id for row in job.result().collect()) == [1, 2]


def test_drift_triggers_refit_that_reduces_alert_rate(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(0)
    days = np.arange(5).repeat(400)
    history = scale_columns(make_points_df(spark, rng.normal(size=(3_000, 2))))
    # From the third day on, about half of the points come from a shifted distribution.
    is_shifted = (days >= 2) & (rng.random(len(days)) < 0.5)
    positions = rng.normal(size=(len(days), 2)) + 12 * is_shifted[:, None]
    feed = make_feed(
        range(len(days)), days * (MICROS_PER_DAY // MICROS_PER_MINUTE), positions
    )

    def build_job(stream_df, job_dir):
        return refitting_scorer(
            stream_df, history, job_dir, RefitPolicy(k=4, min_days_in_service=3)
        )

    def scale_with_pruning_check(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"PartitionFilters: \[[^]]*\(day#\w+ > ", plan)
        return scale_columns(df)

    monkeypatch.setattr(refitting, "scale_columns", scale_with_pruning_check)
    single_batch_df = build_job(
        FileStreamSource(spark, tmp_path / "once").deliver(feed), str(tmp_path / "job")
    ).catch_up()
    result = collect_sorted(single_batch_df, "point_id")
    assert result.model_version.tolist() == (days >= 3).tolist()
    assert result.is_alert[is_shifted & (days == 2)].all()
    assert result.is_alert[days != 2].mean() < 0.02

    for i, crash in enumerate([CRASH_BEFORE_SAVING, (Journal, "append", 3, True)]):
        multi_batch_df = run_in_three_batches(
            build_job, feed, FileStreamSource(spark, tmp_path / str(i)), crash
        )
        assert_same_rows(multi_batch_df, single_batch_df.toArrow())

"""Streaming jobs over a data directory. Each processes its table's backlog and returns the result."""

from pyspark.sql import DataFrame, SparkSession

from farpoint.detectors.centroid import CentroidDetector
from farpoint.detectors.neighbor import NeighborDetector
from farpoint.operators.centers import Centers
from farpoint.operators.scaling import Bounds
from farpoint.plans import inputs, sql
from farpoint.sources.tables import stream_table
from farpoint.sources.workspace import create_scratch_folder
from farpoint.streaming import alerts, monitors
from farpoint.streaming.adaptive import adaptive_alerts
from farpoint.streaming.following import following_centers
from farpoint.streaming.ingest import ingest_lines
from farpoint.streaming.refitting import refitting_scorer

# Maximum micro-batch size when processing a backlog.
BATCH_BYTES = 64 * 2**30

# `judged`: deduplicated feed points, flagged using the centroid detector's historical thresholds.
_JUDGED_FEED_SQL = f"""{sql.POINTS}, {sql.BY_CENTROID}, {sql.FEED},
    {sql.assigned("scored", "feed", "k50")}, judged AS (
        SELECT scored.*, sigma_limit AS score_limit,
            coalesce(score > sigma_limit, false) AS is_alert
        FROM scored LEFT JOIN by_centroid_groups USING (cluster_id))"""


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming lines into a point table and quarantine the invalid ones."""
    lines = stream_table(spark, data_dir, "plain_lines", maxBytesPerTrigger=BATCH_BYTES)
    return ingest_lines(lines, create_scratch_folder(spark, "ingest-lines")).catch_up()


STREAM_INGEST_LINES_SQL = sql.build_query(
    sql.parsed_lines_cte("used", "plain_lines"), "SELECT file_name, x, y FROM used"
)


def stream_running_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running point count and coordinate bounds for each source."""
    work_dir = create_scratch_folder(spark, "running-bounds")
    return monitors.running_bounds(
        _read_feed_stream(spark, data_dir), work_dir
    ).catch_up()


STREAM_RUNNING_BOUNDS_SQL = sql.build_query(
    sql.POINTS,
    sql.FEED,
    """SELECT source_id, count(*) AS n_points,
        min(x) AS x_lo, max(x) AS x_hi, min(y) AS y_lo, max(y) AS y_hi
    FROM arrived GROUP BY source_id""",
)


def stream_cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each cluster's score statistics and outlier threshold over incoming points."""
    feed = _read_feed_stream(spark, data_dir)
    work_dir = create_scratch_folder(spark, "cluster-statistics")
    return monitors.cluster_statistics(
        feed, *_load_bounds_and_centers(spark, data_dir), work_dir
    ).catch_up()


STREAM_CLUSTER_STATS_SQL = sql.build_query(
    _JUDGED_FEED_SQL,
    sql.statistics("clusters", "scored"),
    "SELECT cluster_id, size, score_mean, score_std, sigma_limit AS score_limit FROM clusters",
)


def stream_centroid_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on incoming points whose centroid score exceeds the historical threshold."""
    feed = _read_feed_stream(spark, data_dir)
    work_dir = create_scratch_folder(spark, "centroid-alerts")
    return alerts.raise_alerts(
        feed, _calibrate_centroid_detector(spark, data_dir), work_dir
    ).catch_up()


STREAM_CENTROID_ALERTS_SQL = sql.build_query(
    _JUDGED_FEED_SQL,
    """SELECT point_id, source_id, observed_at, x, y, cluster_id, score, score_limit
    FROM judged WHERE is_alert""",
)


def stream_knn_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on incoming points whose landmark kNN score exceeds the historical threshold."""
    detector = NeighborDetector.calibrate(
        inputs.points(spark, data_dir),
        inputs.model(spark, data_dir, inputs.NEIGHBOR_MODEL),
        inputs.landmarks(spark, data_dir),
    )
    job = alerts.raise_alerts(
        _read_feed_stream(spark, data_dir),
        detector,
        create_scratch_folder(spark, "knn-alerts"),
    )
    return job.catch_up().select("point_id", "cluster_id", "score", "score_limit")


STREAM_KNN_ALERTS_SQL = sql.build_query(
    sql.POINTS,
    sql.BY_KNN,
    sql.FEED,
    sql.assigned("placed", "feed", "k70"),
    sql.moved("moved", "placed"),
    sql.neighbor_score_cte("scored", "moved", "marks"),
    """SELECT point_id, cluster_id, score, ratio_limit AS score_limit
    FROM scored JOIN by_knn_groups USING (cluster_id) WHERE score > ratio_limit""",
)


def stream_adaptive_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on incoming points above a running threshold from earlier points in their cluster."""
    feed = _read_feed_stream(spark, data_dir)
    work_dir = create_scratch_folder(spark, "adaptive-alerts")
    return adaptive_alerts(
        feed, *_load_bounds_and_centers(spark, data_dir), work_dir
    ).catch_up()


STREAM_ADAPTIVE_ALERTS_SQL = sql.build_query(
    _JUDGED_FEED_SQL,
    """SELECT point_id, cluster_id, count(*) OVER earlier AS n_before, score,
        if(min(score) OVER earlier = max(score) OVER earlier, min(score) OVER earlier,
            avg(score) OVER earlier + 5 * stddev_samp(score) OVER earlier) AS score_limit
    FROM scored
    WINDOW earlier AS (PARTITION BY cluster_id ORDER BY received_at, point_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY n_before >= 2 AND score > score_limit""",
)


def stream_hourly_alert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly alert rates, counting points more than 24 hours late separately."""
    feed = _read_feed_stream(spark, data_dir)
    work_dir = create_scratch_folder(spark, "hourly-alert-rates")
    return alerts.hourly_alert_rates(
        feed, _calibrate_centroid_detector(spark, data_dir), work_dir
    ).catch_up()


STREAM_HOURLY_ALERT_RATES_SQL = sql.build_query(
    _JUDGED_FEED_SQL,
    """timed AS (
        SELECT to_timestamp(floor(epoch(observed_at) / 3600) * 3600) AS hour_start, is_alert,
            received_at > observed_at + INTERVAL 24 HOURS AS is_late
        FROM judged WHERE observed_at IS NOT NULL)""",
    """SELECT hour_start, count(*) FILTER (NOT is_late) AS n_points,
        count(*) FILTER (is_alert AND NOT is_late) AS n_alerts, count(*) FILTER (is_late) AS n_late,
        n_alerts / nullif(n_points, 0) AS alert_rate
    FROM timed GROUP BY hour_start""",
)


def stream_alert_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each source's alerts into sessions with a 30-minute gap, to report a fault once."""
    feed = _read_feed_stream(spark, data_dir)
    work_dir = create_scratch_folder(spark, "alert-bursts")
    return alerts.alert_bursts(
        feed, _calibrate_centroid_detector(spark, data_dir), work_dir
    ).catch_up()


STREAM_ALERT_BURSTS_SQL = sql.build_query(
    _JUDGED_FEED_SQL,
    """alerts AS (
        SELECT source_id, observed_at, observed_at - INTERVAL 30 MINUTES
            > lag(observed_at) OVER (PARTITION BY source_id ORDER BY observed_at) AS opens
        FROM judged WHERE is_alert AND source_id IS NOT NULL AND observed_at IS NOT NULL
    ), numbered AS (
        SELECT *,
            count(*) FILTER (opens) OVER (PARTITION BY source_id ORDER BY observed_at) AS burst
        FROM alerts)""",
    """SELECT source_id, min(observed_at) AS first_at, max(observed_at) AS last_at,
        count(*) AS n_alerts
    FROM numbered GROUP BY source_id, burst""",
)


def stream_micro_cluster_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track cluster sizes over a sliding seven-day window to monitor micro-clusters."""
    feed = _read_feed_stream(spark, data_dir)
    work_dir = create_scratch_folder(spark, "micro-cluster-watch")
    bounds, centers = _load_bounds_and_centers(spark, data_dir, inputs.NEIGHBOR_MODEL)
    return monitors.micro_cluster_watch(feed, bounds, centers, work_dir).catch_up()


STREAM_MICRO_CLUSTER_WATCH_SQL = sql.build_query(
    sql.POINTS,
    sql.FEED,
    sql.assigned("assigned", "feed", "k70"),
    """sizes AS (
        SELECT to_timestamp((floor(epoch(observed_at) / 86400) - back) * 86400) AS window_start,
            cluster_id, count(*) AS size
        FROM assigned, range(7) days(back) WHERE observed_at IS NOT NULL GROUP BY ALL)""",
    """SELECT *, sum(size) OVER (PARTITION BY window_start)::BIGINT AS n_window,
        size < n_window // 280 AS is_micro
    FROM sizes""",
)


def stream_kmeans_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the supplied centres with streaming k-means, one day of points at a time."""
    feed = _read_feed_stream(spark, data_dir)
    work_dir = create_scratch_folder(spark, "following-centers")
    centers = following_centers(
        feed, *_load_bounds_and_centers(spark, data_dir), work_dir
    ).catch_up()
    return inputs.with_center_coordinates(centers).select(
        "cluster_id", "center_x", "center_y", "weight"
    )


def stream_refit_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every incoming point, refitting the model after a day with too many alerts."""
    feed = _read_feed_stream(spark, data_dir)
    work_dir = create_scratch_folder(spark, "refitting-scorer")
    return refitting_scorer(feed, inputs.points(spark, data_dir), work_dir).catch_up()


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "point_feed", maxBytesPerTrigger=BATCH_BYTES)


def _load_bounds_and_centers(
    spark: SparkSession, data_dir: str, model: str = inputs.CENTROID_MODEL
) -> tuple[Bounds, Centers]:
    return inputs.points(spark, data_dir).bounds, inputs.model(spark, data_dir, model)


def _calibrate_centroid_detector(
    spark: SparkSession, data_dir: str
) -> CentroidDetector:
    centers = inputs.model(spark, data_dir, inputs.CENTROID_MODEL)
    return CentroidDetector.calibrate(inputs.points(spark, data_dir), centers)

"""Alerts, alert rates and bursts based on historical thresholds, independent of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farpoint.detectors.calibrated import Detector
from farpoint.operators.features import filter_valid_points
from farpoint.sources.stored import AppendTable, KeyedTable
from farpoint.sources.workspace import checkpoint
from farpoint.streaming import job
from farpoint.streaming.job import StreamJob

BURST_SCHEMA = "source_id long, first_at timestamp, last_at timestamp, n_alerts long"

_SCORE_SCHEMA = "cluster_id long, score double, score_limit double"


def raise_alerts(feed: DataFrame, detector: Detector, folder: str) -> StreamJob:
    """Append one alert for each point that scores above its cluster's threshold."""
    point_cols = ["point_id", "source_id", "observed_at", "x", "y"]
    score_cols = ["cluster_id", "score", "score_limit"]
    if detector.judges_streams:
        return job.create_append_job(
            _detect_alerts(feed, detector, point_cols + score_cols), folder
        )

    schema = f"{feed.select(point_cols).schema.toDDL()}, {_SCORE_SCHEMA}"
    table = AppendTable(feed.sparkSession, f"{folder}/table", schema)

    def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alerts = detector.judge(batch_df).filter("is_outlier")
        table.append(
            alerts.withColumn("cluster_id", F.col("cluster_id").cast("long")), batch_id
        )

    points = job.get_distinct_valid_points(feed, "source_id", "observed_at")
    return StreamJob(
        job.create_foreach_batch_writer(points, folder, append_alerts), table.read
    )


def hourly_alert_rates(
    feed: DataFrame, detector: Detector, folder: str, late_after_hours: int = 24
) -> StreamJob:
    """Maintain counts and alert rates per UTC hour of `observed_at`, counting late data separately.

    Lateness comes from each row's timestamps, not a watermark, so it is independent of batching.
    """
    timestamped = feed.filter("observed_at IS NOT NULL")
    scored = detector.judge(
        job.get_distinct_valid_points(timestamped, "observed_at", "received_at")
    )
    delay = F.unix_micros("received_at") - F.unix_micros("observed_at")
    is_late = delay > late_after_hours * job.HOUR_MICROS
    hourly = scored.groupBy(
        job.period_start("observed_at", job.HOUR_MICROS).alias("hour_start")
    ).agg(
        F.count_if(~is_late).alias("n_points"),
        F.count_if(~is_late & F.col("is_outlier")).alias("n_alerts"),
        F.count_if(is_late).alias("n_late"),
    )
    rates = hourly.withColumn("alert_rate", F.try_divide("n_alerts", "n_points"))
    return job.create_upsert_job(rates, ["hour_start"], folder)


def alert_bursts(
    feed: DataFrame, detector: Detector, folder: str, gap_minutes: int = 30
) -> StreamJob:
    """Sessionize each source's alerts into bursts with gaps of at most `gap_minutes`.

    A session window would require a watermark and drop late data. Instead, bursts stay open:
    each micro-batch is merged with the stored bursts of its sources.
    """
    table = KeyedTable(
        feed.sparkSession, f"{folder}/table", BURST_SCHEMA, ["source_id"]
    )
    columns = ["source_id", "observed_at"]
    gap_micros = gap_minutes * job.MINUTE_MICROS
    alerts = _detect_alerts(
        feed.dropna(subset=columns), detector, ["point_id", *columns]
    )

    def upsert_bursts(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            return
        # Alerts in the same gap-length period always share a burst. Pre-aggregate them so that the
        # window gets one row per source and period, regardless of alert volume.
        periods = batch_df.groupBy(
            "source_id", job.period_number("observed_at", gap_micros).alias("period")
        )
        partial_bursts = periods.agg(
            F.min("observed_at"), F.max("observed_at"), F.count("*")
        )
        existing = table.read_near(batch_df).join(
            partial_bursts, "source_id", "left_semi"
        )
        bursts = _merge_partial_bursts(
            existing.union(partial_bursts.drop("period")), gap_micros
        )
        table.upsert(checkpoint(bursts), batch_id)

    return StreamJob(
        job.create_foreach_batch_writer(alerts, folder, upsert_bursts), table.read
    )


def _detect_alerts(
    feed: DataFrame, detector: Detector, columns: Sequence[str]
) -> DataFrame:
    """Filter to outliers before deduplicating, so that the state store holds only their IDs."""
    scored = detector.judge(filter_valid_points(feed))
    return job.deduplicate_points(scored.filter("is_outlier").select(*columns))


def _merge_partial_bursts(df: DataFrame, gap_micros: int) -> DataFrame:
    window = Window.partitionBy("source_id").orderBy("first_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    df = df.withColumn("pause", F.unix_micros("first_at") - F.unix_micros(previous_end))
    bursts = df.withColumn(
        "burst", F.count_if(F.col("pause") > gap_micros).over(window)
    )
    return bursts.groupBy("source_id", "burst").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_alerts").alias("n_alerts"),
    )

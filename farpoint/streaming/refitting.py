"""Streaming outlier scoring that refits the detector when the alert rate increases."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.defaults import CENTROID_K, SIGMA_FACTOR
from farpoint.detectors.centroid import CentroidDetector
from farpoint.operators.lookup import collect_or_raise
from farpoint.operators.scaling import ScaledPoints, scale_columns
from farpoint.sources.stored import AppendTable, Journal
from farpoint.streaming import job
from farpoint.streaming.job import StreamJob
from farpoint.streaming.ordered import create_ordered_job

SCORED_SCHEMA = (
    "point_id long, received_at timestamp, x double, y double, model_version int, "
    "cluster_id int, score double, score_limit double, is_alert boolean, day long"
)

# Scan a backlog for drift this many days at a time to limit the work discarded by a refit.
LOOKAHEAD_DAYS = 14


@dataclass(frozen=True)
class RefitPolicy:
    """Settings that control when and how the detector is refitted."""

    k: int = CENTROID_K
    factor: float = SIGMA_FACTOR
    # Drift requires a daily alert rate above this multiple of the baseline, and enough alerts.
    rate_multiple: float = 2.0
    min_alerts: int = 10
    # Minimum model lifetime, to avoid model churn on faults that refitting cannot fix.
    min_days_in_service: int = 5
    # Training window in days. The refit is deferred while the window has too few points.
    recent_days: int = 7
    min_points_per_cluster: int = 30


DEFAULT_POLICY = RefitPolicy()


def refitting_scorer(
    feed: DataFrame,
    history: ScaledPoints,
    folder: str,
    policy: RefitPolicy = DEFAULT_POLICY,
) -> StreamJob:
    """Create a job that appends each point with its score, alert flag and `model_version`.

    Version 0 is fitted on `history`, which also sets the baseline alert rate. When a UTC day of
    `received_at` ends well above the baseline, a new version is fitted on recent days and used
    from the following day, without restarting the query. The output is partitioned by day, so a
    refit reads only recent partitions. All model versions are stored in `<folder>/models`.
    """
    scorer = _RefittingScorer(history, folder, policy)
    points_df = job.get_distinct_valid_points(feed, "received_at")
    return create_ordered_job(points_df, folder, scorer.score_batch, scorer.result)


@dataclass(frozen=True)
class _State:
    """Checkpointed state: the active model, the current day's counts and the scoring progress."""

    detector: dict
    usual_rate: float
    version: int
    first_day: int
    open_day: int
    points: int = 0
    alerts: int = 0
    spans: int = 0
    last_batch: int = -1
    last_day: int = 0

    def counting(self, batch_id: int, day: int, points: int, alerts: int) -> "_State":
        state = replace(self, last_batch=batch_id, last_day=day)
        if day > self.open_day:
            return replace(state, open_day=day, points=points, alerts=alerts)
        return replace(state, points=self.points + points, alerts=self.alerts + alerts)

    def needs_refit_before(self, day: int, policy: RefitPolicy) -> bool:
        return (
            day > self.open_day
            and day >= self.first_day + policy.min_days_in_service
            and self.alerts >= policy.min_alerts
            and self.alerts > policy.rate_multiple * self.usual_rate * self.points
        )


class _RefittingScorer:
    """Processes a micro-batch in spans of days, each scored by a single model.

    Each span is appended under its sequence number before the state is checkpointed. If the job
    stops in between, the span is recomputed from the same checkpoint and the append is idempotent.
    """

    def __init__(self, history: ScaledPoints, folder: str, policy: RefitPolicy):
        spark = history.rows.sparkSession
        self._scored = AppendTable(spark, f"{folder}/table", SCORED_SCHEMA, by=["day"])
        self._journal = Journal(spark, f"{folder}/models")
        self._history, self._policy = history, policy

    def result(self) -> DataFrame:
        return self._scored.read().drop("day")

    def score_batch(self, batch: DataFrame, batch_id: int, days: list[int]) -> None:
        if not self._history.bounds.count:
            return
        checkpoint = self._journal.latest()
        state = (
            _State(**checkpoint)
            if checkpoint
            else self._save(self._first_state(days[0]))
        )
        while days := [
            day for day in days if (batch_id, day) > (state.last_batch, state.last_day)
        ]:
            if state.needs_refit_before(days[0], self._policy):
                state = self._save(self._refitted(state, days[0]))
            span_df = batch.filter(F.col("day").isin(days[:LOOKAHEAD_DAYS]))
            state = self._save(self._score_until_drift(state, span_df, batch_id))

    def _first_state(self, day: int) -> _State:
        detector = CentroidDetector.fit(
            self._history, self._policy.k, self._policy.factor
        )
        scored_df = detector.judge(self._history.rows)
        baseline_rate = scored_df.agg(
            F.avg(F.col("is_outlier").cast("double"))
        ).first()[0]
        return _State(
            detector.to_record(), baseline_rate, version=0, first_day=day, open_day=day
        )

    def _refitted(self, state: _State, day: int) -> _State:
        policy = self._policy
        state = replace(state, points=0, alerts=0)
        is_recent = F.col("day") > state.open_day - policy.recent_days
        recent_points = scale_columns(self._scored.read().filter(is_recent))
        if recent_points.bounds.count < policy.min_points_per_cluster * policy.k:
            return state
        detector = CentroidDetector.fit(
            recent_points, policy.k, policy.factor
        ).to_record()
        return replace(
            state, detector=detector, version=state.version + 1, first_day=day
        )

    def _score_until_drift(
        self, state: _State, span_df: DataFrame, batch_id: int
    ) -> _State:
        scored_df = CentroidDetector.from_record(state.detector).judge(span_df)
        count_exprs = F.count("*").alias("points"), F.count_if("is_outlier").alias(
            "alerts"
        )
        daily_counts = collect_or_raise(
            scored_df.groupBy("day").agg(*count_exprs), "days"
        )
        for row in daily_counts.sort_by("day").to_pylist():
            if state.needs_refit_before(row["day"], self._policy):
                break
            state = state.counting(batch_id, **row)

        output_columns = {
            "model_version": F.lit(state.version),
            "is_alert": F.col("is_outlier"),
        }
        scored_df = scored_df.filter(F.col("day") <= state.last_day).withColumns(
            output_columns
        )
        self._scored.append(scored_df, state.spans)
        return replace(state, spans=state.spans + 1)

    def _save(self, state: _State) -> _State:
        self._journal.append(asdict(state))
        return state

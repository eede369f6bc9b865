"""A persisted point history and its outlier table, updated by incremental feeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farpoint.detectors.centroid import judge_by_centroid
from farpoint.operators.centers import Centers, assign_clusters
from farpoint.operators.features import filter_valid_points
from farpoint.operators.lookup import broadcast_if_small
from farpoint.operators.scaling import ScaledPoints, scale_columns
from farpoint.operators.statistics import filter_outliers
from farpoint.sources.stored import KeyedTable
from farpoint.sources.tables import SCHEMAS
from farpoint.sources.workspace import checkpoint

OUTLIER_SCHEMA = "point_id long, x double, y double, score double"

# Consecutive ids per bucket. Bucketing by range means a feed of new ids rewrites few buckets.
ID_SPAN = 2**16

_KEY_COLUMNS = ["point_id"]


class OutlierStore:
    """The `points` and `outliers` tables in one directory, scored against fixed centres."""

    def __init__(self, spark: SparkSession, path: str, centers: Centers):
        self.points = KeyedTable(
            spark, f"{path}/points", SCHEMAS["points"], _KEY_COLUMNS, ID_SPAN
        )
        self.outliers = KeyedTable(
            spark, f"{path}/outliers", OUTLIER_SCHEMA, _KEY_COLUMNS, ID_SPAN
        )
        self._centers = centers
        self._scaled: ScaledPoints | None = None
        self._scaled_versions: dict[int, str] | None = None

    def load(self, history_df: DataFrame) -> None:
        """Run a full load, overwriting the tables with `history_df` and its outliers."""
        self.points.replace(history_df)
        self.outliers.replace(self._detect(self._scaled_points()))

    def apply_feed(self, feed_df: DataFrame) -> DataFrame:
        """Upsert a feed by `point_id`, rerun detection and merge the result into the outlier table.

        New points shift the bounds and statistics, so all points are rescored. Returns the points
        that are outliers before or after the upsert, with `status`, `old_score` and `new_score`.
        The update is idempotent: reapplying the same feed changes no rows in either table.
        """
        old_points = self._scaled_points()
        columns = StructType.fromDDL(SCHEMAS["points"]).names
        feed_df = checkpoint(feed_df.dropDuplicates(_KEY_COLUMNS).select(columns))
        self.points.upsert(feed_df)
        new_points = self._scaled_points()

        existing_df = self.outliers.read().select(
            "point_id", F.lit(True).alias("was_outlier")
        )
        status = F.when(F.isnull("score"), "cleared").when(F.col("was_outlier"), "kept")
        merged_df = existing_df.join(self._detect(new_points), "point_id", "full")
        merged_df = checkpoint(
            merged_df.withColumn("status", status.otherwise("added"))
        )
        self.outliers.replace(merged_df.filter(F.col("status") != "cleared"))

        changes_df = merged_df.select("point_id", "status")
        ids_df = broadcast_if_small(merged_df.select("point_id"))
        versions_df = checkpoint(_get_point_versions(ids_df, old_points.rows, feed_df))
        for version, points in {"old": old_points, "new": new_points}.items():
            scaled_df = points.bounds.scale(versions_df.filter(f"is_{version}"))
            scores_df = assign_clusters(scaled_df, self._centers)
            scores_df = scores_df.select(
                "point_id", F.col("score").alias(f"{version}_score")
            )
            changes_df = changes_df.join(scores_df, "point_id", "left")
        return changes_df

    def _scaled_points(self) -> ScaledPoints:
        """Return the scaled points, recomputing their bounds only if the table has changed."""
        versions = self.points.versions()
        if versions != self._scaled_versions:
            self._scaled, self._scaled_versions = (
                scale_columns(self.points.read()),
                versions,
            )
        return self._scaled

    def _detect(self, points: ScaledPoints) -> DataFrame:
        flagged_df = judge_by_centroid(points, self._centers)
        return filter_outliers(flagged_df, "point_id", "x", "y", "score")


def _get_point_versions(
    ids_df: DataFrame, history_df: DataFrame, feed_df: DataFrame
) -> DataFrame:
    """Return valid points for `ids_df`, flagged `is_old` (pre-upsert) and `is_new` (post-upsert).

    The new version comes from the feed, falling back to the history, so the upserted table does
    not need to be read.
    """
    old_df = history_df.select("point_id", "x", "y", F.lit(True).alias("is_old"))
    updates_df = feed_df.select("point_id", "x", "y", F.lit(False).alias("is_old"))
    versions_df = old_df.union(updates_df).join(ids_df, "point_id", "left_semi")
    is_unchanged = F.every("is_old").over(Window.partitionBy("point_id"))
    return filter_valid_points(
        versions_df.withColumn("is_new", ~F.col("is_old") | is_unchanged)
    )

"""Cluster-based outlier detection on Spark."""

import sys

from pyspark import cloudpickle

from farpoint.detectors.backtest import backtest_refits
from farpoint.detectors.centroid import (
    CentroidDetector,
    detect_centroid_outliers,
    detect_reassigned_centroid_outliers,
    judge_by_centroid,
)
from farpoint.detectors.local_density import local_outlier_factors
from farpoint.detectors.neighbor import (
    NeighborDetector,
    detect_sample_knn_outliers,
    judge_by_landmarks,
)
from farpoint.detectors.per_group import detect_outliers_per_group
from farpoint.operators.centers import Centers, score_by_center
from farpoint.operators.kmeans import fit_kmeans
from farpoint.operators.scaling import (
    Bounds,
    ScaledPoints,
    scale_columns,
    scale_vectors,
)

__all__ = [
    "Bounds",
    "Centers",
    "CentroidDetector",
    "NeighborDetector",
    "ScaledPoints",
    "backtest_refits",
    "detect_centroid_outliers",
    "detect_outliers_per_group",
    "detect_reassigned_centroid_outliers",
    "detect_sample_knn_outliers",
    "fit_kmeans",
    "judge_by_centroid",
    "judge_by_landmarks",
    "local_outlier_factors",
    "scale_columns",
    "scale_vectors",
    "score_by_center",
]

# Serialize functions with the tasks that call them, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Base class and serialization helper for detectors fitted on historical data."""

from abc import ABC, abstractmethod
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from farpoint.sources.stored import Journal


class Detector(ABC):
    """Scores new points, in batch or streaming, using fixed scaling, clusters and thresholds."""

    @property
    def judges_streams(self) -> bool:
        """Whether `judge` runs without a shuffle and therefore supports streaming input."""
        return True

    @abstractmethod
    def judge(self, df: DataFrame) -> DataFrame:
        """Score and flag each row independently. Rows must have valid `features`."""

    @abstractmethod
    def to_record(self) -> dict:
        """Return the detector as a JSON-serializable dict."""

    @classmethod
    @abstractmethod
    def from_record(cls, record: dict) -> Self:
        """Deserialize a detector from the output of `to_record`."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the detector to a directory, superseding any previously saved version."""
        Journal(spark, path).append({"kind": type(self).__name__, **self.to_record()})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        record = Journal(spark, path).latest()
        if record is None or record.get("kind") != cls.__name__:
            raise FileNotFoundError(f"no {cls.__name__} is saved in {path}")
        return cls.from_record(record)


def serialize_thresholds(thresholds: np.ndarray) -> list[float | None]:
    """Convert thresholds to a list, storing missing values as null because JSON has no NaN."""
    return [
        None if np.isnan(threshold) else threshold for threshold in thresholds.tolist()
    ]

"""Helpers for building small test DataFrames and collecting results."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from farpoint import Bounds, ScaledPoints
from farpoint.functions.arrays import to_list_array


def make_points_df(spark: SparkSession, coords) -> DataFrame:
    """Create a DataFrame with a zero-based `id` and `x` and `y` columns."""
    x, y = np.asarray(coords, float).T
    return spark.createDataFrame(pa.table({"id": np.arange(len(x)), "x": x, "y": y}))


def make_scaled_points(spark: SparkSession, coords) -> ScaledPoints:
    """Create `ScaledPoints` with a zero-based `id` and the unmodified coordinates as `scaled`."""
    coords = np.asarray(coords, float)
    count, dims = coords.shape
    df = spark.createDataFrame(
        pa.table({"id": np.arange(count), "scaled": to_list_array(coords)})
    )
    return ScaledPoints(df, Bounds(count, (0.0,) * dims, (1.0,) * dims))


@contextmanager
def running(
    spark: SparkSession, data_dir: str, queries: Iterable[Callable]
) -> Iterator[dict[Callable, Future[pa.Table]]]:
    """Run queries concurrently, since a single query on small tables leaves most cores idle."""

    def run_query(query: Callable) -> pa.Table:
        return query(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    try:
        yield {query: pool.submit(run_query, query) for query in queries}
    finally:
        pool.shutdown(cancel_futures=True)


def collect_sorted(df: DataFrame, *sort_keys: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_keys), ignore_index=True)


def collect_column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by `id`."""
    return df.select("id", name).toArrow().sort_by("id")[name].to_pylist()


def collect_outlier_ids(df: DataFrame) -> set[int]:
    return set(df.where("is_outlier").select("id").toArrow()["id"].to_pylist())

"""Conversion between named coordinate columns and the `features` array."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.columns import is_finite


def assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble numeric columns into `features`, an array of doubles."""
    return df.withColumn(
        "features", F.array(*(F.col(name).cast("double") for name in columns))
    )


def split_coordinates(
    df: DataFrame, output_cols: Sequence[str], input_col: str = "features"
) -> DataFrame:
    """Split an array column into one named column per axis."""
    return df.withColumns(
        {name: F.get(input_col, axis) for axis, name in enumerate(output_cols)}
    )


def filter_valid_features(df: DataFrame, dims: int) -> DataFrame:
    """Keep the rows with exactly `dims` features, none of them null, NaN or infinite."""
    # With a null element, `array_contains` is null rather than false, and the row is dropped.
    is_complete = (F.size("features") == dims) & ~F.array_contains("features", math.nan)
    in_range = (F.array_min("features") > -math.inf) & (
        F.array_max("features") < math.inf
    )
    df = df.withColumn("features", F.col("features").cast("array<double>"))
    return df.filter(is_complete & in_range)


def filter_valid_points(
    df: DataFrame, columns: Sequence[str] = ("x", "y")
) -> DataFrame:
    """Keep the rows whose coordinate columns are all finite, and assemble those into `features`."""
    return assemble_features(df.filter(is_valid_point(columns)), columns)


def is_valid_point(columns: Sequence[str] = ("x", "y")) -> Column:
    """Return a predicate that is true when all coordinate columns are finite."""
    return reduce(and_, (is_finite(F.col(name).cast("double")) for name in columns))

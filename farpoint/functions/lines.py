"""Parsing and validation of `x,y` input lines, and formatting of report lines."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: an optional sign, then ASCII digits with at most one dot, ending in a digit.
NUMBER = r"[+-]?([0-9]*[.])?[0-9]+"
POINT_LINE = rf"\A{NUMBER},{NUMBER}\z"

# Report line template for a single outlier.
REPORT_LINE = "Outlier (x,y): ( {} , {})"

# Minimum number of digits at which a decimal can overflow a double.
_OVERFLOW_DIGITS = 309


def parse_coordinates(line: Column) -> tuple[Column, Column]:
    """Parse a valid comma-separated line into `x` and `y` columns."""
    return (
        F.substring_index(line, ",", 1).try_cast("double").alias("x"),
        F.substring_index(line, ",", -1).try_cast("double").alias("y"),
    )


def is_point_line(line: Column) -> Column:
    """Check that a line is exactly two comma-separated plain decimals within double range."""
    x, y = parse_coordinates(line)
    in_range = (F.octet_length(line) < _OVERFLOW_DIGITS) | (
        F.greatest(F.abs(x), F.abs(y)) < math.inf
    )
    return line.isNotNull() & line.rlike(POINT_LINE) & in_range


LINE_STATUSES = ("valid", "empty", "field_count", "missing", "bad_number")


def classify_line(line: Column) -> Column:
    """Return the first status in `LINE_STATUSES` that matches the line."""
    return (
        F.when(is_point_line(line), "valid")
        .when(line == "", "empty")
        .when(~line.rlike(r"\A[^,]*,[^,]*\z"), "field_count")
        .when(line.startswith(",") | line.endswith(","), "missing")
        .otherwise("bad_number")
    )


def format_number(value: float) -> str:
    """Format `value` as the shortest decimal that round-trips, e.g. `0.5`, `1.5E-4` or `1.0E7`."""
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    mantissa, exponent = np.format_float_scientific(value, trim="0").split("e")
    return f"{mantissa}E{int(exponent)}"


def report_line(x: Column, y: Column) -> Column:
    """Format a point as a report line.

    Casting to string gives the same format, but can produce extra digits before Java 19.
    The UDF only runs on outliers.
    """

    @F.arrow_udf("string")
    def format_report_line(xs: pa.Array, ys: pa.Array) -> pa.Array:
        points = zip(xs.to_pylist(), ys.to_pylist())
        lines = [REPORT_LINE.format(*map(format_number, point)) for point in points]
        return pa.array(lines, pa.string())

    return format_report_line(x, y)

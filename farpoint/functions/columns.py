"""General-purpose column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check that a number is not null, NaN or infinite.

    Spark sorts NaN above infinity, so two comparisons suffice, and both are pushed down to Parquet.
    """
    return (value > -math.inf) & (value < math.inf)


def squared_distance(a: str, b: str, dims: int) -> Column:
    """Return the squared Euclidean distance between two array columns.

    The sum is unrolled because `zip_with` does not support whole-stage code generation.
    """
    return F.expr(
        " + ".join(f"pow({a}[{axis}] - {b}[{axis}], 2)" for axis in range(dims))
    )


def with_optimizer_barrier(value: Column) -> Column:
    """Wrap a large expression in a generator so that it is not inlined into downstream filters."""
    return F.explode(F.array(value))


def get_json_number(json_col: str, field: str) -> Column:
    """Extract a top-level numeric JSON field, or null for non-numeric values and invalid JSON."""
    # Spark's parser ignores content after the first value. Wrapping the document in an array forces
    # it to parse up to a sentinel. The sentinel is the document's own hash, so it cannot be forged.
    sentinel = F.md5(json_col)
    wrapped = F.concat(
        F.lit("["), F.col(json_col), F.lit(',{"_end":"'), sentinel, F.lit('"}]')
    )
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(
        wrapped, f"array<struct<`{field}`: double, _end: string>>", strict_options
    )
    return F.get(parsed, F.when(F.get(parsed, 1)["_end"] == sentinel, 0))[field]

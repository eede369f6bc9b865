"""Min-max scaling, so that no dimension dominates distance calculations."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators.features import filter_valid_features, filter_valid_points

# Tables up to this size may have too few files for full parallelism, and are cheap to shuffle.
SMALL_TABLE_ROWS = 1_000_000
MIN_ROWS_PER_TASK = 10_000


@dataclass(frozen=True)
class Bounds:
    """The number of points in a table and their minimum and maximum in each dimension."""

    count: int
    lo: tuple[float, ...]
    hi: tuple[float, ...]

    @classmethod
    def fit(cls, rows: DataFrame, dims: int) -> "Bounds":
        """Compute the bounds of already validated `features` in one pass."""
        min_max_exprs = [
            f"{agg}(features[{axis}])" for agg in ("min", "max") for axis in range(dims)
        ]
        ((count, *values),) = rows.selectExpr("count(*)", *min_max_exprs).collect()
        values = values if count else [0.0] * len(values)
        return cls(count, tuple(values[:dims]), tuple(values[dims:]))

    @property
    def dims(self) -> int:
        return len(self.lo)

    def scale(self, rows: DataFrame) -> DataFrame:
        """Add `scaled`: unclamped, and 0.5 in a constant dimension. Empty bounds yield no rows."""
        scaled_df = rows.withColumn(
            "scaled", _array_expr(map(_scaled, *self._axes("features")))
        )
        return scaled_df if self.count else scaled_df.filter(F.lit(False))

    def unscale(self, rows: DataFrame, input_col: str = "scaled") -> DataFrame:
        """Add `features`: `input_col` converted to original units. Empty bounds yield no rows."""
        unscaled_df = rows.withColumn(
            "features", _array_expr(map(_unscale_sql, *self._axes(input_col)))
        )
        return unscaled_df if self.count else unscaled_df.filter(F.lit(False))

    def excludes(self) -> Column:
        """Return a predicate for `features` being strictly out of bounds in any dimension."""
        axes = zip(*self._axes("features"))
        return F.expr(
            " OR ".join(
                f"{v} < {_double_literal(lo)} OR {v} > {_double_literal(hi)}"
                for v, lo, hi in axes
            )
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row of `dim`, `n`, `lo` and `hi` per dimension. Empty bounds yield no rows."""
        dim = pa.array(range(self.dims), pa.int32())
        table = pa.table(
            {"dim": dim, "n": [self.count] * self.dims, "lo": self.lo, "hi": self.hi}
        )
        return spark.createDataFrame(table).filter(F.col("n") > 0)

    def to_record(self) -> dict:
        return {"count": self.count, "lo": list(self.lo), "hi": list(self.hi)}

    @classmethod
    def from_record(cls, record: dict) -> "Bounds":
        return cls(record["count"], tuple(record["lo"]), tuple(record["hi"]))

    def _axes(
        self, column: str
    ) -> tuple[Sequence[str], Sequence[float], Sequence[float]]:
        return [f"{column}[{axis}]" for axis in range(self.dims)], self.lo, self.hi


@dataclass(frozen=True)
class ScaledPoints:
    """Valid rows with their `scaled` column, and the bounds fitted on them."""

    rows: DataFrame
    bounds: Bounds

    def keep(self, *columns: str | Column) -> "ScaledPoints":
        """Select only `scaled` and the given columns, before a step that persists the rows."""
        return ScaledPoints(self.rows.select(*columns, "scaled"), self.bounds)

    def spread(self) -> DataFrame:
        """Return the rows, repartitioned if needed to parallelise a compute-intensive step."""
        if not MIN_ROWS_PER_TASK < self.bounds.count <= SMALL_TABLE_ROWS:
            return self.rows
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return self.rows.repartition(
            min(cores, math.ceil(self.bounds.count / MIN_ROWS_PER_TASK))
        )


def scale_columns(rows: DataFrame, columns: Sequence[str] = ("x", "y")) -> ScaledPoints:
    """Drop rows with an invalid coordinate, then fit and apply min-max scaling to the rest."""
    return _scale(filter_valid_points(rows, columns), len(columns))


def scale_vectors(rows: DataFrame, dims: int) -> ScaledPoints:
    """Like `scale_columns`, for rows that already have a `features` array."""
    return _scale(filter_valid_features(rows, dims), dims)


def estimate_trimmed_bounds(
    rows: DataFrame, dims: int, share: float, accuracy: int = 10_000
) -> Bounds:
    """Estimate bounds that trim the fraction `share` of values from each tail.

    Each bound is an observed value, with a relative rank error of at most `1 / accuracy`.
    """
    probabilities = f"array({_double_literal(share)}, {_double_literal(1 - share)})"
    quantiles = [
        f"percentile_approx(features[{i}], {probabilities}, {accuracy})"
        for i in range(dims)
    ]
    ((count, *ranges),) = rows.selectExpr("count(*)", *quantiles).collect()
    return Bounds(count, *zip(*(ranges if count else [(0.0, 0.0)] * dims)))


def count_out_of_bounds(rows: DataFrame, bounds: Bounds) -> DataFrame:
    """Count the values strictly outside the bounds for each `dim`, as `n_below` and `n_above`."""
    count_exprs = [
        f"""struct({axis} AS dim, count_if(features[{axis}] < {_double_literal(lo)}) AS n_below,
            count_if(features[{axis}] > {_double_literal(hi)}) AS n_above)"""
        for axis, (lo, hi) in enumerate(zip(bounds.lo, bounds.hi))
    ]
    return rows.agg(_array_expr(count_exprs).alias("counts")).select(F.inline("counts"))


def scaled_value(value: Column, lo: Column, hi: Column) -> Column:
    """Min-max scale one coordinate using per-row bounds."""
    return (
        F.when(lo == hi, 0.5)
        .when(hi - lo < math.inf, (value - lo) / (hi - lo))
        .otherwise((value / 2 - lo / 2) / (hi / 2 - lo / 2))
    )


def _scale(valid_df: DataFrame, dims: int) -> ScaledPoints:
    bounds = Bounds.fit(valid_df, dims)
    return ScaledPoints(bounds.scale(valid_df), bounds)


def _scaled(value: str, lo: float, hi: float) -> str:
    if lo == hi:
        return _double_literal(0.5)
    if math.isinf(hi - lo):
        return _scaled(f"{value} / 2", lo / 2, hi / 2)
    return f"({value} - {_double_literal(lo)}) / {_double_literal(hi - lo)}"


def _unscale_sql(value: str, lo: float, hi: float) -> str:
    if math.isinf(hi - lo):
        return f"({_unscale_sql(value, lo / 2, hi / 2)}) * 2"
    return f"{value} * {_double_literal(hi - lo)} + {_double_literal(lo)}"


def _array_expr(values: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(values)})")


def _double_literal(value: float) -> str:
    return f"({float(value)!r}D)"

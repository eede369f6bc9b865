"""Resample sources to target weights by entropy balancing, using only DataFrame operations.

Entropy balancing (Hainmueller, 2012) finds the sampling rates closest to uniform, in KL divergence
over tokens, that meet each source's target and preserve the corpus's token-weighted means of
selected document features. The solution has the form

    rate = min(max_copies, exp(level + coefs . features))

where `level` is a per-source intercept and `coefs` holds the feature coefficients. Both are found
by minimizing a convex dual with Newton's method. The Hessian is diagonal in the intercepts, so
they stay in a DataFrame regardless of the number of sources. Only the Schur complement, with one
row per feature, is collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.llm.columns import named, restore, nest_input_columns, uniform
from farpoint.llm.tables import (
    Materializer,
    is_broadcastable,
    join_lookup,
    materialize,
    scratch_tables,
)

# Newton's method converges when every constraint is met to within this fraction of its tokens.
TOLERANCE = 1e-4

# Iteration limit for the coefficients; the intercepts alone may be updated this many more times.
MAX_STEPS = 15

# L2 penalty on the coefficients. Relaxes the feature means when the targets make them infeasible.
RIDGE = 0.01


def cycle_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order, nulls last."""
    sources_df = docs.select(named(source_col).alias("source")).distinct()
    sources_df = sources_df.orderBy(F.asc_nulls_last("source"))
    idx_in_partition = F.monotonically_increasing_id() % 2**33
    sources_df = materialize(
        sources_df.withColumns(
            {"part": F.spark_partition_id(), "place": idx_in_partition}
        )
    )
    # Compute each partition's global row offset; the window sees only one row per partition.
    partition_offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets_df = (
        sources_df.groupBy("part")
        .count()
        .select("part", partition_offset.alias("before"))
    )
    cycle_idx = ((F.col("before") + F.col("place")) % len(cycle)).cast("int")
    weight = F.lit([float(weight) for weight in cycle])[cycle_idx]
    return sources_df.join(F.broadcast(offsets_df), "part").select(
        "source", weight.alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights_df: DataFrame,
    *,
    size_col: str = "size",
    source_col: str = "source",
    key_cols: Sequence[str] = ("doc_id",),
    budget: float = 1.5,
    max_copies: int = 2,
    balance: Sequence[Column] = (),
    seed: int = 1,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    `weights_df` has `source` and `weight` columns. A total of `budget` times the corpus token count
    is allocated to the sources by weight. Each target is capped at `max_copies` times the source's
    size, and the excess is redistributed. `balance` lists the numeric features whose means should
    be preserved.

    Adds `source_size`, `target`, `rate` and `copies`, replacing any columns with those names.
    `copies` is `rate` rounded down or up so that each source is within half a document of its
    target. Sampling depends on `seed`, `key_cols` and the size, not on the partitioning.

    A null source is treated as a regular source. Sources without a positive weight get no copies,
    and multiple weights for one source are summed. Null or negative sizes count as 0, and
    non-finite features are imputed with the mean. Rows with identical keys, source, size and
    features are all counted, but are rounded together as one document. Empty input returns an
    empty DataFrame.
    """
    size = F.greatest(named(size_col).cast("long"), F.lit(0))
    features = {
        f"feature_{i}": _finite_or_null(column) for i, column in enumerate(balance)
    }
    random_value = uniform(F.lit(seed), size, *map(named, key_cols))
    df = nest_input_columns(
        docs, source=named(source_col), size=size, draw=random_value, **features
    )

    with scratch_tables(docs.sparkSession) as materializer:
        sizes_df = materializer(df.select("source", "size", "draw", *features))
        sources_df = _with_targets(
            materializer(_aggregate_source_sizes(sizes_df, weights_df)),
            budget,
            max_copies,
        )
        problem = _DualProblem(
            sizes_df,
            _standardize(sizes_df, features),
            max_copies,
            is_broadcastable(sources_df),
        )
        sources_df, coefs = problem.solve(sources_df, materializer)
        rate = problem.rate(coefs)
        sources_df = materialize(_with_cutoffs(problem, sources_df, rate, materializer))

    df = problem.beside(df, sources_df).withColumn("rate", rate)
    df = df.withColumn("priority", _rounding_priority(F.col("rate")))
    extra_copy = F.when(
        F.expr("priority <= cutoff OR priority = closing"), 1
    ).otherwise(0)
    df = df.withColumn("copies", (F.floor("rate") + extra_copy).cast("int"))
    return restore(df, "source_size", "target", "rate", "copies")


def repeat_copies(mixed_df: DataFrame) -> DataFrame:
    """Explode each row from `mix_sources` into `copies` rows with a zero-based `copy` index."""
    df = nest_input_columns(mixed_df.filter("copies > 0"), last=F.col("copies") - 1)
    return restore(
        df.withColumn("copy", F.explode(F.sequence(F.lit(0), "last"))), "copy"
    )


def _finite_or_null(column: Column) -> Column:
    value = column.cast("double")
    return F.when(F.abs(value) < math.inf, value)


def _dot(columns: Sequence[Column], coefs: np.ndarray) -> Column:
    return sum(
        (column * float(coef) for column, coef in zip(columns, coefs)), F.lit(0.0)
    )


def _sum_columns(df: DataFrame, columns: Sequence[Column]) -> np.ndarray:
    return np.array(
        [total or 0.0 for total in df.agg(*map(F.sum, columns)).first()], float
    )


def _aggregate_source_sizes(sizes_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    weights_df = weights_df.select(
        "source", _finite_or_null(F.col("weight")).alias("weight")
    )
    combined_df = sizes_df.select("source", "size").unionByName(
        weights_df, allowMissingColumns=True
    )
    sources_df = combined_df.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.count("size").alias("documents"),
        F.greatest(F.sum("weight"), F.lit(0.0)).alias("weight"),
    )
    return sources_df.filter("documents > 0")


def _with_targets(sources_df: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate each source's token `target` by weight, redistributing excess from capped ones."""
    size = F.col("source_size").cast("double")
    weight = F.col("weight")
    cap, scale = max_copies * size, 0.0
    while True:
        is_capped = cap <= scale * weight
        total_tokens, capped_tokens, uncapped_weight = _sum_columns(
            sources_df, [size, F.when(is_capped, cap), F.when(~is_capped, weight)]
        )
        if (
            not uncapped_weight
            or (
                next_scale := float(
                    (budget * total_tokens - capped_tokens) / uncapped_weight
                )
            )
            <= scale
        ):
            return sources_df.withColumn("target", F.least(cap, scale * weight)).drop(
                "weight"
            )
        scale = next_scale


def _standardize(sizes_df: DataFrame, feature_cols: Sequence[str]) -> list[Column]:
    """Convert the features to token-weighted z-scores, skipping near-constant ones."""
    features = []
    for value in map(F.col, feature_cols):
        weighted_powers = [F.col("size") * value**power for power in range(3)]
        tokens, weighted_sum, weighted_sum_sq = _sum_columns(sizes_df, weighted_powers)
        mean = weighted_sum / max(tokens, 1)
        mean_sq = weighted_sum_sq / max(tokens, 1)
        if mean_sq - mean**2 > 1e-9 * mean_sq:
            features.append(
                F.coalesce((value - mean) / math.sqrt(mean_sq - mean**2), F.lit(0.0))
            )
    return features


@dataclass(frozen=True)
class _DualProblem:
    """The entropy balancing dual over `sizes`; the centered `features` must keep a mean of 0."""

    sizes: DataFrame
    features: list[Column]
    max_copies: int
    few_sources: bool

    def beside(self, df: DataFrame, sources_df: DataFrame) -> DataFrame:
        return join_lookup(df, sources_df, ["source"], ["draw"], self.few_sources)

    def exponent(self, coefs: np.ndarray) -> Column:
        return F.col("level") + _dot(self.features, coefs)

    def rate(self, coefs: np.ndarray) -> Column:
        return F.least(F.exp(self.exponent(coefs)), F.lit(float(self.max_copies)))

    def solve(
        self, sources_df: DataFrame, materializer: Materializer
    ) -> tuple[DataFrame, np.ndarray]:
        """Return the sources with their fitted intercept (`level`), and the feature coefficients."""
        target = F.col("target")
        size = F.col("source_size")
        # The initial intercepts are exact when all coefficients are zero. They stay infinite for
        # sources whose target is zero or at the cap.
        intercept = F.when(target <= 0, -math.inf).when(
            target >= self.max_copies * size, math.inf
        )
        sources_df = sources_df.withColumn(
            "level", intercept.otherwise(F.log(target / size))
        )
        coefs = np.zeros(len(self.features))
        for iteration in range(2 * MAX_STEPS):
            moments_df = materializer(self._moments(sources_df, coefs))
            step, any_off_target = self._tilt_step(moments_df, coefs)
            if iteration >= MAX_STEPS:
                step = np.zeros_like(step)
            if not any_off_target and np.abs(step).max(initial=0) <= TOLERANCE:
                break
            sources_df = moments_df.withColumn("level", self._next_level(step)).select(
                *sources_df.columns
            )
            coefs = coefs + step
        return sources_df, coefs

    def _moments(self, sources_df: DataFrame, coefs: np.ndarray) -> DataFrame:
        """Aggregate the gradient and Hessian terms per source; index 0 is the intercept."""
        terms = [F.lit(1.0), *self.features]
        rate = self.rate(coefs)
        tokens = F.col("size") * rate
        uncapped_tokens = F.when(rate < self.max_copies, tokens).otherwise(0.0)
        hessian = (
            F.array(*(F.sum(uncapped_tokens * a * b) for b in terms)) for a in terms
        )
        return (
            self.beside(self.sizes, sources_df)
            .groupBy(*sources_df.columns)
            .agg(
                F.array(*(F.sum(tokens * term) for term in terms)).alias("tokens"),
                F.array(*hessian).alias("hessian"),
                F.min(F.when(F.col("size") > 0, self.exponent(coefs))).alias("lowest"),
            )
        )

    def _tilt_step(
        self, moments_df: DataFrame, coefs: np.ndarray
    ) -> tuple[np.ndarray, bool]:
        """Return the Newton step for the coefficients and whether any source is off target.

        The intercepts are eliminated using the Schur complement.
        """
        tokens = F.col("tokens")
        hessian = F.col("hessian")
        target = F.col("target")
        residual = tokens[0] - target
        indices = range(1, len(coefs) + 1)
        slope = {
            i: F.nvl(F.try_divide(hessian[0][i], hessian[0][0]), F.lit(0.0))
            for i in indices
        }
        gradient = [tokens[i] - slope[i] * residual for i in indices]
        schur = [
            hessian[i][j] - slope[i] * hessian[0][j]
            for i, j in product(indices, indices)
        ]
        is_off_target = (F.abs(residual) > TOLERANCE * target).cast("int")
        sums = _sum_columns(moments_df, [target, is_off_target, *gradient, *schur])
        (total_target, n_off_target), gradient, schur = np.split(
            sums, [2, 2 + len(coefs)]
        )
        ridge = RIDGE * max(total_target, 1)
        schur = schur.reshape(len(coefs), len(coefs)) + ridge * np.eye(len(coefs))
        step = np.linalg.solve(schur, -(gradient + ridge * coefs))
        return step / max(1, 2 * np.abs(step).max(initial=0)), bool(n_off_target)

    def _next_level(self, coef_step: np.ndarray) -> Column:
        intercept = F.col("level")
        tokens = F.col("tokens")[0]
        hessian_row = F.col("hessian")[0]
        cross_terms = [hessian_row[i + 1] for i in range(len(coef_step))]
        step = (F.col("target") - tokens - _dot(cross_terms, coef_step)) / hessian_row[
            0
        ]
        # The Hessian is zero when all documents are capped, so step back to just below the cap.
        fallback_step = F.log(self.max_copies * F.col("target") / tokens) - F.col(
            "lowest"
        )
        clipped_step = F.when(
            hessian_row[0] > 0, F.least(F.greatest(step, F.lit(-1.0)), F.lit(1.0))
        )
        return F.when(F.abs(intercept) == math.inf, intercept).otherwise(
            intercept + clipped_step.otherwise(fallback_step)
        )


def _rounding_priority(rate: Column) -> Column:
    """Return a priority between 0 and 1 for rounding up, as in Pareto sampling (Rosén, 1997).

    The priority is below 0.5 with probability equal to the fractional part of the rate, and is
    null for integer rates. Documents that are large relative to their source are pushed away from
    0.5, the expected cutoff, so that a small document closes the final gap to the target.
    """
    fraction = F.round(rate - F.floor(rate), 9)
    random_value = F.col("draw")
    odds = F.try_divide(random_value * (1 - fraction), (1 - random_value) * fraction)
    relative_size = F.col("size") / F.greatest("source_size", F.lit(1))
    logit = F.log(odds + 1e-300) * (1 + 50 * relative_size) ** 2
    return 0.5 + F.atan(logit) / math.pi


def _with_cutoffs(
    problem: _DualProblem,
    sources_df: DataFrame,
    rate: Column,
    materializer: Materializer,
) -> DataFrame:
    """Add the per-source priorities that determine which documents are rounded up.

    Documents with a priority up to `cutoff` fit within the target. `closing` is the priority of
    the additional document that best fills the remaining gap, or null if none reduces the error.
    """
    size = F.col("size")
    priority = _rounding_priority(rate)
    extra_tokens = F.col("extra")
    df = problem.beside(problem.sizes, sources_df).select(
        "source",
        "draw",
        "target",
        (size * F.floor(rate)).alias("certain"),
        F.when(priority.isNotNull(), size).otherwise(0).alias("extra"),
        priority.alias("priority"),
        F.floor(priority * F.sqrt("documents")).alias("bin"),
    )
    cutoffs_df = materializer(_compute_cutoffs(problem, df, materializer))
    candidates_df = problem.beside(df, cutoffs_df).filter(
        "priority > cutoff AND extra < 2 * rest"
    )
    candidates_df = candidates_df.groupBy("source", "rest", "priority").agg(
        F.sum(extra_tokens).alias("extra")
    )
    best_priority = F.min(
        F.struct(F.abs(extra_tokens - F.col("rest")), "priority")
    ).priority
    best_fit_df = (
        candidates_df.filter("extra < 2 * rest")
        .groupBy("source")
        .agg(best_priority.alias("closing"))
    )
    for lookup_df in (cutoffs_df.drop("rest"), best_fit_df):
        lookup_df = lookup_df.withColumnRenamed("source", "other")
        sources_df = sources_df.join(
            lookup_df, F.expr("source <=> other"), "left"
        ).drop("other")
    return sources_df


def _compute_cutoffs(
    problem: _DualProblem, df: DataFrame, materializer: Materializer
) -> DataFrame:
    """Compute each source's priority `cutoff` and its remaining token shortfall (`rest`).

    To avoid sorting an entire source, the tokens of its n documents are aggregated into about
    sqrt(n) priority bins, and only the bin in which the target is reached is sorted.
    """
    totals = F.sum("certain").alias("certain"), F.sum("extra").alias("extra")
    source_window = Window.partitionBy("source")
    extra_tokens = F.col("extra")
    tokens_needed = F.col("target") - F.sum("certain").over(source_window)
    tokens_needed -= (
        F.sum(extra_tokens).over(source_window.orderBy("bin")) - extra_tokens
    )
    bins_df = (
        df.groupBy("source", "target", "bin")
        .agg(*totals)
        .withColumn("wanted", tokens_needed)
    )
    last_bins_df = (
        bins_df.filter("wanted > 0 AND bin IS NOT NULL")
        .groupBy("source")
        .agg(F.max("bin").alias("last_bin"), F.min("wanted").alias("wanted"))
    )

    df = problem.beside(df, materializer(last_bins_df)).filter("bin = last_bin")
    priorities_df = df.groupBy("source", "wanted", "priority").agg(
        F.sum(extra_tokens).alias("extra")
    )
    priority = F.col("priority")
    shortfall = F.col("rest")
    priorities_df = priorities_df.withColumn(
        "rest",
        F.col("wanted") - F.sum(extra_tokens).over(source_window.orderBy(priority)),
    )
    return priorities_df.groupBy("source").agg(
        F.nvl(F.max(F.when(shortfall >= 0, priority)), F.min(priority) - 1e-15).alias(
            "cutoff"
        ),
        F.nvl(F.min(F.when(shortfall >= 0, shortfall)), F.min("wanted")).alias("rest"),
    )

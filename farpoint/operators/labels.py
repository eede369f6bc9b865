"""Evaluation and tuning of detectors against human-reviewed labels."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.rules import RULES, exceeds_threshold
from farpoint.operators.ranking import top_n_per_group
from farpoint.operators.statistics import compute_summary_rows
from farpoint.sources.workspace import checkpoint

# Ids divisible by this value are held out from training.
HOLDOUT_MODULUS = 5

# The model uses log scores: the offset that avoids log(0), and the bin resolution for training.
SCORE_FLOOR = 1e-9
BINS_PER_LOG_UNIT = 20


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return each point's latest non-null `is_anomaly` value as `label`."""
    latest = F.max_by("is_anomaly", F.struct("reviewed_at", "review_id"))
    return (
        reviews.filter("is_anomaly IS NOT NULL")
        .groupBy("point_id")
        .agg(latest.alias("label"))
    )


def is_training_row() -> Column:
    """Return a predicate that is true for labelled points outside the holdout set."""
    return F.col("label").isNotNull() & (F.col("point_id") % HOLDOUT_MODULUS != 0)


def compute_confusion_counts(
    labelled: DataFrame, detectors: Mapping[str, Column]
) -> DataFrame:
    """Count `tp`, `fp`, `fn` and `tn` for each detector, in one pass."""
    label = F.col("label")
    counts = (
        {
            "detector": F.lit(name),
            "tp": F.count_if(flag & label),
            "fp": F.count_if(flag & ~label),
            "fn": F.count_if(~flag & label),
            "tn": F.count_if(~flag & ~label),
        }
        for name, flag in detectors.items()
    )
    return compute_summary_rows(labelled, counts)


def compute_f1_by_run(outcomes: DataFrame, n_runs: int) -> DataFrame:
    """Return `n_outliers` and `f1` for each `run`; `f1` is 0 if there are no true positives.

    `outcomes` has the `count` of points for each combination of `flags` (one per run) and `label`.
    """
    flag, label = F.col("flag"), F.col("label")
    counts = outcomes.select(
        "label", "count", F.posexplode("flags").alias("run", "flag")
    )
    all_runs = outcomes.sparkSession.range(n_runs).select(
        F.col("id").cast("int").alias("run")
    )
    n_outliers, true_positives, predicted_positives, actual_positives = (
        F.zeroifnull(F.sum(F.when(condition, F.col("count"))))
        for condition in (flag, flag & label, flag & label.isNotNull(), label)
    )
    f1 = F.zeroifnull(
        F.try_divide(2 * true_positives, predicted_positives + actual_positives)
    )
    by_run = all_runs.join(counts, "run", "left").groupBy("run")
    return by_run.agg(n_outliers.alias("n_outliers"), f1.alias("f1"))


def tune_factors(labelled: DataFrame, factors: Sequence[float]) -> DataFrame:
    """Select each rule's factor by training F1 (lowest factor on ties) and report its holdout F1.

    `labelled` has scores, their statistics and `label`. A point flagged at one factor is flagged at
    every lower one, so points are pre-aggregated by the number of factors that flag them.
    """
    factor_grid = F.expr(
        f"array({', '.join(f'{float(factor)!r}D' for factor in sorted(factors))})"
    )

    def count_exceeded_thresholds(rule: str) -> Column:
        n_exceeded = F.size(
            F.filter(factor_grid, lambda factor: exceeds_threshold(RULES[rule](factor)))
        )
        count = F.when(
            exceeds_threshold(RULES[rule](min(factors))), n_exceeded
        ).otherwise(0)
        return F.struct(F.lit(rule).alias("rule"), count.alias("reach"))

    exceeded_counts = F.inline(F.array(*map(count_exceeded_thresholds, RULES)))
    counts = labelled.select(
        is_training_row().alias("is_train"), "label", exceeded_counts
    )
    counts = counts.groupBy(*counts.columns).count()

    def compute_f1(in_split: Column) -> Column:
        flag = F.col("reach") > F.col("place")
        label = F.col("label")
        true_positives, predicted_positives, actual_positives = (
            F.sum(F.when(in_split & condition, F.col("count")))
            for condition in (flag & label, flag, label)
        )
        return F.coalesce(
            2 * true_positives / (predicted_positives + actual_positives), F.lit(0.0)
        )

    rules = labelled.sparkSession.createDataFrame(pa.table({"rule": list(RULES)}))
    param_grid = rules.select(
        "rule", F.posexplode(factor_grid).alias("place", "factor")
    )
    results = param_grid.join(counts, "rule", "left").groupBy("rule", "factor")
    is_train = F.col("is_train")
    results = results.agg(
        compute_f1(is_train).alias("train_f1"), compute_f1(~is_train).alias("test_f1")
    )
    order = [F.desc("train_f1"), F.asc("factor")]
    return top_n_per_group(results, ["rule"], order, 1, "_rank").drop("_rank")


def with_probability(df: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Add the `probability` of a true `label`, using logistic regression on the log scores.

    The model is trained only on `is_train` rows; `probability` is null unless they contain both
    classes. They are aggregated into bin counts in one pass, so the optimiser iterates over a table
    whose size depends on the number of bins rather than rows.
    """
    log_scores = [F.log(F.col(name) + SCORE_FLOOR) for name in score_cols]
    bins = F.array(
        *(F.rint(value * BINS_PER_LOG_UNIT) / BINS_PER_LOG_UNIT for value in log_scores)
    )
    training = df.filter("is_train").groupBy(bins.alias("bin"), "label").count()
    training = checkpoint(training)
    if not training.agg(F.min("label") < F.max("label")).first()[0]:
        return df.withColumn("probability", F.lit(None).cast("double"))

    examples = training.select(
        array_to_vector("bin").alias("features"), F.col("label").cast("double"), "count"
    )
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(examples)
    terms = (
        value * float(weight) for value, weight in zip(log_scores, model.coefficients)
    )
    return df.withColumn(
        "probability", 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    )

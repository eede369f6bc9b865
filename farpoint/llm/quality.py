"""Quality filters with adaptive thresholds per language and source, using only the DataFrame API.

Signal distributions vary by language and source, so thresholds are derived from the data. Each
signal is summarised per group in a quantile sketch with logarithmic buckets (Masson et al.,
"DDSketch", 2019), stored as rows of counts. Sketches merge exactly and in any order by summing
counts, whether across partitions, across a language's groups or across incremental runs.
Outlier fences around the quartiles become the thresholds, which are joined back to the documents.
"""

import math
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from farpoint.llm.columns import (
    WORD_PATTERN,
    named,
    restore,
    nest_input_columns,
    text_or_empty,
)
from farpoint.llm.tables import join_lookup, materialize


class QualitySignal(NamedTuple):
    """A ratio of two metrics. `max_tail` caps the tail width when it is used as the spread."""

    name: str
    part: str
    whole: str
    max_tail: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return F.col(self.part) / F.greatest(self.whole, F.lit(1))


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    QualitySignal("symbol_rate", "n_symbols", "n_words", 0.025),
    QualitySignal("dup_line_share", "n_dup_lines", "n_lines", 0.1),
    QualitySignal("repeat_share", "n_repeat_words", "n_words", 0.1),
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Adjacent buckets differ by this factor, which bounds the relative quantile error at 1%. Values up
# to MIN_SKETCH_VALUE share the lowest bucket.
BUCKET_GROWTH_FACTOR = 1.02
MIN_SKETCH_VALUE = 1e-6

# In a normal distribution, the distance from this tail quantile to the nearest quartile is about
# the interquartile range (IQR), so it can serve as a fallback when the IQR is zero.
TAIL_FRACTION = 0.025

_SYMBOL_PATTERN = "[#*$%&|<>]"
_GROUP_KEYS = ("lang", "source")


def measure_texts(
    docs: DataFrame,
    *,
    text_col: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the metrics used by the quality rules, computed over the full text, and `base_failed`.

    - `n_words`, `word_chars`: words split on ASCII whitespace, and their length in code points
    - `n_symbols`: characters in `#*$%&|<>`
    - `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier line
    - `n_repeat_words`: words covered by any word trigram that occurs more than once
    - `base_failed`: too few words or too many repeated words, regardless of language or source

    Null or empty text has all counts 0 and fails. Other columns are preserved unless they have
    one of these names.
    """
    df = nest_input_columns(docs, text=text_or_empty(text_col)).withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    df = df.withColumn("windows", _sorted_windows(F.col("words")))
    df = df.withColumns({name: metric.cast("long") for name, metric in metrics.items()})
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    return restore(
        df.withColumn("base_failed", base_failed), *METRIC_COLUMNS, "base_failed"
    )


def sketch_signals(
    metrics_df: DataFrame, *, lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Build per-group quantile sketches as `lang`, `source`, `signal`, `bucket` and `count`.

    Documents that failed the base rules contribute a count of 0. Union two results to merge them.
    """
    buckets = (
        F.ceil(
            F.log(BUCKET_GROWTH_FACTOR, F.greatest(s.value, F.lit(MIN_SKETCH_VALUE)))
        )
        for s in SIGNALS
    )
    entries = metrics_df.select(
        named(lang_col).alias("lang"),
        named(source_col).alias("source"),
        (~F.col("base_failed")).cast("long").alias("count"),
        F.posexplode(F.array(*buckets)).alias("signal", "bucket"),
    )
    return entries.groupBy(*_GROUP_KEYS, "signal", "bucket").agg(
        F.sum("count").alias("count")
    )


def adaptive_thresholds(
    sketches: DataFrame, *, fence_multiplier: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Compute `<signal>_low` and `<signal>_high` for each group from materialized sketches.

    The bounds lie `fence_multiplier` times the spread beyond the quartiles. The spread is the
    larger of the IQR and the group's tail width. To stop outliers from widening their own bounds,
    the tail width is capped at the signal's `max_tail` and excludes documents that would be
    rejected even at that cap.

    A group with fewer than `min_documents` falls back to its language's merged sketch, and a
    language with fewer falls back to the corpus sketch. If that is empty, the bounds are null.
    """
    groups, languages, corpus = (
        _compute_thresholds(sketches, _GROUP_KEYS[:depth], fence_multiplier)
        for depth in (2, 1, 0)
    )
    valid_fences = F.when(F.col("documents") >= min_documents, F.col("fences"))
    languages = languages.select(
        F.col("lang").alias("language"), valid_fences.alias("language_fences")
    )
    joined = groups.join(languages, F.col("lang").eqNullSafe(F.col("language")))
    corpus_fences = corpus.first().fences
    bounds = (
        F.coalesce(
            valid_fences[name], F.col("language_fences")[name], F.lit(value)
        ).alias(name)
        for name, value in corpus_fences.asDict().items()
    )
    return joined.select(*_GROUP_KEYS, *bounds)


def judge_quality(
    metrics_df: DataFrame,
    thresholds: DataFrame | None = None,
    *,
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Apply per-group thresholds to the output of `measure_texts`; add `failed_rules` and `kept`.

    By default, thresholds are computed from the input, which is then read twice, so materialize it
    first. A document is kept if it passes the base rules and every signal is within its inclusive
    bounds. A single symbol or duplicate line always passes. A null language or source is treated
    like any other value, and groups missing from `thresholds` use only the base rules.
    Duplicate rows are counted separately. Other columns are preserved unless they have one of the
    two output names. Empty input produces empty output.
    """
    metric_cols = {name: F.col(name) for name in (*METRIC_COLUMNS, "base_failed")}
    df = nest_input_columns(
        metrics_df, lang=named(lang_col), source=named(source_col), **metric_cols
    )
    if thresholds is None:
        thresholds = adaptive_thresholds(materialize(sketch_signals(df)))
    else:
        bounds = (
            F.max(name).alias(name)
            for name in thresholds.columns
            if name not in _GROUP_KEYS
        )
        all_groups = thresholds.unionByName(
            df.select(*_GROUP_KEYS), allowMissingColumns=True
        )
        thresholds = all_groups.groupBy(*_GROUP_KEYS).agg(*bounds)
    df = join_lookup(df, materialize(thresholds), _GROUP_KEYS, METRIC_COLUMNS)

    def get_failed_rule(signal: QualitySignal) -> Column:
        in_bounds = signal.value.between(
            F.col(f"{signal.name}_low"), F.col(f"{signal.name}_high")
        )
        return F.when(~in_bounds & (F.col(signal.part) != 1), signal.name)

    df = df.withColumn(
        "failed_rules", F.array_compact(F.array(*map(get_failed_rule, SIGNALS)))
    )
    passes_rules = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return restore(df.withColumn("kept", passes_rules), "failed_rules", "kept")


def _sorted_windows(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = F.size(words) - 2
    shifted = (
        F.slice(words, 1 + offset, n_trigrams).alias(f"word_{offset}")
        for offset in range(3)
    )
    trigrams = F.arrays_zip(*shifted, F.sequence(F.lit(1), n_trigrams).alias("place"))
    return F.when(n_trigrams > 1, F.sort_array(trigrams))


def _count_repeated_words(trigrams: Column) -> Column:
    def matches_previous(index: Column) -> Column:
        current = trigrams[index]
        previous = trigrams[index - 1]
        return reduce(
            and_, (current[f"word_{i}"] == previous[f"word_{i}"] for i in (2, 1, 0))
        )

    def get_word_positions(index: Column) -> Column:
        starts = trigrams[index].place, trigrams[index - 1].place
        return F.array(*(start + offset for start in starts for offset in range(3)))

    duplicate_indices = F.filter(
        F.sequence(F.lit(1), F.size(trigrams) - 1), matches_previous
    )
    positions = F.array_distinct(
        F.flatten(F.transform(duplicate_indices, get_word_positions))
    )
    return F.when(trigrams.isNull(), 0).otherwise(F.size(positions))


def _compute_thresholds(
    sketches: DataFrame, keys: tuple[str, ...], fence_multiplier: float
) -> DataFrame:
    """Merge the sketches by `keys`, and return each group's `documents` and `fences`."""
    merged = sketches.groupBy(*keys, "signal", "bucket").agg(
        F.sum("count").alias("count")
    )
    # Window partitions stay small: a sketch has at most about 2,000 buckets for any document count.
    sketch_window = Window.partitionBy(*keys, "signal")
    merged = merged.withColumn(
        "value",
        2 * F.pow(F.lit(BUCKET_GROWTH_FACTOR), "bucket") / (BUCKET_GROWTH_FACTOR + 1),
    )
    merged = _with_quantiles(merged, sketch_window, F.col("count"), low=0.25, high=0.75)

    q1, q3 = F.col("low"), F.col("high")
    # Quartiles in the same bucket can still differ by up to the bucket width.
    iqr = F.greatest(q3 - q1, (BUCKET_GROWTH_FACTOR - 1) * q3)
    max_margin = fence_multiplier * F.greatest(
        iqr, F.lit([s.max_tail for s in SIGNALS])[F.col("signal")]
    )
    inlier_count = F.when(
        F.col("value").between(q1 - max_margin, q3 + max_margin), F.col("count")
    )
    merged = _with_quantiles(
        merged, sketch_window, inlier_count, bottom=TAIL_FRACTION, top=1 - TAIL_FRACTION
    )

    def compute_margin(tail_width: Column) -> Column:
        return F.least(fence_multiplier * F.greatest(iqr, tail_width), max_margin)

    bounds = []
    for index, signal in enumerate(SIGNALS):
        is_signal = F.col("signal") == index
        lower_bound = F.min(
            F.when(is_signal, q1 - compute_margin(q1 - F.col("bottom")))
        )
        upper_bound = F.min(F.when(is_signal, q3 + compute_margin(F.col("top") - q3)))
        lower_bound = lower_bound if signal.two_sided else F.lit(-math.inf)
        bounds += [
            lower_bound.alias(f"{signal.name}_low"),
            upper_bound.alias(f"{signal.name}_high"),
        ]
    n_documents = F.sum(F.when(F.col("signal") == 0, F.col("count"))).alias("documents")
    return merged.groupBy(*keys).agg(n_documents, F.struct(*bounds).alias("fences"))


def _with_quantiles(
    buckets: DataFrame, sketch_window: WindowSpec, count: Column, **probabilities: float
) -> DataFrame:
    """Add a per-sketch quantile column for each entry in `probabilities`, weighted by `count`."""
    rank = F.try_divide(
        F.sum(count).over(sketch_window.orderBy("bucket")),
        F.sum(count).over(sketch_window),
    )
    quantiles = {
        name: F.min(F.when(F.col("rank") >= probability, F.col("value"))).over(
            sketch_window
        )
        for name, probability in probabilities.items()
    }
    return buckets.withColumn("rank", rank).withColumns(quantiles)

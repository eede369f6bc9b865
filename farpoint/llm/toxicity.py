"""Toxicity scoring on text deobfuscated to undo leetspeak, spacing and repetition.

The character n-gram model used for deobfuscation is fitted on all documents. The restored text is
then scored with a noisy-OR model: each *cue* (a word or word prefix) independently makes a document
toxic with its own probability. An insult therefore has the same weight regardless of text length,
and words that merely co-occur with insults are explained away. Statistically significant cues are
first fitted with dropout, so that insults that usually co-occur do not explain each other away.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.llm.batches import slice_batches, apply_text_udf
from farpoint.llm.columns import named, text_or_empty, uniform, with_struct_fields
from farpoint.llm.deobfuscation import NUM_NGRAMS, Deobfuscator, encode_ngrams
from farpoint.llm.tables import broadcast_model, scratch_tables
from farpoint.llm.words import Words, is_letter, struct_array

# Prefix lengths used as features alongside the whole word, so inflected forms share a feature.
STEM_BYTES = (4, 6, 8)

# Maximum number of candidate cues for the noisy-OR, ranked by log-likelihood ratio.
MAX_CUES = 5_000

# A cue must occur in at least MIN_SUPPORT toxic documents. The prior discounts its expected count,
# which drives uninformative cues to 0, and adds a pseudocount of two clean documents.
MIN_SUPPORT = 2
PRIOR_DISCOUNT = 0.5
PRIOR_CLEAN = 2.0

# Minimum log-likelihood ratio for a significant cue. Few of 100,000 features reach it by chance.
EVIDENCE_THRESHOLD = 10.0

# Number of dropout views per toxic document, and the fraction of significant cues kept in each.
NUM_VIEWS = 16
VISIBLE_FRACTION = 1 / 3

_EM_STEPS = 100
_RESULT_SCHEMA = "restored_text string, score double"


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model: hashed `cues`, their probabilities (`chances`) and the no-cue `leak` term."""

    deobfuscator: Deobfuscator
    cues: np.ndarray
    chances: np.ndarray
    leak: float

    def judge(self, texts: pa.Array) -> pa.StructArray:
        restored = self.deobfuscator.restore(texts)
        doc_indices, cue_indices = _find_cues(*_features(restored), self.cues)
        score = _noisy_or(doc_indices, self.chances[cue_indices], self.leak, len(texts))
        return struct_array(restored_text=restored, score=score)


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_per_class: int = 6_000,
) -> ToxicityModel:
    """Fit the character model on all of `docs_df`, and the cues on those labelled in `labels_df`.

    The cues are fitted on at most `sample_per_class` documents per class (toxic and clean), sampled
    by id hash and reweighted to match the full label distribution.

    Labels with a null id, a null value or no matching document are ignored. If an id has
    conflicting labels, toxic takes precedence. One text is used per id, and identical texts are
    deduplicated. With no toxic labels, every text scores near 0.
    """
    deobfuscator = fit_deobfuscator(docs_df, text_col=text_col)
    is_toxic = F.max(named(label_col).cast("boolean")).alias("toxic")
    texts_df = docs_df.select(
        named(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )

    with scratch_tables(docs_df.sparkSession) as store:
        doc_labels_df = (
            labels_df.groupBy(named(id_col).alias("id")).agg(is_toxic).dropna()
        )
        doc_labels_df = store(doc_labels_df.join(texts_df, "id", "semi"))
        toxic_df, toxic_fraction = _sample_by_hash(
            doc_labels_df.filter("toxic"), sample_per_class
        )
        clean_df, clean_fraction = _sample_by_hash(
            doc_labels_df.filter("NOT toxic"), sample_per_class
        )
        sample_df = texts_df.join(F.broadcast(toxic_df.union(clean_df)), "id")
        sample_df = sample_df.select(
            "id", "toxic", _extract_features(sample_df, deobfuscator)
        )
        sample_df = sample_df.groupBy("id", "toxic").agg(
            F.max("features").alias("features")
        )
        sample_df = store(sample_df.drop("id").distinct())
        model_params = _fit_cues(
            sample_df, clean_weight=toxic_fraction / clean_fraction
        )
    return ToxicityModel(deobfuscator, *model_params)


def fit_deobfuscator(docs_df: DataFrame, *, text_col: str = "text") -> Deobfuscator:
    """Fit the character n-gram model on all texts. Its size is independent of the corpus."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_NGRAMS, np.int64)
        for batch in slice_batches(batches):
            np.add.at(counts, encode_ngrams(batch["text"]), 1)
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    texts_df = docs_df.select(text_or_empty(text_col).alias("text"))
    partial_counts_df = texts_df.mapInArrow(count_ngrams, "gram long, count long")
    ngrams, counts = partial_counts_df.groupBy("gram").sum("count").toArrow().columns
    return Deobfuscator.from_counts(
        np.bincount(ngrams.to_numpy(), counts.to_numpy(), NUM_NGRAMS)
    )


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add the lowercased `restored_text` and a `score` in [0, 1]; higher means more likely toxic.

    The score depends only on the text, which is not truncated, so duplicate rows get the same
    score. Null or empty text scores like text with no cues. Other columns pass through unless they
    share a name with an output column. Empty input produces empty output.
    """
    model_bc = broadcast_model(docs_df.sparkSession, model)
    prediction = apply_text_udf(
        lambda texts: model_bc.value.judge(texts),
        _RESULT_SCHEMA,
        text=text_or_empty(text_col),
    )
    return with_struct_fields(docs_df, prediction)


def _features(restored: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of every word and stem."""
    words = Words.of(restored, is_letter)
    doc_indices = words.owners()
    lengths = words.ends - words.starts
    features = [(doc_indices, words.hashes())]
    for size in STEM_BYTES:
        has_stem = lengths >= size
        features.append(
            (doc_indices[has_stem], words.text.load(words.starts[has_stem], size))
        )
    doc_indices, hashes = map(np.concatenate, zip(*features))
    return doc_indices, hashes.view(np.int64)


def _find_cues(
    doc_indices: np.ndarray, features: np.ndarray, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (document index, cue index) pairs for features that match a cue."""
    cue_indices = (
        pc.index_in(features, pa.array(cues, pa.int64())).fill_null(-1).to_numpy()
    )
    stride = max(len(cues), 1)
    return np.divmod(
        np.unique(
            doc_indices[cue_indices >= 0] * stride + cue_indices[cue_indices >= 0]
        ),
        stride,
    )


def _noisy_or(
    doc_indices: np.ndarray, probs: np.ndarray, leak: float, num_docs: int
) -> np.ndarray:
    return 1 - (1 - leak) * np.exp(np.bincount(doc_indices, np.log1p(-probs), num_docs))


def _extract_features(texts_df: DataFrame, deobfuscator: Deobfuscator) -> Column:
    deobfuscator_bc = broadcast_model(texts_df.sparkSession, deobfuscator)

    def to_feature_lists(texts: pa.Array) -> pa.Array:
        doc_indices, hashes = _features(deobfuscator_bc.value.restore(texts))
        order = np.argsort(doc_indices, kind="stable")
        offsets = np.searchsorted(doc_indices[order], np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, hashes[order])

    features = apply_text_udf(to_feature_lists, "array<long>", text=F.col("text"))
    return F.sort_array(F.array_distinct(features)).alias("features")


def _sample_by_hash(df: DataFrame, max_rows: int) -> tuple[DataFrame, float]:
    """Sample at most `max_rows` rows by `id` hash; return the sample and the sampling fraction."""
    fraction = min(max_rows / max(df.count(), 1), 1)
    sample_key = uniform("id")
    return (
        df.filter(sample_key < 2 * fraction).orderBy(sample_key).limit(max_rows),
        fraction,
    )


def _fit_cues(
    sample_df: DataFrame, clean_weight: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the noisy-OR by expectation maximisation; return the cues, probabilities and leak.

    No cue fires in a clean document, so clean documents contribute only counts. Only the candidate
    cues of the sampled toxic documents are collected. A significant cue's probability under dropout
    is its lower bound in the final fit on the full documents.
    """
    num_toxic, num_clean = sample_df.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    features_df = sample_df.select(
        "toxic",
        F.xxhash64("features").alias("document"),
        F.explode("features").alias("cue"),
    )
    candidates = _rank_toxic_features(
        features_df, (num_toxic + 1) / (num_toxic + num_clean + 2)
    ).toArrow()
    cues, toxic_counts, clean_counts, llr = (
        column.to_numpy() for column in candidates.columns
    )
    candidates_df = F.broadcast(
        sample_df.sparkSession.createDataFrame(candidates.select(["cue"]))
    )
    matches = (
        features_df.filter("toxic")
        .join(candidates_df, "cue")
        .select("document", "cue")
        .toArrow()
    )
    doc_indices = np.unique(matches["document"].to_numpy(), return_inverse=True)[1]
    doc_indices, cue_indices = _find_cues(doc_indices, matches["cue"].to_numpy(), cues)

    trials = toxic_counts + clean_weight * clean_counts + PRIOR_CLEAN
    total_weight = num_toxic + clean_weight * num_clean + 10

    def run_em(
        view_indices: np.ndarray,
        visible_cues: np.ndarray,
        num_views: int,
        min_probs: np.ndarray | float,
    ) -> tuple[np.ndarray, float]:
        occurrence_weights = toxic_counts / np.maximum(
            np.bincount(visible_cues, minlength=len(cues)), 1
        )
        probs = toxic_counts / trials
        leak = (num_toxic + 0.1) / total_weight
        for _ in range(_EM_STEPS):
            inv_likelihood = 1 / _noisy_or(
                view_indices, probs[visible_cues], leak, num_toxic * num_views
            )
            expected_counts = (
                probs
                * occurrence_weights
                * np.bincount(visible_cues, inv_likelihood[view_indices], len(cues))
            )
            probs = np.maximum((expected_counts - PRIOR_DISCOUNT) / trials, min_probs)
            leak = (leak * inv_likelihood.sum() / num_views + 0.1) / total_weight
        return probs, leak

    is_significant = llr[cue_indices] >= EVIDENCE_THRESHOLD
    min_probs, _ = run_em(
        *_expand_to_views(doc_indices[is_significant], cue_indices[is_significant]),
        NUM_VIEWS,
        0.0,
    )
    probs, leak = run_em(doc_indices, cue_indices, 1, min_probs)
    return cues[probs > 0], probs[probs > 0], float(leak)


def _expand_to_views(
    doc_indices: np.ndarray, cue_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand (document, cue) pairs into (dropout view, visible cue) pairs."""
    rng = np.random.default_rng(0)
    is_visible = [
        rng.random(len(cue_indices)) < VISIBLE_FRACTION for _ in range(NUM_VIEWS)
    ]
    view_indices, pair_indices = np.nonzero(is_visible)
    return (
        doc_indices[pair_indices] * NUM_VIEWS + view_indices,
        cue_indices[pair_indices],
    )


def _rank_toxic_features(features_df: DataFrame, base_rate: float) -> DataFrame:
    """Rank features associated with toxicity by log-likelihood ratio against the base rate."""
    toxic_count = F.col("in_toxic")
    clean_count = F.col("in_clean")
    counts_df = features_df.groupBy("cue").agg(
        F.count_if("toxic").alias("in_toxic"),
        F.count_if(~F.col("toxic")).alias("in_clean"),
    )
    toxic_rate = toxic_count / (toxic_count + clean_count)
    clean_term = F.coalesce(
        clean_count * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0.0)
    )
    llr = toxic_count * F.log(toxic_rate / base_rate) + clean_term
    candidates_df = counts_df.filter(
        (toxic_count >= MIN_SUPPORT) & (toxic_rate > (1 + base_rate) / 2)
    )
    candidates_df = candidates_df.withColumn("evidence", llr)
    return candidates_df.orderBy(F.desc("evidence"), "cue").limit(MAX_CUES)

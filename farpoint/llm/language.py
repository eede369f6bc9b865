"""Word-level language identification with support for code-switching.

A conditional random field (see `crf`) assigns each word a probability per language. A text is
labelled with the language that has the highest expected word count, and is split into segments
where the language changes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farpoint.llm.batches import slice_batches, apply_text_udf
from farpoint.llm.columns import named, text_or_empty, uniform, with_struct_fields
from farpoint.llm.crf import ChainModel, Lexicon, split_letter_words
from farpoint.llm.tables import broadcast_model, scratch_tables
from farpoint.llm.words import Words, struct_array

UNDETERMINED = "und"

# A lexicon entry encodes a word's most frequent language and its purity (how exclusive the word
# is to that language), quantized to this many levels.
PURITY_LEVELS = 4
MIN_LEXICON_COUNT = 5

# Each task flushes its partial word counts once it has buffered this many words.
_COUNT_BATCH_SIZE = 2**22

_RESULT_SCHEMA = "lang_pred string, score double, segments array<struct<start:long,end:long,lang:string>>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF (`field`) whose labels are indices into `languages`."""

    languages: tuple[str, ...]
    field: ChainModel

    def identify(self, texts: pa.Array) -> pa.StructArray:
        is_identifiable = pc.and_(
            pc.match_substring_regex(texts, r"\pL"), bool(self.languages)
        )
        words = split_letter_words(pc.if_else(is_identifiable, texts, ""))
        marginals = self.field.marginals(words)
        text_idx = words.owners()
        expected_counts = np.stack(
            [np.bincount(text_idx, row, len(texts)) for row in marginals]
        )
        label_names = pa.array([UNDETERMINED, *self.languages])
        return struct_array(
            lang_pred=label_names.take(
                (1 + expected_counts.argmax(axis=0)) * (words.counts > 0)
            ),
            score=expected_counts.max(axis=0)
            / np.maximum(expected_counts.sum(axis=0), 0.5),
            segments=_build_segments(words, 1 + marginals.argmax(axis=0), label_names),
        )


def fit_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_per_language: int = 600,
    excerpt_chars: int = 1_000,
    lexicon_words: int | None = None,
    max_languages: int = 200,
    seed: int = 1,
) -> LanguageModel:
    """Train a language identification model on the labelled documents.

    The lexicon is built from all labelled documents and holds every word that occurs at least
    `MIN_LEXICON_COUNT` times, at 16 bytes per word. Set `lexicon_words` to keep only that many of
    the most frequent words per language.

    The CRF weights are fitted to a sample of at most `sample_per_language` distinct texts per
    language, using a random excerpt of `excerpt_chars` characters from each. The model takes 1 MB
    per language. Raises `ValueError` if there are more than `max_languages` languages.

    Rows with a null language or no letters are ignored. If no rows remain, the model labels every
    text as undetermined.
    """
    labelled_df = docs.select(
        named(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    )
    labelled_df = labelled_df.filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    sample = _collect_training_sample(
        labelled_df, sample_per_language, excerpt_chars, max_languages, seed
    )
    languages = tuple(sample["lang"].unique().to_pylist())
    lexicon = _build_lexicon(labelled_df, languages, lexicon_words)
    labels = pc.index_in(sample["lang"], pa.array(languages, pa.string())).to_numpy()
    words = split_letter_words(sample["text"].combine_chunks())
    crf = ChainModel.fit(words, labels, max(len(languages), 1), lexicon, seed)
    return LanguageModel(languages, crf)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score` (the expected fraction of words in that language) and `segments`.

    A segment is a run of words with the same most likely `lang`, from `start` to `end` (exclusive)
    in code points. Predictions use the full text and no other column, so duplicate rows get the
    same result. Ties are broken by language name in ascending order.

    Null texts and texts without letters get `und`, a score of 0 and no segments. Existing columns
    with the three output names are replaced; all others are preserved. Empty input returns an
    empty DataFrame.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    slice_bytes = 2**22 // max(len(model.languages), 4)

    def identify(texts: pa.Array) -> pa.Array:
        return model_broadcast.value.identify(texts)

    return with_struct_fields(
        docs,
        apply_text_udf(
            identify, _RESULT_SCHEMA, slice_bytes, text=text_or_empty(text_col)
        ),
    )


def _collect_training_sample(
    labelled_df: DataFrame,
    sample_per_language: int,
    excerpt_chars: int,
    max_languages: int,
    seed: int,
) -> pa.Table:
    """Collect a bounded, stratified training sample to the driver, sorted by language."""
    counts = labelled_df.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    counts = counts.limit(max_languages + 1).toArrow()
    if counts.num_rows > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    df = labelled_df.join(
        F.broadcast(labelled_df.sparkSession.createDataFrame(counts)), "lang"
    )
    df = df.withColumn("draw", uniform(F.lit(seed), "text"))
    max_offset = F.greatest(F.length("text") - excerpt_chars, F.lit(0))
    excerpt = F.substring(
        "text", (uniform("draw") * max_offset).cast("int") + 1, excerpt_chars
    )
    # Pre-filter to about twice the sample size to bound the number of rows the window must rank.
    df = df.filter(F.col("draw") * F.col("texts") < 2 * sample_per_language)
    df = df.select("lang", "draw", excerpt.alias("text")).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = (
        df.withColumn("rank", rank)
        .filter(F.col("rank") <= sample_per_language)
        .toArrow()
    )
    return sample.sort_by([("lang", "ascending"), ("rank", "ascending")])


def _build_lexicon(
    labelled_df: DataFrame, languages: tuple[str, ...], words_per_language: int | None
) -> Lexicon:
    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_batches(batches):
            labels = pc.index_in(
                batch["lang"], pa.array(languages, batch["lang"].type)
            ).to_numpy()
            words = split_letter_words(batch["text"])
            columns = {"word": words.hashes(), "label": labels[words.owners()]}
            buffer.append(pa.record_batch(columns))
            if sum(map(len, buffer)) >= _COUNT_BATCH_SIZE:
                yield from _count_words_by_label(buffer)
                buffer = []
        yield from _count_words_by_label(buffer)

    partial_counts_df = labelled_df.mapInArrow(
        count_partition_words, "word long, label int, uses long"
    )
    counts_df = partial_counts_df.groupBy("word", "label").agg(
        F.sum("uses").alias("uses")
    )
    top_label = F.max_by("label", F.col("uses") * len(languages) - F.col("label"))
    purity = F.ceil(PURITY_LEVELS * (F.max("uses") / F.sum("uses")) ** 2)
    words_df = counts_df.groupBy("word").agg(
        (top_label * PURITY_LEVELS + purity).alias("entry"),
        F.sum("uses").alias("total"),
    )
    words_df = words_df.filter(F.col("total") >= MIN_LEXICON_COUNT)
    if words_per_language is not None:
        language_window = Window.partitionBy(F.ceil(F.col("entry") / PURITY_LEVELS))
        rank = F.row_number().over(
            language_window.orderBy(F.desc("total"), F.desc("word"))
        )
        words_df = words_df.withColumn("rank", rank).filter(
            F.col("rank") <= words_per_language
        )
    with scratch_tables(labelled_df.sparkSession) as materializer:
        table = materializer(words_df.select("word", "entry")).toArrow()
    hashes, entries = (
        table[name].to_numpy().astype(np.uint64) for name in ("word", "entry")
    )
    return Lexicon(np.sort(hashes), entries[np.argsort(hashes)])


def _count_words_by_label(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not batches:
        return
    words, labels = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    for label in np.flatnonzero(np.bincount(labels)):
        unique_words, counts = np.unique(words[labels == label], return_counts=True)
        label = np.full(len(unique_words), label, np.int32)
        yield pa.record_batch(
            {"word": unique_words.view(np.int64), "label": label, "uses": counts}
        )


def _build_segments(
    words: Words, labels: np.ndarray, label_names: pa.Array
) -> pa.ListArray:
    is_segment_start = np.diff(labels, prepend=0) != 0
    is_segment_start[words.bounds[:-1][words.counts > 0]] = True
    first_word_idx = np.flatnonzero(is_segment_start)
    last_word_idx = first_word_idx + np.diff(first_word_idx, append=len(labels)) - 1
    segment_offsets = np.searchsorted(first_word_idx, words.bounds)
    continuation_positions = np.flatnonzero(words.text.data >> 6 == 2)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_positions, byte_offsets)

    text_starts = np.repeat(
        to_code_point_offsets(words.text.bounds[:-1]), np.diff(segment_offsets)
    )
    segments = struct_array(
        start=to_code_point_offsets(words.starts[first_word_idx]) - text_starts,
        end=to_code_point_offsets(words.ends[last_word_idx]) - text_starts,
        lang=label_names.take(labels[first_word_idx]),
    )
    return pa.ListArray.from_arrays(segment_offsets, segments)

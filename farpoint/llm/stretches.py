"""Prefilter a corpus to the candidate spans that may contain a duplicated window of words.

Each window is represented by its *anchor*, or minimizer: the half-window n-gram with the lowest
hash (Schleimer et al., "Winnowing", 2003). Identical windows have the same anchor and adjacent
windows usually share one, so counting anchors eliminates most of a corpus using a tenth of the
rows. An anchor's `home` is a shard key derived from one canonical occurrence of that anchor.
Identical windows therefore have the same `home`, which later routes them to the same shard.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.llm.batches import slice_batches
from farpoint.llm.tables import Materializer, filter_duplicate_groups
from farpoint.llm.words import Words, hash_runs, concat_ranges

# Rows are keyed by hashes of both id and text, since ids may be null or duplicated.
ROW_KEY = ["id_hash", "text_hash"]
ROW_KEY_SCHEMA = "id_hash long, text_hash long"

# `first` is the offset of the span's first word within its document.
SPAN_SCHEMA = f"{ROW_KEY_SCHEMA}, home long, first long, windows long, text string"

# Maximum windows per span; also the size of the document block that a `home` identifies.
MAX_SPAN_WINDOWS = 2048


def find_candidate_spans(
    docs: DataFrame, size: int, materializer: Materializer
) -> DataFrame:
    """Extract runs of `size`-word windows that have duplicated anchors and share a `home`."""
    schema = f"{ROW_KEY_SCHEMA}, anchor long, first long, windows long"
    anchors = materializer(
        _map_texts(docs, lambda batch: _compute_anchors(batch, size), schema)
    )
    block_hash = F.xxhash64("text_hash", F.floor(F.col("first") / MAX_SPAN_WINDOWS))
    duplicate_anchors = filter_duplicate_groups(
        anchors, ["anchor"], ROW_KEY, home=F.min(block_hash)
    )
    runs = duplicate_anchors.groupBy(ROW_KEY).agg(
        F.collect_set(F.struct("first", "windows", "home"))
    )
    runs = materializer(
        runs.toDF(*ROW_KEY, "runs").withColumn("runs", F.sort_array("runs"))
    )
    return _map_texts(
        docs.join(runs, ROW_KEY), lambda batch: _extract_spans(batch, size), SPAN_SCHEMA
    )


def select_reference_passages(candidates: DataFrame, size: int) -> DataFrame:
    """Select one occurrence of each window whose 64-bit fingerprint appears more than once.

    `candidates` must be materialized and have a unique `stretch` id. Returns the spans containing
    a selected window, with those windows' `offsets`, an upper bound on their word count (`words`),
    and their occurrences per word (`gain`).
    """
    windows = _map_texts(
        candidates.select("stretch", "text"),
        lambda batch: _compute_fingerprints(batch, size),
        "stretch long, fingerprint long, offset long",
    )
    selected = windows.groupBy("fingerprint").agg(
        F.count("*").alias("uses"),
        F.min("stretch").alias("stretch"),
        F.min_by("offset", "stretch").alias("offset"),
    )
    selected = (
        selected.filter("uses > 1")
        .groupBy("stretch")
        .agg(
            F.sort_array(F.collect_list("offset")).alias("offsets"),
            F.sum("uses").alias("uses"),
        )
    )
    max_words = F.least(F.size("offsets") * size, F.col("windows") + size - 1)
    metrics = {"words": max_words, "gain": F.col("uses") / max_words}
    return candidates.join(selected, "stretch").withColumns(metrics).drop("uses")


def _map_texts(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    return df.mapInArrow(lambda batches: map(batch_fn, slice_batches(batches)), schema)


def _build_keyed_batch(
    keys: pa.RecordBatch, row_indices: np.ndarray, **columns
) -> pa.RecordBatch:
    keys = keys.take(row_indices)
    return pa.record_batch(dict(zip(keys.column_names, keys.columns)) | columns)


def _compute_anchors(batch: pa.RecordBatch, size: int) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    ngram_size = (size + 1) // 2
    row_indices, window_starts = words.windows(size)
    positions = np.arange(len(words.starts) - ngram_size + 1)
    hashes = hash_runs(words.hashes(), positions, ngram_size)
    # Rank n-grams by the high 32 hash bits; the position in the low bits breaks ties leftmost.
    minimizers = _sliding_minimum(
        hashes >> 32 << 32 | positions.astype(np.uint64), size - ngram_size + 1
    )
    anchor_positions = (minimizers[window_starts] & 0xFFFFFFFF).astype(np.int64)
    run_starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    return _build_keyed_batch(
        batch.select(ROW_KEY),
        row_indices[run_starts],
        anchor=hashes[anchor_positions[run_starts]].view(np.int64),
        first=window_starts[run_starts] - words.bounds[row_indices[run_starts]],
        windows=np.diff(run_starts, append=len(anchor_positions)),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_spans(batch: pa.RecordBatch, size: int) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    runs = batch["runs"].flatten()
    run_starts, counts, run_shard_keys = (
        runs.field(name).to_numpy() for name in ("first", "windows", "home")
    )
    row_indices = np.repeat(
        np.arange(len(batch)), batch["runs"].value_lengths().to_numpy()
    )
    row_indices = np.repeat(row_indices, counts)
    offsets = concat_ranges(run_starts, counts)
    shard_keys = np.repeat(run_shard_keys, counts)
    window_starts = words.bounds[row_indices] + offsets
    is_span_start = offsets % MAX_SPAN_WINDOWS == 0
    is_span_start |= (np.diff(window_starts, prepend=-2) != 1) | (
        np.diff(shard_keys, prepend=0) != 0
    )
    span_starts = np.flatnonzero(is_span_start)
    counts = np.diff(span_starts, append=len(window_starts))
    last_word_indices = window_starts[span_starts] + counts + size - 2
    return _build_keyed_batch(
        batch.select(ROW_KEY),
        row_indices[span_starts],
        home=shard_keys[span_starts],
        first=offsets[span_starts],
        windows=counts,
        text=words.text.cut(
            words.starts[window_starts[span_starts]], words.ends[last_word_indices]
        ),
    )


def _compute_fingerprints(batch: pa.RecordBatch, size: int) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    row_indices, window_starts = words.windows(size)
    return _build_keyed_batch(
        batch.select(["stretch"]),
        row_indices,
        fingerprint=hash_runs(words.hashes(), window_starts, size).view(np.int64),
        offset=window_starts - words.bounds[row_indices],
    )

"""Remove long duplicate spans by matching documents against sharded suffix automata.

The reference table holds one copy of each duplicated passage in the corpus (see `stretches`). It
is split into shards, and each shard is indexed as a suffix automaton. Streaming text through an
automaton yields matching statistics, and matches that reach the length threshold are removed.

The reference grows with the corpus, so only a bounded subset can be broadcast: the most frequent
passages, which would otherwise be hot keys. Text that the broadcast automata do not match is
shuffled to the only other shard that could contain it, whose automaton is built within the task.
"""

import math
import pickle
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.llm.batches import slice_batches, apply_text_udf
from farpoint.llm.columns import (
    WORD_PATTERN,
    named,
    restore,
    nest_input_columns,
    text_or_empty,
)
from farpoint.llm.stretches import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    SPAN_SCHEMA,
    select_reference_passages,
    find_candidate_spans,
)
from farpoint.llm.suffix_automaton import SuffixAutomaton
from farpoint.llm.tables import (
    Materializer,
    broadcast_model,
    get_top_k_rows,
    join_lookup,
    materialize,
    scratch_tables,
)
from farpoint.llm.words import Words, counts_to_offsets, runs, struct_array

# Target shard size, and the size above which a shard is subpartitioned by window.
SHARD_WORDS = 20_000
MAX_SHARD_WORDS = 250_000

# Target number of words streamed through each replica (`lane`) of a shard.
LANE_WORDS = 100_000

_CUT = "n_words long, n_removed long, removed array<struct<start:long,end:long>>, kept_text string"


def remove_repeated_spans(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 35,
    broadcast_words: int = 200_000,
) -> DataFrame:
    """Remove every span of at least `min_words` words that also starts elsewhere in the corpus.

    All occurrences are removed, including repeats within a document. Words are split on ASCII
    whitespace and compared without normalization. Broadcast automata hold at most `broadcast_words`
    words in total, at about 400 bytes per word per worker; this limit does not affect the result.

    Adds or replaces `n_words`, `n_removed`, `removed` (the maximal spans, as `start` and exclusive
    `end` word offsets) and `kept_text` (the remaining words, joined by spaces).

    Null or blank text has no words and an empty `kept_text`. Each row is a separate document
    regardless of id, so duplicate rows match each other. Empty input gives empty output.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be positive: {min_words}")
    text = text_or_empty(text_col)
    rows = nest_input_columns(
        docs, id_hash=F.xxhash64(named(id_col)), text_hash=F.xxhash64(text), text=text
    )

    with scratch_tables(docs.sparkSession) as materializer:
        candidates = find_candidate_spans(
            rows.select(*ROW_KEY, "text"), min_words, materializer
        )
        candidates = materializer(
            candidates.withColumn("stretch", F.monotonically_increasing_id())
        )
        reference = materializer(select_reference_passages(candidates, min_words))
        is_frequent = _is_frequent_passage(reference, broadcast_words, min_words)
        candidates = materializer(
            _match_broadcast(candidates, reference.filter(is_frequent), min_words)
        )
        matched = candidates.filter("text IS NULL").select(*ROW_KEY, "first", "windows")
        shuffle_inputs = candidates.filter("text IS NOT NULL"), reference.filter(
            ~is_frequent
        )
        matched = matched.union(
            _match_shuffled(*shuffle_inputs, min_words, materializer)
        )
        end = F.col("first") + F.col("windows") + min_words - 1
        spans = F.collect_set(F.struct(F.col("first").alias("start"), end.alias("end")))
        spans = materialize(matched.groupBy(ROW_KEY).agg(spans.alias("spans")))

    removal_result = apply_text_udf(
        _remove_spans, _CUT, text=F.col("text"), spans=F.col("spans")
    )
    rows = rows.join(spans, ROW_KEY, "left").withColumn("cut", removal_result)
    return restore(
        rows.select("*", "cut.*"), "n_words", "n_removed", "removed", "kept_text"
    )


def _is_frequent_passage(reference: DataFrame, budget: int, size: int) -> Column:
    """Flag the passages with the most occurrences per word, up to `budget` words in total."""
    passages = reference.select("gain", "stretch", "words")
    top_passages = get_top_k_rows(passages, "gain", "stretch", budget // size).collect()
    count = sum(
        total <= budget for total in accumulate(row.words for row in top_passages)
    )
    if not count:
        return F.lit(False)
    gain = F.col("gain")
    cutoff = top_passages[count - 1]
    return (gain > cutoff.gain) | (gain == cutoff.gain) & (
        F.col("stretch") >= cutoff.stretch
    )


def _match_broadcast(
    candidates: DataFrame, reference: DataFrame, size: int
) -> DataFrame:
    """Split candidates into matched spans (null text) and unmatched ones via broadcast automata."""

    def build_shard_automaton(passages: pa.Table) -> pa.Table:
        automaton = cloudpickle.dumps(_build_automaton(passages.to_pylist(), size))
        return pa.table(
            {"homes": [passages["home"].to_pylist()], "automaton": [automaton]}
        )

    reference = reference.select("home", "text", "offsets", _shard_id(reference))
    automata_df = reference.groupBy("shard").applyInArrow(
        build_shard_automaton, "homes array<long>, automaton binary"
    )
    automata = {}
    for shard_keys, automaton in automata_df.collect():
        automata |= dict.fromkeys(shard_keys, pickle.loads(automaton))
    automata = broadcast_model(candidates.sparkSession, automata)

    def split_span(span: dict) -> Iterator[dict]:
        if (automaton := automata.value.get(span["home"])) is None:
            yield span
            return
        words = _split_words(span["text"])
        is_matched = _match_windows(automaton, words, size)
        for first, end in _iter_runs(is_matched):
            yield _slice_span(span, first, end) | {"text": None}
        for first, end in _iter_runs(~is_matched):
            yield _slice_span(span, first, end) | {
                "text": b" ".join(words[first : end + size - 1])
            }

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            subspans = [
                subspan for span in batch.to_pylist() for subspan in split_span(span)
            ]
            yield pa.RecordBatch.from_pylist(subspans, batch.schema)

    return candidates.drop("stretch").mapInArrow(match_partition, SPAN_SCHEMA)


def _match_shuffled(
    candidates: DataFrame, reference: DataFrame, size: int, materializer: Materializer
) -> DataFrame:
    """Shuffle each candidate to its reference shard and return the runs of matching windows."""
    columns = [*ROW_KEY, "first", "windows"]

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        schema = pa.schema(dict.fromkeys(columns, pa.int64()))
        automaton, automaton_cell = None, None
        for (cell, is_candidate), group in groupby(
            rows, itemgetter("cell", "is_stretch")
        ):
            if not is_candidate:
                automaton, automaton_cell = _build_automaton(group, size), cell
            elif cell == automaton_cell:
                matches = [
                    _slice_span(row, first, end)
                    for row in group
                    for first, end in _iter_runs(
                        _match_windows(automaton, _split_words(row["text"]), size)
                    )
                ]
                yield pa.RecordBatch.from_pylist(matches, schema)

    cells = _partition_into_cells(
        candidates, reference, size, materializer
    ).repartition("cell")
    cells = cells.sortWithinPartitions("cell", "is_stretch")
    return cells.mapInArrow(
        match_partition, f"{ROW_KEY_SCHEMA}, first long, windows long"
    )


def _partition_into_cells(
    candidates: DataFrame, reference: DataFrame, size: int, materializer: Materializer
) -> DataFrame:
    """Partition passages and candidates into cells with bounded automaton and input sizes.

    An oversized shard, as when one line appears in many duplicated contexts, is hash-partitioned
    into `parts` by window text. A shard that receives too much candidate text is replicated
    across several `lanes`.
    """
    rows = candidates.unionByName(
        reference.drop("stretch", "gain"), allowMissingColumns=True
    )
    rows = rows.select(
        "*", _shard_id(reference), F.isnull("offsets").alias("is_stretch")
    )

    is_oversized = F.sum("words") > MAX_SHARD_WORDS
    num_parts = F.when(
        is_oversized, F.ceil(F.sum(F.array_size("offsets")) * size / SHARD_WORDS)
    )
    candidate_words = F.sum(F.when(F.col("is_stretch"), F.col("windows") + size))
    num_replicas = F.ceil(
        F.coalesce(candidate_words * size / num_parts, candidate_words) / LANE_WORDS
    )
    layout = rows.groupBy("shard").agg(
        num_parts.alias("parts"),
        num_replicas.alias("lanes"),
        F.count("offsets").alias("passages"),
    )
    layout = materializer(layout.filter("lanes > 0 AND passages > 0").drop("passages"))
    rows = join_lookup(rows, layout, ["shard"], ROW_KEY)

    unsplit_rows = rows.filter("parts IS NULL").withColumn("part", F.lit(0))
    window_rows = _explode_windows(rows.filter("parts IS NOT NULL"), size)
    rows = unsplit_rows.unionByName(
        window_rows.withColumn("part", F.pmod(F.xxhash64("text"), "parts"))
    )
    assigned_replica = F.array(F.pmod(F.xxhash64(*ROW_KEY, "first"), "lanes"))
    replica_ids = F.when(F.col("is_stretch"), assigned_replica).otherwise(
        F.sequence(F.lit(0), F.col("lanes") - 1)
    )
    cell = F.xxhash64("shard", "part", "lane").alias("cell")
    rows = rows.withColumn("lane", F.explode(replica_ids))
    return rows.select(cell, "is_stretch", *ROW_KEY, "first", "text", "offsets")


def _explode_windows(rows: DataFrame, size: int) -> DataFrame:
    """Emit one row per window of a candidate span and per selected window of a passage."""
    offsets = F.coalesce("offsets", F.sequence(F.lit(0), F.col("windows") - 1))
    tokenized = rows.withColumn(
        "split", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    )
    window_columns = {
        "text": F.array_join(F.slice("split", F.col("offset") + 1, size), " "),
        "first": F.col("first") + F.col("offset"),
        "offsets": F.when(~F.col("is_stretch"), F.array(F.lit(0))),
    }
    return (
        tokenized.withColumn("offset", F.explode(offsets))
        .withColumns(window_columns)
        .select(*rows.columns)
    )


def _shard_id(reference: DataFrame) -> Column:
    """Hash `home` to a shard id, deriving the number of shards from the reference size."""
    num_shards = max(
        math.ceil((reference.agg(F.sum("words")).first()[0] or 0) / SHARD_WORDS), 1
    )
    return F.pmod(F.xxhash64("home"), F.lit(num_shards)).alias("shard")


def _split_words(text: str) -> list[bytes]:
    # Unlike str.split, bytes.split only splits on ASCII whitespace.
    return text.encode().split()


def _iter_runs(mask: np.ndarray) -> Iterator[tuple[int, int]]:
    return zip(*(indices.tolist() for indices in runs(mask)))


def _slice_span(span: dict, first: int, end: int) -> dict:
    return span | {"first": span["first"] + first, "windows": end - first}


def _build_automaton(reference: Iterable[dict], size: int) -> SuffixAutomaton:
    """Index the selected windows, merging those at consecutive offsets into one passage."""

    def iter_passages(row: dict) -> Iterator[list[bytes]]:
        words = _split_words(row["text"])
        is_selected = np.bincount(row["offsets"]) > 0
        return (words[first : end + size - 1] for first, end in _iter_runs(is_selected))

    return SuffixAutomaton(
        passage for row in reference for passage in iter_passages(row)
    )


def _match_windows(
    automaton: SuffixAutomaton, words: list[bytes], size: int
) -> np.ndarray:
    return np.array(automaton.matching_statistics(words)[size - 1 :]) >= size


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = Words.of(texts)
    # Pad each text by one position so spans from adjacent texts cannot merge.
    text_offsets = words.bounds + np.arange(len(words.bounds))
    row_indices = np.repeat(
        np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(
            text_offsets[row_indices] + endpoints.to_numpy(), minlength=text_offsets[-1]
        )
        for endpoints in spans.flatten().flatten()
    )
    is_covered = np.cumsum(start_counts - end_counts) > 0
    starts, ends = runs(is_covered)
    span_bounds = np.searchsorted(starts, text_offsets)
    base_offsets = np.repeat(text_offsets[:-1], np.diff(span_bounds))
    removed = struct_array(start=starts - base_offsets, end=ends - base_offsets)

    is_kept = ~np.delete(is_covered, text_offsets[1:] - 1)
    kept_bounds = counts_to_offsets(is_kept)[words.bounds]
    kept_words = words.text.cut(words.starts[is_kept], words.ends[is_kept])
    return struct_array(
        n_words=words.counts,
        n_removed=words.counts - np.diff(kept_bounds),
        removed=pa.ListArray.from_arrays(span_bounds, removed),
        kept_text=pc.binary_join(
            pa.ListArray.from_arrays(kept_bounds, kept_words), " "
        ),
    )

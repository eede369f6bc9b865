"""Pack examples into training sequences using vector bin packing.

Each sequence has three limits: tokens, segments and tokens that contribute to the loss. The
dot-product heuristic (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011) fills one
sequence at a time, choosing the example whose demand vector best matches the remaining capacity.

Each task tokenizes its partition and packs it in pools of bounded size. There is no shuffle and a
sequence never spans tasks, so a retried task replaces exactly its own sequences.
"""

import os
from collections.abc import Iterable, Iterator
from itertools import chain, count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farpoint.functions.columns import with_optimizer_barrier
from farpoint.llm.batches import slice_batches
from farpoint.llm.columns import named, text_or_empty
from farpoint.llm.tables import broadcast_model, materialize
from farpoint.llm.tokenizing import TextEncoder

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Maximum number of pieces the heuristic considers at a time.
POOL_PIECES = 1024

_PIECE_SCHEMA = (
    "start long, length long, example_tokens long, loss_tokens long, "
    "sequence_id long, offset long, ids binary"
)


class Limits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """The slice `ids[start:end]` of an example, where `ids[:prompt]` is masked from the loss."""

    example_id: object
    ids: np.ndarray
    prompt: int
    start: int
    end: int

    @property
    def demand(self) -> tuple[int, int, int]:
        return self.end - self.start, 1, max(self.end - max(self.start, self.prompt), 0)

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix within both limits and the remainder."""
        split_index = min(
            self.end,
            self.start + max_tokens,
            max(self.start, self.prompt) + max_loss_tokens,
        )
        return self._replace(end=split_index), self._replace(start=split_index)


def pack_examples(
    examples: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    limits: Limits = Limits(),
    max_padding: int | None = None,
    tokenizer_path: str | None = None,
    eos_id: int = 1,
) -> DataFrame:
    """Pack examples so that each token is in exactly one sequence; return one row per piece.

    An example consists of its prompt tokens (masked from the loss), its text tokens and `eos_id`.
    It is split only if it exceeds `limits` by itself or, when `max_padding` is set, to fill a
    sequence that would otherwise need more padding than that. The tokenizer file defaults to
    `DEFAULT_TOKENIZER` in the directory given by the TOKENIZER_DIR environment variable.

    Each piece has `example_id`, `start` and `length` within the example, `example_tokens`,
    `loss_tokens` (the number of trailing tokens that contribute to the loss), `sequence_id`,
    `offset` (contiguous from 0) and `ids` (little-endian uint32). Which examples share a sequence
    depends on the input partitioning.

    Null or empty text is encoded as just `eos_id`. Each row is a separate example, even with a
    duplicate or null id. Ties between pieces are broken by input order. Other columns are ignored,
    and empty input produces empty output.
    """
    if min(limits) < 1:
        raise ValueError(f"every limit must be positive: {limits}")
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    encoder = broadcast_model(
        examples.sparkSession, TextEncoder(path.read_text("utf-8"))
    )
    df = examples.select(
        named(id_col).alias("example_id"),
        (text_or_empty(prompt_col) if prompt_col else F.lit("")).alias("prompt"),
        text_or_empty(text_col).alias("text"),
        with_optimizer_barrier(F.spark_partition_id()).alias("partition"),
    )
    schema = StructType([df.schema["example_id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)
    eos = np.array([eos_id], "<u4")

    def tokenize(batch: pa.RecordBatch) -> Iterator[Piece]:
        prompts, texts = (
            encoder.value.encode(batch[name]) for name in ("prompt", "text")
        )
        for example_id, prompt, text in zip(
            batch["example_id"].to_pylist(), prompts, texts
        ):
            ids = np.concatenate([prompt, text, eos])
            yield Piece(example_id, ids, len(prompt), 0, len(ids))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = slice_batches(batches)
        if (first_batch := next(batches, None)) is None:
            return
        sequence_ids = count(first_batch["partition"][0].as_py() << 33)
        for pool in _iter_pools(
            chain.from_iterable(map(tokenize, chain([first_batch], batches))), limits
        ):
            sequences = zip(pack_pool(pool, limits, max_padding), sequence_ids)
            rows = [
                row
                for pieces, sequence_id in sequences
                for row in _iter_piece_rows(pieces, sequence_id)
            ]
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    return df.mapInArrow(pack_partition, schema)


def pack_pool(
    pool: list[Piece], limits: Limits, max_padding: int | None = None
) -> Iterator[list[Piece]]:
    """Pack pieces using the dot-product heuristic. Each piece must fit in an empty sequence.

    Demands and remaining capacity are normalized by the limits. Each dimension is weighted by the
    pool's total demand for it, so the most constrained dimension dominates the score.
    """
    pool, capacity = list(pool), np.array(limits, float)
    demands = np.array([piece.demand for piece in pool], float).T.copy()
    weights = demands.sum(axis=1) / capacity**3
    pending = np.ones(len(pool), bool)
    while pending.any():
        sequence, remaining = [], capacity.copy()
        while remaining[0] and remaining[1] and pending.any():
            scores = (weights * remaining) @ demands
            fits = pending & (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            if fits.any():
                best_index = np.argmax(scores * fits)
                piece, pending[best_index] = pool[best_index], False
            elif (
                max_padding is not None and remaining[0] > max_padding and remaining[2]
            ):
                best_index = np.argmax(scores * pending)
                piece, pool[best_index] = pool[best_index].cut(
                    int(remaining[0]), int(remaining[2])
                )
                demands[:, best_index] = pool[best_index].demand
            else:
                break
            sequence.append(piece)
            remaining -= piece.demand
        yield sequence


def assemble_sequences(
    pieces: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from `pack_examples` into training inputs, one row per sequence.

    `input_ids` (same encoding as the pieces' `ids`) and `loss_mask` are padded to `length`.
    `segment_lengths` defines the attention boundaries.
    """
    piece = F.struct(
        "offset", F.col("length").cast("int"), F.col("loss_tokens").cast("int"), "ids"
    )
    sequences = (
        materialize(pieces)
        .groupBy("sequence_id")
        .agg(
            F.sort_array(
                F.collect_list(piece.cast("struct<at:long,n:int,loss:int,ids:binary>"))
            ),
            (length - F.sum("length")).cast("int"),
        )
    )
    padding_hex = F.array_repeat(
        F.lit(pad_id.to_bytes(4, "little").hex()), F.col("padding")
    )
    ids_hex = F.concat(F.transform("pieces", lambda p: F.hex(p.ids)), padding_hex)
    piece_masks = F.transform(
        "pieces",
        lambda p: F.transform(
            F.sequence(F.lit(1), p.n), lambda pos: pos > p.n - p.loss
        ),
    )
    loss_mask = F.concat(
        F.flatten(piece_masks), F.array_repeat(F.lit(False), F.col("padding"))
    )
    return sequences.toDF("sequence_id", "pieces", "padding").select(
        "sequence_id",
        F.unhex(F.array_join(ids_hex, "")).alias("input_ids"),
        loss_mask.alias("loss_mask"),
        F.col("pieces.n").alias("segment_lengths"),
    )


def _iter_pools(examples: Iterable[Piece], limits: Limits) -> Iterator[list[Piece]]:
    pool = []
    for remainder in examples:
        while remainder.start < remainder.end:
            piece, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            pool.append(piece)
            if len(pool) == POOL_PIECES:
                yield pool
                pool = []
    if pool:
        yield pool


def _iter_piece_rows(pieces: list[Piece], sequence_id: int) -> Iterator[tuple]:
    offset = 0
    for piece in pieces:
        length, _, loss_tokens = piece.demand
        ids = piece.ids[piece.start : piece.end].tobytes()
        yield piece.example_id, piece.start, length, len(
            piece.ids
        ), loss_tokens, sequence_id, offset, ids
        offset += length

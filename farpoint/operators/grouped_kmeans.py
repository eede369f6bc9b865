"""Per-group k-means for a large number of groups with heavily skewed sizes.

Input rows have `id`, `group`, `scaled` and the group's `k`; a group gets `min(k, distinct points)`
centres. Both functions add `cluster_id`, `center`, `score`, `score_mean` and `score_std`. They run
the same algorithm and find the same centres; group size only determines where aggregation runs.
"""

import pickle
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farpoint.defaults import MAX_ITER
from farpoint.functions import totals
from farpoint.functions.arrays import group_indices_by_value, to_list_array, to_matrix
from farpoint.functions.draws import quick_draw
from farpoint.functions.many_kmeans import (
    PASSES,
    Candidates,
    Draw,
    Totals,
    assign,
    fit_groups,
    derive_pass_uniforms,
    init_group_centers,
)
from farpoint.operators.lookup import join_group_lookup
from farpoint.sources.workspace import checkpoint

# Per-task limits on the points held from one group and on the partial aggregates merged.
SLICE_ROWS = 50_000
MERGED_SLICES = 256

_FITTED = "cluster_id int, center array<double>, score double, score_mean double, score_std double"


def fit_small_groups(rows: DataFrame, dims: int, seed: int) -> DataFrame:
    """Fit all groups in each Arrow batch together. No group may exceed `SLICE_ROWS` rows."""
    columns = rows.columns

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches):
            is_group_start = batch["opens"].to_numpy(zero_copy_only=False)
            # A group needs no more centres than points, so cap k to limit padding for tiny groups.
            sizes = np.bincount(is_group_start.cumsum())[is_group_start.cumsum()]
            max_k = 2 ** np.ceil(np.log2(sizes)).astype(np.int64)
            for k, indices in group_indices_by_value(
                np.minimum(batch["k"].to_numpy(), max_k)
            ):
                sub_batch, groups = (
                    batch.take(indices),
                    is_group_start[indices].cumsum() - 1,
                )
                points = to_matrix(sub_batch["scaled"], dims)
                initial_centers = init_group_centers(
                    points, groups, sub_batch["draw"].to_numpy(), k, seed
                )
                fitted = _build_fit_columns(
                    points, groups, fit_groups(points, groups, initial_centers)
                )
                yield pa.record_batch(
                    {name: sub_batch[name] for name in columns} | fitted
                )

    is_first = F.row_number().over(Window.partitionBy("group").orderBy("group")) == 1
    ordered = _with_random_draws(rows, seed).withColumn("opens", is_first)
    return ordered.mapInArrow(fit_batches, f"{rows.schema.toDDL()}, {_FITTED}")


def fit_large_groups(
    rows: DataFrame, max_group_size: int, dims: int, seed: int
) -> DataFrame:
    """Fit groups of any `size` up to `max_group_size`, passing through only `id` and `group`.

    Each group is split into slices, whose samples, candidates and totals are merged in turn. Models
    stay in a DataFrame, so their number is unbounded, and converged groups skip later iterations.
    """

    def sample_candidates(pass_index: int, part: pa.StructScalar) -> Draw:
        points, groups = _unpack_slice_points(part, dims)
        uniforms = derive_pass_uniforms(
            points, part["draws"].values.to_numpy(), pass_index
        )
        prior_candidates = (
            pickle.loads(part["model"].as_py())
            if pass_index
            else np.empty((1, 0, dims))
        )
        return Draw.of(points, groups, uniforms, prior_candidates, part["k"].as_py())

    def weight_candidates(part: pa.StructScalar) -> Candidates:
        candidates = pickle.loads(part["model"].as_py())
        return Candidates.of(
            *_unpack_slice_points(part, dims), candidates, part["k"].as_py()
        )

    def compute_slice_totals(part: pa.StructScalar) -> Totals:
        return Totals.of(
            *_unpack_slice_points(part, dims), pickle.loads(part["model"].as_py())
        )

    def update_centers(is_first_iteration: bool, merged: Totals) -> np.ndarray | Totals:
        centers, moved = merged.step(is_first_iteration)
        return centers if moved.any() else merged

    def score_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in batch.to_struct_array()):
            keys = {
                "id": part["ids"].values,
                "group": pa.repeat(part["group"], len(part["ids"])),
            }
            fitted = _build_fit_columns(
                *_unpack_slice_points(part, dims), pickle.loads(part["model"].as_py())
            )
            yield pa.record_batch(keys | fitted)

    slices = checkpoint(_pack_slices(_with_random_draws(rows, seed)))
    active = slices.drop("ids")
    for pass_index in range(PASSES):
        sampled = _aggregate_slices_by_group(
            active,
            partial(sample_candidates, pass_index),
            Draw.extended,
            max_group_size,
        )
        active = join_group_lookup(slices.drop("ids"), sampled, ["group"])
    unconverged = _aggregate_slices_by_group(
        active, weight_candidates, lambda merged: merged.start(seed), max_group_size
    )
    converged = []
    for iteration in range(MAX_ITER + 1):
        active = join_group_lookup(
            slices.drop("ids", "draws"), unconverged, ["group"]
        ).where("NOT settled")
        finalise = (
            partial(update_centers, iteration == 0) if iteration < MAX_ITER else None
        )
        models = _aggregate_slices_by_group(
            active, compute_slice_totals, finalise, max_group_size
        )
        converged.append(models.where("settled"))
        if (unconverged := models.where("NOT settled")).isEmpty():
            break
    fitted = join_group_lookup(
        slices.drop("draws"), reduce(DataFrame.union, converged), ["group"]
    )
    return fitted.mapInArrow(
        score_slices, f"{rows.select('id', 'group').schema.toDDL()}, {_FITTED}"
    )


def _with_random_draws(rows: DataFrame, seed: int) -> DataFrame:
    return rows.withColumn("draw", quick_draw("id", seed))


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batches to group boundaries; `opens` marks the first row of each group."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        last_group_start = np.flatnonzero(
            batch["opens"].to_numpy(zero_copy_only=False)
        )[-1]
        carryover = [batch[last_group_start:]]
        yield batch[:last_group_start]
    yield from carryover


def _pack_slices(rows: DataFrame) -> DataFrame:
    """Pack each slice into one row of `ids`, `draws` and flattened `points`."""
    slice_id = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / SLICE_ROWS)).alias(
        "slice"
    )
    keys = "group", "size", "k"
    slices = rows.groupBy(*keys, slice_id).agg(
        F.expr("collect_list(struct(id, draw, scaled)) r")
    )
    return slices.selectExpr(
        *keys, "slice", "r.id ids", "r.draw draws", "flatten(r.scaled) points"
    )


def _aggregate_slices_by_group(
    slices: DataFrame,
    summarise: Callable,
    finalise: Callable | None,
    max_group_size: int,
) -> DataFrame:
    """Tree-aggregate slices by group and `finalise`; `settled` is true if `model` is a `Totals`."""

    def summarise_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partials = [
                cloudpickle.dumps(summarise(part)) for part in batch.to_struct_array()
            ]
            yield batch.select(keys).append_column(
                "model", pa.array(partials, pa.binary())
            )

    def merge_partials(partials: DataFrame, finalise: Callable | None) -> DataFrame:
        def merge(part: pa.Table) -> pa.Table:
            model = reduce(
                lambda a, b: a.merge(b), map(pickle.loads, part["model"].to_pylist())
            )
            model = finalise(model) if finalise else model
            result = {
                "model": [cloudpickle.dumps(model)],
                "settled": [isinstance(model, Totals)],
            }
            return pa.table({name: part[name][:1] for name in keys} | result)

        partials = partials.withColumn("slice", F.expr(f"slice div {MERGED_SLICES}"))
        return partials.groupBy("group", "slice").applyInArrow(
            merge, f"{schema}, settled boolean"
        )

    keys = ["group", "size", "slice"]
    schema = f"{slices.select(keys).schema.toDDL()}, model binary"
    partials, rows_covered = (
        slices.mapInArrow(summarise_slices, schema),
        SLICE_ROWS * MERGED_SLICES,
    )
    while rows_covered < max_group_size:
        partials, rows_covered = (
            merge_partials(partials, None),
            rows_covered * MERGED_SLICES,
        )
    return checkpoint(merge_partials(partials, finalise).drop("slice"))


def _unpack_slice_points(
    part: pa.StructScalar, dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a slice's points and all-zero group indices, forming a single-group batch."""
    points = part["points"].values.to_numpy().reshape(-1, dims)
    return points, np.zeros(len(points), np.int64)


def _build_fit_columns(points: np.ndarray, groups: np.ndarray, model: Totals) -> dict:
    cluster_ids, scores = assign(points, groups, model.centers)
    flat_indices = groups * model.centers.shape[1] + cluster_ids
    mean, std = (values[flat_indices] for values in totals.mean_and_std(model.moments))
    return {
        "cluster_id": cluster_ids,
        "center": to_list_array(model.centers[groups, cluster_ids]),
        "score": scores,
        "score_mean": mean,
        "score_std": pa.array(std, from_pandas=True),
    }

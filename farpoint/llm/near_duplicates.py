"""Near-duplicate detection with banded min-max hashing (LSH), verified on full shingle sets.

Candidate pairs are never materialized. Documents are grouped into *tiles* of bounded size, where a
task compares their shingle sets and emits one edge for each component it merges into another:

1. Documents with identical shingle sets are deduplicated, however many copies there are.
2. Each remaining document is compared in a tile with its *home*, the minimum id across its LSH
   buckets. If a home has too many documents for one tile, they are hash-partitioned twice,
   independently, so that its tiles overlap. This takes linear time and connects near-duplicate
   clusters of any size.
3. A bucket remains unresolved only if it spans multiple components and multiple of those tiles.
   Documents with too many unique shingles to reach the threshold are pruned. Those still outside
   the bucket's largest component are then compared with the other members, block by block, so that
   no edge is missed.
4. Among those, *loners* have so many unique shingles that no two of them can be similar. They are
   never paired with each other, which keeps the cost linear when many pages share a template.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.llm.batches import apply_text_udf
from farpoint.llm.columns import named, restore, nest_input_columns, text_or_empty
from farpoint.llm.components import smallest_reachable
from farpoint.llm.minmax import MinMaxHasher, cluster_similar_sets, build_shingle_sets
from farpoint.llm.tables import (
    Materializer,
    broadcast_if_small,
    filter_duplicate_groups,
    join_lookup,
    materialize,
    scratch_tables,
)
from farpoint.llm.words import counts_to_offsets, mix64, struct_array

# Approximate block size limits; whichever is reached first applies. A tile holds two blocks.
BLOCK_SHINGLES = 2**19
BLOCK_DOCUMENTS = 128


def find_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    shingle_words: int = 5,
    band_rows: int = 6,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace and ASCII letters are lowercased. `miss_rate` is the false
    negative rate for a pair exactly at the threshold; it is much lower for more similar pairs.

    Returns one row per input row with `doc_id` (the integer id), `n_shingles`, `component_id` (the
    minimum id in its connected component) and `kept` (whether the two ids are equal).

    Text shorter than a shingle counts as one shingle. Null or blank text has no shingles and
    matches nothing. Rows with a duplicate id each produce an output row and share a component. A
    row with a null id matches nothing, has a null component and is kept. Other columns are ignored,
    and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must lie in (0, 1]: {threshold}")
    hasher = MinMaxHasher.for_threshold(threshold, band_rows, miss_rate)
    texts = docs.select(
        named(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    )

    with scratch_tables(docs.sparkSession) as persist:
        signatures = texts.select(
            "id", _compute_signature(hasher, shingle_words).alias("signature")
        )
        signatures = persist(signatures.select("id", "signature.*"))
        valid_signatures = signatures.filter("id IS NOT NULL AND n_shingles > 0")
        members = persist(_bucket_members(valid_signatures, persist))
        candidates = broadcast_if_small(persist(members.select("id").distinct()))
        sets = persist(
            texts.join(candidates, "id", "semi").select(
                "id", _compute_shingles(shingle_words)
            )
        )
        edges = _find_verified_edges(
            members, sets, Fraction(threshold).limit_denominator(10**6), persist
        )
        exact_duplicates = filter_duplicate_groups(
            valid_signatures.select("id", "sum", "checksum"),
            ["sum", "checksum"],
            ["id"],
            root=F.min("id"),
        )
        roots = smallest_reachable(
            edges.union(exact_duplicates.select("id", "root")), persist
        )
        component_id = F.coalesce("root", "id")
        # Null ids bypass the join to avoid skew: they would all be shuffled to a single task.
        labelled = signatures.filter("id IS NOT NULL").join(roots, "id", "left")
        labelled = labelled.unionByName(
            signatures.filter("id IS NULL"), allowMissingColumns=True
        )
        return materialize(
            labelled.select(
                F.col("id").alias("doc_id"),
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", **kwargs
) -> DataFrame:
    """Keep the document with the minimum id in each cluster from `find_near_duplicates`.

    All columns are preserved. If multiple rows share that id, the one whose JSON representation
    sorts first is kept. All rows with a null id are kept.
    """
    clusters = find_near_duplicates(docs, id_col=id_col, **kwargs).filter(
        "doc_id IS NOT NULL"
    )
    id_counts = clusters.groupBy(F.col("doc_id").alias("id"), "kept").count()
    ids_to_dedupe = materialize(id_counts.filter("NOT kept OR count > 1").drop("count"))
    df = nest_input_columns(docs, id=named(id_col).cast("long"))
    unique_docs = restore(
        df.join(broadcast_if_small(ids_to_dedupe.select("id")), "id", "anti")
    )
    duplicate_ids = ids_to_dedupe.filter("kept").select("id")
    if duplicate_ids.isEmpty():
        return unique_docs
    struct_col = df.columns[0]
    duplicate_groups = df.join(broadcast_if_small(duplicate_ids), "id", "semi").groupBy(
        "id"
    )
    return unique_docs.union(
        restore(
            duplicate_groups.agg(
                F.min_by(struct_col, F.to_json(struct_col)).alias(struct_col)
            )
        )
    )


def _compute_signature(hasher: MinMaxHasher, shingle_words: int) -> Column:
    """Compute the shingle set's size, 128-bit fingerprint and LSH bucket for each band."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        hashes, offsets = build_shingle_sets(pc.ascii_lower(texts), shingle_words)
        sizes = np.diff(offsets)
        buckets = hasher.buckets(hashes, offsets[:-1][sizes > 0]).ravel().view(np.int64)
        return struct_array(
            n_shingles=sizes,
            sum=np.diff(counts_to_offsets(hashes.view(np.int64))[offsets]),
            checksum=np.diff(counts_to_offsets(mix64(hashes).view(np.int64))[offsets]),
            buckets=pa.ListArray.from_arrays(
                counts_to_offsets(sizes > 0) * hasher.bands, buckets
            ),
        )

    schema = "n_shingles long, sum long, checksum long, buckets array<long>"
    return apply_text_udf(compute_signatures, schema, text=F.col("text"))


def _compute_shingles(shingle_words: int) -> Column:
    def to_shingle_sets(texts: pa.Array) -> pa.Array:
        hashes, offsets = build_shingle_sets(pc.ascii_lower(texts), shingle_words)
        return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))

    return apply_text_udf(to_shingle_sets, "array<long>", text=F.col("text")).alias(
        "shingles"
    )


def _bucket_members(signatures: DataFrame, persist: Materializer) -> DataFrame:
    """Return `bucket`, `leader`, `id` and `load` for buckets with multiple distinct shingle sets.

    `load` is the block capacity the document uses, in shingles. The bucket id is a hash of its
    members, so buckets with the same documents are deduplicated across bands.
    """
    load = F.greatest(F.max("n_shingles"), F.lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS))
    distinct_sets = signatures.groupBy("sum", "checksum").agg(
        F.min("id").alias("id"), load.alias("load"), F.first("buckets").alias("buckets")
    )
    distinct_sets = persist(distinct_sets.select("id", "load", "buckets"))
    bucket_keys = distinct_sets.select("id", F.explode("buckets").alias("key"))
    members = filter_duplicate_groups(
        bucket_keys,
        ["key"],
        ["id"],
        leader=F.min("id"),
        bucket=F.bit_xor(F.xxhash64("id")),
    )
    return members.drop("key").join(distinct_sets.drop("buckets"), "id").distinct()


def _find_verified_edges(
    members: DataFrame, sets: DataFrame, threshold: Fraction, persist: Materializer
) -> DataFrame:
    """Return (`id`, `root`) edges that connect every similar pair sharing a bucket."""
    primary_tiles = persist(_assign_primary_tiles(members))
    tiles = primary_tiles.withColumn("tile", F.explode(F.array("tile", "second_tile")))
    tiles = tiles.select(
        "tile", F.explode(F.array("id", "home")).alias("id")
    ).distinct()
    tiles = tiles.withColumn("root", F.col("id"))
    roots = smallest_reachable(_compare(tiles, sets, threshold), persist)

    assignments = members.join(primary_tiles.select("id", "tile"), "id").join(
        roots, "id", "left"
    )
    assignments = assignments.withColumn("root", F.coalesce("root", "id"))
    is_unresolved = (F.min("root") < F.max("root")) & (F.min("tile") < F.max("tile"))
    unresolved = filter_duplicate_groups(
        assignments, ["bucket"], ["id"], is_open=is_unresolved
    ).filter("is_open")
    unresolved = persist(unresolved.select("bucket", "id", "root", "load"))
    if unresolved.isEmpty():
        return roots
    sets = persist(
        _filter_by_overlap_bound(sets.join(unresolved, "id", "semi"), threshold)
    )
    loner_flags = sets.groupBy("id").agg(F.bool_and("is_loner").alias("is_loner"))
    tiles = _build_cross_component_tiles(
        persist(unresolved.join(loner_flags, "id")), persist
    )
    return roots.union(_compare(tiles, sets.drop("is_loner"), threshold))


def _count_blocks(load: Column) -> Column:
    return F.ceil(load / BLOCK_SHINGLES)


def _assign_primary_tiles(members: DataFrame) -> DataFrame:
    """Assign each document a `home` and hash it to a `tile` and `second_tile` of that home."""
    assignments = members.groupBy("id").agg(
        F.min("leader").alias("home"), F.max("load").alias("load")
    )
    # Add a zero-load placeholder per home so that single-row groups are not filtered out.
    placeholders = assignments.select(
        F.lit(None).alias("id"), "home", F.lit(0).alias("load")
    ).distinct()
    assignments = filter_duplicate_groups(
        assignments.union(placeholders),
        ["home"],
        ["id"],
        blocks=_count_blocks(F.sum("load")),
    )
    tile_cols = (
        F.xxhash64("home", F.pmod(F.xxhash64(F.lit(name), "id"), "blocks")).alias(name)
        for name in ("tile", "second_tile")
    )
    return assignments.filter("id IS NOT NULL").select("id", "home", *tile_cols)


def _filter_by_overlap_bound(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep sets whose overlap with the union of all other sets is enough to reach `threshold`.

    `is_loner` flags sets that cannot match another set with the same fraction of unique shingles.
    """
    sets = sets.withColumn("set", F.xxhash64("id", "shingles"))
    shingles = sets.select("set", F.explode("shingles").alias("shingle"))
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min("set").alias("set"), F.count("*").alias("n")
    )
    unique_counts = (
        shingle_counts.filter("n = 1").groupBy("set").agg(F.count("*").alias("own"))
    )
    size = F.size("shingles").cast("long")
    n_shared = size - F.coalesce("own", F.lit(0))
    can_match = threshold.denominator * n_shared >= threshold.numerator * size
    is_loner = threshold.denominator * n_shared < threshold.numerator * (
        2 * size - n_shared
    )
    candidates = sets.join(unique_counts, "set", "left").filter(can_match)
    return candidates.select("id", "shingles", is_loner.alias("is_loner"))


def _build_cross_component_tiles(
    members: DataFrame, persist: Materializer
) -> DataFrame:
    """Pair each bucket's blocks, skipping pairs within its largest component or between loners.

    Blocks are numbered in order: largest component (`mains`), other non-loners (`strays`), loners.
    """
    component_loner_load = F.sum(
        F.when(F.col("is_loner"), F.col("load")).otherwise(0)
    ).alias("lone")
    components = members.groupBy("bucket", "root").agg(
        F.sum("load").alias("load"), component_loner_load
    )
    largest = F.max(F.struct("load", "root", "lone"))
    loner_load = F.sum("lone") - largest.lone
    buckets = components.groupBy("bucket").agg(
        largest.root.alias("main"),
        _count_blocks(largest.load).alias("mains"),
        _count_blocks(F.sum("load") - largest.load - loner_load).alias("strays"),
        _count_blocks(loner_load).alias("loners"),
    )
    members = join_lookup(
        members, persist(buckets.filter("strays + loners > 0")), ["bucket"], ["id"]
    )
    n_main_blocks = F.col("mains")
    n_other_blocks = F.col("strays")
    n_loner_blocks = F.col("loners")
    id_hash = F.xxhash64("id")
    is_main = F.expr("root = main")
    is_loner = F.expr("is_loner AND root != main")
    block_id = (
        F.when(is_main, F.pmod(id_hash, n_main_blocks))
        .when(
            is_loner, n_main_blocks + n_other_blocks + F.pmod(id_hash, n_loner_blocks)
        )
        .otherwise(n_main_blocks + F.pmod(id_hash, n_other_blocks))
    )
    end_block = (
        n_main_blocks + n_other_blocks + F.when(is_loner, 0).otherwise(n_loner_blocks)
    )
    paired_blocks = F.sequence(
        F.when(is_main, n_main_blocks).otherwise(0), end_block - 1
    )
    pairs = members.select(
        "*", block_id.alias("own"), F.explode(paired_blocks).alias("other")
    )
    tile_id = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    return pairs.filter("own != other").select(tile_id.alias("tile"), "id", "root")


def _compare(tiles: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Cluster each tile's sets and emit an edge from each `root` to its cluster's minimum root.

    Documents with the same `root` are already connected, so edges between them are not emitted
    again, however many tiles they share.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("root")
        old_roots = tile["root"].to_numpy()
        shingles = tile["shingles"].combine_chunks()
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        new_roots = old_roots[
            cluster_similar_sets(shingles.flatten().to_numpy(), sizes, threshold)
        ]
        edges = np.unique(
            np.column_stack([old_roots, new_roots])[old_roots != new_roots], axis=0
        )
        return pa.table({"id": edges[:, 0], "root": edges[:, 1]})

    tile_sets = tiles.join(sets, "id").distinct()
    return (
        tile_sets.groupBy("tile")
        .applyInArrow(find_tile_edges, "id long, root long")
        .distinct()
    )

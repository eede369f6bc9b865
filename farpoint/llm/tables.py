"""Helpers for materializing intermediate tables in shared storage and for skew-resistant joins."""

import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.sources.filesystem import Folder
from farpoint.sources.workspace import create_scratch_folder, materialize_as_parquet

# Maximum size of a broadcast table, in bytes.
BROADCAST_BYTES = 32 * 2**20

# Number of salt buckets per join key, one for each bit of a long.
_SALTS = 64

Materializer = Callable[[DataFrame], DataFrame]


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to shared storage for the application's lifetime and read them back.

    This truncates the lineage and prevents nondeterministic results from being recomputed.
    """
    return materialize_as_parquet(
        rows, f"{create_scratch_folder(rows.sparkSession, 'table')}/rows"
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer whose tables are deleted when the `with` block exits."""
    folder = Folder(spark, create_scratch_folder(spark, "tables"))
    table_names = []

    def materialize_scratch(rows: DataFrame) -> DataFrame:
        table_names.append(uuid.uuid4().hex)
        return materialize_as_parquet(rows, f"{folder.path}/{table_names[-1]}")

    try:
        yield materialize_scratch
    finally:
        for name in table_names:
            folder.remove(name)


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized table of numbers and strings is small enough to broadcast."""
    string_columns = (name for name, dtype in table.dtypes if dtype == "string")
    lengths = (F.coalesce(F.octet_length(name), F.lit(0)) for name in string_columns)
    row_bytes = sum(lengths, F.lit(8 + 8 * len(table.columns)))
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is within the size limit."""
    return F.broadcast(table) if is_broadcastable(table) else table


def get_top_k_rows(
    table: DataFrame, score: str, tiebreaker: str, count: int
) -> DataFrame:
    """Return the top `count` rows of a materialized table by positive `score`, highest first.

    A naive top-k sends `count` rows from every partition to one node, so a score histogram is used
    to prefilter to slightly more rows than needed. Ties are ordered by descending `tiebreaker`.
    """
    bucket = F.floor(16 * F.log2(score))
    min_bucket = 0
    running_count = 0
    for min_bucket, row_count in sorted(
        table.groupBy(bucket).count().collect(), reverse=True
    ):
        if (running_count := running_count + row_count) >= count:
            break
    return (
        table.filter(bucket >= min_bucket)
        .orderBy(F.desc(score), F.desc(tiebreaker))
        .limit(count)
    )


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    small: bool | None = None,
) -> DataFrame:
    """Inner-join a materialized lookup table that is unique on `keys`, using null-safe equality.

    A small table is broadcast; pass `small` to reuse an earlier `is_broadcastable` result.
    Otherwise the join keys are salted with a hash of `salt_by` to mitigate skew.
    """
    if is_broadcastable(table) if small is None else small:
        return _null_safe_join(rows, F.broadcast(table), keys)
    rows = rows.withColumn("_salt", _salt(salt_by))
    salted_lookup = _null_safe_join(rows.select(*keys, "_salt").distinct(), table, keys)
    return _null_safe_join(rows, salted_lookup, [*keys, "_salt"]).drop("_salt")


def filter_duplicate_groups(
    rows: DataFrame, keys: Sequence[str], salt_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep rows whose non-null `keys` occur more than once, and add their group's `aggregates`.

    Groups are aggregated map-side, with a bitmask of the salts in use. Each group is joined back
    once per used salt, which splits large groups while barely replicating small ones.
    """
    rows = rows.withColumn("_salt", _salt(salt_by))
    groups = rows.groupBy(*keys).agg(
        F.count("*").alias("_rows"),
        F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    salts = F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))
    groups = (
        groups.filter("_rows > 1")
        .withColumn("_salt", salts)
        .filter("getbit(_salts, _salt) = 1")
    )
    return rows.join(groups.drop("_rows", "_salts"), [*keys, "_salt"]).drop("_salt")


def _salt(columns: Sequence[str]) -> Column:
    return F.pmod(F.hash(*columns), F.lit(_SALTS))


def _null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    aliases = {key: f"_key_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), conditions).drop(
        *aliases.values()
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size together with its code, which executors may lack."""
    return spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(model)))


class _PickledByValue:
    def __init__(self, pickled: bytes):
        self._pickled = pickled

    def __reduce__(self):
        return pickle.loads, (self._pickled,)

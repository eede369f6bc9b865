"""Skew-aware lookup joins that add per-group values to rows."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.sources.workspace import checkpoint

# Maximum size of a broadcast table.
BROADCAST_ROWS = 50_000
BROADCAST_BYTES = 32 * 2**20

# Maximum number of centres, or per-centre values, in a job. The session config can override it.
MODEL_ROWS = 100_000
MODEL_ROWS_SETTING = "spark.farpoint.maxModelRows"

# In a shuffle join, groups with more rows than this are salted to spread them across tasks.
HOT_GROUP_ROWS = 500_000


def collect_if_within_limit(
    rows: DataFrame, max_rows: int | None = None
) -> pa.Table | None:
    """Collect all rows, or return None if they exceed the row or byte limit. Never truncates."""
    max_rows = BROADCAST_ROWS if max_rows is None else max_rows
    table = rows.limit(max_rows + 1).toArrow()
    return (
        table
        if table.num_rows <= max_rows and table.nbytes <= BROADCAST_BYTES
        else None
    )


def collect_or_raise(rows: DataFrame, description: str) -> pa.Table:
    """Collect a DataFrame expected to be small, such as a model; raise if it exceeds the limits."""
    max_rows = int(rows.sparkSession.conf.get(MODEL_ROWS_SETTING, str(MODEL_ROWS)))
    table = collect_if_within_limit(rows, max_rows)
    if table is None:
        raise ValueError(
            f"too many {description}: over {max_rows} rows or {BROADCAST_BYTES} bytes"
        )
    return table


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Mark one side of a join for broadcast if its actual size is within the broadcast limits."""
    table = collect_if_within_limit(rows)
    return (
        rows if table is None else F.broadcast(rows.sparkSession.createDataFrame(table))
    )


def broadcast_lookup(
    rows: DataFrame, table: pa.Table, keys: Sequence[str]
) -> DataFrame:
    """Broadcast and left-join `table`, which must be unique on `keys`; unmatched rows get nulls."""
    return _left_join(rows, F.broadcast(rows.sparkSession.createDataFrame(table)), keys)


def join_group_lookup(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], size_col: str = "size"
) -> DataFrame:
    """Left-join `groups`, which has one row per key and each group's row count in `size_col`.

    A small lookup is broadcast to avoid shuffling `rows`. A large one uses a shuffle join, with hot
    keys salted in proportion to their size, so only small groups may be omitted from `groups`.
    """
    table = collect_if_within_limit(groups)
    if table is not None:
        return broadcast_lookup(rows, table, keys)

    groups, size = checkpoint(groups), F.col(size_col)
    n_salts = F.ceil(size / HOT_GROUP_ROWS)
    hot_keys = groups.filter(size > HOT_GROUP_ROWS).select(
        *keys, n_salts.alias("_salts")
    )
    if hot_keys.isEmpty():
        return _left_join(rows, groups, keys)

    hot_keys = collect_if_within_limit(hot_keys)
    if hot_keys is None:
        # Too many hot keys to broadcast: salt by partition id and replicate each lookup row for
        # every partition that contains its key.
        rows = checkpoint(rows.withColumn("_salt", F.spark_partition_id()))
        groups = _left_join(rows.select(*keys, "_salt").distinct(), groups, keys)
    else:
        salt = F.spark_partition_id() % F.coalesce("_salts", F.lit(1))
        rows = (
            broadcast_lookup(rows, hot_keys, keys)
            .withColumn("_salt", salt)
            .drop("_salts")
        )
        groups = groups.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
    return _left_join(rows, groups, [*keys, "_salt"]).drop("_salt")


def _left_join(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    aliases = {key: f"_key_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    rows = rows.drop(*(name for name in groups.columns if name not in keys))
    return rows.join(groups.withColumnsRenamed(aliases), join_condition, "left").drop(
        *aliases.values()
    )

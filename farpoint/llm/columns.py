"""Column expressions shared by the corpus operators, and helpers that preserve input columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_INPUT_COL = "_input"
_SCAN_BLOCK_SIZE = 256


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(named(name).cast("string"), F.lit(""))


def nest_input_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with `temp_columns`."""
    columns = (column.alias(name) for name, column in temp_columns.items())
    return rows.select(F.struct("*").alias(_INPUT_COL), *columns)


def restore(rows: DataFrame, *output_cols: str) -> DataFrame:
    """Undo `nest_input_columns` and append `output_cols`, replacing same-named input columns."""
    replaced = {name.lower() for name in output_cols}
    names = (
        name
        for name in rows.schema[_INPUT_COL].dataType.names
        if name.lower() not in replaced
    )
    return rows.select(
        *(F.col(_INPUT_COL)[name].alias(name) for name in names), *output_cols
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Append a struct's fields as top-level columns, replacing same-named input columns."""
    temp_name = "_" * (1 + max(map(len, rows.columns)))
    rows = rows.withColumn(temp_name, struct_col)
    fields = rows.schema[temp_name].dataType.names
    return rows.drop(*fields).select("*", f"{temp_name}.*").drop(temp_name)


def uniform(*keys: Column | str) -> Column:
    """Hash `keys` to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(2**52)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element evaluation in lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def in_blocks(values: Column) -> Column:
    """Split an already evaluated array into small blocks. An empty array yields one empty block."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_SCAN_BLOCK_SIZE)
    )
    return F.transform(starts, lambda start: F.slice(values, start, _SCAN_BLOCK_SIZE))


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array with `combine`, starting from 0.

    Appending copies the array, so a single scan would take quadratic time. Instead, this scans
    the totals of small blocks and then scans within each block.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append(acc: Column, item: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), item)))

        return F.slice(F.aggregate(items, F.array(initial), append), 1, F.size(items))

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        return F.flatten(F.zip_with(blocks, scan(totals, F.lit(0)), scan))

    return let(let(values, in_blocks), scan_blocks)

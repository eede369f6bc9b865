"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünïcödé \N{NO-BREAK SPACE} 日本語 \U0001f600\x00 İ ß\x1c\x85 end",
    "12345 !!! ...",
    "x" * 70_000,
]

# Column names that the operators use themselves, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "_input _salt _rows id root tile size draw words lines windows keys hits spans cut level "
    "SCORE Kept rate target copies host n_words secrets segments start sum a.b a`b"
).split()


def make_df(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a DataFrame of texts with a sequential, zero-based `doc_id`."""
    return make_df(spark, list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (name for name in CONFLICTING_COLUMNS if name not in df.columns)
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def assert_extra_columns_preserved(df: DataFrame, added: Sequence[str]) -> None:
    """Assert `with_conflicting_columns` columns are unchanged unless the operator replaces them."""
    names = [name.lower() for name in df.columns]
    assert len(names) == len(set(names))
    assert df.columns[-len(added) :] == list(added)
    row = df.first()
    assert all(
        row[name] == "extra"
        for name in CONFLICTING_COLUMNS
        if name.lower() not in (*added, "size")
    )


def random_words(seed: int, count: int) -> list[str]:
    """Generate random pseudo-words with few duplicates."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def text(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def words_of(content: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", content or "")


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow", plan)

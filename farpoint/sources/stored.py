"""Persistent storage for jobs: versioned tables and journals of small records.

Each version is a subfolder that becomes visible only once Spark writes its success marker. A job
that fails midway therefore leaves the previous version active, a job can read the table it is
replacing, and existing files are never overwritten.
"""

import json
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farpoint.sources.filesystem import Folder

# Bucket count for a new keyed table unless the session config overrides it; aim for 1 GB each.
DEFAULT_NUM_BUCKETS = 8
BUCKETS_CONFIG_KEY = "spark.farpoint.tableBuckets"

_SUCCESS_MARKER = "_SUCCESS"


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._written: dict[int, str] = {}

    def has(self, version: int) -> bool:
        """Return whether a version has been committed."""
        return bool(self._folder.find(f"v{version:010d}-*/{_SUCCESS_MARKER}"))

    def versions(self) -> dict[int, str]:
        """Map each committed version to its subfolder, in ascending order."""
        names = (
            marker.split("/")[0]
            for marker in self._folder.find(f"v[0-9]*-*/{_SUCCESS_MARKER}")
        )
        return {int(name[1 : name.index("-")]): name for name in names}

    def _write(
        self, df: DataFrame, version: int, by: Sequence[str], suffix: str = ""
    ) -> None:
        name = f"v{version:010d}-{uuid.uuid4().hex[:8]}{suffix}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*by).parquet(f"{self._folder.path}/{name}")
        self._written[version] = name

    def _read(self, names: Sequence[str]) -> DataFrame:
        if not names:
            empty_table = pa.Table.from_pylist([], to_arrow_schema(self._schema))
            return self._spark.createDataFrame(empty_table, self._schema)
        # The table's partitions are spread across multiple root paths.
        reader = self._spark.read.option("ignoreInvalidPartitionPaths", True).schema(
            self._schema
        )
        return reader.parquet(*(f"{self._folder.path}/{name}" for name in names))


class AppendTable(_VersionedTable):
    """A table with idempotent appends: each version adds its rows once, even on retry."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, by: Sequence[str] = ()
    ):
        """Partition the table on the `by` columns to enable partition pruning."""
        super().__init__(spark, path, schema)
        self._by = by

    def append(self, df: DataFrame, version: int) -> None:
        if not self.has(version):
            df = df.select(*self._schema.names)
            self._write(
                df.hint("rebalance", *self._by) if self._by else df, version, self._by
            )

    def read(self, versions: range | None = None) -> DataFrame:
        committed = self.versions().items()
        return self._read(
            [name for v, name in committed if versions is None or v in versions]
        )

    def release(self, versions: range) -> None:
        """Delete the given versions, skipping any that this instance did not write."""
        for version in [version for version in self._written if version in versions]:
            self._folder.remove(self._written.pop(version))


class KeyedTable(_VersionedTable):
    """A copy-on-write table bucketed by key. Each version rewrites only the buckets it changes."""

    # Recent versions that a writer retains, even if superseded, to protect in-flight reads.
    KEPT_VERSIONS = 3

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        span: int = 1,
    ):
        """Bucket by the first key, an integer or timestamp, in ranges of `span` adjacent values."""
        super().__init__(spark, path, schema)
        self._keys, self._span = keys, span
        self._live_before: set[str] = set()

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later versions."""
        return self._read(list(self._buckets().values()))

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the entire table with `df`."""
        num_buckets = int(
            self._spark.conf.get(BUCKETS_CONFIG_KEY, str(DEFAULT_NUM_BUCKETS))
        )
        self._commit(df, version, num_buckets, f"-all-{num_buckets}")

    def upsert(self, updates: DataFrame, version: int | None = None) -> None:
        """Insert `updates`, replacing rows with matching keys under null-safe equality.

        `updates` is evaluated multiple times. Only the buckets its keys map to are rewritten.
        """
        num_buckets = self._bucket_count()
        if num_buckets is None:
            self.replace(updates, version)
            return
        current = self.read_near(updates)
        join_condition = [current[key].eqNullSafe(updates[key]) for key in self._keys]
        unchanged = current.join(updates, join_condition, "left_anti")
        self._commit(
            unchanged.unionByName(updates.select(*unchanged.columns)),
            version,
            num_buckets,
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the current rows of only the buckets that the keys in `df` map to."""
        affected = (
            df.select(self._bucket(self._bucket_count() or 1)).distinct().collect()
        )
        buckets = self._buckets()
        return self._read(
            [buckets[bucket_id] for (bucket_id,) in affected if bucket_id in buckets]
        )

    def _bucket(self, num_buckets: int) -> Column:
        key_range = f"bigint({self._keys[0]}) div {self._span}"
        return F.expr(f"pmod(hash({key_range}), {num_buckets}) bucket")

    def _in_force(self) -> list[str]:
        """Return the last full version, whose name ends in the bucket count, and all later ones."""
        names = list(self.versions().values())
        return names[
            max((i for i, name in enumerate(names) if "-all-" in name), default=0) :
        ]

    def _bucket_count(self) -> int | None:
        return next((int(name.rpartition("-")[2]) for name in self._in_force()), None)

    def _buckets(self) -> dict[int, str]:
        """Map each bucket ID to its latest folder."""
        active = set(self._in_force())
        paths = self._folder.find("v[0-9]*-*/bucket=*")
        return {
            int(path.split("=")[1]): path
            for path in paths
            if path.split("/")[0] in active
        }

    def _commit(
        self, df: DataFrame, version: int | None, num_buckets: int, suffix: str = ""
    ) -> None:
        if version is None:
            version = max(self.versions(), default=-1) + 1
        df = df.select(*self._schema.names, self._bucket(num_buckets))
        self._write(df.hint("rebalance", "bucket"), version, ["bucket"], suffix)
        self._remove_superseded()

    def _remove_superseded(self) -> None:
        """Delete superseded buckets written by this instance that no reader should still need."""
        live = set(self._buckets().values())
        retained, self._live_before = live | self._live_before, live
        for version, name in list(self._written.items())[: -self.KEPT_VERSIONS]:
            buckets = set(self._folder.find(f"{name}/bucket=*"))
            if buckets & retained or name == self._in_force()[0]:
                for bucket in buckets - retained:
                    self._folder.remove(bucket)
            else:
                self._folder.remove(self._written.pop(version))


class Journal:
    """A single-writer, append-only log of JSON records, for models and other small state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._last_written: str | None = None

    def append(self, record: dict) -> None:
        last_file = self._last()
        name = (
            f"{int(last_file.removesuffix('.json')) + 1 if last_file else 0:010d}.json"
        )
        self._folder.write_text(name, json.dumps(record))
        self._last_written = name

    def latest(self) -> dict | None:
        last_file = self._last()
        return json.loads(self._folder.read_text(last_file)) if last_file else None

    def _last(self) -> str | None:
        return self._last_written or max(
            self._folder.find("[0-9]" * 10 + ".json"), default=None
        )

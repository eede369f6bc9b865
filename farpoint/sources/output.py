"""Final job output, stored as a plain folder of files and replaced on each run."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from farpoint.sources.filesystem import Folder

_PART_FILE_PREFIX = "part-farpoint-"
_SUCCESS_MARKER = "_FARPOINT_SUCCESS"


class OutputFolder:
    """An output folder that external tools can read directly.

    New files go to a hidden staging folder first, so a failed write leaves the previous output
    intact. The previous files are then archived in `_earlier`, which readers also ignore.
    A run never deletes existing files and does not touch files this library did not write.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema, self._format = schema, file_format

    def replace(self, df: DataFrame) -> str:
        """Replace the current output with `df` and return the folder path."""
        folder = self._folder
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        staging = f"_staging-{run_id}"
        try:
            df.write.format(self._format).save(f"{folder.path}/{staging}")
            for name in folder.find(_SUCCESS_MARKER) + folder.find(
                f"{_PART_FILE_PREFIX}*"
            ):
                folder.move(name, f"_earlier/_until-{run_id}/{name}")
            for name in folder.find(f"{staging}/part-*"):
                folder.move(name, name.replace(f"{staging}/part-", _PART_FILE_PREFIX))
            folder.write_text(_SUCCESS_MARKER, "")
        finally:
            folder.remove(staging)
        return folder.path

    def read(self) -> DataFrame:
        """Read the current output; raise if it is missing or a file swap was interrupted."""
        if not self._folder.find(_SUCCESS_MARKER):
            raise FileNotFoundError(f"{self._folder.path} holds no complete result")
        reader = self._spark.read.schema(self._schema).format(self._format)
        return reader.option("pathGlobFilter", f"{_PART_FILE_PREFIX}*").load(
            self._folder.path
        )

"""Count the input rows a job reads from tables. Spark's count excludes checkpoint reads."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the input row count of each stage in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    row_counts = []
    sc.addJobTag(tag)
    try:
        yield row_counts
    finally:
        sc.removeJobTag(tag)
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in sorted({stage_id for job in jobs for stage_id in job.stageIds}):
        # In long sessions the status store evicts skipped stages first; these read no rows.
        with suppress(Py4JJavaError):
            row_counts.append(
                jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
            )

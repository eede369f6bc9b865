"""Recommended Spark configuration. Every function also runs on a session without it."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Use larger Arrow batches because the kNN search has a fixed overhead per batch.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50000",
    # For high-dimensional data, split generated code so it is JIT-compiled rather than interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use RocksDB because streaming state retains every ID seen and would eventually exceed the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_session_builder() -> SparkSession.Builder:
    """Return a configured session builder; the cluster supplies the master and shared directory."""
    return SparkSession.builder.appName("farpoint").config(map=SPARK_CONFIG)

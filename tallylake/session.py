"""SparkSession creation and default tuning configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    app_name: str = "tallylake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one set by ``spark-submit`` is used."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    return apply_defaults((builder.master(master) if master else builder).getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply defaults for tuning settings that the user has not set. None of them affects query results."""
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        # Unlike INT96, TIMESTAMP_MICROS has min/max statistics, so time filters can skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Optimize skewed joins even if that introduces an extra shuffle downstream.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Concurrent writers let tasks that write few partitions skip the sort, which would spill to disk.
        "spark.sql.maxConcurrentOutputFileWriters": "16",
        # List partition directories in a single wave of tasks rather than one task per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        # Use RocksDB because deduplication state outgrows the executor heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the state row count would add a lookup to every write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    if is_local(spark):
        # Distributed file listing has no benefit on a single machine.
        defaults["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "1024"
        # On local disk, opening a file costs more than writing its data, so even small batches need several tasks.
        defaults["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "4k"
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        # Spark's default of 200 shuffle partitions underutilizes a large cluster and is excessive for one machine.
        num_partitions = 4 * cores if is_local(spark) else max(4 * cores, 200)
        defaults["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            num_partitions
        )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overridden(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)

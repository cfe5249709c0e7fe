"""Streaming message sources, read live from Kafka or replayed from a stored log.

Every source provides a unique ``message_id``, a ``payload`` and ``arrived_at``. In a single log the ids also define
message order. A partitioned topic has no total order, so it additionally provides a ``log_position`` to sort by.
"""

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    make_valid_utf8,
    percentile_approx,
    unix_micros,
)

from tallylake.sources.files import OwnedPath, SharedPath

MESSAGE_COLUMNS = "message_id bigint, payload string, arrived_at timestamp"
LOG_POSITION = "log_position decimal(38,0)"

_MAX_KAFKA_PARTITIONS = 2**14
_MAX_MESSAGE_ID = 2**63 - 1
# Parquet scans split at row group boundaries, and row groups are rarely smaller than this.
_MIN_SPLIT_BYTES = 8 * 2**20


def read_kafka_topic(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> DataFrame:
    """Subscribe to a topic, starting from the latest offsets on the first run. Requires the Spark Kafka connector."""
    kafka_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "latest",
        # Payments are keyed by sender, so a hot sender's partition needs to be split across several tasks.
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        **options,
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**kafka_options).load()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages whose ``log_position`` sorts by broker timestamp, partition and offset."""
    micros = unix_micros("timestamp").cast("decimal(16,0)")
    position = (micros * _MAX_KAFKA_PARTITIONS + col("partition")).cast(
        "decimal(21,0)"
    ) * 10**15 + col("offset")
    return records.select(
        (col("offset") * _MAX_KAFKA_PARTITIONS + col("partition")).alias("message_id"),
        make_valid_utf8(col("value").cast("string")).alias("payload"),
        col("timestamp").alias("arrived_at"),
        make_valid_utf8(col("key").cast("string")).alias("message_key"),
        col("partition").alias("partition_id"),
        col("offset").alias("message_offset"),
        position.alias("log_position"),
    )


def with_log_position(messages: DataFrame) -> DataFrame:
    """Add the ``log_position`` ordering column if it is missing, defaulting to ``message_id``."""
    return (
        messages
        if "log_position" in messages.columns
        else messages.withColumn("log_position", col("message_id"))
    )


def read_folder_topic(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from Parquet files as they arrive in a folder, oldest file first."""
    reader = spark.readStream.schema(MESSAGE_COLUMNS)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def repartition_for_parsing(messages: DataFrame, log_path: SharedPath) -> DataFrame:
    """Repartition a small log across all cores. Scanning a large log yields enough tasks without a shuffle."""
    num_cores = log_path.spark.sparkContext.defaultParallelism
    return (
        messages.repartition(num_cores)
        if log_path.size() < num_cores * _MIN_SPLIT_BYTES
        else messages
    )


def replay_log(
    log_path: SharedPath, marker_dir: SharedPath, batches: int = 1, where: str = "true"
) -> DataFrame:
    """Replay the messages of a stored log that match a SQL condition, in consecutive ``message_id`` ranges.

    The log is read in place, regardless of its size. The streaming source is one small marker file per range in
    ``marker_dir``, and each micro-batch scans the log for the messages in its range. A restart reuses the same
    ranges, while a different log or condition appends new ranges after them.
    """
    messages = (
        log_path.spark.read.schema(MESSAGE_COLUMNS).parquet(str(log_path)).filter(where)
    )
    replay_id = hashlib.sha256(f"{log_path.qualified()} {where}".encode()).hexdigest()[
        :16
    ]
    end_ids = _prepare_batch_ranges(messages, marker_dir, replay_id, batches)
    range_id = expr(
        " ".join(
            [
                "CASE",
                *(
                    f"WHEN message_id <= {end} THEN '{replay_id}_{end}'"
                    for end in end_ids
                ),
                "END",
            ]
        )
    )
    # Each micro-batch reads one marker file, which contains a single row.
    markers_df = (
        log_path.spark.readStream.option("maxFilesPerTrigger", 1)
        .text(str(marker_dir))
        .toDF("range")
    )
    replayed_df = (
        messages.withColumn("range", range_id)
        .join(broadcast(markers_df), "range")
        .drop("range")
    )
    return repartition_for_parsing(replayed_df, log_path)


def _prepare_batch_ranges(
    messages: DataFrame, marker_dir: SharedPath, replay_id: str, batches: int
) -> list[int]:
    """Create any missing marker files and return the inclusive upper ``message_id`` bound of each range.

    Markers get increasing modification times, because the file source processes files in that order.
    """
    end_ids = sorted(
        int(name.partition("_")[2]) for name in marker_dir.names(f"{replay_id}_*")
    )
    new_end_ids = {_MAX_MESSAGE_ID} - set(end_ids)
    if batches > 1 and not end_ids:
        quantiles = [i / batches for i in range(1, batches)]
        new_end_ids.update(
            messages.agg(percentile_approx("message_id", quantiles)).first()[0] or ()
        )
    latest_mtime = max([time.time(), *marker_dir.modification_times("*_*").values()])
    for i, end in enumerate(sorted(new_end_ids), start=1):
        temp_file = OwnedPath(marker_dir, ".draft")
        temp_file.write_bytes(f"{replay_id}_{end}".encode())
        temp_file.set_modification_time(latest_mtime + i)
        temp_file.rename(marker_dir / f"{replay_id}_{end}")
    return sorted({*end_ids, *new_end_ids})

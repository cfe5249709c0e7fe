"""Message sinks that write to a Kafka topic or a Parquet folder."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    spark_partition_id,
    split_part,
    zeroifnull,
)

from tallylake.sources.files import SharedPath
from tallylake.sources.scratch import materialize, create_scratch_folder
from tallylake.sources.topics import repartition_for_parsing

_TASKS_PER_WAVE = 16


class MessageSink(Protocol):
    """A sink that writes one message per row, with the key and value encoded as UTF-8 bytes."""

    def send(
        self,
        df: DataFrame,
        value: Column,
        key: str | None = None,
        order_by: Sequence[str] = (),
    ) -> None:
        """Write messages, grouped by ``key`` and sorted by ``order_by`` within each key.

        ``value`` is evaluated after any shuffle, because the rows are much smaller than their serialized JSON.
        """


@dataclass(frozen=True)
class KafkaSink:
    """A sink that writes to a Kafka topic. Requires the Spark Kafka connector."""

    servers: str
    topic: str
    rows_per_wave: int = 20_000_000

    def send(
        self,
        df: DataFrame,
        value: Column,
        key: str | None = None,
        order_by: Sequence[str] = (),
    ) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.compression.type": "gzip",
        }
        for wave_df in self.waves(df, key, order_by) if key else [df]:
            _encode_messages(wave_df, value, key).write.format("kafka").options(
                topic=self.topic, **options
            ).save()

    def waves(
        self, df: DataFrame, key: str, order_by: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Yield consecutive ``order_by`` ranges (waves) to send sequentially, each partitioned by ``key``.

        Kafka only guarantees ordering per producer, so a key cannot be split across tasks. Waves limit how much
        data the task with the hottest key has to sort and send, and how much is resent if that task fails.
        """
        df, scratch_dir = materialize(df), create_scratch_folder(
            df.sparkSession, "waves"
        )
        num_tasks = _TASKS_PER_WAVE * max(math.ceil(df.count() / self.rows_per_wave), 1)
        wave_id = floor(spark_partition_id() / _TASKS_PER_WAVE)
        partitioned_df = df.repartitionByRange(num_tasks, *order_by, key).withColumn(
            "wave", wave_id
        )
        partitioned_df.write.mode("append").partitionBy("wave").parquet(
            str(scratch_dir)
        )
        for name in sorted(
            scratch_dir.names("wave=*"), key=lambda name: int(name.partition("=")[2])
        ):
            yield df.sparkSession.read.parquet(str(scratch_dir / name)).repartition(
                key
            ).sortWithinPartitions(key, *order_by)


@dataclass(frozen=True)
class FolderSink:
    """A sink that writes to a new Parquet folder. Reading the files by part number preserves message order."""

    path: str

    def send(
        self,
        df: DataFrame,
        value: Column,
        key: str | None = None,
        order_by: Sequence[str] = (),
    ) -> None:
        # A global sort uses range partitioning, so a hot key can span several consecutive files.
        _encode_messages(
            df.orderBy(key, *order_by) if key else df, value, key
        ).write.parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages as ``message_key`` (null for unkeyed messages) and ``payload``."""
        messages = self._with_places(spark).select("message_key", "payload")
        return repartition_for_parsing(messages, SharedPath(spark, self.path))

    def read_in_key_order(self, spark: SparkSession) -> DataFrame:
        """Like :meth:`read`, but add ``key_position``, each message's position within its key in storage order."""
        messages = self._with_places(spark)
        preceding_files = (
            Window.partitionBy("message_key")
            .orderBy("file")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        preceding_count = zeroifnull(F.sum("rows").over(preceding_files))
        offsets_df = materialize(
            messages.groupBy("message_key", "file")
            .agg(count("*").alias("rows"), F.min("row").alias("first_row"))
            .select(
                "message_key",
                "file",
                (preceding_count - col("first_row") + 1).alias("offset"),
            )
        )
        return messages.join(offsets_df, ["message_key", "file"]).select(
            "message_key", (col("row") + col("offset")).alias("key_position"), "payload"
        )

    def _with_places(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema("key binary, value binary")
            .parquet(self.path)
            .select(
                col("key").cast("string").alias("message_key"),
                col("value").cast("string").alias("payload"),
                split_part("_metadata.file_name", lit("-"), lit(2))
                .cast("int")
                .alias("file"),
                col("_metadata.row_index").alias("row"),
            )
        )


def _encode_messages(df: DataFrame, value: Column, key: str | None) -> DataFrame:
    columns = {"key": col(key) if key else lit(None), "value": value}
    return df.select(
        [column.cast("binary").alias(name) for name, column in columns.items()]
    )

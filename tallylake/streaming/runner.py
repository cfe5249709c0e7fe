"""Helpers to start and await streaming queries that write micro-batches to warehouse tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallylake.session import SHUFFLE_PARTITIONS, is_local, overridden
from tallylake.sources.scratch import cached
from tallylake.sources.table import Batch
from tallylake.sources.warehouse import Warehouse

# Keyword arguments for ``DataStreamWriter.trigger``.
Trigger = Mapping[str, str | bool]

EVERY_30_SECONDS: Trigger = {"processingTime": "30 seconds"}
AVAILABLE_NOW: Trigger = {"availableNow": True}


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, Batch], None],
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query, checkpointed under ``name``, that calls ``process_batch`` on each cached, non-empty micro-batch."""
    spark = stream_df.sparkSession
    checkpoint_path = warehouse.checkpoints / name
    # Only the first batch after a restart can be a retry.
    is_resuming = checkpoint_path.exists()

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal is_resuming
        # Stateful streams disable adaptive query execution, but the writes need it to split skewed partitions.
        with overridden(
            batch_df.sparkSession, "spark.sql.adaptive.enabled", "true"
        ), cached(batch_df):
            if batch_df.count():
                # The query ID is stored in the checkpoint, so it is stable across restarts.
                query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
                process_batch(batch_df, Batch(batch_id, is_resuming, query_id))
        is_resuming = False

    # State store partitions are never coalesced, and Spark's default of 200 is far too many for one machine.
    default_partitions = (
        spark.sparkContext.defaultParallelism
        if is_local(spark)
        else spark.conf.get(SHUFFLE_PARTITIONS)
    )
    with overridden(
        spark,
        SHUFFLE_PARTITIONS,
        spark.conf.get(SHUFFLE_PARTITIONS, str(default_partitions)),
    ):
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(on_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", str(checkpoint_path)).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(0.2)
            ]
    finally:
        for query in queries:
            query.stop()

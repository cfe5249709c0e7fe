"""Quarantine for rejected records. Each is stored with its raw text and rejection reason, never silently dropped."""

import json
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tallylake.functions import payload
from tallylake.ingest.feeds import Feed, filter_invalid
from tallylake.ingest.run import Run
from tallylake.sources.table import Batch
from tallylake.sources.warehouse import Warehouse
from tallylake.tables import QUARANTINE


def quarantine_rejects(
    warehouse: Warehouse, feed: Feed, validated_df: DataFrame, run: Run, batch: Batch
) -> None:
    """Quarantine the messages that failed validation, exactly once even if the batch is retried."""
    rejected_df = filter_invalid(validated_df).select(
        "message_id",
        coalesce("payload", lit("")).alias("original_record"),
        "rejection_reason",
        lit(feed.topic).alias("source_topic"),
    )
    table = warehouse[QUARANTINE]
    now = run.next_write()
    # A previous attempt wrote its rejects with its own timestamp, so a retry must check every date partition.
    partitions = [
        now.date().isoformat(),
        *(table.partitions() if batch.may_repeat else ()),
    ]
    table.append_once(
        rejected_df.withColumns(run.stamps("rejected_at", now)),
        batch,
        ["source_topic", "message_id"],
        partitions,
    )


def quarantine_records(
    warehouse: Warehouse,
    records: DataFrame | Iterable[Mapping[str, object]],
    reason: str,
    run: Run,
    topic: str,
) -> None:
    """Quarantine a DataFrame or a small collection of dicts as JSON records with a single rejection reason."""
    if isinstance(records, DataFrame):
        json_df = records.select(payload.encode("*").alias("original_record"))
    else:
        json_records = pa.array(
            [json.dumps(record, default=str) for record in records], pa.string()
        )
        json_df = warehouse.spark.createDataFrame(
            pa.table({"original_record": json_records})
        )
    metadata_columns = {
        "rejection_reason": lit(reason),
        "source_topic": lit(topic),
        **run.stamps("rejected_at"),
    }
    warehouse[QUARANTINE].append(json_df.withColumns(metadata_columns))

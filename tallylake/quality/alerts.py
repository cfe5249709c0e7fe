"""Alert log table that a notifier can read to send chat, email or pager notifications."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, get_json_object, lit

from tallylake.functions import payload
from tallylake.sources.table import TableSpec, by_date_of
from tallylake.sources.warehouse import Warehouse

ALERTS = TableSpec(
    "ops.alerts",
    "raised_at timestamp not null, check_name string not null, details string not null",
    by_date_of("raised_at"),
)


def record_alerts(
    warehouse: Warehouse,
    check_name: str,
    findings: DataFrame,
    once_per: str | None = None,
) -> None:
    """Append one alert per row of ``findings``, if any, with the row's columns serialized as JSON in ``details``.

    ``once_per`` names a deduplication column: a finding is skipped if this check has already alerted on its value.
    """
    table = warehouse[ALERTS]
    with table.exclusive():
        if once_per:
            existing = table.read().filter(col("check_name") == check_name)
            is_duplicate = get_json_object(
                existing["details"], f"$.{once_per}"
            ) == findings[once_per].cast("string")
            findings = findings.join(existing, is_duplicate, "left_anti")
        metadata_columns = current_timestamp().alias("raised_at"), lit(
            check_name
        ).alias("check_name")
        table.append(
            findings.select(*metadata_columns, payload.encode("*").alias("details"))
        )

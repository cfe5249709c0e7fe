"""A redacted copy of the quarantine table for operators, with national IDs and accounts masked in each record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    size,
    split,
    substr,
    when,
    zip_with,
)

from tallylake.functions.masking import mask_account, salted_hash
from tallylake.sources.table import Table, TableSpec, by_date_of
from tallylake.sources.warehouse import Warehouse

REDACTED_QUARANTINE = TableSpec(
    "ops.redacted_quarantine",
    """redacted_record string not null, redacted_values int not null, rejection_reason string not null,
    rejected_at timestamp not null, run_id string not null, source_topic string not null""",
    by_date_of("rejected_at"),
)

# Group 1 is the field name and colon. Group 2 is a quoted, possibly truncated value or unquoted digits.
_PII_FIELD_PATTERN = (
    r'(?s)("(?:sender_national_id|sender_account|receiver_account)"[ \t\r\n]*+:[ \t\r\n]*+)'
    r'("(?:[^"\\]++|\\.?)++|[0-9]++)'
)


def redact_rejected_records(rejects: DataFrame, salt: str) -> DataFrame:
    """Replace ``original_record`` with ``redacted_record`` and a ``redacted_values`` count.

    Records are treated as plain text, since most rejects are malformed JSON. All other characters are preserved.
    """

    def mask_field(field: Column, value: Column) -> Column:
        is_quoted = value.startswith('"')
        unquoted_value = when(is_quoted, substr(value, lit(2))).otherwise(value)
        masked_value = when(
            field.contains("national_id"), salted_hash(unquoted_value, salt)
        ).otherwise(mask_account(unquoted_value))
        return concat(field, lit('"'), masked_value, when(is_quoted, "").otherwise('"'))

    fields, values = (
        regexp_extract_all("original_record", lit(_PII_FIELD_PATTERN), group)
        for group in (1, 2)
    )
    non_pii_segments = split("original_record", _PII_FIELD_PATTERN)
    segments = zip_with(
        non_pii_segments,
        zip_with(fields, values, mask_field),
        lambda text, masked: concat_ws("", text, masked),
    )
    redacted_columns = {
        "redacted_record": array_join(segments, ""),
        "redacted_values": size(fields),
    }
    return rejects.withColumns(redacted_columns).drop("original_record")


def rebuild_redacted_quarantine(
    warehouse: Warehouse, rejects: DataFrame, salt: str
) -> Table:
    """Overwrite the redacted table. The original quarantine table is left unchanged for replay."""
    warehouse[REDACTED_QUARANTINE].replace(redact_rejected_records(rejects, salt))
    return warehouse[REDACTED_QUARANTINE]

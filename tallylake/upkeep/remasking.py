"""Repair Bronze rows that fail the PII masking audit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tallylake.functions.masking import (
    is_sha256_hex,
    looks_masked,
    mask_account,
    salted_hash,
)
from tallylake.quality.audit import has_unmasked_pii
from tallylake.sources.warehouse import Warehouse
from tallylake.tables import BRONZE_PAYMENTS, MASKED_ACCOUNT_COLUMNS, SENDER_HASH_COLUMN


def remask_bronze(warehouse: Warehouse, salt: str) -> list[str]:
    """Mask any plaintext PII in Bronze, and return the event dates that were rewritten.

    Repaired rows keep their ingestion timestamp, so they reach Silver only on a full refresh, not an incremental one.
    """
    table = warehouse[BRONZE_PAYMENTS]
    with table.exclusive():
        affected_dates = table.partitions_of(
            table.read().filter(has_unmasked_pii() | ~col("is_pii_masked"))
        )
        table.rewrite(affected_dates, lambda df: remask_pii(df, salt))
    return affected_dates


def remask_pii(bronze_df: DataFrame, salt: str) -> DataFrame:
    """Hash plaintext IDs and mask plaintext accounts regardless of ``is_pii_masked``, then set that flag to true."""
    mask_exprs = {
        name: when(~looks_masked(name), mask_account(name))
        for name in MASKED_ACCOUNT_COLUMNS
    }
    mask_exprs[SENDER_HASH_COLUMN] = when(
        ~is_sha256_hex(SENDER_HASH_COLUMN), salted_hash(SENDER_HASH_COLUMN, salt)
    )
    masked_columns = {
        name: coalesce(mask_expr, name) for name, mask_expr in mask_exprs.items()
    }
    return bronze_df.withColumns({**masked_columns, "is_pii_masked": lit(True)})

"""Right-to-be-forgotten processing: delete all stored data for the data subjects who request erasure."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    current_timestamp,
    explode,
    expr,
    greatest,
    lit,
    regexp_extract_all,
)

from tallylake.functions.masking import salted_hash
from tallylake.operators.joins import aggregate_for_skew_join
from tallylake.sources.scratch import materialize
from tallylake.sources.table import TableSpec, by_date_of
from tallylake.sources.warehouse import Warehouse
from tallylake.tables import (
    BRONZE_PAYMENTS,
    QUARANTINE,
    RISK_VERSIONS,
    SENDER_HASH_COLUMN,
)

_ROW_COUNTS_SCHEMA = """request_id bigint not null, payment_rows bigint not null, risk_version_rows bigint not null,
    quarantine_rows bigint not null, was_found boolean not null"""

RECEIPTS = TableSpec(
    "ops.erasure_receipts",
    f"{_ROW_COUNTS_SCHEMA}, erased_at timestamp not null",
    by_date_of("erased_at"),
    "counted_at timestamp",
)
PENDING_RECEIPTS = TableSpec(
    "state.pending_receipts", f"{_ROW_COUNTS_SCHEMA}, counted_at timestamp not null"
)

# Maximum number of data subjects whose identifiers are broadcast, at about 200 bytes per subject.
_MAX_BROADCAST_SUBJECTS = 250_000


class IncompleteErasureError(RuntimeError):
    """Raised when an erased subject's rows may remain, due to a concurrent write or a killed write's orphan files."""


@dataclass(frozen=True)
class KeyColumnTarget:
    """A table with a key column that holds a subject's hashed national ID or, in unmasked rows, the raw ID."""

    spec: TableSpec
    column: str

    def matches(self, rows: DataFrame, names: DataFrame) -> DataFrame:
        return rows.join(names, col(self.column) == col("name"))

    def survivors(self, rows: DataFrame, names: DataFrame) -> DataFrame:
        return rows.join(names, col(self.column) == col("name"), "left_anti")


@dataclass(frozen=True)
class FreeTextTarget:
    """A table with free text, possibly malformed JSON, in which any complete digit sequence may be a national ID.

    Tokens matching ``pattern`` are equi-joined to the requests, which avoids comparing each text with every request.
    """

    spec: TableSpec
    column: str
    pattern: str = "[0-9]+"

    def matches(self, rows: DataFrame, names: DataFrame) -> DataFrame:
        tokens = array_distinct(regexp_extract_all(self.column, lit(self.pattern), 0))
        return rows.withColumn("name", explode(tokens)).join(names, "name")

    def survivors(self, rows: DataFrame, names: DataFrame) -> DataFrame:
        return rows.join(
            aggregate_for_skew_join(self.matches(rows, names), [self.column]),
            self.column,
            "left_anti",
        )


ErasureTarget = KeyColumnTarget | FreeTextTarget

PAYMENTS_TARGET = KeyColumnTarget(BRONZE_PAYMENTS, SENDER_HASH_COLUMN)

# Tables that cannot be rebuilt from others, keyed by the receipt column that holds their row count.
SYSTEM_OF_RECORD_TARGETS: dict[str, ErasureTarget] = {
    "payment_rows": PAYMENTS_TARGET,
    "risk_version_rows": KeyColumnTarget(RISK_VERSIONS, "customer_hash"),
    "quarantine_rows": FreeTextTarget(QUARANTINE, "original_record"),
}


def get_derived_targets(specs: Iterable[TableSpec]) -> list[ErasureTarget]:
    """Return erasure targets for the tables that hold subject identifiers, excluding the system-of-record tables."""
    system_of_record_specs = {
        target.spec for target in SYSTEM_OF_RECORD_TARGETS.values()
    }
    make_text_target = partial(FreeTextTarget, pattern="[0-9a-f]{64}|[0-9]+")
    target_factories = {
        SENDER_HASH_COLUMN: KeyColumnTarget,
        "customer_hash": KeyColumnTarget,
        "redacted_record": make_text_target,
    }
    return [
        target_factories[column](spec, column)
        for spec in specs
        for column in spec.schema.fieldNames()
        if column in target_factories and spec not in system_of_record_specs
    ]


def get_data_subjects(requests: DataFrame) -> DataFrame:
    """Return one row per requested ``national_id``, with the time of its earliest request.

    ``person``, the subject's lowest request ID, is the surrogate key that identifies them in anything persisted.
    """
    valid_requests_df = requests.filter(col("national_id").isNotNull())
    return aggregate_for_skew_join(
        valid_requests_df,
        ["national_id"],
        F.min("request_id").alias("person"),
        F.min("requested_at").alias("requested_at"),
    )


def erase(
    warehouse: Warehouse,
    requests: DataFrame,
    salt: str,
    targets: Sequence[ErasureTarget] = (PAYMENTS_TARGET,),
) -> None:
    """Delete the rows of the requesting data subjects, rewriting only the affected partitions.

    :raises IncompleteErasureError: if a killed write left orphan files. They may be truncated, so they cannot be
        checked for a subject's data. The error lists them so that an operator can delete them before retrying.
    """
    names = _names(requests, salt)
    for target in targets:
        _delete_matching_rows(
            warehouse, target, names, _count_matching_rows(warehouse, target, names)
        )
    _check_no_orphan_files(warehouse, targets)


def erase_with_receipts(
    warehouse: Warehouse,
    requests: DataFrame,
    salt: str,
    derived: Sequence[ErasureTarget] = (),
) -> DataFrame:
    """Erase from the system-of-record and ``derived`` tables, verify the deletion, then store and return receipts.

    A receipt holds one request's row counts in the system-of-record tables, but no national ID. Counts are persisted
    as pending before anything is deleted, so retrying an interrupted run produces the same receipts as an
    uninterrupted one. A request that already has a receipt gets another only if more rows were found.

    :raises IncompleteErasureError: if matching rows remain, or as in :func:`erase`. No receipts are stored then.
    """
    names = _names(requests, salt)
    pending_table = warehouse[PENDING_RECEIPTS]
    receipts_table = warehouse[RECEIPTS]
    targets = [
        *(target for target in derived if warehouse[target.spec].partitions()),
        *SYSTEM_OF_RECORD_TARGETS.values(),
    ]
    with pending_table.exclusive():
        match_counts = {
            target: _count_matching_rows(warehouse, target, names) for target in targets
        }
        new_counts_df = _build_receipt_counts(requests, match_counts).join(
            pending_table.read(), "request_id", "left_anti"
        )
        pending_table.append(
            new_counts_df.withColumn("counted_at", current_timestamp())
        )
        for target in targets:
            _delete_matching_rows(warehouse, target, names, match_counts[target])
            if not warehouse[target.spec].inspect(
                partial(_has_no_matches, target, names)
            ):
                raise IncompleteErasureError(
                    f"{target.spec.name} still holds rows of erased people"
                )
        _check_no_orphan_files(
            warehouse, [*derived, *SYSTEM_OF_RECORD_TARGETS.values()]
        )

        receipts_df = materialize(
            pending_table.read().join(requests, "request_id", "left_semi")
        )
        issued_df = receipts_table.read(lineage=True).selectExpr(
            "request_id AS given_for", "counted_at AS given_as_of"
        )
        is_issued = expr(
            "request_id = given_for AND (counted_at = given_as_of OR NOT was_found)"
        )
        receipts_table.append(
            receipts_df.join(issued_df, is_issued, "left_anti").withColumn(
                "erased_at", current_timestamp()
            )
        )
        pending_table.replace(
            pending_table.read().join(requests, "request_id", "left_anti")
        )
    return receipts_df.drop("counted_at")


def _names(requests: DataFrame, salt: str) -> DataFrame:
    """Return both identifiers a stored row may use for each subject: the raw national ID and its salted hash."""
    identifiers = array(col("national_id"), salted_hash("national_id", salt))
    return get_data_subjects(requests).select(
        "person", explode(identifiers).alias("name")
    )


def _count_matching_rows(
    warehouse: Warehouse, target: ErasureTarget, names: DataFrame
) -> DataFrame:
    """Return the ``count`` of matching rows in the target table per ``person`` and partition."""
    table = warehouse[target.spec]

    def count_matches(rows: DataFrame) -> DataFrame:
        return materialize(
            target.matches(rows, names)
            .groupBy("person", table.partition_column)
            .count()
        )

    return table.inspect(count_matches, lineage=True)


def _build_receipt_counts(
    requests: DataFrame, match_counts: Mapping[ErasureTarget, DataFrame]
) -> DataFrame:
    counts_df = requests.join(
        get_data_subjects(requests), "national_id", "left"
    ).select("request_id", "person")
    for column, target in SYSTEM_OF_RECORD_TARGETS.items():
        counts_df = counts_df.join(
            match_counts[target].groupBy("person").agg(F.sum("count").alias(column)),
            "person",
            "left",
        )
    return (
        counts_df.drop("person")
        .fillna(0)
        .withColumn("was_found", greatest(*SYSTEM_OF_RECORD_TARGETS) > 0)
    )


def _delete_matching_rows(
    warehouse: Warehouse,
    target: ErasureTarget,
    names: DataFrame,
    match_counts_df: DataFrame,
) -> None:
    table = warehouse[target.spec]
    if not (partitions := table.partitions_of(match_counts_df)):
        return
    # A broadcast join preserves partitioning, so the remaining rows are written back without a shuffle.
    keep_layout = (
        isinstance(target, KeyColumnTarget)
        and match_counts_df.select("person").distinct().count()
        <= _MAX_BROADCAST_SUBJECTS
    )
    if keep_layout:
        names = broadcast(names.join(match_counts_df, "person", "left_semi"))
    table.rewrite(
        partitions,
        lambda existing_df: target.survivors(existing_df, names),
        keep_layout,
    )


def _has_no_matches(target: ErasureTarget, names: DataFrame, rows: DataFrame) -> bool:
    return target.matches(rows, names).isEmpty()


def _check_no_orphan_files(
    warehouse: Warehouse, targets: Sequence[ErasureTarget]
) -> None:
    if orphan_paths := [
        str(folder) for target in targets for folder in warehouse.leftovers(target.spec)
    ]:
        raise IncompleteErasureError(
            f"killed writes left files that may hold erased people; delete {', '.join(orphan_paths)}"
        )

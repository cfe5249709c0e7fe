"""Data quality gate for payments. Critical rule violations fail the gate; soft ones only log warnings."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    least,
    lit,
    struct,
    when,
)

from tallylake.operators.sieves import DuplicateFinder, repeats
from tallylake.quality.alerts import record_alerts
from tallylake.sources.scratch import materialize
from tallylake.sources.table import TableSpec, by_date_of
from tallylake.sources.warehouse import Warehouse
from tallylake.tables import MERCHANT_CATEGORIES

CRITICAL = "critical"
SOFT = "soft"

# Expected range of payment amounts in baht, inclusive.
LEAST_AMOUNT, GREATEST_AMOUNT = 1.0, 999999.0

GATE_REPORTS = TableSpec(
    "ops.gate_reports",
    """cycle_at timestamp not null, rule_name string not null, severity string not null, failed_rows bigint not null,
    message string, checked_rows bigint not null, gate_passed boolean not null""",
    by_date_of("cycle_at"),
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowRule:
    """A row-level rule. A row fails when the SQL ``condition`` is true."""

    name: str
    severity: str
    phrase: str
    condition: str

    def failures(self) -> Column:
        return count_if(expr(self.condition))


@dataclass(frozen=True)
class UniqueRule:
    """A uniqueness rule. Each occurrence of a value after the first is a failure, and nulls compare as equal.

    Only rows matching the SQL condition ``among`` are checked, so it must match every row with a duplicated value.
    """

    name: str
    severity: str
    phrase: str
    column: str
    among: str = "true"

    def failures(self) -> Column:
        is_candidate = expr(self.among)
        value = col(self.column)
        has_null = least(count_if(is_candidate & value.isNull()), lit(1))
        return (
            count_if(is_candidate)
            - count_distinct(when(is_candidate, value))
            - has_null
        )


NULL_ID = RowRule("null_id", CRITICAL, "null transaction_id", "transaction_id IS NULL")
DUPLICATE_ID = UniqueRule(
    "duplicate_id", CRITICAL, "duplicate transaction_id", "transaction_id"
)
UNMASKED = RowRule("unmasked", CRITICAL, "is_pii_masked = False", "NOT is_pii_masked")
AMOUNT_RANGE = RowRule(
    "amount_range",
    SOFT,
    f"amount outside {LEAST_AMOUNT}-{GREATEST_AMOUNT}",
    f"amount_thb NOT BETWEEN {LEAST_AMOUNT} AND {GREATEST_AMOUNT}",
)
CATEGORY = RowRule(
    "category",
    SOFT,
    "invalid merchant_category",
    f"merchant_category NOT IN {MERCHANT_CATEGORIES}",
)

BRONZE_RULES = (NULL_ID, DUPLICATE_ID, UNMASKED, AMOUNT_RANGE, CATEGORY)
RAW_MESSAGE_RULES = (NULL_ID, DUPLICATE_ID, AMOUNT_RANGE, CATEGORY)

Rules = Sequence[RowRule | UniqueRule]


class QualityGateError(RuntimeError):
    """Raised when at least one critical rule fails."""


@dataclass(frozen=True)
class GateResult:
    """The result of a quality gate run: the full report and the messages of the failed rules."""

    report: DataFrame
    critical_failures: list[str]
    soft_failures: list[str]

    @property
    def passed(self) -> bool:
        return not self.critical_failures

    def enforce(self) -> None:
        """Raise :class:`QualityGateError` unless the gate passed."""
        if not self.passed:
            raise QualityGateError("; ".join(self.critical_failures))


def build_quality_report(
    rows: DataFrame, rules: Rules = BRONZE_RULES, per: Sequence[str] = ()
) -> DataFrame:
    """Evaluate all rules in one scan and return one row per rule, or per rule and group if ``per`` is given."""
    counts = rows.groupBy(*per).agg(
        count("*").alias("checked_rows"),
        *(rule.failures().alias(rule.name) for rule in rules),
    )
    critical_count = sum(
        (col(rule.name) for rule in rules if rule.severity == CRITICAL), lit(0)
    )
    rule_results = [
        struct(
            lit(rule.name).alias("rule_name"),
            lit(rule.severity).alias("severity"),
            col(rule.name).alias("failed_rows"),
            when(
                col(rule.name) > 0,
                concat(rule.name, lit(f" records have {rule.phrase}")),
            ).alias("message"),
        )
        for rule in rules
    ]
    return counts.select(
        *per,
        inline(array(*rule_results)),
        "checked_rows",
        (critical_count == 0).alias("gate_passed"),
    )


def run_gate(
    warehouse: Warehouse,
    rows: DataFrame,
    rules: Rules = BRONZE_RULES,
    find_repeats: DuplicateFinder = repeats,
) -> GateResult:
    """Validate the rows, log soft failures as warnings, and record a single alert listing any critical failures."""
    report = materialize(
        build_quality_report(
            *_prefilter_unique_rules(warehouse.pinned(rows), rules, find_repeats)
        )
    )
    failed_rules = report.filter(col("failed_rows") > 0).collect()
    result = GateResult(
        report,
        critical_failures=[
            row.message for row in failed_rules if row.severity == CRITICAL
        ],
        soft_failures=[row.message for row in failed_rules if row.severity != CRITICAL],
    )
    for message in result.soft_failures:
        log.warning("soft quality failure: %s", message)
    if not result.passed:
        critical_df = report.filter(
            (col("severity") == CRITICAL) & (col("failed_rows") > 0)
        )
        record_alerts(
            warehouse,
            "quality_gate",
            critical_df.agg(collect_list("message").alias("critical_failures")),
        )
    return result


def _prefilter_unique_rules(
    rows: DataFrame, rules: Rules, find_repeats: DuplicateFinder
) -> tuple[DataFrame, Rules]:
    """Restrict each uniqueness rule to values with a repeated fingerprint, so only candidate duplicates are shuffled."""
    flagged_df, restricted_rules = rows, list(rules)
    for index, rule in enumerate(rules):
        if isinstance(rule, UniqueRule):
            restricted_rules[index] = replace(rule, among=f"_recurs_{index}")
            flagged_df = find_repeats(rows, rule.column).marked(
                flagged_df, restricted_rules[index].among
            )
    return flagged_df, restricted_rules

"""Declarative data tests for stored tables: unique, not null, accepted values and relationships.

All tests on a table share one scan. Each test defines a grouping value for the rows it checks. Rows are counted
per test and value, and the test's failure expression converts each count into a number of failures.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, expr, inline

from tallylake.functions.risk import RISK_TIERS
from tallylake.tables import PRICE_BAR_KEY, CHANNELS, SENDER_HASH_COLUMN


@dataclass(frozen=True)
class RowCountSpec:
    """A row count over ``table``, filtered by the SQL condition ``where`` and grouped by the expression ``value``."""

    table: str
    value: str = "NULL"
    where: str = "true"


@dataclass(frozen=True)
class Constraint:
    """A data test. ``failures`` is a SQL expression over each value's ``own_rows`` and ``parent_rows`` counts."""

    own: RowCountSpec
    failures: str = "own_rows"
    parent: RowCountSpec | None = None


def unique(table: str, *keys: str) -> Constraint:
    """Build a constraint that counts the key values occurring more than once."""
    key_expr = (
        f"to_json(array({', '.join(f'string({name})' for name in keys)}))"
        if len(keys) > 1
        else keys[0]
    )
    return Constraint(RowCountSpec(table, key_expr), "int(own_rows > 1)")


def not_null(table: str, column: str, where: str = "true") -> Constraint:
    """Build a constraint that counts the nulls in ``column`` among rows matching the SQL condition ``where``."""
    return Constraint(RowCountSpec(table, where=f"({where}) AND {column} IS NULL"))


def accepted_values(table: str, column: str, values: Sequence[str]) -> Constraint:
    """Build a constraint that counts rows with a value outside ``values``. Nulls are ignored; see :func:`not_null`."""
    return Constraint(
        RowCountSpec(table, where=f"{column} NOT IN ({', '.join(map(repr, values))})")
    )


def relationship(
    table: str, column: str, parent_table: str, parent_column: str
) -> Constraint:
    """Build a referential integrity constraint that counts rows whose foreign key is missing from the parent table."""
    child_spec = RowCountSpec(table, column, f"{column} IS NOT NULL")
    return Constraint(
        child_spec,
        "if(parent_rows = 0, own_rows, 0)",
        RowCountSpec(parent_table, parent_column),
    )


STANDARD_TESTS = {
    "payment_id_unique": unique("bronze_payments", "transaction_id"),
    "payment_channel_accepted": accepted_values("bronze_payments", "channel", CHANNELS),
    "payment_anomaly_type_not_null": not_null(
        "bronze_payments", "anomaly_type", where="is_anomaly"
    ),
    "payment_customer_known": relationship(
        "bronze_payments", SENDER_HASH_COLUMN, "risk_versions", "customer_hash"
    ),
    "price_key_unique": unique("bronze_prices", *PRICE_BAR_KEY),
    "price_ticker_listed": relationship("bronze_prices", "ticker", "tickers", "ticker"),
    "risk_tier_accepted": accepted_values("risk_versions", "risk_tier", RISK_TIERS),
}


def build_constraint_report(
    tables: Mapping[str, DataFrame], tests: Mapping[str, Constraint] = STANDARD_TESTS
) -> DataFrame:
    """Run all tests in a single query and return one row per test. A failing test does not stop the others."""
    tags_by_table: dict[str, list[str]] = {}
    for index, test in enumerate(tests.values()):
        for spec, is_own in ((test.own, True), (test.parent, False)):
            if spec:
                tag = f"struct({index} AS test, string({spec.value}) AS value, {is_own} AS is_own)"
                tags_by_table.setdefault(spec.table, []).append(
                    f"if({spec.where}, {tag}, NULL)"
                )
    tagged_dfs = (
        tables[name].selectExpr(f"inline(array({', '.join(tags)}))")
        for name, tags in tags_by_table.items()
    )
    counts = (
        reduce(DataFrame.union, tagged_dfs)
        .dropna(subset="test")
        .groupBy("test", "value")
        .agg(
            count_if("is_own").alias("own_rows"),
            count_if(~col("is_own")).alias("parent_rows"),
        )
    )
    result_exprs = (
        f"struct({name!r} AS test_name, zeroifnull(sum(if(test = {index}, {test.failures}, 0))) AS failures)"
        for index, (name, test) in enumerate(tests.items())
    )
    report = counts.agg(array(*map(expr, result_exprs)).alias("lines")).select(
        inline("lines")
    )
    return report.withColumn("passed", col("failures") == 0)

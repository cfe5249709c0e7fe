"""Payload schemas and validation rules for the payment and price feeds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, inline_outer, struct, when

from tallylake.functions import payload
from tallylake.functions.clock import parse_date, parse_instant

# Parsers for the field types that are serialised as strings.
_TEMPORAL_PARSERS = {"date": parse_date, "timestamp": parse_instant}


@dataclass(frozen=True)
class ValidationRule:
    """A rejection reason and the SQL condition that triggers it.

    The condition can reference raw fields by name, and parsed dates and timestamps as ``parsed_<field>``.
    """

    reason: str
    condition: str


def not_null_rules(*fields: str) -> list[ValidationRule]:
    """Build rules that reject a message if any of the given fields is null."""
    return [
        ValidationRule(f"missing {field}", f"`{field}` IS NULL") for field in fields
    ]


def parseable_rules(*fields: str) -> list[ValidationRule]:
    """Build rules that reject a message if any of the given date or timestamp fields cannot be parsed."""
    return [
        ValidationRule(f"invalid {field}", f"parsed_{field} IS NULL")
        for field in fields
    ]


@dataclass(frozen=True)
class Feed:
    """A topic of JSON messages. ``produced_at`` names the field that holds a message's creation time."""

    topic: str
    fields: Mapping[str, str]
    optional: Sequence[str]
    produced_at: str
    rules: Sequence[ValidationRule]

    @property
    def required(self) -> list[str]:
        return [name for name in self.fields if name not in self.optional]

    def read(self, messages: DataFrame, payload_column: str = "payload") -> DataFrame:
        """Add the raw payload fields, leaving dates and timestamps as strings. A malformed payload yields nulls."""
        raw_types = {
            name: "string" if dtype in _TEMPORAL_PARSERS else dtype
            for name, dtype in self.fields.items()
        }
        return _expand_struct_once(
            messages, messages.columns, payload.decode(payload_column, raw_types)
        )

    def validate(
        self, messages: DataFrame, payload_column: str = "payload"
    ) -> DataFrame:
        """Add the typed fields and ``rejection_reason``, taken from the first failed rule or null if valid."""
        parsers = {
            name: _TEMPORAL_PARSERS[dtype]
            for name, dtype in self.fields.items()
            if dtype in _TEMPORAL_PARSERS
        }
        values = struct(
            *self.fields,
            *(parse(name).alias(f"parsed_{name}") for name, parse in parsers.items()),
        )
        reason = coalesce(
            *(when(expr(rule.condition), rule.reason) for rule in self.rules)
        )
        typed_columns = (
            col(f"parsed_{name}").alias(name) if name in parsers else name
            for name in self.fields
        )
        parsed_df = _expand_struct_once(
            self.read(messages, payload_column), messages.columns, values
        )
        return parsed_df.select(
            *messages.columns, *typed_columns, reason.alias("rejection_reason")
        )

    def triage(self, messages: DataFrame) -> DataFrame:
        """Run :meth:`validate` and null out ``payload`` on valid rows, which halves the size of a cached batch."""
        return self.validate(messages).withColumn(
            "payload", expr("if(rejection_reason IS NULL, NULL, payload)")
        )

    def valid(self, messages: DataFrame, payload_column: str = "payload") -> DataFrame:
        """Return the messages that pass every rule, with their typed fields."""
        return filter_valid(self.validate(messages, payload_column))


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the messages that passed validation."""
    return validated_df.filter(col("rejection_reason").isNull()).drop(
        "rejection_reason"
    )


def filter_invalid(validated_df: DataFrame) -> DataFrame:
    """Return the messages that failed validation."""
    return validated_df.filter(col("rejection_reason").isNotNull())


def _expand_struct_once(
    df: DataFrame, passthrough_columns: Sequence[str], struct_column: Column
) -> DataFrame:
    """Expand a struct into columns, using a generator so that it is evaluated only once.

    Predicate pushdown inlines a plain projection into every filter, which would parse each payload
    once per rule. A generator acts as a barrier to that pushdown.
    """
    return df.select(*passthrough_columns, inline_outer(array(struct_column)))


PAYMENT_FEED = Feed(
    topic="payments",
    fields={
        "transaction_id": "string",
        "sender_national_id": "string",
        "sender_account": "string",
        "receiver_account": "string",
        "amount_thb": "double",
        "merchant_category": "string",
        "channel": "string",
        "event_timestamp": "timestamp",
        "is_anomaly": "boolean",
        "anomaly_type": "string",
    },
    optional=["anomaly_type"],
    produced_at="event_timestamp",
    rules=[
        *not_null_rules(
            "transaction_id",
            "sender_national_id",
            "sender_account",
            "receiver_account",
            "amount_thb",
        ),
        ValidationRule("amount_thb must be positive", "amount_thb <= 0"),
        *not_null_rules(
            "merchant_category", "channel", "event_timestamp", "is_anomaly"
        ),
        *parseable_rules("event_timestamp"),
    ],
)

PRICE_FEED = Feed(
    topic="prices",
    fields={
        "ticker": "string",
        "trade_date": "date",
        "open": "double",
        "high": "double",
        "low": "double",
        "close": "double",
        "volume": "bigint",
        "ingested_at": "timestamp",
        "is_correction": "boolean",
        "correction_for_date": "date",
    },
    optional=["correction_for_date"],
    produced_at="ingested_at",
    rules=[
        *not_null_rules(
            "ticker",
            "trade_date",
            "open",
            "high",
            "low",
            "close",
            "volume",
            "ingested_at",
            "is_correction",
        ),
        *parseable_rules("trade_date", "ingested_at"),
    ],
)

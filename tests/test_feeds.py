"""Tests for payload parsing and validation. All malformed payloads are synthetic."""

import json
from datetime import date

import pytest

from tallylake.functions import payload
from tallylake.ingest.feeds import PAYMENT_FEED, PRICE_FEED
from tallylake.quality.feeds import profile_schema_drift
from tests.rows import (
    as_json,
    parse_utc,
    make_price_bar,
    make_df,
    make_message_log,
    make_payment,
    make_payment_payload,
)
from tests.support import collect_records, values

FIELD_TYPES = {"s": "string", "d": "double", "n": "bigint", "b": "boolean"}


def decode_payloads(*texts: str | None) -> list[dict]:
    """Decode each payload and return its non-null fields."""
    decoded_df = make_df("price_messages", make_message_log(*texts)).select(
        payload.decode("payload", FIELD_TYPES).alias("fields")
    )
    return [
        {name: value for name, value in row["fields"].items() if value is not None}
        for row in collect_records(decoded_df)
    ]


def get_rejection_reasons(feed, *payloads) -> list[str | None]:
    return [
        row["rejection_reason"]
        for row in collect_records(
            feed.validate(make_df("price_messages", make_message_log(*payloads)))
        )
    ]


def test_decode_ignores_whitespace_and_undeclared_fields():
    text = ' \n{"extra": {"s": "inner"}, "s": "",\n "d": 3, "n": 4294967296, "b": false, "S": "upper"}\t'
    assert decode_payloads(text) == [{"s": "", "d": 3.0, "n": 2**32, "b": False}]


def test_decode_requires_single_well_formed_json_object():
    valid_json = '{"s": "x", "d": 1}'
    with_trailing_content = [
        valid_json + suffix
        for suffix in (" junk", "}", "]", ",", valid_json, "," + valid_json, ', "n": 1')
    ]
    nonstandard_json = [
        "{'s': 'x'}",
        '{s: "x"}',
        '{"s": "x",}',
        '{"s": "x", "n": 01}',
        '{"s": "x\ny"}',
        '{"s": "x" /**/}',
    ]
    texts = [
        None,
        "",
        "null",
        "1",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json[:9],
        '{"d": "x", "s": "x"',
        *with_trailing_content,
        *nonstandard_json,
    ]
    assert decode_payloads(*texts) == [{}] * len(texts)


def test_decode_rejects_injection_into_json_wrapper():
    suffixes = [
        '],"x":[1',
        '],"closed":true} junk',
        '],"body":[{"s": "y"}',
        ',{"_seal":"0"}]}',
        '],"body":[{},{"s": "y"}',
    ]
    assert decode_payloads(*('{"s": "x"}' + suffix for suffix in suffixes)) == [
        {}
    ] * len(suffixes)


def test_decode_rejects_unquoted_infinity_but_allows_it_in_strings():
    unquoted = [
        f'{{"s": "x", "d": {value}}}'
        for value in ("Infinity", "-Infinity", "+INF", "-INF", '{"a": [Infinity]}')
    ]
    assert decode_payloads(*unquoted, '{"s": "\\"INF Infinity", "d": NaN}') == [
        *[{}] * len(unquoted),
        {"s": '"INF Infinity'},
    ]


@pytest.mark.parametrize(
    ("name", "wrong_values"),
    [
        (
            "d",
            [
                '"12.5"',
                '"NaN"',
                '""',
                "NaN",
                '"Infinity"',
                "1e999",
                "true",
                "[1]",
                '{"s": "inner"}',
            ],
        ),
        (
            "n",
            ["7.5", "7.0", "1e3", '"7"', "9223372036854775808", "NaN", "false", "[]"],
        ),
        ("b", ['"true"', "1", "0", '""', "{}"]),
    ],
)
def test_type_mismatch_nulls_only_affected_field(name, wrong_values):
    valid_fields = {
        key: value
        for key, value in {"s": "x", "d": 0.1, "n": -7, "b": True}.items()
        if key != name
    }
    texts = [
        f'{{"{name}": {value}, {json.dumps(valid_fields)[1:]}' for value in wrong_values
    ]
    assert decode_payloads(*texts) == [valid_fields] * len(texts)


def test_type_mismatch_in_other_field_does_not_affect_number_parsing():
    numbers = [
        "0.1",
        "1234.5678901234567",
        "1e-300",
        "1.5E+20",
        "123456789012345678901234567890",
        "-0.001",
    ]
    texts = [
        f'{{"b": {flag}, "d": {number}}}'
        for flag in ("null", "1")
        for number in numbers
    ]
    assert decode_payloads(*texts) == [{"d": float(number)} for number in numbers] * 2


def test_duplicate_keys_use_last_value():
    texts = [
        '{"d": 1, "d": 2}',
        '{"d": "x", "d": 2}',
        '{"d": 1, "d": "x"}',
        '{"s": "x", "s": null}',
    ]
    assert decode_payloads(*texts) == [{"d": 2.0}, {"d": 2.0}, {}, {}]
    assert decode_payloads(
        '{"d": 1, "d": {"a": 1, "a": 2}, "n": 1, "\\u006e": 2, "s": "{,\\""}'
    ) == [{"s": '{,"', "n": 2}]


def test_non_string_values_in_string_field_decode_as_raw_json():
    texts = [
        "1000000000001",
        "1.5",
        "1.10",
        "1e3",
        "-0",
        "1e999",
        "NaN",
        "true",
        "[1,2.50]",
        '{"a":"b"}',
    ]
    assert decode_payloads(*(f'{{"s": {text}}}' for text in texts)) == [
        {"s": text} for text in texts
    ]


@pytest.mark.parametrize(
    ("feed", "fields"),
    [(PAYMENT_FEED, make_payment_payload("t")), (PRICE_FEED, make_price_bar("AAA"))],
)
def test_each_missing_required_field_has_distinct_rejection_reason(feed, fields):
    payloads = [fields | {name: None} for name in feed.fields]
    expected = [
        None if name in ("anomaly_type", "correction_for_date") else f"missing {name}"
        for name in fields
    ]
    assert get_rejection_reasons(feed, *payloads) == expected


def test_payment_is_rejected_by_first_failing_rule():
    cases = [
        (make_payment_payload(None, amount_thb=-1), "missing transaction_id"),
        (
            make_payment_payload("t", amount_thb=0, channel=None),
            "amount_thb must be positive",
        ),
        (make_payment_payload("t", amount_thb=float("nan")), "missing amount_thb"),
        (
            make_payment_payload("t", event_timestamp="soon", is_anomaly=None),
            "missing is_anomaly",
        ),
        (make_payment_payload("t", event_timestamp=""), "invalid event_timestamp"),
        (make_payment_payload("", channel="", amount_thb=1e-9), None),
    ]
    assert get_rejection_reasons(PAYMENT_FEED, *(record for record, _ in cases)) == [
        reason for _, reason in cases
    ]


def test_price_feed_validates_dates_and_timestamps_but_not_value_ranges():
    invalid_bars = make_price_bar(
        "AAA", trade_date="2026-13-01", ingested_at="x"
    ), make_price_bar("AAA", ingested_at="2026-03-02")
    assert get_rejection_reasons(PRICE_FEED, *invalid_bars) == [
        "invalid trade_date",
        "invalid ingested_at",
    ]
    [row] = collect_records(
        PRICE_FEED.valid(
            make_df(
                "price_messages",
                make_message_log(make_price_bar("", close=-5, correction_for_date="x")),
            )
        )
    )
    assert (row["close"], row["trade_date"], row["correction_for_date"]) == (
        -5,
        date(2026, 3, 2),
        None,
    )


def test_encode_preserves_nulls_microseconds_and_unicode():
    row = make_payment(
        'a"\\\n🙂', parse_utc("2026-03-02T12:00:00.000001"), amount_thb=0.1 + 0.2
    )
    [text] = values(
        make_df("bronze_payments", [row]).select(payload.encode("*").alias("text")),
        "text",
    )
    assert json.loads(text) == json.loads(as_json(row))


def test_schema_drift_reports_json_type_of_last_value_per_key():
    text = '{"open": 1, "open": "1", "close": NaN, "a": null, "b": [], "c": {"d": 1, "d": 2}, "": true}'
    drift_df = profile_schema_drift(
        PRICE_FEED,
        make_df("price_messages", make_message_log(text, text + " junk", "[1]", None)),
    )
    assert values(
        drift_df, "field_name", "json_type", "message_count", "is_declared"
    ) == [
        ("", "boolean", 1, False),
        ("a", "null", 1, False),
        ("b", "array", 1, False),
        ("c", "object", 1, False),
        ("close", "number", 1, True),
        ("open", "string", 1, True),
    ]

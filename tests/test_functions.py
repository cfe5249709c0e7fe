"""Tests for column expressions: dates and timestamps, PII masking, measures and risk tiers."""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tallylake.functions import clock, masking, measures
from tallylake.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from tests.rows import ANN, parse_utc, hashed


def evaluate(
    expression: Column, inputs: Sequence, data_type: pa.DataType | None = None
) -> list:
    """Evaluate the expression on each input, supplied as column ``x``."""
    df = SparkSession.active().createDataFrame(
        pa.table({"x": pa.array(inputs, data_type)})
    )
    return df.select(expression).toArrow().column(0).to_pylist()


def assert_maps(expression: Column, expected: dict) -> None:
    assert dict(zip(expected, evaluate(expression, list(expected)))) == expected


def test_parse_instant_applies_offset_or_defaults_to_utc():
    expected = {
        "2026-05-11T10:00:00": parse_utc("2026-05-11T10:00"),
        "2026-05-11T10:00:00Z": parse_utc("2026-05-11T10:00"),
        "2026-05-11T01:00:00.000001+07:00": parse_utc("2026-05-10T18:00:00.000001"),
        "2026-05-11T10:00:00.5-03:30": parse_utc("2026-05-11T13:30:00.5"),
        "2026-05-11T10:00:00.123456789Z": parse_utc("2026-05-11T10:00:00.123456"),
        "2026-03-08T02:30:00": parse_utc("2026-03-08T02:30"),
    }
    assert_maps(clock.parse_instant("x"), expected)


def test_parse_instant_returns_null_for_invalid_timestamps():
    incomplete = [
        "",
        "now",
        "2026",
        "10:30",
        "2026-05-11",
        "2026-05-11T10:00",
        "1778493600",
    ]
    malformed = [
        "2026-05-11 10:00:00",
        " 2026-05-11T10:00:00",
        "2026-05-11T10:00:00\n",
        "2026-5-1T10:00:00",
    ]
    out_of_range = [
        "2026-02-30T10:00:00",
        "2026-05-11T24:00:00",
        "2026-05-11T23:59:60",
        "2026-05-11T10:00:00+25:00",
    ]
    assert_maps(
        clock.parse_instant("x"), dict.fromkeys(incomplete + malformed + out_of_range)
    )


def test_parse_date_accepts_only_valid_iso_dates():
    invalid_dates = dict.fromkeys(
        [
            "2026-02-29",
            "2026-5-1",
            "2026-05-11T00:00:00",
            "11/05/2026",
            "0000-01-01",
            "",
        ]
    )
    assert_maps(
        clock.parse_date("x"), {"2024-02-29": date(2024, 2, 29)} | invalid_dates
    )


def test_dates_and_time_buckets_use_utc_including_before_epoch():
    end_of_day = parse_utc("2026-03-01T23:59:59.999999")
    before_epoch = parse_utc("1969-12-31T23:59:59.5")
    assert_maps(
        clock.utc_date("x"),
        {end_of_day: date(2026, 3, 1), before_epoch: date(1969, 12, 31)},
    )
    expected_buckets = {
        end_of_day: parse_utc("2026-03-01T23:59:30"),
        before_epoch: parse_utc("1969-12-31T23:59:30"),
    }
    assert_maps(clock.time_bucket_start("x", 30), expected_buckets)


def test_iso_weekday_starts_on_monday():
    assert_maps(clock.iso_weekday("x"), {date(2026, 3, 30): 1, date(2026, 4, 5): 7})


@settings(max_examples=8, deadline=None, database=None)
@given(texts=st.lists(st.text(), min_size=20), salt=st.text(min_size=1))
def test_masking_matches_python_reference(texts, salt):
    assert evaluate(masking.salted_hash("x", salt), texts) == [
        hashed(text, salt) for text in texts
    ]
    assert evaluate(masking.mask_account("x"), texts) == [
        "****" + text[-4:] for text in texts
    ]
    is_masked = masking.is_sha256_hex(
        masking.salted_hash("x", salt)
    ) & masking.looks_masked(masking.mask_account("x"))
    assert all(evaluate(is_masked, texts))


def test_masking_preserves_nulls():
    masked = coalesce(masking.salted_hash("x", "pepper"), masking.mask_account("x"))
    assert evaluate(masked, [None], pa.string()) == [None]


@pytest.mark.parametrize("salt", ["", None])
def test_salted_hash_requires_salt(salt):
    with pytest.raises(ValueError, match="salt"):
        masking.salted_hash("x", salt)


def test_masking_checks_reject_plaintext_and_malformed_values():
    assert not any(
        evaluate(
            masking.is_sha256_hex("x"),
            [ANN, hashed(ANN).upper(), hashed(ANN) + "\n", ""],
        )
    )
    assert not any(
        evaluate(
            masking.looks_masked("x"),
            ["TH0000000001", "****12345", "***1234", " ****123"],
        )
    )


def test_relative_change_from_zero_is_null():
    assert_maps(
        measures.relative_change(lit(15.0), "x"), {10.0: 0.5, 0.0: None, None: None}
    )


def test_whole_number_text_rounds_half_to_even_without_negative_zero():
    assert_maps(
        measures.whole_number_text("x"),
        {10.5: "10", 11.5: "12", -0.4: "0", -2.5: "-2", 1e12: "1" + "0" * 12},
    )


def test_risk_tier_thresholds_are_inclusive():
    tier = DEFAULT_THRESHOLDS.tier(col("x")[0], col("x")[1])
    high = {(5000, 100): "HIGH"}
    low = {(1999.99, 49): "LOW"}
    assert_maps(
        tier,
        high
        | dict.fromkeys([(4999.99, 100), (5000, 99), (2000, 1), (1, 50)], "MEDIUM")
        | low,
    )


def test_risk_thresholds_are_configurable():
    assert_maps(
        RiskThresholds(3, 3, 2, 2).tier("x", "x"), {3: "HIGH", 2: "MEDIUM", 1: "LOW"}
    )

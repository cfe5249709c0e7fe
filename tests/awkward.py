"""A small synthetic extract with ties, boundary values, skewed keys, unusual text and malformed JSON."""

import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta, timezone

from tests.rows import (
    ANN,
    BOB,
    Row,
    after,
    as_json,
    parse_utc,
    make_price_bar,
    make_company,
    make_erasure_request,
    message,
    make_payment,
    reject,
    make_payment_payload,
    make_risk_version,
)

NATIONAL_IDS = (
    [ANN] * 6 + [BOB] + [f"2{number:012d}" for number in range(10)] + ["", "๑-๒๓"]
)
TICKERS = ["AAA", "BBB", "aaa", "", "ÜÑI", "UNLISTED"]

# These days fall on both sides of every cutoff date used by the jobs.
_EVENT_DAYS = [
    parse_utc("2026-02-28"),
    parse_utc("2026-03-01"),
    *(after(days=days, start=parse_utc("2026-03-31")) for days in range(32)),
]
_LOG_START_TIME = parse_utc("2026-05-10T23:30")
_CATEGORIES = ["food"] * 6 + ["retail", "Food", " food", "", "อาหาร"]
_CHANNELS = ["web"] * 6 + ["atm", "WEB", ""]
_ANOMALY_TYPES = ["velocity_burst", "amount_spike", "dormant_spike", "unknown", None]
_BOUNDARY_AMOUNTS = [0.1, 0.99, 1.0, 4000.0, 999999.0, 999999.01]
_MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    "[]",
    "{}",
    '"text"',
    '{"transaction_id": "cut',
    "<html>",
    '{"ticker": 1} x',
]


def generate_edge_case_tables() -> dict[str, list[Row]]:
    rng = random.Random(11)
    payments = list(_generate_bronze_payments(rng))
    return {
        "bronze_payments": payments,
        "bronze_prices": list(_generate_bronze_prices(rng)),
        "bronze_quarantine": list(_generate_quarantine_rows(rng)),
        "payment_messages": _shuffled(rng, list(_generate_payment_messages(rng))),
        "price_messages": _shuffled(rng, list(_generate_price_messages(rng))),
        "risk_versions": list(_generate_risk_versions(rng, payments)),
        "tickers": [
            make_company(ticker, rng.choice(["Energy", ""]))
            for ticker in [*TICKERS[:-1], "NO_PRICES"]
        ],
        "erasure_requests": [
            make_erasure_request(i, national_id, after(i * 1800, start=_LOG_START_TIME))
            for i, national_id in enumerate(
                [
                    None,
                    BOB,
                    BOB,
                    ANN,
                    "",
                    "3" * 13,
                    f" {NATIONAL_IDS[8]}",
                    NATIONAL_IDS[9][:-1],
                ]
            )
        ],
    }


def _generate_bronze_payments(rng: random.Random) -> Iterator[Row]:
    for i, (event_time, sender, pattern) in enumerate(
        _generate_payment_events(rng, _EVENT_DAYS)
    ):
        row = make_payment(
            f"t{i}" if i else "",
            event_time,
            sender,
            receiver_account_masked=f"****{rng.randrange(14)}",
            ingestion_timestamp=after(
                rng.choice([-1, 0, 30, 30, 30, 600, 600.000001, 90000]),
                start=event_time,
            ),
            run_id=f"run-{event_time.month}-{rng.randrange(2)}",
            **_random_payment_fields(rng, pattern),
        )
        yield from [row] * rng.choice([1] * 9 + [2])
        while rng.random() < (0.995 if i == 5 else 0.12):
            shifted_time = after(days=1, start=event_time)
            updates = [
                {},
                {"amount_thb": 77.0, "is_pii_masked": True},
                {"event_timestamp": shifted_time, "event_date": shifted_time.date()},
                {"anomaly_type": None, "is_pii_masked": True},
                {
                    "sender_national_id_hash": sender,
                    "is_pii_masked": rng.random() < 0.3,
                },
                {
                    "receiver_account_masked": rng.choice(
                        ["TH0123456789", "****12345", "****\n🙂"]
                    )
                },
            ]
            delay = 30 if i == 5 else rng.choice([30, 86400, 31 * 86400])
            ingestion_time = after(delay, start=row["ingestion_timestamp"])
            row = row | rng.choice(updates) | {"ingestion_timestamp": ingestion_time}
            yield row


def _generate_payment_messages(rng: random.Random) -> Iterator[Row]:
    days = [
        parse_utc("2026-05-11"),
        parse_utc("2026-05-11"),
        parse_utc("2026-05-12"),
        parse_utc("2026-05-12"),
        parse_utc("2026-05-14"),
    ]
    accounts = [f"TH{national_id[-10:]}" for national_id in NATIONAL_IDS] + [
        f"TH5{i:09d}" for i in range(20)
    ]
    deliveries = []
    for i, (event_time, sender, pattern) in enumerate(
        _generate_payment_events(rng, days)
    ):
        payload = make_payment_payload(
            rng.choice([f"m{i}"] * 20 + [f"t{i}", ""]),
            rng.choice(
                [
                    event_time,
                    event_time.replace(tzinfo=None),
                    event_time.astimezone(timezone(timedelta(hours=7))),
                ]
            ),
            sender,
            receiver_account=rng.choice([*accounts, "", "ab", "🙂🙂🙂🙂🙂"]),
            **_random_payment_fields(rng, pattern),
        )
        for _ in range(60 if i == 9 else rng.choice([1, 1, 1, 2])):
            arrival_time = after(
                rng.choice([-2, 0, 1, 1, 1, 1, 5, 5, 40, 600, 600.000001, 90000]),
                start=event_time,
            )
            updated_payload = payload | rng.choice(
                [{}] * 9 + [{"amount_thb": 5_000_000}]
            )
            deliveries.append((arrival_time, _maybe_corrupt(rng, updated_payload)))
    deliveries.append(
        (
            parse_utc("2026-05-13"),
            make_payment_payload("from-next-year", parse_utc("2027-05-13")),
        )
    )
    deliveries.sort(key=lambda delivery: delivery[0])
    for position, (arrival_time, body) in enumerate(deliveries):
        yield message(3 * position - 10, body, arrival_time)


def _generate_payment_events(
    rng: random.Random, days: list[datetime]
) -> Iterator[tuple[datetime, str, str | None]]:
    """Yield isolated payment events, plus bursts that cross midnight and tumbling window boundaries."""
    for day in days:
        for _ in range(rng.choice([8, 9, 10, 30])):
            seconds = rng.choice([0, 90, 180, 600, 86399.999999, rng.uniform(0, 86399)])
            yield after(seconds, start=day), rng.choice(NATIONAL_IDS), None
        burst_start = after(rng.choice([-45, 540, 40000]), start=day)
        sender = rng.choice(NATIONAL_IDS)
        for seconds in [0, 90, 90.000001, *rng.choices(range(0, 100, 10), k=10)]:
            yield after(seconds, start=burst_start), sender, "velocity_burst"
        sender = rng.choice(NATIONAL_IDS[6:])
        for _ in range(rng.choice([14, 15, 26, 30])):
            yield after(
                300 + rng.choice([0, 1, 29.999999]), start=day
            ), sender, "dormant_spike"


def _random_payment_fields(rng: random.Random, pattern: str | None) -> Row:
    is_anomaly = pattern is not None or rng.random() < 0.3
    typical_amount = round(rng.lognormvariate(5, 1), 2)
    return {
        "amount_thb": (
            rng.choice(_BOUNDARY_AMOUNTS) if rng.random() < 0.03 else typical_amount
        ),
        "merchant_category": rng.choice(_CATEGORIES),
        "channel": rng.choice(_CHANNELS),
        "is_anomaly": is_anomaly,
        "anomaly_type": pattern or rng.choice(_ANOMALY_TYPES),
    }


def _maybe_corrupt(rng: random.Random, payload: Row) -> Row | str | None:
    if rng.random() > 0.15:
        return payload
    field_name = rng.choice(list(payload))
    bad_value = rng.choice(
        [
            None,
            0,
            -5,
            7.5,
            "12.5",
            "",
            True,
            [1],
            {"a": "b"},
            "2026-02-30",
            "2026-05-11 10:00:00",
        ]
    )
    nan_fields = {
        key: float("nan") for key in ("amount_thb", "close") if key in payload
    }
    return rng.choice(
        [
            *[as_json(payload | {field_name: bad_value})] * 3,
            {key: value for key, value in payload.items() if key != field_name},
            payload
            | {field_name.upper(): bad_value, "nested": {field_name: bad_value}},
            payload | nan_fields,
            as_json(payload)[:-1],
            rng.choice(_MALFORMED_PAYLOADS),
        ]
    )


def _generate_bronze_prices(rng: random.Random) -> Iterator[Row]:
    for day in (
        date(2026, 3, 20) + timedelta(days=days) for days in range(50) if days % 7 != 2
    ):
        for ticker in TICKERS:
            for delay in rng.sample(
                [-5, 0, 600, 600.5, 86400], rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 3])
            ):
                ingested_at = after(delay, start=parse_utc(f"{day}T11:00"))
                yield from [
                    _random_price_bar(rng, ticker, day, ingested_at, 0.05)
                ] * rng.choice([1, 1, 1, 2])


def _generate_price_messages(rng: random.Random) -> Iterator[Row]:
    for i in range(220):
        day = date(2026, 5, 6) + timedelta(days=rng.randrange(9))
        arrival_time = after(i * 1500, start=_LOG_START_TIME)
        ingested_at = after(-rng.choice([-1, 600, 601]), start=arrival_time)
        ticker, day = (
            ("AAA", date(2026, 5, 7)) if i % 3 == 0 else (rng.choice(TICKERS), day)
        )
        yield message(
            2 * i,
            _maybe_corrupt(rng, _random_price_bar(rng, ticker, day, ingested_at, 0.4)),
            arrival_time,
        )


def _random_price_bar(
    rng: random.Random,
    ticker: str,
    day: date,
    ingested_at: datetime,
    correction_rate: float,
) -> Row:
    close = (
        rng.choice([0.0, 0.5, 400.0])
        if rng.random() < 0.08
        else rng.choice([20.0, 20.0, 21.25, 22.5])
    )
    edge_case_fields = rng.choice(
        [{}] * 12 + [{"high": 1.0}, {"volume": -1}, {"volume": 2**40}]
    )
    correction_fields = (
        {"is_correction": True, "correction_for_date": day}
        if rng.random() < correction_rate
        else {}
    )
    return make_price_bar(
        ticker,
        day,
        close,
        ingested_at=ingested_at,
        **edge_case_fields,
        **correction_fields,
    )


def _generate_quarantine_rows(rng: random.Random) -> Iterator[Row]:
    for _ in range(120):
        payload = make_payment_payload(
            rng.choice("qt") + str(rng.randrange(20)), sender=rng.choice(NATIONAL_IDS)
        )
        payload_json = as_json(payload)
        raw_record = rng.choice(
            [
                payload_json,
                payload_json,
                payload_json[:70],
                "",
                f"9{BOB}",
                f"x{BOB}x{BOB},{ANN}",
            ]
        )
        reason = rng.choice(["by hand", "By hand", "by hand "])
        topic = rng.choice(["payments"] * 3 + ["prices"])
        yield from [
            reject(raw_record, rng.choice(_EVENT_DAYS[:4]), reason, topic)
        ] * rng.choice([1, 1, 2])


def _generate_risk_versions(rng: random.Random, payments: list[Row]) -> Iterator[Row]:
    timestamps = [row["event_timestamp"] for row in rng.sample(payments, 40)]
    for i in range(150):
        sender = (
            ANN if i < 100 else rng.choice([*NATIONAL_IDS[6:-3], "without-payments"])
        )
        valid_from = rng.choice(timestamps)
        valid_to = rng.choice([*timestamps, *[None] * 8])
        tier = rng.choice(["LOW", "MEDIUM", "MEDIUM", "HIGH", "low"])
        yield make_risk_version(
            7 * i, sender, tier, valid_from, valid_to, is_current=rng.random() < 0.3
        )


def _shuffled(rng: random.Random, rows: list[Row]) -> list[Row]:
    return rng.sample(rows, len(rows))

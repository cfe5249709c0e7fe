"""End-to-end tests of daily operations run through the CLI."""

import pyarrow.parquet as pq
import pytest

from tallylake import cli, cycle
from tallylake.models.incremental import CUSTOMER_PROFILES
from tallylake.plans.listing import discover_jobs
from tallylake.quality.gate import GATE_REPORTS
from tallylake.quality.trail import AUDIT_TRAIL
from tallylake.sources.table import Table
from tallylake.streaming.scoring import FRAUD_SCORES
from tallylake.streaming.watch import LIVE_STREAMS
from tallylake.tables import (
    BRONZE_PAYMENTS,
    BRONZE_PRICES,
    DIM_RISK_HISTORY,
    FCT_DAILY_RETURNS,
    FCT_PAYMENTS,
    QUARANTINE,
    SENDER_HASH_COLUMN,
)
from tallylake.upkeep.compaction import compact
from tallylake.upkeep.erasure import RECEIPTS
from tests.rows import (
    ANN,
    BOB,
    NOON,
    make_arrow_table,
    as_json,
    make_price_bar,
    make_erasure_request,
    make_df,
    hashed,
    make_message_log,
    make_payment,
    payments,
    reject,
    make_payment_payload,
    write_extract,
)
from tests.support import crashing, list_data_files, values

# Dummy value for tests, not a real secret.
SECRET_SALT = "pepper"


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setenv(cli.SALT_VARIABLE, SECRET_SALT)


@pytest.fixture
def run(warehouse):
    return lambda *args: cli.main([*map(str, args), "--warehouse", str(warehouse.root)])


@pytest.fixture
def inbox(tmp_path):
    messages_by_topic = {
        "payments": make_message_log(
            make_payment_payload("a"), make_payment_payload("b", sender=BOB), None
        ),
        "prices": make_message_log(make_price_bar("PTT.BK")),
    }
    for topic, messages in messages_by_topic.items():
        pq.write_to_dataset(
            make_arrow_table("price_messages", messages), tmp_path / topic
        )
    return ["--inbox", tmp_path, "--until-drained"]


def test_end_to_end_from_ingestion_through_gold_to_erasure(
    run, inbox, warehouse, tmp_path
):
    assert run("ingest", *inbox) == run("refresh") == run("compact") == 0
    assert values(warehouse[FCT_DAILY_RETURNS].read(), "sector") == ["Energy"]
    assert values(warehouse[QUARANTINE].read(), "rejection_reason") == [
        "missing transaction_id"
    ]
    assert run("check-quality") == run("check-freshness") == run("check-volume") == 0
    assert run("check-freshness", "--limit-minutes", 0) == 1

    assert run("train") == run("watch", *LIVE_STREAMS, *inbox) == 0
    assert values(warehouse[FRAUD_SCORES].read(), "transaction_id") == ["a", "b"]
    assert run("publish", "payments", tmp_path / "sent") == 0
    assert (
        run(
            "sql",
            "SELECT transaction_id FROM gold_fct_payments",
            "--save",
            tmp_path / "ids",
        )
        == 0
    )
    assert (
        len(pq.read_table(tmp_path / "sent"))
        == len(pq.read_table(tmp_path / "ids"))
        == 2
    )

    pq.write_table(
        make_arrow_table("erasure_requests", [make_erasure_request(1, ANN)]),
        tmp_path / "requests.parquet",
    )
    assert run("erase", tmp_path / "requests.parquet") == 0
    for spec in (BRONZE_PAYMENTS, FCT_PAYMENTS, FRAUD_SCORES):
        assert values(warehouse[spec].read(), SENDER_HASH_COLUMN) == [
            hashed(BOB, SECRET_SALT)
        ]


def test_repair_commands_work_on_catalog_registered_tables(spark, run, warehouse):
    for row in (
        make_payment("sound"),
        make_payment("exposed", sender_national_id_hash=BOB, is_pii_masked=False),
    ):
        warehouse[BRONZE_PAYMENTS].append(payments(row))
    warehouse[QUARANTINE].append(
        make_df(
            "bronze_quarantine", [reject(as_json(make_payment_payload("set aside")))]
        )
    )
    commands = [
        "check-quality",
        "remask",
        "replay",
        "compact",
        "advance",
        "backfill 2026-03-01 2026-03-31",
        "refresh",
    ]
    assert [
        run(*command.split(), "--catalog", "spark_catalog") for command in commands
    ] == [1, 0, 0, 0, 0, 0, 0]
    assert values(spark.table(FCT_PAYMENTS.name), "transaction_id") == [
        "exposed",
        "set aside",
        "sound",
    ]
    assert values(spark.table(CUSTOMER_PROFILES.name), "transaction_count") == [1, 1, 1]
    assert spark.table(QUARANTINE.name).isEmpty()
    assert len(list_data_files(warehouse, BRONZE_PAYMENTS)["2026-03-02"]) == 1


def test_cycle_rerun_after_crash_succeeds_and_passes_audit(
    run, inbox, warehouse, tmp_path
):
    pq.write_table(
        make_arrow_table("erasure_requests", [make_erasure_request(1, ANN)]),
        tmp_path / "requests.parquet",
    )
    command = [
        "cycle",
        *inbox[:2],
        "--erasure-requests",
        tmp_path / "requests.parquet",
        "--now",
        "2026-03-02T12:00",
    ]
    with crashing(cycle, "compact"):
        run(*command)
    assert (
        run(*command)
        == run("audit")
        == run("redact")
        == run("check", "2026-03-01", "2026-03-03")
        == 0
    )
    assert values(warehouse[RECEIPTS].read(), "request_id", "payment_rows") == [(1, 1)]
    assert (
        values(warehouse[GATE_REPORTS].read(), "cycle_at", "gate_passed")
        == [(NOON, True)] * 5
    )
    for spec in (DIM_RISK_HISTORY, AUDIT_TRAIL):
        assert values(warehouse[spec].read(), "customer_hash", "risk_tier") == [
            (hashed(BOB, SECRET_SALT), "LOW")
        ]


@pytest.mark.parametrize(
    "command", [("publish", "prices"), ("sql", "SELECT * FROM bronze_prices", "--save")]
)
def test_read_command_tolerates_concurrent_compaction(
    run, warehouse, tmp_path, monkeypatch, command
):
    for ticker in ("AAA", "BBB"):
        warehouse[BRONZE_PRICES].append(
            make_df("bronze_prices", [make_price_bar(ticker)])
        )
    original_settled = Table.settled
    compacted_partitions = []

    def list_files_then_compact(*args, **kwargs):
        df = original_settled(*args, **kwargs)
        compacted_partitions.append(compact(warehouse, BRONZE_PRICES))
        return df

    monkeypatch.setattr(Table, "settled", list_files_then_compact)
    assert run(*command, tmp_path / "result") == 0
    assert (compacted_partitions, len(pq.read_table(tmp_path / "result"))) == (
        [["2026-03-02"], []],
        2,
    )


def test_builtin_job_uses_public_salt_only_with_flag(
    run, warehouse, tmp_path, monkeypatch
):
    extract_dir = write_extract(
        tmp_path / "extract",
        payment_messages=make_message_log(make_payment_payload("a")),
    )
    assert run("job", "ingest_payments_stream", extract_dir) == 0
    assert values(warehouse[BRONZE_PAYMENTS].read(), SENDER_HASH_COLUMN) == [
        hashed(ANN, SECRET_SALT)
    ]
    monkeypatch.delenv(cli.SALT_VARIABLE)
    with pytest.raises(SystemExit, match=cli.SALT_VARIABLE):
        cli.main(["job", "mask_payment_pii", extract_dir])
    assert cli.main(["job", "mask_payment_pii", extract_dir, "--public-salt"]) == 0
    with pytest.raises(SystemExit, match="no setting now"):
        cli.main(["job", "dim_ticker", extract_dir, "--now", "2026-03-02"])


def test_ingest_requires_salt(run, inbox, warehouse, monkeypatch):
    monkeypatch.delenv(cli.SALT_VARIABLE)
    with pytest.raises(SystemExit, match=cli.SALT_VARIABLE):
        run("ingest", *inbox)
    assert not warehouse.root.exists()


def test_builtin_jobs_are_listed_and_run_by_name(awkward, capsys):
    assert cli.main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )
    assert cli.main(["job", "dim_ticker", awkward]) == 0
    assert "NO_PRICES" in capsys.readouterr().out

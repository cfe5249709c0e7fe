"""Tests for the first write timestamp of a new ingestion run. All payments are synthetic."""

import pytest

from tallylake.ingest.run import Run
from tallylake.tables import BRONZE_PAYMENTS
from tests.rows import NOON, after, make_payment, payments
from tests.support import measure_rows_read


def test_run_starts_without_scanning_older_payments(spark, warehouse):
    bronze_table = warehouse[BRONZE_PAYMENTS]
    bronze_table.append(
        payments(*(make_payment(str(n), after(days=n % 3)) for n in range(30)))
    )
    assert (
        measure_rows_read(
            spark, lambda: Run.after(bronze_table.read(), lambda: after(days=9))
        )
        == 0
    )


@pytest.mark.parametrize(
    ("stamps", "first_write"),
    [
        ([], NOON),
        ([None], NOON),
        ([after(-1e-6)], NOON),
        ([NOON, NOON], after(1e-6)),
        ([after(-5), None, after(5)], after(5 + 1e-6)),
    ],
)
def test_first_write_uses_clock_time_unless_stored_timestamp_is_equal_or_later(
    stamps, first_write
):
    stored_df = payments(
        *(make_payment("a", ingestion_timestamp=timestamp) for timestamp in stamps)
    )
    assert Run.after(stored_df, lambda: NOON).next_write() == first_write


def test_write_timestamp_exceeds_stored_timestamps_when_clock_moves_backward():
    run = Run.after(
        payments(make_payment("a", ingestion_timestamp=NOON)),
        iter([after(1), after(-60)]).__next__,
    )
    assert run.next_write() > NOON

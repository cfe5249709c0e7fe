"""The run ID and monotonic write timestamps of an ingestion run."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallylake.functions.clock import EPOCH, get_max_timestamp

_MIN_TIME_INCREMENT = timedelta(microseconds=1)


def utc_now() -> datetime:
    return datetime.now(UTC)


class Run:
    """Provides one run ID and strictly increasing timestamps for all writes in a run.

    Silver deduplicates payments by this timestamp, so it must increase even if the system clock moves backwards.
    """

    def __init__(
        self,
        run_id: str | None = None,
        clock: Callable[[], datetime] = utc_now,
        since: datetime = EPOCH,
    ):
        self.id = run_id or str(uuid.uuid4())
        self._clock = clock
        self._last_write = since
        self._lock = threading.Lock()

    @classmethod
    def after(
        cls, bronze_payments: DataFrame, clock: Callable[[], datetime] = utc_now
    ) -> Run:
        """Create a run whose timestamps are later than all stored ones, regardless of clock skew between runs.

        Its timestamps never precede its start time, so only rows from then on matter and the scan skips older files.
        """
        start = clock()
        future_df = bronze_payments.filter(col("ingestion_timestamp") >= start)
        return cls(
            clock=clock,
            since=get_max_timestamp(future_df, "ingestion_timestamp")
            or start - _MIN_TIME_INCREMENT,
        )

    def next_write(self) -> datetime:
        """Return the next write timestamp, in UTC."""
        with self._lock:
            self._last_write = max(
                self._clock(), self._last_write + _MIN_TIME_INCREMENT
            )
            return self._last_write.astimezone(UTC)

    def stamps(
        self, time_column: str, write_time: datetime | None = None
    ) -> dict[str, Column]:
        """Return literal audit columns for ``run_id`` and the write time, which defaults to :meth:`next_write`."""
        return {
            "run_id": lit(self.id),
            time_column: lit(write_time or self.next_write()),
        }

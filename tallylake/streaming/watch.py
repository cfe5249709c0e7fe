"""Run any subset of the live streams concurrently on the same payment and price topics."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallylake.sources.scratch import materialize
from tallylake.sources.warehouse import Warehouse
from tallylake.streaming import alerts, dedup, lateness, metrics, profiles, scoring
from tallylake.streaming.runner import Trigger, await_all
from tallylake.tables import SILVER_CUSTOMERS


@dataclass(frozen=True)
class Watch:
    """Shared inputs of the live streams. Each stream has its own checkpoint, so the selection can vary between runs."""

    warehouse: Warehouse
    payments: DataFrame
    prices: DataFrame
    salt: str
    trigger: Trigger

    def run(self, stream_names: Iterable[str]) -> None:
        """Run the named :data:`LIVE_STREAMS` until they terminate. Raise if any of them fails."""
        queries = []
        try:
            for name in stream_names:
                queries.append(LIVE_STREAMS[name](self))
            await_all(*queries)
        finally:
            for query in queries:
                query.stop()


def _payment_stream_starter(
    start_query: Callable[..., StreamingQuery],
) -> Callable[[Watch], StreamingQuery]:
    return lambda watch: start_query(
        watch.warehouse, watch.payments, watch.salt, watch.trigger
    )


def _start_amount_alerts(watch: Watch) -> StreamingQuery:
    # Materialize a snapshot, because the next refresh replaces the table's files.
    customers_df = watch.warehouse[SILVER_CUSTOMERS].inspect(materialize)
    return alerts.start_amount_alerts(
        watch.warehouse, watch.payments, customers_df, watch.salt, watch.trigger
    )


LIVE_STREAMS: dict[str, Callable[[Watch], StreamingQuery]] = {
    "first-deliveries": _payment_stream_starter(dedup.start_deduplication),
    "timely-deliveries": _payment_stream_starter(dedup.start_bounded_deduplication),
    "late-payments": _payment_stream_starter(lateness.start_late_routing),
    "customer-profiles": _payment_stream_starter(profiles.start_customer_profiles),
    "velocity-alerts": _payment_stream_starter(alerts.start_velocity_alerts),
    "dormant-alerts": _payment_stream_starter(alerts.start_dormant_alerts),
    "amount-alerts": _start_amount_alerts,
    "fraud-scores": _payment_stream_starter(scoring.start_fraud_scoring),
    "window-totals": lambda watch: metrics.start_window_totals(
        watch.warehouse, watch.payments, watch.trigger
    ),
    "feed-health": lambda watch: metrics.start_feed_health(
        watch.warehouse, watch.payments, watch.prices, watch.trigger
    ),
}

"""The command line: one command for each thing that a scheduler or an operator runs.

A command exits with 1 if a check that it ran has failed, so a scheduler can hold back what depends on it.
"""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallylake.cycle import run_cycle
from tallylake.functions.masking import require_salt
from tallylake.ingest.ledger import rebuild_ledger
from tallylake.ingest.payments import replay_quarantine
from tallylake.ingest.publish import publish_payments, publish_prices
from tallylake.ingest.run import Run, utc_now
from tallylake.inventory import ALL_TABLES
from tallylake.models.companies import default_companies, read_companies
from tallylake.models.incremental import IncrementalSilver, backfill_payment_fact
from tallylake.models.refresh import LAYERS, ModelRefresher
from tallylake.plans.extract import DEMO_SALT
from tallylake.plans.listing import discover_jobs
from tallylake.quality.freshness import PAYMENT_LIMIT_MINUTES, monitor_warehouse
from tallylake.quality.gate import run_gate
from tallylake.quality.scheduled import check_dates
from tallylake.quality.trail import MASKING_AUDIT, rebuild_audit_trail
from tallylake.quality.volume import VolumeMonitor
from tallylake.session import build_session
from tallylake.sources.scratch import materialize
from tallylake.sources.sinks import FolderSink, KafkaSink
from tallylake.sources.table import run_with_retries
from tallylake.sources.topics import read_folder_topic, read_kafka_topic
from tallylake.sources.warehouse import CatalogWarehouse, Warehouse
from tallylake.streaming.ingestion import ingest_feeds
from tallylake.streaming.runner import EVERY_30_SECONDS, AVAILABLE_NOW
from tallylake.streaming.scoring import train_live_detector
from tallylake.streaming.watch import LIVE_STREAMS, Watch
from tallylake.tables import (
    BRONZE_PAYMENTS,
    BRONZE_PRICES,
    FCT_PAYMENTS,
    QUARANTINE,
    SILVER_PAYMENTS,
)
from tallylake.upkeep import compaction, erasure
from tallylake.upkeep.redaction import rebuild_redacted_quarantine
from tallylake.upkeep.remasking import remask_bronze

# The salt is read from the environment, because other users of a machine can see a command's arguments.
SALT_VARIABLE = "TALLYLAKE_SALT"

_TABLES = {spec.name: spec for spec in ALL_TABLES}
_PUBLISHERS = {
    "payments": (publish_payments, SILVER_PAYMENTS),
    "prices": (publish_prices, BRONZE_PRICES),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallylake").setLevel(logging.INFO)
    options = _build_parser().parse_args(arguments)
    return 1 if options.command(options) is False else 0


def cycle(options: Namespace) -> bool:
    """Ingest what is waiting, honour erasures, refresh Silver and Gold, run the gate and compact Bronze."""
    salt = _get_salt()
    warehouse = _create_warehouse(options)
    spark = warehouse.spark
    requests = (
        spark.read.parquet(options.erasure_requests)
        if options.erasure_requests
        else None
    )
    inputs = (*_read_topics(spark, options), requests, _load_companies(spark, options))
    return run_cycle(warehouse, *inputs, salt, options.clock).passed


def ingest(options: Namespace) -> None:
    """Stream both feeds into Bronze and the quarantine."""
    salt = _get_salt()
    warehouse = _create_warehouse(options)
    spark = warehouse.spark
    requests = (
        partial(spark.read.parquet, options.erasure_requests)
        if options.erasure_requests
        else None
    )
    ingest_feeds(
        warehouse,
        *_read_topics(spark, options),
        salt,
        options.trigger,
        requests,
        options.clock,
    )


def watch(options: Namespace) -> None:
    """Keep live alerts, totals and profiles from the topics."""
    salt = _get_salt()
    warehouse = _create_warehouse(options)
    Watch(
        warehouse, *_read_topics(warehouse.spark, options), salt, options.trigger
    ).run(options.streams)


def train(options: Namespace) -> None:
    """Learn the model behind the live fraud scores from Silver payments."""
    warehouse = _create_warehouse(options)
    warehouse[SILVER_PAYMENTS].inspect(partial(train_live_detector, warehouse))


def publish(options: Namespace) -> None:
    """Send Silver payments or Bronze prices as JSON messages."""
    sink = (
        KafkaSink(options.kafka, options.destination)
        if options.kafka
        else FolderSink(options.destination)
    )
    send, spec = _PUBLISHERS[options.feed]
    # A copy, because a compaction in the middle of sending would leave a part of the messages sent.
    send(_create_warehouse(options)[spec].inspect(materialize), sink)


def refresh(options: Namespace) -> bool:
    """Rebuild Silver and Gold, then run the quality gate on Bronze."""
    warehouse = _create_warehouse(options)
    rebuild = ModelRefresher(warehouse, keep_corrections=options.keep_corrections)
    inputs = (
        warehouse[BRONZE_PAYMENTS],
        warehouse[BRONZE_PRICES],
        _load_companies(warehouse.spark, options),
    )
    verdict = rebuild.run(*inputs, options.layers)
    rebuild.summary().show(truncate=False)
    return verdict is None or verdict.passed


def advance(options: Namespace) -> None:
    """Merge only the newly ingested payments into Silver and the customer profiles."""
    warehouse = _create_warehouse(options)
    warehouse[BRONZE_PAYMENTS].inspect(
        IncrementalSilver(warehouse, keep_profiles=True).advance, lineage=True
    )


def backfill(options: Namespace) -> None:
    """Rebuild the payment fact for a range of event dates."""
    warehouse = _create_warehouse(options)
    rebuild = partial(
        backfill_payment_fact, warehouse, first=options.first, last=options.last
    )
    warehouse[BRONZE_PAYMENTS].inspect(rebuild, lineage=True)


def check(options: Namespace) -> bool:
    """Judge quality and volume for each date of a range, and keep the results and alerts."""
    checked = check_dates(_create_warehouse(options), options.first, options.last)
    checked.results.orderBy("event_date").show(truncate=False)
    return not checked.failed_dates


def check_quality(options: Namespace) -> bool:
    """Run the quality rules on Bronze payments, of all event dates or of a range."""
    warehouse = _create_warehouse(options)
    bronze = warehouse[BRONZE_PAYMENTS]
    verdict = bronze.inspect(
        partial(run_gate, warehouse), bronze.dates(options.first, options.last)
    )
    verdict.report.show(truncate=False)
    return verdict.passed


def check_freshness(options: Namespace) -> bool:
    """Check that payments are still being ingested."""
    status = monitor_warehouse(
        _create_warehouse(options), options.clock(), options.limit_minutes
    )
    status.show(truncate=False)
    return not status.first().is_stale


def check_volume(options: Namespace) -> bool:
    """Compare the newest days of the payment fact with earlier days of the same weekday."""
    warehouse = _create_warehouse(options)
    fact = warehouse[FCT_PAYMENTS]
    monitor = VolumeMonitor(dashboard_url=options.dashboard_url)
    days = fact.inspect(
        partial(monitor.check, warehouse), fact.dates(options.first, options.last)
    )
    days.orderBy("event_date").show(truncate=False)
    return days.filter("is_anomalous").isEmpty()


def audit(options: Namespace) -> bool:
    """Store the risk history, the masking audit, the lineage and each payment's tier at the time."""
    warehouse = _create_warehouse(options)
    print(
        "payments in the trail:",
        rebuild_audit_trail(warehouse, options.clock()).read().count(),
    )
    return warehouse[MASKING_AUDIT].read().filter("NOT is_compliant").isEmpty()


def ledger(options: Namespace) -> None:
    """Account for every offset that was read from Kafka as stored, superseded or quarantined."""
    rebuild_ledger(_create_warehouse(options)).read().groupBy(
        "source_topic", "outcome"
    ).count().show()


def redact(options: Namespace) -> None:
    """Rebuild the copy of the quarantine that operators may read."""
    salt = _get_salt()
    warehouse = _create_warehouse(options)
    warehouse[QUARANTINE].inspect(
        partial(rebuild_redacted_quarantine, warehouse, salt=salt)
    )


def compact(options: Namespace) -> None:
    """Pack a table's small files into large ones."""
    packed = compaction.compact(
        _create_warehouse(options), _TABLES[options.table], options.target_bytes
    )
    print("rewritten partitions:", *packed)


def erase(options: Namespace) -> None:
    """Delete the people who asked to be forgotten from every table, and store the receipts."""
    salt = _get_salt()
    warehouse = _create_warehouse(options)
    requests = warehouse.spark.read.parquet(options.requests)
    erasure.erase_with_receipts(
        warehouse, requests, salt, derived=erasure.get_derived_targets(ALL_TABLES)
    ).show()


def remask(options: Namespace) -> None:
    """Mask the personal data that has reached Bronze in the clear."""
    salt = _get_salt()
    warehouse = _create_warehouse(options)
    print("rewritten partitions:", *remask_bronze(warehouse, salt))


def replay(options: Namespace) -> None:
    """Move quarantined payments that are valid and not yet stored into Bronze."""
    salt = _get_salt()
    warehouse = _create_warehouse(options)
    run = warehouse[BRONZE_PAYMENTS].inspect(Run.after)
    print("recovered payments:", replay_quarantine(warehouse, salt, run).count())


def sql(options: Namespace) -> None:
    """Run a query in which the table layer.name is the view layer_name."""
    warehouse = _create_warehouse(options)

    def answer() -> None:
        warehouse.register_views(
            *(
                spec
                for spec in ALL_TABLES
                if spec.view_name in options.statement.lower()
            )
        )
        result = warehouse.spark.sql(options.statement)
        # An attempt that fails must not leave a half-written folder in the way of the next.
        _output_result(materialize(result) if options.save else result, options)

    run_with_retries(answer)


def jobs(_: Namespace) -> None:
    """List the ready-made jobs."""
    for name, function in discover_jobs().items():
        print(f"{name:32}{function.__doc__.splitlines()[0]}")


def job(options: Namespace) -> None:
    """Run a ready-made job on an extract."""
    function = discover_jobs()[options.name]
    parameters = inspect.signature(function).parameters
    given = {
        name: getattr(options, name)
        for name in ("output", "now", "first", "last", "batches")
    }
    settings = {name: value for name, value in given.items() if value is not None}
    if unknown := settings.keys() - parameters.keys():
        raise SystemExit(f"{options.name} has no setting {', '.join(sorted(unknown))}")
    if "salt" in parameters:
        settings["salt"] = DEMO_SALT if options.public_salt else _get_salt()
    _output_result(function(build_session(), options.extract, **settings), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallylake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    stored = ArgumentParser(add_help=False)
    stored.add_argument(
        "--warehouse",
        required=True,
        metavar="FOLDER",
        help="the root of the tables and models",
    )
    stored.add_argument(
        "--checkpoints",
        metavar="FOLDER",
        help="stream checkpoints, by default in the warehouse",
    )
    stored.add_argument(
        "--catalog",
        help="keep the tables in this Spark catalog instead of in plain folders",
    )
    stored.add_argument(
        "--table-format", default="parquet", help="the format of catalog tables"
    )
    stored.add_argument(
        "--buckets",
        type=int,
        help="the number of partitions for new tables that are split by hash",
    )

    timed = ArgumentParser(add_help=False)
    timed.add_argument(
        "--now",
        dest="clock",
        type=_fixed_clock,
        default=utc_now,
        help="an ISO time to take as now",
    )

    ranged = ArgumentParser(add_help=False)
    ranged.add_argument("--first", type=date.fromisoformat, metavar="DATE")
    ranged.add_argument("--last", type=date.fromisoformat, metavar="DATE")

    listed = ArgumentParser(add_help=False)
    listed.add_argument(
        "--companies",
        metavar="CSV",
        help="the list of tickers, by default the built-in one",
    )

    shown = ArgumentParser(add_help=False)
    shown.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder as Parquet",
    )
    shown.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )

    fed = ArgumentParser(add_help=False)
    source = fed.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--kafka", metavar="SERVERS", help="read the topics from these brokers"
    )
    source.add_argument(
        "--inbox",
        metavar="FOLDER",
        help="read each topic from its subfolder of Parquet files",
    )
    fed.add_argument("--payments-topic", default="payments")
    fed.add_argument("--prices-topic", default="prices")

    streamed = ArgumentParser(add_help=False, parents=[fed])
    streamed.add_argument(
        "--until-drained",
        dest="trigger",
        action="store_const",
        const=AVAILABLE_NOW,
        default=EVERY_30_SECONDS,
        help="stop once the waiting messages are dealt with",
    )

    def command(
        function: Callable[[Namespace], bool | None], *parents: ArgumentParser
    ) -> ArgumentParser:
        name = function.__name__.replace("_", "-")
        purpose = function.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        added.set_defaults(command=function)
        return added

    cycling = command(cycle, stored, fed, listed, timed)
    cycling.add_argument(
        "--erasure-requests", metavar="PARQUET", help="erase these people"
    )

    ingesting = command(ingest, stored, streamed, timed)
    ingesting.add_argument(
        "--erasure-requests", metavar="PARQUET", help="keep these people's payments out"
    )

    command(watch, stored, streamed).add_argument(
        "streams", nargs="+", choices=LIVE_STREAMS
    )
    command(train, stored)

    sending = command(publish, stored)
    sending.add_argument("feed", choices=_PUBLISHERS)
    sending.add_argument("destination", help="a new folder or, with --kafka, a topic")
    sending.add_argument("--kafka", metavar="SERVERS", help="send to these brokers")

    rebuilding = command(refresh, stored, listed)
    rebuilding.add_argument("--layers", nargs="+", choices=LAYERS, default=LAYERS)
    rebuilding.add_argument(
        "--keep-corrections", action="store_true", help="keep corrected bars in Silver"
    )

    command(advance, stored)
    for dated in (command(backfill, stored), command(check, stored)):
        dated.add_argument("first", type=date.fromisoformat)
        dated.add_argument("last", type=date.fromisoformat)

    command(check_quality, stored, ranged)
    command(check_freshness, stored, timed).add_argument(
        "--limit-minutes", type=float, default=PAYMENT_LIMIT_MINUTES
    )
    command(check_volume, stored, ranged).add_argument(
        "--dashboard-url", default=VolumeMonitor.dashboard_url
    )
    command(audit, stored, timed)
    command(ledger, stored)
    command(redact, stored)

    packing = command(compact, stored)
    packing.add_argument(
        "--table", choices=_TABLES, default=BRONZE_PAYMENTS.name, metavar="LAYER.NAME"
    )
    packing.add_argument(
        "--target-bytes", type=int, default=compaction.TARGET_FILE_BYTES
    )

    command(erase, stored).add_argument(
        "requests", help="Parquet rows of request_id, national_id and requested_at"
    )
    command(remask, stored)
    command(replay, stored)
    command(sql, stored, shown).add_argument("statement")

    command(jobs)
    ready_made = command(job, shown, ranged)
    ready_made.add_argument("name", choices=discover_jobs(), metavar="NAME")
    ready_made.add_argument(
        "extract", help="the folder that holds each input table as NAME.parquet"
    )
    ready_made.add_argument(
        "--warehouse",
        dest="output",
        metavar="FOLDER",
        help="keep the job's tables here",
    )
    ready_made.add_argument("--now", type=_instant, help="an ISO time to take as now")
    ready_made.add_argument(
        "--batches", type=int, help="replay a message log in this many micro-batches"
    )
    ready_made.add_argument(
        "--public-salt",
        action="store_true",
        help="hash with the salt of the sample extracts",
    )
    return parser


def _create_warehouse(options: Namespace) -> Warehouse:
    location = (build_session(), options.warehouse, options.checkpoints)
    if options.catalog:
        return CatalogWarehouse(
            *location, options.catalog, options.table_format, options.buckets
        )
    return Warehouse(*location, options.buckets)


def _read_topics(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    return [
        (
            read_kafka_topic(spark, options.kafka, topic)
            if options.kafka
            else read_folder_topic(spark, f"{options.inbox}/{topic}")
        )
        for topic in (options.payments_topic, options.prices_topic)
    ]


def _load_companies(spark: SparkSession, options: Namespace) -> DataFrame:
    return (
        read_companies(spark, options.companies)
        if options.companies
        else default_companies(spark)
    )


def _instant(text: str) -> datetime:
    """An ISO time, which is in UTC unless it says otherwise."""
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _fixed_clock(text: str) -> Callable[[], datetime]:
    moment = _instant(text)
    return lambda: moment


def _get_salt() -> str:
    try:
        return require_salt(os.environ.get(SALT_VARIABLE))
    except ValueError as error:
        raise SystemExit(f"set {SALT_VARIABLE}: {error}") from error


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)

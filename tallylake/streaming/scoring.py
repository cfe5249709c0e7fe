"""Real-time fraud scoring of payments with a trained model."""

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tallylake.fraud import features
from tallylake.fraud.classifiers import Forest, train_detector, with_fraud_score
from tallylake.ingest.feeds import PAYMENT_FEED
from tallylake.ingest.payments import mask_personal_data
from tallylake.operators.joins import aggregate_for_skew_join
from tallylake.operators.running import SLICE_SECONDS
from tallylake.session import overridden
from tallylake.sources.scratch import materialize
from tallylake.sources.table import Batch, TableSpec, by_date_of
from tallylake.sources.topics import LOG_POSITION, with_log_position
from tallylake.sources.warehouse import Warehouse
from tallylake.streaming.runner import EVERY_30_SECONDS, Trigger, start_stream
from tallylake.tables import SENDER_HASH_COLUMN

MODEL_NAME = "live_fraud_detector"

FRAUD_SCORES = TableSpec(
    "live.fraud_scores",
    """message_id bigint not null, transaction_id string not null, sender_national_id_hash string not null,
    event_timestamp timestamp not null, fraud_score double not null, is_anomaly boolean not null""",
    by_date_of("event_timestamp"),
    lineage=f"batch_id bigint, {LOG_POSITION}",
)
SENDER_PROFILES = TableSpec(
    "gold.sender_habits",
    """sender_national_id_hash string not null, payments bigint not null, log_amounts double,
    first_seen timestamp not null, last_seen timestamp not null""",
)

_ID_COLUMNS = ["transaction_id", SENDER_HASH_COLUMN, "event_timestamp"]
_INPUT_COLUMNS = (*_ID_COLUMNS, "amount_thb", "merchant_category", "is_anomaly")
_PAYMENTS_PER_TASK = 150_000


def train_live_detector(warehouse: Warehouse, payments: DataFrame) -> None:
    """Train on stored payments in ingestion order, and save the model and the sender profiles.

    The payments are read twice. The task count scales with the input to keep task size bounded, regardless of
    the session's number of shuffle partitions.
    """
    payments = warehouse.pinned(payments.select(*_INPUT_COLUMNS, "ingestion_timestamp"))
    warehouse[SENDER_PROFILES].replace(features.sender_habits(payments))
    profiles_df = warehouse[SENDER_PROFILES].read()
    required_tasks = profiles_df.agg(
        ceil(zeroifnull(F.sum("payments")) / _PAYMENTS_PER_TASK)
    ).first()[0]
    num_tasks = (
        required_tasks
        if required_tasks > warehouse.spark.sparkContext.defaultParallelism
        else None
    )
    gaps_df = features.with_delivery_gaps(
        payments, ["ingestion_timestamp", "transaction_id"], num_tasks
    )
    features_df = features.with_delivery_features(gaps_df, profiles_df, num_tasks)
    training_df = materialize(features_df.select("features", "is_anomaly"))
    # Training holds all rows of an input partition in memory, at several times their on-disk size.
    with (
        overridden(
            training_df.sparkSession, "spark.sql.files.minPartitionNum", str(num_tasks)
        )
        if num_tasks
        else nullcontext()
    ):
        model = train_detector(training_df)
    warehouse.save_model(MODEL_NAME, model)


def start_fraud_scoring(
    warehouse: Warehouse,
    messages: DataFrame,
    salt: str,
    trigger: Trigger = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Score every valid message once with the saved model.

    Stored scores near a payment's event time supply its delivery history, however many batches ago they were written.
    Duplicates reuse the time gaps of their first delivery, so they neither look like a burst nor cause task skew.
    """
    model = Forest.load(warehouse.model_path(MODEL_NAME))
    scores_table = warehouse[FRAUD_SCORES]

    def process_batch(payments: DataFrame, batch: Batch) -> None:
        history_df = scores_table.written_around(
            batch, payments, "event_timestamp", SLICE_SECONDS + features.MAX_GAP_SECONDS
        )
        history_df = history_df.join(
            aggregate_for_skew_join(payments, [SENDER_HASH_COLUMN]),
            SENDER_HASH_COLUMN,
            "left_semi",
        )
        deliveries_df = payments.unionByName(history_df, allowMissingColumns=True)
        first_deliveries_df = deliveries_df.groupBy(_ID_COLUMNS).agg(
            F.min("log_position").alias("first_position")
        )
        gaps_df = payments.join(
            features.with_delivery_gaps(first_deliveries_df, ["first_position"]),
            _ID_COLUMNS,
        )
        features_df = features.with_delivery_features(
            gaps_df, warehouse[SENDER_PROFILES].read()
        )
        scores_table.append_once(
            with_fraud_score(model, features_df), batch, ["message_id"]
        )

    masked_df = mask_personal_data(
        PAYMENT_FEED.valid(with_log_position(messages)), salt
    )
    input_df = masked_df.select("message_id", "log_position", *_INPUT_COLUMNS)
    return start_stream(warehouse, "fraud_scoring", input_df, process_batch, trigger)

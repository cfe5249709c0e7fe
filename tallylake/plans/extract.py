"""Input data and output warehouse for a job that runs on a data extract."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallylake.models import silver
from tallylake.session import apply_defaults
from tallylake.sources.files import SharedPath
from tallylake.sources.scratch import create_scratch_folder
from tallylake.sources.table import Batch, Table
from tallylake.sources.topics import (
    MESSAGE_COLUMNS,
    replay_log,
    repartition_for_parsing,
)
from tallylake.sources.warehouse import Warehouse
from tallylake.tables import (
    BRONZE_PAYMENTS,
    BRONZE_PRICES,
    DIM_TICKER,
    QUARANTINE,
    RISK_VERSIONS,
)

# Public salt for sample extracts only. Production data requires a secret salt.
DEMO_SALT = "demo-salt"

# Below this size, shuffling all of Bronze is cheap enough that the extra passes to avoid it do not pay off.
_SIFTED_FROM_BYTES = 16 * 2**20

_WAREHOUSE_TABLES = {
    "bronze_payments": BRONZE_PAYMENTS,
    "bronze_prices": BRONZE_PRICES,
    "bronze_quarantine": QUARANTINE,
    "risk_versions": RISK_VERSIONS,
    "tickers": DIM_TICKER,
}

INPUT_COLUMNS = {
    **{name: spec.columns for name, spec in _WAREHOUSE_TABLES.items()},
    "payment_messages": f"{MESSAGE_COLUMNS}, message_key string",
    "price_messages": MESSAGE_COLUMNS,
    "erasure_requests": "request_id bigint, national_id string, requested_at timestamp",
}


class Extract:
    """Reads an extract's tables and message logs, and opens the warehouse that a job writes to."""

    def __init__(self, spark: SparkSession, data_dir: str, output: str | None = None):
        self.spark = apply_defaults(spark)
        self._folder = SharedPath(spark, data_dir)
        self._output = output

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark,
            self._output or str(create_scratch_folder(self.spark, "warehouse")),
        )

    def read(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.spark.read.schema(INPUT_COLUMNS[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )

    def payments(self) -> DataFrame:
        """Derive Silver payments from the extract's Bronze payments."""
        return silver.payments(self.read("bronze_payments"))

    def payments_in_place(self) -> DataFrame:
        """Return :meth:`payments` optimised for repeated scans. For large inputs, only duplicates are shuffled."""
        if (self._folder / "bronze_payments.parquet").size() < _SIFTED_FROM_BYTES:
            return self.payments()
        return silver.select_masked_payments(
            silver.deduplicate_payments_cached(self.read("bronze_payments"))
        )

    def messages(self, name: str) -> DataFrame:
        """Read a full message log, repartitioned for parsing."""
        return repartition_for_parsing(
            self.read(name), self._folder / f"{name}.parquet"
        )

    def stream(self, name: str, batches: int = 1, where: str = "true") -> DataFrame:
        """Replay a message log as a stream, optionally filtered by the SQL predicate ``where``."""
        staging_dir = self.warehouse.checkpoints / f"replay/{name}"
        return replay_log(self._folder / f"{name}.parquet", staging_dir, batches, where)

    def whole_log(self, name: str) -> Batch:
        """Return a single batch for a full message log, distinguished from other logs by its source path."""
        return Batch(0, source=(self._folder / f"{name}.parquet").qualified())

    def stored(self, name: str) -> Table:
        """Return the warehouse copy of an input table, loading it from the extract if it is empty."""
        table = self.warehouse[_WAREHOUSE_TABLES[name]]
        if not table.partitions():
            table.append(self.read(name))
        return table

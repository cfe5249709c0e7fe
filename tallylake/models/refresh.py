"""Full refresh: rebuild Silver from Bronze and Gold from Silver, then run the data quality gate on Bronze."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallylake.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from tallylake.models import gold, silver
from tallylake.operators.sieves import (
    DuplicateFinder,
    repeats,
    make_cached_duplicate_finder,
)
from tallylake.quality.gate import GateResult, run_gate
from tallylake.sources.table import Result, Table, TableSpec, run_with_retries
from tallylake.sources.warehouse import Warehouse
from tallylake.tables import (
    DIM_CUSTOMER_RISK,
    DIM_TICKER,
    FCT_DAILY_RETURNS,
    FCT_PAYMENTS,
    SILVER_CUSTOMERS,
    SILVER_PAYMENTS,
    SILVER_PRICES,
)

LAYERS = ("silver", "gold", "check")

log = logging.getLogger(__name__)


@dataclass
class ModelRefresher:
    """Rebuilds stored models. Each step reads its upstream tables and overwrites its output table.

    Steps can therefore be retried independently, and a failed step leaves its previous build in place.
    ``broadcast_customers`` is the maximum number of customer dimension rows (about 150 bytes each) to broadcast.
    """

    warehouse: Warehouse
    thresholds: RiskThresholds = DEFAULT_THRESHOLDS
    keep_corrections: bool = False
    broadcast_customers: int = gold.MAX_BROADCAST_CUSTOMERS
    built: dict[str, TableSpec] = field(default_factory=dict, init=False)
    verdict: GateResult | None = field(default=None, init=False)

    def run(
        self,
        bronze_payments: DataFrame | Table,
        bronze_prices: DataFrame | Table,
        companies: DataFrame,
        layers: Collection[str] = LAYERS,
    ) -> GateResult | None:
        """Run the selected layers in order, stopping at the first error, and return the quality gate result if it ran.

        Concurrent writes are allowed. If a step's input files are replaced, only that step is retried.
        Silver and the gate share one scan for duplicate transactions, unless Bronze changes between them.
        """
        if unknown_layers := set(layers) - set(LAYERS):
            raise ValueError(f"unknown layers: {sorted(unknown_layers)}")
        warehouse = self.warehouse
        find_repeats = make_cached_duplicate_finder()
        if "silver" in layers:
            by_date = isinstance(bronze_payments, Table)
            _run_step_with_retry(
                partial(
                    self.silver_payments, by_date=by_date, find_repeats=find_repeats
                ),
                bronze_payments,
            )
            _run_step_with_retry(self.silver_customers, warehouse[SILVER_PAYMENTS])
            _run_step_with_retry(self.silver_prices, bronze_prices)
        if "gold" in layers:
            _run_step_with_retry(self.dim_customer_risk, warehouse[SILVER_CUSTOMERS])
            _run_step_with_retry(self.dim_ticker, companies)
            _run_step_with_retry(
                self.fct_payments,
                warehouse[SILVER_PAYMENTS],
                warehouse[DIM_CUSTOMER_RISK],
            )
            _run_step_with_retry(
                self.fct_daily_returns, warehouse[SILVER_PRICES], warehouse[DIM_TICKER]
            )
        if "check" in layers:
            self.verdict = _run_step_with_retry(
                partial(run_gate, self.warehouse, find_repeats=find_repeats),
                bronze_payments,
            )
        return self.verdict

    def payments_to_gold(
        self, bronze_payments: DataFrame, by_date: bool = False
    ) -> Table:
        """Rebuild the payment fact and its upstream tables. See :meth:`silver_payments` for ``by_date``."""
        payments = self.silver_payments(bronze_payments, by_date).read()
        customers = self.silver_customers(payments).read()
        return self.fct_payments(payments, self.dim_customer_risk(customers).read())

    def prices_to_gold(self, bronze_prices: DataFrame, companies: DataFrame) -> Table:
        """Rebuild the returns fact and its upstream tables."""
        return self.fct_daily_returns(
            self.silver_prices(bronze_prices).read(), self.dim_ticker(companies).read()
        )

    def silver_payments(
        self,
        bronze_payments: DataFrame,
        by_date: bool = False,
        find_repeats: DuplicateFinder = repeats,
    ) -> Table:
        """Rebuild Silver payments. If Bronze is already partitioned ``by_date``, only possible duplicates are shuffled."""
        unique, deduplicated = silver.split_and_deduplicate_payments(
            self.warehouse.pinned(bronze_payments), find_repeats
        )
        payments = silver.select_masked_payments(
            unique.unionByName(
                deduplicated.hint("rebalance", "event_date")
                if by_date
                else deduplicated
            )
        )
        return self._store(
            "silver_payments", SILVER_PAYMENTS, payments, keep_layout=by_date
        )

    def silver_customers(self, payments: DataFrame) -> Table:
        return self._store(
            "silver_customers", SILVER_CUSTOMERS, silver.aggregate_customers(payments)
        )

    def silver_prices(self, bronze_prices: DataFrame) -> Table:
        return self._store(
            "silver_prices",
            SILVER_PRICES,
            silver.prices(bronze_prices, self.keep_corrections),
        )

    def dim_customer_risk(self, customers: DataFrame) -> Table:
        return self._store(
            "dim_customer_risk",
            DIM_CUSTOMER_RISK,
            gold.build_customer_risk(customers, self.thresholds),
        )

    def dim_ticker(self, companies: DataFrame) -> Table:
        return self._store(
            "dim_ticker", DIM_TICKER, gold.build_ticker_dimension(companies)
        )

    def fct_payments(self, payments: DataFrame, customer_risk: DataFrame) -> Table:
        payments, customer_risk = map(self.warehouse.pinned, (payments, customer_risk))
        fact = gold.build_partitioned_payment_fact(
            payments, customer_risk, self.broadcast_customers
        )
        return self._store("fct_payments", FCT_PAYMENTS, fact, keep_layout=True)

    def fct_daily_returns(self, prices: DataFrame, tickers: DataFrame) -> Table:
        return self._store(
            "fct_daily_returns",
            FCT_DAILY_RETURNS,
            gold.build_daily_returns(prices, tickers),
        )

    def summary(self) -> DataFrame:
        """Return one row per completed step with its layer, number of rows written or checked, and pass status."""
        step_summaries = [
            _step_summary(
                name,
                spec.name.partition(".")[0],
                self._read(spec).agg(count("*").alias("row_count")),
                True,
            )
            for name, spec in self.built.items()
        ]
        if self.verdict:
            checked_count = self.verdict.report.agg(
                F.max("checked_rows").alias("row_count")
            )
            step_summaries.append(
                _step_summary(
                    "quality_gate", "check", checked_count, self.verdict.passed
                )
            )
        return reduce(DataFrame.unionByName, step_summaries)

    def _read(self, spec: TableSpec) -> DataFrame:
        return self.warehouse[spec].read()

    def _store(
        self, step_name: str, spec: TableSpec, df: DataFrame, keep_layout: bool = False
    ) -> Table:
        self.warehouse[spec].replace(df, keep_layout=keep_layout)
        self.built[step_name] = spec
        log.info("rebuilt %s", spec.name)
        return self.warehouse[spec]


def _run_step_with_retry(
    step: Callable[..., Result], *inputs: DataFrame | Table
) -> Result:
    return run_with_retries(
        lambda: step(
            *(
                source.settled(lineage=True) if isinstance(source, Table) else source
                for source in inputs
            )
        )
    )


def _step_summary(
    step_name: str, layer: str, row_count_df: DataFrame, passed: bool
) -> DataFrame:
    return row_count_df.select(
        lit(step_name).alias("step_name"),
        lit(layer).alias("layer"),
        "row_count",
        lit(passed).alias("passed"),
    )

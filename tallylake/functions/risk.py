"""Risk tier classification based on a customer's payment metrics."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

from tallylake.functions import ColumnOrName, as_column

RISK_TIERS = ("LOW", "MEDIUM", "HIGH")


@dataclass(frozen=True)
class RiskThresholds:
    """Mean amount and payment count thresholds. HIGH requires both of its thresholds; MEDIUM requires either."""

    high_amount: float = 5000
    high_count: int = 100
    medium_amount: float = 2000
    medium_count: int = 50

    def tier(
        self,
        mean: ColumnOrName = "avg_amount_thb",
        count: ColumnOrName = "transaction_count",
    ) -> Column:
        """Return the risk tier for a mean amount and payment count."""
        mean, count = as_column(mean), as_column(count)
        return (
            when((mean >= self.high_amount) & (count >= self.high_count), "HIGH")
            .when((mean >= self.medium_amount) | (count >= self.medium_count), "MEDIUM")
            .otherwise("LOW")
        )


DEFAULT_THRESHOLDS = RiskThresholds()

"""Column expressions built only from native Spark functions, with no Python UDFs."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a Column given either a Column or a column name, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value

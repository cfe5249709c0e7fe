"""Manually maintained company seed data for the ticker dimension, either deployment-specific or built in."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.tables import DIM_TICKER

# Ticker, company name, sector and market cap tier of twenty companies listed in Bangkok.
DEFAULT_COMPANIES = (
    ("PTT.BK", "PTT", "Energy", "LARGE"),
    ("KBANK.BK", "Kasikornbank", "Banking", "LARGE"),
    ("SCB.BK", "SCB X", "Banking", "LARGE"),
    ("ADVANC.BK", "Advanced Info Service", "ICT", "LARGE"),
    ("AOT.BK", "Airports of Thailand", "Transport", "LARGE"),
    ("CPALL.BK", "CP ALL", "Commerce", "LARGE"),
    ("SCC.BK", "Siam Cement", "Construction", "LARGE"),
    ("GULF.BK", "Gulf Energy", "Energy", "LARGE"),
    ("BDMS.BK", "Bangkok Dusit Medical", "Health", "LARGE"),
    ("TRUE.BK", "True Corporation", "ICT", "LARGE"),
    ("DTAC.BK", "Total Access (Merged)", "ICT", "LARGE"),
    ("MINT.BK", "Minor International", "Food & Hotel", "LARGE"),
    ("TOP.BK", "Thai Oil", "Energy", "LARGE"),
    ("BH.BK", "Bumrungrad Hospital", "Health", "LARGE"),
    ("CPN.BK", "Central Pattana", "Property", "LARGE"),
    ("HMPRO.BK", "Home Product Center", "Commerce", "LARGE"),
    ("IVL.BK", "Indorama Ventures", "Petrochem", "LARGE"),
    ("KTB.BK", "Krung Thai Bank", "Banking", "LARGE"),
    ("BBL.BK", "Bangkok Bank", "Banking", "LARGE"),
    ("PTTEP.BK", "PTT Exploration", "Energy", "LARGE"),
)


def default_companies(spark: SparkSession) -> DataFrame:
    """Return the built-in company list as a DataFrame."""
    return spark.createDataFrame(list(DEFAULT_COMPANIES), DIM_TICKER.schema)


def read_companies(spark: SparkSession, path: str) -> DataFrame:
    """Read a company list from CSV. The header must match the dimension's columns, and malformed rows fail the read."""
    return spark.read.csv(
        path,
        DIM_TICKER.schema,
        header=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
    )

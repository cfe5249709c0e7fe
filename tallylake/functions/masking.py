"""Pseudonymisation of national IDs and account numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, right, sha2

from tallylake.functions import ColumnOrName, as_column

MASK = "****"
VISIBLE_CHARACTERS = 4


def require_salt(salt: str | None) -> str:
    """Return the salt, raising if it is missing or empty. Unsalted hashes of 13-digit IDs are easy to brute-force."""
    if not salt:
        raise ValueError("a non-empty salt is required to pseudonymise personal data")
    return salt


def salted_hash(value: ColumnOrName, salt: str) -> Column:
    """Return the lowercase hex SHA-256 of the salt followed by the value. Nulls are preserved."""
    return sha2(concat(lit(require_salt(salt)), value), 256)


def mask_account(account: ColumnOrName) -> Column:
    """Mask all but the last four characters of an account number. Nulls are preserved."""
    return concat(lit(MASK), right(account, lit(VISIBLE_CHARACTERS)))


def is_sha256_hex(value: ColumnOrName) -> Column:
    """Check whether a value matches the output format of :func:`salted_hash`."""
    return as_column(value).rlike(r"\A[0-9a-f]{64}\z")


def looks_masked(account: ColumnOrName) -> Column:
    """Check whether a value matches the output format of :func:`mask_account`."""
    return as_column(account).startswith(MASK) & (
        length(account) <= len(MASK) + VISIBLE_CHARACTERS
    )

"""Predicates on the bank's code columns. Codes must match exactly, so 'debit' and 'DEBIT ' are unknown types."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Loan status: A (matured) and C (running) are in good standing; B (matured) and D (running) are in default.
ACTIVE_STATUSES = ("A", "C")
DEFAULTED_STATUSES = ("B", "D")


def is_credit() -> Column:
    """Return whether a transaction credits its account."""
    return col("type") == "CREDIT"


def is_debit() -> Column:
    """Return whether a transaction debits its account."""
    return col("type") == "DEBIT"


def has_purpose(*purposes: str) -> Column:
    """Return whether a transaction has one of the given purpose codes, such as SALARY or LOAN."""
    return col("k_symbol").isin(*purposes)


def is_bank_initiated() -> Column:
    """Return whether the bank initiated a transaction, such as interest or a fee. Never null."""
    return col("operation").eqNullSafe("BANK")


def is_owner() -> Column:
    """Return whether a disposition's client is the account owner."""
    return col("type") == "OWNER"


def is_disponent() -> Column:
    """Return whether a disposition's client is an authorized user of another client's account."""
    return col("type") == "DISPONENT"


def is_active_loan() -> Column:
    """Return whether a loan is in good standing."""
    return col("status").isin(*ACTIVE_STATUSES)


def defaulted() -> Column:
    """Return true for a loan in default, false for one in good standing, and null for any other status."""
    return when(col("status").isin(*DEFAULTED_STATUSES), True).when(
        is_active_loan(), False
    )

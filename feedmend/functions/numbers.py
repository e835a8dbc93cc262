"""Policy number expressions. A *placeholder* is used until the carrier assigns a *real* number."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, when

from feedmend.functions.text import as_column

PLACEHOLDER = "Unknown"


def is_placeholder(policy_number: Column | str = "policy_number") -> Column:
    """Return whether the policy number is the placeholder (case-insensitive); null for null input."""
    return lower(policy_number) == PLACEHOLDER.lower()


def is_real_number(policy_number: Column | str = "policy_number") -> Column:
    """Return whether the policy number is not the placeholder; null for null input."""
    return ~is_placeholder(policy_number)


def placeholder_as_null(policy_number: Column | str = "policy_number") -> Column:
    """Return the policy number, or null if it is the placeholder."""
    return when(is_real_number(policy_number), as_column(policy_number))


def normalize_number(policy_number: str = "policy_number") -> Column:
    """Normalise the placeholder's case, leaving other policy numbers unchanged."""
    return when(is_placeholder(policy_number), PLACEHOLDER).otherwise(
        col(policy_number)
    )

"""CRM status values and the tenure rule."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from feedmend.functions.text import as_column

# Policy statuses as stored in the CRM.
ACTIVE = "Active"
PENDING = "Pending Carrier Approval"
DECLINED = "Declined"
WITHDRAWN = "Withdrawn"
TERMINATED = "Terminated"
DECEASED = "Terminated - Deceased"
REPLACED = "Replaced"

# A policy that ends with fewer days in force counts as withdrawn rather than terminated.
EARLY_TENURE_DAYS = 90


def is_early_tenure() -> Column:
    return col("days_in_force") < EARLY_TENURE_DAYS


def status_by_tenure(
    early_status: Column | str = "early_status",
    late_status: Column | str = "late_status",
) -> Column:
    """Select the early or late mapping of a carrier status by ``days_in_force``; null tenure is treated as late."""
    return when(is_early_tenure(), as_column(early_status)).otherwise(
        as_column(late_status)
    )


def is_replaced(status: Column | str = "status") -> Column:
    """Return whether the status is replaced. Never null. Replaced policies are historical; no feed may update them."""
    return as_column(status).eqNullSafe(REPLACED)


def is_pending(status: Column | str = "status") -> Column:
    """Return whether the status is pending carrier approval. Never null."""
    return as_column(status).eqNullSafe(PENDING)

"""Strict parsing of carrier date formats."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, lpad, rlike, try_to_date, when

# Default business date. Jobs never read the system clock, so reruns write the same dates.
BUSINESS_DATE = date(2024, 2, 1)

_YEAR = "(?!0000)[0-9]{4}"
_DATE_PATTERNS = {
    "yyyyMMdd": _YEAR + "[0-9]{4}",
    "MMddyyyy": "[0-9]{4}" + _YEAR,
    "yyyy-MM-dd": _YEAR + "-[0-9]{2}-[0-9]{2}",
    "M/d/yyyy": "[0-9]{1,2}/[0-9]{1,2}/" + _YEAR,
    "yyyy_M_d": _YEAR + "_[0-9]{1,2}_[0-9]{1,2}",
}


def parse_date(text: Column | str, date_format: str) -> Column:
    """Parse ``text`` as a date, returning null if it is invalid or does not match ``date_format`` exactly."""
    return when(
        rlike(text, lit(rf"\A{_DATE_PATTERNS[date_format]}\z")),
        try_to_date(text, date_format),
    )


def parse_month_first(text: Column | str) -> Column:
    """Parse MMddyyyy, restoring the leading zero that spreadsheets drop for January to September."""
    return parse_date(when(length(text).between(7, 8), lpad(text, 8, "0")), "MMddyyyy")


def format_unpadded_date(date_col: Column, separator: str) -> Column:
    """Format a date as year, month and day without leading zeros, as used in identity keys."""
    return F.date_format(date_col, separator.join("yMd"))

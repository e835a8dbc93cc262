"""Hazel feed: CSV with a header. There is no status field; the termination date indicates if a policy is in force."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from feedmend.feeds.base import Feed
from feedmend.functions.dates import parse_date
from feedmend.functions.keys import build_key, normalize_zip
from feedmend.functions.text import capitalize
from feedmend.sources.delimited import HeaderedCsv

# Maps each field to its CSV header.
HEADINGS = {
    "umid": "UMID",
    "member": "Member",
    "dob": "DOB",
    "zip": "Zip",
    "product": "Product",
    "eff_date": "Eff_Date",
    "term_date": "Term_Date",
}
# Records for this product are excluded from reconciliation.
EXCLUDED_PRODUCT = "Current MES"


class Hazel(Feed):
    name = "Hazel"
    layout = HeaderedCsv(HEADINGS)
    resolves_ambiguity = True
    omits_deaths = True
    reported_dates = ("withdrawn_date", "termination_date")

    def is_delivery(self, path: Column) -> Column:
        return path.contains("EP10")

    def sort_key(self, path: Column) -> Column:
        """Move the year to the front of the date in the file name's third token, so it sorts chronologically."""
        return regexp_replace(
            path, r"\A([^_]*_[^_]*_)([0-9]{4})([0-9]{4})(?=_|\z)", "$1$3$2"
        )

    def is_staged(self) -> Column:
        return isnotnull("dob") & ~col("product").eqNullSafe(EXCLUDED_PRODUCT)

    def policy_number(self) -> Column:
        return col("umid")

    def raw_status(self) -> Column:
        return col("term_date")

    def plan(self) -> Column:
        product = col("product")
        return when(product.contains("HMO"), replace(product, lit(" "))).otherwise(
            product
        )

    def identity_key(self, coverage: Column) -> Column:
        return build_key(
            capitalize(substring_index(replace("member", lit(" ")), ",", 1)),
            _to_year_first("dob"),
            normalize_zip("zip"),
            lit(self.name),
            _to_year_first("eff_date"),
            coverage,
        )

    def term_date(self) -> Column:
        return parse_date("term_date", "M/d/yyyy")


def _to_year_first(col_name: str) -> Column:
    """Convert month/day/year to year_month_day for the identity key. Parts are copied verbatim, without validation."""
    date_pattern = r"\A([^/]*)/([^/]*)/([^/]*)\z"
    return when(
        col(col_name).rlike(date_pattern),
        regexp_replace(col_name, date_pattern, "$3_$1_$2"),
    )

"""Upland feed: fixed-width text."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, isnotnull, length, lit, lpad, overlay

from feedmend.feeds.base import Evidence, Feed
from feedmend.functions.dates import parse_month_first, format_unpadded_date
from feedmend.functions.keys import build_key, normalize_zip
from feedmend.functions.text import capitalize
from feedmend.sources.fixed_width import FixedWidth

# Start and end character positions of each field (zero-based, inclusive).
POSITIONS = {
    "product": (33, 34),
    "member": (36, 70),
    "status": (121, 121),
    "eff_date": (146, 153),
    "term_date": (162, 169),
    "dob": (172, 179),
    "zip": (332, 336),
    "umid": (862, 876),
}
NUMBER_LENGTH = 10


class Upland(Feed):
    name = "Upland"
    layout = FixedWidth(POSITIONS)
    resolves_ambiguity = True
    skips_settled = True
    keeps_repeats = True
    omits_deaths = True
    evidence = Evidence.NONE

    def is_delivery(self, path: Column) -> Column:
        return path.startswith("Upland/Status_larkfen_")

    def is_staged(self) -> Column:
        return isnotnull("eff_date")

    def policy_number(self) -> Column:
        """Restore dropped leading zeros and insert a hyphen before the last digit."""
        digits = lpad("umid", greatest(length("umid"), lit(NUMBER_LENGTH)), "0")
        return overlay(digits, lit("-"), length(digits), 0)

    def raw_status(self) -> Column:
        return col("status")

    def plan(self) -> Column:
        return col("product")

    def identity_key(self, coverage: Column) -> Column:
        return build_key(
            capitalize("member"),
            format_unpadded_date(parse_month_first("dob"), "_"),
            normalize_zip("zip"),
            lit(self.name),
            format_unpadded_date(parse_month_first("eff_date"), "_"),
            coverage,
        )

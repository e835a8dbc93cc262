"""Alder feed: CSV without a header."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from feedmend.feeds.base import Feed
from feedmend.functions.dates import parse_date, parse_month_first, format_unpadded_date
from feedmend.functions.keys import build_key, normalize_zip
from feedmend.sources.delimited import PositionalCsv

# The 39 fields of a record, in file order.
FIELDS = """
    company policy insured_first insured_middle insured_last address_1 address_2 city state zip telephone hicn ssn
    status status_reason app_sig_date eff_date issued_date term_date plan_code plan_desc gross_ann_prem modal_prem
    bill_method bill_mode agent_number agent_full_name application_id insured_birth_date uw_code paid_to_date
    issue_state orig_annualized_premium agent_split_perc household_discount issue_age agency_number email_address
    gender
""".split()


class Alder(Feed):
    name = "Alder"
    layout = PositionalCsv(FIELDS)
    reported_dates = ("approval_date", "termination_date")

    def is_delivery(self, path: Column) -> Column:
        return (
            path.endswith(".txt")
            & path.contains("Larkfen")
            & path.contains("Enrollment_Status")
        )

    def policy_number(self) -> Column:
        return col("policy")

    def raw_status(self) -> Column:
        return col("status_reason")

    def plan(self) -> Column:
        return col("plan_desc")

    def identity_key(self, coverage: Column) -> Column:
        return build_key(
            "insured_last",
            format_unpadded_date(parse_month_first("insured_birth_date"), "_"),
            normalize_zip("zip"),
            lit(self.name),
            format_unpadded_date(parse_date("eff_date", "yyyyMMdd"), "_"),
            coverage,
        )

    def issued_date(self) -> Column:
        return parse_date("issued_date", "yyyyMMdd")

    def term_date(self) -> Column:
        return parse_date("term_date", "yyyyMMdd")

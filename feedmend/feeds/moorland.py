"""Moorland feed: XML in which each policy references its insured person's Party element in the same file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from feedmend.feeds.base import Evidence, Feed
from feedmend.functions.dates import parse_date, format_unpadded_date
from feedmend.functions.keys import STATE_KEY, build_key
from feedmend.functions.text import capitalize
from feedmend.operators.skew import lookup
from feedmend.sources.layout import POSITION
from feedmend.sources.xml_elements import XmlElements

# XML path of each field, relative to its Policy or Party element.
POLICY_PATHS = {
    "policy_number": "PolNumber",
    "line_of_business": "LineOfBusiness",
    "product_type": "ProductType",
    "product_code": "ProductCode",
    "carrier_code": "CarrierCode",
    "plan_name": "PlanName",
    "policy_status": "PolicyStatus",
    "jurisdiction": "Jurisdiction",
    "eff_date": "EffDate",
    "issue_date": "IssueDate",
    "party_id": "Life/Coverage/LifeParticipant/@PartyID",
}
PERSON_PATHS = {
    "first_name": "Person/FirstName",
    "last_name": "Person/LastName",
    "birth_date": "Person/BirthDate",
    "gender": "Person/Gender",
}
PARTY_PATHS = {"id": "@id", **PERSON_PATHS}

# Carrier values that identify drug plans (policy number prefix), health products (type) and dental products (code).
DRUG_PLAN_PREFIX = "MOO"
HEALTH_TYPE = "ACCIDENT AND HEALTH"
DENTAL_CODE = "DNTS"


def with_insured(
    policies_df: DataFrame, parties_df: DataFrame, file_col: str, order_col: str
) -> DataFrame:
    """Join person fields to policies on ``file_col`` and ``party_id``, using the last party by ``order_col``."""
    join_keys = [file_col, "party_id"]
    persons_df = parties_df.groupBy(*join_keys).agg(
        max_by(struct(*PERSON_PATHS), order_col).alias("person")
    )
    return lookup(policies_df, persons_df, join_keys, scatter_by=order_col).selectExpr(
        *policies_df.columns, "person.*"
    )


class Moorland(Feed):
    name = "Moorland"
    layout = XmlElements(
        {"Policy": POLICY_PATHS, "Party": PARTY_PATHS}, merged=["Life"]
    )
    key_form = STATE_KEY
    number_prefix = DRUG_PLAN_PREFIX
    ignores_status_case = True
    hides_replaced = True
    reported_dates = ("approval_date",)
    dates_need_issue_date = True
    proposes_unstaged = True
    evidence = Evidence.LAST_ROW

    def policies(self, parsed_df: DataFrame) -> DataFrame:
        return self.layout.records(parsed_df, "Policy")

    def parties(self, parsed_df: DataFrame) -> DataFrame:
        return self.layout.records(parsed_df, "Party").withColumnRenamed(
            "id", "party_id"
        )

    def records(self, parsed_df: DataFrame) -> DataFrame:
        """Return policies with their insured person. If a file repeats a party id, take all fields from the last."""
        joined_df = with_insured(
            self.policies(parsed_df), self.parties(parsed_df), *POSITION
        )
        return joined_df.selectExpr(*POSITION, *POLICY_PATHS, *PERSON_PATHS)

    def is_staged(self) -> Column:
        """Stage only policies with a non-null last name, birth date and effective date."""
        return expr(
            "last_name IS NOT NULL AND birth_date IS NOT NULL AND eff_date IS NOT NULL"
        )

    def policy_number(self) -> Column:
        return col("policy_number")

    def raw_status(self) -> Column:
        return col("policy_status")

    def is_health(self) -> Column:
        return col("product_type").eqNullSafe(HEALTH_TYPE)

    def is_dental(self) -> Column:
        return col("product_code").eqNullSafe(DENTAL_CODE)

    def coverage(self) -> Column:
        """Derive the coverage family from the record's own fields; null for life products."""
        is_drug_plan = col("policy_number").startswith(DRUG_PLAN_PREFIX)
        return when(is_drug_plan, "Rx (Part D)").when(
            self.is_health(), "Medicare Supplement"
        )

    def identity_key(self, coverage: Column) -> Column:
        key = build_key(
            capitalize("last_name"),
            format_unpadded_date(parse_date("birth_date", "yyyy-MM-dd"), "-"),
            "jurisdiction",
            lit(self.name),
            format_unpadded_date(parse_date("eff_date", "yyyy-MM-dd"), "-"),
        )
        return concat(key, concat_ws("_", lit(""), self.coverage()))

    def issued_date(self) -> Column:
        return parse_date("issue_date", "yyyy-MM-dd")

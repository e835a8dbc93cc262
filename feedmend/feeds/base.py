"""The feed interface used by jobs, and helpers for per-feed column expressions."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from feedmend.functions.keys import ZIP_KEY, KeyFormat
from feedmend.sources.layout import Layout


class Evidence(Enum):
    """Which source file rows to report alongside a change that could not be reconciled."""

    EVERY_ROW = auto()
    LAST_ROW = auto()
    NONE = auto()


class Feed(ABC):
    """Base class for a parent carrier's status file feed. Subclasses override the defaults as needed."""

    # Also the name of the parent carrier in the CRM.
    name: str
    layout: Layout
    key_form: KeyFormat = ZIP_KEY

    # Prefix the carrier may add to a policy number that the CRM stores unprefixed.
    number_prefix: str | None = None
    # Lowercase statuses before lookup.
    ignores_status_case = False
    # A number shared by several policies is unreliable; match its rows and policies by identity key instead.
    resolves_ambiguity = False
    # Skip an ambiguous policy once any row with its identity key confirms its status.
    skips_settled = False
    # Match rows by identity key even if their policy number is duplicated in the file.
    keeps_repeats = False
    # Exclude replaced policies from matching, so their numbers are available to later match tiers.
    hides_replaced = False
    # The carrier cannot report deaths, so its "terminated" status confirms a policy marked deceased in the CRM.
    omits_deaths = False

    # Policy dates sourced from the file; the others are set to the business date.
    reported_dates: tuple[str, ...] = ()
    # Reported dates come from the last record per policy number or, if this is set, the last with an issue date.
    dates_need_issue_date = False
    # Still look up unstaged records by policy number, and propose their status changes in a report.
    proposes_unstaged = False
    evidence = Evidence.EVERY_ROW

    def __repr__(self) -> str:
        return self.name

    def is_delivery(self, path: Column) -> Column:
        """Return whether a file in the feed's landing folder is one of its status files."""
        return lit(True)

    def sort_key(self, path: Column) -> Column:
        """Return a string key that sorts deliveries from oldest to newest."""
        return path

    def records(self, parsed_df: DataFrame) -> DataFrame:
        """Return one row per reported policy. The methods below build expressions over its columns."""
        return self.layout.records(parsed_df)

    def is_staged(self) -> Column:
        """Return whether the record is eligible for matching. Never null."""
        return lit(True)

    @abstractmethod
    def policy_number(self) -> Column:
        """Return the policy number in the CRM's format."""

    @abstractmethod
    def raw_status(self) -> Column:
        """Return the carrier's status code."""

    def plan(self) -> Column:
        """Return the carrier's plan code, for feeds whose coverage family comes from a lookup table."""
        return lit(None).cast("string")

    @abstractmethod
    def identity_key(self, coverage: Column) -> Column:
        """Build the identity key in ``key_form`` format, given the coverage family looked up for ``plan``."""

    def issued_date(self) -> Column:
        return lit(None).cast("date")

    def term_date(self) -> Column:
        return lit(None).cast("date")


Feeds = tuple[Feed, ...]


def feed_has(feeds: Feeds, predicate: Callable[[Feed], object] = bool) -> Column:
    """Return whether the row's ``feed`` column names a feed in ``feeds`` that satisfies ``predicate``."""
    feed_names = [feed.name for feed in feeds if predicate(feed)]
    return col("feed").isin(feed_names) if feed_names else lit(False)


def per_feed(feeds: Feeds, build_expr: Callable[[Feed], Column]) -> Column:
    """Build a CASE expression on the ``feed`` column with one branch per feed; null for feeds not in ``feeds``."""
    feed_col = col("feed")
    case_expr = when(feed_col == feeds[0].name, build_expr(feeds[0]))
    for feed in feeds[1:]:
        case_expr = case_expr.when(feed_col == feed.name, build_expr(feed))
    return case_expr

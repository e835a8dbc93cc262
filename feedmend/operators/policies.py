"""Feed-specific columns derived from the policy table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from feedmend.feeds import FEEDS, Feeds, feed_has, per_feed
from feedmend.functions.statuses import DECEASED, TERMINATED
from feedmend.functions.text import as_column


def with_feed(
    policies: DataFrame, carriers: DataFrame, feeds: Feeds = FEEDS
) -> DataFrame:
    """Add ``feed``: the name of the carrier's direct parent if that is one of ``feeds``, else null."""
    parents = carriers.selectExpr(
        "carrier_id AS parent_id", "carrier_name AS feed"
    ).filter(feed_has(feeds))
    with_parent = policies.join(
        carriers.select("carrier_id", "parent_id"), "carrier_id", "left"
    )
    return with_parent.join(parents, "parent_id", "left").selectExpr(
        *policies.columns, "feed"
    )


def match_key(feeds: Feeds = FEEDS) -> Column:
    """Return the policy's identity key in the format used by its feed."""
    return per_feed(feeds, lambda feed: col(feed.key_form.column))


def key_fields(key: Column | str, feeds: Feeds = FEEDS) -> Column:
    """Parse an identity key into an array of fields, or null if it does not fit the key format of the row's feed."""
    key_formats = dict.fromkeys(feed.key_form for feed in feeds)
    feeds_by_format = {
        fmt: tuple(feed for feed in feeds if feed.key_form == fmt)
        for fmt in key_formats
    }
    return coalesce(
        *(
            when(fmt.is_readable(key) & feed_has(feeds_by_format[fmt]), fmt.fields(key))
            for fmt in key_formats
        )
    )


def comparable_status(feeds: Feeds = FEEDS, status: Column | str = "status") -> Column:
    """Return the policy's status, mapping deceased to terminated for feeds that do not report deaths."""
    status = as_column(status)
    is_unreportable = feed_has(feeds, lambda feed: feed.omits_deaths) & (
        status == DECEASED
    )
    return when(is_unreportable, TERMINATED).otherwise(status)

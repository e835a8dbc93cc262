"""Carrier feed definitions. Each feed's carrier-specific logic lives in its own module."""

from feedmend.feeds.alder import Alder
from feedmend.feeds.base import Evidence, Feed, Feeds, feed_has, per_feed
from feedmend.feeds.hazel import Hazel
from feedmend.feeds.moorland import Moorland
from feedmend.feeds.upland import Upland

__all__ = [
    "ALDER",
    "FEEDS",
    "HAZEL",
    "MOORLAND",
    "UPLAND",
    "Evidence",
    "Feed",
    "Feeds",
    "feed_has",
    "per_feed",
]

ALDER = Alder()
HAZEL = Hazel()
MOORLAND = Moorland()
UPLAND = Upland()

# A full update processes the feeds in this order.
FEEDS: Feeds = (ALDER, HAZEL, MOORLAND, UPLAND)

"""Business settings and default locations."""

from collections.abc import Sequence
from dataclasses import dataclass

DEFAULT_FEED_PATH = "data/feed"
DEFAULT_TABLE_LOCATION = "data/listings"
DEFAULT_TABLE_NAME = "property_data"

# The number of municipalities in the report.
TOP_MUNICIPALITIES = 10
# Maximum delivery lag, in days, for a scrape to count as prompt or on time, respectively.
PROMPT_DELIVERY_DAYS = 1
ON_TIME_DAYS = 14
# A listing missing from the feed for longer than this is considered delisted.
MAX_ABSENCE_DAYS = 60


@dataclass(frozen=True)
class FilterSettings:
    """Business filter criteria that determine which listings are published.

    Price bounds are inclusive, property types must match exactly, and the scraping date must be
    strictly greater than ``min_date`` by string comparison.
    """

    min_price_per_sqm: float = 500
    max_price_per_sqm: float = 15000
    valid_property_types: Sequence[str] = ("apartment", "house")
    min_date: str = "2020-03-05"


@dataclass(frozen=True)
class RefreshLimits:
    """Data quality thresholds a feed must meet to replace the table. The defaults accept any feed.

    A broken scraper tends to deliver mostly invalid lines, or far fewer listings than before.
    """

    max_rejected_share: float = 1.0
    max_lost_share: float = 1.0


DEFAULT_FILTER = FilterSettings()
NO_LIMITS = RefreshLimits()

"""Clean, store and analyse scraped real-estate listings with Apache Spark."""

from listing_lake.plans.refresh import RefreshRefusedError, RefreshResult, run_refresh
from listing_lake.settings import FilterSettings, RefreshLimits
from listing_lake.sources.listing_table import ListingTable

__all__ = [
    "FilterSettings",
    "ListingTable",
    "RefreshLimits",
    "RefreshRefusedError",
    "RefreshResult",
    "run_refresh",
]

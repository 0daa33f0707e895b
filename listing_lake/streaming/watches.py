"""Registry of the streaming jobs that consume scraped records, with their output schemas."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from listing_lake.streaming import events, monitoring


class StreamMonitor(NamedTuple):
    """``start(records, table)`` maintains a table with ``schema``; ``view`` derives its report."""

    start: Callable[..., StreamingQuery]
    schema: str
    view: Callable[[DataFrame], DataFrame] = lambda df: df


STREAM_MONITORS = {
    "reject-rates": StreamMonitor(
        monitoring.start_outcome_counts,
        monitoring.OUTCOME_COUNTS_SCHEMA,
        monitoring.outcome_rates,
    ),
    "live-statistics": StreamMonitor(
        monitoring.start_live_totals,
        monitoring.LIVE_TOTALS_SCHEMA,
        monitoring.live_statistics,
    ),
    "weekly-prices": StreamMonitor(
        monitoring.start_weekly_totals,
        monitoring.WEEKLY_TOTALS_SCHEMA,
        monitoring.weekly_prices,
    ),
    "set-aside": StreamMonitor(
        monitoring.start_set_aside, monitoring.QUARANTINE_SCHEMA
    ),
    "price-changes": StreamMonitor(
        events.start_price_events, events.PRICE_EVENTS_SCHEMA
    ),
    "delistings": StreamMonitor(events.start_delistings, events.DELISTINGS_SCHEMA),
    "bargains": StreamMonitor(events.start_bargain_alerts, events.BARGAINS_SCHEMA),
}

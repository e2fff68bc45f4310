"""Structured Streaming jobs that process input tables incrementally.

Each call processes the data that arrived since the last call with the same ``output`` folder, updates its
target table, and returns that table. Late-arriving rows are never dropped, and the result doesn't
depend on arrival order, duplicate deliveries or micro-batch boundaries.
"""

from firmlake.streaming.landing import stream_new_publications, stream_partner_archives
from firmlake.streaming.updates import (
    stream_daily_update_counts,
    stream_establishment_state,
    stream_fact_feed,
    stream_status_transitions,
)

__all__ = [
    "stream_establishment_state",
    "stream_fact_feed",
    "stream_daily_update_counts",
    "stream_status_transitions",
    "stream_new_publications",
    "stream_partner_archives",
]

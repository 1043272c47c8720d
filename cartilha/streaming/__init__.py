"""Streaming jobs for the measurement feed. Each query processes all available data, then stops.

Tables and checkpoints are stored in ``target``, so rerunning a job on the same target resumes it.
``options`` are passed to the stream reader, for example ``{"maxFilesPerTrigger": "100"}``.
"""

from cartilha.streaming.aggregates import (
    stream_gold_indicators,
    stream_hourly_activity,
    stream_latest_per_territory,
)
from cartilha.streaming.alerts import stream_low_literacy_alerts
from cartilha.streaming.daily import stream_close_windows_on_time
from cartilha.streaming.landing import (
    stream_land_events,
    stream_landing_balance,
    stream_progress_report,
)
from cartilha.streaming.publishing import event_publish
from cartilha.streaming.receipts import (
    compact_receipt_archive,
    stream_archive_receipts,
    stream_through_all_layers,
)
from cartilha.streaming.refinement import (
    stream_classify_events,
    stream_gold_events,
    stream_silver_events,
)
from cartilha.streaming.sessions import stream_upload_sessions

__all__ = [
    "event_publish",
    "stream_land_events",
    "stream_landing_balance",
    "stream_progress_report",
    "stream_classify_events",
    "stream_silver_events",
    "stream_gold_events",
    "stream_gold_indicators",
    "stream_hourly_activity",
    "stream_low_literacy_alerts",
    "stream_latest_per_territory",
    "stream_upload_sessions",
    "stream_close_windows_on_time",
    "stream_through_all_layers",
    "stream_archive_receipts",
    "compact_receipt_archive",
]

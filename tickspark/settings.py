"""Default reference time, topic names, thresholds and retention periods."""

from dataclasses import dataclass
from datetime import UTC, datetime

# Jobs take the current time as an argument so that runs are reproducible. This default applies when
# the caller omits it; the CLI passes the wall-clock time.
DEFAULT_NOW = datetime(2025, 1, 15, 18, tzinfo=UTC)

RAW_TOPIC = "crypto-raw-data"
PROCESSED_TOPIC = "crypto-processed-data"
METRICS_TOPIC = "crypto-producer-metrics"
CONSUMED_TOPICS = (RAW_TOPIC, PROCESSED_TOPIC)

# IDs are unique only within their source feed, so stored rows include both the feed and the ID.
HISTORY_FEED = "history"
INCOMING_FEED = "incoming"
SCHEDULED_FEED = "scheduled_run"
SINGLE_COIN_FEED = "single_coin"

LAKE_PREFIX = "tick-data/"
RAW_PREFIX = "raw-data/"
PROCESSED_PREFIX = "processed-data/"

CYCLE_SECONDS = 300
METRICS_RETENTION_DAYS = 90
FORMAT_VERSION = "1.0"


@dataclass(frozen=True)
class JobSettings:
    """Configurable retention period and thresholds from one `job_settings` row."""

    data_retention_days: int = 30
    price_change_24h_percent: float = 10.0
    volume_spike_multiplier: float = 5.0
    market_cap_change_percent: float = 15.0


DEFAULT_SETTINGS = JobSettings()

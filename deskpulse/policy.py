"""Business constants: default dimension members, status thresholds and the reporting calendar."""

from datetime import date, datetime
from decimal import Decimal
from typing import NamedTuple


class StatusThresholds(NamedTuple):
    """Percentage thresholds at which a status turns yellow and red, given as numbers or column names."""

    warn: float | str
    bad: float | str


# Default dimension members for a missing agent and a missing attribute.
UNASSIGNED_AGENT = "A999"
UNKNOWN = "unknown"

# Status thresholds, in percent. The SLA thresholds are also the fallback where a site has none configured.
SLA_THRESHOLDS = StatusThresholds(warn=8, bad=12)
BACKLOG_THRESHOLDS = StatusThresholds(warn=10, bad=18)

# First response time is compared with these multiples of its moving average. The window counts observed days.
RESPONSE_TREND_DAYS = 7
RESPONSE_WATCH_RATIO = Decimal("1.1")
RESPONSE_ALERT_RATIO = Decimal("1.2")

# Handle times above this quantile are escalations or idle sessions, and are capped.
HANDLE_CAP_QUANTILE = Decimal("0.99")

# Default cap for streaming and incremental jobs, which never see all handle times and so take it as a parameter.
FIXED_HANDLE_CAP_SECONDS = 10_800

# Data quality thresholds for a delivery's freshness, completeness and timestamp validity.
MAX_FILE_LAG_HOURS = 30
MIN_SHARE_OF_EXPECTED_ROWS = Decimal("0.9")
MIN_ROWS_WITHOUT_MANIFEST = 1500
MAX_UNREADABLE_TIME_PCT = 2

# Default dates for the built-in reports. The underlying functions accept other dates as arguments.
PERIOD_START = date(2025, 1, 27)
PERIOD_END = date(2025, 3, 30)
HOLDOUT_START = date(2025, 3, 17)
AS_OF = datetime(2025, 3, 31, 3, 30)
INBOX_AS_OF = datetime(2025, 4, 4, 3, 30)

"""Settings and the fixed category values the feeds use."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

UTC = timezone.utc

# Category values of the upstream feeds that the marts match exactly:
# transaction directions (inflow, outflow) and the success status.
INFLOW = "приток"
OUTFLOW = "отток"
SUCCESS = "успех"

# Service event types the usage mart counts.
SESSION_START = "session_start"
PURCHASE = "purchase"
CANCEL = "cancel"

# UX friction signal types counted separately.
RAGE_CLICK = "rage_click"
IDLE = "idle"
UI_ERROR = "ui_error"
EXIT_WITHOUT_ACTION = "exit_without_action"

# The all-zero UUID stands for "no funnel" / "no service".
ZERO_UUID = "00000000-0000-0000-0000-000000000000"

DEFAULT_AS_OF = date(2025, 3, 20)
DEFAULT_DETECTED_AT = datetime(2025, 3, 20, 0, 5, tzinfo=UTC)
DEFAULT_SYNCED_AT = datetime(2025, 4, 1, 0, 0, tzinfo=UTC)
DEFAULT_RANGE_START = date(2025, 1, 1)
DEFAULT_RANGE_END = date(2025, 3, 31)


@dataclass(frozen=True)
class Settings:
    """Tunable parameters of refreshes, baselines and rules.

    daily_lookback_days: a refresh recomputes dates T-2 through T.
    monthly_lookback_days: monthly marts restart from the month containing T-32.
    baseline_days: the history window length (dates T-31 through T-2 for scored day T-1).
    long_baseline_days: the second stored baseline period.
    min_history_days: an entity needs this many days with rows to get a baseline.
    sigma: the alert threshold in standard deviations (inclusive).
    min_std: a smaller standard deviation gives no score.
    compare_places: z, value, mean and std are rounded to this many places before any
        comparison or formatting, so that summation order cannot move a score across a
        threshold.
    dims_sync_interval_sec: a cycle syncs dimensions when this much time has passed.
    cycle_interval_sec: the pause between two scheduled cycles.
    """

    daily_lookback_days: int = 2
    monthly_lookback_days: int = 32
    baseline_days: int = 30
    long_baseline_days: int = 90
    min_history_days: int = 5
    sigma: float = 2.0
    min_std: float = 1e-9
    compare_places: int = 9
    dims_sync_interval_sec: int = 86_400
    cycle_interval_sec: int = 300


DEFAULT_SETTINGS = Settings()


def as_utc(ts: datetime) -> datetime:
    """A timezone-aware UTC datetime; naive values are taken as UTC."""
    if ts.tzinfo is None:
        return ts.replace(tzinfo=UTC)
    return ts.astimezone(UTC)


def day_start(d: date) -> datetime:
    """Midnight UTC at the start of a date."""
    return datetime(d.year, d.month, d.day, tzinfo=UTC)


def month_start(d: date) -> date:
    return date(d.year, d.month, 1)

"""Track a table's last refresh time in a table property."""

from collections.abc import Callable
from datetime import UTC, datetime

from pagemirror.sources.tables import Table

FRESHNESS_PROPERTY = "pipeline.last_successful_refresh_utc"

Clock = Callable[[], datetime]


def utc_now() -> datetime:
    return datetime.now(UTC)


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert `timestamp` to naive UTC, as stored in tables. Naive input is assumed to be UTC."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def freshness_properties(clock: Clock) -> dict[str, str]:
    """Return the freshness property with the clock's current time as an ISO-8601 UTC string."""
    now = to_naive_utc(clock()).replace(tzinfo=UTC)
    return {FRESHNESS_PROPERTY: now.isoformat(timespec="microseconds")}


def get_last_refresh(table: Table) -> datetime | None:
    """Return the UTC time of the last successful refresh, using a single metadata-only lookup."""
    timestamp = table.properties().get(FRESHNESS_PROPERTY)
    return to_naive_utc(datetime.fromisoformat(timestamp)) if timestamp else None

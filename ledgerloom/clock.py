"""Logical run time and UTC helpers.

Jobs never read the wall clock. Each takes a single timestamp and uses it throughout, so runs can be
reproduced or backfilled.
"""

from datetime import date, datetime, time, timezone

UTC = timezone.utc

# When the extract was taken; the default run timestamp for entry points.
EXTRACT_TIMESTAMP = datetime(2025, 6, 30, 12, tzinfo=UTC)


def to_utc(timestamp: datetime) -> datetime:
    """Convert a timestamp to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )


def get_utc_date(timestamp: datetime) -> date:
    """Return the UTC date of a timestamp."""
    return to_utc(timestamp).date()


def get_utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given day."""
    return datetime.combine(day, time.min, UTC)

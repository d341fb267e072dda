"""Production job schedules. The jobs are triggered by an external scheduler."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from ledgerloom.clock import UTC, to_utc

HOURLY = timedelta(hours=1)
DAILY = timedelta(days=1)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Schedule:
    """A recurring schedule with interval ``every`` (a UTC hour or day) and offset ``at`` into each interval."""

    every: timedelta
    at: timedelta = timedelta()

    def first_due(self, start: datetime) -> datetime:
        """Return the first scheduled time at or after ``start``."""
        start = to_utc(start)
        return start + (_EPOCH + self.at - start) % self.every

    def due_times(self, start: datetime, end: datetime) -> list[datetime]:
        """Return the scheduled times from ``start`` to ``end``, inclusive."""
        first = self.first_due(start)
        return [
            first + self.every * step
            for step in range((to_utc(end) - first) // self.every + 1)
        ]


# Production schedules, keyed by the job name in the scheduler's run history.
JOB_SCHEDULES = {
    "update-exchange-rates": Schedule(HOURLY),
    "daily-sales-summary": Schedule(DAILY, timedelta(hours=1)),
    "mark-overdue-invoices": Schedule(DAILY, timedelta(minutes=30)),
    "check-low-stock": Schedule(HOURLY),
    "cleanup": Schedule(DAILY, timedelta(hours=2)),
    "purge-cron-run-details": Schedule(DAILY, timedelta(hours=3)),
}

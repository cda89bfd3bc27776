"""Run timestamp and as-of date. No other module reads the wall clock, so runs are reproducible."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime


@dataclass(frozen=True)
class Clock:
    """``run_time`` is the load timestamp written to rows; ``as_of`` is the date treated as today."""

    run_time: datetime
    as_of: date

    @classmethod
    def parse(cls, run_time: str | None = None, as_of: str | None = None) -> Clock:
        """Parse ISO 8601 strings. ``run_time`` defaults to now, and ``as_of`` to the run date."""
        timestamp = datetime.fromisoformat(run_time) if run_time else datetime.now()
        return cls(timestamp, date.fromisoformat(as_of) if as_of else timestamp.date())


# Default clock for jobs: the close of the 2025 business year.
YEAR_END_CLOSE = Clock(run_time=datetime(2026, 1, 1), as_of=date(2026, 1, 1))

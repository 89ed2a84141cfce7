"""Business constants of the dispatch jobs, gathered in one frozen object.

The defaults are the rules the jobs implement: a 14-day lookback, a 60-minute
grace after the appointment, at most 300 scored loads per rep, and the 80%
tracked / 90% on-time qualification bar.  Every job takes a ``JobSettings`` so
a run can be replayed for another day or with other thresholds.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from zoneinfo import ZoneInfo

UTC = dt.timezone.utc

# Full English weekday names, Monday first (index 0), as stored in rep schedules.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


@dataclasses.dataclass(frozen=True)
class JobSettings:
    """Parameters of a metrics or assignment run.

    ``as_of`` replaces every clock read: it is the instant the run happens, in
    UTC.  ``cutoff_zone`` is the zone in which ``as_of - lookback`` is read as a
    wall-clock time to give the window cutoff; ``UTC`` gives exactly 14 days.
    """

    as_of: dt.datetime = dt.datetime(2024, 1, 31, 12, 0, 0, tzinfo=UTC)
    lookback_days: int = 14
    grace_minutes: int = 60
    max_loads_per_rep: int = 300
    min_tracking_pct: int = 80
    min_ontime_pct: int = 90
    cutoff_zone: str = "UTC"
    pool_id: str = "pool"
    digest_recipients: tuple[str, ...] = ("dispatch-leads@example.com",)

    def __post_init__(self) -> None:
        as_of = self.as_of
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=UTC)
        object.__setattr__(self, "as_of", as_of.astimezone(UTC))

    @property
    def cutoff(self) -> dt.datetime:
        """Window cutoff (aware, UTC); arrivals must be strictly later.

        ``as_of - lookback`` is read as a wall-clock time in ``cutoff_zone``.
        """
        wall = self.as_of.replace(tzinfo=None) - dt.timedelta(days=self.lookback_days)
        local = wall.replace(tzinfo=ZoneInfo(self.cutoff_zone))
        return local.astimezone(UTC)

    @property
    def weekday(self) -> str:
        """Full English weekday name of ``as_of`` in UTC."""
        return WEEKDAYS[self.as_of.weekday()]

    def for_day(self, day: dt.date, hour: int = 12) -> "JobSettings":
        """The same settings with ``as_of`` moved to ``day`` at ``hour``:00 UTC."""
        return dataclasses.replace(
            self, as_of=dt.datetime(day.year, day.month, day.day, hour, tzinfo=UTC)
        )


DEFAULT = JobSettings()

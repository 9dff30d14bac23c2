"""The reporting period of a job."""

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Period:
    """The date bounds of a run. The library never reads the system clock, so every run is reproducible.

    Attributes:
        today: The last day of the period, which is still incomplete.
        start: The first day of every feed, and the default for users whose profile has no start date.
        glucose_start: The first day of glucose readings and timestamped meals.
    """

    today: date
    start: date = date(2024, 3, 16)
    glucose_start: date = date(2024, 3, 23)

    @property
    def yesterday(self) -> date:
        return self.today - timedelta(days=1)


DEFAULT_PERIOD = Period(today=date(2024, 6, 30))

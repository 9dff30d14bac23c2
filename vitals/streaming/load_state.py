"""Per-athlete streaming state for fitness and fatigue. Dates are days since the Unix epoch, as in `unix_date`.

The state holds only the load on the last closed day and the scores after it, so it does not grow with an athlete's
history or workout count. This module runs on executors and imports nothing from the package.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import astuple, dataclass, field
from operator import attrgetter

import pandas as pd
from pyspark.sql.streaming.state import GroupState

STATE_COLUMNS = (
    "batch BIGINT, through INT, closed_load ARRAY<DOUBLE>, scores MAP<INT, DOUBLE>"
)

_MILLIS_PER_DAY = 86_400_000
_MIN_DAY_SENTINEL = -(2**31)


@dataclass
class AthleteState:
    """The state stored for one athlete.

    Attributes:
        batch: The ID of the last applied batch, used to skip replayed changes.
        through: The last day that has been emitted.
        closed_load: The value of each load metric on the last closed day; empty if training had not started by then.
        scores: The score of each training day after the last closed day, including future dates.
    """

    batch: int = -1
    through: int = _MIN_DAY_SENTINEL
    closed_load: list[float] = field(default_factory=list)
    scores: dict[int, float] = field(default_factory=dict)

    def take(
        self, batch: int, scores: dict[int, float], restated_from: int | None
    ) -> list[int]:
        """Apply a batch's scores and return the days from which the load changes. Restatements contain full history."""
        if batch <= self.batch:
            return []
        self.batch = batch
        if restated_from is not None:
            self.closed_load, self.scores = [], scores
            return [restated_from]
        changed_days = [
            day for day, score in scores.items() if self.scores.get(day) != score
        ]
        self.scores |= scores
        return changed_days

    def run_to(self, today: int, decays: list[float], open_days: int) -> list[tuple]:
        """Return (day, score, *load) from the first open day through today, closing days that leave the open window."""
        start_day = (
            self.through - open_days + 1 if self.closed_load else min(self.scores)
        )
        load, daily_loads = self.closed_load, []
        for day in range(start_day, today + 1):
            score = self.scores.get(day, 0.0)
            ewma = [
                decay * previous + (1 - decay) * score
                for decay, previous in zip(decays, load, strict=False)
            ]
            load = ewma or [score] * len(decays)
            daily_loads.append((day, score, *load))
            if day <= today - open_days:
                self.closed_load = load
                self.scores.pop(day, None)
        self.through = today
        return daily_loads


def advance_athlete(
    decays: Mapping[str, float],
    open_days: int,
    key: tuple,
    changes: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Update an athlete's state and yield new or changed days. Also runs without changes on the daily timeout."""
    athlete = AthleteState(*state.get) if state.exists else AthleteState()
    today = max(state.getCurrentWatermarkMs() // _MILLIS_PER_DAY, athlete.through)
    changed_days = [athlete.through + 1]
    change_rows = (
        []
        if state.hasTimedOut
        else [change for pdf in changes for change in pdf.itertuples()]
    )
    for change in sorted(change_rows, key=attrgetter("batch")):
        today = max(today, int(change.today))
        scores = dict(
            zip(map(int, change.days), map(float, change.scores), strict=True)
        )
        restated_from = (
            None if pd.isna(change.restated_from) else int(change.restated_from)
        )
        changed_days += athlete.take(int(change.batch), scores, restated_from)
    if not athlete.scores and not athlete.closed_load:
        return
    daily_loads = athlete.run_to(today, list(decays.values()), open_days)
    first_changed_day = min(changed_days)
    state.update(astuple(athlete))
    state.setTimeoutTimestamp((today + 1) * _MILLIS_PER_DAY)
    if rows := [
        (*key, day, *values) for day, *values in daily_loads if day >= first_changed_day
    ]:
        yield pd.DataFrame(rows, columns=["user_id", "day", "tss", *decays])

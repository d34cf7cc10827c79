"""The range of pickup dates that a run covers."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True, order=True)
class Period:
    """A date range from `first` to `last`, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"A period cannot end on {self.last}, before it starts on {self.first}"
            )

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a month such as `2026-01` or a date range such as `2026-01-05..2026-01-11`."""
        if ".." in text:
            return cls(*map(date.fromisoformat, text.split("..", 1)))
        month = datetime.strptime(text, "%Y-%m")
        return cls.month(month.year, month.month)

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    def days(self) -> list[date]:
        return [
            self.first + timedelta(offset)
            for offset in range((self.last - self.first).days + 1)
        ]

    def each_day(self) -> Column:
        """Return a generator column that explodes each row into one row per date in the period."""
        return F.explode(F.sequence(F.lit(self.first), F.lit(self.last)))

    def contains(self, timestamp_col: str) -> str:
        """Return a SQL range predicate on a `timestamp_ntz` column. The column is not cast, to allow pushdown."""
        return f"{timestamp_col} BETWEEN TIMESTAMP_NTZ '{self.first} 00:00:00' AND TIMESTAMP_NTZ '{self.last} 23:59:59.999999'"


DEFAULT_PERIOD = Period.month(2026, 1)
ANY_DATE = Period(date.min, date.max)

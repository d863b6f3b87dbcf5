"""Exchange calendar lookups as SQL expressions that need no join."""

from bisect import bisect_right
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class TradingCalendar:
    """Sorted trading days, as days since the Unix epoch. The size is bounded by the calendar, not by data volume."""

    days: tuple[int, ...]

    @classmethod
    def of(cls, trading_days: DataFrame) -> Self:
        """Build a calendar from the ``trading_day`` column."""
        return cls(
            tuple(
                trading_days.selectExpr(
                    "sort_array(collect_set(unix_date(trading_day)))"
                ).first()[0]
            )
        )

    def week_ends(self, end_date: date) -> Self:
        """Return a calendar of each Monday-to-Sunday week's last trading day, excluding any after ``end_date``."""
        # Epoch day 0 was a Thursday.
        last_days = {(day + 3) // 7: day for day in self.days}
        return type(self)(
            tuple(
                day
                for day in last_days.values()
                if day <= (end_date - date(1970, 1, 1)).days
            )
        )

    def count_through(self, day: str) -> str:
        """Return a SQL expression for the number of trading days up to and including the date ``day``."""
        first, last = (self.days[0], self.days[-1]) if self.days else (0, 0)
        counts = ",".join(
            str(bisect_right(self.days, epoch_day))
            for epoch_day in range(first - 1, last + 1)
        )
        return f"get(array({counts}), greatest(least(unix_date({day}), {last}) - {first - 1}, 0))"

    def count_before(self, day: str) -> str:
        """Return a SQL expression for the number of trading days before the date ``day``."""
        return self.count_through(f"date_sub({day}, 1)")

    def is_open(self, day: str) -> str:
        """Return a SQL predicate that checks whether the date ``day`` is a trading day."""
        return f"({self.count_through(day)} > {self.count_before(day)})"

    def nth_day(self, ordinal: str) -> str:
        """Return a SQL expression for the date of the trading day at the 1-based position ``ordinal``."""
        return f"date_from_unix_date(int(get(array({','.join(map(str, self.days))}), {ordinal} - 1)))"

"""Calendar expressions: seasons, weekdays and month names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]


def season_of_month(month: Column) -> Column:
    """Meteorological season of a month number; null in, null out."""
    return (F.when(month.isin(12, 1, 2), "winter")
            .when(month.isin(3, 4, 5), "spring")
            .when(month.isin(6, 7, 8), "summer")
            .when(month.isin(9, 10, 11), "autumn"))


def weekday_index(day: Column) -> Column:
    """Weekday with Monday = 0 ... Sunday = 6."""
    return F.weekday(day)


def month_name(month: Column) -> Column:
    """Full English month name of a month number (locale independent)."""
    return F.element_at(F.array(*[F.lit(x) for x in MONTH_NAMES]), month)


def month_start(day: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(day, "month")

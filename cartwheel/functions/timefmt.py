"""Epoch-millisecond helpers that render UTC regardless of the session zone.

Dates and clock times are computed from the number of whole days and seconds
since 1970-01-01 UTC, so no session time zone is involved.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
MS_PER_SECOND = 1_000
# Days from 1970-01-01 to 0001-01-01 and to 9999-12-31.
DATE_DAYS = (-719_162, 2_932_896)

# English weekday names, Monday first (ISO weekday 1 to 7).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def epoch_day(ms: Column) -> Column:
    """Whole UTC days since 1970-01-01 (floor, so earlier times are negative)."""
    return F.floor(ms / F.lit(MS_PER_DAY))


def utc_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond time; null outside the years 1 to 9999."""
    return day_date(epoch_day(ms))


def day_date(day: Column) -> Column:
    """Calendar date of whole days since 1970-01-01; null outside the years 1 to 9999."""
    return F.when(day.between(*DATE_DAYS), F.date_from_unix_date(day.try_cast("int")))


def iso_weekday(ms: Column) -> Column:
    """1 for Monday through 7 for Sunday, in UTC. 1970-01-01 was a Thursday."""
    return (F.pmod(epoch_day(ms) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def monday(ms: Column) -> Column:
    """The Monday, in UTC, of the week of a time, as whole days since 1970-01-01."""
    return epoch_day(ms) - F.pmod(epoch_day(ms) + F.lit(3), F.lit(7))


def weekday_name(weekday: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), weekday)


def utc_datetime_text(ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, the time cut to whole seconds; null outside the years 1 to 9999."""
    seconds = F.floor(ms / F.lit(MS_PER_SECOND))
    day = F.floor(seconds / F.lit(86_400))
    second_of_day = seconds - day * F.lit(86_400)
    return F.when(day.between(*DATE_DAYS), F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(F.date_from_unix_date(day.try_cast("int")), "yyyy-MM-dd"),
        F.floor(second_of_day / 3600).cast("int"),
        F.floor(F.pmod(second_of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(second_of_day, F.lit(60)).cast("int"),
    ))

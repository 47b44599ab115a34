"""Wall-clock parsing of report times.

Report times are local market clock times. They are kept as TIMESTAMP_NTZ so
that the session time zone never moves an hour, and the autumn repeated hour
is told apart by `repeated_hour_flag`, never by the timestamp alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report dates are month/day/year; leading zeros are optional.
REPORT_DATE_FORMAT = "M/d/yyyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def report_date(text: str | Column = "DeliveryDate") -> Column:
    """Parse a report date; null when it is not month/day/year or not a real day."""
    return F.try_to_date(_col(text), REPORT_DATE_FORMAT)


def hour_ending_number(text: str | Column = "HourEnding") -> Column:
    """The whole number before `:` in an hour-ending text (`01:00` -> 1), else null.

    Minutes are ignored; `24:00` is hour 24.
    """
    return F.substring_index(_col(text), ":", 1).try_cast("int")


def flag_code(flag: str | Column = "DSTFlag") -> Column:
    """`N` -> 0, `Y` -> 1, anything else null."""
    f = _col(flag)
    return F.when(f == "N", 0).when(f == "Y", 1).cast("int")


def hour_start(day: Column, hour_ending: Column) -> Column:
    """Hour-beginning TIMESTAMP_NTZ of hour-ending `hour_ending` (1..24) on `day`."""
    return F.timestamp_add("HOUR", hour_ending - 1, day.cast("timestamp_ntz"))


def spring_forward_day(year: Column) -> Column:
    """Second Sunday of March: the 23-hour day."""
    return F.next_day(F.make_date(year, F.lit(3), F.lit(7)), "Sun")


def fall_back_day(year: Column) -> Column:
    """First Sunday of November: the 25-hour day with a repeated 01:00 hour."""
    return F.next_day(F.make_date(year, F.lit(10), F.lit(31)), "Sun")


def hours_in_day(day: Column) -> Column:
    """23 on the spring clock change, 25 on the autumn one, else 24."""
    y = F.year(day)
    return (
        F.when(day == spring_forward_day(y), 23)
        .when(day == fall_back_day(y), 25)
        .otherwise(24)
        .cast("int")
    )


def clock_hour_number(date: Column, flag: Column) -> Column:
    """Place of a local hour in a count without gaps: hours of standard time since 1970.

    Both autumn 01:00 hours have a place of their own, and the hour that the spring
    change leaves out has none; see `clock_hour`.
    """
    day = F.to_date(date)
    starts = hour_start(spring_forward_day(F.year(day)), F.lit(4))
    ends = hour_start(fall_back_day(F.year(day)), F.lit(2))
    daylight = (date >= starts) & ((date < ends) | ((date == ends) & (flag == 0)))
    return F.unix_date(day).cast("long") * 24 + F.hour(date) - daylight.cast("int")


def clock_hour(number: Column) -> Column:
    """The local hour at a place, as a struct of `date` and `repeated_hour_flag`.

    A date and flag that don't come back from their own number are no clock hour.
    """
    day = F.date_from_unix_date(F.floor(number / 24).cast("int"))
    standard = hour_start(day, F.pmod(number, F.lit(24)).cast("int") + 1)
    starts = hour_start(spring_forward_day(F.year(day)), F.lit(3))
    ends = hour_start(fall_back_day(F.year(day)), F.lit(2))
    daylight = (standard >= starts) & (standard < ends)
    return F.struct(
        F.when(daylight, F.timestamp_add("HOUR", F.lit(1), standard)).otherwise(standard).alias("date"),
        (standard == ends).cast("int").alias("repeated_hour_flag"),
    )

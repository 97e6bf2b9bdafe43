"""Date and calendar expressions for wall-clock timestamps (``timestamp_ntz``).

``date_format`` and ``date_trunc`` convert these through the session time zone, which shifts
timestamps that fall in a daylight saving gap. Nothing here depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from advertmart.functions.identity import content_uuid
from advertmart.functions.text import string_array

DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()

_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"


def parse_time(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' with up to six fractional digits; return null if invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_time(ts: Column) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss.SSSSSS'."""
    parts = F.split(ts.cast("string"), r"\.")
    return F.concat(
        parts[0], F.lit("."), F.rpad(F.ifnull(F.get(parts, 1), F.lit("")), 6, "0")
    )


def day_of(ts: Column) -> Column:
    return ts.cast("date")


def period_start(unit: str, ts: Column) -> Column:
    """Return the first day of the 'week' (Monday), 'month' or 'quarter' containing ``ts``."""
    return F.trunc(day_of(ts), unit)


def micros_between(start: Column, end: Column) -> Column:
    """Return the wall-clock microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("bigint")


def date_uuid(ts: Column) -> Column:
    """Return the date dimension's primary key for a timestamp."""
    return content_uuid(F.lit("time"), ts)


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Return the date dimension's calendar columns; ``timestamp`` is the time of day."""
    day = day_of(ts)
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "date": day,
        "timestamp": F.substring_index(ts.cast("string"), " ", -1).substr(
            1, len("HH:mm:ss")
        ),
        "quarter": F.quarter(day),
        "day_of_week": string_array(DAY_NAMES)[F.weekday(day)],
        "month_name": string_array(MONTH_NAMES)[F.month(day) - 1],
    }


def calendar_flags(ts: Column) -> dict[str, Column]:
    """Return the date dimension's flags, which ignore the time of day and are false for nulls."""
    day = day_of(ts)
    next_day = F.date_add(day, 1)
    year = F.year(day)
    flags = {
        "is_month_start": day == F.trunc(day, "month"),
        "is_month_end": day == F.last_day(day),
        "is_leap_year": (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0)),
        "is_quarter_start": day == F.trunc(day, "quarter"),
        "is_quarter_end": next_day == F.trunc(next_day, "quarter"),
    }
    return {name: F.coalesce(flag, F.lit(False)) for name, flag in flags.items()}

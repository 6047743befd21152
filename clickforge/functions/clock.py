"""Date and time features of an event time, given as a ``MM-DD HH:MM`` string or a timestamp."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickforge.functions.recode import cyclic_range_code, range_flag

_TIMESTAMP_PATTERN = (
    r"\A(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]) ([01][0-9]|2[0-3]):[0-5][0-9]\z"
)

# Inclusive hour ranges of the two daypart schemes. The first of the seven wraps around midnight.
SEVEN_DAYPARTS = ((23, 1), (2, 4), (5, 7), (8, 11), (12, 13), (14, 17), (18, 22))
FOUR_DAYPARTS = ((0, 6), (7, 12), (13, 17), (18, 23))
# Inclusive minute ranges that mark the start, middle and end of an hour.
HOUR_POSITIONS = {
    "is_hour_start": (0, 10),
    "is_hour_mid": (25, 35),
    "is_hour_end": (50, 59),
}


def validate_timestamp_string(text: Column) -> Column:
    """Return ``text`` if it is exactly ``MM-DD HH:MM`` in ASCII digits and in range, else null."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text)


def extract_month_day(text: Column) -> Column:
    """Extract the ``MM-DD`` part of a valid timestamp string, which sorts in calendar order."""
    return F.substring(validate_timestamp_string(text), 1, 5)


def to_minute_sort_key(text: Column) -> Column:
    """Convert a valid timestamp string to the integer ``MMDDHHMM``, which sorts chronologically."""
    return F.translate(validate_timestamp_string(text), "- :", "").cast("int")


def hour_position_flags(minute: Column) -> dict[str, Column]:
    """Return 0/1 flags for the start, middle and end of the hour."""
    return {
        name: range_flag(minute, *bounds) for name, bounds in HOUR_POSITIONS.items()
    }


def daypart_of_seven(hour: Column) -> Column:
    """Bucket ``hour`` into a daypart from 0 to 6."""
    return cyclic_range_code(hour, SEVEN_DAYPARTS, cycle=24)


def daypart_of_four(hour: Column) -> Column:
    """Bucket ``hour`` into a daypart from 1 to 4."""
    return cyclic_range_code(hour, FOUR_DAYPARTS, cycle=24, first_code=1)


def hour_index(day: Column, hour: Column, origin_day: int) -> Column:
    """Return the hours since the start of ``origin_day``, negative for earlier times."""
    return (day - origin_day) * 24 + hour


@dataclass(frozen=True)
class TimeParts:
    """Integer parts of an event time. All are null if the time is null or malformed."""

    month: Column
    day: Column
    hour: Column
    minute: Column

    @classmethod
    def of_text(cls, text: Column) -> "TimeParts":
        """Parse ``MM-DD HH:MM``. ``day`` is the day of the month and resets every month."""
        valid_text = validate_timestamp_string(text)
        return cls(
            *(F.substring(valid_text, start, 2).cast("int") for start in (1, 4, 7, 10))
        )

    @classmethod
    def of_timestamp(
        cls, time: Column, origin: datetime.date | None = None
    ) -> "TimeParts":
        """Extract timestamp parts. With an ``origin``, ``day`` keeps counting across months."""
        day = (
            F.dayofmonth(time)
            if origin is None
            else F.datediff(time, F.lit(origin)) + origin.day
        )
        return cls(F.month(time), day, F.hour(time), F.minute(time))

    def day_of_year(self) -> Column:
        """Return the day of the year, assuming a non-leap year."""
        return (
            F.dayofyear(F.make_date(F.lit(2001), self.month, F.lit(1))) + self.day - 1
        )

"""Timestamp arithmetic, parsing and formatting for 15-minute slots.

Timestamps are wall-clock ``timestamp_ntz`` values. Spark's ``date_trunc``, ``date_format`` and
``timestampdiff`` convert these through the session time zone, which shifts values that fall
in a daylight-saving gap, so this module uses only dates, integers and intervals.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_format,
    expr,
    get,
    hour,
    lit,
    trunc,
    unix_date,
    when,
)

SLOT_MINUTES = 15
SLOTS_PER_HOUR = 4
SLOTS_PER_DAY = 96
MINUTES_PER_DAY = 1440

DAY_FORMAT = "dd-MM-yyyy"
_EPOCH = date(1970, 1, 1)
_DAY_PATTERN = r"^\d{2}-\d{2}-(?!0000)\d{4}\z"
_BLOCK_PATTERN = r"^([01]\d|2[0-3]):(00|15|30|45)(-|\z)"
_MINUTE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def day_of(timestamp: Column | str = "slot_ts") -> Column:
    """Return the date of a timestamp."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: Column | str = "slot_ts") -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(day_of(timestamp), "month")


def midnight(day: Column | date) -> Column:
    """Return the timestamp at the start of a day."""
    return lit(day).cast("timestamp_ntz")


def quarter_of_day(timestamp: Column | str = "slot_ts") -> Column:
    """Return a timestamp's quarter-hour index within its day, from 0 to 95."""
    return hour(timestamp) * SLOTS_PER_HOUR + (F.minute(timestamp) / SLOT_MINUTES).cast(
        "int"
    )


def minute_number(timestamp: Column | str) -> Column:
    """Return the number of whole minutes since 1970-01-01 00:00."""
    return (
        (as_column(timestamp) - midnight(_EPOCH)).cast("interval minute").cast("bigint")
    )


def slot_number(timestamp: Column | str = "slot_ts") -> Column:
    """Return the number of whole 15-minute slots since 1970-01-01 00:00."""
    return unix_date(day_of(timestamp)).cast("bigint") * SLOTS_PER_DAY + quarter_of_day(
        timestamp
    )


def time_at_minute(epoch_minutes: Column | str) -> Column:
    """Convert minutes since the epoch to a timestamp; the inverse of ``minute_number``."""
    return midnight(_EPOCH) + expr("INTERVAL 1 MINUTE") * as_column(epoch_minutes)


def time_at_slot(epoch_slots: Column | str) -> Column:
    """Convert slots since the epoch to a timestamp; the inverse of ``slot_number``."""
    return time_at_minute(as_column(epoch_slots) * SLOT_MINUTES)


def slot_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its 15-minute slot."""
    return time_at_slot(slot_number(timestamp))


def shift_slots(timestamp: Column | str, slots: Column | int) -> Column:
    """Shift a timestamp by a number of 15-minute slots."""
    return as_column(timestamp) + expr(f"INTERVAL {SLOT_MINUTES} MINUTES") * slots


def shift_days(timestamp: Column | str, days: Column | int) -> Column:
    """Shift a timestamp by a number of days."""
    return shift_slots(timestamp, days * SLOTS_PER_DAY)


def format_day(timestamp: Column | str) -> Column:
    """Format a timestamp's date as dd-MM-yyyy."""
    return date_format(day_of(timestamp), DAY_FORMAT)


def format_block(quarter: Column) -> Column:
    """Format a quarter-hour index (0 to 95) as HH:mm-HH:mm; the last block ends at 00:00."""
    boundaries = [
        f"{minute // 60 % 24:02d}:{minute % 60:02d}"
        for minute in range(0, MINUTES_PER_DAY + 1, SLOT_MINUTES)
    ]
    labels = ", ".join(
        f"'{start}-{end}'" for start, end in zip(boundaries, boundaries[1:])
    )
    return get(expr(f"array({labels})"), quarter)


def parse_day(text: Column | str) -> Column:
    """Parse a strict dd-MM-yyyy string as a date; return null if it is invalid."""
    return _iso_day(as_column(text)).try_cast("date")


def parse_slot(day_text: Column | str, block_text: Column | str) -> Column:
    """Parse a dd-MM-yyyy day and an HH:mm-HH:mm block as a slot; return null if either is invalid."""
    block = as_column(block_text)
    start = concat(_iso_day(as_column(day_text)), lit(" "), block.substr(1, 5))
    return when(block.rlike(_BLOCK_PATTERN), start.try_cast("timestamp_ntz"))


def parse_minute(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd HH:mm string as a timestamp; return null if it is invalid."""
    return when(text.rlike(_MINUTE_PATTERN), text.try_cast("timestamp_ntz"))


def _iso_day(text: Column) -> Column:
    iso = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(text.rlike(_DAY_PATTERN), iso)

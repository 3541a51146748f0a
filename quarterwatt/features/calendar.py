"""Calendar features derived from the slot timestamp."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    date_add,
    expr,
    posexplode,
    sort_array,
)

from quarterwatt.functions.prices import PRICE_CAP, by_market
from quarterwatt.functions.slots import SLOT_MINUTES, SLOTS_PER_HOUR, day_of
from quarterwatt.operators.columns import Expressions, to_select_exprs
from quarterwatt.operators.positions import SeriesIndex

# Inclusive hour range for each time-of-day flag. Hour 0 is not covered by any flag.
DAY_PART_HOURS = {
    "is_morning": (6, 9),
    "is_day": (10, 16),
    "is_evening": (17, 23),
    "is_night": (1, 5),
}

# Months for each season flag. September and October are not covered by any flag.
SEASON_MONTHS = {
    "winter": (12, 1, 2),
    "summer": (3, 4, 5, 6),
    "monsoon": (7, 8),
    "autumn": (11,),
}

# The exchange's previous price caps, as (cap, last effective date).
HISTORICAL_PRICE_CAPS = ((20000, date(2022, 4, 2)), (12000, date(2023, 4, 3)))

# Inclusive date range of each epidemic wave.
EPIDEMIC_WAVES = {
    "first_wave": (date(2020, 3, 1), date(2020, 9, 30)),
    "second_wave": (date(2021, 3, 1), date(2021, 6, 30)),
}

CYCLIC_FIELDS = ("tb", "hour", "dow", "doy")

# Hours and quarter hours (tb) are 1-based; weekdays start at Monday = 0.
CALENDAR_FIELDS: Expressions = {
    "hour": "(hour(slot_ts) + 1)",
    "dom": "day(slot_ts)",
    "month": "month(slot_ts)",
    "year": "year(slot_ts)",
    "dow": "weekday(slot_ts)",
    "doy": "dayofyear(slot_ts)",
    "tb": f"int(hour(slot_ts) * {SLOTS_PER_HOUR} + minute(slot_ts) DIV {SLOT_MINUTES} + 1)",
}
_SATURDAY = 5


def calendar_features() -> Expressions:
    """Return expressions for the calendar fields and the weekday, time-of-day and season flags."""
    return {
        **CALENDAR_FIELDS,
        "next_day_sunday": f"int({CALENDAR_FIELDS['dow']} = {_SATURDAY})",
        "hour_dow": f"{CALENDAR_FIELDS['hour']} * {CALENDAR_FIELDS['dow']}",
        **{
            name: f"int(hour(slot_ts) BETWEEN {first_hour} AND {last_hour})"
            for name, (first_hour, last_hour) in DAY_PART_HOURS.items()
        },
        **{
            name: f"int(month(slot_ts) IN ({', '.join(map(str, months))}))"
            for name, months in SEASON_MONTHS.items()
        },
    }


def price_cap() -> Expressions:
    """Return the expression for ``capping``, the price cap in effect on the slot's date."""
    when_clauses = (
        f"WHEN date(slot_ts) <= DATE '{last_day}' THEN {cap}"
        for cap, last_day in HISTORICAL_PRICE_CAPS
    )
    return {"capping": f"CASE {' '.join(when_clauses)} ELSE {int(PRICE_CAP)} END"}


def epidemic_flags() -> Expressions:
    """Return a 0/1 flag expression for each epidemic wave."""
    return {
        name: f"int(date(slot_ts) BETWEEN DATE '{first_day}' AND DATE '{last_day}')"
        for name, (first_day, last_day) in EPIDEMIC_WAVES.items()
    }


def cycle_length_aggregates() -> dict[str, Column]:
    """Return the columns whose maxima a ``SeriesIndex`` must provide for ``cyclic_features``."""
    return {f"max_{field}": expr(CALENDAR_FIELDS[field]) for field in CYCLIC_FIELDS}


def cyclic_features() -> Expressions:
    """Return sine/cosine encodings with the series maximum as the period; null if that is 0."""
    return {
        f"{trig_fn}_{field}": f"{trig_fn}(try_divide(2 * pi() * {CALENDAR_FIELDS[field]}, max_{field}))"
        for field in CYCLIC_FIELDS
        for trig_fn in ("cos", "sin")
    }


def with_cyclic_features(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the ``cyclic_features`` columns to the time series identified by ``keys``."""
    indexed_df = SeriesIndex(df, keys, cycle_length_aggregates()).positioned()
    return indexed_df.selectExpr(*df.columns, *to_select_exprs(cyclic_features()))


def with_holiday_name(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``holiday_next_day``, the alphabetically first holiday on each row's forecast date.

    ``holidays`` is a long-format calendar. Its date range bounds the size of the broadcast.
    """
    forecast_date = date_add(day_of(), by_market(lambda market: market.horizon_days))
    holiday_lookup = holidays.groupBy("holiday_date").agg(
        F.min("holiday").alias("holiday_next_day")
    )
    joined_df = df.join(
        broadcast(holiday_lookup), forecast_date == col("holiday_date"), "left"
    )
    return joined_df.drop("holiday_date")


def with_holidays(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add the holiday name and ``holiday_code``, its index among the sorted names that occur.

    The holiday sheet bounds the number of distinct names, so they are safe to broadcast.
    """
    labelled_df = with_holiday_name(df, holidays)
    holiday_codes = labelled_df.agg(
        sort_array(collect_set("holiday_next_day")).alias("names")
    ).select(posexplode("names").alias("holiday_code", "holiday_next_day"))
    return labelled_df.join(
        broadcast(holiday_codes), "holiday_next_day", "left"
    ).select(*df.columns, "holiday_next_day", "holiday_code")

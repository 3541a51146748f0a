"""Price-cap regimes, epidemic waves, holidays and other periods, modelled as an interval table.

Each interval has a ``kind`` and a ``period_name``, covers ``[start_ts, end_ts)``, and may set a
``price_cap``. A period can consist of several intervals, and periods may overlap or leave gaps.
An interval with a null ``period_name`` is a placeholder that only declares its kind.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    date_add,
    expr,
    flatten,
    lit,
    size,
    struct,
    transform,
    when,
)

from quarterwatt.features.calendar import (
    HISTORICAL_PRICE_CAPS,
    EPIDEMIC_WAVES,
    price_cap,
)
from quarterwatt.functions.prices import PRICE_CAP
from quarterwatt.functions.slots import midnight
from quarterwatt.operators.intervals import join_intervals
from quarterwatt.session import create_small_df
from quarterwatt.sources.landing import INTERVALS_SCHEMA

NO_PERIOD = "none"


def build_standard_intervals(holidays: DataFrame) -> DataFrame:
    """Build the intervals for price caps, epidemic waves and holidays.

    ``holidays`` is a long-format calendar. Each holiday interval includes the two preceding days.
    """
    caps = [*HISTORICAL_PRICE_CAPS, (int(PRICE_CAP), None)]
    end_times = [last_day and _next_midnight(last_day) for _, last_day in caps]
    static_rows = [
        {
            "kind": "cap",
            "period_name": str(cap),
            "start_ts": start,
            "end_ts": end,
            "price_cap": cap,
        }
        for (cap, _), start, end in zip(caps, [None, *end_times], end_times)
    ]
    for name, (first_day, last_day) in EPIDEMIC_WAVES.items():
        bounds = {
            "start_ts": datetime.combine(first_day, time()),
            "end_ts": _next_midnight(last_day),
        }
        static_rows.append({"kind": "wave", "period_name": name} | bounds)
    holiday_intervals = holidays.select(
        lit("holiday").alias("kind"),
        col("holiday").alias("period_name"),
        midnight(col("rtm_date")).alias("start_ts"),
        midnight(date_add("holiday_date", 1)).alias("end_ts"),
    )
    if holiday_intervals.isEmpty():
        static_rows.append({"kind": "holiday"})
    static_intervals = create_small_df(
        holidays.sparkSession, static_rows, INTERVALS_SCHEMA
    )
    return static_intervals.unionByName(holiday_intervals, allowMissingColumns=True)


def assign_periods_to_slots(slots: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the ``periods`` array and ``capping`` for each distinct ``slot_ts``.

    A period is listed once even if several of its intervals contain the slot, and a kind with no
    matching period is listed as 'none'. ``capping`` is the lowest cap among the matching intervals,
    falling back to the exchange's default cap for that date.
    """
    kinds = intervals.select("kind").distinct()
    with_placeholders = intervals.unionByName(kinds, allowMissingColumns=True)
    period_names = collect_set("period_name")
    period_names = when(size(period_names) > 0, period_names).otherwise(
        array(lit(NO_PERIOD))
    )
    periods = transform("names", lambda name: struct("kind", name.alias("period_name")))
    return (
        join_intervals(slots.select("slot_ts").distinct(), "slot_ts", with_placeholders)
        .groupBy("slot_ts", "kind")
        .agg(period_names.alias("names"), F.min("price_cap").alias("price_cap"))
        .groupBy("slot_ts")
        .agg(
            flatten(collect_list(periods)).alias("periods"),
            _coalesce_with_default_cap(F.min("price_cap")).alias("capping"),
        )
    )


def with_capping(slots: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add ``capping``, as defined in ``assign_periods_to_slots``, to rows with unique ``slot_ts``."""
    cap_intervals = intervals.select("start_ts", "end_ts", "price_cap").dropna(
        subset="price_cap"
    )
    matched_df = join_intervals(slots.select("slot_ts"), "slot_ts", cap_intervals)
    min_caps = matched_df.groupBy("slot_ts").agg(F.min("price_cap").alias("capping"))
    return slots.join(min_caps, "slot_ts", "left").withColumn(
        "capping", _coalesce_with_default_cap(col("capping"))
    )


def _coalesce_with_default_cap(cap: Column) -> Column:
    return coalesce(cap, expr(price_cap()["capping"]))


def _next_midnight(day: date) -> datetime:
    return datetime.combine(day + timedelta(1), time())

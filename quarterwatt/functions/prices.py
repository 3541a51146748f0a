"""Column expressions for price spreads, directions, the price cap and error metrics."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, hour, lit, when

from quarterwatt.functions.numbers import round_half_even
from quarterwatt.functions.slots import as_column
from quarterwatt.markets import BID_SPREAD, DAM, RTM, Market

PRICE_CAP = 10000.0
FORECAST_SNAP_ABOVE = 9000.0
UPPER_BOUND_SNAP_ABOVE = 8500.0
LOWER_QUANTILE = 0.1
UPPER_QUANTILE = 0.9

DAM_DEARER, DAM_CHEAPER, EQUAL_PRICES = 1, 0, -1
DIRECTIONS = (DAM_DEARER, DAM_CHEAPER, EQUAL_PRICES)

# Inclusive hour range of each day part in accuracy reports; all other hours are night.
REPORT_DAY_PARTS = {"morning": (6, 9), "day": (10, 16), "evening": (17, 22)}
NIGHT = "night"


def by_market(get_setting: Callable[[Market], int]) -> Column:
    """Look up a market setting per row: the day-ahead value for 'dam', else the real-time value."""
    return when(col("market") == DAM.name, get_setting(DAM)).otherwise(get_setting(RTM))


def bid_spread() -> Column:
    """Return purchase-bid volume minus sell-bid volume."""
    return (col("pb") - col("sb")).alias(BID_SPREAD)


def direction(dam_price: Column | str, rtm_price: Column | str) -> Column:
    """Return 1 if the day-ahead price is higher, 0 if lower, -1 if equal, null if either is null."""
    dam = as_column(dam_price)
    rtm = as_column(rtm_price)
    return (
        when(dam > rtm, DAM_DEARER)
        .when(dam < rtm, DAM_CHEAPER)
        .when(dam == rtm, EQUAL_PRICES)
    )


def snap_to_cap(price: Column | str, threshold: float = FORECAST_SNAP_ABOVE) -> Column:
    """Set prices above ``threshold`` to the cap: scarcity hours clear at the cap, not just below."""
    price = as_column(price)
    return when(price > threshold, PRICE_CAP).otherwise(price)


def round_for_publishing(price: Column) -> Column:
    """Round a price to two decimals, then to the published precision of one decimal."""
    return round_half_even(round_half_even(price, 2), 1)


def day_part(timestamp: Column | str = "slot_ts") -> Column:
    """Map a timestamp to the day part used in accuracy reports."""
    part = lit(NIGHT)
    for name, hours in REPORT_DAY_PARTS.items():
        part = when(hour(timestamp).between(*hours), name).otherwise(part)
    return part


def pinball_loss(actual: Column, bound: Column, quantile: float) -> Column:
    """Compute the pinball (quantile) loss, which is minimised by the true quantile."""
    residual = actual - bound
    return greatest(residual * quantile, residual * (quantile - 1))

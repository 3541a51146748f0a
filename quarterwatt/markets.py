"""Definitions of the exchange's two markets, and the column names shared by all price tables."""

from dataclasses import dataclass

SERIES_KEYS = ("zone_id", "market")
SERIES_SLOT_KEYS = (*SERIES_KEYS, "slot_ts")
ZONE_KEYS = ("zone_id",)
ZONE_SLOT_KEYS = (*ZONE_KEYS, "slot_ts")
ZONE_DAY_KEYS = (*ZONE_KEYS, "delivery_day")

# Clearing price, cleared volume, purchase-bid volume and sell-bid volume.
MEASURES = ("mcp", "clearedvolume", "pb", "sb")
BID_SPREAD = "diff_sb_pb"
PRICE_INPUTS = (*MEASURES, BID_SPREAD)


@dataclass(frozen=True)
class Market:
    """Forecast configuration for one market.

    Attributes:
        name: the market's code in the feeds and tables.
        other: code of the market whose previous day is a model input.
        horizon_days: days from a feature row to the slot it predicts.
        site_offset_days: days from a feature row to the site values joined to it.
        holdout_days: number of most recent days used to evaluate a trained model.
        clears_ahead: whether a whole day's prices are known before that day begins.
        has_band: whether the forecast includes a prediction interval.
    """

    name: str
    other: str
    horizon_days: int
    site_offset_days: int
    holdout_days: int
    clears_ahead: bool
    has_band: bool

    @property
    def price(self) -> str:
        """The name of the clearing price column in tables that hold both markets."""
        return f"mcp_{self.name}"

    @property
    def forecast(self) -> str:
        """The name of the point forecast column in the stored forecasts."""
        return f"{self.name}_forecast"


DAM = Market(
    name="dam",
    other="rtm",
    horizon_days=1,
    site_offset_days=1,
    holdout_days=8,
    clears_ahead=True,
    has_band=True,
)
RTM = Market(
    name="rtm",
    other="dam",
    horizon_days=2,
    site_offset_days=-2,
    holdout_days=10,
    clears_ahead=False,
    has_band=False,
)
MARKETS = {market.name: market for market in (DAM, RTM)}


def suffixed_inputs(market_name: str) -> list[str]:
    """Return the five price input column names, suffixed with the market name."""
    return [f"{name}_{market_name}" for name in PRICE_INPUTS]

"""Quarter-hourly electricity price forecasting on Spark."""

from quarterwatt.markets import DAM, RTM, Market
from quarterwatt.workspace import Workspace

__all__ = ["DAM", "RTM", "Market", "Workspace"]

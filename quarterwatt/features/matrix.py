"""A market's aligned inputs, and the wide feature matrices that are built on them.

Only the price columns are ever shuffled. Site values are the same for all zones, so they are joined
once the rows are in their blocks, and all windows then run on that one partitioning. Rows stay
narrow until one last projection, and are filtered by position, never by looking for nulls, so that
Catalyst can prune unused features: a model that reads ten of them pays for ten.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, date_add, least, max_by, when

from quarterwatt.features import calendar, prices, weather
from quarterwatt.features.prices import EWMA_SPANS, LAGS, WARM_UP_ROWS
from quarterwatt.features.regimes import with_capping
from quarterwatt.functions.numbers import all_not_null
from quarterwatt.functions.slots import SLOTS_PER_DAY, day_of, midnight, shift_days
from quarterwatt.markets import (
    BID_SPREAD,
    MARKETS,
    ZONE_KEYS,
    ZONE_SLOT_KEYS,
    Market,
    suffixed_inputs,
)
from quarterwatt.operators.blocks import BlockWindows, PackedColumns
from quarterwatt.operators.columns import (
    Expressions,
    to_array_exprs,
    to_select_exprs,
    with_expressions,
)
from quarterwatt.operators.positions import SeriesIndex, repartition_by_day
from quarterwatt.operators.smoothing import (
    EWMA_BLOCK_ROWS,
    ewma_from_totals,
    with_prior_block_totals,
    with_rolling_means,
)
from quarterwatt.session import estimate_num_partitions
from quarterwatt.sinks.files import materialized
from quarterwatt.sources.market_history import pivot_markets, select_price_only
from quarterwatt.sources.sites import WEATHER, SiteColumns

# The site table is broadcast up to this many values: 128 MB, or five years of 84 columns. A larger
# one is joined by shuffling, with the same result.
MAX_BROADCAST_VALUES = 16_000_000
# This much stored history gives about 50,000 matrix rows, which take 250 MB with all features.
FILE_BYTES_PER_WIDE_TASK = 1 << 20

# A series that only ever shows Mondays has no weekday circle.
_HAS_ALL_FEATURES = f"position >= {WARM_UP_ROWS} AND max_dow > 0"
_SPREADS = {f"{BID_SPREAD}_{name}": f"pb_{name} - sb_{name}" for name in MARKETS}


@dataclass(frozen=True)
class FeatureFamily:
    """Related features; with a ``list_name`` they can be shown as one list."""

    features: Expressions
    list_name: str | None = None


def pack_feature_families(
    rows: DataFrame, families: Sequence[FeatureFamily]
) -> DataFrame:
    """Rows with each family that has a list name as one list, in the place of its first column."""
    items = {name: f"`{name}`" for name in rows.columns}
    for family in families:
        if family.list_name:
            first, *rest = family.features
            (items[first],) = to_array_exprs({family.list_name: list(family.features)})
            for name in rest:
                del items[name]
    return rows.selectExpr(*items.values())


class MarketInputs:
    """One market's prices, lined up with the other market's previous day and with site values.

    Args:
        history: the price history of both markets.
        site_values: the wide site table.
        market: the market to forecast.
        as_of: today; a market that does not clear ahead is used only up to the day before.
        intervals: a table of intervals whose ``price_cap`` overrides the exchange's known caps.
            Caps travel with the site values, so they cost the price rows no join of their own.
    """

    def __init__(
        self,
        history: DataFrame,
        site_values: DataFrame,
        market: Market,
        as_of: date,
        intervals: DataFrame | None = None,
    ):
        self.market = market
        self.sites = SiteColumns.of(site_values)
        self._weather = self.sites.of_kind(WEATHER).groups
        self._inputs = {
            name: suffixed_inputs(name) for name in (market.name, market.other)
        }
        self._site_bundle = PackedColumns("sites", self.sites.names)
        self._history = self._shifted_history(history, as_of)
        paired = pivot_markets(repartition_by_day(self._history, ZONE_KEYS))
        self._prices = with_expressions(paired, _SPREADS)
        self._site_values = self._complete_site_values(site_values, intervals)
        self._capping = (
            calendar.price_cap()
            if intervals is None
            else _passthrough_expressions(["capping"])
        )
        lead = market.horizon_days * SLOTS_PER_DAY
        self._blocks = BlockWindows(
            ZONE_KEYS, back=WARM_UP_ROWS, ahead=lead, size=EWMA_BLOCK_ROWS, by_time=True
        )
        self._stored_positions: DataFrame | None = None

    def narrowed_to(self, features: Sequence[str]) -> "MarketInputs":
        """Inputs with the same rows, whose shuffles carry only prices if the features allow it."""
        narrow = copy(self)
        narrow._inputs = {name: [MARKETS[name].price] for name in self._inputs}
        narrow._prices = pivot_markets(
            repartition_by_day(select_price_only(self._history), ZONE_KEYS), ["mcp"]
        )
        narrow._stored_positions = None
        return narrow if set(features) <= set(narrow.feature_names) else self

    @contextmanager
    def aligned_once(self) -> Iterator[None]:
        """Within this context, all matrices share one stored copy of the numbered price rows."""
        with materialized(self._positioned()) as self._stored_positions:
            try:
                yield
            finally:
                self._stored_positions = None

    @property
    def aligned_families(self) -> list[FeatureFamily]:
        """The columns of ``aligned``."""
        return [
            FeatureFamily(_passthrough_expressions(self._price_bundle.columns)),
            *(
                FeatureFamily(
                    {name: self._site_bundle.value(name) for name in columns}, group
                )
                for group, columns in self.sites.groups.items()
            ),
        ]

    @property
    def weather_families(self) -> list[FeatureFamily]:
        """The columns of ``weather_features``."""
        sites, families = self._site_bundle, []
        for group, columns in self._weather.items():
            means = weather.daily_means(self._blocks, sites, columns)
            families.append(FeatureFamily(means, f"daily_mean_{group}"))
            for back in weather.DIFF_LAGS:
                changes = weather.diff_features(sites, columns, back)
                families.append(FeatureFamily(changes, f"{group}_diff_{back}"))
        precipitation = [*self.sites.groups["prec"], *self.sites.groups["hydro_prec"]]
        return [
            *families,
            FeatureFamily(weather.total_precipitation(sites, precipitation)),
        ]

    @property
    def interaction_families(self) -> list[FeatureFamily]:
        """The columns of ``interactions``."""
        price = self.market.price
        sites = self._site_bundle
        return [
            FeatureFamily(weather.calendar_interactions(price)),
            *(
                FeatureFamily(
                    weather.weather_interactions(price, sites, columns),
                    f"{price}_with_{group}",
                )
                for group, columns in self._weather.items()
            ),
        ]

    @property
    def families(self) -> list[FeatureFamily]:
        """All features of the matrices, in column order."""
        blocks = self._blocks
        inputs = self._inputs.items()
        return [
            *self.aligned_families,
            FeatureFamily(self._capping),
            FeatureFamily(calendar.calendar_features(), "calendar"),
            *(
                FeatureFamily(prices.lag_features(self._price_bundle, c), f"lags_{m}")
                for m, c in inputs
            ),
            *(
                FeatureFamily(prices.day_and_hour_stats(blocks, c), f"stats_{m}")
                for m, c in inputs
            ),
            FeatureFamily(_passthrough_expressions(EWMA_SPANS), "ewma"),
            FeatureFamily(
                _passthrough_expressions(prices.get_rolling_lengths(self.market.price)),
                "rolling_means",
            ),
            FeatureFamily(calendar.cyclic_features(), "cyclic"),
            *self.weather_families,
            *self.interaction_families,
        ]

    @property
    def feature_names(self) -> list[str]:
        """The matrices' feature columns."""
        return list(_select_features(self.families))

    def aligned(self) -> DataFrame:
        """The zones' slots for which no price and no site value is missing."""
        return self._per_aligned_row(self.aligned_families)

    def interactions(self) -> DataFrame:
        """The price times calendar fields and weather columns, per aligned row."""
        return self._per_aligned_row(self.interaction_families)

    def weather_features(self) -> DataFrame:
        """Daily means and changes of the weather, and total precipitation, per aligned row."""
        blocks = BlockWindows(
            ZONE_KEYS, back=max(weather.DIFF_LAGS.values()), by_time=True
        )
        return self._widen(
            blocks.cut(self._aligned_prices()), _select_features(self.weather_families)
        )

    def training_matrix(self, features: Sequence[str] | None = None) -> DataFrame:
        """The rows for which every feature, the ``target`` and its ``target_slot`` are known.

        With all features, a task gets a bounded number of rows from about the same days. Most
        features are the same for all zones in a slot, so its rows compress well in slot order.
        Whatever can be worked out within a block is left until after the last shuffle.
        """
        labels = {
            "target": prices.lead_at_horizon_sql(
                self._blocks, self.market.price, self.market
            ),
            "target_slot": prices.lead_at_horizon_sql(
                self._blocks, "slot_ts", self.market
            ),
        }
        positioned = self._positioned()
        spreads = {
            name: sql for name, sql in _SPREADS.items() if name in positioned.columns
        }
        blocked = self._blocks.spread(positioned.drop(*spreads))
        carried = self._with_past(blocked, positioned, self._blocks)
        if features is None:
            tasks = estimate_num_partitions(self._prices, FILE_BYTES_PER_WIDE_TASK)
            carried = carried.repartitionByRange(
                tasks, "block_day", *ZONE_KEYS, "block"
            )
        return self._widen(
            with_expressions(self._smoothed(carried, self._blocks), spreads, labels),
            _select_features(self.families, features)
            | _passthrough_expressions(labels),
            f"{_HAS_ALL_FEATURES} AND position < series_rows - {self._blocks.ahead}",
        )

    def scoring_rows(self, features: Sequence[str] | None = None) -> DataFrame:
        """The feature rows of each zone's newest day, with the ``forecast_date`` they predict.

        Only the last days are windowed; the older past enters through the smoothing totals.
        """
        positioned = self._positioned()
        blocks = BlockWindows(
            ZONE_KEYS, back=WARM_UP_ROWS, size=WARM_UP_ROWS, by_time=True
        )
        last_day_from = f"(series_rows - {SLOTS_PER_DAY})"
        recent = positioned.filter(f"position >= {last_day_from} - {WARM_UP_ROWS}")
        last_blocks = blocks.spread(recent).filter(
            f"block >= {last_day_from} DIV {blocks.size}"
        )
        forecast_date = {"forecast_date": f"date_add(day, {self.market.horizon_days})"}
        return self._widen(
            self._smoothed(self._with_past(last_blocks, positioned, blocks), blocks),
            forecast_date | _select_features(self.families, features),
            f"{_HAS_ALL_FEATURES} AND day = last_day",
        )

    def next_forecasts(self) -> DataFrame:
        """Per zone past its warm-up, its next ``forecast_date`` and the ``slots`` it can fill."""
        zones = (
            self._aligned_prices()
            .groupBy(*ZONE_KEYS, day_of().alias("day"))
            .count()
            .groupBy(*ZONE_KEYS)
            .agg(
                date_add(F.max("day"), self.market.horizon_days).alias("forecast_date"),
                least(max_by("count", "day"), F.sum("count") - WARM_UP_ROWS).alias(
                    "slots"
                ),
            )
        )
        return zones.filter(col("slots") > 0)

    @property
    def _price_bundle(self) -> PackedColumns:
        return PackedColumns(
            "prices", [column for names in self._inputs.values() for column in names]
        )

    def _shifted_history(self, history: DataFrame, as_of: date) -> DataFrame:
        is_own = col("market") == self.market.name
        if not self.market.clears_ahead:
            history = history.filter(col("slot_ts") < midnight(as_of))
        slot = when(is_own, col("slot_ts")).otherwise(shift_days("slot_ts", 1))
        return history.withColumn("slot_ts", slot)

    def _complete_site_values(
        self, site_values: DataFrame, intervals: DataFrame | None
    ) -> DataFrame:
        complete = site_values.dropna(subset=[f"`{name}`" for name in self.sites.names])
        bundled = complete.selectExpr(
            "slot_ts", *to_select_exprs(self._site_bundle.packing)
        )
        moved = bundled.withColumn(
            "slot_ts", shift_days("slot_ts", -self.market.site_offset_days)
        )
        if intervals is not None:
            moved = with_capping(moved, intervals)
        is_small = site_values.count() * len(self.sites.names) <= MAX_BROADCAST_VALUES
        return broadcast(moved) if is_small else moved

    def _per_aligned_row(self, families: Sequence[FeatureFamily]) -> DataFrame:
        joined = self._prices.join(self._site_values, "slot_ts")
        return joined.selectExpr(
            *ZONE_SLOT_KEYS, *to_select_exprs(_select_features(families))
        )

    def _aligned_prices(self) -> DataFrame:
        rows = self._prices.filter(all_not_null(ZONE_SLOT_KEYS))
        return rows.join(self._site_values.select("slot_ts"), "slot_ts", "left_semi")

    def _positioned(self) -> DataFrame:
        if self._stored_positions is not None:
            return self._stored_positions
        return SeriesIndex(
            self._aligned_prices(), ZONE_KEYS, calendar.cycle_length_aggregates()
        ).positioned()

    def _with_past(
        self, blocked: DataFrame, positioned: DataFrame, blocks: BlockWindows
    ) -> DataFrame:
        return with_prior_block_totals(
            blocked, positioned, blocks, self.market.price, EWMA_SPANS
        )

    def _smoothed(self, carried: DataFrame, blocks: BlockWindows) -> DataFrame:
        price = self.market.price
        smoothed = ewma_from_totals(carried, blocks, price, EWMA_SPANS)
        return with_rolling_means(
            smoothed, blocks, price, prices.get_rolling_lengths(price)
        )

    def _widen(
        self, blocked: DataFrame, features: Expressions, wanted: str = "true"
    ) -> DataFrame:
        # An outer join, although every row matches, so that the blocked side is never broadcast.
        joined = blocked.join(self._site_values, "slot_ts", "left")
        with_past = with_expressions(
            with_expressions(joined, self._price_bundle.packing),
            self._price_bundle.earlier(self._blocks, LAGS),
            self._site_bundle.earlier(self._blocks, weather.DIFF_LAGS),
        )
        return self._blocks.finish(with_past, features, wanted)


def check_forecast_readiness(
    history: DataFrame, site_values: DataFrame, as_of: date
) -> DataFrame:
    """Per zone, the day each market can forecast next and whether all its slots can be called."""
    zones = history.select(*ZONE_KEYS).distinct()
    for name, market in MARKETS.items():
        upcoming = MarketInputs(history, site_values, market, as_of).next_forecasts()
        upcoming = upcoming.toDF(*ZONE_KEYS, f"{name}_date", f"{name}_slots")
        zones = zones.join(upcoming, list(ZONE_KEYS), "left").fillna(
            {f"{name}_slots": 0}
        )
    whole_days = (col("dam_slots") == SLOTS_PER_DAY) & (
        col("rtm_slots") == SLOTS_PER_DAY
    )
    same_day = col("dam_date") == col("rtm_date")
    return zones.withColumn("direction_ready", whole_days & same_day)


def _passthrough_expressions(columns: Iterable[str]) -> Expressions:
    return {name: f"`{name}`" for name in columns}


def _select_features(
    families: Sequence[FeatureFamily], only: Sequence[str] | None = None
) -> Expressions:
    features = {
        name: sql for family in families for name, sql in family.features.items()
    }
    return features if only is None else {name: features[name] for name in only}

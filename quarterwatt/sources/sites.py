"""The site catalog and column naming conventions for wide-format site tables."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

WEATHER, HYDRO, SOLAR, WIND = SITE_KINDS = ("weather", "hydro", "solar", "wind")

# Maps the weather service's field names to the short names used in columns.
SHORT_NAMES = {
    "temperature": "temp",
    "felttemperature": "atemp",
    "relativehumidity": "rh",
    "precipitation": "prec",
    "ghi_instant": "ghi",
    "windspeed": "ws",
    "winddirection": "wd",
}

# Maps each column group to its site kind and feature.
GROUPS = {
    "temp": (WEATHER, "temp"),
    "atemp": (WEATHER, "atemp"),
    "rh": (WEATHER, "rh"),
    "prec": (WEATHER, "prec"),
    "hydro_prec": (HYDRO, "prec"),
    "ghi": (SOLAR, "ghi"),
    "ws": (WIND, "ws"),
    "wd": (WIND, "wd"),
}

# Every site adds columns to the wide table, so larger catalogs are rejected.
MAX_SITES = 2000
CODE_LENGTH = 3


@dataclass(frozen=True)
class SiteColumns:
    """The FEATURE_SITE columns of a wide site table by group, sorted alphabetically by site."""

    groups: dict[str, list[str]]

    @classmethod
    def of(cls, wide_df: DataFrame) -> "SiteColumns":
        """Infer groups from column names; sites with precipitation but no temperature are hydro."""
        names = sorted(wide_df.columns)
        groups = {
            group: [name for name in names if name.startswith(f"{feature}_")]
            for group, (_, feature) in GROUPS.items()
        }
        weather_prec_cols = {
            name.replace("temp_", "prec_", 1) for name in groups["temp"]
        }
        groups["hydro_prec"] = [
            name for name in groups["prec"] if name not in weather_prec_cols
        ]
        groups["prec"] = [name for name in groups["prec"] if name in weather_prec_cols]
        return cls(groups)

    def of_kind(self, kind: str) -> "SiteColumns":
        """Return the column groups for one site kind."""
        return SiteColumns(
            {g: names for g, names in self.groups.items() if GROUPS[g][0] == kind}
        )

    @property
    def names(self) -> list[str]:
        """All column names, in group order."""
        return [name for names in self.groups.values() for name in names]


class SiteCatalog:
    """Catalog of the sites requested from the weather service."""

    def __init__(self, sites: DataFrame):
        self.table = sites.select("site_id", "kind", "site_name", "required_features")
        self._sites: list[Row] = self.table.take(MAX_SITES + 1)
        if len(self._sites) > MAX_SITES:
            raise ValueError(f"the site catalog lists more than {MAX_SITES} sites")

    @property
    def sites_per_kind(self) -> dict[str, int]:
        """The number of sites expected in a complete batch, per site kind."""
        return dict(Counter(site.kind for site in self._sites))

    def check_names(self) -> None:
        """Raise a ValueError if two site names map to the same wide-format column."""
        site_by_column: dict[str, str] = {}
        for column, site, _ in self._cells():
            if column in site_by_column:
                raise ValueError(
                    f"{site_by_column[column]} and {site.site_name} would share {column}"
                )
            site_by_column[column] = site.site_name

    def columns(self, kind: str) -> dict[str, tuple[int, str]]:
        """Map each wide-format column of one site kind to its site_id and short feature name."""
        self.check_names()
        column_specs = self._cells()
        return {
            name: (site.site_id, feature)
            for name, site, feature in column_specs
            if site.kind == kind
        }

    def _cells(self) -> Iterator[tuple[str, Row, str]]:
        for site in sorted(self._sites, key=lambda site: site.site_name):
            for name in dict.fromkeys(site.required_features):
                feature = SHORT_NAMES.get(name, name)
                yield f"{feature}_{site.site_name[:CODE_LENGTH]}", site, feature

"""Scoring and versioned storage for fitted price models."""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit

from quarterwatt.models import trees
from quarterwatt.models.settings import BoostingParams
from quarterwatt.session import create_small_df
from quarterwatt.sinks.files import CommitLog, Location

FEATURE_VALUES_COL = "feature_values"


def pack_features(features: Sequence[str]) -> Column:
    """Pack the features into one array, far cheaper to store and join than hundreds of columns."""
    return expr(f"array({', '.join(f'double(`{name}`)' for name in features)})").alias(
        FEATURE_VALUES_COL
    )


@dataclass(frozen=True)
class LinearBaseline:
    """A linear model whose residuals the trees are fitted to. Predicts zero by default."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def value(self) -> Column:
        """Return the baseline prediction as a column expression."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))


@dataclass(frozen=True)
class PriceModel:
    """A boosted tree model over named features, with one node table per entry in ``outputs``."""

    features: list[str]
    settings: BoostingParams
    outputs: dict[str, pa.Table]
    start: LinearBaseline = field(default_factory=LinearBaseline)

    def score(self, df: DataFrame) -> DataFrame:
        """Add a prediction column per output. Features match by name; other columns pass through.

        Raises:
            ValueError: if ``df`` is missing any of the model's features.
        """
        missing = sorted(set(self.features) - set(df.columns))
        if missing:
            raise ValueError(f"the rows lack the model's features {', '.join(missing)}")

        def predict(nodes: pa.Table) -> Column:
            @arrow_udf("double")
            def sum_tree_outputs(values: pa.Array) -> pa.Array:
                return pa.array(trees.predict(nodes, trees.to_matrix(values)))

            return self.start.value() + sum_tree_outputs(pack_features(self.features))

        return df.withColumns(
            {name: predict(nodes) for name, nodes in self.outputs.items()}
        )

    def in_stages(self, rounds: Sequence[int]) -> "PriceModel":
        """Return a model for staged predictions, where output NAME_N is NAME after round N."""
        staged_outputs = {
            f"{name}_{last_round}": nodes.filter(pc.field("tree") <= last_round)
            for name, nodes in self.outputs.items()
            for last_round in rounds
        }
        return replace(self, outputs=staged_outputs)


@dataclass(frozen=True)
class ModelStore:
    """Versioned storage for one model. A version is committed only once it is fully written."""

    location: Location

    def exists(self) -> bool:
        """Return whether a model has been saved."""
        return len(self._journal) > 0

    def save(self, model: PriceModel) -> PriceModel:
        """Save a new version, leaving earlier versions unchanged."""
        version = uuid.uuid4().hex
        nodes = pa.concat_tables(
            table.append_column("output", pa.repeat(name, len(table)))
            for name, table in model.outputs.items()
        )
        self.location.spark.createDataFrame(nodes).coalesce(1).write.parquet(
            (self.location / version).path
        )
        self._journal.add(
            {
                "folder": version,
                "features": model.features,
                "settings": asdict(model.settings),
                "outputs": list(model.outputs),
                "start": asdict(model.start),
            }
        )
        return model

    def load(self) -> PriceModel:
        """Load the latest version, including its feature list and settings."""
        entry = self._newest()
        nodes = (
            self._nodes(entry)
            .toArrow()
            .sort_by([("tree", "ascending"), ("node", "ascending")])
        )
        outputs = {
            name: nodes.filter(pc.field("output") == name).select(
                trees.NODE_SCHEMA.names
            )
            for name in entry["outputs"]
        }
        settings = BoostingParams(**entry["settings"])
        baseline = LinearBaseline(**entry["start"])
        return PriceModel(entry["features"], settings, outputs, baseline)

    def split_counts(self) -> DataFrame:
        """Return the number of tree ``splits`` on each ``feature`` in the latest version."""
        entry = self._newest()
        counts_df = self._nodes(entry).groupBy(col("feature").alias("place")).count()
        feature_rows = [
            {"place": i, "feature": name} for i, name in enumerate(entry["features"])
        ]
        names_df = create_small_df(
            self.location.spark, feature_rows, "place int, feature string"
        )
        splits = coalesce("count", lit(0)).alias("splits")
        return names_df.join(counts_df, "place", "left").select("feature", splits)

    @property
    def _journal(self) -> CommitLog:
        return CommitLog(self.location / "_journal")

    def _nodes(self, entry: dict) -> DataFrame:
        return self.location.spark.read.parquet((self.location / entry["folder"]).path)

    def _newest(self) -> dict:
        entry = self._journal.last()
        if entry is None:
            raise FileNotFoundError(f"no model has been saved at {self.location.path}")
        return entry

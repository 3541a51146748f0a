"""Shard vectors by proximity and route each query only to shards that may contain its results.

Centres chosen from a bounded sample partition the rows into cells, and Spark computes each cell's
size and covering radius over all rows. Oversized cells are split recursively, one level at a time,
so the number of cells scales with the row count. Each level is a materialised table with one row
per split cell; only the single row of the root level is ever collected.

Cells are ordered contiguously, identified by their starting row offset, and range-partitioned into
equal-sized shards. A dense cluster that no centres can separate simply spans more shards.

A query first descends through the nearest centres, using the samples along that path to compute a
lower bound on its k-th best score. It then visits every cell that may reach that bound (see
``cells``). This pruning is exact, but skips nothing if the vectors have no cluster structure.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterwatt.llm.cells import (
    Split,
    select_farthest_first_centres,
    filter_by_dimension,
)
from quarterwatt.llm.frames import (
    Batches,
    broadcast_if_small,
    hash_partition_id,
    get_partition_count,
)
from quarterwatt.session import repartition_fixed
from quarterwatt.sinks.files import materialize

SAMPLE_ROWS = 4096
MAX_CHILDREN = 1024
# A balanced tree needs four levels for a trillion rows. The rest allow for nested dense clusters.
MAX_LEVELS = 8

_CELLS_PER_SHARD = 16
_BLOCK_ROWS = 16_384
_VECTORS_AT_ONCE = 512
_HOME = "cell long, size long, lowest double, is_split boolean"
_VISIT = "assured double, cells array<long>, runs array<struct<first: int, last: int>>"

# Takes a cell's split and a batch of its rows, and returns new columns for those rows.
RoutingStep = Callable[[Split, pa.RecordBatch], Sequence]


@dataclass(frozen=True)
class Routing:
    """A tree of cells over a DataFrame with ``vec_id`` and finite ``embedding`` columns.

    Attributes:
        levels: the split cells at each level, root first. Empty if the DataFrame has no rows.
        shards: the number of shards.
        shard_size: the average number of rows per shard.
    """

    levels: Sequence["_Level"]
    shards: int
    shard_size: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        shard_rows: int,
        sample_rows: int = SAMPLE_ROWS,
        max_children: int = MAX_CHILDREN,
    ) -> "Routing":
        """Build the tree, choosing each cell's centres from at most ``sample_rows`` rows.

        Cell statistics are computed over all rows.
        """
        hashed_df = _with_root_cell(
            rows.select(
                "vec_id", "embedding", (_sampling_hash() / 2.0**64).alias("draw")
            )
        )
        num_rows, min_hash = hashed_df.agg(count("*"), F.min("draw")).first()
        pending_df = hashed_df.withColumns(
            {"size": lit(num_rows), "lowest": lit(min_hash)}
        )
        levels = []
        while num_rows:
            if levels:
                pending_df = materialize(
                    levels[-1]
                    .extend(pending_df, _describe_nearest_child, _HOME)
                    .where("is_split")
                )
            centres_df = _with_centres(
                pending_df, shard_rows, sample_rows, max_children
            )
            level = _Level.stored(centres_df, is_top=not levels)
            levels.append(
                level.measured(pending_df, may_split=len(levels) + 1 < MAX_LEVELS)
            )
            if (
                levels[-1]
                .splits.where(array_contains("children.is_split", True))
                .isEmpty()
            ):
                break
        num_shards = get_partition_count(num_rows, shard_rows)
        return cls(levels, num_shards, get_partition_count(num_rows, num_shards))

    def placed(self, rows: DataFrame) -> DataFrame:
        """Assign each row to a ``shard``."""
        if not self.levels:
            return rows.withColumn("shard", lit(0))
        position = col("cell") + pmod(_sampling_hash(), greatest("size", lit(1)))
        shard = call_function("div", position, lit(self.shard_size)).cast("int")
        return self._at_leaves(rows, _describe_nearest_child, _HOME).select(
            *rows.columns, shard.alias("shard")
        )

    def sent(self, queries: DataFrame, k: int) -> DataFrame:
        """Replicate each query to every ``shard`` that may contain one of its top-k rows."""
        if not self.levels:
            return queries.withColumn("shard", lit(0)).where(lit(False))
        frontier_df = queries.withColumn("assured", lit(-np.inf))
        is_multilevel = len(self.levels) > 1
        if is_multilevel:
            probed_df = self._at_leaves(
                frontier_df, partial(_probe, k=k), f"assured double, {_HOME}"
            )
            frontier_df = probed_df.select(frontier_df.columns)
        frontier_df = _with_root_cell(frontier_df)
        shard_range_dfs = []
        for level in self.levels:
            visits_df = level.extend(
                frontier_df,
                partial(_route_queries, k=k, shard_size=self.shard_size),
                _VISIT,
            )
            visits_df = (
                visits_df if level is self.levels[-1] else materialize(visits_df)
            )
            shard_range_dfs.append(visits_df.select(*queries.columns, inline("runs")))
            frontier_df = visits_df.select(
                *queries.columns, "assured", explode("cells").alias("cell")
            )
        shard = explode(sequence("first", "last")).alias("shard")
        routed_df = _union_all(shard_range_dfs).select(*queries.columns, shard)
        # Deduplicate, since a shard can span the boundary between two split cells.
        return routed_df.distinct() if is_multilevel else routed_df

    def _at_leaves(self, rows: DataFrame, step: RoutingStep, schema: str) -> DataFrame:
        """Apply ``step`` at each level until every row reaches a leaf cell."""
        rows, leaf_dfs = _with_root_cell(rows), []
        for level in self.levels:
            routed_df = level.extend(rows, step, schema)
            routed_df = (
                routed_df if level is self.levels[-1] else materialize(routed_df)
            )
            leaf_dfs.append(routed_df.where(~col("is_split")))
            rows = routed_df.where("is_split")
        return _union_all(leaf_dfs)


@dataclass(frozen=True)
class _Level:
    """One level's materialised ``splits``. At the root, ``top`` holds the single collected row."""

    splits: DataFrame
    top: Split | None

    @classmethod
    def stored(cls, splits: DataFrame, is_top: bool) -> "_Level":
        splits = materialize(splits)
        return cls(splits, Split.from_row(splits.toArrow()) if is_top else None)

    def measured(self, rows: DataFrame, may_split: bool) -> "_Level":
        """Return this level with each cell's ``children`` statistics, computed over all its rows.

        An oversized child is split again if it is substantially smaller than its parent or is a
        tight cluster. Otherwise the centres only separated outliers, as would another split.
        """
        assigned_df = self.extend(
            rows,
            _assign_nearest_child,
            "child int, distance double",
            kept=["cell", "draw"],
        )
        aggregations = {
            "radius": F.max("distance"),
            "size": count("*"),
            "lowest": F.min("draw"),
            "spread": avg("distance"),
        }
        children_df = (
            assigned_df.groupBy("cell", "child")
            .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
            .groupBy("cell")
            .agg(collect_list(struct("child", *aggregations)).alias("children"))
        )

        def with_split_flag(child: Column) -> Column:
            size = child["size"]
            is_tight = child["spread"] <= 0.1 * col("extent")
            is_oversized = (size > col("leaf_rows")) & (child["radius"] > 0)
            is_split = (
                is_oversized
                & ((size <= 0.75 * col("size")) | is_tight)
                & lit(may_split)
            )
            return child.dropFields("spread").withField("is_split", is_split)

        splits = self.splits.join(children_df.hint("merge"), "cell")
        splits = splits.withColumn("children", transform("children", with_split_flag))
        return _Level.stored(splits, is_top=self.top is not None)

    def extend(
        self,
        rows: DataFrame,
        step: RoutingStep,
        schema: str,
        kept: Sequence[str] | None = None,
    ) -> DataFrame:
        """Apply ``step`` to rows and their ``cell``'s split to compute the columns in ``schema``.

        Below the root, each cell's rows are salted into blocks and its split is replicated to each.
        """
        step_schema = StructType.fromDDL(schema)
        root_split = self.top
        kept = kept or [name for name in rows.columns if name not in step_schema.names]
        output_schema = StructType(
            [*rows.select(*kept).schema, *step_schema]
        ).toNullable()
        arrow_schema = to_arrow_schema(output_schema)

        def process_batches(split: Split, batches: Batches) -> Batches:
            for batch in batches:
                for start in range(0, len(batch), _VECTORS_AT_ONCE):
                    chunk = batch[start : start + _VECTORS_AT_ONCE]
                    columns = [*chunk.select(kept).columns, *step(split, chunk)]
                    yield pa.record_batch(columns, arrow_schema)

        def process_block(block: pa.Table, split: pa.Table) -> pa.Table:
            batches = process_batches(Split.from_row(split), block.to_batches())
            return pa.Table.from_batches(batches, arrow_schema)

        if root_split is not None:
            return rows.mapInArrow(partial(process_batches, root_split), output_schema)
        block_counts_df = rows.groupBy("cell").agg(
            ceil(count("*") / _BLOCK_ROWS).alias("blocks")
        )
        block_counts_df = broadcast_if_small(materialize(block_counts_df))
        row_salt = hash_partition_id(_sampling_hash(), col("blocks"))
        all_salts = explode(sequence(lit(0), col("blocks").cast("int") - 1))

        def group_by_block(df: DataFrame, salt: Column) -> GroupedData:
            salted_df = (
                df.join(block_counts_df, "cell").withColumn("part", salt).drop("blocks")
            )
            return repartition_fixed(salted_df, "cell", "part").groupBy("cell", "part")

        cogrouped = group_by_block(rows, row_salt).cogroup(
            group_by_block(self.splits, all_salts)
        )
        return cogrouped.applyInArrow(process_block, output_schema)


def _with_centres(
    rows: DataFrame, shard_rows: int, sample_rows: int, max_children: int
) -> DataFrame:
    """Return each cell's sample, centres, extent and the maximum size of a leaf child.

    A cell that needs more than ``max_children`` children gets a few coarse ones, which are all
    split again, so leaf granularity is independent of the row count. If that would leave most of
    its rows in one child, the cell gets the maximum number of children instead.
    """

    def select_centres(candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("draw")[:sample_rows]
        unique_indices = np.unique(candidates["vec_id"].to_numpy(), return_index=True)[
            1
        ]
        embeddings = candidates["embedding"].take(unique_indices)
        size = candidates["size"][0].as_py()
        dimension = np.bincount(pc.list_value_length(embeddings).to_numpy()).argmax()
        sample = filter_by_dimension(embeddings, dimension)[1]
        target_children = get_partition_count(size, shard_rows) * _CELLS_PER_SHARD
        largest_share = 1.0
        if target_children > max_children:
            coarse_children = min(
                4 * get_partition_count(target_children, max_children), max_children
            )
            centres, largest_share = select_farthest_first_centres(
                sample, coarse_children
            )
            leaf_rows = get_partition_count(shard_rows, _CELLS_PER_SHARD)
        if largest_share > 0.5:
            centres = select_farthest_first_centres(
                sample, min(target_children, max_children)
            )[0]
            leaf_rows = shard_rows
        extent = np.linalg.norm(centres - centres[0], axis=1).max()
        scalar_fields = {
            "cell": candidates["cell"][0].as_py(),
            "size": size,
            "leaf_rows": leaf_rows,
        }
        vector_fields = {"sample": list(sample), "centres": list(centres)}
        return pa.Table.from_pylist(
            [scalar_fields | {"width": dimension, "extent": extent} | vector_fields]
        )

    # Hashes are uniform, so this range above a cell's minimum hash slightly oversamples the cell.
    is_candidate = col("draw") - col("lowest") <= (1.5 * sample_rows + 100) / col(
        "size"
    )
    candidates_df = (
        rows.where(is_candidate)
        .select("cell", "size", "vec_id", "embedding", "draw")
        .distinct()
    )
    scalar_ddl = "cell long, size long, leaf_rows long, width long"
    matrix_type = "array<array<double>>"
    schema = f"{scalar_ddl}, extent double, sample {matrix_type}, centres {matrix_type}"
    return (
        repartition_fixed(candidates_df, "cell")
        .groupBy("cell")
        .applyInArrow(select_centres, schema)
    )


def _assign_nearest_child(split: Split, rows: pa.RecordBatch) -> Sequence:
    return split.nearest(rows["embedding"])


def _describe_nearest_child(split: Split, rows: pa.RecordBatch) -> Sequence:
    child_indices, _ = split.nearest(rows["embedding"])
    return [
        values[child_indices]
        for values in (split.starts, split.sizes, split.lowest, split.is_split)
    ]


def _probe(split: Split, queries: pa.RecordBatch, k: int) -> Sequence:
    return _update_score_lower_bound(split, queries, k), *_describe_nearest_child(
        split, queries
    )


def _route_queries(
    split: Split, queries: pa.RecordBatch, k: int, shard_size: int
) -> Sequence:
    """Return each query's score lower bound, non-leaf children to visit and leaf shard ranges."""
    lower_bounds = _update_score_lower_bound(split, queries, k)
    is_candidate = split.promising(queries["embedding"], lower_bounds)
    nonleaf_query_idx, child_idx = np.nonzero(is_candidate & split.is_split)
    next_cells = _group_by_query(
        nonleaf_query_idx, pa.array(split.starts[child_idx]), len(queries)
    )

    query_idx, child_idx = np.nonzero(is_candidate & ~split.is_split)
    first, last = (
        np.array([split.starts[child_idx], split.starts[child_idx + 1] - 1])
        // shard_size
    )
    same_query_idx = np.flatnonzero(query_idx[1:] == query_idx[:-1]) + 1
    first[same_query_idx] = np.maximum(
        first[same_query_idx], last[same_query_idx - 1] + 1
    )
    shard_ranges = pa.record_batch(
        {"first": first.astype(np.int32), "last": last.astype(np.int32)}
    )
    shard_ranges = shard_ranges.filter(first <= last).to_struct_array()
    return (
        lower_bounds,
        next_cells,
        _group_by_query(query_idx[first <= last], shard_ranges, len(queries)),
    )


def _update_score_lower_bound(
    split: Split, queries: pa.RecordBatch, k: int
) -> np.ndarray:
    return np.fmax(
        queries["assured"].to_numpy(), split.assured(queries["embedding"], k)
    )


def _group_by_query(
    query_indices: np.ndarray, values: pa.Array, queries: int
) -> pa.Array:
    return pa.ListArray.from_arrays(
        query_indices.searchsorted(np.arange(queries + 1)), values
    )


def _with_root_cell(rows: DataFrame) -> DataFrame:
    return rows.withColumn("cell", lit(0).cast("long"))


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda rows, other: rows.unionByName(other), dfs)


def _sampling_hash() -> Column:
    return xxhash64("vec_id", "embedding")

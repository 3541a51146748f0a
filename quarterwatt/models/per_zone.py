"""Per-zone gradient boosting models, trained entirely on the executors.

Uses the same learner as the pooled models. Each zone's rows are hashed into blocks of bounded size,
and every block holds a copy of its zone's booster state. In each pass, Spark aggregates the block
histograms by zone and query, computes the decisions on the executors, and joins them back to the
zone's blocks without reshuffling the blocks. The number of scans and jobs is therefore independent
of the number of zones. A single-block zone needs no aggregation and is trained within one task.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import closing

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    pmod,
    rank,
    size,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from quarterwatt.markets import Market
from quarterwatt.models.boosting import BINNING_ROWS, row_hash, target_summary_aggs
from quarterwatt.models.growth import Booster
from quarterwatt.models.lineage import CheckpointChain
from quarterwatt.models.model import FEATURE_VALUES_COL, pack_features
from quarterwatt.models.questions import (
    merge_stats,
    downcast_stats,
    predicted,
    compute_block_stats,
)
from quarterwatt.models.settings import BoostingParams
from quarterwatt.models.trees import (
    NODE_SCHEMA,
    to_matrix,
    compute_bin_edges,
    quantize_features,
    predict,
)
from quarterwatt.sinks.files import materialize

SETTINGS = BoostingParams(
    n_trees=50,
    max_depth=3,
    learning_rate=0.15,
    min_leaf_rows=50,
    max_bins=64,
    feature_fraction=0.5,
)

_BLOCK_ROWS = 8_000
_FEWEST_TASK_ROWS = 40_000
_MOST_TASK_ROWS = 1_000_000
_MODELS = "zone_id bigint, nodes array<struct<tree int, node int, feature int, left int, value double>>"


def get_zone_features(market: Market) -> list[str]:
    """Return the ten price and time features that zone models split on most on training days."""
    return [
        *(f"{market.price}_mean_{days}d" for days in (2, 3, 5)),
        f"hour_mean_{market.price}",
        f"daily_mean_{market.price}",
        f"daily_mean_mcp_{market.other}",
        "tb",
        "cos_tb",
        "sin_tb",
        "dow",
    ]


def fit_zone_models(
    train_df: DataFrame, features: Sequence[str], settings: BoostingParams = SETTINGS
) -> DataFrame:
    """Fit the models and return one row per zone with its tree ``nodes`` and ``features``."""
    spark = train_df.sparkSession
    num_rows = train_df.count()
    min_tasks = min(
        math.ceil(num_rows / _FEWEST_TASK_ROWS), spark.sparkContext.defaultParallelism
    )
    num_tasks = max(math.ceil(num_rows / _MOST_TASK_ROWS), min_tasks, 1)
    rows = train_df.select("zone_id", row_hash(), "target", pack_features(features))

    def export_model(item: tuple[tuple, dict]) -> Iterator[tuple]:
        (zone, part), block = item
        if part == 0:
            nodes = Booster.restored(block["booster"]).nodes(block["edges"])
            yield zone, nodes.select(NODE_SCHEMA.names).to_pylist()

    def fit_if_single_block(block: dict) -> dict:
        if block["parts"] > 1:
            return block
        booster = Booster.restored(block["booster"])
        outputs = block["outputs"]
        while not booster.is_done:
            queries, num_applied = dict(enumerate(booster.questions())), len(
                booster.measured
            )
            totals = compute_block_stats(block, outputs, booster.pending, queries)
            booster.advance(
                [queries[query_id].decide(total) for query_id, total in totals]
            )
            outputs = predicted(block, outputs, booster.measured[num_applied:])
        return {"booster": booster.state(), "edges": block["edges"], "parts": 1}

    zone_blocks = (
        _build_zone_blocks(rows, settings)
        .partitionBy(num_tasks)
        .mapValues(fit_if_single_block)
    )
    with closing(CheckpointChain(spark, zone_blocks)) as initial_chain:
        single_blocks = initial_chain.newest().filter(
            lambda item: item[1]["parts"] == 1
        )
        blocks = initial_chain.newest().filter(lambda item: item[1]["parts"] > 1)
        with closing(CheckpointChain(spark, blocks)) as training_chain:
            while blocks.filter(
                lambda item: not Booster.restored(item[1]["booster"]).is_done
            ).count():
                blocks = training_chain.extend(_run_pass(training_chain.newest()))
            models_rdd = single_blocks.union(blocks).flatMap(export_model)
            models = materialize(spark.createDataFrame(models_rdd, _MODELS))
    return models.withColumn("features", lit(list(features)))


def score_zones(
    rows: DataFrame, models: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add the ``raw_point`` prediction, dropping zones without a model trained on ``features``.

    Intended for a few days of rows per zone.
    """

    def score_zone(zone_rows: pa.Table, zone_models: pa.Table) -> pa.Table:
        if not (len(zone_rows) and len(zone_models)):
            return zone_rows.slice(0, 0).append_column(
                "raw_point", pa.array([], pa.float64())
            )
        nodes = pa.Table.from_struct_array(zone_models["nodes"][0].values)
        predictions = predict(nodes, to_matrix(zone_rows[FEATURE_VALUES_COL]))
        return zone_rows.append_column("raw_point", [predictions])

    packed_df = rows.select("*", pack_features(features))
    models_by_zone = models.filter(col("features") == lit(list(features))).groupBy(
        "zone_id"
    )
    schema = StructType([*packed_df.schema, StructField("raw_point", DoubleType())])
    return (
        packed_df.groupBy("zone_id")
        .cogroup(models_by_zone)
        .applyInArrow(score_zone, schema)
        .drop(FEATURE_VALUES_COL)
    )


def _build_zone_blocks(rows: DataFrame, settings: BoostingParams) -> RDD:
    """Build quantized blocks keyed by (zone, part), with ``booster`` state and ``parts`` count."""
    params = settings.plain()
    num_parts = ceil(col("rows") / _BLOCK_ROWS)
    zones_df = rows.groupBy("zone_id").agg(*target_summary_aggs(col("target")))
    zones_df = materialize(zones_df.withColumn("parts", num_parts))
    joined_df = rows.join(zones_df.select("zone_id", "rows", "parts"), "zone_id")
    key_low_bits = pmod("key", lit(2**32)).cast("double")
    flat_rows = flatten(
        collect_list(concat(array("target", key_low_bits), FEATURE_VALUES_COL))
    )

    # Keys are uniformly distributed, so prefilter to each zone's lowest keys. This bounds the
    # number of rows shuffled for ranking, regardless of zone size.
    candidates_df = joined_df.filter(
        (col("key") / 2.0**64 + 0.5) * col("rows") <= 1.5 * BINNING_ROWS + 100
    )
    ranked_df = candidates_df.withColumn(
        "rank", rank().over(Window.partitionBy("zone_id").orderBy("key"))
    )
    samples = ranked_df.filter(col("rank") <= BINNING_ROWS).groupBy("zone_id")
    samples = samples.agg(
        flat_rows.alias("sample"), F.max(size(FEATURE_VALUES_COL)).alias("width")
    )
    blocks_df = joined_df.groupBy("zone_id", pmod("key", "parts").alias("part")).agg(
        flat_rows.alias("own")
    )

    def quantize_block(row: Row) -> tuple[tuple, dict]:
        matrix, sample = (
            np.reshape(values, (-1, 2 + row.width)) for values in (row.own, row.sample)
        )
        edges = compute_bin_edges(sample[:, 2:])
        booster = Booster(params, row.width, row, sample[:, 0])
        return (row.zone_id, row.part), {
            "codes": quantize_features(matrix[:, 2:], edges),
            "target": matrix[:, 0].copy(),
            "keys": matrix[:, 1].astype(np.uint32),
            "is_valid": False,
            "outputs": booster.start,
            "booster": booster.state(),
            "parts": row.parts,
            "edges": None if row.part else edges,
        }

    return blocks_df.join(zones_df.join(samples, "zone_id"), "zone_id").rdd.map(
        quantize_block
    )


def _run_pass(blocks: RDD) -> RDD:
    """Run one training pass and return the updated blocks, preserving their partitioning."""

    def compute_partial_stats(item: tuple[tuple, dict]) -> Iterator[tuple]:
        (zone, _), block = item
        booster = Booster.restored(block["booster"])
        queries = {} if booster.is_done else dict(enumerate(booster.questions()))
        for query_id, stats in compute_block_stats(
            block, block["outputs"], booster.pending, queries
        ):
            yield (zone, block["parts"], query_id), (
                queries[query_id],
                downcast_stats(stats),
            )

    def fan_out_decision(item: tuple[tuple, tuple]) -> list[tuple]:
        (zone, num_parts, query_id), (query, total) = item
        decision = query_id, query.decide(total)
        return [((zone, part), decision) for part in range(num_parts)]

    def apply_decisions(group: tuple) -> dict:
        (block,), decisions = group[0], dict(group[1])
        booster = Booster.restored(block["booster"])
        num_applied = len(booster.measured)
        if decisions:
            booster.advance([decisions[query_id] for query_id in range(len(decisions))])
        outputs = predicted(block, block["outputs"], booster.measured[num_applied:])
        return block | {"booster": booster.state(), "outputs": outputs}

    num_tasks = blocks.getNumPartitions()
    totals = blocks.flatMap(compute_partial_stats).reduceByKey(
        lambda a, b: (a[0], merge_stats(a[1], b[1])), num_tasks
    )
    return blocks.cogroup(
        totals.flatMap(fan_out_decision).partitionBy(num_tasks), num_tasks
    ).mapValues(apply_decisions)

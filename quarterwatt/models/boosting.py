"""Distributed gradient boosting that trains multiple models in shared passes over the data.

Rows are binned once into cached blocks that carry their models' running predictions. Each pass is a
two-stage job: every task aggregates the histograms of its blocks, and a shuffle by model, tree and
nodes sends them to the reducers that choose the splits. Only those decisions are collected. Blocks
are stored in an RDD because DataFrame query planning would take longer than a short pass.

Every row shard needs its own histogram. So when there are more tasks than the rows can keep busy,
the models are also split into groups (``teams``), and each task handles one shard and one group.
"""

import gc
import logging
import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import cache
from itertools import batched, groupby, zip_longest

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lit, pmod, xxhash64

from quarterwatt.functions.prices import LOWER_QUANTILE, UPPER_QUANTILE
from quarterwatt.markets import ZONE_SLOT_KEYS
from quarterwatt.models.growth import Booster
from quarterwatt.models.lineage import CheckpointChain
from quarterwatt.models.linear import fit_linear_baseline
from quarterwatt.models.model import (
    FEATURE_VALUES_COL,
    LinearBaseline,
    PriceModel,
    pack_features,
)
from quarterwatt.models.questions import (
    BLOCK_ROWS,
    StatsQuery,
    accumulate_stats,
    predicted,
    compute_block_stats,
    sparsify_stats,
)
from quarterwatt.models.settings import BoostingParams
from quarterwatt.models.trees import (
    NODE_SCHEMA,
    Tree,
    to_matrix,
    compute_bin_edges,
    select_code_dtype,
    quantize_features,
)
from quarterwatt.operators.sampling import sample_by_hash

log = logging.getLogger(__name__)

# Map each model output to the quantile it predicts; None stands for the mean.
POINT = {"raw_point": None}
BAND_QUANTILES = {"raw_lower": LOWER_QUANTILE, "raw_upper": UPPER_QUANTILE}
POINT_AND_BAND = POINT | BAND_QUANTILES

# Training rows sampled (by lowest hash) to compute bin edges and initial quantile predictions.
BINNING_ROWS = 10_000
# Number of histogram updates that justifies the overhead of launching a task.
TASK_WORK = 4_000_000

_BLOCK_VALUES = 16_000_000
_FEWEST_SHARE_ROWS = 2 * BLOCK_ROWS
_MOST_SHARE_VALUES = 250_000_000
_MOST_HELD_BYTES = 160_000_000
_CELLS_PER_JOB = 8_000_000
_CELLS_PER_REDUCER = 1_000_000
_FEWEST_MODULE_OBJECTS = 10_000
_TREES_PER_CACHING = 48

_Job = list[tuple[int, StatsQuery]]


@dataclass(frozen=True)
class BoostingResult:
    """A model's node table as of its best round, and its error metrics for every round run."""

    details: pa.Table
    best_round: int
    train_rmse: list[float]
    valid_mape: list[float]

    @property
    def nodes(self) -> pa.Table:
        """The node table with only the columns needed for scoring."""
        return self.details.select(NODE_SCHEMA.names)


def fit(
    rows: DataFrame,
    features: Sequence[str],
    settings: BoostingParams,
    outputs: Mapping[str, float | None] = POINT,
    **n_trees: int,
) -> PriceModel:
    """Fit a model to ``target``. ``n_trees`` overrides ``settings.n_trees`` by output name."""
    baseline = (
        fit_linear_baseline(rows, features)
        if settings.linear_start
        else LinearBaseline()
    )
    residual = (col("target") - baseline.value()).alias("target")
    train_df = rows.select(*ZONE_SLOT_KEYS, pack_features(features), residual)
    configs = [
        replace(
            settings, quantile=quantile, n_trees=n_trees.get(name, settings.n_trees)
        )
        for name, quantile in outputs.items()
    ]
    results = boost(train_df.withColumn("is_valid", lit(False)), configs)
    nodes = {name: result.nodes for name, result in zip(outputs, results)}
    return PriceModel(list(features), settings, nodes, baseline)


def boost(
    rows: DataFrame, configs: Sequence[BoostingParams], tasks: int | None = None
) -> list[BoostingResult]:
    """Fit one model per config, holding out the ``is_valid`` rows for early stopping.

    Rows need a zone, a slot, ``feature_values`` and a ``target``, which must be nonzero in
    validation rows. Each model is independent of the other configs and of the number of ``tasks``,
    which by default is derived from the estimated workload.
    """
    rows = rows.select(row_hash(), FEATURE_VALUES_COL, "target", "is_valid")
    target_stats = rows.agg(
        *target_summary_aggs(expr("if(is_valid, NULL, target)"))
    ).first()
    train_df = rows.filter("NOT is_valid")
    sample = sample_by_hash(
        train_df, col("key"), BINNING_ROWS, target_stats.train_rows
    ).toArrow()
    edges = compute_bin_edges(to_matrix(sample[FEATURE_VALUES_COL]))
    target_sample = sample["target"].to_numpy()
    boosters = [
        Booster(cfg.plain(), len(edges), target_stats, target_sample) for cfg in configs
    ]

    workload = target_stats.train_rows * sum(
        booster.work_per_row for booster in boosters
    )
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = tasks or min(math.ceil(workload / TASK_WORK), n_cores)
    n_shards = max(
        min(math.ceil(target_stats.rows / _FEWEST_SHARE_ROWS), tasks),
        math.ceil(tasks / len(configs)),
        math.ceil(target_stats.rows * (len(edges) + len(configs)) / _MOST_SHARE_VALUES),
    )
    groups = _balance_model_groups(boosters, max(tasks // n_shards, 1))
    dtype = select_code_dtype(cfg.max_bins for cfg in configs)
    blocks = _build_binned_blocks(rows, edges, dtype, n_shards, groups)
    code_bytes = len(edges) * np.dtype(dtype).itemsize
    with closing(CheckpointChain(rows.sparkSession, blocks)) as lineage:
        n_cached_trees, n_passes = dict.fromkeys(range(len(configs)), 0), 0
        while active := {
            n: booster for n, booster in enumerate(boosters) if not booster.is_done
        }:
            new_trees = {
                n: booster.measured[n_cached_trees[n] :]
                for n, booster in active.items()
            }
            pairs, n_passes = _caught_up(lineage.newest(), new_trees), n_passes + 1
            if _should_recache(new_trees, code_bytes):
                n_cached_trees = {
                    n: len(booster.measured) for n, booster in active.items()
                }
                lineage.extend(pairs)
            # Each row stores its bin codes, a key, a target and a prediction per model in its group.
            row_bytes = (
                code_bytes
                + 12
                + 8 * max(len(active.keys() & group) for group in groups)
            )
            fits_in_memory = (
                target_stats.rows / n_shards * row_bytes <= _MOST_HELD_BYTES
            )
            _run_pass(pairs, active, groups, n_shards if fits_in_memory else 1)
    rounds = ", ".join(str(len(booster.train_rmse)) for booster in boosters)
    log.info("boosted for %s rounds in %d passes", rounds, n_passes)
    return [
        BoostingResult(b.nodes(edges), b.best_round, b.train_rmse, b.valid_mape)
        for b in boosters
    ]


def row_hash() -> Column:
    """Return the hash key used to partition and sample rows."""
    return xxhash64(*ZONE_SLOT_KEYS).alias("key")


def target_summary_aggs(target: Column) -> list[Column]:
    """Return aggregates to initialize a ``Booster``. Decimals make the mean order-independent."""
    return [
        count("*").alias("rows"),
        count(target).alias("train_rows"),
        avg(target.try_cast("decimal(28, 10)")).cast("double").alias("mean"),
        (F.max(target) - F.min(target)).alias("spread"),
    ]


def _balance_model_groups(
    boosters: Sequence[Booster], n_groups: int
) -> list[dict[int, float]]:
    """Split models into load-balanced groups, each mapping model ID to initial prediction."""
    groups = [{} for _ in range(n_groups)]
    loads = np.zeros(n_groups)
    for model_id, booster in sorted(
        enumerate(boosters), key=lambda item: -item[1].work_per_row
    ):
        groups[loads.argmin()][model_id] = booster.start
        loads[loads.argmin()] += booster.work_per_row
    return groups


def _build_binned_blocks(
    rows: DataFrame, edges: np.ndarray, dtype: type, n_shards: int, teams: list[dict]
) -> RDD:
    """Build an RDD of (block, predictions) pairs, with one partition per shard and model group.

    Features are binned map-side, so the shuffle moves one or two bytes per value instead of eight.
    """
    max_rows = min(
        BLOCK_ROWS, math.ceil(_BLOCK_VALUES / (len(edges) + max(map(len, teams))))
    )

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            row_codes = quantize_features(
                to_matrix(batch[FEATURE_VALUES_COL]), edges, dtype
            ).T.copy()
            codes = pa.array([row.tobytes() for row in row_codes], pa.binary())
            yield batch.select(["key", "target", "is_valid"]).append_column(
                "codes", codes
            )

    def serialize_block(
        chunks: list[tuple], is_valid: bool, group: int
    ) -> pa.RecordBatch:
        codes, target, keys = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*chunks)
        )
        block = {"codes": codes, "target": target, "keys": keys, "is_valid": is_valid}
        return pa.record_batch(
            {"pair": [pickle.dumps((block | {"team": group}, teams[group]))]}
        )

    def assemble_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers: dict[tuple, list] = {}
        for batch in (
            b[i : i + max_rows] for b in batches for i in range(0, len(b), max_rows)
        ):
            for is_valid in batch["is_valid"].unique().to_pylist():
                subset = batch.filter(np.asarray(batch["is_valid"]) == is_valid)
                buffer_key = is_valid, subset["team"][0].as_py()
                if (
                    sum(len(keys) for *_, keys in buffers.get(buffer_key, []))
                    + len(subset)
                    > max_rows
                ):
                    yield serialize_block(buffers.pop(buffer_key), *buffer_key)
                row_codes = np.frombuffer(b"".join(subset["codes"].to_pylist()), dtype)
                codes, keys = (
                    row_codes.reshape(len(subset), -1).T.copy(),
                    subset["key"].to_numpy(),
                )
                chunk = codes, subset["target"].to_numpy(), keys.astype(np.uint32)
                buffers.setdefault(buffer_key, []).append(chunk)
        yield from (
            serialize_block(chunks, *buffer_key)
            for buffer_key, chunks in buffers.items()
        )

    typed_df = rows.withColumn("target", col("target").cast("double"))
    binned_df = typed_df.mapInArrow(
        bin_batches, "key bigint, target double, is_valid boolean, codes binary"
    )
    replicated_df = binned_df.withColumn("team", explode(lit(list(range(len(teams))))))
    partition_id = pmod("key", lit(n_shards)).cast("int") * len(teams) + col("team")
    blocks_df = replicated_df.repartitionById(
        n_shards * len(teams), partition_id
    ).mapInArrow(assemble_blocks, "pair binary")
    return blocks_df.rdd.map(lambda row: pickle.loads(row.pair))


def _caught_up(pairs: RDD, newer: Mapping[int, Sequence[Tree]]) -> RDD:
    """Update each block's predictions with the ``newer`` trees, dropping models not listed."""

    def update_predictions(pair: tuple[dict, dict]) -> tuple[dict, dict]:
        block, outputs = pair
        return block, {
            n: predicted(block, outputs[n], newer[n]) for n in outputs if n in newer
        }

    return pairs.map(update_predictions)


def _should_recache(newer: Mapping[int, Sequence[Tree]], code_bytes: int) -> bool:
    """Return whether to recache the blocks so that later passes need not re-evaluate these trees.

    Per row, traversing one tree level costs about as much as caching one byte, so narrow rows with
    deep trees are recached often, and wide rows rarely.
    """
    depths = [
        int(tree.nodes["depth"][-1]) for trees in newer.values() for tree in trees
    ]
    return len(depths) >= _TREES_PER_CACHING or sum(depths) >= code_bytes + 8 * len(
        newer
    )


def _run_pass(
    pairs: RDD, boosters: Mapping[int, Booster], teams: list[dict], jobs_per_scan: int
) -> None:
    """Advance the models by one pass. Each scan serves up to ``jobs_per_scan`` jobs per group."""
    group_queries = (
        [
            (n, query)
            for n in group
            if n in boosters
            for query in boosters[n].questions()
        ]
        for group in teams
    )
    decisions = {model_id: [] for model_id in boosters}
    for scan in batched(
        zip_longest(*map(_batch_queries, group_queries), fillvalue=[]), jobs_per_scan
    ):
        jobs = [job for jobs_by_group in scan for job in jobs_by_group]
        results = _decided(pairs, boosters, jobs, len(teams))
        for (job_id, query_id), decision in sorted(results.items()):
            decisions[jobs[job_id][query_id][0]].append(decision)
    for model_id, booster in boosters.items():
        booster.advance(decisions[model_id])


def _batch_queries(asked: _Job) -> Iterator[_Job]:
    """Batch a model group's queries into jobs, bounding the size of each job's statistics."""
    job, n_cells = [], 0
    for model_id, query in asked:
        if n_cells >= _CELLS_PER_JOB:
            yield job
            job, n_cells = [], 0
        job.append((model_id, query))
        n_cells += query.cells
    yield job


def _decided(
    pairs: RDD, boosters: Mapping[int, Booster], jobs: Sequence[_Job], teams: int
) -> dict:
    """Run jobs assigned round-robin to the model groups; return decisions by (job ID, query ID).

    A task with several jobs keeps its blocks in memory and emits each job's totals before the next.
    """
    n_jobs = len(jobs)
    n_tasks = pairs.getNumPartitions()
    # Pickle each job separately so that a task deserializes only its own group's queries.
    pickled_jobs = [
        cloudpickle.dumps((job, {n: boosters[n].pending for n in dict(job)}))
        for job in jobs
    ]

    def aggregate_by_key(records: Iterator[tuple]) -> Iterator[tuple]:
        # Workers run the GC after every task; freezing avoids rescanning all loaded modules.
        if len(gc.get_objects()) > _FEWEST_MODULE_OBJECTS > gc.get_freeze_count():
            gc.freeze()
        totals, queries = {}, {}
        for key, query, partial in records:
            totals[key], queries[key] = (
                accumulate_stats(query, totals.get(key), partial),
                query,
            )
        return ((key, query, totals.pop(key)) for key, query in queries.items())

    def iter_block_stats(
        partition: Iterable[tuple[dict, dict]], job_offset: int
    ) -> Iterator[tuple]:
        unpickle = cache(pickle.loads)
        for block, outputs in partition:
            job_id = job_offset + block["team"]
            job, pending = unpickle(pickled_jobs[job_id])
            for model_id, entries in groupby(enumerate(job), lambda item: item[1][0]):
                queries = {query_id: query for query_id, (_, query) in entries}
                for query_id, stats in compute_block_stats(
                    block, outputs[model_id], pending[model_id], queries
                ):
                    yield (job_id, query_id), queries[query_id], (None, stats)

    def combine_partition(partition: Iterator[tuple[dict, dict]]) -> Iterator[tuple]:
        blocks = list(partition) if n_jobs > teams else partition
        for job_offset in range(0, n_jobs, teams):
            for key, query, total in aggregate_by_key(
                iter_block_stats(blocks, job_offset)
            ):
                yield key, sparsify_stats(query, total)

    def reduce_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        load_job = cache(lambda job_id: pickle.loads(pickled_jobs[job_id])[0])
        partials = (
            (key, load_job(key[0])[key[1]][1], partial) for key, partial in records
        )
        for key, query, total in aggregate_by_key(partials):
            yield key, query.decide(total)

    n_cells = sum(query.cells for job in jobs for _, query in job) * n_tasks / teams
    n_reducers = min(
        math.ceil(n_cells / _CELLS_PER_REDUCER), sum(map(len, jobs)), n_tasks
    )
    decisions_rdd = (
        pairs.mapPartitions(combine_partition)
        .partitionBy(n_reducers, lambda key: key[0] + key[1] * n_jobs)
        .mapPartitions(reduce_partition)
    )
    decisions = decisions_rdd.collectAsMap()
    decisions_rdd.cleanShuffleDependencies()
    return decisions

"""Interleave sources to match target weights using proportionate-fair (Pfair) scheduling.

Each source's documents are shuffled and split into fixed-size blocks. Block k (zero-based) of a
source with weight w is released at slot floor(k / w) and due before slot ceil((k + 1) / w). Each
slot is assigned the released block with the earliest deadline. This keeps every source less than
one block from its share, so every window of the stream has the target mix (Baruah et al. 1996).

Weights are not rounded. Tasks stream through a bounded number of slot ranges and documents are
joined to their block's slot, so no global sort is needed.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lit,
    map_from_arrays,
    octet_length,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quarterwatt.llm.frames import (
    Batches,
    broadcast_if_small,
    repartition_round_robin,
    get_partition_count,
    unique_column_name,
    get_task_count,
)
from quarterwatt.llm.pfair import Schedule, linked_ranges
from quarterwatt.sinks.files import materialize

BLOCK_BYTES = 8192
MAX_SOURCES = 10_000

_STRIPE_BYTES = 32 << 20
_STRIPES_PER_BAND = 128
_RANGE_BLOCKS = 16_384
# A range carries over up to one block per source, which must remain a small part of its work.
_RANGE_BLOCKS_PER_SOURCE = 64
# Limits on the range count and total carried-over blocks. Ranges grow to stay within them.
_MAX_RANGES = 4096
_MAX_HANDED_ON = 2_000_000
_RANGES = pa.schema(
    {
        "number": "int32",
        "start": "int64",
        "stop": "int64",
        "waiting": pa.list_(pa.int32()),
    }
)
_TURNS = pa.schema(
    {"source": "string", "weight": "double"}
    | dict.fromkeys(["block", "release", "deadline", "slot"], "int64")
)

Weights = Mapping[str | None, float]


def compute_tempered_weights(
    docs: DataFrame, exponent: float = 0.5, keep: float = 0.8
) -> Weights:
    """Return weights proportional to ``size ** exponent``, sampling a ``keep`` fraction of bytes.

    Each source's allocation is capped at its size, so a tiny source does not end the mix early.
    """
    weights, sizes = {}, _collect_source_bytes(docs)
    budget = keep * sum(sizes.values())
    normalizer = sum(size**exponent for size in sizes.values())
    for source, size in sorted(
        sizes.items(), key=lambda item: item[1] ** (1 - exponent)
    ):
        weights[source] = min(size, budget * size**exponent / normalizer)
        budget = budget - weights[source]
        normalizer = normalizer - size**exponent
    total = sum(weights.values())
    return {source: weight / total for source, weight in weights.items()}


def mix_sources(
    docs: DataFrame, weights: Weights, block_bytes: int = BLOCK_BYTES, seed: int = 0
) -> DataFrame:
    """Assign each document a position in a stream that interleaves ``source`` values by bytes.

    Adds the source's ``target_weight``, the ``block`` in which the document starts, that block's
    ``release``, ``deadline`` and ``slot``, and the document's byte ``position`` in the stream.
    ``selected`` flags the slots before the first source is exhausted, where the mix is exact.

    Weights are normalized to sum to one over the sources that have rows. Regardless of its weight,
    a source deviates from its share of the selected slots by less than one block.
    A source with no weight gets nulls and is not selected. A null source is treated as a separate
    source, keyed by None. A document's size is its text length in bytes plus one, so null and empty
    texts are included, and a long document spans multiple blocks. Duplicate rows and rows with null
    ids each get a distinct position. Input columns that share a name with an output column are
    overwritten. Empty input produces empty output.

    Raises:
        ValueError: if a weight is negative or so small that positions overflow 64 bits, or there
            are more than ``MAX_SOURCES`` sources.
    """
    sizes = _collect_source_bytes(docs)
    shares = _to_integer_shares({source: weights.get(source, 0) for source in sizes})
    # Add a sentinel block to each source; its slot marks when the source is exhausted.
    block_counts = [
        get_partition_count(sizes[source], block_bytes) + 1 for source in shares
    ]
    schedule = Schedule(list(shares.values()), block_counts)
    if schedule.end * block_bytes >= 2**63:
        raise ValueError(
            "a weight is so small that its source's positions overflow 64 bits"
        )
    ranges = _plan_slot_ranges(docs.sparkSession, schedule)
    cutoff_slot = _find_first_exhaustion_slot(docs.sparkSession, schedule, ranges)

    offset_col = unique_column_name(docs, "before")
    assignment_col = unique_column_name(docs, "turn")
    offsets_df = _with_byte_offset(docs, offset_col, sizes, seed)
    block = expr(f"{offset_col} div {block_bytes}")
    assignment = col(assignment_col)
    assignments_df = _schedule_blocks(docs.sparkSession, schedule, ranges, list(shares))
    # Spark estimates this side's size from the few input ranges and would always broadcast it.
    assignments_df = assignments_df.select(struct("*").alias(assignment_col)).hint(
        "shuffle_hash"
    )
    join_condition = _source_column().eqNullSafe(assignment.source) & (
        block == assignment.block
    )
    output_columns = {
        "target_weight": coalesce(assignment.weight, lit(0.0)),
        "block": block,
        "release": assignment.release,
        "deadline": assignment.deadline,
        "slot": assignment.slot,
        "position": assignment.slot * block_bytes + col(offset_col) % block_bytes,
        "selected": coalesce(assignment.slot < cutoff_slot, lit(False)),
    }
    return (
        offsets_df.join(assignments_df, join_condition, "left")
        .withColumns(output_columns)
        .drop(offset_col, assignment_col)
    )


def select_mix(
    docs: DataFrame, weights: Weights, block_bytes: int = BLOCK_BYTES, seed: int = 0
) -> DataFrame:
    """Return the rows ``mix_sources`` selects, keeping the input schema and not shuffling text.

    Each source is consumed in order, so its last selected sort key, computed on a narrow
    projection, serves as a filter cutoff. Rows with the same source, size and id (or text, if the
    id is null) are all kept if any of them is selected.
    """
    sort_key = struct(_shuffle_key(seed).alias("draw"), _doc_bytes().alias("size"))
    input_df = docs.select("doc_id", "source", "text", sort_key.alias("own"))
    selected_df = mix_sources(input_df, weights, block_bytes, seed).where("selected")
    cutoffs = dict(selected_df.groupBy(_source_column()).agg(F.max("own")).collect())
    cutoff_key, cutoff_size = (
        _lookup_by_source({source: row[i] for source, row in cutoffs.items()})
        for i in range(2)
    )
    return docs.where(
        (_shuffle_key(seed) < cutoff_key)
        | ((_shuffle_key(seed) == cutoff_key) & (_doc_bytes() <= cutoff_size))
    )


def with_stream_progress(
    docs: DataFrame,
    name: str = "progress",
    block_bytes: int = BLOCK_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Add each row's relative position, in [0, 1), in a stream that exhausts all sources together.

    Every window of that stream has the source mix of the whole DataFrame, so for the output of
    ``select_mix`` it matches the target weights. Rows that tie in ``select_mix`` get the same
    value. An existing column called ``name`` is overwritten. Empty input produces empty output.
    """
    row_hash = xxhash64(_source_column(), _shuffle_key(seed), _doc_bytes())
    key_col = unique_column_name(docs, f"{name}_key")
    position_col = unique_column_name(docs, f"{name}_position")
    input_df = docs.select("doc_id", "source", "text", row_hash.alias(key_col))
    mixed_df = mix_sources(input_df, _collect_source_bytes(docs), block_bytes, seed)
    positions_df = materialize(
        mixed_df.groupBy(key_col).agg(F.min("position").alias(position_col))
    )
    end_position = (positions_df.agg(F.max(position_col)).first()[0] or 0) + 1
    joined_df = docs.join(
        broadcast_if_small(positions_df), row_hash == col(key_col), "left"
    )
    return joined_df.withColumn(name, col(position_col) / end_position).drop(
        key_col, position_col
    )


def compute_pfair_period(shares: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each source in one period of ``sum(shares)`` slots.

    Deadline ties are broken by source order.
    """
    slots = [[] for _ in shares]
    for source, *_, slot in Schedule(shares, shares).run(0, sum(shares)):
        slots[source].append(slot)
    return slots


def _source_column() -> Column:
    return col("source").cast("string")


def _doc_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def _shuffle_key(seed: int) -> Column:
    return xxhash64(coalesce(col("doc_id").cast("string"), "text"), lit(seed))


def _lookup_by_source(mapping: Mapping[str | None, int]) -> Column:
    """Look up each row's source in ``mapping``, returning null if it is missing."""
    non_null_entries = {
        source: value for source, value in mapping.items() if source is not None
    }
    keys = lit(list(non_null_entries)).cast("array<string>")
    values = lit(list(non_null_entries.values()))
    mapped_value = map_from_arrays(keys, values.cast("array<long>"))[_source_column()]
    return when(_source_column().isNull(), lit(mapping.get(None))).otherwise(
        mapped_value
    )


def _collect_source_bytes(docs: DataFrame) -> dict[str | None, int]:
    sizes = (
        docs.groupBy(_source_column())
        .agg(F.sum(_doc_bytes()))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources")
    return dict(sorted(sizes, key=lambda row: (row[0] is None, row[0])))


def _to_integer_shares(weights: Weights) -> dict[str | None, int]:
    """Convert the positive weights to integers with exactly the same ratios."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items() if weight
    }
    scale = math.lcm(*(weight.denominator for weight in exact_weights.values()))
    return {source: int(weight * scale) for source, weight in exact_weights.items()}


def _plan_slot_ranges(spark: SparkSession, schedule: Schedule) -> list[tuple]:
    """Return the ``Schedule.run`` arguments for consecutive slot ranges covering all blocks."""
    num_blocks = sum(schedule.blocks)
    num_sources = max(len(schedule.shares), 1)
    max_ranges = min(_MAX_RANGES, _MAX_HANDED_ON // num_sources)
    range_size = max(
        _RANGE_BLOCKS,
        _RANGE_BLOCKS_PER_SOURCE * num_sources,
        get_partition_count(num_blocks, max_ranges),
    )
    num_ranges = get_partition_count(num_blocks, range_size)
    indices_rdd = spark.sparkContext.parallelize(
        range(num_ranges), min(num_ranges, get_task_count(spark))
    )
    return list(
        linked_ranges(
            indices_rdd.map(lambda index: schedule.trial(index, range_size)).collect()
        )
    )


def _find_first_exhaustion_slot(
    spark: SparkSession, schedule: Schedule, ranges: Sequence[tuple]
) -> int:
    """Return the earliest slot assigned to any source's last (sentinel) block."""

    def find_in_range(slot_range: tuple) -> int:
        assignments = schedule.run(*slot_range)
        return next(
            (
                slot
                for source, block, *_, slot in assignments
                if block + 1 == schedule.blocks[source]
            ),
            0,
        )

    for start, stop, pending in reversed(ranges):
        if all(
            scheduled < total
            for scheduled, total in zip(schedule.taken(start, pending), schedule.blocks)
        ):
            range_rdd = spark.sparkContext.parallelize([(start, stop, pending)], 1)
            return range_rdd.map(find_in_range).collect()[0]
    return 0


def _schedule_blocks(
    spark: SparkSession,
    schedule: Schedule,
    ranges: Sequence[tuple],
    sources: Sequence[str | None],
) -> DataFrame:
    """Return one slot assignment row per block, excluding each source's sentinel block."""
    weights = [share / schedule.period for share in schedule.shares]

    def assign_slots(batches: Batches) -> Batches:
        for slot_range in (row for batch in batches for row in batch.to_pylist()):
            assignments = (
                (sources[source], weights[source], block, *slots)
                for source, block, *slots in schedule.run(
                    slot_range["start"], slot_range["stop"], slot_range["waiting"]
                )
                if block + 1 < schedule.blocks[source]
            )
            for chunk in batched(assignments, _RANGE_BLOCKS):
                yield pa.record_batch(list(zip(*chunk)), schema=_TURNS)

    ranges_table = pa.table([range(len(ranges)), *zip(*ranges)], schema=_RANGES)
    ranges_df = repartition_round_robin(
        spark.createDataFrame(ranges_table), "number", len(ranges)
    )
    return ranges_df.mapInArrow(assign_slots, from_arrow_schema(_TURNS))


def _with_byte_offset(
    docs: DataFrame, name: str, sizes: Mapping[str | None, int], seed: int
) -> DataFrame:
    """Add each document's byte offset within its shuffled source.

    Each source is hashed into stripes of bounded size, which are grouped into bands. Running sums
    are computed at three levels (bands per source, stripes per band and documents per stripe), so
    no task processes a large share of even the largest source.
    """
    stripe_bytes = min(
        _STRIPE_BYTES, sum(sizes.values()) / (16 * get_task_count(docs.sparkSession))
    )
    num_stripes = _lookup_by_source(
        {
            source: get_partition_count(size, stripe_bytes)
            for source, size in sizes.items()
        }
    )
    shuffle_key = _shuffle_key(seed)
    # Stripes are ranges of the shuffle key, so the row order is independent of the stripe count.
    stripe_index = floor((shuffle_key / 2.0**64 + 0.5) * num_stripes).alias("number")
    stripe_col, order_col, size_col = (
        unique_column_name(docs, column) for column in ("stripe", "order", "size")
    )
    stripe_key = struct(_source_column().alias("source"), stripe_index)
    striped_df = docs.withColumns(
        {stripe_col: stripe_key, order_col: shuffle_key, size_col: _doc_bytes()}
    )

    def sum_preceding(partition_by: Column | str, *order_by: Column | str) -> Column:
        window = (
            Window.partitionBy(partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(size_col).over(window) - col(size_col)

    band_key = col(stripe_col).withField(
        "number", floor(col(stripe_col).number / _STRIPES_PER_BAND)
    )
    stripe_sizes_df = (
        striped_df.groupBy(stripe_col)
        .agg(F.sum(size_col).alias(size_col))
        .withColumn("band", band_key)
    )
    bands_df = stripe_sizes_df.groupBy("band").agg(F.sum(size_col).alias(size_col))
    bands_df = bands_df.select("band", sum_preceding("band.source", "band").alias(name))
    stripe_offset = col(name) + sum_preceding("band", stripe_col)
    stripe_offsets_df = stripe_sizes_df.join(bands_df, "band").select(
        stripe_col, stripe_offset.alias(name)
    )
    doc_offset = col(name) + sum_preceding(stripe_col, order_col, size_col)
    return (
        striped_df.join(stripe_offsets_df, stripe_col)
        .withColumn(name, doc_offset)
        .drop(stripe_col, order_col, size_col)
    )

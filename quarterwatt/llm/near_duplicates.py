"""Near-duplicate detection: generate candidates with an LSH forest, verify on full shingle sets.

Documents with identical shingle sets are deduplicated first. Each connected component of candidate
pairs (a ``family``) is verified in one task, so a set is shuffled once regardless of how many
candidates it has. A family too large for one task is verified in overlapping blocks. Members left
unmatched, meaning outside the family's largest verified group, are then compared with all other
members block by block, so the size limit never drops a match. If many members are unmatched, as
with pages that only share boilerplate, the family is first split by an exact prefix filter so that
only documents that could match are compared.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    dense_rank,
    explode,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from quarterwatt.llm.arrays import (
    from_binary,
    offsets_to_segment_ids,
    mix64,
    segment_sums,
    to_binary,
)
from quarterwatt.llm.components import connected_components, to_star_edges
from quarterwatt.llm.frames import (
    Batches,
    broadcast_if_small,
    groups,
    hash_partition_id,
    iter_pages,
    get_task_count,
    with_text_results,
)
from quarterwatt.llm.lsh_forest import (
    NUM_TREES,
    find_candidate_pairs,
    scan_trees,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from quarterwatt.sinks.files import materialize, materialized

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_SHINGLES = 800_000

# Fixed cost added to each set's size to get its weight. Also bounds the number of sets per block.
_SET_OVERHEAD = 500
_OVERLAP_ONE_IN = 8
_MATRIX_CELLS = 4_000_000
_DIGEST = ["n_shingles", "sum", "scrambled_sum"]
_SIGNED = "n_shingles long, sum long, scrambled_sum long, keys array<long>, sketch array<long>"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    trees: int = NUM_TREES,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Two documents match if the Jaccard similarity of their full-text shingle sets is greater than or
    equal to ``threshold``. ``component_id`` is the smallest id in a document's connected component
    of matches, and the document with that id is kept. Lower thresholds need more ``trees``.

    Null, empty and blank texts have no shingles and never match. Rows with the same id are treated
    as one document and get the same result. Rows with a null id are excluded from matching and are
    kept. Other columns are ignored.
    """

    def compute_signatures(texts: pa.Array) -> list:
        shingles, offsets = compute_shingle_sets(texts, shingle_words)
        checksums = [
            segment_sums(v, offsets).view(np.int64) for v in (shingles, mix64(shingles))
        ]
        return [
            np.diff(offsets),
            *checksums,
            *compute_minhash_signatures(shingles, offsets, trees),
        ]

    def serialize_shingles(texts: pa.Array) -> list:
        shingles, offsets = compute_shingle_sets(texts, shingle_words)
        return [np.diff(offsets) + _SET_OVERHEAD, to_binary(shingles, offsets)]

    texts_df = docs.select(col("doc_id").cast("long"), "text")
    with ExitStack() as stack:
        enter = stack.enter_context
        signatures_df = enter(
            materialized(
                with_text_results(texts_df, compute_signatures, _SIGNED).drop("text")
            )
        )
        duplicates_df = signatures_df.filter("n_shingles > 0").groupBy(_DIGEST)
        duplicates_df = duplicates_df.agg(
            F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
        )
        duplicates_df = enter(
            materialized(duplicates_df.filter("original < last").drop("last"))
        )
        canonical_id = when(col("doc_id").isNotNull(), coalesce("original", "doc_id"))
        signatures_df = signatures_df.join(
            broadcast_if_small(duplicates_df), _DIGEST, "left"
        )
        signatures_df = signatures_df.withColumn("original", canonical_id)

        canonical_df = signatures_df.filter("doc_id = original AND n_shingles > 0")
        with materialized(scan_trees(canonical_df, trees)) as scanned_df:
            members_df = enter(
                _find_candidate_components(
                    find_candidate_pairs(scanned_df, canonical_df, trees, threshold)
                )
            )
        sets_df = texts_df.join(broadcast_if_small(members_df), "doc_id")
        sets_df = with_text_results(
            sets_df, serialize_shingles, "weight long, shingles binary"
        ).drop("text")
        roots_df = enter(
            _find_verified_components(
                enter(materialized(sets_df)), Fraction(str(threshold)), block_shingles
            )
        )

        component_id = coalesce("root", "original")
        joined_df = signatures_df.join(
            broadcast_if_small(roots_df), col("original") == col("node"), "left"
        )
        output_columns = {
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col("doc_id")),
        }
        return materialize(
            joined_df.withColumns(output_columns).select(
                "doc_id", "n_shingles", *output_columns
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` keeps, with all input columns."""
    duplicates_df = find_near_duplicate_groups(docs, shingle_words, threshold).filter(
        "NOT kept"
    )
    deduplicated_df = docs.join(
        broadcast_if_small(duplicates_df.select("doc_id")), "doc_id", "left_anti"
    )
    return deduplicated_df.to(docs.schema)


@contextmanager
def _find_candidate_components(candidates: DataFrame) -> Iterator[DataFrame]:
    """Yield each ``doc_id`` in a candidate pair, with its connected component id as ``family``."""
    with (
        connected_components(candidates) as roots_df,
        materialized(
            roots_df.union(roots_df.select("root", "root").distinct())
        ) as members_df,
    ):
        yield members_df.toDF("doc_id", "family")


@contextmanager
def _find_verified_components(
    sets: DataFrame, threshold: Fraction, block_shingles: int
) -> Iterator[DataFrame]:
    """Yield the connected components of all verified matches within each family."""

    def count_blocks(weight: Column) -> Column:
        return ceil(weight / block_shingles).cast("int")

    def find_unresolved_families(members_df: DataFrame) -> DataFrame:
        weights_df = members_df.groupBy("family", "root").agg(
            F.sum("weight").alias("weight")
        )
        families_df = weights_df.groupBy("family").agg(
            F.max(struct("weight", "root")).root.alias("largest"),
            count_blocks(F.sum("weight")).alias("blocks"),
            count_blocks(F.sum("weight") - F.max("weight")).alias("stray_blocks"),
        )
        return families_df.filter("stray_blocks > 0")

    with ExitStack() as stack:
        enter = stack.enter_context
        large_families_df = sets.groupBy("family").agg(
            count_blocks(F.sum("weight")).alias("blocks")
        )
        large_families_df = broadcast_if_small(
            enter(materialized(large_families_df.filter("blocks > 1")))
        )
        sized_df = sets.join(large_families_df, "family", "left").fillna({"blocks": 1})

        primary_block = hash_partition_id("doc_id", col("blocks"))
        overlap_bucket = hash_partition_id(
            xxhash64("doc_id"), col("blocks") * _OVERLAP_ONE_IN
        )
        secondary_block = when(
            overlap_bucket < col("blocks"), overlap_bucket
        ).otherwise(primary_block)
        block_ids = array_distinct(array(primary_block, secondary_block))
        blocks_df = sized_df.withColumns(
            {"tile": explode(block_ids), "asks": lit(True)}
        )
        # Materialize the edges, or each task needs a second Python worker to contract them.
        roots_df = enter(
            connected_components(
                enter(materialized(_find_similarity_edges(blocks_df, threshold)))
            )
        )

        join_condition = col("doc_id") == col("node")
        grouped_df = sized_df.filter("blocks > 1").join(
            broadcast_if_small(roots_df), join_condition, "left"
        )
        grouped_df = grouped_df.withColumn("root", coalesce("root", "doc_id")).drop(
            "blocks"
        )
        unresolved_df = enter(materialized(find_unresolved_families(grouped_df)))
        (max_unmatched_blocks,) = unresolved_df.agg(F.max("stray_blocks")).first()
        if max_unmatched_blocks:
            if max_unmatched_blocks > 1:
                unresolved_sets_df = grouped_df.join(
                    unresolved_df, "family", "left_semi"
                )
                subfamilies_df = enter(_by_rare_shingles(unresolved_sets_df, threshold))
                grouped_df = grouped_df.drop("family").join(
                    broadcast_if_small(subfamilies_df), "doc_id"
                )
                unresolved_df = enter(
                    materialized(find_unresolved_families(grouped_df))
                )
            tiles_df = _build_unmatched_tiles(
                grouped_df.join(broadcast_if_small(unresolved_df), "family")
            )
            edges_df = enter(materialized(_find_similarity_edges(tiles_df, threshold)))
            roots_df = enter(connected_components(roots_df.union(edges_df)))
        yield roots_df


@contextmanager
def _by_rare_shingles(sets: DataFrame, threshold: Fraction) -> Iterator[DataFrame]:
    """Split families by prefix filtering, losing no matches (Chaudhuri, Ganti and Kaushik 2006).

    The threshold limits how many of a set's shingles can be missing from a matching set. If that
    limit is m, the rarest shingle the two share must be among the set's m + 1 rarest.
    """

    def explode_shingles(batches: Batches) -> Batches:
        for batch in batches:
            shingles, offsets = from_binary(batch["shingles"], np.int64)
            parent_rows = batch.drop_columns("shingles").take(
                offsets_to_segment_ids(offsets)
            )
            yield parent_rows.append_column("shingle", shingles)

    join_keys = ["family", "shingle"]
    set_size = col("weight") - _SET_OVERHEAD
    shingles_df = sets.select("family", "doc_id", "weight", "shingles").mapInArrow(
        explode_shingles, "family long, doc_id long, weight long, shingle long"
    )
    rarity_rank = (
        dense_rank().over(Window.partitionBy("doc_id").orderBy("count", "shingle")) - 1
    )
    in_prefix = (
        set_size - col("rarer")
    ) * threshold.denominator >= set_size * threshold.numerator
    # Materialize the aggregates before joining them back, so Spark can split skewed shingle keys.
    with ExitStack() as stack:
        enter = stack.enter_context
        counted_df = shingles_df.join(
            enter(materialized(shingles_df.groupBy(join_keys).count())), join_keys
        )
        prefix_df = counted_df.withColumn("rarer", rarity_rank).filter(
            in_prefix & (col("count") > 1)
        )
        prefix_df = enter(materialized(prefix_df.select(*join_keys, "doc_id")))
        min_ids_df = enter(
            materialized(
                prefix_df.groupBy(join_keys).agg(F.min("doc_id").alias("first"))
            )
        )
        yield enter(
            _find_candidate_components(
                prefix_df.join(min_ids_df, join_keys).select("doc_id", "first")
            )
        )


def _build_unmatched_tiles(members_df: DataFrame) -> DataFrame:
    """Build tiles pairing each block of a family's unmatched members with each block of all members."""
    num_blocks = col("blocks").cast("long")
    num_unmatched_blocks = col("stray_blocks")

    def replicate(
        df: DataFrame, num_copies: Column, tile_id: Column, is_query: bool
    ) -> DataFrame:
        df = df.withColumn("copy", explode(sequence(lit(0), num_copies - 1)))
        return df.withColumns({"tile": tile_id, "asks": lit(is_query)})

    unmatched_df = members_df.filter("root != largest")
    query_tile = hash_partition_id("doc_id", num_unmatched_blocks) * num_blocks + col(
        "copy"
    )
    member_tile = col("copy") * num_blocks + hash_partition_id("doc_id", num_blocks)
    return replicate(unmatched_df, num_blocks, query_tile, True).union(
        replicate(members_df, num_unmatched_blocks, member_tile, False)
    )


def _find_similarity_edges(tiles_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare each tile's query sets (flagged by ``asks``) with all sets in the tile.

    Returns star edges with the same connected components as the matching pairs.
    """

    def match_tile(tile: pa.Table) -> pa.RecordBatch:
        shingles, offsets = from_binary(tile["shingles"], np.uint64)
        ids = tile["doc_id"].to_numpy()
        query_indices = np.flatnonzero(tile["asks"].to_numpy())
        sizes = np.diff(offsets)
        overlap = _intersection_sizes(shingles, offsets, query_indices)
        # Evaluate overlap / (a + b - overlap) >= n / d in integer arithmetic.
        overlap *= threshold.numerator + threshold.denominator
        sizes *= threshold.numerator
        left, right = np.nonzero(overlap - sizes >= sizes[query_indices, None])
        return pa.record_batch(
            list(to_star_edges(ids[query_indices[left]], ids[right])), ["node", "root"]
        )

    def match_partition(batches: Batches) -> Batches:
        for page in iter_pages(
            map(match_tile, groups(batches, "family", "tile")), 10_000
        ):
            yield from page.combine_chunks().to_batches()

    return (
        tiles_df.select("family", "tile", "doc_id", "asks", "shingles")
        .repartition(get_task_count(tiles_df.sparkSession), "family", "tile")
        .sortWithinPartitions("family", "tile")
        .mapInArrow(match_partition, "node long, root long")
    )


def _intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, query_indices: np.ndarray
) -> np.ndarray:
    """Count the shingles each query set shares with each other set, using 0/1 matrix products."""
    num_sets = len(offsets) - 1
    codes = pc.dictionary_encode(pa.array(shingles)).indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    rows = offsets_to_segment_ids(offsets)[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    sizes = np.zeros((len(query_indices), num_sets), np.int64)
    num_shared = int(is_shared.sum())
    chunk_width = max(min(_MATRIX_CELLS // num_sets, num_shared), 1)
    for start in range(0, num_shared, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        membership = np.zeros((num_sets, chunk_width), np.float32)
        membership[rows[in_chunk], columns[in_chunk] - start] = 1
        sizes += (membership[query_indices] @ membership.T).astype(np.int32)
    return sizes

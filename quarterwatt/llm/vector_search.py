"""Top-k search over shards, which both vector indexes share.

Near rows share shards of bounded size, and a query goes to the shards that may hold its results. A
task indexes a shard once and streams the blocks of queries through it, and each query's best rows
of all its shards are merged.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    array_max,
    col,
    count,
    dense_rank,
    desc,
    lit,
    size,
)

from quarterwatt.llm.arrays import concat_ranges, run_offsets
from quarterwatt.llm.frames import (
    Batches,
    repartition_round_robin,
    groups,
    hash_partition_id,
    get_partition_count,
)
from quarterwatt.llm.routing import Routing

SHARD_ROWS = 8192
QUERIES_PER_BLOCK = 4096

# From the ids and vectors of queries to found pairs: the query's place, the row's id, the score.
SearchFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_INDEXED = -1


def is_finite(vector: str) -> Column:
    """True if a vector has components and all are finite numbers; otherwise false or null."""
    # NaN is the greatest double, and a search that fails gives null if any component is null.
    doubles = col(vector).cast("array<double>")
    return (array_max(doubles) < np.inf) & ~array_contains(doubles, -np.inf)


def search_shards(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    index: Callable[[np.ndarray, np.ndarray], SearchFn],
    number_type: str,
    shard_rows: int,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's k best rows.

    Both frames have ``vec_id`` and ``embedding``. ``index`` takes a shard's ids and vectors.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    embedding = col("embedding").cast(f"array<{number_type}>")
    queries, rows = (
        frame.filter(col("vec_id").isNotNull() & is_finite("embedding")).select(
            col("vec_id").cast("long"), embedding, size("embedding").alias("width")
        )
        for frame in (queries, rows)
    )
    routing = Routing.of(rows, shard_rows)
    blocks = get_partition_count(queries.count(), QUERIES_PER_BLOCK)
    asked = routing.sent(queries, k).withColumn(
        "block", hash_partition_id("vec_id", blocks)
    )
    indexed = routing.placed(rows).withColumn("block", lit(_INDEXED))

    def search_all(batches: Batches) -> Batches:
        indexed_key = search = None
        for group in groups(batches, "shard", "width", "block"):
            key = group["shard"][0], group["width"][0]
            ids = group["vec_id"].to_numpy()
            vectors = (
                pc.list_flatten(group["embedding"]).to_numpy().reshape(len(ids), -1)
            )
            if group["block"][0].as_py() == _INDEXED:
                indexed_key = key
                search = index(*_drop_excess_duplicates(ids, vectors, k))
            elif key == indexed_key:
                places, found, scores = search(ids, vectors)
                yield pa.record_batch(
                    {"query_id": ids[places], "vec_id": found, "score": scores}
                )

    best_first = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        repartition_round_robin(indexed.unionByName(asked), "shard", routing.shards)
        .sortWithinPartitions("shard", "width", "block", "vec_id")
        .mapInArrow(search_all, f"query_id long, vec_id long, score {number_type}")
        .select(
            "query_id", dense_rank().over(best_first).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
        .distinct()
    )


def top_k_indices(
    places: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """The indexes of each query's k best pairs, in order of query, falling score and id."""
    order = np.lexsort((ids, -scores, places))
    return order[concat_ranges(0, np.diff(run_offsets(places[order]))) < k]


def compute_recall(found: DataFrame, exact: DataFrame) -> float:
    """The share of the exact pairs of query and row that were found; 1 if there are none."""
    pair = ["query_id", "vec_id"]
    marked = exact.select(pair).join(
        found.select(*pair, lit(1).alias("hit")), pair, "left"
    )
    hits, total = marked.agg(count("hit"), count("*")).first()
    return hits / total if total else 1.0


def _drop_excess_duplicates(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Of equal vectors only the k + 1 smallest ids can be results, one being the query's own."""
    as_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    kinds = np.unique(as_bytes, return_inverse=True)[1]
    order = np.lexsort((ids, kinds))
    order = order[run_offsets(kinds[order], ids[order])[:-1]]
    kept = np.sort(order[concat_ranges(0, np.diff(run_offsets(kinds[order]))) <= k])
    return ids[kept], vectors[kept]

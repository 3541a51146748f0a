"""Tests that the routing tree scales with row count and preserves top-k results at every level."""

import numpy as np
import pyarrow as pa
import pytest

from quarterwatt.llm import routing as routing_module
from quarterwatt.llm.cover_tree import exact_top_k
from quarterwatt.llm.prefix_forest import approximate_top_k
from quarterwatt.llm.routing import MAX_CHILDREN, Routing
from tests.llm.test_vector_search import reference_top_k


def make_vector_df(spark, vectors, ids=None):
    ids = np.arange(len(vectors)) if ids is None else ids
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": list(vectors)}))


def make_clustered_vectors(
    count: int, cluster_size: int = 100, width: int = 16
) -> np.ndarray:
    """Generate tight clusters around random directions, with more clusters as `count` grows."""
    rng = np.random.default_rng(count)
    centroids = rng.normal(size=(count // cluster_size, width))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids[rng.integers(len(centroids), size=count)] + rng.normal(
        0, 5, (count, width)
    )


def collect_routes(routing: Routing, df, every: int, k: int) -> tuple[dict, list]:
    shard_by_id = dict(routing.placed(df).select("vec_id", "shard").collect())
    routes = (
        routing.sent(df.filter(f"vec_id % {every} = 0"), k)
        .select("vec_id", "shard")
        .collect()
    )
    assert len(routes) == len(set(routes))
    return shard_by_id, routes


def test_query_fan_out_is_stable_at_ten_times_the_row_count(spark):
    shards_per_query = []
    for count in (10_000, 100_000):
        vectors, query_stride = make_clustered_vectors(count), count // 200
        df = make_vector_df(spark, vectors)
        routing = Routing.of(df, shard_rows=128)
        shard_by_id, routes = collect_routes(routing, df, query_stride, k=5)
        required_routes = {
            (query, shard_by_id[vec_id])
            for query, _, vec_id, _ in reference_top_k(vectors, query_stride, 5)
        }
        assert len(shard_by_id) == count and required_routes <= set(routes)
        cell_counts = (
            level.splits.selectExpr("sum(size(children))").first()
            for level in routing.levels
        )
        assert sum(n_cells for (n_cells,) in cell_counts) > MAX_CHILDREN
        shards_per_query.append(len(routes) / 200)
    assert shards_per_query[1] < 1.25 * shards_per_query[0] < 4, shards_per_query


def test_exact_and_approximate_search_preserve_recall_with_multi_level_routing(spark):
    vectors = make_clustered_vectors(8000).astype(int)
    df = make_vector_df(spark, vectors)
    expected = reference_top_k(vectors, 50, 5)
    queries = df.filter("vec_id % 50 = 0")
    assert (
        sorted(map(tuple, exact_top_k(queries, df, 5, shard_rows=100).collect()))
        == expected
    )
    actual = approximate_top_k(queries, df, 5, trees=16, shard_rows=100).collect()
    hits = {(row.query_id, row.vec_id) for row in actual} & {
        (row[0], row[2]) for row in expected
    }
    assert len(hits) >= 0.9 * len(expected)


@pytest.mark.parametrize("shape", ["no structure", "crowds within crowds"])
def test_deep_tree_with_small_blocks_preserves_recall(spark, monkeypatch, shape):
    monkeypatch.setattr(routing_module, "_BLOCK_ROWS", 100)
    monkeypatch.setattr(routing_module, "MAX_LEVELS", 3)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 5))
    if shape == "crowds within crowds":
        vectors *= 0.5 ** rng.integers(40, size=(3000, 1))
    df = make_vector_df(spark, vectors)
    routing = Routing.of(df, shard_rows=100, sample_rows=50, max_children=4)
    shard_by_id, routes = collect_routes(routing, df, every=20, k=3)
    assert (
        len(routing.levels) == 3 and np.bincount(list(shard_by_id.values())).max() < 150
    )
    assert {
        (query, shard_by_id[vec_id])
        for query, _, vec_id, _ in reference_top_k(vectors, 20, 3)
    } <= set(routes)


def test_vectors_with_less_common_dimension_get_separate_cells(spark):
    rare = make_clustered_vectors(2000, width=12)
    common = make_clustered_vectors(3000)
    df = make_vector_df(spark, [*rare, *common])
    shard_by_id, routes = collect_routes(
        Routing.of(df, shard_rows=100), df, every=20, k=5
    )
    assert {
        (query, shard_by_id[vec_id])
        for query, _, vec_id, _ in reference_top_k(rare, 20, 5)
    } <= set(routes)
    assert sum(query < len(rare) for query, _ in routes) < 4 * len(rare) / 20


def test_splitting_stops_when_all_rows_are_identical(spark):
    df = make_vector_df(spark, np.ones((5000, 2)), ids=np.full(5000, 7))
    routing = Routing.of(df, shard_rows=10, sample_rows=2)
    assert len(routing.levels) == 1 and routing.placed(df).count() == 5000


def test_splitting_stops_when_it_only_separates_outliers(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6000, 64)) * rng.lognormal(0, 0.5, (6000, 1))
    vectors[0] = 0
    assert (
        len(Routing.of(make_vector_df(spark, vectors), 3000, sample_rows=6000).levels)
        == 1
    )

"""Test exact and approximate vector search against a brute-force reference."""

import numpy as np
import pytest

from quarterwatt.llm.cover_tree import DualTreeSearch, build_cover_tree, exact_top_k
from quarterwatt.llm.prefix_forest import PrefixForest, approximate_top_k
from quarterwatt.llm.routing import Routing
from quarterwatt.llm.vector_search import compute_recall
from tests.llm.corpora import make_df, with_extra_columns

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
parametrize_searches = pytest.mark.parametrize(
    "search", [exact_top_k, approximate_top_k]
)


def make_vector_df(spark, vectors: np.ndarray):
    element_type = "long" if vectors.dtype.kind == "i" else "double"
    return make_df(
        spark,
        enumerate(vectors.tolist()),
        f"vec_id long, embedding array<{element_type}>",
    )


def reference_top_k(vectors: np.ndarray, query_stride: int, k: int) -> list[tuple]:
    results = []
    for query_id in range(0, len(vectors), query_stride):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_ids = [
            i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id
        ][:k]
        results += [
            (query_id, rank, i, scores[i].item()) for rank, i in enumerate(top_ids, 1)
        ]
    return results


def make_clustered_vectors(count: int, width: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(0, 100, (12, width))[rng.integers(12, size=count)]
    return centroids + rng.normal(0, 3, (count, width))


@pytest.mark.parametrize("shape", ["ties", "clusters", "copies"])
def test_exact_search_matches_brute_force(spark, shape):
    vectors = np.random.default_rng(1).integers(-2, 3, (3000, 6))
    if shape != "ties":
        vectors = make_clustered_vectors(3000, 16).astype(int)
    if shape == "copies":
        vectors[::3] = vectors[0] * 2
    df = make_vector_df(spark, vectors)
    results_df = exact_top_k(df.filter("vec_id % 10 = 0"), df, k=5, shard_rows=1000)
    assert sorted(map(tuple, results_df.collect())) == reference_top_k(vectors, 10, 5)


def test_routing_prunes_most_shards_of_clustered_vectors_without_losing_recall(spark):
    vectors = make_clustered_vectors(6000, 32)
    df = make_vector_df(spark, vectors)
    routing = Routing.of(df, shard_rows=100, sample_rows=500)
    shard_by_id = dict(routing.placed(df).select("vec_id", "shard").collect())
    routes = (
        routing.sent(df.filter("vec_id % 10 = 0"), k=5)
        .select("vec_id", "shard")
        .collect()
    )
    assert len(routes) == len(set(routes)) < 0.15 * 600 * routing.shards
    assert {
        (query_id, shard_by_id[i])
        for query_id, _, i, _ in reference_top_k(vectors, 10, 5)
    } <= set(routes)


def test_duplicate_vectors_do_not_skew_shard_sizes(spark):
    vectors = make_clustered_vectors(6000, 8)
    vectors[::3] = vectors[0]
    df = make_vector_df(spark, vectors)
    sizes = dict(
        Routing.of(df, shard_rows=500).placed(df).groupBy("shard").count().collect()
    )
    assert sorted(sizes) == list(range(12)) and max(sizes.values()) < 600


def test_every_node_covers_its_points_and_children_partition_them():
    vectors = make_clustered_vectors(2000, 8)
    stack = [build_cover_tree(vectors)]
    assert stack[0].children
    while stack:
        node = stack.pop()
        assert (
            np.linalg.norm(vectors[node.points] - node.centre, axis=1).max()
            <= node.radius
        )
        if node.children:
            assert sorted(p for child in node.children for p in child.points) == sorted(
                node.points
            )
        stack += node.children


def test_most_pairs_of_clustered_vectors_are_pruned():
    vectors = make_clustered_vectors(4000, 8)
    ids = np.arange(4000)
    search = DualTreeSearch(ids, vectors, k=5)
    _, neighbor_ids, _ = search(ids[::4], vectors[::4])
    assert neighbor_ids.tolist() == [row[2] for row in reference_top_k(vectors, 4, 5)]
    assert search.pairs_scored < 0.25 * 1000 * 4000


@pytest.mark.parametrize("shape", ["sphere", "varied lengths", "near copies"])
def test_approximate_search_reaches_90_percent_recall(spark, shape):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "varied lengths":
        vectors *= rng.lognormal(0, 0.5, (6000, 1))
    if shape == "near copies":
        vectors[::3] = vectors[0] + rng.normal(0, 0.005, (2000, 64))
    df = make_vector_df(spark, vectors)
    results = approximate_top_k(
        df.filter("vec_id % 50 = 0"), df, 20, shard_rows=3000
    ).collect()
    exact_df = make_df(spark, reference_top_k(vectors, 50, 20), RESULT_SCHEMA)
    assert (
        len(results) == 120 * 20
        and compute_recall(make_df(spark, results, RESULT_SCHEMA), exact_df) >= 0.9
    )
    for row in results:
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12
        )


def test_prefix_forest_candidate_search_stops_within_query_cluster():
    vectors = make_clustered_vectors(6000, 32)
    forest = PrefixForest(np.arange(6000), vectors, k=5, trees=16, target_recall=0.9)
    candidate_counts = forest.candidates(vectors[:50]).sum(axis=1)
    assert candidate_counts.min() >= forest.wanted and candidate_counts.mean() < 1200


@parametrize_searches
def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark, search):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (4, [-1.0, 5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [9.0, 9.0, 9.0],
    ]
    rows = [
        *valid_rows,
        *enumerate(invalid_vectors, 10),
        (None, [9.0, 9.0]),
        (5, [0.0, 0.0]),
    ]
    rows = with_extra_columns(
        make_df(spark, rows, "vec_id long, embedding array<float>"), "score", "shard"
    )
    results = search(
        rows.filter("vec_id = 1 OR vec_id >= 10"), rows, k=9, shard_rows=2
    ).collect()
    zero_vector_match = [(5, 0.0)] if search is exact_top_k else []
    expected = [(2, 2.0), (3, 2.0), *zero_vector_match, (4, -1.0)]
    assert sorted(results) == [
        (1, rank, *pair) for rank, pair in enumerate(expected, 1)
    ]


@parametrize_searches
def test_empty_corpus_or_queries_return_no_results(spark, search):
    df = make_vector_df(spark, np.ones((3, 2)))
    assert search(df, df.limit(0), 2).collect() == []
    assert search(df.limit(0), df, 2).collect() == []

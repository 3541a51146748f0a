"""Exact maximum inner product search with dual cover trees (Curtin and Ram 2014).

Queries and reference rows each get a cover tree, and the two are traversed together. For a query
node with centre q and covering radius a, and a reference node with centre r and radius b, every
score is at most q.r + a|r| + b|q| + ab. A node pair is pruned when that bound is below the lowest
current k-th score among the node's queries. Clustered vectors prune well; on unstructured vectors
no exact index does, and the traversal degrades to brute-force matrix products between leaves.
"""

from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from quarterwatt.llm.cells import ROUNDING_TOLERANCE
from quarterwatt.llm.vector_search import SHARD_ROWS, top_k_indices, search_shards

LEAF_SIZE = 64

# The covering radius shrinks by this factor at each level (Beygelzimer et al. 2006).
_SCALE_BASE = 1.3
_MIN_SUBTREE_SIZE = 16


def exact_top_k(
    queries: DataFrame, rows: DataFrame, k: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return each query's top k inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. Integer vectors get
    exact long scores, which must fit in 64 bits; other vectors get double scores. Ties are broken by
    the smaller id, and a query never matches its own id. Null ids and vectors that are null, empty
    or contain non-finite values are skipped. Only vectors of the same dimension are compared, and
    duplicate rows count once. The result is empty if either input is empty.
    """
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, rows)
    ]
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    build_index = partial(DualTreeSearch, k=k)
    return search_shards(
        queries, rows, k, build_index, "long" if is_integral else "double", shard_rows
    )


@dataclass
class Node:
    """A cover tree node whose ``points`` lie within ``radius`` of ``centre``, an input vector."""

    centre: np.ndarray
    radius: float
    points: np.ndarray
    children: list["Node"] = field(default_factory=list)

    def __post_init__(self):
        self.norm = float(np.linalg.norm(self.centre))


def build_cover_tree(vectors: np.ndarray) -> Node:
    """Build a tree whose children cover their parent at a smaller scale, with centres that far apart.

    The first child keeps its parent's centre. Children too small to be worth visiting separately
    are merged into one leaf.
    """
    vectors = vectors.astype(float)

    def make_node(centre: int, points: np.ndarray) -> Node:
        radius = np.linalg.norm(vectors[points] - vectors[centre], axis=1).max()
        return Node(vectors[centre], float(radius), points)

    root = make_node(0, np.arange(len(vectors)))
    stack = [root]
    while stack:
        node = stack.pop()
        if len(node.points) <= LEAF_SIZE or not node.radius:
            continue
        balls = _greedy_ball_cover(
            vectors[node.points] - node.centre, node.radius / _SCALE_BASE
        )
        small_balls = [ball for ball in balls if len(ball) < _MIN_SUBTREE_SIZE]
        if len(balls) == 1 or len(small_balls) == len(balls):
            continue
        large_balls = [
            node.points[ball] for ball in balls if len(ball) >= _MIN_SUBTREE_SIZE
        ]
        node.children = [make_node(points[0], points) for points in large_balls]
        stack += node.children
        if small_balls:
            node.children.append(
                make_node(node.points[0], node.points[np.concatenate(small_balls)])
            )
    return root


class DualTreeSearch:
    """A cover tree index over one shard. Call it to search a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.root = build_cover_tree(vectors)
        self.pairs_scored = 0

    def __call__(
        self, query_ids: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        sentinel_score = (
            -np.iinfo(np.int64).max if queries.dtype.kind == "i" else -np.inf
        )
        best_scores = np.full((len(queries), self.k), sentinel_score)
        best_ids = np.zeros(best_scores.shape, np.int64)

        def score_leaves(query_points: np.ndarray, ref_points: np.ndarray) -> None:
            # Unlike a BLAS product, einsum is exact for integers and consistent across leaves.
            scores = np.einsum(
                "qc,rc->qr", queries[query_points], self.vectors[ref_points]
            )
            self.pairs_scored += scores.size
            is_not_self = query_ids[query_points, None] != self.ids[ref_points]
            query_idx, ref_idx = np.nonzero(
                (scores >= best_scores[query_points, -1:]) & is_not_self
            )
            merged_query_idx = np.concatenate(
                [np.repeat(np.arange(len(query_points)), self.k), query_idx]
            )
            merged_ids = np.concatenate(
                [best_ids[query_points].ravel(), self.ids[ref_points[ref_idx]]]
            )
            merged_scores = np.concatenate(
                [best_scores[query_points].ravel(), scores[query_idx, ref_idx]]
            )
            top_k = top_k_indices(
                merged_query_idx, merged_ids, merged_scores, self.k
            ).reshape(-1, self.k)
            best_ids[query_points], best_scores[query_points] = (
                merged_ids[top_k],
                merged_scores[top_k],
            )

        stack = [(np.inf, build_cover_tree(queries), self.root)]
        while stack:
            upper_bound, query_node, ref_node = stack.pop()
            if upper_bound < best_scores[query_node.points, -1].min():
                continue
            if query_node.children and (
                query_node.radius >= ref_node.radius or not ref_node.children
            ):
                pairs = [(child, ref_node) for child in query_node.children]
            elif ref_node.children:
                pairs = [(query_node, child) for child in ref_node.children]
            else:
                for chunk in np.array_split(
                    ref_node.points, len(ref_node.points) // 256 + 1
                ):
                    score_leaves(query_node.points, chunk)
                continue
            # Visit the pair with the highest bound first, so the pruning thresholds rise early.
            stack += sorted(
                ((_inner_product_upper_bound(*pair), *pair) for pair in pairs),
                key=lambda item: item[0],
            )

        is_found = best_scores > sentinel_score
        return np.nonzero(is_found)[0], best_ids[is_found], best_scores[is_found]


def _greedy_ball_cover(vectors: np.ndarray, radius: float) -> list[np.ndarray]:
    """Greedily cover the vectors with balls of ``radius``; return each ball's indices, centre first."""
    squared_norms = (vectors**2).sum(axis=1)
    is_uncovered = np.ones(len(vectors), bool)
    balls = []
    for centre in range(len(vectors)):
        if is_uncovered[centre]:
            dot_products = vectors[centre:] @ vectors[centre]
            squared_distances = (
                squared_norms[centre:] + squared_norms[centre] - 2 * dot_products
            )
            squared_distances[0] = 0
            balls.append(
                centre
                + np.flatnonzero(
                    is_uncovered[centre:] & (squared_distances <= radius**2)
                )
            )
            is_uncovered[balls[-1]] = False
    return balls


def _inner_product_upper_bound(query_node: Node, ref_node: Node) -> float:
    max_norm_product = (query_node.norm + query_node.radius) * (
        ref_node.norm + ref_node.radius
    )
    return (
        query_node.centre @ ref_node.centre
        + max_norm_product * (1 + ROUNDING_TOLERANCE)
        - query_node.norm * ref_node.norm
    )

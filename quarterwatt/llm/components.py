"""Distributed connected components for graphs that may not fit on a single machine."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, collect_set, explode

from quarterwatt.llm.frames import Batches, iter_pages
from quarterwatt.sinks.files import materialized

EDGES_PER_PAGE = 1_000_000


@contextmanager
def connected_components(
    edges: DataFrame, page_edges: int = EDGES_PER_PAGE
) -> Iterator[DataFrame]:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest id in its component.

    Roots themselves have no row. In each iteration, tasks contract pages of edges to star graphs.
    Each node's parents are then hooked to its smallest parent, and pointer jumping links each node
    to its grandparent, until only stars remain. A node has at most one parent per page, so groups
    stay small, and Spark can split the only join that may be skewed. Each iteration is materialized
    in the shared directory, and the result is valid only inside the context.
    """

    def contract_edges(batches: Batches) -> Batches:
        for page in iter_pages(batches, page_edges):
            nodes, roots = to_star_edges(
                *(column.to_numpy() for column in page.columns)
            )
            yield pa.record_batch({"node": nodes, "parent": roots})

    with ExitStack() as stack:
        while True:
            grouped = edges.mapInArrow(
                contract_edges, "node long, parent long"
            ).groupBy("node")
            with stack.pop_all():
                parent_sets = grouped.agg(collect_set("parent").alias("parents"))
                parents = stack.enter_context(materialized(parent_sets))
            roots = parents.select("node", array_min("parents").alias("root"))
            ancestors = parents.select(
                "node",
                array_min("parents").alias("least"),
                explode("parents").alias("parent"),
            ).join(roots.toDF("parent", "grandparent"), "parent", "left")
            if (
                ancestors.filter("parent != least OR grandparent IS NOT NULL").count()
                == 0
            ):
                yield roots
                return
            edges = ancestors.selectExpr(
                "if(parent = least, node, least) AS one",
                "coalesce(grandparent, parent) AS other",
            )


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    ids, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(indices, 2)
    roots = np.arange(len(ids))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    is_leaf = roots != np.arange(len(ids))
    return ids[is_leaf], ids[roots[is_leaf]]

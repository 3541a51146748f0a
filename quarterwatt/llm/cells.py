"""Partitioning of a cell of vectors into child cells, and score bounds for pruning them per query.

For a query q, a row within distance r of a centre c scores at most q.c + r|q|. A cell's sample rows
are candidates themselves, so they give a lower bound on the query's k-th best score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarterwatt.llm.arrays import lengths_to_offsets

# Bounds are widened by this fraction of the maximum possible score to absorb floating-point error.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Split:
    """The children of one cell. The last child has no centre and holds vectors of other dimensions.

    Attributes:
        sample: vectors of rows with distinct ids, all of the cell's most common dimension.
        centres: the centre of each child.
        radii: the maximum distance from each child's centre to its rows.
        starts: each child's start offset in the row order across all cells, followed by the end
            offset of the last child.
        lowest: the minimum row hash in each child, where that child's own sample starts.
        is_split: whether each child is split further.
    """

    sample: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    starts: np.ndarray
    lowest: np.ndarray
    is_split: np.ndarray

    @classmethod
    def from_row(cls, row: pa.Table) -> "Split":
        """Deserialize a stored split; its children are empty until their statistics are computed."""
        dimension = row["width"][0].as_py()
        sample, centres = (
            filter_by_dimension(row[key][0].values, dimension)[1]
            for key in ("sample", "centres")
        )
        dtypes = float, np.int64, float, bool
        radii, sizes, min_hashes, is_split = (
            np.zeros(len(centres) + 1, dtype) for dtype in dtypes
        )
        for child in (
            row["children"][0].as_py() if "children" in row.column_names else []
        ):
            index = child.pop("child")
            radii[index], sizes[index], min_hashes[index], is_split[index] = (
                child.values()
            )
        starts = row["cell"][0].as_py() + lengths_to_offsets(sizes)
        return cls(sample, centres, radii, starts, min_hashes, is_split)

    @property
    def sizes(self) -> np.ndarray:
        """The row count of each child."""
        return np.diff(self.starts)

    def nearest(self, embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest child and its distance from that child's centre."""
        matches_dim, vectors = filter_by_dimension(embeddings, self.centres.shape[1])
        children = np.full(len(embeddings), len(self.centres))
        distances = np.full(len(embeddings), np.inf)
        # Shift the origin to one of the centres to preserve precision in tight cells far from zero.
        vectors = vectors - self.centres[0]
        centres = self.centres - self.centres[0]
        children[matches_dim] = (
            (centres**2).sum(axis=1) - 2 * vectors @ centres.T
        ).argmin(axis=1)
        distances[matches_dim] = np.linalg.norm(
            vectors - centres[children[matches_dim]], axis=1
        )
        return children, distances

    def assured(self, embeddings: pa.Array, k: int) -> np.ndarray:
        """Return a lower bound on each query's k-th best score, derived from the sample."""
        matches_dim, queries = filter_by_dimension(embeddings, self.centres.shape[1])
        lower_bounds = np.full(len(embeddings), -np.inf)
        # Use the (k + 1)-th best sample score, since one of the top rows may be the query itself.
        if len(self.sample) > k:
            cutoff_scores = np.partition(queries @ self.sample.T, -k - 1)[:, -k - 1]
            lower_bounds[matches_dim] = (
                cutoff_scores - np.linalg.norm(queries, axis=1) * self._slack
            )
        return lower_bounds

    def promising(self, embeddings: pa.Array, lower_bounds: np.ndarray) -> np.ndarray:
        """Return a query-by-child mask of the children that may hold a row meeting the lower bound."""
        matches_dim, queries = filter_by_dimension(embeddings, self.centres.shape[1])
        is_candidate = np.column_stack(
            [np.tile(matches_dim[:, None], len(self.centres)), ~matches_dim]
        )
        margins = np.outer(
            np.linalg.norm(queries, axis=1), self.radii[:-1] + self._slack
        )
        is_candidate[matches_dim, :-1] = ~(
            queries @ self.centres.T + margins < lower_bounds[matches_dim, None]
        )
        return is_candidate & (self.sizes > 0)

    @property
    def _slack(self) -> float:
        return (
            ROUNDING_TOLERANCE
            * (np.linalg.norm(self.centres, axis=1) + self.radii[:-1]).max()
        )


def filter_by_dimension(
    embeddings: pa.Array, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the vectors with the given dimension, and those vectors as a float64 matrix."""
    matches_dim = pc.list_value_length(embeddings).to_numpy() == dimension
    return matches_dim, np.asarray(
        pc.list_flatten(embeddings.filter(matches_dim)), float
    ).reshape(matches_dim.sum(), dimension)


def select_farthest_first_centres(
    sample: np.ndarray, max_centres: int
) -> tuple[np.ndarray, float]:
    """Select centres by farthest-first traversal (Gonzalez 1985).

    Each centre is inserted after its nearest previously selected centre. Also returns the largest
    fraction of the sample assigned to a single centre.
    """
    centre_indices = [0]
    assignments = np.zeros(len(sample), int)
    min_distances = np.linalg.norm(sample - sample[0], axis=1)
    while len(centre_indices) < max_centres and min_distances.max() > 0:
        centre = min_distances.argmax()
        centre_indices.insert(centre_indices.index(assignments[centre]) + 1, centre)
        distances = np.linalg.norm(sample - sample[centre], axis=1)
        assignments[distances < min_distances], min_distances = centre, np.minimum(
            min_distances, distances
        )
    return sample[centre_indices], np.bincount(assignments).max() / len(sample)

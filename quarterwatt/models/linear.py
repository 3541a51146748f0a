"""Single-pass ridge regression, used as an optional baseline for boosting."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quarterwatt.models.model import LinearBaseline

# L2 penalty on the standardized feature weights, on the same scale as MLlib's ``regParam``.
L2_PENALTY = 1e-3

_MOMENTS_SCHEMA = "rows bigint, means array<double>, products array<double>"


def fit_linear_baseline(df: DataFrame, features: Sequence[str]) -> LinearBaseline:
    """Fit ``target`` as MLlib's ``LinearRegression`` would. Constant features get zero weight.

    Using MLlib itself would convert every row to a vector and rescan the data for its summary.
    """
    count, means, comoments = _compute_moments(df, [*features, "target"])
    stddevs = np.sqrt(comoments.diagonal() / count)
    weights = np.zeros(len(features))
    nonconstant = np.flatnonzero(stddevs[:-1])
    if stddevs[-1]:
        scales = stddevs[nonconstant]
        gram = (
            comoments[np.ix_(nonconstant, nonconstant)]
            / count
            / np.outer(scales, scales)
        )
        gram += np.eye(len(nonconstant)) * L2_PENALTY / stddevs[-1]
        target_cov = comoments[nonconstant, -1] / count / scales
        weights[nonconstant] = np.linalg.solve(gram, target_cov) / scales
    intercept = float(means[-1] - means[:-1] @ weights)
    return LinearBaseline(intercept, dict(zip(features, weights.tolist())))


def _compute_moments(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Compute the row count, means and co-moment matrix from one summary row per partition."""

    def merge_moments(left: tuple, right: tuple) -> tuple:
        count = left[0] + right[0]
        delta = right[1] - left[1]
        correction = np.outer(delta, delta) * (left[0] * right[0] / count)
        return (
            count,
            left[1] + delta * (right[0] / count),
            left[2] + right[2] + correction,
        )

    def summarize_batch(batch: pa.RecordBatch) -> tuple:
        values = np.stack([column.to_numpy() for column in batch.columns])
        # Shift by the first row so that rounding cannot give a constant column nonzero variance.
        deviations = values - values[:, :1]
        shifted_mean = deviations.mean(axis=1)
        deviations -= shifted_mean[:, None]
        return (
            len(batch),
            values[:, 0] + shifted_mean,
            np.einsum("an,bn->ab", deviations, deviations),
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partials := [summarize_batch(batch) for batch in batches if len(batch)]:
            count, means, comoments = reduce(merge_moments, partials)
            row = {"rows": [count], "means": [means], "products": [comoments.ravel()]}
            yield pa.record_batch(row)

    typed_df = df.select(*(col(f"`{name}`").cast("double") for name in columns))
    partials = [
        (row.rows, np.array(row.means), np.reshape(row.products, (len(columns), -1)))
        for row in typed_df.mapInArrow(summarize_partition, _MOMENTS_SCHEMA).collect()
    ]
    if not partials:
        raise ValueError("there are no rows to fit a line to")
    return reduce(merge_moments, partials)

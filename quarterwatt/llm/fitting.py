"""Training utilities shared by the two text classifiers: labelled sampling and an optimiser."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from quarterwatt.llm.frames import BROADCAST_ROWS
from quarterwatt.operators.sampling import sample_by_hash

MAX_EXAMPLES = 40_000


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents by hash, returning ``doc_id``, ``label``, ``text``.

    Null IDs and null labels are dropped. Rows are deduplicated by ID, keeping the maximum label
    and the maximum text. Only the sampled texts are shuffled.
    """
    if not 0 < max_examples <= BROADCAST_ROWS:
        raise ValueError(f"max_examples must be from 1 to {BROADCAST_ROWS}")
    doc_labels = labels.filter(col(label_col).isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(label_col).cast("int").alias("label"))
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = sample_by_hash(
        doc_labels, xxhash64("doc_id"), max_examples, doc_labels.count()
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def optimize_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update the parameters in place with Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-9)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))

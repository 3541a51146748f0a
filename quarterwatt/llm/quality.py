"""Quality classifier: pooled word vectors, a two-layer network and temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarterwatt.llm.arrays import from_binary, to_binary
from quarterwatt.llm.fitting import (
    MAX_EXAMPLES,
    optimize_adam,
    sample_labelled_docs,
    sigmoid,
)
from quarterwatt.llm.frames import with_text_results
from quarterwatt.llm.random_indexing import WordVectors, fit_word_vectors

HIDDEN_UNITS = 32

_CALIBRATION_FRACTION = 0.2
_TEMPERATURES = np.geomspace(0.2, 20, 201)
_TRAINING_STEPS = 3000
_BATCH_SIZE = 256
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class Network:
    """A network with standardised inputs, one ReLU hidden layer and a single output unit."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def forward(self, features: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the standardised inputs, hidden activations and uncalibrated logits."""
        inputs = (features - self.centre) / self.spread
        # Unlike a BLAS matmul, einsum gives the same result for a row regardless of its batch.
        hidden = np.einsum("ri,ih->rh", inputs, self.hidden_weights) + self.hidden_bias
        hidden = np.maximum(hidden, 0)
        return (
            inputs,
            hidden,
            (hidden * self.output_weights).sum(axis=1) + self.output_bias,
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return sigmoid(self.forward(features)[-1] / self.temperature)


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the network that classifies their pooled features."""

    word_vectors: WordVectors
    network: Network

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full text is high quality.

        Rows are scored independently, regardless of id. Null and empty texts get the same score as
        a text with no words.
        """

        def predict(texts: pa.Array) -> list[np.ndarray]:
            return [self.network.probabilities(self.word_vectors.pool(texts))]

        return with_text_results(docs, predict, "score double")


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit word vectors on all of ``docs`` and train the network on the binary column ``label``.

    Uses at most ``max_examples`` labelled documents, with 20% held out for temperature scaling
    (Guo et al. 2017). Null labels are ignored; if there are no labels, every score is 0.5.
    """
    word_vectors = fit_word_vectors(docs)
    num_features = word_vectors.pooled_width

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        return [
            to_binary(
                word_vectors.pool(texts).ravel(),
                np.arange(len(texts) + 1) * num_features,
            )
        ]

    sample_df = sample_labelled_docs(docs, labels, label, max_examples)
    examples = (
        with_text_results(sample_df, extract_features, "pooled binary")
        .drop("text")
        .toArrow()
    )
    rng = np.random.default_rng(0)
    examples = examples.sort_by("doc_id").take(rng.permutation(len(examples)))
    features = from_binary(examples["pooled"], np.float32)[0].reshape(-1, num_features)
    is_positive = examples["label"].to_numpy() > 0

    num_holdout = int(len(examples) * _CALIBRATION_FRACTION)
    network = _train_network(features[num_holdout:], is_positive[num_holdout:], rng)
    temperature = fit_temperature(
        network.forward(features[:num_holdout])[-1], is_positive[:num_holdout]
    )
    return QualityModel(word_vectors, replace(network, temperature=temperature))


def fit_temperature(logits: np.ndarray, is_positive: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if ``logits`` is empty.

    Labels are Laplace-smoothed per class to avoid overconfidence on a small set of easy examples.
    """
    if not len(logits):
        return 1.0
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).sum()
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _train_network(
    features: np.ndarray, is_positive: np.ndarray, rng: np.random.Generator
) -> Network:
    num_examples, num_features = features.shape
    hidden_weights = rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS))
    output_weights = np.zeros(HIDDEN_UNITS)
    parameters = [hidden_weights, np.zeros(HIDDEN_UNITS), output_weights, np.zeros(1)]
    if not num_examples:
        return Network(np.zeros(num_features), np.ones(num_features), *parameters)
    network = Network(features.mean(axis=0), features.std(axis=0) + 0.05, *parameters)

    def compute_gradients() -> list[np.ndarray]:
        batch_indices = rng.integers(num_examples, size=_BATCH_SIZE)
        inputs, hidden, logits = network.forward(features[batch_indices])
        grad_logits = (sigmoid(logits) - is_positive[batch_indices]) / _BATCH_SIZE
        grad_hidden = np.outer(grad_logits, output_weights) * (hidden > 0)
        return [
            np.einsum("ri,rh->ih", inputs, grad_hidden)
            + _WEIGHT_DECAY * hidden_weights,
            grad_hidden.sum(axis=0),
            grad_logits @ hidden + _WEIGHT_DECAY * output_weights,
            grad_logits.sum(keepdims=True),
        ]

    optimize_adam(parameters, compute_gradients, _TRAINING_STEPS, rate=0.01)
    return network

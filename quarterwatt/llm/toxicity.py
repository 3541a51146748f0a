"""Toxicity grading, using ordinal (cumulative-link) regression on sparse word features.

A single weight vector scores each text, and a threshold between each pair of adjacent grades gives
P(grade > g) = sigmoid(score - threshold_g) (McCullagh 1980). The features are length-normalised
rates of words and their stems, so that one incidental match does not flag a long text.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quarterwatt.llm.arrays import (
    from_binary,
    hash_pair,
    offsets_to_segment_ids,
    run_offsets,
    to_binary,
)
from quarterwatt.llm.fitting import (
    MAX_EXAMPLES,
    optimize_adam,
    sample_labelled_docs,
    sigmoid,
)
from quarterwatt.llm.frames import Batches, iter_text_chunks, with_text_results
from quarterwatt.llm.words import LETTERS_AND_DIGITS, Words
from quarterwatt.sinks.files import materialized

_STEM_BYTES = (4, 5, 6, 7, 8)
_NO_FEATURE = 0
# Rates are per this many words. The same value is added to each text's length for smoothing.
_RATE_WINDOW_WORDS = 100
# Each feature's evidence is smoothed with this many pseudo-documents at the mean grade.
_PRIOR_DOCUMENTS = 10
_MIN_EVIDENCE = 0.15
_L2_PENALTY = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """An ordinal model with weights for hashed ``features`` and sorted ``thresholds`` and ``grades``.

    Each threshold separates two adjacent grades.
    """

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``severity`` (the expected grade), ``grade`` (the median grade) and a ``toxic`` flag.

        Grades above 0 are toxic. Texts are not truncated, and rows are scored independently,
        regardless of id. A null or empty text scores the same as one with no matching features.
        Existing columns with these three names are replaced. Empty input produces empty output.
        """
        return with_text_results(
            docs, self._predict, "severity double, grade int, toxic boolean"
        )

    def _predict(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        rows, columns, rates = _compute_feature_rates(texts, self.features)
        scores = np.bincount(rows, rates * self.weights[columns], len(texts))
        exceedance_probs = sigmoid(scores[:, None] - self.thresholds)
        grade = self.grades[(exceedance_probs > 0.5).sum(axis=1)]
        return (
            self.grades[0] + (exceedance_probs * np.diff(self.grades)).sum(axis=1),
            grade,
            grade > 0,
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model to the integer grades in ``labels[label_col]``, where 0 means non-toxic.

    At most ``max_examples`` labelled documents are used; this is the only limit on the training
    size. Spark selects all words and stems associated with high grades, and only their rates are
    collected to the driver. With a single distinct grade, the model always predicts that grade;
    with no labels, it always predicts 0.
    """
    with materialized(
        sample_labelled_docs(docs, labels, label_col, max_examples)
    ) as sample:
        label_counts = dict(sample.groupBy("label").count().collect()) or {0: 0}
        grades = np.array(sorted(label_counts), np.int32)
        if len(grades) == 1:
            return ToxicityModel(
                np.zeros(0, np.int64), np.zeros(0), grades, np.zeros(0)
            )
        mean_grade = float(
            np.average(list(label_counts), weights=list(label_counts.values()))
        )
        features, evidence = _select_informative_features(
            sample, mean_grade, max(label_counts)
        )

        def build_sparse_rows(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
            rows, columns, rates = _compute_feature_rates(texts, features)
            offsets = rows.searchsorted(np.arange(len(texts) + 1))
            return to_binary(columns.astype(np.int32), offsets), to_binary(
                rates, offsets
            )

        examples = with_text_results(
            sample, build_sparse_rows, "columns binary, rates binary"
        )
        examples = examples.drop("text").toArrow().sort_by("doc_id")

    columns, offsets = from_binary(examples["columns"], np.int32)
    # Scale features by their evidence so that weak features are regularised most strongly.
    values = from_binary(examples["rates"], np.float32)[0] * evidence[columns]
    levels = grades.searchsorted(examples["label"].to_numpy())
    weights, thresholds = _fit_ordinal(
        offsets_to_segment_ids(offsets), columns, values, levels, len(features)
    )
    return ToxicityModel(features, weights * evidence, grades, thresholds)


def _hash_word_features(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words, each word's feature table row, and the table of word and stem hashes."""
    words = Words.of(pc.utf8_lower(texts), LETTERS_AND_DIGITS)
    distinct_words, inverse = words.distinct()
    features = [distinct_words.hashes()]
    for stem_bytes in _STEM_BYTES:
        stem_hashes = hash_pair(
            distinct_words.read(distinct_words.starts, stem_bytes), stem_bytes
        )
        features.append(
            np.where(distinct_words.lengths >= stem_bytes, stem_hashes, _NO_FEATURE)
        )
    return words, inverse, np.stack(features, axis=1).view(np.int64)


def _count_cells(rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count (row, column) pairs, given several columns per row. Columns of -1 are ignored."""
    cells = np.sort((rows[:, None] << 32 | columns)[columns >= 0])
    offsets = run_offsets(cells)
    cells = cells[offsets[:-1]]
    return cells >> 32, cells & 0xFFFFFFFF, np.diff(offsets)


def _compute_feature_rates(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the rates of ``features`` per text as a sparse COO matrix: (rows, columns, values)."""
    words, inverse, feature_table = _hash_word_features(texts)
    columns = (
        pd.Index(features)
        .get_indexer(feature_table.ravel())
        .reshape(feature_table.shape)
    )
    match_indices = np.flatnonzero((columns >= 0).any(axis=1)[inverse])
    rows, columns, counts = _count_cells(
        words.owners[match_indices], columns[inverse[match_indices]]
    )
    rates = counts * _RATE_WINDOW_WORDS / (words.counts[rows] + _RATE_WINDOW_WORDS)
    return rows, columns, rates.astype(np.float32)


def _select_informative_features(
    sample: DataFrame, mean_grade: float, max_grade: int
) -> tuple[np.ndarray, ...]:
    """Return the features associated with high grades, and their evidence scores.

    Evidence is the smoothed mean grade of the documents containing a feature, scaled so that
    ``mean_grade`` is 0 and ``max_grade`` is 1.
    """

    def compute_feature_stats(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            words, inverse, feature_table = _hash_word_features(chunk["text"])
            codes, features = pd.factorize(feature_table.ravel())
            codes = np.where(
                feature_table == _NO_FEATURE, -1, codes.reshape(feature_table.shape)
            )
            rows, columns, _ = _count_cells(words.owners, codes[inverse])
            doc_counts = np.bincount(columns, minlength=len(features))
            grade_sums = np.bincount(
                columns, chunk["label"].to_numpy()[rows], len(features)
            )
            yield pa.record_batch(
                {
                    "feature": features,
                    "documents": doc_counts,
                    "grades": grade_sums.astype(np.int64),
                }
            )

    residual_sum = F.sum("grades") - mean_grade * F.sum("documents")
    evidence = (
        residual_sum
        / (F.sum("documents") + _PRIOR_DOCUMENTS)
        / (max_grade - mean_grade)
    )
    selected = (
        sample.mapInArrow(
            compute_feature_stats, "feature long, documents long, grades long"
        )
        .groupBy("feature")
        .agg(evidence.alias("evidence"))
        .where(col("evidence") >= _MIN_EVIDENCE)
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["evidence"].to_numpy()


def _fit_ordinal(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    levels: np.ndarray,
    num_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalised maximum likelihood. ``levels`` are zero-based."""
    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    logits = np.log(cumulative_probs / (1 - cumulative_probs))
    # Learn the gaps between thresholds in log space to keep the thresholds ordered.
    weights = np.zeros(num_features)
    first_threshold = logits[:1].copy()
    log_gaps = np.log(np.diff(logits))

    def compute_thresholds() -> np.ndarray:
        return np.cumsum(np.concatenate([first_threshold, np.exp(log_gaps)]))

    def compute_gradients() -> list[np.ndarray]:
        scores = np.bincount(rows, values * weights[columns], len(levels))
        cutpoints = np.concatenate([[-np.inf], compute_thresholds(), [np.inf]])
        lower_cdf = sigmoid(cutpoints[levels] - scores)
        upper_cdf = sigmoid(cutpoints[levels + 1] - scores)
        gap_term = 1 / np.expm1(np.diff(cutpoints))[levels]
        cutpoint_grad = np.bincount(levels, lower_cdf + gap_term, len(cutpoints))
        cutpoint_grad += np.bincount(
            levels + 1, upper_cdf - 1 - gap_term, len(cutpoints)
        )
        grad_suffix_sums = np.cumsum(cutpoint_grad[-2:0:-1])[::-1]
        weight_grad = np.bincount(
            columns, values * (1 - lower_cdf - upper_cdf)[rows], num_features
        )
        return [
            weight_grad + _L2_PENALTY * weights,
            grad_suffix_sums[:1],
            grad_suffix_sums[1:] * np.exp(log_gaps),
        ]

    optimize_adam(
        [weights, first_threshold, log_gaps], compute_gradients, steps=400, rate=2.0
    )
    return weights, compute_thresholds()

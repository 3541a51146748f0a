"""Word vectors via random indexing (Kanerva, Kristoferson and Holst 2000), with per-text pooling.

Each word has a sparse random index vector. Its word vector is the sum of the index vectors of all
words in its context windows across the corpus, so words with similar contexts get similar vectors.
Out-of-vocabulary words share vectors by word shape: length, case and trailing punctuation.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from quarterwatt.llm.arrays import hash_pair, run_offsets
from quarterwatt.llm.frames import (
    Batches,
    with_small_arrow_batches,
    reduce_arrays,
    with_partial_sums,
    iter_text_chunks,
)
from quarterwatt.llm.words import Words

VOCABULARY_SIZE = 20_000
DIMENSIONS = 64

_NUM_WORD_SHAPES = 2048
_NON_ZEROS = 4
_CONTEXT_RADIUS = 2
_POOLING_BATCH_SIZE = 4096
# Map letters, digits and non-ASCII bytes to their character class; punctuation is unchanged.
_CHAR_CLASSES = np.arange(256, dtype=np.uint64)
_CHAR_CLASSES[ord("a") : ord("z") + 1] = ord("a")
_CHAR_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_CHAR_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_CHAR_CLASSES[128:] = 128


@dataclass(frozen=True)
class WordVectors:
    """Unit-norm ``vectors``: one per word hash in ``vocabulary``, then one per word shape."""

    vocabulary: np.ndarray
    vectors: np.ndarray

    @property
    def pooled_width(self) -> int:
        """The dimension of a pooled feature vector."""
        return self.vectors.shape[1] + 3

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one feature vector per text, or all zeros for a text with no words.

        Each row holds the mean word vector plus three features that the mean does not capture:
        the similarity of adjacent word vectors, the distinct-word ratio and the log word count.
        """
        words = Words.of(texts)
        distinct_words, inverse = words.distinct()
        vector_indices = _lookup_vector_indices(distinct_words, self.vocabulary)[
            inverse
        ]
        pooled = np.zeros((len(texts), self.pooled_width))
        for sums, text_start, text_end in zip(pooled, words.offsets, words.offsets[1:]):
            for start in range(text_start, text_end, _POOLING_BATCH_SIZE):
                vectors = self.vectors[
                    vector_indices[
                        start : min(start + _POOLING_BATCH_SIZE + 1, text_end)
                    ]
                ]
                sums[:-3] += vectors[:_POOLING_BATCH_SIZE].sum(axis=0)
                sums[-3] += (vectors[1:] * vectors[:-1]).sum()
        text_word_keys = np.sort(words.owners << 32 | inverse)
        pooled[:, -2] = np.bincount(
            text_word_keys[run_offsets(text_word_keys)[:-1]] >> 32, minlength=len(texts)
        )
        pooled /= np.maximum(words.counts, 1)[:, None]
        pooled[:, -1] = np.log1p(words.counts)
        return pooled.astype(np.float32)


def fit_word_vectors(
    docs: DataFrame,
    vocabulary_size: int = VOCABULARY_SIZE,
    dimensions: int = DIMENSIONS,
) -> WordVectors:
    """Build a vocabulary from word counts, then sum the context vectors of every occurrence."""
    texts = with_small_arrow_batches(docs).select("text")
    vocabulary = _get_most_frequent_words(texts, vocabulary_size)

    def sum_context_vectors(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((len(vocabulary) + _NUM_WORD_SHAPES) * dimensions, np.int64)
        for chunk in iter_text_chunks(batches):
            words = Words.of(chunk["text"])
            distinct_words, inverse = words.distinct()
            hashes, text_indices = distinct_words.hashes(), words.owners
            row_offsets = (
                _lookup_vector_indices(distinct_words, vocabulary)[inverse] * dimensions
            )
            same_text_masks = {
                lag: text_indices[lag:] == text_indices[:-lag]
                for lag in range(1, _CONTEXT_RADIUS + 1)
            }
            for seed in range(_NON_ZEROS):
                dim_indices = (hash_pair(hashes, seed) % dimensions).astype(np.intp)[
                    inverse
                ]
                for lag, is_same_text in same_text_masks.items():
                    np.add.at(
                        sums,
                        (row_offsets[lag:] + dim_indices[:-lag])[is_same_text],
                        (-1) ** seed,
                    )
                    np.add.at(
                        sums,
                        (row_offsets[:-lag] + dim_indices[lag:])[is_same_text],
                        (-1) ** seed,
                    )
        return sums.reshape(-1, dimensions)

    sums = reduce_arrays(texts, sum_context_vectors, np.add).astype(float)
    # A few frequent words dominate every context; project out that direction to separate vectors.
    mean_direction = _unit(sums.sum(axis=0))
    return WordVectors(
        vocabulary,
        _unit(sums - np.outer(sums @ mean_direction, mean_direction)).astype(
            np.float32
        ),
    )


def _get_most_frequent_words(texts: DataFrame, limit: int) -> np.ndarray:
    def count_words(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            hashes, counts = np.unique(
                Words.of(chunk["text"]).hashes(), return_counts=True
            )
            yield pa.record_batch({"word": hashes.view(np.int64), "uses": counts})

    counts = texts.mapInArrow(
        with_partial_sums(count_words, "word"), "word long, uses long"
    ).groupBy("word")
    ranked_df = counts.agg(F.sum("uses").alias("uses")).orderBy(desc("uses"), "word")
    return ranked_df.limit(limit).toArrow()["word"].to_numpy()


def _lookup_vector_indices(words: Words, vocabulary: np.ndarray) -> np.ndarray:
    last_positions = words.starts + words.lengths - 1
    shapes = np.minimum(words.lengths // 3, 6).astype(np.uint64)
    for positions in (
        words.starts,
        np.maximum(last_positions - 1, words.starts),
        last_positions,
    ):
        shapes = hash_pair(shapes, _CHAR_CLASSES[words.data[positions]])
    vocab_indices = pd.Index(vocabulary).get_indexer(words.hashes().view(np.int64))
    return np.where(
        vocab_indices >= 0,
        vocab_indices,
        len(vocabulary) + (shapes % _NUM_WORD_SHAPES).astype(np.intp),
    )


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)

"""Select the documents most similar to a target by importance resampling (Xie et al. 2023).

The corpus and the target are both modelled as distributions over hashed word n-gram buckets. A
document's weight measures how much more likely its buckets are in the target. Adding Gumbel noise
to this log weight makes top-k selection equivalent to sampling without replacement.

Texts are read twice, for counting and for weighting, and neither pass shuffles them. Within a
chunk, each distinct n-gram is hashed once (see ``crc``) and its bucket is mapped back to all its
occurrences. Weights and scores are integer thousandths of a nat, so results do not depend on
summation order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    conv,
    desc,
    floor,
    lit,
    ln,
    sha2,
    when,
)

from quarterwatt.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    to_binary,
)
from quarterwatt.llm.crc import crc32_of_ranges
from quarterwatt.llm.frames import (
    Batches,
    with_small_arrow_batches,
    iter_text_chunks,
    with_text_results,
)
from quarterwatt.llm.ordering import with_row_numbers
from quarterwatt.llm.words import LETTERS_AND_DIGITS, Words
from quarterwatt.sinks.files import materialize

NUM_BUCKETS = 10_000
MAX_NGRAM_SIZE = 2
SAMPLE_PERCENT = 25
MIN_WORDS = 20

_UNITS_PER_NAT = 1000
_SPACE = ord(" ")
# Maps word bytes to lowercase and all other bytes to a space.
_NORMALIZATION_TABLE = bytes(
    byte if LETTERS_AND_DIGITS[byte] else _SPACE for byte in range(256)
).lower()


@dataclass(frozen=True)
class ImportanceModel:
    """Hashed n-gram model; ``gains`` holds each bucket's target-to-corpus log probability ratio."""

    gains: np.ndarray
    longest_run: int = MAX_NGRAM_SIZE

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_features`` and ``weight``, the features' floored mean log ratio.

        Texts are not truncated and each row is weighted independently. Null texts and texts without
        words get weight 0. Existing columns with these names are overwritten. Empty input yields
        empty output.
        """
        return with_text_results(
            docs, self._weights, "n_words long, n_features long, weight long"
        )

    def _weights(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        words = Words.of(texts, LETTERS_AND_DIGITS)
        feature_counts, log_ratio_sums = np.zeros((2, len(texts)), np.int64)
        for bucket_ids, counts in _hash_ngrams_to_buckets(
            words, self.longest_run, len(self.gains)
        ):
            feature_counts += counts
            log_ratio_sums += segment_sums(
                self.gains.take(bucket_ids), lengths_to_offsets(counts)
            )
        return (
            words.counts,
            feature_counts,
            log_ratio_sums // np.maximum(feature_counts, 1),
        )


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    num_buckets: int = NUM_BUCKETS,
    max_ngram_size: int = MAX_NGRAM_SIZE,
) -> ImportanceModel:
    """Fit the model from feature counts over ``text`` in both DataFrames, with add-one smoothing.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    Features are n-grams of up to ``max_ngram_size`` words, joined by a single space and bucketed by
    CRC-32. Duplicate rows are all counted; an empty DataFrame gives a uniform distribution.
    """
    if num_buckets < 1 or max_ngram_size < 1:
        raise ValueError(
            "there must be at least one bucket, and runs of at least one word"
        )
    corpus_counts, target_counts = (
        _count_buckets(df, num_buckets, max_ngram_size) + 1 for df in (docs, target)
    )
    ratios = (
        target_counts
        * float(corpus_counts.sum())
        / (corpus_counts * float(target_counts.sum()))
    )
    return ImportanceModel(
        np.floor(_UNITS_PER_NAT * np.log(ratios)).astype(np.int64), max_ngram_size
    )


def draw(
    weighted_df: DataFrame,
    percent: int = SAMPLE_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Add ``score`` (``weight`` plus Gumbel noise) and the ``rank`` of each sampled row.

    Among rows with at least ``min_words`` words, the top ``percent`` by score (rounded down) are
    ranked from 1; all other ranks are null. Ties are broken by ascending ``doc_id``. The noise
    depends only on the seed and the ID, so duplicate rows get consecutive ranks. A null ID is
    hashed as an empty string and sorts last among ties. Existing columns with these two names are
    overwritten. Empty input yields empty output.

    All columns are materialized once in the shared directory and the sampled rows are sorted in
    full, so drop unneeded columns first.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    score_cols = {
        "score": col("weight") + _gumbel_noise(seed),
        "rank": lit(None).cast("long"),
    }
    scored_df = materialize(weighted_df.withColumns(score_cols))
    is_eligible = col("n_words") >= min_words
    # Scores are logarithms in thousandths, so any corpus has at most about 100,000 distinct values.
    histogram = scored_df.filter(is_eligible).groupBy("score").count().toArrow()
    histogram = histogram.sort_by([("score", "descending")])
    cumulative_counts = lengths_to_offsets(histogram["count"].to_numpy())
    sample_size = int(cumulative_counts[-1]) * percent // 100
    if not sample_size:
        return scored_df

    cutoff_index = int(cumulative_counts.searchsorted(sample_size))
    meets_cutoff = is_eligible & (
        col("score") >= histogram["score"][cutoff_index - 1].as_py()
    )
    order = [desc("score"), asc_nulls_last("doc_id")]
    top_df = with_row_numbers(
        scored_df.filter(meets_cutoff),
        order,
        "rank",
        int(cumulative_counts[cutoff_index]),
    )
    ranked_df = top_df.withColumn("rank", when(col("rank") <= sample_size, col("rank")))
    return ranked_df.union(scored_df.filter(~meets_cutoff))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = SAMPLE_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Return the sampled documents with all their columns plus those from ``weigh`` and ``draw``."""
    weighted_df = fit_importance(docs, target).weigh(docs)
    return draw(weighted_df, percent, min_words, seed).filter(col("rank").isNotNull())


def _hash_ngrams_to_buckets(
    words: Words, max_ngram_size: int, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the bucket IDs of all n-grams in order and the count per text."""
    normalized = np.frombuffer(
        words.data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
    )
    is_word_byte = normalized != _SPACE
    # Keep one space after each word, so every n-gram is a contiguous range of these bytes.
    text_bytes = normalized[1:][is_word_byte[1:] | is_word_byte[:-1]]
    word_starts = lengths_to_offsets(words.lengths + 1)
    word_codes, unique_indices = _factorize(to_binary(text_bytes, word_starts))
    codes = word_codes
    for size in range(1, max_ngram_size + 1):
        if size > 1:
            codes, unique_indices = _factorize(
                pa.array(codes[:-1] << 32 | word_codes[size - 1 :])
            )
        starts = word_starts[unique_indices]
        ends = word_starts[unique_indices + size] - 1
        bucket_ids = crc32_of_ranges(text_bytes, starts, ends - starts) % num_buckets
        counts = np.maximum(words.counts - (size - 1), 0)
        yield bucket_ids.take(
            codes.take(concat_ranges(words.offsets[:-1], counts))
        ), counts


def _factorize(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's dictionary code and, for each code, the index of one occurrence."""
    encoded = pc.dictionary_encode(values)
    codes = encoded.indices.to_numpy().astype(np.int64)
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


def _count_buckets(
    docs: DataFrame, num_buckets: int, max_ngram_size: int
) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(num_buckets, np.int64)
        for chunk in iter_text_chunks(batches):
            words = Words.of(chunk["text"], LETTERS_AND_DIGITS)
            for bucket_ids, _ in _hash_ngrams_to_buckets(
                words, max_ngram_size, num_buckets
            ):
                totals += np.bincount(bucket_ids, minlength=num_buckets)
        nonempty_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "features": totals[nonempty_buckets]}
        )

    texts_df = with_small_arrow_batches(docs).select(col("text").cast("string"))
    partial_counts_df = texts_df.mapInArrow(
        count_partition, "bucket long, features long"
    )
    bucket_totals = (
        partial_counts_df.groupBy("bucket")
        .agg(F.sum("features").alias("features"))
        .toArrow()
    )
    counts = np.zeros(num_buckets, np.int64)
    counts[bucket_totals["bucket"].to_numpy()] = bucket_totals["features"].to_numpy()
    return counts


def _gumbel_noise(seed: int) -> Column:
    key = concat(lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit("")))
    uniform = (conv(sha2(key, 256).substr(1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-_UNITS_PER_NAT * ln(-ln(uniform)))

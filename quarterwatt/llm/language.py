"""Language identification with bit-sliced Bloom filters of byte n-grams.

There is one Bloom filter per language, and all use the same hash functions. Each slot stores one
bit per language, so the AND of an n-gram's slots is the bitmask of all languages that contain it.
A text is assigned the language with the most hits, after correcting for that filter's expected
false positives. The filters are sized from the n-gram counts, so the false positive rate stays low
regardless of how large a language is.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit

from quarterwatt.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    mix64,
    segment_sums,
)
from quarterwatt.llm.frames import (
    Batches,
    with_small_arrow_batches,
    reduce_arrays,
    with_partial_sums,
    iter_text_chunks,
    with_text_results,
)
from quarterwatt.llm.words import LETTERS, Words
from quarterwatt.sinks.files import materialized

UNDETERMINED = "und"
FALSE_POSITIVE_RATE = 0.01
MAX_LANGUAGES = 256
# Every task holds a copy of the filters in memory.
MAX_FILTER_BYTES = 512 << 20

_FEWEST_SLOTS = 1 << 22
# Above this false positive rate, a filter is saturated and no longer informative.
_SATURATED = 0.95
_GRAM_BYTES = (3, 4, 5)
_PROBES = 3
# An n-gram is added to a language's filter only if its frequency there is at least this fraction
# of its highest frequency in any language. Otherwise quotations would eventually add every n-gram
# to every large language.
_LEAST_RELATIVE_RATE = 0.25
_BLANKED = np.where(np.frombuffer(LETTERS, bool), np.arange(256), ord(" ")).astype(
    np.uint8
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters for a set of languages.

    Attributes:
        languages: the language names, in order.
        slots: one row of bytes per slot, in which bit i belongs to language i.
        false_positive_rates: the probability that each filter matches an n-gram never inserted.
    """

    languages: list[str]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, its n-gram hit rate corrected for false positives.

        Texts are not truncated and each row is classified independently. Ties are broken by
        language name. The result is 'und' with score 0 for null texts, texts without letters, and
        all texts if no language was fitted. Existing columns with these names are overwritten.
        Empty input yields empty output.
        """
        return with_text_results(docs, self._predict, "lang_pred string, score double")

    def _predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        words = _extract_words(texts)
        distinct_words, word_codes = words.distinct()
        hits = np.zeros((len(self.languages), len(distinct_words.starts)), np.int64)
        ngram_counts = np.zeros(len(distinct_words.starts), np.int64)
        for ngrams, counts in _extract_ngrams(distinct_words):
            slot_masks = [
                self.slots.take(slot, axis=0)
                for slot in _iter_hash_slots(ngrams, len(self.slots))
            ]
            masks = np.bitwise_and.reduce(slot_masks)
            offsets = lengths_to_offsets(counts)
            ngram_counts += counts
            for lang_index, lang_hits in enumerate(hits):
                lang_hits += segment_sums(
                    _get_language_bit(masks, lang_index), offsets, np.int64
                )

        ngram_counts = np.maximum(
            segment_sums(ngram_counts[word_codes], words.offsets), 1
        )
        # The last row represents 'und', which is selected only when every language is ruled out.
        scores = np.full((len(self.languages) + 1, len(texts)), -1.0)
        for lang_index, fp_rate in enumerate(self.false_positive_rates):
            hit_rates = (
                segment_sums(hits[lang_index][word_codes], words.offsets) / ngram_counts
            )
            scores[lang_index] = ((hit_rates - fp_rate) / (1 - fp_rate)).clip(0, 1)
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        )
        scores[:-1, ~has_letter] = -np.inf
        labels = pa.array([*self.languages, UNDETERMINED])
        return labels.take(scores.argmax(axis=0)), scores.max(axis=0).clip(0)


def fit_language_filters(
    docs: DataFrame,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
    min_uses: int = 1,
    slot_count: int | None = None,
) -> LanguageFilters:
    """Build the Bloom filters from the n-gram counts of all texts with a non-null ``lang``.

    Args:
        false_positive_rate: the maximum false positive rate of the largest language's filter.
        min_uses: the minimum count of an n-gram in a language for it to be inserted.
        slot_count: an explicit filter size, overriding the one derived from the rate.

    Raises:
        ValueError: if there are more than ``MAX_LANGUAGES`` languages, if the rate requires more
            than ``MAX_FILTER_BYTES``, or if a filter of the given size would be saturated.
    """
    ngram_counts_df = (
        with_small_arrow_batches(docs)
        .where(col("lang").isNotNull())
        .select(col("lang").cast("string"), "text")
        .mapInArrow(
            with_partial_sums(_count_ngrams, "lang", "gram"),
            "lang string, gram long, uses long",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
        .where(col("uses") >= min_uses)
    )
    with materialized(ngram_counts_df) as counts_df:
        lang_stats = (
            counts_df.groupBy("lang")
            .agg(F.sum("uses"), count("*"))
            .take(MAX_LANGUAGES + 1)
        )
        totals = {language: total for language, total, _ in lang_stats}
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"the filters take at most {MAX_LANGUAGES} languages")
        if not totals:
            return LanguageFilters([], np.zeros((1, 1), np.uint8), np.zeros(0))
        languages = sorted(totals)
        slot_bytes = (len(totals) + 7) // 8
        max_ngrams = max(num_ngrams for *_, num_ngrams in lang_stats)
        slot_count = slot_count or _required_slot_count(max_ngrams, false_positive_rate)
        if slot_count * slot_bytes > MAX_FILTER_BYTES:
            raise ValueError(
                f"{max_ngrams} n-grams need a higher false_positive_rate or min_uses"
            )
        lang_index = (array_position(lit(languages), col("lang")) - 1).cast("int")
        frequency = (
            col("uses") / lit([float(totals[name]) for name in languages])[lang_index]
        )
        frequent_ngrams_df = (
            counts_df.select(
                "gram", lang_index.alias("language"), frequency.alias("rate")
            )
            .withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
            .where(col("rate") >= _LEAST_RELATIVE_RATE * col("highest"))
        )

        def insert_ngrams(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
            slots = np.zeros((slot_count, slot_bytes), np.uint8)
            for batch in batches:
                byte, bit = np.divmod(batch["language"].to_numpy(), 8)
                for slot in _iter_hash_slots(
                    batch["gram"].to_numpy().view(np.uint64), slot_count
                ):
                    np.bitwise_or.at(slots, (slot, byte), (1 << bit).astype(np.uint8))
            return slots

        slots = reduce_arrays(
            frequent_ngrams_df.select("gram", "language"), insert_ngrams, np.bitwise_or
        )
    fill_ratios = np.array(
        [_get_language_bit(slots, i).mean() for i in range(len(languages))]
    )
    if fill_ratios.max() ** _PROBES > _SATURATED:
        raise ValueError(f"the filter of {languages[fill_ratios.argmax()]} is full")
    return LanguageFilters(languages, slots, fill_ratios**_PROBES)


def _required_slot_count(num_ngrams: int, false_positive_rate: float) -> int:
    """Return the filter size needed to hold ``num_ngrams`` within the false positive rate."""
    fill_ratio = false_positive_rate ** (1 / _PROBES)
    return max(
        math.ceil(-_PROBES * num_ngrams / math.log1p(-fill_ratio)), _FEWEST_SLOTS
    )


def _extract_words(texts: pa.Array) -> Words:
    words = Words.of(pc.utf8_lower(texts), LETTERS)
    return replace(words, data=_BLANKED[words.data])


def _extract_ngrams(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield the byte n-grams of the space-padded words and the count per word."""
    for size in _GRAM_BYTES:
        counts = np.maximum(words.lengths + 3 - size, 0)
        yield words.read(concat_ranges(words.starts - 1, counts), size), counts


def _count_ngrams(batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        for language in chunk["lang"].unique():
            texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
            distinct_words, word_codes = _extract_words(texts).distinct()
            word_counts = np.bincount(word_codes)
            for ngrams, ngrams_per_word in _extract_ngrams(distinct_words):
                codes, ngrams = pd.factorize(ngrams.view(np.int64))
                ngram_counts = np.bincount(
                    codes, np.repeat(word_counts, ngrams_per_word)
                ).astype(np.int64)
                labels = pa.repeat(language, len(ngrams))
                yield pa.record_batch(
                    {"lang": labels, "gram": ngrams, "uses": ngram_counts}
                )


def _iter_hash_slots(ngrams: np.ndarray, slot_count: int) -> Iterator[np.ndarray]:
    """Yield the n-grams' slot indices for each probe, using double hashing."""
    hashes = mix64(ngrams)
    stride = hashes << 32
    for _ in range(_PROBES):
        yield ((hashes >> 32) * slot_count >> 32).view(np.int64)
        hashes += stride


def _get_language_bit(masks: np.ndarray, lang_index: int) -> np.ndarray:
    return masks[:, lang_index // 8] >> (lang_index % 8) & 1

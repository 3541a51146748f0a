"""Group rare spellings under much more frequent words at an edit distance of one.

Occurrences are pre-aggregated before the shuffle and all later steps work on the vocabulary, so
very frequent words and heavily duplicated documents do not cause skew. Everything runs in the JVM.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    negative,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from quarterwatt.llm.frames import coalesce_for_row_count
from quarterwatt.llm.trie_frontier import find_one_edit_pairs
from quarterwatt.sinks.files import materialize, materialized

MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE_RATIO = 10

# ASCII letters plus the Latin-1 range U+00C0 to U+00FF.
LATIN_LETTERS = r"[A-Za-z\u00C0-\u00FF]"


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH, letter_pattern: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    Only A to Z are lowercased. Texts are not truncated, null texts yield no words, duplicate rows
    are all counted, and other columns are ignored.
    """
    matches = regexp_extract_all(
        "text", lit(f"{letter_pattern}{{{max(min_length, 1)},}}"), 0
    )
    words_df = docs.select("doc_id", explode(matches).alias("word"))
    # For ASCII words, ``lower`` is equivalent to ``translate`` and several times faster.
    ascii_fast_path = when(octet_length("word") == length("word"), lower("word"))
    translated = translate("word", ascii_uppercase, ascii_lowercase)
    return words_df.withColumn("word", ascii_fast_path.otherwise(translated))


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE_RATIO,
) -> DataFrame:
    """Map each ``word`` that meets ``min_length`` and ``min_count`` to its canonical spelling.

    ``n`` is the word's occurrence count, and ``n_near`` is the number of neighbours that differ by
    one inserted, deleted or substituted code point. The most frequent neighbour, with ties broken
    by code point order, is its ``form`` if ``form_n`` is at least ``dominance`` times ``n``;
    otherwise both are null. Following ``form`` transitively gives the ``root``, which identifies
    the group; a word with no form is its own root.

    There is no maximum word length. Null words and other columns are ignored, and empty input
    produces empty output.
    """
    if dominance <= 1:
        raise ValueError("dominance must be above 1, or forms could run in a circle")
    word_counts_df = (
        occurrences.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )
    with materialized(word_counts_df) as vocabulary:
        vocab_size = vocabulary.count()
        pairs = find_one_edit_pairs(vocabulary)
        words = materialize(
            coalesce_for_row_count(
                _with_preferred_forms(vocabulary, pairs, dominance), vocab_size
            )
        )
    root = coalesce("root", "word").alias("root")
    resolved_df = coalesce_for_row_count(
        words.join(_resolve_root_forms(words, vocab_size), "word", "left"), vocab_size
    )
    return resolved_df.select("word", "form", root, "n", "n_near", "form_n")


def _with_preferred_forms(
    vocabulary: DataFrame, pairs: DataFrame, dominance: float
) -> DataFrame:
    edges_df = pairs.union(pairs.select("neighbour", "word"))
    sort_key = struct(negative("form_n").alias("rarity"), "neighbour")
    neighbour_stats_df = (
        edges_df.join(vocabulary.toDF("neighbour", "form_n"), "neighbour")
        .groupBy("word")
        .agg(count("*").alias("n_near"), F.min(sort_key).alias("best"))
    )
    form_n = -col("best.rarity")
    is_dominant = form_n >= dominance * col("n")
    return vocabulary.join(neighbour_stats_df, "word", "left").select(
        "word",
        when(is_dominant, col("best.neighbour")).alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(is_dominant, form_n).alias("form_n"),
    )


def _resolve_root_forms(words: DataFrame, vocab_size: int) -> DataFrame:
    """Resolve the root of each word that has a form, using pointer jumping.

    Word frequency grows geometrically along a chain, so chains are short and converge quickly.
    """
    pointers_df = words.filter(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    while True:
        joined_df = pointers_df.join(
            pointers_df.toDF("root", "further"), "root", "left"
        )
        jumps_df = materialize(coalesce_for_row_count(joined_df, vocab_size))
        pointers_df = jumps_df.select("word", coalesce("further", "root").alias("root"))
        if jumps_df.filter(col("further").isNotNull()).isEmpty():
            return pointers_df

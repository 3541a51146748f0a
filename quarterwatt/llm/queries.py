"""Queries that run each corpus operator on a full table, given a session and the data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    transform,
    trim,
)

from quarterwatt.llm.cover_tree import exact_top_k
from quarterwatt.llm.importance import draw, fit_importance
from quarterwatt.llm.language import fit_language_filters
from quarterwatt.llm.mixing import mix_sources, compute_tempered_weights
from quarterwatt.llm.near_duplicates import find_near_duplicate_groups
from quarterwatt.llm.packing import pack_documents
from quarterwatt.llm.prefix_forest import approximate_top_k
from quarterwatt.llm.quality import fit_quality
from quarterwatt.llm.spelling import group_variants, extract_word_occurrences
from quarterwatt.llm.stretches import get_tokenizer_path
from quarterwatt.llm.substrings import remove_duplicate_substrings
from quarterwatt.llm.token_counts import count_tokens
from quarterwatt.llm.token_files import read_documents, write_token_files
from quarterwatt.llm.toxicity import fit_toxicity
from quarterwatt.llm.vector_search import is_finite
from quarterwatt.sinks.files import create_scratch_dir

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
END_OF_STORED_DOCUMENT = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected severity, grade and whether to reject it as toxic."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return model.score(docs).select("doc_id", "severity", "grade", "toxic")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out the labels of one of five folds from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _fold_id(5) == 0
    model = fit_quality(docs, read_table(spark, folder, "labels").filter(~is_held_out))
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position in a mix weighted by the square root of source size."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(
        docs.withColumn("n_bytes", _text_bytes()), compute_tempered_weights(docs)
    ).drop("text")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, flagging those over 1024 tokens."""
    docs = read_table(spark, folder, "documents").withColumn("n_bytes", _text_bytes())
    counts_df = count_tokens(docs, get_tokenizer_path(COUNTING_TOKENIZER))
    over_limit = (col("n_tokens") > 1024).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 13-word passages; return each document's word counts and remaining-text hash."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    normalized_text = trim(regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256")
    return remove_duplicate_substrings(docs, window=13).select(
        "doc_id", "n_words", "n_removed", digest
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every 20th vector."""
    vectors = read_table(spark, folder, "embeddings")
    return approximate_top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, folder, "documents")
    pieces = pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a 0.8 similarity threshold."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=2
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _fold_id(4) == 2
    predictions_df = fit_language_filters(docs.filter(~is_held_out)).identify(docs)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact top 5 inner products for every 50th vector, quantised in steps of 1/256."""
    quantized = transform(
        "embedding", lambda component: floor(256 * component.cast("double"))
    )
    vectors = read_table(spark, folder, "embeddings").filter(is_finite("embedding"))
    vectors = vectors.withColumn("embedding", quantized)
    return exact_top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def importance_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each document by similarity to the benchmark texts, and rank the sampled 25%."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_importance(docs, read_table(spark, folder, "benchmark"))
    ranked_df = draw(model.weigh(docs).drop("text"), seed=7)
    return ranked_df.select("doc_id", "n_features", "weight", "score", "rank")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each repeated word of at least seven letters to its canonical spelling."""
    return group_variants(
        extract_word_occurrences(read_table(spark, folder, "documents"))
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write Arrow token files, then read back each document's position and checksum."""
    docs = read_table(spark, folder, "documents")
    output_dir = create_scratch_dir(spark).path
    write_token_files(
        docs, output_dir, get_tokenizer_path(PACKING_TOKENIZER), END_OF_STORED_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return read_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _text_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")

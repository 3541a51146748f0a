"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, drop near duplicates, remove duplicate substrings, sample sources
to their target weights, and pack the result. Every stage except the last returns the columns of
``documents`` and passes any extra columns through unchanged.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from quarterwatt.llm.frames import set_aside
from quarterwatt.llm.mixing import (
    select_mix,
    compute_tempered_weights,
    with_stream_progress,
)
from quarterwatt.llm.near_duplicates import drop_near_duplicates
from quarterwatt.llm.packing import pack_documents
from quarterwatt.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, read_table
from quarterwatt.llm.stretches import get_tokenizer_path
from quarterwatt.llm.substrings import remove_duplicate_substrings
from quarterwatt.llm.toxicity import fit_toxicity
from quarterwatt.sinks.files import materialize, materialized


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the ``labels`` table in ``sf_dir``.

    Each row is scored independently on its full text; null or empty text counts as non-toxic.
    Extra columns are preserved regardless of name, and empty input gives empty output.
    """
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    input_df, restore_columns = set_aside(docs, "text")
    return restore_columns(model.score(input_df).filter("NOT toxic"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (5-word shingles, 0.8 similarity).

    Rows with no words or no id are always kept, and rows sharing an id are kept or dropped together.
    Extra columns are preserved regardless of name, and empty input gives empty output.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words that also occur under a smaller id, and update ``n_chars``.

    Documents that lose all their words are dropped. All other rows are kept, even with null text.
    Extra columns are preserved regardless of name, and empty input gives empty output.
    """
    input_df, restore_columns = set_aside(docs, "doc_id", "text", "n_chars")
    deduped_df = remove_duplicate_substrings(input_df).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return restore_columns(deduped_df.withColumn("n_chars", n_chars))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources in proportion to the square root of their size, until one is exhausted.

    A null source is treated as its own source, null texts are included, and duplicate rows are kept
    or dropped together. Extra columns are preserved regardless of name, and empty input gives empty
    output.
    """
    return select_mix(docs, compute_tempered_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and return their chunks, packed into sequences of 4096 tokens.

    Sequence ids follow the interleaved stream shard by shard, so every shard has the source mix.
    Null or empty text yields only the end-of-document token. Columns other than id, text and source
    are ignored, and empty input gives empty output.
    """
    interleaved_df = with_stream_progress(docs.select("doc_id", "text", "source"))
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    return pack_documents(
        interleaved_df, tokenizer_path, END_OF_DOCUMENT, progress="progress"
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory, and is deleted once the
    next stage's output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in cleaning_stages:
            with stack.pop_all():
                docs = stack.enter_context(materialized(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))

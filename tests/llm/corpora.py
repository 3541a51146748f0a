"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Synthetic texts with no words or with unusual characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "\x00\x1f \x85\xa0",
    "12 + 3 = 15!",
    "日本語 🙂 İß",
]


def make_df(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from tuples, with at most three partitions."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).coalesce(3)


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns, each set to the literal 'extra'."""
    return df.withColumns(dict.fromkeys(column_names, lit("extra")))


def generate_words(
    rng: random.Random, count: int, consonants: str = "bdgklmnprst"
) -> list[str]:
    """Generate random nonsense words of two or three syllables."""
    syllables = [consonant + vowel for consonant in consonants for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(count)]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    edited_words = list(words)
    for index, word in zip(
        rng.sample(range(len(words)), num_edits), generate_words(rng, num_edits)
    ):
        edited_words[index] = word
    return edited_words


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)

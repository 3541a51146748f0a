"""Deterministic, bounded-size sampling that is independent of row order and partitioning."""

from pyspark.sql import Column, DataFrame


def sample_by_hash(
    df: DataFrame, key_hash: Column, sample_size: int, row_count: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest ``key_hash``, ordered by hash.

    ``key_hash`` is a 64-bit hash of a unique key, and ``row_count`` is the approximate input size.
    Hashes are uniformly distributed, so a pre-filter drops nearly all other rows before the sort.
    """
    fraction = (1.5 * sample_size + 100) / max(row_count, 1)
    if fraction < 1:
        df = df.filter(key_hash < int((fraction - 0.5) * 2**64))
    return df.orderBy(key_hash).limit(sample_size)

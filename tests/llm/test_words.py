"""The array helpers match their plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from quarterwatt.llm.arrays import iter_bounded_slices
from quarterwatt.llm.frames import groups, reduce_arrays
from quarterwatt.llm.words import Words


@given(st.lists(st.none() | st.text("ab\x00é \t\n\x1c", max_size=40), max_size=8))
def test_words_match_whitespace_split_and_hash_without_collisions(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [(text or "").encode().split() for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert [
        bytes(words.data[i : i + n]) for i, n in zip(words.starts, words.lengths)
    ] == all_words
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(all_words)) == len(set(zip(hashes, all_words)))


def test_long_words_differing_at_any_position_have_distinct_hashes():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(Words.of(pa.array(variants)).hashes())) == 100


def test_oversized_item_gets_its_own_slice():
    slices = iter_bounded_slices(np.array([2, 3, 9, 1]), 5)
    assert list(slices) == [slice(0, 2), slice(2, 3), slice(3, 4)]


def test_groups_span_batch_boundaries():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3])]
    assert [group["key"].to_pylist() for group in groups(batches, "key")] == [
        [1],
        [2, 2, 2],
        [3],
    ]


def test_reduce_arrays_merges_all_partitions(spark):
    def compute_histogram(batches):
        counts = (
            np.bincount(batch["id"].to_numpy() % 3, minlength=3) for batch in batches
        )
        return sum(counts, np.zeros(3, int))

    assert reduce_arrays(
        spark.range(0, 100, 1, 4), compute_histogram, np.add
    ).tolist() == [34, 33, 33]

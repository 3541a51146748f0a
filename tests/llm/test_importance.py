"""Tests for importance resampling against a reference that hashes one feature at a time."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import asc

from quarterwatt.llm import queries
from quarterwatt.llm.crc import CRC_BLOCK_BYTES, crc32_of_ranges
from quarterwatt.llm.importance import draw, fit_importance, resample
from quarterwatt.llm.ordering import with_row_numbers
from quarterwatt.sinks.files import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    sort_rows,
    generate_words,
    with_extra_columns,
)

RESULT_COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def reference_ranks(
    docs, targets, buckets=10000, max_ngram=2, percent=25, min_words=20, seed=7
):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        words = tokenize(text)
        sizes = range(1, max_ngram + 1)
        ngrams = (words[i : i + n] for n in sizes for i in range(len(words) - n + 1))
        return [zlib.crc32(b" ".join(ngram)) % buckets for ngram in ngrams]

    features = [hash_ngrams(text) for _, text in docs]
    corpus = Counter(bucket for doc_features in features for bucket in doc_features)
    target = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    corpus_size = corpus.total() + buckets
    target_size = target.total() + buckets
    log_ratios = [
        math.floor(
            1000
            * math.log((target[b] + 1) * corpus_size / ((corpus[b] + 1) * target_size))
        )
        for b in range(buckets)
    ]
    rows = []
    for (doc_id, _), doc_features in zip(docs, features):
        weight = sum(log_ratios[bucket] for bucket in doc_features) // max(
            len(doc_features), 1
        )
        digest = hashlib.sha256(
            f"{seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        rows.append([doc_id, len(doc_features), weight, weight + noise, None])
    eligible = [
        row for row, (_, text) in zip(rows, docs) if len(tokenize(text)) >= min_words
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return sort_rows(rows)


@given(st.lists(st.binary(max_size=5 * CRC_BLOCK_BYTES)))
def test_crc32_matches_zlib(chunks):
    lengths = np.array([len(chunk) for chunk in chunks], np.int64)
    data = np.frombuffer(b"".join(chunks), np.uint8)
    actual = crc32_of_ranges(data, lengths.cumsum() - lengths, lengths)
    assert actual.tolist() == [zlib.crc32(chunk) for chunk in chunks]


def test_crc32_matches_zlib_for_overlapping_ranges_of_varying_length():
    data = random.Random(0).randbytes(3_000_000)
    lengths = np.array([*range(4 * CRC_BLOCK_BYTES + 2), 2_999_000])
    starts = np.arange(len(lengths))
    actual = crc32_of_ranges(np.frombuffer(data, np.uint8), starts, lengths)
    assert actual.tolist() == [
        zlib.crc32(data[i : i + n]) for i, n in zip(starts, lengths)
    ]


@pytest.mark.parametrize(
    ("buckets", "longest", "percent"), [(10000, 2, 25), (7, 3, 100), (1, 1, 0)]
)
def test_weights_and_ranks_match_reference_on_edge_cases(
    spark, buckets, longest, percent
):
    rng = random.Random(1)
    texts = [
        ", ".join(generate_words(rng, rng.randint(15, 40))).title() for _ in range(80)
    ]
    long_texts = ["Été_[À]`Z{ 42:x " * 150_000, "語" * 400_000 + " a b"]
    docs = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, *long_texts]),
        *[(500, texts[0]), (None, texts[1])] * 20,
    ]
    targets = [*texts[:5], None, ""]
    conflicting_columns = [
        "weight",
        "score",
        "rank",
        "n_words",
        "results",
        "rank_range",
        "size",
        "meta.url",
    ]
    input_df = with_extra_columns(make_df(spark, docs), *conflicting_columns)

    model = fit_importance(
        input_df, make_df(spark, enumerate(targets)), buckets, longest
    )
    ranked_df = draw(model.weigh(input_df), percent, seed=7)
    expected = reference_ranks(docs, targets, buckets, longest, percent)
    assert sort_rows(ranked_df.select(RESULT_COLUMNS).collect()) == expected
    passthrough_values = (
        ranked_df.select("results", "rank_range", "size", "`meta.url`")
        .distinct()
        .collect()
    )
    assert passthrough_values == [("extra",) * 4]


def test_resample_favours_documents_similar_to_target(spark):
    rng = random.Random(2)
    target_vocab, other_vocab = (
        generate_words(rng, 50, letters) for letters in ("bdg", "klm")
    )
    texts = [
        " ".join(rng.choices(other_vocab if n % 5 else target_vocab, k=30))
        for n in range(500)
    ]
    target_df = make_df(spark, [(0, " ".join(rng.choices(target_vocab, k=20_000)))])
    sampled = resample(
        make_df(spark, enumerate(texts)), target_df, percent=10
    ).collect()
    assert sorted(row.rank for row in sampled) == list(range(1, 51))
    assert all(row.text == texts[row.doc_id] for row in sampled)
    assert sum(row.doc_id % 5 == 0 for row in sampled) >= 45


def test_handles_empty_corpus_or_target(spark):
    empty_df = make_df(spark, [])
    docs = [(n, "so it goes " * 10) for n in range(8)]
    assert resample(empty_df, make_df(spark, docs)).collect() == []
    ranked_df = draw(
        fit_importance(make_df(spark, docs), empty_df).weigh(make_df(spark, docs)),
        seed=7,
    )
    assert sort_rows(ranked_df.select(RESULT_COLUMNS).collect()) == reference_ranks(
        docs, []
    )


def test_row_numbers_are_consecutive_across_ranges_with_skewed_sort_key(spark):
    df = materialize(
        spark.range(3000).selectExpr("id", "if(id % 3 = 0, -id, 0) AS key")
    )
    numbered_df = with_row_numbers(df, [asc("key")], "place", 3000, range_rows=200)
    actual = numbered_df.toPandas().sort_values("place")
    assert (
        list(actual.place) == list(range(1, 3001))
        and actual.key.is_monotonic_increasing
    )
    assert actual.id.is_unique and len(numbered_df.inputFiles()) == 15


def test_importance_ranks_query_matches_reference(spark, tables):
    docs, target = (
        pd.read_parquet(f"{tables}/{n}.parquet") for n in ("documents", "benchmark")
    )
    expected = reference_ranks(list(zip(docs.doc_id, docs.text)), target.text)
    assert sort_rows(queries.importance_ranks(spark, tables).collect()) == expected

"""Tests for LSH forest near-duplicate groups against an all-pairs comparison of shingle sets."""

import itertools
import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quarterwatt.llm import near_duplicates
from quarterwatt.llm.components import connected_components, to_star_edges
from quarterwatt.llm.lsh_forest import (
    find_candidate_pairs,
    scan_trees,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from quarterwatt.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from quarterwatt.sinks.files import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_df,
    sort_rows,
    generate_words,
    with_extra_columns,
)


def reference_connected_components(edges) -> dict:
    groups = {}
    for src, dst in edges:
        merged = groups.get(src, {src}) | groups.get(dst, {dst})
        groups |= dict.fromkeys(merged, merged)
    return {node: min(group) for node, group in groups.items() if node != min(group)}


def reference_near_duplicates(rows, shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            (doc_id, {tuple(words[start : start + shingle_size]) for start in starts})
        )
    pairs = itertools.combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    )
    edges = (
        (id_a, id_b)
        for (id_a, a), (id_b, b) in pairs
        if 5 * len(a & b) >= 4 * len(a | b)
    )
    roots = reference_connected_components(edges)
    return [
        (n, len(shingles), roots.get(n, n), n not in roots)
        for n, shingles in shingle_sets
    ]


@pytest.mark.parametrize(("size", "block_shingles"), [(2, 15_000), (5, 800_000)])
def test_dense_clusters_chains_and_edge_cases_match_brute_force(
    spark, monkeypatch, size, block_shingles
):
    split_spy = Mock(wraps=near_duplicates._by_rare_shingles)
    monkeypatch.setattr(near_duplicates, "_by_rare_shingles", split_spy)
    rng = random.Random(size)
    base_doc, long_doc, boundary_doc = (
        generate_words(rng, count) for count in (60 * size, 40_000, 8 + size)
    )
    texts = [replace_random_words(rng, base_doc, rng.randint(0, 9)) for _ in range(150)]
    chain = [generate_words(rng, 60 * size)]
    while len(chain) < 30:
        chain.append(replace_random_words(rng, chain[-1], 5))
    boilerplate = generate_words(rng, 90)
    pages = [boilerplate + generate_words(rng, rng.randint(10, 40)) for _ in range(100)]
    texts += [*pages, *(replace_random_words(rng, page, 1) for page in pages[:20])]
    # The last two documents share 8 of 10 distinct shingles, exactly the Jaccard threshold.
    texts += [
        *chain,
        long_doc,
        long_doc[:30_000],
        replace_random_words(rng, long_doc, 50),
        boundary_doc,
        [*boundary_doc[:-1], "other"],
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS * 2,
        "One\tTwo",
        "one  two ",
        "É",
        "é",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [rows[0], (None, texts[0])]
    docs = with_extra_columns(make_df(spark, rows), "family", "keys", "n_shingles")
    groups = find_near_duplicate_groups(docs, size, block_shingles=block_shingles)
    assert sort_rows(groups.collect()) == sort_rows(
        reference_near_duplicates(rows, size)
    )
    assert split_spy.called == (block_shingles < 800_000)


def test_deduplication_keeps_smallest_id_and_preserves_columns(spark):
    docs = with_extra_columns(
        make_df(spark, [(3, "a b"), (2, "A B"), (4, None)]), "kept"
    )
    deduplicated = drop_near_duplicates(docs).collect()
    assert sort_rows(deduplicated) == [(2, "A B", "extra"), (4, None, "extra")]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_df(spark, [])).collect() == []


def test_minhash_collision_rate_approximates_jaccard_similarity():
    words = [f"w{n}" for n in range(400)]
    texts = pa.array([" ".join(words[:300]), " ".join(words[100:])])
    keys, _ = compute_minhash_signatures(*compute_shingle_sets(texts, 1), trees=400)
    signature_a, signature_b = keys.flatten().to_numpy().view(np.uint16).reshape(2, -1)
    assert (signature_a == signature_b).mean() == pytest.approx(0.5, abs=0.03)


def test_large_buckets_are_split_and_identical_keys_are_chained(spark):
    sparse_rows = [(n, [1, n << 48]) for n in range(5)]
    dense_rows = [(100 + n, [2, (n // 4) << 48 | n]) for n in range(40)]
    hot_key_rows = [(200 + n, [3, 0]) for n in range(300)]
    rows = [(*row, [0]) for row in sparse_rows + dense_rows + hot_key_rows]
    signatures_df = make_df(
        spark, rows, "doc_id long, keys array<long>, sketch array<long>"
    )
    pairs = set(
        find_candidate_pairs(
            materialize(scan_trees(signatures_df, 1)), signatures_df, 1, 0.8
        ).collect()
    )
    buckets = [range(5), *(range(start, start + 4) for start in range(100, 140, 4))]
    assert all(pairs >= set(itertools.combinations(bucket, 2)) for bucket in buckets)
    assert (100, 139) not in pairs and len(pairs) < 500
    assert {reference_connected_components(pairs)[n] for n in range(201, 500)} == {200}


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), max_size=40))
def test_star_edges_preserve_connected_components(edges):
    assert dict(
        zip(*to_star_edges(*np.array(edges, int).reshape(-1, 2).T))
    ) == reference_connected_components(edges)


def test_finds_connected_components_across_partitions(spark):
    ids = random.Random(0).sample(range(1000), 400)
    edges = [*itertools.pairwise(ids[:200]), *((ids[200], n) for n in ids[200:])]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with connected_components(
            make_df(spark, edges, "a long, b long").repartition(8)
        ) as roots:
            assert dict(roots.collect()) == reference_connected_components(edges)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

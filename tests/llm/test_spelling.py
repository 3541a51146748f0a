"""Tests for spelling variant groups against a reference that checks every edit of every word."""

import random
import re
from collections import Counter
from itertools import combinations, product

import pandas as pd
import pytest

from quarterwatt.llm import queries, trie_frontier
from quarterwatt.llm.spelling import group_variants, extract_word_occurrences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    sort_rows,
    generate_words,
    with_extra_columns,
)


def reference_words(text: str | None) -> list[str]:
    return re.findall("[a-z\u00c0-\u00ff]+", (text or "").encode().lower().decode())


def reference_spelling_groups(
    words, min_length=7, min_count=2, dominance=10
) -> list[tuple]:
    counts = {
        w: n
        for w, n in Counter(words).items()
        if len(w) >= min_length and n >= min_count
    }
    neighbours = {word: set() for word in counts}
    deletion_index = {}
    for word, i in ((word, i) for word in counts for i in range(len(word))):
        shorter = word[:i] + word[i + 1 :]
        bucket = deletion_index.setdefault((i, shorter), [])
        for other in [*bucket, shorter] if shorter in counts else bucket:
            neighbours[word].add(other)
            neighbours[other].add(word)
        bucket.append(word)
    top_neighbour = {
        w: min(neighbours[w], key=lambda other: (-counts[other], other))
        for w in neighbours
        if neighbours[w]
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return sort_rows(
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    )


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def collect_word_pairs(spark, words) -> list[list[str]]:
    pairs_df = trie_frontier.find_one_edit_pairs(
        make_df(spark, [(word,) for word in words], "word string")
    )
    return sorted(map(sorted, pairs_df.collect()))


@pytest.mark.parametrize(
    ("letters", "longest", "share"), [("ab", 9, 0.6), ("aé語🙂", 6, 0.1)]
)
def test_finds_each_one_edit_pair_exactly_once(spark, letters, longest, share):
    rng = random.Random(0)
    all_words = (
        "".join(word) for n in range(longest + 1) for word in product(letters, repeat=n)
    )
    words = sorted(word for word in all_words if len(word) < 3 or rng.random() < share)
    expected = [
        list(pair) for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    ]
    assert collect_word_pairs(spark, [*words, None]) == expected


def test_very_long_words_need_few_trie_levels(spark, monkeypatch):
    run = "a" * 150_000
    words = [
        run * 2,
        run * 2 + "a",
        f"{run}b{run}",
        f"{run}{run[9:]}bb{run[:8]}",
        f"b{run}{run}c",
    ]
    original_step, calls = trie_frontier._step, []
    monkeypatch.setattr(
        trie_frontier, "_step", lambda *args: calls.append(1) or original_step(*args)
    )
    assert collect_word_pairs(spark, words) == [
        list(pair) for pair in combinations(words[:3], 2)
    ]
    assert len(calls) <= 3


def test_variants_resolve_to_root_by_frequency_with_lexicographic_tie_break(spark):
    counts = {
        "spelling": 2000,
        "speling": 200,
        "spelins": 20,
        "spelinz": 2,
        "spelinx": 1,
    }
    counts |= {"speling" + "s" * n: 20_000 // 10**n for n in (3, 4)}
    counts |= {
        "tiedaaa": 30,
        "tiedaaÀ": 30,
        "tiedaab": 3,
        "tiedaac": 4,
        "short": 50,
        None: 9,
    }
    counts |= {"chainaa": 2000, "chainab": 200, "chainbb": 20, "chaicbb": 2}
    words_df = make_df(
        spark, [(word,) for word in Counter(counts).elements()], "word string"
    )
    rows = group_variants(
        with_extra_columns(words_df, "n", "form", "root", "size")
    ).collect()
    assert sort_rows(rows) == reference_spelling_groups(
        filter(None, Counter(counts).elements())
    )
    by_word = {row.word: row for row in rows}
    assert by_word["chaicbb"] == ("chaicbb", "chainbb", "chainaa", 2, 1, 20)
    assert by_word["tiedaab"].form == "tiedaaa" and by_word["tiedaac"][1:3] == (
        None,
        "tiedaac",
    )


def test_groups_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    vocabulary = [word.title() for word in generate_words(rng, 400, "bdÉß×")]
    weights = [1 / rank**2 for rank in range(1, 401)]
    texts = ["-".join(rng.choices(vocabulary, weights, k=3000)) for _ in range(10)]
    docs = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "Baba1" * 500_000]),
        *[(None, texts[0])] * 2,
    ]
    input_df = with_extra_columns(make_df(spark, docs), "word", "n", "meta.url")
    rows = group_variants(
        extract_word_occurrences(input_df, 4), min_length=4, dominance=3
    ).collect()
    words = [word for _, text in docs for word in reference_words(text)]
    assert sort_rows(rows) == reference_spelling_groups(
        words, min_length=4, dominance=3
    )
    assert any(row.form for row in rows)


def test_empty_input_returns_no_words(spark):
    assert group_variants(extract_word_occurrences(make_df(spark, []))).collect() == []


def test_rejects_dominance_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="above 1"):
        group_variants(extract_word_occurrences(make_df(spark, [])), dominance=1)


def test_spelling_variants_query_matches_reference(spark, tables):
    texts = pd.read_parquet(f"{tables}/documents.parquet").text
    expected = reference_spelling_groups(
        word for text in texts for word in reference_words(text)
    )
    assert sort_rows(queries.spelling_variants(spark, tables).collect()) == expected

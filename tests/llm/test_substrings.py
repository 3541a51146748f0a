"""Tests for substring deduplication by prefix doubling against an index of all word windows."""

import math
import random
import re

import pytest

from quarterwatt.llm.substrings import doubling_lengths, remove_duplicate_substrings
from quarterwatt.sinks.files import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    sort_rows,
    generate_words,
    with_extra_columns,
)

WORD_AND_SPACE = re.compile(r"([^ \t-\r]+)[ \t-\r]*")


def reference_duplicate_substrings(rows, window: int) -> list[tuple]:
    def iter_windows(text):
        words = WORD_AND_SPACE.findall(text or "")
        return enumerate(zip(*(words[shift:] for shift in range(window))))

    first_doc_ids, results = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, words in iter_windows(text):
            first_doc_ids.setdefault(words, doc_id)
    for doc_id, text in rows:
        sort_key = math.inf if doc_id is None else doc_id
        duplicate_starts = [
            start
            for start, words in iter_windows(text)
            if first_doc_ids.get(words, sort_key) < sort_key
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        matches = list(WORD_AND_SPACE.finditer(text or ""))
        if removed:
            remaining_words = (
                match[0] for i, match in enumerate(matches) if i not in removed
            )
            text = text[: matches[0].start()] + "".join(remaining_words)
        results.append((doc_id, text, len(matches), len(removed), sorted(removed)))
    return results


def collect_results(df) -> list[tuple]:
    rows = df.select(
        "doc_id", "text", "n_words", "n_removed", "removed_spans"
    ).collect()
    return [
        (*row[:4], [start + n for start, size in row[4] for n in range(size)])
        for row in rows
    ]


@pytest.mark.parametrize(("window", "first_length"), [(13, None), (6, 1), (1, None)])
def test_small_vocabulary_texts_match_brute_force(spark, window, first_length):
    rng = random.Random(window)
    texts = [
        "".join(
            rng.choice(["a", "é"]) + rng.choice([" ", "\n", " \t"]) for _ in range(size)
        )
        for size in rng.choices(range(60), k=150)
    ]
    rows = [*zip(rng.sample(range(-200, 200), 200), [*EDGE_CASE_TEXTS, " a b", *texts])]
    rows += [
        rows[20],
        (None, texts[30]),
        (None, "only here " * 20),
        (None, "only here " * 20),
    ]
    docs = with_extra_columns(make_df(spark, rows), "block", "sender", "n_words")
    result = remove_duplicate_substrings(
        docs, window, first_length, block_bytes=1500
    ).cache()
    assert sort_rows(collect_results(result)) == sort_rows(
        reference_duplicate_substrings(rows, window)
    )
    assert result.filter("block = 'extra' AND sender = 'extra'").count() == len(rows)
    result.unpersist()


def test_keeps_first_occurrence_of_shared_passage_with_single_file_scan(spark):
    rng = random.Random(0)
    passage = generate_words(rng, 50)
    sizes = [*rng.choices(range(20), k=100), 60_000]
    rows = [
        (n, " ".join(generate_words(rng, size) + passage))
        for n, size in enumerate(sizes)
    ]
    rows.append((500, " ".join(passage[1:])))
    result = remove_duplicate_substrings(materialize(make_df(spark, rows))).select(
        "doc_id", "n_removed"
    )
    assert dict(result.collect()) == {0: 0, 500: 0} | dict.fromkeys(range(1, 101), 50)
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1


def test_matches_reference_with_limited_fan_out_and_skewed_ids(spark):
    rng = random.Random(1)
    ids = [*range(100), *[None] * 50, *[40] * 50]
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(30)))) for doc_id in ids
    ]
    result = remove_duplicate_substrings(
        make_df(spark, rows), 7, block_bytes=1000, fan_out=5
    )
    assert sort_rows(collect_results(result)) == sort_rows(
        reference_duplicate_substrings(rows, 7)
    )


def test_handles_block_split_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rows = [(n, None if n % 9 == 0 else f"{n} a b c {'é' * n}") for n in range(200)]
    result = remove_duplicate_substrings(make_df(session, rows), 3)
    assert sort_rows(collect_results(result)) == sort_rows(
        reference_duplicate_substrings(rows, 3)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_df(spark, [])).collect() == []


def test_lengths_double_up_to_window_size():
    assert doubling_lengths(4, 13) == [4, 8, 13]
    with pytest.raises(ValueError, match="first length"):
        doubling_lengths(14, 13)


def test_preserves_columns_with_dotted_names(spark):
    docs = with_extra_columns(
        make_df(spark, [(1, "so it goes"), (2, "so it goes on")]), "meta.url"
    )
    rows = (
        remove_duplicate_substrings(docs, window=3)
        .select("text", "`meta.url`")
        .collect()
    )
    assert sorted(rows) == [("on", "extra"), ("so it goes", "extra")]

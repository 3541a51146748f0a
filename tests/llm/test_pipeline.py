"""Tests that run the corpus pipeline stages in order on synthetic cases and edge-case rows."""

import random

import pytest

import corpus_pipeline
from quarterwatt.sinks.files import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_df,
    generate_words,
    with_extra_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "toxic",
    "kept",
    "n_removed",
    "block",
    "selected",
    "ids",
    "aside_0",
)


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(0)
    words = {n: generate_words(rng, 120) for n in range(200)}
    # 'zorf' is a made-up toxic word.
    words |= {n: [*generate_words(rng, 100), *["zorf"] * 4] for n in range(200, 240)}
    words |= {
        300: words[0],
        301: replace_random_words(rng, words[1], 1),
        302: words[2][:60] + words[3][:60],
    }
    words |= {
        303: generate_words(rng, 80) + words[4][:55],
        304: generate_words(rng, 30_000),
    }
    return {n: " ".join(doc_words) for n, doc_words in words.items()} | dict(
        enumerate(EDGE_CASE_TEXTS, 400)
    )


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, t, None, ["a", "a", "b", None][n % 4], t and len(t) or 0)
        for n, t in texts.items()
    ]
    rows += [rows[10], (None, "without an id", None, None, None)]
    with_extra_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA), *CONFLICTING_COLUMNS
    ).write.parquet(f"{path}/documents.parquet")
    labels = [(n, int(n >= 200)) for n in range(0, 240, 2)]
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_transforms_rows_and_preserves_schema(spark, texts, folder):
    docs = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, folder))
        results.append(docs.collect())
    non_toxic, deduplicated, trimmed, mixed, packed = (
        {row.doc_id: row for row in rows} for rows in results
    )

    assert {*texts, None} - set(non_toxic) == set(range(200, 240))
    assert set(non_toxic) - set(deduplicated) == {300, 301}
    assert set(deduplicated) - set(trimmed) == {302}
    assert [n for n in trimmed if trimmed[n] != deduplicated[n]] == [303]
    assert trimmed[303].text.split() == texts[303].split()[:80]
    assert trimmed[303].n_chars == len(trimmed[303].text)
    assert sum(row.doc_id == 10 for row in results[2]) == 2
    assert {trimmed[n].source for n in set(trimmed) - set(mixed)} == {"a"}
    assert all(
        row == trimmed[n] and row.selected == "extra" for n, row in mixed.items()
    )
    assert set(packed) == set(mixed)


def test_pipeline_packs_documents_end_to_end(spark, small_tables):
    pieces = corpus_pipeline.run(spark, small_tables).toPandas()
    assert 100 < pieces.doc_id.nunique() < 190
    assert (pieces.ids.map(len) == 4 * pieces.length).all()


def test_empty_input_returns_no_pieces(spark, tmp_path):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

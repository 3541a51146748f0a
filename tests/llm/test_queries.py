"""Tests for the corpus queries on the fixture tables."""

import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from quarterwatt.llm import queries, queries_sql
from quarterwatt.llm.cover_tree import exact_top_k
from quarterwatt.llm.stretches import get_tokenizer_path
from quarterwatt.llm.vector_search import compute_recall
from tests.compare import assert_tables_equal, run_sql


@pytest.fixture(scope="module")
def documents(tables) -> pd.DataFrame:
    return pd.read_parquet(f"{tables}/documents.parquet")


def reference_token_ids(tokenizer_name: str, texts: pd.Series) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_name)))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize(
    "query",
    [queries.repeated_passages, queries.near_duplicates, queries.top_inner_products],
)
def test_query_matches_sql(spark, small_tables, query):
    expected = run_sql(small_tables, getattr(queries_sql, query.__name__.upper()))
    assert_tables_equal(query(spark, small_tables), expected)


def test_every_document_gets_a_toxicity_grade(spark, tables, documents):
    rows = queries.toxicity_grades(spark, tables).toPandas()
    labelled = rows.merge(pd.read_parquet(f"{tables}/labels.parquet"), on="doc_id")
    assert (
        len(rows) == len(documents)
        and (labelled.grade == labelled.toxic_y).mean() > 0.99
    )


def test_quality_predictions_are_accurate_on_held_out_fold(spark, tables, documents):
    rows = queries.quality_scores(spark, tables).toPandas()
    assert len(rows) == len(documents) and (rows.predicted == (rows.score >= 0.3)).all()
    assert list(rows.held_out) == [zlib.crc32(b"%d" % n) % 5 == 0 for n in rows.doc_id]
    held_out = rows[rows.held_out].merge(pd.read_parquet(f"{tables}/labels.parquet"))
    assert (held_out.predicted == held_out.quality).mean() > 0.95


def test_language_predictions_are_accurate_on_held_out_fold(spark, tables, documents):
    rows = queries.languages(spark, tables).toPandas().merge(documents)
    assert list(rows.held_out) == [zlib.crc32(b"%d" % n) % 4 == 2 for n in rows.doc_id]
    assert len(rows) == len(documents)
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() > 0.98


def test_token_counts_match_tokenizers_library(spark, tables, documents):
    rows = documents.merge(queries.token_counts(spark, tables).toPandas(), how="left")
    assert list(rows.n_tokens) == list(
        map(len, reference_token_ids(queries.COUNTING_TOKENIZER, rows.text))
    )
    assert list(rows.n_bytes) == [len(text.encode()) for text in rows.text]
    assert (rows.over_limit == (rows.n_tokens > 1024)).all()


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, tables, documents
):
    pieces = queries.packed_pieces(spark, tables).toPandas()
    tokens_by_doc = dict(
        zip(
            documents.doc_id,
            reference_token_ids(queries.PACKING_TOKENIZER, documents.text),
        )
    )
    for piece in pieces.itertuples():
        token_ids = np.array([*tokens_by_doc[piece.doc_id], 2], "<u4")
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
    for group_col, offset_col in (("doc_id", "start"), ("sequence_id", "offset")):
        ordered = pieces.sort_values(offset_col)
        assert (
            ordered.groupby(group_col).length.cumsum() - ordered.length
            == ordered[offset_col]
        ).all()
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.sum() == sum(
        len(token_ids) + 1 for token_ids in tokens_by_doc.values()
    )
    assert sequence_lengths.max() == 4096 and (sequence_lengths < 4096).sum() <= 1


def test_source_mix_matches_target_weights(spark, large_tables):
    rows = queries.source_mix(spark, large_tables).toPandas()
    by_source = rows[rows.selected].groupby("source")
    shares = by_source.n_bytes.sum() / rows.n_bytes[rows.selected].sum()
    assert (shares - by_source.target_weight.first()).abs().max() < 0.005
    assert rows.n_bytes[rows.selected].sum() / rows.n_bytes.sum() == pytest.approx(
        0.8, abs=0.2
    )


def test_nearest_neighbours_recall_is_at_least_90_percent(spark, large_tables):
    vectors = queries.read_table(spark, large_tables, "embeddings")
    exact = exact_top_k(vectors.where("vec_id % 20 = 0"), vectors, 20)
    assert compute_recall(queries.nearest_neighbours(spark, large_tables), exact) >= 0.9

"""Token files return exactly the reference tokenizer's IDs, in order and with zero-copy reads."""

import random
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quarterwatt.llm import queries
from quarterwatt.llm.sequence_format import SEQUENCES_PER_BATCH, TokenSequences
from quarterwatt.llm.stretches import get_tokenizer_path
from quarterwatt.llm.token_files import read_documents, read_manifest, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_words,
    with_extra_columns,
)

LENGTH, END, PAD = 16, 1, 7


def tokenizer_path() -> Path:
    return get_tokenizer_path(queries.PACKING_TOKENIZER)


def reference_tokenized_documents(docs) -> list[tuple]:
    """Return each document's ID and token IDs in the expected storage order."""
    tokenizer = Tokenizer.from_file(str(tokenizer_path()))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in docs], add_special_tokens=False
    )
    rows = [
        (doc_id, [*encoding.ids, END]) for (doc_id, _), encoding in zip(docs, encodings)
    ]
    rows.sort(key=lambda row: np.array(row[1], "<u2").tobytes())
    return sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))


def write(docs, output_dir, range_bytes: int = 20_000):
    return write_token_files(
        docs, str(output_dir), tokenizer_path(), END, LENGTH, PAD, range_bytes
    )


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = random.Random(0)
    texts = [" ".join(generate_words(rng, rng.randint(1, 90))) for _ in range(400)]
    # Within a run of punctuation, a quotation mark has the same ID as the end-of-document token.
    texts += [*EDGE_CASE_TEXTS, '"§"§ <|endoftext|> Été.', "Bada lo, " * 30_000]
    rows = list(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))
    return [
        *rows,
        *rows[:3],
        (rows[5][0], "another text"),
        (None, "no id"),
        (None, None),
    ]


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("tokens") / "not yet made"
    write(
        with_extra_columns(make_df(spark, docs), "ids", "range", "mark", "meta.url"),
        output_dir,
    )
    return output_dir


def test_documents_round_trip_in_order(spark, docs, folder):
    rows = read_documents(spark, str(folder)).orderBy("start").collect()
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert actual == reference_tokenized_documents(docs)
    assert any(END in ids[:-1] for _, ids in actual)
    sizes = np.array([len(ids) for _, ids in actual])
    assert [(row.start, row.n_tokens) for row in rows] == list(
        zip(sizes.cumsum() - sizes, sizes)
    )


def test_sequences_support_zero_copy_random_access(docs, folder):
    sequences = TokenSequences(str(folder))
    expected = reference_tokenized_documents(docs)
    indices = random.Random(1).sample(range(len(sequences)), len(sequences))
    allocated_before = pa.total_allocated_bytes()
    sequences_by_index = dict(zip(indices, map(sequences.__getitem__, indices)))
    assert pa.total_allocated_bytes() <= allocated_before

    ids, starts = [], []
    for sequence in map(sequences_by_index.get, range(len(sequences))):
        mask = np.array(sequence.mask)
        assert (
            len(sequence.ids) == len(mask) == LENGTH and not sequence.ids.flags.owndata
        )
        assert (sequence.ids[~mask] == PAD).all()
        starts += [
            (doc["doc_id"], len(ids) + doc["offset"]) for doc in sequence.documents
        ]
        ids += sequence.ids[mask].tolist()
    assert ids == [token for _, tokens in expected for token in tokens]
    offsets = np.cumsum([0, *(len(tokens) for _, tokens in expected)])
    assert starts == [
        (doc_id, offset) for (doc_id, _), offset in zip(expected, offsets)
    ]
    with pytest.raises(IndexError):
        sequences[len(sequences)]


def test_files_are_standard_arrow_ipc_and_similar_in_size(spark, folder):
    manifest = read_manifest(spark, str(folder)).orderBy("file").toPandas()
    assert list(manifest.file) == sorted(
        path.name for path in folder.iterdir() if path.is_file()
    )
    assert (
        len(manifest) > 5
        and manifest.tokens.nlargest(2).iloc[1] < 2 * manifest.tokens.median()
    )

    content = (folder / manifest.file[manifest.tokens.idxmax()]).read_bytes()
    file = pa.ipc.open_file(content)
    stream = pa.ipc.open_stream(content[8:])
    assert file.schema.types[:2] == [
        pa.list_(pa.uint16(), LENGTH),
        pa.list_(pa.bool_(), LENGTH),
    ]
    assert file.num_record_batches > 1 and len(file.get_batch(0)) == SEQUENCES_PER_BATCH
    assert stream.read_all() == file.read_all()


def test_files_are_independent_of_input_row_order(spark, docs, folder, tmp_path):
    write(make_df(spark, docs[::-1]).repartition(5), tmp_path)
    expected, actual = (
        {p.name: p.read_bytes() for p in f.glob("*.arrow")} for f in (folder, tmp_path)
    )
    assert expected == actual


def test_skewed_doc_id_is_split_into_bounded_files(spark, tmp_path):
    docs_df = spark.range(30_000).selectExpr(
        "5 AS doc_id", "repeat('so it goes ', 3) AS text"
    )
    manifest = write(docs_df, tmp_path).toPandas()
    assert manifest.documents.sum() == 30_000 and manifest.documents.max() <= 10_000
    starts = read_documents(spark, str(tmp_path)).select("start").toPandas().start
    assert sorted(starts) == list(range(0, 300_000, 10))


def test_empty_input_writes_readable_empty_dataset(spark, tmp_path):
    assert write(make_df(spark, []), tmp_path).collect() == []
    assert read_documents(spark, str(tmp_path)).collect() == []
    assert len(TokenSequences(str(tmp_path))) == 0


def test_write_rejects_non_empty_directory(spark, docs, folder):
    with pytest.raises(FileExistsError):
        write(make_df(spark, docs), folder)


def test_stored_token_ids_query_matches_reference_tokenizer(spark, tables):
    docs_pdf = pd.read_parquet(f"{tables}/documents.parquet")
    expected, start = [], 0
    for doc_id, ids in reference_tokenized_documents(
        list(zip(docs_pdf.doc_id, docs_pdf.text))
    ):
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(queries.stored_token_ids(spark, tables).collect()) == expected

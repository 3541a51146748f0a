"""Token counts and packed sequences match the reference tokenizer."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarterwatt.llm import stretches
from quarterwatt.llm.encoding import SpanEncoder
from quarterwatt.llm.packing import assemble_sequences, pack_balanced, pack_documents
from quarterwatt.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from quarterwatt.llm.stretches import SpanCache, get_tokenizer_path
from quarterwatt.llm.token_counts import ByteBpe, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    sort_rows,
    generate_words,
    with_extra_columns,
)

# Synthetic fragments that combine to cover every kind of pre-tokenization boundary.
FRAGMENTS = [
    *" \n\t\x1c\x85\xa0 　́՘",
    *(
        "  ",
        "a",
        "aaaaaaa",
        "The",
        "'s",
        "'",
        "ll",
        "12",
        "....",
        ",",
        "é",
        "×",
        "ΟΣ",
        "日本",
        "🙂",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|endof"),
]
TRICKY_TEXTS = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text()
)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.load(get_tokenizer_path(COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def library_ids():
    tokenizers = {
        name: Tokenizer.from_file(str(get_tokenizer_path(name)))
        for name in (COUNTING_TOKENIZER, PACKING_TOKENIZER)
    }
    return (
        lambda name, text: tokenizers[name]
        .encode(text or "", add_special_tokens=False)
        .ids
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 60))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(rng, 20_000)),
        "ab" * 5000 + "=" * 5001,
    ]
    return [*enumerate(texts), (None, "no id"), (0, texts[0])]


@given(st.lists(TRICKY_TEXTS, max_size=20))
def test_byte_bpe_matches_reference_tokenizer(vocabulary, library_ids, texts):
    ids, offsets = SpanCache(vocabulary.encode).ids(pa.array(texts, pa.string()))
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert ids[start:stop].tolist() == library_ids(COUNTING_TOKENIZER, text)


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, COUNTING_TOKENIZER])
def encoder(request):
    tokenizer_json = get_tokenizer_path(request.param).read_text(encoding="utf-8")
    return request.param, SpanCache(SpanEncoder(tokenizer_json))


@given(st.lists(TRICKY_TEXTS | st.text(st.characters(max_codepoint=255)), max_size=20))
def test_words_bypassing_pre_tokenizer_match_reference_ids(encoder, library_ids, texts):
    name, cache = encoder
    ids, offsets = cache.ids(pa.array(texts, pa.string()))
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert ids[start:stop].tolist() == library_ids(name, text)


def test_counts_stay_correct_when_full_cache_resets(vocabulary, monkeypatch):
    monkeypatch.setattr(stretches, "CACHE_SLOTS", 2)
    cache = SpanCache(vocabulary.encode)
    counts = [
        cache.counts(pa.array([text])).item() for text in ("a b c", "c d", "a b c")
    ]
    assert counts == [3, 2, 3]


def test_counts_tokens_for_every_row(spark, library_ids, rows):
    docs_df = with_extra_columns(make_df(spark, rows), "n_tokens", "results")
    counts_df = count_tokens(docs_df, get_tokenizer_path(COUNTING_TOKENIZER))
    expected = [
        (doc_id, len(library_ids(COUNTING_TOKENIZER, text)), "extra")
        for doc_id, text in rows
    ]
    assert sort_rows(counts_df.drop("text").collect()) == sort_rows(expected)


def test_byte_bpe_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load(get_tokenizer_path(PACKING_TOKENIZER))


@given(st.lists(st.integers(1, 80), max_size=40))
def test_assigns_each_chunk_to_lowest_cost_sequence_with_capacity(sizes):
    num_full, remainder = divmod(sum(sizes), 32)
    free_space = [32] * num_full + [remainder] * (remainder > 0)
    remaining = list(sizes)
    costs = [0.0] * len(free_space)
    for chunk in pack_balanced(sizes, 32, 0.25):
        size = remaining[chunk.document]
        assert size == max(remaining) and chunk.start == sizes[chunk.document] - size
        assert chunk.length == min(size, max(free_space)) <= free_space[chunk.sequence]
        assert costs[chunk.sequence] == min(
            c for c, free in zip(costs, free_space) if free >= chunk.length
        )
        remaining[chunk.document] -= chunk.length
        free_space[chunk.sequence] -= chunk.length
        costs[chunk.sequence] += chunk.length + 0.25 * chunk.length**2
    assert not any(remaining) and not any(free_space)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_documents_round_trip_through_packed_sequences(spark, library_ids, rows, name):
    docs_df = with_extra_columns(make_df(spark, rows[:-1]), "ids", "shard", "length")
    chunks_df = pack_documents(
        docs_df, get_tokenizer_path(name), 2, capacity=96, shard_bytes=60_000
    ).cache()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(chunks_df, 7, 96).collect()
    }
    restored = defaultdict(list)
    for chunk in chunks_df.orderBy("start").collect():
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        assert chunk.start == len(restored[chunk.doc_id])
        restored[chunk.doc_id] += ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    chunks_df.unpersist()

    assert restored == {doc_id: [*library_ids(name, text), 2] for doc_id, text in rows}
    lengths = [sum(row.piece_lengths) for row in sequences.values()]
    assert (
        sum(lengths) == sum(map(len, restored.values()))
        and sum(n != 96 for n in lengths) <= 4
    )
    for row, length in zip(sequences.values(), lengths):
        padding = np.frombuffer(row.ids, "<u4")[length:].tolist()
        assert padding == [7] * (0 if length.bit_count() == 1 else 96 - length)


def test_packing_preserves_duplicate_rows(spark):
    chunks_df = pack_documents(
        make_df(spark, [(1, "a")] * 3), get_tokenizer_path(PACKING_TOKENIZER), 2
    )
    assert sort_rows(chunks_df.select("doc_id", "offset").collect()) == [
        (1, 0),
        (1, 2),
        (1, 4),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            make_df(spark, []), get_tokenizer_path(COUNTING_TOKENIZER)
        ).collect()
        == []
    )
    assert (
        pack_documents(
            make_df(spark, []), get_tokenizer_path(PACKING_TOKENIZER), 2
        ).collect()
        == []
    )

"""Tests that every prefix of a source mix stays within one block of the target weights."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quarterwatt.llm import frames, mixing
from quarterwatt.llm.mixing import (
    mix_sources,
    compute_pfair_period,
    select_mix,
    compute_tempered_weights,
)
from quarterwatt.llm.packing import pack_documents
from quarterwatt.llm.queries import PACKING_TOKENIZER
from quarterwatt.llm.stretches import get_tokenizer_path
from tests.llm.corpora import make_df, sort_rows, with_extra_columns

SCHEMA = "doc_id long, text string, source string"


@given(st.lists(st.integers(1, 60), min_size=1, max_size=12))
def test_pfair_lag_is_less_than_one_block(shares):
    slots = compute_pfair_period(shares)
    period = sum(shares)
    assert sorted(slot for source_slots in slots for slot in source_slots) == list(
        range(period)
    )
    times = np.arange(period + 1)
    for share, source_slots in zip(shares, slots):
        assert (
            np.abs(np.searchsorted(source_slots, times) * period - share * times)
            < period
        ).all()


def test_stream_follows_weights_until_a_source_is_exhausted(spark):
    sources = ["hot"] * 700 + ["small"] * 90 + [None] * 200 + ["unwanted"] * 10
    docs = make_df(
        spark, [(n, "x" * 9, source) for n, source in enumerate(sources)], SCHEMA
    )
    weights = {"hot": 0.5, "small": 0.3, None: 0.2, "absent": 4}
    mixed = mix_sources(docs, weights, block_bytes=20)
    rows = mixed.collect()
    stream = sorted((row for row in rows if row.selected), key=lambda row: row.position)

    assert [row.position for row in stream] == list(range(0, 10 * len(stream), 10))
    assert sum(row.source == "small" for row in stream) == 90
    assert all(row.release <= row.slot < row.deadline for row in stream)
    for source in ("hot", "small", None):
        running_count = np.cumsum([row.source == source for row in stream[::2]])
        assert (
            np.abs(
                running_count - weights[source] * np.arange(1, len(running_count) + 1)
            ).max()
            < 1
        )
    excluded = {
        (r.slot, r.selected, r.target_weight) for r in rows if r.source == "unwanted"
    }
    assert len(rows) == len(sources) and excluded == {(None, False, 0)}
    assert sort_rows(
        mix_sources(docs.repartition(5), weights, 20).collect()
    ) == sort_rows(rows)


def test_source_with_tiny_weight_gets_its_share(spark):
    rows = [(n, "x" * 9_999, "ab"[n % 3 > 0]) for n in range(150)]
    rows += [(150 + n, "x", "tiny") for n in range(4)]
    docs = make_df(spark, rows, SCHEMA)
    weights = compute_tempered_weights(docs)
    assert weights["tiny"] < 1e-5
    mixed = mix_sources(docs, weights, block_bytes=2).drop("text").collect()

    assert [row.selected for row in mixed if row.source == "tiny"] == [True] * 4
    assert len({row.slot for row in mixed}) == len(mixed) == len(rows)
    for row in mixed:
        assert row.target_weight == pytest.approx(weights[row.source], rel=1e-12, abs=0)
        assert row.release <= row.slot < row.deadline
        assert row.release == pytest.approx(row.block / weights[row.source], abs=1)


def test_multi_range_mix_matches_repeated_pfair_period(spark):
    shares = {"a": 9_001, "b": 5_003, "c": 997, "d": 2}
    counts = [30_000, 14_000, 4_000, 20]
    sources = [source for source, count in zip(shares, counts) for _ in range(count)]
    docs = make_df(spark, [(n, "", source) for n, source in enumerate(sources)], SCHEMA)
    mixed = mix_sources(docs, shares, block_bytes=1).where("selected").toPandas()

    period_offsets = sum(shares.values()) * np.arange(11)[:, None]
    slots_by_source = [
        (period_offsets + slots).ravel()
        for slots in compute_pfair_period(list(shares.values()))
    ]
    horizon = min(slots[count] for slots, count in zip(slots_by_source, counts))
    for source, slots in zip(shares, slots_by_source):
        assert (
            sorted(mixed.slot[mixed.source == source])
            == slots[slots < horizon].tolist()
        )


def reference_schedule(shares: dict, counts: dict) -> list:
    """Return each slot's source until a source is exhausted, scanning all sources per slot."""
    weights = {
        source: Fraction(share, sum(shares.values()))
        for source, share in shares.items()
    }
    consumed, stream = dict.fromkeys(shares, 0), []
    while True:
        released = [
            s for s in shares if math.floor(consumed[s] / weights[s]) <= len(stream)
        ]
        source = min(released, key=lambda s: math.ceil((consumed[s] + 1) / weights[s]))
        if consumed[source] == counts[source]:
            return stream
        consumed[source] += 1
        stream.append(source)


def test_slots_match_reference_when_range_count_is_capped(spark, monkeypatch):
    shares = {"a": 701, "b": 293, "c": 97}
    counts = {"a": 2_000, "b": 700, "c": 400}
    captured_trials = []
    original = mixing.linked_ranges
    monkeypatch.setattr(mixing, "_RANGE_BLOCKS", 50)
    monkeypatch.setattr(mixing, "_MAX_RANGES", 4)
    monkeypatch.setattr(
        mixing,
        "linked_ranges",
        lambda trials: captured_trials.extend(trials) or original(trials),
    )
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = make_df(spark, [(n, "", source) for n, source in enumerate(sources)], SCHEMA)
    mixed = (
        mix_sources(docs, shares, block_bytes=1)
        .where("selected")
        .select("slot", "source")
    )
    assert sorted(map(tuple, mixed.collect())) == list(
        enumerate(reference_schedule(shares, counts))
    )
    assert len(captured_trials) == 4


def test_select_mix_returns_selected_rows_without_shuffle(spark):
    rng = random.Random(1)
    sources = ["a", "a", "b", None, "unwanted"]
    rows = [
        (n, "x" * rng.randrange(90) or None, rng.choice(sources)) for n in range(900)
    ]
    docs = with_extra_columns(make_df(spark, rows, SCHEMA), "own", "selected", "draw")
    weights = {"a": 1, "b": 2, None: 1}
    selected_df = select_mix(docs, weights, block_bytes=128)
    expected = mix_sources(docs, weights, block_bytes=128).where("selected").collect()
    assert sorted(row.doc_id for row in selected_df.collect()) == sorted(
        row.doc_id for row in expected
    )
    assert selected_df.columns == docs.columns and 200 < len(expected) < 600
    plans = [
        df._jdf.queryExecution().sparkPlan().toString() for df in (docs, selected_df)
    ]
    assert (
        plans[0].count("Exchange") == plans[1].count("Exchange")
        and "Join" not in plans[1]
    )


@pytest.mark.parametrize("broadcast_rows", [0, frames.BROADCAST_ROWS])
def test_packed_sequence_prefixes_follow_weights(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    sources = ["hot"] * 4000 + ["rare"] * 600 + [None] * 1400
    weights = {"hot": 5, "rare": 2, None: 3}
    docs = make_df(
        spark, [(n, "one two", source) for n, source in enumerate(sources)], SCHEMA
    )
    stream = mixing.with_stream_progress(
        select_mix(docs, weights, block_bytes=8), block_bytes=8
    )
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    packed = pack_documents(
        stream, tokenizer_path, 2, 30, shard_bytes=10_000, progress="progress"
    )
    pieces = packed.where("start = 0").toPandas().sort_values("sequence_id")

    shard_ends = np.flatnonzero(np.diff(pieces.sequence_id) > 1)
    assert len(shard_ends) >= 20 and len(pieces) >= 3000
    for source, weight in weights.items():
        running_count = np.cumsum([sources[n] == source for n in pieces.doc_id])[
            shard_ends
        ]
        # Allow one block of error for the selection and one for the ordering within it.
        assert np.abs(running_count - weight / 10 * (shard_ends + 1)).max() < 2


def test_rejects_weights_that_overflow_positions(spark):
    docs = make_df(spark, [(1, "x", "a"), (2, "x", "b")], SCHEMA)
    with pytest.raises(ValueError, match="overflow"):
        mix_sources(docs, {"a": 1, "b": 1e-30})


def test_edge_case_rows_get_unique_positions(spark):
    rng = random.Random(0)
    rows = [(n, "x" * rng.randrange(50), rng.choice("ab")) for n in range(200)]
    rows += [
        (None, None, "a"),
        (None, "", "b"),
        (300, "x" * 3_000_000, "a"),
        rows[0],
        rows[0],
    ]
    docs = with_extra_columns(
        make_df(spark, rows, SCHEMA), "slot", "before", "turn", "stripe", "number"
    )
    mixed = (
        mix_sources(docs, compute_tempered_weights(docs), block_bytes=64)
        .drop("text")
        .toPandas()
    )
    assert len(mixed) == mixed.position.nunique() == len(rows)
    assert (mixed[["before", "turn", "stripe", "number"]] == "extra").all(axis=None)


def test_tempered_weights_are_capped_by_source_size(spark):
    sizes = {"large": 9000, "medium": 1000, "tiny": 10}
    docs = make_df(
        spark, [(1, "x" * (size - 1), name) for name, size in sizes.items()], SCHEMA
    )
    weights = compute_tempered_weights(docs, keep=0.2)
    assert weights["large"] / weights["medium"] == pytest.approx(3)
    assert weights["tiny"] * 0.2 * sum(sizes.values()) == pytest.approx(10)


def test_empty_input_returns_empty_mix(spark):
    docs = make_df(spark, [], SCHEMA)
    assert mix_sources(docs, compute_tempered_weights(docs)).collect() == []


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(make_df(spark, [(1, "x", "a")], SCHEMA), {"a": -1})

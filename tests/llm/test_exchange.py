"""Test that exchange results are independent of the hop count and that row counts are bounded."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from quarterwatt.llm.arrays import mix64
from quarterwatt.llm.exchange import FAN_OUT, Exchange, unpack_response_bits

NUM_BLOCKS = 20


@pytest.mark.parametrize("by_id", [False, True])
@pytest.mark.parametrize(("fan_out", "hops"), [(20, 1), (5, 2), (3, 3)])
def test_responses_match_brute_force_fingerprint_lookup(spark, fan_out, hops, by_id):
    rng, blocks = np.random.default_rng(0), []
    for _ in range(NUM_BLOCKS - 1):
        values = np.append(rng.integers(2000, size=100), 7).astype(np.uint64)
        hashes = np.unique(mix64(values))
        blocks.append((hashes, rng.integers(-5, 5, len(hashes))))
    blocks.append((np.zeros(0, np.uint64), np.zeros(0, np.int64)))

    exchange = Exchange.among(NUM_BLOCKS, fan_out, by_id)
    requests = [
        exchange.questions(n, hashes, hashes, ids)
        for n, (hashes, ids) in enumerate(blocks)
    ]
    assert exchange.hops == hops and max(map(len, requests)) <= fan_out
    responses = exchange.answers(
        spark.createDataFrame(pa.concat_tables(requests))
    ).toArrow()

    first_ids = [dict(zip(*block)) for block in blocks]
    for block_id, current_block in enumerate(first_ids):
        other_blocks = first_ids[:block_id] + first_ids[block_id + 1 :]
        expected = [
            any(
                key in other and (other[key] < first_id or not by_id)
                for other in other_blocks
            )
            for key, first_id in current_block.items()
        ]
        assert (
            unpack_response_bits(
                responses.filter(pc.field("sender") == block_id)
            ).tolist()
            == expected
        )


def test_requests_stay_batched_with_millions_of_blocks():
    hashes = np.sort(mix64(np.arange(700_000, dtype=np.uint64)))
    exchange = Exchange.among(25_000_000, FAN_OUT, by_id=False)
    requests = exchange.questions(
        24_999_999, hashes, hashes, np.zeros(len(hashes), np.int64)
    )
    assert exchange.hops == 2 and len(hashes) / len(requests) >= 100


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan-out"):
        Exchange.among(2, 1, by_id=False)

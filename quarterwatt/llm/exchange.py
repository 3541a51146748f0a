"""Determine which fingerprints in each size-bounded block also occur in other blocks.

Fingerprints are packed into one row per sender-receiver pair, and the response is one bit per
fingerprint. An all-to-all shuffle from blocks to buckets would produce a quadratic number of nearly
empty rows. Instead, each sender has at most ``FAN_OUT`` receivers, and fingerprints are routed to
their bucket in as many hops as needed: one for 8,192 blocks, two for 67 million. Each hop resolves
one more digit of the bucket ID and deduplicates fingerprints before forwarding them. Every receiver
therefore holds about one block of data, and the results do not depend on the number of hops.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quarterwatt.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    to_binary,
)
from quarterwatt.llm.frames import repartition_round_robin

FAN_OUT = 8192
REQUEST_SCHEMA = (
    "receiver int, sender int, keys binary, first_ids binary, routes binary"
)
MAX_ID = np.iinfo(np.int64).max

_RESPONSE_SCHEMA = "sender int, receiver int, size int, bits binary"


@dataclass(frozen=True)
class Exchange:
    """A multi-hop shuffle that routes keys to ``width ** hops`` buckets and returns the responses.

    Attributes:
        width: the number of receivers per sender.
        hops: the number of shuffles between a block and a bucket.
        by_id: if true, a response bit means that another block has the 64-bit key with a smaller
            ID. Otherwise it means that any other block has the 32-bit key.
    """

    width: int
    hops: int
    by_id: bool

    @classmethod
    def among(cls, num_blocks: int, fan_out: int, by_id: bool) -> "Exchange":
        """Create the exchange with the fewest hops that provides at least one bucket per block."""
        if fan_out < 2:
            raise ValueError("the fan-out must be at least 2")
        hops = next(hops for hops in count(1) if fan_out**hops >= num_blocks)
        return cls(
            next(width for width in count(1) if width**hops >= num_blocks), hops, by_id
        )

    def questions(
        self, block_id: int, hashes: np.ndarray, keys: np.ndarray, first_ids: np.ndarray
    ) -> pa.Table:
        """Build a block's ``REQUEST_SCHEMA`` rows, bucketing keys by their ascending ``hashes``."""
        buckets = ((hashes >> 32) * self._span(0) >> 32).astype(np.int32)
        return self._sent(
            1, block_id, buckets, keys.astype(self._key_type, copy=False), first_ids
        )

    def answers(self, requests_df: DataFrame, hop: int = 1) -> DataFrame:
        """Return the response rows for each ``sender``, to decode with ``unpack_response_bits``."""

        def forward_requests(requests: pa.Table) -> pa.Table:
            codes, buckets, keys = self._pooled(hop, requests)
            first_ids = self._first_ids(requests, codes)
            return self._sent(
                hop + 1, requests["receiver"][0].as_py(), buckets, keys, first_ids
            )

        def merge_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            codes, _, _ = self._pooled(hop, requests)
            return self._replies(
                requests,
                self._matches(requests, codes) | unpack_response_bits(responses)[codes],
            )

        def resolve_requests(requests: pa.Table) -> pa.Table:
            keys, _ = from_binary(requests["keys"], self._key_type)
            codes = pc.dictionary_encode(pa.array(keys)).indices.to_numpy()
            return self._replies(requests, self._matches(requests, codes))

        by_receiver = repartition_round_robin(
            requests_df, "receiver", self._span(0)
        ).groupBy("receiver")
        if hop == self.hops:
            return by_receiver.applyInArrow(resolve_requests, _RESPONSE_SCHEMA)
        responses_df = self.answers(
            by_receiver.applyInArrow(forward_requests, REQUEST_SCHEMA), hop + 1
        )
        by_sender = repartition_round_robin(
            responses_df, "sender", self._span(0)
        ).groupBy("sender")
        return by_receiver.cogroup(by_sender).applyInArrow(
            merge_responses, _RESPONSE_SCHEMA
        )

    @property
    def _key_type(self) -> type:
        return np.uint64 if self.by_id else np.uint32

    def _span(self, hop: int) -> int:
        """Return the number of buckets a key can still reach after ``hop`` hops."""
        return self.width ** (self.hops - hop)

    def _sent(
        self,
        hop: int,
        sender: int,
        buckets: np.ndarray,
        keys: np.ndarray,
        first_ids: np.ndarray,
    ) -> pa.Table:
        """Build requests whose receiver ID is the bucket's prefix plus the sender's suffix."""
        span = self._span(hop)
        prefixes, routes = np.divmod(buckets, span)
        offsets = run_offsets(prefixes)
        routes = routes.astype(np.min_scalar_type(span))
        return pa.table(
            {
                "receiver": prefixes[offsets[:-1]] * span + sender % span,
                "sender": np.full(len(offsets) - 1, sender, np.int32),
                "keys": to_binary(keys, offsets),
                "first_ids": to_binary(first_ids, offsets * self.by_id),
                "routes": to_binary(routes, offsets * (hop < self.hops)),
            }
        )

    def _pooled(self, hop: int, requests: pa.Table) -> tuple[np.ndarray, ...]:
        """Deduplicate keys; return the inverse indices and the sorted buckets and distinct keys."""
        span = self._span(hop)
        keys, _ = from_binary(requests["keys"], self._key_type)
        routes, _ = from_binary(requests["routes"], np.min_scalar_type(span))
        order = np.lexsort((keys, routes))
        offsets = run_offsets(routes[order], keys[order])
        codes = np.empty_like(order)
        unique_indices = order[offsets[:-1]]
        codes[order] = offsets_to_segment_ids(offsets)
        first_bucket = requests["receiver"][0].as_py() // span * span
        return (
            codes,
            first_bucket + routes[unique_indices].astype(np.int32),
            keys[unique_indices],
        )

    def _first_ids(self, requests: pa.Table, codes: np.ndarray) -> np.ndarray:
        min_ids = np.full(len(codes), MAX_ID)
        if self.by_id:
            np.minimum.at(
                min_ids, codes, from_binary(requests["first_ids"], np.int64)[0]
            )
        return min_ids

    def _matches(self, requests: pa.Table, codes: np.ndarray) -> np.ndarray:
        """Flag duplicate keys, considering only the requests sent to this receiver."""
        if not self.by_id:
            return np.bincount(codes)[codes] > 1
        return (
            self._first_ids(requests, codes)[codes]
            < from_binary(requests["first_ids"], np.int64)[0]
        )

    def _replies(self, requests: pa.Table, bits: np.ndarray) -> pa.Table:
        key_counts = (
            pc.binary_length(requests["keys"]).to_numpy()
            // np.dtype(self._key_type).itemsize
        )
        byte_offsets = lengths_to_offsets((key_counts + 7) // 8)
        padded = np.zeros(8 * byte_offsets[-1], bool)
        padded[concat_ranges(8 * byte_offsets[:-1], key_counts)] = bits
        return pa.table(
            {
                "sender": requests["sender"],
                "receiver": requests["receiver"],
                "size": key_counts.astype(np.int32),
                "bits": to_binary(np.packbits(padded), byte_offsets),
            }
        )


def unpack_response_bits(responses: pa.Table) -> np.ndarray:
    """Unpack one sender's responses into one bit per key, in request order."""
    responses = responses.sort_by("receiver")
    packed, offsets = from_binary(responses["bits"])
    return np.unpackbits(packed).view(bool)[
        concat_ranges(8 * offsets[:-1], responses["size"].to_numpy())
    ]

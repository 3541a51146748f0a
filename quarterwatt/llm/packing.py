"""Pack documents into full training sequences with balanced compute cost.

A piece of n tokens costs n in the dense layers and n * n in attention, so sequences of equal length
can differ widely in run time, and the slowest one determines the step time. Documents are therefore
processed longest first, and each is assigned to the lowest-cost sequence that has room for it.

Documents are hash-partitioned into shards of bounded size that are packed in parallel. Each shard
is a uniform sample of the corpus, so no source or group of duplicates causes skew. Documents with a
stream order are split into consecutive shards instead, and the sequence ids follow that order.
"""

import heapq
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    least,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from quarterwatt.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)
from quarterwatt.llm.encoding import SpanEncoder
from quarterwatt.llm.frames import (
    CHUNK_BYTES,
    Batches,
    compute_corpus_bytes,
    repartition_round_robin,
    hash_partition_id,
    with_small_arrow_batches,
    get_partition_count,
    iter_text_chunks,
)
from quarterwatt.llm.stretches import SpanCache

SEQUENCE_TOKENS = 4096
# Relative attention cost per token pair, for a transformer with hidden size 2048.
ATTENTION_COST = 1 / (6 * 2048)
SHARD_BYTES = 8 << 20

_SEQUENCE_IDS_PER_SHARD = 1 << 32
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " cost double, ids binary"
)


class Placement(NamedTuple):
    """A span of ``length`` document tokens from ``start``, placed at ``offset`` in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    attention_cost: float = ATTENTION_COST,
    shard_bytes: int = SHARD_BYTES,
    progress: str | None = None,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and pack them, returning one row per document piece.

    The columns are ``doc_id``, the piece's ``start`` and ``length`` within the ``doc_tokens``, its
    ``sequence_id`` and ``offset`` in that sequence, its estimated ``cost``, and its ``ids`` as
    little-endian 32-bit integers. Every sequence except the last in each shard has exactly
    ``capacity`` tokens.

    A null or empty text produces only ``end_id``, and a long text is split. Length ties are broken
    by id. Every row is packed, including rows with null or duplicate ids. Other columns are
    ignored. Empty input produces empty output.

    Args:
        tokenizer_path: path to a ``tokenizers`` library file. Its tokens must never span a word
            and the whitespace, period or comma that follows it.
        progress: name of a column holding the fraction of the stream's bytes, from 0 to 1, that
            precedes each row; null is treated as 0. If set, sequence ids increase from shard to
            shard in stream order.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1, end_id)
    shuffle_dtype = np.min_scalar_type(max_token_id)
    num_shards = get_partition_count(compute_corpus_bytes(docs), shard_bytes)
    if progress:
        shard_id = least(
            greatest(floor(docs[progress] * num_shards), lit(0)), lit(num_shards - 1)
        )
        shard_stride, sequence_stride = _SEQUENCE_IDS_PER_SHARD, 1
    else:
        shard_id, shard_stride, sequence_stride = lit(None), 1, num_shards

    def tokenize(batches: Batches) -> Batches:
        cache = None
        for chunk in iter_text_chunks(batches):
            cache = cache or SpanCache(SpanEncoder(tokenizer_json))
            ids, offsets = cache.ids(chunk["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id).astype(shuffle_dtype)
            serialized_ids = to_binary(
                terminated_ids, offsets + np.arange(len(offsets))
            )
            yield chunk.drop_columns("text").append_column("ids", serialized_ids)

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        ids, offsets = from_binary(table["ids"], shuffle_dtype)
        sizes = np.diff(offsets)
        placements = np.array(
            list(pack_balanced(sizes.tolist(), capacity, attention_cost))
        )
        document, start, length, sequence, offset = placements.T
        piece_token_ids = ids[concat_ranges(offsets[document] + start, length)].astype(
            "<u4"
        )
        pieces = pa.table(
            {
                "doc_id": table["doc_id"].take(document),
                "start": start,
                "length": length,
                "doc_tokens": sizes[document],
                "sequence_id": sequence * sequence_stride
                + table["shard"][0].as_py() * shard_stride,
                "offset": offset,
                "cost": length + attention_cost * length**2.0,
                "ids": to_binary(piece_token_ids, lengths_to_offsets(length)),
            }
        )
        return pa.Table.from_batches(
            pieces.to_batches(get_partition_count(CHUNK_BYTES, 4 * capacity))
        )

    tokens_df = (
        with_small_arrow_batches(docs)
        .select(col("doc_id").cast("long"), "text", shard_id.cast("int").alias("shard"))
        .mapInArrow(tokenize, "doc_id long, shard int, ids binary")
        .withColumn(
            "shard",
            coalesce("shard", hash_partition_id(xxhash64("doc_id", "ids"), num_shards)),
        )
    )
    return (
        repartition_round_robin(tokens_df, "shard", num_shards)
        .groupBy("shard")
        .applyInArrow(pack_shard, _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids``, ``piece_lengths``, ``padding`` and ``cost``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    num_tokens = F.sum("length")
    padding = (
        when(bit_count(num_tokens) == 1, 0)
        .otherwise(capacity - num_tokens)
        .alias("padding")
    )
    pad_bytes = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), "padding"))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        sorted_pieces, padding, F.sum("cost").alias("cost")
    )
    return sequences_df.select(
        "sequence_id",
        concat(concatenated_ids, pad_bytes).alias("ids"),
        col("pieces.length").alias("piece_lengths"),
        "padding",
        "cost",
    )


def pack_balanced(
    sizes: Sequence[int], capacity: int, attention_cost: float
) -> Iterator[Placement]:
    """Pack documents of the given sizes into the fewest sequences, balancing cost across them.

    A document that fits in no sequence is split: it fills the sequence with the most free space,
    and the remainder is requeued.
    """
    num_full, remainder = divmod(sum(sizes), capacity)
    capacities = [capacity] * num_full + [remainder] * (remainder > 0)
    pending = [(-size, document, 0) for document, size in enumerate(sizes) if size]
    heapq.heapify(pending)
    # Sizes never increase, so a sequence that can fit one piece can fit any later piece.
    space_heap = [(-limit, 0.0, sequence) for sequence, limit in enumerate(capacities)]
    cost_heap = []
    while pending:
        negated_size, document, start = heapq.heappop(pending)
        while space_heap and (space_heap[0][0] <= negated_size or not cost_heap):
            negated_space, cost, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, sequence, -negated_space))
        cost, sequence, free_space = heapq.heappop(cost_heap)
        length = min(-negated_size, free_space)
        yield Placement(
            document, start, length, sequence, capacities[sequence] - free_space
        )
        if length < free_space:
            cost += length + attention_cost * length**2
            heapq.heappush(space_heap, (length - free_space, cost, sequence))
        if length < -negated_size:
            heapq.heappush(pending, (negated_size + length, document, start + length))

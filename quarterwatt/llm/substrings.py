"""Exact substring deduplication across documents, using prefix doubling.

A window of words can only be a duplicate if both its halves are. All short windows are counted
first, then only the duplicates are combined into windows of twice the length, and so on (Karp,
Miller and Rosenberg 1972). Doubling stops when no candidates remain or at the target window length,
since any longer duplicate is a chain of such windows. The halves may overlap in the final step.

Texts are shuffled once, into blocks of bounded size. At each level, a block sends each distinct
fingerprint once, packed, to its hash bucket and receives a one-bit response. Positions are never
shuffled, and a passage that occurs in every document costs one entry per block. Intermediate levels
use short fingerprints, since a collision there only adds a candidate. The final level compares 64
bits in addition to the bucket selection bits, whose number grows with the corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.types import StructType

from quarterwatt.llm.arrays import (
    from_binary,
    hash_pair,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    reuse_freed_memory,
    run_offsets,
    segment_sums,
    to_binary,
)
from quarterwatt.llm.exchange import (
    FAN_OUT,
    MAX_ID,
    REQUEST_SCHEMA,
    Exchange,
    unpack_response_bits,
)
from quarterwatt.llm.frames import (
    compute_corpus_bytes,
    repartition_round_robin,
    hash_partition_id,
    with_small_arrow_batches,
    get_partition_count,
    set_aside,
)
from quarterwatt.llm.words import Words

WINDOW_WORDS = 50
BLOCK_BYTES = 4 << 20

_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, length: long>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    initial_length: int | None = None,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs in a lower ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected
    on the original input, and repeats within a single document are kept. Each word is removed with
    its trailing whitespace; everything else is preserved byte for byte. Adds ``n_words`` (the input
    word count), ``n_removed`` and ``removed_spans`` (in zero-based word positions).

    Null text stays null and has no words. Rows with the same id are not deduplicated against each
    other, and null ids sort last. Existing columns with the three result names are replaced, and
    all others pass through. Empty input produces empty output.

    Args:
        initial_length: the window length at which doubling starts; defaults to a quarter of ``window``.
        block_bytes: approximate text bytes a task holds at once; each needs 30 bytes of memory.
        fan_out: the maximum number of fingerprint rows a block emits per level.
    """
    lengths = doubling_lengths(initial_length or get_partition_count(window, 4), window)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        get_partition_count(compute_corpus_bytes(docs), block_bytes), parallelism
    )
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    docs, restore = set_aside(
        with_small_arrow_batches(docs).drop(*result_schema.names), "doc_id", "text"
    )
    # Include the text in the hash so that null or duplicate ids do not skew one block.
    docs_with_block = docs.withColumn(
        "block", hash_partition_id(xxhash64("doc_id", "text"), num_blocks)
    )
    # All levels reuse this shuffle, so Spark runs it only once.
    blocks = repartition_round_robin(docs_with_block, "block", num_blocks).groupBy(
        "block"
    )

    all_responses = grouped_responses = None
    for depth in range(1, len(lengths) + 1):
        exchange = Exchange.among(num_blocks, fan_out, by_id=depth == len(lengths))
        level_responses = _count_level(
            blocks, grouped_responses, lengths[:depth], exchange
        )
        all_responses = (
            level_responses
            if all_responses is None
            else all_responses.union(level_responses)
        )
        grouped_responses = repartition_round_robin(
            all_responses, "sender", num_blocks
        ).groupBy("sender")

    def deduplicate_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        reuse_freed_memory()
        rows = rows.drop_columns("block")
        words = Words.of(rows["text"])
        level = _advance_to_level(words, rows, responses, lengths)
        is_duplicate = level.answered(responses)[level.places] | (
            level.ids > level.first_ids[level.places]
        )
        return _remove_windows(rows, words, level.starts[is_duplicate], window)

    deduped = blocks.cogroup(grouped_responses).applyInArrow(
        deduplicate_block, StructType([*docs.schema, *result_schema])
    )
    return restore(deduped, *result_schema.names)


def doubling_lengths(initial_length: int, window: int) -> list[int]:
    """Return window lengths that double from ``initial_length`` and end at ``window``."""
    if not 0 < initial_length <= window:
        raise ValueError("the first length must be from 1 to the window's length")
    lengths = [initial_length]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    return lengths


@dataclass(frozen=True)
class _Level:
    """A block's candidate windows of one length, sorted by fingerprint.

    Attributes:
        starts: the index of each window's first word.
        ids: each window's document id.
        places: each window's index into the arrays below, which have one entry per distinct window.
        fingerprints: hashes used for bucket selection and as short keys.
        checks: independent hashes used at the final level.
        first_ids: the lowest id among the block's documents that contain the window.
    """

    length: int
    starts: np.ndarray
    ids: np.ndarray
    places: np.ndarray
    fingerprints: np.ndarray
    checks: np.ndarray
    first_ids: np.ndarray

    @classmethod
    def of(cls, length: int, starts, left, right, word_doc_ids) -> "_Level":
        """Group the windows at ``starts`` by fingerprint; ``left`` and ``right`` hash their halves."""
        fingerprints = hash_pair(left, right)
        order = fingerprints.argsort()
        offsets = run_offsets(fingerprints[order])
        starts = starts[order]
        unique_indices = order[offsets[:-1]]
        doc_ids = word_doc_ids[starts]
        check_hashes = hash_pair(right[unique_indices], ~left[unique_indices])
        min_doc_ids = np.minimum.reduceat(doc_ids, offsets[:-1])
        inverse = offsets_to_segment_ids(offsets)
        return cls(
            length,
            starts,
            doc_ids,
            inverse,
            fingerprints[unique_indices],
            check_hashes,
            min_doc_ids,
        )

    def answered(self, responses: pa.Table) -> np.ndarray:
        """Return the response bit for each distinct window."""
        return unpack_response_bits(
            responses.filter(pc.equal(responses["length"], self.length))
        )

    def doubled(
        self, length: int, responses: pa.Table, word_doc_ids, words_remaining
    ) -> "_Level":
        """Build the next level from windows whose halves both occur in more than one document."""
        is_duplicate = self.answered(responses)
        is_duplicate[self.places[self.ids > self.first_ids[self.places]]] = True
        keep_mask = is_duplicate[self.places]
        is_candidate = np.zeros(len(word_doc_ids), bool)
        half_hashes = np.zeros(len(word_doc_ids), np.uint64)
        is_candidate[self.starts[keep_mask]] = True
        half_hashes[self.starts[keep_mask]] = self.fingerprints[self.places[keep_mask]]
        step = length - self.length
        starts = np.flatnonzero(is_candidate & (words_remaining >= length))
        starts = starts[is_candidate[starts + step]]
        return _Level.of(
            length,
            starts,
            half_hashes[starts],
            half_hashes[starts + step],
            word_doc_ids,
        )


def _advance_to_level(
    words: Words, rows: pa.Table, responses: pa.Table | None, lengths: Sequence[int]
) -> _Level:
    """Compute a block's candidates for ``lengths[-1]`` from the responses for shorter lengths."""
    doc_ids = rows["doc_id"].cast(pa.int64()).fill_null(MAX_ID).to_numpy()
    word_doc_ids = np.repeat(doc_ids, words.counts)
    hashes = words.hashes()
    words_remaining = np.repeat(words.offsets[1:], words.counts) - np.arange(
        len(hashes)
    )
    half_length = 1
    while 2 * half_length < lengths[0]:
        hashes = hash_pair(hashes[:-half_length], hashes[half_length:])
        half_length = 2 * half_length
    starts = np.flatnonzero(words_remaining >= lengths[0])
    left = hashes[starts]
    right = hashes[starts + lengths[0] - half_length]
    level = _Level.of(lengths[0], starts, left, right, word_doc_ids)
    for length in lengths[1:]:
        if not len(level.starts):
            break
        level = level.doubled(length, responses, word_doc_ids, words_remaining)
    return level


def _count_level(
    blocks: GroupedData,
    grouped_responses: GroupedData | None,
    lengths: Sequence[int],
    exchange: Exchange,
) -> DataFrame:
    """Return the exchange responses for each block's distinct candidates of ``lengths[-1]`` words."""

    def build_requests(rows: pa.Table, responses: pa.Table | None) -> pa.Table:
        reuse_freed_memory()
        level = _advance_to_level(Words.of(rows["text"]), rows, responses, lengths)
        keys = level.checks if exchange.by_id else level.fingerprints
        block_id = rows.columns[-1][0].as_py()
        return exchange.questions(block_id, level.fingerprints, keys, level.first_ids)

    if grouped_responses is None:
        requests = blocks.applyInArrow(
            lambda rows: build_requests(rows, None), REQUEST_SCHEMA
        )
    else:
        requests = blocks.cogroup(grouped_responses).applyInArrow(
            build_requests, REQUEST_SCHEMA
        )
    return exchange.answers(requests).withColumn("length", lit(lengths[-1]))


def _remove_windows(
    rows: pa.Table, words: Words, starts: np.ndarray, window: int
) -> pa.Table:
    """Remove the windows at ``starts`` from the texts and append the result columns."""
    num_words = len(words.starts)
    word_rows = words.owners
    start_counts, end_counts = (
        np.bincount(indices, minlength=num_words + 1)
        for indices in (starts, starts + window)
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    runs = run_offsets(is_removed, word_rows)
    span_starts = runs[:-1][is_removed[runs[:-1]]]
    span_ends = runs[1:][is_removed[runs[:-1]]]
    span_rows = word_rows[span_starts]
    span_offsets = span_rows.searchsorted(np.arange(len(rows) + 1))

    # Byte offsets in Words include a padding space before each text that the raw bytes do not have.
    data, text_offsets = from_binary(rows["text"])
    word_byte_offsets = np.append(words.starts - word_rows - 1, len(data))
    byte_starts = word_byte_offsets[span_starts]
    byte_lengths = (
        np.minimum(word_byte_offsets[span_ends], text_offsets[span_rows + 1])
        - byte_starts
    )
    deduped_offsets = text_offsets - lengths_to_offsets(byte_lengths)[span_offsets]
    deduped = to_binary(
        np.delete(data, concat_ranges(byte_starts, byte_lengths)), deduped_offsets
    )
    masked_indices = pa.array(
        np.arange(len(rows)), mask=rows["text"].is_null().to_numpy()
    )
    texts = deduped.cast(rows["text"].type).take(masked_indices)

    spans = pa.record_batch(
        {
            "start": span_starts - words.offsets[span_rows],
            "length": span_ends - span_starts,
        }
    )
    spans = pa.ListArray.from_arrays(span_offsets, spans.to_struct_array())
    return (
        rows.set_column(rows.column_names.index("text"), "text", texts)
        .append_column("n_words", [words.counts])
        .append_column(
            "n_removed", [segment_sums(span_ends - span_starts, span_offsets)]
        )
        .append_column("removed_spans", spans)
    )

"""Find all word pairs at edit distance 1 by traversing tries represented as DataFrames.

A state (word, position, node, edits) records that a word's prefix reaches a node with that many
edits. Each level joins the frontier of states with their nodes' outgoing edges; a state that
reaches a leaf with one edit is a match. The zero-edit states are the words in each node's subtree,
so the level's edges are derived from them.

Three optimisations keep the frontier small without missing any pairs:

- A single edit leaves one half of a word intact (Mihov and Schulz 2004). There is one trie per word
  length and direction, and traversal starts at half depth, where the branching factor is low.
- Paths are compressed up to the next branch, so very long words need no extra levels.
- Each edge has a 64-bit Bloom filter of its suffixes, which prunes edits that match none of them.

A state joins with at most one edge per character of the alphabet. Edges are aggregated before the
shuffle, and adaptive query execution splits skewed joins on nodes with many states.
"""

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    call_function,
    col,
    concat,
    endswith,
    explode,
    left,
    lit,
    log2,
    pmod,
    reverse,
    right,
    sequence,
    shiftright,
    startswith,
    substr,
    when,
)

from quarterwatt.llm.frames import coalesce_for_row_count
from quarterwatt.sinks.files import materialize, materialized

# A node is keyed by its trie (direction and word length) and its prefix.
_NODE = ["backward", "size", "node"]


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return each pair that differs by one inserted, deleted or substituted code point exactly once.

    ``words`` must be a materialised DataFrame with unique values in ``word``; nulls never match.
    The result is also materialised, with columns ``word`` and ``neighbour``.
    """
    at_leaf = col("at_leaf")
    frontier = _build_initial_frontier(words)
    num_states = 4 * words.count()
    leaf_dfs = []
    with ExitStack() as stack:
        while num_states or not leaf_dfs:
            edges = coalesce_for_row_count(_get_outgoing_edges(frontier), num_states)
            states = stack.enter_context(
                materialized(coalesce_for_row_count(_step(frontier, edges), num_states))
            )
            leaf_dfs.append(states.filter(at_leaf))
            frontier = states.filter(~at_leaf)
            num_states = frontier.count()
        return materialize(
            _extract_pairs(reduce(lambda acc, df: acc.union(df), leaf_dfs))
        )


def _build_initial_frontier(words: DataFrame) -> DataFrame:
    """Start each word of length n at half depth in the forward and backward tries for n and n - 1."""
    length = F.length("word")
    return (
        words.select("word", explode(array(length, length - 1)).alias("size"))
        .filter(col("size") >= 0)
        .withColumn("backward", explode(lit([False, True])))
        .withColumn("word", _reverse_if_backward("word"))
        .withColumn(
            "position", shiftright(col("size") + col("backward").cast("int"), 1)
        )
        .withColumns({"node": left("word", "position"), "edits": lit(0)})
    )


def _get_outgoing_edges(frontier: DataFrame) -> DataFrame:
    """Return the frontier's outgoing edges, each with a ``label`` and an ``endings`` Bloom filter."""
    trie_words = frontier.filter(
        (col("edits") == 0) & (F.length("word") == col("size"))
    )
    suffix = _remaining_suffix()
    first = col("first")
    last = col("last")
    branches = trie_words.groupBy(*_NODE, F.ascii(suffix)).agg(
        F.min(suffix).alias("first"),
        F.max(suffix).alias("last"),
        bit_or(_suffix_hash_bit(suffix)).alias("endings"),
    )
    label = when(first == last, first).otherwise(
        left(first, _common_prefix_length(first, last))
    )
    return branches.select(*_NODE, label.alias("label"), "endings")


def _step(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance the frontier by one edge.

    A word longer than its trie's word length may have a character deleted. Other words may have one
    substituted, but only with a smaller character, since each pair need only be found from one side.
    """
    label = col("label")
    suffix = col("rest")
    length_diff = col("surplus")
    is_exact = startswith(suffix, label)
    edited_length = F.length(label) + length_diff
    edited_suffix = concat(label, substr(suffix, edited_length + 1))
    edit_offset = when(
        F.length(label) > 1, _common_prefix_length(label, suffix)
    ).otherwise(0)
    is_one_edit = (
        (col("edits") == 0)
        & ((length_diff == 1) | (label < suffix))
        & (col("endings").bitwiseAND(_suffix_hash_bit(edited_suffix)) != 0)
        & endswith(
            left(suffix, edited_length), substr(label, edit_offset + 2 - length_diff)
        )
    )
    node = concat("node", label)
    position = col("position") + when(is_exact, F.length(label)).otherwise(
        edited_length
    )
    is_internal = F.length(node) < col("size")
    # An unconsumed character at a leaf counts as a deletion.
    trailing_deletions = when(is_internal, 0).otherwise(F.length("word") - position)
    edits = col("edits") + (~is_exact).cast("int") + trailing_deletions
    return (
        frontier.withColumns(
            {"rest": _remaining_suffix(), "surplus": F.length("word") - col("size")}
        )
        .join(edges, _NODE)
        .filter((is_exact | is_one_edit) & (is_internal | (edits == 1)))
        .withColumns(
            {
                "node": node,
                "position": position,
                "edits": edits,
                "at_leaf": ~is_internal,
            }
        )
        .drop("rest", "surplus", "label", "endings")
    )


def _extract_pairs(leaf_states: DataFrame) -> DataFrame:
    """Extract word pairs from leaf states, dropping backward matches that a forward trie also finds."""
    half_length = shiftright("size", 1)
    is_duplicate = col("backward") & (
        right("word", half_length) == right("node", half_length)
    )
    matches = leaf_states.filter(~is_duplicate)
    return matches.select(
        _reverse_if_backward("word").alias("word"),
        _reverse_if_backward("node").alias("neighbour"),
    )


def _reverse_if_backward(name: str) -> Column:
    return when(col("backward"), reverse(name)).otherwise(col(name))


def _remaining_suffix() -> Column:
    return substr("word", col("position") + 1)


def _suffix_hash_bit(suffix: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), pmod(F.hash(suffix), 64))


def _common_prefix_length(first: Column, second: Column) -> Column:
    """Compute the length of the longest common prefix of two strings by binary search."""

    def extend_prefix(prefix_length: Column, exponent: Column) -> Column:
        candidate_length = prefix_length + call_function("shiftleft", lit(1), exponent)
        is_match = (candidate_length <= F.length(first)) & startswith(
            second, left(first, candidate_length)
        )
        return when(is_match, candidate_length).otherwise(prefix_length)

    max_exponent = log2(F.length(first) + 1).cast("int")
    return aggregate(sequence(max_exponent, lit(0)), lit(0), extend_prefix)

"""Byte-level BPE token counting, using vectorised merges over ragged arrays.

A batch of pre-tokens is stored as one flat array of symbols. Each iteration finds the lowest-ranked
pair in every pre-token and applies all of these merges at once. A pre-token with no mergeable pair
is removed from the batch, and its remaining symbols are its tokens.
"""

import json
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from quarterwatt.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from quarterwatt.llm.frames import with_text_results
from quarterwatt.llm.stretches import SpanCache

_NO_RANK = np.iinfo(np.uint32).max
# Special tokens are represented among the byte symbols by private-use code points starting here.
_PLACEHOLDER_CODE_POINT_START = 0xF0000


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE vocabulary.

    Attributes:
        symbol_ids: the token id of each byte symbol or special token placeholder, by code point.
        pairs: the two ids of each merge, packed into an integer's high and low halves, by rank.
        merged_ids: the token id produced by each merge, by rank.
        specials: special token strings, longest first; each always encodes as a single token.
    """

    symbol_ids: pd.Series
    pairs: pd.Index
    merged_ids: np.ndarray
    specials: list[str]

    @classmethod
    def load(cls, path: str | Path) -> "ByteBpe":
        """Load the vocabulary from a ``tokenizers`` JSON file.

        Raises:
            ValueError: if the tokenizer is not a plain byte-level BPE without a normaliser.
        """
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_bpe = (
            model["type"] == "BPE" and pre_tokenizer.get("type") == "ByteLevel"
        )
        if not is_byte_bpe or config["normalizer"] or pre_tokenizer["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        special_tokens = sorted(
            config["added_tokens"], key=lambda token: -len(token["content"])
        )
        symbol_ids = {
            ord(character): vocab[character] for character in ByteLevel.alphabet()
        }
        symbol_ids |= dict(
            enumerate(
                (token["id"] for token in special_tokens), _PLACEHOLDER_CODE_POINT_START
            )
        )
        return cls(
            pd.Series(symbol_ids),
            pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in merges],
                dtype=np.int64,
            ),
            np.array([vocab[left + right] for left, right in merges], np.int64),
            [token["content"] for token in special_tokens],
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return self._cache.counts(texts)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        pre_tokens, text_indices = self._pre_tokenize(texts)
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<i4")
        symbols = self.symbol_ids.reindex(code_points.astype(np.int64)).to_numpy(
            copy=True
        )
        segment_ids = np.repeat(np.arange(len(pre_tokens)), list(map(len, pre_tokens)))
        symbols, segment_ids = self.merge(symbols, segment_ids)
        return symbols, np.bincount(
            np.array(text_indices, int)[segment_ids], minlength=len(texts)
        )

    def merge(
        self, symbols: np.ndarray, segment_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges within each segment and return the tokens and their segment ids.

        ``segment_ids`` must be sorted in ascending order.
        """
        finished = [(symbols[:0], segment_ids[:0])]
        ranks = self._ranks(symbols, segment_ids, np.arange(len(symbols)))
        while len(symbols):
            offsets = run_offsets(segment_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks != _NO_RANK
            finished.append((symbols[~is_active], segment_ids[~is_active]))

            merge_indices = np.flatnonzero(is_active & (ranks == min_ranks))
            # Pairs overlap within a run of identical symbols, so merge only every other one.
            overlap_offsets = run_offsets(merge_indices - np.arange(len(merge_indices)))
            merge_indices = merge_indices[
                concat_ranges(0, np.diff(overlap_offsets)) % 2 == 0
            ]
            symbols[merge_indices] = self.merged_ids[ranks[merge_indices]]
            is_active[merge_indices + 1] = False
            is_new = np.zeros(len(symbols), bool)
            is_new[merge_indices] = True

            symbols = symbols[is_active]
            segment_ids = segment_ids[is_active]
            ranks = ranks[is_active]
            new_indices = np.flatnonzero(is_new[is_active])
            stale_indices = np.concatenate(
                [new_indices, new_indices[new_indices > 0] - 1]
            )
            ranks[stale_indices] = self._ranks(symbols, segment_ids, stale_indices)
        symbols, segment_ids = map(np.concatenate, zip(*finished))
        order = segment_ids.argsort(kind="stable")
        return symbols[order], segment_ids[order]

    @cached_property
    def _cache(self) -> SpanCache:
        return SpanCache(self.encode)

    def _ranks(
        self, symbols: np.ndarray, segment_ids: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Look up the rank of the pair at each index. Unknown pairs (-1) wrap to ``_NO_RANK``."""
        next_indices = np.minimum(indices + 1, len(symbols) - 1)
        ranks = self.pairs.get_indexer(
            symbols[indices] << 32 | symbols[next_indices]
        ).astype(np.uint32)
        ranks[
            (next_indices == indices)
            | (segment_ids[next_indices] != segment_ids[indices])
        ] = _NO_RANK
        return ranks

    def _pre_tokenize(self, texts: list[str]) -> tuple[list[str], list[int]]:
        """Return pre-tokens (one character per byte) and the index of each one's source text.

        Uses the ``tokenizers`` pre-tokenizer, because which characters count as letters depends on
        the regex engine's Unicode version.
        """
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        split_on_special_tokens = re.compile(
            f"({'|'.join(map(re.escape, self.specials)) or '(?!)'})"
        ).split
        pre_tokens, text_indices = [], []
        for text_index, text in enumerate(texts):
            for part_index, part in enumerate(split_on_special_tokens(text)):
                if part_index % 2:
                    pre_tokens.append(
                        chr(_PLACEHOLDER_CODE_POINT_START + self.specials.index(part))
                    )
                else:
                    pre_tokens += [pre_token for pre_token, _ in pre_tokenize(part)]
            text_indices += [text_index] * (len(pre_tokens) - len(text_indices))
        return pre_tokens, text_indices


def count_tokens(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add ``n_tokens``, the untruncated token count of each text under a byte-level BPE tokenizer.

    No BOS or EOS token is added, and a special token string in a text counts as one token. Null and
    empty texts have zero tokens. Rows are counted independently, regardless of id, with no shuffle.
    The tokenizer file is read on the driver; executors do not need access to it.
    """
    tokenizer = ByteBpe.load(tokenizer_path)
    return with_text_results(
        docs, lambda texts: [tokenizer.count(texts)], "n_tokens long"
    )

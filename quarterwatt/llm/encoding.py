"""Fast encoding of text spans to token ids, using any tokenizer file from the ``tokenizers`` library."""

import os
import re
from itertools import batched, compress, product

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from quarterwatt.llm.arrays import lengths_to_offsets, concat_ranges

_ENCODE_BATCH_SIZE = 256
# A span ends at whitespace that follows a non-whitespace character, so no span contains this string.
_SEPARATOR = "\x00 \x01"
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
# A digit is a safe separator because an alphabetic word never produces a digit token.
_WORD_SEPARATOR = " 0 "


class SpanEncoder:
    """A callable that encodes text spans, returning their concatenated token ids and token counts.

    Most spans are a space followed by a word of Latin letters. If a probe shows that the tokenizer
    maps such a word to a single pre-token letter by letter, these spans take a fast path: they are
    translated with a lookup table and passed directly to the tokenizer's model. This bypasses the
    tokenizer's regular expressions, which dominate its run time.
    """

    def __init__(self, tokenizer_json: str):
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._whole = Tokenizer.from_str(tokenizer_json)
        added_tokens = self._whole.get_added_tokens_decoder().values()
        self._whole.no_truncation()
        self._whole.no_padding()
        self._whole.add_special_tokens([_SEPARATOR])
        self._model = Tokenizer(self._whole.model)
        self._model.pre_tokenizer = CharDelimiterSplit(" ")

        self._table = {
            ord(letter): "".join(self._pre_tokens(letter)) for letter in _LETTERS
        }
        probe = "".join(map("".join, product(_LETTERS, repeat=2)))
        translated_probe = probe.translate(self._table)
        prefixes = []
        for prefix in ("", " ", "\n"):
            first, *rest = self._pre_tokens(prefix + probe)
            if (
                not rest
                and first.endswith(translated_probe)
                and (prefix or first == translated_probe)
            ):
                self._table |= dict.fromkeys(
                    map(ord, prefix), first.removesuffix(translated_probe)
                )
                prefixes.append(prefix)
        supports_fast_path = (
            " " not in "".join(self._table.values())
            and len(self._model.encode(_WORD_SEPARATOR)) == 1
            and not any(
                set(token.content) <= set(f"{_LETTERS} \n") for token in added_tokens
            )
        )
        pattern = (
            f"(?:{'|'.join(prefixes)})[{_LETTERS}]+"
            if supports_fast_path and prefixes
            else "(?!)"
        )
        self._is_word = re.compile(pattern).fullmatch
        self._table[0] = _WORD_SEPARATOR

    def __call__(self, spans: list[str]) -> tuple[np.ndarray, np.ndarray]:
        is_word = np.fromiter(map(bool, map(self._is_word, spans)), bool, len(spans))
        word_batches = (
            "\x00".join([*batch, ""]).translate(self._table)
            for batch in batched(compress(spans, is_word.tolist()), _ENCODE_BATCH_SIZE)
        )
        fallback_batches = (
            _SEPARATOR.join([*batch, ""])
            for batch in batched(
                compress(spans, (~is_word).tolist()), _ENCODE_BATCH_SIZE
            )
        )
        encoded = _encode(self._whole, list(fallback_batches)), _encode(
            self._model, list(word_batches)
        )
        ids, counts = map(np.concatenate, zip(*encoded))
        inverse_order = is_word.argsort(kind="stable").argsort()
        return (
            ids[
                concat_ranges(
                    lengths_to_offsets(counts)[inverse_order], counts[inverse_order]
                )
            ],
            counts[inverse_order],
        )

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._whole.normalizer
        pre_tokenizer = self._whole.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, ...]:
    """Return token ids and counts for separator-terminated spans; tracking offsets would be slower."""
    if not texts:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ids = np.concatenate([np.array(encoding.ids, np.int32) for encoding in encodings])
    separator_indices = np.flatnonzero(ids == ids[-1])
    return np.delete(ids, separator_indices), np.diff(separator_indices, prepend=-1) - 1

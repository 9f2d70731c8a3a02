r"""Vectorized pre-tokenization of a batch of texts for byte-level BPE.

Boundaries match the pattern `'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+`.
"""

import re
import sys
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
from tokenizers import pre_tokenizers

from feedloom.llm.arrays import concat_ranges

_UNSEEN, _LETTER, _NUMBER, _SYMBOL, _SPACE = range(5)
_PLACEHOLDER_BY_KIND = {_LETTER: "a", _NUMBER: "1", _SYMBOL: "!"}
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class PreTokenizer:
    """Byte-level pre-tokenizer. Each special token forms a single pre-token and acts as a text boundary."""

    def __init__(self, special_tokens: Iterable[bytes]):
        pattern = b"|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._special = re.compile(pattern) if pattern else None
        self._kinds = np.zeros(sys.maxunicode + 1, np.int8)
        self._kinds_of_characters(np.arange(128))

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the pre-token boundaries in the UTF-8 buffer `data`, whose texts start at `offsets`."""
        special_starts, special_ends = self._find_specials(data.tobytes(), offsets)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[np.concatenate([offsets, special_starts, special_ends])] = True
        kinds = self._kinds_of_bytes(data)
        is_split = is_text_boundary.copy()
        is_split[1:-1] |= kinds[1:] != kinds[:-1]

        # Split off the last character of a whitespace run. If it is a plain space, it prefixes the next pre-token.
        after_space = (
            np.flatnonzero(
                (kinds[:-1] == _SPACE) & (kinds[1:] != _SPACE) & ~is_text_boundary[1:-1]
            )
            + 1
        )
        last_space = after_space - 1
        is_split[after_space] = data[last_space] != ord(" ")
        while (is_continuation_byte := data[last_space] >> 6 == 0b10).any():
            last_space -= is_continuation_byte
        is_split[last_space] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, byte in enumerate(suffix, start=1):
                matches = matches[~is_text_boundary[matches + step]]
                matches = matches[data[matches + step] == byte]
            is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True

        is_split[
            concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        return np.flatnonzero(is_split)

    def _find_specials(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        text_spans = (
            pairwise(offsets.tolist())
            if self._special and self._special.search(data)
            else ()
        )
        spans = [
            match.span()
            for start, end in text_spans
            for match in self._special.finditer(data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _kinds_of_bytes(self, data: np.ndarray) -> np.ndarray:
        kinds = self._kinds.take(data)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        byte_lengths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        kinds[non_ascii] = np.repeat(
            self._kinds_of_characters(code_points), byte_lengths
        )
        return kinds

    def _kinds_of_characters(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Unicode versions differ on what counts as a letter, so probe the tokenizer library and cache the results.
        """
        split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNSEEN]
        ).tolist():
            matching_kinds = (
                kind
                for kind, prefix in _PLACEHOLDER_BY_KIND.items()
                if len(split(prefix + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matching_kinds, _SPACE)
        return self._kinds[code_points]

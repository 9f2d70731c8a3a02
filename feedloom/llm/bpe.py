"""Vectorized byte-level BPE tokenization.

The distinct pre-tokens in a batch of texts form one ragged array of symbols. Each iteration merges the lowest-ranked
pair of every sequence at once and removes sequences with no mergeable pair. The final symbols are the tokens.

A sequence needs about one iteration per byte, so very long pre-tokens are merged in short segments. The result matches
the unsplit result if and only if, at every segment boundary, the two adjacent tokens stay separate when re-encoded in
isolation. Boundaries that fail this check are removed.
"""

import json
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from feedloom.errors import InputError
from feedloom.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
    row_sums,
    take_rows,
    unpack_bytes,
)
from feedloom.llm.pre_tokens import PreTokenizer

_NO_PAIR = np.iinfo(np.int32).max
_DELETED = -1
_LONGEST_UNCUT = 1024
_STRETCH = 64


class _MergeResult(NamedTuple):
    """Two ragged arrays: pre-token indices per text, and token ids per pre-token."""

    pre_tokens: np.ndarray
    text_offsets: np.ndarray
    ids: np.ndarray
    id_offsets: np.ndarray


class ByteBpe:
    """Byte-level BPE tokenizer.

    `merges` has one row (left id, right id, merged id) per rank. Each of `special_tokens` is encoded as a single token.
    """

    def __init__(
        self, byte_ids: np.ndarray, merges: np.ndarray, special_tokens: dict[bytes, int]
    ):
        self._byte_ids = byte_ids.astype(np.int32)
        self._pairs = pd.Index(merges[:, 0] << 32 | merges[:, 1])
        self._merged_ids = merges[:, 2].astype(np.int32)
        self._specials = special_tokens
        self._pre_tokenizer = PreTokenizer(special_tokens)

    def count(self, texts: pa.Array) -> np.ndarray:
        merged = self._tokenize(texts)
        return row_sums(
            np.diff(merged.id_offsets)[merged.pre_tokens], merged.text_offsets
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        merged = self._tokenize(texts)
        indices, offsets = take_rows(merged.id_offsets, merged.pre_tokens)
        return merged.ids[indices], offsets[merged.text_offsets]

    def _tokenize(self, texts: pa.Array) -> _MergeResult:
        data, offsets = unpack_bytes(texts)
        splits = self._pre_tokenizer.cuts(data, offsets)
        pre_tokens = pack_bytes(data, splits).dictionary_encode()
        pre_token_bytes, bounds = unpack_bytes(pre_tokens.dictionary)
        symbols = self._byte_ids[pre_token_bytes]
        is_long = np.diff(bounds) > _LONGEST_UNCUT
        for mask, merge_fn in (
            (~is_long, self._merge),
            (is_long, self._merge_in_stretches),
        ):
            indices, selected_offsets = take_rows(bounds, np.flatnonzero(mask))
            symbols[indices] = merge_fn(symbols[indices], selected_offsets)
        for special_token, token_id in self._specials.items():
            if (row := pre_tokens.dictionary.index(special_token).as_py()) >= 0:
                symbols[bounds[row] : bounds[row + 1]] = [token_id] + [_DELETED] * (
                    len(special_token) - 1
                )
        is_token = symbols != _DELETED
        text_offsets = np.searchsorted(splits, offsets)
        return _MergeResult(
            pre_tokens.indices.to_numpy(),
            text_offsets,
            symbols[is_token],
            lengths_to_offsets(is_token)[bounds],
        )

    def _merge_in_stretches(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Compute the result of `_merge` in segments, split at mid-segment token starts of a fixed-size trial pass."""
        counts = (np.diff(offsets) - 1) // _STRETCH
        trial_splits = np.repeat(offsets[:-1], counts) + _STRETCH * concat_ranges(
            np.ones_like(counts), counts
        )
        starts = np.flatnonzero(
            self._merge(symbols, np.union1d(offsets, trial_splits)) != _DELETED
        )
        splits = np.setdiff1d(
            starts[np.searchsorted(starts, trial_splits - _STRETCH // 2)], offsets
        )
        radius = _STRETCH // 2
        while True:
            merged = self._merge(symbols, np.union1d(offsets, splits))
            invalid = self._torn_seams(symbols, merged, splits)
            if not invalid.size:
                return merged
            # In periodic text, removing one split invalidates the next, so widen the removal radius on each retry.
            splits = splits[
                invalid.searchsorted(splits - radius)
                == invalid.searchsorted(splits + radius)
            ]
            radius = 8 * radius

    def _torn_seams(
        self, symbols: np.ndarray, merged: np.ndarray, splits: np.ndarray
    ) -> np.ndarray:
        """Return the splits that fall inside a token when the bytes of the two adjacent tokens are re-encoded."""
        starts = np.append(np.flatnonzero(merged != _DELETED), len(merged))
        pair_starts, pair_ends = (
            starts[np.searchsorted(starts, splits) + step] for step in (-1, 1)
        )
        offsets = lengths_to_offsets(pair_ends - pair_starts)
        merged_pairs = self._merge(
            symbols[concat_ranges(pair_starts, pair_ends - pair_starts)], offsets
        )
        return splits[merged_pairs[offsets[:-1] + splits - pair_starts] == _DELETED]

    def _merge(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply all merges and return, for each input position, the id of the token starting there or `_DELETED`."""
        token_ids = np.full(len(symbols), _DELETED, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        symbols, is_last = symbols.copy(), np.zeros(len(symbols), bool)
        is_last[offsets[1:] - 1] = True
        ranks = self._ranks(symbols, is_last, positions)
        while symbols.size:
            offsets = np.concatenate([[0], np.flatnonzero(is_last) + 1])
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            finished = min_ranks == _NO_PAIR
            token_ids[positions[finished]] = symbols[finished]

            merge_idx = np.flatnonzero((ranks == min_ranks) & ~finished)
            # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
            )
            merge_idx = merge_idx[(merge_idx - run_starts) & 1 == 0]
            symbols[merge_idx], is_last[merge_idx] = (
                self._merged_ids[ranks[merge_idx]],
                is_last[merge_idx + 1],
            )
            ranks[merge_idx] = ranks[merge_idx - 1] = _DELETED
            finished[merge_idx + 1] = True

            active = np.flatnonzero(~finished)
            symbols = symbols[active]
            ranks = ranks[active]
            is_last = is_last[active]
            positions = positions[active]
            stale = np.flatnonzero(ranks == _DELETED)
            ranks[stale] = self._ranks(symbols, is_last, stale)
        return token_ids

    def _ranks(
        self, symbols: np.ndarray, is_last: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        ranks = self._pairs.get_indexer(
            symbols[indices].astype(np.int64) << 32
            | symbols.take(indices + 1, mode="clip")
        )
        return np.where(is_last[indices] | (ranks < 0), _NO_PAIR, ranks).astype(
            np.int32
        )


def load_bpe(path: str) -> ByteBpe:
    """Load a `tokenizers` JSON file. Raise `InputError` unless it defines a plain byte-level BPE tokenizer."""
    config = json.loads(Path(path).read_bytes()) if path.endswith(".json") else {}
    if not _is_plain_byte_bpe(config):
        raise InputError(f"{path} is no plain byte-level BPE tokenizer")
    vocabulary = config["model"]["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )
    merges = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in pairs
    ]
    special_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    byte_ids = np.array([vocabulary[char] for char in _byte_level_alphabet()])
    return ByteBpe(byte_ids, np.array(merges, np.int64).reshape(-1, 3), special_tokens)


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config.get("model", {})
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config.get("added_tokens", ())
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def _byte_level_alphabet() -> list[str]:
    """Return each byte's vocabulary character: visible bytes map to themselves, the rest to U+0100 onwards."""
    placeholders = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in map(chr, range(256))
    ]

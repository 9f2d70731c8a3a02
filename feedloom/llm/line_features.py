"""Line-level features for a batch of texts. Only surface features are used, so one model works for all languages."""

import string
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from feedloom.llm.arrays import lengths_to_offsets, offsets_to_row_indices, unpack_bytes
from feedloom.llm.shingles import split_words

# Character classes 1 to 6. Other ASCII characters are class 0, and non-ASCII bytes are class 7.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    ".?",
    ",;:'\"()-",
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(128)
    ]
    + [len(_CHAR_CLASSES) + 1] * 128,
    np.uint8,
)
_CLASS_COUNT = len(_CHAR_CLASSES) + 2
_CAPITAL = 2
_FULL_STOP = 5
_SHORT_WORD_BYTES = 3

FEATURE_COUNT = _CLASS_COUNT + 11


class LineFeatures(NamedTuple):
    """Zero-based line `numbers`, character `lengths` and one row of `features` for each non-blank line."""

    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray
    offsets: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    line_lists = pc.split_pattern(texts, "\n")
    all_offsets = lengths_to_offsets(line_lists.value_lengths().to_numpy())
    trimmed = pc.ascii_trim_whitespace(line_lists.flatten())
    non_blank = np.flatnonzero(pc.binary_length(trimmed).to_numpy())
    lines = trimmed.take(non_blank)
    offsets = np.searchsorted(non_blank, all_offsets)
    doc_indices = offsets_to_row_indices(offsets)
    lengths = pc.utf8_length(lines).to_numpy()
    is_duplicate_line = _is_duplicate_in_group(
        lines.dictionary_encode().indices.to_numpy(), doc_indices
    )
    features = [
        *_character_features(lines),
        *_word_features(lines, doc_indices),
        np.log(lengths),
        is_duplicate_line,
    ]
    return LineFeatures(
        non_blank - all_offsets[doc_indices],
        lengths,
        np.column_stack(features).astype(np.float32),
        offsets,
    )


def add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, flags for whether those lines exist, and a bias term."""
    is_interior = np.ones(len(features) + 1, features.dtype)
    is_interior[offsets] = 0
    has_prev = is_interior[:-1, None]
    has_next = is_interior[1:, None]
    prev_features = np.roll(features, 1, axis=0) * has_prev
    next_features = np.roll(features, -1, axis=0) * has_next
    return np.hstack(
        [
            features,
            prev_features,
            next_features,
            has_prev,
            has_next,
            np.ones_like(has_prev),
        ]
    )


def _is_duplicate_in_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    return pd.Index(values.astype(np.int64) << 31 | group_ids).duplicated()


def _character_features(lines: pa.Array) -> list[np.ndarray]:
    """Compute each line's character class ratios, and whether it starts with a capital and ends with `.` or `?`."""
    data, offsets = unpack_bytes(lines)
    classes = _BYTE_TO_CLASS.take(data)
    counts = np.bincount(
        offsets_to_row_indices(offsets) * _CLASS_COUNT + classes,
        minlength=len(lines) * _CLASS_COUNT,
    )
    ratios = counts.reshape(-1, _CLASS_COUNT).T / np.diff(offsets)
    return [
        *ratios,
        classes[offsets[:-1]] == _CAPITAL,
        classes[offsets[1:] - 1] == _FULL_STOP,
    ]


def _word_features(lines: pa.Array, doc_indices: np.ndarray) -> list[np.ndarray]:
    """Compute each line's word count, word length statistics, and repetition rates within the line and document."""
    words = split_words(lines)
    line_indices = offsets_to_row_indices(words.offsets)
    word_counts = np.diff(words.offsets)
    word_lengths = pc.binary_length(words.spellings).to_numpy()[words.numbers]
    word_doc_indices = doc_indices[line_indices]
    prev_word_ids = np.roll(words.numbers, 1)
    prev_word_ids[words.offsets[:-1]] = -1
    bigram_ids = pd.factorize(prev_word_ids * len(words.spellings) + words.numbers)[0]
    per_word = [
        np.log(word_lengths),
        word_lengths <= _SHORT_WORD_BYTES,
        words.numbers == prev_word_ids,
        _is_duplicate_in_group(words.numbers, line_indices),
        _is_duplicate_in_group(bigram_ids, line_indices),
        _is_duplicate_in_group(bigram_ids, word_doc_indices),
    ]
    return [
        np.log(word_counts),
        *(
            np.bincount(line_indices, values, len(lines)) / word_counts
            for values in per_word
        ),
    ]

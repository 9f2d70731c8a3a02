"""Word splitting, shingling and MinHash signatures for a batch of texts."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

# Fibonacci hashing constant: the odd integer nearest to 2^64 / golden ratio. It mixes low bits into high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The dictionary-encoded words of each text, in order. `numbers` are indices into the vocabulary `spellings`."""

    numbers: np.ndarray
    offsets: np.ndarray
    spellings: pa.Array


class ShingleSets(NamedTuple):
    """Distinct shingles per text. `numbers` are collision-free, batch-local ids; `hashes` are stable across batches."""

    numbers: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split each text on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(word_lists.value_lengths().to_numpy())
    ]
    return Words(
        encoded.indices.to_numpy()[is_word].astype(np.int64),
        offsets,
        encoded.dictionary,
    )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Return each text's distinct shingles of `shingle_size` words, after ASCII lowercasing.

    A text with fewer words produces a single shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab = [
        *words.spellings.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        b" ",
    ]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )
    pad_id = len(vocab) - 1

    word_counts = np.diff(words.offsets)
    counts = np.maximum(word_counts - shingle_size + 1, np.minimum(word_counts, 1))
    starts = concat_ranges(words.offsets[:-1], counts)
    doc_indices = offsets_to_row_indices(lengths_to_offsets(counts))
    ends = words.offsets[doc_indices + 1]
    shingle_ids = words.numbers[starts]
    hashes = word_hashes[words.numbers[starts]]
    for step in range(1, shingle_size):
        word_ids = np.where(
            starts + step < ends, words.numbers.take(starts + step, mode="clip"), pad_id
        )
        shingle_ids = pd.factorize(shingle_ids * len(vocab) + word_ids)[0]
        hashes = (hashes ^ (hashes >> 29)) * _HASH_MULTIPLIER + word_hashes[word_ids]
    is_first = ~pd.Index(shingle_ids * len(texts) + doc_indices).duplicated()
    hashes = (hashes ^ (hashes >> 29))[is_first] * _HASH_MULTIPLIER
    return ShingleSets(
        shingle_ids[is_first],
        hashes ^ (hashes >> 32),
        lengths_to_offsets(is_first)[lengths_to_offsets(counts)],
    )


def compute_signatures(shingle_sets: ShingleSets, num_hashes: int) -> np.ndarray:
    """Return one MinHash signature per set. The low bits of each minimum are replaced by the hash function's index."""
    is_nonempty = np.diff(shingle_sets.offsets) > 0
    starts = shingle_sets.offsets[:-1][is_nonempty]
    shift = (num_hashes - 1).bit_length()
    min_hashes = np.zeros((len(is_nonempty), num_hashes), np.uint64)
    for hash_index in range(num_hashes):
        permuted = shingle_sets.hashes * np.uint64(
            xxhash.xxh3_64_intdigest(b"", hash_index) | 1
        )
        min_hashes[is_nonempty, hash_index] = np.minimum.reduceat(permuted, starts)
    return (min_hashes >> shift << shift | np.arange(num_hashes, dtype=np.uint64)).view(
        np.int64
    )

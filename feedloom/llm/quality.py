"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line has a latent good/bad label. Its unary score depends on its own features and those of its two neighbours,
and adjacent lines tend to share a label. Forward-backward computes each line's probability of being good, and the
document score is the mean of these probabilities, weighted by line length. Labels exist only at the document level,
so training fits the document score directly.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.arrays import offsets_to_row_indices, pack_lists, unpack_lists
from feedloom.llm.chain import LinearChainModel, fit, compute_marginals
from feedloom.llm.examples import collect_within_budget, labelled_sample
from feedloom.llm.line_features import (
    FEATURE_COUNT,
    extract_line_features,
    add_context_features,
)
from feedloom.llm.tasks import map_texts
from feedloom.scratch import temporary_scratch

MAX_EXAMPLES = 5_000
MAX_LINES = 100_000

_REGULARIZATION = 3.0
_MAX_ITERATIONS = 30
_MIN_FEATURE_SCALE = 0.02


class QualityModel(NamedTuple):
    """A linear-chain CRF with the `means` and scales (`spreads`) used to standardize its line features."""

    means: np.ndarray
    spreads: np.ndarray
    chain: LinearChainModel


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_lines: int = MAX_LINES,
) -> QualityModel:
    """Train a quality model on `labels` (`doc_id`, `label`), where a label of 1 means good.

    Uses at most `max_examples` documents and `max_lines` lines in total. Features are extracted on the executors.
    With no training examples, the model gives every line a probability of 0.5.
    """

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        lines = extract_line_features(texts)
        features = pack_lists(lines.features.ravel(), lines.offsets * FEATURE_COUNT)
        return [pack_lists(lines.lengths, lines.offsets), features]

    with temporary_scratch():
        sample = labelled_sample(docs, labels, max_examples)
        features_df = map_texts(
            sample,
            extract_features,
            "lengths array<int>, features array<float>",
            ["digest", "label"],
        )
        examples = collect_within_budget(
            features_df.filter(F.size("lengths") > 0), F.size("lengths"), max_lines
        )
    lengths, offsets = unpack_lists(examples["lengths"])
    features = (
        unpack_lists(examples["features"])[0]
        .reshape(-1, FEATURE_COUNT)
        .astype(np.float64)
    )
    means = features.sum(axis=0) / max(1, len(features))
    scales = (
        np.sqrt(np.square(features - means).sum(axis=0) / max(1, len(features)))
        + _MIN_FEATURE_SCALE
    )
    inputs = add_context_features((features - means) / scales, offsets)
    crf = fit(
        inputs,
        _line_length_fractions(lengths, offsets),
        offsets,
        examples["label"].to_numpy(),
        _REGULARIZATION,
        _MAX_ITERATIONS,
    )
    return QualityModel(means, scales, crf)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` in [0, 1] and `bad_lines` (zero-based line numbers) in a single scan.

    The score depends only on the text, so null and duplicate ids have no effect. Blank lines are skipped, and null,
    empty or blank texts score 0.
    """

    def score_batch(texts: pa.Array) -> list:
        lines = extract_line_features(texts)
        inputs = add_context_features(
            (lines.features - model.means) / model.spreads, lines.offsets
        )
        good_probs = compute_marginals(
            np.einsum("lf,f->l", inputs, model.chain.weights),
            model.chain.agreement,
            lines.offsets,
        )
        scores = np.bincount(
            offsets_to_row_indices(lines.offsets),
            good_probs * _line_length_fractions(lines.lengths, lines.offsets),
            len(texts),
        )
        bad_indices = np.flatnonzero(good_probs < 0.5)
        return [
            np.clip(scores, 0.0, 1.0),
            pack_lists(
                lines.numbers[bad_indices], np.searchsorted(bad_indices, lines.offsets)
            ),
        ]

    return map_texts(docs, score_batch, "score double, bad_lines array<bigint>")


def _line_length_fractions(lengths: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each line's length as a fraction of its document's total."""
    doc_indices = offsets_to_row_indices(offsets)
    return lengths / np.bincount(doc_indices, lengths)[doc_indices]

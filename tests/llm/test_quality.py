"""Tests for quality scoring. All high- and low-quality text used here is synthetic."""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from feedloom.llm import queries
from feedloom.llm.chain import compute_marginals
from feedloom.llm.examples import labelled_sample
from feedloom.llm.quality import score_quality, train_quality
from tests.helpers import make_df, rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text, fetch_sql_rows

LABELS = "doc_id bigint, label int"


def make_page(rng: random.Random, pattern: str) -> str:
    """Generate one line per character of `pattern`: a sentence for `g`, a menu for `b`, otherwise a blank line."""
    formatters = {
        "g": lambda text: text.capitalize() + ".",
        "b": lambda text: text.upper().replace(" ", " | "),
    }
    return "\n".join(
        formatters.get(kind, lambda _: " ")(random_text(rng, rng.randint(8, 12)))
        for kind in pattern
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = documents(
        spark,
        [(n, make_page(rng, "bg"[n % 2] * rng.randint(1, 6))) for n in range(400)]
        + EDGE_CASE_ROWS,
    )
    labels = [
        *((n, n % 2) for n in range(400)),
        (9001, 1),
        (9004, None),
        (None, 0),
        (12345, 1),
    ]
    return train_quality(
        docs, make_df(spark, labels, LABELS), max_examples=300, max_lines=900
    )


@pytest.mark.parametrize("agreement", [-1.0, 0.0, 2.5])
def test_marginals_match_brute_force(agreement):
    offsets = np.array([0, 1, 1, 10, 13])
    evidence = np.random.default_rng(1).normal(0, 3, 13)
    expected = []
    for start, end in pairwise(offsets):
        labellings = np.array(list(product([0, 1], repeat=end - start)))
        weights = np.exp(
            labellings @ evidence[start:end]
            + agreement * (np.diff(labellings) == 0).sum(axis=1)
        )
        expected += list(weights @ labellings / weights.sum())
    assert compute_marginals(evidence, agreement, offsets) == pytest.approx(expected)


def test_sample_predictions_are_accurate_on_held_out_documents(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert sorted(zip(rows_by_id)) == fetch_sql_rows(
        sample_dir, "SELECT doc_id FROM documents"
    )
    for row in rows_by_id.values():
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = fetch_sql_rows(sample_dir, "SELECT doc_id, quality FROM labels")
    for true_label in (0, 1):
        held_out = [
            rows_by_id[doc_id]
            for doc_id, label in labels
            if label == true_label and rows_by_id[doc_id].held_out
        ]
        assert np.mean([row.predicted == true_label for row in held_out]) >= 0.9
    training_labels = rows_of(
        queries.read_training_labels(spark, sample_dir, "quality")
    )
    assert training_labels == [row for row in labels if not rows_by_id[row[0]].held_out]


def test_classifies_lines_using_only_document_level_labels(spark, model):
    text = make_page(random.Random(2), "gggg-bbb-gggg")
    (row,) = score_quality(documents(spark, [(1, text)]), model).collect()
    lengths = [len(line.strip()) for line in text.split("\n")]
    assert row.bad_lines == [5, 6, 7]
    assert row.score == pytest.approx(1 - sum(lengths[5:8]) / sum(lengths), abs=0.05)


def test_edge_case_and_long_text_scores_are_independent_of_partitioning(spark, model):
    rng = random.Random(3)
    rows = [
        *EDGE_CASE_ROWS,
        (1, make_page(rng, "g" * 40_000 + "b" * 40_000)),
        (2, make_page(rng, "gb")),
    ]
    scores = rows_of(
        score_quality(documents(spark, rows, parts=1), model), "doc_id", "score"
    )
    assert scores == rows_of(
        score_quality(documents(spark, rows[::-1], parts=8), model), "doc_id", "score"
    )
    assert len(scores) == len(rows) and [
        dict(scores)[doc_id] for doc_id in (9001, 9002, 9003)
    ] == [0, 0, 0]
    assert 0.35 < dict(scores)[1] < 0.5


def test_labelled_sample_respects_limit_and_resolves_conflicts(spark):
    docs = documents(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (1, "b"),
            (2, "c"),
            (3, "c"),
            (4, None),
            (5, "d"),
            (None, "e"),
        ],
    )
    labels_df = make_df(
        spark,
        [(1, 0), (1, 1), (2, 0), (3, 1), (4, 0), (5, None), (5, 7), (6, 1), (None, 1)],
        LABELS,
    )
    sample = rows_of(labelled_sample(docs, labels_df, 9), "doc_id", "text", "label")
    assert sample == [(1, "b", 1), (2, "c", 1), (4, "", 0)]
    assert labelled_sample(docs, labels_df, 1).count() == 1


def test_empty_training_set_yields_neutral_score(spark):
    untrained_model = train_quality(documents(spark, []), make_df(spark, [], LABELS))
    assert score_quality(documents(spark, []), untrained_model).collect() == []
    assert rows_of(
        score_quality(documents(spark, [(1, "Some text.")]), untrained_model), "score"
    ) == [(0.5,)]

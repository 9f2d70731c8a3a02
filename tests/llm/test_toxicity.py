"""All texts and insults in these tests are synthetic."""

import math
import os
import pickle
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from feedloom.llm import queries
from feedloom.llm.block_max import NO_NEIGHBOUR, BlockMaxIndex, SparseVectors
from feedloom.llm.toxicity import (
    KnnModel,
    KnnSettings,
    _count_terms,
    drop_toxic,
    score_toxicity,
)
from tests.helpers import make_df, rows_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    random_text,
    fetch_sql_rows,
)

LABELS = "doc_id bigint, label int"
INSULTS = ["grubnik", "zwölch", "plonkhead", "vexwit", "gackbag"]


def to_sparse_vectors(matrix: np.ndarray) -> SparseVectors:
    rows, terms = np.nonzero(matrix)
    return SparseVectors(
        terms, matrix[rows, terms], np.searchsorted(rows, np.arange(len(matrix) + 1))
    )


def make_labelled_corpus() -> tuple[list[tuple], list[tuple]]:
    """Return documents and labels. Every tenth text has two insults, and one of those has many near-duplicates."""
    rng = random.Random(1)
    texts = [
        " ".join([random_text(rng, 60), *rng.sample(INSULTS, 0 if n % 10 else 2)])
        for n in range(600)
    ]
    texts += [
        f"{apply_random_edits(rng, texts[0], 1)} vexwit gackbag" for _ in range(15)
    ]
    return list(enumerate(texts)), [
        (n, int(n % 10 == 0 or n >= 600)) for n in range(len(texts))
    ]


def whole_text_cosine(texts: list[str | None], text_a: str, text_b: str) -> float:
    """Return the TF-IDF cosine similarity over all words, weighting insults and insult pairs by a factor of ten."""

    def count_terms(text: str | None) -> Counter:
        words = Counter(re.findall(r"\w+", (text or "").lower()))
        return words + Counter({"(pairs)": math.comb(len(words.keys() & INSULTS), 2)})

    def tfidf(word: str, tf: int) -> float:
        idf = 1 + math.log((1 + len(texts)) / (1 + doc_frequencies[word]))
        return (1 + math.log(tf)) * idf * (10 if word in [*INSULTS, "(pairs)"] else 1)

    doc_frequencies = Counter(word for text in texts for word in count_terms(text))
    left, right = (
        {word: tfidf(word, tf) for word, tf in count_terms(text).items()}
        for text in (text_a, text_b)
    )
    dot_product = sum(left[word] * right[word] for word in left.keys() & right.keys())
    return dot_product / math.hypot(*left.values()) / math.hypot(*right.values())


@pytest.mark.parametrize(("examples", "block"), [(0, 4), (3, 4), (500, 8)])
def test_index_matches_brute_force_search(examples, block):
    """Integer weights produce many ties."""
    rng = np.random.default_rng(1)
    indexed, queried = (
        rng.integers(1, 4, (rows, 30)) * (rng.random((rows, 30)) < 0.1)
        for rows in (examples, 300)
    )
    nearest, products = BlockMaxIndex(to_sparse_vectors(indexed), 30, block).search(
        to_sparse_vectors(queried), 5
    )
    exact = np.hstack([queried @ indexed.T, np.zeros((300, 5))])
    assert np.array_equal(products, -np.sort(-exact)[:, :5])
    assert np.array_equal(products, np.take_along_axis(exact, nearest, 1))
    assert np.array_equal(nearest == NO_NEIGHBOUR, products == 0)
    assert all(
        len(set(row) - {NO_NEIGHBOUR}) == (row != NO_NEIGHBOUR).sum() for row in nearest
    )


@pytest.mark.parametrize("examples", [3, 500])
def test_index_is_exact_for_long_vectors_with_common_and_rare_terms(examples):
    rng = np.random.default_rng(3)
    density = 10 / np.arange(1, 601)
    indexed, queried = (
        rng.integers(1, 4, (rows, 600)) * (rng.random((rows, 600)) < density)
        for rows in (examples, 99)
    )
    nearest, products = BlockMaxIndex(to_sparse_vectors(indexed), 600, 4).search(
        to_sparse_vectors(queried), 5
    )
    exact = np.hstack([queried @ indexed.T, np.zeros((99, 5))])
    assert np.array_equal(products, -np.sort(-exact)[:, :5])
    assert np.array_equal(products, np.take_along_axis(exact, nearest, 1))


def test_index_skips_most_blocks(monkeypatch):
    rng = np.random.default_rng(2)
    matrix = rng.random((4000, 50)) ** 4 * (rng.random((4000, 50)) < 0.06)
    vectors = to_sparse_vectors(
        matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
    )
    index = BlockMaxIndex(vectors, 50, 16)
    visited = []
    score = index._score_blocks
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda query, blocks: visited.extend(blocks) or score(query, blocks),
    )
    index.search(vectors.take(np.arange(200)), 5)
    assert 0 < len(visited) < 0.1 * 200 * (4000 / 16)


def test_index_size_scales_with_postings_not_vocabulary():
    vectors = SparseVectors(
        np.arange(80_000), np.full(80_000, 0.5), np.arange(0, 80_001, 4)
    )
    index = BlockMaxIndex(vectors, 80_000)
    assert len(pickle.dumps(index)) < 50 * 80_000
    assert index.search(vectors.take(np.array([0, 19_999])), 2)[0].tolist() == [
        [0, NO_NEIGHBOUR],
        [19_999, NO_NEIGHBOUR],
    ]


def test_index_is_exact_beyond_float32_precision():
    rng = np.random.default_rng(4)
    indexed = rng.integers(2**26, 2**26 + 8, (300, 40), np.int32)
    queried = rng.integers(1, 9, (50, 40))
    nearest, products = BlockMaxIndex(to_sparse_vectors(indexed), 40).search(
        to_sparse_vectors(queried), 5
    )
    assert np.array_equal(products, -np.sort(-queried @ indexed.T)[:, :5])
    assert np.array_equal(products, np.take_along_axis(queried @ indexed.T, nearest, 1))


def test_long_queries_fully_score_only_a_few_candidates():
    rng = np.random.default_rng(5)
    vectors = to_sparse_vectors(rng.integers(1, 2**20, (2000, 40), np.int32))
    candidates_per_query = BlockMaxIndex(vectors, 40)._score_all(
        vectors, np.arange(50), 5
    )
    assert [5 <= len(candidates) < 20 for candidates, _ in candidates_per_query] == [
        True
    ] * 50


def test_long_queries_batch_posting_fetches_and_score_only_matching_terms():
    fetch_sizes = []

    class SpyArray(np.ndarray):
        def take(self, indices, axis=None):
            fetch_sizes.append(len(indices))
            return np.asarray(self).take(indices, axis)

    rng = np.random.default_rng(6)
    indexed = rng.integers(1, 99, (4001, 300)) * (
        rng.random((4001, 300)) < np.linspace(0, 0.07, 300)
    )
    queried = rng.integers(1, 99, (200, 300)) * (rng.random((200, 300)) < 0.3)
    index = BlockMaxIndex(to_sparse_vectors(indexed), 300)
    index._weights = index._weights.view(SpyArray)
    nearest, products = index.search(to_sparse_vectors(queried), 5)
    exact = queried @ indexed.T
    assert np.array_equal(products, -np.sort(-exact)[:, :5])
    assert np.array_equal(products, np.take_along_axis(exact, nearest, 1))
    assert (
        0 < sum(fetch_sizes) < (queried > 0).sum(axis=0) @ (indexed > 0).sum(axis=0) / 5
    )


def test_count_terms_avoids_full_vocabulary_lookup_table_for_small_input(monkeypatch):
    terms = pa.array(["(pairs)", *(f"word{n}" for n in range(1, 50_000))])
    sizes = []
    index_in = pc.index_in
    monkeypatch.setattr(
        pc,
        "index_in",
        lambda values, lookup: sizes.append(len(lookup)) or index_in(values, lookup),
    )
    term_ids, counts, unseen = _count_terms(
        pa.array(["Word49999, word2 other word1 word2", "", "other"]), terms, 3
    )
    assert term_ids.to_pylist() == [
        [0, 1, 2, 49_999],
        [],
        [],
    ] and counts.to_pylist() == [[1, 1, 2, 1], [], []]
    assert unseen.to_pylist() == [
        [{"word": "other", "times": 1}],
        [],
        [{"word": "other", "times": 1}],
    ]
    assert sum(sizes) < 10


def test_serialized_index_size_per_posting_is_bounded():
    vectors = SparseVectors(
        np.arange(80_000) % 4000,
        np.full(80_000, 2**22, np.int32),
        np.arange(0, 80_001, 40),
    )
    assert len(pickle.dumps(BlockMaxIndex(vectors, 4000))) < 20 * 80_000


def test_task_memory_per_indexed_posting_is_bounded():
    terms = (np.arange(200_000) % 5000).reshape(2000, 100).tolist()
    counts = [[1] * 100] * 2000
    examples = pa.record_batch(
        {"doc_id": range(2000), "label": [0] * 2000, "terms": terms, "counts": counts}
    )
    model = KnnModel(pa.array(["(pairs)"]), np.ones(5000), [examples], 15)
    tracemalloc.start()
    model.votes_of_the_others(examples[:1])
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert retained_bytes < 22 * 200_000


def test_learns_thousands_of_rare_insults(spark):
    toxic = [(n, f"grub{n % 1500} remark{n} vex{n % 1500}") for n in range(-1500, 6000)]
    clean = [(n, f"kind remark{n}") for n in range(6000, 18_000)]
    labels = make_df(spark, [(n, int(n < 6000)) for n in range(18_000)], LABELS)
    assert (
        rows_of(
            drop_toxic(documents(spark, [*toxic, *clean]), labels), "doc_id", "text"
        )
        == clean
    )


def test_predictions_are_accurate_on_held_out_documents(spark):
    """Use sf0.1, as smaller samples have too few held-out toxic documents for meaningful metrics."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = {
        row.doc_id: row for row in queries.toxicity_scores(spark, folder).collect()
    }
    assert sorted(zip(scored)) == fetch_sql_rows(folder, "SELECT doc_id FROM documents")
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored.values()
    )
    labels = fetch_sql_rows(folder, "SELECT doc_id, toxic FROM labels")
    held_out = [
        (label, scored[doc_id]) for doc_id, label in labels if scored[doc_id].held_out
    ]
    confusion = Counter((label, row.predicted) for label, row in held_out)
    assert (
        confusion[1, 1] >= 9 * confusion[1, 0]
        and confusion[1, 1] > 19 * confusion[0, 1]
    )
    assert np.mean([(label - row.score) ** 2 for label, row in held_out]) < 0.02


def test_unseen_documents_are_scored_on_full_text_with_evidence(spark):
    rows, labels = make_labelled_corpus()
    unseen = {
        1001: "You GRUBNIK, you “Zwölch”!",
        1002: "calm " * 500_000 + "vexwit plonkhead",
        1003: "a kind remark",
    }
    docs = documents(
        spark, [*rows, *unseen.items(), (1004, unseen[1001]), *EDGE_CASE_ROWS]
    )
    scored = score_toxicity(
        docs, make_df(spark, [*labels, (9001, 0), (None, 1), (9004, None)], LABELS)
    ).collect()
    by_id = {row.doc_id: row for row in scored}
    assert len(scored) == docs.count() and by_id[1001][1:] == by_id[1004][1:]
    assert min(by_id[1001].score, by_id[1002].score) > 0.9
    assert (
        by_id[1003].score
        == by_id[9001].score
        == min(row.score for row in scored)
        < 0.01
    )
    assert (
        sorted(by_id[1001].terms) == ["grubnik", "zwölch"]
        and by_id[1003].evidence == []
    )
    nearest = by_id[1001].evidence[0]
    assert nearest.toxic and by_id[nearest.doc_id].terms == by_id[1001].terms
    texts = [row.text for row in docs.collect()]
    for doc_id in (1001, 1002):
        example_id, cosine, _ = by_id[doc_id].evidence[0]
        assert cosine == round(
            whole_text_cosine(texts, unseen[doc_id], dict(rows)[example_id]), 6
        )


@pytest.mark.parametrize("settings", [KnnSettings(), KnnSettings(max_postings=10_000)])
def test_exact_duplicate_matches_its_example_with_cosine_one(spark, settings):
    rows, labels = make_labelled_corpus()
    rows, labels = [*rows, (700, "rude without any known insult")], [*labels, (700, 1)]
    docs = documents(spark, [*rows, *((doc_id + 1000, text) for doc_id, text in rows)])
    duplicates = (
        score_toxicity(docs, make_df(spark, labels, LABELS), settings)
        .filter("doc_id >= 1000")
        .collect()
    )
    nearest_by_id = {row.doc_id - 1000: row.evidence[:1] for row in duplicates}
    assert nearest_by_id == {
        doc_id: [(doc_id, 1.0, bool(label))] for doc_id, label in labels
    }


def test_filter_drops_exactly_the_toxic_rows_at_model_size_limits(as_if_large):
    rows, labels = make_labelled_corpus()
    clean = [row for row, (_, label) in zip(rows, labels) if not label] + EDGE_CASE_ROWS
    docs = documents(
        as_if_large,
        [*rows, *EDGE_CASE_ROWS, (None, "gackbag vexwit"), (9005, "grubnik plonkhead")],
    )
    settings = KnnSettings(max_examples=400, max_postings=120)
    filtered_df = drop_toxic(
        docs, make_df(as_if_large, labels, LABELS), settings=settings
    )
    assert rows_of(filtered_df) == rows_of(documents(as_if_large, clean))


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_scores_are_zero_without_toxic_examples(spark, rows):
    scored = score_toxicity(documents(spark, rows), make_df(spark, [(9004, 0)], LABELS))
    assert rows_of(scored, "score") == [(0.0,)] * len(rows)

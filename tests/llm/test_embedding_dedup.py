import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedloom.llm import duckdb_sql, queries
from feedloom.llm.embedding_dedup import near_duplicate_vectors
from tests.helpers import make_df, rows_of
from tests.llm.corpora import (
    CLASHING_NAMES,
    sort_rows,
    min_component_ids,
    fetch_sql_rows,
)


def make_embeddings(spark, rows):
    df = make_df(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    ).repartition(3)
    return df.withColumns(
        {name: F.lit(name) for name in {*CLASHING_NAMES, "space"} - {"label"}}
    )


def brute_force_dedup(
    vectors: np.ndarray, labels: np.ndarray, min_cosine: float
) -> list[tuple]:
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= min_cosine) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    component_ids = min_component_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return sort_rows(
        (i, adjacency[i].sum(), min_id, i == min_id)
        for i, min_id in enumerate(component_ids)
    )


def test_sample_components_match_reference_sql(spark, sample_dir):
    actual = queries.near_duplicate_embeddings(spark, sample_dir)
    assert rows_of(actual) == fetch_sql_rows(sample_dir, duckdb_sql.COSINE_COMPONENTS)


@pytest.mark.parametrize(
    ("session", "dimensions", "min_cosine", "bounds"),
    [
        ("spark", 4, 0.98, {}),
        ("spark", 3, 0.998, {"pivot_sample_numbers": 3}),
        ("as_if_large", 6, 0.95, {"chunk_vectors": 100}),
    ],
)
def test_near_duplicates_match_brute_force(
    request, session, dimensions, min_cosine, bounds
):
    """Low dimensionality puts many similar pairs across cell boundaries; a third of the rows form a dense cluster."""
    rng = np.random.default_rng(1)
    cluster = np.ones(dimensions) + rng.normal(size=(1000, dimensions)) * rng.uniform(
        0, 0.3, (1000, 1)
    )
    vectors = np.vstack([rng.normal(size=(1800, dimensions)), cluster])
    vectors = np.vstack([vectors, vectors[rng.integers(1700, 1900, 200)]])
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    df = make_embeddings(
        request.getfixturevalue(session),
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )
    assert rows_of(
        near_duplicate_vectors(df, min_cosine, **bounds)
    ) == brute_force_dedup(vectors, labels, min_cosine)


def test_finds_high_dimensional_pairs_just_above_threshold_across_cell_boundaries(
    spark,
):
    rng = np.random.default_rng(2)
    vectors, orthogonal_vectors = np.linalg.qr(rng.normal(size=(2000, 32, 2)))[
        0
    ].transpose(2, 0, 1)
    cosines = rng.choice([0.98001, 0.97999], (2000, 1))
    vectors = np.vstack(
        [vectors, cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal_vectors]
    )
    df = make_embeddings(
        spark, ((vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist()))
    )
    assert rows_of(near_duplicate_vectors(df)) == brute_force_dedup(
        vectors, np.zeros(len(vectors)), 0.98
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        *((100 + index, vector, 0) for index, vector in enumerate(invalid_vectors * 2)),
        *[
            (112, [1.0, 0.0], None),
            (113, [1.0, 0.0], None),
            (114, [1.0, 0.0], 1),
            (115, [1.0, 0.0, 0.0], 0),
        ],
        *[(3, [1.0, 0.0], 0), (2, [1e300, 0.0], 0), (None, [1e-300, -0.0], 0)],
        *[(5, [0.0, 1.0], 0), (5, [0.0, 1.0], 0)],
        *[
            (7, [1.0, 0.0, 0.0, 0.0], 0),
            (8, [49.0, 7.0, 7.0, 1.0], 0),
            (9, [49.0, -7.0, -7.0, -1.001], 0),
        ],
    ]
    assert rows_of(near_duplicate_vectors(make_embeddings(spark, rows))) == [
        *[
            (None, 2, 2, False),
            (2, 2, 2, True),
            (3, 2, 2, False),
            (5, 1, 5, True),
            (5, 1, 5, True),
        ],
        *[(7, 1, 7, True), (8, 1, 7, False), (9, 0, 9, True)],
        *((vec_id, 0, vec_id, True) for vec_id in range(100, 116)),
    ]


def test_empty_table(spark):
    assert near_duplicate_vectors(make_embeddings(spark, [])).collect() == []

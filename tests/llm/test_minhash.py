import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedloom.llm import duckdb_sql, minhash, queries
from feedloom.llm.minhash import MinHash, drop_near_duplicates, near_duplicates
from feedloom.llm.shingles import build_shingle_sets, compute_signatures
from tests.helpers import rows_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    sort_rows,
    random_text,
    min_component_ids,
    fetch_sql_rows,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(rows: list[tuple], settings: MinHash) -> list[tuple]:
    ids = [row[0] for row in rows]
    sets = [shingles(row[1], settings.shingle_words) for row in rows]
    edges = (
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if 100 * len(sets[i] & sets[j]) >= settings.percent * len(sets[i] | sets[j]) > 0
    )
    min_ids = min_component_ids(ids, edges)
    return sort_rows(
        (doc_id, len(shingle_set), min_id, doc_id == min_id)
        for doc_id, shingle_set, min_id in zip(ids, sets, min_ids)
    )


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus with a cluster near the similarity threshold, a chain of edits, a shared passage and edge cases."""
    rng = random.Random(1)
    base_text = random_text(rng, 120)
    passage = random_text(rng, 80)
    chain = [random_text(rng, 150)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    long_text = random_text(rng, 60_000)
    texts = [
        *(apply_random_edits(rng, base_text, rng.randint(0, 6)) for _ in range(150)),
        *chain,
        *(f"{passage} {random_text(rng, rng.randint(1, 40))}" for _ in range(60)),
        *(random_text(rng, rng.randint(1, 50)) for _ in range(40)),
        *[
            long_text,
            apply_random_edits(rng, long_text, 500),
            f"{long_text[:200_000]} {random_text(rng, 20_000)}",
        ],
        *[
            "two words",
            "TWO\t\x0bwords ",
            "two words",
            "two",
            "Ärger",
            "ärger",
            "a a a a a a",
            "a a a a a",
        ],
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, base_text),
        (None, "A ROW without an id"),
    ]


def test_sample_components_match_duckdb(spark, sample_dir):
    result_df = queries.near_duplicate_documents(spark, sample_dir)
    assert rows_of(result_df) == fetch_sql_rows(
        sample_dir, duckdb_sql.SHINGLE_COMPONENTS
    )


@pytest.mark.parametrize(
    ("session", "settings"),
    [("spark", MinHash(5, 80)), ("as_if_large", MinHash(3, 85, chunk_shingles=6000))],
)
def test_components_match_brute_force(request, session, settings):
    rows = make_near_duplicate_corpus()
    result_df = near_duplicates(
        documents(request.getfixturevalue(session), rows), settings
    )
    assert rows_of(result_df) == brute_force_dedup(rows, settings)


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(20)]
    at_threshold = [(2, " ".join(words)), (1, " ".join(words[:17]))]
    below_threshold = [(3, " x".join(["", *words])), (4, " x".join(["", *words[:16]]))]
    docs = documents(
        spark,
        [
            *at_threshold,
            *below_threshold,
            (5, "Shared id"),
            (5, "shared ID"),
            *EDGE_CASE_ROWS,
        ],
    )
    deduped_df = drop_near_duplicates(docs, MinHash(1, 85))
    assert deduped_df.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in rows_of(deduped_df, "doc_id")] == [
        None,
        1,
        3,
        4,
        5,
        9001,
        9002,
        9003,
        9004,
        9005,
        9005,
    ]


def test_dense_cluster_is_resolved_without_pairwise_chunk_comparison(
    spark, monkeypatch
):
    rng = random.Random(2)
    base_text = random_text(rng, 400)
    docs = documents(
        spark,
        [(doc_id, apply_random_edits(rng, base_text, 1)) for doc_id in range(600)],
    )
    monkeypatch.setattr(
        minhash,
        "into_tiles",
        lambda *_: pytest.fail("chunks were compared with each other"),
    )
    assert set(
        rows_of(near_duplicates(docs, MinHash(chunk_shingles=10_000)), "component_id")
    ) == {(0,)}


def test_templated_pages_are_resolved_without_pairwise_chunk_comparison(
    either_session, monkeypatch
):
    """Two pages match if together they add at most 49 words, so only the shortest match, some marginally."""
    rng = random.Random(3)
    template = random_text(rng, 200)
    rows = [
        (n, " ".join([template, *(f"own{n}x{i}" for i in range(22 + n % 12))]))
        for n in range(600)
    ]
    monkeypatch.setattr(
        minhash,
        "into_tiles",
        lambda *_: pytest.fail("chunks were compared with each other"),
    )
    result_df = near_duplicates(
        documents(either_session, rows), MinHash(chunk_shingles=30_000)
    )
    assert rows_of(result_df, "doc_id", "component_id") == [
        (n, 0 if n % 12 <= 5 else n) for n in range(600)
    ]


def test_collisions_follow_binomial_distribution_assumed_by_match_threshold():
    spans = [
        range(1000 * pair + start, 1000 * pair + start + 185)
        for pair in range(2000)
        for start in (0, 15)
    ]
    signatures = compute_signatures(
        build_shingle_sets(pa.array(" ".join(map(str, span)) for span in spans), 1), 64
    )
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(64 * 0.85, abs=0.3)
    assert collisions.std() == pytest.approx(np.sqrt(64 * 0.85 * 0.15), rel=0.1)
    assert collisions.min() > MinHash(percent=85).matches()


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_table_or_blank_texts(spark, rows):
    assert rows_of(near_duplicates(documents(spark, rows))) == brute_force_dedup(
        rows, MinHash()
    )

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedloom.llm import queries
from feedloom.llm.mixing import cycled_weights, apply_mix, named_weights, plan_mix
from tests.helpers import rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text, fetch_sql_rows


def compute_reference_targets(
    sizes: dict, weights: dict, budget: float, max_repeats: int
) -> dict:
    """Allocate the budget by weight, repeatedly capping sources at the repeat limit and redistributing the excess."""
    capped = {}
    while True:
        remaining, uncapped = (
            budget * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        targets = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        if not (
            over_cap := [
                source
                for source in uncapped
                if targets[source] > max_repeats * sizes[source]
            ]
        ):
            return capped | targets
        capped |= {source: max_repeats * sizes[source] for source in over_cap}


def test_sample_mix_approximates_source_targets(spark, sample_dir):
    sizes = Counter()
    for source, text in fetch_sql_rows(
        sample_dir, "SELECT source, text FROM documents"
    ):
        sizes[source] += len(text.encode().split())
    targets = compute_reference_targets(
        sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))},
        1.5,
        2,
    )
    mixed_df = queries.source_mix(spark, sample_dir)
    assert dict(rows_of(mixed_df, "source", "source_size")) == sizes
    assert dict(rows_of(mixed_df, "source", "target")) == pytest.approx(
        targets, rel=1e-12
    )
    assert dict(rows_of(mixed_df.groupBy("source").sum("taken"))) == pytest.approx(
        targets, rel=0.03
    )
    assert mixed_df.filter("taken > 2 * size").isEmpty()


def test_output_matches_plan_regardless_of_partitioning_and_row_order(
    spark, as_if_large
):
    rng = random.Random(1)
    rows = [
        (n, random_text(rng, rng.randint(1, 9)), rng.choice(["a", "a", "B", "é", None]))
        for n in range(600)
    ]
    rows += [*((*row, "a") for row in EDGE_CASE_ROWS), (700, "", "only empty texts")]
    input_dfs = [
        documents(spark, rows, 1, "source string"),
        documents(as_if_large, rows[::-1], 5, "source string"),
    ]
    plan, other_plan = (
        plan_mix(docs, cycled_weights([5, 2, 1]), 1.5, 3) for docs in input_dfs
    )
    assert rows_of(plan.documents) == rows_of(other_plan.documents)

    sizes = dict(rows_of(plan.sources, "source", "source_size"))
    weights = {"B": 5, "a": 2, "only empty texts": 1, "é": 5, None: 2}
    assert dict(rows_of(plan.sources, "source", "target")) == pytest.approx(
        compute_reference_targets(sizes, weights, 1.5, 3)
    )
    planned_rows = plan.documents.collect()
    mixed_df = apply_mix(input_dfs[1], other_plan)
    assert len(planned_rows) == len(rows) and mixed_df.dtypes == input_dfs[1].dtypes
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate)
        for row in planned_rows
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        row.doc_id for row in planned_rows for _ in range(row.copies)
    )


def test_mix_stays_under_budget_when_sources_are_exhausted(spark):
    docs = documents(
        spark,
        [(1, "", "a", 10), (2, "", None, 30), (3, "", "c", 60)],
        more="source string, tokens int",
    )
    plan = plan_mix(
        docs, named_weights({"a": 1, None: 1}), 1.0, 2, size=F.col("tokens")
    )
    assert rows_of(plan.documents, "doc_id", "target", "copies") == [
        (1, 20.0, 2),
        (2, 60.0, 2),
        (3, 0.0, 0),
    ]


def test_empty_table(spark):
    docs = documents(spark, [], more="source string")
    plan = queries.plan_standard_mix(docs)
    assert plan.documents.collect() == apply_mix(docs, plan).collect() == []
